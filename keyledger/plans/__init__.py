"""End-to-end jobs over the trip feed tables, one function per job.

Every job has the signature ``job(spark, data_dir) -> DataFrame``, where
``data_dir`` is the folder holding the tables as ``<name>.parquet``.  Jobs
that store tables write under the session's ``spark.checkpoint.dir``.
"""
