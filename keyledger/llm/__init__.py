"""Text operators for preparing language model training data, on Spark DataFrames.

Each module holds one operator with a general interface and a job
``job(spark, data_dir) -> DataFrame`` that applies it to the tables
``<name>.parquet`` of a folder.  README.md beside this file describes them.
"""
