"""Pending batch CSV files ingested as they appear, each file exactly once.

The folder is read as a file stream; each file is one record
(``wholetext``), split into numbered lines, and validated with the same
rules as :mod:`keyledger.operators.landing`.  Accepted rows and quarantined
lines go to two Parquet file sinks, whose commit logs and the streams'
checkpoints make a restart neither lose nor repeat a file.  A single landing
file must fit in one record (up to 2 GB); batch files are delivered as parts
well below that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.operators import landing as LV


def _numbered_lines(files: DataFrame) -> DataFrame:
    """One row per line of each whole-file record: file_name, 1-based line_no, line."""
    return files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.posexplode(F.split(F.col("value"), "\n", -1)).alias("_pos", "line"),
    ).select("file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


#: File streams skip files much older than the newest one by default; late files must still arrive.
ANY_AGE = "36500d"


def ingest_stream(spark: SparkSession, path: str, out_dir: str, wait: bool = True) -> DataFrame:
    """Run the landing stream over ``path`` until no new file is left; return accepted rows.

    Accepted rows go to ``<out_dir>/accepted`` (one folder per batch),
    rejected lines with their reason to ``<out_dir>/quarantine``; progress is
    kept under ``<out_dir>/_checkpoints``.
    """
    files = spark.readStream.format("text").option("wholetext", True).option("maxFileAge", ANY_AGE).load(path)
    classified = LV.classify_lines(_numbered_lines(files))
    accepted = LV.accepted_rows(classified)
    rejected = LV.rejected_lines(classified)
    q1 = (
        accepted.writeStream.format("parquet")
        .option("path", f"{out_dir}/accepted")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/accepted")
        .partitionBy("batch_seq")
        .trigger(availableNow=True)
        .start()
    )
    q2 = (
        rejected.writeStream.format("parquet")
        .option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        q1.awaitTermination()
        q2.awaitTermination()
    back = spark.read.schema(accepted.schema).parquet(f"{out_dir}/accepted")
    return back.select(
        "file_name",
        "line_no",
        F.col("batch_seq").cast("int").alias("batch_seq"),
        "key",
        "tpep_dropoff_datetime",
        "trip_distance",
        "total_amount",
        "current",
        "effectiveDate",
        "endDate",
    )
