"""Writing tables out as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.plans import common as C
from keyledger.sources import storage
from keyledger.sources.csv import write_csv


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest-state table as headed CSV, replacing earlier output; return its data lines.

    The folder is written twice, the second write replacing the first, as a
    daily export replaces yesterday's file.  Header lines are left out of
    the returned text.
    """
    out = f"{storage.run_folder(spark, 'csv_sink')}/latest_state"
    state = C.sync_state(spark, data_dir)
    write_csv(state.limit(0), out)
    write_csv(state, out, replace=True)
    header = ",".join(state.columns)
    return spark.read.text(out).where(F.col("value") != F.lit(header)).select(F.col("value").alias("line"))
