"""Readers for the batch tables, always with an explicit schema.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Reading with the declared schema skips inference and keeps types stable from
one delivery to the next; Spark still prunes columns and pushes filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyledger.functions.expressions import batch_kind, is_cumulative

#: The four trip columns of a batch file, in file order.
BATCH_SCHEMA = T.StructType(
    [
        T.StructField("key", T.LongType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)

#: Delivered batch lines: one row per line of a batch file.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.LongType()),
        T.StructField("batch_seq", T.IntegerType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("raw_extra", T.StringType()),
    ]
)

#: Batch manifest: one row per delivery.
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("batch_seq", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("business_date", T.DateType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

#: Legacy history left by an earlier close-and-insert merge, in its text types.
LEGACY_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("key", T.LongType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("current", T.StringType()),
        T.StructField("effectiveDate", T.IntegerType()),
        T.StructField("endDate", T.StringType()),
    ]
)

#: Raw CSV text of pending batch files, one row per line.
LANDING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

#: Raw monthly trip export; a row's position in (src_file, src_row) keys it.
TRIP_SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("src_row", T.LongType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("ratecode_id", T.IntegerType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pu_location_id", T.IntegerType()),
        T.StructField("do_location_id", T.IntegerType()),
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)

SCHEMAS = {
    "trip_feed": FEED_SCHEMA,
    "feed_batches": MANIFEST_SCHEMA,
    "trip_history": LEGACY_HISTORY_SCHEMA,
    "landing_lines": LANDING_LINES_SCHEMA,
    "trip_source": TRIP_SOURCE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered batch lines."""
    return read_table(spark, data_dir, "trip_feed")


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch manifest, one row per delivery."""
    return read_table(spark, data_dir, "feed_batches")


def batch_kinds(manifest: DataFrame) -> DataFrame:
    """One row per batch: ``batch_seq, kind, cumulative`` from its first delivery.

    A batch delivered twice keeps the kind of its earliest delivery; the kind
    is trimmed and lower-cased so that ``' Cumulative'`` counts as cumulative.
    The result has one row per batch number, so its size is bounded by the
    number of batches, not by the data.
    """
    first = manifest.groupBy("batch_seq").agg(
        F.min_by(F.col("kind"), F.col("delivered_at")).alias("kind")
    )
    return first.select(
        "batch_seq",
        batch_kind(F.col("kind")).alias("kind"),
        is_cumulative(F.col("kind")).alias("cumulative"),
    )
