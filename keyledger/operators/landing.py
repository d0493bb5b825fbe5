"""Validate raw batch CSV lines: accept typed rows, quarantine the rest with a reason.

Input is one row per text line: ``file_name, line_no, line``.  Every rule is
a built-in string or cast expression, so validation runs as one narrow,
code-generated stage with no shuffle.

Rules, per line:

* the batch number is the number after ``batch=`` in the file path;
* one trailing carriage return is dropped, and a byte-order mark at the
  start of line 1;
* lines empty after trimming, and lines equal to the header, are skipped;
* the line splits at commas into exactly four fields, each trimmed and
  stripped of one pair of enclosing double quotes;
* ``key``: an integer, or empty for NULL;
* ``tpep_dropoff_datetime``: ``yyyy-MM-dd HH:mm:ss``, a ``T`` allowed in
  place of the space; required;
* ``trip_distance``: a number; required;
* ``total_amount``: a number, or empty or ``null`` (any case) for NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Header of a batch CSV file.
BATCH_HEADER = "key,tpep_dropoff_datetime,trip_distance,total_amount"

_INT = r"^[+-]?[0-9]+$"
_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _unquote(field: Column) -> Column:
    """Trim a field and remove one pair of enclosing double quotes."""
    return F.regexp_replace(F.trim(field), r'^"(.*)"$', "$1")


def batch_number(file_name: Column) -> Column:
    """The number after ``batch=`` in a path, as INT (NULL when absent)."""
    return F.regexp_extract(file_name, r"batch=([0-9]+)", 1).try_cast("int")


def clean_line(line: Column, line_no: Column) -> Column:
    """The line without one trailing carriage return and, on line 1, a byte-order mark."""
    no_cr = F.regexp_replace(line, "\r$", "")
    return F.when(line_no == F.lit(1), F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)


def classify_lines(lines: DataFrame, header: str = BATCH_HEADER) -> DataFrame:
    """Parse and check every line; adds ``batch_seq``, typed fields and ``reason``.

    ``reason`` is NULL for an accepted line, ``'skipped'`` for blank and
    header lines, and otherwise names the first failed rule.  Each step is
    its own projection, so every intermediate value is computed once.
    """
    staged = (
        lines.select(
            "file_name",
            "line_no",
            batch_number(F.col("file_name")).alias("batch_seq"),
            clean_line(F.col("line"), F.col("line_no")).alias("_text"),
        )
        .withColumn("_parts", F.split(F.col("_text"), ",", -1))
        .select(
            "*",
            F.size("_parts").alias("_n"),
            *[_unquote(F.get(F.col("_parts"), i)).alias(f"_{name}") for i, name in enumerate(("key", "ts", "dist", "amt"))],
        )
        .select(
            "*",
            F.when(F.col("_key") == "", F.lit(None).cast("long")).otherwise(F.col("_key").try_cast("long")).alias("_key_v"),
            F.regexp_replace(F.col("_ts"), "T", " ").try_cast("timestamp_ntz").alias("_ts_v"),
            F.col("_dist").try_cast("double").alias("_dist_v"),
            ((F.col("_amt") == "") | (F.lower(F.col("_amt")) == "null")).alias("_amt_null"),
        )
    )
    key_ok = (F.col("_key") == "") | (F.col("_key").rlike(_INT) & F.col("_key_v").isNotNull())
    ts_ok = F.col("_ts").rlike(_TS) & F.col("_ts_v").isNotNull()
    dist_ok = F.col("_dist").rlike(_NUM)
    amt_ok = F.col("_amt_null") | F.col("_amt").rlike(_NUM)
    reason = (
        F.when((F.trim(F.col("_text")) == "") | (F.col("_text") == F.lit(header)), "skipped")
        .when(F.col("batch_seq").isNull(), "no_batch_number")
        .when(F.col("_n") != 4, "field_count")
        .when(~key_ok, "bad_key")
        .when(~ts_ok, "bad_dropoff")
        .when(~dist_ok, "bad_distance")
        .when(~amt_ok, "bad_amount")
    )
    return staged.select(
        "file_name",
        "line_no",
        "batch_seq",
        F.col("_key_v").alias("key"),
        F.col("_ts_v").alias("tpep_dropoff_datetime"),
        F.col("_dist_v").alias("trip_distance"),
        F.when(F.col("_amt_null"), F.lit(None).cast("double")).otherwise(F.col("_amt").try_cast("double")).alias("total_amount"),
        reason.alias("reason"),
        F.col("_text").alias("line"),
    )


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Accepted lines, stamped as open rows of their batch."""
    return classified.where(F.col("reason").isNull()).select(
        "file_name",
        "line_no",
        "batch_seq",
        "key",
        "tpep_dropoff_datetime",
        "trip_distance",
        "total_amount",
        F.lit(True).alias("current"),
        F.col("batch_seq").alias("effectiveDate"),
        F.lit(None).cast("int").alias("endDate"),
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantined lines: file, line number, batch, reason and the line text."""
    return classified.where(F.col("reason").isNotNull() & (F.col("reason") != "skipped")).select(
        "file_name", "line_no", "batch_seq", "reason", "line"
    )


def landing_batch_rows(accepted: DataFrame) -> DataFrame:
    """Accepted rows made unique per batch and key: the greatest (file, line) wins.

    NULL keys are left out.  One row per (batch_seq, key), grouped with a
    map-side ``max`` so a hot key never gathers in one task.
    """
    packed = F.struct("file_name", "line_no", "tpep_dropoff_datetime", "trip_distance", "total_amount")
    return (
        accepted.where(F.col("key").isNotNull())
        .groupBy("batch_seq", "key")
        .agg(F.max(packed).alias("_r"))
        .select("batch_seq", "key", "_r.tpep_dropoff_datetime", "_r.trip_distance", "_r.total_amount")
    )
