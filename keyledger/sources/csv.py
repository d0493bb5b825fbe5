"""CSV and text files: headed CSV reads and writes, numbered text lines.

* :func:`read_csv` reads headed CSV with an explicit schema, all columns as
  text, or inferred types.
* :func:`write_csv` writes headed CSV with a fixed timestamp format.
* :func:`read_text_lines` reads text files as ``file_name, line_no, line``
  with exact 1-based line numbers, without loading a file into one row:
  each file split is numbered by its task, and a per-split offset table
  (one row per split) turns split-local numbers into file line numbers.
* :func:`parse_csv_lines` parses such numbered lines as headed CSV with
  Spark's own CSV parser (``from_csv``), keeping each row's line number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Most file splits whose offsets are broadcast rather than joined by shuffle.
MAX_BROADCAST_SPLITS = 200_000
_PART_SHIFT = 33

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | None = None,
    infer: bool = False,
) -> DataFrame:
    """Read headed CSV: with ``schema`` if given, else inferred or all text."""
    reader = spark.read.option("header", True).option("timestampNTZFormat", TIMESTAMP_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", bool(infer))
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, replace: bool = True) -> None:
    """Write headed CSV, no index, timestamps as ``yyyy-MM-dd HH:mm:ss``.

    With ``replace`` the output replaces whatever the path held, through
    Spark's writer.  NULL is an empty field; booleans are ``true``/``false``.
    """
    (
        df.write.mode("overwrite" if replace else "errorifexists")
        .option("header", True)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("nullValue", "")
        .csv(path)
    )


def read_text_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Text files as ``file_name, line_no, line`` with exact line numbers.

    Rows of one split are read in file order by one task, so
    ``monotonically_increasing_id`` numbers them consecutively.  One row per
    split (its file, start byte, first id and row count) gives each split's
    first line number within its file.  Line breaks are ``\\n``, ``\\r\\n``
    or ``\\r``, as in Spark's text source.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file_name", "_block").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    if offsets.count() <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    return raw.join(offsets, ["file_name", "_block"]).select(
        "file_name",
        (F.col("_before") + F.col("_mid") - F.col("_first") + F.lit(1)).cast("int").alias("line_no"),
        "line",
    )


def parse_csv_lines(
    lines: DataFrame,
    columns: Sequence[str],
    header_line: int = 1,
) -> DataFrame:
    """Parse numbered lines as headed CSV, every column as text.

    Line ``header_line`` of each file is the header and is dropped; lines
    empty after dropping one trailing carriage return are skipped; a
    repeated header later in a file is an ordinary row.  Fields keep their
    spaces, lose one pair of enclosing quotes, and an empty field is NULL;
    missing trailing fields are NULL and extra fields are dropped.
    """
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    text = F.regexp_replace(F.col("line"), "\r$", "")
    parsed = F.from_csv(text, schema, {"mode": "PERMISSIVE", "nullValue": "", "emptyValue": ""})
    return (
        lines.where((F.col("line_no") != F.lit(header_line)) & (text != F.lit("")))
        .select("file_name", "line_no", parsed.alias("_r"))
        .select("file_name", "line_no", *[F.col("_r")[c].alias(c) for c in columns])
    )
