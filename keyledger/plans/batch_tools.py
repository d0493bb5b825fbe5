"""Jobs over raw batches: de-duplication, key filters, revisions, keys by position.

Each job takes the Spark session and the folder holding the tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.operators import batches as B
from keyledger.operators.numbering import with_position
from keyledger.plans import common as C
from keyledger.plans import landing as L
from keyledger.sources import tables

FEED_LINE = ["key", "batch_seq", "line_no", *C.TRIP_COLUMNS]
SOURCE_ORDER = ["src_file", "src_row"]


def first_seen_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's earliest line over the whole feed (order: batch_seq, line_no); NULL keys out."""
    lines = C.feed(spark, data_dir).where(F.col("key").isNotNull()).select(*FEED_LINE)
    return B.keep_one(lines, ["key"], ["batch_seq", "line_no"], keep="first")


def batch_dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch made unique on its key: the key's line with the highest line_no, all columns."""
    return B.batch_unique(C.feed(spark, data_dir))


def last_cumulative_batch(spark: SparkSession, data_dir: str) -> int | None:
    """Number of the last cumulative batch of the feed (one value from the batch list)."""
    return C.applied_batches(spark, data_dir).where("cumulative").agg(F.max("batch_seq")).first()[0]


def consolidate_batches(spark: SparkSession, data_dir: str, deleted_key: int = 0) -> DataFrame:
    """The last cumulative batch rolled forward with every later increment.

    One row per key (NULL keys count as one key): its last line in the order
    batch_seq, line_no; then ``deleted_key`` is removed (a NULL key is not
    equal to it and stays).
    """
    base = last_cumulative_batch(spark, data_dir)
    lines = C.feed(spark, data_dir).select(*FEED_LINE)
    if base is not None:
        lines = lines.where(F.col("batch_seq") >= F.lit(base))
    out = B.consolidate([lines], ["key"], ["batch_seq", "line_no"], deleted=deleted_key)
    return out.select("key", *C.TRIP_COLUMNS)


def filter_key_range(spark: SparkSession, data_dir: str, lo: int = 1000, hi: int = 200000) -> DataFrame:
    """Feed lines with ``lo < key <= hi``; repeats stay."""
    return B.key_range(C.feed(spark, data_dir), lo, hi)


def filter_exclude_key(spark: SparkSession, data_dir: str, key: int = 0) -> DataFrame:
    """Feed lines of every key but ``key``; NULL-key lines stay."""
    return B.exclude_key(C.feed(spark, data_dir), key)


def revise_amount(spark: SparkSession, data_dir: str, batch: int = 139, factor: float = 1.1, times: int = 2) -> DataFrame:
    """A batch's lines with total_amount multiplied by ``factor``, ``times`` times, unrounded."""
    lines = C.feed(spark, data_dir).where(F.col("batch_seq") == F.lit(batch)).select(*FEED_LINE)
    return B.revise(lines, factor, times)


def union_feed_and_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines and accepted landing rows as one feed, matched by column name."""
    cols = ["batch_seq", "line_no", "key", *C.TRIP_COLUMNS]
    delivered = C.feed(spark, data_dir).select(*cols)
    landed = L.landing_accepted(spark, data_dir).select(
        "batch_seq", F.col("line_no").cast("long").alias("line_no"), "key", *C.TRIP_COLUMNS
    )
    return B.union_batches([delivered, landed], position="_origin").select(
        *cols, F.when(F.col("_origin") == 0, "feed").otherwise("landing").alias("origin")
    )


def keyed_source(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The raw export keyed by zero-based position in (src_file, src_row)."""
    src = tables.read_table(spark, data_dir, "trip_source")
    if columns is not None:
        src = src.select(*dict.fromkeys([*SOURCE_ORDER, *columns]))
    keyed = with_position(src, SOURCE_ORDER, name="key", start=0)
    return keyed.select("key", *[c for c in src.columns])


def assign_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export row with its gap-free zero-based key in file order, then its columns."""
    return keyed_source(spark, data_dir)


def project_batch_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export in the four-column batch layout: positional key, then the trip columns."""
    return keyed_source(spark, data_dir, C.TRIP_COLUMNS).select("key", *C.TRIP_COLUMNS)


def sample_exact_n(spark: SparkSession, data_dir: str, n: int = 8, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` keyed export rows, the same for the same seed.

    The rows are chosen by a seeded hash of their identity (src_file,
    src_row), a distributed top-n over the keyed export, so that a smaller
    sample is always part of a larger one.
    """
    keyed = keyed_source(spark, data_dir, [*SOURCE_ORDER, *C.TRIP_COLUMNS])
    return B.sample_n(keyed, n, seed, SOURCE_ORDER).select("key", *C.TRIP_COLUMNS)


def preview_top_n(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the latest-state table by key, numbered from 1."""
    return B.preview(C.sync_state(spark, data_dir), n, ["key"], "row_pos")


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed history ordered by key, then effectiveDate, with its 1-based position.

    Rows come out in that order: range partitions in sequence, each sorted.
    """
    hist = C.feed_history(spark, data_dir, in_order=True)
    out = with_position(hist, ["key", "effectiveDate"], name="row_pos", start=1)
    return out.select("row_pos", *C.TABLE_COLUMNS)


# Expected results in SQL (DuckDB dialect, the tables as views by name); the tests
# compare each job with its statement.

FIRST_SEEN_PER_KEY_SQL = """
SELECT key, batch_seq, line_no, tpep_dropoff_datetime, trip_distance, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY batch_seq, line_no) AS rn
  FROM trip_feed WHERE key IS NOT NULL) WHERE rn = 1
"""

BATCH_DEDUPE_KEEP_LAST_SQL = """
SELECT key, batch_seq, line_no, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
       trip_distance, payment_type, fare_amount, tip_amount, total_amount, store_and_fwd_flag, raw_extra
FROM (SELECT *, row_number() OVER (PARTITION BY batch_seq, key ORDER BY line_no DESC) AS rn
      FROM trip_feed WHERE key IS NOT NULL) WHERE rn = 1
"""

CONSOLIDATE_BATCHES_SQL = (
    "WITH"
    + C.FEED_EVENTS_CTE_SQL
    + """,
base AS (SELECT max(batch_seq) AS b FROM batches WHERE cum),
last_line AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY batch_seq DESC, line_no DESC) AS rn
  FROM lines WHERE batch_seq >= (SELECT b FROM base))
SELECT key, tpep_dropoff_datetime, trip_distance, total_amount FROM last_line
WHERE rn = 1 AND key IS DISTINCT FROM 0"""
)

FILTER_KEY_RANGE_SQL = "SELECT * FROM trip_feed WHERE key > 1000 AND key <= 200000"

FILTER_EXCLUDE_KEY_SQL = "SELECT * FROM trip_feed WHERE key IS DISTINCT FROM 0"

REVISE_AMOUNT_SQL = """
SELECT key, batch_seq, line_no, tpep_dropoff_datetime, trip_distance, (total_amount * 1.1) * 1.1 AS total_amount
FROM trip_feed WHERE batch_seq = 139
"""

ASSIGN_ROW_KEY_SQL = """
SELECT row_number() OVER (ORDER BY src_file, src_row) - 1 AS key, * FROM trip_source
"""

PROJECT_BATCH_COLUMNS_SQL = """
SELECT row_number() OVER (ORDER BY src_file, src_row) - 1 AS key, tpep_dropoff_datetime, trip_distance, total_amount
FROM trip_source
"""
