"""Shared building blocks of the trip-feed jobs.

The delivered feed (``trip_feed``) holds numbered batch lines; the manifest
(``feed_batches``) says which batches are cumulative.  Every job starts from
the same normalisation:

* lines read twice (equal ``batch_seq, line_no``) count once;
* within a batch, a key's line with the highest ``line_no`` wins;
* lines without a key are set aside (quarantined), never merged.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.operators import batches as B
from keyledger.operators import history as H
from keyledger.sources import tables
from keyledger.sources.local import local_table

#: Columns of a batch row besides its key.
TRIP_COLUMNS = ["tpep_dropoff_datetime", "trip_distance", "total_amount"]
#: The tracked value of the trip histories.
TRACKED = ["total_amount"]
#: Columns of a stamped table (latest state or history).
TABLE_COLUMNS = ["key", *TRIP_COLUMNS, "current", "effectiveDate", "endDate"]


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered lines, with the declared schema."""
    return tables.read_feed(spark, data_dir)


#: Delivered lines for each task that works on whole keys.
LINES_PER_TASK = 100_000


def events(spark: SparkSession, data_dir: str, columns=TRIP_COLUMNS, in_order: bool = False) -> DataFrame:
    """Batch-unique lines: one row per (batch_seq, key), NULL keys left out.

    Rows of a key lie together, dealt over a number of tasks that grows with
    the feed.  What follows sorts and multiplies a key's rows where they lie,
    so a task's memory would grow with the feed if the number stayed the same.
    """
    lines = feed(spark, data_dir).select("key", "batch_seq", "line_no", *columns)
    tasks = math.ceil(lines.count() / LINES_PER_TASK)
    if tasks > 1:
        lines = B.gather_keys(lines, max(tasks, spark.sparkContext.defaultParallelism), in_order=in_order)
    return B.batch_unique(lines).select("key", "batch_seq", *columns)


def null_key_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: the distinct feed lines without a key."""
    return B.null_key_lines(feed(spark, data_dir))


#: Batch lists longer than this stay distributed instead of becoming local.
MAX_LOCAL_BATCHES = 100_000


def applied_batches(spark: SparkSession, data_dir: str, with_empty: bool = False) -> DataFrame:
    """Batches that reached the feed, with their kind: ``batch_seq, cumulative``.

    Manifest batches without lines are skipped, unless ``with_empty`` asks
    for those below the highest delivered batch (later ones are pending); a
    batch missing from the manifest counts as incremental.  One row per batch: the list is
    computed once and kept as a small local relation (its size is the
    number of batches, checked against :data:`MAX_LOCAL_BATCHES`), so that
    later joins broadcast it instead of scanning the feed again.
    """
    kinds = tables.batch_kinds(tables.read_manifest(spark, data_dir))
    present = feed(spark, data_dir).select("batch_seq").distinct()
    if with_empty:
        highest = present.agg(F.max("batch_seq").alias("highest"))
        listed = kinds.join(F.broadcast(highest), F.col("batch_seq") < F.col("highest")).select("batch_seq")
        present = present.union(listed).distinct()
    batches = present.join(kinds, "batch_seq", "left").select(
        "batch_seq",
        F.coalesce(F.col("cumulative"), F.lit(False)).alias("cumulative"),
    )
    head = batches.limit(MAX_LOCAL_BATCHES + 1).collect()
    if len(head) > MAX_LOCAL_BATCHES:
        return batches
    return local_table(spark, [tuple(r) for r in head], [("batch_seq", "INT"), ("cumulative", "BOOLEAN")])


def feed_history(
    spark: SparkSession,
    data_dir: str,
    tracked=TRACKED,
    columns=TRIP_COLUMNS,
    batches: DataFrame | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Type 2 history of the whole feed (cumulative batches close missing keys).

    ``in_order`` prepares it for a sort by key, which then needs no shuffle of its own.
    """
    return H.build_history(
        events(spark, data_dir, columns, in_order),
        batches if batches is not None else applied_batches(spark, data_dir, with_empty=True),
        keys=["key"],
        tracked=tracked,
        columns=columns,
    )


def latest_with_deletes(ev: DataFrame, batches: DataFrame) -> DataFrame:
    """Type 1 state after all batches: upserts, and cumulative batches remove keys they lack.

    A key is present exactly when it occurs in the last cumulative batch or
    a later one; its row is its line in its highest batch.  Written as a
    grouped ``max`` per key, so no key ever gathers more than one row per task.
    """
    # The batch list has one row per batch; only its largest cumulative
    # number reaches the driver.
    last_cum = batches.where("cumulative").agg(F.max("batch_seq")).first()[0]
    latest = B.keep_one(ev, ["key"], ["batch_seq"], keep="last")
    return latest if last_cum is None else latest.where(F.col("batch_seq") >= F.lit(last_cum))


def stamped(df: DataFrame, seq_col: str = "batch_seq", extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows as open table rows: trip columns, current, effectiveDate, no end (plus ``extra``)."""
    return B.stamp(df, F.col(seq_col)).select(*TABLE_COLUMNS, *extra)


def sync_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final type 1 table with deletions: one row per present key."""
    ev = events(spark, data_dir)
    return stamped(latest_with_deletes(ev, applied_batches(spark, data_dir, with_empty=True)))


def upsert_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final upsert table (no deletions): latest row per key plus every NULL-key line."""
    ev = events(spark, data_dir)
    keyed = B.keep_one(ev, ["key"], ["batch_seq"], keep="last")
    nulls = null_key_lines(spark, data_dir).select("key", "batch_seq", *TRIP_COLUMNS)
    return stamped(keyed.unionByName(nulls))



# SQL (DuckDB) common table expressions for the feed: distinct lines, batch-unique
# events, manifest kinds and the batch list with version numbers.
FEED_EVENTS_CTE_SQL = """
lines AS (SELECT DISTINCT key, batch_seq, line_no, tpep_dropoff_datetime, trip_distance, total_amount FROM trip_feed),
ev AS (
  SELECT key, batch_seq, tpep_dropoff_datetime, trip_distance, total_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_seq, key ORDER BY line_no DESC) AS rn
    FROM lines WHERE key IS NOT NULL) WHERE rn = 1),
kinds AS (
  SELECT batch_seq, coalesce(lower(trim(arg_min(kind, delivered_at))) = 'cumulative', false) AS cum
  FROM feed_batches GROUP BY batch_seq),
batches AS (
  SELECT b.batch_seq, coalesce(k.cum, false) AS cum,
         row_number() OVER (ORDER BY b.batch_seq) - 1 AS version
  FROM (SELECT DISTINCT batch_seq FROM trip_feed) b LEFT JOIN kinds k USING (batch_seq))
"""
