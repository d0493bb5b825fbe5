"""Single merges of one batch into another, each shape of the keyed merge.

Target and source are batches of the feed made unique on their key (a key's
highest line wins; lines read twice count once).  Distinct NULL-key lines
are kept as rows of their own: they never match, so merges insert them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.operators import batches as B
from keyledger.operators import history as H
from keyledger.operators import merge as M
from keyledger.plans import common as C
from keyledger.sources import storage
from keyledger.sources.versions import VersionedTable


def batch_side(spark: SparkSession, data_dir: str, batch: int, with_null_keys: bool = True) -> DataFrame:
    """One batch made unique on its key: ``key, batch_seq`` and the trip columns."""
    lines = C.feed(spark, data_dir).where(F.col("batch_seq") == F.lit(batch))
    keyed = B.batch_unique(lines.select("key", "batch_seq", "line_no", *C.TRIP_COLUMNS)).drop("line_no")
    if not with_null_keys:
        return keyed
    nulls = B.null_key_lines(lines).select("key", "batch_seq", *C.TRIP_COLUMNS)
    return keyed.unionByName(nulls)


def _stamped_side(spark, data_dir, batch, with_null_keys=True) -> DataFrame:
    return C.stamped(batch_side(spark, data_dir, batch, with_null_keys))


def _start_end_side(spark, data_dir, batch) -> DataFrame:
    side = batch_side(spark, data_dir, batch)
    return B.stamp_start_end(side, F.col("batch_seq")).select("key", *C.TRIP_COLUMNS, "start", "end")


def merge_upsert_step(spark: SparkSession, data_dir: str, target: int = 120, source: int = 121) -> DataFrame:
    """Upsert one batch into a latest-state table and store the result as the next version."""
    table = VersionedTable(spark, f"{storage.run_folder(spark, 'merge_upsert_step')}/state")
    table.create(_stamped_side(spark, data_dir, target), batch_seq=target)
    src = _stamped_side(spark, data_dir, source)
    table.commit(M.upsert(table.read(), src, ["key"]), operation="merge", batch_seq=source)
    return table.read()


def merge_classify(spark: SparkSession, data_dir: str, target: int = 120, source: int = 130) -> DataFrame:
    """Each key of two batches labelled changed, unchanged, source-only or target-only."""
    t = batch_side(spark, data_dir, target, with_null_keys=False)
    s = batch_side(spark, data_dir, source, with_null_keys=False)
    out = M.classify(t, s, ["key"], C.TRACKED)
    return out.select("key", "class", "target_total_amount", "source_total_amount").withColumnsRenamed(
        {"target_total_amount": "target_amount", "source_total_amount": "source_amount"}
    )


def merge_close_changed(spark: SparkSession, data_dir: str, target: int = 120, source: int = 121) -> DataFrame:
    """Close the current rows whose amount the source revises; nothing else changes."""
    t = _stamped_side(spark, data_dir, target)
    s = _stamped_side(spark, data_dir, source)
    return M.merge(
        t,
        s,
        ["key"],
        matched_set={"current": False, "endDate": "s.effectiveDate"},
        matched_condition=lambda tc, sc: tc("current") & (tc("total_amount") != sc("total_amount")),
    )


def merge_insert_new(spark: SparkSession, data_dir: str, target: int = 120, source: int = 121) -> DataFrame:
    """Insert source lines of unknown keys through an insert map that leaves the key out."""
    t = _stamped_side(spark, data_dir, target)
    s = _stamped_side(spark, data_dir, source)
    insert = {c: f"s.{c}" for c in C.TRIP_COLUMNS}
    insert.update({"current": True, "effectiveDate": "s.effectiveDate", "endDate": None})
    return M.merge(t, s, ["key"], insert_values=insert)


def merge_partial_columns(spark: SparkSession, data_dir: str, target: int = 120, source: int = 121) -> DataFrame:
    """On a match overwrite ``start``; an unmatched line inserts a row with only ``end`` set."""
    t = _start_end_side(spark, data_dir, target)
    s = _start_end_side(spark, data_dir, source)
    return M.merge(t, s, ["key"], matched_set={"start": "s.start"}, insert_values={"end": "s.end"})


def merge_update_only(spark: SparkSession, data_dir: str, target: int = 120, source: int = 121) -> DataFrame:
    """Overwrite ``start`` on matched keys; source lines of unknown keys are ignored."""
    t = _start_end_side(spark, data_dir, target)
    s = _start_end_side(spark, data_dir, source)
    return M.merge(t, s, ["key"], matched_set={"start": "s.start"})


def stamp_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch made unique on its key and stamped as open table rows of that batch.

    This is the form in which a batch enters every merge: trip columns,
    ``current`` true, ``effectiveDate`` the batch number, no ``endDate``;
    NULL-key lines are kept, one row per distinct line.
    """
    lines = C.feed(spark, data_dir)
    keyed = B.batch_unique(lines.select("key", "batch_seq", "line_no", *C.TRIP_COLUMNS)).drop("line_no")
    nulls = B.null_key_lines(lines).select("key", "batch_seq", *C.TRIP_COLUMNS)
    return C.stamped(keyed.unionByName(nulls))


def merge_close_insert(spark: SparkSession, data_dir: str, target: int = 120, source: int = 121) -> DataFrame:
    """One close-changed-and-insert merge: revised rows close, unknown keys are inserted without key."""
    t = _stamped_side(spark, data_dir, target)
    s = _stamped_side(spark, data_dir, source)
    return M.close_changed_and_insert(t, s, ["key"], insert_key=False)


def merge_scd2(spark: SparkSession, data_dir: str, target: int = 120, source: int = 121) -> DataFrame:
    """One type 2 merge: a revised row closes and gains a successor; new keys open rows.

    The target is the batch stamped as a history; the source applies as an
    incremental batch (NULL-key lines set aside).
    """
    hist = _stamped_side(spark, data_dir, target, with_null_keys=False)
    src = batch_side(spark, data_dir, source, with_null_keys=False).drop("batch_seq")
    return H.apply_batch(hist, src, source, cumulative=False, columns=C.TRIP_COLUMNS)


def merge_cumulative(spark: SparkSession, data_dir: str, target: int = 120, source: int = 130) -> DataFrame:
    """One cumulative batch applied to a latest-state table: keys it lacks are deleted."""
    t = _stamped_side(spark, data_dir, target, with_null_keys=False)
    s = _stamped_side(spark, data_dir, source, with_null_keys=False)
    return M.merge_cumulative(t, s, ["key"])


# Expected results in SQL (DuckDB dialect, the tables as views by name); the tests
# compare each job with its statement.

# SQL (DuckDB) common table expressions: batches 120 (target) and 121 (source), batch-unique.
BATCH_SIDES_CTE_SQL = """
lines AS (SELECT DISTINCT key, batch_seq, line_no, tpep_dropoff_datetime, trip_distance, total_amount FROM trip_feed),
side AS (
  SELECT key, batch_seq, tpep_dropoff_datetime, trip_distance, total_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_seq, key ORDER BY line_no DESC) AS rn
    FROM lines WHERE key IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT key, batch_seq, tpep_dropoff_datetime, trip_distance, total_amount FROM lines WHERE key IS NULL),
t AS (SELECT * FROM side WHERE batch_seq = 120),
s AS (SELECT * FROM side WHERE batch_seq = 121)
"""

MERGE_CLASSIFY_SQL = """
WITH lines AS (SELECT DISTINCT key, batch_seq, line_no, total_amount FROM trip_feed WHERE key IS NOT NULL),
side AS (SELECT key, batch_seq, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_seq, key ORDER BY line_no DESC) AS rn FROM lines) WHERE rn = 1),
t AS (SELECT * FROM side WHERE batch_seq = 120),
s AS (SELECT * FROM side WHERE batch_seq = 130)
SELECT coalesce(t.key, s.key) AS key,
       CASE WHEN t.key IS NULL THEN 'source_only' WHEN s.key IS NULL THEN 'target_only'
            WHEN t.total_amount IS NOT DISTINCT FROM s.total_amount THEN 'unchanged' ELSE 'changed' END AS class,
       t.total_amount AS target_amount, s.total_amount AS source_amount
FROM t FULL OUTER JOIN s ON t.key = s.key
"""

MERGE_UPSERT_STEP_SQL = (
    "WITH"
    + BATCH_SIDES_CTE_SQL
    + """SELECT key, tpep_dropoff_datetime, trip_distance, total_amount, true AS current,
       batch_seq AS effectiveDate, CAST(NULL AS INTEGER) AS endDate
FROM t WHERE key IS NULL OR key NOT IN (SELECT key FROM s WHERE key IS NOT NULL)
UNION ALL
SELECT key, tpep_dropoff_datetime, trip_distance, total_amount, true, batch_seq, NULL FROM s"""
)

MERGE_CLOSE_CHANGED_SQL = (
    "WITH"
    + BATCH_SIDES_CTE_SQL
    + """SELECT t.key, t.tpep_dropoff_datetime, t.trip_distance, t.total_amount,
       NOT coalesce(t.total_amount <> s.total_amount, false) AS current,
       t.batch_seq AS effectiveDate,
       CASE WHEN coalesce(t.total_amount <> s.total_amount, false) THEN 121 END AS endDate
FROM t LEFT JOIN s ON t.key = s.key"""
)

MERGE_INSERT_NEW_SQL = (
    "WITH"
    + BATCH_SIDES_CTE_SQL
    + """SELECT key, tpep_dropoff_datetime, trip_distance, total_amount, true AS current,
       batch_seq AS effectiveDate, CAST(NULL AS INTEGER) AS endDate FROM t
UNION ALL
SELECT CAST(NULL AS BIGINT), s.tpep_dropoff_datetime, s.trip_distance, s.total_amount, true, s.batch_seq, NULL
FROM s WHERE s.key IS NULL OR s.key NOT IN (SELECT key FROM t WHERE key IS NOT NULL)"""
)

MERGE_UPDATE_ONLY_SQL = (
    "WITH"
    + BATCH_SIDES_CTE_SQL
    + """SELECT key, tpep_dropoff_datetime, trip_distance, total_amount,
       CASE WHEN key IN (SELECT key FROM s WHERE key IS NOT NULL) THEN 121 ELSE 120 END AS start,
       119 AS "end"
FROM t"""
)

MERGE_PARTIAL_COLUMNS_SQL = (
    "WITH"
    + BATCH_SIDES_CTE_SQL
    + """SELECT key, tpep_dropoff_datetime, trip_distance, total_amount,
       CASE WHEN key IN (SELECT key FROM s WHERE key IS NOT NULL) THEN 121 ELSE 120 END AS start,
       119 AS "end"
FROM t
UNION ALL
SELECT CAST(NULL AS BIGINT), CAST(NULL AS TIMESTAMP), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
       CAST(NULL AS INTEGER), 120
FROM s WHERE s.key IS NULL OR s.key NOT IN (SELECT key FROM t WHERE key IS NOT NULL)"""
)
