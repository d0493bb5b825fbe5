"""Replays of the feed into versioned tables, and reads of their versions.

A replay applies batches in order and stores the table after each one.
Rather than one join-and-write job per batch, each replay computes every
row's validity (the versions in which it exists, and from which version it
shows as closed) with one window pass over the batch-unique events, and
writes all versions in one partitioned job (:mod:`keyledger.operators.snapshots`).
The tests check these closed forms against batch-by-batch folds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.operators import history as H
from keyledger.operators.numbering import with_position
from keyledger.operators.snapshots import bounded, history_ranges, version_index
from keyledger.plans import common as C
from keyledger.plans.revisions import _deliveries
from keyledger.sources import storage
from keyledger.sources.local import local_table
from keyledger.sources.versions import VersionedTable


def _batch_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``batch_seq, version, cumulative``: version n is written after the n-th batch."""
    return version_index(C.applied_batches(spark, data_dir), ["batch_seq"])


def _plan(versions: DataFrame, first_op: str = "create", op: str = "merge") -> list:
    rows = versions.orderBy("version").select("version", "batch_seq").collect()
    return [(r["version"], first_op if r["version"] == 0 else op, r["batch_seq"]) for r in rows]


def upsert_ranges(events: DataFrame, nulls: DataFrame, app: str = "version") -> DataFrame:
    """Every version of an upsert table as row ranges (last write wins, nothing deleted).

    ``events``: keyed rows tagged with the version ``app`` that applies them;
    ``nulls``: NULL-key rows, likewise tagged.  A keyed row lives from its
    version until the next version that rewrites its key; a NULL-key row
    never matches, so it lives to the end.
    """
    nxt = F.lead(app).over(Window.partitionBy("key").orderBy(app))
    keyed = events.withColumn("_from", F.col(app)).withColumn("_to", nxt)
    loose = nulls.withColumn("_from", F.col(app)).withColumn("_to", F.lit(None).cast("int"))
    return keyed.unionByName(loose).drop(app)


def replay_upsert(spark: SparkSession, data_dir: str, root: str) -> VersionedTable:
    """Upsert every batch in order into a table at ``root``; version n after the n-th batch."""
    versions = _batch_versions(spark, data_dir)
    vmap = bounded(versions.select("batch_seq", "version"))
    ev = C.events(spark, data_dir).join(vmap, "batch_seq")
    nulls = C.null_key_lines(spark, data_dir).select("key", "batch_seq", *C.TRIP_COLUMNS).join(vmap, "batch_seq")
    rows = upsert_ranges(ev, nulls)
    table = VersionedTable(spark, root)
    table.create_ranged(C.stamped(rows, extra=("_from", "_to")), _plan(versions))
    return table


def replay_upsert_latest(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Latest-state table after upserting every batch in order; one stored version per batch.

    The table at ``path`` (default: a new folder) is replaced, with all its versions.
    """
    return replay_upsert(spark, data_dir, path or f"{storage.run_folder(spark, 'replay_upsert')}/state").read()


def upsert_batches(spark: SparkSession, data_dir: str, path: str, first: int, last: int, create: bool = False) -> VersionedTable:
    """Upsert batches ``first`` to ``last`` into the table at ``path``, one version each, in one pass.

    ``create`` starts a new table, which replaces what is at the path.
    Otherwise the table is continued from its newest version; ``first`` must
    come after the batches it has.  A batch without lines gives a version that
    equals the one before.
    """
    wanted = F.col("batch_seq").between(first, last)
    nulls = C.null_key_lines(spark, data_dir).where(wanted).select("key", "batch_seq", *C.TRIP_COLUMNS)
    table = VersionedTable(spark, path)
    append_upserts(table, C.events(spark, data_dir).where(wanted), nulls, range(first, last + 1), create)
    return table


def append_upserts(
    table: VersionedTable, events: DataFrame, nulls: DataFrame, batches: Sequence[int], create: bool = False
) -> None:
    """Upsert ``events`` and ``nulls`` (key, batch_seq, trip columns) batch by batch, written in one pass.

    ``events`` hold one row per key and batch, ``nulls`` the rows without a
    key.  They come apart, since a union would move events again that already
    lie together by key.  Each of ``batches``, in ascending order, gives a version.
    """
    number = 0 if create else table.latest_version() + 1
    if not create and min(batches) <= max(table.applied_batches(), default=min(batches) - 1):
        raise H.LateBatchError(f"batch {min(batches)} is not after the batches that {table.root} has")
    versions = [(b, number + i) for i, b in enumerate(batches)]
    places = bounded(local_table(table.spark, versions, [("batch_seq", "INT"), ("version", "INT")]))
    ev, loose = events.join(places, "batch_seq"), nulls.join(places, "batch_seq")
    rows = C.stamped(upsert_ranges(ev, loose), extra=("_from", "_to"))
    if not create:
        # An earlier row lasts until its key comes again; a NULL key never does.
        nth = F.row_number().over(Window.partitionBy("key").orderBy("version"))
        again = ev.select("key", F.col("version").alias("_to"), nth.alias("_nth")).where("_nth = 1").drop("_nth")
        kept = table.read().select(*C.TABLE_COLUMNS, F.lit(number).alias("_from")).join(again, "key", "left")
        rows = rows.unionByName(kept.where(F.col("_to").isNull() | (F.col("_to") > number)))
    plan = [(v, "merge" if v else "create", b) for b, v in versions]
    (table.create_ranged if create else table.append_ranged)(rows, plan)


#: Rows for each task that puts the rows of all versions in order.
ROWS_PER_TASK = 500_000


def versions_by_key(table: VersionedTable) -> DataFrame:
    """Every stored version sorted by key, then trip columns and batch: version, row_pos from 1, the row.

    A row that lasts over many versions is moved once, to its place among the
    keys, and repeated there, so no task has to sort a whole version.  Any one
    version's rows come out in their order.
    """
    order = ["key", *C.TRIP_COLUMNS, "effectiveDate"]
    tasks = math.ceil(table.log().agg(F.sum("row_count")).first()[0] / ROWS_PER_TASK)
    rows = table.read_versions(order=order, partitions=max(tasks, 1))
    placed = with_position(rows, order, name="row_pos", start=1, within=["version"], placed=True)
    return placed.select("version", "row_pos", *C.TABLE_COLUMNS)


def resume_table_at_path(
    spark: SparkSession, data_dir: str, path: str | None = None, first: int = 100, resumed: int = 120, last: int = 139
) -> DataFrame:
    """Create a table at ``path``, continue it in a second run that knows the path alone, read all versions by key.

    The table stays at ``path`` (default: a new folder) for later runs.
    """
    path = path or f"{storage.run_folder(spark, 'resume_table')}/state"
    upsert_batches(spark, data_dir, path, first, resumed - 1, create=True)
    upsert_batches(spark, data_dir, path, resumed, last)
    return versions_by_key(VersionedTable(spark, path))


def compare_merge_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip by trip, what the close-and-insert table lost against the upsert table.

    Both replays run over the same batches.  A revised row closes without a
    successor in the former, and a trip that the first batch lacks is inserted
    without its key.
    """
    upserted = replay_upsert_latest(spark, data_dir).where("key is not null")
    history = _replay_close_insert(spark, data_dir, keep_key=False, name="close_insert_compared").where("key is not null")
    rows = history.select("key", F.col("total_amount").alias("history_amount"), F.col("endDate").alias("closed_at"), F.lit(True).alias("_held"))
    outcome = (
        F.when(F.col("_held").isNull(), "key_lost")
        .when(F.col("closed_at").isNotNull(), "closed")
        .when(F.col("upsert_amount").eqNullSafe(F.col("history_amount")), "same")
        .otherwise("stale")
    )
    both = upserted.select("key", F.col("total_amount").alias("upsert_amount")).join(rows, "key", "left")
    return both.select("key", outcome.alias("outcome"), "upsert_amount", "history_amount", "closed_at")


def table_read_version(spark: SparkSession, data_dir: str, version: int = 10) -> DataFrame:
    """The upsert table as it stood at an earlier stored version."""
    table = replay_upsert(spark, data_dir, f"{storage.run_folder(spark, 'read_version')}/state")
    return table.read(version)


def table_read_versions(spark: SparkSession, data_dir: str, below: int = 3) -> DataFrame:
    """Every stored version under ``below``, tagged with its number, in one scan."""
    table = replay_upsert(spark, data_dir, f"{storage.run_folder(spark, 'read_versions')}/state")
    return table.read_versions(below)


def restore_table_version(spark: SparkSession, data_dir: str, version: int = 10) -> DataFrame:
    """Roll the upsert table back to ``version`` by writing it as the newest version."""
    table = replay_upsert(spark, data_dir, f"{storage.run_folder(spark, 'restore_version')}/state")
    table.restore(version)
    return table.read()


def table_version_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored versions of the upsert table: batch, operation and row count of each."""
    table = replay_upsert(spark, data_dir, f"{storage.run_folder(spark, 'version_log')}/state")
    return table.log().select("version", "batch_seq", "operation", "row_count")


def sync_ranges(ev: DataFrame, batches: DataFrame, versions: DataFrame) -> DataFrame:
    """Every version of the type 1 table with deletions, as row ranges.

    A key's row from batch ``a`` lives until the key's next line or until a
    cumulative batch that lacks it, whichever comes first.
    """
    ann = H.annotate_events(ev, batches, ["key"], [])
    vmap = bounded(versions.select("batch_seq", "version"))
    leaves = F.coalesce(F.col("_deleted_at"), F.col("_next_seq"))
    ends = vmap.select(F.col("batch_seq").alias("_leave"), F.col("version").alias("_to"))
    rows = (
        ann.withColumn("_leave", leaves)
        .join(vmap, "batch_seq")
        .join(ends, "_leave", "left")
        .withColumn("_from", F.col("version"))
    )
    return C.stamped(rows, extra=("_from", "_to"))


def sync_latest(spark: SparkSession, data_dir: str, root: str) -> VersionedTable:
    """Type 1 replay with deletions at ``root``: one version per batch, NULL keys quarantined.

    A batch delivered without lines has a version too: a cumulative one
    empties the table, an incremental one leaves it as it was.
    """
    C.null_key_lines(spark, data_dir).write.mode("errorifexists").parquet(f"{root}/_quarantine")
    batches = C.applied_batches(spark, data_dir, with_empty=True)
    versions = version_index(batches, ["batch_seq"])
    rows = sync_ranges(C.events(spark, data_dir), batches, versions)
    table = VersionedTable(spark, root)
    table.create_ranged(rows, _plan(versions))
    return table


def sync_latest_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-state table that upserts increments and drops keys a cumulative batch lacks."""
    return sync_latest(spark, data_dir, f"{storage.run_folder(spark, 'sync_latest')}/state").read()


def version_diff(spark: SparkSession, data_dir: str, old: int = 29, new: int = 30) -> DataFrame:
    """Keys inserted, deleted or updated between two stored versions of the type 1 table."""
    table = sync_latest(spark, data_dir, f"{storage.run_folder(spark, 'version_diff')}/state")
    a = table.read(old).select("key", *[F.col(c).alias(f"_o_{c}") for c in C.TRIP_COLUMNS], F.lit(True).alias("_o"))
    b = table.read(new).select("key", *[F.col(c).alias(f"_n_{c}") for c in C.TRIP_COLUMNS], F.lit(True).alias("_n"))
    j = a.join(b, "key", "full")
    differs = F.lit(False)
    for c in C.TRIP_COLUMNS:
        differs = differs | ~F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}"))
    change = F.when(F.col("_o").isNull(), "insert").when(F.col("_n").isNull(), "delete").when(differs, "update")
    return j.select(
        "key",
        change.alias("change"),
        F.col("_o_total_amount").alias("old_amount"),
        F.col("_n_total_amount").alias("new_amount"),
    ).where(F.col("change").isNotNull())


def _close_insert_ranges(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Version ranges of a close-and-insert table from rows with ``batch_seq`` and ``_close`` batches."""
    hist = rows.select(
        "key",
        *C.TRIP_COLUMNS,
        F.col("_close").isNull().alias("current"),
        F.col("batch_seq").cast("int").alias("effectiveDate"),
        F.col("_close").cast("int").alias("endDate"),
    )
    return history_ranges(hist, versions)


def close_insert_rows(ev: DataFrame, nulls: DataFrame, first_batch: int, keep_key: bool) -> DataFrame:
    """Final rows of the close-changed-and-insert replay, in closed form.

    A key's row is opened by its first line (``keep_key``) or, when inserts
    drop the key, only by a line of the seed batch; it closes at the first
    later line whose amount differs with both amounts non-null, and is never
    reopened.  Every other line is inserted again with a NULL key, and so is
    every NULL-key line.  Output: key, trip columns, ``batch_seq`` (opening
    batch), ``_close`` (closing batch or NULL).
    """
    w = Window.partitionBy("key").orderBy("batch_seq")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first_seq = F.first("batch_seq").over(whole)
    first_amt = F.first("total_amount").over(whole)
    ann = ev.select("*", first_seq.alias("_f"), first_amt.alias("_fa"))
    owner = F.col("_f") == F.lit(first_batch) if not keep_key else F.lit(True)
    revises = (F.col("batch_seq") > F.col("_f")) & (F.col("total_amount") != F.col("_fa"))
    ann = ann.withColumn("_owner", owner).withColumn(
        "_close", F.min(F.when(revises, F.col("batch_seq"))).over(Window.partitionBy("key"))
    )
    opened = ann.where(F.col("_owner") & (F.col("batch_seq") == F.col("_f"))).select(
        "key", *C.TRIP_COLUMNS, "batch_seq", "_close"
    )
    reinserted = ann.where(~F.col("_owner")).select(
        F.lit(None).cast("long").alias("key"), *C.TRIP_COLUMNS, "batch_seq", F.lit(None).cast("int").alias("_close")
    )
    loose = nulls.select(
        F.lit(None).cast("long").alias("key"), *C.TRIP_COLUMNS, "batch_seq", F.lit(None).cast("int").alias("_close")
    )
    return opened.unionByName(reinserted).unionByName(loose)


def _replay_close_insert(
    spark: SparkSession, data_dir: str, keep_key: bool, name: str, path: str | None = None
) -> DataFrame:
    versions = _batch_versions(spark, data_dir)
    first_batch = versions.where(F.col("version") == 0).first()["batch_seq"]
    rows = close_insert_rows(
        C.events(spark, data_dir),
        C.null_key_lines(spark, data_dir).select("key", "batch_seq", *C.TRIP_COLUMNS),
        first_batch,
        keep_key,
    )
    table = VersionedTable(spark, path or f"{storage.run_folder(spark, name)}/history")
    table.create_ranged(_close_insert_ranges(rows, versions), _plan(versions))
    return table.read()


def replay_close_insert_as_written(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Close-changed-and-insert replay exactly as first written: inserted rows lose their key."""
    return _replay_close_insert(spark, data_dir, keep_key=False, name="close_insert_as_written", path=path)


def replay_close_insert_keyed(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Close-changed-and-insert replay with inserted rows keeping their key."""
    return _replay_close_insert(spark, data_dir, keep_key=True, name="close_insert_keyed", path=path)


def replay_upsert_delivery_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts applied in delivery order: a late older batch overwrites newer values.

    Every delivery of a batch with lines is one application and one version;
    a batch delivered twice is applied twice.
    """
    apps = version_index(_deliveries(spark, data_dir), ["delivered_at", "batch_seq"])
    app_map = bounded(apps.select("batch_seq", "version"))
    ev = C.events(spark, data_dir).join(app_map, "batch_seq")
    nulls = C.null_key_lines(spark, data_dir).select("key", "batch_seq", *C.TRIP_COLUMNS).join(app_map, "batch_seq")
    rows = upsert_ranges(ev, nulls)
    table = VersionedTable(spark, f"{storage.run_folder(spark, 'upsert_delivery_order')}/state")
    table.create_ranged(C.stamped(rows, extra=("_from", "_to")), _plan(apps, op="upsert"))
    return table.read()



def table_create_or_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a table that holds the last batch by the first batch, as a fresh start does.

    Lines without a key are rows of the table like any other.  The second
    create starts a new generation: the table's versions are only the new
    one, while the first write's files stay untouched.
    """
    first, last = C.applied_batches(spark, data_dir).agg(F.min("batch_seq"), F.max("batch_seq")).first()
    nulls = C.null_key_lines(spark, data_dir).select("key", "batch_seq", *C.TRIP_COLUMNS)
    rows = C.events(spark, data_dir).unionByName(nulls)
    table = VersionedTable(spark, f"{storage.run_folder(spark, 'create_or_replace')}/state")
    for batch in (last, first):
        table.create(C.stamped(rows.where(F.col("batch_seq") == F.lit(batch))), batch_seq=batch)
    return table.read()


def table_read_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest complete version of the upsert replay's table."""
    table = replay_upsert(spark, data_dir, f"{storage.run_folder(spark, 'read_latest')}/state")
    return table.read()


# Expected results in SQL (DuckDB dialect, the tables as views by name); the tests
# compare each job with its statement.

SYNC_LATEST_CUMULATIVE_SQL = (
    "WITH"
    + C.FEED_EVENTS_CTE_SQL
    + """,
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY batch_seq DESC) AS rn FROM ev) WHERE rn = 1)
SELECT key, tpep_dropoff_datetime, trip_distance, total_amount, true AS current,
       batch_seq AS effectiveDate, CAST(NULL AS INTEGER) AS endDate
FROM latest
WHERE batch_seq >= coalesce(
  (SELECT max(batch_seq) FROM kinds WHERE cum AND batch_seq <= (SELECT max(batch_seq) FROM trip_feed)), -2147483648)"""
)

# SQL (DuckDB): the upsert table after every version, as common table expressions.
UPSERT_STATES_CTE_SQL = (
    C.FEED_EVENTS_CTE_SQL
    + """,
upto AS (SELECT v.version, b.batch_seq AS b FROM batches v JOIN batches b ON b.version <= v.version),
keyed AS (
  SELECT u.version, e.* FROM (
    SELECT u.version, e.key, max(e.batch_seq) AS last FROM ev e JOIN upto u ON e.batch_seq = u.b
    GROUP BY u.version, e.key) u
  JOIN ev e ON e.key = u.key AND e.batch_seq = u.last),
loose AS (SELECT u.version, l.* FROM lines l JOIN upto u ON l.batch_seq = u.b WHERE l.key IS NULL),
state AS (
  SELECT version, key, tpep_dropoff_datetime, trip_distance, total_amount, true AS current,
         batch_seq AS effectiveDate, CAST(NULL AS INTEGER) AS endDate FROM keyed
  UNION ALL
  SELECT version, key, tpep_dropoff_datetime, trip_distance, total_amount, true,
         batch_seq, CAST(NULL AS INTEGER) FROM loose)
"""
)

_STATE_COLS_SQL = "key, tpep_dropoff_datetime, trip_distance, total_amount, current, effectiveDate, endDate"

REPLAY_UPSERT_LATEST_SQL = (
    "WITH" + UPSERT_STATES_CTE_SQL + f"SELECT {_STATE_COLS_SQL} FROM state WHERE version = (SELECT max(version) FROM batches)"
)

TABLE_READ_VERSION_SQL = "WITH" + UPSERT_STATES_CTE_SQL + f"SELECT {_STATE_COLS_SQL} FROM state WHERE version = 10"

RESTORE_TABLE_VERSION_SQL = TABLE_READ_VERSION_SQL

TABLE_READ_VERSIONS_SQL = (
    "WITH" + UPSERT_STATES_CTE_SQL + f"SELECT CAST(version AS INTEGER) AS version, {_STATE_COLS_SQL} FROM state WHERE version < 3"
)

TABLE_VERSION_LOG_SQL = (
    "WITH"
    + UPSERT_STATES_CTE_SQL
    + """SELECT CAST(b.version AS INTEGER) AS version, b.batch_seq,
       CASE WHEN b.version = 0 THEN 'create' ELSE 'merge' END AS operation,
       (SELECT count(*) FROM state s WHERE s.version = b.version) AS row_count
FROM batches b"""
)
