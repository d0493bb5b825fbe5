"""Jobs over the type 2 revision history of the feed.

The history is built in one pass (:func:`keyledger.operators.history.build_history`);
the analytics below derive from it, or from the annotated events behind it,
with windows over ``partitionBy(key)`` and aggregations whose results have
one row per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.functions.expressions import parse_text_flag, parse_text_int_or_null
from keyledger.operators import batches as B
from keyledger.operators import history as H
from keyledger.operators.snapshots import bounded, history_ranges, version_index
from keyledger.plans import common as C
from keyledger.sources import storage, tables
from keyledger.sources.versions import VersionedTable

ALL_TRACKED = ["tpep_dropoff_datetime", "trip_distance", "total_amount", "passenger_count", "payment_type"]


def _write_history(spark: SparkSession, name: str, history: DataFrame, quarantine: DataFrame) -> DataFrame:
    run = storage.run_folder(spark, name)
    quarantine.write.mode("errorifexists").parquet(f"{run}/quarantine")
    history.write.mode("errorifexists").parquet(f"{run}/history")
    return spark.read.parquet(f"{run}/history")


def build_history_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type 2 history of total_amount over every feed batch, written as a table.

    NULL-key lines are quarantined with their batch and line number.
    """
    quarantine = C.null_key_lines(spark, data_dir).select("batch_seq", "line_no", "key")
    return _write_history(spark, "build_history_feed", C.feed_history(spark, data_dir), quarantine)


def build_history_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type 2 history tracking five trip columns: a change in any opens a row."""
    hist = C.feed_history(spark, data_dir, tracked=ALL_TRACKED, columns=ALL_TRACKED)
    quarantine = C.null_key_lines(spark, data_dir).select("batch_seq", "line_no", "key")
    return _write_history(spark, "build_history_all_columns", hist, quarantine)


def history_as_of(spark: SparkSession, data_dir: str, t: int = 125) -> DataFrame:
    """The trips as they stood at business time ``t``: rows with ``effectiveDate <= t < endDate``."""
    return H.as_of(C.feed_history(spark, data_dir), t)


def _annotated(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.annotate_events(
        C.events(spark, data_dir), C.applied_batches(spark, data_dir, with_empty=True), ["key"], C.TRACKED
    )


def deleted_keys_by_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys each cumulative batch deletes by leaving them out, with their last amount.

    A history row closed at ``c`` whose key opens no row at ``c`` was closed
    by a deletion.
    """
    hist = C.feed_history(spark, data_dir)
    nxt = F.lead("effectiveDate").over(Window.partitionBy("key").orderBy("effectiveDate"))
    return (
        hist.withColumn("_next_eff", nxt)
        .where(F.col("endDate").isNotNull() & (F.col("_next_eff").isNull() | (F.col("_next_eff") != F.col("endDate"))))
        .select(F.col("endDate").alias("batch_seq"), "key", F.col("total_amount").alias("last_amount"))
    )


def returned_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deleted keys that a later batch brought back: when, and with the same amount or not."""
    hist = C.feed_history(spark, data_dir)
    w = Window.partitionBy("key").orderBy("effectiveDate")
    j = hist.select(
        "key",
        "endDate",
        "total_amount",
        F.lead("effectiveDate").over(w).alias("_next_eff"),
        F.lead("total_amount").over(w).alias("_next_amount"),
    )
    return j.where(
        F.col("endDate").isNotNull() & F.col("_next_eff").isNotNull() & (F.col("_next_eff") > F.col("endDate"))
    ).select(
        "key",
        F.col("endDate").alias("deleted_at"),
        F.col("_next_eff").alias("returned_at"),
        F.col("total_amount").eqNullSafe(F.col("_next_amount")).alias("same_amount"),
    )


def amount_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revision of a trip's amount: old and new value and the batch that made it."""
    hist = C.feed_history(spark, data_dir)
    w = Window.partitionBy("key").orderBy("effectiveDate")
    j = hist.select(
        "key",
        "effectiveDate",
        "total_amount",
        F.lag("endDate").over(w).alias("_prev_end"),
        F.lag("total_amount").over(w).alias("_prev_amount"),
    )
    return j.where(F.col("_prev_end") == F.col("effectiveDate")).select(
        "key",
        F.col("effectiveDate").alias("batch_seq"),
        F.col("_prev_amount").alias("old_amount"),
        F.col("total_amount").alias("new_amount"),
    )


def key_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: number of history rows, first and last effective batch, whether still open."""
    return (
        C.feed_history(spark, data_dir)
        .groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("effectiveDate").alias("first_batch"),
            F.max("effectiveDate").alias("last_batch"),
            F.max(F.col("endDate").isNull()).alias("is_open"),
        )
    )


def _per_batch(batch_list: DataFrame, counts: DataFrame, cols: list[str]) -> DataFrame:
    """Counts per batch with zeros for batches where nothing happened."""
    out = batch_list.select("batch_seq").join(counts, "batch_seq", "left")
    return out.select("batch_seq", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def _event_class() -> F.Column:
    """What a batch-unique line does to the history: new key, return, revision or resend."""
    returned = F.col("_prev_seq").isNotNull() & (F.col("_prev_next_cum") < F.col("batch_seq"))
    return (
        F.when(F.col("_prev_seq").isNull(), "new_keys")
        .when(returned, "returned")
        .when(~F.col("_prev_total_amount").eqNullSafe(F.col("total_amount")), "changed")
        .otherwise("unchanged")
    )


def _per_batch_tally(ev: DataFrame, items: list[F.Column], names: list[str]) -> DataFrame:
    """Sum named per-event contributions by batch in one aggregation.

    Each item is a struct ``(b, name, n)``; events contribute to several
    batches (the batch of the line, the batch that deletes it), so the items
    are exploded first and summed by ``(b, name)`` with a map-side combine.
    """
    return (
        ev.select(F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("_t"))
        .groupBy(F.col("_t.b").alias("batch_seq"))
        .agg(*[F.sum(F.when(F.col("_t.name") == n, F.col("_t.n"))).alias(n) for n in names])
    )


def _item(batch: F.Column, name: str, n: int = 1, when: F.Column | None = None) -> F.Column:
    """One contribution ``n`` to counter ``name`` of batch ``batch`` (NULL when ``when`` fails)."""
    value = F.struct(batch.cast("int").alias("b"), F.lit(name).alias("name"), F.lit(n).cast("long").alias("n"))
    return value if when is None else F.when(when, value)


def batch_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: new keys, returns, revisions, unchanged resends, and deletions it made."""
    ev = _annotated(spark, data_dir)
    cls = _event_class()
    kinds = ["new_keys", "returned", "changed", "unchanged"]
    items = [_item(F.col("batch_seq"), k, when=cls == k) for k in kinds]
    items.append(_item(F.col("_deleted_at"), "deleted", when=F.col("_deleted_at").isNotNull()))
    tally = _per_batch_tally(ev, items, [*kinds, "deleted"])
    return _per_batch(C.applied_batches(spark, data_dir, with_empty=True), tally, [*kinds, "deleted"])


def state_counts_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each batch: rows of the upsert table, the type 1 table, and the type 2 history.

    All counts come from one window pass over the batch-unique lines.  A
    line of a new key adds an upsert row; a line makes its key present in
    the type 1 table until its next line or its deletion; a history row
    opens at every new, returned or revised line and closes at a revision or
    a deletion.  Per-batch changes are summed in one aggregation and turned
    into running totals over the batch list (one row per batch).
    """
    ev = _annotated(spark, data_dir)
    cls = _event_class()
    leaves = F.coalesce(F.col("_deleted_at"), F.col("_next_seq"))
    items = [
        _item(F.col("batch_seq"), "d_up", when=cls == "new_keys"),
        _item(F.col("batch_seq"), "d_t1"),
        _item(leaves, "d_t1", -1, when=leaves.isNotNull()),
        _item(F.col("batch_seq"), "d_hist", when=cls != "unchanged"),
        _item(F.col("batch_seq"), "d_closed", when=cls == "changed"),
        _item(F.col("_deleted_at"), "d_closed", when=F.col("_deleted_at").isNotNull()),
    ]
    cols = ["d_up", "d_t1", "d_hist", "d_closed"]
    per = _per_batch(C.applied_batches(spark, data_dir, with_empty=True), _per_batch_tally(ev, items, cols), cols)
    upto = Window.orderBy("batch_seq").rowsBetween(Window.unboundedPreceding, 0)
    return per.select(
        "batch_seq",
        F.sum("d_up").over(upto).cast("long").alias("upsert_rows"),
        F.sum("d_t1").over(upto).cast("long").alias("type1_rows"),
        F.sum("d_hist").over(upto).cast("long").alias("history_rows"),
        (F.sum("d_hist").over(upto) - F.sum("d_closed").over(upto)).cast("long").alias("open_rows"),
    )


def cumulative_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cumulative batch but the first against the type 1 state built before it.

    A key's line in cumulative batch ``c`` is shared with the state when the
    key's previous line was not deleted before ``c``; otherwise it is
    unannounced.  State keys missing from ``c`` are the keys ``c`` deletes.
    Counted in one aggregation over the annotated lines.
    """
    ev = _annotated(spark, data_dir)
    batches = C.applied_batches(spark, data_dir, with_empty=True)
    cums = batches.where("cumulative").select("batch_seq")
    first_cum = cums.agg(F.min("batch_seq")).first()[0]
    at_cum = ev.join(bounded(cums.withColumn("_cum", F.lit(True))), "batch_seq", "left")
    is_cum = F.col("_cum").isNotNull()
    shared = F.col("_prev_seq").isNotNull() & (F.col("_prev_next_cum") == F.col("batch_seq"))
    same = F.col("_prev_total_amount").eqNullSafe(F.col("total_amount"))
    items = [
        _item(F.col("batch_seq"), "batch_keys", when=is_cum),
        _item(F.col("batch_seq"), "unannounced", when=is_cum & ~shared),
        _item(F.col("batch_seq"), "changed", when=is_cum & shared & ~same),
        _item(F.col("batch_seq"), "unchanged", when=is_cum & shared & same),
        _item(F.col("_deleted_at"), "missing", when=F.col("_deleted_at").isNotNull()),
    ]
    cols = ["batch_keys", "unannounced", "changed", "unchanged", "missing"]
    out = _per_batch(
        cums.where(F.col("batch_seq") > F.lit(first_cum)) if first_cum is not None else cums,
        _per_batch_tally(at_cum, items, cols),
        cols,
    )
    return out.select(
        "batch_seq",
        (F.col("changed") + F.col("unchanged") + F.col("missing")).alias("state_keys"),
        "batch_keys",
        "missing",
        "unannounced",
        "changed",
        "unchanged",
    )


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest deliveries of batches that have lines, in delivery order."""
    manifest = tables.read_manifest(spark, data_dir)
    present = C.feed(spark, data_dir).select("batch_seq").distinct()
    kinds = tables.batch_kinds(manifest).select("batch_seq", "cumulative")
    return manifest.join(present, "batch_seq", "left_semi").join(kinds, "batch_seq").select(
        "batch_seq", "delivered_at", "cumulative"
    )


def history_skip_late_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """History built from batches in delivery order, refusing any batch not after those applied.

    The refusal rule reads only the manifest (one row per delivery): a
    delivery is refused when an earlier delivery already carried a batch
    with an equal or higher number.  Refused deliveries are reported; the
    accepted batches build the history in one pass, and one version per
    accepted batch is written in a single job.
    """
    run = storage.run_folder(spark, "history_skip_late")
    deliveries = _deliveries(spark, data_dir)
    before = Window.orderBy("delivered_at", "batch_seq").rowsBetween(Window.unboundedPreceding, -1)
    judged = deliveries.withColumn("_seen_max", F.max("batch_seq").over(before)).withColumn(
        "refused", F.coalesce(F.col("batch_seq") <= F.col("_seen_max"), F.lit(False))
    )
    judged.write.mode("errorifexists").parquet(f"{run}/deliveries")
    judged = spark.read.parquet(f"{run}/deliveries")
    judged.where("refused").select("batch_seq", "delivered_at").write.mode("errorifexists").parquet(f"{run}/refused")
    accepted = judged.where(~F.col("refused")).select("batch_seq", "cumulative")

    # Shuffled by batch, all lines of a cumulative batch would meet in one task.
    ev = C.events(spark, data_dir).join(bounded(accepted.select("batch_seq")), "batch_seq", "left_semi")
    hist = H.build_history(ev, accepted, ["key"], C.TRACKED, C.TRIP_COLUMNS)
    versions = version_index(accepted.select("batch_seq"), ["batch_seq"])
    plan = [(r["version"], "create" if r["version"] == 0 else "merge", r["batch_seq"]) for r in versions.orderBy("version").collect()]
    table = VersionedTable(spark, f"{run}/history")
    table.create_ranged(history_ranges(hist, versions), plan)
    return table.read().select(*C.TABLE_COLUMNS)


def normalize_legacy(legacy: DataFrame) -> DataFrame:
    """Legacy history in proper types: boolean ``current``, integer or NULL ``endDate``."""
    return legacy.select(
        "key",
        *C.TRIP_COLUMNS,
        parse_text_flag(F.col("current")).alias("current"),
        F.col("effectiveDate").cast("int").alias("effectiveDate"),
        parse_text_int_or_null(F.col("endDate")).alias("endDate"),
    )


def legacy_history_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy history in proper types; rows stored without a key are quarantined."""
    run = storage.run_folder(spark, "legacy_normalize")
    norm = normalize_legacy(tables.read_table(spark, data_dir, "trip_history"))
    norm.where(F.col("key").isNull()).write.mode("errorifexists").parquet(f"{run}/quarantine")
    norm.where(F.col("key").isNotNull()).write.mode("errorifexists").parquet(f"{run}/history")
    return spark.read.parquet(f"{run}/history")


def history_invariant_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose legacy history breaks a type 2 rule, one row per key and rule.

    Rules: at most one open row; open rows have no end; closed rows have an
    end; ranges are not empty; ranges of one key do not intersect; every key
    has an open row.  Checked per key with one window pass.
    """
    hist = normalize_legacy(tables.read_table(spark, data_dir, "trip_history")).where(F.col("key").isNotNull())
    big = F.lit(2**31 - 1)
    end = F.coalesce(F.col("endDate"), big)
    nonempty = end > F.col("effectiveDate")
    w_key = Window.partitionBy("key")
    w_ord = Window.partitionBy("key").orderBy("effectiveDate", end).rowsBetween(Window.unboundedPreceding, -1)
    prior_end = F.max(F.when(nonempty, end)).over(w_ord)
    flagged = hist.select(
        "key",
        F.sum(F.col("current").cast("int")).over(w_key).alias("_open"),
        (F.col("current") & F.col("endDate").isNotNull()).alias("_open_end"),
        (~F.col("current") & F.col("endDate").isNull()).alias("_closed_no_end"),
        (F.col("endDate").isNotNull() & (F.col("endDate") <= F.col("effectiveDate"))).alias("_empty"),
        (nonempty & (prior_end > F.col("effectiveDate"))).alias("_overlap"),
    )
    per_key = flagged.groupBy("key").agg(
        F.max("_open").alias("_open"),
        F.max("_open_end").alias("open_with_end"),
        F.max("_closed_no_end").alias("closed_without_end"),
        F.max("_empty").alias("empty_range"),
        F.max(F.coalesce("_overlap", F.lit(False))).alias("overlap"),
    )
    names = F.array(
        F.when(F.col("_open") >= 2, F.lit("several_open")),
        F.when(F.col("open_with_end"), F.lit("open_with_end")),
        F.when(F.col("closed_without_end"), F.lit("closed_without_end")),
        F.when(F.col("empty_range"), F.lit("empty_range")),
        F.when(F.col("overlap"), F.lit("overlap")),
        F.when(F.col("_open") == 0, F.lit("no_open_row")),
    )
    return per_key.select("key", F.explode(F.filter(names, lambda x: x.isNotNull())).alias("violation"))


def extend_legacy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy history, normalized and continued with every feed batch, as one history.

    Version 0 of the stored table is the normalized legacy history, version 1
    its continuation; the legacy source table is only read.
    """
    run = storage.run_folder(spark, "extend_legacy")
    table = VersionedTable(spark, f"{run}/history")
    legacy = normalize_legacy(tables.read_table(spark, data_dir, "trip_history"))
    table.create(legacy, operation="normalize")
    cont = H.continue_history(
        table.read(),
        C.events(spark, data_dir),
        C.applied_batches(spark, data_dir, with_empty=True),
        ["key"],
        C.TRACKED,
        C.TRIP_COLUMNS,
    )
    last = C.applied_batches(spark, data_dir).agg(F.max("batch_seq")).first()[0]
    table.commit(cont.select(*C.TABLE_COLUMNS), operation="extend", batch_seq=last)
    return table.read()


def legacy_vs_first_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy open rows against the feed's first cumulative batch, key by key."""
    legacy = normalize_legacy(tables.read_table(spark, data_dir, "trip_history"))
    open_rows = legacy.where(F.col("key").isNotNull() & F.col("current"))
    legacy_side = B.keep_one(
        open_rows.select("key", "effectiveDate", "total_amount"), ["key"], ["effectiveDate"], keep="last"
    ).select("key", F.col("total_amount").alias("legacy_amount"), F.lit(True).alias("_l"))
    first_cum = C.applied_batches(spark, data_dir).where("cumulative").agg(F.min("batch_seq")).first()[0]
    feed_side = (
        C.events(spark, data_dir)
        .where(F.col("batch_seq") == F.lit(first_cum))
        .select("key", F.col("total_amount").alias("feed_amount"), F.lit(True).alias("_f"))
    )
    j = legacy_side.join(feed_side, "key", "full")
    cls = (
        F.when(F.col("_f").isNull(), "legacy_only")
        .when(F.col("_l").isNull(), "feed_only")
        .when(F.col("legacy_amount").eqNullSafe(F.col("feed_amount")), "unchanged")
        .otherwise("changed")
    )
    return j.select("key", cls.alias("class"), "legacy_amount", "feed_amount")


# Expected results in SQL (DuckDB dialect, the tables as views by name); the tests
# compare each job with its statement.

# SQL (DuckDB) for the type 2 history of the feed, as common table expressions.
FEED_HISTORY_CTE_SQL = C.FEED_EVENTS_CTE_SQL + """,
nc AS (
  SELECT b.batch_seq,
         (SELECT min(c.batch_seq) FROM batches c WHERE c.cum AND c.batch_seq > b.batch_seq) AS next_cum
  FROM batches b),
ev2 AS (
  SELECT e.*, n.next_cum, lead(e.batch_seq) OVER (PARTITION BY e.key ORDER BY e.batch_seq) AS nxt
  FROM ev e JOIN nc n USING (batch_seq)),
allev AS (
  SELECT key, batch_seq AS s, false AS del, tpep_dropoff_datetime, trip_distance, total_amount FROM ev2
  UNION ALL
  SELECT key, next_cum, true, NULL, NULL, NULL FROM ev2
  WHERE next_cum IS NOT NULL AND (nxt IS NULL OR next_cum < nxt)),
marked AS (
  SELECT *, lag(del) OVER w AS pdel, lag(total_amount) OVER w AS pamt, lag(s) OVER w AS ps
  FROM allev WINDOW w AS (PARTITION BY key ORDER BY s)),
kept AS (
  SELECT *, lead(s) OVER (PARTITION BY key ORDER BY s) AS e FROM marked
  WHERE ps IS NULL OR del OR pdel OR total_amount IS DISTINCT FROM pamt),
history AS (
  SELECT key, tpep_dropoff_datetime, trip_distance, total_amount, e IS NULL AS current,
         CAST(s AS INTEGER) AS effectiveDate, CAST(e AS INTEGER) AS endDate
  FROM kept WHERE NOT del)
"""

BUILD_HISTORY_FEED_SQL = "WITH" + FEED_HISTORY_CTE_SQL + "SELECT * FROM history"

HISTORY_AS_OF_SQL = (
    "WITH" + FEED_HISTORY_CTE_SQL + "SELECT * FROM history WHERE effectiveDate <= 125 AND (endDate IS NULL OR endDate > 125)"
)

KEY_VERSION_COUNTS_SQL = (
    "WITH"
    + FEED_HISTORY_CTE_SQL
    + """SELECT key, count(*) AS versions, min(effectiveDate) AS first_batch, max(effectiveDate) AS last_batch,
       bool_or(endDate IS NULL) AS is_open FROM history GROUP BY key"""
)

DELETED_KEYS_BY_CUMULATIVE_SQL = (
    "WITH"
    + FEED_HISTORY_CTE_SQL
    + """SELECT h.endDate AS batch_seq, h.key, h.total_amount AS last_amount FROM history h
WHERE h.endDate IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM history n WHERE n.key = h.key AND n.effectiveDate = h.endDate)"""
)

AMOUNT_CHANGE_AUDIT_SQL = (
    "WITH"
    + FEED_HISTORY_CTE_SQL
    + """SELECT n.key, n.effectiveDate AS batch_seq, o.total_amount AS old_amount, n.total_amount AS new_amount
FROM history n JOIN history o ON o.key = n.key AND o.endDate = n.effectiveDate"""
)

LEGACY_HISTORY_NORMALIZE_SQL = """
SELECT key, tpep_dropoff_datetime, trip_distance, total_amount,
       coalesce(lower(trim("current")) = 'true', false) AS "current",
       effectiveDate,
       CASE WHEN endDate IS NULL OR lower(trim(endDate)) = 'null' THEN NULL ELSE CAST(trim(endDate) AS INTEGER) END AS endDate
FROM trip_history WHERE key IS NOT NULL
"""

LEGACY_VS_FIRST_CUMULATIVE_SQL = (
    "WITH"
    + C.FEED_EVENTS_CTE_SQL
    + """,
legacy AS (
  SELECT key, arg_max(total_amount, effectiveDate) AS legacy_amount FROM (
    SELECT * FROM trip_history WHERE key IS NOT NULL AND lower(trim("current")) = 'true'
    QUALIFY effectiveDate = max(effectiveDate) OVER (PARTITION BY key)
    ORDER BY total_amount DESC NULLS LAST) GROUP BY key),
feed AS (SELECT key, total_amount AS feed_amount FROM ev WHERE batch_seq = (SELECT min(batch_seq) FROM batches WHERE cum))
SELECT coalesce(l.key, f.key) AS key,
       CASE WHEN f.key IS NULL THEN 'legacy_only' WHEN l.key IS NULL THEN 'feed_only'
            WHEN l.legacy_amount IS NOT DISTINCT FROM f.feed_amount THEN 'unchanged' ELSE 'changed' END AS class,
       l.legacy_amount, f.feed_amount
FROM legacy l FULL OUTER JOIN feed f ON l.key = f.key"""
)
