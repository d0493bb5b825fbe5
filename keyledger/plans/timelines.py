"""Jobs that compare the trip tables over time: compaction, late corrections, restatements.

A report made from a table can change later for two reasons: a later batch
revised or deleted trips, or a late batch was put in its place among those
already applied.  These jobs keep both traceable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.operators import history as H
from keyledger.operators.snapshots import bounded, unbroken_runs, version_digests
from keyledger.plans import common as C
from keyledger.plans.replays import replay_upsert
from keyledger.sources import storage, tables
from keyledger.sources.local import local_table
from keyledger.sources.versions import VersionedTable


class VersionMismatchError(RuntimeError):
    """A history does not give back the stored versions that it was made from."""


def compact_versions(table: VersionedTable) -> DataFrame:
    """All versions of a latest-state table as one history of its trips.

    One row per key and unbroken run of versions that show it with the same
    trip columns; resends that change none of them start no row.  A row
    without a key is followed by its values and batch.
    """
    ranges = table.read_ranges()
    keyed = unbroken_runs(ranges.where("key is not null"), ["key"], C.TRIP_COLUMNS)
    loose = ranges.where("key is null")
    same = ["key", *C.TRIP_COLUMNS, "effectiveDate"]
    nth = F.row_number().over(Window.partitionBy(*same, "_from").orderBy("_to"))
    runs = keyed.unionByName(unbroken_runs(loose.withColumn("_nth", nth), [*same, "_nth"]).drop("_nth", "effectiveDate"))
    batch_of = bounded(table.log().select("version", "batch_seq"))
    start = batch_of.select(F.col("version").alias("_from"), F.col("batch_seq").alias("effectiveDate"))
    end = batch_of.select(F.col("version").alias("_to"), F.col("batch_seq").alias("endDate"))
    rows = runs.join(start, "_from").join(end, "_to", "left").withColumn("current", F.col("endDate").isNull())
    return rows.select(*C.TABLE_COLUMNS)


def check_compaction(table: VersionedTable, history: DataFrame) -> None:
    """Compare every stored version with the history as of its batch; raise if any differs."""
    columns = ["key", *C.TRIP_COLUMNS]
    batch_of = bounded(table.log().select("version", "batch_seq"))
    start = batch_of.select(F.col("version").alias("_from"), F.col("batch_seq").alias("effectiveDate"))
    end = batch_of.select(F.col("version").alias("_to"), F.col("batch_seq").alias("endDate"))
    # The history is valid over [effectiveDate, endDate), which are versions here.
    as_versions = history.join(start, "effectiveDate", "left").join(end, "endDate", "left")
    states = [
        {r["version"]: (r["rows"], r["digest"]) for r in version_digests(x, columns).collect()}
        for x in (table.read_ranges(), as_versions)
    ]
    now, different = [(0, 0), (0, 0)], []
    for version in table.versions():
        now = [state.get(version, before) for state, before in zip(states, now)]
        if now[0] != now[1]:
            different.append(version)
    if different:
        raise VersionMismatchError(f"the history differs from versions {different} of {table.root}")


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upsert table's stored versions rewritten as one history, checked against each of them."""
    run = storage.run_folder(spark, "history_compaction")
    table = replay_upsert(spark, data_dir, f"{run}/state")
    history = storage.materialize(compact_versions(table), f"{run}/history")
    check_compaction(table, history)
    return history


def _deliveries(spark: SparkSession, data_dir: str, with_empty: bool) -> list[tuple]:
    """Batches as first delivered: (batch_seq, delivered_at, cumulative), in delivery order.

    Batches of the manifest without lines are left out, unless ``with_empty``
    asks for those below the highest batch with lines.
    """
    manifest = tables.read_manifest(spark, data_dir)
    first = manifest.groupBy("batch_seq").agg(F.min("delivered_at").alias("delivered_at"))
    listed = C.applied_batches(spark, data_dir, with_empty=with_empty).join(first, "batch_seq")
    return [tuple(r) for r in listed.select("batch_seq", "delivered_at", "cumulative").orderBy("delivered_at", "batch_seq").collect()]


def late_changes(events: DataFrame, deliveries: list[tuple]) -> DataFrame:
    """What each late batch changes in the history of the batches delivered before it.

    A batch is late if a higher-numbered one was delivered before it.  An
    incremental one can change only the keys that it carries, so only these
    keys' histories are built, with and without it; a cumulative one can close
    any key.  Rows that only one of the two histories has are returned, with
    ``change`` removed or added.
    """
    spark = events.sparkSession
    scopes, carried = [], []
    for late, at, cumulative in deliveries:
        before = [(b, cum) for b, t, cum in deliveries if t < at]
        if any(b > late for b, _ in before):
            carried.append((late, cumulative))
            scopes += [(late, after, b, cum) for after in (False, True) for b, cum in before]
            scopes.append((late, True, late, cumulative))
    sets = local_table(spark, scopes, [("late_batch", "INT"), ("after", "BOOLEAN"), ("batch_seq", "INT"), ("cumulative", "BOOLEAN")])
    late = local_table(spark, carried, [("late_batch", "INT"), ("any_key", "BOOLEAN")])
    # Found by key, where its lines already lie together; a join would move them again.
    own = F.when(F.col("batch_seq").isin([b for b, cumulative in carried if not cumulative]), F.col("batch_seq"))
    lines = events.withColumn("_own", F.collect_set(own).over(Window.partitionBy("key")))
    scoped = lines.join(bounded(sets.drop("cumulative")), "batch_seq").join(bounded(late), "late_batch")
    touched = scoped.where("any_key or array_contains(_own, late_batch)").drop("_own", "any_key")
    rows = H.build_histories(touched, sets, ["late_batch", "after"], ["key"], C.TRACKED, C.TRIP_COLUMNS)
    times = F.sum(F.when(F.col("after"), 1).otherwise(-1))
    found = rows.groupBy("late_batch", *C.TABLE_COLUMNS).agg(times.alias("_n")).where("_n <> 0")
    return found.select("late_batch", F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change"), *C.TABLE_COLUMNS)


def late_batch_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history rows that late batches removed or added; the corrected history is written beside them."""
    run = storage.run_folder(spark, "late_batch_correction")
    C.feed_history(spark, data_dir).write.mode("errorifexists").parquet(f"{run}/history")
    changes = late_changes(C.events(spark, data_dir), _deliveries(spark, data_dir, with_empty=False))
    return storage.materialize(changes, f"{run}/changes")


def histories_as_known(events: DataFrame, deliveries: list[tuple]) -> DataFrame:
    """The history with the time over which each of its rows was known: known_from, known_to.

    The rows with ``known_from <= d < known_to`` are the history of the
    batches delivered up to ``d``.  A key's history is built anew only for the
    deliveries that can change it: those of a batch with the key, and of
    cumulative batches after its first one.
    """
    spark = events.sparkSession
    times = sorted({t for _, t, _ in deliveries})
    place = {t: i for i, t in enumerate(times)}
    listed = [(b, place[t], cum) for b, t, cum in deliveries]
    batches = local_table(spark, listed, [("batch_seq", "INT"), ("_place", "INT"), ("cumulative", "BOOLEAN")])
    # Set d holds the batches delivered at place d or before.
    sets = batches.select("batch_seq", "cumulative", F.explode(F.sequence("_place", F.lit(len(times) - 1))).alias("_known"))

    placed = events.join(bounded(batches.select("batch_seq", "_place")), "batch_seq")
    cumulative = F.array(*[F.lit(p) for _, p, cum in listed if cum]).cast("array<int>")
    own = placed.groupBy("key").agg(F.collect_set("_place").alias("_own"), F.min("_place").alias("_first"))
    later = F.filter(cumulative, lambda p: p > F.col("_first"))
    points = own.select("key", F.array_sort(F.array_union("_own", later)).alias("_at")).select("key", F.posexplode("_at").alias("_i", "_known"), "_at")
    points = points.select("key", "_known", F.get("_at", F.col("_i") + 1).alias("_next_known"))
    scoped = points.join(placed, "key").where("_place <= _known").drop("_place")
    rows = H.build_histories(scoped, sets, ["_known"], ["key"], C.TRACKED, C.TRIP_COLUMNS, extra=["_next_known"])

    runs = unbroken_runs(rows, C.TABLE_COLUMNS, first="_known", until="_next_known")
    at = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "_i int, _t timestamp")
    start = bounded(at.select(F.col("_i").alias("_known"), F.col("_t").alias("known_from")))
    end = bounded(at.select(F.col("_i").alias("_next_known"), F.col("_t").alias("known_to")))
    return runs.join(start, "_known").join(end, "_next_known", "left").select(*C.TABLE_COLUMNS, "known_from", "known_to")


def as_known(table: DataFrame, delivered_at, t: int | None = None) -> DataFrame:
    """The history as it was known at ``delivered_at``; with ``t``, its rows as of that batch."""
    at = F.lit(delivered_at)
    rows = table.where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at))).drop("known_from", "known_to")
    return rows if t is None else H.as_of(rows, t)


def history_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip history with both times: when a row was valid, and when it was known to be."""
    rows = histories_as_known(C.events(spark, data_dir), _deliveries(spark, data_dir, with_empty=True))
    return storage.materialize(rows, f"{storage.run_folder(spark, 'history_as_known')}/history")


#: Amounts are added up and taken back in this type, exactly, whatever their order.
EXACT_AMOUNT = "decimal(38,18)"


def revenue_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per trip date, as the latest-state table showed them after every batch.

    A line counts for its date from its batch until the key's next line or its
    deletion.  Each batch's additions and withdrawals are summed per date, and
    running totals of these give the figures; a date's figures are repeated
    for the batches that do not touch it.
    """
    batches = C.applied_batches(spark, data_dir, with_empty=True)
    numbers = [r[0] for r in batches.select("batch_seq").orderBy("batch_seq").collect()]
    lines = H.annotate_events(C.events(spark, data_dir), batches, ["key"], [])
    leaves = F.coalesce("_deleted_at", "_next_seq")
    steps = F.filter(
        F.array(
            F.struct(F.col("batch_seq").alias("b"), F.lit(1).alias("n")),
            F.struct(leaves.alias("b"), F.lit(-1).alias("n")),
        ),
        lambda s: s["b"].isNotNull(),
    )
    amount = F.col("total_amount").cast(EXACT_AMOUNT)
    changes = (
        lines.select(F.to_date("tpep_dropoff_datetime").alias("trip_date"), amount.alias("amount"), F.explode(steps).alias("s"))
        .groupBy("trip_date", F.col("s.b").alias("batch_seq"))
        .agg(
            F.sum("s.n").alias("trips"),
            F.sum(F.when(F.col("amount").isNotNull(), F.col("s.n")).otherwise(0)).alias("amounts"),
            F.sum(F.when(F.col("s.n") > 0, F.col("amount")).otherwise(-F.col("amount"))).alias("revenue"),
        )
    )
    by_date = Window.partitionBy("trip_date").orderBy("batch_seq")
    upto = by_date.rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.sum(c).over(upto).alias(c)
    totals = changes.select("trip_date", "batch_seq", F.lead("batch_seq").over(by_date).alias("_next"), total("trips"), total("amounts"), total("revenue"))
    shown = F.filter(F.array(*map(F.lit, numbers)).cast("array<int>"), lambda b: (b >= F.col("batch_seq")) & (F.col("_next").isNull() | (b < F.col("_next"))))
    return (
        totals.where("trips > 0")
        .withColumn("batch_seq", F.explode(shown))
        .select("batch_seq", "trip_date", "trips", F.when(F.col("amounts") > 0, F.col("revenue").cast("double")).alias("revenue"))
    )
