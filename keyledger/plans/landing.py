"""Pending batch files: validate, stamp, and apply them after the delivered feed.

Pending batches arrive as raw CSV text (``landing_lines``: one row per file
line).  Lines are validated with built-in expressions; accepted rows are
stamped with their batch, rejected lines go to a quarantine table with the
file, line number and reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.operators import batches as B
from keyledger.operators import history as H
from keyledger.operators import landing as LV
from keyledger.operators.snapshots import bounded
from keyledger.plans import common as C
from keyledger.plans.replays import append_upserts
from keyledger.plans.revisions import normalize_legacy
from keyledger.sources import storage, tables
from keyledger.sources.local import local_table
from keyledger.sources.versions import VersionedTable


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pending files' lines, read with their declared schema."""
    return tables.read_table(spark, data_dir, "landing_lines")


def landing_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing line with its parsed values and its reason (NULL when accepted)."""
    return LV.classify_lines(landing_lines(spark, data_dir))


def landing_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted landing rows, stamped current, effectiveDate = batch, no end."""
    return LV.accepted_rows(landing_classified(spark, data_dir))


def ingest(lines: DataFrame, out_dir: str) -> DataFrame:
    """Validate numbered CSV lines, quarantine rejects, write accepted rows per batch.

    Accepted rows go to ``<out_dir>/accepted/batch_seq=N``, rejected lines
    to ``<out_dir>/quarantine``.  Returns the accepted rows read back.
    """
    classified = LV.classify_lines(lines)
    LV.rejected_lines(classified).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    accepted = LV.accepted_rows(classified)
    accepted.write.mode("errorifexists").partitionBy("batch_seq").parquet(f"{out_dir}/accepted")
    back = lines.sparkSession.read.schema(accepted.schema).parquet(f"{out_dir}/accepted")
    return back.select(
        "file_name",
        "line_no",
        F.col("batch_seq").cast("int").alias("batch_seq"),
        "key",
        "tpep_dropoff_datetime",
        "trip_distance",
        "total_amount",
        "current",
        "effectiveDate",
        "endDate",
    )


def ingest_landing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the pending files; accepted rows per batch, rejects quarantined."""
    return ingest(landing_lines(spark, data_dir), storage.run_folder(spark, "ingest_landing"))


def _landing_batches(spark: SparkSession, data_dir: str, accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landing rows unique per (batch, key), and the landing batch list with kinds."""
    rows = LV.landing_batch_rows(accepted)
    kinds = tables.batch_kinds(tables.read_manifest(spark, data_dir))
    present = accepted.select("batch_seq").distinct()
    batch_list = present.join(kinds, "batch_seq", "left").select(
        "batch_seq", F.coalesce(F.col("cumulative"), F.lit(False)).alias("cumulative")
    )
    # One row per pending batch: kept as a local relation so that joins broadcast it.
    listed = batch_list.limit(C.MAX_LOCAL_BATCHES + 1).collect()
    if len(listed) <= C.MAX_LOCAL_BATCHES:
        batch_list = local_table(spark, [tuple(r) for r in listed], [("batch_seq", "INT"), ("cumulative", "BOOLEAN")])
    return rows, batch_list


def apply_landing_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the feed history with the pending batches and store it as a new version.

    The feed history is stored as version 0.  Landing batches numbered at or
    below a batch already applied are refused; the rest continue the history
    in one pass and are written as version 1.
    """
    run = storage.run_folder(spark, "apply_landing")
    table = VersionedTable(spark, f"{run}/history")
    feed_batches = C.applied_batches(spark, data_dir, with_empty=True)
    last_feed = feed_batches.agg(F.max("batch_seq")).first()[0]
    table.create(C.feed_history(spark, data_dir, batches=feed_batches), batch_seq=last_feed, operation="build")

    classified = landing_classified(spark, data_dir)
    LV.rejected_lines(classified).write.mode("errorifexists").parquet(f"{run}/quarantine")
    accepted = LV.accepted_rows(classified)
    applied = max(table.applied_batches())
    late = accepted.where(F.col("batch_seq") <= F.lit(applied))
    late.select("batch_seq", "file_name", "line_no").write.mode("errorifexists").parquet(f"{run}/refused")
    rows, batch_list = _landing_batches(spark, data_dir, accepted.where(F.col("batch_seq") > F.lit(applied)))
    last = batch_list.agg(F.max("batch_seq")).first()[0]
    if batch_list.where("cumulative").limit(1).count() == 0:
        # Incremental catch-up: only the keys the batches carry change.
        changed = H.continue_touched(
            table.read(), rows, batch_list, keys=["key"], tracked=C.TRACKED, columns=C.TRIP_COLUMNS
        )
        table.replace_rows(changed.select(*C.TABLE_COLUMNS), ["key"], operation="landing", batch_seq=last)
    else:
        extended = H.continue_history(
            table.read(), rows, batch_list, keys=["key"], tracked=C.TRACKED, columns=C.TRIP_COLUMNS
        )
        table.commit(extended.select(*C.TABLE_COLUMNS), operation="landing", batch_seq=last)
    return table.read()


def landing_change_preview(spark: SparkSession, data_dir: str, batch: int = 140) -> DataFrame:
    """Classify each key of a pending batch against the feed history: new, returning, changed, unchanged."""
    pending = (
        LV.landing_batch_rows(landing_accepted(spark, data_dir))
        .where(F.col("batch_seq") == F.lit(batch))
        .select("key", F.col("total_amount").alias("new_amount"))
    )
    hist = C.feed_history(spark, data_dir)
    touched = hist.join(pending.select("key"), "key", "left_semi")
    known = touched.groupBy("key").agg(
        F.max(F.col("current").cast("int")).alias("_open"),
        F.max_by(F.col("total_amount"), F.col("current").cast("int")).alias("_amount"),
    )
    j = pending.join(known, "key", "left")
    cls = (
        F.when(F.col("_open").isNull(), "new")
        .when(F.col("_open") == 0, "returning")
        .when(F.col("_amount").eqNullSafe(F.col("new_amount")), "unchanged")
        .otherwise("changed")
    )
    return j.select(
        "key",
        cls.alias("class"),
        F.when(F.col("_open") == 1, F.col("_amount")).alias("old_amount"),
        "new_amount",
    )


def upsert_landing_into_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending batches, in order, into the latest-state table; one version each."""
    run = storage.run_folder(spark, "upsert_landing")
    table = VersionedTable(spark, f"{run}/state")
    # The type 1 state has no NULL keys; landing NULL keys are set aside below.
    last_feed = C.applied_batches(spark, data_dir).agg(F.max("batch_seq")).first()[0]
    table.create(C.sync_state(spark, data_dir), batch_seq=last_feed, operation="sync")

    classified = landing_classified(spark, data_dir)
    LV.rejected_lines(classified).write.mode("errorifexists").parquet(f"{run}/quarantine")
    rows = LV.landing_batch_rows(LV.accepted_rows(classified))
    rows = storage.materialize(rows.select("key", "batch_seq", *C.TRIP_COLUMNS), f"{run}/landing_rows")
    batches = sorted(r[0] for r in rows.select("batch_seq").distinct().collect())
    if batches:
        append_upserts(table, rows.where("key is not null"), rows.where("key is null"), batches)
    return table.read()



def landing_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pending file and reason: how many lines validation sets aside.

    One row per (file_name, batch_seq, reason) with ``lines`` and the first
    such ``line_no``, to judge whether a landing batch is fit to apply.
    """
    rejected = LV.rejected_lines(landing_classified(spark, data_dir))
    return rejected.groupBy("file_name", "batch_seq", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no")
    )


def upsert_changing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One latest-state table through the legacy table, the feed and the pending files, whose columns differ.

    A source sets the columns that it brings, to NULL too, and leaves a known
    trip's other columns as they are.  Version 0 has the legacy rows and their
    columns; the feed widens the table, and each batch from there on gives a
    version.  Rejected lines and rows without a key are quarantined.
    """
    run = storage.run_folder(spark, "upsert_changing_columns")
    legacy = normalize_legacy(tables.read_table(spark, data_dir, "trip_history")).where("current").drop("current", "endDate")
    feed, classified = C.feed(spark, data_dir), landing_classified(spark, data_dir)
    accepted = LV.accepted_rows(classified)
    LV.rejected_lines(classified).write.mode("errorifexists").parquet(f"{run}/quarantine/rejected")
    for name, rows in {"legacy": legacy, "feed": B.distinct_lines(feed), "landing": accepted}.items():
        rows.where("key is null").write.mode("errorifexists").parquet(f"{run}/quarantine/{name}")

    wide = [c for c in feed.columns if c not in ("key", "batch_seq", "line_no", *C.TRIP_COLUMNS)]
    order = ["effectiveDate", "total_amount", "tpep_dropoff_datetime", "trip_distance"]
    first = B.keep_one(legacy.where("key is not null"), ["key"], order, keep="last")
    sent = B.batch_unique(feed).select("key", "batch_seq", *C.TRIP_COLUMNS, F.struct(*wide).alias("_wide"))
    pending = LV.landing_batch_rows(accepted).where("key is not null").select("key", "batch_seq", *C.TRIP_COLUMNS)
    later = storage.materialize(sent.unionByName(pending, allowMissingColumns=True), f"{run}/batches")

    table = VersionedTable(spark, f"{run}/state")
    table.create(first.select("key", *C.TRIP_COLUMNS, "effectiveDate"), operation="legacy")
    numbers = sorted(r[0] for r in later.select("batch_seq").distinct().collect())
    if not numbers:
        return table.read()
    versions = list(enumerate(numbers, 1))
    places = local_table(spark, [(b, v) for v, b in versions], [("batch_seq", "INT"), ("_from", "INT")])
    placed = later.join(bounded(places), "batch_seq").withColumnRenamed("batch_seq", "effectiveDate")
    rows = placed.unionByName(table.read().withColumn("_from", F.lit(0)), allowMissingColumns=True)
    by_key = Window.partitionBy("key").orderBy("_from")
    held = rows.select("*", F.last("_wide", ignorenulls=True).over(by_key).alias("_held"), F.lead("_from").over(by_key).alias("_to"))
    lasting = held.where("_to is null or _to > 1").withColumn("_from", F.greatest("_from", F.lit(1)))
    columns = ["key", *C.TRIP_COLUMNS, *[F.col("_held")[c].alias(c) for c in wide], "effectiveDate"]
    table.append_ranged(lasting.select(*columns, "_from", "_to"), [(v, "upsert", b) for v, b in versions])
    return table.read()
