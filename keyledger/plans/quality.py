"""Checks of the delivered data before it is merged.

Each report aggregates to one row per batch (or per line set aside), using
map-side combined aggregations; no batch or key is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.operators import batches as B
from keyledger.operators.snapshots import bounded
from keyledger.plans import common as C
from keyledger.sources import storage, tables


def key_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered batch: stored and distinct lines, NULL-key lines, keys, keys sent twice."""
    lines = (
        C.feed(spark, data_dir)
        .groupBy("batch_seq", "line_no")
        .agg(F.count(F.lit(1)).alias("_copies"), F.first("key").alias("key"))
    )
    per_key = lines.groupBy("batch_seq", "key").agg(
        F.sum("_copies").alias("_stored"), F.count(F.lit(1)).alias("_lines")
    )
    per_batch = per_key.groupBy("batch_seq").agg(
        F.sum("_stored").alias("lines"),
        F.sum("_lines").alias("distinct_lines"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("_lines"))), F.lit(0)).alias("null_key_lines"),
        F.count(F.col("key")).alias("keys"),
        F.count(F.when(F.col("key").isNotNull() & (F.col("_lines") >= 2), 1)).alias("repeated_keys"),
    )
    kinds = tables.batch_kinds(tables.read_manifest(spark, data_dir)).select("batch_seq", "kind")
    return per_batch.join(kinds, "batch_seq", "left").select(
        "batch_seq",
        "kind",
        *[F.col(c).cast("long").alias(c) for c in ["lines", "distinct_lines", "null_key_lines", "keys", "repeated_keys"]],
    )


def feed_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines a keyed merge sets aside: without key, or superseded by a later line of the key.

    The last line of every key sent more than once in a batch comes from a
    map-side combined ``max`` and is written out.  Lines are then joined with
    that table on (batch, key).  Both inputs of the join are plain shuffles,
    so adaptive execution splits it when one key dominates a batch.
    """
    lines = C.feed(spark, data_dir).select("batch_seq", "line_no", "key").dropDuplicates(["batch_seq", "line_no"])
    repeated = (
        lines.where(F.col("key").isNotNull())
        .groupBy("batch_seq", "key")
        .agg(F.min("line_no").alias("_first"), F.max("line_no").alias("_last"))
        .where(F.col("_first") < F.col("_last"))
        .drop("_first")
    )
    winners = storage.materialize(repeated, f"{storage.run_folder(spark, 'rejected_lines')}/last_lines")
    keyed = lines.where(F.col("key").isNotNull()).join(winners, ["batch_seq", "key"])
    superseded = keyed.where(F.col("line_no") < F.col("_last")).select(
        "batch_seq", "line_no", "key", F.lit("superseded").alias("reason")
    )
    no_key = lines.where(F.col("key").isNull()).select("batch_seq", "line_no", "key", F.lit("null_key").alias("reason"))
    return no_key.unionByName(superseded)


def manifest_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed batch: kind, deliveries, first delivery, delivered late, has lines.

    The manifest has one row per delivery; the window over its batch list
    is bounded by the number of batches.
    """
    manifest = tables.read_manifest(spark, data_dir)
    per_batch = manifest.groupBy("batch_seq").agg(
        F.lower(F.trim(F.min_by("kind", "delivered_at"))).alias("kind"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("delivered_at").alias("first_delivered_at"),
    )
    later = Window.orderBy("batch_seq").rowsBetween(1, Window.unboundedFollowing)
    present = C.feed(spark, data_dir).select("batch_seq").distinct().withColumn("has_lines", F.lit(True))
    return (
        per_batch.withColumn(
            "late",
            F.coalesce(F.min("first_delivered_at").over(later) < F.col("first_delivered_at"), F.lit(False)),
        )
        .join(present, "batch_seq", "left")
        .select(
            "batch_seq",
            "kind",
            F.col("deliveries").cast("long").alias("deliveries"),
            "first_delivered_at",
            "late",
            F.coalesce(F.col("has_lines"), F.lit(False)).alias("has_lines"),
        )
    )


#: What tells a trip apart where its key is missing.
TRIP_IDENTITY = ["vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance"]

#: The key that upstream gives to lines whose own key it does not know.
DEFAULT_KEY = 0


def recover_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines without a usable key, with the key of the trip they describe where only one fits.

    ``is_newest`` tells whether a recovered line is the last word on its trip,
    which keyed tables miss while the line is set aside.  Recovered lines are
    written with their key, ready to be merged; the others are quarantined.
    """
    run = storage.run_folder(spark, "recover_missing_keys")
    lines = C.feed(spark, data_dir).select("key", "batch_seq", "line_no", "vendor_id", "tpep_pickup_datetime", *C.TRIP_COLUMNS)
    unkeyed = F.col("key").isNull() | (F.col("key") == DEFAULT_KEY)
    keyed, place = lines.where(~unkeyed), F.struct("batch_seq", "line_no")
    trips = keyed.dropna(subset=TRIP_IDENTITY).groupBy(*TRIP_IDENTITY).agg(F.min("key").alias("_low"), F.max("key").alias("_high"))
    outcome = F.when(F.col("_low").isNull(), "unknown").when(F.col("_low") == F.col("_high"), "recovered").otherwise("ambiguous")
    judged = B.distinct_lines(lines.where(unkeyed)).join(trips, TRIP_IDENTITY, "left").withColumn("outcome", outcome)
    judged = storage.materialize(judged.withColumn("found_key", F.when(outcome == "recovered", F.col("_low"))).drop("_low", "_high"), f"{run}/judged")

    found = judged.where("outcome = 'recovered'")
    found.drop("key", "outcome").withColumnRenamed("found_key", "key").write.mode("errorifexists").parquet(f"{run}/recovered")
    judged.where("outcome <> 'recovered'").drop("found_key").write.mode("errorifexists").parquet(f"{run}/quarantine")

    wanted = found.select(F.col("found_key").alias("key")).distinct()
    said = keyed.join(wanted, "key", "left_semi").select("key", place.alias("_at"))
    said = said.unionByName(found.select(F.col("found_key").alias("key"), place.alias("_at")))
    newest = said.groupBy(F.col("key").alias("found_key")).agg(F.max("_at").alias("_newest"))
    return judged.join(newest, "found_key", "left").select(
        "batch_seq", "line_no", "outcome", "found_key", (place == F.col("_newest")).alias("is_newest")
    )


# Expected results in SQL (DuckDB dialect, the tables as views by name); the tests
# compare each job with its statement.

KEY_VALIDATION_REPORT_SQL = """
WITH kinds AS (
  SELECT batch_seq, lower(trim(arg_min(kind, delivered_at))) AS kind FROM feed_batches GROUP BY batch_seq),
d AS (SELECT DISTINCT batch_seq, line_no, key FROM trip_feed),
per_key AS (SELECT batch_seq, key, count(*) AS n FROM d GROUP BY batch_seq, key)
SELECT s.batch_seq, k.kind, s.lines, s.distinct_lines, s.null_key_lines, s.keys, s.repeated_keys FROM (
  SELECT f.batch_seq, count(*) AS lines,
         (SELECT count(*) FROM d WHERE d.batch_seq = f.batch_seq) AS distinct_lines,
         (SELECT count(*) FROM d WHERE d.batch_seq = f.batch_seq AND d.key IS NULL) AS null_key_lines,
         (SELECT count(*) FROM per_key p WHERE p.batch_seq = f.batch_seq AND p.key IS NOT NULL) AS keys,
         (SELECT count(*) FROM per_key p WHERE p.batch_seq = f.batch_seq AND p.key IS NOT NULL AND p.n >= 2) AS repeated_keys
  FROM trip_feed f GROUP BY f.batch_seq) s LEFT JOIN kinds k USING (batch_seq)
"""

FEED_REJECTED_LINES_SQL = """
WITH d AS (SELECT DISTINCT batch_seq, line_no, key FROM trip_feed)
SELECT batch_seq, line_no, key, 'null_key' AS reason FROM d WHERE key IS NULL
UNION ALL
SELECT a.batch_seq, a.line_no, a.key, 'superseded' FROM d a
WHERE a.key IS NOT NULL
  AND EXISTS (SELECT 1 FROM d b WHERE b.batch_seq = a.batch_seq AND b.key = a.key AND b.line_no > a.line_no)
"""

MANIFEST_DELIVERY_CHECK_SQL = """
WITH per AS (
  SELECT batch_seq, lower(trim(arg_min(kind, delivered_at))) AS kind, count(*) AS deliveries,
         min(delivered_at) AS first_delivered_at
  FROM feed_batches GROUP BY batch_seq)
SELECT p.batch_seq, p.kind, p.deliveries, p.first_delivered_at,
       EXISTS (SELECT 1 FROM per q WHERE q.batch_seq > p.batch_seq AND q.first_delivered_at < p.first_delivered_at) AS late,
       EXISTS (SELECT 1 FROM trip_feed f WHERE f.batch_seq = p.batch_seq) AS has_lines
FROM per p
"""


def late_arrival_report(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """Per delivered batch: lines that reach the feed long after the trip, and trips ending before they start.

    A line is late when its drop-off date lies more than ``days`` days before
    the business date of the batch that delivered it (the batch's first
    manifest entry).  Lines read twice count once.  Output: ``batch_seq,
    business_date, lines, late_lines, oldest_dropoff, pickup_after_dropoff``.
    """
    lines = (
        C.feed(spark, data_dir)
        .select("batch_seq", "line_no", "tpep_pickup_datetime", "tpep_dropoff_datetime")
        .dropDuplicates(["batch_seq", "line_no"])
    )
    dates = (
        tables.read_manifest(spark, data_dir)
        .groupBy("batch_seq")
        .agg(F.min_by("business_date", "delivered_at").alias("business_date"))
    )
    late = F.datediff(F.col("business_date"), F.to_date(F.col("tpep_dropoff_datetime"))) > F.lit(int(days))
    return (
        lines.join(bounded(dates), "batch_seq", "left")
        .groupBy("batch_seq", "business_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(late, 1)).alias("late_lines"),
            F.min("tpep_dropoff_datetime").alias("oldest_dropoff"),
            F.count(F.when(F.col("tpep_pickup_datetime") > F.col("tpep_dropoff_datetime"), 1)).alias(
                "pickup_after_dropoff"
            ),
        )
    )
