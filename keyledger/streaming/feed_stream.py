"""The delivered feed read as a stream: de-duplication, latest state, history.

Lines may arrive in any order and grouping, some twice, across stops and
restarts.  Each job keeps its progress in a streaming checkpoint and makes
its output independent of arrival order:

* de-duplication keeps one row per ``(batch_seq, line_no)`` in streaming
  state and appends to a Parquet file sink (exactly once by its commit log);
* the latest state is a streaming ``max`` per trip key of
  ``(batch_seq, line_no, row)``, so a late older line can never win; each
  micro-batch replaces the rows that it changed in a versioned table;
* the history keeps batch-unique events (a streaming ``max`` per batch and
  key) and rebuilds the history of the keys a micro-batch touched.  When a
  micro-batch brings the first line of a cumulative batch, every key may be
  closed by it, and the whole history is rebuilt.

A micro-batch whose version is already committed (the stream stopped after
writing but before checkpointing) is skipped on replay, so nothing is
applied twice.  Streaming state grows with the number of distinct lines or
keys, as a table does; a state store backed by RocksDB keeps it on disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.operators import batches as B
from keyledger.operators import history as H
from keyledger.plans import common as C
from keyledger.sources import storage, tables
from keyledger.sources.tables import FEED_SCHEMA
from keyledger.sources.versions import VersionedTable
from keyledger.streaming.landing_stream import ANY_AGE


def stream_source(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a one-file glob."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/[{name[0]}]{name[1:]}"


def read_feed_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Feed lines as a stream with the declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFileAge", ANY_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(stream_source(spark, path))


def _run(query) -> None:
    query.awaitTermination()


def dedupe_stream(spark: SparkSession, source: str, out_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Pass each delivered line on once: one row per (batch_seq, line_no), however late a repeat."""
    lines = read_feed_stream(spark, source, files_per_trigger)
    q = (
        lines.dropDuplicates(["batch_seq", "line_no"])
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/lines")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/lines")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return spark.read.schema(FEED_SCHEMA).parquet(f"{out_dir}/lines")


def _committed(table: VersionedTable, tag: str) -> bool:
    return tag in {e["operation"] for e in table.entries()}


def _commit(table: VersionedTable, df: DataFrame, tag: str) -> None:
    if table.versions():
        table.commit(df, operation=tag)
    else:
        table.create(df, operation=tag)


def _staged(spark: SparkSession, batch: DataFrame, root: str, epoch: int) -> DataFrame:
    """A micro-batch, written once so that its rows can be read several times, in the table's session."""
    path = f"{root}/_incoming/{epoch}-{uuid.uuid4().hex[:8]}"
    batch.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _line_id() -> F.Column:
    """Identity of a state row: the key, or for a NULL key its own line."""
    return F.when(F.col("key").isNotNull(), F.concat(F.lit("k:"), F.col("key").cast("string"))).otherwise(
        F.concat(F.lit("n:"), F.col("batch_seq").cast("string"), F.lit(":"), F.col("line_no").cast("string"))
    )


def upsert_stream(
    spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None
) -> VersionedTable:
    """Keep the latest-state table at ``root`` current from the feed stream: one version per micro-batch."""
    lines = read_feed_stream(spark, source, files_per_trigger)
    latest = lines.groupBy(_line_id().alias("_id")).agg(
        F.max(F.struct("batch_seq", "line_no", "key", *C.TRIP_COLUMNS)).alias("_r")
    )
    rows = latest.select(
        "_id", "_r.key", *[f"_r.{c}" for c in C.TRIP_COLUMNS], "_r.batch_seq"
    )
    table = VersionedTable(spark, f"{root}/state")

    def apply(batch: DataFrame, epoch: int) -> None:
        tag = f"stream:{epoch}"
        if _committed(table, tag):
            return
        # The stream's state holds each row's newest line, so what it sends replaces what is stored.
        updates = _staged(spark, C.stamped(batch, extra=("_id",)), root, epoch)
        table.replace_rows(updates, ["_id"], operation=tag)

    q = (
        rows.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", f"{root}/_checkpoints/state")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return table


def history_stream(
    spark: SparkSession,
    source: str,
    manifest: DataFrame,
    root: str,
    files_per_trigger: int | None = None,
) -> VersionedTable:
    """Maintain the type 2 history at ``root`` from the feed stream; NULL-key lines quarantined.

    A micro-batch rebuilds the history of the keys it touched, and a new
    cumulative batch, with or without lines, that of all keys.  Events,
    quarantined lines and the numbers of the batches seen are plain Parquet
    folders that every micro-batch adds its own rows to; one that is replayed
    after a stop adds them again, so readers count equal lines once.
    """
    lines = read_feed_stream(spark, source, files_per_trigger)
    own_line = F.when(F.col("key").isNull(), F.col("line_no"))
    events = lines.groupBy("batch_seq", "key", own_line.alias("_null_line")).agg(
        F.max(F.struct("line_no", *C.TRIP_COLUMNS)).alias("_r")
    )
    rows = events.select("batch_seq", "key", "_null_line", "_r.line_no", *[f"_r.{c}" for c in C.TRIP_COLUMNS])
    kinds = tables.batch_kinds(manifest).select("batch_seq", "cumulative")
    hist_table = VersionedTable(spark, f"{root}/history")

    def apply(batch: DataFrame, epoch: int) -> None:
        tag = f"stream:{epoch}"
        if _committed(hist_table, tag):
            return
        staged = _staged(spark, batch, root, epoch)
        columns = ["batch_seq", "key", "line_no", *C.TRIP_COLUMNS]
        keyed = staged.where("key is not null").select(*columns)
        parts = {"events": keyed, "quarantine": staged.where("key is null").select(*columns), "batches": keyed.select("batch_seq").distinct()}
        for name, rows_of_part in parts.items():
            rows_of_part.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(f"{root}/{name}")
        # Batches seen before this micro-batch, which a replay after a stop may already find written.
        seen = spark.read.parquet(f"{root}/batches")
        old_batches = {r[0] for r in seen.where(F.col("epoch") < epoch).select("batch_seq").distinct().collect()}
        stored = spark.read.parquet(f"{root}/events").drop("epoch")
        present = seen.select("batch_seq").distinct()
        highest = present.agg(F.max("batch_seq")).first()[0]
        # A batch delivered without lines counts from the first higher one on.
        listed = present.union(kinds.where(F.col("batch_seq") < F.lit(highest)).select("batch_seq")).distinct()
        batch_list = listed.join(kinds, "batch_seq", "left").select(
            "batch_seq", F.coalesce(F.col("cumulative"), F.lit(False)).alias("cumulative")
        )
        # A cumulative batch is new with its first lines, and also when a higher
        # batch shows that it was delivered without any.
        cumulative = {r[0] for r in kinds.where("cumulative").collect()}
        arrived = {r[0] for r in keyed.select("batch_seq").distinct().collect()} - old_batches
        passed = {b for b in cumulative if max(old_batches, default=b) < b < (highest or b)}
        new_cums = (cumulative & arrived) | passed
        if not hist_table.versions() or new_cums:
            events_held = B.batch_unique(stored)
            history = H.build_history(events_held, batch_list, ["key"], C.TRACKED, C.TRIP_COLUMNS)
            _commit(hist_table, history.select(*C.TABLE_COLUMNS), tag)
        else:
            mine = B.batch_unique(stored.join(keyed.select("key").distinct(), "key", "left_semi"))
            redone = H.build_history(mine, batch_list, ["key"], C.TRACKED, C.TRIP_COLUMNS)
            hist_table.replace_rows(redone.select(*C.TABLE_COLUMNS), ["key"], operation=tag)

    q = (
        rows.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", f"{root}/_checkpoints/events")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return hist_table


def stream_feed_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed read as a stream, each delivered line passed on once."""
    out = storage.run_folder(spark, "stream_feed_dedupe")
    return dedupe_stream(spark, tables.table_path(data_dir, "trip_feed"), out)


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-state table kept from the feed read as a stream."""
    root = storage.run_folder(spark, "stream_feed_upsert")
    table = upsert_stream(spark, tables.table_path(data_dir, "trip_feed"), root)
    return table.read().select(*C.TABLE_COLUMNS)


def stream_feed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type 2 history kept from the feed read as a stream."""
    root = storage.run_folder(spark, "stream_feed_history")
    manifest = tables.read_manifest(spark, data_dir)
    table = history_stream(spark, tables.table_path(data_dir, "trip_feed"), manifest, root)
    return table.read()
