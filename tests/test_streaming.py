"""Feed streams: any order and grouping, repeated lines, and a restart, give the batch result."""

from __future__ import annotations

import os
import random
import tempfile

import brute
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows

from keyledger.plans import common as C
from keyledger.sources import storage
from keyledger.streaming import feed_stream as FS

TABLE = ["key", "tpep_dropoff_datetime", "trip_distance", "total_amount", "current", "effectiveDate", "endDate"]


def _write_chunks(src: str, folder: str, chunks: list, start: int) -> None:
    table = pq.read_table(src)
    for i, idx in enumerate(chunks):
        pq.write_table(table.take(pa.array(idx)), os.path.join(folder, f"part-{start + i:03d}.parquet"))


@pytest.fixture
def feed_parts(data_dir):
    """The feed cut into shuffled pieces, a batch held back to arrive last, some lines twice."""
    src = f"{data_dir}/trip_feed.parquet"
    rows = pq.read_table(src, columns=["batch_seq"]).column(0).to_pylist()
    rng = random.Random(11)
    late = [i for i, b in enumerate(rows) if b == 105]
    rest = [i for i, b in enumerate(rows) if b != 105]
    rng.shuffle(rest)
    cuts = [rest[i::5] for i in range(5)]
    again = rng.sample(range(len(rows)), 300)
    first, second = cuts[:3], cuts[3:] + [late, again]
    return src, first, second


def _run_twice(spark, feed_parts, run):
    src, first, second = feed_parts
    folder = tempfile.mkdtemp(prefix="feed-parts-", dir="/tmp")
    _write_chunks(src, folder, first, 0)
    run(folder)
    _write_chunks(src, folder, second, len(first))
    return run(folder)


def test_dedupe_stream(spark, data_dir, feed_parts):
    out = storage.run_folder(spark, "t-dedupe")
    got = _run_twice(spark, feed_parts, lambda f: FS.dedupe_stream(spark, f, out, files_per_trigger=2))
    feed = brute.read_rows(f"{data_dir}/trip_feed.parquet")
    assert_same_rows(got, list(brute.distinct_lines(feed).values()), brute.FEED_COLS)


def test_upsert_stream(spark, data_dir, feed_parts):
    root = storage.run_folder(spark, "t-upsert")
    table = _run_twice(spark, feed_parts, lambda f: FS.upsert_stream(spark, f, root, files_per_trigger=2))
    assert_same_rows(table.read().select(*TABLE), C.upsert_state(spark, data_dir).collect(), TABLE)


def test_history_stream(spark, data_dir, feed_parts):
    root = storage.run_folder(spark, "t-history")
    manifest = spark.read.parquet(f"{data_dir}/feed_batches.parquet")
    table = _run_twice(spark, feed_parts, lambda f: FS.history_stream(spark, f, manifest, root, files_per_trigger=2))
    feed = brute.read_rows(f"{data_dir}/trip_feed.parquet")
    man = brute.read_rows(f"{data_dir}/feed_batches.parquet")
    assert_same_rows(table.read(), brute.history(feed, man), TABLE)


def test_history_stream_replay_after_partial_commit(spark, sf001):
    """A micro-batch replayed after its event commit but before its history commit lands once."""
    root = storage.run_folder(spark, "t-history-replay")
    manifest = spark.read.parquet(f"{sf001}/feed_batches.parquet")
    folder = tempfile.mkdtemp(prefix="feed-parts-", dir="/tmp")
    pq.write_table(pq.read_table(f"{sf001}/trip_feed.parquet"), os.path.join(folder, "part-000.parquet"))
    # The stream stopped after writing this micro-batch's events, before its history.
    lines = spark.read.parquet(f"{sf001}/trip_feed.parquet").where("key IS NOT NULL")
    staged = lines.groupBy("batch_seq", "key").agg({"line_no": "max"}).withColumnRenamed("max(line_no)", "line_no")
    full = staged.join(lines, ["batch_seq", "key", "line_no"]).dropDuplicates(["batch_seq", "key"])
    full.selectExpr("batch_seq", "key", "line_no", *brute.TRIP, "0L AS epoch").write.parquet(f"{root}/events")
    table = FS.history_stream(spark, folder, manifest, root)
    feed = brute.read_rows(f"{sf001}/trip_feed.parquet")
    man = brute.read_rows(f"{sf001}/feed_batches.parquet")
    assert_same_rows(table.read(), brute.history(feed, man), TABLE)
