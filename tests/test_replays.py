"""Replays into versioned tables against batch-by-batch folds."""

from __future__ import annotations

import brute
import pytest
from helpers import assert_same_rows

from keyledger.plans import replays as P
from keyledger.sources import storage
from keyledger.sources.versions import VersionNotFoundError

TABLE = ["key", "tpep_dropoff_datetime", "trip_distance", "total_amount", "current", "effectiveDate", "endDate"]


def _inputs(d):
    return brute.read_rows(f"{d}/trip_feed.parquet"), brute.read_rows(f"{d}/feed_batches.parquet")


def test_upsert_replay_every_version(spark, data_dir):
    feed, _ = _inputs(data_dir)
    expected = brute.upsert_versions(feed)
    table = P.replay_upsert(spark, data_dir, f"{storage.run_folder(spark, 't')}/state")
    assert table.versions() == list(range(len(expected)))
    for v in (0, 1, 10, len(expected) - 1):
        assert_same_rows(table.read(v), expected[v], TABLE)
    log = {r["version"]: r for r in table.log().collect()}
    for v, rows in enumerate(expected):
        assert log[v]["row_count"] == len(rows)
        assert log[v]["operation"] == ("create" if v == 0 else "merge")


def test_read_versions_and_restore(spark, data_dir):
    feed, _ = _inputs(data_dir)
    expected = brute.upsert_versions(feed)
    got = P.table_read_versions(spark, data_dir, 3)
    exp = [{"version": v, **r} for v in range(3) for r in expected[v]]
    assert_same_rows(got, exp, ["version", *TABLE])
    assert_same_rows(P.restore_table_version(spark, data_dir, 10), expected[10], TABLE)
    assert_same_rows(P.table_read_version(spark, data_dir, 10), expected[10], TABLE)


def test_unknown_version_fails(spark, sf001):
    table = P.replay_upsert(spark, sf001, f"{storage.run_folder(spark, 't')}/state")
    with pytest.raises(VersionNotFoundError):
        table.read(999)


def test_restore_keeps_old_versions(spark, sf001):
    table = P.replay_upsert(spark, sf001, f"{storage.run_folder(spark, 't')}/state")
    before = {v: table.read(v).count() for v in table.versions()}
    table.restore(3)
    assert table.versions()[-1] == len(before)
    assert table.read().count() == before[3]
    assert {v: table.read(v).count() for v in before} == before


def test_sync_every_version(spark, data_dir):
    feed, man = _inputs(data_dir)
    expected = brute.sync_versions(feed, man)
    table = P.sync_latest(spark, data_dir, f"{storage.run_folder(spark, 't')}/state")
    for v in range(len(expected)):
        assert_same_rows(table.read(v), expected[v][1], TABLE)


def test_an_empty_cumulative_batch_empties_the_table(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/trip_feed.parquet").where("batch_seq <> 120").write.parquet(f"{tmp_path}/trip_feed.parquet")
    spark.read.parquet(f"{sf001}/feed_batches.parquet").write.parquet(f"{tmp_path}/feed_batches.parquet")
    table = P.sync_latest(spark, str(tmp_path), f"{storage.run_folder(spark, 't')}/state")
    assert table.versions() == list(range(40))
    assert table.read(19).count() > 0 and table.read(20).count() == 0
    assert {r.effectiveDate for r in table.read(21).collect()} == {121}


def test_version_diff(spark, data_dir):
    feed, man = _inputs(data_dir)
    states = brute.sync_versions(feed, man)
    old = {r["key"]: r for r in states[29][1]}
    new = {r["key"]: r for r in states[30][1]}
    exp = []
    for k in set(old) | set(new):
        if k not in old:
            exp.append({"key": k, "change": "insert", "old_amount": None, "new_amount": new[k]["total_amount"]})
        elif k not in new:
            exp.append({"key": k, "change": "delete", "old_amount": old[k]["total_amount"], "new_amount": None})
        elif any(not brute.same(old[k][c], new[k][c]) for c in brute.TRIP):
            exp.append({"key": k, "change": "update", "old_amount": old[k]["total_amount"], "new_amount": new[k]["total_amount"]})
    assert_same_rows(P.version_diff(spark, data_dir), exp)


@pytest.mark.parametrize("keep_key", [False, True])
def test_close_insert_replays(spark, data_dir, keep_key):
    feed, _ = _inputs(data_dir)
    versions = brute.close_insert_fold(feed, keep_key)
    fn = P.replay_close_insert_keyed if keep_key else P.replay_close_insert_as_written
    assert_same_rows(fn(spark, data_dir), versions[-1], TABLE)


def test_delivery_order_replay(spark, data_dir):
    feed, man = _inputs(data_dir)
    rows, _ = brute.delivery_fold(feed, man)
    assert_same_rows(P.replay_upsert_delivery_order(spark, data_dir), rows, TABLE)


def test_step_wise_replay_equals_one_pass(spark, sf001):
    from keyledger.operators import merge as M
    from keyledger.plans import common as C
    from keyledger.sources.versions import VersionedTable

    feed = brute.read_rows(f"{sf001}/trip_feed.parquet")
    ev = C.events(spark, sf001)
    nulls = C.null_key_lines(spark, sf001).select("key", "batch_seq", *brute.TRIP)
    order = sorted({r["batch_seq"] for r in feed})[:6]
    steps = [
        (b, C.stamped(ev.where(f"batch_seq = {b}").unionByName(nulls.where(f"batch_seq = {b}"))))
        for b in order
    ]
    table = VersionedTable(spark, f"{storage.run_folder(spark, 't-fold')}/state")
    M.replay(table, steps, lambda cur, batch: M.upsert(cur, batch, ["key"]))
    expected = brute.upsert_versions(feed)
    assert table.versions() == list(range(len(order)))
    for v in range(len(order)):
        assert_same_rows(table.read(v), expected[v], TABLE)
