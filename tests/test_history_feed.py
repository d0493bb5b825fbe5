"""The feed history and its analytics against batch-by-batch folds."""

from __future__ import annotations

import brute
from helpers import assert_same_rows

from keyledger.plans import common as C
from keyledger.plans import revisions as R

HIST = ["key", "tpep_dropoff_datetime", "trip_distance", "total_amount", "current", "effectiveDate", "endDate"]


def _inputs(d):
    return brute.read_rows(f"{d}/trip_feed.parquet"), brute.read_rows(f"{d}/feed_batches.parquet")


def test_build_history_matches_fold(spark, data_dir):
    feed, man = _inputs(data_dir)
    assert_same_rows(R.build_history_feed(spark, data_dir), brute.history(feed, man), HIST)


def test_history_invariants(spark, data_dir):
    hist = C.feed_history(spark, data_dir)
    assert hist.groupBy("key").agg({"current": "count"}).count() > 0
    rows = hist.collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r["key"], []).append(r)
    for k, rs in by_key.items():
        rs.sort(key=lambda r: r["effectiveDate"])
        assert sum(r["current"] for r in rs) <= 1
        for a, b in zip(rs, rs[1:]):
            assert a["endDate"] is not None and a["endDate"] <= b["effectiveDate"]
        for r in rs:
            assert r["current"] == (r["endDate"] is None)


def test_all_columns_history(spark, data_dir):
    feed, man = _inputs(data_dir)
    cols = R.ALL_TRACKED
    exp = brute.history(feed, man, tracked=cols, columns=cols)
    assert_same_rows(R.build_history_all_columns(spark, data_dir), exp, ["key", *cols, "current", "effectiveDate", "endDate"])


def test_as_of(spark, data_dir):
    feed, man = _inputs(data_dir)
    exp = [
        r for r in brute.history(feed, man)
        if r["effectiveDate"] <= 125 and (r["endDate"] is None or r["endDate"] > 125)
    ]
    assert_same_rows(R.history_as_of(spark, data_dir, 125), exp, HIST)


def test_as_of_equals_type1_state(spark, data_dir):
    """The history read at batch t holds the keys of the type 1 state after t."""
    feed, man = _inputs(data_dir)
    hist = C.feed_history(spark, data_dir)
    for b, state in brute.sync_versions(feed, man):
        if b in (110, 125, 139):
            got = sorted(r["key"] for r in R.H.as_of(hist, b).select("key").collect())
            assert got == sorted(r["key"] for r in state)


def test_analytics_match_fold(spark, data_dir):
    feed, man = _inputs(data_dir)
    a = brute.analytics(feed, man)
    assert_same_rows(R.deleted_keys_by_cumulative(spark, data_dir), a["deleted"])
    assert_same_rows(R.returned_keys(spark, data_dir), a["returned"])
    assert_same_rows(R.amount_change_audit(spark, data_dir), a["audit"])
    assert_same_rows(R.batch_change_summary(spark, data_dir), a["summary"])
    assert_same_rows(R.state_counts_per_batch(spark, data_dir), a["states"])
    assert_same_rows(R.cumulative_reconcile(spark, data_dir), a["reconcile"])


def test_key_version_counts(spark, data_dir):
    feed, man = _inputs(data_dir)
    per = {}
    for r in brute.history(feed, man):
        per.setdefault(r["key"], []).append(r)
    exp = [
        {
            "key": k,
            "versions": len(rs),
            "first_batch": min(r["effectiveDate"] for r in rs),
            "last_batch": max(r["effectiveDate"] for r in rs),
            "is_open": any(r["endDate"] is None for r in rs),
        }
        for k, rs in per.items()
    ]
    assert_same_rows(R.key_version_counts(spark, data_dir), exp)


def test_skip_late_batches(spark, data_dir):
    feed, man = _inputs(data_dir)
    applied, accepted = -1, set()
    present = {r["batch_seq"] for r in feed}
    for m in sorted(man, key=lambda m: (m["delivered_at"], m["batch_seq"])):
        b = m["batch_seq"]
        if b not in present:
            continue
        if b > applied:
            accepted.add(b)
            applied = b
    exp = brute.history([r for r in feed if r["batch_seq"] in accepted], man)
    assert_same_rows(R.history_skip_late_batches(spark, data_dir), exp, HIST)
