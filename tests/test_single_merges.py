"""Single merges added beside the replays, against direct rules."""

from __future__ import annotations

import brute
from helpers import assert_same_rows

from keyledger.plans import merges as P
from keyledger.plans import replays as R

TABLE = ["key", "tpep_dropoff_datetime", "trip_distance", "total_amount", "current", "effectiveDate", "endDate"]


def _per(d):
    feed = brute.read_rows(f"{d}/trip_feed.parquet")
    return feed, brute.batch_rows(feed), brute.null_lines(feed)


def test_stamp_batch(spark, data_dir):
    feed, per, nulls = _per(data_dir)
    exp = [brute.stamp(r, b) for b, rows in per.items() for r in rows.values()] + [brute.stamp(r, r["batch_seq"]) for r in nulls]
    assert_same_rows(P.stamp_batch(spark, data_dir), exp, TABLE)


def test_merge_scd2(spark, data_dir):
    _, per, _ = _per(data_dir)
    t = [brute.stamp(r, 120) for r in per[120].values()]
    exp = brute.continue_fold(t, {121: per[121]}, {121: False})
    assert_same_rows(P.merge_scd2(spark, data_dir), exp, TABLE)


def test_merge_cumulative(spark, data_dir):
    _, per, _ = _per(data_dir)
    assert_same_rows(P.merge_cumulative(spark, data_dir), [brute.stamp(r, 130) for r in per[130].values()], TABLE)


def test_merge_close_insert(spark, data_dir):
    feed, per, nulls = _per(data_dir)
    two = [r for r in feed if r["batch_seq"] in (120, 121)]
    # A two-batch fold of the close-and-insert merge, starting from batch 120.
    exp = brute.close_insert_fold(two, keep_key=False)[-1]
    assert_same_rows(P.merge_close_insert(spark, data_dir), exp, TABLE)


def test_create_or_replace_and_latest(spark, data_dir):
    feed, per, nulls = _per(data_dir)
    first = min(per)
    exp = [brute.stamp(r, first) for r in [*per[first].values(), *(r for r in nulls if r["batch_seq"] == first)]]
    assert_same_rows(R.table_create_or_replace(spark, data_dir), exp, TABLE)
    assert_same_rows(R.table_read_latest(spark, data_dir), brute.upsert_versions(feed)[-1], TABLE)
