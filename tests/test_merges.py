"""Merges: three small batches traced by hand, and single merges over the feed."""

from __future__ import annotations

import datetime as dt

import brute
import pytest
from helpers import assert_same_rows

from keyledger.operators import batches as B
from keyledger.operators import history as H
from keyledger.operators import merge as M
from keyledger.plans import merges as P

SCHEMA = "key BIGINT, tpep_dropoff_datetime TIMESTAMP_NTZ, trip_distance DOUBLE, total_amount DOUBLE"
TABLE = ["key", "tpep_dropoff_datetime", "trip_distance", "total_amount", "current", "effectiveDate", "endDate"]


# Invented trips: a seed of six, a batch that revises three of them, and one that revises two again and adds one.
DROPPED_OFF = dt.datetime(2026, 3, 1, 8)
AMOUNTS = [
    {11: 10.0, 12: 25.5, 13: 7.25, 14: 40.0, 15: 3.5, 16: 12.0},
    {11: 11.0, 12: 28.0, 13: 8.0},
    {11: 12.5, 12: 30.0, 17: 6.5},
]


def batch_rows(i):
    return [(k, DROPPED_OFF + dt.timedelta(minutes=k), k / 4, a) for k, a in AMOUNTS[i].items()]


def small_batch(spark, i):
    return B.stamp(spark.createDataFrame(batch_rows(i), SCHEMA), i)


def test_small_upsert(spark):
    state = small_batch(spark, 0)
    counts = [state.count()]
    for i in (1, 2):
        state = M.upsert(state, small_batch(spark, i), ["key"])
        counts.append(state.count())
    assert counts == [6, 6, 7]
    eff = {r["key"]: r["effectiveDate"] for r in state.collect()}
    assert eff == {14: 0, 15: 0, 16: 0, 13: 1, 11: 2, 12: 2, 17: 2}


def test_small_close_insert_as_written(spark):
    state = small_batch(spark, 0)
    counts = [state.count()]
    for i in (1, 2):
        state = M.close_changed_and_insert(state, small_batch(spark, i), insert_key=False)
        counts.append(state.count())
    assert counts == [6, 6, 7]
    rows = state.collect()
    closed = {r["key"]: (r["endDate"], r["total_amount"]) for r in rows if not r["current"]}
    assert closed == {11: (1, 10.0), 12: (1, 25.5), 13: (1, 7.25)}
    opened = sorted((r["key"] is None, r["total_amount"], r["effectiveDate"]) for r in rows if r["current"])
    assert (True, 6.5, 2) in opened and sum(1 for o in opened if o[0]) == 1


def test_small_type2(spark):
    events = B.union_batches(
        [small_batch(spark, i).withColumnRenamed("effectiveDate", "batch_seq") for i in range(3)]
    ).select("key", "batch_seq", "tpep_dropoff_datetime", "trip_distance", "total_amount")
    batches = spark.createDataFrame([(0, False), (1, False), (2, False)], "batch_seq INT, cumulative BOOLEAN")
    counts = []
    for upto in range(3):
        h = H.build_history(events.where(f"batch_seq <= {upto}"), batches.where(f"batch_seq <= {upto}"),
                            columns=["tpep_dropoff_datetime", "trip_distance", "total_amount"])
        counts.append(h.count())
    assert counts == [6, 9, 12]
    spans = {}
    for r in h.collect():
        spans.setdefault(r["key"], []).append((r["effectiveDate"], r["endDate"]))
    assert sorted(spans[11], key=str) == [(0, 1), (1, 2), (2, None)]
    assert sorted(spans[13], key=str) == [(0, 1), (1, None)]
    assert spans[17] == [(2, None)]
    assert spans[14] == [(0, None)]


def test_small_partial_columns(spark):
    def side(i, start, end):
        return spark.createDataFrame(batch_rows(i), SCHEMA).selectExpr("*", f"{start} as start", f"{end} as `end`")

    t = side(0, 0, 0)
    t = M.merge(t, side(1, 1, 0), matched_set={"start": "s.start"}, insert_values={"end": "s.end"})
    assert {r["key"]: r["start"] for r in t.collect()} == {11: 1, 12: 1, 13: 1, 14: 0, 15: 0, 16: 0}
    upd = M.merge(t, side(2, 2, 1), matched_set={"start": "s.start"})
    assert upd.count() == 6
    assert {r["key"]: r["start"] for r in upd.collect()} == {11: 2, 12: 2, 13: 1, 14: 0, 15: 0, 16: 0}
    ins = M.merge(t, side(2, 2, 1), matched_set={"start": "s.start"}, insert_values={"end": "s.end"}).collect()
    assert len(ins) == 7
    new = [r for r in ins if r["key"] is None]
    assert len(new) == 1 and new[0]["end"] == 1 and new[0]["start"] is None and new[0]["total_amount"] is None


def test_duplicate_source_key_rejected(spark):
    t = small_batch(spark, 0)
    dup = small_batch(spark, 1).unionByName(small_batch(spark, 1))
    with pytest.raises(M.DuplicateKeyError):
        M.upsert(t, dup, ["key"])


def _sides(d, a, b):
    feed = brute.read_rows(f"{d}/trip_feed.parquet")
    per = brute.batch_rows(feed)
    nulls = brute.null_lines(feed)
    t = [brute.stamp(r, a) for r in per[a].values()] + [brute.stamp(r, a) for r in nulls if r["batch_seq"] == a]
    s = [brute.stamp(r, b) for r in per[b].values()] + [brute.stamp(r, b) for r in nulls if r["batch_seq"] == b]
    return t, s


def test_merge_queries(spark, data_dir):
    t, s = _sides(data_dir, 120, 121)
    skeys = {r["key"] for r in s if r["key"] is not None}
    tkeys = {r["key"] for r in t if r["key"] is not None}
    assert_same_rows(P.merge_upsert_step(spark, data_dir), [r for r in t if r["key"] not in skeys or r["key"] is None] + s, TABLE)
    by_key = {r["key"]: r for r in s if r["key"] is not None}
    closed = []
    for r in t:
        u = by_key.get(r["key"]) if r["key"] is not None else None
        if u and r["total_amount"] is not None and u["total_amount"] is not None and r["total_amount"] != u["total_amount"]:
            closed.append({**r, "current": False, "endDate": 121})
        else:
            closed.append(r)
    assert_same_rows(P.merge_close_changed(spark, data_dir), closed, TABLE)
    inserted = t + [{**r, "key": None} for r in s if r["key"] is None or r["key"] not in tkeys]
    assert_same_rows(P.merge_insert_new(spark, data_dir), inserted, TABLE)
    se = ["key", "tpep_dropoff_datetime", "trip_distance", "total_amount", "start", "end"]
    upd = [{**r, "start": 121 if r["key"] in skeys else 120, "end": 119} for r in t]
    assert_same_rows(P.merge_update_only(spark, data_dir), upd, se)
    new = [{"key": None, "tpep_dropoff_datetime": None, "trip_distance": None, "total_amount": None, "start": None, "end": 120}
           for r in s if r["key"] is None or r["key"] not in tkeys]
    assert_same_rows(P.merge_partial_columns(spark, data_dir), upd + new, se)


def test_merge_classify(spark, data_dir):
    feed = brute.read_rows(f"{data_dir}/trip_feed.parquet")
    per = brute.batch_rows(feed)
    t, s = per[120], per[130]
    exp = []
    for k in set(t) | set(s):
        ta = t[k]["total_amount"] if k in t else None
        sa = s[k]["total_amount"] if k in s else None
        cls = "source_only" if k not in t else "target_only" if k not in s else "unchanged" if brute.same(ta, sa) else "changed"
        exp.append({"key": k, "class": cls, "target_amount": ta, "source_amount": sa})
    assert_same_rows(P.merge_classify(spark, data_dir), exp)


def test_apply_batch_equals_one_pass(spark, data_dir):
    """Applying batches one at a time with joins equals the one-pass history."""
    from keyledger.plans import common as C

    chosen = "batch_seq IN (100, 101, 102, 110, 111)"
    ev = C.events(spark, data_dir).where(chosen).checkpoint()
    batches = C.applied_batches(spark, data_dir).where(chosen)
    one_pass = H.build_history(ev, batches, columns=brute.TRIP)
    kinds = {r["batch_seq"]: r["cumulative"] for r in batches.collect()}
    hist = None
    for b in sorted(kinds):
        rows = ev.where(f"batch_seq = {b}").drop("batch_seq")
        if hist is None:
            hist = B.stamp(rows, b).select(*TABLE)
        else:
            hist = H.apply_batch(hist, rows, b, kinds[b], columns=brute.TRIP).checkpoint()
    assert_same_rows(hist, one_pass.collect(), TABLE)
