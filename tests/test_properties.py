"""Property tests on random small feeds: the one-pass plans equal batch-by-batch folds."""

from __future__ import annotations

import datetime as dt

import brute
from helpers import assert_same_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyledger.operators import batches as B
from keyledger.operators import history as H
from keyledger.operators import merge as M

FEED = (
    "key BIGINT, batch_seq INT, line_no BIGINT, tpep_dropoff_datetime TIMESTAMP_NTZ, "
    "trip_distance DOUBLE, total_amount DOUBLE"
)
TABLE = ["key", "tpep_dropoff_datetime", "trip_distance", "total_amount", "current", "effectiveDate", "endDate"]
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)

line = st.tuples(
    st.one_of(st.none(), st.integers(0, 5)),
    st.sampled_from([None, 1.0, 2.5, 2.75]),
)
feeds = st.lists(
    st.tuples(st.booleans(), st.lists(line, min_size=0, max_size=6)),
    min_size=1,
    max_size=5,
)


def _feed(spec):
    rows, manifest = [], []
    for i, (cumulative, lines) in enumerate(spec):
        b = 100 + i
        manifest.append({"batch_seq": b, "kind": "cumulative" if cumulative else "incremental", "delivered_at": T0 + dt.timedelta(days=i)})
        for n, (key, amount) in enumerate(lines):
            rows.append({"key": key, "batch_seq": b, "line_no": n + 2, "tpep_dropoff_datetime": T0,
                         "trip_distance": float(n), "total_amount": amount})
        if lines:
            rows.append(dict(rows[-1]))  # the last line read twice
    return rows, manifest


def _spark_inputs(spark, rows, manifest):
    df = spark.createDataFrame([tuple(r[c] for c in FEED_COLS) for r in rows], FEED)
    batch_list = spark.createDataFrame(
        [(m["batch_seq"], m["kind"] == "cumulative") for m in manifest], "batch_seq INT, cumulative BOOLEAN"
    )
    events = B.batch_unique(df).select("key", "batch_seq", *brute.TRIP)
    return df, events, batch_list


FEED_COLS = ["key", "batch_seq", "line_no", "tpep_dropoff_datetime", "trip_distance", "total_amount"]


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(feeds)
def test_history_equals_fold(spark, spec):
    rows, manifest = _feed(spec)
    _, events, batch_list = _spark_inputs(spark, rows, manifest)
    # Every manifest batch applies, also those left without lines.
    exp = brute.continue_fold([], {m["batch_seq"]: brute.batch_rows(rows).get(m["batch_seq"], {}) for m in manifest},
                              {m["batch_seq"]: m["kind"] == "cumulative" for m in manifest})
    got = H.build_history(events, batch_list, columns=list(brute.TRIP))
    assert_same_rows(got, exp, TABLE)
    opened = [r["key"] for r in got.collect() if r["current"]]
    assert len(opened) == len(set(opened))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(feeds)
def test_reapplying_newest_batch_changes_nothing(spark, spec):
    rows, manifest = _feed(spec)
    _, events, batch_list = _spark_inputs(spark, rows, manifest)
    hist = H.build_history(events, batch_list, columns=list(brute.TRIP))
    last = manifest[-1]
    again = events.where(f"batch_seq = {last['batch_seq']}").drop("batch_seq")
    after = H.apply_batch(hist, again, last["batch_seq"], last["kind"] == "cumulative", columns=list(brute.TRIP))
    assert_same_rows(after, hist.collect(), TABLE)
    state = B.stamp(events.where(f"batch_seq = {last['batch_seq']}"), last["batch_seq"]).select(*TABLE)
    assert_same_rows(M.upsert(state, state, ["key"]), state.collect(), TABLE)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(feeds)
def test_folded_upserts_equal_union_then_keep_last(spark, spec):
    rows, manifest = _feed(spec)
    _, events, _ = _spark_inputs(spark, rows, manifest)
    state = None
    for m in manifest:
        batch = B.stamp(events.where(f"batch_seq = {m['batch_seq']}"), m["batch_seq"]).select(*TABLE)
        state = batch if state is None else M.upsert(state, batch, ["key"])
    once = B.keep_one(events, ["key"], ["batch_seq"], keep="last")
    assert_same_rows(state, B.stamp(once, once["batch_seq"]).select(*TABLE).collect(), TABLE)
