"""Landing CSV lines: validation rules, ingestion, and applying pending batches."""

from __future__ import annotations

import brute
from helpers import assert_same_rows

from keyledger.operators import landing as LV
from keyledger.plans import batch_tools as T
from keyledger.plans import landing as L
from keyledger.plans import revisions as R
from keyledger.plans import replays as P

TABLE = ["key", "tpep_dropoff_datetime", "trip_distance", "total_amount", "current", "effectiveDate", "endDate"]
ROW = ["file_name", "line_no", "batch_seq", "key", "tpep_dropoff_datetime", "trip_distance", "total_amount"]

# Invented dirty lines, made up for this test, one per validation rule.
DIRTY = [
    (1, "\ufeffkey,tpep_dropoff_datetime,trip_distance,total_amount", None),
    (2, "1,2026-03-01 10:00:00,1.5,10.25", "ok"),
    (3, "2,2026-03-01 10:00:00,1.5,10.25\r", "ok"),
    (4, "", None),
    (5, "   ", None),
    (6, "key,tpep_dropoff_datetime,trip_distance,total_amount", None),
    (7, "3,2026-03-01 10:00:00,1.5", "field_count"),
    (8, "4,2026-03-01 10:00:00,1.5,2.0,N", "field_count"),
    (9, ",2026-03-01 10:00:00,1.5,2.0", "ok"),
    (10, " 5 ,2026-03-01 10:00:00,1.5,2.0", "ok"),
    (11, '6,2026-03-01 10:00:00,1.5,"7.5"', "ok"),
    (12, "7,2026-03-01 10:00:00,1.5,", "ok"),
    (13, "8,2026-03-01 10:00:00,1.5,NULL", "ok"),
    (14, "9,2026-03-01T10:00:00,1.5,3", "ok"),
    (15, "x9,2026-03-01 10:00:00,1.5,3", "bad_key"),
    (16, "10,2026-13-01 10:00:00,1.5,3", "bad_dropoff"),
    (17, "11,2026-03-01,1.5,3", "bad_dropoff"),
    (18, "12,2026-03-01 10:00:00,,3", "bad_distance"),
    (19, "13,2026-03-01 10:00:00,1.5,abc", "bad_amount"),
    (20, "99999999999999999999,2026-03-01 10:00:00,1.5,3", "bad_key"),
]


def test_validation_rules(spark):
    lines = spark.createDataFrame(
        [("landing/cum_incr/batch=140/trips-00000.csv", n, text) for n, text, _ in DIRTY],
        "file_name STRING, line_no INT, line STRING",
    )
    got = {r["line_no"]: r for r in LV.classify_lines(lines).collect()}
    for n, text, expect in DIRTY:
        reason = got[n]["reason"]
        if expect is None:
            assert reason == "skipped", (n, text, reason)
        elif expect == "ok":
            assert reason is None, (n, text, reason)
        else:
            assert reason == expect, (n, text, reason)
    assert got[9]["key"] is None and got[10]["key"] == 5 and got[11]["total_amount"] == 7.5
    assert got[12]["total_amount"] is None and got[13]["total_amount"] is None
    assert got[14]["tpep_dropoff_datetime"] == got[2]["tpep_dropoff_datetime"]
    assert all(r["batch_seq"] == 140 for r in got.values())


def _landing(d):
    return brute.parse_landing(brute.read_rows(f"{d}/landing_lines.parquet"))


def test_ingest_matches_parser(spark, data_dir):
    acc, rej = _landing(data_dir)
    got = L.ingest_landing_csv(spark, data_dir)
    assert_same_rows(got, acc, [*ROW, "current", "effectiveDate", "endDate"])
    assert got.columns == [*ROW, "current", "effectiveDate", "endDate"]
    rejected = LV.rejected_lines(L.landing_classified(spark, data_dir))
    assert_same_rows(rejected, rej, ["file_name", "line_no", "batch_seq"])


def test_union_feed_and_landing(spark, data_dir):
    acc, _ = _landing(data_dir)
    feed = brute.read_rows(f"{data_dir}/trip_feed.parquet")
    cols = ["batch_seq", "line_no", "key", *brute.TRIP, "origin"]
    exp = [{**r, "origin": "feed"} for r in feed] + [{**r, "origin": "landing"} for r in acc]
    assert_same_rows(T.union_feed_and_landing(spark, data_dir), exp, cols)


def test_landing_change_preview(spark, data_dir):
    feed = brute.read_rows(f"{data_dir}/trip_feed.parquet")
    man = brute.read_rows(f"{data_dir}/feed_batches.parquet")
    hist = brute.history(feed, man)
    pending = brute.landing_batches(_landing(data_dir)[0]).get(140, {})
    seen = {r["key"] for r in hist}
    opened = {r["key"]: r for r in hist if r["current"]}
    exp = []
    for k, r in pending.items():
        old = opened[k]["total_amount"] if k in opened else None
        cls = "new" if k not in seen else "returning" if k not in opened else "unchanged" if brute.same(old, r["total_amount"]) else "changed"
        exp.append({"key": k, "class": cls, "old_amount": old, "new_amount": r["total_amount"]})
    assert_same_rows(L.landing_change_preview(spark, data_dir), exp)


def test_apply_landing_to_history(spark, data_dir):
    feed = brute.read_rows(f"{data_dir}/trip_feed.parquet")
    man = brute.read_rows(f"{data_dir}/feed_batches.parquet")
    per = brute.landing_batches(_landing(data_dir)[0])
    exp = brute.continue_fold(brute.history(feed, man), per, brute.kinds(man))
    assert_same_rows(L.apply_landing_to_history(spark, data_dir), exp, TABLE)


def test_upsert_landing_into_state(spark, data_dir):
    feed = brute.read_rows(f"{data_dir}/trip_feed.parquet")
    man = brute.read_rows(f"{data_dir}/feed_batches.parquet")
    state = {r["key"]: r for r in brute.sync_versions(feed, man)[-1][1]}
    for b, rows in sorted(brute.landing_batches(_landing(data_dir)[0]).items()):
        for k, r in rows.items():
            state[k] = brute.stamp(r, b)
    assert_same_rows(L.upsert_landing_into_state(spark, data_dir), list(state.values()), TABLE)


def test_extend_legacy_history(spark, data_dir):
    feed = brute.read_rows(f"{data_dir}/trip_feed.parquet")
    man = brute.read_rows(f"{data_dir}/feed_batches.parquet")
    legacy = []
    for r in brute.read_rows(f"{data_dir}/trip_history.parquet"):
        end = r["endDate"]
        legacy.append({
            **r,
            "current": (r["current"] or "").strip().lower() == "true",
            "endDate": None if end is None or end.strip().lower() == "null" else int(end),
        })
    exp = brute.continue_fold(legacy, brute.batch_rows(feed), brute.kinds(man))
    assert_same_rows(R.extend_legacy_history(spark, data_dir), exp, TABLE)


def test_sync_state_is_last_version(spark, sf001):
    assert_same_rows(P.sync_latest_cumulative(spark, sf001), P.C.sync_state(spark, sf001).collect(), TABLE)


def test_landing_quarantine_report(spark, data_dir):
    _, rej = _landing(data_dir)
    per = {}
    for r in rej:
        per[r["file_name"]] = per.get(r["file_name"], 0) + 1
    got = {}
    for r in L.landing_quarantine_report(spark, data_dir).collect():
        got[r["file_name"]] = got.get(r["file_name"], 0) + r["lines"]
        assert r["reason"] in {"field_count", "bad_key", "bad_dropoff", "bad_distance", "bad_amount", "no_batch_number"}
    assert got == per


def test_upsert_of_changing_columns(spark, data_dir):
    feed = brute.read_rows(f"{data_dir}/trip_feed.parquet")
    wide = [c for c in brute.FEED_COLS if c not in ("key", "batch_seq", "line_no", *brute.TRIP)]
    low = lambda v: (v is not None, v if v is not None else 0)
    state = {}
    for r in brute.read_rows(f"{data_dir}/trip_history.parquet"):
        if r["key"] is None or r["current"].strip().lower() != "true":
            continue
        rank = lambda x: [low(x[c]) for c in ("effectiveDate", "total_amount", "tpep_dropoff_datetime", "trip_distance")]
        if r["key"] not in state or rank(r) > rank(state[r["key"]]):
            state[r["key"]] = {c: r[c] for c in ("key", *brute.TRIP, "effectiveDate")}
    legacy = len(state)
    accepted, _ = brute.parse_landing(brute.read_rows(f"{data_dir}/landing_lines.parquet"))
    for columns, batches in (((*brute.TRIP, *wide), brute.batch_rows(feed)), (brute.TRIP, brute.landing_batches(accepted))):
        for b in sorted(batches):
            for k, r in batches[b].items():
                state.setdefault(k, {"key": k}).update({c: r[c] for c in columns}, effectiveDate=b)
    got = L.upsert_changing_columns(spark, data_dir)
    assert got.columns == ["key", *brute.TRIP, *wide, "effectiveDate"]
    assert_same_rows(got, [{c: r.get(c) for c in got.columns} for r in state.values()])
    assert legacy > 0
