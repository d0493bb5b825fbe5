"""Compaction, late corrections, restatements and resumed tables against batch-by-batch folds."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import brute
import pytest
from helpers import assert_same_rows

from keyledger.plans import common as C
from keyledger.plans import quality, replays, revisions, timelines
from keyledger.sources import storage
from keyledger.sources.versions import VersionedTable
from keyledger.streaming import feed_stream

TABLE = ["key", *brute.TRIP, "current", "effectiveDate", "endDate"]


def _inputs(d):
    return brute.read_rows(f"{d}/trip_feed.parquet"), brute.read_rows(f"{d}/feed_batches.parquet")


def _changed(spark, sf001, path, drop=None, manifest=None):
    """A copy of the small tables without the lines of one batch, or with a changed manifest."""
    feed = spark.read.parquet(f"{sf001}/trip_feed.parquet")
    (feed.where(f"batch_seq <> {drop}") if drop else feed).write.parquet(f"{path}/trip_feed.parquet")
    batches = spark.read.parquet(f"{sf001}/feed_batches.parquet")
    (manifest(batches) if manifest else batches).write.parquet(f"{path}/feed_batches.parquet")
    spark.read.parquet(f"{sf001}/trip_history.parquet").write.parquet(f"{path}/trip_history.parquet")
    return str(path)


def test_compaction(spark, data_dir):
    feed, _ = _inputs(data_dir)
    first = min(r["batch_seq"] for r in feed)
    expected, open_ = [], {}
    for b, rows in enumerate(brute.upsert_versions(feed), first):
        for r in rows:
            if r["key"] is None:
                if r["effectiveDate"] == b:
                    expected.append(dict(r))
                continue
            cur = open_.get(r["key"])
            if cur is None or any(not brute.same(cur[c], r[c]) for c in brute.TRIP):
                if cur:
                    cur["current"], cur["endDate"] = False, b
                open_[r["key"]] = {**r, "current": True, "effectiveDate": b, "endDate": None}
                expected.append(open_[r["key"]])
    assert_same_rows(timelines.history_compaction(spark, data_dir), expected, TABLE)


def test_compaction_of_full_copies_and_its_check(spark):
    table = VersionedTable(spark, f"{storage.run_folder(spark, 't-compact')}/t")
    at = dt.datetime(2026, 3, 1)
    row = lambda key, amount, b: (key, at, 1.0, amount, True, b, None)
    schema = "key BIGINT, tpep_dropoff_datetime TIMESTAMP_NTZ, trip_distance DOUBLE, total_amount DOUBLE, current BOOLEAN, effectiveDate INT, endDate INT"
    versions = [
        [row(1, 5.0, 7), row(None, 2.0, 7), row(None, 2.0, 7)],
        [row(1, 5.0, 8), row(None, 2.0, 7), row(None, 2.0, 7), row(2, None, 8)],
        [row(None, 2.0, 7), row(None, 2.0, 7), row(2, None, 9)],
        [row(1, 5.0, 10), row(None, 2.0, 7), row(None, 2.0, 7), row(2, 1.0, 10)],
    ]
    for b, rows in enumerate(versions, 7):
        table.commit(spark.createDataFrame(rows, schema), batch_seq=b)
    history = timelines.compact_versions(table)
    found = Counter((r.key, r.total_amount, r.effectiveDate, r.endDate) for r in history.collect())
    assert found == Counter({(1, 5.0, 7, 9): 1, (1, 5.0, 10, None): 1, (2, None, 8, 10): 1, (2, 1.0, 10, None): 1, (None, 2.0, 7, None): 2})
    timelines.check_compaction(table, history)
    with pytest.raises(timelines.VersionMismatchError, match=r"\[1, 2\]"):
        timelines.check_compaction(table, history.where("total_amount is not null"))


def _late_expected(feed, manifest):
    first = {}
    for m in manifest:
        first[m["batch_seq"]] = min(m["delivered_at"], first.get(m["batch_seq"], m["delivered_at"]))
    present = {r["batch_seq"] for r in feed}
    out = []
    for late in sorted(present & set(first)):
        before = {b for b in present & set(first) if first[b] < first[late]}
        if max(before, default=late) > late:
            old, new = (
                Counter(tuple(r[c] for c in TABLE) for r in brute.history([r for r in feed if r["batch_seq"] in s], manifest))
                for s in (before, before | {late})
            )
            out += [(late, "removed", *r) for r in old - new] + [(late, "added", *r) for r in new - old]
    return out


@pytest.mark.parametrize("late", [None, 110])
def test_late_batches(spark, sf001, tmp_path, late):
    from pyspark.sql import functions as F

    path = sf001
    if late:  # a cumulative batch that comes four days late
        later = F.when(F.col("batch_seq") == late, F.expr("delivered_at + interval 4 days")).otherwise(F.col("delivered_at"))
        path = _changed(spark, sf001, tmp_path, manifest=lambda m: m.withColumn("delivered_at", later))
        feed, manifest = brute.read_rows(f"{path}/trip_feed.parquet"), brute.read_rows(f"{path}/feed_batches.parquet")
    else:
        feed, manifest = _inputs(path)
    expected = _late_expected(feed, manifest)
    assert {r[0] for r in expected} == ({125, late} if late else {125})
    got = timelines.late_batch_correction(spark, path)
    assert Counter(map(tuple, got.collect())) == Counter(expected)


def test_history_as_known_at_every_delivery(spark, sf001):
    feed, manifest = _inputs(sf001)
    known = timelines.history_as_known(spark, sf001)
    rows = [r.asDict() for r in known.collect()]
    first = {}
    for m in manifest:
        first[m["batch_seq"]] = min(m["delivered_at"], first.get(m["batch_seq"], m["delivered_at"]))
    highest = max(r["batch_seq"] for r in feed)
    naive = lambda t: t.replace(tzinfo=None)
    times = sorted({t for b, t in first.items() if b <= highest})
    for at in times:
        batches = {b for b, t in first.items() if t <= at}
        expected = brute.history([r for r in feed if r["batch_seq"] in batches], manifest)
        held = [r for r in rows if naive(r["known_from"]) <= naive(at) and (r["known_to"] is None or naive(r["known_to"]) > naive(at))]
        assert Counter(tuple(r[c] for c in TABLE) for r in held) == Counter(tuple(r[c] for c in TABLE) for r in expected), at
    # Stretches are unbroken: none begins where another of the same row ends.
    ends = {(*[r[c] for c in TABLE], r["known_to"]) for r in rows}
    assert not ends & {(*[r[c] for c in TABLE], r["known_from"]) for r in rows}
    assert_same_rows(timelines.as_known(known, times[-1]), brute.history(feed, manifest), TABLE)


def test_revenue_after_every_batch(spark, data_dir):
    feed, manifest = _inputs(data_dir)
    expected = {}
    for b, rows in brute.sync_versions(feed, manifest):
        for r in rows:
            expected.setdefault((b, r["tpep_dropoff_datetime"].date()), []).append(r["total_amount"])
    got = {(r.batch_seq, r.trip_date): (r.trips, r.revenue) for r in timelines.revenue_as_reported(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for at, amounts in expected.items():
        held = [a for a in amounts if a is not None]
        assert got[at][0] == len(amounts)
        assert (got[at][1] is None and not held) or got[at][1] == pytest.approx(sum(held), rel=1e-12, abs=1e-12)


def test_resumed_table(spark, data_dir, tmp_path):
    feed, _ = _inputs(data_dir)
    expected, low = [], (dt.datetime.min, float("-inf"))
    for v, rows in enumerate(brute.upsert_versions(feed)):
        order = lambda r: [(r[c] is not None, r[c] if r[c] is not None else 0) for c in ("key", *brute.TRIP, "effectiveDate")]
        expected += [{"version": v, "row_pos": i, **r} for i, r in enumerate(sorted(rows, key=order), 1)]
    path = f"{tmp_path}/table"
    VersionedTable(spark, path).create(spark.range(3), batch_seq=999)  # is replaced
    assert_same_rows(replays.resume_table_at_path(spark, data_dir, path), expected, ["version", "row_pos", *TABLE])
    reopened = VersionedTable(spark, path)
    assert reopened.versions() == list(range(40)) and reopened.read(25).count() == sum(r["version"] == 25 for r in expected)
    timelines.check_compaction(reopened, timelines.compact_versions(reopened))
    with pytest.raises(Exception, match="not after the batches"):
        replays.upsert_batches(spark, data_dir, path, 130, 131)


def test_a_resumed_table_has_versions_for_batches_without_lines(spark, sf001, tmp_path):
    path = _changed(spark, sf001, tmp_path, drop=120)
    got = Counter(r.version for r in replays.resume_table_at_path(spark, path).select("version").collect())
    assert len(got) == 40 and got[20] == got[19]


def test_earlier_rows_last_until_their_key_comes_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replays, "ROWS_PER_TASK", 3)
    at = dt.datetime(2026, 3, 1)
    # Made-up lines. Key 1 comes again in the first new batch, 2 in a later one, 3 never, 4 is new; keyless lines stay.
    sent = [(1, 100), (2, 100), (3, 100), (None, 100), (None, 100), (2, 101), (1, 102), (4, 102), (None, 102), (2, 103), (1, 103)]
    lines = [(k, b, i, at, 1.0, None if i % 3 == 0 else float(i % 2)) for i, (k, b) in enumerate(sent)]
    schema = "key BIGINT, batch_seq INT, line_no BIGINT, tpep_dropoff_datetime TIMESTAMP_NTZ, trip_distance DOUBLE, total_amount DOUBLE"
    spark.createDataFrame(lines + lines[:5], schema).write.parquet(f"{tmp_path}/trip_feed.parquet")
    got = replays.resume_table_at_path(spark, str(tmp_path), f"{tmp_path}/table", 100, 102, 103).collect()
    expected, keyed, loose = [], {}, []
    for version, batch in enumerate(range(100, 104)):
        for k, b, _, _, _, amount in (r for r in lines if r[1] == batch):
            if k is None:
                loose.append((-1, amount is not None, amount or 0.0, b))
            else:
                keyed[k] = (k, amount is not None, amount or 0.0, b)
        expected.append([(version, i, *r) for i, r in enumerate(sorted([*loose, *keyed.values()]), 1)])
    row = lambda r: (r.version, r.row_pos, -1 if r.key is None else r.key, r.total_amount is not None, r.total_amount or 0.0, r.effectiveDate)
    # A version's rows come out in their order.
    assert [[row(r) for r in got if r.version == v] for v in range(4)] == expected


def test_merge_methods_compared(spark, data_dir):
    feed, _ = _inputs(data_dir)
    history = {r["key"]: r for r in brute.close_insert_fold(feed, keep_key=False)[-1] if r["key"] is not None}
    expected = []
    for r in brute.upsert_versions(feed)[-1]:
        if r["key"] is None:
            continue
        h = history.get(r["key"])
        outcome = "key_lost" if h is None else "closed" if not h["current"] else "same" if brute.same(h["total_amount"], r["total_amount"]) else "stale"
        expected.append((r["key"], outcome, r["total_amount"], h and h["total_amount"], h and h["endDate"]))
    assert Counter(map(tuple, replays.compare_merge_methods(spark, data_dir).collect())) == Counter(expected)
    assert {r[1] for r in expected} >= {"key_lost", "closed", "same"}


def test_an_empty_cumulative_batch_closes_the_history(spark, sf001, tmp_path):
    path = _changed(spark, sf001, tmp_path, drop=130)
    for job in (revisions.build_history_feed, revisions.extend_legacy_history, feed_stream.stream_feed_history):
        rows = job(spark, path).where("key is not null and effectiveDate < 130")
        assert rows.where("current or endDate > 130").count() == 0 and rows.where("endDate = 130").count() > 0
    summary = {r.batch_seq: r.deleted for r in revisions.batch_change_summary(spark, path).collect()}
    assert summary[130] == C.feed_history(spark, path).where("endDate = 130").count()


def test_recovered_keys(spark, data_dir):
    feed, _ = _inputs(data_dir)
    lines = brute.distinct_lines(feed).values()
    what = lambda r: tuple(r[c] for c in quality.TRIP_IDENTITY)
    keys, said, expected = {}, {}, []
    for r in lines:
        if r["key"] not in (None, 0):
            if None not in what(r):
                keys.setdefault(what(r), set()).add(r["key"])
            said.setdefault(r["key"], []).append((r["batch_seq"], r["line_no"]))
    unkeyed = [(r, keys.get(what(r), set())) for r in lines if r["key"] in (None, 0)]
    for r, found in unkeyed:
        if len(found) == 1:
            said[min(found)].append((r["batch_seq"], r["line_no"]))
    for r, found in unkeyed:
        at, one = (r["batch_seq"], r["line_no"]), min(found) if len(found) == 1 else None
        outcome = "unknown" if not found else "recovered" if one is not None else "ambiguous"
        expected.append((*at, outcome, one, None if one is None else at == max(said[one])))
    assert Counter(map(tuple, quality.recover_missing_keys(spark, data_dir).collect())) == Counter(expected)
