"""Data checks against plain-Python counts."""

from __future__ import annotations

import brute
from helpers import assert_same_rows

from keyledger.plans import quality as Q
from keyledger.plans import revisions as R


def test_key_validation(spark, data_dir):
    feed = brute.read_rows(f"{data_dir}/trip_feed.parquet")
    man = brute.read_rows(f"{data_dir}/feed_batches.parquet")
    assert_same_rows(Q.key_validation_report(spark, data_dir), brute.key_validation(feed, man))


def test_rejected_lines(spark, data_dir):
    feed = brute.read_rows(f"{data_dir}/trip_feed.parquet")
    assert_same_rows(Q.feed_rejected_lines(spark, data_dir), brute.rejected(feed))


def test_manifest_check(spark, data_dir):
    feed = brute.read_rows(f"{data_dir}/trip_feed.parquet")
    man = brute.read_rows(f"{data_dir}/feed_batches.parquet")
    present = {r["batch_seq"] for r in feed}
    per = {}
    for m in sorted(man, key=lambda m: m["delivered_at"]):
        per.setdefault(m["batch_seq"], []).append(m)
    first = {b: ms[0]["delivered_at"] for b, ms in per.items()}
    exp = [
        {
            "batch_seq": b,
            "kind": ms[0]["kind"].strip().lower(),
            "deliveries": len(ms),
            "late": any(c > b and first[c] < first[b] for c in per),
            "has_lines": b in present,
        }
        for b, ms in per.items()
    ]
    assert_same_rows(Q.manifest_delivery_check(spark, data_dir), exp, ["batch_seq", "kind", "deliveries", "late", "has_lines"])


def _legacy(d):
    rows = []
    for r in brute.read_rows(f"{d}/trip_history.parquet"):
        end = r["endDate"]
        rows.append({
            **r,
            "current": (r["current"] or "").strip().lower() == "true",
            "endDate": None if end is None or end.strip().lower() == "null" else int(end),
        })
    return rows


def test_legacy_normalize(spark, data_dir):
    exp = [r for r in _legacy(data_dir) if r["key"] is not None]
    assert_same_rows(R.legacy_history_normalize(spark, data_dir), exp)


def test_invariant_violations(spark, data_dir):
    per = {}
    for r in _legacy(data_dir):
        if r["key"] is not None:
            per.setdefault(r["key"], []).append(r)
    exp = []
    inf = 2**31 - 1
    for k, rs in per.items():
        opened = sum(r["current"] for r in rs)
        found = set()
        if opened >= 2:
            found.add("several_open")
        if opened == 0:
            found.add("no_open_row")
        for r in rs:
            if r["current"] and r["endDate"] is not None:
                found.add("open_with_end")
            if not r["current"] and r["endDate"] is None:
                found.add("closed_without_end")
            if r["endDate"] is not None and r["endDate"] <= r["effectiveDate"]:
                found.add("empty_range")
        spans = [(r["effectiveDate"], inf if r["endDate"] is None else r["endDate"]) for r in rs]
        spans = [s for s in spans if s[1] > s[0]]
        for i in range(len(spans)):
            for j in range(i + 1, len(spans)):
                a, b = spans[i], spans[j]
                if a[0] < b[1] and b[0] < a[1]:
                    found.add("overlap")
        exp += [{"key": k, "violation": v} for v in found]
    assert_same_rows(R.history_invariant_violations(spark, data_dir), exp)


def test_legacy_vs_first_cumulative(spark, data_dir):
    legacy = {}
    for r in _legacy(data_dir):
        if r["key"] is not None and r["current"]:
            cur = legacy.get(r["key"])
            if cur is None or (r["effectiveDate"], r["total_amount"] or 0) > (cur["effectiveDate"], cur["total_amount"] or 0):
                legacy[r["key"]] = r
    feed = brute.read_rows(f"{data_dir}/trip_feed.parquet")
    first = brute.batch_rows(feed)[100]
    exp = []
    for k in set(legacy) | set(first):
        la = legacy[k]["total_amount"] if k in legacy else None
        fa = first[k]["total_amount"] if k in first else None
        cls = "feed_only" if k not in legacy else "legacy_only" if k not in first else "unchanged" if brute.same(la, fa) else "changed"
        exp.append({"key": k, "class": cls, "legacy_amount": la, "feed_amount": fa})
    assert_same_rows(R.legacy_vs_first_cumulative(spark, data_dir), exp)


def test_late_arrival_report(spark, data_dir):
    feed = brute.read_rows(f"{data_dir}/trip_feed.parquet")
    man = brute.read_rows(f"{data_dir}/feed_batches.parquet")
    biz = {}
    for m in sorted(man, key=lambda m: m["delivered_at"]):
        biz.setdefault(m["batch_seq"], m["business_date"])
    per = {}
    for (b, _), r in brute.distinct_lines(feed).items():
        per.setdefault(b, []).append(r)
    exp = []
    for b, rows in per.items():
        d = biz.get(b)
        exp.append({
            "batch_seq": b,
            "business_date": d,
            "lines": len(rows),
            "late_lines": sum(1 for r in rows if d is not None and (d - r["tpep_dropoff_datetime"].date()).days > 14),
            "oldest_dropoff": min(r["tpep_dropoff_datetime"] for r in rows),
            "pickup_after_dropoff": sum(
                1 for r in rows
                if r["tpep_pickup_datetime"] is not None and r["tpep_pickup_datetime"] > r["tpep_dropoff_datetime"]
            ),
        })
    assert_same_rows(Q.late_arrival_report(spark, data_dir), exp)
