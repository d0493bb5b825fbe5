"""Brute-force, batch-by-batch folds in plain Python: the oracle of the tests.

They follow the merge rules one batch at a time over small tables read with
pyarrow, independently of the Spark plans under test.
"""

from __future__ import annotations

import datetime as _dt
import math
import re as _re

import pyarrow.parquet as pq

TRIP = ("tpep_dropoff_datetime", "trip_distance", "total_amount")


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def same(a, b) -> bool:
    """Null-safe equality (NaN never occurs in the tables)."""
    if a is None or b is None:
        return a is None and b is None
    return a == b


def distinct_lines(feed: list[dict]) -> dict:
    out = {}
    for r in feed:
        out[(r["batch_seq"], r["line_no"])] = r
    return out


def batch_rows(feed: list[dict]) -> dict[int, dict]:
    """batch -> {key: line with highest line_no}, NULL keys left out."""
    per: dict[int, dict] = {}
    for (b, ln), r in sorted(distinct_lines(feed).items()):
        if r["key"] is None:
            continue
        per.setdefault(b, {})[r["key"]] = r
    return per


def null_lines(feed: list[dict]) -> list[dict]:
    return [r for (_, _), r in sorted(distinct_lines(feed).items()) if r["key"] is None]


def kinds(manifest: list[dict]) -> dict[int, bool]:
    first: dict[int, dict] = {}
    for m in manifest:
        b = m["batch_seq"]
        if b not in first or m["delivered_at"] < first[b]["delivered_at"]:
            first[b] = m
    return {b: (m["kind"] or "").strip().lower() == "cumulative" for b, m in first.items()}


def history(feed, manifest, tracked=("total_amount",), columns=TRIP, upto=None):
    cum = kinds(manifest)
    per = batch_rows(feed)
    rows, open_ = [], {}
    for b in sorted(per):
        if upto is not None and b > upto:
            break
        batch = per[b]
        for k, r in batch.items():
            cur = open_.get(k)
            if cur is not None and all(same(cur[c], r[c]) for c in tracked):
                continue
            if cur is not None:
                cur["current"], cur["endDate"] = False, b
            new = {"key": k, **{c: r[c] for c in columns}, "current": True, "effectiveDate": b, "endDate": None}
            rows.append(new)
            open_[k] = new
        if cum.get(b, False):
            for k in [k for k in open_ if k not in batch]:
                open_[k]["current"], open_[k]["endDate"] = False, b
                del open_[k]
        open_ = {k: v for k, v in open_.items() if v["current"]}
    return rows


def upsert_versions(feed):
    """State after each batch of the upsert replay (no deletes); list of row lists."""
    per = batch_rows(feed)
    nulls = null_lines(feed)
    state: dict = {}
    null_rows: list = []
    out = []
    for b in sorted({r["batch_seq"] for r in feed}):
        for k, r in per.get(b, {}).items():
            state[k] = {"key": k, **{c: r[c] for c in TRIP}, "current": True, "effectiveDate": b, "endDate": None}
        null_rows += [
            {"key": None, **{c: r[c] for c in TRIP}, "current": True, "effectiveDate": b, "endDate": None}
            for r in nulls
            if r["batch_seq"] == b
        ]
        out.append(list(state.values()) + list(null_rows))
    return out


def rows_key(r: dict, cols) -> tuple:
    out = []
    for c in cols:
        v = r[c]
        if isinstance(v, float) and math.isnan(v):
            v = "nan"
        out.append((v is None, "" if v is None else v))
    return tuple(out)


def as_multiset(rows, cols) -> list:
    return sorted((tuple(r[c] for c in cols) for r in rows), key=lambda t: [(x is None, str(x)) for x in t])


# ---------------------------------------------------------------- batch tools
FEED_COLS = (
    "key", "batch_seq", "line_no", "vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime",
    "passenger_count", "trip_distance", "payment_type", "fare_amount", "tip_amount", "total_amount",
    "store_and_fwd_flag", "raw_extra",
)


def ordered_lines(feed):
    return [r for _, r in sorted(distinct_lines(feed).items())]


def first_seen(feed):
    out = {}
    for r in ordered_lines(feed):
        if r["key"] is not None and r["key"] not in out:
            out[r["key"]] = r
    return list(out.values())


def dedupe_last_per_batch(feed):
    return [r for b in batch_rows(feed).values() for r in b.values()]


def consolidate(feed, manifest, deleted=0):
    cum = kinds(manifest)
    batches = sorted({r["batch_seq"] for r in feed})
    base = max(b for b in batches if cum.get(b))
    out = {}
    for r in ordered_lines(feed):
        if r["batch_seq"] >= base:
            out[r["key"]] = r
    return [r for k, r in out.items() if k != deleted]


# ---------------------------------------------------------------- folds
def stamp(r, b, key="key"):
    return {"key": r[key], **{c: r[c] for c in TRIP}, "current": True, "effectiveDate": b, "endDate": None}


def sync_versions(feed, manifest):
    cum = kinds(manifest)
    per = batch_rows(feed)
    state, out = {}, []
    for b in sorted({r["batch_seq"] for r in feed}):
        batch = per.get(b, {})
        if cum.get(b):
            state = {k: v for k, v in state.items() if k in batch}
        for k, r in batch.items():
            state[k] = stamp(r, b)
        out.append((b, list(state.values())))
    return out


def close_insert_fold(feed, keep_key):
    """Close changed current rows, insert unknown keys (key dropped unless keep_key)."""
    per = batch_rows(feed)
    nulls = null_lines(feed)
    batches = sorted({r["batch_seq"] for r in feed})
    rows = []
    versions = []
    for i, b in enumerate(batches):
        lines = list(per.get(b, {}).values())
        loose = [r for r in nulls if r["batch_seq"] == b]
        if i == 0:
            rows = [stamp(r, b) for r in lines] + [stamp(r, b) for r in loose]
        else:
            keys = {}
            for row in rows:
                if row["key"] is not None:
                    keys.setdefault(row["key"], []).append(row)
            updates = []
            for r in lines:
                for row in keys.get(r["key"], []):
                    if row["current"] and r["total_amount"] is not None and row["total_amount"] is not None and row["total_amount"] != r["total_amount"]:
                        updates.append(row)
            inserts = []
            for r in lines + loose:
                if r["key"] is None or r["key"] not in keys:
                    new = stamp(r, b)
                    if not keep_key:
                        new["key"] = None
                    inserts.append(new)
            for row in updates:
                row["current"], row["endDate"] = False, b
            rows = rows + inserts
        versions.append([dict(r) for r in rows])
    return versions


def delivery_fold(feed, manifest):
    per = batch_rows(feed)
    nulls = null_lines(feed)
    present = {r["batch_seq"] for r in feed}
    apps = sorted((m["delivered_at"], m["batch_seq"]) for m in manifest if m["batch_seq"] in present)
    state, loose = {}, []
    for _, b in apps:
        for k, r in per.get(b, {}).items():
            state[k] = stamp(r, b)
        loose += [stamp(r, b) for r in nulls if r["batch_seq"] == b]
    return list(state.values()) + loose, len(apps)


# ---------------------------------------------------------------- quality
def key_validation(feed, manifest):
    by_batch = {}
    for r in feed:
        by_batch.setdefault(r["batch_seq"], []).append(r)
    first = {}
    for m in sorted(manifest, key=lambda m: m["delivered_at"]):
        first.setdefault(m["batch_seq"], (m["kind"] or "").strip().lower())
    out = []
    for b, rows in by_batch.items():
        lines = {r["line_no"]: r for r in rows}
        keys = {}
        for r in lines.values():
            if r["key"] is not None:
                keys.setdefault(r["key"], set()).add(r["line_no"])
        out.append({
            "batch_seq": b, "kind": first.get(b), "lines": len(rows), "distinct_lines": len(lines),
            "null_key_lines": sum(1 for r in lines.values() if r["key"] is None),
            "keys": len(keys), "repeated_keys": sum(1 for v in keys.values() if len(v) >= 2),
        })
    return out


def rejected(feed):
    out = []
    best = {}
    lines = distinct_lines(feed)
    for (b, ln), r in lines.items():
        if r["key"] is not None:
            best[(b, r["key"])] = max(best.get((b, r["key"]), ln), ln)
    for (b, ln), r in lines.items():
        if r["key"] is None:
            out.append({"batch_seq": b, "line_no": ln, "key": None, "reason": "null_key"})
        elif ln < best[(b, r["key"])]:
            out.append({"batch_seq": b, "line_no": ln, "key": r["key"], "reason": "superseded"})
    return out


# ---------------------------------------------------------------- history analytics
def analytics(feed, manifest):
    """Per-batch reports derived by replaying the feed batch by batch."""
    cum = kinds(manifest)
    per = batch_rows(feed)
    seen, open_, hist = set(), {}, []
    deleted, returned_list, audit, summary, states, reconcile = [], [], [], [], [], []
    last_deleted = {}
    t1 = {}
    first_cum = None
    for b in sorted(per):
        batch = per[b]
        counts = dict(new_keys=0, returned=0, changed=0, unchanged=0, deleted=0)
        if cum.get(b):
            if first_cum is None:
                first_cum = b
            else:
                shared = [k for k in batch if k in t1]
                reconcile.append({
                    "batch_seq": b, "state_keys": len(t1), "batch_keys": len(batch),
                    "missing": sum(1 for k in t1 if k not in batch),
                    "unannounced": sum(1 for k in batch if k not in t1),
                    "changed": sum(1 for k in shared if not same(t1[k], batch[k]["total_amount"])),
                    "unchanged": sum(1 for k in shared if same(t1[k], batch[k]["total_amount"])),
                })
        for k, r in batch.items():
            cur = open_.get(k)
            if k not in seen:
                counts["new_keys"] += 1
            elif cur is None:
                counts["returned"] += 1
                d_at, d_amt = last_deleted[k]
                returned_list.append({"key": k, "deleted_at": d_at, "returned_at": b, "same_amount": same(d_amt, r["total_amount"])})
            elif same(cur["total_amount"], r["total_amount"]):
                counts["unchanged"] += 1
                continue
            else:
                counts["changed"] += 1
                audit.append({"key": k, "batch_seq": b, "old_amount": cur["total_amount"], "new_amount": r["total_amount"]})
            if cur is not None:
                cur["current"], cur["endDate"] = False, b
            new = {"key": k, **{c: r[c] for c in TRIP}, "current": True, "effectiveDate": b, "endDate": None}
            hist.append(new)
            open_[k] = new
            seen.add(k)
        if cum.get(b):
            t1 = {k: v for k, v in t1.items() if k in batch}
            for k in [k for k in open_ if k not in batch]:
                row = open_.pop(k)
                row["current"], row["endDate"] = False, b
                deleted.append({"batch_seq": b, "key": k, "last_amount": row["total_amount"]})
                last_deleted[k] = (b, row["total_amount"])
                counts["deleted"] += 1
        for k, r in batch.items():
            t1[k] = r["total_amount"]
        summary.append({"batch_seq": b, **counts})
        states.append({
            "batch_seq": b, "upsert_rows": len(seen), "type1_rows": len(t1),
            "history_rows": len(hist), "open_rows": len(open_),
        })
    return dict(history=hist, deleted=deleted, returned=returned_list, audit=audit,
                summary=summary, states=states, reconcile=reconcile)


# ---------------------------------------------------------------- landing files

HEADER = "key,tpep_dropoff_datetime,trip_distance,total_amount"
_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _unq(f):
    f = f.strip()
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        return f[1:-1]
    return f


def parse_landing(rows):
    """(accepted, rejected) landing lines by the ingestion rules."""
    acc, rej = [], []
    for r in rows:
        line = r["line"]
        if line.endswith("\r"):
            line = line[:-1]
        if r["line_no"] == 1 and line.startswith("\ufeff"):
            line = line[1:]
        if line.strip() == "" or line == HEADER:
            continue
        b = int(_re.search(r"batch=([0-9]+)", r["file_name"]).group(1))
        parts = line.split(",")
        base = {"file_name": r["file_name"], "line_no": r["line_no"], "batch_seq": b}
        if len(parts) != 4:
            rej.append(base)
            continue
        k, ts, dist, amt = (_unq(p) for p in parts)
        ok = True
        if k == "":
            key = None
        elif _re.fullmatch(r"[+-]?[0-9]+", k) and -(2**63) <= int(k) < 2**63:
            key = int(k)
        else:
            ok = False
        stamp = None
        if ok and _re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}", ts):
            try:
                stamp = _dt.datetime.strptime(ts.replace("T", " "), "%Y-%m-%d %H:%M:%S")
            except ValueError:
                ok = False
        else:
            ok = False
        if ok and not _re.fullmatch(_NUM, dist):
            ok = False
        if ok and not (amt == "" or amt.lower() == "null" or _re.fullmatch(_NUM, amt)):
            ok = False
        if not ok:
            rej.append(base)
            continue
        acc.append({
            **base, "key": key, "tpep_dropoff_datetime": stamp, "trip_distance": float(dist),
            "total_amount": None if amt == "" or amt.lower() == "null" else float(amt),
            "current": True, "effectiveDate": b, "endDate": None,
        })
    return acc, rej


def landing_batches(accepted):
    """batch -> {key: row with greatest (file_name, line_no)}, NULL keys aside."""
    per = {}
    for r in sorted(accepted, key=lambda r: (r["file_name"], r["line_no"])):
        if r["key"] is not None:
            per.setdefault(r["batch_seq"], {})[r["key"]] = r
    return per


def continue_fold(rows, per, cum, tracked=("total_amount",)):
    """Apply batches ``per`` (batch -> {key: row}) to history ``rows`` (modified copies)."""
    rows = [dict(r) for r in rows]
    open_ = {}
    for r in rows:
        if r["key"] is not None and r["current"]:
            cur = open_.get(r["key"])
            if cur is None or r["effectiveDate"] > cur[0]["effectiveDate"]:
                open_[r["key"]] = [r]
            elif r["effectiveDate"] == cur[0]["effectiveDate"]:
                cur.append(r)
    for b in sorted(per):
        batch = per[b]
        for k, r in batch.items():
            cur = open_.get(k)
            if cur is not None and all(same(cur[0][c], r[c]) for c in tracked):
                continue
            for c in cur or []:
                c["current"], c["endDate"] = False, b
            new = {"key": k, **{c: r[c] for c in TRIP}, "current": True, "effectiveDate": b, "endDate": None}
            rows.append(new)
            open_[k] = [new]
        if cum.get(b):
            for k in [k for k in open_ if k not in batch]:
                for c in open_.pop(k):
                    c["current"], c["endDate"] = False, b
    return rows
