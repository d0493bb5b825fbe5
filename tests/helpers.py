"""Comparison helpers for the tests."""

from __future__ import annotations

from collections import Counter


def norm(v):
    return v


def bag(rows, cols) -> Counter:
    """Rows as a multiset of tuples over ``cols``."""
    out = Counter()
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else r
        out[tuple(norm(d[c]) for c in cols)] += 1
    return out


def assert_same_rows(df, expected, cols=None):
    cols = list(cols or df.columns)
    got = bag(df.collect(), cols)
    exp = bag(expected, cols)
    missing = exp - got
    extra = got - exp
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
