"""Ranked search against scores that are computed for every document and item."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from keyledger.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute(docs, items, k=10):
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted, out = {}, set()
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    for item, words in wanted.items():
        found = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * n // total
            found.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in words if c[t]), doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1) if score < 0}
    return out


@pytest.fixture(scope="module")
def tables():
    rng = np.random.default_rng(6)
    draw = lambda n: " ".join(f"w{int(x)}" for x in rng.zipf(1.4, n) if x < 5000)
    copied = draw(30)
    docs = [(i, draw(int(rng.integers(1, 80)))) for i in range(300)] + [(i, copied) for i in range(300, 450)]
    docs += [(900, None), (901, ""), (902, "-- !"), (None, copied), (903, "É_é W1,W1;w2\x00w2"), (904, "w3 " * 300_000 + "rareword")]
    items = [(i, draw(12)) for i in range(20)] + [(20, copied), (20, copied), (21, None), (22, "unheard of"), (None, "w1 rareword"), (23, "É é")]
    return docs, items


@pytest.mark.parametrize("small", [False, True])
def test_against_brute_force(spark, tables, monkeypatch, small):
    if small:
        for name, value in {"SEGMENT_BYTES": 2000, "QUERY_TERMS": 40, "_ADDED": 100}.items():
            monkeypatch.setattr(lexical_search, name, value)
    docs, items = tables
    index = lexical_search.build_index(spark.createDataFrame([(*r, 1, "x") for r in docs], "doc_id long, text string, m int, terms string"))
    found = lexical_search.search(index, spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, score int"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute(docs, items)


def test_empty_tables(spark, tables):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "w1")], "doc_id long, item_id long, text string")
    assert lexical_search.search(lexical_search.build_index(none), some).count() == 0
    assert lexical_search.search(lexical_search.build_index(some), none).count() == 0
