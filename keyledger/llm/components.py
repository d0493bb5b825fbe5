"""Connected components of a graph whose edges never meet in one place.

Every task first runs union-find over the edges it holds, which leaves at
most one edge per node and task.  The forests are then joined by alternating
"large star" and "small star" steps: each node links its larger neighbours,
then its smaller ones, to the smallest node it knows.  Groups are only ever
reduced with ``min``, so a node with very many neighbours is no burden.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EDGE = pa.schema([("u", pa.int64()), ("v", pa.int64())])


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges (node, smallest node of its group) for the edges of one task."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for u, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(u), root(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = np.fromiter((x for x in parent if parent[x] != x), dtype=np.int64)
    roots = np.fromiter((root(x) for x in nodes.tolist()), dtype=np.int64, count=len(nodes))
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(roots)], schema=_EDGE)


def _linked_to_least(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """For pairs (u, v) of ``sources``: v, and u too, linked to the least of u's neighbours in ``sources`` and u."""
    least = sources.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``u`` and ``v``, longs, no nulls).

    ``component`` is the smallest node that can be reached.  Loops and
    repeated edges do no harm; an empty table gives an empty result.
    """
    nodes = edges.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    now = edges.where("u <> v").mapInArrow(_forest, "u long, v long").checkpoint()
    before = None
    while True:
        # Large star: what is larger than u goes to the least neighbour of u.
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _linked_to_least(both.where("v > u"), both).where("u <> v").distinct()
        # Small star: u and its smaller neighbours go to the least of them.  Every edge points from larger to smaller.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = _linked_to_least(large, large).union(least.select("u", F.col("m").alias("v")))
        now = small.where("u <> v").distinct().checkpoint()
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return nodes.join(now.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("v")), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component")
    )
