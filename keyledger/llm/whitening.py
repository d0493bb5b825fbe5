"""Whiten vectors: uncorrelated components of variance one, from exact integer cross-products.

A vector's entries become whole numbers, ``floor(64 * entry) + 1000000``.  Each
block of distinct vectors is cut into bit planes: for every dimension and every
bit of its entries (less the block's smallest), one row of bits with a bit for
each vector.  The sum of products of two dimensions is then the sum, over their
pairs of planes, of the bits that both planes have, times the planes' weights.
These sums are exact, are centred as whole numbers and only then become floats.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.sources.storage import materialize, run_folder

#: An entry's whole number is this many times it, rounded down, plus the offset.
SCALE, OFFSET = 64, 1_000_000

#: Components that are returned at most.
COMPONENTS = 16

#: Vectors of a block whose planes are compared at once.
BLOCK_ROWS = 1 << 15

#: Components that vary less than this share of the foremost one are rounding errors.
_LEAST_VARIANCE = 1e-14


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the whole numbers of each vector that has a place in the result.

    Left out are vectors that are null, empty, hold null or non-finite entries
    or entries beyond 2**52, and those whose length is not the most frequent
    one (the smaller one if two are equally frequent).
    """
    entry = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < 2.0**52)
    values = F.col("embedding").cast("array<double>")
    sound = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("v")).where("size(v) > 0").where(F.forall("v", entry))
    usual = sound.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    x = F.transform("v", lambda v: F.floor(v * SCALE) + F.lit(OFFSET).cast("long"))
    return sound.where(F.size("v") == (usual.length if usual else 0)).select("vec_id", x.alias("x"))


def _rows(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def cross_products(x: np.ndarray) -> tuple[list[int], list[list[int]]]:
    """Exact sums of the columns of ``x`` (long), and of the products of each two of them."""
    n, dims = x.shape
    low = x.min(axis=0)
    y = (x - low).astype(np.uint64)
    width = max(1, int(y.max(initial=0)).bit_length())
    bits = np.zeros((dims, width, -(-n // 64) * 64), dtype=np.uint8)
    for k in range(width):
        bits[:, k, :n] = (y >> np.uint64(k) & np.uint64(1)).T
    planes = np.packbits(bits, axis=2).view(np.uint64)
    ones = np.bitwise_count(planes).sum(axis=2, dtype=np.int64)
    weight = [1 << k for k in range(width)]
    sums = [sum(w * int(c) for w, c in zip(weight, row)) for row in ones]
    low = [int(v) for v in low]
    products = [[0] * dims for _ in range(dims)]
    for i in range(dims):
        found = np.zeros((dims - i, 2 * width - 1), dtype=np.int64)
        for k in range(width):
            if ones[i, k]:
                found[:, k : k + width] += np.bitwise_count(planes[i:] & planes[i, k]).sum(axis=2, dtype=np.int64)
        for j, row in enumerate(found.tolist(), start=i):
            both = sum(c << k for k, c in enumerate(row)) + low[i] * sums[j] + low[j] * sums[i] + n * low[i] * low[j]
            products[i][j] = products[j][i] = both
    return [s + n * v for s, v in zip(sums, low)], products


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with column sums ``sums``; ``components`` (rows) vary by ``variances`` of ``total``."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exact: long if all sums of its squares are, else Python's whole numbers."""
        sums = np.array(self.sums, dtype=object)
        widest = max((self.n * int(v) - s) ** 2 for at in (x.min(axis=0), x.max(axis=0)) for v, s in zip(at, self.sums))
        if widest * len(sums) < 2**63:
            # Sums and products may exceed a long, but their difference does not, so it is right modulo 2**64.
            sums = np.array([s % 2**64 for s in self.sums], dtype=np.uint64)
            return (x.astype(np.uint64) * np.uint64(self.n) - sums).view(np.int64)
        return x.astype(object) * self.n - sums

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return (centred.astype(float) / self.n) @ self.components.T / np.sqrt(self.variances)


def fit(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The foremost components of the vectors ``x`` of a table without repeats; None for an empty table.

    The driver receives one row for each pair of dimensions.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for a in range(0, batch.num_rows, BLOCK_ROWS):
                x = _rows(batch.column("x").slice(a, BLOCK_ROWS))
                sums, products = cross_products(x)
                found = np.array([[len(x), *sums], *([s, *row] for s, row in zip(sums, products))], dtype=object)
                total = found if total is None else total + found
        if total is not None:
            i, j = np.triu_indices(len(total))
            # In two parts, since a product of two long sums may have more digits than a decimal.
            high, low = (pa.array([Decimal(f(v)) for v in total[i, j]], pa.decimal128(38, 0)) for f in (lambda v: v >> 60, lambda v: v % 2**60))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), high, low], names=["i", "j", "high", "low"])

    parts = distinct.select("x").mapInArrow(run, "i long, j long, high decimal(38,0), low decimal(38,0)")
    found = parts.groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect()
    if not found:
        return None
    dims = max(row.j for row in found)
    s = [[0] * (dims + 1) for _ in range(dims + 1)]
    for row in found:
        s[row.i][row.j] = s[row.j][row.i] = (int(row.high) << 60) + int(row.low)
    n, sums = s[0][0], s[0][1:]
    covariance = np.array([[(n * s[i + 1][j + 1] - sums[i] * sums[j]) / n**2 for j in range(dims)] for i in range(dims)])
    variances, axes = np.linalg.eigh(covariance)
    kept = [i for i in reversed(range(dims)) if variances[i] > _LEAST_VARIANCE * variances[-1]][:components]
    return Whitening(n, tuple(sums), axes[:, kept].T.copy(), variances[kept], math.fsum(np.diag(covariance)))


def _identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most, measured on them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(model.variances)
        total = np.zeros((size + 1, size))
        for batch in batches:
            if batch.num_rows:
                white = model.whitened(model.centred(_rows(batch.column("x"))))
                total += np.vstack([white.T @ white, white.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "s"])

    found = distinct.select("x").mapInArrow(run, "cell long, s double").groupBy("cell").agg(F.sum("s").alias("s")).orderBy("cell").collect()
    size = len(model.variances)
    *products, mean = np.array([row.s for row in found]).reshape(size + 1, size) / model.n
    return float(np.abs(np.array(products) - np.outer(mean, mean) - np.eye(size)).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened vectors: vec_id, whitened, deviation, n, explained, identity_error.

    ``vectors`` has ``vec_id`` and ``embedding``; :func:`whole_numbers` tells
    which rows are left out.  The components are those of the distinct vectors,
    ``n`` of them, so copies have no weight.  ``whitened`` has a row's values
    for the foremost components, ``explained`` each one's share of the total
    variance.  Components without variance are left out: all of them if every
    vector is the same.  ``deviation`` is the exact squared distance of ``n``
    times the row from the sum of the distinct rows, null if it has over 38
    digits.  ``identity_error`` is the largest error of the whitened rows'
    covariance.  Null ids and repeated rows
    are kept, other columns are ignored.  Writes a table of the distinct rows
    under the session's shared folder.
    """
    x = whole_numbers(vectors)
    distinct = materialize(x.select("x").distinct(), f"{run_folder(vectors.sparkSession, 'whitening')}/distinct")
    model = fit(distinct, components)
    error = _identity_error(distinct, model) if model and len(model.variances) else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            centred = model.centred(_rows(batch.column("x")))
            white = model.whitened(centred)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]), pa.array(white.ravel()))
            far = pa.array([Decimal(int(v)) if v < 10**38 else None for v in (centred * centred).sum(axis=1)], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), lists, far], names=["vec_id", "whitened", "deviation"])

    explained = [float(v / model.total) for v in model.variances] if model else []
    return x.mapInArrow(run, "vec_id long, whitened array<double>, deviation decimal(38,0)").select(
        "*",
        F.lit(model.n if model else 0).cast("long").alias("n"),
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The foremost whitened components of all ``embeddings``, one row for each.

    ``deviation`` is null where it exceeds a long, which takes some ten million distinct vectors.
    """
    found = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    rows = found.select("*", F.posexplode("whitened").alias("at", "value"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.expr("try_cast(deviation as long)").alias("deviation"),
        F.col("value").alias("whitened"),
        F.element_at("explained", F.col("at") + 1).alias("explained"),
        "identity_error",
    )
