"""Table states after every batch, computed in one pass instead of one job per batch.

A replay that stores one version per batch holds, in version ``v``, every
row valid at the ``v``-th batch.  Each row's validity is a range of version
numbers ``[_from, _to)``, found with one window pass.  Stored as ranges
(:meth:`keyledger.sources.versions.VersionedTable.create_ranged`) every
distinct row state is written once, and a version is read with a filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_VERSIONS = 1_000_000


def version_index(order: DataFrame, by: Sequence[str], name: str = "version") -> DataFrame:
    """Number the rows of a small ordering table 0, 1, ... in ``by`` order.

    ``order`` lists the applications (one row per batch or delivery), so it
    is bounded by the number of batches.
    """
    return order.withColumn(name, (F.row_number().over(Window.orderBy(*by)) - 1).cast("int"))


def bounded(df: DataFrame, limit: int = MAX_BROADCAST_VERSIONS) -> DataFrame:
    """Broadcast a lookup only after checking its size."""
    return F.broadcast(df) if df.count() <= limit else df


def history_ranges(
    history: DataFrame,
    versions: DataFrame,
    seq: str = "batch_seq",
    name: str = "version",
) -> DataFrame:
    """A history's rows with version ranges: the open form until its closing version, then the closed form.

    ``versions`` maps batch numbers ``seq`` to version numbers; every
    ``effectiveDate`` and ``endDate`` of the history must be one of them.
    Output: the history's columns plus ``_from`` and ``_to`` (NULL: open-ended).
    """
    vmap = bounded(versions.select(F.col(seq).alias("_b"), F.col(name).alias("_v")))
    start = vmap.select(F.col("_b").alias("effectiveDate"), F.col("_v").alias("_from"))
    end = vmap.select(F.col("_b").alias("endDate"), F.col("_v").alias("_close"))
    tagged = history.join(start, "effectiveDate", "left").join(end, "endDate", "left")
    cols = history.columns
    as_open = tagged.select(
        *[
            (F.lit(True) if c == "current" else F.lit(None).cast("int") if c == "endDate" else F.col(c)).alias(c)
            for c in cols
        ],
        "_from",
        F.col("_close").alias("_to"),
    )
    as_closed = tagged.where(F.col("_close").isNotNull()).select(
        *[F.col(c) for c in cols], F.col("_close").alias("_from"), F.lit(None).cast("int").alias("_to")
    )
    return as_open.where(F.col("_to").isNull() | (F.col("_to") > F.col("_from"))).unionByName(as_closed)


def unbroken_runs(
    ranges: DataFrame, keys: Sequence[str], columns: Sequence[str] = (), first: str = "_from", until: str = "_to"
) -> DataFrame:
    """Join adjoining ranges ``[first, until)`` of a key whose ``columns`` are equal, NULL equal to NULL.

    Output: ``keys``, ``columns``, ``first`` and ``until`` (NULL: open-ended),
    one row per key and unbroken run.  Ranges of one key must not overlap,
    but for open-ended ones, which nothing adjoins.
    """
    by_key = Window.partitionBy(*keys).orderBy(first)
    before = F.lag(F.struct(F.col(until).alias("_end"), *columns)).over(by_key)
    goes_on = F.col("_before")["_end"] == F.col(first)
    for c in columns:
        goes_on = goes_on & F.col("_before")[c].eqNullSafe(F.col(c))
    starts = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    runs = ranges.withColumn("_before", before).withColumn("_run", F.sum(starts).over(by_key))
    return (
        runs.groupBy(*keys, *columns, "_run")
        .agg(F.min(first).alias("_first"), F.max_by(until, first).alias("_until"))
        .select(*keys, *columns, F.col("_first").alias(first), F.col("_until").alias(until))
    )


def version_digests(ranges: DataFrame, columns: Sequence[str], first: str = "_from", until: str = "_to") -> DataFrame:
    """``version, rows, digest``: how many rows each version holds, and the sum of their hashes.

    Versions with equal digests hold the same rows, repeats counted, up to
    the odds of a 64-bit hash.  A range adds its hash at its start and takes
    it back at its end, so versions are compared without being written out.
    Only versions that differ from the one before are listed.
    """
    change = lambda at, n: F.struct(F.col(at).alias("version"), F.lit(n).alias("n"))
    both = F.filter(F.array(change(first, 1), change(until, -1)), lambda x: x["version"].isNotNull())
    hashed = ranges.select(F.xxhash64(*columns).cast("decimal(38,0)").alias("_h"), F.explode(both).alias("_c"))
    steps = hashed.groupBy("_c.version").agg(F.sum("_c.n").alias("rows"), F.sum(F.col("_h") * F.col("_c.n")).alias("digest"))
    upto = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    return steps.select("version", F.sum("rows").over(upto).alias("rows"), F.sum("digest").over(upto).alias("digest"))
