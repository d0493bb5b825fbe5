"""Gap-free row positions in a global order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted on the order columns, each
task numbers its own rows, and a per-partition offset (one row per
partition, so its size is bounded by the partition count and safe to
broadcast) turns local numbers into global ones.  The sorted rows are
checkpointed first, so that the counting pass and the numbering pass see the
same partitions even if an executor is lost in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyledger.operators.snapshots import bounded

_PART_SHIFT = 33  # monotonically_increasing_id() = partition index << 33 | row index


def with_position(
    df: DataFrame,
    order: Sequence[str],
    name: str = "pos",
    start: int = 0,
    partitions: int | None = None,
    within: Sequence[str] = (),
    placed: bool = False,
) -> DataFrame:
    """Add ``name``: the row's position in ``order`` (ascending, NULLs first), from ``start``.

    Rows that tie on every order column get consecutive positions in an
    unspecified order among themselves.  ``within`` numbers the rows of each
    group of these columns apart.  ``placed`` says that the rows already lie in
    range partitions of ``order``, so that they need not move again.
    """
    cols = [F.col(c).asc_nulls_first() for c in order]
    if partitions and not placed:
        df, placed = df.repartitionByRange(partitions, *cols), True
    # A global sort leaves rows where they are if they lie in ranges of the first order columns.
    ranged = df.sortWithinPartitions(*within, *cols) if placed else df.orderBy(*cols)
    tagged = (
        ranged.withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright(F.col("_mid"), _PART_SHIFT).cast("int"))
    )
    counts = tagged.groupBy("_part", *within).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *within, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_off"))
    # Groups multiply the rows of this table, so its size has to be checked.
    offsets = bounded(offsets.checkpoint(eager=True)) if within else F.broadcast(offsets)
    return (
        tagged.join(offsets, ["_part", *within])
        .withColumn(name, (F.col("_mid") + F.col("_off") + F.lit(int(start))).cast("long"))
        .select(*df.columns, name)
    )
