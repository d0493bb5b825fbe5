"""Batch tools: stamping, key filters, revisions, unions and de-duplication.

All functions take and return DataFrames.  De-duplication is written as a
grouped ``min``/``max`` over a struct whose first fields are the ordering
columns, so Spark combines rows map-side before the shuffle: a key that
holds a third of all lines is reduced to one row per task before it moves.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HISTORY_FLAGS = ("current", "effectiveDate", "endDate")


def _as_col(value: Column | int | str) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def stamp(df: DataFrame, seq: Column | int) -> DataFrame:
    """Stamp batch rows as open history rows: current, effectiveDate ``seq``, no end."""
    return df.withColumns(
        {
            "current": F.lit(True),
            "effectiveDate": _as_col(seq).cast("int"),
            "endDate": F.lit(None).cast("int"),
        }
    )


def stamp_start_end(df: DataFrame, seq: Column | int) -> DataFrame:
    """Stamp batch rows with integer ``start = seq`` and ``end = seq - 1``."""
    s = _as_col(seq).cast("int")
    return df.withColumns({"start": s, "end": (s - F.lit(1)).cast("int")})


def key_range(df: DataFrame, lo, hi, key: str = "key") -> DataFrame:
    """Rows with ``lo < key <= hi``; NULL keys fail the test and are dropped."""
    k = F.col(key)
    return df.where((k > F.lit(lo)) & (k <= F.lit(hi)))


def exclude_key(df: DataFrame, value, key: str = "key") -> DataFrame:
    """Drop the rows of one key; NULL keys are not equal to it and stay."""
    return df.where(~F.col(key).eqNullSafe(F.lit(value)))


def exclude_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose key occurs in ``keys_df``; NULL keys never match and stay."""
    return df.join(keys_df.select(*keys), list(keys), "left_anti")


def revise(df: DataFrame, factor: float = 1.1, times: int = 1, column: str = "total_amount") -> DataFrame:
    """Multiply a measure by ``factor`` ``times`` times, each product unrounded.

    Repeated application multiplies step by step, ``(x * f) * f``, which in
    double precision generally differs from ``x * f**2``.
    """
    c = F.col(column)
    for _ in range(times):
        c = c * F.lit(float(factor))
    return df.withColumn(column, c)


def union_batches(frames: Iterable[DataFrame], position: str | None = None) -> DataFrame:
    """Union frames by column name; optionally tag each with its position 0, 1, ..."""
    frames = list(frames)
    if not frames:
        raise ValueError("union_batches needs at least one frame")
    out = None
    for i, df in enumerate(frames):
        if position is not None:
            df = df.withColumn(position, F.lit(i))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def keep_one(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep: str = "last",
) -> DataFrame:
    """One row per key: the first or last in the order ``order``.

    ``keep="first"`` keeps the smallest ``order`` values, ``"last"`` the
    largest.  NULL keys form one group, as in a pandas ``drop_duplicates``;
    filter them out beforehand when they must not survive.  Rows that tie on
    ``keys`` and ``order`` are taken as copies of one another.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    agg = F.min(packed) if keep == "first" else F.max(packed)
    return (
        df.groupBy(*keys)
        .agg(agg.alias("_row"))
        .select(*keys, *[F.col("_row")[c].alias(c) for c in order + rest])
        .select(*df.columns)
    )


def batch_unique(
    lines: DataFrame,
    keys: Sequence[str] = ("key",),
    seq: str = "batch_seq",
    line: str = "line_no",
) -> DataFrame:
    """Make every batch unique on its key: a key's line with the highest line number.

    NULL-key lines are left out (see :func:`null_key_lines`).  Lines read
    twice share ``(seq, line)`` and collapse into one.
    """
    not_null = lines.where(F.col(keys[0]).isNotNull()) if len(keys) == 1 else lines.dropna(subset=list(keys))
    return keep_one(not_null, [*keys, seq], [line], keep="last")


#: The smallest share of the lines for which frequent keys are looked up, so that their list stays short.
MIN_SHARE = 1e-4


def gather_keys(lines: DataFrame, tasks: int, key: str = "key", in_order: bool = False) -> DataFrame:
    """Lines with a key, dealt over ``tasks`` so that all lines of a key lie together.

    :func:`batch_unique` and windows by key then move nothing.  A key with
    more lines than one task's share is made unique within its batches first,
    where its lines lie, so that few of them move to its task.  The search
    for such keys may name others too, which changes no result.  ``in_order`` deals
    the keys in ascending ranges, so that a later sort by key moves nothing either.
    """
    keyed = lines.where(F.col(key).isNotNull())
    frequent = keyed.freqItems([key], max(1 / tasks, MIN_SHARE)).first()[0]
    crowded = F.col(key).isin(frequent)
    few = batch_unique(keyed.where(crowded), [key]).unionByName(keyed.where(~crowded))
    return few.repartitionByRange(tasks, key) if in_order else few.repartition(tasks, key)


def null_key_lines(lines: DataFrame, key: str = "key", seq: str = "batch_seq", line: str = "line_no") -> DataFrame:
    """The distinct lines without a key; one row per ``(seq, line)``."""
    return lines.where(F.col(key).isNull()).dropDuplicates([seq, line])


def distinct_lines(lines: DataFrame, seq: str = "batch_seq", line: str = "line_no") -> DataFrame:
    """One row per delivered line: lines read twice share ``(seq, line)``."""
    return lines.dropDuplicates([seq, line])


def consolidate(
    frames: Sequence[DataFrame],
    keys: Sequence[str],
    order: Sequence[str],
    deleted=None,
    key: str = "key",
) -> DataFrame:
    """Roll a base batch and its increments into one cumulative batch.

    Frames are unioned by name; each key keeps its latest row in ``order``
    (NULL keys count as one key); then the deleted keys are removed, either a
    single value or a DataFrame of keys.  A NULL key is not equal to any
    deleted key, so its row stays.
    """
    out = keep_one(union_batches(frames), keys, order, keep="last")
    if deleted is None:
        return out
    if isinstance(deleted, DataFrame):
        return exclude_keys(out, deleted, keys)
    return exclude_key(out, deleted, key)


def sample_n(df: DataFrame, n: int, seed: int, identity: Sequence[str]) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, reproducible for a seed.

    Each row gets a 64-bit hash of the seed and its identity columns; the
    ``n`` smallest hashes win.  The choice depends only on the seed and the
    rows, every row is equally likely, and Spark plans it as a distributed
    top-k (``TakeOrderedAndProject``), never a full sort.
    """
    ident = [F.col(c) for c in identity]
    score = F.xxhash64(F.lit(int(seed)), *ident)
    return df.orderBy(score, *ident).limit(int(n))


def preview(df: DataFrame, n: int = 20, keys: Sequence[str] = ("key",), position: str = "row_pos") -> DataFrame:
    """The first ``n`` rows by key with their 1-based position, as a table preview.

    The top-k is distributed; only the ``n`` chosen rows meet in one task to
    be numbered.
    """
    top = df.orderBy(*keys).limit(int(n))
    from pyspark.sql import Window

    w = Window.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    return top.withColumn(position, F.row_number().over(w)).select(position, *df.columns)
