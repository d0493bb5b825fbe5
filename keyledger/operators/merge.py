"""Keyed merges: classify, upsert, and the general matched/not-matched merge.

Keys match with plain ``=``, so a NULL key never matches and is inserted.
A source must be unique on its non-null keys (:func:`assert_unique`);
callers resolve repeats first, for example with
:func:`keyledger.operators.batches.batch_unique`.

Join shapes are chosen so that a small batch meets a large table without
moving the table: the target is always the streamed (left) side of a
``left`` or ``left_anti`` join, and rows to insert are found against the
target reduced to the batch's keys (``left_semi``).  Spark broadcasts the
batch when its measured size is below the broadcast threshold and otherwise
plans a sort-merge join; adaptive execution revisits that choice at run time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.functions.expressions import any_differs


class DuplicateKeyError(ValueError):
    """A merge source holds a non-null key more than once."""


def assert_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fail when a non-null key occurs twice; return ``df`` unchanged otherwise."""
    keys = list(keys)
    dup = df.dropna(subset=keys).groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"source repeats key {dict(zip(keys, list(dup[0])[:-1]))}")
    return df


def classify(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = ("key",),
    tracked: Sequence[str] = ("total_amount",),
    label: str = "class",
) -> DataFrame:
    """Label each key of either side ``changed``, ``unchanged``, ``source_only`` or ``target_only``.

    Tracked values compare null-safely.  Output: keys, label, then each
    tracked column as ``target_<c>`` and ``source_<c>``.
    """
    keys = list(keys)
    t = target.select(*keys, *[F.col(c).alias(f"target_{c}") for c in tracked], F.lit(True).alias("_t"))
    s = source.select(*keys, *[F.col(c).alias(f"source_{c}") for c in tracked], F.lit(True).alias("_s"))
    j = t.join(s, keys, "full")
    diff = any_differs([(F.col(f"target_{c}"), F.col(f"source_{c}")) for c in tracked])
    cls = (
        F.when(F.col("_t").isNull(), "source_only")
        .when(F.col("_s").isNull(), "target_only")
        .when(diff, "changed")
        .otherwise("unchanged")
    )
    return j.select(
        *keys,
        cls.alias(label),
        *[F.col(f"target_{c}") for c in tracked],
        *[F.col(f"source_{c}") for c in tracked],
    )


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str] = ("key",), check: bool = True) -> DataFrame:
    """Replace matched rows whole, insert the rest, keep target-only rows (type 1).

    A matched row is replaced even when nothing differs.  Columns are matched
    by name and keep the target's order.  The target must be unique on its
    keys for this anti-join form.
    """
    keys = list(keys)
    if check:
        assert_unique(source, keys)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def _expr(value, side_cols: Mapping[str, Column]) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str) and value in side_cols:
        return side_cols[value]
    return F.lit(value)


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = ("key",),
    matched_set: Mapping[str, object] | None = None,
    matched_condition=None,
    insert_values: Mapping[str, object] | None = None,
    check: bool = True,
) -> DataFrame:
    """General keyed merge: update matched target rows, insert unmatched source rows.

    ``matched_set`` maps target columns to new values for rows whose key
    equals a source key (and, if given, satisfy ``matched_condition``).
    Values are Columns, plain literals, or ``"s.<col>"`` / ``"t.<col>"``
    references to the source or old target row.  All assignments read the
    old row.  ``matched_condition`` is a function of ``(t, s)`` column
    lookups returning a Column, or None for "always".

    ``insert_values`` maps target columns to values for source rows whose key
    equals no target key; unlisted columns are NULL.  ``None`` inserts
    nothing.  Target rows whose key the source lacks stay as they are.
    Output keeps the target's columns and types.
    """
    keys = list(keys)
    if check:
        assert_unique(source, keys)
    types = {f.name: f.dataType for f in target.schema.fields}
    s_cols = [c for c in source.columns]
    src = source.select(*[F.col(c).alias(f"_s_{c}") for c in s_cols]).withColumn("_hit", F.lit(True))

    def t(c):
        return F.col(c)

    def s(c):
        return F.col(f"_s_{c}")

    refs = {**{f"t.{c}": t(c) for c in target.columns}, **{f"s.{c}": s(c) for c in s_cols}}

    if matched_set:
        cond = [target[k] == src[f"_s_{k}"] for k in keys]
        joined = target.join(src, cond, "left")
        hit = F.col("_hit").isNotNull()
        if matched_condition is not None:
            hit = hit & F.coalesce(matched_condition(t, s), F.lit(False))
        updated = joined.select(
            *[
                (F.when(hit, _expr(matched_set[c], refs).cast(types[c])).otherwise(F.col(c)) if c in matched_set else F.col(c)).alias(c)
                for c in target.columns
            ]
        )
    else:
        updated = target

    if insert_values is None:
        return updated
    touched = target.join(source.select(*keys), keys, "left_semi").select(*keys)
    fresh = src.join(
        touched, [src[f"_s_{k}"] == touched[k] for k in keys], "left_anti"
    )
    inserted = fresh.select(
        *[
            (_expr(insert_values[c], refs) if c in insert_values else F.lit(None)).cast(types[c]).alias(c)
            for c in target.columns
        ]
    )
    return updated.unionByName(inserted)


def close_changed_and_insert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = ("key",),
    amount: str = "total_amount",
    insert_key: bool = False,
    columns: Sequence[str] = ("tpep_dropoff_datetime", "trip_distance", "total_amount"),
) -> DataFrame:
    """Close current rows whose amount the source revises; insert rows for unknown keys.

    The revision test is ``t.current AND t.amount <> s.amount``: a NULL on
    either side is no change.  Changed keys get no successor row, and a key
    that matches only closed rows is not inserted again.  The insert map
    carries ``columns``, ``current``, ``effectiveDate`` and, when
    ``insert_key`` is true, the keys; otherwise inserted rows have NULL keys.
    """
    insert = {c: f"s.{c}" for c in columns}
    insert.update({"current": True, "effectiveDate": "s.effectiveDate", "endDate": None})
    if insert_key:
        insert.update({k: f"s.{k}" for k in keys})
    return merge(
        target,
        source,
        keys,
        matched_set={"current": False, "endDate": "s.effectiveDate"},
        matched_condition=lambda t, s: t("current") & (t(amount) != s(amount)),
        insert_values=insert,
    )


def merge_cumulative(target: DataFrame, source: DataFrame, keys: Sequence[str] = ("key",), check: bool = True) -> DataFrame:
    """Apply a cumulative batch to a latest-state table (type 1).

    Matched rows are replaced, new keys inserted, and every target row whose
    key the batch lacks is deleted.
    """
    return cumulative_changes(target, source, keys, check).where("operation <> 'delete'").drop("operation")


def cumulative_changes(target: DataFrame, source: DataFrame, keys: Sequence[str] = ("key",), check: bool = True) -> DataFrame:
    """What a cumulative batch does to each row of a latest-state table: ``operation`` replace, insert or delete.

    Replaced and inserted rows have the batch's values, deleted ones the
    target's.  A NULL key matches nothing.
    """
    if check:
        assert_unique(source, list(keys))
    held = target.select(*keys, F.struct(*target.columns).alias("_old"))
    sent = source.select(*keys, F.struct(*target.columns).alias("_new"))
    joined = held.join(sent, list(keys), "full")
    operation = F.when(F.col("_new").isNull(), "delete").when(F.col("_old").isNull(), "insert").otherwise("replace")
    return joined.select(operation.alias("operation"), F.coalesce("_new", "_old").alias("_row")).select("operation", "_row.*")


def replay(table, batches, step, seed_operation: str = "create", operation: str = "merge") -> None:
    """Fold batches into a versioned table: the first seeds it, each later one is merged in.

    ``batches`` yields ``(batch_seq, DataFrame)`` in the order to apply;
    ``step(current, batch)`` returns the next state (for example
    :func:`upsert` or :func:`close_changed_and_insert`).  Each state is
    committed as a version of ``table`` (a
    :class:`keyledger.sources.versions.VersionedTable`) and read back before
    the next step, which keeps every step's plan short however many batches
    there are.  A table with one version per batch can often be written in
    one pass instead (see :mod:`keyledger.operators.snapshots`).
    """
    seeded = False
    for seq, batch in batches:
        if not seeded:
            table.create(batch, batch_seq=seq, operation=seed_operation)
            seeded = True
        else:
            table.commit(step(table.read(), batch), operation=operation, batch_seq=seq)
