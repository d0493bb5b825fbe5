"""Revision histories (slowly changing dimension, type 2).

A history row is valid over ``[effectiveDate, endDate)``; an open row has
``current = true`` and a NULL ``endDate``.  Batches apply in ascending
sequence.  A key's row in batch ``t`` opens a row from ``t`` when the key has
no open row or when a tracked column differs null-safely from the open row's;
the open row then closes at ``t``.  A cumulative batch ``t`` also closes,
without successor, the open row of every key it lacks.

Two formulations give the same rows:

* :func:`build_history` / :func:`continue_history` apply many batches in one
  pass.  Batch-unique events are shuffled once by key; a key has at most one
  event per batch, so even a key that fills a third of the raw feed has a
  short, bounded history here.  Windows over ``partitionBy(key)
  .orderBy(seq)`` find each event's next appearance, emit a deletion marker
  at the first cumulative batch before it, drop events that change nothing,
  and take ``endDate`` from the next kept event.  The next-cumulative lookup
  has one row per batch and is broadcast after a size check.
* :func:`apply_batch` applies one batch with joins, for step-wise catch-up.
  The batch is the small side: open rows that it does not touch never move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyledger.functions.expressions import any_differs

#: Most batches a next-cumulative lookup may hold before it is joined by shuffle.
MAX_BROADCAST_BATCHES = 1_000_000


class LateBatchError(ValueError):
    """A batch numbered at or below one already applied."""


class NullKeyError(ValueError):
    """A history input holds NULL keys, which a keyed window cannot place."""


def next_cumulative(batches: DataFrame, seq: str = "batch_seq") -> DataFrame:
    """For each batch ``b``: ``_next_cum``, the first cumulative batch after ``b``.

    ``batches`` has one row per batch number with a boolean ``cumulative``.
    The window runs over the batch list only, whose size is the number of
    batches, not the number of rows.
    """
    after = Window.orderBy(seq).rowsBetween(1, Window.unboundedFollowing)
    return batches.select(
        F.col(seq),
        F.min(F.when(F.col("cumulative"), F.col(seq))).over(after).alias("_next_cum"),
    )


def _bounded_broadcast(small: DataFrame, limit: int) -> DataFrame:
    """Broadcast ``small`` only after checking that it holds at most ``limit`` rows."""
    n = small.count()
    return F.broadcast(small) if n <= limit else small


def annotate_events(
    events: DataFrame,
    batches: DataFrame,
    keys: Sequence[str] = ("key",),
    values: Sequence[str] = ("total_amount",),
    seq: str = "batch_seq",
) -> DataFrame:
    """Each event with its key's neighbours: one window pass, shuffled once by key.

    Adds ``_prev_seq``/``_next_seq`` (the key's previous and next batch with
    a line), ``_prev_<v>`` for each value column, ``_next_cum`` (first
    cumulative batch after this one) and ``_prev_next_cum`` (the same for the
    previous event), and ``_deleted_at``: the cumulative batch that deletes
    the key after this event, before its next line, or NULL.
    """
    keys = list(keys)
    lookup = _bounded_broadcast(next_cumulative(batches.select(seq, "cumulative"), seq), MAX_BROADCAST_BATCHES)
    by_key = Window.partitionBy(*keys).orderBy(seq)
    ev = events.join(lookup, seq, "left")
    ev = ev.select(
        "*",
        F.lag(seq).over(by_key).alias("_prev_seq"),
        F.lead(seq).over(by_key).alias("_next_seq"),
        F.lag("_next_cum").over(by_key).alias("_prev_next_cum"),
        *[F.lag(v).over(by_key).alias(f"_prev_{v}") for v in values],
    )
    deleted = F.when(
        F.col("_next_cum").isNotNull()
        & (F.col("_next_seq").isNull() | (F.col("_next_cum") < F.col("_next_seq"))),
        F.col("_next_cum"),
    )
    return ev.withColumn("_deleted_at", deleted)


def _history_rows(
    events: DataFrame,
    batches: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    columns: Sequence[str],
    seq: str,
    extra: Sequence[str] = (),
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Window core: kept events with ``effectiveDate``, ``endDate``, ``current``.

    ``events`` hold one row per (keys, seq).  ``extra`` columns ride along
    unchanged on each row (for example a flag marking a pre-existing row).
    ``lookup`` is the next-cumulative table; by default it is derived from
    ``batches``, which must then list every sequence the events use.  It has
    one row per batch and is broadcast once its row count is checked.  Events
    meet it on ``seq`` and on the scope columns it may have besides.
    """
    keys = list(keys)
    payload = list(dict.fromkeys([*columns, *extra]))
    types = {f.name: f.dataType for f in events.schema.fields}

    if lookup is None:
        lookup = _bounded_broadcast(next_cumulative(batches.select(seq, "cumulative"), seq), MAX_BROADCAST_BATCHES)
    by_key = Window.partitionBy(*keys).orderBy(seq)
    on = [c for c in lookup.columns if c != "_next_cum"]
    ev = events.join(lookup, on, "left").withColumn("_next", F.lead(seq).over(by_key))
    marker: Column = F.when(
        F.col("_next_cum").isNotNull() & (F.col("_next").isNull() | (F.col("_next_cum") < F.col("_next"))),
        F.col("_next_cum"),
    )
    line_ev = F.struct(
        F.col(seq).alias("_s"), F.lit(False).alias("_del"), *[F.col(c).alias(c) for c in payload]
    )
    delete_ev = F.struct(
        marker.alias("_s"), F.lit(True).alias("_del"), *[F.lit(None).cast(types[c]).alias(c) for c in payload]
    )
    both = F.filter(F.array(line_ev, F.when(marker.isNotNull(), delete_ev)), lambda e: e.isNotNull())
    exploded = ev.select(*keys, F.explode(both).alias("_e")).select(*keys, "_e.*")

    by_key_s = Window.partitionBy(*keys).orderBy("_s")
    prev = F.lag(F.struct(F.col("_del"), *[F.col(c) for c in tracked])).over(by_key_s)
    with_prev = exploded.withColumn("_prev", prev)
    changed = any_differs([(F.col(c), F.col("_prev")[c]) for c in tracked])
    kept = F.col("_prev").isNull() | F.col("_del") | F.col("_prev")["_del"] | changed
    rows = (
        with_prev.where(kept)
        .withColumn("endDate", F.lead("_s").over(by_key_s).cast("int"))
        .where(~F.col("_del"))
    )
    return rows.select(
        *keys,
        *[F.col(c) for c in payload],
        F.col("endDate").isNull().alias("current"),
        F.col("_s").cast("int").alias("effectiveDate"),
        F.col("endDate"),
    )


def build_history(
    events: DataFrame,
    batches: DataFrame,
    keys: Sequence[str] = ("key",),
    tracked: Sequence[str] = ("total_amount",),
    columns: Sequence[str] | None = None,
    seq: str = "batch_seq",
) -> DataFrame:
    """Type 2 history of ``events`` over all batches in one pass.

    ``events``: one row per (keys, seq), non-null keys (use
    :func:`keyledger.operators.batches.batch_unique`).  ``batches``: one row
    per applied batch, ``seq`` and boolean ``cumulative``, covering every
    sequence of the events; a cumulative batch without events still closes
    every open row.  ``columns``: value columns
    in output order (default: tracked columns).  Output: keys, columns,
    ``current``, ``effectiveDate``, ``endDate``.
    """
    columns = list(columns) if columns is not None else list(tracked)
    return _history_rows(events, batches, keys, tracked, columns, seq)


def build_histories(
    events: DataFrame,
    batches: DataFrame,
    scope: Sequence[str],
    keys: Sequence[str] = ("key",),
    tracked: Sequence[str] = ("total_amount",),
    columns: Sequence[str] | None = None,
    seq: str = "batch_seq",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Type 2 histories over several sets of batches, all in one pass.

    A set is named by the ``scope`` columns: ``batches`` lists the batches of
    each set, and ``events`` carry the set they are applied in.  Every set
    gives the history that :func:`build_history` builds from it.  ``extra``
    columns ride along on each row.  Output: scope, keys, columns, extra,
    ``current``, ``effectiveDate``, ``endDate``.
    """
    after = Window.partitionBy(*scope).orderBy(seq).rowsBetween(1, Window.unboundedFollowing)
    lookup = batches.select(*scope, seq, F.min(F.when(F.col("cumulative"), F.col(seq))).over(after).alias("_next_cum"))
    columns = list(columns) if columns is not None else list(tracked)
    lookup = _bounded_broadcast(lookup, MAX_BROADCAST_BATCHES)
    return _history_rows(events, batches, [*scope, *keys], tracked, columns, seq, extra=extra, lookup=lookup)


def continue_history(
    history: DataFrame,
    events: DataFrame,
    batches: DataFrame,
    keys: Sequence[str] = ("key",),
    tracked: Sequence[str] = ("total_amount",),
    columns: Sequence[str] | None = None,
    seq: str = "batch_seq",
) -> DataFrame:
    """Continue an existing history with later batches, in one pass.

    A key's open row is its current row with the highest ``effectiveDate``
    (copies of it count as one).  It takes part as the key's starting event;
    when a later line changes a tracked value, or a cumulative batch lacks the
    key, it is closed at that batch.  Every other existing row (closed rows,
    older current rows, rows with NULL keys) passes through unchanged.
    ``events`` must be numbered after the rows they continue.  When no new
    batch is cumulative, only the keys the events carry are continued; the
    other rows are passed through by an anti join on those keys.
    """
    keys = list(keys)
    columns = list(columns) if columns is not None else list(tracked)
    has_cumulative = batches.where(F.col("cumulative")).limit(1).count() > 0
    if not has_cumulative:
        # Incremental batches change only the keys they carry: continue those
        # and pass every other row through without moving it.
        touched = events.select(*keys).distinct()
        rest = history.join(touched, keys, "left_anti")
        mine = history.join(touched, keys, "left_semi")
        return rest.unionByName(
            _continue_all(mine, events, batches, keys, tracked, columns, seq)
        )
    return _continue_all(history, events, batches, keys, tracked, columns, seq)


def continue_touched(
    history: DataFrame,
    events: DataFrame,
    batches: DataFrame,
    keys: Sequence[str] = ("key",),
    tracked: Sequence[str] = ("total_amount",),
    columns: Sequence[str] | None = None,
    seq: str = "batch_seq",
) -> DataFrame:
    """All rows, after continuation, of the keys that incremental ``events`` carry.

    The other keys' rows are unchanged by incremental batches, so a store can
    replace just these keys' rows (see
    :meth:`keyledger.sources.versions.VersionedTable.replace_rows`).
    """
    keys = list(keys)
    columns = list(columns) if columns is not None else list(tracked)
    if batches.where(F.col("cumulative")).limit(1).count() > 0:
        raise ValueError("a cumulative batch can close any key; continue the whole history instead")
    touched = events.select(*keys).distinct()
    mine = history.join(touched, keys, "left_semi")
    return _continue_all(mine, events, batches, keys, tracked, columns, seq)


def _continue_all(
    history: DataFrame,
    events: DataFrame,
    batches: DataFrame,
    keys: list[str],
    tracked: Sequence[str],
    columns: list[str],
    seq: str,
) -> DataFrame:
    hist_cols = history.columns
    key_null = F.col(keys[0]).isNull()
    for k in keys[1:]:
        key_null = key_null | F.col(k).isNull()

    # NULL-key rows never match; they bypass the keyed window so that they
    # cannot pile up in one task.
    latest_open = Window.partitionBy(*keys)
    keyed = history.where(~key_null).withColumn(
        "_is_open",
        F.col("current")
        & (F.col("effectiveDate") == F.max(F.when(F.col("current"), F.col("effectiveDate"))).over(latest_open)),
    )
    marked = keyed.unionByName(history.where(key_null).withColumn("_is_open", F.lit(False)))
    # Base rows come before every new batch, so the first cumulative batch
    # after any of them is the first cumulative new batch: they all take one
    # sequence just before the new batches and keep their own start aside.
    first_new = batches.agg(F.min(seq)).first()[0]
    if first_new is None:
        return history
    before = int(first_new) - 1
    seq_type = events.schema[seq].dataType
    base_events = (
        marked.where("_is_open")
        .dropDuplicates([*keys, "effectiveDate"])
        .select(
            *keys,
            F.lit(before).cast(seq_type).alias(seq),
            *columns,
            F.lit(True).alias("_base"),
            F.col("effectiveDate").alias("_base_eff"),
        )
    )
    new_events = events.select(
        *keys, seq, *columns, F.lit(False).alias("_base"), F.lit(None).cast("int").alias("_base_eff")
    )
    seqs = batches.select(seq, F.col("cumulative").cast("boolean")).unionByName(
        batches.sparkSession.createDataFrame([(before, False)], batches.select(seq, "cumulative").schema)
    )
    lookup = _bounded_broadcast(next_cumulative(seqs, seq), MAX_BROADCAST_BATCHES)
    rows = _history_rows(
        base_events.unionByName(new_events),
        batches,
        keys,
        tracked,
        columns,
        seq,
        extra=["_base", "_base_eff"],
        lookup=lookup,
    )
    closings = rows.where(F.col("_base") & F.col("endDate").isNotNull()).select(
        *keys, F.col("_base_eff").alias("_eff"), F.col("endDate").alias("_close")
    )
    fresh = rows.where(~F.col("_base")).select(*hist_cols)
    open_rows = marked.where("_is_open").drop("_is_open")
    updated = (
        open_rows.join(
            closings,
            [*[open_rows[k] == closings[k] for k in keys], open_rows["effectiveDate"] == closings["_eff"]],
            "left",
        )
        .select(
            *[open_rows[c] for c in hist_cols if c not in ("current", "endDate")],
            F.when(closings["_close"].isNotNull(), F.lit(False)).otherwise(open_rows["current"]).alias("current"),
            F.coalesce(closings["_close"], open_rows["endDate"]).alias("endDate"),
        )
        .select(*hist_cols)
    )
    untouched = marked.where(~F.col("_is_open")).drop("_is_open")
    return untouched.unionByName(updated).unionByName(fresh)


def apply_batch(
    history: DataFrame,
    batch: DataFrame,
    seq: int,
    cumulative: bool,
    keys: Sequence[str] = ("key",),
    tracked: Sequence[str] = ("total_amount",),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Apply one batch numbered ``seq`` to a history, with joins.

    ``batch`` must be unique on its keys with no NULL keys.  Open rows whose
    key the batch revises close at ``seq`` and gain a successor; keys without
    an open row (new or returning) open a row; a cumulative batch closes the
    open rows of keys it lacks.  The caller refuses late batches (see
    :class:`LateBatchError`) before calling.
    """
    keys = list(keys)
    columns = list(columns) if columns is not None else list(tracked)
    hist_cols = history.columns
    is_open = F.col("current") & F.col("endDate").isNull()
    for k in keys:
        is_open = is_open & F.col(k).isNotNull()
    opened = history.where(is_open)
    rest = history.where(~is_open)

    src = batch.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in columns]).withColumn("_hit", F.lit(True))
    joined = opened.join(src, keys, "left")
    changed = any_differs([(F.col(c), F.col(f"_u_{c}")) for c in tracked])
    close = F.col("_hit").isNotNull() & changed
    if cumulative:
        close = close | F.col("_hit").isNull()
    closed_open = joined.select(
        *[F.col(c) for c in hist_cols if c not in ("current", "endDate")],
        F.when(close, F.lit(False)).otherwise(F.col("current")).alias("current"),
        F.when(close, F.lit(int(seq))).otherwise(F.col("endDate")).cast("int").alias("endDate"),
    ).select(*hist_cols)

    unchanged_keys = joined.where(F.col("_hit").isNotNull() & ~changed).select(*keys)
    inserts = (
        batch.join(unchanged_keys, keys, "left_anti")
        .select(
            *keys,
            *[F.col(c) for c in columns],
            F.lit(True).alias("current"),
            F.lit(int(seq)).cast("int").alias("effectiveDate"),
            F.lit(None).cast("int").alias("endDate"),
        )
        .select(*hist_cols)
    )
    return rest.unionByName(closed_open).unionByName(inserts)


def as_of(history: DataFrame, t: int | Column) -> DataFrame:
    """Rows valid at business time ``t``: ``effectiveDate <= t < endDate`` (open end unbounded)."""
    tc = t if isinstance(t, Column) else F.lit(t)
    return history.where(
        (F.col("effectiveDate") <= tc) & (F.col("endDate").isNull() | (F.col("endDate") > tc))
    )


def current_rows(history: DataFrame) -> DataFrame:
    """The open rows of a history."""
    return history.where(F.col("current"))
