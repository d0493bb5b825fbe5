"""Column expressions: change tests, batch kinds and legacy text types.

Every helper returns a :class:`pyspark.sql.Column` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_safe_equal(left: Column, right: Column) -> Column:
    """``left <=> right``: NULL equals NULL and differs from every value."""
    return left.eqNullSafe(right)


def any_differs(pairs: Sequence[tuple[Column, Column]]) -> Column:
    """True when any pair differs null-safely; the change test of a history."""
    tests = [~null_safe_equal(a, b) for a, b in pairs]
    return reduce(lambda x, y: x | y, tests) if tests else F.lit(False)


def batch_kind(kind: Column) -> Column:
    """Manifest kind, trimmed and lower-cased (``' Cumulative '`` -> ``'cumulative'``)."""
    return F.lower(F.trim(kind))


def is_cumulative(kind: Column) -> Column:
    """True for a cumulative batch, whatever the case or padding of its kind."""
    return F.coalesce(batch_kind(kind) == F.lit("cumulative"), F.lit(False))


def parse_text_flag(text: Column) -> Column:
    """Legacy text flag: ``'true'`` (trimmed, any case) is true, anything else false."""
    return F.coalesce(F.lower(F.trim(text)) == F.lit("true"), F.lit(False))


def parse_text_int_or_null(text: Column) -> Column:
    """Legacy text end: NULL or ``'null'`` (any case) is NULL, digits the integer."""
    cleaned = F.trim(text)
    return F.when(
        cleaned.isNull() | (F.lower(cleaned) == F.lit("null")), F.lit(None).cast("int")
    ).otherwise(cleaned.try_cast("int"))
