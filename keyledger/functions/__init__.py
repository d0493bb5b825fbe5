"""Column expressions shared by the operators."""

from keyledger.functions.expressions import (
    any_differs,
    batch_kind,
    is_cumulative,
    null_safe_equal,
    parse_text_flag,
    parse_text_int_or_null,
)

__all__ = [
    "any_differs",
    "batch_kind",
    "is_cumulative",
    "null_safe_equal",
    "parse_text_flag",
    "parse_text_int_or_null",
]
