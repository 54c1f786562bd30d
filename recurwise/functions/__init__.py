"""Column expressions shared by the jobs; all are JVM-side built-ins."""

from recurwise.functions.months import is_valid_month, month_index, month_of, months_between_index
from recurwise.functions.rounding import round_decimal, round_ratio, round_ratio_decimal
from recurwise.functions.ordering import asc_nulls_smallest, desc_nulls_smallest, sort_nulls_last

__all__ = [
    "is_valid_month",
    "month_index",
    "month_of",
    "months_between_index",
    "round_decimal",
    "round_ratio",
    "round_ratio_decimal",
    "asc_nulls_smallest",
    "desc_nulls_smallest",
    "sort_nulls_last",
]
