"""Sort keys with explicit null placement.

Two conventions are used by the reports: "nulls are the smallest value"
(first ascending, last descending) for the business questions, and "nulls
last in either direction" for the watchlists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc_nulls_smallest(name: str) -> Column:
    return F.col(name).asc_nulls_first()


def desc_nulls_smallest(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def sort_nulls_last(name: str, ascending: bool) -> Column:
    return F.col(name).asc_nulls_last() if ascending else F.col(name).desc_nulls_last()


def spread_sort(df: DataFrame, *order: Column, tie: str = "_copy_no") -> DataFrame:
    """Global sort whose identical keys still spread over range partitions.

    Rows that tie on every key (repeated copies) are told apart by the
    deterministic copy ordinal ``tie``, so a large group of copies is split
    across sort tasks instead of landing in one.  The ordinal is dropped
    from the result; when the frame has none, the plain sort is used.
    """
    if tie not in df.columns:
        return df.orderBy(*order)
    return df.orderBy(*order, F.col(tie)).drop(tie)
