"""Identical rows kept as one row with a count.

A frame with a ``_copies`` column is counted: each row stands for that many
identical rows.  Sums weigh by the count, and only results with a row per
input row expand it.  Frames without the column are plain rows, so operators
work on both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES = "_copies"
ORDINAL = "_copy_no"
ALONE = "_alone"  # set where an account has no other row in the month, copies of this one aside

# Copies are written out in chunks of this many rows, each chunk in its own
# task, so a huge group of copies never lands in one.
CHUNK = 100_000

# Rows per task when rows are brought together by key.  Up to MANY_TASKS Spark writes each task's rows to
# a file of its own; beyond that it sorts them in memory first, so then tasks grow before their number does.
TASK_ROWS, MOST_TASK_ROWS, MANY_TASKS = 200_000, 1_000_000, 200


def count_columns(df: DataFrame) -> list[str]:
    """The bookkeeping columns that a projection has to keep."""
    return [c for c in (COPIES, ORDINAL) if c in df.columns]


def total(df: DataFrame, value: str | Column) -> Column:
    """Sum of ``value`` over all rows that ``df`` stands for."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(value * F.col(COPIES)) if COPIES in df.columns else F.sum(value)


def number(df: DataFrame, value: str) -> Column:
    """Number of rows with a non-null ``value`` that ``df`` stands for."""
    if COPIES not in df.columns:
        return F.count(value)
    return F.coalesce(F.sum(F.when(F.col(value).isNotNull(), F.col(COPIES))), F.lit(0))


def by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` in one task each, so that whatever groups, joins or orders them by these keys shuffles no more.

    There are at least as many tasks as the session shuffles into, also for
    small tables: tasks merged up to a target size would each hold much more.
    Larger tables get more of them, so that a task's memory doesn't grow with
    the table; their rows are counted for this.
    """
    rows = df.count()
    tasks = max(min(rows // TASK_ROWS, MANY_TASKS), rows // MOST_TASK_ROWS)
    return df.repartition(max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)


def may_hold_large_groups(df: DataFrame, *keys: str) -> bool:
    """False only if no more than ``CHUNK`` rows agree in ``keys``; rows are counted by a hash, which moves next to nothing."""
    part = F.pmod(F.xxhash64(*keys), F.lit(1 << 14)).alias("part")
    return (df.groupBy(part).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0) > CHUNK


def expand(df: DataFrame, gather: list[str] | None = None, in_place: bool = False) -> DataFrame:
    """Every row as often as it counts; ``_copy_no`` tells the copies apart.

    Needs ``account_id``, ``metric_month`` and ``_copy_no`` beside the count.
    The shuffle that spreads the chunks can bring rows with equal ``gather``
    columns together, in tasks of even size.  ``in_place`` saves the shuffle
    where no group of copies is large.
    """
    if COPIES not in df.columns:
        return df
    first = F.col("_chunk") * CHUNK
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(COPIES) - 1) / CHUNK))))
    if in_place:
        spread = chunks
    else:
        spread = chunks.hint("rebalance", *gather, "_chunk") if gather else chunks.repartition("account_id", "metric_month", "_chunk")
    rows = spread.withColumn(
        "_row", F.explode(F.sequence(first, F.least(first + CHUNK, F.col(COPIES)) - 1))
    )
    return rows.withColumn(ORDINAL, F.col(ORDINAL) + F.col("_row")).drop(COPIES, "_chunk", "_row")


def first_copies(df: DataFrame) -> DataFrame:
    """Each account-month once: of repeated copies the first, which holds the previous month's values."""
    return df.filter(F.col(ORDINAL) == 0).drop(*count_columns(df))
