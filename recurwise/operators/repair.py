"""Repair of the monthly panel: one row per account and month, no gaps, every churn recorded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurwise.functions.months import month_index
from recurwise.operators.facts import PANEL_COLUMNS

MEASURES = [c for c in PANEL_COLUMNS if c not in ("account_id", "metric_month")]
# Measures of a churn row; seats and renewal days of an account that left are unknown.
ENDED = {c: None if c in ("seats_purchased", "renewal_due_in_days") else 0 for c in MEASURES}

YEAR_FIRST = r"^ *([0-9]{4})[-/]([0-9]{1,2}) *\z"
MONTH_FIRST = r"^ *([0-9]{1,2})[-/]([0-9]{4}) *\z"


def readable_month(text: Column) -> Column:
    """``YYYY-MM`` of a four-digit year and a month in either order, joined by a hyphen or slash; null for other text."""
    parts = lambda pattern, year, month: F.when(
        text.rlike(pattern), F.concat(F.regexp_extract(text, pattern, year), F.lit("-"), F.lpad(F.regexp_extract(text, pattern, month), 2, "0"))
    )
    found = F.coalesce(parts(YEAR_FIRST, 1, 2), parts(MONTH_FIRST, 2, 1))
    return F.when(found.substr(6, 2).between("01", "12"), found)


def unreadable_rows(metrics: DataFrame) -> DataFrame:
    """The rows that no month can be read from."""
    return metrics.filter(readable_month(F.col("metric_month")).isNull())


def repair_monthly_panel(metrics: DataFrame) -> DataFrame:
    """The panel with its conventions restored, and in ``repair`` what was done to each row.

    Month text is rewritten where it can be read.  Of competing rows the one
    stored in the right form stays.  Missing months repeat the revenue and
    flag of the month before, and an account that falls silent with revenue
    gets the row that records its churn.  Copies are dropped before the
    shuffle; after it, everything happens within one account's months.
    """
    month = readable_month(F.col("metric_month"))
    read = metrics.withColumn("_month", month).filter("_month is not null")
    latest = read.agg(F.max("_month")).scalar()
    rewritten = F.col("metric_month") != F.col("_month")
    best = F.min(F.struct(rewritten.alias("rewritten"), "metric_month", *MEASURES))
    rows = read.groupBy("account_id", "_month").agg(best.alias("_best")).select("account_id", "_month", "_best.rewritten", *[f"_best.{c}" for c in MEASURES])

    index = month_index("_month")
    ahead = F.lead(index).over(Window.partitionBy("account_id").orderBy("_month"))
    # Months that follow this row without one of their own: up to the next row, or just one where the account falls silent.
    silent = ahead.isNull() & (F.col("_month") < latest)
    spans = rows.withColumn("_index", index).withColumn("_silent", silent).withColumn("_next", F.when(silent, index + 2).otherwise(F.coalesce(ahead, index + 1)))
    until = F.when(F.col("arr_usd") > 0, F.col("_next")).otherwise(F.col("_index") + 1)
    every = spans.withColumn("_at", F.explode(F.sequence("_index", until - 1)))
    own = F.col("_at") == F.col("_index")
    added = lambda c: F.when(F.col("_silent"), F.lit(ENDED[c])).otherwise(F.col(c) if c in ("arr_usd", "active_flag") else F.lit(None))
    kind = F.when(own & F.col("rewritten"), "month").when(own, "none").when(F.col("_silent"), "churn").otherwise("filled")
    types = dict(metrics.dtypes)
    return every.select(
        F.format_string("%04d-%02d", F.floor((F.col("_at") - 1) / 12), F.pmod(F.col("_at") - 1, F.lit(12)) + 1).alias("metric_month"),
        "account_id",
        *[F.when(own, F.col(c)).otherwise(added(c).cast(types[c])).alias(c) for c in MEASURES],
        kind.alias("repair"),
    )
