"""Distributions and distinct counts from sketches, for panels too large to count exactly.

A sketch has a fixed size whatever it has seen and merges with others, so a
month's accounts travel and are stored as a few kilobytes per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurwise.functions.copies import first_copies
from recurwise.functions.months import month_index

MEASURES = ("utilization_pct", "feature_adoption_pct", "support_tickets", "csat_score")
PERCENTILES = (10, 20, 30, 40, 50, 60, 70, 80, 90)
RANK_ACCURACY = 1000  # a percentile is off by at most one part in this many of the ranks

# 2^14 registers of a byte: about 1% error in a merged count, 16 KB at most for a month and region.
SKETCH_SIZE = 14
SUMMARY_COLUMNS = ("metric_month", "region", "accounts_sketch")


def engagement_percentiles(health: DataFrame) -> DataFrame:
    """Tenths of each engagement measure over the active accounts of a month and segment."""
    active = first_copies(health).filter("active_flag = 1")
    points = F.array(*[F.lit(p / 100) for p in PERCENTILES])

    def spread(measure: str) -> Column:
        values = F.percentile_approx(F.col(measure).cast("double"), points, RANK_ACCURACY)
        return F.struct(F.lit(measure).alias("measure"), F.count(measure).alias("value_count"), values.alias("_values"))

    groups = active.groupBy("metric_month", "segment").agg(F.array(*[spread(m) for m in MEASURES]).alias("_all"))
    numbered = groups.select("metric_month", "segment", F.inline("_all")).filter("value_count > 0").select(
        "metric_month", "segment", "measure", "value_count", F.posexplode("_values").alias("_at", "value")
    )
    percentile = F.element_at(F.array(*[F.lit(p) for p in PERCENTILES]), F.col("_at") + 1)
    return numbered.select("metric_month", "segment", "measure", percentile.alias("percentile"), "value_count", "value").orderBy(
        "metric_month", "segment", "measure", "percentile"
    )


def monthly_account_sketches(health: DataFrame) -> DataFrame:
    """One summary of the active accounts per month and region."""
    active = F.when(F.col("active_flag") == 1, F.col("account_id"))
    return health.groupBy("metric_month", "region").agg(F.hll_sketch_agg(active, F.lit(SKETCH_SIZE)).alias("accounts_sketch"))


def active_accounts(summaries: DataFrame, *period: Column) -> DataFrame:
    """Estimated distinct active accounts per ``period`` and region, from monthly summaries alone.

    An account active in several months of a period counts once.
    """
    merged = summaries.groupBy(*period, "region").agg(F.hll_union_agg("accounts_sketch").alias("_merged"))
    names = [c for c in merged.columns if c != "_merged"]
    return merged.select(*names, F.hll_sketch_estimate("_merged").cast("double").alias("active_accounts_estimate"))


def active_accounts_between(summaries: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """The same for any run of months, both ends included."""
    return active_accounts(summaries.filter(F.col("metric_month").between(first_month, last_month)))


def period_active_accounts(summaries: DataFrame) -> DataFrame:
    """The same per calendar quarter and year."""
    index = month_index("metric_month") - 1
    start = lambda months: F.format_string("%04d-%02d", F.floor(index / 12), F.floor(index % 12 / months) * months + 1)
    periods = F.array(*[F.struct(F.lit(name).alias("period_type"), start(n).alias("period_start")) for name, n in (("quarter", 3), ("year", 12))])
    dated = summaries.select("region", "accounts_sketch", F.inline(periods))
    return active_accounts(dated, F.col("period_type"), F.col("period_start")).orderBy("period_type", "period_start", "region")
