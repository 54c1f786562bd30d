"""Approximate distinct counts for very large panels.

Exact distinct counts need a shuffle keyed by the counted id; HyperLogLog++
sketches merge map-side instead, so the shuffle carries one fixed-size
sketch per group and task.  Relative standard error is 1% (well inside a 5%
bound), and groups with nothing to count return exactly 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurwise.functions.months import month_index, month_of

RSD = 0.01


def approx_region_active_accounts(health: DataFrame, rsd: float = RSD) -> DataFrame:
    """Estimated distinct active accounts per month and region."""
    return (
        health.groupBy("metric_month", "region")
        .agg(
            F.approx_count_distinct(F.when(F.col("active_flag") == 1, F.col("account_id")), rsd)
            .cast("double")
            .alias("active_accounts_estimate")
        )
        .orderBy("metric_month", "region")
    )


def approx_cohort_retention(health: DataFrame, rsd: float = RSD) -> DataFrame:
    """Cohort retention from estimated cohort sizes and estimated retained accounts.

    The cohort sizes are one row per calendar month and are broadcast.
    """
    base = health.filter(F.col("signup_date").isNotNull()).select(
        month_of("signup_date").alias("cohort_month"), "metric_month", "account_id", "active_flag"
    )
    sizes = base.groupBy("cohort_month").agg(
        F.approx_count_distinct("account_id", rsd).cast("double").alias("cohort_size_estimate")
    )
    kept = base.groupBy("cohort_month", "metric_month").agg(
        F.approx_count_distinct(F.when(F.col("active_flag") == 1, F.col("account_id")), rsd)
        .cast("double")
        .alias("retained_accounts_estimate")
    )
    return (
        kept.join(F.broadcast(sizes), "cohort_month")
        .select(
            "cohort_month",
            "metric_month",
            (month_index("metric_month") - month_index("cohort_month")).cast("bigint").alias("months_since_signup"),
            "cohort_size_estimate",
            "retained_accounts_estimate",
            F.when(
                F.col("cohort_size_estimate") > 0,
                F.col("retained_accounts_estimate") / F.col("cohort_size_estimate"),
            ).alias("retention_pct_estimate"),
        )
        .orderBy("cohort_month", "months_since_signup")
    )
