"""Data-quality checks on the marts and on the raw sources.

A mart check returns its violating rows with every column of the mart; no
rows means it passes.  The source diagnostics find re-delivered rows and rows
that point at unknown accounts or account-months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurwise.functions.copies import by_key
from recurwise.functions.months import month_of


def check_retention_bounds(cohort_retention: DataFrame) -> DataFrame:
    """Cohort rows whose retention share exceeds one."""
    return cohort_retention.filter(F.col("retention_pct") > 1.0)


def check_negative_movements(revenue_bridge: DataFrame) -> DataFrame:
    """Bridge months where any movement is negative (losses are stored as positive numbers)."""
    return revenue_bridge.filter(
        (F.col("new_arr_usd") < 0)
        | (F.col("expansion_arr_usd") < 0)
        | (F.col("contraction_arr_usd") < 0)
        | (F.col("churn_arr_usd") < 0)
    )


def check_segment_coverage(segment_performance: DataFrame) -> DataFrame:
    """Latest-month segment rows without a single active account."""
    latest = segment_performance.agg(F.max("metric_month")).scalar()
    return segment_performance.filter((F.col("metric_month") == latest) & (F.col("active_accounts") == 0))


def check_intervention_counts(renewal_buckets: DataFrame) -> DataFrame:
    """Buckets flagging more interventions than accounts due (only possible with repeated account-months)."""
    return renewal_buckets.filter(F.col("intervention_accounts") > F.col("accounts_due"))


CHECK_NAMES = [
    "check_retention_bounds",
    "check_negative_movements",
    "check_segment_coverage",
    "check_intervention_counts",
]


def quality_check_summary(
    cohort_retention: DataFrame,
    revenue_bridge: DataFrame,
    segment_performance: DataFrame,
    renewal_buckets: DataFrame,
) -> DataFrame:
    """One row per check: its violation count and whether it passed.

    Each count is a global aggregate (partial counts per task); the four
    one-row results are unioned, nothing is collected.
    """
    checks = [
        ("check_retention_bounds", check_retention_bounds(cohort_retention)),
        ("check_negative_movements", check_negative_movements(revenue_bridge)),
        ("check_segment_coverage", check_segment_coverage(segment_performance)),
        ("check_intervention_counts", check_intervention_counts(renewal_buckets)),
    ]
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("violation_rows")).select(
            F.lit(name).alias("check_name"), "violation_rows"
        )
        for name, df in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violation_rows") == 0)


def _money(col: str):
    """A published 2-place money double back to its exact decimal."""
    return F.col(col).cast("decimal(38,2)")


def revenue_bridge_reconciliation(
    revenue_bridge: DataFrame,
    region_scorecard: DataFrame,
    segment_performance: DataFrame,
    renewal_buckets: DataFrame,
) -> DataFrame:
    """Each bridge month's ending ARR against its movements and the region, segment and renewal totals.

    The bridge has one row per month, so the lag over it is a window over a
    few hundred rows; the three totals are month-level aggregates.
    """
    region = region_scorecard.groupBy("metric_month").agg(F.sum(_money("arr_usd")).alias("_region"))
    segment = segment_performance.groupBy("metric_month").agg(F.sum(_money("arr_usd")).alias("_segment"))
    renewal = renewal_buckets.groupBy("metric_month").agg(F.sum(_money("arr_due_usd")).alias("_renewal"))
    w = Window.orderBy("metric_month")
    end = _money("ending_arr_usd")
    b = revenue_bridge.select(
        "metric_month",
        end.alias("_end"),
        (_money("new_arr_usd") + _money("expansion_arr_usd") - _money("contraction_arr_usd") - _money("churn_arr_usd"))
        .alias("_net"),
    ).withColumn("_prev", F.lag("_end").over(w))
    zero = F.lit(0).cast("decimal(38,2)")
    j = b.join(region, "metric_month", "left").join(segment, "metric_month", "left").join(renewal, "metric_month", "left")
    return j.select(
        "metric_month",
        F.col("_end").cast("double").alias("ending_arr_usd"),
        (F.col("_end") - (F.col("_prev") + F.col("_net"))).cast("double").alias("bridge_gap_usd"),
        (F.col("_end") - F.coalesce(F.col("_region"), zero)).cast("double").alias("region_gap_usd"),
        (F.col("_end") - F.coalesce(F.col("_segment"), zero)).cast("double").alias("segment_gap_usd"),
        (F.col("_end") - F.coalesce(F.col("_renewal"), zero)).cast("double").alias("renewal_gap_usd"),
    ).orderBy("metric_month")


def duplicate_account_months(metrics: DataFrame) -> DataFrame:
    """(metric_month, account_id) pairs delivered on more than one panel row, values as stored."""
    return (
        metrics.groupBy("metric_month", "account_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def orphan_source_rows(accounts: DataFrame, metrics: DataFrame, invoices: DataFrame) -> DataFrame:
    """Panel and invoice rows with unknown accounts, and invoices billed for months without a panel row.

    Rows are counted per account (or account-month) before any join,
    so that an account that holds a large share of all invoices enters each
    join as a handful of rows instead of a hot key.  Invoices and panel meet by
    account and month, in small tasks; only what has no panel row goes on.
    """
    known = accounts.select("account_id").filter(F.col("account_id").isNotNull()).distinct()
    inv = invoices.filter(F.col("account_id").isNotNull())

    def unknown(rows: DataFrame) -> DataFrame:
        counts = by_key(rows.select("account_id"), "account_id").groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
        # Spark would move an anti join below the count, where every row takes part in it.
        return counts.join(known.withColumn("_known", F.lit(True)), "account_id", "left").filter(F.col("_known").isNull())

    unknown_panel = unknown(metrics.filter(F.col("account_id").isNotNull())).select(
        F.lit("raw_monthly_lifecycle_metrics").alias("source_table"),
        F.lit("unknown_account").alias("issue"),
        "account_id",
        F.col("n").cast("bigint").alias("row_count"),
    )
    unknown_inv = unknown(inv).select(
        F.lit("raw_invoices").alias("source_table"),
        F.lit("unknown_account").alias("issue"),
        "account_id",
        F.col("n").cast("bigint").alias("row_count"),
    )
    key = ["account_id", "metric_month"]
    inv_months = (
        by_key(inv.filter(F.col("invoice_date").isNotNull()).select("account_id", month_of("invoice_date").alias("metric_month")), *key)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    panel_months = by_key(metrics.select(*key).filter(F.col("account_id").isNotNull()), *key).distinct()
    no_panel = (
        inv_months.join(panel_months, key, "left_anti")
        .groupBy("account_id")
        .agg(F.sum("n").cast("bigint").alias("row_count"))
        .join(known, "account_id", "left_semi")
        .select(
            F.lit("raw_invoices").alias("source_table"),
            F.lit("no_panel_month").alias("issue"),
            "account_id",
            "row_count",
        )
    )
    return unknown_panel.unionByName(unknown_inv).unionByName(no_panel)
