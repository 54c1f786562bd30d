"""The six business questions asked of the marts.

"Latest" here is the largest month of the mart being asked.  Sorts are total:
every ranking ends with the mart's key, and nulls sort as the smallest value
(first ascending, last descending).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurwise.functions.ordering import asc_nulls_smallest as up
from recurwise.functions.ordering import desc_nulls_smallest as down


def _latest(mart: DataFrame) -> DataFrame:
    return mart.filter(F.col("metric_month") == mart.agg(F.max("metric_month")).scalar())


def best_cohorts(cohort_retention: DataFrame, offset: int = 6) -> DataFrame:
    """Cohorts at a fixed month offset, best retention first."""
    return (
        cohort_retention.filter(F.col("months_since_signup") == offset)
        .select("cohort_month", "retention_pct")
        .orderBy(down("retention_pct"), up("cohort_month"))
    )


def region_exposure(region_scorecard: DataFrame) -> DataFrame:
    """Latest-month regions by renewal exposure, weakest utilization first among equals."""
    return (
        _latest(region_scorecard)
        .select("metric_month", "region", "arr_usd", "avg_utilization_pct", "renewal_exposure_usd")
        .orderBy(down("renewal_exposure_usd"), up("avg_utilization_pct"), up("region"))
    )


def efficient_channels(channel_efficiency: DataFrame) -> DataFrame:
    """Acquisition groups with signups by activation rate, then cheapest acquisition."""
    return (
        channel_efficiency.filter(F.col("new_accounts") > 0)
        .select(
            "cohort_month",
            "region",
            "acquisition_channel",
            "spend_usd",
            "new_accounts",
            "activated_accounts",
            "cac_proxy_usd",
            "ninety_day_activation_pct",
        )
        .orderBy(
            down("ninety_day_activation_pct"),
            up("cac_proxy_usd"),
            up("cohort_month"),
            up("region"),
            up("acquisition_channel"),
        )
    )


def accounts_to_review(at_risk_accounts: DataFrame, n: int = 25) -> DataFrame:
    """The n accounts to review first: highest risk, then largest ARR."""
    return (
        at_risk_accounts.orderBy(down("risk_score"), down("arr_usd"), up("account_id"))
        .limit(n)
        .select("account_id", "account_name", "region", "arr_usd", "risk_score", "renewal_due_in_days")
    )


def segment_exposure(segment_performance: DataFrame) -> DataFrame:
    """Latest-month segments by renewal exposure, weakest utilization first among equals."""
    return (
        _latest(segment_performance)
        .select(
            "metric_month",
            "segment",
            "arr_usd",
            "renewal_exposure_usd",
            "avg_utilization_pct",
            "net_revenue_retention_proxy",
        )
        .orderBy(down("renewal_exposure_usd"), up("avg_utilization_pct"), up("segment"))
    )


def renewal_interventions(renewal_buckets: DataFrame) -> DataFrame:
    """Latest-month renewal buckets needing the most intervention, then the most ARR due."""
    return (
        _latest(renewal_buckets)
        .select(
            "metric_month",
            "region",
            "segment",
            "renewal_window",
            "accounts_due",
            "arr_due_usd",
            "intervention_accounts",
        )
        .orderBy(
            down("intervention_accounts"),
            down("arr_due_usd"),
            up("region"),
            up("segment"),
            up("renewal_window"),
        )
    )
