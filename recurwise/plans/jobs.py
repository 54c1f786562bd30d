"""One job per published query: ``job(spark, source_dir) -> DataFrame``.

Each job reads the four raw tables from ``source_dir`` (``<table>.parquet``)
with their declared schemas and returns the query's lazy result.  Jobs that
store output (builds, exports, refreshes, streams) live in ``pipeline``,
``incremental`` and ``recurwise.streaming``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from recurwise.operators import acquisition, approx, billing, checks, engagement, facts, lifecycle, marts, questions, reports
from recurwise.plans.warehouse import Warehouse
from recurwise.sources.loaders import read_sources


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.from_dir(spark, source_dir)


def _marts(spark: SparkSession, source_dir: str, *names: str) -> Warehouse:
    """A warehouse whose named marts are computed once and read back from the checkpoint folder.

    Used by queries that read a mart more than once (scalar subqueries for
    the latest month, fallbacks, several sections), so the fact is derived
    once per query instead of once per read.
    """
    return _wh(spark, source_dir).materialize(*names)


_ALL_REPORT_MARTS = (
    "region_scorecard",
    "segment_performance",
    "cohort_retention",
    "channel_efficiency",
    "at_risk_accounts",
    "renewal_buckets",
    "revenue_bridge",
)


# ---------------------------------------------------------------- account-month layer


def invoice_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).invoice_monthly


def account_monthly_health(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).account_monthly_health


def account_month_spine(spark: SparkSession, source_dir: str, end_month: str = "2025-12") -> DataFrame:
    return facts.account_month_spine(read_sources(spark, source_dir).accounts, end_month)


# ---------------------------------------------------------------- marts


def cohort_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).cohort_sizes


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).cohort_retention


def arr_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).arr_movements


def revenue_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.revenue_retention(_wh(spark, source_dir).health)


def revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).revenue_bridge


def region_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).region_scorecard


def segment_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).segment_performance


def channel_acquisition(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).channel_acquisition


def channel_activation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).channel_activation


def marketing_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).marketing_rollup


def channel_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).channel_efficiency


def renewal_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).renewal_signals


def renewal_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).renewal_buckets


def risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).risk_scores


def at_risk_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).at_risk_accounts


# ---------------------------------------------------------------- quality checks


def check_retention_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_retention_bounds(_wh(spark, source_dir).cohort_retention)


def check_negative_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_negative_movements(_wh(spark, source_dir).revenue_bridge)


def check_segment_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_segment_coverage(_marts(spark, source_dir, "segment_performance").segment_performance)


def check_intervention_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_intervention_counts(_wh(spark, source_dir).renewal_buckets)


def quality_check_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(
        spark, source_dir, "cohort_retention", "revenue_bridge", "segment_performance", "renewal_buckets"
    ).quality_check_summary


def revenue_bridge_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(
        spark, source_dir, "revenue_bridge", "region_scorecard", "segment_performance", "renewal_buckets"
    ).revenue_bridge_reconciliation


def duplicate_account_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.duplicate_account_months(read_sources(spark, source_dir).metrics)


def orphan_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    return checks.orphan_source_rows(s.accounts, s.metrics, s.invoices)


# ---------------------------------------------------------------- business questions


def best_cohorts(spark: SparkSession, source_dir: str, offset: int = 6) -> DataFrame:
    return questions.best_cohorts(_wh(spark, source_dir).cohort_retention, offset)


def region_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.region_exposure(_marts(spark, source_dir, "region_scorecard").region_scorecard)


def efficient_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.efficient_channels(_wh(spark, source_dir).channel_efficiency)


def accounts_to_review(spark: SparkSession, source_dir: str, n: int = 25) -> DataFrame:
    return questions.accounts_to_review(_wh(spark, source_dir).at_risk_accounts, n)


def segment_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.segment_exposure(_marts(spark, source_dir, "segment_performance").segment_performance)


def renewal_interventions(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.renewal_interventions(_marts(spark, source_dir, "renewal_buckets").renewal_buckets)


# ---------------------------------------------------------------- reports


def executive_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir, "revenue_bridge", "region_scorecard", "segment_performance").executive_kpis


def region_watchlist(spark: SparkSession, source_dir: str, n: int = 6) -> DataFrame:
    return reports.region_watchlist(_marts(spark, source_dir, "region_scorecard").region_scorecard, n)


def segment_watchlist(spark: SparkSession, source_dir: str, n: int = 6) -> DataFrame:
    wh = _marts(spark, source_dir, "segment_performance", "region_scorecard")
    return reports.segment_watchlist(wh.segment_performance, wh.region_scorecard, n)


def cohort_focus(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    return reports.cohort_focus(_marts(spark, source_dir, "cohort_retention").cohort_retention, n)


def channel_focus(spark: SparkSession, source_dir: str, n: int = 8) -> DataFrame:
    return reports.channel_focus(_marts(spark, source_dir, "channel_efficiency").channel_efficiency, n)


def renewal_focus(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    wh = _marts(spark, source_dir, "renewal_buckets", "region_scorecard")
    return reports.renewal_focus(wh.renewal_buckets, wh.region_scorecard, n)


def risk_queue(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return reports.risk_queue(_wh(spark, source_dir).at_risk_accounts, n)


def best_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.best_channel(_marts(spark, source_dir, "channel_efficiency").channel_efficiency)


def headline_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir, *_ALL_REPORT_MARTS).headline_findings


def dashboard_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir, *_ALL_REPORT_MARTS).dashboard_snapshot


# ---------------------------------------------------------------- accounts, cohorts and channels over time


def _latest(wh: Warehouse) -> Column:
    return facts.latest_fact_month(wh.sources.accounts, wh.sources.metrics)


def billing_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    return billing.billing_reconciliation(s.accounts, s.metrics, s.invoices)


def risk_score_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return lifecycle.risk_score_backtest(wh.health, _latest(wh))


def risk_score_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return marts.risk_score_drivers(wh.health, _latest(wh))


def activity_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return lifecycle.activity_spells(wh.health, _latest(wh))


def account_lifetime_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifecycle.account_lifetime_curve(_wh(spark, source_dir).health)


def rolling_channel_activation(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return acquisition.rolling_channel_activation(wh.channel_acquisition, wh.channel_activation)


def cohort_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return acquisition.cohort_drivers(wh.health, wh.sources.invoices)


def channel_first_year_value(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return acquisition.channel_first_year_value(wh.sources.accounts, wh.health, wh.sources.spend, _latest(wh))


def engagement_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return engagement.engagement_percentiles(_wh(spark, source_dir).health)


# ---------------------------------------------------------------- approximate counts


def approx_region_active_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_region_active_accounts(_wh(spark, source_dir).health)


def approx_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_cohort_retention(_wh(spark, source_dir).health)
