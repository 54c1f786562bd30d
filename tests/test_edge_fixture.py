"""Hand-derived answers on the edge fixture: thresholds, null rules, churn and return, tie rounding."""

import pytest

from recurwise.operators import facts, marts
from recurwise.plans.warehouse import Warehouse

import fixture


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(fixture.sources(spark))


def test_fact_rows_and_invoice_measures(wh):
    rows = {(r.account_id, r.metric_month): r for r in wh.account_monthly_health.collect()}
    assert len(rows) == 8  # orphan A9, malformed month and the February invoice drop out
    a1 = rows[("A1", "2024-11")]
    assert (a1.invoiced_amount_usd, a1.avg_discount_pct, a1.avg_days_to_pay) == (85.0, pytest.approx(0.15), 15.5)
    assert rows[("A3", "2024-12")].utilization_pct is None
    assert rows[("A1", "2024-12")].prior_arr_usd == 1000.0
    assert rows[("A1", "2024-11")].prior_arr_usd is None
    assert all(r.invoiced_amount_usd == 0 for k, r in rows.items() if k != ("A1", "2024-11"))


def test_cohort_retention(wh):
    got = {(r.cohort_month, r.months_since_signup): (r.cohort_size, r.retention_pct) for r in wh.cohort_retention.collect()}
    assert got == {
        ("2024-11", 0): (2, 1.0),
        ("2024-11", 1): (2, 0.5),
        ("2024-11", 2): (2, 1.0),
        ("2024-12", 0): (1, 1.0),
        ("2024-12", 1): (1, 1.0),
    }


def test_revenue_bridge_and_identity(wh):
    got = [tuple(r)[1:] for r in wh.revenue_bridge.collect()]
    assert got == [
        (1500.0, 0.0, 0.0, 0.0, 1500.0),
        (200.0, 200.0, 0.0, 500.0, 1400.0),
        (400.0, 0.0, 300.0, 0.0, 1500.0),
    ]
    rec = wh.revenue_bridge_reconciliation.collect()
    assert [r.bridge_gap_usd for r in rec] == [None, 0.0, 0.0]


def test_region_scorecard(wh):
    east = {r.metric_month: r for r in wh.region_scorecard.filter("region = 'East'").collect()}
    dec = east["2024-12"]
    assert (dec.active_accounts, dec.arr_usd, dec.avg_utilization_pct, dec.avg_csat_score, dec.renewal_exposure_usd) == (
        1,
        1200.0,
        0.275,
        36.0,
        1200.0,
    )
    assert dec.arr_retention_ratio == 0.8
    assert east["2024-11"].arr_retention_ratio is None
    assert east["2025-01"].arr_retention_ratio == 1.0833


def test_channel_efficiency_ties_round_away_from_zero(wh):
    got = {
        r.cohort_month: (r.spend_usd, r.new_accounts, r.activated_accounts, r.avg_first_year_arr_usd, r.cac_proxy_usd, r.ninety_day_activation_pct)
        for r in wh.channel_efficiency.collect()
    }
    assert got == {
        "2024-11": (1000.01, 2, 1, 750.0, 500.01, 0.5),
        "2024-12": (300.0, 1, 1, 200.0, 300.0, 1.0),
        "2025-01": (50.0, 0, 0, 0.0, None, None),
    }


def test_renewal_signals(wh):
    got = {(r.account_id, r.metric_month): (r.renewal_window, r.intervention_flag) for r in wh.renewal_signals.collect()}
    assert got == {
        ("A1", "2024-11"): ("91-180 days", 0),
        ("A1", "2024-12"): ("61-90 days", 0),
        ("A1", "2025-01"): ("0-30 days", 1),
        ("A2", "2024-11"): ("181+ days", 0),
        ("A2", "2025-01"): ("61-90 days", 1),
        ("A3", "2024-12"): ("181+ days", 0),
        ("A3", "2025-01"): ("31-60 days", 0),
    }


def test_at_risk_scores_and_order(wh):
    got = [(r.account_id, r.risk_score) for r in wh.at_risk_accounts.collect()]
    assert got == [("A1", 53.8), ("A2", 18.9), ("A3", None)]


def test_quality_checks_pass_on_clean_data(wh):
    assert {r.check_name: r.violation_rows for r in wh.quality_check_summary.collect()} == {
        "check_retention_bounds": 0,
        "check_negative_movements": 0,
        "check_segment_coverage": 0,
        "check_intervention_counts": 0,
    }


def test_duplicate_row_fires_intervention_check(spark):
    dup = fixture.METRICS + [fixture.METRICS[2]]
    w = Warehouse(fixture.sources(spark, metrics=dup))
    names = {r.check_name: r.violation_rows for r in w.quality_check_summary.collect()}
    assert names["check_intervention_counts"] == 1


def test_churn_row_in_latest_month_fires_segment_check(spark):
    m = [r for r in fixture.METRICS if not (r[1] == "A1" and r[0] == "2025-01")]
    m.append(("2025-01", "A1", fixture.D("0.00"), 0, 100, 0, fixture.D("0"), 0, fixture.D("0"), 30))
    m = [r for r in m if r[1] != "A2" or r[0] != "2025-01"]
    w = Warehouse(fixture.sources(spark, metrics=m))
    rows = {r.segment for r in marts.segment_performance(w.health).filter("metric_month = '2025-01' and active_accounts = 0").collect()}
    names = {r.check_name: r.violation_rows for r in w.quality_check_summary.collect()}
    assert rows == {"large"} and names["check_segment_coverage"] == 1


def test_edited_marts_fire_retention_and_movement_checks(spark, wh):
    from pyspark.sql import functions as F

    from recurwise.operators import checks

    bad_ret = wh.cohort_retention.withColumn("retention_pct", F.lit(1.01))
    bad_bridge = wh.revenue_bridge.withColumn("churn_arr_usd", F.lit(-1.0))
    assert checks.check_retention_bounds(bad_ret).count() == 5
    assert checks.check_negative_movements(bad_bridge).count() == 3


def test_stop_without_zero_row_is_a_contraction(spark):
    m = [r for r in fixture.METRICS if not (r[1] == "A2" and r[0] == "2024-12")]
    w = Warehouse(fixture.sources(spark, metrics=m))
    jan = {r.account_id: r for r in w.arr_movements.filter("metric_month = '2025-01'").collect()}
    assert jan["A2"].contraction_arr_usd == 100.0 and jan["A2"].churn_arr_usd == 0.0


def test_spine(spark):
    s = fixture.sources(spark)
    rows = facts.account_month_spine(s.accounts, "2025-01").filter("account_id = 'A1'").collect()
    assert [(r.metric_month, r.months_since_signup, r.renewal_due_in_days) for r in rows] == [
        ("2024-11", 0, 365),
        ("2024-12", 1, 335),
        ("2025-01", 2, 305),
    ]
    assert facts.account_month_spine(s.accounts, "2024-10").count() == 0
