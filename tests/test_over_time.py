"""Accounts, cohorts and channels over time, worked out by hand on small made-up panels."""

import datetime as dt
from decimal import Decimal as D

import pytest

from recurwise.operators import acquisition, billing, engagement, facts, labels, lifecycle, marts, repair
from recurwise.plans import kept
from recurwise.sources.loaders import Sources
from recurwise.sources.store import TableStore

from fixture import sources


def month(when, account, arr, flag=1, active=8, adoption="0.5", tickets=1, csat="80", days=200):
    text = lambda x: None if x is None else D(x)
    return (when, account, D(arr), flag, 10, active, text(adoption), tickets, text(csat), days)


def account(name, signup, segment="s", channel="ads", region="r"):
    return (name, name, region, segment, channel, dt.date.fromisoformat(signup) if signup else None, D(1))


def tuples(df):
    return [tuple(r) for r in df.collect()]


def fact(src):
    return facts.counted_health(src.accounts, src.metrics, src.invoices), facts.latest_fact_month(src.accounts, src.metrics)


@pytest.fixture(scope="module")
def panel(spark):
    """A churns after a gap and returns, B stays, C falls silent, D churns too late to count."""
    rows = [month(f"2024-0{m}", "B", 12) for m in range(1, 9)]
    rows += [month("2024-01", "A", 100), month("2024-02", "A", 100), month("2024-04", "A", 0, 0), month("2024-06", "A", 70)]
    rows += [month("2024-01", "C", 5), month("2024-03", "C", 5)]
    rows += [month("2024-01", "D", 1), *[month(f"2024-0{m}", "D", 1) for m in range(2, 5)], month("2024-05", "D", 0, 0)]
    rows += [month("2024-02", "A", 100)] * 3 + [month("2024-04", "A", 0, 0)]  # delivered again
    return sources(spark, metrics=rows, accounts=[account(a, "2024-01-01", "t" if a == "D" else None) for a in "ABCD"])


def test_churn_within_three_months_after_the_score(panel):
    (row,) = lifecycle.risk_score_backtest(*fact(panel)).collect()
    # Known outcomes: months up to 2024-05. A 1, 2 and D 2, 3, 4 churn; B five times, C twice and D's first month don't.
    assert tuple(row) == (0, 13, 5, 0.3846, 60 + 200 + 10 + 4.0, 203.0)


def test_spells_tell_stopped_missing_and_silent_apart(panel):
    assert sorted(tuples(lifecycle.activity_spells(*fact(panel)))) == [
        ("A", 1, "2024-01", "2024-02", 2, 0, "stopped", 3),
        ("A", 2, "2024-06", "2024-06", 1, 0, "silent", None),
        ("B", 1, "2024-01", "2024-08", 8, 0, "open", None),
        ("C", 1, "2024-01", "2024-03", 2, 1, "silent", None),
        ("D", 1, "2024-01", "2024-04", 4, 0, "stopped", None),
    ]


def test_lifetimes_count_accounts_as_long_as_they_were_seen(panel):
    got = tuples(lifecycle.account_lifetime_curve(fact(panel)[0]))
    at = {(s, t): (n, lost, p) for s, t, n, lost, p in got}
    assert at[None, 2] == (3, 0, 1.0) and at[None, 3] == (2, 1, 0.5) and at[None, 7] == (1, 0, 0.5)  # C left after 2 months, A churned in the third
    assert at["t", 4] == (1, 1, 0.0) and len(got) == 7 + 4


def test_window_spans_the_calendar(spark):
    acquired = spark.createDataFrame(
        [("2024-01", "x", "ads", 4), ("2024-01", "y", "ads", 1), ("2024-03", "x", "ads", 2), ("2024-04", "x", "ads", 3), ("2024-04", "x", None, 1), (None, "x", "ads", 9)],
        "cohort_month string, region string, acquisition_channel string, new_accounts long",
    )
    activated = acquired.selectExpr("cohort_month", "region", "acquisition_channel", "1L as activated_accounts")
    assert tuples(acquisition.rolling_channel_activation(acquired, activated)) == [
        ("2024-01", "ads", 5, 2, 0.4), ("2024-03", "ads", 7, 3, 0.4286), ("2024-04", None, 1, 1, 1.0), ("2024-04", "ads", 5, 2, 0.4),
    ]


def test_cohort_discount_leaves_out_months_without_invoice(spark):
    rows = [month(f"2024-{m:02}", "A", 12) for m in range(1, 13)] + [month("2025-01", "A", 12), month("2024-01", "B", 12, active=2), month("2024-02", "A", 12)]
    day = dt.date(2024, 2, 5)
    bills = [("1", "A", day, D(1), D("0.2"), 1), ("2", "A", day.replace(month=3), D(1), None, 1), ("3", "A", day.replace(month=7), D(1), D("0.1"), 1)]
    src = sources(spark, metrics=rows, accounts=[account("A", "2024-01-09"), account("B", "2024-01-01")], invoices=bills)
    (got,) = tuples(acquisition.cohort_drivers(fact(src)[0], src.invoices))
    assert got == ("2024-01", 2, 0.5, 0.5, 0.65, 0.5, 0.2)


def test_first_year_value_needs_a_whole_year(spark):
    rows = [month(f"2024-{m:02}", "A", 120) for m in range(1, 13)] + [month("2025-01", "A", 5), month("2025-02", "B", 60)]
    accounts = [account("A", "2024-01-09"), account("B", "2025-02-01"), account("C", "2023-12-01", channel=None)]
    spend = [("2024-01", "r", "ads", D(50), 1, 1), ("2024-01", "r", "ads", D(-10), 1, 1), ("2025-01", "r", "ads", D(7), 1, 1), ("2024-02", "r", "tv", D(-3), 1, 1)]
    src = sources(spark, metrics=rows, accounts=accounts, spend=spend)
    health, latest = fact(src)
    assert tuples(acquisition.channel_first_year_value(src.accounts, health, src.spend, latest)) == [
        (None, 1, 0, 0.0, 0.0, 0.0, None), ("ads", 1, 1, 1.0, 120.0, 40.0, 3.0), ("tv", 0, 0, None, 0.0, -3.0, None),
    ]


def test_billing_counts_each_month_and_invoice_once(spark):
    rows = [month("2024-01", "A", 100), month("2024-01", "A", 100), month("2024-02", "A", 50, 0), month("2024/3", "B", 9)]
    bill = lambda n, a, usd: (n, a, None if n == "3" else dt.date(2024, 1, 1), usd and D(usd), None, None)
    bills = [bill("1", "A", "10"), bill("1", "A", "10"), bill("2", "A", "-2.5"), bill("3", "A", "1"), bill("4", "C", None), bill("5", "Z", "9"), bill("6", None, "9")]
    src = sources(spark, metrics=rows, invoices=bills, accounts=[account(a, "2024-01-01") for a in "ABC"])
    once = tuples(billing.billing_reconciliation(src.accounts, src.metrics, src.invoices))
    assert once == [("C", 0, 0.0, 0.0, 0.0, None), ("A", 1, 8.33, 8.5, -0.17, 1.0204)]
    again = billing.billing_reconciliation(src.accounts, src.metrics.union(src.metrics), src.invoices.union(src.invoices))
    assert tuples(again) == once


def test_risk_parts_add_up(spark):
    rows = [month("2024-01", "A", 9, active=9), month("2024-02", "A", 9, active=4, csat="70", days=10), month("2024-02", "B", 9, tickets=None, adoption=None, csat=None)]
    rows += [month("2024-02", "C", 9, tickets=0, adoption="0.9"), month("2024-02", "D", 0, 0, adoption="0.1")]
    src = sources(spark, metrics=rows, accounts=[account(a, "2024-01-01", None) for a in "ABCD"])
    got = {r[0]: r[1:] for r in tuples(marts.risk_score_drivers(*fact(src)))}
    assert got == {
        "A": (37.6, 2.25, 0.9, 2.4, 18.0, 14.0, "renewal_points", 0.0),
        "B": (None, 0.0, None, 0.0, 0.0, 0.0, None, None),
        "C": (0.0, 0.0, 0.0, 0.0, 0.0, 0.0, None, -0.4),
    }


def test_percentiles_stay_within_their_ranks(spark):
    values = [i**3 % 100_003 for i in range(5000)]
    rows = [month("2024-01", str(i), 9, tickets=v, csat=None) for i, v in enumerate(values)] + [month("2024-01", "7", 9, tickets=343, csat=None)]
    src = sources(spark, metrics=rows, accounts=[account(str(i), "2024-01-01") for i in range(5000)])
    got = [r for r in engagement.engagement_percentiles(fact(src)[0]).collect() if r.measure == "support_tickets"]
    assert [r.percentile for r in got] == list(range(10, 100, 10))
    for r in got:
        assert r.value_count == 5000
        assert sum(v < r.value for v in values) <= 5000 * (r.percentile / 100 + 0.01)
        assert sum(v <= r.value for v in values) >= 5000 * (r.percentile / 100 - 0.01)


def test_accounts_of_any_period_from_summaries(spark, scratch):
    rows = [month(f"2024-0{m}", str(i), 9, int(i < 3000)) for m in (1, 2, 4) for i in range(m * 500, 4000)]
    src = sources(spark, metrics=rows, accounts=[account(str(i), "2024-01-01", region="big" if i < 3500 else None) for i in range(4000)])
    store = TableStore(spark, scratch)
    early = Sources(src.accounts, src.metrics.where("metric_month < '2024-04'"), src.invoices, src.spend)
    kept.keep_account_summaries(early, store)
    summaries = kept.keep_account_summaries(src, store, since="2024-04")
    exact = {("quarter", "2024-01"): 2500, ("quarter", "2024-04"): 1000, ("year", "2024-01"): 2500}
    got = engagement.period_active_accounts(summaries).collect()
    assert len(got) == 6
    for r in got:
        assert r.active_accounts_estimate == (0 if r.region is None else pytest.approx(exact[r.period_type, r.period_start], rel=0.05))
    (run,) = engagement.active_accounts_between(summaries, "2024-02", "2024-04").where("region = 'big'").collect()
    assert run.active_accounts_estimate == pytest.approx(2000, rel=0.05)


def test_labels_are_shared_and_stay(spark, scratch):
    accounts = [account("1", None, region="North  America\t"), account("2", None, region="north america"), account("3", None, region=None), account("4", None, region="Café")]
    spend = [("2024-01", "NORTH AMERICA", " Ads", D(1), 1, 1), ("2024-01", "north america ", "ads", D(1), 1, 1), ("2024-01", "Cafe", "ads", D(1), 1, 1)]
    src, store = sources(spark, accounts=accounts, spend=spend), TableStore(spark, scratch)
    got = {(r.dimension, r.value): (r.label, r.row_count) for r in kept.conform_labels(src, store, "a").collect()}
    assert got == {
        ("region", "North  America\t"): ("north america", 1), ("region", "north america"): ("north america", 1), ("region", "NORTH AMERICA"): ("north america", 1),
        ("region", "north america "): ("north america", 1), ("region", "Café"): ("Café", 1), ("region", "Cafe"): ("Cafe", 1),
        ("segment", "s"): ("s", 4), ("channel", "ads"): ("ads", 6), ("channel", " Ads"): ("ads", 1),
    }
    once = Sources(store.read("raw_accounts", "a"), src.metrics, src.invoices, store.read("raw_marketing_spend", "a"))
    assert sorted(r.region or "" for r in once.accounts.collect()) == ["", "Café", "north america", "north america"]
    kept.conform_labels(once, store, "b")
    for table in ("raw_accounts", "raw_marketing_spend"):
        assert sorted(map(str, tuples(store.read(table, "b")))) == sorted(map(str, tuples(store.read(table, "a"))))
    # On a tie the first form in code-point order wins.
    tie = labels.source_labels(sources(spark, accounts=[account("1", None, region="b"), account("2", None, region="B")]).accounts, src.spend.limit(0))
    assert {r.label for r in tie.collect() if r.dimension == "region"} == {"B"}


def test_repaired_panel(spark):
    rows = [month("2024-1", "A", 5), month("2024-01", "A", 6), month(" 02/2024", "A", 7), month("2024-05", "A", 8), month("2024-05", "A", 8)]
    rows += [month("2024/06", "B", 1), month("2024-6", "B", 2), month("2024-07", "C", 3), month("2024-03", "D", 0, 0), month("2024-13", "A", 9), month("soon", "A", 9)]
    panel = sources(spark, metrics=rows).metrics
    fixed = repair.repair_monthly_panel(panel)
    assert fixed.columns == [*panel.columns, "repair"] and [t for _, t in fixed.dtypes[:-1]] == [t for _, t in panel.dtypes]
    seen = sorted((r.account_id, r.metric_month, int(r.arr_usd), r.active_flag, r.seats_purchased, r.active_seats, r.repair) for r in fixed.collect())
    assert seen == [
        ("A", "2024-01", 6, 1, 10, 8, "none"), ("A", "2024-02", 7, 1, 10, 8, "month"), ("A", "2024-03", 7, 1, None, None, "filled"),
        ("A", "2024-04", 7, 1, None, None, "filled"), ("A", "2024-05", 8, 1, 10, 8, "none"), ("A", "2024-06", 0, 0, None, 0, "churn"),
        ("B", "2024-06", 2, 1, 10, 8, "month"), ("B", "2024-07", 0, 0, None, 0, "churn"), ("C", "2024-07", 3, 1, 10, 8, "none"), ("D", "2024-03", 0, 0, 10, 8, "none"),
    ]
    again = repair.repair_monthly_panel(fixed.drop("repair"))
    assert sorted(map(str, tuples(again.drop("repair")))) == sorted(map(str, tuples(fixed.drop("repair"))))
    assert sorted(r.metric_month for r in repair.unreadable_rows(panel).collect()) == ["2024-13", "soon"]
