"""Plan properties: batch queries stay JVM-side, and results do not depend on input partitioning."""

import re

import pytest

from pyspark.sql import functions as F

from recurwise.functions.copies import expand
from recurwise.operators import checks, facts, marts
from recurwise.plans import jobs
from recurwise.plans.warehouse import Warehouse
from recurwise.sources.loaders import Sources, read_sources

import fixture
from compare import diff_rows, rows_of_spark

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "name",
    ["account_monthly_health", "revenue_bridge", "region_scorecard", "channel_efficiency", "renewal_buckets",
     "at_risk_accounts", "orphan_source_rows", "approx_cohort_retention"],
)
def test_no_python_in_batch_plans(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name


def test_results_do_not_depend_on_partitioning(spark, data_root):
    src = read_sources(spark, f"{data_root}/odd")
    shuffled = Sources(
        accounts=src.accounts.repartition(3),
        metrics=src.metrics.repartition(11, "arr_usd"),
        invoices=src.invoices.repartition(5),
        spend=src.spend.repartition(2),
    )
    a, b = Warehouse(src), Warehouse(shuffled)
    for attr in ["account_monthly_health", "revenue_bridge", "region_scorecard", "renewal_buckets", "at_risk_accounts"]:
        assert not diff_rows(rows_of_spark(getattr(a, attr)), rows_of_spark(getattr(b, attr))), attr


def test_renewal_buckets_of_panel_rows_count_an_account_listed_twice_once(spark):
    src = fixture.sources(spark)
    moved = src.accounts.limit(1).withColumn("region", F.lit("Moved"))  # made up for the test
    accounts = src.accounts.unionByName(src.accounts).unionByName(moved)
    panel = src.metrics.unionByName(src.metrics.limit(3))
    direct = marts.renewal_buckets_of_panel(accounts, panel)
    assert not diff_rows(rows_of_spark(direct), rows_of_spark(marts.renewal_buckets(facts.counted_health(accounts, panel, src.invoices))))
    # Accounts are counted without a set of all of them.
    assert "distinct" not in Warehouse(src).renewal_buckets._jdf.queryExecution().optimizedPlan().toString()


def test_copies_are_written_out_by_the_shuffle_that_gathers_months(spark):
    src = fixture.sources(spark)
    counted = facts.counted_health(src.accounts, src.metrics.unionByName(src.metrics), src.invoices)
    gathered = expand(counted, gather=["metric_month"])
    assert not diff_rows(rows_of_spark(gathered), rows_of_spark(expand(counted)))
    plan = gathered._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RebalancePartitions") == 1 and "RepartitionByExpression" not in plan


def test_accounts_alone_in_their_month_are_counted_without_moving_them(spark):
    src = fixture.sources(spark)
    other = src.metrics.limit(2).withColumn("arr_usd", F.col("arr_usd") + 1)  # made up: a second, different row of a month
    panel = src.metrics.unionByName(src.metrics.limit(3)).unionByName(other)
    fact = expand(facts.counted_health(src.accounts, panel, src.invoices), in_place=True)
    assert {r[0] for r in fact.select("_alone").distinct().collect()} == {True, False}
    for mart in (marts.region_scorecard, marts.segment_performance, marts.renewal_buckets, marts.cohort_retention):
        assert not diff_rows(rows_of_spark(mart(fact)), rows_of_spark(mart(fact.drop("_alone")))), mart


def exchanges(df, *keys):
    """How often the physical plan shuffles by exactly these columns, and how often in all."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return sum([re.sub(r"#\d+L?", "", f) == ", ".join(keys) for f in found]), len(found)


def test_panel_and_stored_invoice_sums_move_once_each_to_make_the_fact(spark):
    src = fixture.sources(spark)
    sums = facts.invoice_monthly_exact(src.invoices).localCheckpoint()
    panel = src.metrics.unionByName(src.metrics.limit(3))
    fact = facts.counted_health(src.accounts.hint("merge"), facts.panel_by_account(panel), None, invoice_sums=sums)
    assert exchanges(fact, "account_id") == (3, 3)  # panel, sums and accounts
    assert not diff_rows(rows_of_spark(expand(fact)), rows_of_spark(facts.build_health(src.accounts, panel, src.invoices)))


@pytest.mark.parametrize("mart", [marts.region_scorecard, marts.segment_performance, marts.renewal_buckets])
def test_sums_are_added_up_before_accounts_are_counted(spark, mart):
    src = fixture.sources(spark)
    plan = mart(facts.counted_health(src.accounts, src.metrics, None, with_invoices=False))._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" in plan  # else all sums of a group move once per account


@pytest.mark.parametrize("name", ["renewal_buckets", "orphan_source_rows"])
def test_tasks_stay_small_however_little_is_shuffled(spark, name):
    src = fixture.sources(spark)
    found = {
        "renewal_buckets": lambda: marts.renewal_buckets_of_panel(src.accounts, src.metrics),
        "orphan_source_rows": lambda: checks.orphan_source_rows(src.accounts, src.metrics, src.invoices),
    }[name]()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan  # Spark merges the parts of other shuffles up to a target size


def test_materialized_marts_leave_the_fact_whole(spark):
    src = fixture.sources(spark)
    made = Warehouse(src).materialize("revenue_bridge", "region_scorecard")
    for table in ["revenue_bridge", "region_scorecard", "account_monthly_health"]:
        assert not diff_rows(rows_of_spark(getattr(made, table)), rows_of_spark(getattr(Warehouse(src), table))), table
