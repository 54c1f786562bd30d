"""Counted rows give what the rows they stand for give."""

import pytest

from recurwise.functions import copies
from recurwise.operators import facts, marts
from recurwise.plans.warehouse import Warehouse
from recurwise.sources.loaders import read_sources

from compare import diff_rows, rows_of_spark


def test_expand_writes_every_copy_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(copies, "CHUNK", 3)
    rows = spark.createDataFrame(
        [("a", "2024-01", 0, 1), ("a", "2024-01", 1, 7), ("b", "2024-02", 0, 3)],
        "account_id string, metric_month string, _copy_no long, _copies long",
    )
    got = sorted(tuple(r) for r in copies.expand(rows).collect())
    assert got == [("a", "2024-01", n) for n in range(8)] + [("b", "2024-02", n) for n in range(3)]


def test_large_groups_of_copies_are_noticed(spark, monkeypatch):
    monkeypatch.setattr(copies, "CHUNK", 30)
    assert not copies.may_hold_large_groups(spark.range(0), "id")
    assert not copies.may_hold_large_groups(spark.range(300), "id")
    assert copies.may_hold_large_groups(spark.range(300).selectExpr("id div 100 as id"), "id")


def test_larger_tables_are_gathered_in_more_tasks(spark, monkeypatch):
    for name, value in [("TASK_ROWS", 5), ("MOST_TASK_ROWS", 20), ("MANY_TASKS", 30)]:
        monkeypatch.setattr(copies, name, value)
    session = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = {n: copies.by_key(spark.range(n), "id").rdd.getNumPartitions() for n in (0, 100, 400, 1000)}
    assert tasks == {0: session, 100: 20, 400: 30, 1000: 50}


@pytest.mark.parametrize(
    "mart", ["revenue_bridge", "region_scorecard", "segment_performance", "renewal_buckets", "risk_scores", "arr_movements",
             "renewal_signals", "cohort_retention", "revenue_retention"],
)
def test_marts_of_counted_and_plain_rows_agree(spark, data_root, mart):
    src = read_sources(spark, f"{data_root}/odd")
    counted = facts.counted_health(src.accounts, src.metrics, src.invoices)
    assert counted.where("_copies > 1 or _copy_no > 0").count()
    make = getattr(marts, mart)
    assert not diff_rows(rows_of_spark(make(counted)), rows_of_spark(make(copies.expand(counted))))


def test_fact_is_derived_once(spark, data_root):
    wh = Warehouse(read_sources(spark, f"{data_root}/sf0.001"))
    plan = wh.revenue_bridge._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan and plan.count("Relation") == 2  # accounts and the panel
