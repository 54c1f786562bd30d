"""Incremental upsert (with a restart between batches), late-row refresh, and approximate counts."""

import pytest
from pyspark.sql import functions as F

from recurwise.operators import approx, facts
from recurwise.plans import incremental, pipeline
from recurwise.plans.warehouse import STORED_TABLES, Warehouse
from recurwise.sources.loaders import read_sources
from recurwise.sources.schemas import SCHEMAS
from recurwise.sources.store import TableStore

import fixture
from compare import diff_rows, rows_of_spark

PANEL, INVOICES = SCHEMAS["raw_monthly_lifecycle_metrics"], SCHEMAS["raw_invoices"]


def test_upsert_replaces_by_key_and_resumes(spark, scratch):
    src = fixture.sources(spark)
    m = fixture.METRICS
    resent = list(m[1])
    resent[2] = fixture.D("1300.00")  # A1's December re-sent with a corrected ARR
    batches = [
        (spark.createDataFrame(m[:4], PANEL), spark.createDataFrame(fixture.INVOICES[:2], INVOICES)),
        (spark.createDataFrame(m[4:], PANEL), spark.createDataFrame(fixture.INVOICES[2:], INVOICES)),
        (spark.createDataFrame([tuple(resent), m[2]], PANEL), spark.createDataFrame(fixture.INVOICES[:1], INVOICES)),
    ]
    store = TableStore(spark, f"{scratch}/store")
    incremental.upsert_batches(store, src.accounts, batches[:2])  # stopped after two batches
    got = incremental.upsert_batches(TableStore(spark, f"{scratch}/store"), src.accounts, batches)
    final_panel = spark.createDataFrame([r for r in m if r[:2] != ("2024-12", "A1")] + [tuple(resent)], PANEL)
    expected = facts.account_monthly_health(src.accounts, final_panel, src.invoices)
    assert not diff_rows(rows_of_spark(got), rows_of_spark(expected))
    jan = got.filter("account_id = 'A1' and metric_month = '2025-01'").collect()[0]
    assert jan.prior_arr_usd == 1300.0


def test_upsert_stores_only_what_a_batch_brings(spark, scratch):
    src = fixture.sources(spark)
    panel = lambda rows: spark.createDataFrame(rows, PANEL)
    first = [r for r in fixture.METRICS if r[1] == "A1"]
    moved = list(fixture.INVOICES[0])
    moved[1] = "A2"  # re-sent for another account
    batches = [
        (src.metrics, src.invoices),
        (panel(first[:1]), src.invoices.limit(0)),
        (panel([]), spark.createDataFrame([tuple(moved)], INVOICES)),
    ]
    store = TableStore(spark, f"{scratch}/store")
    got = incremental.upsert_batches(store, src.accounts, batches)
    assert store.lookup("upsert_panel", "00000001").row_count == 1
    assert store.lookup("upsert_invoices", "00000001").row_count == 0
    assert {r[0] for r in store.read("upsert_fact", "00000001").select("account_id").collect()} == {"A1"}
    keyed = src.metrics.dropDuplicates(["metric_month", "account_id"])
    invoices = spark.createDataFrame([tuple(moved), *fixture.INVOICES[1:]], INVOICES)
    assert not diff_rows(rows_of_spark(got), rows_of_spark(facts.account_monthly_health(src.accounts, keyed, invoices)))


def test_late_rows_refresh_equals_full_build(spark, scratch):
    src = fixture.sources(spark)
    late_keys = {("2024-12", "A1"), ("2024-11", "A2")}
    frames = lambda panel, invoices, spend: {
        "raw_monthly_lifecycle_metrics": spark.createDataFrame(panel, PANEL),
        "raw_invoices": spark.createDataFrame(invoices, INVOICES),
        "raw_marketing_spend": spark.createDataFrame(spend, SCHEMAS["raw_marketing_spend"]),
    }
    early = frames([r for r in fixture.METRICS if r[:2] not in late_keys], fixture.INVOICES[:2], fixture.SPEND[:2])
    late = frames([r for r in fixture.METRICS if r[:2] in late_keys], fixture.INVOICES[2:], fixture.SPEND[2:])
    store = TableStore(spark, f"{scratch}/store")
    with pytest.raises(LookupError):
        incremental.refresh_with_late_rows(store, "v2", src.accounts, *late.values())
    pipeline.build_from_sources(spark, {"raw_accounts": src.accounts, **early}, store, "v1")

    def stop(name):
        if name == "mart_revenue_bridge":
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        incremental.refresh_with_late_rows(store, "v2", src.accounts, *late.values(), progress=stop)
    assert store.lookup(pipeline.BUILD_TABLE).version == "v1"
    for _ in range(2):  # finishes the stopped refresh, then has nothing left to add
        store = TableStore(spark, f"{scratch}/store")
        counts = {r.table_name: r.row_count for r in incremental.refresh_with_late_rows(store, "v2", src.accounts, *late.values()).collect()}
    wh = Warehouse(src)
    for table, attr in STORED_TABLES.items():
        got = facts.present_health(pipeline.stored_fact(store)) if table == pipeline.FACT_TABLE else store.read(table)
        expected = getattr(wh, attr)
        assert not diff_rows(rows_of_spark(got.select(*expected.columns)), rows_of_spark(expected)), table
        assert counts[table] == expected.count()
    assert store.read("export_mart_revenue_bridge_csv", "v2").count() == counts["mart_revenue_bridge"]


def test_changed_months_are_found_without_moving_rows(spark):
    old = spark.createDataFrame([("2024-01", 1, None), ("2024-02", 1, 2), ("2024-03", 5, 5), ("2024-04", 1, 1)], "metric_month string, a int, b int")
    new = spark.createDataFrame([("2024-01", None, 1), ("2024-02", 1, 2), ("2024-03", 5, 5), ("2024-03", 5, 5)], old.schema)
    changed = incremental._changed_months(old, new)
    assert {r[0] for r in changed.collect()} == {"2024-01", "2024-03", "2024-04"}
    plan = changed._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Aggregate") == 1


def test_late_rows_leave_copies_and_accounts_listed_twice_right(spark, scratch):
    src = fixture.sources(spark)
    accounts = src.accounts.unionByName(src.accounts.limit(1))
    early = {"raw_accounts": accounts, "raw_monthly_lifecycle_metrics": src.metrics.unionByName(src.metrics.limit(3)),
             "raw_invoices": src.invoices, "raw_marketing_spend": src.spend}
    late = src.metrics.limit(2)
    store = TableStore(spark, scratch)
    pipeline.build_from_sources(spark, early, store, "v1")
    incremental.refresh_with_late_rows(store, "v2", accounts, late, src.invoices.limit(0), src.spend.limit(0))
    expected = facts.build_health(accounts, early["raw_monthly_lifecycle_metrics"].unionByName(late), src.invoices)
    assert not diff_rows(rows_of_spark(facts.present_health(pipeline.stored_fact(store))), rows_of_spark(facts.present_health(expected)))


def test_approximate_counts_within_five_percent(spark, data_root):
    wh = Warehouse(read_sources(spark, f"{data_root}/sf0.01"))
    est = approx.approx_region_active_accounts(wh.health).alias("e")
    exact = wh.region_scorecard.alias("x")
    same = (F.col("e.metric_month") == F.col("x.metric_month")) & F.col("e.region").eqNullSafe(F.col("x.region"))
    j = est.join(exact, same, "full_outer")
    bad = j.filter(
        F.col("active_accounts").isNull()
        | F.col("active_accounts_estimate").isNull()
        | (F.abs(F.col("active_accounts_estimate") - F.col("active_accounts")) > 0.05 * F.col("active_accounts"))
    )
    assert bad.count() == 0
    ret = approx.approx_cohort_retention(wh.health).join(wh.cohort_retention, ["cohort_month", "metric_month"], "full_outer")
    off = ret.filter(
        F.col("cohort_size").isNull()
        | (F.abs(F.col("cohort_size_estimate") - F.col("cohort_size")) > 0.05 * F.col("cohort_size"))
        | (F.abs(F.col("retained_accounts_estimate") - F.col("retained_accounts")) > 0.05 * F.col("retained_accounts"))
    )
    assert off.count() == 0
