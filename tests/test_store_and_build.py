"""Versioned store, a build stopped part-way and restarted, exports and loaders."""

import csv
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from recurwise.functions import copies
from recurwise.plans import pipeline
from recurwise.plans.warehouse import STORED_TABLES, Warehouse
from recurwise.sources import exports
from recurwise.sources.loaders import load_monthly_metrics, read_sources
from recurwise.sources.store import TableStore

import fixture
from compare import diff_rows, rows_of_spark


class Stop(Exception):
    pass


def test_store_ignores_uncommitted_attempts(spark, scratch):
    store = TableStore(spark, scratch)
    spark.range(3).write.parquet(f"{scratch}/t/version=v1/attempt=partial")  # never committed
    assert store.lookup("t", "v1") is None
    store.write("t", "v1", spark.range(5))
    assert TableStore(spark, scratch).read("t", "v1").count() == 5


def test_stopped_build_restarts_to_same_outputs(spark, scratch):
    src = fixture.write_parquet(spark, f"{scratch}/src")
    seen = []

    def stop_after_fact(name):
        seen.append(name)
        if name == "mart_revenue_bridge":
            raise Stop()

    root = f"{scratch}/wh"
    with pytest.raises(Stop):
        pipeline.full_build(spark, src, TableStore(spark, root), "v1", progress=stop_after_fact)
    # a write cut off mid-way leaves an attempt folder without a commit
    spark.range(1).write.parquet(f"{root}/mart_region_scorecard/version=v1/attempt=cut")
    counts = {r.table_name: r.row_count for r in pipeline.full_build(spark, src, TableStore(spark, root), "v1").collect()}
    assert set(counts) == set(STORED_TABLES)
    clean = {r.table_name: r.row_count for r in pipeline.full_build(spark, src, TableStore(spark, f"{scratch}/clean"), "v1").collect()}
    assert counts == clean
    store = TableStore(spark, root)
    wh = Warehouse(fixture.sources(spark))
    for table, attr in STORED_TABLES.items():
        if table == "vw_account_monthly_health":
            continue
        assert not diff_rows(rows_of_spark(store.read(table, "v1")), rows_of_spark(getattr(wh, attr))), table
    assert spark.table("mart_revenue_bridge").count() == 3


def test_build_is_the_same_with_large_groups_of_copies(spark, scratch, monkeypatch):
    src = fixture.sources(spark)
    raw = {"raw_accounts": src.accounts, "raw_monthly_lifecycle_metrics": src.metrics.unionByName(src.metrics.limit(3)),
           "raw_invoices": src.invoices, "raw_marketing_spend": src.spend}
    store, moved = TableStore(spark, scratch), []
    expand = pipeline.expand
    monkeypatch.setattr(pipeline, "expand", lambda rows, **how: moved.append("in_place" not in how) or expand(rows, **how))
    pipeline.build_from_sources(spark, raw, store, "small")
    monkeypatch.setattr(copies, "CHUNK", 1)
    pipeline.build_from_sources(spark, raw, store, "large")
    assert moved == [False, True]  # wide rows of the fact are only moved to spread large groups
    small, large = (rows_of_spark(pipeline.stored_fact(store, v)) for v in ("small", "large"))
    assert small and not diff_rows(small, large)


def test_finished_versions_are_built_anew(spark, scratch):
    store = TableStore(spark, scratch)
    done = spark.createDataFrame([("a",)], "version string")
    assert pipeline.unfinished_version(store, "a") == "a"
    for version in ("a", "b"):
        store.write(pipeline.BUILD_TABLE, version, done, "json")
    assert pipeline.unfinished_version(store, "a") == "a-r2"
    assert pipeline.unfinished_version(TableStore(spark, scratch), "a") == "a-r2"  # from the log as stored
    store.write("mart_revenue_bridge", "a-r2", done)  # begun, not finished
    assert pipeline.unfinished_version(store, "a") == "a-r2"


def test_fingerprint_sees_files_in_partition_folders(spark, scratch):
    spark.range(4).selectExpr("id", "id % 2 as part").write.partitionBy("part").parquet(f"{scratch}/t")
    before = pipeline.input_fingerprint(spark, [f"{scratch}/t"])
    spark.range(1).write.mode("append").parquet(f"{scratch}/t/part=1")
    assert pipeline.input_fingerprint(spark, [f"{scratch}/t"]) != before


def test_mart_csv_keeps_order_and_plain_numbers(spark, scratch):
    src = fixture.write_parquet(spark, f"{scratch}/src")
    store = TableStore(spark, f"{scratch}/wh")
    pipeline.full_build(spark, src, store, "v1")
    c = store.lookup("export_mart_revenue_bridge_csv", "v1")
    files = sorted(glob.glob(os.path.join(c.path.replace("file:", ""), "part-*.csv")))
    rows = []
    for f in files:
        with open(f, newline="") as fh:
            r = list(csv.reader(fh))
            rows += r[1:]
    assert [r[0] for r in rows] == ["2024-11", "2024-12", "2025-01"]
    assert rows[0][1] == "1500" and "E" not in "".join(x for r in rows for x in r)
    doc = store.read(pipeline.SNAPSHOT_TABLE, "v1").collect()[0].value
    snap = json.loads(doc)
    assert snap["latest_month"] == "2025-01" and snap["cohort_retention_focus"] == []
    assert "arr_retention_ratio" in snap["region_watchlist"][0]


def test_source_csv_round_trip(spark, scratch):
    src = fixture.sources(spark)
    # made-up awkward names: commas, quotes and a line break
    accounts = fixture.ACCOUNTS + [("A5", 'Quote "Co", Ltd\nSecond line', None, "small", None, None, None)]
    df = spark.createDataFrame(accounts, src.accounts.schema)
    exports.csv_ready(df).write.options(**exports.CSV_OPTIONS).csv(f"{scratch}/acc")
    back = spark.read.schema(src.accounts.schema).options(**exports.CSV_READ_OPTIONS).csv(f"{scratch}/acc")
    assert not diff_rows(rows_of_spark(back), rows_of_spark(df))


def test_loader_quarantine_accounts_for_every_row(spark, data_root):
    raw = read_sources(spark, f"{data_root}/odd").metrics
    res = load_monthly_metrics(raw)
    assert res.accepted.count() + res.quarantine.count() == raw.count()
    reasons = {r.reject_reason for r in res.quarantine.select("reject_reason").distinct().collect()}
    assert reasons <= {"null_metric_month", "malformed_metric_month", "null_account_id"}
    assert res.accepted.filter(~F.col("metric_month").rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$")).count() == 0
