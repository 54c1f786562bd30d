from decimal import Decimal

from pyspark.sql import functions as F

from recurwise.config import DEFAULT
from recurwise.operators import marts
from recurwise.plans import jobs, pipeline
from recurwise.sources.store import TableStore
from recurwise.sources import exports


def test_retention_by_hand(spark):
    rows = [
        # month, region, segment, previous ARR, ARR, copy
        ("2024-02", "North", "startup", "100", "150", 0),
        ("2024-02", "North", None, "200", "120", 0),
        ("2024-02", "North", None, "120", "120", 1),
        ("2024-02", "South", "startup", "50", "0", 0),
        ("2024-02", "West", "startup", None, "70", 0),
    ]
    money = lambda v: None if v is None else Decimal(v)
    health = spark.createDataFrame(
        [(m, r, s, money(p), money(a), c) for m, r, s, p, a, c in rows],
        "metric_month string, region string, segment string, prior_arr_usd decimal(18,2), arr_usd decimal(18,2), _copy_no bigint",
    )
    got = {(r.group_type, r.group_value): tuple(r)[3:] for r in marts.revenue_retention(health).collect()}
    assert got == {
        ("total", None): (350.0, 50.0, 80.0, 50.0, 0.6286, 0.7714),
        ("region", "North"): (300.0, 50.0, 80.0, 0.0, 0.7333, 0.9),
        ("region", "South"): (50.0, 0.0, 0.0, 50.0, 0.0, 0.0),
        ("region", "West"): (0.0, 0.0, 0.0, 0.0, None, None),
        ("segment", "startup"): (150.0, 50.0, 0.0, 50.0, 0.6667, 1.0),
        ("segment", None): (200.0, 0.0, 80.0, 0.0, 0.6, 0.6),
    }


def test_retention_agrees_with_the_bridge(spark, data_root):
    total = jobs.revenue_retention(spark, f"{data_root}/odd").where("group_type = 'total'")
    columns = ["metric_month", "expansion_arr_usd", "contraction_arr_usd", "churn_arr_usd"]
    bridge = jobs.revenue_bridge(spark, f"{data_root}/odd").select(columns).collect()
    assert total.select(columns).orderBy("metric_month").collect() == bridge


def test_csv_keeps_spaces_and_tells_null_from_empty_text(spark, scratch):
    texts = [" Western Europe", "Western Europe", "tab\t", None, "", "\"\"", " ", 'a "b", c']
    df = spark.createDataFrame(list(enumerate(texts)), "id long, region string")
    store = TableStore(spark, scratch)
    store.write("regions", "1", exports.csv_ready(df), "csv", exports.CSV_OPTIONS)
    assert sorted(store.read("regions", schema=df.schema).collect(), key=str) == sorted(df.collect(), key=str)


def test_an_empty_table_can_be_stored(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.write("t", "1", spark.range(0).withColumn("month", F.lit("x")), partition_by=["month"]).row_count == 0


def test_thresholds_are_part_of_a_build():
    import dataclasses

    other = dataclasses.replace(DEFAULT, high_tickets=9)
    assert pipeline.build_version("f", other) != pipeline.build_version("f", DEFAULT)


def test_raw_views_hold_every_row(spark, data_root):
    counts = {r.table_name: r.row_count for r in pipeline.register_raw_views(spark, f"{data_root}/odd").collect()}
    assert len(counts) == 4 and counts == {t: spark.read.parquet(f"{data_root}/odd/{t}.parquet").count() for t in counts}
