"""A small hand-made subscription dataset covering thresholds, nulls, a churn row and a return.

All names and figures are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from recurwise.sources.loaders import Sources
from recurwise.sources.schemas import SCHEMAS


def _d(s):
    return None if s == "" else dt.date.fromisoformat(s)


ACCOUNTS = [
    ("A1", "Alpha", "East", "large", "partner", _d("2024-11-15"), D("1000.00")),
    ("A2", "Beta", "East", "small", "partner", _d("2024-11-01"), D("500.00")),
    ("A3", "Gamma", "West", "small", "events", _d("2024-12-01"), D("200.00")),
    ("A4", "Delta", "West", "small", "content", _d("2024-12-01"), D("300.00")),
]

# metric_month, account, arr, flag, seats, active seats, adoption, tickets, csat, renewal days
METRICS = [
    ("2024-11", "A1", D("1000.00"), 1, 100, 50, D("0.60"), 2, D("80"), 91),
    ("2024-12", "A1", D("1200.00"), 1, 100, 55, D("0.60"), 7, D("72"), 61),
    ("2025-01", "A1", D("900.00"), 1, 100, 44, D("0.60"), 8, D("70"), 30),
    ("2024-11", "A2", D("500.00"), 1, 20, 9, D("0.40"), 0, D("90"), 181),
    ("2024-12", "A2", D("0.00"), 0, 20, 0, D("0"), 0, D("0"), 180),
    ("2025-01", "A2", D("400.00"), 1, 20, 10, D("0.39"), 1, D("90"), 90),
    ("2024-12", "A3", D("200.00"), 1, 0, 0, D("0.50"), 3, D("75"), None),
    ("2025-01", "A3", D("200.00"), 1, 10, 6, D("0.50"), None, D("75"), 60),
    ("2025-01", "A9", D("999.00"), 1, 10, 5, D("0.50"), 1, D("80"), 100),
    ("2024/12", "A1", D("5.00"), 1, 1, 1, D("0.5"), 0, D("80"), 10),
]

INVOICES = [
    ("I1", "A1", _d("2024-11-22"), D("40.00"), D("0.10"), 10),
    ("I2", "A1", _d("2024-11-28"), D("45.00"), D("0.20"), 21),
    ("I3", "A1", _d("2025-02-22"), D("75.00"), D("0.05"), 5),
    ("I4", None, _d("2024-11-20"), D("10.00"), None, None),
]

SPEND = [
    ("2024-11", "East", "partner", D("600.00"), 10, 4),
    ("2024-11", "East", "partner", D("400.01"), 5, 1),
    ("2024-12", "West", "events", D("300.00"), 6, 2),
    ("2025-01", "East", "partner", D("50.00"), 1, 0),
    ("2024-7", "East", "partner", D("1.00"), 1, 0),
]


def sources(spark: SparkSession, metrics=None, accounts=None, invoices=None, spend=None) -> Sources:
    return Sources(
        accounts=spark.createDataFrame(accounts or ACCOUNTS, SCHEMAS["raw_accounts"]),
        metrics=spark.createDataFrame(metrics or METRICS, SCHEMAS["raw_monthly_lifecycle_metrics"]),
        invoices=spark.createDataFrame(invoices or INVOICES, SCHEMAS["raw_invoices"]),
        spend=spark.createDataFrame(spend or SPEND, SCHEMAS["raw_marketing_spend"]),
    )


def write_parquet(spark: SparkSession, folder: str, src: Sources | None = None) -> str:
    src = src or sources(spark)
    for name, df in [
        ("raw_accounts", src.accounts),
        ("raw_monthly_lifecycle_metrics", src.metrics),
        ("raw_invoices", src.invoices),
        ("raw_marketing_spend", src.spend),
    ]:
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
