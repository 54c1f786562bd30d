"""Reading the four sources with their declared schemas.

Every loader splits its input into accepted rows (values exactly as stored:
no trimming, no case change, repeats kept) and a quarantine of rejected rows
that keeps the original values plus a ``reject_reason``.  Accepted plus
quarantined equals the input, row for row.  Both sides are lazy DataFrames
over the same scan; nothing is collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recurwise.functions.months import is_valid_month
from recurwise.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class LoadResult:
    """Accepted rows and the quarantine, with the reason for each rejection."""

    accepted: DataFrame
    quarantine: DataFrame


@dataclass(frozen=True)
class Sources:
    """The four source tables, as accepted by their loaders."""

    accounts: DataFrame
    metrics: DataFrame
    invoices: DataFrame
    spend: DataFrame


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types.

    Columns already of the declared type pass through untouched; any other
    type is cast (under ANSI mode a value that cannot be represented fails
    the job instead of turning into a silent null).
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"source is missing declared columns: {missing}")
    types = dict(df.dtypes)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if types[f.name] != f.dataType.simpleString():
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_raw(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one source table from ``path`` (a file or folder) with its declared schema."""
    schema = SCHEMAS[table]
    if fmt == "parquet":
        return _conform(spark.read.parquet(path), schema)
    if fmt == "csv":
        return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    raise ValueError(f"unsupported source format: {fmt}")


def _split(df: DataFrame, reasons: list[tuple[Column, str]]) -> LoadResult:
    """First matching reason rejects a row; rows with no reason are accepted."""
    reason: Column = F.lit(None).cast("string")
    for cond, label in reversed(reasons):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    tagged = df.withColumn("reject_reason", reason)
    accepted = tagged.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    quarantine = tagged.filter(F.col("reject_reason").isNotNull())
    return LoadResult(accepted, quarantine)


def load_accounts(raw: DataFrame) -> LoadResult:
    """Accounts: a row without an account id cannot be joined to anything."""
    df = _conform(raw, SCHEMAS["raw_accounts"])
    return _split(df, [(F.col("account_id").isNull(), "null_account_id")])


def load_monthly_metrics(raw: DataFrame) -> LoadResult:
    """Monthly panel: quarantine malformed months and missing account ids."""
    df = _conform(raw, SCHEMAS["raw_monthly_lifecycle_metrics"])
    return _split(
        df,
        [
            (F.col("metric_month").isNull(), "null_metric_month"),
            (~is_valid_month("metric_month"), "malformed_metric_month"),
            (F.col("account_id").isNull(), "null_account_id"),
        ],
    )


def load_invoices(raw: DataFrame) -> LoadResult:
    """Invoices: a row needs an account and a date to land in an account-month."""
    df = _conform(raw, SCHEMAS["raw_invoices"])
    return _split(
        df,
        [
            (F.col("account_id").isNull(), "null_account_id"),
            (F.col("invoice_date").isNull(), "null_invoice_date"),
        ],
    )


def load_marketing_spend(raw: DataFrame) -> LoadResult:
    """Marketing spend: quarantine lines whose month is malformed."""
    df = _conform(raw, SCHEMAS["raw_marketing_spend"])
    return _split(
        df,
        [
            (F.col("spend_month").isNull(), "null_spend_month"),
            (~is_valid_month("spend_month"), "malformed_spend_month"),
        ],
    )


def repeated_account_months(metrics: DataFrame) -> DataFrame:
    """Account-months delivered more than once, with how often (values as stored)."""
    return (
        metrics.groupBy("metric_month", "account_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def read_sources(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> Sources:
    """Read the four raw tables found under ``source_dir`` as ``<table>.<fmt>``.

    The returned tables are the raw rows conformed to the declared schemas;
    the marts apply their own row rules on top (see ``operators``).
    """
    base = source_dir.rstrip("/")

    def one(name: str) -> DataFrame:
        return read_raw(spark, f"{base}/{name}.{fmt}", name, fmt)

    return Sources(
        accounts=one("raw_accounts"),
        metrics=one("raw_monthly_lifecycle_metrics"),
        invoices=one("raw_invoices"),
        spend=one("raw_marketing_spend"),
    )
