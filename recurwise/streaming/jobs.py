"""Streaming jobs: ingest, invoice measures, spend rollup, renewal buckets, revenue bridge, risk list.

Each ``start_*`` function takes a streaming DataFrame of raw source rows
(declared schema), the store for its results and a checkpoint folder, and
returns the started ``StreamingQuery``; ``read_*`` returns the current result
as the matching batch query defines it.  Each micro-batch adds its sums to a
change log, and reading adds these up (no watermark, so late rows still update
old months).  The revenue bridge and risk list need each account's previous row:
their stream counts distinct panel rows, and reading derives the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from recurwise.config import DEFAULT, Thresholds
from recurwise.functions.months import is_valid_month
from recurwise.operators import facts, marts
from recurwise.sources.schemas import ACCOUNTS, MONTHLY_METRICS
from recurwise.sources.store import TableStore
from recurwise.streaming.changelog import committer, current_sums, logged


def _start(
    rows: DataFrame,
    store: TableStore,
    table: str,
    checkpoint: str,
    available_now: bool,
    schema: T.StructType,
    keys: list[str],
    sums: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    w = rows.writeStream.option("checkpointLocation", checkpoint)
    w = w.foreachBatch(committer(store, table, schema, keys, sums))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


# ---------------------------------------------------------------- panel ingest


def start_metrics_ingest(
    panel: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Append valid panel rows to ``<out_dir>/accepted`` and the rest, with a reason, to ``<out_dir>/quarantine``.

    Two file sinks on one source; each is exactly-once through its own
    checkpoint and the sink's metadata log.
    """
    reason = (
        F.when(F.col("metric_month").isNull(), F.lit("null_metric_month"))
        .when(~is_valid_month("metric_month"), F.lit("malformed_metric_month"))
        .when(F.col("account_id").isNull(), F.lit("null_account_id"))
    )
    tagged = panel.withColumn("reject_reason", reason)
    out = []
    for name, rows in [
        ("accepted", tagged.filter(F.col("reject_reason").isNull()).drop("reject_reason")),
        ("quarantine", tagged.filter(F.col("reject_reason").isNotNull())),
    ]:
        w = rows.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/{name}")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
        out.append(w.start(f"{out_dir}/{name}"))
    return out


def read_metrics_ingest(spark: SparkSession, out_dir: str) -> DataFrame:
    """Panel rows appended so far (only files the sink committed)."""
    return spark.read.schema(MONTHLY_METRICS).parquet(f"{out_dir}/accepted")


# ---------------------------------------------------------------- invoice measures

INVOICE_KEYS = ["account_id", "invoice_month"]
INVOICE_STATE = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("invoice_month", T.StringType()),
        T.StructField("amount", T.DecimalType(28, 2)),
        T.StructField("discount_sum", T.DecimalType(19, 4)),
        T.StructField("discount_n", T.LongType()),
        T.StructField("days_sum", T.LongType()),
        T.StructField("days_n", T.LongType()),
    ]
)


def start_invoice_monthly(
    invoices: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    def sums(batch: DataFrame) -> DataFrame:
        return facts.invoice_monthly_exact(batch).withColumnRenamed("invoiced_amount_usd", "amount")

    return _start(invoices, store, "invoice_monthly_changes", checkpoint, available_now, INVOICE_STATE, INVOICE_KEYS, sums)


def read_invoice_monthly(store: TableStore) -> DataFrame:
    cur = current_sums(store, "invoice_monthly_changes", INVOICE_STATE, INVOICE_KEYS)
    return cur.select(
        "account_id",
        "invoice_month",
        F.col("amount").cast("double").alias("invoiced_amount_usd"),
        F.when(F.col("discount_n") > 0, F.col("discount_sum").cast("double") / F.col("discount_n")).alias(
            "avg_discount_pct"
        ),
        F.when(F.col("days_n") > 0, F.col("days_sum").cast("double") / F.col("days_n")).alias("avg_days_to_pay"),
    )


# ---------------------------------------------------------------- marketing rollup

SPEND_KEYS = ["spend_month", "region", "channel"]
SPEND_STATE = T.StructType(
    [
        T.StructField("spend_month", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("spend_usd", T.DecimalType(28, 2)),
        T.StructField("leads_generated", T.LongType()),
        T.StructField("sql_generated", T.LongType()),
    ]
)


def start_marketing_rollup(spend: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    sums = marts.marketing_rollup_exact
    return _start(spend, store, "marketing_rollup_changes", checkpoint, available_now, SPEND_STATE, SPEND_KEYS, sums)


def read_marketing_rollup(store: TableStore) -> DataFrame:
    cur = current_sums(store, "marketing_rollup_changes", SPEND_STATE, SPEND_KEYS)
    return cur.select(
        *SPEND_KEYS,
        F.round("spend_usd", 2).cast("double").alias("spend_usd"),
        "leads_generated",
        "sql_generated",
    )


# ---------------------------------------------------------------- renewal buckets


BUCKET_ACCOUNTS = T.StructType([ACCOUNTS[c] for c in ("account_id", "region", "segment")])
BUCKET_STATE = T.StructType(
    [
        T.StructField("metric_month", T.StringType()),
        T.StructField("renewal_window", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("arr", T.DecimalType(28, 2)),
        T.StructField("util_sum", T.DecimalType(38, 4)),
        T.StructField("util_n", T.LongType()),
        T.StructField("adopt_sum", T.DecimalType(19, 4)),
        T.StructField("adopt_n", T.LongType()),
        T.StructField("csat_sum", T.DecimalType(15, 2)),
        T.StructField("csat_n", T.LongType()),
        T.StructField("tickets_sum", T.LongType()),
        T.StructField("tickets_n", T.LongType()),
        T.StructField("flags", T.LongType()),
    ]
)


def start_renewal_buckets(
    panel: DataFrame,
    accounts: DataFrame,
    store: TableStore,
    checkpoint: str,
    cfg: Thresholds = DEFAULT,
    available_now: bool = True,
) -> StreamingQuery:
    """What each row adds to its month, renewal window and account; the accounts are stored once, and joined on reading.

    A batch therefore only filters and writes its rows, without a shuffle or a
    pass over all accounts.  After a restart the accounts given last hold for
    all rows.
    """
    known = accounts.filter(F.col("account_id").isNotNull()).select(*BUCKET_ACCOUNTS.names)
    store.write("renewal_accounts", f"{len(store.committed_paths('renewal_accounts')) + 1:06d}", known)

    def parts(batch: DataFrame) -> DataFrame:
        return marts.bucket_parts(batch, cfg).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in BUCKET_STATE])

    return _start(panel, store, "renewal_bucket_changes", checkpoint, available_now, BUCKET_STATE, marts.BUCKET_PART_KEYS, parts)


def read_renewal_buckets(store: TableStore) -> DataFrame:
    sums = current_sums(store, "renewal_bucket_changes", BUCKET_STATE, marts.BUCKET_PART_KEYS)
    latest = [v for v, _ in store.committed_paths("renewal_accounts")][-1:]
    return marts.buckets_of_parts(sums, store.read_all("renewal_accounts", BUCKET_ACCOUNTS, latest))


# ---------------------------------------------------------------- counted panel (bridge, risk)

PANEL_STATE = T.StructType([*[MONTHLY_METRICS[c] for c in facts.PANEL_COLUMNS], T.StructField("_n", T.LongType())])


def start_panel_counts(panel: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep every valid panel row, each counting as one; reading adds up the copies.

    A batch only filters and writes.  Copies are combined before the shuffle of
    a reader, so an account with a large share of all rows burdens no single task.
    """

    def rows(batch: DataFrame) -> DataFrame:
        return facts.valid_panel(batch).filter(F.col("account_id").isNotNull()).withColumn("_n", F.lit(1).cast("bigint"))

    return _start(panel, store, "panel_count_changes", checkpoint, available_now, PANEL_STATE, facts.PANEL_COLUMNS, rows)


def read_panel_health(store: TableStore, accounts: DataFrame) -> DataFrame:
    """The counted fact, without invoice measures, of all rows so far.

    Previous-row values are worked out here, so a late row counts for the rows after it.
    """
    rows = current_sums(store, "panel_count_changes", PANEL_STATE, facts.PANEL_COLUMNS)
    return facts.health_of_counted(accounts, rows, None, with_invoices=False)


def read_revenue_bridge(store: TableStore, accounts: DataFrame) -> DataFrame:
    return marts.revenue_bridge(read_panel_health(store, accounts))


def read_at_risk_accounts(store: TableStore, accounts: DataFrame, cfg: Thresholds = DEFAULT) -> DataFrame:
    """The latest month's list, from that month's rows and each account's last row before it."""
    counts = current_sums(store, "panel_count_changes", PANEL_STATE, facts.PANEL_COLUMNS)
    log = logged(store, "panel_count_changes", PANEL_STATE)
    latest = facts.latest_fact_month(accounts, log)
    rows = counts.filter(F.col("metric_month") == latest).unionByName(facts.last_rows_before(log, latest))
    return marts.at_risk_accounts(facts.health_of_counted(accounts, rows, None, with_invoices=False), cfg, latest)
