"""What accounts were invoiced, set against what their recurring revenue called for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurwise.functions.rounding import round_ratio, round_ratio_decimal
from recurwise.operators.facts import valid_panel

MONEY = "decimal(38,2)"


def billing_reconciliation(accounts: DataFrame, metrics: DataFrame, invoices: DataFrame) -> DataFrame:
    """Expected and invoiced revenue per account, most under-billed first.

    A twelfth of the annual revenue of each active month is expected.  Months
    and invoices count once however often they were delivered; credit notes
    subtract, and invoices without a date count.  Both sides are reduced to a
    row per account before they meet, so an account with very many invoices
    is no burden, and a union brings them together with one shuffle.
    """
    # Rows with one key are copies, so the largest value is the value.
    months = valid_panel(metrics).groupBy("account_id", "metric_month").agg(
        F.max("active_flag").alias("active_flag"), F.max("arr_usd").alias("arr_usd")
    )
    active = F.col("active_flag") == 1
    expected = months.groupBy("account_id").agg(
        F.count(F.when(active, True)).alias("active_months"), F.sum(F.when(active, F.col("arr_usd"))).cast(MONEY).alias("_arr")
    )
    billed = (
        invoices.groupBy("invoice_id").agg(F.max("account_id").alias("account_id"), F.max("amount_usd").alias("amount_usd"))
        .groupBy("account_id").agg(F.sum("amount_usd").cast(MONEY).alias("_invoiced"))
    )
    none = F.lit(0).cast(MONEY)
    both = expected.select("*", none.alias("_invoiced")).unionByName(
        billed.select("account_id", F.lit(0).cast("bigint").alias("active_months"), none.alias("_arr"), "_invoiced")
    )
    sums = both.groupBy("account_id").agg(
        F.sum("active_months").alias("active_months"),
        F.coalesce(F.sum("_arr"), none).alias("_arr"),
        F.coalesce(F.sum("_invoiced"), none).cast(MONEY).alias("_invoiced"),
    )
    known = sums.join(accounts.select("account_id"), "account_id", "left_semi").withColumn(
        "_expected", round_ratio_decimal(F.col("_arr"), F.lit(12), 2, num_scale=2)
    )
    return known.select(
        "account_id",
        "active_months",
        F.col("_expected").cast("double").alias("expected_usd"),
        F.col("_invoiced").cast("double").alias("invoiced_usd"),
        (F.col("_expected") - F.col("_invoiced")).cast("double").alias("gap_usd"),
        round_ratio(F.col("_invoiced"), F.col("_expected"), 4, 2, 2).alias("billed_ratio"),
    ).orderBy(F.desc("gap_usd"), "account_id")
