"""Declared schemas of the four source extracts."""

from __future__ import annotations

from pyspark.sql import types as T

ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("acquisition_channel", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("initial_arr_usd", T.DecimalType(18, 2)),
    ]
)

MONTHLY_METRICS = T.StructType(
    [
        T.StructField("metric_month", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("arr_usd", T.DecimalType(18, 2)),
        T.StructField("active_flag", T.IntegerType()),
        T.StructField("seats_purchased", T.LongType()),
        T.StructField("active_seats", T.LongType()),
        T.StructField("feature_adoption_pct", T.DecimalType(9, 4)),
        T.StructField("support_tickets", T.LongType()),
        T.StructField("csat_score", T.DecimalType(5, 2)),
        T.StructField("renewal_due_in_days", T.LongType()),
    ]
)

INVOICES = T.StructType(
    [
        T.StructField("invoice_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("amount_usd", T.DecimalType(18, 2)),
        T.StructField("discount_pct", T.DecimalType(9, 4)),
        T.StructField("days_to_pay", T.LongType()),
    ]
)

MARKETING_SPEND = T.StructType(
    [
        T.StructField("spend_month", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("spend_usd", T.DecimalType(18, 2)),
        T.StructField("leads_generated", T.LongType()),
        T.StructField("sql_generated", T.LongType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "raw_accounts": ACCOUNTS,
    "raw_monthly_lifecycle_metrics": MONTHLY_METRICS,
    "raw_invoices": INVOICES,
    "raw_marketing_spend": MARKETING_SPEND,
}

SOURCE_TABLES: tuple[str, ...] = tuple(SCHEMAS)
