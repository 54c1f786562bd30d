"""The account-month layer: monthly invoice measures, the fact table, the calendar spine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurwise.functions.copies import ALONE, COPIES, ORDINAL, by_key, expand
from recurwise.functions.months import date_month_index, is_valid_month, month_index, month_of, month_text
from recurwise.functions.rounding import round_count_ratio

# Published column order and types of the account-month fact.
HEALTH_COLUMNS: list[tuple[str, str]] = [
    ("metric_month", "string"),
    ("account_id", "string"),
    ("account_name", "string"),
    ("region", "string"),
    ("segment", "string"),
    ("acquisition_channel", "string"),
    ("signup_date", "date"),
    ("initial_arr_usd", "double"),
    ("arr_usd", "double"),
    ("active_flag", "int"),
    ("seats_purchased", "bigint"),
    ("active_seats", "bigint"),
    ("utilization_pct", "double"),
    ("feature_adoption_pct", "double"),
    ("support_tickets", "bigint"),
    ("csat_score", "double"),
    ("renewal_due_in_days", "bigint"),
    ("invoiced_amount_usd", "double"),
    ("avg_discount_pct", "double"),
    ("avg_days_to_pay", "double"),
    ("prior_arr_usd", "double"),
    ("prior_active_seats", "bigint"),
]


def invoice_monthly_exact(invoices: DataFrame) -> DataFrame:
    """Per account and invoice month: exact amount sum plus the sums and counts behind the means.

    Rows without an account or a date cannot be placed and are left out; every
    other row counts, repeats included.  The aggregation is decomposable, so
    Spark combines map-side before the shuffle and a hot account (one customer
    holding a large share of all invoices) reaches the reducer as one partial
    row per map task and month.
    """
    return (
        invoices.filter(F.col("account_id").isNotNull() & F.col("invoice_date").isNotNull())
        .groupBy(F.col("account_id"), month_of("invoice_date").alias("invoice_month"))
        .agg(
            F.sum("amount_usd").alias("invoiced_amount_usd"),
            F.sum("discount_pct").alias("discount_sum"),
            F.count("discount_pct").alias("discount_n"),
            F.sum("days_to_pay").alias("days_sum"),
            F.count("days_to_pay").alias("days_n"),
        )
    )


def _mean(sum_col: str, n_col: str):
    return F.when(F.col(n_col) > 0, F.col(sum_col).cast("double") / F.col(n_col))


def invoice_monthly(invoices: DataFrame) -> DataFrame:
    """Monthly invoice measures per account: billed total, mean discount, mean days to pay.

    The means are unweighted and unrounded; each measure is null when its
    group holds no non-null value.
    """
    return invoice_monthly_exact(invoices).select(
        "account_id",
        "invoice_month",
        F.col("invoiced_amount_usd").cast("double").alias("invoiced_amount_usd"),
        _mean("discount_sum", "discount_n").alias("avg_discount_pct"),
        _mean("days_sum", "days_n").alias("avg_days_to_pay"),
    )


def invoices_by_account(sums: DataFrame) -> DataFrame:
    """Per account its monthly invoice measures (see ``invoice_monthly_exact``), as a map from month to measures."""
    measures = F.struct(
        "invoiced_amount_usd",
        _mean("discount_sum", "discount_n").alias("avg_discount_pct"),
        _mean("days_sum", "days_n").alias("avg_days_to_pay"),
    )
    months = F.collect_list(F.struct("invoice_month", measures.alias("measures")))
    return sums.groupBy("account_id").agg(F.map_from_entries(months).alias("_billed"))


def valid_panel(metrics: DataFrame) -> DataFrame:
    """Panel rows whose month is a well-formed ``YYYY-MM``."""
    return metrics.filter(is_valid_month("metric_month"))


_PANEL_VALUES = [
    "arr_usd",
    "active_flag",
    "seats_purchased",
    "active_seats",
    "feature_adoption_pct",
    "support_tickets",
    "csat_score",
    "renewal_due_in_days",
]


PANEL_COLUMNS = ["account_id", "metric_month", *_PANEL_VALUES]


def panel_by_account(metrics: DataFrame) -> DataFrame:
    """Panel rows with each account's in one task, for a fact that is derived from the whole panel.

    Counting copies, joining and taking previous rows then need no shuffle of
    their own.  Copies are counted as they are read, so a large group of them
    takes its task time but no memory.
    """
    return by_key(valid_panel(metrics).filter(F.col("account_id").isNotNull()).select(*PANEL_COLUMNS), "account_id")


def counted_panel(metrics: DataFrame) -> DataFrame:
    """Distinct panel rows with a valid month and an account, and in ``_n`` how often each comes."""
    panel = valid_panel(metrics).filter(F.col("account_id").isNotNull())
    return panel.groupBy(*PANEL_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))


def last_rows_before(panel: DataFrame, month: Column) -> DataFrame:
    """Of each account the last panel row before ``month``, counted once: what previous-row values of that month come from."""
    row = F.struct("metric_month", *_PANEL_VALUES)  # compares like the order that previous rows are taken in
    last = panel.filter(F.col("metric_month") < month).groupBy("account_id").agg(F.max(row).alias("_last"))
    return last.select("account_id", "_last.*", F.lit(1).cast("bigint").alias("_n"))


def counted_health(
    accounts: DataFrame,
    metrics: DataFrame,
    invoices: DataFrame | None,
    with_invoices: bool = True,
    invoice_sums: DataFrame | None = None,
) -> DataFrame:
    """The exact-typed account-month fact, identical rows counted in ``_copies``.

    It stands for one row per panel row with a valid month and a known account
    (repeated rows count).  Account attributes come from an inner join;
    utilization is active / purchased seats to 4 places (null for 0 or missing
    seats); ``prior_*`` is the account's previous row in month order, gaps
    skipped.  Of repeated copies of an account-month the first takes the
    previous month's values and later copies the copy's own, so a group of
    copies is two rows here: its first copy and all others.

    Plan shape, chosen so that each source is read once and no task ever holds
    a hot group:

    * copies are counted first, so no later step sees a large group of them;
    * both joins and the lag window share one exchange by account (an account
      has one distinct row per month), which ``panel_by_account`` lets the
      counting share as well;
    * invoice measures, aggregated per account and month, join as one row per
      account.  Callers that have them stored pass ``invoice_sums``.

    ``_copy_no`` is the ordinal of the row's first copy; sorts use it as their
    last key so that a large group of copies still spreads over range
    partitions.  ``_alone`` marks rows whose account has no other row in the
    month, which lets accounts be counted without comparing them.  Everything
    is deterministic: no row ids, no dependence on task order.
    """
    return health_of_counted(accounts, counted_panel(metrics), invoices, with_invoices, invoice_sums)


def health_of_counted(
    accounts: DataFrame,
    panel: DataFrame,
    invoices: DataFrame | None,
    with_invoices: bool = True,
    invoice_sums: DataFrame | None = None,
) -> DataFrame:
    """``counted_health`` from panel rows that are counted already (see ``counted_panel``)."""
    acc = accounts.select(
        "account_id",
        "account_name",
        "region",
        "segment",
        "acquisition_channel",
        "signup_date",
        "initial_arr_usd",
    ).filter(F.col("account_id").isNotNull())
    w = Window.partitionBy("account_id").orderBy("metric_month", *_PANEL_VALUES)
    measures: list[str] = []
    if with_invoices:
        measures = ["invoiced_amount_usd", "avg_discount_pct", "avg_days_to_pay"]
        billed = invoices_by_account(invoice_monthly_exact(invoices) if invoice_sums is None else invoice_sums)
        month = F.try_element_at("_billed", F.col("metric_month"))
        panel = panel.join(billed, "account_id", "left").select(
            *panel.columns,
            F.coalesce(month["invoiced_amount_usd"], F.lit(0).cast("decimal(28,2)")).alias("invoiced_amount_usd"),
            F.coalesce(month["avg_discount_pct"], F.lit(0.0)).alias("avg_discount_pct"),
            F.coalesce(month["avg_days_to_pay"], F.lit(0.0)).alias("avg_days_to_pay"),
        )
    month = F.col("metric_month")
    rows = panel.join(acc, "account_id", "inner").select(
        "*",
        F.lag("arr_usd").over(w).alias("_prev_arr"),
        F.lag("active_seats").over(w).alias("_prev_seats"),
        (~month.eqNullSafe(F.lag(month).over(w)) & ~month.eqNullSafe(F.lead(month).over(w))).alias(ALONE),
    )

    def part(copies: Column, ordinal: int, prior_arr: str, prior_seats: str) -> Column:
        return F.struct(
            F.col(prior_arr).alias("prior_arr_usd"),
            F.col(prior_seats).alias("prior_active_seats"),
            F.lit(ordinal).cast("bigint").alias(ORDINAL),
            copies.cast("bigint").alias(COPIES),
        )

    first = part(F.lit(1), 0, "_prev_arr", "_prev_seats")
    others = part(F.col("_n") - 1, 1, "arr_usd", "active_seats")
    utilization = F.when(
        F.col("seats_purchased") != 0, round_count_ratio(F.col("active_seats"), F.col("seats_purchased"), 4)
    )
    return rows.select(
        "metric_month",
        "account_id",
        "account_name",
        "region",
        "segment",
        "acquisition_channel",
        "signup_date",
        "initial_arr_usd",
        "arr_usd",
        "active_flag",
        "seats_purchased",
        "active_seats",
        utilization.alias("utilization_pct"),
        "feature_adoption_pct",
        "support_tickets",
        "csat_score",
        "renewal_due_in_days",
        *measures,
        ALONE,
        F.inline(F.when(F.col("_n") > 1, F.array(first, others)).otherwise(F.array(first))),
    )


def build_health(
    accounts: DataFrame,
    metrics: DataFrame,
    invoices: DataFrame | None,
    with_invoices: bool = True,
) -> DataFrame:
    """The exact-typed fact with a row per panel row (see ``counted_health``)."""
    return expand(counted_health(accounts, metrics, invoices, with_invoices))


def latest_fact_month(accounts: DataFrame, metrics: DataFrame) -> Column:
    """The largest month among fact rows, as a scalar subquery, without building the fact.

    Fact rows are the valid panel rows of known accounts, so this reads two
    panel columns, keeps each account's largest valid month (map-side
    combine: one row per account and task), keeps known accounts and takes
    the global maximum.  Months are compared as numbers, since Spark would
    sort all rows to find the largest text.
    """
    per_account = (
        valid_panel(metrics)
        .filter(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.max(month_index("metric_month")).alias("_month"))
    )
    known = accounts.select("account_id").filter(F.col("account_id").isNotNull())
    return per_account.join(known, "account_id", "left_semi").agg(month_text(F.max("_month"))).scalar()


def present_health(health: DataFrame) -> DataFrame:
    """The fact in its published column order and types, a row per panel row."""
    return expand(health).select(*[F.col(c).cast(t).alias(c) for c, t in HEALTH_COLUMNS])


def account_monthly_health(accounts: DataFrame, metrics: DataFrame, invoices: DataFrame) -> DataFrame:
    """Account-month fact with published types (see ``build_health``)."""
    return present_health(build_health(accounts, metrics, invoices))


def account_month_spine(accounts: DataFrame, end_month: str = "2025-12") -> DataFrame:
    """One row per account per calendar month from its signup month through ``end_month``.

    ``months_since_signup`` counts from 0; ``renewal_due_in_days`` is the
    annual countdown 365, 335, ..., 35 that restarts every twelve months.
    Accounts without a signup date, or signing up after ``end_month``, give
    no rows.  Deterministic; the explode is narrow (no shuffle).
    """
    end_idx = int(end_month[:4]) * 12 + int(end_month[5:7])
    start = F.trunc("signup_date", "month")
    n = F.lit(end_idx) - date_month_index("signup_date")
    return (
        accounts.filter(F.col("signup_date").isNotNull())
        .select("account_id", start.alias("start"), n.alias("n"))
        .filter(F.col("n") >= 0)
        .select(
            "account_id",
            "start",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n").cast("bigint"))).alias("months_since_signup"),
        )
        .select(
            "account_id",
            F.date_format(F.add_months("start", F.col("months_since_signup").cast("int")), "yyyy-MM").alias(
                "metric_month"
            ),
            F.col("months_since_signup").cast("bigint").alias("months_since_signup"),
            (F.lit(365) - F.lit(30) * F.pmod(F.col("months_since_signup"), F.lit(12))).cast("bigint").alias(
                "renewal_due_in_days"
            ),
        )
    )
