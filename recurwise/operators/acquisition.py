"""How signup cohorts and acquisition channels develop over more than one month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurwise.config import DEFAULT, Thresholds
from recurwise.functions.copies import first_copies
from recurwise.functions.months import date_month_index, is_valid_month, month_index, month_of
from recurwise.functions.rounding import round_decimal, round_ratio, round_ratio_decimal
from recurwise.operators.facts import invoice_monthly

YEAR = 12
ONBOARDING_MONTHS = 3


def rolling_channel_activation(acquisition: DataFrame, activation: DataFrame, months: int = 3) -> DataFrame:
    """Each channel's signups and activations over a window of ``months`` signup months, all regions together.

    The window is a span of the calendar, so a month without signups adds
    nothing and shortens no other month's window.
    """
    keys = ["cohort_month", "acquisition_channel"]
    none = F.lit(0).cast("bigint")
    both = acquisition.select(*keys, "new_accounts", none.alias("activated_accounts")).unionByName(
        activation.select(*keys, none.alias("new_accounts"), "activated_accounts")
    )
    sums = both.filter("cohort_month is not null").groupBy(*keys).agg(
        F.sum("new_accounts").alias("new"), F.sum("activated_accounts").alias("activated")
    )
    span = Window.partitionBy("acquisition_channel").orderBy(month_index("cohort_month")).rangeBetween(1 - months, 0)
    rolled = sums.select(*keys, F.sum("new").over(span).alias("new_accounts"), F.sum("activated").over(span).alias("activated_accounts"))
    rate = round_ratio(F.col("activated_accounts"), F.col("new_accounts"), 4)
    return rolled.select("*", rate.alias("ninety_day_activation_pct")).orderBy(*keys)


def _sum_when(condition: Column, value: str) -> Column:
    return F.sum(F.when(condition, F.col(value)))


def cohort_drivers(health: DataFrame, invoices: DataFrame, cfg: Thresholds = DEFAULT) -> DataFrame:
    """Twelve-month retention of each signup cohort beside what its first three months were like, weakest first.

    Every account is summed up first, where its rows already are, so cohorts
    are counted without distinct counts.  Discounts are those actually
    invoiced: a month without an invoice doesn't count as one without discount.
    """
    offset = month_index("metric_month") - date_month_index("signup_date")
    active = F.col("active_flag") == 1
    months = first_copies(health).filter("signup_date is not null").withColumn("_offset", offset)
    early = active & F.col("_offset").between(0, ONBOARDING_MONTHS - 1)
    activated = active & (F.col("_offset") <= cfg.activation_max_offset) & (F.col("utilization_pct") >= F.lit(cfg.activation_utilization))
    measures = {"_utilization": "utilization_pct", "_adoption": "feature_adoption_pct"}
    accounts = months.groupBy("account_id").agg(
        F.first(month_of("signup_date")).alias("cohort_month"),
        F.max((F.col("_offset") == YEAR).cast("int")).alias("_year_seen"),
        F.max((active & (F.col("_offset") == YEAR)).cast("int")).alias("_retained"),
        F.max(F.coalesce(activated, F.lit(False)).cast("int")).alias("_activated"),
        *[_sum_when(early, c).alias(name) for name, c in measures.items()],
        *[F.count(F.when(early, F.col(c))).alias(f"{name}_n") for name, c in measures.items()],
    )
    cohorts = (
        accounts.groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).alias("cohort_size"),
            F.max("_year_seen").alias("_year_seen"),
            *[F.sum(c).alias(c) for c in ("_retained", "_activated", *measures, *[f"{m}_n" for m in measures])],
        )
        .filter("_year_seen = 1")
    )
    billed = invoice_monthly(invoices).withColumnRenamed("invoice_month", "metric_month")
    discounts = (
        months.filter(early).select("account_id", "metric_month", month_of("signup_date").alias("cohort_month"))
        .join(billed, ["account_id", "metric_month"])
        .groupBy("cohort_month").agg(F.avg("avg_discount_pct").alias("avg_discount_pct"))
    )
    return (
        cohorts.join(discounts, "cohort_month", "left")
        .select(
            "cohort_month",
            "cohort_size",
            round_ratio(F.col("_retained"), F.col("cohort_size"), 4).alias("retention_pct"),
            round_ratio(F.col("_activated"), F.col("cohort_size"), 4).alias("ninety_day_activation_pct"),
            round_ratio(F.col("_utilization"), F.col("_utilization_n"), 4, num_scale=4).alias("avg_utilization_pct"),
            round_ratio(F.col("_adoption"), F.col("_adoption_n"), 4, num_scale=4).alias("avg_feature_adoption_pct"),
            "avg_discount_pct",
        )
        .orderBy("retention_pct", "cohort_month")
    )


def channel_first_year_value(accounts: DataFrame, health: DataFrame, spend: DataFrame, latest_month: Column) -> DataFrame:
    """Which channels bring accounts that stay and pay: a year's retention and revenue beside marketing spend.

    Covers signup and spend months that lie a year or more before
    ``latest_month``, so that every account had its whole first year.
    """
    whole_year = month_index(latest_month) - YEAR
    money = "decimal(38,2)"
    signed = accounts.filter(date_month_index("signup_date") <= whole_year).groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("new_accounts")
    )
    offset = month_index("metric_month") - date_month_index("signup_date")
    first_year = first_copies(health).filter((date_month_index("signup_date") <= whole_year) & offset.between(0, YEAR))
    kept = first_year.groupBy("acquisition_channel").agg(
        F.count(F.when((offset == YEAR) & (F.col("active_flag") == 1), True)).alias("retained_accounts"),
        _sum_when(offset < YEAR, "arr_usd").cast(money).alias("_arr"),
    )
    spent = (
        spend.filter(is_valid_month("spend_month")).filter(month_index("spend_month") <= whole_year)
        .groupBy(F.col("channel").alias("acquisition_channel")).agg(F.sum("spend_usd").cast(money).alias("_spend"))
    )
    columns = {"new_accounts": "bigint", "retained_accounts": "bigint", "_arr": money, "_spend": money}

    def padded(part: DataFrame) -> DataFrame:
        return part.select("acquisition_channel", *[(F.col(c) if c in part.columns else F.lit(0)).cast(t).alias(c) for c, t in columns.items()])

    # A row per channel and kind of figure: a union keeps channels that only one of them knows, and null ones.
    sums = padded(signed).unionByName(padded(kept)).unionByName(padded(spent)).groupBy("acquisition_channel").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in columns.items()]
    )
    revenue = round_ratio_decimal(F.col("_arr"), F.lit(YEAR), 2, num_scale=2)
    return (
        sums.withColumn("_revenue", revenue)
        .select(
            "acquisition_channel",
            "new_accounts",
            "retained_accounts",
            round_ratio(F.col("retained_accounts"), F.col("new_accounts"), 4).alias("retention_pct"),
            round_decimal(F.col("_revenue"), 2).alias("first_year_revenue_usd"),
            round_decimal(F.col("_spend"), 2).alias("spend_usd"),
            F.when(F.col("_spend") > 0, round_ratio(F.col("_revenue"), F.col("_spend"), 4, 2, 2)).alias("revenue_per_spend"),
        )
        .orderBy("acquisition_channel")
    )
