"""What becomes of accounts: spells of activity, lifetimes, and whether the risk score saw churn coming.

All of it looks along one account's months.  The fact arrives partitioned by
account, so the windows and per-account aggregates below need no further
shuffle; only small counts travel afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurwise.config import DEFAULT, Thresholds
from recurwise.functions.copies import first_copies
from recurwise.functions.months import month_index
from recurwise.functions.rounding import round_decimal, round_ratio
from recurwise.operators.marts import risk_score

CHURN_HORIZON = 3  # months within which a churn counts for the score that preceded it


def is_churn() -> Column:
    """True for the month in which an account's revenue falls from above 0 to 0."""
    return (F.coalesce("prior_arr_usd", F.lit(0)) > 0) & (F.col("arr_usd") == 0)


def risk_score_backtest(
    health: DataFrame, latest_month: Column, horizon: int = CHURN_HORIZON, cfg: Thresholds = DEFAULT
) -> DataFrame:
    """How often accounts churned in the ``horizon`` months after each ten-point band of the risk score.

    Only active account-months whose whole horizon lies in the data count.
    The months after are calendar months: a month without a row shortens
    nothing and shifts nothing.  Scores that are null form a band of their own.
    """
    month = month_index("metric_month")
    ahead = Window.partitionBy("account_id").orderBy("_month").rangeBetween(1, horizon)
    months = first_copies(health).select(
        "account_id", "active_flag", "arr_usd", month.alias("_month"), risk_score(cfg).alias("_score"),
        is_churn().cast("int").alias("_churn"),
    )
    known = months.withColumn("_churned", F.coalesce(F.max("_churn").over(ahead), F.lit(0))).filter(
        (F.col("active_flag") == 1) & (F.col("_month") + horizon <= month_index(latest_month))
    )
    lost_arr = F.when(F.col("_churned") == 1, F.col("arr_usd")).otherwise(F.lit(0).cast("decimal(18,2)"))
    return (
        known.groupBy((F.floor(F.col("_score") / 10) * 10).cast("int").alias("score_band"))
        .agg(
            F.count(F.lit(1)).alias("account_months"),
            F.sum("_churned").alias("churned_account_months"),
            F.sum("arr_usd").alias("_arr"),
            F.sum(lost_arr).alias("_lost"),
        )
        .select(
            "score_band",
            "account_months",
            "churned_account_months",
            round_ratio(F.col("churned_account_months"), F.col("account_months"), 4).alias("churn_rate"),
            round_decimal(F.col("_arr"), 2).alias("arr_usd"),
            round_decimal(F.col("_lost"), 2).alias("churned_arr_usd"),
        )
        .orderBy("score_band")
    )


def activity_spells(health: DataFrame, latest_month: Column) -> DataFrame:
    """Each account's runs of active months and the pause after each.

    Only a row that isn't active ends a spell; a month without a row is
    counted as missing inside it.  ``ended`` tells why a spell has no further
    month: ``stopped`` (a later row says so), ``open`` (it lasts to the latest
    month of the data) or ``silent`` (rows just cease).
    """
    account = Window.partitionBy("account_id")
    in_order = account.orderBy("_month")
    breaks = F.count(F.when(F.coalesce(F.col("active_flag") != 1, F.lit(True)), True)).over(in_order)
    rows = (
        first_copies(health)
        .select("account_id", "metric_month", "active_flag", month_index("metric_month").alias("_month"))
        .select("*", breaks.alias("_run"), F.max("_month").over(account).alias("_last_row"))
    )
    spells = rows.filter(F.col("active_flag") == 1).groupBy("account_id", "_run").agg(
        F.min("metric_month").alias("first_month"),
        F.max("metric_month").alias("last_month"),
        F.count(F.lit(1)).alias("active_months"),
        F.min("_month").alias("_month"),
        F.max("_month").alias("_to"),
        F.first("_last_row").alias("_last_row"),
    )
    ended = (
        F.when(F.col("_last_row") > F.col("_to"), "stopped")
        .when(F.col("last_month") == latest_month, "open")
        .otherwise("silent")
    )
    return spells.select(
        "account_id",
        F.row_number().over(in_order).alias("spell_number"),
        "first_month",
        "last_month",
        "active_months",
        (F.col("_to") - F.col("_month") + 1 - F.col("active_months")).alias("missing_months"),
        ended.alias("ended"),
        (F.lead("_month").over(in_order) - F.col("_to") - 1).alias("pause_months"),
    )


def account_lifetime_curve(health: DataFrame) -> DataFrame:
    """Share of each segment's accounts still there after each month of tenure.

    The product-limit estimate: an account that has not churned counts as at
    risk for as long as it was observed, and nothing is assumed beyond.
    Accounts are followed to their first churn; later returns don't matter.
    """
    lives = first_copies(health).groupBy("account_id").agg(
        F.first("segment").alias("segment"),
        F.min(month_index("metric_month")).alias("_from"),
        F.max(month_index("metric_month")).alias("_seen"),
        F.min(F.when(is_churn(), month_index("metric_month"))).alias("_churn"),
    )
    ends = lives.groupBy("segment", (F.coalesce("_churn", "_seen") - F.col("_from")).cast("int").alias("tenure_month")).agg(
        F.count(F.lit(1)).alias("_ending"), F.count("_churn").alias("_churned")
    )
    # From here on there is a row per segment and month of tenure, however many accounts.
    longest = ends.groupBy("segment").agg(F.max("tenure_month").alias("_longest")).filter("_longest > 0")
    every = longest.select("segment", F.explode(F.sequence(F.lit(1), F.col("_longest"))).alias("tenure_month"))
    none = F.lit(0).cast("bigint")
    filled = ends.unionByName(every.select("*", none.alias("_ending"), none.alias("_churned")))
    onward = Window.partitionBy("segment").orderBy(F.desc("tenure_month"))
    up_to = Window.partitionBy("segment").orderBy("tenure_month")
    return (
        filled.groupBy("segment", "tenure_month").agg(F.sum("_ending").alias("_ending"), F.sum("_churned").alias("churned_accounts"))
        .withColumn("at_risk_accounts", F.sum("_ending").over(onward))
        .filter("tenure_month > 0")
        .select(
            "segment",
            "tenure_month",
            "at_risk_accounts",
            "churned_accounts",
            F.product(1 - F.col("churned_accounts") / F.col("at_risk_accounts")).over(up_to).alias("survival_pct"),
        )
        .orderBy("segment", "tenure_month")
    )
