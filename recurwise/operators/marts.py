"""The seven marts and their building blocks.

Every function takes the exact-typed fact (``facts.counted_health`` or the
plain rows of ``facts.build_health``) or a raw source and returns a lazy DataFrame in its published column types.  Internal
``*_exact`` variants keep decimals for operators that build on them.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurwise.config import DEFAULT, Thresholds
from recurwise.functions.copies import ALONE, ORDINAL, by_key, count_columns, expand, first_copies, number, total
from recurwise.functions.months import date_month_index, is_valid_month, month_index, month_of
from recurwise.functions.ordering import spread_sort
from recurwise.functions.rounding import round_count_ratio, round_decimal, round_ratio, round_ratio_decimal


def accounts_where(rows: DataFrame, condition: str) -> Column:
    """Number of distinct accounts among the rows of a month (and maybe more keys) that meet ``condition``.

    An account that is alone in its month is counted by its first copy; only
    accounts with several rows in a month are compared.  With a filter of its
    own that count is planned apart from the sums beside it: these are added up
    per group before the shuffle, instead of moving once per account.
    """
    if not {ALONE, ORDINAL} <= set(rows.columns):
        return F.expr(f"count(distinct account_id) filter (where {condition})")
    several = f"({condition}) and not coalesce({ALONE}, false)"
    compared = F.expr(f"count(distinct case when {several} then account_id end) filter (where {several})")
    return compared + F.expr(f"count_if(({condition}) and {ALONE} and {ORDINAL} = 0)")


def _alone(rows: DataFrame) -> list[str]:
    """What a projection has to keep for ``accounts_where``, beside the columns for copies."""
    return [ALONE] if ALONE in rows.columns else []


# ---------------------------------------------------------------- cohorts


def cohort_sizes(health: DataFrame) -> DataFrame:
    """Distinct accounts with fact rows per signup month (null signups form one group)."""
    return health.groupBy(month_of("signup_date").alias("cohort_month")).agg(
        F.countDistinct("account_id").cast("bigint").alias("cohort_size")
    )


def cohort_retention(health: DataFrame) -> DataFrame:
    """Share of each signup cohort active in each later month, by calendar-month offset.

    Retained means ``active_flag = 1``; cohort-months without fact rows are
    absent.  The cohort sizes are one row per calendar month, a bound that
    does not grow with the number of accounts, so they are broadcast.
    """
    base = health.filter(F.col("signup_date").isNotNull()).select(
        month_of("signup_date").alias("cohort_month"), "metric_month", "account_id", "active_flag", *count_columns(health), *_alone(health)
    )
    sizes = base.groupBy("cohort_month").agg(F.countDistinct("account_id").alias("cohort_size"))
    retained = base.groupBy("cohort_month", "metric_month").agg(
        accounts_where(base, "active_flag = 1").alias("retained_accounts")
    )
    return (
        retained.join(F.broadcast(sizes), "cohort_month", "inner")
        .select(
            "cohort_month",
            "metric_month",
            (month_index("metric_month") - month_index("cohort_month")).cast("bigint").alias("months_since_signup"),
            F.col("cohort_size").cast("bigint").alias("cohort_size"),
            F.col("retained_accounts").cast("bigint").alias("retained_accounts"),
            round_ratio(F.col("retained_accounts"), F.col("cohort_size"), 4).alias("retention_pct"),
        )
        .orderBy("cohort_month", "months_since_signup")
    )


# ---------------------------------------------------------------- revenue bridge


def arr_movements_exact(health: DataFrame) -> DataFrame:
    """New / expansion / contraction / churn ARR of each fact row against its previous row."""
    p = F.coalesce(F.col("prior_arr_usd"), F.lit(0).cast("decimal(18,2)"))
    a = F.col("arr_usd")
    zero = F.lit(0).cast("decimal(18,2)")
    return health.select(
        "metric_month",
        "account_id",
        F.when((p == 0) & (a > 0), a).otherwise(zero).alias("new_arr_usd"),
        F.when((a > p) & (p > 0), a - p).otherwise(zero).alias("expansion_arr_usd"),
        F.when((p > a) & (a > 0), p - a).otherwise(zero).alias("contraction_arr_usd"),
        F.when((p > 0) & (a == 0), p).otherwise(zero).alias("churn_arr_usd"),
        a.alias("arr_usd"),
        *count_columns(health),
    )


MOVEMENTS = ["new_arr_usd", "expansion_arr_usd", "contraction_arr_usd", "churn_arr_usd"]


def arr_movements(health: DataFrame) -> DataFrame:
    """ARR movements per fact row, as doubles (losses are positive)."""
    m = expand(arr_movements_exact(health))
    return m.select(
        "metric_month", "account_id", *[F.col(c).cast("double").alias(c) for c in MOVEMENTS + ["arr_usd"]]
    )


def revenue_bridge_exact(health: DataFrame) -> DataFrame:
    m = arr_movements_exact(health)
    return m.groupBy("metric_month").agg(
        *[total(m, c).alias(c) for c in MOVEMENTS], total(m, "arr_usd").alias("ending_arr_usd")
    )


def revenue_retention(health: DataFrame) -> DataFrame:
    """Gross and net revenue retention per month: in total, per region and per segment.

    What accounts with revenue in their previous row kept, without and with
    expansion.  New and returning accounts don't count, and of repeated copies
    of an account-month only the first does.
    """
    first = health.filter(F.col("_copy_no") == 0)  # in a counted frame this row stands for one
    moves = ["opening_arr_usd", "expansion_arr_usd", "contraction_arr_usd", "churn_arr_usd"]
    p, a, zero = F.coalesce("prior_arr_usd", F.lit(0).cast("decimal(18,2)")), F.col("arr_usd"), F.lit(0).cast("decimal(18,2)")
    had = first.filter(p > 0).select(
        "metric_month", "region", "segment", p.alias(moves[0]), F.greatest(a - p, zero).alias(moves[1]),
        F.when(a > 0, F.greatest(p - a, zero)).otherwise(zero).alias(moves[2]), F.when(a == 0, p).otherwise(zero).alias(moves[3]),
    )
    # Months without such accounts still have their groups.
    none = first.select("metric_month", "region", "segment", *[zero.alias(m) for m in moves]).distinct()
    kind = lambda name, value: F.struct(F.lit(name).alias("group_type"), value.cast("string").alias("group_value"))
    groups = F.inline(F.array(kind("total", F.lit(None)), kind("region", F.col("region")), kind("segment", F.col("segment"))))
    sums = had.unionByName(none).groupBy("metric_month", "region", "segment").agg(*[F.sum(m).alias(m) for m in moves])
    sums = sums.select("metric_month", groups, *moves).groupBy("metric_month", "group_type", "group_value").agg(*[F.sum(m).alias(m) for m in moves])
    opening, expansion, contraction, churn = map(F.col, moves)
    kept = opening - contraction - churn
    return sums.select(
        "metric_month", "group_type", "group_value", *[round_decimal(F.col(m), 2).alias(m) for m in moves],
        round_ratio(kept, opening, 4, 2, 2).alias("gross_revenue_retention_pct"),
        round_ratio(kept + expansion, opening, 4, 2, 2).alias("net_revenue_retention_pct"),
    ).orderBy("metric_month", "group_type", "group_value")


def revenue_bridge(health: DataFrame) -> DataFrame:
    """Monthly new, expansion, contraction, churn and ending ARR, exact sums to 2 places."""
    return (
        revenue_bridge_exact(health)
        .select("metric_month", *[round_decimal(F.col(c), 2).alias(c) for c in MOVEMENTS + ["ending_arr_usd"]])
        .orderBy("metric_month")
    )


# ---------------------------------------------------------------- scorecards


def _engagement_sums(rows: DataFrame) -> list[Column]:
    """Sums and counts behind the four engagement means (non-null values only)."""
    return [
        total(rows, "utilization_pct").alias("_util_sum"),
        number(rows, "utilization_pct").alias("_util_n"),
        total(rows, "feature_adoption_pct").alias("_adopt_sum"),
        number(rows, "feature_adoption_pct").alias("_adopt_n"),
        total(rows, "csat_score").alias("_csat_sum"),
        number(rows, "csat_score").alias("_csat_n"),
        total(rows, "support_tickets").alias("_tickets_sum"),
        number(rows, "support_tickets").alias("_tickets_n"),
    ]


def _engagement_means() -> list[Column]:
    return [
        round_ratio(F.col("_util_sum"), F.col("_util_n"), 4, num_scale=4).alias("avg_utilization_pct"),
        round_ratio(F.col("_adopt_sum"), F.col("_adopt_n"), 4, num_scale=4).alias("avg_feature_adoption_pct"),
        round_ratio(F.col("_csat_sum"), F.col("_csat_n"), 2, num_scale=2).alias("avg_csat_score"),
        round_ratio(F.col("_tickets_sum"), F.col("_tickets_n"), 2).alias("avg_support_tickets"),
    ]


def scorecard(health: DataFrame, dim: str, ratio_name: str, cfg: Thresholds = DEFAULT) -> DataFrame:
    """Monthly scorecard by one dimension (region or segment).

    All fact rows count, churn rows and repeats included.  The month-over-month
    ratio divides the rounded ARR by the same group's rounded ARR in its
    previous present month.  The lag runs over the aggregate (months x groups
    rows), never over account rows.
    """
    agg = health.groupBy("metric_month", dim).agg(
        accounts_where(health, "active_flag = 1").alias("active_accounts"),
        F.round(total(health, "arr_usd"), 2).alias("_arr"),
        *_engagement_sums(health),
        F.round(
            total(
                health,
                F.when(F.col("renewal_due_in_days") <= cfg.exposure_days, F.col("arr_usd")).otherwise(
                    F.lit(0).cast("decimal(18,2)")
                ),
            ),
            2,
        ).alias("_exposure"),
    )
    w = Window.partitionBy(dim).orderBy("metric_month")
    return (
        agg.withColumn("_prev_arr", F.lag("_arr").over(w))
        .select(
            "metric_month",
            dim,
            F.col("active_accounts").cast("bigint").alias("active_accounts"),
            F.col("_arr").cast("double").alias("arr_usd"),
            *_engagement_means(),
            F.col("_exposure").cast("double").alias("renewal_exposure_usd"),
            round_ratio(F.col("_arr"), F.col("_prev_arr"), 4, num_scale=2, den_scale=2).alias(ratio_name),
        )
        .orderBy("metric_month", dim)
    )


def region_scorecard(health: DataFrame, cfg: Thresholds = DEFAULT) -> DataFrame:
    """Monthly regional scorecard with the month-over-month ARR ratio."""
    return scorecard(health, "region", "arr_retention_ratio", cfg)


def segment_performance(health: DataFrame, cfg: Thresholds = DEFAULT) -> DataFrame:
    """Monthly segment scorecard with the net revenue retention proxy."""
    return scorecard(health, "segment", "net_revenue_retention_proxy", cfg)


# ---------------------------------------------------------------- acquisition channels


def channel_acquisition_exact(accounts: DataFrame) -> DataFrame:
    return accounts.groupBy(
        month_of("signup_date").alias("cohort_month"), "region", "acquisition_channel"
    ).agg(
        F.count(F.lit(1)).alias("new_accounts"),
        F.sum("initial_arr_usd").alias("_arr_sum"),
        F.count("initial_arr_usd").alias("_arr_n"),
    )


def channel_acquisition(accounts: DataFrame) -> DataFrame:
    """Signups per signup month, region and channel with the mean initial ARR (every account row)."""
    return channel_acquisition_exact(accounts).select(
        "cohort_month",
        "region",
        "acquisition_channel",
        F.col("new_accounts").cast("bigint").alias("new_accounts"),
        round_ratio(F.col("_arr_sum"), F.col("_arr_n"), 2, num_scale=2).alias("avg_first_year_arr_usd"),
    )


def channel_activation(health: DataFrame, cfg: Thresholds = DEFAULT) -> DataFrame:
    """Accounts per signup month, region and channel reaching healthy utilization early.

    Rows count when their calendar offset from signup is at most
    ``activation_max_offset`` (no lower bound); an account is activated if it
    is active with 4-place utilization at or above the threshold in any of them.
    """
    offset = month_index("metric_month") - date_month_index("signup_date")
    ok = (F.col("active_flag") == 1) & (F.col("utilization_pct") >= F.lit(cfg.activation_utilization))
    return (
        health.filter(F.col("signup_date").isNotNull() & (offset <= cfg.activation_max_offset))
        .groupBy(month_of("signup_date").alias("cohort_month"), "region", "acquisition_channel")
        .agg(F.countDistinct(F.when(ok, F.col("account_id"))).cast("bigint").alias("activated_accounts"))
    )


def marketing_rollup_exact(spend: DataFrame) -> DataFrame:
    return (
        spend.filter(is_valid_month("spend_month"))
        .groupBy("spend_month", "region", "channel")
        .agg(
            F.sum("spend_usd").alias("spend_usd"),
            F.sum("leads_generated").alias("leads_generated"),
            F.sum("sql_generated").alias("sql_generated"),
        )
    )


def marketing_rollup(spend: DataFrame) -> DataFrame:
    """Spend, leads and sales-qualified leads per valid spend month, region and channel."""
    return marketing_rollup_exact(spend).select(
        "spend_month",
        "region",
        "channel",
        round_decimal(F.col("spend_usd"), 2).alias("spend_usd"),
        F.col("leads_generated").cast("bigint").alias("leads_generated"),
        F.col("sql_generated").cast("bigint").alias("sql_generated"),
    )


def channel_efficiency(
    accounts: DataFrame, health: DataFrame, spend: DataFrame, cfg: Thresholds = DEFAULT
) -> DataFrame:
    """Spend rows joined to signups and activations of the same month, region and channel.

    Spend drives the rows: signup groups without spend are dropped.  All
    three inputs are aggregates keyed by (month, region, channel), so the
    joins are small.
    """
    roll = marketing_rollup_exact(spend).withColumnRenamed("spend_month", "cohort_month").withColumnRenamed(
        "channel", "acquisition_channel"
    )
    keys = ["cohort_month", "region", "acquisition_channel"]
    acq = channel_acquisition_exact(accounts)
    act = channel_activation(health, cfg)
    j = roll.join(acq, keys, "left").join(act, keys, "left")
    new = F.coalesce(F.col("new_accounts"), F.lit(0)).cast("bigint")
    activated = F.coalesce(F.col("activated_accounts"), F.lit(0)).cast("bigint")
    return (
        j.select(
            *keys,
            "spend_usd",
            "leads_generated",
            "sql_generated",
            new.alias("new_accounts"),
            activated.alias("activated_accounts"),
            "_arr_sum",
            "_arr_n",
        )
        .select(
            *keys,
            round_decimal(F.col("spend_usd"), 2).alias("spend_usd"),
            F.col("leads_generated").cast("bigint").alias("leads_generated"),
            F.col("sql_generated").cast("bigint").alias("sql_generated"),
            "new_accounts",
            "activated_accounts",
            F.coalesce(round_ratio(F.col("_arr_sum"), F.col("_arr_n"), 2, num_scale=2), F.lit(0.0)).alias(
                "avg_first_year_arr_usd"
            ),
            round_ratio(F.col("spend_usd"), F.col("new_accounts"), 2, num_scale=2).alias("cac_proxy_usd"),
            round_ratio(F.col("activated_accounts"), F.col("new_accounts"), 4).alias("ninety_day_activation_pct"),
        )
        .orderBy(*keys)
    )


# ---------------------------------------------------------------- renewals and risk


def renewal_window(days: Column, cfg: Thresholds = DEFAULT) -> Column:
    """Label of the first renewal window the days fall in; unknown days fall in the tail."""
    out: Column = F.lit(cfg.renewal_tail_label)
    for bound, label in reversed(cfg.renewal_windows):
        out = F.when(days <= bound, F.lit(label)).otherwise(out)
    return out


def intervention_flag(cfg: Thresholds = DEFAULT) -> Column:
    """1 when utilization, adoption or satisfaction is low or tickets are high; a null never raises it."""
    cond = (
        (F.col("utilization_pct") < F.lit(cfg.low_utilization))
        | (F.col("feature_adoption_pct") < F.lit(cfg.low_adoption))
        | (F.col("csat_score") < F.lit(cfg.low_csat))
        | (F.col("support_tickets") >= cfg.high_tickets)
    )
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def renewal_signals_exact(health: DataFrame, cfg: Thresholds = DEFAULT) -> DataFrame:
    return health.filter(F.col("active_flag") == 1).select(
        "metric_month",
        "account_id",
        "account_name",
        "region",
        "segment",
        "arr_usd",
        "utilization_pct",
        "feature_adoption_pct",
        "csat_score",
        "support_tickets",
        "renewal_due_in_days",
        renewal_window(F.col("renewal_due_in_days"), cfg).alias("renewal_window"),
        intervention_flag(cfg).alias("intervention_flag"),
        *count_columns(health),
        *_alone(health),
    )


def renewal_signals(health: DataFrame, cfg: Thresholds = DEFAULT) -> DataFrame:
    """Renewal window and intervention flag for every active fact row."""
    s = expand(renewal_signals_exact(health, cfg))
    return s.select(
        "metric_month",
        "account_id",
        "account_name",
        "region",
        "segment",
        F.col("arr_usd").cast("double").alias("arr_usd"),
        F.col("utilization_pct").cast("double").alias("utilization_pct"),
        F.col("feature_adoption_pct").cast("double").alias("feature_adoption_pct"),
        F.col("csat_score").cast("double").alias("csat_score"),
        "support_tickets",
        "renewal_due_in_days",
        "renewal_window",
        "intervention_flag",
    )


BUCKET_KEYS = ["metric_month", "region", "segment", "renewal_window"]


def renewal_buckets(health: DataFrame, cfg: Thresholds = DEFAULT) -> DataFrame:
    """Renewal planning buckets per month, region, segment and window (active rows only)."""
    signals = renewal_signals_exact(health, cfg)
    return _present_buckets(
        signals.groupBy(*BUCKET_KEYS).agg(
            accounts_where(signals, "account_id is not null").alias("accounts_due"),
            F.round(total(signals, "arr_usd"), 2).alias("_arr"),
            *_engagement_sums(signals),
            total(signals, "intervention_flag").alias("intervention_accounts"),
        )
    )


def _present_buckets(sums: DataFrame) -> DataFrame:
    return sums.select(
        *BUCKET_KEYS,
        F.col("accounts_due").cast("bigint").alias("accounts_due"),
        F.col("_arr").cast("double").alias("arr_due_usd"),
        *_engagement_means(),
        F.col("intervention_accounts").cast("bigint").alias("intervention_accounts"),
    ).orderBy(*BUCKET_KEYS)


BUCKET_PART_KEYS = ["metric_month", "renewal_window", "account_id"]
BUCKET_PART_SUMS = ["arr", "util_sum", "util_n", "adopt_sum", "adopt_n", "csat_sum", "csat_n", "tickets_sum", "tickets_n", "flags"]


def bucket_parts(panel: DataFrame, cfg: Thresholds = DEFAULT) -> DataFrame:
    """What each active panel row adds to the sums of its month, renewal window and account."""
    rows = panel.filter(is_valid_month("metric_month") & F.col("account_id").isNotNull() & (F.col("active_flag") == 1))
    utilization = round_count_ratio(F.col("active_seats"), F.col("seats_purchased"), 4)
    rows = rows.withColumn("utilization_pct", F.when(F.col("seats_purchased") != 0, utilization))

    def known(value: str) -> Column:
        return F.col(value).isNotNull().cast("bigint")

    return rows.select(
        "metric_month",
        renewal_window(F.col("renewal_due_in_days"), cfg).alias("renewal_window"),
        "account_id",
        F.col("arr_usd").alias("arr"),
        F.col("utilization_pct").alias("util_sum"),
        known("utilization_pct").alias("util_n"),
        F.col("feature_adoption_pct").alias("adopt_sum"),
        known("feature_adoption_pct").alias("adopt_n"),
        F.col("csat_score").alias("csat_sum"),
        known("csat_score").alias("csat_n"),
        F.col("support_tickets").alias("tickets_sum"),
        known("support_tickets").alias("tickets_n"),
        intervention_flag(cfg).alias("flags"),
    )


def buckets_of_parts(parts: DataFrame, accounts: DataFrame) -> DataFrame:
    """``renewal_buckets`` from ``bucket_parts`` summed up, one row per month, renewal window and account.

    An account is then in a bucket once, so that accounts are counted without
    a set of all of them; an account listed repeatedly counts with its first
    row of each region and segment.
    """
    labels = F.struct("region", "segment")
    before = F.lag(labels).over(Window.partitionBy("account_id").orderBy("region", "segment"))
    known = accounts.filter(F.col("account_id").isNotNull()).select(
        "account_id", "region", "segment", (~labels.eqNullSafe(before)).cast("bigint").alias("_new")
    )
    names = ["_arr", "_util_sum", "_util_n", "_adopt_sum", "_adopt_n", "_csat_sum", "_csat_n", "_tickets_sum", "_tickets_n", "intervention_accounts"]
    sums = [F.sum(c).alias(name) for c, name in zip(BUCKET_PART_SUMS, names)]
    buckets = parts.join(known, "account_id").groupBy(*BUCKET_KEYS).agg(F.sum("_new").alias("accounts_due"), *sums)
    return _present_buckets(buckets.withColumn("_arr", F.round("_arr", 2)))


def renewal_buckets_of_panel(accounts: DataFrame, panel: DataFrame, cfg: Thresholds = DEFAULT) -> DataFrame:
    """``renewal_buckets`` straight from panel rows, as they need neither invoices nor previous rows."""
    parts = by_key(bucket_parts(panel, cfg), "account_id").groupBy(*BUCKET_PART_KEYS).agg(*[F.sum(c).alias(c) for c in BUCKET_PART_SUMS])
    return buckets_of_parts(parts, accounts)


def risk_points(cfg: Thresholds = DEFAULT) -> dict[str, Column]:
    """The parts that add up to the risk score, exact decimals.  Only null tickets make a part null; other nulls add 0."""
    prior = F.coalesce(F.col("prior_active_seats"), F.lit(0)).cast("decimal(20,0)")
    seats = F.col("active_seats").cast("decimal(20,0)")
    zero = F.lit(0).cast("decimal(1,0)")
    tickets = F.col("support_tickets").cast("decimal(20,0)")
    return {
        "seat_loss_points": F.when(prior > seats, F.lit(cfg.risk_seat_loss_weight) * (prior - seats)).otherwise(zero),
        "ticket_points": F.when(
            F.col("support_tickets") >= cfg.high_tickets, tickets * F.lit(cfg.risk_high_ticket_weight)
        ).otherwise(tickets * F.lit(cfg.risk_ticket_weight)),
        "satisfaction_points": F.when(
            F.col("csat_score") < F.lit(cfg.low_csat), F.lit(cfg.risk_csat_weight) * (F.lit(cfg.low_csat) - F.col("csat_score"))
        ).otherwise(zero),
        "renewal_points": F.when(F.col("renewal_due_in_days") <= cfg.exposure_days, F.lit(cfg.risk_renewal_points)).otherwise(zero),
        "utilization_points": F.when(
            F.col("utilization_pct") < F.lit(cfg.low_utilization), F.lit(cfg.risk_low_utilization_points)
        ).otherwise(zero),
    }


def risk_score(cfg: Thresholds = DEFAULT) -> Column:
    """Additive risk score, exact decimal arithmetic, rounded to 1 place half away from zero.

    Null tickets make the score null; any other null input adds 0.
    """
    return F.round(reduce(operator.add, risk_points(cfg).values()), 1)


def risk_scores(health: DataFrame, cfg: Thresholds = DEFAULT) -> DataFrame:
    """Risk score of every fact row (all months and flags, repeats kept)."""
    scored = health.select("metric_month", "account_id", risk_score(cfg).cast("double").alias("risk_score"), *count_columns(health))
    return expand(scored).select("metric_month", "account_id", "risk_score")


AT_RISK_COLUMNS = [
    "metric_month",
    "account_id",
    "account_name",
    "region",
    "segment",
    "acquisition_channel",
    "arr_usd",
    "utilization_pct",
    "feature_adoption_pct",
    "support_tickets",
    "csat_score",
    "renewal_due_in_days",
    "risk_score",
]


def at_risk_rows(health: DataFrame, latest_month: Column, cfg: Thresholds = DEFAULT) -> DataFrame:
    """Active rows of ``latest_month`` with their risk score, published types, unordered."""
    return expand(scored_accounts(health.filter(F.col("metric_month") == latest_month), cfg))


def scored_accounts(health: DataFrame, cfg: Thresholds = DEFAULT) -> DataFrame:
    """The same for every month of ``health``, identical rows still counted."""
    return health.filter(F.col("active_flag") == 1).select(
        "metric_month",
        "account_id",
        "account_name",
        "region",
        "segment",
        "acquisition_channel",
        F.col("arr_usd").cast("double").alias("arr_usd"),
        F.col("utilization_pct").cast("double").alias("utilization_pct"),
        F.col("feature_adoption_pct").cast("double").alias("feature_adoption_pct"),
        "support_tickets",
        F.col("csat_score").cast("double").alias("csat_score"),
        "renewal_due_in_days",
        risk_score(cfg).cast("double").alias("risk_score"),
        *count_columns(health),
    )


def at_risk_accounts(health: DataFrame, cfg: Thresholds = DEFAULT, latest: Column | None = None) -> DataFrame:
    """Every active account of the latest fact month with its risk score, riskiest first.

    The latest month is a scalar subquery (a global max, partially aggregated
    per task), so nothing is collected to the Spark driver.  Callers that
    build the fact on the fly pass ``facts.latest_fact_month`` instead, which
    answers from two panel columns rather than a second pass over the fact.
    """
    if latest is None:
        latest = health.agg(F.max("metric_month")).scalar()
    return spread_sort(
        at_risk_rows(health, latest, cfg),
        F.col("risk_score").desc_nulls_last(),
        F.col("arr_usd").desc_nulls_last(),
        F.col("account_id").asc_nulls_last(),
    )


def risk_score_drivers(health: DataFrame, latest: Column, cfg: Thresholds = DEFAULT) -> DataFrame:
    """The parts of each at-risk account's score, which weighs most, and how far adoption lies behind the segment.

    The segment's mean adoption is that of its scorecard: all rows of the
    month count.  It is one row per segment, however many accounts.
    """
    month = health.filter(F.col("metric_month") == latest)
    adoption = month.groupBy(F.col("segment").alias("_segment")).agg(*_engagement_sums(month)).select(
        "_segment", round_ratio_decimal(F.col("_adopt_sum"), F.col("_adopt_n"), 4, num_scale=4).alias("_mean")
    )
    parts = risk_points(cfg)
    largest = F.greatest(*[F.col(p) for p in parts])  # passes nulls over
    driver = F.coalesce(*[F.when((F.col(p) == largest) & (largest > 0), F.lit(p)) for p in parts])
    scored = first_copies(month).filter("active_flag = 1").select(
        "account_id", "segment", "feature_adoption_pct", risk_score(cfg).alias("risk_score"), *[c.alias(p) for p, c in parts.items()]
    )
    return scored.join(adoption, F.col("segment").eqNullSafe(F.col("_segment")), "left").select(
        "account_id",
        F.col("risk_score").cast("double").alias("risk_score"),
        *[F.col(p).cast("double").alias(p) for p in parts],
        driver.alias("main_driver"),
        (F.col("_mean") - F.col("feature_adoption_pct")).cast("double").alias("adoption_gap_pct"),
    )
