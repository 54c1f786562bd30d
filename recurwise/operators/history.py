"""The dashboard snapshot of every month, each as it was known at that month's end.

A month's scorecards and buckets don't change with later months, but cohort
sizes and activations do: accounts and activations first seen later don't
count yet.  Those two are kept by the month in which they were first seen and
added up per snapshot.  Everything after the first aggregation is a few rows
per calendar month, region, segment and channel, however many accounts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurwise.config import DEFAULT, Thresholds
from recurwise.functions.copies import COPIES, expand
from recurwise.functions.months import date_month_index, month_index, month_of
from recurwise.functions.rounding import round_ratio
from recurwise.operators import marts, reports

SNAPSHOT = "snapshot_month"
KPIS = (
    "regions_tracked", "segments_tracked", "active_accounts", "current_arr_usd", "renewal_exposure_usd",
    "latest_new_arr_usd", "latest_churn_arr_usd",
)
# Section -> columns that name a row's subject, and the column of its value.
LISTS = {
    "region_watchlist": (("region",), "renewal_exposure_usd"),
    "segment_watchlist": (("segment",), "renewal_exposure_usd"),
    "cohort_retention_focus": (("cohort_month",), "retention_pct"),
    "channel_efficiency": (("cohort_month", "region", "acquisition_channel"), "ninety_day_activation_pct"),
    "renewal_pipeline_focus": (("region", "segment", "renewal_window"), "arr_due_usd"),
    "risk_queue": (("account_id",), "risk_score"),
}


def _first_rows(rows: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each snapshot month with their place."""
    place = F.row_number().over(Window.partitionBy(SNAPSHOT).orderBy(*order))
    return rows.withColumn("_place", place).filter(F.col("_place") <= n)


def _listed(name: str, rows: DataFrame, order: list[Column], n: int) -> DataFrame:
    """One row per snapshot month with its first ``n`` rows, all columns, as an array in their order."""
    columns = [c for c in rows.columns if c != SNAPSHOT]
    packed = F.array_sort(F.collect_list(F.struct("_place", F.struct(*columns).alias("row"))))
    return _first_rows(rows, order, n).groupBy(SNAPSHOT).agg(F.transform(packed, lambda x: x["row"]).alias(name))


def _from_month_on(rows: DataFrame, since: str, months: DataFrame) -> DataFrame:
    """Each row once for every snapshot month from ``since`` on."""
    last = months.agg(F.max(month_index(SNAPSHOT))).scalar()
    index = F.explode(F.sequence(month_index(since), last))
    later = rows.filter(month_index(since) <= last).select("*", index.alias("_i"))
    name = F.format_string("%04d-%02d", F.floor((F.col("_i") - 1) / 12), F.pmod(F.col("_i") - 1, F.lit(12)) + 1)
    return later.withColumn(SNAPSHOT, name).drop("_i").join(months, SNAPSHOT, "left_semi")


def _groups_seen(scorecard: DataFrame, group: str, name: str) -> DataFrame:
    """Number of groups seen up to each month."""
    first = F.min("metric_month").over(Window.partitionBy(group))
    new = scorecard.select("metric_month", (F.col(group).isNotNull() & (F.col("metric_month") == first)).cast("long").alias("_new"))
    so_far = F.sum("_n").over(Window.orderBy("metric_month"))  # one row per month
    return new.groupBy("metric_month").agg(F.sum("_new").alias("_n")).select(F.col("metric_month").alias(SNAPSHOT), so_far.alias(name))


def _summaries(region: DataFrame, segment: DataFrame, bridge: DataFrame) -> DataFrame:
    money = lambda c: F.sum(F.col(c).cast("decimal(38,2)")).cast("double")
    totals = region.groupBy(F.col("metric_month").alias(SNAPSHOT)).agg(
        F.sum("active_accounts").alias("active_accounts"),
        money("arr_usd").alias("current_arr_usd"),
        money("renewal_exposure_usd").alias("renewal_exposure_usd"),
    )
    moves = bridge.select(
        F.col("metric_month").alias(SNAPSHOT), F.col("new_arr_usd").alias("latest_new_arr_usd"), F.col("churn_arr_usd").alias("latest_churn_arr_usd")
    )
    parts = [totals, moves, _groups_seen(region, "region", "regions_tracked"), _groups_seen(segment, "segment", "segments_tracked")]
    return reduce(lambda a, b: a.join(b, SNAPSHOT, "left"), parts).select(SNAPSHOT, F.struct(*KPIS).alias("summary"))


def _cohorts_as_known(health: DataFrame, months: DataFrame) -> DataFrame:
    """Cohort retention at the longest highlighted offset of each snapshot, by the accounts seen until then."""
    dated = health.filter("signup_date is not null").withColumn("cohort_month", month_of("signup_date"))
    first_seen = dated.groupBy("account_id", "cohort_month").agg(F.min("metric_month").alias("_first"))
    sizes = _from_month_on(first_seen.groupBy("cohort_month", "_first").agg(F.count(F.lit(1)).alias("_n")), "_first", months)
    sizes = sizes.groupBy(SNAPSHOT, "cohort_month").agg(F.sum("_n").alias("cohort_size"))
    retained = marts.cohort_retention(dated).filter(F.col("months_since_signup").isin(*reports.FOCUS_OFFSETS)).drop("cohort_size", "retention_pct")
    known = _from_month_on(retained, "metric_month", months).withColumn("_longest", F.max("months_since_signup").over(Window.partitionBy(SNAPSHOT)))
    return known.filter(F.col("months_since_signup") == F.col("_longest")).join(sizes, [SNAPSHOT, "cohort_month"]).select(
        SNAPSHOT, "cohort_month", "metric_month", "months_since_signup", "cohort_size", "retained_accounts",
        round_ratio(F.col("retained_accounts"), F.col("cohort_size"), 4).alias("retention_pct"),
    )


def _channels_as_known(accounts: DataFrame, health: DataFrame, spend: DataFrame, months: DataFrame, cfg: Thresholds) -> DataFrame:
    """Acquisition groups with enough signups, by the spend and the activations seen until each snapshot."""
    keys = ["cohort_month", "region", "acquisition_channel"]
    early = month_index("metric_month") - date_month_index("signup_date") <= cfg.activation_max_offset
    reached = (F.col("active_flag") == 1) & (F.col("utilization_pct") >= F.lit(cfg.activation_utilization))
    first = health.filter(early & reached).groupBy("account_id", month_of("signup_date").alias("cohort_month"), "region", "acquisition_channel").agg(
        F.min("metric_month").alias("_first")
    )
    activated = _from_month_on(first.groupBy(*keys, "_first").agg(F.count(F.lit(1)).alias("_n")), "_first", months)
    activated = activated.groupBy(SNAPSHOT, *keys).agg(F.sum("_n").alias("_activated"))
    groups = marts.channel_efficiency(accounts, health, spend, cfg)
    tier = F.when(F.col("new_accounts") >= 2, 2).when(F.col("new_accounts") > 0, 1)
    known = _from_month_on(groups.filter("new_accounts > 0"), "cohort_month", months).withColumn("_tier", tier)
    best = known.withColumn("_best", F.max("_tier").over(Window.partitionBy(SNAPSHOT))).filter("_tier = _best").drop("_tier", "_best")
    so_far = F.coalesce("_activated", F.lit(0)).cast("bigint")
    return best.join(activated, [SNAPSHOT, *keys], "left").select(
        SNAPSHOT,
        *[so_far.alias(c) if c == "activated_accounts" else round_ratio(so_far, F.col("new_accounts"), 4).alias(c) if c == "ninety_day_activation_pct" else c for c in groups.columns],
    )


def _riskiest(health: DataFrame, n: int, cfg: Thresholds) -> DataFrame:
    """The ``n`` highest-risk rows of each month; only so many copies of a row are written out."""
    counted = marts.scored_accounts(health, cfg).withColumn(SNAPSHOT, F.col("metric_month"))
    first = _first_rows(counted, reports.risk_order(), n).drop("_place")
    return expand(first.withColumn(COPIES, F.least(COPIES, F.lit(n))) if COPIES in first.columns else first).drop("_copy_no")


def monthly_snapshots(accounts: DataFrame, health: DataFrame, spend: DataFrame, cfg: Thresholds = DEFAULT) -> DataFrame:
    """One row per month: its KPIs and its six ranked lists with all their columns.

    ``health`` should be stored or checkpointed, as several aggregates read it.
    """
    region, segment = marts.region_scorecard(health, cfg), marts.segment_performance(health, cfg)
    months = health.select(F.col("metric_month").alias(SNAPSHOT)).distinct()
    monthly = lambda mart: mart.withColumn(SNAPSHOT, F.col("metric_month"))
    lists = {
        "region_watchlist": (monthly(region), reports.watch_order("region"), 6),
        "segment_watchlist": (monthly(segment), reports.watch_order("segment"), 6),
        "cohort_retention_focus": (_cohorts_as_known(health, months), reports.cohort_order(), 5),
        "channel_efficiency": (_channels_as_known(accounts, health, spend, months, cfg), reports.channel_order(), 8),
        "renewal_pipeline_focus": (monthly(marts.renewal_buckets(health, cfg)), reports.renewal_order(), 10),
        "risk_queue": (_riskiest(health, 10, cfg), reports.risk_order(), 10),
    }
    parts = [_summaries(region, segment, marts.revenue_bridge(health))] + [_listed(name, *spec) for name, spec in lists.items()]
    return reduce(lambda a, b: a.join(b, SNAPSHOT, "left"), parts)


def _entry(subject: tuple[str, ...], value: str) -> Callable[[Column], Column]:
    """From a list's row to its subject, parts joined with nulls as empty text, and its value."""
    return lambda row: F.struct(
        F.concat_ws(" / ", *[F.coalesce(row[c], F.lit("")) for c in subject]).alias("subject"), row[value].cast("double").alias("value")
    )


def snapshot_history(snapshots: DataFrame) -> DataFrame:
    """Stored snapshots as rows: every figure and list entry of a month beside its place one month earlier."""
    parts = [
        snapshots.select(SNAPSHOT, F.lit("summary").alias("section"), F.posexplode(F.array(
            *[F.struct(F.lit(k).alias("subject"), F.col(f"summary.{k}").cast("double").alias("value")) for k in KPIS]
        )).alias("_at", "_row"))
    ]
    for section, (subject, value) in LISTS.items():
        parts.append(
            snapshots.select(SNAPSHOT, F.lit(section).alias("section"), F.posexplode(F.transform(section, _entry(subject, value))).alias("_at", "_row"))
        )
    rows = reduce(DataFrame.unionByName, parts).select(SNAPSHOT, "section", (F.col("_at") + 1).alias("position"), "_row.*")
    before = rows.groupBy((month_index(SNAPSHOT) + 1).alias("_next"), "section", "subject").agg(F.min("position").alias("previous_position"))
    joined = rows.withColumn("_next", month_index(SNAPSHOT)).join(before, ["_next", "section", "subject"], "left")
    return joined.select(SNAPSHOT, "section", "position", "subject", "value", "previous_position").orderBy(SNAPSHOT, "section", "position")
