"""Incremental maintenance of the stored fact and marts.

``upsert_batches`` merges arriving panel and invoice batches into a keyed
fact (a re-sent panel row replaces its account-month, a re-sent invoice its
invoice id).  ``refresh_with_late_rows`` adds late panel, invoice and spend
rows to a full build in the warehouse store, as a new version whose fact,
marts and exports are what a full rebuild would give.

An upsert recomputes only the accounts a batch touches: an account's
previous-row values depend on its own rows alone.  A refresh writes a whole new
fact anyway, so it derives all of it from the panel columns of the old one,
which moves far less than joining and copying its wide rows.  Month-keyed marts
are recomputed only for the months whose fact rows changed.
Every step writes a new ``TableStore`` version; a stopped run restarts from
the last committed batch without losing or repeating one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recurwise.config import DEFAULT, Thresholds
from recurwise.functions.copies import ORDINAL, by_key, may_hold_large_groups
from recurwise.functions.months import is_valid_month
from recurwise.functions.rounding import round_ratio
from recurwise.operators import facts, marts
from recurwise.plans.pipeline import (
    BUILD_TABLE,
    FACT_SCHEMA,
    FACT_TABLE,
    INVOICE_SUMS,
    QUARANTINE_TABLES,
    SPEND_SUMS,
    Progress,
    publish,
    store_fact,
    store_once,
    stored_counts,
    stored_fact,
)
from recurwise.plans.warehouse import STORED_TABLES
from recurwise.sources.loaders import load_accounts, load_invoices, load_marketing_spend, load_monthly_metrics
from recurwise.sources.schemas import INVOICES, MONTHLY_METRICS
from recurwise.sources.store import TableStore

PANEL_KEY = ["metric_month", "account_id"]
PANEL_COLS = [f.name for f in MONTHLY_METRICS.fields]
TOUCHED = T.StructType([T.StructField("account_id", T.StringType())])


def _version(i: int) -> str:
    return f"{i:08d}"


def _last_done(store: TableStore, table: str) -> int:
    done = [int(v) for v, _ in store.committed_paths(table)]
    return max(done) if done else -1


# ---------------------------------------------------------------- keyed upsert


KEYED_PANEL, KEYED_INVOICES, KEYED_TOUCHED, KEYED_FACT = "upsert_panel", "upsert_invoices", "upsert_touched", "upsert_fact"


def _arrived(store: TableStore, table: str, schema: T.StructType, step: int) -> DataFrame:
    """What batches up to ``step`` added to ``table``, with the batch in ``_version``."""
    return store.read_all(table, schema, [_version(i) for i in range(step + 1)])


def _newest(keys: list[str]) -> Column:
    """The last batch that brought a row with these keys."""
    return F.max("_version").over(Window.partitionBy(*keys))


def upsert_batch(
    store: TableStore,
    accounts: DataFrame,
    step: int,
    panel_batch: DataFrame,
    invoice_batch: DataFrame,
) -> None:
    """Merge batch ``step`` into the keyed panel, invoices and fact stored by the batches before it.

    Only what is new gets written: the batch's rows, the accounts they touch and
    the fact rows of these accounts, which replace the ones stored before.
    """
    v = _version(step)
    p_new = panel_batch.select(*PANEL_COLS).filter(is_valid_month("metric_month") & F.col("account_id").isNotNull())
    store.write(KEYED_PANEL, v, p_new.dropDuplicates(PANEL_KEY))
    store.write(KEYED_INVOICES, v, invoice_batch.select(*INVOICES.names).dropDuplicates(["invoice_id"]))

    invoices = _arrived(store, KEYED_INVOICES, INVOICES, step).withColumn("_newest", _newest(["invoice_id"]))
    # Accounts of the new invoices, and of those that they replace.
    billed = invoices.filter(F.col("_newest") == v).select("account_id")
    touched = store.read(KEYED_PANEL, v, MONTHLY_METRICS).select("account_id").unionByName(billed)
    store.write(KEYED_TOUCHED, v, touched.filter(F.col("account_id").isNotNull()).distinct())

    panel = _arrived(store, KEYED_PANEL, MONTHLY_METRICS, step).withColumn("_newest", _newest(["account_id", "metric_month"]))
    panel = panel.filter("_version = _newest").select(*PANEL_COLS, F.lit(1).alias("_n"))
    known = accounts.join(store.read(KEYED_TOUCHED, v, TOUCHED), "account_id", "left_semi")
    fact = facts.health_of_counted(known, panel, invoices.filter("_version = _newest"))
    store.write(KEYED_FACT, v, fact.select(*[F.col(f.name).cast(f.dataType) for f in FACT_SCHEMA.fields]))


def upsert_batches(
    store: TableStore, accounts: DataFrame, batches: Iterable[tuple[DataFrame, DataFrame]]
) -> DataFrame:
    """Apply every batch not yet committed, in order; return the stored fact with published types."""
    done = _last_done(store, KEYED_FACT)
    last = done
    for i, (panel_batch, invoice_batch) in enumerate(batches):
        if i <= done:
            continue
        upsert_batch(store, accounts, i, panel_batch, invoice_batch)
        last = i
    return facts.present_health(keyed_fact(store, last))


def keyed_fact(store: TableStore, step: int) -> DataFrame:
    """The fact after batch ``step``: of every account the rows stored by the last batch that touched it."""
    touched = _arrived(store, KEYED_TOUCHED, TOUCHED, step).groupBy("account_id").agg(F.max("_version").alias("_version"))
    rows = _arrived(store, KEYED_FACT, FACT_SCHEMA, step)
    return rows.join(touched, ["account_id", "_version"], "left_semi").select(*FACT_SCHEMA.names)


# ---------------------------------------------------------------- late rows

MONTH_MARTS = {"mart_revenue_bridge", "mart_region_scorecard", "mart_segment_performance", "mart_renewal_pipeline"}


def _sum_partials(df: DataFrame, keys: list[str]) -> DataFrame:
    vals = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in vals])


def _rescore(scorecard: DataFrame, dim: str, ratio: str) -> DataFrame:
    """Recompute the month-over-month ratio over a merged scorecard (months x groups rows)."""
    w = Window.partitionBy(dim).orderBy("metric_month")
    arr = F.col("arr_usd").cast("decimal(38,2)")
    prev = F.lag(arr).over(w)
    return scorecard.withColumn(ratio, round_ratio(arr, prev, 4, num_scale=2, den_scale=2))


def _panel_with_late_rows(fact: DataFrame, late: DataFrame) -> DataFrame:
    """Panel rows behind ``fact``, with their copy ordinal, and late ones, which have none yet."""
    late = late.select(*facts.PANEL_COLUMNS, F.lit(None).cast("bigint").alias(ORDINAL))
    return fact.select(*facts.PANEL_COLUMNS, ORDINAL).unionByName(late)


def _changed_months(before: DataFrame, now: DataFrame) -> DataFrame:
    """Months whose fact rows differ.

    Compared by number of rows and two sums of 64-bit row hashes, so that no row is moved.  A hash passes
    nulls over, so each value comes with its place.
    """
    rows = before.withColumn("_sign", F.lit(-1)).unionByName(now.withColumn("_sign", F.lit(1)))
    values = [x for i, c in enumerate(now.columns) for x in (F.lit(i), F.col(c))]
    hashes = [F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)") for seed in (1, 2)]
    differences = [F.sum(F.col("_sign")), *[F.sum(F.when(F.col("_sign") > 0, h).otherwise(-h)) for h in hashes]]
    sums = rows.groupBy("metric_month").agg(*[d.alias(f"_d{i}") for i, d in enumerate(differences)])
    return sums.filter("_d0 != 0 or _d1 != 0 or _d2 != 0").select("metric_month")


def refresh_with_late_rows(
    store: TableStore,
    version: str,
    accounts: DataFrame,
    panel_rows: DataFrame,
    invoice_rows: DataFrame,
    spend_rows: DataFrame,
    previous: str | None = None,
    cfg: Thresholds = DEFAULT,
    progress: Progress | None = None,
) -> DataFrame:
    """Add late rows (of any months) to the build ``previous``, by default the latest finished one, as ``version``.

    Every row counts, repeats included, exactly as in a full build with the
    same ``accounts`` and thresholds.  A stopped refresh goes on where it
    stopped; once it is finished, the same version adds nothing again.
    Returns one row per stored table with its row count.
    """
    if store.lookup(BUILD_TABLE, version) is not None:
        return stored_counts(store, version)
    if previous is None:
        latest = store.lookup(BUILD_TABLE)
        if latest is None:
            raise LookupError("late rows need a finished build to be added to")
        previous = latest.version

    def write(table: str, rows: DataFrame) -> None:
        store_once(store, table, version, lambda: store.write(table, version, rows), progress)

    known = load_accounts(accounts)
    panel, invoices, spend = load_monthly_metrics(panel_rows), load_invoices(invoice_rows), load_marketing_spend(spend_rows)
    write(QUARANTINE_TABLES["raw_accounts"], known.quarantine)
    for source, late in [("raw_monthly_lifecycle_metrics", panel), ("raw_invoices", invoices), ("raw_marketing_spend", spend)]:
        table = QUARANTINE_TABLES[source]
        write(table, store.read(table, previous).unionByName(late.quarantine))

    invoice_sums = facts.invoice_monthly_exact(invoices.accepted)
    for table, late, keys in [
        (INVOICE_SUMS, invoice_sums, ["account_id", "invoice_month"]),
        (SPEND_SUMS, marts.marketing_rollup_exact(spend.accepted), ["spend_month", "region", "channel"]),
    ]:
        write(table, _sum_partials(store.read(table, previous).unionByName(late), keys))

    before = stored_fact(store, previous)

    def write_fact() -> None:
        rows = _panel_with_late_rows(before, panel.accepted)
        # The last ordinal tells how many copies there were, also where an account listed twice doubled the fact's rows.
        copies = F.coalesce(F.max(ORDINAL) + 1, F.lit(0)) + F.count_if(F.col(ORDINAL).isNull())
        counted = by_key(rows, "account_id").groupBy(*facts.PANEL_COLUMNS).agg(copies.alias("_n"))
        fact = facts.health_of_counted(known.accepted, counted, None, invoice_sums=store.read(INVOICE_SUMS, version))
        store_fact(store, version, fact, may_hold_large_groups(rows, "account_id", "metric_month"))

    store_once(store, FACT_TABLE, version, write_fact, progress)
    fact = stored_fact(store, version)
    # One value per calendar month: a bounded list, used as a filter.
    changed_months = [r[0] for r in _changed_months(before, fact).collect()]
    spend_sums = store.read(SPEND_SUMS, version)
    for table, attr in STORED_TABLES.items():
        if table in MONTH_MARTS:
            fresh = _mart(attr, fact.filter(F.col("metric_month").isin(changed_months)), known.accepted, spend_sums, cfg)
            rows = store.read(table, previous).filter(~F.col("metric_month").isin(changed_months)).unionByName(fresh)
            if table == "mart_region_scorecard":
                rows = _rescore(rows, "region", "arr_retention_ratio")
            if table == "mart_segment_performance":
                rows = _rescore(rows, "segment", "net_revenue_retention_proxy")
            write(table, rows)
        elif table != FACT_TABLE:
            write(table, _mart(attr, fact, known.accepted, spend_sums, cfg))
    return publish(store, version, cfg, progress)


def _mart(attr: str, fact: DataFrame, accounts: DataFrame, spend_exact: DataFrame, cfg: Thresholds) -> DataFrame:
    if attr == "channel_efficiency":
        return _channel_efficiency_from_rollup(accounts, fact, spend_exact, cfg)
    fn = getattr(marts, attr)
    return fn(fact) if attr in ("cohort_retention", "revenue_bridge") else fn(fact, cfg)


def _channel_efficiency_from_rollup(accounts: DataFrame, fact: DataFrame, rollup: DataFrame, cfg: Thresholds) -> DataFrame:
    """Channel efficiency from stored spend partial sums instead of raw spend lines."""
    keys = ["cohort_month", "region", "acquisition_channel"]
    roll = rollup.withColumnRenamed("spend_month", "cohort_month").withColumnRenamed("channel", "acquisition_channel")
    j = roll.join(marts.channel_acquisition_exact(accounts), keys, "left").join(
        marts.channel_activation(fact, cfg), keys, "left"
    )
    new = F.coalesce(F.col("new_accounts"), F.lit(0)).cast("bigint")
    return (
        j.select(
            *keys,
            F.round("spend_usd", 2).cast("double").alias("spend_usd"),
            F.col("leads_generated").cast("bigint").alias("leads_generated"),
            F.col("sql_generated").cast("bigint").alias("sql_generated"),
            new.alias("new_accounts"),
            F.coalesce(F.col("activated_accounts"), F.lit(0)).cast("bigint").alias("activated_accounts"),
            F.coalesce(round_ratio(F.col("_arr_sum"), F.col("_arr_n"), 2, num_scale=2), F.lit(0.0)).alias(
                "avg_first_year_arr_usd"
            ),
            round_ratio(F.col("spend_usd"), new, 2, num_scale=2).alias("cac_proxy_usd"),
            round_ratio(F.coalesce(F.col("activated_accounts"), F.lit(0)), new, 4).alias("ninety_day_activation_pct"),
        )
        .orderBy(*keys)
    )
