"""Jobs whose results are stored and kept up as months arrive: snapshots, summaries, labels and the repaired panel.

Each function of ``(spark, source_dir)`` starts a store of its own for the
files it finds; pass ``store`` to go on with an existing one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurwise.config import DEFAULT, Thresholds
from recurwise.operators import engagement, facts, history, labels, repair
from recurwise.plans.pipeline import _source_paths, input_fingerprint, warehouse_store
from recurwise.sources.loaders import Sources, read_sources
from recurwise.sources.store import TableStore, shared_dir

SNAPSHOTS = "dashboard_snapshots"
SUMMARIES = "monthly_account_sketches"


def _store_for(spark: SparkSession, source_dir: str, name: str) -> TableStore:
    return warehouse_store(spark, f"{name}-{input_fingerprint(spark, list(_source_paths(source_dir).values()))}")


def _stored(store: TableStore, table: str, schema) -> DataFrame:
    return store.read_all(table, schema, [v for v, _ in store.committed_paths(table)])


# ---------------------------------------------------------------- snapshots


def keep_snapshots(sources: Sources, store: TableStore, cfg: Thresholds = DEFAULT) -> DataFrame:
    """Stores the snapshot of every month that has none yet; returns all stored ones.

    A stored month stays as it was published, whatever rows arrive later.
    """
    shared_dir(store.spark)
    panel = facts.panel_by_account(sources.metrics)
    health = facts.counted_health(sources.accounts, panel, None, with_invoices=False).checkpoint()
    found = history.monthly_snapshots(sources.accounts, health, sources.spend, cfg)
    known = _stored(store, SNAPSHOTS, found.schema)
    new = found.join(known.select(history.SNAPSHOT), history.SNAPSHOT, "left_anti")
    if not health.join(known, F.col("metric_month") == F.col(history.SNAPSHOT), "left_anti").isEmpty():
        store.write(SNAPSHOTS, uuid.uuid4().hex, new)
    return _stored(store, SNAPSHOTS, found.schema).drop("_version")


def snapshot_history(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Every month's dashboard figures and lists, with each entry's place one month earlier."""
    store = store or _store_for(spark, source_dir, "snapshots")
    return history.snapshot_history(keep_snapshots(read_sources(spark, source_dir), store))


# ---------------------------------------------------------------- distinct accounts over any period


def keep_account_summaries(sources: Sources, store: TableStore, since: str | None = None) -> DataFrame:
    """Stores one summary of active accounts per month and region; returns the latest of every month.

    With ``since``, only panel rows from that month on are read, so a new
    month costs as much as its own rows.  A month summed up again replaces
    its earlier summary.
    """
    metrics = sources.metrics if since is None else sources.metrics.filter(F.col("metric_month") >= since)
    panel = facts.valid_panel(metrics).select("account_id", "metric_month", "active_flag")
    rows = panel.join(sources.accounts.select("account_id", "region"), "account_id")
    found = engagement.monthly_account_sketches(rows)
    version = f"{len(store.committed_paths(SUMMARIES)):09d}"
    store.write(SUMMARIES, version, found)
    return account_summaries(store, found.schema)


def account_summaries(store: TableStore, schema=f"{engagement.SUMMARY_COLUMNS[0]} string, region string, accounts_sketch binary") -> DataFrame:
    """The stored summaries, each month's latest."""
    every = _stored(store, SUMMARIES, schema)
    latest = every.groupBy("metric_month").agg(F.max("_version").alias("_version"))
    return every.join(latest, ["metric_month", "_version"]).select(*engagement.SUMMARY_COLUMNS)


def period_active_accounts(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Estimated distinct active accounts per quarter, year and region, from stored monthly summaries."""
    store = store or _store_for(spark, source_dir, "summaries")
    return engagement.period_active_accounts(keep_account_summaries(read_sources(spark, source_dir), store))


# ---------------------------------------------------------------- conformed labels and the repaired panel


def conform_source_labels(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Stores accounts and marketing spend with one label per spelling group; returns the label of every spelling."""
    store = store or _store_for(spark, source_dir, "labels")
    return conform_labels(read_sources(spark, source_dir), store, uuid.uuid4().hex)


def conform_labels(sources: Sources, store: TableStore, version: str) -> DataFrame:
    """The same for tables at hand: ``source_labels``, ``raw_accounts`` and ``raw_marketing_spend`` are stored at ``version``."""
    store.write("source_labels", version, labels.source_labels(sources.accounts, sources.spend))
    mapping = store.read("source_labels", version)
    store.write("raw_accounts", version, labels.conform(sources.accounts, labels.ACCOUNT_LABELS, mapping))
    store.write("raw_marketing_spend", version, labels.conform(sources.spend, labels.SPEND_LABELS, mapping))
    return mapping


def repair_monthly_panel(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Stores the repaired panel, and apart from it the rows whose month can't be read; returns the repaired panel."""
    store = store or _store_for(spark, source_dir, "repairs")
    metrics, version = read_sources(spark, source_dir).metrics, uuid.uuid4().hex
    store.write("unreadable_panel_rows", version, repair.unreadable_rows(metrics))
    store.write("raw_monthly_lifecycle_metrics", version, repair.repair_monthly_panel(metrics))
    return store.read("raw_monthly_lifecycle_metrics", version)
