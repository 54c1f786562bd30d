"""The full warehouse build: sources -> validated inputs -> fact -> marts -> views and exports.

Every output is a ``TableStore`` version keyed by the build version (a
fingerprint of the input files unless the caller names one).  Each step first
asks the commit log whether its output already exists at this version, so a
build stopped at any point resumes where it stopped when started again on the
same input; outputs are complete or absent, never partial, and nothing is
deleted.  The fact is written once and read back, which cuts the lineage of
every mart to one scan of the stored fact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recurwise.config import DEFAULT, Thresholds
from recurwise.functions.copies import ALONE, ORDINAL, expand, may_hold_large_groups
from recurwise.functions.ordering import spread_sort
from recurwise.operators import facts, marts, reports
from recurwise.plans.warehouse import MART_EXPORTS, STORED_TABLES, Warehouse
from recurwise.sources import exports
from recurwise.sources.loaders import (
    Sources,
    load_accounts,
    load_invoices,
    load_marketing_spend,
    load_monthly_metrics,
    read_raw,
)
from recurwise.sources.schemas import SOURCE_TABLES
from recurwise.sources.store import TableStore, shared_dir

Progress = Callable[[str], None]

QUARANTINE_TABLES = {t: f"quarantine_{t}" for t in SOURCE_TABLES}
SNAPSHOT_TABLE = "dashboard_snapshot_json"
BUILD_TABLE = "finished_build"  # Spark would skip a log folder that begins with an underscore
FACT_TABLE = "vw_account_monthly_health"
# Sums that late rows are added to, so that a refresh doesn't read the sources again.
INVOICE_SUMS, SPEND_SUMS = "sums_invoice_months", "sums_spend_months"

MART_ORDER: dict[str, list[str]] = {
    "mart_cohort_retention": ["cohort_month", "months_since_signup"],
    "mart_revenue_bridge": ["metric_month"],
    "mart_region_scorecard": ["metric_month", "region"],
    "mart_channel_efficiency": ["cohort_month", "region", "acquisition_channel"],
    "mart_segment_performance": ["metric_month", "segment"],
    "mart_renewal_pipeline": ["metric_month", "region", "segment", "renewal_window"],
}


def warehouse_store(spark: SparkSession, name: str = "warehouse") -> TableStore:
    """The store under the cluster's shared folder."""
    return TableStore(spark, f"{shared_dir(spark)}/recurwise/{name}")


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Version id of a build: a hash of the input files' names, sizes and modification times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha256()
    for p in sorted(paths):
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        found, files = [], fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            found.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}\n")
        h.update("".join(sorted(found)).encode())
    return h.hexdigest()[:16]


def build_version(fingerprint: str, cfg: Thresholds) -> str:
    """Version id of a build: its input and its thresholds, so that a change of either builds anew."""
    return fingerprint if cfg == DEFAULT else f"{fingerprint}-{hashlib.sha256(repr(cfg).encode()).hexdigest()[:8]}"


def unfinished_version(store: TableStore, version: str) -> str:
    """``version`` itself, or with the next free number once builds of it are finished.

    A stopped build is taken up again; a finished one is built anew, which also
    makes it the latest when other input was built in between.
    """
    finished = {v for v, _ in store.committed_paths(BUILD_TABLE)}
    names = chain([version], (f"{version}-r{n}" for n in count(2)))
    return next(v for v in names if v not in finished)


def _source_paths(source_dir: str) -> dict[str, str]:
    return {t: f"{source_dir.rstrip('/')}/{t}.parquet" for t in SOURCE_TABLES}


def _fact_schema() -> T.StructType:
    """Stored fact schema (exact types)."""
    from recurwise.sources.schemas import ACCOUNTS, MONTHLY_METRICS

    f = {x.name: x.dataType for x in list(ACCOUNTS.fields) + list(MONTHLY_METRICS.fields)}
    f.update(
        utilization_pct=T.DecimalType(38, 4),
        invoiced_amount_usd=T.DecimalType(28, 2),
        avg_discount_pct=T.DoubleType(),
        avg_days_to_pay=T.DoubleType(),
        prior_arr_usd=T.DecimalType(18, 2),
        prior_active_seats=T.LongType(),
    )
    f |= {ORDINAL: T.LongType(), ALONE: T.BooleanType()}
    return T.StructType([T.StructField(c, f[c]) for c in [c for c, _ in facts.HEALTH_COLUMNS] + [ORDINAL, ALONE]])


FACT_SCHEMA = _fact_schema()


def stored_fact(store: TableStore, version: str | None = None) -> DataFrame:
    """The stored exact-typed fact, read with its schema (no partition type inference)."""
    return store.read(FACT_TABLE, version, schema=FACT_SCHEMA).select(
        *[f.name for f in FACT_SCHEMA.fields]
    )


def store_fact(store: TableStore, version: str, counted: DataFrame, large_groups: bool) -> None:
    """Store the fact with a row per panel row, each account's rows together as they were derived.

    Its wide rows are only moved to spread large groups of copies over tasks.
    """
    rows = expand(counted, gather=["account_id"]) if large_groups else expand(counted, in_place=True)
    store.write(FACT_TABLE, version, rows.select(*[F.col(f.name).cast(f.dataType) for f in FACT_SCHEMA.fields]))


def store_once(store: TableStore, table: str, version: str, make: Callable[[], None], progress: Progress | None) -> None:
    if store.lookup(table, version) is None:
        make()
    if progress is not None:
        progress(table)


def build_from_sources(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    store: TableStore,
    version: str,
    cfg: Thresholds = DEFAULT,
    progress: Progress | None = None,
) -> DataFrame:
    """Build (or finish building) every output of ``version`` from raw source frames.

    ``progress`` is called with each output's name once it is committed.
    Returns one row per stored table with its row count.
    """
    loads = {
        "raw_accounts": load_accounts(raw["raw_accounts"]),
        "raw_monthly_lifecycle_metrics": load_monthly_metrics(raw["raw_monthly_lifecycle_metrics"]),
        "raw_invoices": load_invoices(raw["raw_invoices"]),
        "raw_marketing_spend": load_marketing_spend(raw["raw_marketing_spend"]),
    }
    for t, q in QUARANTINE_TABLES.items():
        store_once(store, q, version, lambda t=t, q=q: store.write(q, version, loads[t].quarantine), progress)

    sources = Sources(
        accounts=loads["raw_accounts"].accepted,
        metrics=loads["raw_monthly_lifecycle_metrics"].accepted,
        invoices=loads["raw_invoices"].accepted,
        spend=loads["raw_marketing_spend"].accepted,
    )

    def write_fact() -> None:
        panel = facts.panel_by_account(sources.metrics)
        counted = facts.counted_health(sources.accounts, panel, None, invoice_sums=store.read(INVOICE_SUMS, version))
        store_fact(store, version, counted, may_hold_large_groups(sources.metrics, "account_id", "metric_month"))

    for name, sums in [(INVOICE_SUMS, facts.invoice_monthly_exact(sources.invoices)), (SPEND_SUMS, marts.marketing_rollup_exact(sources.spend))]:
        store_once(store, name, version, lambda name=name, sums=sums: store.write(name, version, sums), progress)
    store_once(store, FACT_TABLE, version, write_fact, progress)

    wh = Warehouse(sources, cfg, fact=stored_fact(store, version))
    for table in STORED_TABLES:
        if table == FACT_TABLE:
            continue
        store_once(store, table, version, lambda table=table: store.write(table, version, wh.stored(table)), progress)

    return publish(store, version, cfg, progress)


def publish(store: TableStore, version: str, cfg: Thresholds = DEFAULT, progress: Progress | None = None) -> DataFrame:
    """CSV files, dashboard document and SQL views of the fact and marts stored at ``version``, which is then finished.

    Returns one row per stored table with its row count.
    """
    spark = store.spark
    stored = {t: store.read(t, version) for t in STORED_TABLES if t != FACT_TABLE}
    for t in MART_EXPORTS:
        name = f"export_{t}_csv"
        if t in MART_ORDER:
            df = stored[t].orderBy(*MART_ORDER[t])
        else:
            # Sorted straight from the stored fact, whose copy ordinal spreads repeated copies over tasks.
            df = marts.at_risk_accounts(stored_fact(store, version), cfg)
        n = store.lookup(t, version).row_count
        store_once(
            store,
            name,
            version,
            lambda name=name, df=df, n=n: store.write(name, version, exports.csv_ready(df), "csv", exports.CSV_OPTIONS, row_count=n),
            progress,
        )

    snapshot = reports.dashboard_snapshot(
        stored["mart_region_scorecard"],
        stored["mart_segment_performance"],
        stored["mart_cohort_retention"],
        stored["mart_channel_efficiency"],
        stored["mart_renewal_pipeline"],
        stored["mart_at_risk_accounts"],
        stored["mart_revenue_bridge"],
    )
    store_once(
        store,
        SNAPSHOT_TABLE,
        version,
        lambda: store.write(SNAPSHOT_TABLE, version, exports.json_document(snapshot).coalesce(1), "text", row_count=1),
        progress,
    )
    register_stored_views(spark, store, version)
    if store.lookup(BUILD_TABLE, version) is None:
        store.write(BUILD_TABLE, version, spark.createDataFrame([(version,)], "version string"), "json", row_count=1)
    return stored_counts(store, version)


def stored_counts(store: TableStore, version: str) -> DataFrame:
    """(table_name, row_count) of the stored fact and marts at ``version``, from the commit log."""
    names = list(STORED_TABLES)
    return (
        store.commits()
        .filter(F.col("version") == version)
        .filter(F.col("table_name").isin(names))
        .groupBy("table_name")
        .agg(F.max_by("row_count", "committed_at").alias("row_count"))
        .select("table_name", F.col("row_count").cast("bigint").alias("row_count"))
        .orderBy("table_name")
    )


def register_stored_views(spark: SparkSession, store: TableStore, version: str | None = None) -> None:
    """Name the stored fact and marts as SQL views (replacing earlier registrations)."""
    facts.present_health(stored_fact(store, version)).createOrReplaceTempView("vw_account_monthly_health")
    for t in STORED_TABLES:
        if t != "vw_account_monthly_health":
            store.read(t, version).createOrReplaceTempView(t)


def full_build(
    spark: SparkSession,
    source_dir: str,
    store: TableStore | None = None,
    version: str | None = None,
    cfg: Thresholds = DEFAULT,
    progress: Progress | None = None,
) -> DataFrame:
    """Read the four sources under ``source_dir`` and build every output.

    A stopped run on the same input with the same thresholds is finished, not repeated; after a
    finished one everything is built anew.  With a ``version`` of the caller's, what is committed stays.
    """
    paths = _source_paths(source_dir)
    store = store or warehouse_store(spark)
    version = version or unfinished_version(store, build_version(input_fingerprint(spark, list(paths.values())), cfg))
    raw = {t: read_raw(spark, p, t) for t, p in paths.items()}
    return build_from_sources(spark, raw, store, version, cfg, progress)


# ---------------------------------------------------------------- published queries


def warehouse_full_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full rebuild into the shared warehouse store; returns stored tables and their row counts."""
    return full_build(spark, source_dir)


def register_sql_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expose the fact and every mart as named views over ``source_dir``; returns each view's row count.

    The fact is derived once and kept in the shared checkpoint folder; each
    view is a mart's plan over it.  The counts are global aggregates unioned
    into one small frame.
    """
    shared_dir(spark)
    wh = Warehouse.from_dir(spark, source_dir)
    wh = Warehouse(wh.sources, wh.cfg, fact=wh.health.checkpoint())
    parts = []
    for table, attr in STORED_TABLES.items():
        getattr(wh, attr).createOrReplaceTempView(table)
        parts.append(
            spark.table(table).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(table).alias("table_name"), "row_count"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_raw_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name the four source tables as SQL views, every row as stored; returns each view's row count."""
    counts = []
    for table, path in _source_paths(source_dir).items():
        read_raw(spark, path, table).createOrReplaceTempView(table)
        counts.append(spark.table(table).agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("row_count")))
    return reduce(DataFrame.unionByName, counts)


def export_source_csvs(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the four sources as CSV (one folder per table, new version per input); returns rows written."""
    paths = _source_paths(source_dir)
    store = store or warehouse_store(spark, "exports")
    version = input_fingerprint(spark, list(paths.values()))
    rows = []
    for t, p in paths.items():
        name = f"export_{t}_csv"
        c = store.lookup(name, version)
        if c is None:
            df = read_raw(spark, p, t)
            c = store.write(name, version, exports.csv_ready(df), "csv", exports.CSV_OPTIONS, row_count=df.count())
        rows.append((t, c.row_count))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def export_mart_csvs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build (or reuse) the warehouse and return rows written per mart CSV export."""
    paths = _source_paths(source_dir)
    store = warehouse_store(spark)
    version = input_fingerprint(spark, list(paths.values()))
    full_build(spark, source_dir, store, version)
    return (
        store.commits()
        .filter((F.col("version") == version) & F.col("table_name").isin([f"export_{t}_csv" for t in MART_EXPORTS]))
        .groupBy("table_name")
        .agg(F.max_by("row_count", "committed_at").alias("row_count"))
        .select(F.regexp_extract("table_name", r"^export_(.*)_csv$", 1).alias("table_name"), "row_count")
    )


def export_dashboard_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build (or reuse) the warehouse and return the published snapshot document with its month."""
    paths = _source_paths(source_dir)
    store = warehouse_store(spark)
    version = input_fingerprint(spark, list(paths.values()))
    full_build(spark, source_dir, store, version)
    doc = store.read(SNAPSHOT_TABLE, version).withColumnRenamed("value", "document")
    return doc.select(F.get_json_object("document", "$.latest_month").alias("latest_month"), "document")


# ---------------------------------------------------------------- validated loading


def _load_job(spark: SparkSession, source_dir: str, table: str, loader) -> DataFrame:
    """Accepted rows of one source; its quarantine is stored (one version per input) alongside."""
    path = _source_paths(source_dir)[table]
    store = warehouse_store(spark, "loads")
    version = input_fingerprint(spark, [path])
    result = loader(read_raw(spark, path, table))
    name = QUARANTINE_TABLES[table]
    if store.lookup(name, version) is None:
        store.write(name, version, result.quarantine)
    if table == "raw_monthly_lifecycle_metrics" and store.lookup("repeated_account_months", version) is None:
        from recurwise.sources.loaders import repeated_account_months

        store.write("repeated_account_months", version, repeated_account_months(result.accepted))
    return result.accepted


def load_raw_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts with their declared schema; rows without an account id are quarantined."""
    return _load_job(spark, source_dir, "raw_accounts", load_accounts)


def load_raw_monthly_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panel rows with a valid month and an account id; the rest are quarantined, repeats counted."""
    return _load_job(spark, source_dir, "raw_monthly_lifecycle_metrics", load_monthly_metrics)


def load_raw_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices that can be placed in an account-month; the rest are quarantined."""
    return _load_job(spark, source_dir, "raw_invoices", load_invoices)


def load_raw_marketing_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend lines with a valid month; the rest are quarantined."""
    return _load_job(spark, source_dir, "raw_marketing_spend", load_marketing_spend)
