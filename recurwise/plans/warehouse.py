"""The warehouse as one lazy object: sources in, fact and marts out.

``Warehouse`` builds each table on first use and reuses the same DataFrame
afterwards, so every mart derived in one session shares one ``health`` plan.
Nothing runs until a caller acts on a table (or ``persist_fact`` is called).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from recurwise.config import DEFAULT, Thresholds
from recurwise.operators import approx, checks, facts, marts, questions, reports
from recurwise.sources.loaders import Sources, read_sources
from recurwise.sources.store import shared_dir

# Stored table name -> Warehouse attribute holding its rows.
STORED_TABLES: dict[str, str] = {
    "vw_account_monthly_health": "account_monthly_health",
    "mart_cohort_retention": "cohort_retention",
    "mart_revenue_bridge": "revenue_bridge",
    "mart_region_scorecard": "region_scorecard",
    "mart_channel_efficiency": "channel_efficiency",
    "mart_segment_performance": "segment_performance",
    "mart_renewal_pipeline": "renewal_buckets",
    "mart_at_risk_accounts": "at_risk_accounts",
}

# Mart order used for the CSV exports (each file keeps its mart's row order).
MART_EXPORTS: tuple[str, ...] = (
    "mart_cohort_retention",
    "mart_revenue_bridge",
    "mart_region_scorecard",
    "mart_channel_efficiency",
    "mart_segment_performance",
    "mart_renewal_pipeline",
    "mart_at_risk_accounts",
)


@dataclass
class Warehouse:
    sources: Sources
    cfg: Thresholds = field(default=DEFAULT)
    fact: DataFrame | None = None

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, cfg: Thresholds = DEFAULT) -> "Warehouse":
        return cls(read_sources(spark, source_dir), cfg)

    # -- fact ---------------------------------------------------------------
    @cached_property
    def health(self) -> DataFrame:
        """Exact-typed account-month fact (decimals inside), identical rows counted unless stored."""
        if self.fact is not None:
            return self.fact
        s = self.sources
        return facts.counted_health(s.accounts, s.metrics, s.invoices)

    def persist_fact(self, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
        """Keep the fact across the many marts of one build (spills to disk when large)."""
        self.fact = self.health.persist(level)
        self.__dict__["health"] = self.fact
        return self.fact

    @cached_property
    def account_monthly_health(self) -> DataFrame:
        return facts.present_health(self.health)

    @cached_property
    def invoice_monthly(self) -> DataFrame:
        return facts.invoice_monthly(self.sources.invoices)

    # -- marts --------------------------------------------------------------
    @cached_property
    def cohort_sizes(self) -> DataFrame:
        return marts.cohort_sizes(self.health)

    @cached_property
    def cohort_retention(self) -> DataFrame:
        return marts.cohort_retention(self.health)

    @cached_property
    def arr_movements(self) -> DataFrame:
        return marts.arr_movements(self.health)

    @cached_property
    def revenue_bridge(self) -> DataFrame:
        return marts.revenue_bridge(self.health)

    @cached_property
    def region_scorecard(self) -> DataFrame:
        return marts.region_scorecard(self.health, self.cfg)

    @cached_property
    def segment_performance(self) -> DataFrame:
        return marts.segment_performance(self.health, self.cfg)

    @cached_property
    def channel_acquisition(self) -> DataFrame:
        return marts.channel_acquisition(self.sources.accounts)

    @cached_property
    def channel_activation(self) -> DataFrame:
        return marts.channel_activation(self.health, self.cfg)

    @cached_property
    def marketing_rollup(self) -> DataFrame:
        return marts.marketing_rollup(self.sources.spend)

    @cached_property
    def channel_efficiency(self) -> DataFrame:
        return marts.channel_efficiency(self.sources.accounts, self.health, self.sources.spend, self.cfg)

    @cached_property
    def renewal_signals(self) -> DataFrame:
        return marts.renewal_signals(self.health, self.cfg)

    @cached_property
    def renewal_buckets(self) -> DataFrame:
        if self.fact is None:
            return marts.renewal_buckets_of_panel(self.sources.accounts, self.sources.metrics, self.cfg)
        return marts.renewal_buckets(self.health, self.cfg)

    @cached_property
    def risk_scores(self) -> DataFrame:
        return marts.risk_scores(self.health, self.cfg)

    @cached_property
    def at_risk_accounts(self) -> DataFrame:
        latest = None
        if self.fact is None:
            latest = facts.latest_fact_month(self.sources.accounts, self.sources.metrics)
        return marts.at_risk_accounts(self.health, self.cfg, latest)

    # -- checks ---------------------------------------------------------------
    @cached_property
    def quality_check_summary(self) -> DataFrame:
        return checks.quality_check_summary(
            self.cohort_retention, self.revenue_bridge, self.segment_performance, self.renewal_buckets
        )

    @cached_property
    def revenue_bridge_reconciliation(self) -> DataFrame:
        return checks.revenue_bridge_reconciliation(
            self.revenue_bridge, self.region_scorecard, self.segment_performance, self.renewal_buckets
        )

    # -- reports ----------------------------------------------------------------
    @cached_property
    def executive_kpis(self) -> DataFrame:
        return reports.executive_kpis(self.revenue_bridge, self.region_scorecard, self.segment_performance)

    @cached_property
    def headline_findings(self) -> DataFrame:
        return reports.headline_findings(
            self.region_scorecard,
            self.segment_performance,
            self.cohort_retention,
            self.channel_efficiency,
            self.at_risk_accounts,
            self.renewal_buckets,
            self.revenue_bridge,
        )

    @cached_property
    def dashboard_snapshot(self) -> DataFrame:
        return reports.dashboard_snapshot(
            self.region_scorecard,
            self.segment_performance,
            self.cohort_retention,
            self.channel_efficiency,
            self.renewal_buckets,
            self.at_risk_accounts,
            self.revenue_bridge,
        )

    def materialize(self, *names: str) -> "Warehouse":
        """Compute the named marts once, from one pass over the fact, and cut their lineage.

        Report queries read their marts several times (scalar subqueries for
        the latest month, totals, fallbacks).  The fact is persisted while the
        marts are built, each mart is checkpointed into the shared checkpoint
        folder (reliable, survives executor loss) and the fact is released;
        later reads hit the small checkpointed marts only.
        """
        shared_dir(self.sources.accounts.sparkSession)
        if self.fact is None and len(names) > 1:
            s = self.sources  # no mart reads invoice measures
            self.health = facts.counted_health(s.accounts, facts.panel_by_account(s.metrics), None, with_invoices=False)
            self.persist_fact()
            owned = True
        else:
            owned = False
        for name in names:
            self.__dict__[name] = getattr(self, name).checkpoint(eager=True)
        if owned and self.fact is not None:
            self.fact.unpersist()
            self.fact = None
            del self.health  # derived anew, with invoices, if a table still asks for it
        return self

    def stored(self, table: str) -> DataFrame:
        """Rows of a stored table by its stored name (``vw_*`` / ``mart_*``)."""
        return getattr(self, STORED_TABLES[table])


__all__ = ["Warehouse", "STORED_TABLES", "MART_EXPORTS", "approx", "questions", "reports", "checks"]
