"""Declared source schemas, validated loading with quarantine, and sinks."""

from recurwise.sources.schemas import SCHEMAS, SOURCE_TABLES
from recurwise.sources.loaders import (
    LoadResult,
    Sources,
    load_accounts,
    load_invoices,
    load_marketing_spend,
    load_monthly_metrics,
    read_raw,
    read_sources,
)

__all__ = [
    "SCHEMAS",
    "SOURCE_TABLES",
    "LoadResult",
    "Sources",
    "load_accounts",
    "load_invoices",
    "load_marketing_spend",
    "load_monthly_metrics",
    "read_raw",
    "read_sources",
]
