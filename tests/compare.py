"""Result comparison used by the tests: same rows (as multisets), doubles to 1e-9 relative."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

SOURCE_TABLES = ["raw_accounts", "raw_monthly_lifecycle_metrics", "raw_invoices", "raw_marketing_spend"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:030.10f}") for v in row)


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff_rows(left: list[tuple], right: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two row multisets (empty list when equal)."""
    if len(left) != len(right):
        return [f"row count {len(left)} != {len(right)}"]
    ls, rs = sorted(left, key=_key), sorted(right, key=_key)
    out = []
    for a, b in zip(ls, rs):
        if len(a) != len(b) or not all(same_value(x, y) for x, y in zip(a, b)):
            out.append(f"{a} != {b}")
            if len(out) >= limit:
                break
    return out


def diff_ordered(left: list[tuple], right: list[tuple], limit: int = 5) -> list[str]:
    if len(left) != len(right):
        return [f"row count {len(left)} != {len(right)}"]
    out = []
    for i, (a, b) in enumerate(zip(left, right)):
        if not all(same_value(x, y) for x, y in zip(a, b)):
            out.append(f"#{i}: {a} != {b}")
            if len(out) >= limit:
                break
    return out


def to_frame(df) -> pd.DataFrame:
    return pd.DataFrame(rows_of_spark(df), columns=df.columns)
