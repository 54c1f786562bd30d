"""Reference SQL for the operators, for cross-checking them on another engine.

Each ``sql/<name>.sql`` file holds one query written straight from the metric
definitions in standard SQL (DuckDB dialect: ``//`` integer division,
``HUGEINT``), over the raw tables and the named queries it lists on its
``-- needs:`` line.  ``reference_sql(name)`` inlines those as common table
expressions, giving one self-contained statement.  Rounding is the same exact
integer rule as the Spark code: half away from zero on exact values.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _load(name: str) -> tuple[tuple[str, ...], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    needs: tuple[str, ...] = ()
    body = []
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            needs = tuple(line[len("-- needs:") :].split())
        elif not line.startswith("--"):
            body.append(line)
    return needs, "\n".join(body).strip().rstrip(";")


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """One self-contained statement for ``name``: its dependencies as CTEs, then its own query."""
    needs, body = _load(name)
    if not needs:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_load(dep)[1]}\n)" for dep in needs)
    if body.lstrip().upper().startswith("WITH "):
        body = body.lstrip()[5:]
        return f"WITH {ctes},\n{body}"
    return f"WITH {ctes}\n{body}"
