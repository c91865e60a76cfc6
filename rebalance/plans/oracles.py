"""SQL statements of what some jobs return, for checking them on another engine.

Each ``sql/<name>.sql`` file is plain SQL (DuckDB dialect) over the job's
input tables registered as views under their table names. Only jobs whose
output is fully determined by their input have one; jobs with random draws
are checked by their laws instead.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files("rebalance.plans") / "sql"
    return sorted(p.name.removesuffix(".sql") for p in folder.iterdir() if p.name.endswith(".sql"))


def sql(name: str) -> str:
    return (resources.files("rebalance.plans") / "sql" / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {name: sql(name) for name in names()}
