"""Independent SQL statements of what the jobs return, where SQL can state it exactly.

Each ``plaudit/operators/sql/<job>.sql`` file computes, over the input tables
registered as views under their own names, what the job of the same name
returns.  They are written for DuckDB and serve as independent checks of the
Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def oracle_names() -> list[str]:
    folder = resources.files("plaudit.operators").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def oracle_sql(name: str) -> str:
    return resources.files("plaudit.operators").joinpath("sql", f"{name}.sql").read_text()


def all_oracles() -> dict[str, str]:
    return {name: oracle_sql(name) for name in oracle_names()}
