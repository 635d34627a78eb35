"""Reference SQL that states the result of a query.

Each ``<query>.sql`` file in this folder is one DuckDB statement over the
tables registered as views under their own names (emp_lines, dept_lines,
staff, departments). The tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of one query."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
