"""SQL statements, for DuckDB, of what each named job returns.

Each statement runs over the job's input tables registered as views under their
table names. It is written as a direct statement of the rule, independent of
the Spark plan, and serves as a test oracle.
"""

from __future__ import annotations

from importlib import resources


def oracle_sql(name: str) -> str:
    """The SQL text stored beside the jobs as ``sql/<name>.sql``."""
    return resources.files("equisample.plans").joinpath("sql", f"{name}.sql").read_text()


def oracle_names() -> list[str]:
    """Names of all jobs that have a SQL statement."""
    d = resources.files("equisample.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql"))
