"""Reference SQL for DuckDB, one file per query in ``plans/sql``.

Each file states, in plain SQL over the input tables registered as views
under their own names, what a query returns. Tests run it next to the Spark
query and compare the results as multisets.
"""

from __future__ import annotations

from importlib import resources


def reference_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("rivulet.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of one query."""
    return (resources.files("rivulet.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
