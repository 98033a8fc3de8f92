"""Reference SQL queries that define each job's expected output from the raw tables.

The queries use the DuckDB dialect and live in the `sql` directory next to each job. They share no code
with the Spark jobs, and the tests compare the results of the two implementations.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def has_plain_sql(job: Callable) -> bool:
    return "." in job.__module__ and _get_sql_file(job).is_file()


def load_plain_sql(job: Callable) -> str:
    """Return the job's reference query, which only requires the input tables to be registered by name."""
    return with_shared_ctes(_get_sql_file(job).read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the CTEs shared across jobs, such as `sales` and `stock_facts`, to a query."""
    shared_ctes = (files("tillhouse.star") / "sql" / "shared_terms.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_ctes}SELECT * FROM (\n{query}\n)"


def _get_sql_file(job: Callable) -> Traversable:
    return files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
