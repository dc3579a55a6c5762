"""Load the reference SQL queries that define each job's expected output.

The queries are stored alongside the jobs, in `plans/sql` and `streaming/sql`. They target DuckDB
and favour readability over scalability. The tests validate every job against its query. Queries
not named after a job are shared subqueries, or define the exactly computable part of an estimated
or scored result.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template

_PACKAGES = ("tollgauge.plans", "tollgauge.streaming")


def _find_sql_files() -> dict[str, Traversable]:
    return {
        file.name.removesuffix(".sql"): file
        for package in _PACKAGES
        for file in (files(package) / "sql").iterdir()
    }


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_find_sql_files())


def load_sql_definition(name: str) -> str:
    """Load a query over the input tables, inlining each `$name` reference as a subquery."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    subqueries = {
        ref: f"(\n{load_sql_definition(ref)})" for ref in template.get_identifiers()
    }
    return template.substitute(subqueries)
