"""Registry of queries and their SQL definitions, keyed by name."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from milepost.queries import (
    enforcement,
    feed_quality,
    ingestion,
    live,
    predictions,
    reports,
    safety,
    steps,
    traffic_flow,
)

QUERY_MODULES = (
    reports,
    ingestion,
    feed_quality,
    enforcement,
    safety,
    traffic_flow,
    predictions,
    live,
    steps,
)

_SQL_DIR = resources.files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in module order."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Return the DuckDB statement for each query that has a SQL definition.

    The statements favour clear correctness over speed. A ``-- uses: a, b`` line in a file includes
    the files ``a`` and ``b`` as CTEs with those names. ``a over c`` adds a CTE named ``a_over_c``
    that evaluates ``a`` with ``c`` substituted for ``reports``.
    """
    return {
        name: _build_statement(name)
        for name in all_queries()
        if (_SQL_DIR / f"{name}.sql").is_file()
    }


def _build_statement(name: str, reports_source: str | None = None) -> str:
    if name == "reports" and reports_source:
        return _build_statement(reports_source)
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    dependencies = [
        dep for line in _USES_PATTERN.findall(sql) for dep in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = []
    for dep in dependencies:
        dep_name, _, source = dep.partition(" over ")
        ctes.append(
            f"{dep.replace(' ', '_')} AS (\n{_build_statement(dep_name, source or reports_source)})"
        )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})\n"
