"""Discover named queries and load their SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, excluding imported ones."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def named_queries() -> dict[str, Query]:
    """Return the queries from all subpackages, keyed by name."""
    queries: dict[str, Query] = {}
    for path in sorted(_PLANS_DIR.glob("*/queries.py")):
        queries |= discover_queries(
            import_module(f"{__package__}.{path.parent.name}.queries")
        )
    return queries


def sql_files() -> dict[str, Path]:
    """Return the ``.sql`` file paths from all subpackages, keyed by name."""
    return {path.stem: path for path in sorted(_PLANS_DIR.glob("*/*.sql"))}


def inline_sql_dependencies(statement: str) -> str:
    """Make a statement self-contained by recursively inlining its ``-- uses:`` dependencies as CTEs."""
    sql_paths = sql_files()
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in ", ".join(_USES_PATTERN.findall(sql)).replace(",", " ").split():
            if name not in ctes:
                body = sql_paths[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                ctes[name] = body

    collect_dependencies(statement)
    cte_clause = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {cte_clause}\nSELECT * FROM (\n{statement})" if ctes else statement


def duckdb_sql(name: str) -> str:
    """Load the named SQL, ready to run in DuckDB against views named after the extracts."""
    return inline_sql_dependencies(sql_files()[name].read_text(encoding="utf-8"))
