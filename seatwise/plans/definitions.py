"""Discover the predefined queries and their reference SQL definitions.

The SQL uses the DuckDB dialect and favours readability over performance. It expects each input
table to be registered as a view of the same name, and may use the shared CTEs in ``terms.sql``.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

TOPICS = (
    "loading",
    "quality",
    "pricing",
    "expansion",
    "revenue",
    "dashboard",
    "governance",
    "streams",
    "predictions",
)


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all predefined queries, keyed by name."""
    modules = [import_module(f"{__package__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def sql_definitions() -> dict[str, str]:
    """Return a self-contained SQL statement for each query that has one, keyed by query name."""
    package_dir = resources.files(__package__)
    shared_sql = (package_dir / "terms.sql").read_text(encoding="utf-8")
    return {
        file.name.removesuffix(
            ".sql"
        ): f"{shared_sql}SELECT * FROM (\n{file.read_text('utf-8')})"
        for topic in TOPICS
        for file in sorted(
            (package_dir / topic).iterdir(), key=lambda entry: entry.name
        )
        if file.name.endswith(".sql")
    }
