"""Registry of queries by name, with lookup of their reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tunelake.queries import (
    audience,
    audits,
    bronze,
    content,
    gold,
    live,
    models,
    privacy,
    silver,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for package in (
        bronze,
        silver,
        gold,
        privacy,
        live,
        audits,
        audience,
        content,
        models,
    )
    for name, function in vars(package).items()
    if inspect.isfunction(function)
    and function.__module__ == package.__name__
    and not name.startswith("_")
}


def expected_sql(query: Query) -> str | None:
    """Return the query's reference DuckDB SQL, which reads archive tables by name, or None if it has none."""
    return _read_query_sql(query, f"{query.__name__}.sql")


def exact_sql(query: Query) -> str | None:
    """Return DuckDB SQL for the ground truth used to evaluate an approximate or ML query, if any."""
    return _read_query_sql(query, f"{query.__name__}_exact.sql")


def _read_query_sql(query: Query, filename: str) -> str | None:
    sql_path = Path(inspect.getfile(query)).with_name(filename)
    if not sql_path.exists():
        return None
    derived_tables = (
        Path(__file__).with_name("derived_tables.sql").read_text(encoding="utf-8")
    )
    return f"{derived_tables}SELECT * FROM (\n{sql_path.read_text(encoding='utf-8')})"
