"""Lakehouse initialization. Idempotent, so it is safe to rerun on tables that already contain data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tunelake.operators.frames import union_all
from tunelake.plans.facts import gold_tables
from tunelake.sources.lakehouse import Lakehouse
from tunelake.sources.table import is_public


def bootstrap(lake: Lakehouse) -> None:
    """Create the namespaces, the gold tables and the run history table if they don't exist."""
    lake.create_namespaces()
    for table in (*gold_tables(lake), lake.run_history):
        table.create()


def describe_tables(
    lake: Lakehouse, namespaces: tuple[str, ...] = ("gold", "metadata")
) -> DataFrame:
    """List the catalog tables in the given namespaces, with their column names and row counts."""
    return union_all(
        _describe_table(lake, namespace, row.tableName)
        for namespace in namespaces
        for row in lake.spark.sql(
            f"SHOW TABLES IN `{lake.storage.catalog}`.`{lake.prefix}{namespace}`"
        ).collect()
        if not row.isTemporary
    )


def _describe_table(lake: Lakehouse, namespace: str, name: str) -> DataFrame:
    identifier = f"`{lake.storage.catalog}`.`{lake.prefix}{namespace}`.`{name}`"
    columns = [
        c.name
        for c in lake.spark.catalog.listColumns(identifier)
        if is_public(c.name) and not c.isPartition
    ]
    return lake.spark.table(identifier).agg(
        lit(namespace).alias("namespace"),
        lit(name).alias("table_name"),
        lit(",".join(columns)).alias("column_names"),
        count("*").alias("row_count"),
    )
