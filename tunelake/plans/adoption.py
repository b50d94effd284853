"""Migration of tables from a legacy pipeline, so that jobs resume where it stopped."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from tunelake.functions.masking import pseudonymize_user_id
from tunelake.plans.facts import gold_tables
from tunelake.session import run_concurrently
from tunelake.sources.lakehouse import Lakehouse
from tunelake.sources.table import Table
from tunelake.topics import TOPICS

logger = logging.getLogger(__name__)


def get_migratable_tables(lake: Lakehouse) -> dict[str, Table]:
    """Return the migration target tables, keyed by `namespace.name`."""
    namespaces = {
        "bronze": [
            layer(topic)
            for topic in TOPICS.values()
            for layer in (lake.bronze, lake.dead_letters)
        ],
        "silver": [*map(lake.silver, TOPICS.values()), lake.vault],
        "gold": gold_tables(lake),
        "metadata": [lake.run_history],
    }
    return {
        f"{namespace}.{table.name}": table
        for namespace, tables in namespaces.items()
        for table in tables
    }


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Convert camelCase column names to snake_case, and rename Spark's `_corrupt_record` to `corrupt_record`."""
    names = (
        re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", column).lower() for column in df.columns
    )
    return df.toDF(*names).withColumnRenamed("_corrupt_record", "corrupt_record")


def migrate_table(table: Table, source_df: DataFrame) -> int:
    """Populate an empty table and return the row count. Narrower types are widened, and extra columns are kept."""
    if not table.read().isEmpty():
        raise ValueError(f"{table.identifier} already holds rows")
    return table.append(normalize_column_names(source_df))


def migrate_catalog_tables(
    lake: Lakehouse, sources: Mapping[str, str], salt: str | None = None
) -> dict[str, int | None]:
    """Copy catalog tables into their `get_migratable_tables` targets, and validate each copy against its source.

    Sources are read through the catalog, so superseded files are never read. Returns the row count of each
    table, or None if its source is missing. A target that already matches its source is left unchanged, and
    any mismatch raises `ValueError`. If the source vault has no pseudonyms, they are derived using `salt`.
    """
    tables = get_migratable_tables(lake)

    def migrate_and_validate(name: str) -> int | None:
        if not lake.spark.catalog.tableExists(sources[name]):
            logger.warning("there is no table %s; %s is skipped", sources[name], name)
            return None
        table = tables[name].prepare()
        source_df = normalize_column_names(lake.spark.table(sources[name]))
        if table is lake.vault and salt and "user_pseudo_id" not in source_df.columns:
            source_df = source_df.select("*", pseudonymize_user_id(salt))
        if table.read().isEmpty():
            table.append(source_df)
        target_df = table.read().select(*source_df.columns)
        actual = _checksum(target_df)
        expected = _checksum(
            source_df.select(*(col(f.name).cast(f.dataType) for f in target_df.schema))
        )
        if actual != expected:
            raise ValueError(
                f"{name} ({actual.rows} rows) differs from {sources[name]} ({expected.rows} rows)"
            )
        return actual.rows

    return dict(
        zip(
            sources,
            run_concurrently(
                lake.spark, (partial(migrate_and_validate, name) for name in sources)
            ),
        )
    )


def _checksum(df: DataFrame) -> Row:
    """Return the row count and the sum of row hashes, for comparing tables without shuffling their rows."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*df.columns, *(col(name).isNull() for name in df.columns))
    return df.agg(count("*").alias("rows"), F.sum(row_hash.cast("decimal(28)"))).first()
