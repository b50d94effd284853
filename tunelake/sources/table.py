"""Parquet tables in Spark's catalog, with append, overwrite and upsert support.

Parquet has no MERGE, UPDATE or DELETE, so a change is an INSERT OVERWRITE of the affected partitions.
The new rows are written to a staging directory first, which breaks their lineage to the files they
replace. An interrupted overwrite is completed before anything else is written to its partitions.

Only one job at a time may rewrite a table, and never in partitions that a stream is appending to.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime
from functools import partial
from itertools import accumulate
from operator import methodcaller
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, pmod, struct
from pyspark.sql.types import StructField, StructType

from tunelake.operators.frames import create_local_df, create_empty_df
from tunelake.operators.merge import semi_join, replace_matching
from tunelake.session import cached
from tunelake.sources.layout import Layout
from tunelake.sources.paths import ScratchFolder, StoragePath

logger = logging.getLogger(__name__)

MergeFunction = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

# Marker file indicating that staged data is complete but not yet applied to the table.
_PENDING = "pending"
# Staged data below this size would end up in a single task after a shuffle anyway.
_ONE_TASK_BYTES = 1 << 20


class StorageConfig(NamedTuple):
    """The catalog and file format used for tables."""

    catalog: str = "spark_catalog"
    format: str = "parquet"


class Table:
    """The external table `namespace.name`, stored at `folder/name`."""

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        name: str,
        folder: str,
        columns: str,
        layout: Layout,
        options: Mapping[str, str] | None = None,
        storage: StorageConfig = StorageConfig(),
    ):
        self.spark = spark
        self.name = name
        self.layout = layout
        self.identifier = f"`{storage.catalog}`.`{namespace}`.`{name}`"
        self.location = StoragePath(spark, f"{folder}/{name}")
        self._namespace = namespace
        self._folder = folder
        self._storage = storage
        self._staging = StoragePath(spark, f"{folder}/_staging/{name}")
        self._schema_file = StoragePath(spark, f"{folder}/_schemas/{name}.json")
        self._declared = StructType.fromDDL(columns)
        self._options = {"partitionOverwriteMode": "dynamic", **(options or {})}
        self._registered = False

    def beside(self, suffix: str) -> Table:
        """Return a handle to the sibling table `<name>_<suffix>`, with the same namespace, schema and layout."""
        name = f"{self.name}_{suffix}"
        columns = _to_ddl(self._declared.fields)
        table_args = (columns, self.layout, self._options, self._storage)
        return Table(self.spark, self._namespace, name, self._folder, *table_args)

    def exists(self) -> bool:
        """Return whether the table exists. A directory missing from the catalog is registered without a data scan."""
        if not self._registered and self.location.exists():
            if self.spark.catalog.tableExists(self.identifier):
                self._add_columns(StructType(self._stored_fields()))
                self._note_schema()
            else:
                self._register(self._stored_fields())
            if self.layout.partitioned_by:
                self.spark.catalog.recoverPartitions(self.identifier)
            self._registered = True
        return self._registered

    def create(self) -> Table:
        """Create the table and its namespace if they do not exist."""
        if not self.exists():
            self._register(self._declared.fields)
            self._registered = True
        return self

    def prepare(self, top_level_partitions: Collection[str] | None = None) -> Table:
        """Create the table and complete any interrupted rewrite. Call this before modifying existing rows.

        If `top_level_partitions` is given, rewrites of other partitions are skipped, as they may still be running.
        """
        self.create()
        for staging_dir in self._pending():
            if top_level_partitions is None or any(
                part.split("/")[0] in top_level_partitions
                for part in _read_staged_plan(staging_dir)["partitions"]
            ):
                self._finish(staging_dir)
        return self

    def read(
        self, condition: Column | None = None, *, refresh: bool = True
    ) -> DataFrame:
        """Return the rows matching `condition`, which may use partition columns. A missing table reads as empty.

        `refresh` picks up writes from other sessions, but invalidates every cache derived from the table.
        """
        if not self.exists():
            return create_empty_df(self.spark, self._declared)
        df = self._scan() if refresh else self.spark.table(self.identifier)
        return (df if condition is None else df.filter(condition)).drop(
            *self.layout.names
        )

    def read_range(
        self, column: str, start: datetime | None, end: datetime | None
    ) -> DataFrame:
        """Return the rows with `start <= column <= end`. None leaves that side unbounded."""
        return self.read(self.layout.time_range(column, start, end))

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        return self.read(self.layout.within(partitions))

    def partitions(self) -> list[str]:
        """Return the sorted names of the existing partitions."""
        if not (self.layout.partitioned_by and self.exists()):
            return []
        specs = self.spark.sql(f"SHOW PARTITIONS {self.identifier}").collect()
        return sorted(
            "/".join(part.split("=")[1] for part in spec.split("/"))
            for (spec,) in specs
        )

    def partitions_under(self, top_level_partitions: Collection[str]) -> list[str]:
        """Return the existing partitions under the given top-level partitions."""
        return [
            partition
            for partition in self.partitions()
            if partition.split("/")[0] in top_level_partitions
        ]

    def partitions_of(self, df: DataFrame) -> dict[str, int]:
        """Return the row count of `df` per target partition."""
        return dict(
            self._placed(df).groupBy(self.layout.partition_name()).count().collect()
        )

    def usage(self, partition: str) -> tuple[int, int]:
        """Return a partition's file count and total size in bytes."""
        return (
            self.location
            / "/".join(f"{name}={value}" for name, value in self._spec(partition))
        ).usage()

    def leftovers(self) -> list[str]:
        """List the staging directories orphaned by crashed runs. They must be deleted manually."""
        return [str(staging_dir) for staging_dir in self._staging.children()]

    def append(self, df: DataFrame, rebalance: bool = True) -> int:
        """Append `df` and return the row count. New columns are added to the table; missing ones are null.

        Without `rebalance`, each task writes its own files, which suits data spanning one or two partitions.
        """
        return self._make_way(df)._insert(
            df, distribute=self._rebalanced if rebalance else lambda x: x
        )

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the target partitions of `df` without staging. Use only for data that a retry can recompute."""
        return self._make_way(df)._insert(df, self._rebalanced, overwrite=True)

    def merge(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        merge_fn: MergeFunction = replace_matching,
        key_filter: Column | None = None,
    ) -> int:
        """Upsert by key and return the number of update rows. A key must always map to the same partition.

        Only the affected partitions are read. If none of the keys exist yet, nothing is rewritten.
        `key_filter` narrows the lookup of existing keys and must match every key in `updates_df`.
        """
        existing_df = self.prepare()._scan()
        empty_df = existing_df.drop(*self.layout.names).limit(0)
        if not self.location.children():
            return self.append(merge_fn(empty_df, updates_df, keys))
        with cached(updates_df):
            affected_partitions = self.partitions_of(updates_df)
            if not affected_partitions:
                return 0
            existing_df = existing_df.filter(
                self.layout.within(affected_partitions)
            ).drop(*self.layout.names)
            all_partitions_new = (
                self.layout.partitioned_by
                and affected_partitions.keys().isdisjoint(self.partitions())
            )
            if (
                all_partitions_new
                or semi_join(
                    (
                        existing_df
                        if key_filter is None
                        else existing_df.filter(key_filter)
                    ),
                    updates_df,
                    keys,
                ).isEmpty()
            ):
                self.append(merge_fn(empty_df, updates_df, keys))
            else:
                self.rewrite(
                    merge_fn(existing_df, updates_df, keys), affected_partitions
                )
        return sum(affected_partitions.values())

    def rewrite(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        files: Mapping[str, int] | None = None,
        append_to: Collection[str] = (),
        rebalance: bool = True,
    ) -> int:
        """Replace the given partitions, or the whole table, with `df` and return the row count.

        `df` may be derived from the table itself. `files` sets the file count for each partition,
        which Spark otherwise chooses. Partitions in `append_to` are appended to instead of replaced,
        so rows can move into a large partition without rewriting it. Disable `rebalance` to avoid a
        shuffle when the rows are still grouped as they were read from their partitions.
        """
        self.prepare()
        staging_dir = ScratchFolder(self._staging)
        try:
            replaced_partitions = set(
                self.partitions() if partitions is None else partitions
            )
            staged_partitions = self._stage(df, f"{staging_dir}/rows")
            plan = {
                "partitions": sorted(replaced_partitions | staged_partitions),
                "emptied": sorted(replaced_partitions - staged_partitions),
                "appended": sorted(staged_partitions.intersection(append_to)),
                "schema": df.schema.jsonValue(),
            }
            (staging_dir / "plan.json").write_text(json.dumps(plan))
        except Exception:
            staging_dir.remove()
            raise
        (staging_dir / _PENDING).write_text("")
        rows_written = self._overwrite_from(staging_dir, files, rebalance)
        staging_dir.remove()
        return rows_written

    def _pending(self) -> list[StoragePath]:
        return [
            staging_dir
            for staging_dir in self._staging.children()
            if (staging_dir / _PENDING).exists()
        ]

    def _finish(self, staging_dir: StoragePath) -> None:
        self._overwrite_from(staging_dir, is_retry=True)
        logger.warning(
            "finished an interrupted rewrite; %s is no longer needed", staging_dir
        )

    def _make_way(self, df: DataFrame) -> Table:
        """Complete interrupted rewrites of the target partitions, which would otherwise overwrite the new rows later.

        Rewrites of other partitions are skipped, as they may still be running.
        """
        for staging_dir in self.create()._pending():
            if (
                not self.partitions_of(df)
                .keys()
                .isdisjoint(_read_staged_plan(staging_dir)["partitions"])
            ):
                self._finish(staging_dir)
        return self

    def _stage(self, df: DataFrame, path: str) -> set[str]:
        """Write `df` to a staging path and return its target partitions."""
        if not self.layout.partitioned_by:
            df.write.parquet(path)
            return {""}
        observation = Observation()
        df.observe(
            observation,
            collect_set(struct(*self.layout.values().values())).alias("keys"),
        ).write.parquet(path)
        return {"/".join(map(str, key)) for key in observation.get["keys"]}

    def _overwrite_from(
        self,
        staging_dir: StoragePath,
        files: Mapping[str, int] | None = None,
        rebalance: bool = True,
        is_retry: bool = False,
    ) -> int:
        plan = _read_staged_plan(staging_dir)
        rows_written = 0
        df = self.spark.read.schema(StructType.fromJson(plan["schema"])).parquet(
            f"{staging_dir}/rows"
        )
        if (staging_dir / "rows").usage()[1] < _ONE_TASK_BYTES:
            distribute = methodcaller("coalesce", 1)
        else:
            distribute = self._rebalanced if rebalance else lambda x: x
        if append_partitions := plan["appended"]:
            with_partitions_df = self._placed(df)
            is_append = self.layout.within(append_partitions)
            append_df, df = (
                with_partitions_df.filter(condition).drop(*self.layout.names)
                for condition in (is_append, ~is_append)
            )
            if is_retry:
                append_df = append_df.exceptAll(
                    self.read_partitions(append_partitions).select(*append_df.columns)
                )
            rows_written += self._insert(append_df, distribute)
        if files:
            distribute = partial(self._one_task_per_file, files=files)
        rows_written += self._insert(df, distribute, overwrite=True)
        # Dynamic overwrite skips partitions with no incoming rows, so truncate those explicitly.
        for partition in plan["emptied"]:
            spec = ", ".join(
                f"{name} = {_quote_sql_string(value)}"
                for name, value in self._spec(partition)
            )
            self.spark.sql(
                f"INSERT OVERWRITE {self.identifier} PARTITION ({spec}) SELECT * FROM {{nothing}}",
                nothing=create_empty_df(self.spark, self.read().schema),
            )
        (staging_dir / _PENDING).move_to(staging_dir / "applied")
        return rows_written

    def _insert(
        self,
        df: DataFrame,
        distribute: Callable[[DataFrame], DataFrame],
        overwrite: bool = False,
    ) -> int:
        """Write `df` and return the row count, computed in the same pass."""
        table_columns = self._add_columns(df.schema)
        df = distribute(self._placed(df))
        if sort_columns := [*self.layout.names, *self.layout.sorted_by]:
            df = df.sortWithinPartitions(*sort_columns)
        observation = Observation()
        df = df.observe(observation, count("*").alias("rows"))
        input_columns = set(df.columns)
        aligned_df = df.selectExpr(
            *(
                f"`{name}`" if name in input_columns else f"NULL AS `{name}`"
                for name in table_columns
            )
        )
        try:
            aligned_df.write.insertInto(self.identifier, overwrite=overwrite)
        except Exception:
            # Files may have been written to partitions not registered in the catalog. A retry must see them.
            self._registered = False
            raise
        return observation.get["rows"]

    def _placed(self, df: DataFrame) -> DataFrame:
        """Add the partition columns to `df`, first filling any missing declared columns with nulls."""
        input_columns = set(df.columns)
        null_exprs = [
            f"NULL::{f.dataType.simpleString()} AS `{f.name}`"
            for f in self._declared
            if f.name not in input_columns
        ]
        return (df.selectExpr("*", *null_exprs) if null_exprs else df).withColumns(
            self.layout.values()
        )

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so that large partitions are split across tasks and small ones produce a single file."""
        return df.hint("rebalance", *self.layout.names)

    def _one_task_per_file(self, df: DataFrame, files: Mapping[str, int]) -> DataFrame:
        """Repartition staged rows evenly by a hash of their file position, which is stable across task retries."""
        first_task_ids = accumulate(files.values(), initial=0)
        task_ranges_df = create_local_df(
            self.spark,
            zip(files, files.values(), first_task_ids),
            "_partition string, _files int, _first_task int",
        )
        return (
            df.withColumn(
                "_position", F.hash("_metadata.file_name", "_metadata.row_index")
            )
            .join(task_ranges_df, self.layout.partition_name() == col("_partition"))
            .repartitionById(
                sum(files.values()), col("_first_task") + pmod("_position", "_files")
            )
        )

    def _scan(self) -> DataFrame:
        # Streams write through their own sessions, so this session's file listing may be stale.
        self.spark.catalog.refreshTable(self.identifier)
        return self.spark.table(self.identifier)

    def _spec(self, partition: str) -> list[tuple[str, str]]:
        return list(zip(self.layout.names, partition.split("/")))

    def _stored_fields(self) -> list[StructField]:
        """Return the declared fields, followed by any added through schema evolution."""
        schema_json = self._schema_file.read_json()
        stored_schema = (
            StructType.fromJson(schema_json) if schema_json else self._schema_of_files()
        )
        if (
            not set(self.layout.names) <= set(stored_schema.names)
            and stored_schema.names
        ):
            raise ValueError(
                f"{self.location} is not partitioned by {self.layout.names}; adopt it under a new root"
            )
        known_columns = {*self._declared.names, *self.layout.names}
        return self._declared.fields + [
            field for field in stored_schema if field.name not in known_columns
        ]

    def _schema_of_files(self) -> StructType:
        """Infer the schema by opening every file. Needed only once, for a directory with no saved schema."""
        if self.location.usage()[1] == 0:
            return StructType()
        return (
            self.spark.read.option("mergeSchema", "true")
            .load(str(self.location), self._storage.format)
            .schema
        )

    def _note_schema(self) -> None:
        """Save new columns to the schema file before any data file has them, keeping those saved by other processes."""
        saved_schema = StructType.fromJson(
            self._schema_file.read_json() or {"fields": []}
        )
        if new_fields := [
            field
            for field in self.spark.table(self.identifier).schema
            if field.name not in saved_schema.names
        ]:
            self._schema_file.write_text(
                StructType(saved_schema.fields + new_fields).json()
            )

    def _register(self, fields: Sequence[StructField]) -> None:
        create_namespace(
            self.spark, self._storage.catalog, self._namespace, self._folder
        )
        self.location.make_folder()
        options = ", ".join(
            f"{_quote_sql_string(key)} = {_quote_sql_string(value)}"
            for key, value in self._options.items()
        )
        partition_ddl = ", ".join(
            f"{column.name} {column.type}" for column in self.layout.partitioned_by
        )
        partitioned_by = f"PARTITIONED BY ({partition_ddl})" if partition_ddl else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({_to_ddl(fields)}) USING {self._storage.format} "
            f"OPTIONS ({options}) {partitioned_by} LOCATION {_quote_sql_string(str(self.location))}"
        )
        self._note_schema()

    def _add_columns(self, schema: StructType) -> list[str]:
        """Add any new columns in `schema` and return the table's columns. New columns read as null in older files."""
        columns = self.spark.table(self.identifier).columns
        if new_fields := [field for field in schema if field.name not in columns]:
            self.spark.sql(
                f"ALTER TABLE {self.identifier} ADD COLUMNS ({_to_ddl(new_fields)})"
            )
            self._note_schema()
            columns = self.spark.table(self.identifier).columns
        return columns


def is_public(column: str) -> bool:
    """Return whether a column is public. A leading underscore marks internal job metadata."""
    return not column.startswith("_")


def create_namespace(
    spark: SparkSession, catalog: str, name: str, location: str
) -> None:
    """Create a catalog namespace at `location` if it does not exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS `{catalog}`.`{name}` LOCATION {_quote_sql_string(location)}"
    )


def _read_staged_plan(staging_dir: StoragePath) -> dict:
    return json.loads((staging_dir / "plan.json").read_text())


def _to_ddl(fields: Sequence[StructField]) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in fields
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
