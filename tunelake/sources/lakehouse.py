"""Lakehouse table definitions: names, schemas and layouts."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tunelake.functions.clock import EPOCH, timestamp_literal, utc_day, utc_month
from tunelake.sources.checkpoints import Checkpoint
from tunelake.sources.layout import (
    Layout,
    PartitionColumn,
    hash_bucket,
    partition_by_day,
)
from tunelake.sources.paths import StoragePath
from tunelake.sources.table import StorageConfig, Table, create_namespace
from tunelake.topics import Field, Topic

NAMESPACES = ("sandbox", "bronze", "silver", "gold", "metadata")

# Part of the physical layout: changing it requires rewriting the user dimension.
USER_BUCKETS = 16
CURRENT_PERIOD = "current"

INGESTED_DAY_LAYOUT = Layout(
    (partition_by_day("ingested_at", "ingested_day"),), ("ingested_at",)
)
WINDOW_DAY_LAYOUT = Layout(
    (partition_by_day("window_start", "window_day"),), ("window_start",)
)

# Skip committer cleanup for concurrent appends, so one writer cannot delete another's uncommitted files.
CONCURRENT_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.cleanup.skipped": "true"}

RUN_HISTORY_COLUMNS = (
    "bucket_name string, table_name string, min_timestamp string, max_timestamp string, "
    "row_count bigint, status string, error_message string, processed_at timestamp"
)
_DELIVERY_COLUMNS = "kafka_partition int, kafka_offset bigint, ingested_at timestamp"
_LINEAGE_COLUMNS = "_from_bucket string, _processed_by string, _processed_at timestamp, _pipeline_run_id string"

# Maps bronze fields to their silver replacements; None drops the field.
_SILVER_FIELD_OVERRIDES = {
    "ts": Field("ts", "timestamp"),
    "registration": Field("registration", "timestamp"),
    "user_id": Field("user_pseudo_id", "string"),
    "first_name": None,
    "last_name": None,
}


def version_period() -> Column:
    """Return the partition value for a user version: `current`, or the month in which it ended."""
    return when(col("is_current"), CURRENT_PERIOD).otherwise(
        coalesce(utc_month("end_date"), lit("undated"))
    )


def version_bucket() -> Column:
    return when(
        col("is_current"), hash_bucket("user_pseudo_id", USER_BUCKETS)
    ).otherwise(0)


class Lakehouse:
    """The tables under one root directory. `prefix` lets several lakehouses share a catalog."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        storage: StorageConfig = StorageConfig(),
    ):
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"a namespace prefix takes letters, digits and underscores, not {prefix!r}"
            )
        self.spark = spark
        self.root = StoragePath(spark, root).qualified()
        self.prefix = prefix
        self.storage = storage
        self._tables: dict[tuple[str, str, str], Table] = {}

    def create_namespaces(self) -> None:
        for namespace in NAMESPACES:
            create_namespace(
                self.spark,
                self.storage.catalog,
                self.prefix + namespace,
                f"{self.root}/{namespace}",
            )

    def table(
        self,
        namespace: str,
        name: str,
        schema: str,
        layout: Layout,
        options: Mapping[str, str] | None = None,
    ) -> Table:
        """Return a cached table handle. The table does not have to exist yet."""
        key = (namespace, name, schema)
        if key not in self._tables:
            location_args = (self.prefix + namespace, name, f"{self.root}/{namespace}")
            self._tables[key] = Table(
                self.spark, *location_args, schema, layout, options, self.storage
            )
        return self._tables[key]

    def checkpoint(self, stream_name: str) -> Checkpoint:
        """Return the checkpoint that stores a stream's offsets and state."""
        return Checkpoint(self.spark, f"{self.root}/checkpoints/{stream_name}")

    def bronze(self, topic: Topic) -> Table:
        """Return a topic's bronze table: all valid deliveries, typed but otherwise unmodified."""
        return self.table(
            "bronze", topic.name, _event_columns(topic.fields), INGESTED_DAY_LAYOUT
        )

    def dead_letters(self, topic: Topic) -> Table:
        """Return a topic's dead-letter table: parseable fields, raw payload and, once classified, the cause."""
        schema = f"{_event_columns(topic.fields)}, corrupt_record string, cause string"
        return self.table("bronze", f"dlq_{topic.name}", schema, INGESTED_DAY_LAYOUT)

    def silver(self, topic: Topic) -> Table:
        """Return a topic's silver table: one row per message, with PII masked.

        Gold jobs find new rows by processing time and recompute windows by ingestion time, so the
        table is partitioned by both dates.
        """
        fields = tuple(
            filter(
                None,
                (
                    _SILVER_FIELD_OVERRIDES.get(field.column, field)
                    for field in topic.fields
                ),
            )
        )
        layout = Layout(
            (
                *INGESTED_DAY_LAYOUT.partitioned_by,
                partition_by_day("_processed_at", "processed_day"),
            ),
            ("ingested_at",),
        )
        return self.table(
            "silver",
            topic.name,
            f"{_event_columns(fields)}, _odd_ts bigint, {_LINEAGE_COLUMNS}",
            layout,
        )

    @property
    def vault(self) -> Table:
        """The PII vault, the only mapping from pseudonyms back to users. Restrict access to its directory.

        Runs append to it, so a user may have several rows; `plans.vault.read_vault` returns the latest.
        """
        schema = (
            "user_id bigint, first_name string, last_name string, zip string, lon double, lat double, "
            "user_pseudo_id string, updated_at timestamp, _stored_at timestamp"
        )
        day = PartitionColumn(
            "stored_day",
            "date",
            lambda: utc_day(coalesce("_stored_at", timestamp_literal(EPOCH))),
        )
        return self.table("silver", "pii_mapping", schema, Layout((day,), ("user_id",)))

    @property
    def dim_song(self) -> Table:
        schema = (
            "song_id string, song_name string, artist_name string, song_duration double"
        )
        return self.table("gold", "dim_song", schema, Layout(sorted_by=("song_id",)))

    @property
    def dim_user(self) -> Table:
        """The SCD Type 2 user dimension. Current versions are partitioned by hash bucket, closed ones by end month."""
        schema = (
            "user_pseudo_id string, level string, zip string, gender string, "
            "start_date timestamp, end_date timestamp, is_current boolean"
        )
        partition_cols = (
            PartitionColumn("period", "string", version_period),
            PartitionColumn("bucket", "int", version_bucket),
        )
        return self.table(
            "gold", "dim_user", schema, Layout(partition_cols, ("user_pseudo_id",))
        )

    @property
    def run_history(self) -> Table:
        """The run history table, with one row per incremental job run."""
        layout = Layout((partition_by_day("processed_at", "processed_day"),))
        return self.table(
            "metadata",
            "job_run_history",
            RUN_HISTORY_COLUMNS,
            layout,
            CONCURRENT_WRITE_OPTIONS,
        )


def _event_columns(fields: tuple[Field, ...]) -> str:
    return ", ".join(
        [*(f"`{field.column}` {field.type}" for field in fields), _DELIVERY_COLUMNS]
    )
