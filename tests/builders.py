"""Helpers for building test inputs and inspecting job output."""

from __future__ import annotations

import hashlib
import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame, SparkSession

from tunelake.operators.frames import create_local_df
from tunelake.plans.run_log import LoadResult, RunLog
from tunelake.plans.silver import Lineage, mask_events, silver_job
from tunelake.sources.lakehouse import Lakehouse
from tunelake.sources.messages import MESSAGE_COLUMNS
from tunelake.sources.table import Table
from tunelake.topics import Topic

# Dummy salt, used only in tests.
SALT = "test_salt"

START = datetime(2025, 3, 3, 12, tzinfo=UTC)


def time_at(minutes: float = 0, days: int = 0) -> datetime:
    return START + timedelta(days=days, minutes=minutes)


def deliveries(
    spark: SparkSession, topic: Topic, *rows: tuple[int, datetime, dict]
) -> DataFrame:
    """Build bronze rows for Kafka partition 0 from (offset, ingestion time, non-null fields) tuples."""
    columns = ", ".join(f"{field.column} {field.type}" for field in topic.fields)
    records = [
        (*(fields.get(f.column) for f in topic.fields), 0, offset, ingested_at)
        for offset, ingested_at, fields in rows
    ]
    return create_local_df(
        spark,
        records,
        f"{columns}, kafka_partition int, kafka_offset bigint, ingested_at timestamp",
    )


def seed_silver(
    lake: Lakehouse,
    topic: Topic,
    *rows: tuple[int, datetime, dict],
    finished: bool = True,
) -> None:
    """Append events (in `deliveries` format) directly to silver, and log a successful run if `finished`."""
    lake.silver(topic).append(
        Lineage().stamp(mask_events(deliveries(lake.spark, topic, *rows), SALT), topic)
    )
    if finished:
        RunLog(lake).succeeded(
            [LoadResult(silver_job(topic), rows[0][1], rows[-1][1], len(rows))]
        )


def messages(
    spark: SparkSession, topic: Topic, *rows: tuple[int, datetime, str | None]
) -> DataFrame:
    """Build raw messages for Kafka partition 0 from (offset, ingestion time, payload) tuples."""
    records = [
        (topic.name, 0, offset, payload, ingested_at, ingested_at)
        for offset, ingested_at, payload in rows
    ]
    return create_local_df(spark, records, MESSAGE_COLUMNS)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows (nulls first) as tuples, or as scalars if there is only one column."""
    rows = [
        tuple(map(_to_utc, row))
        for row in df.select(*(columns or df.columns)).collect()
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]


def _to_utc(value: object) -> object:
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def reopen_lakehouse(lake: Lakehouse) -> Lakehouse:
    """Reopen the same storage location with an empty catalog to simulate a new process."""
    return Lakehouse(lake.spark, lake.root, f"run_{uuid.uuid4().hex}_", lake.storage)


def local_path(path: object) -> Path:
    return Path(urlparse(str(path)).path)


def data_files(table: Table, partition: str = "") -> set[Path]:
    """Return a table's Parquet files, optionally only those whose directory path contains `partition`."""
    return {
        file
        for file in local_path(table.location).rglob("*.parquet")
        if partition in str(file.parent)
    }


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_run_history(lake: Lakehouse, bucket: str, *columns: str) -> list[tuple]:
    """Return the selected columns of a bucket's run history, ordered by processing time and table name."""
    history_df = (
        lake.run_history.read()
        .filter(f"bucket_name = '{bucket}'")
        .orderBy("processed_at", "table_name")
    )
    return [tuple(row) for row in history_df.select(*columns).collect()]


def pseudo_id(user_id: int, salt: str = SALT) -> str:
    return hashlib.sha256(f"{user_id}{salt}".encode()).hexdigest()


@contextmanager
def crashing(owner: object, method: str) -> Iterator[None]:
    """Patch a method to raise an error, and assert that the `with` block fails with that error."""
    with (
        mock.patch.object(
            owner, method, side_effect=RuntimeError("provoked by the test")
        ),
        pytest.raises(Exception, match="provoked by the test"),
    ):
        yield
