"""Record lag and throughput metrics for each streaming query, one row per micro-batch."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

from tunelake.operators.frames import create_local_df
from tunelake.sources.lakehouse import CONCURRENT_WRITE_OPTIONS, Lakehouse
from tunelake.sources.layout import Layout, partition_by_day
from tunelake.sources.table import Table

logger = logging.getLogger(__name__)

LagFunction = Callable[[StreamingQueryProgress], int | None]

_PROGRESS_SCHEMA = (
    "query_name string, batch_id bigint, started_at timestamp, input_rows bigint, duration_ms bigint, "
    "messages_per_minute double, offsets_behind bigint, state_rows bigint"
)
_OFFSETS = "stream_offsets"


def progress_table(lake: Lakehouse) -> Table:
    layout = Layout((partition_by_day("started_at", "started_day"),))
    return lake.table(
        "metadata",
        "stream_progress",
        _PROGRESS_SCHEMA,
        layout,
        CONCURRENT_WRITE_OPTIONS,
    )


def kafka_lag(progress: StreamingQueryProgress) -> int | None:
    """Return the maximum offset lag across partitions, as reported by the Kafka source."""
    source_lags = (
        source.metrics.get("maxOffsetsBehindLatest") for source in progress.sources
    )
    return max(
        (int(float(lag)) for lag in source_lags if lag is not None), default=None
    )


class ArchiveLag:
    """Compute the equivalent of `kafka_lag` for a topic replay, relative to the archive's end offsets.

    The archive is scanned once to collect the offset range of each Kafka partition. After that, the
    stream reports its current offsets through observed metrics.
    """

    def __init__(self, archive_df: DataFrame):
        offset_ranges = (
            archive_df.groupBy("kafka_partition")
            .agg(F.min("kafka_offset"), F.max("kafka_offset"))
            .collect()
        )
        self._positions = {
            partition: min_offset - 1 for partition, min_offset, _ in offset_ranges
        }
        self._ends = {
            partition: max_offset for partition, _, max_offset in offset_ranges
        }

    def watch(self, messages_df: DataFrame) -> DataFrame:
        """Attach an observed metric that reports the maximum offset per partition in each batch."""
        max_offsets = (
            F.max(when(col("kafka_partition") == partition, col("kafka_offset")))
            for partition in self._ends
        )
        return messages_df.observe(
            _OFFSETS, array(*max_offsets).cast("array<bigint>").alias("highest")
        )

    def __call__(self, progress: StreamingQueryProgress) -> int | None:
        for partition, offset in zip(
            self._ends, progress.observedMetrics[_OFFSETS].highest, strict=True
        ):
            if offset is not None:
                self._positions[partition] = max(self._positions[partition], offset)
        return max(
            (
                end_offset - self._positions[partition]
                for partition, end_offset in self._ends.items()
            ),
            default=None,
        )


@contextmanager
def recording_progress(lake: Lakehouse, lag: LagFunction = kafka_lag) -> Iterator[None]:
    """Record metrics for each non-empty batch of the lakehouse's queries started in the `with` block.

    On exit, wait until all batches of terminated queries are recorded, and raise if any batch could not be.
    """
    listener = _ProgressListener(lake, lag)
    lake.spark.streams.addListener(listener)
    try:
        yield
        listener.drain()
    finally:
        lake.spark.streams.removeListener(listener)


class _ProgressListener(StreamingQueryListener):
    def __init__(self, lake: Lakehouse, lag: LagFunction):
        self._lake = lake
        self._table = progress_table(lake).create()
        self._lag = lag
        self._running = set()
        self._changed = threading.Condition()
        self._first_error: Exception | None = None

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if (event.name or "").startswith(self._lake.prefix):
            with self._changed:
                self._running.add(event.runId)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId not in self._running or not progress.numInputRows:
            return
        try:
            self._table.append(
                create_local_df(
                    self._lake.spark, [self._row(progress)], _PROGRESS_SCHEMA
                )
            )
        except Exception as error:
            logger.exception(
                "could not record batch %s of %s", progress.batchId, progress.name
            )
            self._first_error = self._first_error or error

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._running.discard(event.runId)
            self._changed.notify_all()

    def drain(self) -> None:
        """Wait for pending events of stopped queries. A termination event follows the query's last progress event."""
        active_run_ids = {query.runId for query in self._lake.spark.streams.active}
        with self._changed:
            self._changed.wait_for(
                lambda: active_run_ids.issuperset(map(str, self._running))
            )
        if self._first_error:
            raise self._first_error

    def _row(self, progress: StreamingQueryProgress) -> tuple:
        return (
            progress.name.removeprefix(self._lake.prefix),
            progress.batchId,
            datetime.fromisoformat(progress.timestamp),
            progress.numInputRows,
            progress.batchDuration,
            60 * progress.processedRowsPerSecond,
            self._lag(progress),
            sum(operator.numRowsTotal for operator in progress.stateOperators),
        )
