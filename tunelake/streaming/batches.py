"""Micro-batch processing with exactly-once writes to Parquet tables.

Spark replays a batch if the job fails before committing it. A batch handler is idempotent if it derives
its writes only from the batch's rows and the state of earlier batches, and performs them through
`MicroBatch`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tunelake.operators.merge import add_measures_once
from tunelake.session import STREAM_SETTINGS, cached, default_settings, run_concurrently
from tunelake.sources.checkpoints import BATCH_ID
from tunelake.sources.lakehouse import Lakehouse
from tunelake.sources.table import Table
from tunelake.streaming.state import OverwriteState

EVERY_TEN_SECONDS = "10 seconds"


class MicroBatch:
    """A single attempt at a micro-batch. Writes are queued and run concurrently after the handler returns."""

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        batch_id: int,
        is_retry: bool,
        caches: ExitStack,
    ):
        self.id = batch_id
        self.spark = spark
        self._checkpoint = checkpoint
        self._is_retry = is_retry
        self._caches = caches
        self._writes: list[Callable[[], object]] = []

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache `df` until the batch ends."""
        return self._caches.enter_context(cached(df))

    def recall(self, state: OverwriteState) -> DataFrame:
        return state.read(self.spark, self._checkpoint, self.id)

    def remember(self, state: OverwriteState, df: DataFrame) -> None:
        """Save state for later batches. A handler must do so in every batch, even if `df` is empty."""
        self.write(partial(state.write, self._checkpoint, self.id, df))

    def append(self, table: Table, df: DataFrame, rebalance: bool = True) -> None:
        """Append to a day-partitioned table, skipping rows written by an earlier attempt at this batch."""
        self.write(partial(table.append, self.unwritten(table, df), rebalance))

    def unwritten(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the rows that `append` would write, tagged with the batch ID. Duplicate rows are preserved."""
        tagged_df = df.withColumn(BATCH_ID, lit(self.id).cast("bigint"))
        if not (self._is_retry and BATCH_ID in table.read().columns):
            return tagged_df
        day_column = table.layout.partitioned_by[0]
        days = [
            value for (value,) in df.select(day_column.value()).distinct().collect()
        ]
        written_df = table.read(
            col(day_column.name).isin(days) & (col(BATCH_ID) == self.id)
        )
        return tagged_df.exceptAll(written_df.select(*tagged_df.columns))

    def upsert(self, table: Table, df: DataFrame, keys: Sequence[str]) -> None:
        self.write(partial(table.merge, df, keys))

    def add(self, table: Table, df: DataFrame, keys: Sequence[str]) -> None:
        """Increment the stored measures, skipping rows that already include this batch."""
        tagged_df = df.withColumn(BATCH_ID, lit(self.id).cast("bigint"))
        self.write(
            partial(
                table.merge, tagged_df, keys, partial(add_measures_once, stamp=BATCH_ID)
            )
        )

    def write(self, action: Callable[[], object]) -> None:
        """Queue a custom write, which must be idempotent."""
        self._writes.append(action)

    def run_writes(self) -> None:
        run_concurrently(self.spark, self._writes)


BatchHandler = Callable[[MicroBatch, DataFrame], None]


def start_stream(
    lake: Lakehouse,
    name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `handler` on each micro-batch of a stream, resuming from the checkpoint called `name`.

    If `every` is a trigger interval, the query runs until stopped. If it is None, the query processes the
    available data and terminates. A handler that uses its input more than once should cache it.
    """
    checkpoint = lake.checkpoint(name)
    uncommitted_batch_id = checkpoint.unfinished_batch()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # Spark disables AQE for stateful streams, but the handler runs ordinary batch queries.
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        with ExitStack() as caches:
            batch = MicroBatch(
                spark,
                checkpoint.folder,
                batch_id,
                batch_id == uncommitted_batch_id,
                caches,
            )
            handler(batch, batch_df)
            batch.run_writes()

    writer = (
        stream_df.writeStream.queryName(lake.prefix + name)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with default_settings(stream_df.sparkSession, STREAM_SETTINGS):
        return writer.option("checkpointLocation", checkpoint.location).start()


def read_committed_state(
    lake: Lakehouse, name: str, state: OverwriteState
) -> DataFrame:
    """Read a stopped stream's state as of its last committed batch."""
    checkpoint = lake.checkpoint(name)
    return state.read(lake.spark, checkpoint.folder, checkpoint.finished_batches())
