"""Live rates of corrupt payloads, to detect error spikes before the hourly quality gate does."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery

from tunelake.operators.frames import union_labelled
from tunelake.plans.bronze import parse_messages
from tunelake.plans.gates import rate_columns
from tunelake.sources.lakehouse import Lakehouse
from tunelake.sources.layout import Layout, partition_by_month
from tunelake.sources.table import Table
from tunelake.streaming.batches import EVERY_TEN_SECONDS, MicroBatch, start_stream
from tunelake.streaming.kpis import ALLOWED_LATENESS
from tunelake.topics import Topic


def error_rate_table(lake: Lakehouse) -> Table:
    columns = "topic string, window_start timestamp, valid_count bigint, dlq_count bigint, error_rate double, alert boolean"
    return lake.table(
        "metadata",
        "dead_letter_rates",
        columns,
        Layout((partition_by_month("window_start", "window_month"),)),
    )


def start_error_rates(
    lake: Lakehouse,
    messages: Mapping[Topic, DataFrame],
    every: str | None = EVERY_TEN_SECONDS,
) -> StreamingQuery:
    """Maintain counts of valid and corrupt deliveries per topic and five-minute window.

    Each topic has its own watermark, so a window stays open until the slowest topic has passed it.
    """
    table = error_rate_table(lake).create()
    flagged_streams = {
        topic.name: parse_messages(stream_df, topic)
        .select("ingested_at", col("corrupt_record").isNotNull().alias("is_dead"))
        .withWatermark("ingested_at", ALLOWED_LATENESS)
        for topic, stream_df in messages.items()
    }
    windows_df = (
        union_labelled(flagged_streams)
        .groupBy("topic", window("ingested_at", "5 minutes"))
        .agg(*rate_columns())
    )
    rates_df = windows_df.withColumn("window_start", col("window.start")).drop(
        "window", "blocks_run"
    )

    def process_batch(batch: MicroBatch, updates_df: DataFrame) -> None:
        batch.upsert(table, updates_df, ["topic", "window_start"])

    return start_stream(
        lake, "dead_letter_rates", rates_df, process_batch, every, output_mode="update"
    )
