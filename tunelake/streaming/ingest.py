"""Streaming ingestion into the bronze and silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions.clock import MICROSECOND
from tunelake.operators.deliveries import (
    get_earliest_deliveries,
    compute_delivery_stats,
)
from tunelake.operators.masks import build_offset_masks, filter_not_in_masks
from tunelake.plans.bronze import (
    filter_corrupt_rows,
    ingestion_stream_name,
    parse_messages,
    filter_valid_rows,
)
from tunelake.plans.run_log import LoadResult, RunLog
from tunelake.plans.silver import Lineage, mask_events, silver_job
from tunelake.plans.stored_offsets import register_pending_deliveries
from tunelake.sources.lakehouse import Lakehouse
from tunelake.streaming.batches import EVERY_TEN_SECONDS, MicroBatch, start_stream
from tunelake.topics import Topic


def start_bronze(
    lake: Lakehouse,
    messages: DataFrame,
    topic: Topic,
    every: str | None = EVERY_TEN_SECONDS,
) -> StreamingQuery:
    """Append a topic's raw messages to its bronze table, routing corrupt ones to its dead-letter table.

    Each payload is parsed once, and valid rows are written by the task that read them, without a
    shuffle. Redeliveries are kept; the silver job deduplicates them.
    """
    bronze = lake.bronze(topic).create()
    dead_letters = lake.dead_letters(topic).create()

    def process_batch(batch: MicroBatch, batch_df: DataFrame) -> None:
        parsed_df = batch.cache(batch_df)
        batch.append(bronze, filter_valid_rows(parsed_df), rebalance=False)
        batch.append(dead_letters, filter_corrupt_rows(parsed_df))

    return start_stream(
        lake,
        ingestion_stream_name(topic),
        parse_messages(messages, topic),
        process_batch,
        every,
    )


def start_silver_stream(
    lake: Lakehouse,
    deliveries_df: DataFrame,
    topic: Topic,
    salt: str,
    every: str | None = EVERY_TEN_SECONDS,
) -> StreamingQuery:
    """Mask each message's first delivery and append it to silver, as an alternative to the scheduled load.

    Messages are deduplicated against the table itself, which covers writes by this stream, an earlier attempt
    at the batch and the scheduled load. Batches are logged as runs of the silver job, which gives gold jobs
    the table's high-water mark.
    """
    silver = lake.silver(topic).create()
    run_log = RunLog(lake)
    job = silver_job(topic)

    def process_batch(batch: MicroBatch, batch_df: DataFrame) -> None:
        messages_df = batch.cache(get_earliest_deliveries(batch_df))
        stats = compute_delivery_stats(messages_df)

        def append_and_log() -> None:
            existing_df = register_pending_deliveries(lake, topic, stats)
            new_df = (
                messages_df
                if existing_df is None
                else filter_not_in_masks(messages_df, build_offset_masks(existing_df))
            )
            rows_written = silver.append(
                Lineage().stamp(mask_events(new_df, salt), topic)
            )
            run_log.succeeded(
                [
                    LoadResult(
                        job,
                        stats.first_arrival - MICROSECOND,
                        stats.last_arrival,
                        rows_written,
                    )
                ]
            )

        if stats.deliveries:
            batch.write(append_and_log)

    return start_stream(
        lake, f"silver_{topic.name}", deliveries_df, process_batch, every
    )
