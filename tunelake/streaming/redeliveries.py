"""Deduplicate redelivered messages across batches and restarts, with no limit on lateness.

Processed offsets are stored as bitmasks, using about one bit per message.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tunelake.functions.clock import timestamp_literal
from tunelake.operators.deliveries import (
    get_earliest_deliveries,
    compute_delivery_stats,
)
from tunelake.operators.masks import (
    MASK_COLUMNS,
    WORD_BITS,
    WORD_KEY,
    build_offset_masks,
    merge_masks,
    filter_not_in_masks,
)
from tunelake.streaming.batches import MicroBatch
from tunelake.streaming.state import AppendState


class DeduplicatedBatch(NamedTuple):
    """A batch's new messages, with its minimum (`start`) and maximum (`clock`, the stream time) `ingested_at`."""

    rows: DataFrame
    start: datetime | None
    clock: datetime | None

    def within(self, timestamp_col: str, max_age: timedelta) -> Column:
        """Check that a timestamp is at most `max_age` behind stream time. Nothing expires in an empty batch."""
        return (
            col(timestamp_col) >= timestamp_literal(self.clock - max_age)
            if self.clock
            else lit(True)
        )


def deduplicate_messages(
    batch: MicroBatch, deliveries_df: DataFrame, state_name: str = "messages"
) -> DeduplicatedBatch:
    """Return the earliest delivery of each message not seen in a previous batch.

    The input must come from a single topic. When reading several topics, use a distinct `state_name` for each.
    """
    state = AppendState(f"seen_{state_name}", MASK_COLUMNS, _compact_bitmasks)
    messages_df = batch.cache(get_earliest_deliveries(deliveries_df))
    stats = compute_delivery_stats(messages_df)
    batch.remember(state, build_offset_masks(messages_df))
    seen_masks_df = batch.recall(state).filter(stats.covers("word", WORD_BITS))
    return DeduplicatedBatch(
        filter_not_in_masks(messages_df, seen_masks_df),
        stats.first_arrival,
        stats.last_arrival,
    )


def _compact_bitmasks(masks: DataFrame) -> DataFrame:
    """Merge bitmasks and sort them so that lookups can skip files containing old offsets."""
    return merge_masks(masks).orderBy(*WORD_KEY)
