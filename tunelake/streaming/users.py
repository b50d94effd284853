"""Per-user streaming queries. Inputs are parsed messages in arrival order and may contain duplicates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions.clock import shift_timestamp, window_start
from tunelake.functions.events import all_not_null, normalize_level, total
from tunelake.functions.masking import pseudonymize_user_id
from tunelake.operators.deliveries import ARRIVAL_ORDER, MESSAGE_KEY
from tunelake.operators.frames import union_all
from tunelake.operators.ranking import last_row
from tunelake.operators.timeline import (
    with_ordered_scans,
    quantile_slices,
    previous_row,
)
from tunelake.sources.checkpoints import BATCH_ID
from tunelake.sources.lakehouse import Lakehouse
from tunelake.sources.layout import Layout, partition_by_day
from tunelake.sources.table import Table
from tunelake.streaming.batches import (
    EVERY_TEN_SECONDS,
    MicroBatch,
    read_committed_state,
    start_stream,
)
from tunelake.streaming.redeliveries import deduplicate_messages
from tunelake.streaming.state import AppendState, OverwriteState

LISTENING_SESSION_GAP = timedelta(minutes=30)

_LISTENING_SESSIONS_NAME = "listening_sittings"
_OPEN_LISTENING_SESSIONS = OverwriteState(
    "open_sittings",
    "user_pseudo_id string, first_at timestamp, last_at timestamp, plays bigint, listen_duration double",
)

_LEVEL_ORDER = ["ingested_at", "ts", *MESSAGE_KEY]
_LEVELS = AppendState(
    "levels",
    "user_pseudo_id string, level string, ingested_at timestamp, ts bigint, kafka_partition int, kafka_offset bigint",
    fold=lambda levels_df: last_row(levels_df, ["user_pseudo_id"], _LEVEL_ORDER),
)


def listening_sessions_table(lake: Lakehouse) -> Table:
    """Return the table of closed listening sessions."""
    return lake.table(
        "gold",
        _LISTENING_SESSIONS_NAME,
        _OPEN_LISTENING_SESSIONS.columns,
        Layout((partition_by_day("last_at", "last_day"),)),
    )


def read_all_listening_sessions(lake: Lakehouse) -> DataFrame:
    """Return closed listening sessions plus those still open when the stream stopped."""
    return union_all(
        [
            listening_sessions_table(lake).read().drop(BATCH_ID),
            read_committed_state(
                lake, _LISTENING_SESSIONS_NAME, _OPEN_LISTENING_SESSIONS
            ),
        ]
    )


def start_listening_sessions(
    lake: Lakehouse,
    listens_df: DataFrame,
    salt: str,
    every: str | None = EVERY_TEN_SECONDS,
    gap: timedelta = LISTENING_SESSION_GAP,
) -> StreamingQuery:
    """Sessionize each user's listens, closing a session after more than `gap` of inactivity.

    A session moves from state to the output table as soon as stream time passes its timeout.
    """
    table = listening_sessions_table(lake).create()

    def process_batch(batch: MicroBatch, deliveries_df: DataFrame) -> None:
        deduped_batch = deduplicate_messages(batch, deliveries_df)
        partial_sessions_df = _build_partial_sessions(
            deduped_batch.rows.filter(all_not_null("user_id")), gap, salt
        )
        sessions_df = batch.cache(
            _merge_partial_sessions(
                union_all(
                    [batch.recall(_OPEN_LISTENING_SESSIONS), partial_sessions_df]
                ),
                gap,
            )
        )
        is_open = deduped_batch.within("last_at", gap)
        batch.append(table, sessions_df.filter(~is_open))
        batch.remember(_OPEN_LISTENING_SESSIONS, sessions_df.filter(is_open))

    return start_stream(
        lake,
        _LISTENING_SESSIONS_NAME,
        listens_df.select(*ARRIVAL_ORDER, "user_id", "duration"),
        process_batch,
        every,
    )


def _build_partial_sessions(
    listens_df: DataFrame, gap: timedelta, salt: str
) -> DataFrame:
    """Pre-aggregate each user's listens into tumbling windows of length `gap`.

    Listens in one window always share a session, so even the most active user needs only one row per window.
    """
    windowed_df = listens_df.groupBy("user_id", window_start("ingested_at", gap)).agg(
        F.min("ingested_at").alias("first_at"),
        F.max("ingested_at").alias("last_at"),
        count("*").alias("plays"),
        total("duration").alias("listen_duration"),
    )
    return windowed_df.select(
        pseudonymize_user_id(salt), "first_at", "last_at", "plays", "listen_duration"
    )


def _merge_partial_sessions(
    partial_sessions_df: DataFrame, gap: timedelta
) -> DataFrame:
    user_window = Window.partitionBy("user_pseudo_id").orderBy("first_at", "last_at")
    flagged_df = partial_sessions_df.withColumn(
        "after_gap",
        col("first_at") > shift_timestamp(lag("last_at").over(user_window), gap),
    )
    sessionized_df = flagged_df.withColumn(
        "sitting", count_if("after_gap").over(user_window)
    )
    sessions_df = sessionized_df.groupBy("user_pseudo_id", "sitting").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("plays").alias("plays"),
        F.sum("listen_duration").alias("listen_duration"),
    )
    return sessions_df.drop("sitting")


def level_changes_table(lake: Lakehouse) -> Table:
    schema = (
        "kafka_partition int, kafka_offset bigint, user_pseudo_id string, changed_at timestamp, "
        "old_level string, new_level string"
    )
    return lake.table(
        "gold",
        "level_changes",
        schema,
        Layout((partition_by_day("changed_at", "changed_day"),)),
    )


def start_level_changes(
    lake: Lakehouse,
    page_views_df: DataFrame,
    salt: str,
    every: str | None = EVERY_TEN_SECONDS,
) -> StreamingQuery:
    """Append a change record whenever a user's subscription level differs from their previous message.

    Each batch appends state only for new users and users whose level changed.
    """
    table = level_changes_table(lake).create()
    user_col = "user_pseudo_id"

    def process_batch(batch: MicroBatch, deliveries_df: DataFrame) -> None:
        events_df = deduplicate_messages(batch, deliveries_df).rows.filter(
            all_not_null("user_id") & col("level").isin("free", "paid")
        )
        events_df = batch.cache(
            events_df.select(pseudonymize_user_id(salt), "level", *_LEVEL_ORDER)
        )
        prior_levels_df = batch.recall(_LEVELS).join(
            events_df.select(user_col).distinct(), user_col, "left_semi"
        )
        with_previous_df = with_ordered_scans(
            union_all([prior_levels_df, events_df.withColumn("is_new", lit(True))]),
            [user_col],
            _LEVEL_ORDER,
            quantile_slices(events_df, [user_col], _LEVEL_ORDER),
            previous=previous_row("level", "is_new"),
        )
        level_updates_df = batch.cache(
            with_previous_df.filter(
                col("is_new") & ~col("level").eqNullSafe(col("previous.level"))
            )
        )
        changes_df = level_updates_df.filter(all_not_null("previous")).select(
            *MESSAGE_KEY,
            user_col,
            col("ingested_at").alias("changed_at"),
            col("previous.level").alias("old_level"),
            col("level").alias("new_level"),
        )
        batch.append(table, changes_df)
        batch.remember(
            _LEVELS, _LEVELS.fold(level_updates_df.select(*events_df.columns))
        )

    levels_df = page_views_df.select(*_LEVEL_ORDER, "user_id", normalize_level())
    return start_stream(lake, "level_changes", levels_df, process_batch, every)
