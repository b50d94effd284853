"""Windowed streaming aggregations. Inputs are parsed messages in arrival order and may contain duplicates."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions.clock import (
    FIVE_MINUTES,
    HOUR,
    YEAR_9999_MS,
    from_epoch_ms,
    timestamp_literal,
    shift_timestamp,
    window_start,
)
from tunelake.functions.events import all_not_null, song_id, total
from tunelake.functions.masking import pseudonymize_user_id
from tunelake.operators.deliveries import ARRIVAL_ORDER
from tunelake.operators.frames import union_all
from tunelake.operators.ranking import top_k
from tunelake.plans.facts import PLATFORM_HEALTH
from tunelake.plans.measures import (
    arrival_window,
    aggregate_health_totals,
    sum_traffic,
    traffic_columns,
    with_window_end,
)
from tunelake.sources.checkpoints import BATCH_ID
from tunelake.sources.lakehouse import INGESTED_DAY_LAYOUT, Lakehouse
from tunelake.sources.layout import Layout, partition_by_month
from tunelake.sources.table import Table
from tunelake.streaming.batches import EVERY_TEN_SECONDS, MicroBatch, start_stream
from tunelake.streaming.redeliveries import deduplicate_messages
from tunelake.streaming.state import OverwriteState

ALLOWED_LATENESS = timedelta(minutes=1)
CHART_SIZE = 5
CHART_WINDOW = HOUR
CHART_SLIDE = timedelta(minutes=15)

_WINDOW_SCHEMA = "window_start timestamp, window_end timestamp"
_OPEN_TRAFFIC = OverwriteState(
    "open_traffic",
    "window_start timestamp, user_pseudo_id string, is_paid boolean, is_free boolean, "
    "listens bigint, page_views bigint, errors bigint",
)
_RECENT_PLAYS = OverwriteState(
    "recent_plays", "pane timestamp, song_id string, play_count bigint"
)


def start_platform_health(
    lake: Lakehouse,
    page_views_df: DataFrame,
    salt: str,
    every: str | None = EVERY_TEN_SECONDS,
) -> StreamingQuery:
    """Stream upserts into the platform health fact table, replacing its scheduled load.

    Per-user aggregates for the open window are kept in state, so distinct counts stay exact across batches.
    """
    table = PLATFORM_HEALTH.table(lake).create()
    user_col = "user_pseudo_id"

    def process_batch(batch: MicroBatch, deliveries_df: DataFrame) -> None:
        deduped_batch = deduplicate_messages(batch, deliveries_df)
        combined_df = union_all(
            [
                batch.recall(_OPEN_TRAFFIC),
                deduped_batch.rows.select(
                    "*", arrival_window(), pseudonymize_user_id(salt)
                ),
            ]
        )
        user_traffic_df = batch.cache(
            sum_traffic(combined_df, "window_start", user_col)
        )
        batch.upsert(
            table,
            with_window_end(
                aggregate_health_totals(user_traffic_df, user_col, "window_start")
            ),
            PLATFORM_HEALTH.keys,
        )
        batch.remember(
            _OPEN_TRAFFIC,
            user_traffic_df.filter(deduped_batch.within("window_start", FIVE_MINUTES)),
        )

    traffic_df = page_views_df.select(*ARRIVAL_ORDER, "user_id", *traffic_columns())
    return start_stream(lake, "platform_health", traffic_df, process_batch, every)


def event_time_plays_table(lake: Lakehouse) -> Table:
    """Return the table of play counts, with one row per event-time window.

    The table is unpartitioned because each incorrect client clock would create an extra partition.
    """
    schema = f"{_WINDOW_SCHEMA}, plays bigint, late_plays bigint, listen_duration double, {BATCH_ID} bigint"
    return lake.table(
        "gold", "event_time_plays", schema, Layout(sorted_by=("window_start",))
    )


def late_plays_table(lake: Lakehouse) -> Table:
    schema = "ingested_at timestamp, kafka_partition int, kafka_offset bigint, ts timestamp, duration double"
    return lake.table("silver", "late_plays", schema, INGESTED_DAY_LAYOUT)


def start_event_time_plays(
    lake: Lakehouse,
    listens_df: DataFrame,
    every: str | None = EVERY_TEN_SECONDS,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Count plays per event-time window and route late plays to a separate table.

    A play is late if it is ingested more than `allowed_lateness` after its window ends. A watermark on
    client timestamps would depend on batch boundaries, and a single clock running ahead would make all
    other plays late.
    """
    counts_table = event_time_plays_table(lake).create()
    late_table = late_plays_table(lake).create()

    def process_batch(batch: MicroBatch, deliveries_df: DataFrame) -> None:
        plays_df = deduplicate_messages(batch, deliveries_df).rows.filter(
            all_not_null("ts")
        )
        is_late = col("ingested_at") > shift_timestamp(
            window_start("ts"), FIVE_MINUTES + allowed_lateness
        )
        windowed_df = plays_df.groupBy(window_start("ts").alias("window_start")).agg(
            count_if(~is_late).alias("plays"),
            count_if(is_late).alias("late_plays"),
            total(when(~is_late, col("duration"))).alias("listen_duration"),
        )
        batch.add(
            counts_table, with_window_end(windowed_df), ["window_start", "window_end"]
        )
        batch.append(late_table, plays_df.filter(is_late))

    timestamped_df = listens_df.select(
        *ARRIVAL_ORDER, from_epoch_ms("ts", 0, YEAR_9999_MS).alias("ts"), "duration"
    )
    return start_stream(lake, "event_time_plays", timestamped_df, process_batch, every)


def trending_table(lake: Lakehouse) -> Table:
    """Return the trending songs table, partitioned by month because it gains only a few hundred rows a day."""
    schema = f"{_WINDOW_SCHEMA}, chart_rank int, song_id string, play_count bigint, is_new boolean"
    return lake.table(
        "gold",
        "trending_songs",
        schema,
        Layout((partition_by_month("window_start", "window_month"),)),
    )


def start_trending_songs(
    lake: Lakehouse, listens_df: DataFrame, every: str | None = EVERY_TEN_SECONDS
) -> StreamingQuery:
    """Rank the most played songs per one-hour sliding window, flagging those not yet in the song dimension.

    Plays are pre-aggregated into 15-minute panes, so only the counts are expanded into the four overlapping
    windows. A window's ranking never loses rows, so upserting by rank fully replaces it.
    """
    table = trending_table(lake).create()

    def process_batch(batch: MicroBatch, deliveries_df: DataFrame) -> None:
        deduped_batch = deduplicate_messages(batch, deliveries_df)
        plays_df = deduped_batch.rows.filter(all_not_null("song_id")).select(
            window_start("ingested_at", CHART_SLIDE).alias("pane"),
            "song_id",
            lit(1).alias("play_count"),
        )
        pane_counts_df = batch.cache(
            _sum_plays(union_all([batch.recall(_RECENT_PLAYS), plays_df]), "pane")
        )
        batch.remember(
            _RECENT_PLAYS,
            pane_counts_df.filter(deduped_batch.within("pane", CHART_WINDOW)),
        )
        if deduped_batch.start:
            updated_rankings_df = _rank_top_songs(
                pane_counts_df, deduped_batch.start, lake.dim_song.read()
            )
            batch.upsert(table, updated_rankings_df, ["window_start", "chart_rank"])

    return start_stream(
        lake,
        "trending_songs",
        listens_df.select(*ARRIVAL_ORDER, song_id()),
        process_batch,
        every,
    )


def _sum_plays(plays_df: DataFrame, *group_cols: str) -> DataFrame:
    return plays_df.groupBy(*group_cols, "song_id").agg(
        F.sum("play_count").alias("play_count")
    )


def _rank_top_songs(
    pane_counts_df: DataFrame, cutoff: datetime, dim_song_df: DataFrame
) -> DataFrame:
    """Return the top `CHART_SIZE` songs for each window that ends after `cutoff`."""
    sliding_window = window(
        "pane", f"{CHART_WINDOW.seconds} seconds", f"{CHART_SLIDE.seconds} seconds"
    )
    windowed_df = pane_counts_df.withColumn("window", sliding_window).select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "song_id",
        "play_count",
    )
    counts_df = _sum_plays(
        windowed_df.filter(col("window_end") > timestamp_literal(cutoff)),
        "window_start",
        "window_end",
    )
    top_songs_df = top_k(
        counts_df,
        ["window_start"],
        [desc("play_count"), "song_id"],
        CHART_SIZE,
        "chart_rank",
    )
    known_songs_df = dim_song_df.select("song_id", lit(False).alias("is_new"))
    return top_songs_df.join(known_songs_df, "song_id", "left").fillna(True, ["is_new"])
