"""Aggregations for the three fact tables, over five-minute windows of ingestion time.

`user_col` names the user identifier column, so the same code works on both silver and bronze.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, lit

from tunelake.functions.clock import FIVE_MINUTES, shift_timestamp, window_start
from tunelake.functions.events import (
    is_error,
    is_play,
    is_on_plan,
    all_not_null,
    song_id,
    total,
)
from tunelake.operators.frames import union_all


def arrival_window() -> Column:
    return window_start("ingested_at").alias("window_start")


def with_window_end(df: DataFrame) -> DataFrame:
    """Add `window_end` and move both window columns to the front."""
    other_cols = [column for column in df.columns if column != "window_start"]
    return df.select(
        "window_start",
        shift_timestamp("window_start", FIVE_MINUTES).alias("window_end"),
        *other_cols,
    )


def aggregate_user_activity(
    listens_df: DataFrame, page_views_df: DataFrame, user_col: str = "user_pseudo_id"
) -> DataFrame:
    """Aggregate distinct songs, listening time and page views per window and user. Guests share one row.

    Both topics are unioned and aggregated together to avoid an outer join on a nullable key.
    """
    events_df = union_all(
        [
            listens_df.select(arrival_window(), user_col, "song", "duration"),
            page_views_df.select(
                arrival_window(), user_col, lit(True).alias("is_view")
            ),
        ]
    )
    return with_window_end(
        events_df.groupBy("window_start", user_col).agg(
            count_distinct("song").alias("songs_played"),
            total("duration").alias("listen_duration"),
            count("is_view").alias("page_views"),
        )
    )


def aggregate_top_content(listens_df: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Count plays by window, song and any extra grouping columns."""
    grouped_plays = listens_df.filter(all_not_null("artist", "song")).groupBy(
        arrival_window(), song_id(), *extra_group_cols
    )
    return with_window_end(grouped_plays.agg(count("*").alias("play_count")))


def aggregate_platform_health(
    page_views_df: DataFrame, user_col: str = "user_pseudo_id"
) -> DataFrame:
    """Count active, paid and free users, listens, page views and errors per window."""
    traffic_df = page_views_df.select(arrival_window(), user_col, *traffic_columns())
    return with_window_end(
        aggregate_health_totals(
            sum_traffic(traffic_df, "window_start", user_col), user_col, "window_start"
        )
    )


def traffic_columns() -> list[Column]:
    """Return the flags and counters that each page view contributes to the platform health metrics."""
    return [
        is_on_plan("paid").alias("is_paid"),
        is_on_plan("free").alias("is_free"),
        is_play().cast("bigint").alias("listens"),
        lit(1).cast("bigint").alias("page_views"),
        is_error().cast("bigint").alias("errors"),
    ]


def sum_traffic(traffic_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate `traffic_columns` to one row per group, keeping the same metric columns."""
    return traffic_df.groupBy(*group_cols).agg(
        *(bool_or(flag).alias(flag) for flag in ("is_paid", "is_free")),
        *(
            F.sum(counter).alias(counter)
            for counter in ("listens", "page_views", "errors")
        ),
    )


def aggregate_health_totals(
    user_traffic_df: DataFrame, user_col: str, *group_cols: str
) -> DataFrame:
    """Compute platform health metrics from traffic pre-aggregated to one row per group and user.

    Counting these rows avoids three distinct counts, each of which would replicate every event.
    """
    has_user_id = col(user_col).isNotNull()
    return user_traffic_df.groupBy(*group_cols).agg(
        count(user_col).alias("active_users"),
        count_if(has_user_id & col("is_paid")).alias("paid_users"),
        count_if(has_user_id & col("is_free")).alias("free_users"),
        total("listens").alias("total_listens"),
        total("page_views").alias("total_page_views"),
        total("errors").alias("total_errors"),
    )
