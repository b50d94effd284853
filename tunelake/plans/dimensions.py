"""Load the song dimension (append-only by default) and the user dimension (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    unix_millis,
    when,
)

from tunelake.functions.clock import from_epoch_ms, timestamp_literal
from tunelake.functions.events import all_not_null, song_id
from tunelake.functions.masking import mask_zip, pseudonymize_user_id
from tunelake.operators.deliveries import (
    ARRIVAL_ORDER,
    MESSAGE_KEY,
    get_latest_deliveries,
)
from tunelake.operators.frames import union_labelled
from tunelake.operators.ranking import first_row, last_row
from tunelake.operators.versions import (
    apply_scd2_changes,
    detect_scd2_changes,
    build_scd2_versions,
)
from tunelake.plans.incremental import Increment, run_incremental_load
from tunelake.plans.run_log import LoadResult, RunLog
from tunelake.plans.silver import silver_feed
from tunelake.session import cached
from tunelake.sources.lakehouse import CURRENT_PERIOD, USER_BUCKETS, Lakehouse
from tunelake.sources.layout import hash_bucket
from tunelake.sources.table import Table
from tunelake.topics import LISTENS, Topic

# SCD2 tracked attributes: a change in any of these opens a new user version.
USER_ATTRIBUTES = ("level", "zip", "gender")


def build_song_dimension_rows(listens_df: DataFrame, newest: bool = False) -> DataFrame:
    """Build one dimension row per song from its earliest ingested listen, or its latest if `newest` is set."""
    songs_df = listens_df.filter(all_not_null("artist", "song")).select(
        song_id(),
        col("song").alias("song_name"),
        col("artist").alias("artist_name"),
        col("duration").alias("song_duration"),
        *ARRIVAL_ORDER,
    )
    return (last_row if newest else first_row)(
        songs_df, ["song_id"], ARRIVAL_ORDER
    ).drop(*ARRIVAL_ORDER)


def load_dim_song(
    lake: Lakehouse, *, overwrite: bool = False, log: RunLog | None = None
) -> list[LoadResult]:
    """Insert songs from new silver listens. Existing songs are updated only if `overwrite` is set."""

    def load_increments(increments: list[Increment]) -> list[int]:
        table = lake.dim_song.prepare()
        songs_df = build_song_dimension_rows(increments[0].rows(), newest=overwrite)
        if overwrite:
            return [table.merge(songs_df, ["song_id"])]
        return [table.append(songs_df.join(table.read(), "song_id", "left_anti"))]

    return run_incremental_load(
        log or RunLog(lake), [silver_feed(lake, LISTENS, "dim_song")], load_increments
    )


def latest_user_states(silver_by_topic: Mapping[str, DataFrame]) -> DataFrame:
    """Return each user's tracked attributes from their latest event, by event time, across all topics.

    Ties go to the topic name that sorts last, which gives status changes the highest precedence.
    """
    order_cols = ["ts", "topic", *MESSAGE_KEY]
    events_df = union_labelled(silver_by_topic).withColumn(
        "ts", coalesce(unix_millis("ts"), "_odd_ts")
    )
    user_events_df = events_df.filter(all_not_null("user_pseudo_id")).select(
        "user_pseudo_id", *USER_ATTRIBUTES, *order_cols
    )
    return last_row(user_events_df, ["user_pseudo_id"], order_cols).drop(*order_cols)


def load_dim_user(
    lake: Lakehouse, topics: Iterable[Topic] = (LISTENS,), *, log: RunLog | None = None
) -> list[LoadResult]:
    """Apply SCD2 changes to the user dimension from new silver events in the given topics.

    With listens alone, a plan change goes undetected until the user's next play. Changes take effect
    at the batch's latest ingestion time, not the run time, so a retried or delayed run gives the same result.
    """

    def load_increments(increments: list[Increment]) -> list[int]:
        events_by_topic = {
            increment.feed.topic.name: increment.rows() for increment in increments
        }
        effective_at = max(increment.last_arrival for increment in increments)
        return [
            _apply_user_changes(
                lake.dim_user.prepare(),
                latest_user_states(events_by_topic),
                effective_at,
            )
        ] * len(increments)

    feeds = [
        silver_feed(
            lake, topic, "dim_user" if topic == LISTENS else f"dim_user_{topic.name}"
        )
        for topic in topics
    ]
    return run_incremental_load(log or RunLog(lake), feeds, load_increments)


def _apply_user_changes(
    table: Table, states_df: DataFrame, effective_at: datetime
) -> int:
    """Write only the changed user versions and return the number of incoming user states.

    Closed versions are appended, and only buckets containing changed users are rewritten. If no
    version is closed, no bucket is rewritten.
    """
    user_col = "user_pseudo_id"
    current_df = table.read(col("period") == CURRENT_PERIOD)
    with cached(
        detect_scd2_changes(current_df, states_df, user_col, USER_ATTRIBUTES)
    ) as changes_df:
        changed_bucket = when(
            col("opens") | col("closes"), hash_bucket(user_col, USER_BUCKETS)
        )
        user_count, closed_count, buckets = changes_df.agg(
            count("*"), count_if("closes"), collect_set(changed_bucket)
        ).first()
        if closed_count:
            affected_partitions = [f"{CURRENT_PERIOD}/{bucket}" for bucket in buckets]
            existing_df = table.read(
                table.layout.within(affected_partitions), refresh=False
            )
            versions_df = apply_scd2_changes(
                existing_df,
                changes_df,
                user_col,
                USER_ATTRIBUTES,
                timestamp_literal(effective_at),
            )
            table.rewrite(
                versions_df, affected_partitions, append_to=[f"{effective_at:%Y-%m}/0"]
            )
        elif buckets:
            table.append(
                apply_scd2_changes(
                    current_df.limit(0),
                    changes_df,
                    user_col,
                    USER_ATTRIBUTES,
                    timestamp_literal(effective_at),
                )
            )
    return user_count


def rebuild_dim_user(lake: Lakehouse, bronze_df: DataFrame, salt: str) -> int:
    """Rebuild the user dimension from a full bronze table, deriving versions by event time.

    Unlike the incremental load, this captures changes between runs and orders late-arriving events correctly.
    """
    events_df = get_latest_deliveries(
        bronze_df,
        "user_id",
        "level",
        mask_zip(),
        "gender",
        from_epoch_ms("ts", earliest=0).alias("start_date"),
    )
    states_df = last_row(
        events_df.filter(all_not_null("user_id", "start_date")),
        ["user_id", "start_date"],
        MESSAGE_KEY,
    )
    history_df = states_df.select(
        pseudonymize_user_id(salt), *USER_ATTRIBUTES, "start_date"
    )
    return lake.dim_user.rewrite(
        build_scd2_versions(history_df, "user_pseudo_id", USER_ATTRIBUTES)
    )


def repair_dim_user(lake: Lakehouse) -> int:
    """Deduplicate versions, close gaps, and ensure each user has exactly one current row."""
    table = lake.dim_user.prepare()
    return table.rewrite(
        build_scd2_versions(table.read(), "user_pseudo_id", USER_ATTRIBUTES)
    )
