"""Streaming jobs that monitor logins. They expect typed deliveries in arrival order."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions.clock import MICROSECOND, from_micros, timestamp_literal
from tunelake.functions.events import all_not_null
from tunelake.functions.masking import pseudonymize_user_id
from tunelake.operators.deliveries import ARRIVAL_ORDER, MESSAGE_KEY
from tunelake.operators.frames import create_local_df, union_all, union_labelled
from tunelake.operators.ranges import with_range_totals
from tunelake.sources.checkpoints import BATCH_ID
from tunelake.sources.lakehouse import Lakehouse
from tunelake.sources.layout import Layout, partition_by_day, partition_by_month
from tunelake.sources.table import Table
from tunelake.streaming.batches import (
    EVERY_TEN_SECONDS,
    MicroBatch,
    read_committed_state,
    start_stream,
)
from tunelake.streaming.redeliveries import DeduplicatedBatch, deduplicate_messages
from tunelake.streaming.state import AppendState, OverwriteState

LISTEN_MATCH_WINDOW = timedelta(minutes=10)
FAILURE_WINDOW = timedelta(minutes=5)
FAILURE_ALERT_THRESHOLD = 5

_USER_SESSION_KEY = ["user_pseudo_id", "session_id"]
_LOGIN_LISTENS = "login_listens"
_MATCH_COLUMNS = (
    "kafka_partition int, kafka_offset bigint, session_id bigint, login_at timestamp, "
    "listens bigint, first_listen_at timestamp, user_pseudo_id string"
)
_OPEN_LOGINS = OverwriteState("open_logins", _MATCH_COLUMNS)
_LISTEN_COLUMNS = (
    "user_pseudo_id string, session_id bigint, ingested_at timestamp, listens bigint"
)
_CLOCKS = OverwriteState("clocks", "side string, clock timestamp")


def _merge_session_states(sessions_df: DataFrame) -> DataFrame:
    return sessions_df.groupBy("session_id").agg(
        F.min("alert_at").alias("alert_at"),
        min_by("failures_at_alert", "alert_at").alias("failures_at_alert"),
        F.sum("total_failures").alias("total_failures"),
    )


_RECENT_FAILURES = OverwriteState(
    "recent_failures", "session_id bigint, ingested_at timestamp, failures bigint"
)
_FAILED_SESSIONS = AppendState(
    "failed_sessions",
    "session_id bigint, alert_at timestamp, failures_at_alert bigint, total_failures bigint",
    # Sort by session ID so that each batch's lookup can skip the files of old sessions.
    fold=lambda df: _merge_session_states(df).orderBy("session_id"),
)


def login_listens_table(lake: Lakehouse) -> Table:
    """Return the table of finalized logins, which no further listen can match."""
    return lake.table(
        "gold",
        _LOGIN_LISTENS,
        _MATCH_COLUMNS,
        Layout((partition_by_day("login_at", "login_day"),)),
    )


def read_all_login_listens(lake: Lakehouse) -> DataFrame:
    """Read the finalized logins plus those still open when the stream stopped."""
    finalized_df = login_listens_table(lake).read().drop(BATCH_ID)
    return union_all(
        [finalized_df, read_committed_state(lake, _LOGIN_LISTENS, _OPEN_LOGINS)]
    )


def start_login_to_listen(
    lake: Lakehouse,
    auth: DataFrame,
    listens: DataFrame,
    salt: str,
    every: str | None = EVERY_TEN_SECONDS,
    within: timedelta = LISTEN_MATCH_WINDOW,
) -> StreamingQuery:
    """For each login, count the listens with the same user and session in the following `within` interval.

    Both sides are kept in state until the slower stream has passed them, so either topic may lag.
    A login is then evicted from state and appended to the table. Listens buffered for a lagging login
    topic are not rewritten or read on every batch.
    """
    table = login_listens_table(lake).create()
    streams = {
        "auth": auth.select(*ARRIVAL_ORDER, "user_id", "session_id", "success"),
        "listens": listens.select(*ARRIVAL_ORDER, "user_id", "session_id"),
    }

    def process_batch(batch: MicroBatch, batch_df: DataFrame) -> None:
        deliveries_df = batch.cache(batch_df)
        deduped_by_side = {
            side: deduplicate_messages(
                batch, deliveries_df.filter(col("side") == side), side
            )
            for side in streams
        }
        new_logins_df, new_listens_df = (
            deduped_by_side[side].rows.filter(all_not_null("user_id", "session_id"))
            for side in streams
        )
        new_logins_df = new_logins_df.filter("success").select(
            pseudonymize_user_id(salt), "session_id", *ARRIVAL_ORDER
        )
        grouped_listens = new_listens_df.groupBy(
            pseudonymize_user_id(salt), "session_id", "ingested_at"
        )
        new_listens_df = batch.cache(grouped_listens.agg(count("*").alias("listens")))
        open_logins_df = batch.recall(_OPEN_LOGINS).select(
            *_USER_SESSION_KEY, *MESSAGE_KEY, col("login_at").alias("ingested_at")
        )

        latest_arrivals = _update_latest_arrival_times(batch, deduped_by_side)
        ingested_at = col("ingested_at")
        is_open = (
            ingested_at >= timestamp_literal(min(latest_arrivals.values()) - within)
            if latest_arrivals.keys() == streams.keys()
            else lit(True)
        )
        in_join_range = (
            ingested_at <= timestamp_literal(latest_arrivals["auth"] + within)
            if "auth" in latest_arrivals
            else lit(False)
        )
        listen_state = AppendState(
            "listens",
            _LISTEN_COLUMNS,
            fold=lambda df: df.filter(is_open).orderBy(ingested_at),
        )
        plays_df = union_all([batch.recall(listen_state), new_listens_df]).filter(
            in_join_range
        )
        joined_df = batch.cache(
            _join_logins_to_plays(
                union_all([open_logins_df, new_logins_df]), plays_df, within
            )
        )
        batch.append(table, joined_df.filter(~is_open).drop("ingested_at"))
        batch.remember(_OPEN_LOGINS, joined_df.filter(is_open))
        batch.remember(listen_state, new_listens_df.filter(is_open))

    return start_stream(
        lake, _LOGIN_LISTENS, union_labelled(streams, "side"), process_batch, every
    )


def _join_logins_to_plays(
    logins_df: DataFrame, plays_df: DataFrame, within: timedelta
) -> DataFrame:
    totals_df = with_range_totals(
        logins_df,
        plays_df,
        _USER_SESSION_KEY,
        "ingested_at",
        ["listens"],
        {"after": (timedelta(0), within + MICROSECOND)},
    )
    renamed_df = totals_df.withColumnsRenamed(
        {"listens_after": "listens", "first_after": "first_listen_at"}
    )
    return renamed_df.withColumn("login_at", col("ingested_at"))


def _update_latest_arrival_times(
    batch: MicroBatch, deduped_by_side: dict[str, DeduplicatedBatch]
) -> dict[str, datetime]:
    """Update and return the latest arrival time of each join side that has received data."""
    state_rows = batch.recall(_CLOCKS).select("side", unix_micros("clock")).collect()
    latest_arrivals = {side: from_micros(micros) for side, micros in state_rows}
    latest_arrivals |= {
        side: max(deduped.clock, latest_arrivals.get(side, deduped.clock))
        for side, deduped in deduped_by_side.items()
        if deduped.clock
    }
    batch.remember(
        _CLOCKS, create_local_df(batch.spark, latest_arrivals.items(), _CLOCKS.columns)
    )
    return latest_arrivals


def failure_alerts_table(lake: Lakehouse) -> Table:
    layout = Layout((partition_by_month("alert_at", "alert_month"),))
    return lake.table("gold", "login_failure_alerts", _FAILED_SESSIONS.columns, layout)


def start_failure_alerts(
    lake: Lakehouse,
    auth: DataFrame,
    every: str | None = EVERY_TEN_SECONDS,
    window: timedelta = FAILURE_WINDOW,
    threshold: int = FAILURE_ALERT_THRESHOLD,
) -> StreamingQuery:
    """Maintain one alert for each session that reaches `threshold` failed logins within `window`.

    The alert records when the threshold was first reached, and its total failure count keeps updating.
    """
    table = failure_alerts_table(lake).create()

    def process_batch(batch: MicroBatch, deliveries_df: DataFrame) -> None:
        deduped = deduplicate_messages(batch, deliveries_df)
        failed_logins_df = deduped.rows.filter(
            ~col("success") & all_not_null("session_id")
        )
        new_failures_df = batch.cache(
            failed_logins_df.groupBy("session_id", "ingested_at").agg(
                count("*").alias("failures")
            )
        )
        recent_failures_df = union_all(
            [batch.recall(_RECENT_FAILURES), new_failures_df]
        )
        batch.remember(
            _RECENT_FAILURES,
            recent_failures_df.filter(deduped.within("ingested_at", window)),
        )

        ranges = {"lately": (MICROSECOND - window, MICROSECOND)}
        rolling_counts_df = with_range_totals(
            new_failures_df,
            recent_failures_df,
            ["session_id"],
            "ingested_at",
            ["failures"],
            ranges,
        )
        threshold_reached = col("failures_lately") >= threshold
        per_timestamp_df = rolling_counts_df.select(
            "session_id",
            when(threshold_reached, col("ingested_at")).alias("alert_at"),
            when(threshold_reached, col("failures_lately")).alias("failures_at_alert"),
            col("failures").alias("total_failures"),
        )
        sessions_df = batch.cache(_merge_session_states(per_timestamp_df))
        batch.remember(_FAILED_SESSIONS, sessions_df)

        in_session_range = col("session_id").between(
            *new_failures_df.agg(F.min("session_id"), F.max("session_id")).first()
        )
        previous_state_df = (
            batch.recall(_FAILED_SESSIONS)
            .filter(in_session_range)
            .join(sessions_df, "session_id", "left_semi")
        )
        alerts_df = _merge_session_states(
            union_all([previous_state_df, sessions_df])
        ).filter(all_not_null("alert_at"))
        batch.upsert(table, alerts_df, ["session_id"])

    return start_stream(
        lake,
        "login_failure_alerts",
        auth.select(*ARRIVAL_ORDER, "session_id", "success"),
        process_batch,
        every,
    )
