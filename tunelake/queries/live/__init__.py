"""Trial runs of the streaming jobs. Each replays the archive in batches, restarting between them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tunelake.operators.deliveries import ARRIVAL_ORDER
from tunelake.plans.bronze import filter_by_topic
from tunelake.queries import trial
from tunelake.queries.trial import DEMO_SALT
from tunelake.sources.archive import read_table
from tunelake.sources.checkpoints import BATCH_ID
from tunelake.sources.lakehouse import Lakehouse
from tunelake.sources.replay import MAX_ROWS_PER_BATCH, Replay
from tunelake.streaming import (
    error_rates,
    ingest,
    kpis,
    logins,
    progress,
    users,
    windows,
)
from tunelake.topics import LISTENS, LOGINS, PAGE_VIEWS, TOPICS, Topic


def stream_listen_kpis(
    spark: SparkSession, data_dir: str, max_rows_per_batch: int = MAX_ROWS_PER_BATCH
) -> DataFrame:
    """Compute plays, listeners, paid share, song length and songs over five-minute windows sliding by 30 seconds."""
    return kpis.kpi_table(_replay_kpis(spark, data_dir, max_rows_per_batch)).read()


def stream_kpi_gauges(
    spark: SparkSession, data_dir: str, max_rows_per_batch: int = MAX_ROWS_PER_BATCH
) -> DataFrame:
    """Return the dashboard gauge values after the final micro-batch."""
    return kpis.gauge_table(_replay_kpis(spark, data_dir, max_rows_per_batch)).read()


def stream_progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, throughput and offset lag of each micro-batch in the KPI stream."""
    lake = trial.create_trial_lakehouse(spark)
    messages = filter_by_topic(trial.read_raw_messages(spark, data_dir), LISTENS)
    lag = progress.ArchiveLag(messages)
    with progress.recording_progress(lake, lag):
        _replay(
            messages,
            lambda stream: kpis.start_kpis(lake, lag.watch(stream), every=None),
        )
    return progress.progress_table(lake).read()


def stream_dead_letter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the share of malformed payloads per topic and five-minute window as messages arrive."""
    lake = trial.create_trial_lakehouse(spark)
    messages = trial.read_raw_messages(spark, data_dir)
    with Replay(
        {name: filter_by_topic(messages, topic) for name, topic in TOPICS.items()}
    ) as replay:
        streams = {topic: replay.stream(name) for name, topic in TOPICS.items()}
        replay.run(lambda: [error_rates.start_error_rates(lake, streams, every=None)])
    return error_rates.error_rate_table(lake).read()


def stream_bronze_to_silver(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Stream listens into silver, keeping the first delivery of each message."""
    lake = trial.create_trial_lakehouse(spark)
    listens = read_table(spark, data_dir, LISTENS.name)
    _replay(
        listens,
        lambda stream: ingest.start_silver_stream(
            lake, stream, LISTENS, salt, every=None
        ),
    )
    return trial.read_topic_tables(lake.silver, [LISTENS]).drop("topic")


def stream_event_time_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late plays per five-minute event-time window."""
    lake = trial.create_trial_lakehouse(spark)
    listens = _read_deliveries(spark, data_dir, LISTENS, "ts", "duration")
    _replay(
        listens, lambda stream: windows.start_event_time_plays(lake, stream, every=None)
    )
    return windows.event_time_plays_table(lake).read().drop(BATCH_ID)


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played songs per sliding one-hour window, flagging those missing from the dimension."""
    lake = trial.create_trial_lakehouse(spark)
    listens = _read_deliveries(spark, data_dir, LISTENS, "artist", "song")
    lake.dim_song.append(read_table(spark, data_dir, "dim_song_prior"))
    _replay(
        listens, lambda stream: windows.start_trending_songs(lake, stream, every=None)
    )
    return windows.trending_table(lake).read()


def stream_listening_sessions(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Sessionize each user's listens with a 30-minute inactivity gap, returning both closed and open sessions."""
    lake = trial.create_trial_lakehouse(spark)
    listens = _read_deliveries(spark, data_dir, LISTENS, "user_id", "duration")
    _replay(
        listens,
        lambda stream: users.start_listening_sessions(lake, stream, salt, every=None),
    )
    return users.read_all_listening_sessions(lake)


def stream_level_changes(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Emit a record for each page view where the user's plan differs from their previous one."""
    lake = trial.create_trial_lakehouse(spark)
    views = _read_deliveries(spark, data_dir, PAGE_VIEWS, "user_id", "level", "ts")
    _replay(
        views, lambda stream: users.start_level_changes(lake, stream, salt, every=None)
    )
    return users.level_changes_table(lake).read().drop(BATCH_ID)


def stream_login_to_listen(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Join the login and listen streams, matching each login to the listens in the next ten minutes."""
    lake = trial.create_trial_lakehouse(spark)
    archives = {
        "auth": _read_deliveries(
            spark, data_dir, LOGINS, "user_id", "session_id", "success"
        ),
        "listens": _read_deliveries(spark, data_dir, LISTENS, "user_id", "session_id"),
    }
    with Replay(archives) as replay:
        auth = replay.stream("auth")
        listens = replay.stream("listens")
        replay.run(
            lambda: [
                logins.start_login_to_listen(lake, auth, listens, salt, every=None)
            ]
        )
    return logins.read_all_login_listens(lake).drop("user_pseudo_id")


def stream_login_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each session that reaches five failed logins within five minutes."""
    lake = trial.create_trial_lakehouse(spark)
    auth = _read_deliveries(spark, data_dir, LOGINS, "session_id", "success")
    _replay(auth, lambda stream: logins.start_failure_alerts(lake, stream, every=None))
    return logins.failure_alerts_table(lake).read()


def _read_deliveries(
    spark: SparkSession, data_dir: str, topic: Topic, *fields: str
) -> DataFrame:
    """Read only the ordering columns and the fields the job needs, since a replay copies its input."""
    return read_table(spark, data_dir, topic.name).select(*ARRIVAL_ORDER, *fields)


def _replay(
    archive: DataFrame,
    start: Callable[[DataFrame], StreamingQuery],
    max_rows_per_batch: int = MAX_ROWS_PER_BATCH,
) -> None:
    with Replay({"input": archive}, max_rows_per_batch=max_rows_per_batch) as replay:
        replay.run(lambda: [start(replay.stream("input"))])


def _replay_kpis(
    spark: SparkSession, data_dir: str, max_rows_per_batch: int
) -> Lakehouse:
    lake = trial.create_trial_lakehouse(spark)
    messages = filter_by_topic(
        trial.read_raw_messages(spark, data_dir), LISTENS
    ).select("payload", "ingested_at")
    _replay(
        messages,
        lambda stream: kpis.start_kpis(lake, stream, every=None),
        max_rows_per_batch,
    )
    return lake
