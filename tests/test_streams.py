"""Tests that streaming output is independent of micro-batch boundaries, failures and restarts."""

from __future__ import annotations

import threading
import time
from functools import partial
from unittest import mock

import pytest

from tests.builders import SALT, time_at, crashing, deliveries, messages, values
from tests.comparing import run_sql
from tunelake.operators.frames import create_local_df
from tunelake.plans.silver import load_silver
from tunelake.queries import bronze, live
from tunelake.session import await_streams
from tunelake.sources.checkpoints import BATCH_ID
from tunelake.sources.messages import (
    MESSAGE_COLUMNS,
    decode_records,
    kafka_options,
    read_landing,
)
from tunelake.sources.replay import Replay
from tunelake.streaming import kpis, logins, progress, users, windows
from tunelake.streaming.batches import MicroBatch
from tunelake.streaming.ingest import start_bronze, start_silver_stream
from tunelake.streaming.state import AppendState
from tunelake.topics import LISTENS, LOGINS, PAGE_VIEWS


class LandingFolder:
    """A Parquet streaming source directory that tests append batches to."""

    def __init__(self, folder, empty_df):
        folder.mkdir()
        self.folder = str(folder)
        self.stream = empty_df.sparkSession.readStream.schema(empty_df.schema).parquet(
            self.folder
        )

    def drop(self, df) -> None:
        df.coalesce(1).write.mode("append").parquet(self.folder)


def test_ingestion_keeps_running_between_batches(spark, lake, tmp_path):
    landing = LandingFolder(tmp_path / "landing", messages(spark, LISTENS))
    query = start_bronze(
        lake,
        read_landing(spark, landing.folder, LISTENS),
        LISTENS,
        every="100 milliseconds",
    )
    try:
        for offset in range(2):
            landing.drop(messages(spark, LISTENS, (offset, time_at(offset), "{}")))
            query.processAllAvailable()
            assert query.isActive and lake.bronze(LISTENS).read().count() == offset + 1
    finally:
        query.stop()


def test_silver_watermark_does_not_advance_past_uncommitted_bronze_batch(
    spark, lake, tmp_path
):
    landing = LandingFolder(tmp_path / "landing", messages(spark, LISTENS))
    start_query = partial(start_bronze, lake, landing.stream, LISTENS, every=None)
    landing.drop(messages(spark, LISTENS, (1, time_at(0), "{}")))
    await_streams([start_query()])
    landing.drop(messages(spark, LISTENS, (2, time_at(1), "{}"), (3, time_at(1), "{}")))
    with crashing(MicroBatch, "run_writes"):
        await_streams([start_query()])
    # Simulate a partial write (one file of the failed batch), followed by a reprocessed dead letter.
    bronze_table = lake.bronze(LISTENS)
    bronze_table.append(
        deliveries(spark, LISTENS, (2, time_at(1), {})).selectExpr(
            "*", f"1L AS {BATCH_ID}"
        )
    )
    bronze_table.append(deliveries(spark, LISTENS, (0, time_at(2), {})))
    assert [result.through for result in load_silver(lake, SALT)] == [time_at(0)]

    await_streams([start_query()])
    load_silver(lake, SALT)
    for table in (bronze_table, lake.silver(LISTENS)):
        assert values(table.read(), "kafka_offset") == [0, 1, 2, 3]


def test_kpis_match_batch_result_and_evict_expired_windows(spark, lake, tmp_path):
    landing = LandingFolder(tmp_path / "landing", messages(spark, LISTENS))
    for offset, minute in enumerate([0, 1, 60, 60.1]):
        landing.drop(
            messages(
                spark,
                LISTENS,
                (
                    offset,
                    time_at(minute),
                    f'{{"userId": {offset}, "duration": "{offset}"}}',
                ),
            )
        )
    landing.drop(messages(spark, LOGINS, (0, time_at(61), "{}")))
    query = kpis.start_kpis(
        lake,
        read_landing(spark, landing.folder, LISTENS, max_files_per_batch=1),
        every=None,
    )
    await_streams([query])

    listens_df = spark.read.parquet(landing.folder).filter(f"topic = '{LISTENS.name}'")
    assert values(kpis.kpi_table(lake).read()) == values(
        kpis.compute_listen_kpis(listens_df)
    )
    assert [batch.stateOperators[0].numRowsTotal for batch in query.recentProgress] == [
        1,
        2,
        3,
        1,
        1,
    ]
    assert values(
        kpis.gauge_table(lake).read(),
        "kind",
        "total_listeners",
        "avg_song_duration_seconds",
    ) == [
        ("complete", 0, 0.0),
        ("newest", 2, 2.5),
    ]


def test_only_closed_sessions_are_written(spark, lake, tmp_path):
    landing = LandingFolder(tmp_path / "listens", deliveries(spark, LISTENS))
    for offset, (minute, user_id, expected_plays) in enumerate(
        [(0, 1, []), (30, 1, []), (60.01, 2, [2])]
    ):
        landing.drop(
            deliveries(spark, LISTENS, (offset, time_at(minute), {"user_id": user_id}))
        )
        await_streams(
            [users.start_listening_sessions(lake, landing.stream, SALT, every=None)]
        )
        assert (
            values(users.listening_sessions_table(lake).read(), "plays")
            == expected_plays
        )
    assert values(users.read_all_listening_sessions(lake), "plays") == [1, 2]


def test_level_changes_when_batch_rows_share_ingestion_time(spark, lake, tmp_path):
    landing = LandingFolder(tmp_path / "views", deliveries(spark, PAGE_VIEWS))
    # Each batch maps `ts` (also used as the offset) to a level. The second batch contains only a redelivery.
    batches = [
        {9_000: "paid", None: "free", 1: "Free "},
        {9_000: "free"},
        {7: "paid", 5_000: "free"},
    ]
    for minute, batch in enumerate(batches):
        page_views = (
            (ts or 0, time_at(minute), {"user_id": 1, "ts": ts, "level": level})
            for ts, level in batch.items()
        )
        landing.drop(deliveries(spark, PAGE_VIEWS, *page_views))
        await_streams(
            [users.start_level_changes(lake, landing.stream, SALT, every=None)]
        )
    changes_df = users.level_changes_table(lake).read()
    assert values(changes_df, "kafka_offset", "new_level") == [
        (5_000, "free"),
        (9_000, "paid"),
    ]


def test_late_events_are_routed_to_late_plays_table(spark, lake, tmp_path):
    landing = LandingFolder(tmp_path / "listens", deliveries(spark, LISTENS))
    play = {"ts": 1000 * int(time_at().timestamp())}
    landing.drop(
        deliveries(
            spark,
            LISTENS,
            (1, time_at(-60), play),
            (2, time_at(6), play),
            (3, time_at(6.001), play),
        )
    )
    await_streams([windows.start_event_time_plays(lake, landing.stream, every=None)])
    assert values(windows.late_plays_table(lake).read(), "kafka_offset") == [3]


def test_logins_join_listens_when_login_stream_lags(spark, lake, tmp_path):
    login_landing, listen_landing = (
        LandingFolder(tmp_path / topic.name, deliveries(spark, topic))
        for topic in (LOGINS, LISTENS)
    )
    event = {"user_id": 1, "session_id": 1, "success": True}
    start_query = partial(
        logins.start_login_to_listen,
        lake,
        login_landing.stream,
        listen_landing.stream,
        SALT,
        every=None,
    )
    login_landing.drop(deliveries(spark, LOGINS, (1, time_at(-30), event)))
    listen_landing.drop(
        deliveries(
            spark,
            LISTENS,
            (1, time_at(0), event),
            (2, time_at(10), event),
            (3, time_at(days=1), event),
        )
    )
    await_streams([start_query()])
    login_landing.drop(deliveries(spark, LOGINS, (2, time_at(0), event)))
    await_streams([start_query()])
    assert values(logins.read_all_login_listens(lake), "kafka_offset", "listens") == [
        (1, 0),
        (2, 2),
    ]


def test_compacted_state_survives_batch_retries_and_directory_reuse(spark, tmp_path):
    state = AppendState(
        "total", "n bigint", lambda df: df.selectExpr("sum(n) AS n"), fold_every=2
    )
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5, 5, 6, 7, 8):
        assert (
            sum(values(state.read(spark, str(tmp_path), batch_id))) == 2**batch_id - 1
        )
        state.write(
            str(tmp_path), batch_id, create_local_df(spark, [[2**batch_id]], "n bigint")
        )


def test_replay_preserves_order_and_keeps_equal_timestamps_in_one_batch(
    spark, tmp_path
):
    archive_df = deliveries(
        spark, LISTENS, *((n, time_at(n % 4), {}) for n in range(40))
    )
    batches = []

    def start_queries():
        writer = replay.stream("listens").writeStream.option(
            "checkpointLocation", str(tmp_path)
        )
        recording_writer = writer.foreachBatch(
            lambda batch_df, _: batches.append(values(batch_df, "ingested_at"))
        )
        return [recording_writer.trigger(availableNow=True).start()]

    with Replay({"listens": archive_df}, max_rows_per_batch=5) as replay:
        replay.run(start_queries)
    assert batches == [[time_at(minute)] * 10 for minute in range(4)]


def test_progress_accounts_for_every_message_and_ends_without_lag(spark, archives):
    batches = (
        live.stream_progress_metrics(spark, archives["sf0.01"])
        .orderBy("batch_id")
        .collect()
    )
    sql = f"SELECT count(*) AS n FROM topic_messages WHERE topic = '{LISTENS.name}'"
    assert (
        sum(batch.input_rows for batch in batches)
        == run_sql(sql, archives["sf0.01"])["n"][0].as_py()
    )
    assert (
        batches[0].offsets_behind
        > batches[1].offsets_behind
        > batches[-1].offsets_behind
        == 0
    )
    assert all(batch.messages_per_minute > 0 for batch in batches)


def test_progress_waits_for_slow_listener_and_propagates_listener_errors(
    spark, lake, tmp_path
):
    landing = LandingFolder(tmp_path / "landing", messages(spark, LISTENS))

    def ingest(get_lag) -> None:
        landing.drop(messages(spark, LISTENS, (1, time_at(), "{}")))
        with progress.recording_progress(lake, get_lag):
            await_streams([start_bronze(lake, landing.stream, LISTENS, every=None)])

    ingest(lambda _: time.sleep(3) or 7)
    assert values(progress.progress_table(lake).read(), "offsets_behind") == [7]
    with pytest.raises(OSError, match="provoked by the test"):
        ingest(mock.Mock(side_effect=OSError("provoked by the test")))


def test_alternating_batch_and_streaming_silver_loads_write_no_duplicates(
    spark, lake, tmp_path
):
    landing = LandingFolder(tmp_path / "listens", deliveries(spark, LISTENS))
    first, second, third = ((offset, time_at(days=offset), {}) for offset in range(3))
    lake.bronze(LISTENS).append(deliveries(spark, LISTENS, first))
    load_silver(lake, SALT)
    landing.drop(deliveries(spark, LISTENS, first, second))
    await_streams(
        [start_silver_stream(lake, landing.stream, LISTENS, SALT, every=None)]
    )
    lake.bronze(LISTENS).append(
        deliveries(spark, LISTENS, (1, time_at(days=2), {}), third)
    )
    load_silver(lake, SALT)
    assert values(lake.silver(LISTENS).read(), "kafka_offset") == [0, 1, 2]


def test_kafka_records_decode_to_raw_messages(spark):
    schema = (
        "value binary, topic string, partition int, offset bigint, timestamp timestamp"
    )
    decoded_df = decode_records(
        create_local_df(spark, [("é".encode(), "t", 2, 9, time_at())], schema)
    )
    assert decoded_df.dtypes == create_local_df(spark, [], MESSAGE_COLUMNS).dtypes
    assert values(decoded_df.drop("ingested_at")) == [("t", 2, 9, "é", time_at())]
    assert kafka_options("broker:9092", LISTENS, 200) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": LISTENS.name,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "200",
    }
    sources = [
        mock.Mock(metrics={"maxOffsetsBehindLatest": "12"}),
        mock.Mock(metrics={}),
    ]
    assert progress.kafka_lag(mock.Mock(sources=sources)) == 12
