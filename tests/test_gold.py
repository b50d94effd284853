"""Test that dimension and fact loads give the same results regardless of batching, reruns or interruptions."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import udf

from tests.builders import time_at, crashing, data_files, pseudo_id, seed_silver, values
from tunelake.plans.dimensions import (
    latest_user_states,
    load_dim_song,
    load_dim_user,
    repair_dim_user,
)
from tunelake.plans.reconciliation import audit_fact_drift
from tunelake.plans.run_log import LoadResult, RunLog
from tunelake.plans.silver import silver_job
from tunelake.topics import LISTENS

PLAY_EVENT = {
    "user_id": 1,
    "level": "paid",
    "page": "NextSong",
    "artist": "a",
    "song": "s",
    "duration": 10.0,
}
GUEST_EVENT = PLAY_EVENT | {"user_id": None, "status": 404}


def test_gold_waits_for_in_progress_silver_run(lake):
    for run in range(2):
        seed_silver(
            lake,
            LISTENS,
            (run, time_at(run), PLAY_EVENT | {"song": str(run)}),
            finished=False,
        )
        assert load_dim_song(lake) == []
        RunLog(lake).succeeded(
            [LoadResult(silver_job(LISTENS), time_at(run - 1), time_at(run), 1)]
        )
        assert [result.rows for result in load_dim_song(lake)] == [1]


def test_dim_song_keeps_first_seen_attributes(lake):
    seed_silver(
        lake,
        LISTENS,
        (2, time_at(0), PLAY_EVENT),
        (1, time_at(0), PLAY_EVENT | {"duration": None}),
    )
    with crashing(RunLog, "succeeded"):
        load_dim_song(lake)
    seed_silver(
        lake,
        LISTENS,
        (3, time_at(1), PLAY_EVENT),
        (4, time_at(1), PLAY_EVENT | {"song": ""}),
        (5, time_at(1), PLAY_EVENT | {"artist": None}),
    )
    load_dim_song(lake)
    assert values(lake.dim_song.read(), "song_name", "song_duration") == [
        ("", 10.0),
        ("s", None),
    ]


def test_dim_user_scd2_is_null_safe_and_idempotent(lake):
    seed_silver(
        lake, LISTENS, (1, time_at(0), {"user_id": 1}), (2, time_at(0), {"user_id": 2})
    )
    load_dim_user(lake)
    seed_silver(
        lake,
        LISTENS,
        (3, time_at(5), {"user_id": 1}),
        (4, time_at(6), {"user_id": 2, "level": "paid"}),
    )
    with crashing(RunLog, "succeeded"):
        load_dim_user(lake)
    load_dim_user(lake)

    versions = values(lake.dim_user.read())
    assert set(
        values(
            lake.dim_user.read(),
            "user_pseudo_id",
            "level",
            "start_date",
            "end_date",
            "is_current",
        )
    ) == {
        (pseudo_id(1), None, time_at(0), None, True),
        (pseudo_id(2), None, time_at(0), time_at(6), False),
        (pseudo_id(2), "paid", time_at(6), None, True),
    }
    repair_dim_user(lake)
    assert values(lake.dim_user.read()) == versions


def test_dim_user_load_rewrites_only_buckets_of_changed_users(lake):
    def load_and_list_files(minute: int, levels: dict[int, str]) -> set:
        seed_silver(
            lake,
            LISTENS,
            *(
                (
                    user_id,
                    time_at(minute),
                    {"user_id": user_id, "level": levels[user_id]},
                )
                for user_id in levels
            ),
        )
        load_dim_user(lake)
        return data_files(lake.dim_user)

    initial_files = load_and_list_files(0, dict.fromkeys(range(20), "free"))
    assert load_and_list_files(1, {1: "free"}) == initial_files
    files_after_update = load_and_list_files(2, {1: "paid"})
    assert len(initial_files - files_after_update) == 1
    assert len(files_after_update - load_and_list_files(3, {2: "paid"})) == 1
    assert values(lake.dim_user.read().filter("NOT is_current"), "end_date") == [
        time_at(2),
        time_at(3),
    ]


def test_dim_user_load_computes_increment_once_when_closing_versions(lake, monkeypatch):
    seed_silver(lake, LISTENS, (1, time_at(0), {"user_id": 1, "level": "free"}))
    load_dim_user(lake)
    seed_silver(lake, LISTENS, (2, time_at(1), {"user_id": 1, "level": "paid"}))
    evaluation_count = lake.spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda: evaluation_count.add(1) is None, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        "tunelake.plans.dimensions.latest_user_states",
        lambda silver_df: latest_user_states(silver_df).filter(counting_udf()),
    )
    load_dim_user(lake)
    assert evaluation_count.value == 1
    assert values(lake.dim_user.read(), "level", "is_current") == [
        ("free", False),
        ("paid", True),
    ]
