"""Test quality gates, their downstream pipelines and dead-letter replay. Malformed payloads are synthetic."""

from __future__ import annotations

import logging
import math
from datetime import timedelta

import pytest

from tests.builders import SALT, time_at, crashing, deliveries, messages, values
from tunelake.plans.bronze import load_bronze
from tunelake.plans.dead_letters import replay_dead_letters
from tunelake.plans.silver import load_silver
from tunelake.plans.vault import read_vault
from tunelake.queries.trial import stream_into_bronze
from tunelake.sources.table import Table
from tunelake.topics import LISTENS

NO_DELAY = timedelta(0)


def ingest(lake, *payloads: tuple[float, str]):
    rows = (
        (offset, time_at(minute), payload)
        for offset, (minute, payload) in enumerate(payloads)
    )
    return load_bronze(lake, messages(lake.spark, LISTENS, *rows), LISTENS)


def test_interrupted_replay_is_idempotent_and_repaired_rows_reach_silver(lake):
    ingest(
        lake,
        (0, '{"userId": "12", "song": "s"}'),
        (0, '{"userId": "x"}'),
        (0, "[1]"),
        (1, "{}"),
    )
    load_silver(lake, SALT)
    with crashing(Table, "rewrite"):
        replay_dead_letters(lake, LISTENS)
    assert [replay_dead_letters(lake, LISTENS) for _ in range(2)] == [0, 0]

    assert values(lake.bronze(LISTENS).read(), "kafka_offset", "user_id", "song") == [
        (0, 12, "s"),
        (3, None, None),
    ]
    assert values(lake.dead_letters(LISTENS).read(), "kafka_offset", "cause") == [
        (1, "bad_value"),
        (2, "not_object"),
    ]
    load_silver(lake, SALT)
    assert values(lake.silver(LISTENS).read(), "kafka_offset") == [0, 3]


def test_replay_retry_preserves_dead_letters_appended_after_crash(lake):
    ingest(lake, (0, '{"userId": "12"}'), (0, "[1]"))
    with crashing(Table, "_overwrite_from"):
        replay_dead_letters(lake, LISTENS)
    dead_letter_table = lake.dead_letters(LISTENS)
    dead_letter_table.append(
        deliveries(lake.spark, LISTENS, (7, time_at(1), {})).selectExpr(
            "*", "'[2]' AS corrupt_record"
        )
    )
    replay_dead_letters(lake, LISTENS)
    assert values(dead_letter_table.read(), "kafka_offset", "cause") == [
        (1, "not_object"),
        (7, "not_object"),
    ]
    assert values(lake.bronze(LISTENS).read(), "kafka_offset") == [0]


def test_replay_does_not_overwrite_vault_with_stale_pii(lake):
    ingest(
        lake,
        (-5 * 24 * 60, '{"userId": "12", "lastName": "Old"}'),
        (0, '{"userId": 12, "lastName": "New"}'),
    )
    load_silver(lake, SALT)
    assert replay_dead_letters(lake, LISTENS) == 1
    load_silver(lake, SALT)
    assert values(read_vault(lake), "last_name", "updated_at") == [("New", time_at(0))]


def test_double_overflow_is_accepted_as_infinity(lake):
    assert ingest(lake, (0, '{"duration": 1e999}'), (0, '{"userId": 1e999}')) == (1, 1)
    assert values(lake.bronze(LISTENS).read(), "duration") == [math.inf]
