"""Tests for the silver load, the PII vault and watermarks. All personal data is synthetic."""

from __future__ import annotations

from datetime import date
from unittest import mock

import pytest

from tests.builders import (
    SALT,
    time_at,
    crashing,
    data_files,
    deliveries,
    get_run_history,
    pseudo_id,
    reopen_lakehouse,
    seed_silver,
    values,
)
from tunelake.operators import ranking
from tunelake.plans import run_config
from tunelake.plans.dimensions import load_dim_song
from tunelake.plans.reconciliation import audit_silver
from tunelake.plans.repair import repair_silver
from tunelake.plans.run_log import DEFAULT_WATERMARK, LoadResult, RunLog
from tunelake.plans.silver import load_silver, silver_job
from tunelake.plans.vault import compact_vault, load_vault, read_vault
from tunelake.sources.table import Table
from tunelake.topics import LISTENS, PAGE_VIEWS, Field, Topic

USER_PII = {
    "user_id": 7,
    "first_name": "Ona",
    "last_name": "Vell",
    "zip": "02896",
    "lon": -71.55,
    "lat": 41.96,
}


def append_bronze(lake, *rows, topic=LISTENS):
    lake.bronze(topic).append(deliveries(lake.spark, topic, *rows))


def test_initial_load_masks_pii_adds_lineage_and_rerun_is_noop(lake):
    append_bronze(
        lake,
        (1, time_at(0), {"user_id": 9}),
        (1, time_at(1), USER_PII | {"song": "again"}),
        (2, time_at(2), {}),
    )
    assert load_silver(lake, SALT, run_id="run") == [
        LoadResult(silver_job(LISTENS), DEFAULT_WATERMARK, time_at(2), 2)
    ]

    silver_df = lake.silver(LISTENS).read()
    assert {"user_id", "first_name", "last_name"}.isdisjoint(silver_df.columns)
    assert values(
        silver_df,
        "song",
        "user_pseudo_id",
        "zip",
        "lon",
        "lat",
        "_from_bucket",
        "_pipeline_run_id",
    ) == [
        (None, None, None, None, None, LISTENS.name, "run"),
        ("again", pseudo_id(7), "028**", -71.6, 42.0, LISTENS.name, "run"),
    ]
    assert values(lake.vault.read(), *USER_PII, "user_pseudo_id") == [
        (*USER_PII.values(), pseudo_id(7))
    ]
    assert not lake.silver(PAGE_VIEWS).exists()

    tables = (lake.silver(LISTENS), lake.vault, lake.run_history)
    files_before = list(map(data_files, tables))
    assert load_silver(lake, SALT) == []
    assert list(map(data_files, tables)) == files_before


def test_retry_after_crash_before_logging_success_writes_no_duplicates(lake):
    append_bronze(
        lake,
        (1, time_at(0), USER_PII),
        (2, time_at(10), USER_PII),
        (1, time_at(days=3), USER_PII),
        (3, time_at(days=3), {}),
    )
    load_silver(lake, SALT, before=time_at(10))
    with crashing(RunLog, "succeeded"):
        load_silver(lake, SALT)
    assert load_silver(lake, SALT) == [
        LoadResult(silver_job(LISTENS), time_at(0), time_at(days=3), 0)
    ]
    assert values(lake.silver(LISTENS).read(), "kafka_offset") == [1, 2, 3]
    assert get_run_history(lake, "bronze", "status", "error_message") == [
        ("SUCCESS", None),
        ("FAILED", "RuntimeError: provoked by the test"),
        ("SUCCESS", None),
    ]


def test_audit_accounts_for_every_message(lake):
    append_bronze(
        lake,
        (1, time_at(0), {}),
        (2, time_at(5), {}),
        (2, time_at(6), {}),
        (3, time_at(20), {}),
    )
    load_silver(
        lake, SALT, before=time_at(10), log=RunLog(lake, default_watermark=time_at(0))
    )
    lake.silver(LISTENS).append(lake.silver(LISTENS).read())
    count_columns = ("deliveries", "messages", "stored", "waiting", "lost", "doubled")
    assert values(
        audit_silver(lake, [LISTENS, PAGE_VIEWS], since=time_at(-1)), *count_columns
    ) == [(4, 3, 1, 1, 1, 1)]


def test_topic_without_pii_does_not_create_vault(lake):
    ratings = Topic("ratings", (Field("ts", "bigint"), Field("stars", "int")))
    append_bronze(lake, (1, time_at(), {"stars": 4}), topic=ratings)
    load_silver(lake, SALT, [ratings])
    assert values(lake.silver(ratings).read(), "stars") == [4]
    assert not lake.vault.exists()


def test_older_vault_record_does_not_overwrite_newer_record(lake):
    append_bronze(lake, (1, time_at(5), USER_PII | {"last_name": None}))
    load_vault(lake, SALT, [LISTENS, PAGE_VIEWS])
    append_bronze(
        lake,
        (1, time_at(4), USER_PII),
        (2, time_at(4), USER_PII | {"user_id": 8}),
        topic=PAGE_VIEWS,
    )
    load_vault(lake, SALT, [LISTENS, PAGE_VIEWS])
    assert values(read_vault(lake), "user_id", "last_name") == [(7, None), (8, "Vell")]


def test_vault_load_is_append_only_and_compaction_keeps_latest_record(lake):
    append_bronze(lake, (1, time_at(0), USER_PII))
    load_silver(lake, SALT)
    files_before = data_files(lake.vault)
    append_bronze(
        lake, (1, time_at(0), USER_PII | {"last_name": "New"}), topic=PAGE_VIEWS
    )
    load_silver(lake, SALT)
    compact_vault(lake, before=date(2025, 1, 1))
    assert files_before < data_files(lake.vault)
    assert values(read_vault(lake), "last_name") == ["New"]
    compact_vault(lake, before=date.max)
    assert values(lake.vault.read(), "last_name") == ["New"]


def test_incremental_load_after_restart_does_not_read_old_partitions(lake):
    append_bronze(lake, (1, time_at(days=-20), USER_PII))
    lake.bronze(LISTENS).append(
        deliveries(lake.spark, LISTENS, (50, time_at(), {})).selectExpr(
            "*", "'phone' AS device"
        )
    )
    load_silver(lake, SALT)
    # Deliberately corrupt the old files so that any attempt to read them fails.
    for table in (lake.bronze(LISTENS), lake.silver(LISTENS)):
        (file,) = data_files(table, "2025-02-11")
        file.write_text("unreadable")

    lake = reopen_lakehouse(lake)
    append_bronze(lake, (50, time_at(days=1), {}), (51, time_at(days=1), USER_PII))
    assert [result.rows for result in load_silver(lake, SALT)] == [1]
    recent_df = lake.silver(LISTENS).read_range("ingested_at", time_at(), None)
    assert values(recent_df, "kafka_offset", "device") == [(50, "phone"), (51, None)]


def test_load_deduplicates_against_rows_from_other_writers(lake):
    seed_silver(lake, LISTENS, (1, time_at(days=-9), {}), finished=False)
    append_bronze(lake, (1, time_at(), {}), (2, time_at(), {}))
    assert [result.rows for result in load_silver(lake, SALT)] == [1]


def test_repair_keeps_first_written_rows_and_propagates_missing_messages_to_gold(lake):
    play = USER_PII | {"artist": "a", "song": "lost"}
    append_bronze(
        lake, (3, time_at(1), play), (4, time_at(1), play), (4, time_at(days=9), play)
    )
    seed_silver(
        lake,
        LISTENS,
        (0, time_at(days=-1), {}),
        (1, time_at(0), {}),
        (1, time_at(0), {}),
        (2, time_at(days=1), {}),
    )
    seed_silver(lake, LISTENS, (2, time_at(0), {}), (0, time_at(days=2), {}))
    load_dim_song(lake)
    silver_table = lake.silver(LISTENS)
    unaffected_files = data_files(silver_table, "ingested_day=2025-03-02") | data_files(
        silver_table, "ingested_day=2025-03-04"
    )
    with crashing(Table, "_insert"):
        repair_silver(lake, LISTENS, SALT)
    assert [repair_silver(lake, LISTENS, SALT) for _ in range(2)] == [(0, 1), (0, 0)]

    stored_rows = values(silver_table.read(), "kafka_offset", "ingested_at")
    assert stored_rows == [
        (0, time_at(days=-1)),
        (1, time_at(0)),
        (2, time_at(days=1)),
        (3, time_at(1)),
    ]
    assert unaffected_files < data_files(silver_table)
    assert [
        position.watermark
        for position in RunLog(lake).positions([silver_job(LISTENS)]).values()
    ] == [time_at(days=2)]
    assert [result.rows for result in load_dim_song(lake)] == [1]


def test_repair_sorts_full_rows_only_for_duplicate_and_missing_messages(lake):
    valid_rows = [(offset, time_at(1), {}) for offset in range(60, 70)]
    duplicate_row = (63, time_at(2), {})
    missing_rows = [
        (127, time_at(0), {"song": "old"}),
        (127, time_at(2), {"song": "new"}),
    ]
    pending_rows = [(71, time_at(0), {}), (71, time_at(3), {})]
    append_bronze(lake, *valid_rows, *missing_rows, *pending_rows)
    seed_silver(lake, LISTENS, *valid_rows, duplicate_row)
    original_one_row = ranking._one_row
    sorted_offsets = set()

    def one_row_spy(pick, df, keys, order):
        if "song" in df.columns:
            sorted_offsets.update(values(df, "kafka_offset"))
        return original_one_row(pick, df, keys, order)

    with mock.patch.object(ranking, "_one_row", one_row_spy), mock.patch(
        "tunelake.sources.table._ONE_TASK_BYTES", 0
    ):
        assert repair_silver(lake, LISTENS, SALT) == (1, 1)
    assert sorted_offsets == {63, 127}
    stored_rows = values(
        lake.silver(LISTENS).read(), "kafka_offset", "ingested_at", "song"
    )
    assert stored_rows == [
        *((offset, time_at(1), None) for offset in range(60, 70)),
        (127, time_at(2), "new"),
    ]


def test_job_watermark_can_be_rewound(lake):
    log, job = RunLog(lake), silver_job(LISTENS)
    log.succeeded([LoadResult(job, time_at(0), time_at(9), 1)])
    log.succeeded([LoadResult(job, time_at(0), time_at(2), 0)])
    assert log.positions([job])[job].watermark == time_at(2)


def test_run_date_precedence_is_argument_then_config_then_default(tmp_path):
    config_file = tmp_path / "run.json"
    assert run_config.resolve_run_date(None, str(config_file)) == date(1900, 1, 1)
    assert run_config.resolve_default_watermark(str(config_file)) == DEFAULT_WATERMARK

    config_file.write_text(
        '{"rundate": "2025-03-15", "max_timestamp": "2025-03-03 12:00:00"}'
    )
    assert run_config.resolve_run_date("2025-01-02", str(config_file)) == date(
        2025, 1, 2
    )
    assert run_config.resolve_run_date(None, str(config_file)) == date(2025, 3, 15)
    assert run_config.resolve_default_watermark(str(config_file)) == time_at()

    config_file.write_text("{")
    with pytest.raises(ValueError):
        run_config.resolve_run_date(None, str(config_file))
