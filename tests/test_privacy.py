"""Tests for erasure, subject access requests and salt rotation. All users and malformed payloads are synthetic."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    SALT,
    time_at,
    crashing,
    data_files,
    deliveries,
    local_path,
    messages,
    pseudo_id,
    seed_silver,
    values,
)
from tunelake.operators.frames import create_local_df
from tunelake.plans import privacy
from tunelake.plans.bronze import load_bronze, parse_messages, filter_valid_rows
from tunelake.plans.rotation import build_pseudonym_mapping, rotate_table
from tunelake.plans.vault import get_latest_identities, load_vault
from tunelake.sources.table import Table
from tunelake.topics import LISTENS, TOPICS


def requests(spark, *rows: tuple[int | None, str | None]):
    return create_local_df(spark, rows, "user_id bigint, kind string")


def test_erasure_removes_user_pii_from_all_files(lake):
    payloads = [
        (1, time_at(), '{"userId": 987654321, "lastName": "Vanish", "song": "kept"}'),
        (2, time_at(), '{"lastName": "Vanish", "userId": "987654321"}'),
        (3, time_at(), '{"lastName": "Vanish", "userId": 987654321, "song": "cut sh'),
        (4, time_at(days=1), '{"userId": 2, "lastName": "Stay"}'),
    ]
    load_bronze(lake, messages(lake.spark, LISTENS, *payloads), LISTENS)
    load_vault(lake, SALT, [LISTENS])
    bronze = lake.bronze(LISTENS)
    requests_df = requests(
        lake.spark, *[(987654321, "erase")] * 2, (None, "erase"), (2, None)
    )
    unaffected_files = data_files(bronze, "2025-03-04")

    erased_counts = privacy.erase_users(lake, requests_df, [LISTENS])
    assert erased_counts == {
        "listen_events": 1,
        "dlq_listen_events": 2,
        "pii_mapping": 1,
    }
    lake_contents = str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in local_path(lake.root).rglob("*.parquet")
        ]
    )
    assert (
        "Vanish" not in lake_contents
        and "987654321" not in lake_contents
        and "kept" in lake_contents
    )
    assert data_files(bronze, "2025-03-04") == unaffected_files
    assert values(
        get_latest_identities({LISTENS.name: bronze.read()}, SALT), "user_id"
    ) == [2]
    assert not any(privacy.erase_users(lake, requests_df, TOPICS.values()).values())


def test_purge_retry_preserves_rows_ingested_after_crash(lake):
    def ingest(*offsets: int) -> None:
        payloads = (
            (offset, time_at(), f'{{"userId": {offset % 2}}}') for offset in offsets
        )
        lake.bronze(LISTENS).append(
            filter_valid_rows(
                parse_messages(messages(lake.spark, LISTENS, *payloads), LISTENS)
            )
        )

    requests_df = requests(lake.spark, (1, "erase"))
    ingest(1, 2)
    with crashing(Table, "_insert"):
        privacy.purge_bronze(lake, LISTENS, requests_df)
    ingest(3, 4)
    privacy.purge_bronze(lake, LISTENS, requests_df)
    assert values(lake.bronze(LISTENS).read(), "kafka_offset", "user_id") == [
        (1, None),
        (2, 0),
        (3, None),
        (4, 0),
    ]


def test_dead_letter_payload_is_erased_on_any_full_user_id_match(lake):
    matching = [
        '[{"userId": 5}, {"userId" : "12"}]',
        '{"userId": 12.5}',
        'x "userId":12',
    ]
    non_matching = [
        '{"userId": 123',
        '{"userId": "012"}',
        '{"userid": 12',
        '{"userId": 1' + "2" * 30,
        "plain",
    ]
    load_bronze(
        lake,
        messages(
            lake.spark,
            LISTENS,
            *((0, time_at(), payload) for payload in matching + non_matching),
        ),
        LISTENS,
    )
    assert privacy.purge_dead_letters(
        lake, LISTENS, requests(lake.spark, (12, "erase"))
    ) == len(matching)
    assert values(lake.dead_letters(LISTENS).read(), "corrupt_record") == [None] * len(
        matching
    ) + sorted(non_matching)


def test_subject_export_includes_all_fields_and_excludes_other_users(spark, tmp_path):
    rows = [
        (offset, time_at(), {"user_id": user, "session_id": 5, "song": "🎵"})
        for offset, user in enumerate([1, 2, 3])
    ]
    bronze = {LISTENS.name: deliveries(spark, LISTENS, *rows, *rows)}
    requests_df = requests(
        spark, (1, "access"), (1, "access"), (2, "access"), (3, "erase")
    )
    export_dir = str(tmp_path / "export")
    assert values(
        privacy.write_subject_export(
            privacy.get_subject_records(requests_df, bronze, {}), export_dir
        ),
        "user_id",
    ) == [1, 2]

    (record,) = map(
        json.loads, values(privacy.read_subject_export(spark, export_dir, 1))
    )
    assert (record["user_id"], record["song"]) == (1, "🎵")
    assert record.keys() >= {field.column for field in LISTENS.fields}


def test_salt_rotation_keeps_guests_and_quarantines_unmapped_rows(lake):
    seed_silver(
        lake,
        LISTENS,
        *(
            (offset, time_at(), {"user_id": user})
            for offset, user in enumerate([None, 1, 2, 3])
        ),
    )
    vault_df = create_local_df(lake.spark, [[1], [1], [2]], "user_id bigint")
    requests_df = requests(lake.spark, (2, "erase"))
    result = rotate_table(
        lake.silver(LISTENS),
        build_pseudonym_mapping(vault_df, requests_df, SALT, "new"),
    )
    assert values(result.rekeyed.read(), "user_pseudo_id") == [
        None,
        pseudo_id(1, "new"),
    ]
    assert values(result.quarantine.read(), "kafka_offset") == [2, 3]
    with pytest.raises(ValueError, match="must differ"):
        build_pseudonym_mapping(vault_df, requests_df, SALT, SALT)
