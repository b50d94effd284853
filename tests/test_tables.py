"""Tests for table storage: appends, merges, interrupted rewrites, compaction and the catalog."""

from __future__ import annotations

from datetime import date

import pytest

from tests.builders import (
    time_at,
    crashing,
    data_files,
    local_path,
    get_query_plan,
    reopen_lakehouse,
    values,
)
from tunelake.operators.frames import create_local_df
from tunelake.plans.bootstrap import bootstrap
from tunelake.plans.compaction import compact
from tunelake.sources.lakehouse import (
    INGESTED_DAY_LAYOUT,
    WINDOW_DAY_LAYOUT,
    NAMESPACES,
    Lakehouse,
)
from tunelake.sources.paths import StoragePath
from tunelake.sources.table import Table

NOTES_SCHEMA = "key int, n int, ingested_at timestamp"


def notes_table(lake: Lakehouse) -> Table:
    return lake.table("sandbox", "notes", NOTES_SCHEMA, INGESTED_DAY_LAYOUT)


def rows(lake: Lakehouse, *entries: tuple[int | None, int, int]):
    """Build a DataFrame from (key, value, days after 2025-03-03) tuples."""
    return create_local_df(
        lake.spark,
        ((key, n, time_at(days=day)) for key, n, day in entries),
        NOTES_SCHEMA,
    )


def test_missing_table_reads_as_empty_and_is_not_created(lake):
    assert notes_table(lake).read().collect() == []
    assert not notes_table(lake).exists()


def test_schema_evolution_preserves_existing_files_and_is_visible_in_another_catalog(
    lake,
):
    table = notes_table(lake)
    table.append(rows(lake, (1, 1, 0)))
    files_before = data_files(table)
    table.append(rows(lake, (2, 2, 0)).selectExpr("*", "'phone' AS device"))
    assert files_before < data_files(table)
    for reader in (
        table,
        notes_table(Lakehouse(lake.spark, lake.root, f"other_{lake.prefix}")),
    ):
        assert values(reader.read(), "key", "device") == [(1, None), (2, "phone")]


def test_merge_rewrites_only_partitions_with_matching_keys(lake):
    table = notes_table(lake)
    table.append(rows(lake, (1, 1, 0), (None, 2, 1), (3, 3, 1)))
    first_day_files = data_files(table, "2025-03-03")
    assert table.merge(rows(lake, (None, 20, 1), (4, 40, 2)), ["key"]) == 2
    assert data_files(table, "2025-03-03") == first_day_files

    files_after_merge = data_files(table)
    table.merge(rows(lake, (5, 50, 0)), ["key"])
    assert files_after_merge < data_files(table)
    assert values(table.read(), "key", "n") == [
        (None, 20),
        (1, 1),
        (3, 3),
        (4, 40),
        (5, 50),
    ]


def test_rewrite_can_empty_partition_and_leaves_no_temporary_files(lake):
    table = notes_table(lake)
    table.append(rows(lake, (1, 1, 0), (2, 2, 1)))
    assert table.rewrite(table.read().filter("key = 2")) == 1
    assert values(table.read(), "key") == [2]
    assert table.leftovers() == []


def test_read_range_prunes_partitions_and_pushes_down_filters(lake):
    table = notes_table(lake)
    table.append(rows(lake, (1, 1, 0), (2, 2, 1), (3, 3, 2)))
    range_df = table.read_range("ingested_at", time_at(days=1), time_at(days=1))
    assert values(range_df, "key") == [2]
    assert (
        "<= 2025-03-04)"
        in get_query_plan(range_df).split("PartitionFilters")[1].splitlines()[0]
    )
    assert "GreaterThanOrEqual(ingested_at" in get_query_plan(range_df)


def test_compaction_preserves_duplicates_and_skips_compacted_and_active_partitions(
    lake,
):
    table = notes_table(lake)
    table.append(rows(lake, (1, 1, 0), (None, 2, 1), (3, 3, 2)))
    table.append(rows(lake, (None, 2, 1), (3, 3, 2)))
    rows_before = values(table.read())
    unaffected_files = data_files(table) - data_files(table, "2025-03-04")
    assert compact(table, before=date(2025, 3, 5)) == [
        ("2025-03-03", 1, 1),
        ("2025-03-04", 2, 1),
    ]
    assert unaffected_files < data_files(table)
    assert values(table.read()) == rows_before


def test_compaction_uses_target_file_size(lake):
    table = notes_table(lake)
    table.append(
        rows(lake, *((key, key, 0) for key in range(600))).repartition(6),
        rebalance=False,
    )
    _, size_bytes = table.usage("2025-03-03")
    assert compact(table, target_bytes=size_bytes // 3 + 1) == [("2025-03-03", 6, 3)]
    assert values(table.read(), "key") == list(range(600))


def test_compaction_recovers_from_crash_after_old_files_are_deleted(lake):
    table = notes_table(lake)
    table.append(rows(lake, (1, 1, 0)))
    table.append(rows(lake, (2, 2, 0)))
    with crashing(Table, "_insert"):
        compact(table)
    for file in data_files(table):
        file.unlink()

    reopened_table = notes_table(Lakehouse(lake.spark, lake.root, lake.prefix))
    compact(reopened_table)
    assert values(reopened_table.read(), "key") == [1, 2]


def test_compaction_retry_preserves_rows_appended_after_crash(lake):
    table = notes_table(lake)
    table.append(rows(lake, (1, 1, 0)))
    table.append(rows(lake, (2, 2, 0)))
    with crashing(Table, "_insert"):
        compact(table)
    table.append(rows(lake, (3, 3, 1)))
    assert len(data_files(table, "2025-03-03")) == 2
    table.append(rows(lake, (4, 4, 0)))
    compact(table)
    assert values(table.read(), "key") == [1, 2, 3, 4]


def test_interrupted_rewrite_appends_moved_rows_exactly_once(lake):
    table = notes_table(lake)
    table.append(rows(lake, (1, 1, 0), (2, 2, 1)))
    target_partition_files = data_files(table, "2025-03-04")
    with crashing(StoragePath, "move_to"):
        table.rewrite(
            rows(lake, (1, 1, 1), (3, 3, 0)), ["2025-03-03"], append_to=["2025-03-04"]
        )
    assert values(table.prepare().read(), "key", "ingested_at") == [
        (1, time_at(days=1)),
        (2, time_at(days=1)),
        (3, time_at()),
    ]
    assert target_partition_files < data_files(table)


def test_empty_schema_file_is_rebuilt_and_mismatched_partitioning_is_rejected(lake):
    notes_table(lake).append(rows(lake, (1, 1, 0)).selectExpr("*", "'phone' AS device"))
    (local_path(lake.root) / "sandbox/_schemas/notes.json").write_text("")
    assert values(notes_table(reopen_lakehouse(lake)).read(), "device") == ["phone"]
    with pytest.raises(ValueError, match="not partitioned by"):
        reopen_lakehouse(lake).table(
            "sandbox", "notes", NOTES_SCHEMA, WINDOW_DAY_LAYOUT
        ).read()


def test_bootstrap_creates_namespaces_under_root(lake):
    bootstrap(lake)
    locations = [
        lake.spark.catalog.getDatabase(lake.prefix + name).locationUri
        for name in NAMESPACES
    ]
    assert locations == [f"{lake.root}/{name}" for name in NAMESPACES]


def test_prefix_must_be_valid_identifier(spark, tmp_path):
    with pytest.raises(ValueError, match="prefix"):
        Lakehouse(spark, str(tmp_path), "a`b")
