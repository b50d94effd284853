"""Check the reports' physical plans for performance problems that small datasets don't reveal."""

from __future__ import annotations

import re

import pytest

from tests.builders import get_query_plan
from tunelake.queries import audience, audits, content


@pytest.mark.parametrize(
    "query",
    [
        audience.account_sharing,
        audience.listening_around_status_change,
        audience.rolling_active_users,
        audience.star_activity_by_level,
        audience.upgrade_funnel,
        audits.concurrent_plays_peak,
        audits.consumer_lag,
        audits.late_event_audit,
        audits.payload_schema_drift,
        audits.platform_health_rollup,
        content.song_spelling_variants,
    ],
)
def test_plan_avoids_cross_joins_python_udfs_and_distinct_expand(
    spark, archives, query
):
    # For multiple distinct counts, Spark expands each row and tags the copies with a `gid` column.
    assert not re.search(
        r"Cartesian|NestedLoop|EvalPython|\bgid#",
        get_query_plan(query(spark, archives["awkward"])),
    )


def test_report_prunes_columns_and_deduplicates_before_shuffle(spark, archives):
    plan = get_query_plan(audits.error_spike_hours(spark, archives["awkward"]))
    assert (
        "struct<status:int,kafka_partition:int,kafka_offset:bigint,ingested_at:timestamp>"
        in plan
    )
    assert "partial_max_by" in plan


def test_top_n_limit_is_applied_map_side(spark, archives):
    assert "row_number(), 5, Partial" in get_query_plan(
        content.trending_songs_5min(spark, archives["awkward"])
    )


def test_timeline_branches_reuse_one_parquet_scan(spark, archives):
    transitions_df = audience.page_transitions(spark, archives["awkward"])
    transitions_df.collect()
    final_plan = get_query_plan(transitions_df).split("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1
