"""Test that approximate queries keep estimates within their error bounds and are exact in all other columns."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_table, collect_as_arrow, run_sql
from tunelake.queries import audience, audits, content, live
from tunelake.queries.catalogue import exact_sql
from tunelake.topics import TOPICS


def relative_errors(
    spark,
    query,
    data_dir: str,
    key_columns: list[str],
    approx_columns: list[str],
    abs_tolerance: int,
) -> list[float]:
    """Assert that exact columns match and return each estimate's relative error (0 if within `abs_tolerance`)."""
    sort_keys = [(key, "ascending") for key in key_columns]
    actual = collect_as_arrow(query(spark, data_dir)).sort_by(sort_keys)
    expected = run_sql(exact_sql(query), data_dir).sort_by(sort_keys)
    assert actual.schema == expected.schema
    assert_same_table(
        actual.drop_columns(approx_columns), expected.drop_columns(approx_columns)
    )
    pairs = (
        pair
        for column in approx_columns
        for pair in zip(actual[column].to_pylist(), expected[column].to_pylist())
    )
    return [
        0 if abs(estimate - exact) <= abs_tolerance else abs(estimate - exact) / exact
        for estimate, exact in pairs
    ]


@pytest.mark.parametrize("archive", ["awkward", "sf0.01"])
def test_sliding_kpis(spark, archives, archive):
    approx_columns = ["active_users", "total_songs"]
    errors = relative_errors(
        spark,
        live.stream_listen_kpis,
        archives[archive],
        ["window_start"],
        approx_columns,
        0,
    )
    assert max(errors) < 0.06


def test_gauges(spark, archives):
    approx_columns = ["total_listeners", "total_song"]
    assert (
        max(
            relative_errors(
                spark,
                live.stream_kpi_gauges,
                archives["awkward"],
                ["kind"],
                approx_columns,
                0,
            )
        )
        < 0.06
    )


@pytest.mark.parametrize("archive", ["awkward", "sf0.1"])
def test_user_sketches(spark, archives, archive):
    key_columns = ["grain", "period_start", "segment"]
    assert (
        max(
            relative_errors(
                spark,
                audience.active_user_sketches,
                archives[archive],
                key_columns,
                ["users"],
                2,
            )
        )
        < 0.05
    )


@pytest.mark.parametrize("archive", ["awkward", "sf0.1"])
def test_delay_percentiles(spark, archives, archive):
    query = audits.ingest_delay_percentiles
    daily_rows = run_sql(exact_sql(query), archives[archive]).to_pylist()
    expected_delays = {(row["topic"], row["day"]): row["delays"] for row in daily_rows}
    rows = query(spark, archives[archive]).collect()
    assert len(rows) == len(expected_delays)
    for row in rows:
        delays = expected_delays[row.topic, row.day]
        assert (row.messages, row.min_ms, row.max_ms) == (
            len(delays),
            delays[0],
            delays[-1],
        )
        for quantile, value in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            ranks = range(
                bisect_left(delays, value) + 1, bisect_right(delays, value) + 1
            )
            assert (
                min(abs(rank - quantile * len(delays)) for rank in ranks)
                <= 0.005 * len(delays) + 1
            )


@pytest.mark.parametrize("archive", ["awkward", "sf0.01"])
def test_column_profile(spark, archives, archive):
    rows = audits.bronze_column_profile(spark, archives[archive]).collect()
    profiles = {(row.topic, row.column_name): row for row in rows}
    for topic in TOPICS:
        table = pq.read_table(f"{archives[archive]}/{topic}.parquet")
        for name, column in zip(table.column_names, table.columns):
            profile, non_null_values = (
                profiles.pop((topic, name)),
                column.drop_null().to_pylist(),
            )
            assert (profile.row_count, profile.null_count) == (
                len(column),
                column.null_count,
            )
            assert profile.distinct_values == pytest.approx(
                len(set(non_null_values)), rel=0.1
            )
            is_string = column.type == "string"
            assert profile.blank_count == (
                sum(not text.strip(" ") for text in non_null_values)
                if is_string
                else None
            )
            assert profile.max_length == (
                max(map(len, non_null_values)) if is_string else None
            )
    assert not profiles


@pytest.mark.parametrize("archive", ["awkward", "sf0.1"])
def test_similar_listeners_approximate_nearest_neighbours(spark, archives, archive):
    exact_pairs = run_sql(
        exact_sql(content.similar_listeners), archives[archive]
    ).to_pandas()
    actual = collect_as_arrow(
        content.similar_listeners(spark, archives[archive])
    ).to_pandas()
    is_self = exact_pairs.user_pseudo_id == exact_pairs.neighbour_id
    self_pairs = exact_pairs[is_self]
    assert sorted(zip(actual.user_pseudo_id, actual.songs)) == sorted(
        zip(self_pairs.user_pseudo_id, self_pairs.songs)
    )

    joined = actual.dropna().merge(
        exact_pairs[~is_self], on=["user_pseudo_id", "neighbour_id"], how="left"
    )
    assert joined.jaccard_x.tolist() == pytest.approx(joined.jaccard_y.tolist())

    max_jaccard = exact_pairs[~is_self].groupby("user_pseudo_id").jaccard.max()
    max_jaccard = max_jaccard[max_jaccard >= 0.25]
    assert (
        actual.set_index("user_pseudo_id").jaccard[max_jaccard.index]
        >= 0.8 * max_jaccard
    ).mean() >= 0.9
