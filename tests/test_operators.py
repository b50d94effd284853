"""Skew-resistant operators return the same results as their naive reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise, permutations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    floor,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
)

from tests.builders import time_at, get_query_plan, values
from tunelake.operators import merge, timeline
from tunelake.operators.deliveries import deduplicated
from tunelake.operators.frames import fill_missing_days, create_local_df
from tunelake.operators.graphs import (
    connected_components,
    compute_hitting_probabilities,
    page_rank,
)
from tunelake.operators.ranges import with_range_totals
from tunelake.operators.similarity import (
    find_nearest_neighbours,
    find_overlapping_pairs,
)
from tunelake.operators.skew import join_lookup, with_group_aggregate


@pytest.mark.parametrize("slice_length", [1, 7, 1000])
def test_sliced_scans_match_window_functions(spark, slice_length):
    rng = random.Random(1)
    events = [
        (rng.choice([1, 1, 1, 2, 3]), n, rng.choice([None, None, -3, 0, 4, 9]))
        for n in range(-40, 160)
    ]
    df = create_local_df(spark, [*events, (4, 0, None)], "key int, n int, value bigint")
    window = Window.partitionBy("key").orderBy("n")
    preceding = window.rowsBetween(-1000, -1)
    following = window.rowsBetween(1, 1000)
    cases = {
        "total": (
            timeline.running_sum("value"),
            coalesce(F.sum("value").over(window), lit(0)),
        ),
        "highest": (timeline.max_before("value"), F.max("value").over(preceding)),
        "row_before": (
            timeline.previous_row("value"),
            lag(struct("value")).over(window),
        ),
        "row_after": (timeline.next_row("value"), lead(struct("value")).over(window)),
        "value_before": (
            timeline.previous_value("value"),
            last("value", True).over(preceding),
        ),
        "value_after": (
            timeline.next_value("value"),
            first("value", True).over(following),
        ),
    }
    scans, window_exprs = (
        {name: case[index] for name, case in cases.items()} for index in (0, 1)
    )
    actual_df = timeline.with_ordered_scans(
        df, ["key"], ["n"], floor(col("n") / slice_length), **scans
    )
    assert values(actual_df) == values(df.withColumns(window_exprs))


def test_quantile_slices_split_hot_key_with_identical_timestamps(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS user_id",
        "timestamp_micros(1234567) AS ingested_at",
        "if(id % 3 = 0, 5, nullif(id % 7, 0)) AS ts",
        "id AS kafka_offset",
    )
    order_cols = df.columns[1:]
    slices = timeline.quantile_slices(df, ["user_id"], order_cols)
    assert (
        df.groupBy("user_id", slices).count().agg(F.max("count")).first()[0]
        < 0.04 * 30_000
    )
    actual_df = timeline.with_ordered_scans(
        df, ["user_id"], order_cols, slices, place=timeline.running_sum(lit(1))
    )
    expected_df = df.withColumn(
        "place", row_number().over(Window.partitionBy("user_id").orderBy(*order_cols))
    )
    assert values(actual_df) == values(expected_df)


def test_ranks_are_consecutive_with_ties_broken_by_byte_order(spark):
    df = create_local_df(
        spark,
        [(1, "b"), (1, ""), (5, "z"), (1, "🎵"), (1, "～"), (1, "ba")],
        "plays int, name string",
    )
    ranked_df = timeline.with_rank(df, [], "plays", "name", "place")
    assert values(ranked_df, "place", "name") == list(
        enumerate(["z", "", "b", "ba", "～", "🎵"], start=1)
    )


def test_range_totals_match_range_join(spark):
    rng = random.Random(2)
    events = [
        (rng.choice([1, 1, 2]), 6 * rng.randrange(20), rng.choice([None, -1, 5]))
        for _ in range(80)
    ]
    probes = [(key, hour) for key in (1, 2, 3) for hour in (0, *range(0, 130, 12))]
    totals_df = with_range_totals(
        create_local_df(
            spark,
            ((key, hour, time_at(60 * hour)) for key, hour in probes),
            "key int, hour int, at timestamp",
        ),
        create_local_df(
            spark,
            ((key, time_at(60 * hour), n) for key, hour, n in events),
            "key int, at timestamp, n bigint",
        ),
        ["key"],
        "at",
        ["n"],
        {"near": (timedelta(hours=-30), timedelta(hours=6))},
    )
    assert values(totals_df, "key", "hour", "n_near") == [
        (
            key,
            hour,
            sum(
                n or 0
                for event_key, event_hour, n in events
                if event_key == key and hour - 30 <= event_hour < hour + 6
            ),
        )
        for key, hour in probes
    ]


def test_group_aggregate_is_added_to_every_row_without_fan_out(spark):
    df = create_local_df(spark, enumerate([1] * 300 + [2, 2, 3]), "n int, key int")
    actual_df = with_group_aggregate(df, ["key"], ["n"], "size", F.sum, lit(1))
    assert Counter(values(actual_df, "key", "size")) == {
        (1, 300): 300,
        (2, 2): 2,
        (3, 1): 1,
    }


@pytest.mark.parametrize("broadcast_rows", [0, 10_000], ids=["salted", "broadcast"])
def test_join_lookup_matches_left_join(spark, broadcast_rows):
    df = spark.range(4500, numPartitions=16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS value")
    joined_df = join_lookup(df, lookup_df, "key", broadcast_rows)
    assert values(joined_df) == values(df.join(lookup_df, "key", "left"))
    assert ("Broadcast" in get_query_plan(joined_df)) == bool(broadcast_rows)


@pytest.mark.parametrize("broadcast_rows", [0, 10_000], ids=["shuffled", "broadcast"])
def test_deduplication_keeps_latest_deliveries_and_identifies_new_messages(
    spark, broadcast_rows
):
    rng = random.Random(5)
    records = [
        (rng.randrange(2), rng.randrange(40), time_at(rng.randrange(3)))
        for _ in range(100)
    ]
    existing_keys = {(0, offset) for offset in range(30, 50)}
    key_schema = "kafka_partition int, kafka_offset bigint"
    df = create_local_df(spark, records, f"{key_schema}, ingested_at timestamp")
    existing_df = create_local_df(spark, [*existing_keys] * 2, key_schema)
    latest_by_key = {record[:2]: record for record in sorted(records)}
    with deduplicated(df, existing_df, broadcast_rows, few_rows=0) as messages:
        assert values(messages.every, *df.columns) == list(latest_by_key.values())
        assert values(messages.new, *df.columns) == [
            latest_by_key[key] for key in latest_by_key if key not in existing_keys
        ]


def test_duplicate_and_existing_messages_are_each_broadcast_once(spark):
    ids_df = spark.range(300)
    df = ids_df.selectExpr(
        "int(id % 2) kafka_partition",
        "id % 200 kafka_offset",
        "timestamp_seconds(id) ingested_at",
    )
    with deduplicated(df, df.filter("kafka_offset < 50"), few_rows=0) as messages:
        assert sorted(row.kafka_offset for row in messages.new.collect()) == list(
            range(50, 200)
        )
        final_plan = get_query_plan(messages.new).split("== Initial Plan ==")[0]
    assert final_plan.count("BroadcastExchange") == 2
    assert "InMemoryRelation" not in final_plan


def test_deduplication_removes_only_its_own_scratch_files(spark, tmp_path):
    df = spark.range(3).selectExpr(
        "0 kafka_partition", "id % 2 kafka_offset", "timestamp_seconds(id) ingested_at"
    )
    (tmp_path / "other").touch()
    with deduplicated(df, few_rows=0, scratch=str(tmp_path)) as messages:
        assert values(messages.every, "kafka_offset") == [0, 1]
    assert [file.name for file in tmp_path.iterdir()] == ["other"]


def test_null_keys_match_in_merges(spark):
    target_df = create_local_df(
        spark, [(None, 1, 1), ("a", 2, 2), ("b", 3, 1)], "key string, n bigint, run int"
    )
    updates_df = create_local_df(
        spark,
        [(None, 10, 2), ("a", 20, 2), ("c", 30, 2)],
        "key string, n bigint, run int",
    )
    upserted_df = merge.replace_matching(target_df, updates_df, ["key"])
    assert values(upserted_df, "key", "n") == [
        (None, 10),
        ("a", 20),
        ("b", 3),
        ("c", 30),
    ]
    accumulated_df = merge.add_measures_once(target_df, updates_df, ["key"], "run")
    assert values(accumulated_df) == [
        (None, 11, 2),
        ("a", 2, 2),
        ("b", 3, 1),
        ("c", 30, 2),
    ]
    assert values(
        merge.add_measures_once(accumulated_df, updates_df, ["key"], "run")
    ) == values(accumulated_df)


def test_missing_days_are_filled_with_zero(spark):
    daily_df = create_local_df(
        spark, [(date(2025, 2, 27), 4), (date(2025, 3, 2), 1)], "day date, n int"
    )
    assert [n for _, n in values(fill_missing_days(daily_df))] == [4, 0, 0, 1]


def test_connected_components_converge_on_long_chains(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((199, leaf) for leaf in range(100, 130)),
        (7, 7),
        (300, 300),
        (100, 199),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "source int, target int")
    )
    assert dict(values(components_df)) == dict.fromkeys(
        range(1, 40), 0
    ) | dict.fromkeys([*range(101, 130), 199], 100)


def test_page_rank_matches_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 5), (2, 3, 1)]
    adjacency = np.zeros((5, 5))
    for source, target, weight in edges:
        adjacency[source, target] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(5, 0.2)
    for _ in range(4):
        scores = 0.03 + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    edges_df = create_local_df(
        spark, edges, "source bigint, target bigint, weight bigint"
    )
    ranked_df = page_rank(spark.range(5).toDF("node"), edges_df, steps=4)
    assert [score for _, score in values(ranked_df)] == pytest.approx(scores)


@pytest.mark.parametrize("steps_per_round", [1, 4])
def test_hitting_probabilities(spark, steps_per_round):
    edges = [
        ("a", "a", 9),
        ("a", "b", 1),
        ("a", None, 1),
        ("b", "goal", 1),
        ("b", "c", 3),
        ("c", None, 1),
    ]
    transitions_df = create_local_df(
        spark,
        [*edges, ("goal", None, 1)],
        "source string, target string, weight bigint",
    )
    probabilities = dict(
        values(
            compute_hitting_probabilities(
                transitions_df, "goal", steps_per_round=steps_per_round
            )
        )
    )
    assert probabilities == {
        "a": pytest.approx(0.125),
        "b": pytest.approx(0.25),
        "c": 0,
        "goal": 1,
    }


def test_overlapping_pairs_match_brute_force_comparison(spark):
    rng = random.Random(4)
    hot_key_memberships = [(owner, -1) for owner in range(30)]
    memberships = hot_key_memberships + [
        (rng.randrange(33), int(rng.expovariate(0.15))) for _ in range(150)
    ]
    sets = defaultdict(set)
    for owner, member in memberships:
        sets[owner].add(member)
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in permutations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= 2
    ]
    assert (
        values(
            find_overlapping_pairs(
                create_local_df(spark, memberships, "owner int, member int"),
                tile_owners=4,
            )
        )
        == expected
    )


def test_nearest_neighbours_have_exact_jaccard_similarity_across_chunks(spark):
    sets = {1: range(100), 2: range(10, 130), 3: range(500, 510), 4: range(3)}
    df = create_local_df(
        spark,
        ((owner, member) for owner in sets for member in sets[owner]),
        "owner int, member int",
    )
    neighbours_df = find_nearest_neighbours(df.union(df), min_size=10, chunk_members=16)
    assert values(neighbours_df) == [
        (1, 100, 2, 90 / 130),
        (2, 120, 1, 90 / 130),
        (3, 10, None, None),
    ]
