from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_same_table, collect_as_arrow, run_sql
from tests.llm.corpora import documents, sorted_rows, sample_folder
from tunelake.llm import queries
from tunelake.llm.top_k import VerticalBlock, quantize, top_inner_products
from tunelake.queries.catalogue import expected_sql

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    def filter_valid_rows(rows):
        return [
            (vec_id, tuple(vector))
            for vec_id, vector in rows
            if None not in (vec_id, vector) and None not in vector
        ]

    def saturating_dot_product(left, right):
        return max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(left, right))))

    results = []
    for query_id, query in set(filter_valid_rows(query_rows)):
        ranked = sorted(
            (-saturating_dot_product(query, vector), vec_id)
            for vec_id, vector in filter_valid_rows(candidate_rows)
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted_rows(results)


def search(spark, query_rows, candidate_rows, k, **block_sizes) -> list[tuple]:
    input_dfs = (
        documents(spark, rows, VECTORS_SCHEMA) for rows in (query_rows, candidate_rows)
    )
    return sorted_rows(top_inner_products(*input_dfs, k, **block_sizes).collect())


@pytest.mark.parametrize(
    "blocks", [{}, {"query_block": 7, "candidate_block": 60, "dimension_block": 3}]
)
def test_ties_duplicates_and_edge_case_vectors_match_brute_force(spark, blocks):
    rng = random.Random(0)
    rows = [(vec_id, [rng.randint(-2, 2) for _ in range(10)]) for vec_id in range(200)]
    rows += [(vec_id, [2] * 10) for vec_id in range(200, 300)]
    edge_cases = [
        (300, None),
        (301, [1, None]),
        (None, [9] * 10),
        (302, []),
        (303, [5]),
        (304, [0] * 10),
    ]
    edge_cases += [rows[0], (0, [3] * 12)]
    query_rows = rows[::9] + edge_cases
    assert search(
        spark, query_rows, rows + edge_cases, 5, **blocks
    ) == brute_force_top_k(query_rows, rows + edge_cases, 5)


def test_large_components_give_exact_scores_within_int64_range(spark):
    rows = [
        (1, [2**62, 2**62, 1]),
        (2, [2**62, -(2**62), 7]),
        (3, [1, 0, 1]),
        (4, [-(2**63), 0, 0]),
        (5, [4, 4, 0]),
    ]
    assert search(spark, rows, rows, 2, dimension_block=1) == brute_force_top_k(
        rows, rows, 2
    )


@pytest.mark.parametrize("bits", [9, 12, 24, 27, 31])
def test_distinguishes_scores_differing_by_one_across_magnitudes(spark, bits):
    rng, magnitude = random.Random(bits), 2**bits - 1
    rows = [
        (
            vec_id,
            rng.choices([magnitude, -magnitude], k=4) + rng.choices([-1, 0, 1], k=6),
        )
        for vec_id in range(700)
    ]
    assert search(spark, rows[::20], rows, 3, dimension_block=2) == brute_force_top_k(
        rows[::20], rows, 3
    )


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    rows = [(1, [1, 2]), (2, [-3, 1])]
    assert search(spark, rows, rows, 5) == [(1, 1, 2, -1), (2, 1, 1, -1)]
    assert search(spark, [(1, [])], [(2, [])], 5) == [(1, 1, 2, 0)]
    assert search(spark, rows, [], 5) == search(spark, [], rows, 5) == []


def test_pruning_skips_most_products_when_few_dimensions_dominate():
    vectors = (
        np.random.default_rng(0).normal(size=(2000, 64))
        * 500
        * 0.85 ** np.arange(64)[::-1]
    ).astype(np.int64)
    block = VerticalBlock(np.arange(2000), vectors.astype(float), step=8)
    _, ids, _ = block.best(np.array([-1]), vectors[:1].astype(float), 5)
    assert ids.tolist() == np.argsort(-vectors @ vectors[0])[:5].tolist()
    assert block.products < vectors.size / 4


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = enumerate(
        [[0.5, -0.001, 0.0], [math.nan], [1.0, -math.inf], [1.0, None], None, []]
    )
    vectors_df = documents(spark, list(rows), "vec_id long, embedding array<float>")
    actual = sorted_rows(
        vectors_df.select("vec_id", quantize(col("embedding"))).collect()
    )
    assert [vector for _, vector in actual] == [
        [128, -1, 0],
        None,
        None,
        None,
        None,
        [],
    ]


def test_query_matches_reference_sql(spark):
    query = queries.nearest_vectors
    data_dir = sample_folder("sf0.1")
    assert_same_table(
        collect_as_arrow(query(spark, data_dir)), run_sql(expected_sql(query), data_dir)
    )
