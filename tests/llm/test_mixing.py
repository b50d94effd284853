from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    documents,
    sorted_rows,
    edge_case_rows,
    get_query_plan,
    sample_folder,
    sample_rows,
)
from tunelake.llm import queries
from tunelake.llm.mixing import MixConfig, plan_mix
from tunelake.llm.splitting_tree import assign_blocks_to_shards, sample_hypergeometric
from tunelake.operators.frames import create_local_df

DOCS_SCHEMA = "doc_id long, text string, source string"


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def reference_targets(rows: list[tuple]) -> dict[str | None, float]:
    """Compute the expected target word count for each source.

    Allocate a 150% budget using repeating weights 3, 1, 2, cap each source at twice its size,
    and redistribute the excess among the uncapped sources.
    """
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped_targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        words_per_weight = (1.5 * sizes.total() - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        targets = {
            source: words_per_weight * weight
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, target in targets.items()
            if target > 2 * sizes[source]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


@pytest.mark.parametrize(
    "population, marked, draws", [(20, 7, 12), (3000, 1000, 1500), (9, 9, 4), (5, 2, 0)]
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, draws):
    param_cols = (lit(value).cast("long") for value in (population, marked, draws))
    observed = dict(
        spark.range(4000)
        .groupBy(sample_hypergeometric(*param_cols, col("id")))
        .count()
        .collect()
    )
    support = range(min(marked, draws) + 1)
    combinations = [
        math.comb(marked, k) * math.comb(population - marked, draws - k)
        for k in support
    ]
    assert all(combinations[k] for k in observed)
    errors = [
        observed.get(k, 0) / 4000 - combinations[k] / sum(combinations) for k in support
    ]
    assert np.abs(np.cumsum(errors)).max() < 0.03


def test_blocks_are_randomly_assigned_exactly_once_to_balanced_shards(spark):
    quotas = {b"hot": 6000, b"": 11_990, b"rare": 1, b"none": 0}
    assignments = assign_blocks_to_shards(
        create_local_df(spark, quotas.items(), "source_key binary, quota long"),
        60,
        seed=1,
    ).collect()
    assert sorted_rows(row[:2] for row in assignments) == sorted_rows(
        (key, n) for key in quotas for n in range(quotas[key])
    )
    shard_sizes = Counter(row.shard for row in assignments)
    assert shard_sizes.keys() == set(range(300)) and set(shard_sizes.values()) == {
        59,
        60,
    }
    hot_key_counts = np.bincount(
        [row.shard for row in assignments if row.source_key == b"hot"]
    )
    assert hot_key_counts.var() == pytest.approx(60 * (1 / 3) * (2 / 3), rel=0.3)


def test_mix_with_edge_case_rows_meets_targets_and_is_deterministic(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "a", "B", "é", "😀", "￿", None], [10, 1, 3, 3, 4, 4, 3], k=900
    )
    rows = [
        (1000 + i, "word " * rng.randrange(40), source)
        for i, source in enumerate(sources)
    ]
    rows += [(*row, "hot") for row in edge_case_rows() if count_words(row[1]) < 100] + [
        (7, None, "wordless")
    ]
    config = MixConfig(
        (3, 1, 2),
        budget=1.5,
        max_epochs=2,
        block_words=100,
        shard_blocks=40,
        slice_documents=50,
    )
    docs = documents(spark, rows, DOCS_SCHEMA)
    mix = plan_mix(docs, config)
    mixed_rows = [
        (row.shard, row.epoch, *row.document[:3]) for row in mix.documents().collect()
    ]

    sampled_words = Counter()
    for *_, text, source in mixed_rows:
        sampled_words[source] += count_words(text)
    assert all(
        abs(sampled_words[source] - target) <= 20
        for source, target in reference_targets(rows).items()
    )
    assert all(
        count <= rows.count(sample[1:])
        for sample, count in Counter(row[1:] for row in mixed_rows).items()
    )
    assert {epoch for _, epoch, *_ in mixed_rows} == {0, 1} and len(
        {shard for shard, *_ in mixed_rows}
    ) > 4

    summary = mix.summary().collect()
    assert (
        len(summary) == len(rows)
        and sum(row.taken for row in summary) == sampled_words.total()
    )
    rerun_rows = plan_mix(docs.repartition(5), config).documents().collect()
    assert [
        (row.shard, row.epoch, *row.document[:3]) for row in rerun_rows
    ] == mixed_rows


def test_named_weights_exclude_unlisted_sources_and_max_epochs_caps_budget(spark):
    rows = [(1, "a b", "x"), (2, "c " * 200_000, None), (3, "d", "y")]
    mix = plan_mix(
        documents(spark, rows, DOCS_SCHEMA),
        MixConfig({"x": 1, None: 2}, budget=9, max_epochs=3),
    )
    assert sorted_rows(mix.summary().select("doc_id", "target", "taken").collect()) == [
        (1, 6.0, 6),
        (2, 600_000.0, 600_000),
        (3, 0.0, 0),
    ]


def test_source_count_above_tree_width_gives_same_sample_and_balanced_shards(spark):
    docs = documents(
        spark,
        [(doc_id, "word " * 10, f"site {doc_id % 300}") for doc_id in range(1200)],
        DOCS_SCHEMA,
    )

    def sample_documents(tree_width: int) -> list:
        config = MixConfig(
            (1,), budget=0.5, block_words=10, shard_blocks=50, tree_width=tree_width
        )
        return (
            plan_mix(docs, config)
            .documents()
            .select("document.doc_id", "shard")
            .collect()
        )

    narrow_tree_rows = sample_documents(7)
    wide_tree_rows = sample_documents(300)
    assert sorted(row.doc_id for row in narrow_tree_rows) == sorted(
        row.doc_id for row in wide_tree_rows
    )
    assert Counter(row.shard for row in narrow_tree_rows) == dict.fromkeys(
        range(12), 50
    )


def test_empty_input(spark):
    mix = plan_mix(documents(spark, [], DOCS_SCHEMA), queries.TRAINING_MIX)
    assert mix.documents().collect() == mix.summary().collect() == []


def test_query_computes_exact_targets_without_python_udfs(spark):
    rows = sample_rows("sf0.01", columns=("doc_id", "text", "source"))
    result_df = queries.source_mix(spark, sample_folder("sf0.01"))
    results_by_id = {row.doc_id: row for row in result_df.collect()}
    targets = reference_targets(rows)
    for source, target in targets.items():
        source_rows = [
            (results_by_id[doc_id], count_words(text))
            for doc_id, text, doc_source in rows
            if doc_source == source
        ]
        assert all(
            row.size == size and row.taken in (0, size, 2 * size)
            for row, size in source_rows
        )
        assert {row.source_size for row, _ in source_rows} == {
            sum(size for _, size in source_rows)
        }
        assert all(row.target == pytest.approx(target) for row, _ in source_rows)
        assert sum(row.taken for row, _ in source_rows) == pytest.approx(
            target, rel=0.1
        )
    assert not any(
        keyword in get_query_plan(result_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )
