from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    documents,
    sorted_rows,
    edge_case_rows,
    get_query_plan,
    random_text,
    sample_folder,
    sample_rows,
)
from tunelake.llm import queries
from tunelake.llm.bit_slices import find_close_pairs
from tunelake.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tunelake.operators.frames import create_local_df
from tunelake.session import default_settings
from tunelake.sources.archive import read_table


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(vertices, edges) -> dict[int, frozenset]:
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_close_pairs(fingerprints, radius: int = 3) -> list[tuple[int, int]]:
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    hashed_docs = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in hashed_docs}
    components = reference_components(
        fingerprints, brute_force_close_pairs(fingerprints)
    )
    min_doc_ids = {
        members: min(
            (
                doc_id
                for doc_id, fingerprint in hashed_docs
                if fingerprint in members and doc_id is not None
            ),
            default=None,
        )
        for members in components.values()
    }
    return sorted_rows(
        (doc_id, fingerprint, min_doc_ids[components[fingerprint]])
        for doc_id, fingerprint in hashed_docs
    )


def make_clustered_fingerprints(seed: int, count: int, max_bit_flips: int) -> list[int]:
    rng = random.Random(seed)
    centers = [rng.getrandbits(64) for _ in range(3)]
    noise_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_bit_flips)))
        for _ in range(count)
    )
    return sorted({rng.choice(centers) ^ mask for mask in noise_masks})


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_close_pairs_match_brute_force_within_each_bucket(radius):
    fingerprints = make_clustered_fingerprints(radius, 250, radius + 1) * 2
    bucket_offsets = np.array([0, 1, len(fingerprints) // 3, len(fingerprints)])
    actual = [
        pair
        for batch in find_close_pairs(
            np.array(fingerprints, np.uint64), bucket_offsets, radius
        )
        for pair in zip(*batch)
    ]
    assert sorted(actual) == [
        (i, j)
        for start, stop in zip(bucket_offsets, bucket_offsets[1:])
        for i, j in combinations(range(start, stop), 2)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = (
        np.array(make_clustered_fingerprints(1, 900, 5), np.uint64)
        .view(np.int64)
        .tolist()
    )
    edges = link_fingerprints(
        create_local_df(spark, zip(fingerprints), "fingerprint long"), bucket_rows=64
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_close_pairs(fingerprints)
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return edge cases, exact duplicates (a third of all rows) and a near-duplicate chain with dissimilar endpoints."""
    chain = [
        (300 + step, " ".join(random_text(9, 1400).split()[step * 8 :][:1000]))
        for step in range(40)
    ]
    return [
        *edge_case_rows(),
        *((200 + i, random_text(8, 30).title()) for i in range(30)),
        (None, "alone"),
        *chain,
    ]


def test_groups_match_brute_force(spark, rows):
    groups = near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted_rows(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in groups
    ) == brute_force_groups(rows)


def test_dedup_keeps_exactly_one_row_per_group(spark, rows):
    docs_df = documents(spark, [*rows, *rows[:8]])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    min_doc_ids = {
        fingerprint: group_id for _, fingerprint, group_id in brute_force_groups(rows)
    }
    groups = set(
        reference_components(min_doc_ids, brute_force_close_pairs(min_doc_ids)).values()
    )
    assert sorted_rows(deduplicated_df.select("doc_id").collect()) == sorted_rows(
        (min_doc_ids[min(members)],) for members in groups
    )


def test_dedup_shuffles_documents_once(spark):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(
            drop_near_duplicates(
                read_table(spark, sample_folder("sf0.001"), "documents")
            )
        )
    assert (
        "SortMergeJoin" in plan and plan.partition("FileScan")[0].count("Exchange") == 1
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in brute_force_groups(sample_rows("sf0.01"))
    ]
    assert sorted_rows(
        queries.near_duplicates(spark, sample_folder("sf0.01")).collect()
    ) == sorted_rows(expected)
