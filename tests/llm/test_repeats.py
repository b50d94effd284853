from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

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
from tunelake.llm.anchors import split_into_windows, find_segments
from tunelake.llm.arrays import flatten_bytes
from tunelake.llm.burrows_wheeler import (
    RunLengthTransform,
    compute_lcp_array,
    sort_rotations,
)
from tunelake.llm.repeats import (
    partition_documents,
    deduplicate_substrings,
    remove_duplicate_spans,
)


def brute_force_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return (doc_id, size in bytes, retained bytes, removed spans) for each row."""
    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(data) - length + 1):
            min_rank_by_window.setdefault(data[start : start + length], rank)
    results = []
    for doc_id, rank, data in docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_rank_by_window[data[start : start + length]] < rank:
                duplicate_mask[start : start + length] = b"x" * length
        spans = [
            (match.start(), len(match[0]))
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        results.append(
            (
                doc_id,
                len(data),
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
                spans,
            )
        )
    return sorted_rows(results)


def run_substring_dedup(spark, rows, length, **options) -> list[tuple]:
    results = remove_duplicate_spans(
        documents(spark, rows), length, **options
    ).collect()
    return sorted_rows(
        (
            row.document.doc_id,
            row.n_bytes,
            bytes(row.kept),
            list(map(tuple, row.removed)),
        )
        for row in results
    )


@given(
    st.lists(st.sampled_from([0, 1, 1, 255]), min_size=1, max_size=120),
    st.integers(1, 30),
)
@settings(deadline=None, database=None)
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(symbols, limit):
    text = np.array(symbols, np.uint8)
    order = sort_rotations(text, limit)
    rotations = [(symbols * (limit + 1))[start : start + limit] for start in order]
    assert rotations == sorted(rotations)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(rotations, rotations[1:]))]
    assert (
        compute_lcp_array(RunLengthTransform(text[order - 1]), limit).tolist()
        == expected
    )


def test_equal_windows_share_key_and_each_window_belongs_to_one_segment():
    texts = [random_text(1, 9000), "", "short", random_text(1, 300)[7:], "z" * 500]
    data, offsets = flatten_bytes(pa.array(texts))
    key_by_window, starts = {}, []
    for key, start, num_windows in find_segments(data, offsets, 50).tolist():
        starts += range(start, start + num_windows)
        assert all(
            key_by_window.setdefault(data[pos : pos + 50].tobytes(), key) == key
            for pos in starts[-num_windows:]
        )
    assert starts == [
        pos
        for start, stop in zip(offsets, offsets[1:])
        for pos in range(start, stop - 49)
    ]


def test_splitting_into_windows_spreads_hot_key_across_many_keys():
    texts = [
        f"{random_text(n, 12)} a phrase that each and every text holds {random_text(-n, 12)}"
        for n in range(1, 400)
    ]
    data, offsets = flatten_bytes(pa.array(texts))
    segments = find_segments(data, offsets, 50)
    keys, counts = np.unique(segments["key"], return_counts=True)
    assert counts.max() > 300
    assert (
        len(
            np.unique(
                split_into_windows(
                    data, segments[segments["key"] == keys[counts.argmax()]], 50
                )["key"]
            )
        )
        > 300
    )


def test_removes_only_cross_document_duplicates_of_at_least_50_bytes(spark):
    shared = "".join(map(chr, range(48, 98)))
    rows = [
        (1, shared * 2),
        (2, f"({shared[:49]})"),
        (3, f"<{shared}>"),
        (4, shared[:25]),
        (5, shared[25:]),
    ]
    assert [spans for *_, spans in run_substring_dedup(spark, rows, 50)] == [
        [],
        [],
        [(1, 50)],
        [],
        [],
    ]


def test_edge_case_rows_match_brute_force(spark):
    assert run_substring_dedup(
        spark, edge_case_rows(), 50, block_bytes=200_000
    ) == brute_force_dedup(edge_case_rows(), 50)


@pytest.mark.parametrize(
    "length, block_bytes, crowd", [(50, 3000, 3), (8, 5000, 1), (21, 1 << 22, 1000)]
)
def test_spliced_and_periodic_texts_match_brute_force(
    spark, length, block_bytes, crowd
):
    rng = random.Random(length)
    sources = [
        random_text(1, 60),
        random_text(2, 60),
        "ab" * 100,
        "\x00" * 200,
        "é" * 100,
    ]

    def make_spliced_text() -> str:
        parts = rng.choices(sources, k=rng.randint(0, 4))
        return "".join(
            part[rng.randrange(150) :][: rng.randrange(120)] for part in parts
        )

    rows = [(rng.randrange(150), make_spliced_text()) for _ in range(200)] + [
        (n, sources[0]) for n in range(40, 140)
    ]
    assert run_substring_dedup(
        spark, rows, length, block_bytes=block_bytes, crowd=crowd
    ) == brute_force_dedup(rows, length)


def test_partitioning_colocates_duplicates_unless_it_causes_skew(spark):
    texts = [f"{random_text(i // 3, 20)} {i}" for i in range(1200)] + [
        random_text(5000, 20)
    ] * 600
    partitioned_df, num_blocks = partition_documents(
        documents(spark, list(enumerate(texts))), block_bytes=20_000
    )
    block_by_doc = dict(partitioned_df.select("owner", "block").collect())
    assert all(block_by_doc[i] == block_by_doc[i - i % 3] for i in range(1200))
    assert (
        max(Counter(block_by_doc.values()).values()) < 2 * len(texts) / num_blocks < 300
    )


def test_handles_empty_input(spark):
    assert run_substring_dedup(spark, [], 50) == []
    assert deduplicate_substrings(documents(spark, [])).collect() == []


def test_dedup_preserves_columns_and_utf8_character_boundaries(spark):
    shared = "0123456789" * 6
    # The duplicate span includes the last byte of the character before `shared` and the first byte of the one after.
    docs_df = documents(
        spark,
        [(1, f"é{shared}é"), (2, f"a©{shared}èb"), (3, shared), (4, ""), (5, None)],
    )
    deduplicated_df = deduplicate_substrings(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(deduplicated_df.select("doc_id", "text", "kept").collect()) == [
        (1, f"é{shared}é", "extra"),
        (2, "ab", "extra"),
        (4, "", "extra"),
        (5, "", "extra"),
    ]


def test_query_matches_brute_force_and_shuffles_documents_once(spark):
    result_df = queries.repeated_passages(spark, sample_folder("sf0.001"))
    assert sorted_rows(result_df.collect()) == sorted_rows(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, retained_bytes, spans in brute_force_dedup(
            sample_rows("sf0.001"), 50
        )
    )
    scans = re.findall(
        r"FileScan parquet \[(\w+)",
        get_query_plan(result_df).partition("Initial Plan")[0],
    )
    assert sorted(scans) == ["doc_id", "family"]
