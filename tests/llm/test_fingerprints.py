from __future__ import annotations

from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    edge_case_rows,
    random_text,
)
from tunelake.llm.fingerprints import (
    common_extensions,
    compare_texts,
    fingerprint,
    fingerprint_similarity,
    spans_equal,
)
from tunelake.llm.prefix_hashes import PrefixHashes

TEXTS = st.text("a\x00😀", max_size=30)
PLACES = st.integers(-1, 31)
PAIRS_SCHEMA = "doc_id long, text string, other string"


@given(TEXTS, PLACES, TEXTS, PLACES, st.integers(-1, 5))
@settings(deadline=None, database=None, max_examples=500)
def test_spans_and_extensions_match_direct_string_comparison(
    left, left_start, right, right_start, length
):
    in_bounds = 0 <= left_start <= len(left) and 0 <= right_start <= len(right)
    common_length = (
        len(commonprefix([left[left_start:], right[right_start:]])) if in_bounds else 0
    )
    left_hashes = PrefixHashes(left)
    right_hashes = PrefixHashes(right)
    assert (
        left_hashes.common_extension(left_start, right_hashes, right_start)
        == common_length
    )
    assert left_hashes.spans_equal(left_start, right_hashes, right_start, length) == (
        in_bounds and 0 <= length <= common_length
    )


def test_common_extension_at_large_offsets():
    passage = random_text(1, 30_000)
    hashes = PrefixHashes(f"{passage}a{passage}b")
    assert (
        hashes.common_extension(70_000, hashes, len(passage) + 70_001)
        == len(passage) - 70_000
    )


def test_fingerprints_match_iff_texts_are_equal(spark):
    actual = (
        documents(spark, edge_case_rows()).select("text", fingerprint("text")).collect()
    )
    pairs = {(text or "", value) for text, value in actual}
    assert len(actual) == len(edge_case_rows())
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})
    assert documents(spark, []).select(fingerprint("text")).collect() == []


def test_similarity_estimates_prefix_and_suffix_overlap_within_20_percent(spark):
    text = random_text(1, 400)[:2000]
    overlaps = {
        text: 1,
        text[:1500]: 0.75,
        "#" * 1000 + text[1000:]: 0.5,
        f"{text[:900]}{'#' * 200}{text[1100:]}": 0.9,
    }
    overlaps |= {"#": 0, "": 0, None: 0}
    docs = documents(spark, [(0, text, other) for other in overlaps], PAIRS_SCHEMA)
    similarity_col = fingerprint_similarity(fingerprint("text"), fingerprint("other"))
    for other, similarity, comparison in docs.select(
        "other", similarity_col, compare_texts("text", "other")
    ).collect():
        assert 0.8 * overlaps[other] <= similarity <= overlaps[other]
        assert comparison.others[0][1:] == (
            similarity,
            len(commonprefix([text, other or ""])),
        )


@pytest.mark.parametrize("same", [True, False])
def test_similarity_is_one_iff_texts_are_equal(spark, same):
    rows = [
        (0, left, right)
        for left in EDGE_CASE_TEXTS
        for right in EDGE_CASE_TEXTS
        if ((left or "") == (right or "")) == same
    ]
    actual = (
        documents(spark, rows, PAIRS_SCHEMA)
        .select(compare_texts("text", "other")["others"][0]["likeness"])
        .collect()
    )
    assert all(
        0 <= similarity <= 1 and (similarity == 1) == same for (similarity,) in actual
    )


def test_batched_span_and_extension_queries(spark):
    rows = [
        (
            1,
            "bänänä",
            "änä",
            [[1, 0, 3], [0, 0, 1], [4, 1, 3], [None, 0, 1]],
            [[3, 0], [9, 0], None],
        )
    ]
    rows += [(2, None, "a", [[0, 0, 0]], []), (3, "a", "a", None, None)]
    docs = documents(
        spark,
        rows,
        f"{PAIRS_SCHEMA}, spans array<array<long>>, starts array<array<long>>",
    )
    result_df = docs.select(
        "doc_id",
        spans_equal("text", "other", "spans"),
        common_extensions("text", "other", "starts"),
    )
    expected = [
        (1, [True, False, False, None], [3, 0, None]),
        (2, [True], []),
        (3, None, None),
    ]
    assert sorted_rows(result_df.collect()) == expected
