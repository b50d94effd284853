from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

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
from tunelake.llm.arrays import mix64
from tunelake.llm.lattice import Vocabulary, sample_pieces, decode_ids
from tunelake.llm.pieces import decode_pieces, encode_pieces
from tunelake.llm.pretokens import tokenizer_file


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_file(queries.PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def library(path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def vocabulary(path) -> Vocabulary:
    return Vocabulary(Path(path).read_bytes())


def segmentations(
    text: str, processor: SentencePieceProcessor
) -> list[tuple[int, ...]]:
    splits = [
        (processor.piece_to_id(text[:length]), text[length:])
        for length in range(1, len(text) + 1)
    ]
    valid_splits = [
        (piece_id, suffix)
        for piece_id, suffix in splits
        if piece_id != processor.unk_id()
    ]
    return (
        [
            (piece_id, *suffix_ids)
            for piece_id, suffix in valid_splits
            for suffix_ids in segmentations(suffix, processor)
        ]
        if text
        else [()]
    )


@pytest.mark.parametrize("alpha", [0.0, 0.2, 1.0])
def test_sampled_segmentations_follow_exact_distribution(library, vocabulary, alpha):
    num_samples = 40_000
    candidates = segmentations("▁these▁are", library)
    seeds = mix64(np.arange(num_samples, dtype=np.uint64))
    ids, offsets = sample_pieces(
        pa.repeat("these are", num_samples), seeds, vocabulary, alpha
    )
    observed = Counter(
        tuple(ids[start:stop].tolist()) for start, stop in zip(offsets, offsets[1:])
    )
    weights = np.array(
        [
            np.exp(alpha * vocabulary.log_chances[list(pieces)].sum())
            for pieces in candidates
        ]
    )
    expected = num_samples * weights / weights.sum()
    assert observed.keys() <= set(candidates)
    assert all(
        abs(observed[pieces] - mean) <= 5 * np.sqrt(mean) + 3
        for pieces, mean in zip(candidates, expected)
    )


@given(
    texts=st.lists(
        st.text(max_size=20) | st.text("the▁ \n\r\x00é語😀", max_size=20), max_size=5
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_any_text_round_trips_with_decode_ids_and_sentencepiece(
    library, vocabulary, texts
):
    ids, offsets = sample_pieces(
        pa.array(texts, pa.string()), np.zeros(len(texts), np.uint64), vocabulary, 0.1
    )
    assert decode_ids(ids, offsets, vocabulary).cast(pa.string()).to_pylist() == texts
    assert [
        library.decode(ids[start:stop].tolist())
        for start, stop in zip(offsets, offsets[1:])
    ] == texts


def test_edge_case_rows_round_trip(spark, path):
    decoded_df = decode_pieces(
        encode_pieces(documents(spark, edge_case_rows()), path), path
    )
    actual = decoded_df.select("doc_id", "text", "lossless").collect()
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, text or "", True) for doc_id, text in edge_case_rows()
    )


def test_sampling_depends_on_doc_id_and_seed_but_not_other_rows(spark, path):
    text = random_text(1, 80)
    docs = documents(
        spark,
        [
            *((doc_id, random_text(doc_id, 30)) for doc_id in range(3, 90)),
            (1, text),
            (1, text),
            (2, text),
        ],
    )
    batch_rows = sorted_rows(encode_pieces(docs, path).filter("doc_id < 3").collect())
    (single_row,), (reseeded_row,) = (
        encode_pieces(documents(spark, [(1, text)]), path, seed=seed).collect()
        for seed in (0, 1)
    )
    assert [ids == single_row.ids for _, ids, _ in [*batch_rows, reseeded_row]] == [
        True,
        True,
        False,
        False,
    ]


def test_decode_handles_edge_case_ids(spark, path, library):
    word_id, lead_byte_id = library.piece_to_id(["▁word", "<0xC3>"])
    rows = enumerate(
        [
            None,
            [],
            [library.bos_id(), word_id, None, -1, 10**6, word_id],
            [lead_byte_id],
        ]
    )
    decoded_df = decode_pieces(
        documents(spark, list(rows), "doc_id long, ids array<int>"), path
    )
    assert [
        text for _, text in sorted_rows(decoded_df.select("doc_id", "text").collect())
    ] == ["", "", "word word", "�"]


def test_empty_input(spark, path):
    assert (
        decode_pieces(encode_pieces(documents(spark, []), path), path).collect() == []
    )


def test_query_decodes_with_sentencepiece_and_has_no_shuffle(spark, library):
    result_df = queries.sampled_pieces(spark, sample_folder("sf0.001"))
    decoded = [(row.doc_id, library.decode(row.ids)) for row in result_df.collect()]
    assert sorted_rows(decoded) == sorted_rows(sample_rows("sf0.001"))
    assert "Exchange" not in get_query_plan(result_df)
