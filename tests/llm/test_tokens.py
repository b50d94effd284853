from __future__ import annotations

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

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
from tunelake.llm.pretokens import PretokenEncoder, tokenizer_file
from tunelake.llm.token_counts import with_token_counts
from tunelake.llm.token_store import PlaneFormat, write_token_store

TEXT_FRAGMENTS = [
    *"ab1 \n\t'.é² 　\x1c\x85😀stdmlrve",
    "  ",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_file(queries.BYTE_LEVEL_VOCABULARY)


@pytest.fixture(scope="module")
def encode(path):
    reference_tokenizer = Tokenizer.from_file(path)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def encoder(path) -> PretokenEncoder:
    return PretokenEncoder(Path(path).read_text(encoding="utf-8"), cache_entries=100)


@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=12),
        max_size=6,
    )
)
@settings(deadline=None, database=None, max_examples=1000)
def test_pretoken_encoder_matches_reference_tokenizer(encoder, encode, texts):
    ids, offsets = encoder.encode_texts(pa.array(texts, pa.string()))
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == list(map(encode, texts))


@pytest.mark.parametrize("table_bits, warm_up", [(18, 4000), (3, 4000), (10, 0)])
def test_token_counts_are_exact_regardless_of_table_size_and_warm_up(
    spark, path, encode, table_bits, warm_up
):
    rows = [
        *edge_case_rows(),
        (
            200,
            " ".join("abcdefghijklmnopqrstuvwxyz"[:size] for size in range(26))
            + " a\x00 \x00",
        ),
    ]
    counts_df = with_token_counts(documents(spark, rows), path, table_bits, warm_up)
    actual = counts_df.select("doc_id", "n_tokens", "size").collect()
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, len(encode(text)), "extra") for doc_id, text in rows
    )


def test_token_counts_handle_empty_input(spark, path):
    assert with_token_counts(documents(spark, []), path).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        with_token_counts(documents(spark, []), tokenizer_file("word_bpe_49k.json"))


def test_count_query_matches_reference_tokenizer_without_shuffle(spark, encode):
    sizes = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in sample_rows("sf0.001")
    ]
    result_df = queries.token_counts(spark, sample_folder("sf0.001"))
    assert sorted_rows(result_df.collect()) == sorted_rows(
        (*row, row[2] > 1024) for row in sizes
    )
    assert "Exchange" not in get_query_plan(result_df)


@pytest.mark.parametrize(
    "id_bytes, planes, count",
    [(2, "byte", 2), (4, "byte", 4), (2, "bit", 16), (4, "bit", 32)],
)
def test_planes_round_trip(id_bytes, planes, count):
    layout = PlaneFormat(id_bytes, planes, 1024)
    ids = np.random.default_rng(0).integers(1 << 8 * id_bytes, size=1001)
    packed = layout.pack(ids)
    assert len(packed) == count
    assert layout.unpack(packed, len(ids)).tolist() == ids.tolist()


@pytest.mark.parametrize("planes, block_ids", [("byte", 1 << 17), ("bit", 4099)])
def test_store_round_trips_edge_case_rows_in_order(
    spark, path, encode, tmp_path, planes, block_ids
):
    store = write_token_store(
        documents(spark, edge_case_rows()),
        str(tmp_path),
        path,
        planes=planes,
        block_ids=block_ids,
    )
    stored_rows = sorted(store.read_documents().collect(), key=lambda row: row.start)
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, [*encode(text), 0]) for doc_id, text in edge_case_rows()
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(row[0] for row in edge_case_rows() if row[0] is not None),
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(len(ids) for _, ids in actual)
    )


def test_store_supports_indexed_range_reads_and_rejects_overwrite(
    spark, path, encode, tmp_path
):
    rows = [(i, random_text(i, i % 5)) for i in range(60)]
    expected_ids = [token for _, text in rows for token in (*encode(text), 0)]
    store = write_token_store(
        documents(spark, rows), str(tmp_path), path, block_ids=8, shards=3
    )
    assert sum(row.n_ids < 8 for row in store.index().collect()) <= 3
    assert (
        b"".join(row.ids for row in store.read_documents().orderBy("start").collect())
        == np.uint32(expected_ids).tobytes()
    )
    for start, stop in [
        (5, 301),
        (len(expected_ids) - 1, len(expected_ids) + 9),
        (len(expected_ids), len(expected_ids) + 1),
    ]:
        ids = b"".join(
            row.ids for row in sorted(store.read_range(start, stop).collect())
        )
        assert np.frombuffer(ids, "<u4").tolist() == expected_ids[start:stop]
    with pytest.raises(AnalysisException):
        write_token_store(documents(spark, rows), str(tmp_path), path)


def test_store_handles_empty_input(spark, path, tmp_path):
    assert (
        write_token_store(documents(spark, []), str(tmp_path), path)
        .read_documents()
        .collect()
        == []
    )


def test_store_query_matches_reference_tokenizer(spark, encode):
    expected, start = [], 0
    for doc_id, text in sorted(sample_rows("sf0.001")):
        ids = np.array([*encode(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted_rows(
        queries.stored_token_ids(spark, sample_folder("sf0.001")).collect()
    ) == sorted_rows(expected)
