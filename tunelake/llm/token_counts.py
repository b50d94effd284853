"""Exact token counts in a single pass over the texts, without shuffling pre-tokens.

Counts use a two-tier lookup. The first tier is a broadcast hash table of token counts for frequent
pre-tokens, probed with one vectorized lookup per batch. Misses fall back to each worker's caching
encoder. Both tiers match the tokenizer exactly, so the table's contents only affect performance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tunelake.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    flatten_bytes,
    lengths_to_offsets,
    mix64,
    iter_text_chunks,
)
from tunelake.llm.documents import whole_text
from tunelake.llm.pretokens import PretokenEncoder, broadcast_encoder

# Keys pack the pre-token's bytes and length into two 64-bit words, so hash collisions can't cause false hits.
_MAX_KEY_BYTES = 15
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SAMPLE_TASKS = 4

LengthTable = tuple[np.ndarray, np.ndarray, np.ndarray]


def with_token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    table_bits: int = 18,
    sample_size: int = 4000,
    cache_entries: int = 400_000,
) -> DataFrame:
    """Add or replace `n_tokens`, the token count of each row's full `text`.

    No special tokens are added, but one that appears in the text counts as a single token. Null or empty
    texts have 0 tokens, and duplicate rows are counted separately. The lookup table has a fixed size of
    `2 ** table_bits` 17-byte slots and is populated from a random sample of about `sample_size` texts.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path, cache_entries)
    top_pretokens = _frequent_pretokens(
        docs, get_encoder, sample_size, (1 << table_bits) // _SAMPLE_TASKS
    )
    table = spark.sparkContext.broadcast(_build_table(top_pretokens, table_bits))

    @arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _count_tokens(chunk, table.value, get_encoder())
                    for chunk in iter_text_chunks(texts)
                ]
            )
        )

    return docs.withColumn("n_tokens", count_tokens(whole_text()))


def _count_tokens(
    texts: pa.Array, table: LengthTable, encoder: PretokenEncoder
) -> np.ndarray:
    pretokens, text_offsets = encoder.split(texts)
    heads, tails, lengths = table
    head, tail = _pack_keys(pretokens)
    slots = _hash_to_slots(head, tail, len(lengths))
    counts = lengths[slots].astype(np.int64)
    misses = np.flatnonzero((heads[slots] != head) | (tails[slots] != tail))
    counts[misses] = np.diff(encoder.encode_pretokens(pretokens.take(misses))[1])
    return np.diff(lengths_to_offsets(counts)[text_offsets])


def _frequent_pretokens(
    docs: DataFrame,
    get_encoder: Callable[[], PretokenEncoder],
    sample_size: int,
    max_per_task: int,
) -> pa.Table:
    """Return sampled short pre-tokens and their token counts, most frequent first, up to `max_per_task` per task."""

    def count_top_pretokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = Counter()
        for texts in (
            chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
        ):
            pretokens = get_encoder().split(texts)[0]
            short_pretokens = pretokens.filter(
                np.diff(flatten_bytes(pretokens)[1]) <= _MAX_KEY_BYTES
            )
            frequencies.update(short_pretokens.to_numpy(zero_copy_only=False))
            if len(frequencies) > 8 * max_per_task:
                frequencies = Counter(dict(frequencies.most_common(4 * max_per_task)))
        most_common = dict(frequencies.most_common(max_per_task))
        pretokens = pa.array(list(most_common), pa.binary())
        token_counts = np.diff(get_encoder().encode_pretokens(pretokens)[1])
        yield pa.record_batch(
            {
                "pretoken": pretokens,
                "tokens": token_counts,
                "seen": np.fromiter(most_common.values(), np.int64),
            }
        )

    sample = docs.sample(min(1.0, sample_size / max(docs.count(), 1)), seed=0).select(
        whole_text().alias("text")
    )
    partial_counts = sample.repartition(_SAMPLE_TASKS).mapInArrow(
        count_top_pretokens, "pretoken binary, tokens long, seen long"
    )
    totals = (
        partial_counts.toArrow()
        .group_by(["pretoken", "tokens"])
        .aggregate([("seen", "sum")])
    )
    return totals.sort_by([("seen_sum", "descending")])


def _build_table(top_pretokens: pa.Table, bits: int) -> LengthTable:
    """Build a direct-mapped hash table, keeping the most frequent pre-token on a slot collision."""
    head, tail = _pack_keys(top_pretokens["pretoken"])
    slots, first_idx = np.unique(
        _hash_to_slots(head, tail, 1 << bits), return_index=True
    )
    heads, tails, lengths = (
        np.zeros(1 << bits, dtype) for dtype in (np.uint64, np.uint64, np.uint8)
    )
    heads[slots], tails[slots], lengths[slots] = (
        head[first_idx],
        tail[first_idx],
        top_pretokens["tokens"].to_numpy()[first_idx],
    )
    return heads, tails, lengths


def _pack_keys(pretokens: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Pack each pre-token into two 64-bit words. Oversized ones get a sentinel length that matches no stored key."""
    data, offsets = flatten_bytes(pretokens)
    words = sliding_uint64_view(np.pad(data, (0, 16)))
    starts = offsets[:-1]
    sizes = np.diff(offsets)
    head = words[starts] & _PREFIX_MASKS.take(sizes, mode="clip")
    tail = words[starts + 8] & _PREFIX_MASKS[:8].take(sizes - 8, mode="clip")
    return head, tail | np.minimum(sizes, _MAX_KEY_BYTES + 1).astype(np.uint64) << 56


def _hash_to_slots(head: np.ndarray, tail: np.ndarray, num_slots: int) -> np.ndarray:
    return mix64(head * GOLDEN_RATIO_64 + tail).view(np.int64) & (num_slots - 1)
