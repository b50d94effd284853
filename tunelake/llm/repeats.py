"""Suffix-array deduplication: remove substrings that already occur in an earlier document.

A corpus-wide suffix array is too large for one machine, so Spark first co-locates equal substrings.
Documents are partitioned into blocks, and their segment keys (see `anchors`) into the same number of
shards. Both are bounded in size, and duplicate documents usually share a block. Blocks and shards then
exchange packed messages in two rounds:

1. Blocks count their keys, and shards classify each key as unique (`_LONE`), shared (`_SHARED`) or hot
   (`_CROWDED`). A segment with a unique key has no duplicates, so most text is never sent to a shard.
2. Blocks send the remaining segments. Shards find duplicate substrings using a Burrows-Wheeler
   transform, and return the spans to remove.

Hashes are only used for routing. Duplicates are identified by comparing bytes, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from tunelake.llm.anchors import max_segment_windows, split_into_windows, find_segments
from tunelake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    iter_chunk_ranges,
    run_offsets,
)
from tunelake.llm.burrows_wheeler import min_by_substring
from tunelake.llm.documents import text_bytes, whole_text
from tunelake.operators.skew import join_lookup
from tunelake.session import materialize

_INT64_MAX = np.iinfo(np.int64).max
_LONE, _SHARED, _CROWDED = range(3)
# A key's upper 32 bits select its shard, so only the lower 32 are sent, with the lowest bits replaced by
# log2 of its count. The resulting collisions are safe: they only make keys appear shared or hot.
_LOG_COUNT = np.uint32(31)
_SPAN_DTYPE = np.dtype([("start", "u4"), ("length", "u4")])
_RESULT_SCHEMA = (
    "n_bytes long, kept binary, removed array<struct<start: long, length: long>>"
)
_TEXT_PER_MESSAGE = 1 << 15
_PREFIX_BYTES = 32
_PARTS_PER_BLOCK = 16
_SEND_BATCH_SIZE = 1 << 18
_INDEX_BATCH_SIZE = 1 << 11


def remove_duplicate_spans(
    docs: DataFrame,
    min_length: int = 50,
    whole_characters: bool = False,
    block_bytes: int = 1 << 23,
    crowd: int = 1 << 13,
) -> DataFrame:
    """Remove every substring of `min_length` bytes that also occurs in a document with a smaller `doc_id`.

    Returns one row per input row: `document` (a struct of all columns except `text`), `n_bytes`, `kept`
    (the remaining bytes) and `removed` (the maximal removed spans, each with `start` and `length` in bytes).
    Substrings are matched against the original input and never cross document boundaries. Duplicates within
    a document or between rows with the same id are retained. Null ids sort last, and null text is treated
    as empty. `whole_characters` extends spans to character boundaries and requires valid UTF-8.

    A task holds up to about `block_bytes` of text at a time, and at least one document. A key that occurs
    more than about `crowd` times is hot: its segments are split into individual windows, which spreads a
    common phrase across all shards to avoid skew. Neither setting changes the result.
    """
    if not 8 <= min_length < 1 << 16 or not 0 < crowd < (1 << 16) - 1:
        raise ValueError(
            "min_length must be from 8 to 65535, and crowd from 1 to 65534"
        )
    rows, n_blocks = partition_documents(docs, block_bytes)
    search = _DuplicateSearch(min_length, crowd, n_blocks)

    # All three passes read the same columns, so the documents are shuffled only once.
    blocks = rows.groupBy("block")
    key_classes = (
        blocks.applyInArrow(
            lambda block: search.count_keys(block),
            "block long, shard long, counts binary",
        )
        .groupBy("shard")
        .applyInArrow(
            lambda counts: search.judge_keys(counts),
            "block long, shard long, verdicts binary",
        )
    )
    spans = (
        blocks.cogroup(key_classes.groupBy("block"))
        .applyInArrow(
            lambda block, responses: search.send_stretches(block, responses),
            "block long, shard long, stretches binary, spans binary",
        )
        .groupBy("shard")
        .applyInArrow(
            lambda messages: search.find_repeats(messages), "block long, spans binary"
        )
    )
    output_schema = StructType(
        [rows.schema["document"], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    return blocks.cogroup(spans.groupBy("block")).applyInArrow(
        lambda block, responses: _remove_spans(block, responses, whole_characters),
        output_schema,
    )


def deduplicate_substrings(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Apply `remove_duplicate_spans` to each document's `text`, preserving all other columns.

    Partially matched characters are removed entirely. Documents emptied by deduplication are dropped.
    Texts without duplicates are unchanged, except that null text becomes empty.
    """
    deduplicated = remove_duplicate_spans(
        docs.withColumn("text", whole_text()), min_length, whole_characters=True
    )
    columns = {name: col("document")[name] for name in docs.columns} | {
        "text": col("kept").cast("string")
    }
    retained_docs = deduplicated.filter((F.length("kept") > 0) | (col("n_bytes") == 0))
    return retained_docs.select(*(value.alias(name) for name, value in columns.items()))


def partition_documents(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Assign documents to blocks, and return the assigned rows and the number of blocks.

    Each row has `block`, `owner` (the document id), `bytes` and `document` (all columns except `text`).
    Texts with the same prefix hash (`family`) are likely duplicates. They are co-located so that their block
    sends shared content only once. Large prefix groups are salted into parts much smaller than a block.
    """
    rows = docs.select(
        xxhash64(substring(text_bytes(), 1, _PREFIX_BYTES)).alias("family"),
        coalesce(col("doc_id").cast("long"), lit(_INT64_MAX)).alias("owner"),
        text_bytes().alias("bytes"),
        struct(expr("* EXCEPT (text)")).alias("document"),
    )
    # Add a fixed per-row overhead so that blocks of empty texts are bounded too.
    sizes = rows.groupBy("family").agg(
        F.sum(F.length("bytes") + 64).alias("size"), count("*").alias("rows")
    )
    prefix_groups = materialize(sizes, "families")
    total_bytes = prefix_groups.agg(F.sum("size")).first()[0] or 1
    # Every block writes to every shard, so block size grows with the corpus to avoid many small messages.
    n_blocks = math.ceil(
        max(math.sqrt(total_bytes / _TEXT_PER_MESSAGE), total_bytes / block_bytes)
    )

    n_salts = ceil(col("size") / (total_bytes / n_blocks / _PARTS_PER_BLOCK))
    skewed_groups = prefix_groups.filter((n_salts > 1) & (col("rows") > 1)).select(
        "family", n_salts.alias("parts")
    )
    block = pmod(
        xxhash64("family", pmod(xxhash64("owner", "bytes"), "parts")), lit(n_blocks)
    )
    return (
        join_lookup(rows, skewed_groups, "family").select(
            block.alias("block"), "owner", "bytes", "document"
        ),
        n_blocks,
    )


class _Block:
    """A block's documents, concatenated in an order that is deterministic across passes and task retries."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("owner", "ascending"), ("bytes", "ascending")])
        self.number = rows["block"][0].as_py()
        self.data, self.offsets = flatten_bytes(self.rows["bytes"])

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


@dataclass(frozen=True)
class _DuplicateSearch:
    """The alternating per-block and per-shard stages of the duplicate search."""

    length: int
    crowd: int
    shards: int

    @property
    def _content(self) -> np.dtype:
        """The dtype of a segment and its bytes. Sorting records bytewise groups them by key."""
        width = max_segment_windows(self.length) + self.length - 1
        return np.dtype([("key", ">u4"), ("windows", "u2"), ("bytes", "u1", width)])

    @property
    def _sent(self) -> np.dtype:
        return np.dtype(
            [
                ("content", f"V{self._content.itemsize}"),
                ("owner", "i8"),
                ("start", "u4"),
            ]
        )

    def _shard_of(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> 32) * self.shards >> 32).astype(np.int64)

    def count_keys(self, rows: pa.Table) -> pa.Table:
        block = _Block(rows)
        keys, counts = np.unique(
            find_segments(block.data, block.offsets, self.length)["key"],
            return_counts=True,
        )
        packed = keys.astype(np.uint32) & ~_LOG_COUNT | np.log2(counts).astype(
            np.uint32
        )
        shards = self._shard_of(keys)
        offsets = run_offsets(shards)
        return _build_messages(
            block.number, shards[offsets[:-1]], counts=to_binary_array(packed, offsets)
        )

    def judge_keys(self, messages: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(messages["counts"])
        packed = data.view(np.uint32)
        _, key_indices = np.unique(packed & ~_LOG_COUNT, return_inverse=True)
        totals = np.bincount(key_indices, 1 << (packed & _LOG_COUNT))[key_indices]
        key_classes = np.select(
            [totals > self.crowd, totals > 1], [_CROWDED, _SHARED], _LONE
        ).astype(np.uint8)
        return messages.set_column(
            2, "verdicts", to_binary_array(key_classes, offsets // packed.itemsize)
        )

    def send_stretches(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(rows)
        segments = find_segments(block.data, block.offsets, self.length)
        _, key_indices = np.unique(segments["key"], return_inverse=True)
        key_classes = flatten_bytes(responses.sort_by("shard")["verdicts"])[0][
            key_indices
        ]

        shared_segments, shared_duplicates = self._first_copies(
            block, segments[key_classes == _SHARED]
        )
        hot_segments, hot_duplicates = self._first_copies(
            block, segments[key_classes == _CROWDED]
        )
        messages = [self._address(block, shared_segments)]
        duplicate_spans = [shared_duplicates, hot_duplicates]
        for start, stop in iter_chunk_ranges(
            lengths_to_offsets(hot_segments["windows"]), _SEND_BATCH_SIZE
        ):
            windows = split_into_windows(
                block.data, hot_segments[start:stop], self.length
            )
            windows, window_duplicates = self._first_copies(block, windows)
            messages.append(self._address(block, windows))
            duplicate_spans.append(window_duplicates)

        # Duplicate spans found locally pass through a shard along with the other messages.
        passthrough = {
            "stretches": pa.array([b""]),
            "spans": pa.array([np.concatenate(duplicate_spans).tobytes()]),
        }
        return pa.concat_tables(
            [
                *messages,
                _build_messages(block.number, np.array([block.number]), **passthrough),
            ]
        )

    def _contents(self, block: _Block, segments: np.ndarray) -> np.ndarray:
        contents = np.empty(len(segments), self._content)
        width = contents["bytes"].shape[1]
        contents["key"], contents["windows"] = segments["key"], segments["windows"]
        byte_mask = np.tri(width + 1, width, -1, np.uint8)[
            segments["windows"] + self.length - 1
        ]
        contents["bytes"] = (
            sliding_window_view(np.pad(block.data, (0, width)), width)[
                segments["start"]
            ]
            * byte_mask
        )
        return contents.view(self._sent["content"])

    def _first_copies(
        self, block: _Block, segments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the segments not seen in an earlier document of the block, and the spans of the duplicates.

        This local deduplication means a shard receives one copy per block, however often a passage occurs.
        """
        _, first_indices, content_ids = np.unique(
            self._contents(block, segments), return_index=True, return_inverse=True
        )
        doc_ids = block.rows["owner"].to_numpy()[block.row_at(segments["start"])]
        is_first = doc_ids == doc_ids[first_indices][content_ids]
        duplicates = segments[~is_first]
        return segments[is_first], _merge_spans(
            block, duplicates["start"], duplicates["windows"] + self.length - 1
        )

    def _address(self, block: _Block, segments: np.ndarray) -> pa.Table:
        segments = segments[np.argsort(segments["key"])]
        records = np.empty(len(segments), self._sent)
        records["content"], records["start"] = (
            self._contents(block, segments),
            segments["start"],
        )
        records["owner"] = block.rows["owner"].to_numpy()[
            block.row_at(segments["start"])
        ]
        shards = self._shard_of(segments["key"])
        offsets = run_offsets(shards)
        compress = zstandard.ZstdCompressor(level=1).compress
        packed = pa.array(
            [
                compress(payload)
                for payload in to_binary_array(records, offsets).to_pylist()
            ],
            pa.binary(),
        )
        return _build_messages(
            block.number,
            shards[offsets[:-1]],
            stretches=packed,
            spans=pa.repeat(b"", len(packed)),
        )

    def find_repeats(self, messages: pa.Table) -> pa.Table:
        decompress = zstandard.ZstdDecompressor().decompress
        payloads = [
            payload and decompress(payload)
            for payload in messages["stretches"].to_pylist()
        ]
        records = np.frombuffer(b"".join(payloads), self._sent)
        offsets = lengths_to_offsets(
            [len(payload) // records.itemsize for payload in payloads]
        )

        distinct_contents, content_ids = np.unique(
            records["content"], return_inverse=True
        )
        min_doc_ids = np.full(len(distinct_contents), _INT64_MAX)
        np.minimum.at(min_doc_ids, content_ids, records["owner"])
        content_order = np.argsort(content_ids)
        content_offsets = run_offsets(content_ids[content_order])

        # Pad both sides with a False column so that every run of duplicate windows starts and ends in its row.
        is_duplicate = np.zeros(
            (len(records), max_segment_windows(self.length) + 2), bool
        )
        for start, stop, earliest_ids in self._earliest_owners(
            distinct_contents.view(self._content), min_doc_ids
        ):
            rows = content_order[content_offsets[start] : content_offsets[stop]]
            is_duplicate[rows, 1:-1] = (
                earliest_ids[content_ids[rows] - start] < records["owner"][rows, None]
            )
        row, column = np.nonzero(np.diff(is_duplicate))
        row = row[::2]
        run_starts = column[::2]
        run_stops = column[1::2]
        spans = _pack_spans(
            records["start"][row] + run_starts, run_stops - run_starts + self.length - 1
        )

        matches = pa.table(
            {
                "block": messages["block"],
                "spans": to_binary_array(spans, np.searchsorted(row, offsets)),
            }
        )
        responses = pa.concat_tables(
            [matches, messages.select(["block", "spans"]).cast(matches.schema)]
        )
        return responses.filter(np.diff(flatten_bytes(responses["spans"])[1]) > 0)

    def _earliest_owners(
        self, contents: np.ndarray, doc_ids: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield the smallest document id for each window of each segment, in batches that never split a key."""
        key_offsets = run_offsets(contents["key"])
        columns = np.arange(contents["bytes"].shape[1])
        for start_key, stop_key in iter_chunk_ranges(key_offsets, _INDEX_BATCH_SIZE):
            start = key_offsets[start_key]
            stop = key_offsets[stop_key]
            n_windows = contents["windows"][start:stop, None].astype(np.int64)
            is_window = columns < n_windows
            is_byte = columns < n_windows + self.length - 1
            # A substring that crosses into the next segment belongs to no document.
            earliest_ids = np.where(is_window, doc_ids[start:stop, None], _INT64_MAX)
            text = contents["bytes"][start:stop][is_byte]
            earliest_ids[is_byte] = min_by_substring(
                text, earliest_ids[is_byte], self.length
            )
            yield start, stop, np.where(is_window, earliest_ids, _INT64_MAX)[
                :, : max_segment_windows(self.length)
            ]


def _remove_spans(
    rows: pa.Table, responses: pa.Table, whole_characters: bool
) -> pa.Table:
    block = _Block(rows)
    spans = flatten_bytes(responses["spans"])[0].view(_SPAN_DTYPE)
    spans = spans[np.argsort(spans["start"])]
    starts = spans["start"]
    stops = spans["start"] + spans["length"]
    if whole_characters:
        is_continuation_byte = np.append(block.data & 0xC0 == 0x80, False)
        while is_continuation_byte[starts].any() or is_continuation_byte[stops].any():
            starts = starts - is_continuation_byte[starts]
            stops = stops + is_continuation_byte[stops]
    spans = _merge_spans(block, starts, stops - starts)
    starts = spans["start"].astype(np.int64)
    lengths = spans["length"].astype(np.int64)

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, starts + lengths]).ravel(), [len(block.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(starts, block.offsets)
    removed = pa.StructArray.from_arrays(
        [starts - block.offsets[block.row_at(starts)], lengths], ["start", "length"]
    )
    return pa.table(
        {
            "document": block.rows["document"],
            "n_bytes": np.diff(block.offsets),
            "kept": to_binary_array(
                block.data[keep_mask],
                block.offsets - lengths_to_offsets(lengths)[span_offsets],
            ),
            "removed": to_list_array(removed, span_offsets),
        }
    )


def _merge_spans(block: _Block, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document. Spans must be sorted by start."""
    max_stops = np.maximum.accumulate(starts + lengths)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_stops[:-1]) | (
        np.diff(block.row_at(starts)) != 0
    )
    return _pack_spans(
        starts[is_boundary[:-1]], max_stops[is_boundary[1:]] - starts[is_boundary[:-1]]
    )


def _pack_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    spans = np.empty(len(starts), _SPAN_DTYPE)
    spans["start"], spans["length"] = starts, lengths
    return spans


def _build_messages(block: int, shards: np.ndarray, **payloads: pa.Array) -> pa.Table:
    return pa.table({"block": np.full(len(shards), block), "shard": shards, **payloads})
