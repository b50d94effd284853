"""On-disk storage for token ids, as blocks of compressed byte or bit planes with a chunk index.

Directory layout:

    chunks/      one row per block of ids: its zstandard-compressed planes and overlapping documents
    index/       one row per chunk: its global offset, file name and plane sizes
    format.json  id width, plane type and block size; written last

The high bytes and bits of ids vary much less than the low ones, so each plane is entropy-coded
separately. Chunks are stored in uncompressed Parquet, which lets Spark commit each file exactly once on
any file system. A shard is a range of ids written by one task, and only its last block may be partial.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, xxhash64

from tunelake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    iter_chunk_ranges,
)
from tunelake.llm.documents import task_count, whole_text
from tunelake.llm.pretokens import PretokenEncoder, broadcast_encoder
from tunelake.operators.frames import create_local_df
from tunelake.sources.paths import StoragePath

# Positions in a chunk are relative to the start of its shard.
_CHUNKS_SCHEMA = (
    "shard long, position long, n_ids long, plane_bytes array<long>, planes array<binary>, "
    "documents array<struct<doc_id: long, position: long, n_tokens: long>>"
)
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    # Chunks are large rows, so use small row groups to limit reader and writer memory.
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "4",
    "parquet.page.size.row.check.max": "16",
}
_BYTES_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class PlaneFormat:
    """Codec that splits a block of ids into compressed planes, one per "byte" or "bit" of an id."""

    id_bytes: int
    planes: str
    block_ids: int

    def __post_init__(self):
        if self.planes not in ("byte", "bit") or self.block_ids < 1:
            raise ValueError("planes must be 'byte' or 'bit', and block_ids positive")

    def pack(self, ids: np.ndarray) -> list[bytes]:
        planes = (
            ids.astype(f"<u{self.id_bytes}").view(np.uint8).reshape(-1, self.id_bytes).T
        )
        if self.planes == "bit":
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        return [compressor.compress(plane.tobytes()) for plane in planes]

    def unpack(self, packed: list[bytes], n_ids: int) -> np.ndarray:
        planes = np.stack(
            [np.frombuffer(zstandard.decompress(plane), np.uint8) for plane in packed]
        )
        if self.planes == "bit":
            planes = np.packbits(
                np.unpackbits(planes, axis=1, count=n_ids), axis=0, bitorder="little"
            )
        return sum(
            plane.astype("<u4") << 8 * byte_idx for byte_idx, plane in enumerate(planes)
        )


@dataclass(frozen=True)
class TokenStore:
    """Reader for an existing token store. Ids are returned as binary arrays of little-endian uint32 values."""

    spark: SparkSession
    path: str

    def format(self) -> PlaneFormat:
        return PlaneFormat(
            **json.loads(
                (StoragePath(self.spark, self.path) / "format.json").read_text()
            )
        )

    def chunks(self) -> DataFrame:
        return self.spark.read.schema(_CHUNKS_SCHEMA).parquet(f"{self.path}/chunks")

    def index(self) -> DataFrame:
        """Read the chunk index: `shard`, `position`, `start` (global offset), `n_ids`, `plane_bytes` and `file`."""
        return self.spark.read.parquet(f"{self.path}/index")

    def read_documents(self) -> DataFrame:
        """Read each document's `doc_id`, `start`, `n_tokens` and `ids`, including its end-of-document id.

        Only documents that span a block boundary are shuffled, to reassemble their fragments.
        """
        shards = self.index().filter("position = 0").select("shard", "start")
        codec = self.format()
        shard_starts = self.spark.sparkContext.broadcast(dict(shards.collect()))

        def split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (row for batch in batches for row in batch.to_struct_array()):
                yield _split_chunk_by_document(
                    chunk, codec, shard_starts.value[chunk["shard"].as_py()]
                )

        fragments = self.chunks().mapInArrow(
            split_chunks,
            "doc_id long, start long, n_tokens long, position long, ids binary",
        )
        is_complete = length("ids") == 4 * col("n_tokens")
        concatenated_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY position)").alias(
            "ids"
        )
        reassembled = (
            fragments.filter(~is_complete)
            .groupBy("doc_id", "start", "n_tokens")
            .agg(concatenated_ids)
        )
        return fragments.filter(is_complete).drop("position").unionByName(reassembled)

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Read the offset range [start, stop) as rows of `start` and `ids`, decompressing only overlapping chunks."""
        index_entries = self.index().filter(
            (col("start") < stop) & (col("start") + col("n_ids") > start)
        )
        first_shard, last_shard = index_entries.agg(
            F.min("shard"), F.max("shard")
        ).first()
        chunks = self.chunks().filter(
            col("shard").between(first_shard, last_shard) & lit(start < stop)
        )
        codec = self.format()

        def slice_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                row.as_py() for batch in batches for row in batch.to_struct_array()
            ):
                offset = max(start - chunk["start"], 0)
                ids = codec.unpack(chunk["planes"], chunk["n_ids"])[
                    offset : stop - chunk["start"]
                ]
                yield pa.record_batch(
                    {"start": [chunk["start"] + offset], "ids": [ids.tobytes()]}
                )

        matching_chunks = chunks.join(
            index_entries.select("shard", "position", "start"), ["shard", "position"]
        )
        return matching_chunks.select("start", "n_ids", "planes").mapInArrow(
            slice_chunks, "start long, ids binary"
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    planes: str = "byte",
    block_ids: int = 1 << 17,
    shards: int | None = None,
    cache_entries: int = 400_000,
) -> TokenStore:
    """Tokenize each text, append `end_id`, and write the ids to a new directory in ascending `doc_id` order.

    A null or empty text produces only `end_id`. Null `doc_id`s sort first, and rows with a duplicate
    `doc_id` are all written, ordered by text hash. The texts are shuffled once, into `shards` range
    partitions (default: the session's shuffle partition count). An existing store is never overwritten.
    """
    spark = docs.sparkSession
    store = TokenStore(docs.sparkSession, path.rstrip("/"))
    get_encoder = broadcast_encoder(spark, tokenizer_path, cache_entries)
    codec = PlaneFormat(get_encoder().id_type.itemsize, planes, block_ids)
    if not 0 <= end_id < 1 << 8 * codec.id_bytes:
        raise ValueError(f"end_id must fit the vocabulary's {codec.id_bytes} bytes")

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for position, ids, documents in _iter_blocks(
            _encode(batches, get_encoder(), end_id), block_ids
        ):
            packed = codec.pack(ids)
            yield pa.record_batch(
                {
                    "shard": [TaskContext.get().partitionId()],
                    "position": [position],
                    "n_ids": [len(ids)],
                    "plane_bytes": [[len(plane) for plane in packed]],
                    "planes": [packed],
                    "documents": to_list_array(
                        documents, np.array([0, len(documents)])
                    ),
                }
            )

    sort_keys = [col("doc_id"), xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), whole_text().alias("text"))
    sorted_texts = texts.repartitionByRange(
        shards or task_count(docs), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sorted_texts.mapInArrow(encode_shard, _CHUNKS_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{store.path}/chunks")
    _build_chunk_index(store.chunks()).write.parquet(f"{store.path}/index")
    (StoragePath(spark, store.path) / "format.json").write_text(
        json.dumps(asdict(codec))
    )
    return store


def _encode(
    batches: Iterator[pa.RecordBatch], encoder: PretokenEncoder, end_id: int
) -> Iterator[tuple[np.ndarray, pa.StructArray]]:
    """Tokenize a shard in batches, yielding token ids with each document's id, position and token count."""
    position = 0
    for batch in batches:
        for start, stop in iter_chunk_ranges(
            flatten_bytes(batch["text"])[1], _BYTES_PER_BATCH
        ):
            ids, offsets = encoder.encode_texts(batch["text"][start:stop])
            ids = np.insert(ids, offsets[1:], end_id)
            sizes = np.diff(offsets) + 1
            fields = [
                batch["doc_id"][start:stop],
                position + lengths_to_offsets(sizes)[:-1],
                sizes,
            ]
            yield ids, pa.StructArray.from_arrays(
                fields, ["doc_id", "position", "n_tokens"]
            )
            position += len(ids)


def _iter_blocks(
    encoded_batches: Iterator[tuple[np.ndarray, pa.StructArray]], block_size: int
) -> Iterator[tuple[int, np.ndarray, pa.StructArray]]:
    """Regroup ids into blocks of `block_size`, yielding each with its position and overlapping documents."""
    position = 0
    ids = np.zeros(0, np.uint16)
    documents = None
    for batch_ids, batch_documents in encoded_batches:
        ids = np.concatenate([ids, batch_ids])
        documents = (
            batch_documents
            if documents is None
            else pa.concat_arrays([documents, batch_documents])
        )
        while len(ids) >= block_size:
            starts = documents.field("position").to_numpy()
            ends = starts + documents.field("n_tokens").to_numpy()
            yield position, ids[:block_size], documents[
                : np.searchsorted(starts, position + block_size)
            ]
            position += block_size
            ids = ids[block_size:]
            documents = documents[np.searchsorted(ends, position, "right") :]
    if len(ids):
        yield position, ids, documents


def _build_chunk_index(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's global offset. Only one token count per shard is collected to the driver."""
    shard_sizes = dict(sorted(chunks.groupBy("shard").sum("n_ids").collect()))
    shard_starts = zip(
        shard_sizes, lengths_to_offsets(list(shard_sizes.values())).tolist()
    )
    shards = create_local_df(
        chunks.sparkSession, shard_starts, "shard long, shard_start long"
    )
    joined = chunks.withColumn("file", col("_metadata.file_name")).join(shards, "shard")
    start = (col("shard_start") + col("position")).alias("start")
    return joined.select("shard", "position", start, "n_ids", "plane_bytes", "file")


def _split_chunk_by_document(
    chunk: pa.StructScalar, codec: PlaneFormat, shard_start: int
) -> pa.RecordBatch:
    """Decompress a chunk and split it into one fragment per document."""
    position = chunk["position"].as_py()
    ids = codec.unpack(chunk["planes"].as_py(), chunk["n_ids"].as_py())
    doc_ids, starts, sizes = chunk["documents"].values.flatten()
    offsets = np.append(np.maximum(starts.to_numpy() - position, 0), len(ids))
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": starts.to_numpy() + shard_start,
            "n_tokens": sizes,
            "position": position + offsets[:-1],
            "ids": to_binary_array(ids, offsets),
        }
    )
