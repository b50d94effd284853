"""SentencePiece encoding with sampled segmentations, and lossless decoding. Neither requires a shuffle."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64

from tunelake.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    to_list_array,
    iter_chunk_ranges,
)
from tunelake.llm.documents import broadcast_per_worker, whole_text
from tunelake.llm.lattice import Vocabulary, sample_pieces, decode_ids

_BYTES_PER_BATCH = 1 << 19


def encode_pieces(
    docs: DataFrame, model_path: str, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Encode each row, returning `doc_id`, the sampled piece `ids` and a `lossless` round-trip flag.

    A segmentation is sampled in proportion to its probability raised to `alpha`: 0 samples uniformly,
    and large values approach the most likely one. Sampling depends only on `seed`, `doc_id` and the text,
    so duplicate rows, reruns and task retries give identical results; change the seed for each epoch.
    A null id is hashed like any other. Null or empty text produces no ids, and no BOS or EOS id is added.
    """
    if not 0 <= alpha < math.inf:
        raise ValueError("alpha must be finite and not negative")
    get_vocabulary = _broadcast_vocabulary(docs.sparkSession, model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in iter_chunk_ranges(
                flatten_bytes(batch["text"])[1], _BYTES_PER_BATCH
            ):
                doc_ids, texts, seeds = batch[start:stop].columns
                ids, offsets = sample_pieces(
                    texts, seeds.to_numpy().view(np.uint64), get_vocabulary(), alpha
                )
                lossless = pc.equal(decode_ids(ids, offsets, get_vocabulary()), texts)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "ids": to_list_array(ids, offsets),
                        "lossless": lossless,
                    }
                )

    doc_id = col("doc_id").cast("long")
    seeded_docs = docs.select(
        doc_id, whole_text().cast("binary"), xxhash64(lit(seed), doc_id)
    )
    return seeded_docs.toDF("doc_id", "text", "seed").mapInArrow(
        encode, "doc_id long, ids array<int>, lossless boolean"
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `ids` into a `text` column, replacing any existing column of that name.

    Null arrays, null ids, control pieces and out-of-range ids decode to the empty string. Byte pieces
    that are not valid UTF-8 become the Unicode replacement character.
    """
    get_vocabulary = _broadcast_vocabulary(encoded.sparkSession, model_path)

    @arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        chunks = (
            rows[start:stop]
            for start, stop in iter_chunk_ranges(
                flatten_lists(rows)[1], _BYTES_PER_BATCH
            )
        )
        return pa.concat_arrays(
            [decode_ids(*flatten_lists(chunk), get_vocabulary()) for chunk in chunks]
        )

    return encoded.withColumn("text", make_valid_utf8(decode("ids").cast("string")))


def _broadcast_vocabulary(
    spark: SparkSession, model_path: str
) -> Callable[[], Vocabulary]:
    return broadcast_per_worker(spark, Vocabulary, Path(model_path).read_bytes())
