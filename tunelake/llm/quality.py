"""A quality classifier: a factorisation machine over hashed words, text statistics and metadata.

Feature interactions let one signal depend on another: a low distinct word count is a weak signal in a
short text and a strong one in a long text. Features are extracted on the executors, the model is trained
on a bounded sample on the driver, and the fixed-size model scores all documents in one pass without a shuffle.
"""

from __future__ import annotations

import math
import string
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, broadcast, col, lit, xxhash64

from tunelake.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    iter_chunk_ranges,
)
from tunelake.llm.documents import text_bytes
from tunelake.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from tunelake.operators.skew import MAX_BROADCAST_ROWS

_PROSE_PUNCTUATION = ".,'\"-:;()"
_BYTE_CLASSES = np.array(
    [
        np.isin(np.arange(256), list(class_bytes))
        for class_bytes in (
            string.ascii_uppercase.encode(),
            string.digits.encode(),
            string.whitespace.encode(),
            _PROSE_PUNCTUATION.encode(),
            b"!?",
            set(string.punctuation.encode()) - set(f"{_PROSE_PUNCTUATION}!?".encode()),
            [*string.ascii_lowercase.encode(), *range(128, 256)],
        )
    ],
    float,
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 10
_BYTES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class QualitySettings:
    """Feature and training settings for the quality model.

    `metadata` holds SQL expressions over a document's columns, each used as a categorical feature.
    Training uses at most `max_training_rows` labelled documents, sampled by id hash. Besides its statistics,
    each document has at most `2 ** hash_bits` features of six bytes each, and usually a few hundred.
    `penalties` regularises factors more than linear weights; otherwise two defects that never co-occur
    in training could cancel out.
    """

    metadata: tuple[str, ...] = ()
    max_training_rows: int = 10_000
    hash_bits: int = 12
    rank: int = 4
    steps: int = 600
    penalties: tuple[float, float] = (5e-4, 1e-2)
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.max_training_rows <= MAX_BROADCAST_ROWS
            and 0 < self.hash_bits < 15
            and self.rank > 0
        ):
            raise ValueError(
                f"max_training_rows must be from 1 to {MAX_BROADCAST_ROWS}, hash_bits to 14, rank positive"
            )


@dataclass(frozen=True)
class QualityModel:
    """A fitted model. `parameters` holds the mean and scale of the statistics, then the model weights."""

    settings: QualitySettings
    parameters: Broadcast

    def score(self) -> Column:
        """Return the probability that a document is high quality, given its full `text` and metadata.

        Null text is scored as empty text, and null metadata is a separate category.
        """
        parameters = self.parameters
        hash_bits = self.settings.hash_bits

        @arrow_udf("double")
        def score_udf(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            mean, scale, *model_params = parameters.value
            batches = (
                _standardize(rows, mean, scale)
                for _, rows in _iter_feature_batches(texts, metadata, hash_bits)
            )
            return pa.array(
                np.concatenate(
                    [
                        FactorizationMachine(*model_params).chances(rows)
                        for rows in batches
                    ]
                )
            )

        return score_udf(text_bytes(), _hashed_metadata(self.settings))

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least `threshold`, preserving all columns."""
        return docs.filter(self.score() >= threshold)


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train a model on the documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Null ids and other label values are ignored. Multiple labels for an id are averaged, and duplicate
    documents count once. With no labelled documents, every score is 0.5. Training is deterministic.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    targets = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    matched_targets = targets.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_targets = matched_targets.orderBy(
        xxhash64(lit(settings.seed), "doc_id"), "doc_id"
    ).limit(settings.max_training_rows)

    def featurize(
        batches: Iterator[pa.RecordBatch], hash_bits: int = settings.hash_bits
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, rows in _iter_feature_batches(
                batch["text"], batch["metadata"], hash_bits
            ):
                columns = {
                    name: to_list_array(getattr(rows, name), rows.offsets)
                    for name in ("features", "values")
                }
                yield pa.record_batch(
                    {
                        "key": batch["key"][row_slice],
                        "label": batch["label"][row_slice],
                        **columns,
                    }
                )

    inputs = docs.select(
        "doc_id",
        text_bytes().alias("text"),
        _hashed_metadata(settings).alias("metadata"),
    )
    labelled = inputs.join(broadcast(sampled_targets), "doc_id").withColumn(
        "key", xxhash64(*inputs.columns)
    )
    featurized = labelled.mapInArrow(
        featurize, "key long, label double, features array<short>, values array<float>"
    )
    # Reapply the row limit, since many different texts may share an id.
    sample = (
        featurized.distinct()
        .orderBy("key")
        .limit(settings.max_training_rows)
        .toArrow()
        .sort_by("key")
    )

    (features, offsets), (values, _) = (
        flatten_lists(sample[name].combine_chunks()) for name in ("features", "values")
    )
    statistics = (
        values[features < _NUM_STATISTICS].reshape(-1, _NUM_STATISTICS)
        if len(values)
        else np.zeros((1, _NUM_STATISTICS))
    )
    # Set a minimum scale so that near-constant statistics are not amplified.
    mean = statistics.mean(axis=0)
    scale = np.maximum(statistics.std(axis=0), 0.05)
    rows = _standardize(SparseRows(features, values, offsets), mean, scale)
    n_features = _NUM_STATISTICS + (1 << settings.hash_bits)
    model = fit_factorization_machine(
        rows,
        sample["label"].to_numpy(),
        n_features,
        settings.rank,
        settings.steps,
        settings.penalties,
        settings.seed,
    )
    return QualityModel(
        settings, docs.sparkSession.sparkContext.broadcast((mean, scale, *model))
    )


def _hashed_metadata(settings: QualitySettings) -> Column:
    hashes = (
        xxhash64(lit(expr), F.expr(expr).cast("string")) for expr in settings.metadata
    )
    return array(*hashes).cast("array<long>")


def _iter_feature_batches(
    texts: pa.Array, metadata: pa.Array, hash_bits: int
) -> Iterator[tuple[slice, SparseRows]]:
    for start, stop in iter_chunk_ranges(flatten_bytes(texts)[1], _BYTES_PER_BATCH):
        row_slice = slice(start, stop)
        inputs = zip(texts[row_slice].to_pylist(), metadata[row_slice].to_pylist())
        features, values = zip(
            *(
                _extract_features(text, hashes, 1 << hash_bits)
                for text, hashes in inputs
            )
        )
        flattened = np.concatenate(features).astype(np.int16), np.concatenate(
            values
        ).astype(np.float32)
        yield row_slice, SparseRows(
            *flattened, lengths_to_offsets([len(row) for row in features])
        )


def _extract_features(
    text: bytes, metadata: list[int], n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return feature indices and values, in order: statistics, L2-normalised hashed words, hashed metadata."""
    words = text.lower().split()
    counts = Counter(words)
    frequencies = np.fromiter(counts.values(), float, len(counts))
    bucket_counts = np.bincount(
        np.fromiter(map(zlib.crc32, counts), np.int64, len(counts)) % n_buckets,
        frequencies,
    )
    nonzero_buckets = np.flatnonzero(bucket_counts > 0)
    weights = np.log1p(bucket_counts[nonzero_buckets])
    features = [
        np.arange(-_NUM_STATISTICS, 0),
        nonzero_buckets,
        np.array(metadata, np.int64) % n_buckets,
    ]
    values = [
        _compute_text_statistics(text, words, frequencies),
        weights / np.linalg.norm(weights),
        np.ones(len(metadata)),
    ]
    return np.concatenate(features) + _NUM_STATISTICS, np.concatenate(values)


def _compute_text_statistics(
    text: bytes, words: list[bytes], frequencies: np.ndarray
) -> list[float]:
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_bytes = len(text) or 1
    n_words = len(words) or 1
    n_lines = len(lines) or 1
    return [
        *_BYTE_CLASSES
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / n_bytes,
        math.log(n_words),
        math.log(n_lines),
        math.log(n_bytes / n_words),
        math.log(n_words / n_lines),
        (len(words) - len(frequencies)) / n_words,
        (frequencies.max(initial=1) - 1) / n_words,
        np.count_nonzero(frequencies > 1) / (len(frequencies) or 1),
        sum(map(eq, words, words[1:])) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / n_lines,
    ]


def _standardize(rows: SparseRows, mean: np.ndarray, scale: np.ndarray) -> SparseRows:
    """Standardise the statistics and clip them to keep interaction terms bounded for out-of-distribution texts."""
    values = rows.values.copy()
    stat_indices = rows.offsets[:-1, None] + np.arange(_NUM_STATISTICS)
    values[stat_indices] = np.clip((values[stat_indices] - mean) / scale, -4, 4)
    return rows._replace(values=values)
