"""Queries that run the corpus operators with production settings. Each takes `(spark, data_dir)`.

`data_dir` contains `documents.parquet`, `labels.parquet` and `embeddings.parquet`. Vocabularies are read
from TOKENIZER_DIR. Each `.sql` file in this package defines a query's expected result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from tunelake.llm.documents import text_bytes
from tunelake.llm.licenses import (
    Rule,
    confidence,
    scan_licenses,
    standard_rules,
    active_detections,
)
from tunelake.llm.mixing import MixConfig, plan_mix
from tunelake.llm.pieces import encode_pieces
from tunelake.llm.pretokens import tokenizer_file
from tunelake.llm.quality import QualityModel, QualitySettings, fit_quality
from tunelake.llm.repeats import remove_duplicate_spans
from tunelake.llm.simhash import near_duplicate_groups
from tunelake.llm.token_counts import with_token_counts
from tunelake.llm.token_store import write_token_store
from tunelake.llm.top_k import quantize, top_inner_products
from tunelake.session import new_shared_path
from tunelake.sources.archive import read_table

BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
TRAINING_MIX = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)

# Exclude language and source to avoid biasing scores by a document's origin.
QUALITY_SETTINGS = QualitySettings(metadata=("floor(log2(n_chars))",))

# Matches of these phrases are always reported, even when a higher-priority rule overrides them.
BASE_PHRASES = (
    Rule("gpl", "gnu", "gnu general public license", priority=20),
    Rule("apache", "apache", "apache license", priority=20),
    Rule("cc-by", "cc", "cc by", priority=20),
    Rule("mit", "license", "mit license", priority=20),
)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, base phrase positions and confidence score."""
    scan = scan_licenses("text", [*BASE_PHRASES, *standard_rules()]).alias("scan")
    scanned = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", scan)
        .select("doc_id", "scan.*")
    )
    detections = col("detections")
    base_detections = F.filter(
        detections, lambda detection: detection["rule"] < len(BASE_PHRASES)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["start"]).alias("first_word"),
        array_max(base_detections["start"]).alias("last_word"),
        format_labels(base_detections).alias("base_labels"),
        format_labels(concat(base_detections, active_detections(detections))).alias(
            "labels"
        ),
        confidence(detections).alias("score"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return per-document counts and a hash of what remains."""
    return remove_duplicate_spans(read_table(spark, data_dir, "documents")).select(
        "document.doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its group at a Hamming radius of three."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    with_counts = with_token_counts(
        read_table(spark, data_dir, "documents"), tokenizer_file(BYTE_LEVEL_VOCABULARY)
    )
    n_bytes = length(text_bytes()).cast("long").alias("n_bytes")
    return with_counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the words each document contributes to the training mix and their shard assignments."""
    return plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX).summary()


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to a new store, and read back each document's offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    store = write_token_store(
        docs, new_shared_path(spark, "tokens"), tokenizer_file(BYTE_LEVEL_VOCABULARY)
    )
    return store.read_documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, return the top five other embeddings by quantised inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors)


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids from a sampled SentencePiece segmentation, with a round-trip check."""
    return encode_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_file(PIECE_VOCABULARY)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, predicted class and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    score = fit_with_holdout(docs, read_table(spark, data_dir, "labels")).score()
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def fit_with_holdout(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the production quality model, holding out a third of the labels for evaluation."""
    return fit_quality(docs, labels.filter(~_is_held_out()), QUALITY_SETTINGS)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
