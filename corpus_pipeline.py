"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of input tables. All stages except
the last preserve the document schema, including any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tunelake.llm.mixing import plan_mix
from tunelake.llm.pieces import encode_pieces
from tunelake.llm.pretokens import tokenizer_file
from tunelake.llm.queries import PIECE_VOCABULARY, TRAINING_MIX, fit_with_holdout
from tunelake.llm.repeats import deduplicate_substrings
from tunelake.llm.simhash import drop_near_duplicates
from tunelake.session import materialize
from tunelake.sources.archive import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the quality labels.

    Each text is scored in full, with null treated as empty. Duplicate rows are kept or dropped together.
    If there are no labels, all documents are kept.
    """
    return fit_with_holdout(docs, read_table(spark, sf_dir, "labels")).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster.

    Null ids sort last, and identical rows are kept once. Null and empty texts are treated as duplicates.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings that appear in an earlier document, and drop documents that become empty.

    Null ids sort last, and rows with the same id are not deduplicated against each other.
    Null and empty input texts are kept as empty strings.
    """
    return deduplicate_substrings(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share, and shuffle the documents into shards.

    Documents are never split, and duplicate rows are sampled together. Null is treated as a separate source.
    """
    return plan_mix(docs, TRAINING_MIX).documents().select("document.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row of the mix as token ids using a sampled segmentation.

    Duplicate rows get the same ids. Null and empty texts produce no tokens.
    """
    return encode_pieces(docs, tokenizer_file(PIECE_VOCABULARY))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materialising each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
