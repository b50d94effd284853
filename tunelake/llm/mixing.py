"""Mix sources to target weights using only DataFrame functions.

1. A word budget is allocated to sources by weight, with a cap on how often each source is repeated.
2. Each source's documents are read in hash order, epoch by epoch, until its target is reached. That stream
   is split into fixed-size blocks, and the block count is the source's exact quota.
3. A binary tree over the output shards splits the quotas with a multivariate hypergeometric draw at each
   node. This gives the same distribution as shuffling all blocks, without a global sort.
4. A shard's share of a quota is a range in a permutation of the source's blocks, so shards never overlap.
   Documents are then shuffled within each shard.

All randomness comes from hashing the seed and the data, so reruns and task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    least,
    lit,
    md5,
    pmod,
    regexp_count,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from tunelake.llm.splitting_tree import assign_blocks_to_shards
from tunelake.operators.skew import join_lookup
from tunelake.session import materialize


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix. Sizes are in words.

    `weights` maps sources to weights; unlisted sources are excluded. If it is a sequence, the weights
    are cycled over the sources in code point order, nulls last. The target size is `budget` times the
    corpus word count, limited to `max_epochs` passes over each source.

    A splitting tree node holds at most `tree_width` quotas. Sources are assigned round-robin to that many
    pools, and sources in a pool are permuted together. This affects shard assignment, never what is sampled.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 1 << 14
    shard_blocks: int = 256
    slice_documents: int = 2048
    seed: int = 0
    tree_width: int = 1024

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in (*weights, self.budget)
        ):
            raise ValueError(
                "give weights, and make them and the budget finite and not negative"
            )
        if (
            min(
                self.max_epochs,
                self.block_words,
                self.shard_blocks,
                self.slice_documents,
                self.tree_width,
            )
            < 1
        ):
            raise ValueError(
                "max_epochs, tree_width and the sizes of blocks, shards and slices must be positive"
            )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. Documents are never split, so a source misses its target by at most half a document.

    Null is treated as a separate source. A text with no words has size 0 and is sampled like any other,
    unless its entire source has no words. Rows with the same id, source and text are sampled together.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    draws: DataFrame

    def documents(self) -> DataFrame:
        """Return one row per sample, with `shard`, `epoch` and `document` (a struct of all input columns).

        Each shard is contained in a single partition, in shuffled order.
        """
        keyed_docs = self.docs.select(
            _source_key(), _document_key(), struct("*").alias("document")
        )
        sampled = keyed_docs.join(self.draws, ["source_key", "key"])
        return (
            sampled.repartition("shard")
            .sortWithinPartitions("shard", "place")
            .select("shard", "epoch", "document")
        )

    def summary(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` (words sampled) and `shards` per input row."""
        shards = self.draws.groupBy("source_key", "key").agg(
            sort_array(collect_list("shard")).alias("shards")
        )
        joined = join_lookup(self.sizes, self.sources, "source_key").join(
            shards, ["source_key", "key"], "left"
        )
        shard_ids = coalesce("shards", array())
        sampled_words = (col("size") * size(shard_ids)).alias("taken")
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            shard_ids.alias("shards"),
        )


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Return 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Sample documents and assign them to shards. Planning shuffles only ids and sizes, never text."""
    sizes = docs.select(
        "doc_id",
        "source",
        _source_key(),
        _document_key(),
        word_count("text").alias("size"),
    )
    sizes = materialize(sizes, "sizes")
    sources = materialize(
        _assign_pools(_compute_source_targets(sizes, config), config.tree_width),
        "sources",
    )
    samples = _sample_sources(sizes, sources, config)
    quotas = sources.groupBy("pool").sum("quota").toDF("source_key", "quota")
    shards = assign_blocks_to_shards(
        quotas, config.shard_blocks, config.seed
    ).withColumnRenamed("source_key", "pool")
    sort_key = xxhash64(lit(config.seed), "shard", "key", "epoch").alias("place")
    draws = samples.join(shards, ["pool", "block"]).select(
        "source_key", "key", "epoch", "shard", sort_key
    )
    return MixPlan(docs, sizes, sources, draws)


def _source_key() -> Column:
    """Return a null-safe, bounded-width join key for the source."""
    return coalesce(unhex(md5(col("source").cast("string"))), lit(b"")).alias(
        "source_key"
    )


def _document_key() -> Column:
    return xxhash64("doc_id", "text").alias("key")


def _compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's limit (water-filling).

    With sources sorted by saturation point, each row gives a lower bound on the words per unit of
    weight, assuming only the preceding sources are saturated. The largest bound is the final level. The
    unpartitioned windows process only one row per source.
    """
    sources = sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), count("*").alias("rows")
    )
    limit = when(
        col("weight") > 0, col("source_size") * float(config.max_epochs)
    ).otherwise(0.0)
    sources = sources.withColumn("weight", _source_weight(config.weights)).withColumn(
        "limit", limit
    )

    saturation_order = [try_divide("limit", "weight"), col("source_key")]
    saturated_words = F.sum("limit").over(Window.orderBy(*saturation_order)) - col(
        "limit"
    )
    remaining_weight = F.sum("weight").over(
        Window.orderBy(*(key.desc() for key in saturation_order))
    )
    budget = F.sum("source_size").over(Window.partitionBy()) * float(config.budget)
    with_level = sources.withColumn(
        "level", try_divide(budget - saturated_words, remaining_weight)
    )
    target = least("limit", col("weight") * F.max("level").over(Window.partitionBy()))
    return with_level.withColumn("target", target).select(
        "source_key",
        "source_size",
        "target",
        ceil(col("target") / config.block_words).alias("quota"),
        ceil(col("rows") / config.slice_documents).alias("slices"),
    )


def _assign_pools(sources: DataFrame, num_pools: int) -> DataFrame:
    """Assign each source a round-robin `pool` (keyed by its first source) and a `first_block` offset within it."""
    bucketed = sources.withColumn(
        "seat", row_number().over(Window.orderBy("source_key")) % num_pools
    )
    window = Window.partitionBy("seat").orderBy("source_key")
    first_block = F.sum("quota").over(window) - col("quota")
    return bucketed.withColumns(
        {"pool": first("source_key").over(window), "first_block": first_block}
    ).drop("seat")


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    source_idx = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return lit([float(weight) for weight in weights])[source_idx % len(weights)]


def _sample_sources(
    sizes: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Return the `key` and `epoch` of each sample, with its `pool` and its `block` within that pool.

    Each epoch is hash-partitioned into slices, which are aggregated first and then sorted internally. Even
    for the largest source, a window partition holds about `slice_documents` rows, or one row per slice.
    """
    docs = join_lookup(sizes, sources, "source_key").filter(col("target") > 0)
    last_epoch = (
        least(ceil(col("target") / col("source_size")), lit(config.max_epochs)).cast(
            "int"
        )
        - 1
    )
    docs = docs.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    docs = docs.withColumn("turn", xxhash64(lit(config.seed), "key", "epoch"))
    docs = docs.withColumn("slice", pmod("turn", "slices"))

    slice_key = ["source_key", "epoch", "slice"]
    slices = docs.groupBy(*slice_key).agg(F.sum("size").alias("words"))
    slice_start = F.sum("words").over(
        Window.partitionBy("source_key", "epoch").orderBy("slice")
    ) - col("words")
    slices = slices.select(*slice_key, slice_start.alias("slice_start"))

    source_cols = ["source_size", "target", "quota", "pool", "first_block"]
    docs = docs.groupBy(*slice_key, "turn", "key", *source_cols).agg(
        F.sum("size").alias("words")
    )
    window = Window.partitionBy(*slice_key)
    epoch_start = col("epoch") * col("source_size")
    end = (
        epoch_start
        + col("slice_start")
        + F.sum("words").over(window.orderBy("turn", "key"))
    )
    spans = (
        docs.join(slices, slice_key)
        .withColumn("end", end)
        .withColumn("start", col("end") - col("words"))
    )

    # In the slice that crosses the target, also select the remaining document closest in size to the gap.
    fits = col("end") <= col("target")
    spans = spans.withColumn("filled", F.min(when(~fits, col("start"))).over(window))
    gap = col("target") - col("filled")
    candidate = when(
        ~fits & (col("words") < 2 * gap),
        struct(F.abs(col("words") - gap), "turn", "key"),
    )
    sampled = spans.withColumn(
        "fills", F.min(candidate).over(window)["key"] == col("key")
    ).filter(fits | col("fills"))
    block = least(
        floor(least("start", "filled") / config.block_words), col("quota") - 1
    )
    return sampled.select(
        "source_key",
        "key",
        "epoch",
        "pool",
        (col("first_block") + block).alias("block"),
    )
