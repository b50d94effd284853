"""Randomly assign blocks from multiple sources to shards, using only per-source block counts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from tunelake.operators.skew import repartition_for_fanout

# A prime larger than any quota, so multiplying by it modulo the quota permutes the block indices.
_STRIDE = (1 << 61) - 1
_LEVELS_PER_STAGE = 8
_ALLOCATIONS_SCHEMA = (
    "array<struct<source_key: binary, first: long, count: long, left: long>>"
)


def assign_blocks_to_shards(
    quotas: DataFrame, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Assign a `shard` to every `block` in [0, `quota`) for each binary `source_key`.

    Shards hold at most `blocks_per_shard` blocks and differ in size by at most one. Each node of the
    splitting tree is a row with a shard range and one allocation per source that has blocks in that range.
    """
    total_blocks = quotas.agg(F.sum("quota")).first()[0] or 0
    n_shards = math.ceil(total_blocks / blocks_per_shard) or 1
    zero = lit(0).cast("long")
    allocation = struct("source_key", zero.alias("first"), col("quota").alias("count"))
    root = quotas.filter(col("quota") > 0).agg(
        sort_array(collect_list(allocation)).alias("shares")
    )
    nodes = root.select(zero.alias("low"), (zero + n_shards).alias("high"), "shares")
    for level in range((n_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = repartition_for_fanout(nodes, "low")
        nodes = _split_nodes(nodes, total_blocks, n_shards, seed)

    leaves = repartition_for_fanout(nodes, "low").select(
        col("low").alias("shard"), inline("shares")
    )
    slot = explode(sequence("first", col("first") + col("count") - 1))
    strided_slot = col("slot").cast("decimal(19, 0)") * (
        lit(_STRIDE) % col("quota")
    ).cast("decimal(18, 0)")
    block = pmod(
        strided_slot % col("quota") + xxhash64(lit(seed), "source_key"), "quota"
    ).cast("long")
    slots = leaves.join(quotas, "source_key").withColumn("slot", slot)
    return slots.select("source_key", block.alias("block"), "shard")


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes among `draws` items taken from the population without replacement.

    Uses the Gumbel-max trick: iterates over candidate counts using the ratio of consecutive probabilities,
    and selects the one with the highest log probability plus Gumbel noise. By Hoeffding's bound, the
    truncated tails have a total probability below 1e-21, which is less than double-precision epsilon.
    """
    mean = coalesce(try_divide(draws.cast("double") * successes, population), lit(0.0))
    max_deviation = 5 * sqrt(least(successes, draws))
    low = greatest(lit(0), draws + successes - population, floor(mean - max_deviation))
    high = least(successes, draws, ceil(mean + max_deviation))

    def update_best(state: Column, count: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, count), 12) + 0.5) / float(1 << 52)
        candidate = struct(
            (state["log_chance"] - log(-log(uniform))).alias("score"),
            count.alias("count"),
        )
        ratio = (
            (successes - count)
            / (count + 1)
            * (draws - count)
            / (population - successes - draws + count + 1)
        )
        log_prob = state["log_chance"] + log(ratio)
        return struct(
            log_prob.alias("log_chance"),
            greatest(state["best"], candidate).alias("best"),
        )

    initial_best = struct(lit(-math.inf).alias("score"), low.alias("count"))
    initial_state = struct(lit(0.0).alias("log_chance"), initial_best.alias("best"))
    return aggregate(sequence(low, high), initial_state, update_best)["best"]["count"]


def _split_nodes(
    nodes: DataFrame, total_blocks: int, n_shards: int, seed: int
) -> DataFrame:
    """Split each node into two children. A single-shard node has an empty left child, so it is unchanged."""

    def count_blocks_before(shard: Column) -> Column:
        return shard * (total_blocks // n_shards) + least(
            shard, lit(total_blocks % n_shards)
        )

    low = col("low")
    high = col("high")
    middle = shiftright(col("low") + col("high"), 1)

    def sample_left_count(state: Column, allocation: Column) -> Column:
        """Sample a source's block count for the left child, which is hypergeometric given the earlier sources."""

        def update_state(left_count: Column) -> Column:
            return struct(
                (state["population"] - allocation["count"]).alias("population"),
                (state["draws"] - left_count).alias("draws"),
                array_append(
                    state["shares"], allocation.withField("left", left_count)
                ).alias("shares"),
            )

        node_seed = xxhash64(lit(seed), low, high, allocation["source_key"])
        sample = sample_hypergeometric(
            state["population"], allocation["count"], state["draws"], node_seed
        )
        # Bind the sample to a lambda variable so that it is evaluated only once.
        return transform(array(sample), update_state)[0]

    initial_state = struct(
        (count_blocks_before(high) - count_blocks_before(low)).alias("population"),
        (count_blocks_before(middle) - count_blocks_before(low)).alias("draws"),
        array().cast(_ALLOCATIONS_SCHEMA).alias("shares"),
    )
    with_left_counts = nodes.withColumn(
        "shares", aggregate("shares", initial_state, sample_left_count)["shares"]
    )

    def allocate_left(allocation: Column) -> Column:
        return allocation.withField("count", allocation["left"]).dropFields("left")

    def allocate_right(allocation: Column) -> Column:
        shifted = allocation.withField(
            "first", allocation["first"] + allocation["left"]
        )
        return shifted.withField(
            "count", allocation["count"] - allocation["left"]
        ).dropFields("left")

    child_structs = [
        struct(
            start.alias("low"),
            stop.alias("high"),
            transform("shares", allocate).alias("shares"),
        )
        for start, stop, allocate in (
            (low, middle, allocate_left),
            (middle, high, allocate_right),
        )
    ]
    children = with_left_counts.select(inline(array(*child_structs))).filter(low < high)
    return children.withColumn(
        "shares", F.filter("shares", lambda allocation: allocation["count"] > 0)
    )
