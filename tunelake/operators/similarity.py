"""Jaccard similarity between sets, represented as (`owner`, `member`) rows.

High-frequency members, such as a hit song or a bot's session, dominate the cost, since a naive
self-join would pair all of their owners in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tunelake.operators.frames import union_all
from tunelake.operators.ranking import top_k
from tunelake.operators.skew import (
    join_lookup,
    repartition_for_fanout,
    with_group_aggregate,
)
from tunelake.session import materialize

TILE_OWNERS = 256
CHUNK_MEMBERS = 4096
NUM_TREES = 155

# A ring of n MinHash values is shared by n trees. Each tree uses the hashes at these offsets from its
# own index. All pairwise differences between offsets are distinct, so two trees share at most one hash.
_RING_HASHES = 31
_TREE_STEPS = (0, 1, 3, 8, 12)
# Number of neighbours retained per owner and expanded in each refinement round.
_MAX_EXPANDED_NEIGHBOURS = 6


def find_overlapping_pairs(
    memberships: DataFrame, tile_owners: int = TILE_OWNERS
) -> DataFrame:
    """Return all pairs of owners that share at least two members, in both directions.

    The result is exact and has the columns `owner`, `other`, `shared` and `jaccard`.

    Uses prefix filtering. A qualifying pair must share a member that is not the most frequent member of
    either owner, so each owner's most frequent member is excluded from candidate generation and only
    checked during verification. A member common to all owners therefore generates no candidates. The
    remaining members are self-joined in tiles of bounded size, distributed across the cluster.
    """
    deduped = memberships.select("owner", "member").distinct()
    with_freq = materialize(
        with_group_aggregate(deduped, ["member"], ["owner"], "crowd", F.sum, lit(1)),
        "members",
    )
    top_member = F.max(struct("crowd", "member")).alias("busiest")
    owners = materialize(
        with_freq.groupBy("owner").agg(count("*").alias("size"), top_member), "owners"
    )
    in_prefix = (col("crowd") > 1) & (col("member") != col("busiest.member"))
    pairs = (
        _tiled_self_join(
            join_lookup(with_freq, owners, "owner").filter(in_prefix), tile_owners
        )
        .groupBy("a", "b")
        .count()
    )

    # Of the two excluded members, only the less frequent one can belong to both owners.
    a_is_rarer = col("a.busiest") <= col("b.busiest")
    candidates = pairs.withColumns(
        {
            "member": least("a.busiest", "b.busiest")["member"],
            "owner": when(a_is_rarer, col("b.owner")).otherwise(col("a.owner")),
        }
    )
    overlap = col("count") + col("crowd").isNotNull().cast("bigint")
    verified = candidates.join(with_freq, ["owner", "member"], "left").filter(
        overlap >= 2
    )
    jaccard = _jaccard(overlap, "a.size", "b.size")
    return verified.select(
        _explode_symmetric_pairs("a.owner", "b.owner"), overlap.alias("shared"), jaccard
    )


def _tiled_self_join(df: DataFrame, tile_owners: int) -> DataFrame:
    """Pair owners `a` < `b` that share a member. Each tile joins two blocks of that member's owners."""
    num_blocks = ceil(col("crowd") / tile_owners)
    block = pmod(xxhash64("owner"), num_blocks)
    all_blocks = explode(sequence(lit(0), num_blocks - 1))
    owner = struct("owner", "size", "busiest")
    left = df.select(
        "member", owner.alias("a"), block.alias("row"), all_blocks.alias("column")
    )
    right = df.select(
        "member", owner.alias("b"), all_blocks.alias("row"), block.alias("column")
    )
    tile_key = ["member", "row", "column"]
    return (
        repartition_for_fanout(left, *tile_key)
        .join(right, tile_key)
        .filter(col("a.owner") < col("b.owner"))
    )


def find_nearest_neighbours(
    memberships: DataFrame,
    min_size: int,
    chunk_members: int = CHUNK_MEMBERS,
    num_trees: int = NUM_TREES,
    num_rounds: int = 1,
) -> DataFrame:
    """Find each owner's approximate nearest neighbour, considering only owners with at least `min_size` members.

    The result has `owner`, `size`, `other` and their exact `jaccard`; the last two are null if no
    neighbour was found. The search cost per owner is independent of the dataset size. Candidates come
    from an LSH forest (Bawa et al., 2005): each of `num_trees` trees sorts the owners by a few MinHash
    values, and adjacent owners are compared. Each of `num_rounds` NN-Descent rounds (Dong et al., 2011) then
    compares an owner with its top neighbours' top neighbours. Large sets are split into chunks of bounded size.
    """
    deduped = materialize(memberships.select("owner", "member").distinct(), "members")
    sizes = (
        deduped.groupBy("owner")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    sizes = materialize(sizes, "owners")

    eligible = deduped.join(sizes, "owner")
    chunk_id = pmod(xxhash64("member"), ceil(col("size") / chunk_members))
    chunks = eligible.groupBy("owner", "size", chunk_id.alias("chunk"))
    chunks = materialize(
        chunks.agg(collect_list("member").alias("members")).drop("chunk"), "sets"
    )

    def select_top_neighbours(*scored: DataFrame) -> DataFrame:
        ranked = top_k(
            union_all(scored),
            ["owner"],
            [desc("jaccard"), "other"],
            _MAX_EXPANDED_NEIGHBOURS,
            "place",
        )
        return materialize(ranked, "neighbours")

    neighbours = select_top_neighbours(
        _score_pairs(_generate_lsh_candidates(eligible, num_trees), chunks)
    )
    for _ in range(num_rounds):
        edges = neighbours.select("owner", "other")
        two_hop_pairs = edges.toDF("owner", "via").join(
            edges.toDF("via", "other"), "via"
        )
        new_pairs = _score_pairs(two_hop_pairs, chunks).join(
            edges, ["owner", "other"], "left_anti"
        )
        neighbours = select_top_neighbours(neighbours.drop("place"), new_pairs)
    return sizes.join(neighbours.filter("place = 1").drop("place"), "owner", "left")


def _score_pairs(pairs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Compute the exact `jaccard` once per overlapping pair and return it in both directions."""
    ordered = pairs.select(least("owner", "other"), greatest("owner", "other")).toDF(
        "owner", "other"
    )
    overlaps = (
        ordered.filter(col("owner") != col("other"))
        .distinct()
        .join(chunks, "owner")
        .join(chunks.toDF("other", "other_size", "other_members"), "other")
        .groupBy("owner", "other", "size", "other_size")
        .agg(F.sum(size(array_intersect("members", "other_members"))).alias("shared"))
    )
    return overlaps.filter(col("shared") > 0).select(
        _explode_symmetric_pairs("owner", "other"),
        _jaccard(col("shared"), "size", "other_size"),
    )


def _generate_lsh_candidates(memberships: DataFrame, num_trees: int) -> DataFrame:
    """Return pairs of owners that are adjacent in some tree and share its first two MinHash values."""
    min_hashes = (
        F.min(F.hash("member", "ring", lit(position)))
        for position in range(_RING_HASHES)
    )
    rings = (
        repartition_for_fanout(
            memberships,
            "owner",
            pmod(xxhash64("member"), ceil(col("size") / CHUNK_MEMBERS)),
        )
        .withColumn(
            "ring", explode(sequence(lit(0), lit(num_trees - 1), lit(_RING_HASHES)))
        )
        .groupBy("owner", "ring")
        .agg(array(*min_hashes).alias("hashes"))
    )
    hash_cols = [f"h{depth}" for depth in range(len(_TREE_STEPS))]
    tree_ids = sequence("ring", least(col("ring") + _RING_HASHES, lit(num_trees)) - 1)
    signatures = rings.withColumn("tree", explode(tree_ids)).withColumns(
        {
            name: col("hashes")[(col("tree") + offset) % _RING_HASHES]
            for name, offset in zip(hash_cols, _TREE_STEPS)
        }
    )
    # Bucket by two hashes so that a single high-frequency member can't skew a bucket.
    bucket_window = Window.partitionBy("tree", *hash_cols[:2]).orderBy(
        *hash_cols[2:], "owner"
    )
    adjacent = signatures.select(
        "owner", lead("owner").over(bucket_window).alias("other")
    )
    return adjacent.filter(col("other").isNotNull())


def _explode_symmetric_pairs(left_col: str, right_col: str) -> Column:
    directions = ((left_col, right_col), (right_col, left_col))
    return inline(
        array(
            *(
                struct(col(a).alias("owner"), col(b).alias("other"))
                for a, b in directions
            )
        )
    )


def _jaccard(overlap: Column, size_col: str, other_size_col: str) -> Column:
    return (overlap / (col(size_col) + col(other_size_col) - overlap)).alias("jaccard")
