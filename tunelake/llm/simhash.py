"""Near-duplicate detection by SimHash (Charikar 2002; Manku, Jain and Das Sarma 2007).

Fingerprints are deduplicated before comparison. If the bits are split into `radius + 1` bands, two
fingerprints within the Hamming radius match on at least one band, so they share that band's bucket.
Oversized buckets are split recursively in the same way, on the bits that still vary within them.
This bounds bucket size without losing any match. Each bucket emits a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tunelake.llm.arrays import flatten_lists, iter_chunk_ranges
from tunelake.llm.bit_slices import find_group_representatives, to_bits
from tunelake.llm.documents import row_identity, text_bytes
from tunelake.operators.frames import union_all
from tunelake.operators.graphs import connected_components
from tunelake.operators.skew import join_lookup, with_group_aggregate
from tunelake.session import materialize

_HASHES_PER_BATCH = (1 << 16) - 1
_FINGERPRINTS_PER_BATCH = 1 << 16


def simhash(text: Column | str, shingle_words: int = 3, seed: int = 42) -> Column:
    """Return a text's 64-bit SimHash as a long: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than `shingle_words`
    words is a single shingle. Null text and text without words have the fingerprint 0.
    """

    def compute_fingerprint(data: bytes) -> int:
        words = data.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASHES_PER_BATCH):
            bit_counts += to_bits(hashes[start : start + _HASHES_PER_BATCH]).sum(
                axis=0, dtype=np.uint16
            )
        return (
            np.packbits(2 * bit_counts > len(hashes), bitorder="little")
            .view("<i8")
            .item()
        )

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(data.as_py()) for data in texts], pa.int64()
        )

    return fingerprint_udf(text_bytes(text))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_rows: int = 2048
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `radius`.

    Returns one row per input row: `doc_id`, `fingerprint` and `component_id`, the group's smallest id.
    Null texts and texts without words are grouped as duplicates. Rows with null ids are grouped as usual,
    but `component_id` is null only if every id in the group is null. `bucket_rows` bounds the work per
    task and does not affect the result.
    """
    grouped = _with_representatives(docs, shingle_words, radius, bucket_rows)
    return grouped.select(
        "identity.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_rows: int = 2048
) -> DataFrame:
    """Keep exactly one row from each of the `near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept. Ties are broken by a hash of the row's values.
    """
    grouped = _with_representatives(docs, shingle_words, radius, bucket_rows)
    # Cast both join keys to string so their types match and the documents are not shuffled a second time.
    representatives = (
        grouped.filter(col("identity") == col("leader"))
        .select(col("identity").cast("string"))
        .distinct()
    )
    tiebreaker = xxhash64(struct(expr("* EXCEPT (text)")).cast("string")).alias(
        "others"
    )
    rows = docs.select(
        row_identity().cast("string").alias("identity"),
        tiebreaker,
        struct("*").alias("row"),
    )
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("others"))
    # Rank before joining so that each map task emits a duplicated row only once.
    return (
        rows.withColumn("copy", row_number)
        .filter("copy = 1")
        .join(representatives, "identity")
        .select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame, radius: int = 3, bucket_rows: int = 2048
) -> DataFrame:
    """Return edges with the same connectivity as all pairs of distinct `fingerprint` values within `radius` bits."""
    if not 0 <= radius < 32 or bucket_rows < 1 << radius:
        raise ValueError(
            "radius must be from 0 to 31, and bucket_rows at least 2 to its power"
        )
    root_bucket = fingerprints.select("fingerprint", lit(0).alias("bucket"))
    members = _split_buckets(
        root_bucket, array(*map(lit, _round_robin_masks(radius + 1)))
    )
    final_buckets = []
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        sizes = members.groupBy("bucket").agg(
            count("*").alias("rows"), varying_bits.alias("varying")
        )
        masks = _split_mask(col("varying"), radius + 1).alias("masks")
        oversized_buckets = materialize(
            sizes.filter(col("rows") > bucket_rows).select("bucket", masks), "crowded"
        )
        if oversized_buckets.isEmpty():
            break
        with_masks = join_lookup(members, oversized_buckets, "bucket")
        final_buckets.append(with_masks.filter(col("masks").isNull()).drop("masks"))
        members = materialize(_split_buckets(with_masks, col("masks")), "buckets")

    def build_spanning_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = flatten_lists(batch["members"])
            for start, stop in iter_chunk_ranges(offsets, _FINGERPRINTS_PER_BATCH):
                chunk = values[offsets[start] : offsets[stop]]
                representatives = chunk[
                    find_group_representatives(
                        chunk.view(np.uint64),
                        offsets[start : stop + 1] - offsets[start],
                        radius,
                    )
                ]
                yield pa.record_batch(
                    {"source": chunk, "target": representatives}
                ).filter(chunk != representatives)

    buckets = union_all([*final_buckets, members]).groupBy("bucket")
    candidates = buckets.agg(
        sort_array(collect_list("fingerprint")).alias("members")
    ).filter(size("members") > 1)
    return candidates.select("members").mapInArrow(
        build_spanning_forests, "source long, target long"
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, radius: int, bucket_rows: int
) -> DataFrame:
    """Return each row's `identity`, `fingerprint` and `leader` (the identity of its group's representative)."""
    hashed = docs.select(
        row_identity().alias("identity"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    hashed = materialize(hashed, "fingerprints")
    nulls_last = struct(col("identity.doc_id").isNull().alias("unnamed"), "identity")
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min(nulls_last).alias("first")), "distinct"
    )

    components = connected_components(
        link_fingerprints(distinct, radius, bucket_rows)
    ).toDF("fingerprint", "group")
    groups = distinct.join(components, "fingerprint", "left").withColumn(
        "group", coalesce("group", "fingerprint")
    )
    representatives = with_group_aggregate(
        groups, ["group"], ["fingerprint"], "least", F.min, "first"
    )
    representatives = materialize(
        representatives.select("fingerprint", col("least.identity").alias("leader")),
        "leaders",
    )
    return join_lookup(hashed, representatives, "fingerprint")


def _split_buckets(members: DataFrame, masks: Column) -> DataFrame:
    """Assign each fingerprint to one sub-bucket per mask, keyed by parent bucket, mask and masked bits."""
    exploded = members.select("bucket", "fingerprint", explode(masks).alias("mask"))
    bucket = xxhash64("bucket", "mask", col("fingerprint").bitwiseAND(col("mask")))
    return exploded.select(bucket.alias("bucket"), "fingerprint")


def _round_robin_masks(n_masks: int) -> list[int]:
    """Distribute all 64 bits round-robin across `n_masks` signed masks."""
    masks = [
        sum(1 << bit for bit in range(mask_index, 64, n_masks))
        for mask_index in range(n_masks)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _split_mask(bits: Column, n_masks: int) -> Column:
    """Distribute the set bits of `bits` round-robin across `n_masks` masks."""
    set_bits = F.filter(
        array(*map(lit, _round_robin_masks(64))), lambda bit: bit.bitwiseAND(bits) != 0
    )

    def build_mask(mask_index: Column) -> Column:
        mask_bits = F.filter(set_bits, lambda _, index: index % n_masks == mask_index)
        return aggregate(
            mask_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(n_masks - 1)), build_mask)
