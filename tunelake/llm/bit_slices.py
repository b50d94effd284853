"""Bit-sliced Hamming distance search over buckets of 64-bit fingerprints.

Bit plane p holds bit p of every fingerprint, so one XOR compares a query bit against a block of 64
candidates. Distances accumulate in bit-sliced counters, with one machine word per counter bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tunelake.llm.arrays import lengths_to_offsets, iter_chunk_ranges, ranges

_ALL_ONES = np.uint64((1 << 64) - 1)
_LOW_LANE_MASKS = np.array([(1 << lanes) - 1 for lanes in range(65)], np.uint64)
_BLOCKS_PER_BATCH = 1 << 14
_PLANES_PER_CHECK = 8


def to_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        words.astype("<u8", copy=False).view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def find_group_representatives(
    fingerprints: np.ndarray, bucket_offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component, using close pairs in its bucket as edges."""
    parents = np.arange(len(fingerprints))
    for left, right in find_close_pairs(fingerprints, bucket_offsets, radius):
        while (needs_union := parents[left] != parents[right]).any():
            left = parents[left[needs_union]]
            right = parents[right[needs_union]]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := parents[parents]) != parents).any():
                parents = grandparents
    return parents


def find_close_pairs(
    fingerprints: np.ndarray, bucket_offsets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs that share a bucket and have a Hamming distance of at most `radius`."""
    bits = np.ascontiguousarray(
        to_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64))).T
    )
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")

    # Compare each query only with the candidates that follow it in its bucket.
    candidate_starts = np.arange(1, len(fingerprints) + 1)
    candidate_stops = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
    block_counts = np.where(
        candidate_starts < candidate_stops,
        (candidate_stops - 1) // 64 - candidate_starts // 64 + 1,
        0,
    )
    for start, stop in iter_chunk_ranges(
        lengths_to_offsets(block_counts), _BLOCKS_PER_BATCH
    ):
        block_idx, query_idx = ranges(
            candidate_starts[start:stop] // 64, block_counts[start:stop]
        )
        query_idx += start
        start_mask, stop_mask = (
            _LOW_LANE_MASKS[np.clip(bounds[query_idx] - 64 * block_idx, 0, 64)]
            for bounds in (candidate_starts, candidate_stops)
        )
        query_idx, block_idx, lane_masks = _filter_within_radius(
            bits, planes, query_idx, block_idx, stop_mask & ~start_mask, radius
        )
        match_idx, lane_idx = np.nonzero(to_bits(lane_masks))
        yield query_idx[match_idx], 64 * block_idx[match_idx] + lane_idx


def _filter_within_radius(
    bits: np.ndarray,
    planes: np.ndarray,
    query_idx: np.ndarray,
    block_idx: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Clear lanes whose Hamming distance from the query exceeds `radius`, and drop blocks with no active lanes."""
    counter_bits = max(radius.bit_length(), 1)
    # Initialize the counters so they overflow as soon as the distance exceeds the radius.
    initial_count = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(query_idx), _ALL_ONES * (initial_count >> bit & 1))
        for bit in range(counter_bits)
    ]
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[p][block_idx] ^ bits[p][query_idx] * _ALL_ONES
            for p in (plane, plane + 1)
        )
        # Use a carry-save adder to process two planes at once.
        partial_sum = diff_a ^ diff_b
        counters[0], carry = (
            counters[0] ^ partial_sum,
            diff_a & diff_b | partial_sum & counters[0],
        )
        for bit in range(1, counter_bits):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_PER_CHECK == 0:
            active_idx = np.flatnonzero(lane_masks)
            query_idx, block_idx, lane_masks, *counters = (
                values[active_idx]
                for values in (query_idx, block_idx, lane_masks, *counters)
            )
            if not len(active_idx):
                break
    return query_idx, block_idx, lane_masks
