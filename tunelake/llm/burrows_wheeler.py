"""Duplicate substring detection within an in-memory batch, using the Burrows-Wheeler transform (BWT).

Follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on
the Burrows-Wheeler transform" (2013), vectorized over each level of the search.
"""

from __future__ import annotations

import math

import numpy as np

from tunelake.llm.arrays import ranges, run_offsets


def sort_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the cyclic suffix array sorted by at least `depth` bytes, enough for a search to that depth."""
    rank, sorted_bytes = text.astype(np.uint64), 1
    while True:
        rank_bits = max(int(rank.max()).bit_length(), 1)
        ranks_per_key = min(64 // rank_bits, math.ceil(depth / sorted_bytes))
        sort_key = rank
        for i in range(1, ranks_per_key):
            sort_key = sort_key << rank_bits | np.roll(rank, -i * sorted_bytes)
        suffix_array = np.argsort(sort_key)
        sorted_bytes *= ranks_per_key
        if sorted_bytes >= depth:
            return suffix_array
        tie_counts = np.diff(run_offsets(sort_key[suffix_array]))
        rank[suffix_array] = np.repeat(
            np.arange(len(tie_counts), dtype=np.uint64), tie_counts
        )


class RunLengthTransform:
    """Run-length encoded BWT (the byte preceding each sorted rotation) that supports backward search."""

    def __init__(self, last_column: np.ndarray):
        self.rows = len(last_column)
        run_bounds = run_offsets(last_column).astype(np.int32)
        self._start = run_bounds[:-1]
        self._stop = run_bounds[1:]
        lengths = np.diff(run_bounds)
        self._run_of = np.repeat(np.arange(len(lengths)), lengths)

        symbols = last_column[self._start]
        symbol_order = np.argsort(symbols, kind="stable")
        # LF mapping: a row plus its run's shift is the row of the rotation that starts one byte earlier.
        self._shift = np.empty_like(lengths)
        self._shift[symbol_order] = (
            np.cumsum(lengths[symbol_order]) - self._stop[symbol_order]
        )

        same_symbol_idx = np.flatnonzero(np.diff(symbols[symbol_order]) == 0)
        previous_runs = symbol_order[same_symbol_idx]
        next_runs = symbol_order[same_symbol_idx + 1]
        self._previous_stop, self._next_start = np.zeros_like(lengths), np.full_like(
            lengths, self.rows
        )
        self._previous_stop[next_runs], self._next_start[previous_runs] = (
            self._stop[previous_runs],
            self._start[next_runs],
        )

    def extend(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map disjoint suffix array intervals to the intervals of all their one-byte left extensions."""
        first_run = self._run_of[left]
        run_idx, interval_idx = ranges(
            first_run, self._run_of[right - 1] - first_run + 1
        )
        left = left[interval_idx]
        right = right[interval_idx]
        shift = self._shift[run_idx]
        # A symbol's first run in an interval gives the start of its extension, and its last run gives the end.
        starts = (np.maximum(self._start[run_idx], left) + shift).compress(
            self._previous_stop[run_idx] <= left
        )
        stops = (np.minimum(self._stop[run_idx], right) + shift).compress(
            self._next_start[run_idx] >= right
        )
        return np.sort(starts), np.sort(stops)


def compute_lcp_array(bwt: RunLengthTransform, max_lcp: int) -> np.ndarray:
    """Return each sorted rotation's longest common prefix (LCP) length with its predecessor, capped at `max_lcp`.

    Level n holds the intervals of substrings of n + 1 bytes. A right boundary first reached at that
    level has an LCP of n, and only intervals that reach a new boundary need to be extended.
    """
    lcp = np.full(bwt.rows + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[[0, -1]] = 0
    left = np.array([0], np.int32)
    right = np.array([bwt.rows], np.int32)
    for level in range(max_lcp):
        left, right = bwt.extend(left, right)
        is_new = lcp[right] == max_lcp
        left = left.compress(is_new)
        right = right.compress(is_new)
        if not len(right):
            break
        lcp[right] = level
    return lcp[:-1]


def min_by_substring(text: np.ndarray, values: np.ndarray, length: int) -> np.ndarray:
    """For each position in a cyclic text, return the minimum value over positions starting with the same `length` bytes."""
    suffix_array = sort_rotations(text, length)
    group_starts = np.flatnonzero(
        compute_lcp_array(RunLengthTransform(text[suffix_array - 1]), length) < length
    )
    min_values = np.empty_like(values)
    min_values[suffix_array] = np.repeat(
        np.minimum.reduceat(values[suffix_array], group_starts),
        np.diff(group_starts, append=len(text)),
    )
    return min_values
