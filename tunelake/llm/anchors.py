"""Text segmentation in which identical windows always fall in segments with the same key.

A window is a fixed-length substring. Its key is derived from its minimizer: the minimum hash among
its substrings of half that length (Roberts et al., "Reducing storage requirements for biological
sequence comparison", 2004). Adjacent windows usually share a minimizer and are shuffled as one segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tunelake.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    ranges,
    run_offsets,
    mix64,
)

SEGMENT_DTYPE = np.dtype([("key", "u8"), ("start", "i8"), ("windows", "i8")])

# Positions hashed per chunk, sized so the hashes fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


def max_segment_windows(length: int) -> int:
    """Return the maximum number of windows of the given length per segment."""
    return length - _anchor_length(length) + 1


def find_segments(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Return segments that cover every window exactly once without crossing document boundaries."""
    text_lengths = np.diff(offsets)
    window_counts = np.maximum(text_lengths - length + 1, 0)
    is_window_start = np.repeat(
        np.tile([True, False], len(text_lengths)),
        np.column_stack([window_counts, text_lengths - window_counts]).ravel(),
    )
    return np.concatenate(
        [
            np.zeros(0, SEGMENT_DTYPE),
            *_iter_segment_chunks(data, is_window_start, length),
        ]
    )


def split_into_windows(
    data: np.ndarray, segments: np.ndarray, length: int
) -> np.ndarray:
    """Split segments into single-window segments, each keyed by a hash of the full window."""
    starts, _ = ranges(segments["start"], segments["windows"])
    keys = np.zeros(len(starts), np.uint64)
    words = sliding_uint64_view(data)
    for offset in _word_offsets(length):
        keys = mix64(keys + words[starts + offset])
    return _pack_segments(keys, starts, 1)


def _anchor_length(length: int) -> int:
    return max(8, length // 2)


def _word_offsets(length: int) -> list[int]:
    """Return the offsets of the 8-byte words that cover a string of the given length."""
    return [*range(0, length - 8, 8), length - 8]


def _iter_segment_chunks(
    data: np.ndarray, is_window_start: np.ndarray, length: int
) -> Iterator[np.ndarray]:
    max_windows = max_segment_windows(length)
    for chunk_start in range(0, len(data) - length + 1, _CHUNK_SIZE):
        minimizers = _sliding_min(
            _window_hashes(
                data[chunk_start : chunk_start + _CHUNK_SIZE + length - 1],
                _anchor_length(length),
            ),
            max_windows,
        )
        # Zero is a sentinel for positions too close to the end of a document to start a window.
        minimizers = (minimizers | 1) * is_window_start[
            chunk_start : chunk_start + len(minimizers)
        ]
        run_bounds = run_offsets(minimizers)
        # Split long runs, since periodic text can keep the same minimizer indefinitely.
        segment_counts = (
            (np.diff(run_bounds) + max_windows - 1)
            // max_windows
            * (minimizers[run_bounds[:-1]] != 0)
        )
        segment_idx, run_idx = ranges(np.zeros_like(segment_counts), segment_counts)
        starts = run_bounds[run_idx] + segment_idx * max_windows
        yield _pack_segments(
            mix64(minimizers[starts]),
            chunk_start + starts,
            np.minimum(run_bounds[run_idx + 1] - starts, max_windows),
        )


def _window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of `length` bytes."""
    words = sliding_uint64_view(data) * GOLDEN_RATIO_64
    words ^= words >> 29
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset in _word_offsets(length):
        hashes += words[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    return hashes


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _pack_segments(
    keys: np.ndarray, starts: np.ndarray, window_counts: np.ndarray | int
) -> np.ndarray:
    segments = np.empty(len(keys), SEGMENT_DTYPE)
    segments["key"], segments["start"], segments["windows"] = (
        keys,
        starts,
        window_counts,
    )
    return segments
