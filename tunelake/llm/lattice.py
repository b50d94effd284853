"""Vectorized sampling of subword segmentations from a piece lattice, for a batch of texts.

Uses forward filtering and backward sampling, as in Kudo, "Subword Regularization" (2018). Where no piece
spans two adjacent bytes, every segmentation has a boundary, so the lattice splits into independent
segments, usually words. Each distinct segment is filtered once, and each occurrence is sampled independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece

from tunelake.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    ranges,
    run_offsets,
    mix64,
)

_PROBABILITY_BITS = 32
# This byte never occurs in valid UTF-8, so no piece can span it.
_SEPARATOR = 0xFF


class Edges(NamedTuple):
    """Lattice edges as parallel arrays of start byte offsets, stop byte offsets and piece ids."""

    start: np.ndarray
    stop: np.ndarray
    piece: np.ndarray

    def take(self, indices: np.ndarray) -> Edges:
        return Edges(*(column[indices] for column in self))


class Vocabulary:
    """The pieces of a SentencePiece model as bytes, with the word boundary marker replaced by a space.

    The model's normalisation is skipped because it is not reversible. Out-of-vocabulary characters and
    literal word boundary markers in the input are encoded with byte fallback.
    """

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        piece_bytes = []
        normal_ids = []
        self._byte_piece = np.full(256, -1, np.int32)
        for piece_id, piece in enumerate(
            processor.id_to_piece(list(range(len(processor))))
        ):
            if processor.is_byte(piece_id):
                piece_bytes.append(bytes.fromhex(piece[3:5]))
                self._byte_piece[piece_bytes[-1][0]] = piece_id
            elif (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                piece_bytes.append(b"")
            else:
                piece_bytes.append(piece.replace("▁", " ").encode())
                normal_ids.append(piece_id)
        if self._byte_piece.min() < 0:
            raise ValueError(
                "only a model with byte fallback can encode every text without loss"
            )

        self.spellings = pa.array(piece_bytes, pa.binary())
        self.adds_space = processor.encode("a", out_type=str)[0].startswith("▁")
        self.log_chances = _log_probabilities(
            np.array(processor.get_score(list(range(len(processor))))), normal_ids
        )
        self._index_pieces(np.array(normal_ids))

    def _index_pieces(self, piece_ids: np.ndarray) -> None:
        """Build a trie (node 0 is the dead state, node 1 the root) and record the byte pairs inside pieces."""
        data, offsets = flatten_bytes(self.spellings.take(piece_ids))
        nodes = np.ones(len(piece_ids), np.int64)
        lengths = np.diff(offsets)
        levels = []
        self._is_inner_pair = np.zeros((256, 256), bool)
        self._is_inner_pair[:, 0x80:0xC0] = True
        for depth in range(lengths.max()):
            active = np.flatnonzero(lengths > depth)
            positions = offsets[active] + depth
            transitions, inverse = np.unique(
                nodes[active] << 8 | data[positions], return_inverse=True
            )
            nodes[active] = 2 + sum(map(len, levels)) + inverse
            levels.append(transitions)
            if depth:
                self._is_inner_pair[data[positions - 1], data[positions]] = True
        num_nodes = 2 + sum(map(len, levels))
        self._child = np.zeros(num_nodes << 8, np.min_scalar_type(num_nodes))
        self._child[np.concatenate(levels)] = np.arange(2, num_nodes)
        self._piece_at = np.full(num_nodes, -1, np.int32)
        self._piece_at[nodes] = piece_ids

    def forced_borders(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the segment boundaries: byte offsets that no piece or character can span."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._is_inner_pair.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def edges(self, data: np.ndarray) -> Edges:
        """Return all piece matches, longest first. `data` must end with a byte that occurs in no piece."""
        is_first_byte = data & 0xC0 != 0x80
        char_starts = np.flatnonzero(is_first_byte)
        char_lengths = np.zeros(len(data), np.int64)
        char_lengths[char_starts] = np.diff(char_starts, append=len(data))

        matches = []
        starts = char_starts
        nodes = np.ones(len(char_starts), np.int64)
        while len(starts):
            length = len(matches) + 1
            nodes = self._child[nodes << 8 | data[starts + length - 1]]
            active = np.flatnonzero(nodes)
            starts = starts[active]
            nodes = nodes[active].astype(np.int64)
            piece_ids = self._piece_at[nodes]
            matches.append(
                Edges(starts, starts + length, piece_ids).take(
                    np.flatnonzero(piece_ids >= 0)
                )
            )
            char_lengths[
                matches[-1].start[char_lengths[matches[-1].start] == length]
            ] = 0

        # Characters whose length was not zeroed have no single-character piece and need byte fallback.
        oov_starts = np.flatnonzero(char_lengths * (data != _SEPARATOR))
        fallback_starts, _ = ranges(oov_starts, char_lengths[oov_starts])
        matches.insert(
            0,
            Edges(
                fallback_starts,
                fallback_starts + 1,
                self._byte_piece[data[fallback_starts]],
            ),
        )
        return Edges(*map(np.concatenate, zip(*reversed(matches))))


class Lattice:
    """Forward-filtered lattices for distinct segments. Each node is a byte position in their concatenation."""

    def __init__(self, segments: pa.Array, vocabulary: Vocabulary, alpha: float):
        data, offsets = flatten_bytes(segments)
        lengths = np.diff(offsets)
        self._last_node = offsets[1:] + np.arange(len(lengths))
        depth, _ = ranges(np.zeros_like(lengths), lengths + 1)
        depth = depth.astype(np.min_scalar_type(lengths.max(initial=0)))

        edges = vocabulary.edges(np.insert(data, offsets[1:], _SEPARATOR))
        order = np.argsort(edges.stop, kind="stable")
        edges = self._edges = edges.take(
            order[np.argsort(depth[edges.stop[order]], kind="stable")]
        )
        edge_offsets = run_offsets(edges.stop)
        nodes = edges.stop[edge_offsets[:-1]]
        in_degrees = np.diff(edge_offsets)
        self._first_edge = np.full(len(depth), -1)
        self._first_edge[nodes] = edge_offsets[:-1]

        # Forward pass: compute the log of the total path weight to each node, one depth at a time across segments.
        forward = np.zeros(len(depth))
        scores = alpha * vocabulary.log_chances[edges.piece]
        level_offsets = run_offsets(depth[nodes]).tolist()
        for start, stop in zip(level_offsets, level_offsets[1:]):
            level = slice(edge_offsets[start], edge_offsets[stop])
            scores[level] += forward[edges.start[level]]
            forward[nodes[start:stop]] = np.logaddexp.reduceat(
                scores[level], edge_offsets[start:stop] - level.start
            )

        # Fixed-point sums are exact, so a segment's thresholds don't depend on its position in the batch.
        probs = (
            np.exp(scores - np.repeat(forward[nodes], in_degrees))
            * (1 << _PROBABILITY_BITS)
        ).astype(np.int64)
        cumulative_probs = lengths_to_offsets(probs)
        self._threshold = cumulative_probs[1:] - np.repeat(
            cumulative_probs[edge_offsets[:-1]], in_degrees
        )
        self._threshold[edge_offsets[1:] - 1] = 1 << _PROBABILITY_BITS

    def sample(
        self, segment_ids: np.ndarray, ends: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Backward-sample each segment occurrence. Return the id of the piece ending at each byte, or -1."""
        sampled_ids = np.full(ends.max(initial=0), -1, np.int32)
        shift = ends - 1 - self._last_node[segment_ids]
        edge = self._first_edge[self._last_node[segment_ids]]
        while len(edge):
            seeds = seeds + GOLDEN_RATIO_64
            random_values = (mix64(seeds) >> 64 - _PROBABILITY_BITS).view(np.int64)
            pending = np.flatnonzero(random_values >= self._threshold[edge])
            while len(pending):
                edge[pending] = next_edge = edge[pending] + 1
                pending = pending.compress(
                    random_values[pending] >= self._threshold[next_edge]
                )
            sampled_ids[self._edges.stop[edge] + shift] = self._edges.piece[edge]
            edge = self._first_edge[self._edges.start[edge]]
            active = np.flatnonzero(edge >= 0)
            edge = edge[active]
            shift = shift[active]
            seeds = seeds[active]
        return sampled_ids


def sample_pieces(
    texts: pa.Array, seeds: np.ndarray, vocabulary: Vocabulary, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a segmentation for each text. Return the flattened piece ids and per-text offsets."""
    data, offsets = flatten_bytes(texts)
    if vocabulary.adds_space:
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], ord(" "))
        offsets = offsets + lengths_to_offsets(has_text)
    boundaries = vocabulary.forced_borders(data, offsets)
    segments = to_binary_array(data, boundaries).dictionary_encode()

    # Derive each segment's seed from its text's seed and its index within that text.
    segment_counts = np.diff(np.searchsorted(boundaries, offsets))
    segment_idx, text_idx = ranges(np.zeros_like(segment_counts), segment_counts)
    segment_seeds = mix64(
        seeds[text_idx] + segment_idx.view(np.uint64) * GOLDEN_RATIO_64
    )
    ids = Lattice(segments.dictionary, vocabulary, alpha).sample(
        segments.indices.to_numpy(), boundaries[1:], segment_seeds
    )
    last_bytes = np.flatnonzero(ids >= 0)
    return ids[last_bytes], np.searchsorted(last_bytes, offsets)


def decode_ids(
    ids: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> pa.BinaryArray:
    """Decode each row of ids to bytes, skipping control pieces and out-of-range ids."""
    valid_ids = pa.array(
        ids, pa.int64(), mask=~((ids >= 0) & (ids < len(vocabulary.spellings)))
    )
    data, piece_offsets = flatten_bytes(
        vocabulary.spellings.take(valid_ids).fill_null(b"")
    )
    offsets = piece_offsets[offsets]
    if vocabulary.adds_space:
        has_space = (np.diff(offsets) > 0) & (
            np.append(data, np.uint8(0))[offsets[:-1]] == ord(" ")
        )
        data = np.delete(data, offsets[:-1][has_space])
        offsets = offsets - lengths_to_offsets(has_space)
    return to_binary_array(data, offsets)


def _log_probabilities(scores: np.ndarray, normal_ids: list[int]) -> np.ndarray:
    """Convert scores to log probabilities. Unigram scores are used as is. BPE scores are integer merge ranks,
    so probabilities are derived from piece order using Zipf's law. Byte pieces get the minimum in both cases.
    """
    normal_scores = scores[normal_ids]
    if (normal_scores == np.round(normal_scores)).all():
        zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
        normal_scores = np.log(zipf_weights / zipf_weights.sum())
    log_probs = np.full(len(scores), normal_scores.min())
    log_probs[normal_ids] = normal_scores
    return log_probs
