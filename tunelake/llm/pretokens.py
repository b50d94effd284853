"""Byte-level BPE with separate split and merge steps, so each distinct pre-token is encoded only once.

A byte-level tokenizer first splits text into pre-tokens, roughly words with their leading space, and
merges only within them. The `tokenizers` library performs all merges and classifies characters as
letters, numbers or whitespace, so the output matches the library's under any Unicode version.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import SparkSession

from tunelake.llm.arrays import to_binary_array, flatten_bytes
from tunelake.llm.documents import broadcast_per_worker

_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
# Contraction suffixes that the byte-level pre-tokenizer keeps attached to an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_MAX_CACHED_LENGTH = 64


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, path: str, cache_entries: int
) -> Callable[[], PretokenEncoder]:
    """Broadcast a tokenizer file and return a getter for the process-local encoder."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    _check_byte_level(json.loads(tokenizer_json))
    return broadcast_per_worker(spark, PretokenEncoder, tokenizer_json, cache_entries)


class PretokenEncoder:
    """Splits batches of valid UTF-8 into pre-tokens and encodes them using a bounded LRU cache."""

    def __init__(self, tokenizer_json: str, cache_entries: int):
        self._tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self._merge = self._tokenizer.model.tokenize
        self.id_type = np.dtype(
            "<u2" if max(self._tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._added = {
            token.content.encode(): token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )
        self._alphabet = _byte_alphabet()
        self._kinds = np.zeros(0x110000, np.uint8)
        self._learn_kinds(np.arange(128))
        self._cached = lru_cache(cache_entries)(self._encode)

    def split(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Pre-tokenize texts. Return the flattened pre-tokens and per-text offsets."""
        data, offsets = flatten_bytes(texts)
        added_spans = self._added_spans(data, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[added_spans] = True
        is_start = _pretoken_starts(data, self._kinds_of(data), is_boundary)
        for start, stop in added_spans:
            is_start[start + 1 : stop] = False
        starts = np.flatnonzero(is_start)
        return to_binary_array(data, starts), np.searchsorted(starts, offsets)

    def encode_pretokens(
        self, pretokens: pa.BinaryArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokens. Return the flattened token ids and per-pre-token offsets."""
        dict_array = pretokens.dictionary_encode()
        encode_cached = self._cached
        encode = self._encode
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        encoded = [
            encode_cached(piece) if len(piece) <= _MAX_CACHED_LENGTH else encode(piece)
            for piece in distinct
        ]
        data, offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(dict_array.indices)
        )
        return data.view(self.id_type), offsets // self.id_type.itemsize

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts. Return the flattened token ids and per-text offsets."""
        pretokens, text_offsets = self.split(texts)
        ids, offsets = self.encode_pretokens(pretokens)
        return ids, offsets[text_offsets]

    def _encode(self, pretoken: bytes) -> bytes:
        if pretoken in self._added:
            ids = [self._added[pretoken]]
        else:
            ids = [
                token.id
                for token in self._merge(
                    codecs.charmap_decode(pretoken, "strict", self._alphabet)[0]
                )
            ]
        return np.array(ids, self.id_type).tobytes()

    def _added_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte spans of added tokens. Each is a single token and splits the surrounding text."""
        spans = []
        if self._added_pattern.search(data):
            for start, stop in zip(offsets, offsets[1:]):
                spans += [
                    match.span()
                    for match in self._added_pattern.finditer(data, start, stop)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _kinds_of(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        char_classes = self._kinds.take(data)
        non_ascii = np.flatnonzero(data >= 0x80)
        codepoints = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._learn_kinds(np.unique(codepoints[self._kinds[codepoints] == _UNSEEN]))
        char_classes[non_ascii] = np.repeat(
            self._kinds[codepoints], 2 + (codepoints >= 0x800) + (codepoints >= 0x10000)
        )
        return char_classes

    def _learn_kinds(self, codepoints: np.ndarray) -> None:
        """Cache each code point's class, inferred from which probe character the pre-tokenizer groups it with."""
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        for codepoint in codepoints.tolist():
            probes = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}.items()
            matching_classes = (
                char_class
                for char_class, probe in probes
                if len(split(probe + chr(codepoint))) == 1
            )
            self._kinds[codepoint] = next(matching_classes, _SPACE)


def _pretoken_starts(
    data: np.ndarray, char_classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token start offsets, plus the end offset. No rule applies across a boundary."""
    is_start = is_boundary.copy()
    is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (data[:-1] != ord(" "))

    # The last character of a whitespace run starts a new pre-token when followed by non-whitespace.
    is_space = char_classes == _SPACE
    last_space = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
    while (is_continuation_byte := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation_byte
    is_start[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start


def _byte_alphabet() -> str:
    """Return the byte-to-Unicode table: visible bytes map to themselves, the rest to code points from U+0100."""
    substitutes = map(chr, range(256, 512))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


def _check_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or config["model"].get("dropout")
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        raise ValueError(
            "only a plain byte-level tokenizer can be encoded pre-token by pre-token"
        )
