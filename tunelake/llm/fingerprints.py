"""Column functions for document fingerprinting and span comparison, based on prefix hashes.

A fingerprint has the format `length:hash:prefixes:suffixes`. `hash` covers the full text. The last two
fields hold prefix and suffix hashes at fixed checkpoint lengths, with four checkpoints per doubling.
A binary search over these hashes estimates the common prefix and suffix lengths of two texts to within
20%, without reading the texts. This suits versions of a page that were truncated, extended or edited
in one place. All functions treat null text as empty.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tunelake.llm.documents import whole_text
from tunelake.llm.prefix_hashes import PrefixHashes

_CHECKPOINT_LENGTHS = np.unique(
    [leading << shift for leading in range(1, 8) for shift in range(29)]
)
_CHECKPOINT_DIGITS = 8
_COMPARISON_SCHEMA = "fingerprint string, others array<struct<fingerprint: string, likeness: double, common_prefix: long>>"


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of the full text. It grows by 64 characters each time the text length doubles."""

    @arrow_udf("string")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _format_fingerprint(PrefixHashes(value))
                for (value,) in _iter_rows(texts)
            ],
            pa.string(),
        )

    return fingerprint_udf(whole_text(text))


def fingerprint_similarity(reference: Column | str, other: Column | str) -> Column:
    """Estimate from two fingerprints the fraction of the longer text covered by the common prefix and suffix.

    Returns 1 only for identical texts, including two empty ones, and null if either fingerprint is null.
    """

    @arrow_udf("double")
    def similarity_udf(references: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if None in row else _compute_similarity(*row)
                for row in _iter_rows(references, others)
            ],
            pa.float64(),
        )

    return similarity_udf(reference, other)


def compare_texts(text: Column | str, *others: Column | str) -> Column:
    """Compare `text` with each of `others`, hashing each text once.

    Returns a struct with the `fingerprint` of `text` and an `others` array holding each other text's
    `fingerprint`, similarity to `text` (`likeness`) and exact `common_prefix` length.
    """
    schema = StructType.fromDDL(_COMPARISON_SCHEMA)

    def compare_row(reference_text: str, *other_texts: str) -> tuple:
        reference = PrefixHashes(reference_text)
        reference_fingerprint = _format_fingerprint(reference)
        results = []
        for other in map(PrefixHashes, other_texts):
            other_fingerprint = _format_fingerprint(other)
            results.append(
                (
                    other_fingerprint,
                    _compute_similarity(reference_fingerprint, other_fingerprint),
                    reference.common_extension(0, other, 0),
                )
            )
        return reference_fingerprint, results

    @arrow_udf(schema)
    def compare_udf(*texts: pa.Array) -> pa.Array:
        return pa.array(
            [compare_row(*row) for row in _iter_rows(*texts)], to_arrow_type(schema)
        )

    return compare_udf(*map(whole_text, (text, *others)))


def spans_equal(text: Column | str, other: Column | str, spans: Column | str) -> Column:
    """Check span equality for each [start in text, start in other, length] entry in `spans`.

    Positions are zero-based code point offsets. Out-of-bounds spans never match, and entries
    containing a null return null.
    """
    return _query_prefix_hashes(PrefixHashes.spans_equal, "boolean", text, other, spans)


def common_extensions(
    text: Column | str, other: Column | str, starts: Column | str
) -> Column:
    """Return the longest common extension, in code points, for each [start in text, start in other] in `starts`.

    An out-of-bounds start returns 0, and a null start returns null.
    """
    return _query_prefix_hashes(
        PrefixHashes.common_extension, "long", text, other, starts
    )


def _query_prefix_hashes(
    method,
    element_type: str,
    text: Column | str,
    other: Column | str,
    queries: Column | str,
) -> Column:
    """Hash both texts once, then evaluate `method` for each query."""
    return_type = StructType.fromDDL(f"array<{element_type}>")

    def evaluate_row(
        left_text: str, right_text: str, row_queries: list | None
    ) -> list | None:
        left_hashes = PrefixHashes(left_text)
        right_hashes = PrefixHashes(right_text)
        return row_queries and [
            (
                method(left_hashes, query[0], right_hashes, *query[1:])
                if query and None not in query
                else None
            )
            for query in row_queries
        ]

    @arrow_udf(return_type)
    def query_udf(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [evaluate_row(*row) for row in _iter_rows(*columns)],
            to_arrow_type(return_type),
        )

    return query_udf(whole_text(text), whole_text(other), queries)


def _format_fingerprint(hashes: PrefixHashes) -> str:
    checkpoints = _CHECKPOINT_LENGTHS[
        : np.searchsorted(_CHECKPOINT_LENGTHS, hashes.length, "right")
    ]
    prefixes, suffixes = (
        hashes.span(starts, checkpoints).astype(">u4").tobytes().hex()
        for starts in (0, hashes.length - checkpoints)
    )
    return f"{hashes.length}:{hashes.span(0, hashes.length):016x}:{prefixes}:{suffixes}"


def _compute_similarity(reference: str, other: str) -> float:
    if reference == other:
        return 1.0
    (length, _, *hashes), (other_length, _, *other_hashes) = reference.split(
        ":"
    ), other.split(":")
    min_length, max_length = sorted([int(length), int(other_length)])
    return (
        min(sum(map(_longest_matching_checkpoint, hashes, other_hashes)), min_length)
        / max_length
    )


def _longest_matching_checkpoint(ladder: str, other: str) -> int:
    offsets = range(0, min(len(ladder), len(other)), _CHECKPOINT_DIGITS)
    match_count = bisect_left(
        offsets,
        True,
        key=lambda i: ladder[i : i + _CHECKPOINT_DIGITS]
        != other[i : i + _CHECKPOINT_DIGITS],
    )
    return match_count and int(_CHECKPOINT_LENGTHS[match_count - 1])


def _iter_rows(*columns: pa.Array) -> Iterator[list]:
    """Lazily convert Arrow columns to Python rows to avoid holding a second copy of the batch in memory."""
    return ([value.as_py() for value in row] for row in zip(*columns))
