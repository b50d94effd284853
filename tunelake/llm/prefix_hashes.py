"""Polynomial hashes of all prefixes of a text (Karp and Rabin, 1987).

The hash of any span is computed from two prefix array entries, so spans can be compared in constant
time and the longest common extension found by binary search. Two primes give 62-bit hashes. The
bases are fixed, so these hashes are not collision-resistant against adversarial input.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import cached_property

import numpy as np

_CHUNK_SIZE = 1 << 16


class Modulus:
    """Arithmetic modulo a 31-bit prime. Powers of the base come from two fixed-size lookup tables."""

    def __init__(self, prime: int, base: int):
        self.prime, self._base = prime, base

    def reduce(self, values: np.ndarray) -> np.ndarray:
        # In NumPy, floor division by a constant is several times faster than modulo.
        return values - values // self.prime * self.prime

    def prefix_sums(self, values: np.ndarray) -> np.ndarray:
        """Return an array whose entry i is the sum of values[j] * base ** j for j < i, modulo the prime."""
        low, high = self._powers
        sums = np.zeros(len(values) + 1, np.uint32)
        for start in range(0, len(values), _CHUNK_SIZE):
            chunk = values[start : start + _CHUNK_SIZE]
            chunk = self.reduce(np.cumsum(self.reduce(chunk * low[: len(chunk)])))
            if start:
                chunk = self.reduce(chunk * high[start // _CHUNK_SIZE] + sums[start])
            sums[start + 1 : start + 1 + len(chunk)] = chunk
        return sums

    def span(
        self, sums: np.ndarray, start: np.ndarray | int, stop: np.ndarray | int
    ) -> np.ndarray:
        """Return the position-independent hash of a span, normalized to offset 0."""
        low, high = self._inverse_powers
        difference = np.uint64(self.prime) + sums[stop] - sums[start]
        return (
            difference
            * low[start % _CHUNK_SIZE]
            % self.prime
            * high[start // _CHUNK_SIZE]
            % self.prime
        )

    @cached_property
    def _powers(self) -> tuple[np.ndarray, np.ndarray]:
        return self._table(1), self._table(_CHUNK_SIZE)

    @cached_property
    def _inverse_powers(self) -> tuple[np.ndarray, np.ndarray]:
        return self._table(-1), self._table(-_CHUNK_SIZE)

    def _table(self, exponent: int) -> np.ndarray:
        """Build a lookup table whose entry i is base ** (i * exponent), modulo the prime."""
        table = np.ones(1, np.uint64)
        while len(table) < _CHUNK_SIZE:
            table = np.append(
                table,
                self.reduce(table * pow(self._base, exponent * len(table), self.prime)),
            )
        return table


# The two largest primes below 2 ** 31. The bases are arbitrary, but exceed every code point.
_MODULI = (Modulus(2_147_483_647, 742_938_285), Modulus(2_147_483_629, 1_343_714_438))


class PrefixHashes:
    """Prefix hash arrays for one text. Positions (0-based) and lengths are in code points."""

    def __init__(self, text: str):
        # Add one so that NUL characters contribute to the hash.
        values = np.frombuffer(text.encode("utf-32-le"), "<u4") + 1
        self.length = len(text)
        self._sums = [modulus.prefix_sums(values) for modulus in _MODULI]

    def span(self, start: np.ndarray | int, length: np.ndarray | int) -> np.ndarray:
        """Return the hash of an in-bounds span. Pass arrays to hash multiple spans at once."""
        high, low = (
            modulus.span(sums, start, start + length)
            for modulus, sums in zip(_MODULI, self._sums)
        )
        return high << 32 | low

    def spans_equal(
        self, start: int, other: PrefixHashes, other_start: int, length: int
    ) -> bool:
        """Return whether both spans are in bounds and have the same hash."""
        in_bounds = 0 <= length <= self._room(start, other, other_start)
        return in_bounds and bool(
            self.span(start, length) == other.span(other_start, length)
        )

    def common_extension(
        self, start: int, other: PrefixHashes, other_start: int
    ) -> int:
        """Return the length of the longest common prefix starting at the given positions."""
        lengths = range(1, self._room(start, other, other_start) + 1)
        return bisect_left(
            lengths,
            True,
            key=lambda length: not self.spans_equal(start, other, other_start, length),
        )

    def _room(self, start: int, other: PrefixHashes, other_start: int) -> int:
        return (
            min(self.length - start, other.length - other_start)
            if min(start, other_start) >= 0
            else -1
        )
