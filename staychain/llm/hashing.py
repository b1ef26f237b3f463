"""Hashes of the words of a text, computed on whole arrays of bytes.

A word's hash is a polynomial in its bytes modulo 2**64, taken as a difference
of prefix sums, so a text of any length needs a fixed number of array steps.
"""

from __future__ import annotations

import numpy as np

WHITE = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        values[65:91] = values[97:123]
    return values


_EXACT, _LOWERED = _byte_values(False), _byte_values(True)
_IS_WHITE = np.isin(np.arange(256), list(WHITE))
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    if len(_powers[base]) < n:
        table = np.full(1 << max(16, n - 1).bit_length(), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


class Prefixes:
    """Hashes of any slices of a sequence of 64-bit values, from one prefix sum."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(len(values)), out=self.sums[1:])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the slices [start, end); equal slices have equal hashes wherever they stand."""
        return mix((self.sums[ends] - self.sums[starts]) * powers(len(self.sums), _INVERSE)[starts] + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all slices of ``size`` values, in order; as those of ``slices``."""
        n = max(0, len(self.sums) - size)
        return mix((self.sums[size:] - self.sums[:n]) * powers(len(self.sums), _INVERSE)[:n] + np.uint64(size))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that are not ASCII white space."""
    word = np.zeros(len(data) + 2, np.int8)
    word[1:-1] = ~_IS_WHITE[data]
    edges = np.diff(word)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(text: bytes, lower: bool = True) -> np.ndarray:
    """One 64-bit hash for each word of a UTF-8 text; ``lower`` folds A-Z."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_spans(data)
    return Prefixes((_LOWERED if lower else _EXACT)[data]).slices(starts, ends)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; a shorter text is one run."""
    if not len(words):
        return words
    n = max(1, len(words) - width + 1)
    total = np.zeros(n, np.uint64)
    for i in range(min(width, len(words))):
        total = mix(total + words[i : i + n] + np.uint64(i + 1))
    return np.unique(total)
