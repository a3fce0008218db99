"""Word-shingle sets and MinHash signatures of texts as arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 2 ** 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(1, 2 ** 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others, one to one."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2 ** 64 - 1), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of an odd number and of its inverse modulo 2^64, as far as any text needed them."""
    up = _powers(_BASE, 1 << 16)
    down = _powers(pow(_BASE, -1, 2 ** 64), 1 << 16)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            size = 1 << n.bit_length()
            cls.up, cls.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 2 ** 64), size)
        return cls.up[:n], cls.down


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word of a text, A-Z taken as lower case.

    One running sum over the bytes holds the polynomial hash of every word.
    """
    raw = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
    if not len(raw):
        return np.empty(0, np.uint64)
    space = np.concatenate([[True], _SPACE[raw], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _Powers.upto(len(raw))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * up, dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; of the whole text if it has fewer."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    width = min(size, len(words))
    n = len(words) - width + 1
    sums = np.full(n, width, np.uint64)
    for k in range(width):
        sums += words[k:k + n] * _PLACE[k]
    return np.unique(mix(sums))


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Hashes of (coordinate, smallest permuted shingle); empty for an empty set."""
    if not len(shingles):
        return np.empty(0, np.int64)
    multipliers = mix(np.arange(1, coordinates + 1, dtype=np.uint64) * _M1) | np.uint64(1)
    smallest = np.array([(shingles * m).min() for m in multipliers], np.uint64)
    return mix(smallest ^ multipliers).view(np.int64)
