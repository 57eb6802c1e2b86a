"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
STEP = 0xD6E8FEB86659FD93
WORD_BREAK = np.zeros(256, dtype=bool)
WORD_BREAK[[9, 10, 11, 12, 13, 32]] = True

_powers = np.ones(1, dtype=np.uint64)
_inverse = np.ones(1, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below `length`, kept between texts."""
    global _powers, _inverse
    if len(_powers) < length:
        size = max(1 << 16, 1 << (length - 1).bit_length())
        with np.errstate(over="ignore"):
            _powers = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, BASE, dtype=np.uint64)])
            _inverse = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, pow(BASE, -1, 1 << 64), dtype=np.uint64)])
    return _powers, _inverse


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of a UTF-8 text, A-Z in lower case. Words are runs of
    anything but blanks and the control characters 9 to 13."""
    data = np.frombuffer(text.lower(), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(np.r_[True, WORD_BREAK[data], True]))
    start, end = edges[::2], edges[1::2]
    powers, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def shingle_set(text: bytes | None, words: int = 5) -> np.ndarray:
    """The distinct runs of `words` words, hashed and sorted. A shorter text is
    one shingle; a text without words, or null, has none."""
    hashes = word_hashes(text) if text else np.zeros(0, dtype=np.uint64)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    runs = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        runs = runs * np.uint64(STEP) + hashes[i : len(hashes) - width + 1 + i]
    return np.unique(mix(runs))
