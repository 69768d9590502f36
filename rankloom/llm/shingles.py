"""Hashed word shingles of whole texts, computed on byte arrays."""

from __future__ import annotations

import numpy as np

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
#: The same and ASCII punctuation, for texts that may differ in it.
PUNCTUATION = _BLANK | np.isin(np.arange(256), [*range(48), *range(58, 65), *range(91, 97), *range(123, 128)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: An odd number; powers of it weigh a word's bytes and a shingle's words.
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on each other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, kept for the longest text met."""
    if base not in _POWERS or len(_POWERS[base]) < n:
        _POWERS[base] = np.cumprod(np.append(np.uint64(1), np.full(2 * n, base, np.uint64)))
    return _POWERS[base][:n]


def word_hashes(text: bytes, between: np.ndarray = _BLANK) -> np.ndarray:
    """A 64-bit hash of every word of a UTF-8 text, in order, with A-Z in lower case. Words are
    runs of bytes other than those ``between`` words: ASCII white space unless given."""
    raw = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], ~between[raw], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # Differences of running sums give each word's polynomial; the inverse power moves it to place 0.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[_LOWER[raw]] * _powers(_BASE, len(raw)))])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(raw) + 1)[starts])


def byte_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` bytes, by the place where it starts."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * _powers(_BASE, len(raw)))])
    return mix((sums[size:] - sums[:-size]) * _powers(_INVERSE, len(raw) + 1)[:max(len(raw) - size + 1, 0)])


def shingles(text: bytes, size: int) -> np.ndarray:
    """The distinct hashed shingles of ``size`` words, sorted. A text of fewer words is one
    shingle; a text without words has none."""
    words = word_hashes(text)
    return np.unique(in_rows(words, min(size, len(words)))) if len(words) else words


def in_rows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` neighbouring words."""
    out = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(_BASE) + words[i:i + len(out)])
    return out
