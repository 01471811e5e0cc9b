"""Hashes of words and byte ranges for many texts at once, in numpy.

A text's running polynomial hash gives the hash of any of its ranges by one
subtraction and one product, so the cost does not depend on how long or how
many the ranges are. All arithmetic is modulo 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_random = np.random.default_rng(20240607)
BYTES = _random.integers(1, 2**63, 256, np.uint64)
#: The same with A-Z hashed like a-z.
FOLDED = BYTES.copy()
FOLDED[65:91] = FOLDED[97:123]
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Everything in ASCII but letters and digits.
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: An odd number that is 5 modulo 8, so that its powers repeat as late as possible.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
#: Bytes that are hashed together, to keep the arrays small.
SLICE = 2**20


def _power(which: int, n: int) -> np.ndarray:
    """The first ``n`` powers of the base (0) or of its inverse (1)."""
    if len(_powers[which]) < n:
        factors = np.full(max(n, 2 * SLICE), (_BASE, _INVERSE)[which], np.uint64)
        factors[0] = 1
        _powers[which] = np.cumprod(factors, dtype=np.uint64)
    return _powers[which][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def running(raw: np.ndarray, table: np.ndarray = BYTES) -> np.ndarray:
    """The running hash: as many numbers as bytes, and one more."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(table[raw] * _power(0, len(raw)), out=sums[1:])
    return sums


def ranges(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges from ``start`` to before ``end``."""
    return mixed((sums[end] - sums[start]) * _power(1, len(sums))[start])


def windows(sums: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all byte ranges of one size, by their start."""
    return mixed((sums[size:] - sums[:-size]) * _power(1, len(sums) - size))


def word_hashes(texts: Sequence[str | None], breaks: np.ndarray = SPACES) -> Iterator[np.ndarray]:
    """For each text, the hashes of its words, with A-Z taken as a-z; null has no words."""
    part: list[bytes] = []
    size = 0
    for text in texts:
        raw = (text or "").encode()
        if part and size + len(raw) > SLICE:
            yield from _words(part, breaks)
            part, size = [], 0
        part.append(raw)
        size += len(raw) + 1
    if part:
        yield from _words(part, breaks)


def _words(part: list[bytes], breaks: np.ndarray) -> Iterator[np.ndarray]:
    raw = np.frombuffer(b"\n" + b"\n".join(part) + b"\n", np.uint8)
    change = np.flatnonzero(np.diff(breaks[raw].view(np.int8))) + 1
    start, end = change[::2], change[1::2]
    found = ranges(running(raw, FOLDED), start, end)
    offsets = np.cumsum([1, *[len(x) + 1 for x in part]])
    at = np.searchsorted(start, offsets)
    for i in range(len(part)):
        yield found[at[i]: at[i + 1]]


def combined(words: np.ndarray, places: Sequence[int]) -> np.ndarray:
    """One hash for each window of words, from the words at the given places of the window."""
    n = len(words) - places[-1]
    total = np.zeros(max(n, 0), np.uint64)
    for k, at in enumerate(places):
        total = total * np.uint64(_BASE) + words[at: at + max(n, 0)] + np.uint64(k)
    return mixed(total)
