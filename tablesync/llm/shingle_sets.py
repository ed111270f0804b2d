"""Word shingles of documents as sets of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

from tablesync.llm.text_blocks import Block, word_bytes

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
FACTOR = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a factor modulo 2**64, and of its inverse."""
    rows = np.ones((2, size), np.uint64)
    rows[0, 1:], rows[1, 1:] = FACTOR, pow(FACTOR, -1, 1 << 64)
    return tuple(np.cumprod(rows, axis=1))


def word_hashes(data: np.ndarray, starts: np.ndarray, step: int = 1 << 17) -> np.ndarray:
    """A hash for each word of ``data``, which has no gaps; ``step`` bytes are worked on at a time."""
    found, first = np.zeros(len(starts), np.uint64), 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + step)))
        part = data[starts[first]:starts[last] if last < len(starts) else len(data)]
        powers, inverses = _powers(1 << max(18, (len(part) - 1).bit_length()))
        at = starts[first:last] - starts[first]
        found[first:last] = np.add.reduceat((part + np.uint64(1)) * powers[:len(part)], at) * inverses[at]
        first = last
    return mix(found)


def shingle_sets(block: Block, size: int = 5) -> Iterator[np.ndarray]:
    """For each document its distinct shingles of ``size`` words in ascending order, A-Z in lower case.

    A document with fewer words has one shingle of them all, one without words has none.
    """
    data, starts, ends = word_bytes(block)
    word = word_hashes(LOWER[data], starts)

    def joined(n: int) -> np.ndarray:
        code = np.full(max(0, len(word) - n + 1), n, np.uint64)
        for k in range(n):
            code = code * np.uint64(FACTOR) + word[k:k + len(code)]
        return mix(code)

    whole = joined(size)
    short = {n: joined(n) for n in range(1, size)} if (np.diff(ends) < size).any() else {}
    for a, b in zip(ends.tolist(), ends[1:].tolist()):
        if b - a >= size:
            found = np.sort(whole[a:b - size + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        else:
            yield short[b - a][a:a + 1] if b > a else whole[:0]
