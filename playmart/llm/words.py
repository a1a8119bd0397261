"""Words of whole texts as hash arrays, computed for many texts at once.

An Arrow string column is one run of UTF-8 bytes. A word is a maximal run of word bytes inside
one text, and its 64-bit hash comes from prefix sums over the bytes, so the work is a few numpy
passes over the column and no Python code runs per word. Texts are taken in blocks of about
``BLOCK_BYTES``, so memory follows the longest single text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)

#: Bytes of words split at ASCII white space: everything but space and 0x09 to 0x0D.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words made of letters: ASCII letters and every byte of a non-ASCII character.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: ASCII capitals hash like their small letters.
FOLDED = _CODES.copy()
FOLDED[0x41:0x5B] = _CODES[0x61:0x7B]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit word (the finaliser of splitmix64)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, grown to the longest block."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            both = []
            for base in (_BASE, pow(_BASE, -1, 1 << 64)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                both.append(np.cumprod(steps))
            self.up, self.down = both
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


@dataclass
class Words:
    """The words of rows ``lo`` to ``hi`` of a column.

    ``hashes``, ``starts`` and ``ends`` have an entry per word; the positions are bytes within
    ``data``. Row ``lo + i`` owns the words ``first[i]`` to ``first[i + 1]`` and the bytes
    ``offsets[i]`` to ``offsets[i + 1]``.
    """

    lo: int
    hi: int
    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        """The row, counted from ``lo``, of every word."""
        return np.repeat(np.arange(self.hi - self.lo), np.diff(self.first))


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; a null row is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), at


def hash_words(data: np.ndarray, offsets: np.ndarray, lo: int = 0,
               word_bytes: np.ndarray = NOT_SPACE, codes: np.ndarray = FOLDED) -> Words:
    """The words of one block of bytes whose rows start at ``offsets``."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = word_bytes[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < n)]  # a word never runs on into the next text
    opens[edges] = inside[edges + 1]
    closes[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _POWERS.upto(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(codes[data] * up[:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(lo, lo + len(offsets) - 1, data, offsets, hashes, starts, ends,
                 np.searchsorted(starts, offsets))


def word_blocks(column: pa.Array, word_bytes: np.ndarray = NOT_SPACE,
                codes: np.ndarray = FOLDED) -> Iterator[Words]:
    """The words of a string column, block by block; a null text has none."""
    data, at = string_bytes(column)
    lo, n = 0, len(at) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + BLOCK_BYTES, "right")) - 1)
        yield hash_words(data[at[lo]:at[hi]], at[lo:hi + 1] - at[lo], lo, word_bytes, codes)
        lo = hi


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each row's runs begin (one entry more
    than rows). A text with fewer words is one run of all its words; one without words has
    none."""
    counts = np.diff(words.first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(words.first[:-1] - begin[:-1], runs) + np.arange(begin[-1])
    last = np.repeat(words.first[1:], runs)
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        part = padded[at + k]
        part[at + k >= last] = k + 1  # a missing word, told apart from every real one
        total = mix(total + part)
    return total, begin


