"""Words of Arrow text columns and their 64-bit codes, computed in bulk.

A word is a run of bytes other than the ASCII white space characters (space
and 0x09-0x0D).  Its code is a random-looking 64-bit number that depends on
its bytes alone, so equal words have equal codes in every task and session.
Codes of word runs (n-grams) are derived from the codes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
_SEGMENT = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15 | 3


def mix(codes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit codes so that every bit depends on all others."""
    x = codes + np.uint64((seed * 0x632BE59BD9B4E019 + 0x1234567) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = mix(np.arange(256, dtype=np.uint64), 1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base & (2**64 - 1), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_MULTIPLIER, _SEGMENT + 1)
_INVERSES = _powers(pow(_MULTIPLIER, -1, 2**64), _SEGMENT + 1)


class TextBlock(NamedTuple):
    """Consecutive texts of a column: ``rows`` is their slice of the column,
    text i is ``data[offsets[i]:offsets[i + 1]]`` (UTF-8 bytes)."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a block: byte ranges, codes, and ``bounds``: the words of
    text i are those from ``bounds[i]`` up to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    def texts(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a text column into blocks of whole texts of about ``limit`` bytes
    (a longer text is a block of its own).  A null counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield TextBlock(slice(first, last), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def span_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Codes of byte ranges of a text, given in order; each depends only on
    the bytes in its range, without the case of A-Z if it is folded."""
    codes = np.empty(len(starts), np.uint64)
    table = _FOLDED_CODES if fold_case else _BYTE_CODES
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + _SEGMENT, "right")))
        piece = table[data[origin : ends[last - 1]]]
        powers = _POWERS[: len(piece)] if len(piece) <= _SEGMENT else _powers(_MULTIPLIER, len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * powers, out=sums[1:])
        begin, end = starts[first:last] - origin, ends[first:last] - origin
        codes[first:last] = (sums[end] - sums[begin]) * _INVERSES[begin]
        first = last
    return mix(codes)


def find_words(block: TextBlock, fold_case: bool = False) -> Words:
    """All words of the block; with ``fold_case`` the codes ignore the case
    of A-Z."""
    data, offsets = block.data, block.offsets
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = ~space[1:-1]
    starts = np.flatnonzero(inside & (space[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside & (space[2:] | edge[1:])) + 1
    return Words(starts, ends, span_codes(data, starts, ends, fold_case), np.searchsorted(starts, offsets))


def gram_codes(words: Words, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """First words and codes of all runs of ``size`` words inside one text."""
    count = len(words.codes) - size + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    factor = np.uint64(_MULTIPLIER + 8 * seed)
    codes = words.codes[:count].copy()
    for k in range(1, size):
        codes *= factor
        codes += words.codes[k : k + count]
    crossing = (words.bounds[1:-1, None] - np.arange(1, size)).ravel()
    whole = np.ones(count, bool)
    whole[crossing[(crossing >= 0) & (crossing < count)]] = False
    first = np.flatnonzero(whole)
    return first, mix(codes[first], seed)
