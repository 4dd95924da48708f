"""Exact token ids of whole texts at the cost of their distinct words.

A subword tokenizer never merges across the borders of its pre-tokens, so a
text can be cut at such borders into units (a word with the white space
before it, and the punctuation after it), and each distinct unit needs to be
encoded only once per worker.  Results equal those of the library on the
whole text.
"""

from __future__ import annotations

import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from tokenizers import Tokenizer

from chainsift.llm.textcodes import TextBlock, find_words, span_codes

#: Units a worker remembers; beyond that it starts anew.
CACHE_UNITS = 2_000_000

_IS_TAIL = np.zeros(256, bool)
_IS_TAIL[list(b".,;:!?$&*%#|")] = True
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


class Units(NamedTuple):
    """Byte ranges and codes of units; those of text i are the units from
    ``bounds[i]`` up to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


def _ends_in_wide_space(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which ranges end in white space beyond ASCII, which may join what follows."""
    last, second, third = (data[np.maximum(ends - k, 0)] for k in (1, 2, 3))
    general = (third == 0xE2) & (second == 0x80) & ((last <= 0x8A) | np.isin(last, (0xA8, 0xA9, 0xAF)))
    single = np.isin(third.astype(np.int32) << 16 | second.astype(np.int32) << 8 | last, (0xE1_9A_80, 0xE2_81_9F, 0xE3_80_80))
    return general | single | ((second == 0xC2) & np.isin(last, (0x85, 0xA0))) | ((last >= 0x1C) & (last <= 0x1F))


def cut_units(block: TextBlock, with_spaces: bool, fold_case: bool) -> Units:
    """Cut each text of a block into units.

    ``with_spaces`` keeps the white space before a word in its unit, for
    tokenizers that encode it; ``fold_case`` gives units that differ only in
    the case of A-Z the same code, for tokenizers that ignore it.
    """
    data, offsets = block.data, block.offsets
    words = find_words(block)
    starts, ends = words.starts, words.ends
    place = np.where(_IS_TAIL[data], -1, np.arange(len(data)))
    stems = np.maximum(np.maximum.accumulate(place)[ends - 1] + 1, starts) if len(data) else ends
    tailed = (stems < ends) & (stems > starts)
    tailed[tailed] = _IS_LETTER[data[stems[tailed] - 1]]
    stops = [ends, stems[tailed]]
    if with_spaces:
        joined = _ends_in_wide_space(data, ends)
        stops = [ends[~joined], stems[tailed], offsets[1:][np.diff(offsets) > 0]]
        stops = np.unique(np.concatenate(stops))
        begins = np.append(0, stops[:-1]) if len(stops) else stops
    else:
        stops = np.sort(np.concatenate(stops))
        begins = np.sort(np.concatenate([starts, stems[tailed]]))
    codes = span_codes(data, begins, stops, fold_case)
    if fold_case:  # the special strings of a tokenizer, such as <|endoftext|>, are not folded
        special = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
        own = np.unique(np.searchsorted(stops, special, "right"))
        codes[own] = ~span_codes(data, begins[own], stops[own])
    return Units(begins, stops, codes, np.searchsorted(begins, offsets))


class UnitCache:
    """Token ids of units by code, encoding each distinct one once."""

    def __init__(self, tokenizer: str, codes: bytes = b"", lengths: bytes = b"") -> None:
        """``tokenizer`` is the text of a tokenizer file.  Units may be known
        beforehand by code (in order) and length; their ids are then unknown."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks are the unit of parallel work
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known = np.frombuffer(codes, np.uint64), np.frombuffer(lengths, np.int64)
        self._forget()

    def _forget(self) -> None:
        self.codes, self.lengths = self.known
        self.places = np.zeros(len(self.codes), np.int64)
        self.ids = np.empty(0, np.uint32)

    def look_up(self, block: TextBlock, units: Units) -> np.ndarray:
        """Index of each unit in ``lengths`` and ``places``."""
        distinct, first, back = np.unique(units.codes, return_index=True, return_inverse=True)
        if len(self.codes) > CACHE_UNITS:
            self._forget()
        at = np.searchsorted(self.codes, distinct)
        missing = np.ones(len(distinct), bool)
        inside = at < len(self.codes)
        missing[inside] = self.codes[at[inside]] != distinct[inside]
        if missing.any():
            raw = block.data.tobytes()
            new = first[missing]
            texts = [raw[a:b].decode() for a, b in zip(units.starts[new].tolist(), units.ends[new].tolist(), strict=True)]
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
            places = len(self.ids) + np.cumsum(lengths) - lengths
            self.ids = np.concatenate([self.ids, np.fromiter((i for e in encoded for i in e), np.uint32, int(lengths.sum()))])
            spots = at[missing]
            self.codes = np.insert(self.codes, spots, distinct[missing])
            self.lengths = np.insert(self.lengths, spots, lengths)
            self.places = np.insert(self.places, spots, places)
            at = np.searchsorted(self.codes, distinct)
        return at[back]


def token_ids(cache: UnitCache, block: TextBlock, units: Units, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts of a block, each followed by ``end_id``, and
    the offsets of the texts among them."""
    found = cache.look_up(block, units)
    lengths, places = cache.lengths[found], cache.places[found]
    total = np.append(0, np.cumsum(lengths))
    within = np.arange(total[-1]) - np.repeat(total[:-1], lengths)
    ids = cache.ids[np.repeat(places, lengths) + within]
    ends = total[units.bounds[1:]]
    return np.insert(ids, ends, np.uint32(end_id)), np.append(0, ends + np.arange(1, len(ends) + 1))


@lru_cache(maxsize=1)
def worker_cache(tokenizer: str, codes: bytes = b"", lengths: bytes = b"") -> UnitCache:
    """The cache that a worker process keeps from task to task."""
    return UnitCache(tokenizer, codes, lengths)
