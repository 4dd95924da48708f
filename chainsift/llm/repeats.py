"""Removal of repeated passages across and within documents.

Every passage of ``WINDOW`` words that stands earlier in the corpus is
removed where it stands again.  Reference texts are cut into non-overlapping
anchor blocks of half a window, so that any repeated window holds a whole
anchor of its earlier copy.  Every rolling window of anchor size probes the
anchors, and hits are extended to the full repeats: all windows around a hit
are compared by their codes, and each distinct window belongs to its first
place in the corpus.

Documents are dealt into groups by doc_id.  A group sends each code it holds
once, packed into arrays, so that a passage that stands in a third of all
documents costs no more than one entry per group, and the texts themselves
are shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.llm.textcodes import BLOCK_BYTES, TextBlock, Words, find_words, gram_codes, text_blocks

WINDOW = 20
ANCHOR = WINDOW // 2
GROUP_BYTES = 2 * BLOCK_BYTES
MAX_BUCKETS = 16384

_LAST = np.iinfo(np.int64).max
Key = tuple[pa.Scalar, ...]
_PACKED = "bucket int, text_group int, anchors binary, codes binary, owners binary"
_REPLIES = "text_group int, bucket int, codes binary"


def _bucket(codes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each code, from its upper half; codes in order have buckets in order."""
    return ((codes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _planes(values: np.ndarray) -> bytes:
    """Bytes of 64-bit numbers, plane by plane, which compresses well."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def _packed_rows(codes: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Buckets that ascending codes fall into, and their slices."""
    if not len(codes):
        return
    bucket = _bucket(codes, buckets)
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    for first, last in zip(starts, [*starts[1:], len(codes)], strict=True):
        yield int(bucket[first]), slice(first, last)


class _Group:
    """The documents of one group in corpus order, as one block of words."""

    def __init__(self, table: pa.Table) -> None:
        table = table.combine_chunks()
        ids = table["doc_id"].combine_chunks().fill_null(_LAST).to_numpy(zero_copy_only=False)
        order = np.argsort(ids, kind="stable")
        self.table, self.ids = table.take(pa.array(order)), ids[order]
        column = self.table["text"].combine_chunks()
        (self.block,) = text_blocks(column, limit=_LAST >> 1) if len(column) else [TextBlock(slice(0, 0), np.empty(0, np.uint8), np.zeros(1, np.int64))]
        self.words: Words = find_words(self.block)

    def probes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First words and codes of all rolling anchor-sized windows, and
        which of them are anchors."""
        first, codes = gram_codes(self.words, ANCHOR)
        text = np.searchsorted(self.words.bounds, first, "right") - 1
        return first, codes, (first - self.words.bounds[text]) % ANCHOR == 0

    def owners(self, first: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.words.bounds, first, "right") - 1]


def _first_places(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, and the place where each stands first."""
    order = np.argsort(codes, kind="stable")
    ordered = codes[order]
    new = np.append(True, ordered[1:] != ordered[:-1]) if len(codes) else np.empty(0, bool)
    return ordered[new], order[new]


def _send_probes(buckets: int):
    """Each group: its distinct window codes, and which are anchors (32 bits
    of a code; the bucket tells more)."""

    def run(key: Key, table: pa.Table) -> pa.Table:
        _, codes, anchor = _Group(table).probes()
        anchors = np.unique(codes[anchor])
        places = {b: anchors[part] for b, part in _packed_rows(anchors, buckets)}
        rows = []
        for bucket, part in _packed_rows(distinct := np.unique(codes), buckets):
            short = [_short(x).tobytes() for x in (places.get(bucket, distinct[:0]), distinct[part])]
            rows.append((bucket, key[0].as_py(), *short, b""))
        return _table(rows, _PACKED_NAMES)

    return run


_PACKED_NAMES = ["bucket", "text_group", "anchors", "codes", "owners"]
_REPLY_NAMES = ["text_group", "bucket", "codes"]


def _short(codes: np.ndarray) -> np.ndarray:
    """32 bits of a code that say nothing about its bucket."""
    return codes.astype(np.uint32)


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    kinds = [pa.binary() if name in ("anchors", "codes", "owners") else pa.int32() for name in names]
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def _match_anchors(key: Key, table: pa.Table) -> pa.Table:
    """Tell each group which of its codes stand in another group too and are
    an anchor somewhere."""
    codes = [np.frombuffer(x, np.uint32) for x in table["codes"].to_pylist()]
    anchors = np.unique(np.concatenate([np.frombuffer(x, np.uint32) for x in table["anchors"].to_pylist()]))
    ordered = np.sort(np.concatenate(codes))
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    hits = np.intersect1d(anchors, repeated, assume_unique=True)
    found = [np.intersect1d(x, hits) for x in codes]
    groups = table["text_group"].to_pylist()
    rows = [(g, key[0].as_py(), x.tobytes()) for g, x in zip(groups, found, strict=True) if len(x)]
    return _table(rows, _REPLY_NAMES)


def _send_windows(buckets: int):
    """Each group: the distinct full windows around its hits, each with the
    first document that holds it."""

    def run(key: Key, table: pa.Table, replies: pa.Table) -> pa.Table:
        group = _Group(table)
        first, codes, anchor = group.probes()
        known = [
            (np.uint64(b) << np.uint64(32)) | np.frombuffer(x, np.uint32)
            for b, x in zip(replies["bucket"].to_pylist(), replies["codes"].to_pylist(), strict=True)
        ]
        ordered = np.sort(codes)
        here = np.intersect1d(ordered[1:][ordered[1:] == ordered[:-1]], codes[anchor])
        hit = np.isin((_bucket(codes, buckets) << np.uint64(32)) | _short(codes), np.concatenate([*known, np.empty(0, np.uint64)]))
        hit |= np.isin(codes, here)
        hits = np.zeros(len(group.words.codes) + 1, np.int64)
        hits[first[hit] + 1] = 1
        hits = np.cumsum(hits)
        start, windows = gram_codes(group.words, WINDOW)
        near = hits[start + WINDOW - ANCHOR + 1] > hits[start]
        distinct, place = _first_places(windows[near])
        owners = group.owners(start[near][place])
        rows = [
            (bucket, key[0].as_py(), b"", _planes(distinct[part].view(np.int64)), _planes(owners[part]))
            for bucket, part in _packed_rows(distinct, buckets)
        ]
        return _table(rows, _PACKED_NAMES)

    return run


def _find_owners(key: Key, table: pa.Table) -> pa.Table:
    """Tell each group which of its windows stand earlier in another group."""
    codes = [_from_planes(x).view(np.uint64) for x in table["codes"].to_pylist()]
    owners = np.concatenate([_from_planes(x) for x in table["owners"].to_pylist()])
    group = np.repeat(np.array(table["text_group"].to_pylist(), np.int32), [len(x) for x in codes])
    codes = np.concatenate(codes)
    order = np.lexsort((group, owners, codes))
    codes, group = codes[order], group[order]
    later = np.append(False, codes[1:] == codes[:-1])
    codes, group = codes[later], group[later]
    rows = [(int(g), key[0].as_py(), _planes(codes[group == g].view(np.int64))) for g in np.unique(group)]
    return _table(rows, _REPLY_NAMES)


def _cut_repeats(key: Key, table: pa.Table, replies: pa.Table) -> pa.Table:
    """Remove the words under windows that stand earlier, here or elsewhere."""
    group = _Group(table)
    words, block = group.words, group.block
    start, windows = gram_codes(words, WINDOW)
    elsewhere = [_from_planes(x).view(np.uint64) for x in replies["codes"].to_pylist()]
    repeated = np.ones(len(windows), bool)
    repeated[_first_places(windows)[1]] = False
    repeated |= np.isin(windows, np.concatenate([*elsewhere, np.empty(0, np.uint64)]))
    steps = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(steps, start[repeated], 1)
    np.add.at(steps, start[repeated] + WINDOW, -1)
    kept = np.cumsum(steps)[:-1] == 0
    total = np.append(0, np.cumsum(kept))
    bounds, offsets = words.bounds.tolist(), block.offsets.tolist()
    n_kept = np.diff(total[words.bounds])
    texts, raw = [], block.data.tobytes()
    for k, n in enumerate(n_kept.tolist()):
        own = raw[offsets[k] : offsets[k + 1]].split()
        if n < len(own):
            own = [w for w, keep in zip(own, kept[bounds[k] : bounds[k + 1]].tolist(), strict=True) if keep]
        texts.append(b" ".join(own))
    n_words = np.diff(words.bounds)
    columns = [group.table["doc_id"], pa.array(n_words), pa.array(n_words - n_kept), pa.array(texts, pa.binary()).cast(pa.string())]
    return pa.table(columns, names=["doc_id", "n_words", "n_removed", "text"])


def without_repeats(documents: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Remove every word covered by a window of 20 words that also starts
    earlier: in a document with a smaller doc_id, or before in the same one.

    Returns one row per row of ``documents``: ``doc_id``, ``n_words``,
    ``n_removed`` and ``text``, the words that stay, joined by one space.
    Windows are judged on the texts as given, not on what is left of them.  A
    null text has no words.  Rows without a doc_id come after all others, and
    rows with the same doc_id are read one after the other, so of repeated
    rows one keeps its text.  Other columns are ignored.

    ``group_bytes`` is the size of the text groups that tasks hold at once.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // group_bytes + 1
    buckets = min(groups, MAX_BUCKETS)
    grouped = texts.select(F.expr(f"int(pmod(xxhash64(doc_id), {groups}))").alias("text_group"), "doc_id", "text")
    by_group = grouped.groupBy("text_group")
    probes = by_group.applyInArrow(_send_probes(buckets), _PACKED)
    hits = probes.groupBy("bucket").applyInArrow(_match_anchors, _REPLIES)
    windows = by_group.cogroup(hits.groupBy("text_group")).applyInArrow(_send_windows(buckets), _PACKED)
    earlier = windows.groupBy("bucket").applyInArrow(_find_owners, _REPLIES)
    return by_group.cogroup(earlier.groupBy("text_group")).applyInArrow(
        _cut_repeats, "doc_id long, n_words long, n_removed long, text string"
    )
