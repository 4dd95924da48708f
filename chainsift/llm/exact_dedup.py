"""Exact deduplication by content-defined chunk recipes.

Texts are cut into chunks where a rolling hash of the last 16 bytes says so,
so equal passages give equal chunks wherever they stand.  Each distinct chunk
(matched by SHA-256) gets an identifier: the place of its first occurrence.
A text is then the ordered list of its chunks' identifiers, its recipe, and
equal texts are those with equal recipes.  Only digests, identifiers and
recipes are shuffled; the texts never leave the task that reads them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.llm.textcodes import mix, text_blocks

MIN_CHUNK, MEAN_CHUNK, MAX_CHUNK = 512, 2048, 16384
_GEAR = (mix(np.arange(256, dtype=np.uint64), 2) >> np.uint64(32)).astype(np.uint32)
_CHUNK_SCHEMA = "doc_id long, text_sha256 string, chunks array<binary>"


def cut_places(data: np.ndarray) -> np.ndarray:
    """Places where the hash of the 16 bytes before them asks for a cut."""
    rolling = _GEAR[data]
    for reach in (1, 2, 4, 8):
        rolling[reach:] = rolling[reach:] + (rolling[:-reach] << np.uint32(reach))
    mask = np.uint32((MEAN_CHUNK - 1) << 4)
    return np.flatnonzero((rolling & mask) == mask) + 1


def chunk_ends(places: list[int], start: int, end: int) -> list[int]:
    """Ends of the chunks of one text: the first cut place after the minimum
    size, or the maximum size where there is none."""
    out = []
    while end - start > MIN_CHUNK:
        k = bisect_left(places, start + MIN_CHUNK)
        start = min(places[k] if k < len(places) else end, start + MAX_CHUNK, end)
        out.append(start)
    if not out or out[-1] != end:
        out.append(end)
    return out


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            raw = memoryview(block.data)
            places = cut_places(block.data).tolist()
            whole, chunks = [], []
            for start, end in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist(), strict=True):
                whole.append(sha256(raw[start:end]).hexdigest())
                begins = [start, *(ends := chunk_ends(places, start, end))]
                chunks.append([sha256(raw[a:b]).digest() for a, b in zip(begins, ends, strict=False)])
            columns = [batch.column(0)[block.rows], pa.array(whole), pa.array(chunks, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_sha256", "chunks"])


def equal_texts(documents: DataFrame) -> DataFrame:
    """Group the documents with equal texts.

    Returns one row per document: ``doc_id``, ``text_sha256``, ``keep_id``
    (the largest doc_id of its group), ``group_size`` and ``kept``.  A null
    text counts as an empty one; all empty texts are equal.  Rows equal in
    doc_id and text are one document, returned once and counted once.
    Without a doc_id a text is grouped as well, and stays only when no row of
    its group has one.  Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chunks = texts.mapInArrow(_chunk_batches, _CHUNK_SCHEMA).select(
        "doc_id", "text_sha256", F.posexplode("chunks").alias("place", "chunk")
    )
    identifiers = chunks.groupBy("chunk").agg(F.min(F.struct("doc_id", "place")).alias("identifier"))
    recipes = (
        chunks.join(identifiers, "chunk")
        .groupBy("doc_id", "text_sha256")
        .agg(F.array_sort(F.collect_set(F.struct("place", "identifier"))).getField("identifier").alias("recipe"))
    )
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "text_sha256", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )
