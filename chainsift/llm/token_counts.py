"""Exact token counts of whole texts, without shuffling pre-tokens.

A first pass finds the pre-token units that are most frequent over all texts
and broadcasts a table of bounded size with their token counts.  The second
pass looks up each text's units there; units that are missing are encoded by
the tokenizer and remembered by the worker.  The table only saves work: any
table gives the same counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.llm.textcodes import text_blocks
from chainsift.llm.tokens import UnitCache, cut_units, worker_cache

#: Units in the broadcast table (16 bytes each), and those a task may propose.
TABLE_UNITS = 100_000
TASK_UNITS = 20_000

Batches = Iterator[pa.RecordBatch]


def _frequent_units(batches: Batches) -> Batches:
    """The units that are frequent in a block, summed over the task."""
    codes, counts, texts = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, object)
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            units = cut_units(block, with_spaces=True, fold_case=False)
            own, first, n = np.unique(units.codes, return_index=True, return_counts=True)
            top = np.argsort(-n, kind="stable")[:TASK_UNITS]
            raw = block.data.tobytes()
            spans = zip(units.starts[first[top]].tolist(), units.ends[first[top]].tolist(), strict=True)
            words = np.array([raw[a:b].decode() for a, b in spans], object)
            codes, first, back = np.unique(np.concatenate([codes, own[top]]), return_index=True, return_inverse=True)
            counts = np.bincount(back, np.concatenate([counts, n[top]]), len(codes)).astype(np.int64)
            texts = np.concatenate([texts, words])[first]
            if len(codes) > TASK_UNITS:
                keep = np.sort(np.argsort(-counts, kind="stable")[:TASK_UNITS])
                codes, counts, texts = codes[keep], counts[keep], texts[keep]
    columns = [pa.array(codes.view(np.int64)), pa.array(texts, pa.string()), pa.array(counts)]
    yield pa.RecordBatch.from_arrays(columns, ["code", "unit", "n"])


def _count_tokens(tokenizer, table) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        cache = worker_cache(tokenizer.value, *table.value)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                units = cut_units(block, with_spaces=True, fold_case=False)
                found = cache.look_up(block, units)
                total = np.append(0, np.cumsum(cache.lengths[found]))
                counts = np.diff(total[units.bounds])
                columns = [batch.column(0)[block.rows], pa.array(np.diff(block.offsets)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    return run


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Tokens of each whole text, as the tokenizer counts them without
    special tokens of its own.

    ``tokenizer`` is the text of a byte-level BPE tokenizer file.  Returns
    one row per row of ``documents``: ``doc_id``, ``n_bytes`` (UTF-8) and
    ``n_tokens``.  A null text counts as an empty one.  Other columns are
    ignored.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    frequent = (
        texts.select("text")
        .mapInArrow(_frequent_units, "code long, unit string, n long")
        .groupBy("code")
        .agg(F.min("unit").alias("unit"), F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "code")
        .limit(TABLE_UNITS)
        .collect()
    )
    cache = UnitCache(tokenizer)
    codes = np.array([row["code"] for row in frequent], np.int64).view(np.uint64)
    encoded = cache.tokenizer.encode_batch_fast([row["unit"] for row in frequent], add_special_tokens=False)
    order = np.argsort(codes)
    table = codes[order].tobytes(), np.array([len(e.ids) for e in encoded], np.int64)[order].tobytes()
    return texts.mapInArrow(
        _count_tokens(context.broadcast(tokenizer), context.broadcast(table)), "doc_id long, n_bytes long, n_tokens long"
    )
