"""Packing of tokenized documents into sequences of bounded length.

Lengths are packed by a grouping genetic algorithm, whose genes are whole
sequences: a child takes over the well-filled sequences of one parent, the
other parent's sequences that hold any of the same documents are dissolved,
and the documents they leave over go where they fit best.

Pieces are dealt at random into blocks of a few thousand.  Each block is
evolved on several islands, which are rows of their own and so run as
separate tasks; after each epoch an island's elite moves on to the next one.
A plan is an array of small numbers: texts and ids are not moved for it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.llm.textcodes import text_blocks
from chainsift.llm.tokens import cut_units, token_ids, worker_cache
from chainsift.session import cut_lineage

CAPACITY = 4096
END_ID = 1
BLOCK_PIECES = 4096
ISLANDS, EPOCHS, GENERATIONS, POPULATION, ELITES = 2, 2, 4, 4, 2
#: Sequences filled less than this are packed anew.
LOOSE = 0.95
#: Share of a parent's sequences that a child takes over.
INJECTED = 0.2

Batches = Iterator[pa.RecordBatch]
Key = tuple[pa.Scalar, ...]
_PLANS = "block long, island int, lengths binary, plans array<binary>"


def _tokenize(tokenizer, capacity: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        cache = worker_cache(tokenizer.value)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                ids, offsets = token_ids(cache, block, cut_units(block, with_spaces=False, fold_case=True), END_ID)
                pieces = -(-np.diff(offsets) // capacity)
                text = np.repeat(np.arange(len(pieces)), pieces)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                starts = piece * capacity
                ends = np.append(offsets[text] + starts, offsets[-1]) * 4
                content = pa.Array.from_buffers(pa.binary(), len(text), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                lengths = np.diff(ends) // 4
                columns = [batch.column(0)[block.rows].take(pa.array(text)), *map(pa.array, (piece.astype(np.int32), starts, lengths)), content]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return run


def tokenize(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of each whole text and the end id, cut into pieces of
    ``capacity`` tokens where they are longer.

    ``tokenizer`` is the text of a tokenizer file that drops white space and
    case.  Returns one row per piece: ``doc_id``, ``piece`` (from 0),
    ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit numbers).
    A null text counts as an empty one and gives a piece with the end id alone.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    return texts.mapInArrow(_tokenize(shared, capacity), "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, order: np.ndarray, plan: np.ndarray, capacity: int) -> None:
    """Put the pieces of ``order`` into the sequences of ``plan`` (-1: none
    yet), each where the least room is left, and open new ones as needed."""
    used = np.flatnonzero(plan >= 0)
    loads = np.bincount(plan[used], lengths[used]).astype(np.int64) if len(used) else np.empty(0, np.int64)
    rooms = sorted((capacity - load, k) for k, load in enumerate(loads.tolist()) if load < capacity)
    opened = len(loads)
    for k, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        at = bisect_left(rooms, (length, -1))
        if at < len(rooms):
            room, sequence = rooms.pop(at)
        else:
            room, sequence = capacity, opened
            opened += 1
        plan[k] = sequence
        if room > length:
            insort(rooms, (room - length, sequence))


def fitness(lengths: np.ndarray, plan: np.ndarray, capacity: int) -> float:
    """Mean squared fill: rewards few and full sequences."""
    fill = np.bincount(plan, lengths) / capacity
    return float(np.mean(fill * fill))


def crossover(lengths: np.ndarray, mother: np.ndarray, father: np.ndarray, capacity: int, random: np.random.Generator) -> np.ndarray:
    """A child with some of the father's fullest sequences, the mother's
    sequences that share no piece with them, and the rest put where it fits."""
    fill = np.bincount(father, lengths)
    full = np.flatnonzero(fill >= np.quantile(fill, 0.5))
    injected = np.zeros(len(fill), bool)
    injected[random.choice(full, max(1, int(len(fill) * INJECTED)), replace=len(full) < len(fill) * INJECTED)] = True
    taken = injected[father]
    dissolved = np.zeros(mother.max() + 1, bool)
    dissolved[mother[taken]] = True
    child = np.where(taken, father + len(dissolved), np.where(dissolved[mother], -1, mother))
    kept = child >= 0
    child[kept] = np.unique(child[kept], return_inverse=True)[1]
    rest = np.flatnonzero(~kept)
    best_fit(lengths, rest[np.argsort(-lengths[rest], kind="stable")], child, capacity)
    return child


def _evolve(capacity: int, epoch: int) -> Callable[[Batches], Batches]:
    """One epoch of each island; its elite comes first in ``plans``."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                lengths = np.frombuffer(row["lengths"], np.int32).astype(np.int64)
                random = np.random.default_rng([row["block"], row["island"], epoch])
                plans = [np.frombuffer(x, np.int32).astype(np.int64) for x in row["plans"]]
                while len(plans) < POPULATION:
                    jitter = random.normal(0, 0.02 * capacity * len(plans), len(lengths))
                    plans.append(np.full(len(lengths), -1))
                    best_fit(lengths, np.argsort(jitter - lengths, kind="stable"), plans[-1], capacity)
                ranked = sorted(((fitness(lengths, p, capacity), k, p) for k, p in enumerate(plans)), reverse=True)
                least = -(-int(lengths.sum()) // capacity)
                for step in range(GENERATIONS):
                    if ranked[0][2].max() + 1 <= least:
                        break
                    for child in range(POPULATION):
                        a, b = random.choice(len(ranked), 2, replace=False)
                        plan = crossover(lengths, ranked[a][2], ranked[b][2], capacity, random)
                        ranked.append((fitness(lengths, plan, capacity), POPULATION * (step + 1) + child, plan))
                    ranked = sorted(ranked, reverse=True)[:POPULATION]
                rows.append(row | {"plans": [p.astype(np.int32).tobytes() for _, _, p in ranked]})
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    return run


def _in_order(table: pa.Table) -> pa.Table:
    return table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])


def _block_lengths(key: Key, table: pa.Table) -> pa.Table:
    lengths = _in_order(table)["length"].to_numpy().astype(np.int32)
    return pa.table({"block": [key[0]], "lengths": [lengths.tobytes()]}, schema=pa.schema([("block", pa.int64()), ("lengths", pa.binary())]))


def _place(key: Key, table: pa.Table, plans: pa.Table) -> pa.Table:
    """Give each piece its sequence and its offset there."""
    table = _in_order(table)
    lengths = table["length"].to_numpy()
    plan = np.frombuffer(plans["plan"][0].as_py(), np.int32)
    order = np.argsort(plan, kind="stable")
    ends = np.cumsum(lengths[order])
    first = np.searchsorted(plan[order], plan[order])
    offsets = np.empty(len(plan), np.int64)
    offsets[order] = ends - lengths[order] - (ends - lengths[order])[first]
    sequences = (key[0].as_py() << 32) + plan.astype(np.int64)
    return table.append_column("sequence_id", pa.array(sequences)).append_column("offset", pa.array(offsets)).drop_columns("block")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack pieces into as few sequences of at most ``capacity`` as it can.

    ``pieces`` has the columns ``doc_id``, ``piece`` and ``length`` (1 to
    ``capacity``) and any others, which are kept.  Adds ``sequence_id`` and
    ``offset``, the place of the piece in its sequence; sequences have no gaps.
    Repeated rows are packed as often as they occur.

    Every block ends with a sequence or two that are not full.  These are
    dissolved and packed anew, together for all blocks.
    """
    packed = cut_lineage(_pack_blocks(cut_lineage(pieces), capacity, 0))
    loads = packed.groupBy("sequence_id").agg(F.sum("length").alias("load"))
    loose = loads.where(F.col("load") < LOOSE * capacity).select("sequence_id")
    again = cut_lineage(packed.join(loose, "sequence_id", "left_semi").select(pieces.columns))
    return packed.join(loose, "sequence_id", "left_anti").select(packed.columns).union(_pack_blocks(again, capacity, 1))


def _pack_blocks(pieces: DataFrame, capacity: int, level: int) -> DataFrame:
    spark = pieces.sparkSession
    blocks = pieces.count() // BLOCK_PIECES + 1
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    by_block = dealt.groupBy("block")
    lengths = by_block.applyInArrow(_block_lengths, "block long, lengths binary")
    islands = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island")
    state = lengths.select("block", islands, "lengths", F.expr("cast(array() as array<binary>)").alias("plans"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for epoch in range(EPOCHS):
        state = cut_lineage(state.repartition(tasks, "block", "island").mapInArrow(_evolve(capacity, epoch), _PLANS))
        arrived = state.select(
            "block", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.slice("plans", 1, ELITES).alias("elite")
        )
        home = state.select("block", "island", "lengths", F.expr(f"slice(plans, 1, {POPULATION - ELITES})").alias("own"))
        moved = home.join(arrived, ["block", "island"])
        last, state = state, moved.select("block", "island", "lengths", F.concat("own", "elite").alias("plans"))
    plan = F.col("plans")[0]
    sequences = _sequences_of(last.select("block", plan.alias("plan")))
    best = sequences.groupBy("block").agg(F.min_by("plan", "sequences").alias("plan"))
    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    placed = by_block.cogroup(best.groupBy("block")).applyInArrow(_place, f"{kind}, sequence_id long, offset long")
    return placed.withColumn("sequence_id", F.col("sequence_id") * 2 + level)


def _count_sequences(batches: Batches) -> Batches:
    for batch in batches:
        counts = [int(np.frombuffer(x.as_buffer(), np.int32).max()) + 1 for x in batch.column("plan")]
        yield batch.append_column("sequences", pa.array(counts, pa.int64()))


def _sequences_of(plans: DataFrame) -> DataFrame:
    return plans.mapInArrow(_count_sequences, "block long, plan binary, sequences long")
