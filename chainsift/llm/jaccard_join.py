"""Exact Jaccard self-join of documents on word shingles, by PartEnum signatures.

Two sets whose Jaccard similarity is at least the threshold differ in at most
d elements, and d follows from their sizes.  For each band of sizes the
domain of shingle codes is cut into as many parts as the band's largest set
has elements.  A differing element spoils one part at most, so similar sets
agree on all but d of the parts they fill.  A signature stands for a subset
of parts, here a single part with all that the set has in it.  Of the
enumerated signatures a set needs only its d + 1 rarest (by one order for all
sets) to share one with every similar set, which keeps passages that many
documents share out of the signatures of all but their near copies.

Documents with equal sets are one candidate.  Candidates that share a
signature (a party) are compared: first each with one pivot of its parties,
then, where a party still spans several components, with its most central
member, and at last across components: in a small party each with each, in a
larger one with those that share one of their rarest shingles.  So no link that
could join two components is missed, and a large family of near copies costs a
few comparisons per member.

Many candidates share a passage and little else.  So a comparison starts with
sketches: bit k of a set's sketch tells whether an odd number of its elements
fall in cell k.  Two sketches differ in no more bits than their sets differ in
elements, so pairs that differ in more bits than similar sets can are left out
without a loss.  Only the sets of the others are moved and compared whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsift.llm.components import smallest_reachable, with_links
from chainsift.llm.textcodes import TextBlock, find_words, gram_codes, mix, text_blocks
from chainsift.session import cut_lineage

SHINGLE_WORDS = 5
PERCENT = 80
#: Sets up to this size use each element as a part of its own.
SINGLE_PARTS = 64
#: Documents to compare up to which their ids are broadcast (8 bytes each).
BROADCAST_IDS = 2_000_000
#: Members of a party up to which the sketches of all of them are compared.
SMALL_PARTY = 16
#: Bytes of text whose sets are computed at a time; they take many times as
#: much memory.
SET_BYTES = 1 << 20
#: Cells of the table of shingle frequencies, in slices that are summed apart.
CELL_BITS, SLICE_BITS = 20, 16

Batches = Iterator[pa.RecordBatch]


class Sets(NamedTuple):
    """Distinct shingle codes of a block's texts, in order within each text."""

    texts: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray


def shingle_sets(block: TextBlock) -> Sets:
    words = find_words(block, fold_case=True)
    counts = np.diff(words.bounds)
    first, codes = gram_codes(words, SHINGLE_WORDS)
    texts = np.searchsorted(words.bounds, first, "right") - 1
    few = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    whole = counts[few].astype(np.uint64)
    for k in range(SHINGLE_WORDS - 1):
        inside = counts[few] > k
        whole[inside] = mix(whole[inside] + words.codes[words.bounds[few[inside]] + k], 3)
    texts, codes = np.concatenate([texts, few]), np.concatenate([codes, whole])
    order = np.lexsort((codes, texts))
    texts, codes = texts[order], codes[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (texts[1:] != texts[:-1])
    texts, codes = texts[new], codes[new]
    return Sets(texts, codes, np.bincount(texts, minlength=len(counts)))


def _sums(sets: Sets, seed: int) -> np.ndarray:
    """One number per text that depends on its whole set."""
    total = np.append(np.uint64(0), np.cumsum(mix(sets.codes, seed)))
    ends = np.cumsum(sets.sizes)
    return mix(total[ends] - total[ends - sets.sizes] + sets.sizes.astype(np.uint64), seed)


def _largest_partner(sizes: np.ndarray, percent: int) -> np.ndarray:
    return sizes * 100 // percent


def _differences(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Most elements in which a set can differ from a similar one."""
    return (sizes + _largest_partner(sizes, percent)) * (100 - percent) // (100 + percent)


def _band(sizes: np.ndarray) -> np.ndarray:
    """Largest size of the band of each size: the next power of two."""
    return 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)


def _band_signatures(sets: Sets, chosen: np.ndarray, band: np.ndarray, single: np.ndarray, rarity: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts and values of the signatures of the chosen texts in their bands,
    and how many parts each text fills."""
    member = chosen[sets.texts]
    texts, codes = sets.texts[member], sets.codes[member]
    if not len(codes):
        return texts, codes, np.zeros(len(sets.sizes), np.int64)
    parts = ((codes >> np.uint64(32)) * band[texts].astype(np.uint64)) >> np.uint64(32)
    new = single[texts]
    new[0] = True
    new[1:] |= (texts[1:] != texts[:-1]) | (parts[1:] != parts[:-1])
    starts = np.flatnonzero(new)
    owners = texts[starts]
    label = band[owners].astype(np.uint64) * np.uint64(2) + single[owners]
    values = mix(np.add.reduceat(mix(codes, 4), starts) + label, 5)
    rare = np.minimum.reduceat(rarity[codes >> np.uint64(64 - CELL_BITS)], starts)
    order = np.lexsort((values, rare, owners))
    filled = np.bincount(owners, minlength=len(sets.sizes))
    rank = np.arange(len(order)) - np.repeat(np.cumsum(filled) - filled, filled)
    order = order[rank <= _differences(sets.sizes, percent)[owners]]  # owners are in order already
    return owners[order], values[order], filled


def signatures(sets: Sets, rarity: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts and values of all signatures.  A set is signed in its own band,
    and in the next one if a similar set may lie there.  Where a set fills too
    few parts for the guarantee, it and all sets like it are also signed by
    single elements.  Sets too small to resemble any but an equal one have none."""
    found = []
    differ = _differences(sets.sizes, percent)
    own, next_band = _band(sets.sizes), _band(_largest_partner(sets.sizes, percent))
    for band, chosen in ((own, differ > 0), (next_band, (differ > 0) & (next_band > own))):
        single = band <= SINGLE_PARTS
        texts, values, filled = _band_signatures(sets, chosen, band, single, rarity, percent)
        found.append((texts, values))
        sparse = chosen & ~single & (filled <= 2 * differ)
        if sparse.any():
            found.append(_band_signatures(sets, sparse, band, sparse, rarity, percent)[:2])
    return np.concatenate([t for t, _ in found]), np.concatenate([v for _, v in found])


def _count_cells(batches: Batches) -> Batches:
    """Documents per cell of shingle codes, over all texts of the task."""
    cells = np.zeros(1 << CELL_BITS, np.int64)
    for batch in batches:
        for block in text_blocks(batch.column(0), SET_BYTES):
            cells += np.bincount(shingle_sets(block).codes >> np.uint64(64 - CELL_BITS), minlength=len(cells))
    parts = cells.reshape(-1, 1 << SLICE_BITS)
    for k, part in enumerate(parts):
        yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([part.tobytes()])], ["slice", "cells"])


def _add_cells(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << SLICE_BITS, np.int64)
    for batch in batches:
        for cells in batch.column("cells"):
            total += np.frombuffer(cells.as_buffer(), np.int64)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])], ["slice", "cells"])


def shingle_rarity(texts: DataFrame) -> np.ndarray:
    """Table of fixed size (a million cells) that bounds how many documents
    hold a shingle; counted over all texts."""
    kind = "slice int, cells binary"
    rows = texts.select("text").mapInArrow(_count_cells, kind).groupBy("slice").applyInArrow(_add_cells, kind).collect()
    out = np.zeros((1 << (CELL_BITS - SLICE_BITS), 1 << SLICE_BITS), np.int64)
    for row in rows:
        out[row["slice"]] = np.frombuffer(row["cells"], np.int64)
    return np.minimum(out, np.iinfo(np.int32).max).astype(np.int32).ravel()


def _sketches(sets: Sets) -> pa.ListArray:
    """Parities of each set's cells, two to four cells per element, in words of
    64.  The first half of a sketch XOR the second is that of half the cells."""
    cells = np.maximum(2 * _band(sets.sizes), 64)
    ends = np.append(0, np.cumsum(cells))
    places = ends[sets.texts] + (sets.codes & (cells[sets.texts] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(places, minlength=ends[-1]) & 1
    words = np.packbits(odd.astype(bool), bitorder="little").view(np.int64)
    return pa.ListArray.from_arrays(pa.array((ends // 64).astype(np.int32)), pa.array(words))


def _describe(rarity) -> Callable[[Batches], Batches]:
    """Size, codes and sketch of each set; ``shared`` says how common all its
    shingles are."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for block in text_blocks(batch.column(1), SET_BYTES):
                sets = shingle_sets(block)
                shared = np.bincount(sets.texts, rarity.value[sets.codes >> np.uint64(64 - CELL_BITS)], len(sets.sizes)).astype(np.int64)
                keys = (pa.array(_sums(sets, k).view(np.int64)) for k in (6, 7))
                columns = [batch.column(0)[block.rows], pa.array(sets.sizes), *keys, pa.array(shared), _sketches(sets)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "set_check", "shared", "sketch"])

    return run


def _sign(rarity, percent: int) -> Callable[[Batches], Batches]:
    """Signatures of each distinct set of the task."""

    def run(batches: Batches) -> Batches:
        seen = np.empty(0, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0), SET_BYTES):
                sets = shingle_sets(block)
                keys = _sums(sets, 6).view(np.int64)
                texts, values = signatures(sets, rarity.value, percent)
                new = np.zeros(len(keys), bool)
                new[np.unique(keys, return_index=True)[1]] = True
                new &= ~np.isin(keys, seen)
                seen = np.concatenate([seen, keys[new]])
                texts, values = texts[new[texts]], values[new[texts]]
                yield pa.RecordBatch.from_arrays([pa.array(keys[texts]), pa.array(values.view(np.int64))], ["set_key", "signature"])

    return run


def _list_shingles(batches: Batches) -> Batches:
    for batch in batches:
        for block in text_blocks(batch.column(1), SET_BYTES):
            sets = shingle_sets(block)
            ends = np.append(0, np.cumsum(sets.sizes)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(sets.codes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0)[block.rows], lists], ["doc_id", "shingles"])


def _deal_once(frame: DataFrame, key: str) -> DataFrame:
    """``frame``, written to the checkpoint folder in partitions by ``key``.

    Later joins on the key leave it where it is and move only their other
    side.  Spark keeps the partitioning of a checkpoint only if the plan that
    wrote it was not adaptive, so that is off while it is written.
    """
    conf = frame.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return cut_lineage(frame.repartition(int(conf.get("spark.sql.shuffle.partitions")), key))
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def _may_resemble(percent: int) -> str:
    """SQL condition on two sets ``s`` and ``l`` (``n``, ``sketch``) that holds
    for all that are similar enough, and for few others."""
    short, long = (f"if(size(s.sketch) {sign} size(l.sketch), s.sketch, l.sketch)" for sign in ("<=", ">"))
    other_half = f"if(size({long}) > size({short}), get({long}, k + size({short})), 0L)"
    differ = f"aggregate(transform({short}, (word, k) -> bit_count(word ^ get({long}, k) ^ {other_half})), 0, (sum, n) -> sum + n)"
    return f"""least(s.n, l.n) * 100 >= greatest(s.n, l.n) * {percent}
        and (size({long}) > 2 * size({short}) or {differ} * {100 + percent} <= (s.n + l.n) * {100 - percent})"""


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sketches are near enough."""
    s, l = sketches.alias("s"), sketches.alias("l")
    return pairs.join(s, F.expr("a = s.doc_id")).join(l, F.expr("b = l.doc_id")).where(_may_resemble(percent)).select("a", "b").distinct()


def _texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """Texts of the documents whose ids are given."""
    ids = cut_lineage(ids.distinct())
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return texts.join(ids, "doc_id", "left_semi")


def _similar(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar enough."""
    pairs = cut_lineage(pairs)
    compared = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), texts)
    sets = compared.mapInArrow(_list_shingles, "doc_id long, shingles array<long>")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", F.size("of_a").alias("n_a"), F.size("of_b").alias("n_b"), shared.alias("shared"))
        .where(F.col("shared") * 100 >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared")))
        .select("a", "b")
    )


def _spokes(members: DataFrame, pivots: DataFrame, percent: int) -> DataFrame:
    """Pairs of members (``b``) with a pivot (``a``) of one of their parties:
    of those of a fitting size, the one with the smallest ``place``."""
    fits = f"a != doc_id and least(n, n_a) * 100 >= greatest(n, n_a) * {percent}"
    nearest = members.join(pivots, "party").where(fits).groupBy("doc_id").agg(F.min(F.struct("place", "a")).alias("to"))
    return nearest.select("to.a", F.col("doc_id").alias("b"))


def _spread(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members of the parties that span several components, with theirs and
    the number of ``members``."""
    placed = members.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "party", "doc_id", "n", F.coalesce("component", "doc_id").alias("component")
    )
    spread = placed.groupBy("party").agg(F.min("component").alias("least"), F.max("component").alias("greatest"), F.count(F.lit(1)).alias("members"))
    return cut_lineage(placed.join(spread.where("least < greatest").select("party", "members"), "party"))


def _within(spread: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs of members of one party, but of different components, whose
    sketches are near enough."""
    near = spread.select("party", "doc_id", "component").join(sketches, "doc_id")
    pairs = near.alias("s").join(near.alias("l"), F.expr(f"s.party = l.party and s.component < l.component and {_may_resemble(percent)}"))
    return pairs.select(F.col("s.doc_id").alias("a"), F.col("l.doc_id").alias("b")).distinct()


def _rank(rarity, percent: int) -> Callable[[Batches], Batches]:
    """The first ranks of each document's shingles, rarest first, as far as a
    similar document can lack them."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for block in text_blocks(batch.column(1), SET_BYTES):
                texts, codes, sizes = shingle_sets(block)
                order = np.lexsort((codes, rarity.value[codes >> np.uint64(64 - CELL_BITS)], texts))
                ranks = np.arange(1, len(order) + 1) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                near = ranks <= (sizes - -(-sizes * percent // 100) + 1)[texts]
                texts = texts[near]
                columns = [codes[order[near]].view(np.int64), ranks[near], sizes[texts]]
                ids = batch.column(0)[block.rows].take(pa.array(texts))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["doc_id", "shingle", "rank", "n"])

    return run


def _across(ranked: DataFrame, spread: DataFrame, percent: int) -> DataFrame:
    """Pairs across components that may be similar: two similar sets of n and
    m elements have at least k in common, so they share one among the first
    n - k + 1 ranks of the one and the first m - k + 1 ranks of the other."""
    place = spread.select("doc_id", "component").distinct()
    near = ranked.join(place, "doc_id")
    common = f"ceil((s.n + l.n) * {percent} / {100 + percent})"
    fits = f"""s.shingle = l.shingle and s.component != l.component and s.n <= l.n and s.n * 100 >= l.n * {percent}
        and s.rank <= s.n - {common} + 1 and l.rank <= l.n - {common} + 1"""
    pairs = near.alias("s").join(near.alias("l"), F.expr(fits))
    return pairs.select(F.col("s.doc_id").alias("a"), F.col("l.doc_id").alias("b")).distinct()


def similar_groups(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Components of documents linked by shingle sets of a Jaccard similarity
    of at least ``percent`` / 100.

    A set holds the distinct runs of five words (any characters but ASCII
    white space; A-Z in lower case), or all words as one run if there are
    fewer.  Returns one row per row of ``documents``: ``doc_id``,
    ``n_shingles`` (0 for a null text or one without words, which links with
    nothing) and ``component_id``, the smallest doc_id that its links reach.
    Rows with the same doc_id are compared as the documents they are and share
    the id.  Rows without a doc_id link with nothing.  Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rarity = documents.sparkSession.sparkContext.broadcast(shingle_rarity(texts))
    described = cut_lineage(
        texts.mapInArrow(_describe(rarity), "doc_id long, n_shingles long, set_key long, set_check long, shared long, sketch array<long>")
    )
    firsts = (
        described.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key", "set_check")
        .agg(F.min("doc_id").alias("first"), F.min("n_shingles").alias("n"))
    )
    signed = texts.where("doc_id is not null").select("text").mapInArrow(_sign(rarity, percent), "set_key long, signature long")
    same = Window.partitionBy("signature")
    code = F.xxhash64("set_key")
    members = (
        signed.select(
            "set_key",
            F.min("set_key").over(same).alias("least"),
            F.max("set_key").over(same).alias("greatest"),
            F.count(F.lit(1)).over(same).alias("n"),
            F.sum(code.bitwiseAND(F.lit(0xFFFFFFFF))).over(same).alias("low"),
            F.sum(F.shiftrightunsigned(code, 32)).over(same).alias("high"),
        )
        .where("least < greatest")
        .select(F.xxhash64("least", "greatest", "n", "low", "high").alias("party"), "set_key")
        .distinct()  # most signatures of a family have the same members
    )
    members = cut_lineage(members.join(firsts, "set_key").select("party", F.col("first").alias("doc_id"), "n"))
    candidates = described.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    sketches = _deal_once(candidates.select("doc_id", F.col("n_shingles").alias("n"), "shared", "sketch"), "doc_id")

    def similar(pairs: DataFrame) -> DataFrame:
        return cut_lineage(_similar(_likely(pairs, sketches, percent), texts, percent))

    pivot = F.min(F.struct(F.col("doc_id").alias("place"), F.col("doc_id").alias("a"), F.col("n").alias("n_a")))
    pivots = members.groupBy("party").agg(pivot.alias("pivot")).select("party", "pivot.*")
    found = smallest_reachable(similar(_spokes(members, pivots, percent)))
    spread = _spread(members, found)
    if not spread.isEmpty():
        central = F.min(F.struct((-F.col("shared")).alias("place"), F.col("doc_id").alias("a"), F.col("n").alias("n_a")))
        pivots = spread.join(sketches.select("doc_id", "shared"), "doc_id").groupBy("party").agg(central.alias("pivot"))
        found = with_links(found, similar(_spokes(spread, pivots.select("party", "pivot.*"), percent)))
        spread = _spread(members, found)
        small = F.col("members") <= SMALL_PARTY
        found = with_links(found, cut_lineage(_similar(_within(spread.where(small), sketches, percent), texts, percent)))
        spread = _spread(spread.where(~small).select(members.columns), found)
    if not spread.isEmpty():
        ranked = _texts_of(spread.select("doc_id"), texts).mapInArrow(_rank(rarity, percent), "doc_id long, shingle long, rank long, n long")
        found = with_links(found, similar(_across(ranked, spread, percent)))
    components = found.select(F.col("node").alias("first"), "component")
    placed_sets = firsts.join(components, "first", "left").select("set_key", "set_check", F.coalesce("component", "first").alias("component_id"))
    alone = F.expr("n_shingles = 0 or doc_id is null")
    return (
        described.join(placed_sets, ["set_key", "set_check"], "left")
        .select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
    )
