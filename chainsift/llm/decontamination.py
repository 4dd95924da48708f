"""Benchmark passages in documents, by SimHash of item-sized windows.

An item and every window of its size in a document get a 64-bit SimHash over
their shingles, each weighted by how often it occurs.  Fingerprints are cut
into four blocks of 16 bits.  Two that differ in at most ``RADIUS`` bits differ
in at most a quarter of them in one block, so each item is indexed under all
near values of each of its blocks, and each window looks up its own four:
this finds every pair within the radius.  The weighted similarity of the
shingles then decides.

A window without any shingle of the benchmark cannot resemble an item, and one
that starts with another shingle is no better than the next window.  So only
windows that start with a benchmark shingle are fingerprinted.  All work is
done by SQL functions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 15
BLOCKS, BLOCK_BITS = 4, 16
#: Shingles of all benchmark items up to which they are broadcast (16 bytes each).
BROADCAST_SHINGLES = 2_000_000
_LANES = 0x0000000100000001


def _shingles(text: Column) -> Column:
    """Codes of the runs of five words, or of all words if there are fewer;
    words are runs of characters other than ASCII white space, without case."""
    words = F.split(F.btrim(F.lower(text), F.lit(" \t\n\x0b\f\r")), "[\\x20\\x09-\\x0D]+")
    return F.transform(words, lambda word: F.xxhash64(word))


def _with_shingles(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by ``shingles``; rows without words are left out.

    The arrays are never empty and are taken apart by the outer explode
    functions, for which Spark does not compute them again in a filter."""
    words = rows.where(F.col("text").rlike("[^\\x20\\x09-\\x0D]")).withColumn("words", _shingles(F.col("text"))).drop("text")
    runs = F.transform("words", lambda code, k: F.xxhash64(code, *(F.get("words", k + n) for n in range(1, SHINGLE_WORDS))))
    whole = F.greatest(F.size("words") - (SHINGLE_WORDS - 1), F.lit(1))
    return words.withColumn("shingles", F.slice(runs, F.lit(1), whole)).drop("words")


def _fingerprints(rows: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash of the ``shingles`` of each row, told apart by ``keys``.

    Bits are counted two at a time, in 32-bit lanes of 32 sums."""
    sums = [F.sum(F.shiftrightunsigned("code", k).bitwiseAND(F.lit(_LANES))).alias(f"lanes{k}") for k in range(32)]
    counted = (
        rows.select(*keys, "shingles", F.explode_outer("shingles").alias("code"))
        .groupBy(*keys)
        .agg(F.first("shingles").alias("shingles"), F.count(F.lit(1)).alias("n"), *sums)
    )
    bit = [
        F.when(F.shiftrightunsigned(f"lanes{k}", 32 * lane).bitwiseAND(F.lit(0xFFFFFFFF)) * 2 > F.col("n"), F.shiftleft(F.lit(1).cast("long"), 32 * lane + k)).otherwise(F.lit(0).cast("long"))
        for k in range(32)
        for lane in range(2)
    ]
    fingerprint = bit[0]
    for one in bit[1:]:
        fingerprint = fingerprint.bitwiseOR(one)
    return counted.select(*keys, "shingles", fingerprint.alias("fingerprint"))


def _block(fingerprint: Column, k: int) -> Column:
    return F.shiftrightunsigned(fingerprint, BLOCK_BITS * k).bitwiseAND(F.lit(0xFFFF)).cast("int")


def _keys(fingerprint: Column, flips: Column | None = None) -> Column:
    """Block numbers with their values, or with all values near them."""
    blocks = F.array(*(F.struct(F.lit(k).alias("block"), _block(fingerprint, k).alias("bits")) for k in range(BLOCKS)))
    if flips is None:
        return blocks

    def near(b: Column) -> Column:
        return F.transform(flips, lambda flip: F.struct(b["block"].alias("block"), b["bits"].bitwiseXOR(flip).alias("bits")))

    return F.flatten(F.transform(blocks, near))


def _flips() -> list[int]:
    """All ways to change a block in its share of the radius."""
    places = range(BLOCK_BITS)
    return [sum(1 << p for p in c) for n in range(RADIUS // BLOCKS + 1) for c in combinations(places, n)]


def weighted_similarity(a: Column, b: Column) -> Column:
    """Sum of the smaller counts of all shingles by that of the larger ones."""
    once = (F.size(F.array_distinct(a)) == F.size(a)) & (F.size(F.array_distinct(b)) == F.size(b))
    shared = F.aggregate(
        F.array_intersect(a, b),
        F.lit(0),
        lambda total, x: total + F.least(F.size(F.filter(a, lambda y: y == x)), F.size(F.filter(b, lambda y: y == x))),
    )
    shared = F.when(once, F.size(F.array_intersect(a, b))).otherwise(shared)
    return shared / (F.size(a) + F.size(b) - shared)


def benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents with a passage that resembles a benchmark item.

    Returns one row per document and item: ``doc_id``, ``item_id``,
    ``similarity`` (0.8 or more) of the most similar window, and its place in
    the document's words, ``first_word`` (from 0) and ``n_words``.  Items of
    fewer than five words match documents of the same words alone.  Null
    texts, texts without words and rows without a doc_id have no passages.
    Repeated rows and rows with the same doc_id are searched together; other
    columns are ignored.
    """
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = _with_shingles(benchmark.select("item_id", F.col("text").cast("string").alias("text")).distinct()).withColumn("passage", F.xxhash64("shingles"))
    known = items.select(F.explode_outer("shingles").alias("code"), F.size("shingles").alias("size")).distinct()
    wanted = items.select("passage", "item_id", F.col("shingles").alias("item"))
    if (items.agg(F.sum(F.size("shingles"))).first()[0] or 0) <= BROADCAST_SHINGLES:
        known, wanted = F.broadcast(known), F.broadcast(wanted)
    starts = (
        _with_shingles(texts)
        .select("doc_id", F.posexplode_outer("shingles").alias("start", "code"))
        .join(known, "code")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "size")).alias("windows"))
    )
    windows = (
        _with_shingles(texts.join(starts, "doc_id"))
        .select("doc_id", F.explode_outer("windows").alias("window"), F.col("shingles").alias("all"))
        .select("doc_id", "window.start", F.expr("slice(all, window.start + 1, window.size)").alias("shingles"))
        .select("*", F.size("shingles").alias("size"))
    )
    prints = _fingerprints(windows.distinct(), ["doc_id", "start", "size"])
    flips = F.array(*map(F.lit, _flips()))
    index = (
        _fingerprints(items.dropDuplicates(["passage"]), ["passage"])
        .select("passage", F.col("fingerprint").alias("of_item"), F.explode_outer(_keys(F.col("fingerprint"), flips)).alias("key"))
    )
    looked_up = prints.withColumn("key", F.explode_outer(_keys(F.col("fingerprint"))))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("of_item"))) <= RADIUS
    matches = (
        looked_up.join(index, (looked_up["key"] == index["key"]) & near)
        .join(wanted, "passage")
        .select("doc_id", "start", "size", "item_id", weighted_similarity(F.col("shingles"), F.col("item")).alias("similarity"))
        .where(F.col("similarity") >= SIMILARITY)
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"), "size")).alias("best")
    return matches.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("first_word"), (F.col("best.size") + SHINGLE_WORDS - 1).alias("n_words")
    )
