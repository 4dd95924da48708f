"""Weighted shards of records by rendezvous hashing.

Every record draws one pseudo-random distance to each shard from its key and
the shard's number, divided by the shard's weight, and goes to the nearest.
The distances to the old shards stay the same when one more is added, so
records move into the new shard only, and about as many as its weight asks.
No table of the assignment is kept: key and weights decide.

Defined results for odd rows: records with the same key share a shard, and
all null keys count as one key; a null or empty text has no bytes; a shard of
weight 0 takes nothing; an empty table gives an empty result.  Columns other
than the key and the text are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsift.operators.ordering import sequence_number

#: Bytes that a stored record takes besides its text.
RECORD_OVERHEAD = 8
#: Hash bits that become a number between 0 and 1 without rounding.
_BITS = 52


def _distances(key: Column, weights: Sequence[float]) -> Column:
    """One (distance, shard) per shard; the smallest one wins."""

    def distance(weight: Column, shard: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, shard), 64 - _BITS)
        return F.struct((-F.log((draw + 0.5) / 2.0**_BITS) / weight).alias("distance"), shard.alias("shard"))

    # The smallest divisor stands for a weight of 0, which would divide to null.
    return F.transform(F.array(*[F.lit(float(w) or 1e-300) for w in weights]), distance)


def nearest_shard(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard, from 0, that a key belongs to."""
    return F.array_min(_distances(key, weights))["shard"]


def shard_records(records: DataFrame, weights: Sequence[float], added_weight: float = 1.0,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard of each record and its place there.

    Returns the key, ``size`` (bytes with overhead), ``text_crc32``,
    ``shard``, ``slot`` (gapless from 0 in each shard, in key order) and
    ``grown_shard``, the shard once one more of ``added_weight`` exists.
    Texts stay where they are read; only these columns are shuffled."""
    every = _distances(F.col(key), [*weights, added_weight])
    whole = F.coalesce(F.col(text), F.lit(""))
    placed = records.select(
        key,
        (F.octet_length(whole) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(whole).alias("text_crc32"),
        every.alias("_every"),
    ).select(
        key, "size", "text_crc32",
        F.array_min(F.slice("_every", 1, len(weights)))["shard"].alias("shard"),
        F.array_min("_every")["shard"].alias("grown_shard"),
    )
    numbered = sequence_number(placed, [F.col(key)], "slot", group=["shard"])
    return numbered.select(key, "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"), "grown_shard")


def write_shards(records: DataFrame, path: str, weights: Sequence[float], key: str = "doc_id") -> None:
    """Write whole records as Parquet below ``path``, one folder a shard
    (``shard=<number>``), in key order inside each.

    Rows are dealt by shard and key, so that many tasks write a large shard."""
    placed = records.withColumn("shard", nearest_shard(F.col(key), weights))
    dealt = placed.repartitionByRange("shard", key).sortWithinPartitions("shard", key)
    dealt.write.partitionBy("shard").parquet(path)
