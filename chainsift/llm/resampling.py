"""Importance resampling of documents towards a target distribution.

Word n-grams of all documents and of all target texts are counted in a fixed
number of hash buckets.  A bucket's gain is the log ratio of its smoothed
shares, a document's weight the mean gain of its n-grams.  Documents are drawn
without replacement in proportion to their weights: noise of a Gumbel
distribution, fixed by seed and document id, is added, and the best are kept.

N-grams are read by regular expressions: separators collapse to single
spaces, and an overlapped scan between word boundaries gives each n-gram as
one span of the text, which is hashed as it stands.

Defined results for odd rows: a null, empty or wordless text has no features,
weight 0 and is never drawn; repeated rows count and compete each; ties go to
the smaller id; an empty target makes all gains follow the documents alone; an
empty table gives an empty result.  Other columns are ignored.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from operator import methodcaller

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsift.operators.ordering import sequence_number
from chainsift.session import cut_lineage

BUCKETS = 10_000
LONGEST = 2
#: Thousandths, the unit of gains, weights and scores.
UNIT = 1000


def _is_word(byte: int) -> bool:
    return chr(byte).isdigit() or chr(byte).islower() if byte < 128 else True


#: Lower-cases A-Z and turns every other ASCII byte outside words into a space.
_FOLD = bytes(b if _is_word(b) else ord(" ") for b in bytes(range(256)).lower())
_SPACES = regex.compile(rb"  +")
_span = methodcaller("group")


def _scanners(longest: int) -> list:
    return [regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (n - 1)) for n in range(1, longest + 1)]


def read_features(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST, key: str | None = None, text: str = "text") -> DataFrame:
    """Number of words and the bucket of every n-gram of each text, packed as
    32-bit or, where they suffice, 16-bit numbers."""
    number = _numbers(buckets)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanners = _scanners(longest)
        for batch in batches:
            words, packed = [], []
            for value in batch.column("text"):
                spaced = _SPACES.sub(b" ", value.as_py().translate(_FOLD))
                found = [
                    np.fromiter(map(zlib.crc32, map(_span, scan.finditer(spaced, overlapped=True))), np.uint32) for scan in scanners
                ]
                words.append(len(found[0]))
                packed.append((np.concatenate(found) % buckets).astype(number).tobytes())
            columns = [*batch.columns[:-1], pa.array(words, pa.int64()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "n_words", "features"])

    keys = [key] if key else []
    schema = "".join(f"`{k}` {texts.schema[k].dataType.simpleString()}, " for k in keys)
    whole = F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")
    return texts.select(*keys, whole).mapInArrow(read, schema + "n_words long, features binary")


def _numbers(buckets: int) -> type:
    return np.uint16 if buckets <= 1 << 16 else np.uint32


def feature_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Number of n-grams in each bucket over all texts.

    Each task adds up its own texts first, so at most ``buckets`` rows leave
    it, and as many reach the caller."""
    number = _numbers(buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(np.frombuffer(value.as_buffer(), number), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "features"])

    counted = features.select("features").mapInArrow(count, "bucket long, features long")
    totals = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        totals[row.bucket] = row.features
    return totals


def feature_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed share in the target and in the
    corpus, in whole thousandths."""
    buckets = len(corpus)
    of_corpus, of_target = float(corpus.sum() + buckets), float(target.sum() + buckets)
    ratios = [(t + 1.0) * of_corpus / ((s + 1.0) * of_target) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(UNIT * math.log(ratio)) for ratio in ratios], np.int64)


def weigh(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replace the features of each document by their number and mean gain."""
    number = _numbers(len(gains))
    kept = [c for c in features.columns if c != "features"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, weights = [], []
            for value in batch.column(len(kept)):
                found = np.frombuffer(value.as_buffer(), number)
                sizes.append(len(found))
                weights.append(int(gains[found].sum()) // len(found) if len(found) else 0)
            columns = [*batch.columns[: len(kept)], pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "n_features", "weight"])

    schema = "".join(f"`{k}` {features.schema[k].dataType.simpleString()}, " for k in kept)
    return features.select(*kept, "features").mapInArrow(score, schema + "n_features long, weight long")


def _noise(key: str, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by seed and key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draw = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-UNIT * F.log(-F.log((draw + 0.5) / 2.0**32)))


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
             buckets: int = BUCKETS, longest: int = LONGEST, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words.

    Returns a row for every document: key, ``n_features``, ``weight``,
    ``score`` and ``rank``, from 1 for the best; null for those not drawn."""
    # Texts are scanned once; their packed features are smaller and quick to read again.
    features = cut_lineage(read_features(documents, buckets, longest, key, text))
    target_counts = feature_counts(read_features(target, buckets, longest, text=text), buckets)
    gains = feature_gains(feature_counts(features, buckets), target_counts)
    weighed = cut_lineage(weigh(features, gains).withColumn("score", F.col("weight") + _noise(key, seed)))
    long_enough = weighed.where(F.col("n_words") >= min_words)
    drawn = percent * long_enough.count() // 100
    ranked = sequence_number(long_enough, [F.col("score").desc(), F.col(key).asc()], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    short = weighed.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(short).select(key, "n_features", "weight", "score", "rank")
