"""Language identification by compression.

The words of each language make a raw-content dictionary.  A text compresses
best with the dictionary of its own language, so the smallest result names it,
and the margin to the next one says how sure that is.  Texts are
compared in lower case, and ASCII characters other than letters become spaces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a language's dictionary, and of one text that it takes.
DICTIONARY_BYTES = 1 << 17
SAMPLE_BYTES = 2048
LEVEL = 6
#: Least margin of a reliable answer, as a share of the size of the runner-up.
MARGIN = 0.02
UNKNOWN = "und"

_LETTERS_ONLY = bytes(c if c > 127 or chr(c).isalpha() else 0x20 for c in range(256))
Batches = Iterator[pa.RecordBatch]


def letters_of(text: str | None) -> bytes:
    return b" ".join((text or "").lower().encode("utf-8", "replace").translate(_LETTERS_ONLY).split())


def language_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary for each language of ``labelled`` (``text``, ``lang``).

    The sample is bounded: the first 2 KB of as many texts as fill 128 KB a
    language, chosen by a hash of the text, so that it spreads over the table
    and does not depend on the order of rows.  Rows without a text or a
    language are left out.
    """
    texts = labelled.where("lang is not null and text is not null").select(
        "lang", F.substring("text", 1, SAMPLE_BYTES).alias("sample"), F.xxhash64("text").alias("place")
    )
    shares = DICTIONARY_BYTES // SAMPLE_BYTES * 4  # most texts are shorter than a sample
    chosen = texts.groupBy("lang", F.pmod("place", F.lit(shares)).alias("share")).agg(F.min_by("sample", "place").alias("sample"))
    words: dict[str, set[bytes]] = {}
    for row in chosen.collect():
        words.setdefault(row["lang"], set()).update(letters_of(row["sample"]).split())
    return {lang: _spread(own) for lang, own in words.items() if own}


def _spread(words: set[bytes]) -> bytes:
    """Distinct words in an order of their own, so that the dictionary knows
    the language and not the passages it was made from."""
    return b" ".join(sorted(words, key=crc32))[:DICTIONARY_BYTES]


def _identify(dictionaries) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        names = sorted(dictionaries.value)
        compressors = [
            zstandard.ZstdCompressor(
                dict_data=_prepared(dictionaries.value[name]), write_content_size=False, write_dict_id=False
            )
            for name in names
        ]
        for batch in batches:
            raw = batch.column(1).to_pylist()
            texts = [letters_of(t) for t in raw]
            sizes = np.array([[len(c.compress(t)) for c in compressors] for t in texts], np.float64).reshape(len(texts), len(names))
            best = sizes.argmin(axis=1)
            ranked = np.sort(sizes, axis=1)
            margin = 1 - ranked[:, 0] / ranked[:, 1] if len(names) > 1 else np.ones(len(texts))
            letters = np.array([any(map(str.isalpha, t or "")) for t in raw], bool)
            lang = np.where(letters, np.array(names, object)[best], UNKNOWN)
            score = np.where(letters, 0.5 + 0.5 * np.minimum(1, margin / (5 * MARGIN)), 0.0)
            columns = [batch.column(0), pa.array(lang, pa.string()), pa.array(score), pa.array(letters & (margin >= MARGIN))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "reliable"])

    return run


def _prepared(content: bytes) -> zstandard.ZstdCompressionDict:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return dictionary


def identify_languages(documents: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """The language of each whole text.

    Returns one row per row of ``documents``: ``doc_id``, ``lang_pred``,
    ``score`` (0 to 1, from the margin) and ``reliable``, which is false where
    the margin is too narrow to trust.  A null text and one without any letter
    are ``und`` with score 0, and so is every text if there is no dictionary.
    Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if not dictionaries:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("reliable"))
    shared = documents.sparkSession.sparkContext.broadcast(dictionaries)
    return texts.mapInArrow(_identify(shared), "doc_id long, lang_pred string, score double, reliable boolean")
