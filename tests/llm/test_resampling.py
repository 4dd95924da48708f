"""Importance resampling against a plain Python version."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

from chainsift.llm.resampling import resample

BUCKETS = 10_000


def _features(text: str | None) -> tuple[int, list[int]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    grams = words + [" ".join(pair) for pair in zip(words, words[1:])]
    return len(words), [zlib.crc32(g.encode()) % BUCKETS for g in grams]


def expected(texts: dict, targets: list) -> dict:
    corpus, target = Counter(), Counter()
    for text in texts.values():
        corpus.update(_features(text)[1])
    for text in targets:
        target.update(_features(text)[1])
    all_s, all_t = sum(corpus.values()), sum(target.values())
    rows = {}
    for k, text in texts.items():
        words, grams = _features(text)
        gains = [math.floor(1000 * math.log((target[g] + 1) * (all_s + BUCKETS) / ((corpus[g] + 1) * (all_t + BUCKETS)))) for g in grams]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[k] = [len(grams), weight, score, None, words]
    able = sorted((k for k in rows if rows[k][4] >= 20), key=lambda k: (-rows[k][2], k))
    for rank, k in enumerate(able[: 25 * len(able) // 100], 1):
        rows[k][3] = rank
    return {k: tuple(row[:4]) for k, row in rows.items()}


def test_resample(spark, documents, texts, nothing):
    targets = [texts[3], None, "", "To be, or not to BE; 42 times", texts[50]]
    target = spark.createDataFrame([(t, 1) for t in targets], "text string, doc_id long")
    rows = resample(documents, target).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in rows} == expected(texts, targets)
    assert resample(nothing, target).count() == 0
    assert resample(documents, nothing).count() == len(texts)


def test_repeated_rows_compete_each(spark, texts):
    rows = [(k, texts[3]) for k in (1, 1, 1, 2)] + [(None, texts[4])] * 4
    found = resample(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([("a b",)], "text string")).collect()
    assert len(found) == 8 and sorted(r.rank for r in found if r.rank) == [1, 2]
