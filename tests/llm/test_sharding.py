"""Rendezvous shards: one law for all records, few moves, gapless places."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import pytest

from chainsift.llm.sharding import shard_records, write_shards


def test_places_and_sizes(documents, texts, nothing):
    rows = shard_records(documents, [1.0] * 5).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    for row in rows:
        data = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 8, zlib.crc32(data))
        assert row.grown_shard in (row.shard, 5)
    for shard in range(5):
        placed = sorted((r.slot, r.doc_id) for r in rows if r.shard == shard)
        assert [slot for slot, _ in placed] == list(range(len(placed)))
        assert [k for _, k in placed] == sorted(k for _, k in placed)
    assert shard_records(nothing, [1.0, 1.0]).count() == 0


def test_weights_and_growth(spark):
    records = spark.range(40_000).selectExpr("id AS doc_id", "'x' AS text")
    weights = [1.0, 2.0, 0.0, 5.0]
    before = {r.doc_id: r for r in shard_records(records, weights, added_weight=2.0).collect()}
    share = Counter(r.shard for r in before.values())
    assert [share[k] / 40_000 for k in range(4)] == pytest.approx([w / 8 for w in weights], abs=0.01)
    assert Counter(r.grown_shard == 4 for r in before.values())[True] / 40_000 == pytest.approx(0.2, abs=0.01)
    after = shard_records(records, [*weights, 2.0]).collect()
    assert all(r.shard == before[r.doc_id].grown_shard for r in after)


def test_null_and_repeated_keys(spark):
    records = spark.createDataFrame([(None, "a"), (None, None), (7, "b"), (7, "b")], "doc_id long, text string")
    rows = shard_records(records, [1.0] * 9).collect()
    assert len(rows) == 4
    assert len({r.shard for r in rows if r.doc_id is None}) == len({r.shard for r in rows if r.doc_id == 7}) == 1


def test_write_shards(spark, documents, texts, tmp_path):
    path = os.path.join(tmp_path, "shards")
    write_shards(documents, path, [1.0, 3.0])
    written = spark.read.parquet(path)
    assert {r.doc_id: r.text for r in written.collect()} == texts
    law = {r.doc_id: r.shard for r in shard_records(documents, [1.0, 3.0]).collect()}
    assert {r.doc_id: r.shard for r in written.collect()} == law
