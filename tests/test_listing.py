"""Batch selection: distributed numbering, list fingerprints, filters and pages."""

from __future__ import annotations

import hashlib
import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chainsift.operators import listing as ls
from chainsift.operators import query as q
from chainsift.operators.ordering import sequence_number
from chainsift.queries import listing as lq
from chainsift.queries.context import source


def test_sequence_number_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), (F.col("id") % 3).alias("g"))
    got = sequence_number(df, [F.col("k").desc()], "seq", partitions=7)
    brute = df.withColumn("seq", F.row_number().over(Window.orderBy(F.col("k").desc())))
    assert sorted(got.select("k", "seq").collect()) == sorted(brute.select("k", "seq").collect())
    grouped = sequence_number(df, [F.col("k").asc()], "seq", group=["g"], partitions=5)
    brute_g = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    assert sorted(grouped.select("g", "k", "seq").collect()) == sorted(brute_g.select("g", "k", "seq").collect())


def test_list_context_matches_python(spark, sf001):
    src = source(spark, sf001)
    pid = src.program_id("tidepool")
    lists = ls.clean_lists(src.signature_lists)
    got = {r.list_id: (r.n_signatures, r.context) for r in ls.list_contexts(lists, pid).collect()}
    for list_id, (n, ctx) in got.items():
        sigs = [r.signature for r in lists.where(F.col("list_id") == list_id).orderBy("pos").collect()]
        payload = json.dumps({"kind": "signatures", "programId": pid, "batchStartSlot": None, "batchEndSlot": None,
                              "signaturesHash": hashlib.sha1(",".join(sigs).encode()).hexdigest()},
                             separators=(",", ":"))
        assert n == len(sigs)
        assert ctx == hashlib.sha256(payload.encode()).hexdigest()


def test_chunks_are_consecutive(spark, sf001):
    rows = lq.chunk_ids(spark, sf001).collect()
    assert all(r.chunk_id == (r.seq - 1) // 100 for r in rows)
    assert sorted(r.seq for r in rows) == list(range(1, len(rows) + 1))


def test_filters_and_pages(spark):
    rows = [(i, None if i % 5 == 0 else i * 10, f"k{i % 3}") for i in range(1, 41)]
    df = spark.createDataFrame(rows, "id int, amount int, key string")
    assert q.apply_filters(df, {"amount": q.Range(100, "")}).count() == sum(1 for r in rows if r[1] and r[1] >= 100)
    assert q.apply_filters(df, {"amount": q.IS_NULL}).count() == sum(1 for r in rows if r[1] is None)
    expected = sum(1 for r in rows if r[2] == "k1" and r[1] is not None and r[1] <= 200)
    assert q.apply_filters(df, {"key": "k1", "amount": q.Range(None, 200)}).count() == expected
    page = q.page(df, [("amount", "desc"), ("id", "desc")], limit=5, offset=2).collect()
    assert [r.rank for r in page] == [1, 2, 3, 4, 5]
    # descending puts nulls first: 8 null amounts, so the page holds nulls 3..7
    assert [r.id for r in page] == [30, 25, 20, 15, 10] and all(r.amount is None for r in page)
    assert q.page(df, [("id", "asc")], limit=5000).count() == 40
    with pytest.raises(q.UnknownColumn):
        q.apply_filters(df, {"nope": 1})
    with pytest.raises(q.UnknownColumn):
        q.group_counts(df, "nope")
    with pytest.raises(ValueError):
        q.bucket_counts(df, "minute")
