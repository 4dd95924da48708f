"""Commits of the table store, and decoders of several programs."""

from __future__ import annotations

import tempfile

from chainsift.plans.program import Programs
from chainsift.plans.store import TableStore


def _rows(spark, *values: int):
    return spark.createDataFrame([(v,) for v in values], "v int")


def test_replay_without_rows_leaves_none_behind(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = TableStore(spark, root)
    store.begin("one")
    store.write_tables("one", {"t": _rows(spark, 1, 2)})  # the batch fails before its commit
    again = TableStore(spark, root)
    again.write("one", {"t": _rows(spark)})
    assert again.read("t").count() == 0
    again.write("two", {"t": _rows(spark, 3)})
    again.write("two", {"t": _rows(spark, 4)})
    assert [r.v for r in again.read("t").collect()] == [4]
    assert again.read("t", exclude_batch="two").count() == 0


def test_table_never_written_reads_as_none(spark):
    assert TableStore(spark, tempfile.mkdtemp(prefix="store-")).read("never") is None


def test_decoders_belong_to_their_programs():
    assert Programs({}).built is not Programs({}).built


def test_compaction_keeps_rows_and_their_batches(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    for k in range(4):
        store.write(f"b{k}", {"t": _rows(spark, k, k), **({"u": _rows(spark, 9)} if k == 2 else {})})
    rows = sorted((r.batch, r.v) for r in store.read_with_batch("t").collect())
    before = store.data_files(["t", "u"])
    append = store._append_commits
    store._append_commits = lambda rows: None  # stopped before the new files count
    store.compact()
    assert sorted((r.batch, r.v) for r in store.read_with_batch("t").collect()) == rows
    store._append_commits = append
    for _ in range(2):
        store.compact()
        store.remove_replaced()
        assert sorted((r.batch, r.v) for r in store.read_with_batch("t").collect()) == rows
        assert store.read("u").count() == 1
    after = store.data_files(["t", "u"])
    assert after["t"] < before["t"] and after["u"] == before["u"] == 1
    assert store.read("t").columns == ["v"]
    store.write("b1", {"t": _rows(spark, 7)})  # a batch can still be replayed
    assert sorted(r.v for r in store.read("t").collect()) == [0, 0, 2, 2, 3, 3, 7]
