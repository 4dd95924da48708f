"""Definition files, table creation, evolved reads, revisions and stream restarts."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chainsift.plans.catalogue import Catalogue
from chainsift.plans.layout import program_tables, store_layouts
from chainsift.plans.program import collect_programs
from chainsift.plans.store import Layout, TableStore
from chainsift.queries.context import source
from chainsift.sources.definition_files import read_definition_files
from chainsift.streaming import jobs
from tests.helpers import rows_of

# A small made-up definition in the newer dialect.
DEMO = {
    "address": "DemoProgram1111111111111111111111111111111",
    "metadata": {"name": "demo_book", "version": "0.1.0"},
    "instructions": [{"name": "addEntry", "discriminator": [1, 2, 3, 4, 5, 6, 7, 8],
                      "accounts": [{"name": "book", "writable": True}, {"name": "author", "signer": True}],
                      "args": [{"name": "title", "type": "string"}, {"name": "pages", "type": "u16"}]}],
    "accounts": [{"name": "Book", "discriminator": [9, 9, 9, 9, 9, 9, 9, 9]}],
    "types": [{"name": "Book", "type": {"kind": "struct", "fields": [
        {"name": "author", "type": "pubkey"}, {"name": "entryCount", "type": "u32"}]}}],
}


def test_definition_files_read_whole(spark):
    folder = tempfile.mkdtemp(prefix="defs-")
    with open(os.path.join(folder, "demo.json"), "w") as fh:
        json.dump(DEMO, fh, indent=2)  # many lines: must stay one definition
    with open(os.path.join(folder, "broken.json"), "w") as fh:
        fh.write('{"name": "cut", "instructions": [')
    defs = read_definition_files(spark, os.path.join(folder, "*.json"))
    assert defs.count() == 2
    cat = Catalogue(defs)
    rows = cat.catalogue.collect()
    assert {r.program_id for r in rows} == {DEMO["address"]}
    assert [r.field for r in sorted(rows, key=lambda r: (r.kind, r.ordinal)) if r.kind == "instruction_arg"] == [
        "title", "pages"]
    assert {r.rule for r in cat.violations.collect()} == {"invalid_json"}
    spec = collect_programs(cat).by_id[DEMO["address"]]
    assert spec.find("account", "Book").fields == [("author", "publicKey"), ("entryCount", "u32")]


def test_declared_tables_exist_before_their_first_row(spark, sf001):
    src = source(spark, sf001)
    root = tempfile.mkdtemp(prefix="tables-")
    tidepool = src.programs.by_name("tidepool")
    gained = TableStore(spark, root).declare(store_layouts([tidepool]))
    assert set(gained.values()) == {None}
    again = TableStore(spark, root)
    for name, columns in program_tables(tidepool):
        table = again.read(name)
        assert table.count() == 0
        assert [(f.name, f.dataType.simpleString()) for f in table.schema] == [
            (c, kind.replace(" ", "")) for c, kind, _ in columns]
    assert all(added == [] for added in again.declare(store_layouts([tidepool])).values())


def test_layouts_only_gain_columns(spark):
    root = tempfile.mkdtemp(prefix="evolve-")
    base, amount, note = ("signature", "string", True), ("amount", "int", False), ("note", "string", False)
    store = TableStore(spark, root)
    store.declare({"t": Layout((base, amount))})
    store.write("one", {"t": spark.createDataFrame([("a", 1)], "signature string, amount int")})
    assert store.declare({"t": Layout((base, note))}) == {"t": ["note"]}
    store.write("two", {"t": spark.createDataFrame([("b", "n")], "signature string, note string")})
    rows = TableStore(spark, root).read("t")
    assert rows.columns == ["signature", "note", "amount"]
    assert {tuple(r) for r in rows.collect()} == {("a", None, 1), ("b", "n", None)}
    with pytest.raises(ValueError, match="t lacks base column slot"):
        store.declare({"t": Layout((base, ("slot", "bigint", True)))})
    with pytest.raises(ValueError, match="t.amount is int, not string"):
        store.declare({"t": Layout((base, ("amount", "string", False)))})
    assert TableStore(spark, root).layouts["t"].names == ["signature", "note", "amount"]


def test_table_of_latest_rows(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="latest-"))
    store.declare({"t": Layout((("pubkey", "string", True), ("slot", "bigint", True), ("v", "int", False)), ("slot", "source_ref"))})
    schema = "pubkey string, slot bigint, v int, source_ref string"
    store.write("new", {"t": spark.createDataFrame([("k", 5, 1, "b"), ("m", 1, 9, "a")], schema)})
    store.write("late", {"t": spark.createDataFrame([("k", 4, 2, "z"), ("m", 1, 8, "b")], schema)})
    assert {tuple(r) for r in store.read("t").collect()} == {("k", 5, 1), ("m", 1, 8)}


def test_stream_restarts_do_not_double_count(spark, sf001):
    src = source(spark, sf001)
    store = TableStore(spark, tempfile.mkdtemp(prefix="dedupe-restart-"))
    ckpt = tempfile.mkdtemp(prefix="dedupe-restart-ckpt-")
    path = os.path.join(sf001, "log_notifications*.parquet")
    first = rows_of(jobs.dedupe_notifications(spark, path, store, ckpt).collect())
    second = rows_of(jobs.dedupe_notifications(spark, path, store, ckpt).collect())
    assert first == second
    assert sum(r[4] for r in first) == src.notifications.count()
    pools = TableStore(spark, tempfile.mkdtemp(prefix="pool-restart-"))
    pckpt = tempfile.mkdtemp(prefix="pool-restart-ckpt-")
    apath = os.path.join(sf001, "raw_accounts*.parquet")
    a = rows_of(jobs.latest_pool_stream(spark, apath, src.programs, pools, pckpt).collect())
    b = rows_of(jobs.latest_pool_stream(spark, apath, src.programs, pools, pckpt).collect())
    assert a == b and len(a) == src.raw_accounts.where(
        (F.col("owner") == src.program_id("tidepool"))
        & (F.lower(F.hex(F.substring("data", 1, 8))) == src.obj("tidepool", "account", "Pool").discriminator)
    ).select("pubkey").distinct().count()
