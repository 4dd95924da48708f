"""Values inside values: keys and wide integers at every level, deep nesting,
and types that contain themselves."""

from __future__ import annotations

import datetime as dt
import json
import struct

from pyspark.sql import functions as F

from chainsift.functions.base58 import b58encode_bytes
from chainsift.functions.borsh import TypeDefs, finalize, spark_type_text
from chainsift.functions.borsh_sql import struct_sql
from chainsift.functions.jsonview import json_object
from chainsift.plans.catalogue import definition_violations

TYPES = TypeDefs({
    "Share": {"kind": "struct", "fields": [
        {"name": "holder", "type": "pubkey"}, {"name": "amount", "type": "u128"}, {"name": "tags", "type": {"vec": "i128"}},
        {"name": "note", "type": "string"}, {"name": "units", "type": "u64"}]},
})
KEYS = [bytes([n]) * 32 for n in (3, 0, 250)]


def share(key: bytes, amount: int, tags: list[int], note: str) -> bytes:
    wide = b"".join(t.to_bytes(16, "little", signed=True) for t in tags)
    text = note.encode()
    return key + amount.to_bytes(16, "little") + struct.pack("<I", len(tags)) + wide + struct.pack("<I", len(text)) + text + struct.pack("<Q", 9)


def test_keys_and_wide_integers_inside_lists_of_structs(spark):
    shares = [(KEYS[0], 2**100, [-1, 5], "a"), (KEYS[1], 7, [], ""), (KEYS[2], 0, [-(2**90)], "é")]
    full = struct.pack("<I", 3) + b"".join(share(*s) for s in shares) + b"\x00"
    maybe = struct.pack("<I", 0) + b"\x01" + struct.pack("<I", 1) + share(*shares[0])
    fields = [{"name": "shares", "type": {"vec": {"defined": "Share"}}}, {"name": "late", "type": {"option": {"vec": {"defined": {"name": "Share"}}}}}]
    pairs = [(f["name"], f["type"]) for f in fields]
    rows = spark.createDataFrame([(1, full), (2, maybe), (3, None)], "id int, b binary").withColumn("r", F.expr(struct_sql(pairs, TYPES, "b")))
    out = rows.select("id", *(finalize(t, F.col("r.v")[n], TYPES).alias(n) for n, t in pairs))
    assert out.schema["shares"].dataType.simpleString() == spark_type_text(pairs[0][1], TYPES)
    got = {r.id: r for r in out.collect()}
    expected = [(b58encode_bytes(k), str(a), [str(t) for t in tags], note, 9) for k, a, tags, note in shares]
    assert [tuple(s) for s in got[1].shares] == expected and got[1].late is None
    assert got[2].shares == [] and [tuple(s) for s in got[2].late] == expected[:1]
    assert got[3].shares is None
    text = out.where("id = 2").select(json_object([(n, t, F.col(n)) for n, t in pairs], TYPES)).first()[0]
    assert json.loads(text)["late"][0]["holder"] == expected[0][0]


def test_enums_with_data(spark):
    types = TypeDefs(TYPES.defs | {
        "Order": {"kind": "enum", "variants": [
            {"name": "Open"},
            {"name": "Filled", "fields": [{"name": "byWhom", "type": "pubkey"}, {"name": "atPrice", "type": "u128"}, {"name": "size", "type": "u64"}]},
            {"name": "Split", "fields": ["i128", {"defined": "Order2"}]}]},
        "Order2": {"kind": "enum", "variants": [{"name": "None"}, {"name": "Raw", "fields": ["bytes"]}]},
    })
    filled = b"\x01" + KEYS[0] + (2**100).to_bytes(16, "little") + struct.pack("<Q", 7)
    split = b"\x02" + (-5).to_bytes(16, "little", signed=True) + b"\x01" + struct.pack("<I", 2) + b"\xab\x00"
    fields = [("one", {"defined": "Order"}), ("many", {"vec": {"defined": {"name": "Order"}}})]
    payloads = [b"\x00" + struct.pack("<I", 0), filled + struct.pack("<I", 2) + split + b"\x00", split + struct.pack("<I", 1) + filled, b"\x03", None]
    rows = spark.createDataFrame([(k, p) for k, p in enumerate(payloads)], "id int, b binary").withColumn("r", F.expr(struct_sql(fields, types, "b")))
    out = rows.select("id", "r.ok", *(finalize(t, F.col("r.v")[n], types).alias(n) for n, t in fields))
    assert [out.schema[n].dataType.simpleString() for n, _ in fields] == ["string", "array<string>"]
    texts = {r.id: r.text for r in out.where("ok").select("id", json_object([(n, t, F.col(n)) for n, t in fields], types).alias("text")).collect()}
    of_filled = {"Filled": {"byWhom": b58encode_bytes(KEYS[0]), "atPrice": str(2**100), "size": 7}}
    of_split = {"Split": {"0": -5, "1": {"Raw": {"0": "\\xab00"}}}}
    assert {k: json.loads(t) for k, t in texts.items()} == {
        0: {"one": "Open", "many": []}, 1: {"one": of_filled, "many": [of_split, "Open"]}, 2: {"one": of_split, "many": [of_filled]}}


def test_twenty_levels(spark):
    kind = "u8"
    for _ in range(20):
        kind = {"option": kind}
    frame = spark.createDataFrame([(b"\x01" * 20 + b"\x2a",), (b"\x01" * 19 + b"\x00",), (b"\x01" * 20,)], "b binary")
    got = frame.select(F.expr(struct_sql([("deep", kind)], TYPES, "b")).alias("r")).select("r.ok", "r.v.deep").collect()
    assert [(r.ok, r.deep) for r in got] == [(True, 42), (True, None), (False, None)]


def test_types_that_contain_themselves_are_violations(spark):
    def program(name: str, types: dict[str, object]) -> str:
        entries = [{"name": n, "type": {"kind": "struct", "fields": [{"name": "x", "type": t}]}} for n, t in types.items()]
        return json.dumps({"name": name, "version": "1", "instructions": [], "types": entries})

    loop = program("loop", {"A": {"vec": {"defined": "B"}}, "B": {"option": {"defined": {"name": "A"}}}, "C": {"defined": "A"}})
    tree = program("tree", {"A": {"vec": {"defined": "B"}}, "B": "u8", "C": {"defined": "A"}})
    defs = spark.createDataFrame(
        [(1, "loop.json", "p1", loop, dt.datetime(2024, 1, 1)), (2, "tree.json", "p2", tree, dt.datetime(2024, 1, 1))],
        "def_id long, file_name string, program_id string, idl_json string, landed_at timestamp",
    )
    found = {(r.def_id, r.rule, r.name) for r in definition_violations(defs).collect()}
    assert found == {(1, "recursive_type", "A"), (1, "recursive_type", "B")}
