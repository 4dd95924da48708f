"""Column functions: base58, identifier cleaning, Borsh decoding, JSON values."""

from __future__ import annotations

import hashlib
import json
import random
import struct
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainsift.functions import base58 as b58
from chainsift.functions.borsh import TypeDefs, finalize
from chainsift.functions.borsh_sql import struct_sql
from chainsift.functions.jsonview import json_object
from chainsift.functions.names import clean_name, clean_name_col


# -- base58 -------------------------------------------------------------------

def test_base58_known_values():
    assert b58.b58encode_bytes(bytes(32)) == "1" * 32
    assert b58.b58encode_bytes(b"\x00\x01") == "12"
    assert b58.b58decode_text("12") == b"\x00\x01"
    assert b58.b58decode_text("") == b""
    assert b58.b58decode_text("0OIl") is None


def test_base58_round_trip_random():
    rng = random.Random(7)
    for _ in range(2000):
        n = rng.choice([0, 1, 2, 31, 32, 64])
        data = bytes(rng.randrange(256) for _ in range(n))
        if rng.random() < 0.2:
            data = b"\x00" * rng.randrange(4) + data
        assert b58.b58decode_text(b58.b58encode_bytes(data)) == data


def test_base58_columns(spark):
    df = spark.createDataFrame([("11111111111111111111111111111111",), ("3yZe7d",), ("bad0",), (None,)], "t string")
    rows = df.select("t", b58.b58encode(b58.b58decode(F.col("t"))).alias("r"), b58.is_base58_key(F.col("t")).alias("k"))
    got = {r.t: (r.r, r.k) for r in rows.collect()}
    assert got["11111111111111111111111111111111"] == ("11111111111111111111111111111111", True)
    assert got["3yZe7d"] == ("3yZe7d", False)
    assert got["bad0"] == (None, False)
    assert got[None] == (None, False)


# -- identifier cleaning ------------------------------------------------------

NAMES = ["feeBps", "fee_bps", "HTTPServer", "__a__b__", "", "Ωmega", "tokenProgram", "a1B2C", "x" * 80,
         "systemProgram", "ABC", "snake_case_already", "with space", "tab\tname", "ÉCOLE", "v2Pool"]


def test_clean_name_rules():
    assert clean_name("feeBps") == "fee_bps"
    assert clean_name("HTTPServer") == "httpserver"
    assert clean_name("__a__b__") == "a_b"
    assert clean_name("") == "unnamed"
    assert clean_name("Ωmega") == "mega"
    long = clean_name("x" * 80)
    assert len(long) == 63 and long.startswith("x" * 54 + "_")
    assert long.endswith(hashlib.sha1(("x" * 80).encode()).hexdigest()[:8])
    for n in NAMES:
        assert clean_name(clean_name(n)) == clean_name(n)


def test_clean_name_column_matches_python(spark):
    df = spark.createDataFrame([(n,) for n in NAMES], "n string")
    got = {r.n: r.c for r in df.select("n", clean_name_col(F.col("n")).alias("c")).collect()}
    assert got == {n: clean_name(n) for n in NAMES}


# -- Borsh ----------------------------------------------------------------------

def enc_str(s: str) -> bytes:
    b = s.encode("utf-8")
    return struct.pack("<I", len(b)) + b


TYPES = TypeDefs({
    "Status": {"kind": "enum", "variants": [{"name": "Open"}, {"name": "Frozen"}, {"name": "Draining"}]},
    "Inner": {"kind": "struct", "fields": [{"name": "who", "type": "publicKey"}, {"name": "n", "type": "u16"}]},
})
FIELDS = [
    ("flag", "bool"), ("a8", "u8"), ("b8", "i8"), ("a16", "u16"), ("b16", "i16"), ("a32", "u32"), ("b32", "i32"),
    ("a64", "u64"), ("b64", "i64"), ("big", "u128"), ("sbig", "i128"), ("f", "f32"), ("d", "f64"),
    ("key", "publicKey"), ("name", "string"), ("maybe", {"option": "u16"}), ("note", {"option": "string"}),
    ("tags", {"vec": "string"}), ("nums", {"vec": "u64"}), ("badges", {"array": ["u8", 4]}),
    ("status", {"defined": "Status"}), ("inner", {"defined": "Inner"}), ("blob", "bytes"),
]


def encode_row(rng: random.Random) -> tuple[bytes, dict]:
    v = {
        "flag": rng.random() < 0.5, "a8": rng.randrange(256), "b8": rng.randrange(-128, 128),
        "a16": rng.randrange(1 << 16), "b16": rng.randrange(-(1 << 15), 1 << 15),
        "a32": rng.randrange(1 << 32), "b32": rng.randrange(-(1 << 31), 1 << 31),
        "a64": rng.choice([0, (1 << 64) - 1, rng.randrange(1 << 64)]),
        "b64": rng.choice([-(1 << 63), (1 << 63) - 1, rng.randrange(-(1 << 63), 1 << 63)]),
        "big": rng.choice([(1 << 128) - 1, rng.randrange(1 << 128)]),
        "sbig": rng.randrange(-(1 << 127), 1 << 127),
        "f": rng.choice([0.5, -2.25, 1024.0]), "d": rng.choice([-1.5, 3.141592653589793, 1e300, 0.0]),
        "key": bytes(rng.randrange(256) for _ in range(32)),
        "name": rng.choice(["", "plain", "Ünïcødé ✓", "x" * 300]),
        "maybe": rng.choice([None, rng.randrange(1 << 16)]), "note": rng.choice([None, "", "hé"]),
        "tags": [rng.choice(["a", "", "zoë", "dup"]) for _ in range(rng.randrange(4))],
        "nums": [rng.randrange(1 << 64) for _ in range(rng.randrange(3))],
        "badges": [rng.randrange(256) for _ in range(4)], "status": rng.randrange(3),
        "inner": (bytes(rng.randrange(256) for _ in range(32)), rng.randrange(1 << 16)),
        "blob": bytes(rng.randrange(256) for _ in range(rng.randrange(5))),
    }
    p = struct.pack("<?BbHhIiQq", v["flag"], v["a8"], v["b8"], v["a16"], v["b16"], v["a32"], v["b32"], v["a64"],
                    v["b64"])
    p += v["big"].to_bytes(16, "little") + v["sbig"].to_bytes(16, "little", signed=True)
    p += struct.pack("<fd", v["f"], v["d"]) + v["key"] + enc_str(v["name"])
    p += b"\x00" if v["maybe"] is None else b"\x01" + struct.pack("<H", v["maybe"])
    p += b"\x00" if v["note"] is None else b"\x01" + enc_str(v["note"])
    p += struct.pack("<I", len(v["tags"])) + b"".join(enc_str(t) for t in v["tags"])
    p += struct.pack("<I", len(v["nums"])) + b"".join(struct.pack("<Q", n) for n in v["nums"])
    p += bytes(v["badges"]) + bytes([v["status"]]) + v["inner"][0] + struct.pack("<H", v["inner"][1])
    p += struct.pack("<I", len(v["blob"])) + v["blob"]
    return p, v


def decode_frame(spark, payloads: list):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, p binary")
    staged = df.select("i", F.expr(struct_sql(FIELDS, TYPES, "p")).alias("r"))
    cols = [finalize(t, F.col("r.v")[n], TYPES).alias(n) for n, t in FIELDS]
    return {r.i: r for r in staged.select("i", F.col("r.ok").alias("ok"), *cols).collect()}


def test_borsh_round_trip(spark):
    rng = random.Random(11)
    encoded = [encode_row(rng) for _ in range(60)]
    got = decode_frame(spark, [p + b"\xff\xff" for p, _ in encoded])  # trailing bytes are ignored
    for i, (_p, v) in enumerate(encoded):
        r = got[i]
        assert r.ok
        for name in ("flag", "a8", "b8", "a16", "b16", "a32", "b32", "name", "maybe", "note", "tags", "blob"):
            assert getattr(r, name) == (bytearray(v[name]) if name == "blob" else v[name]), name
        assert int(r.a64) == v["a64"] and int(r.b64) == v["b64"]
        assert r.big == str(v["big"]) and r.sbig == str(v["sbig"])
        assert r.f == pytest.approx(v["f"]) and r.d == pytest.approx(v["d"])
        assert r.key == b58.b58encode_bytes(v["key"])
        assert [int(x) for x in r.nums] == v["nums"]
        assert list(r.badges) == v["badges"]
        assert r.status == ["Open", "Frozen", "Draining"][v["status"]]
        assert r.inner.who == b58.b58encode_bytes(v["inner"][0]) and r.inner.n == v["inner"][1]


def test_borsh_rejects_odd_payloads(spark):
    rng = random.Random(3)
    good, _v = encode_row(rng)
    head = struct.pack("<?BbHhIiQq", True, 1, 1, 1, 1, 1, 1, 1, 1)
    bad_bool = b"\x02" + good[1:]
    cut = good[:-3]
    # string length running far past the payload
    huge_len = head + bytes(32) + bytes(8) + struct.pack("<fd", 0, 0) + bytes(32) + struct.pack("<I", 0xFFFFFFF0)
    bad_utf8 = head + bytes(32) + bytes(8) + struct.pack("<fd", 0, 0) + bytes(32) + struct.pack("<I", 2) + b"\xff\xfe"
    got = decode_frame(spark, [good, bad_bool, cut, huge_len, bad_utf8, b"", None])
    assert got[0].ok
    for i in range(1, 7):
        assert not got[i].ok, i


def test_json_view_numbers_keys_and_bytes(spark):
    types = TypeDefs({})
    df = spark.createDataFrame(
        [(Decimal(9007199254740991), Decimal(9007199254740992), "k€y", bytearray(b"\x01\xab"), None)],
        "small decimal(20,0), large decimal(20,0), text string, blob binary, missing int",
    )
    parts = [("small", "u64", F.col("small")), ("large", "u64", F.col("large")), ("txt", "string", F.col("text")),
             ("blob", "bytes", F.col("blob")), ("none", {"option": "u16"}, F.col("missing"))]
    out = df.select(json_object(parts, types).alias("j")).collect()[0].j
    assert out == '{"small":9007199254740991,"large":"9007199254740992","txt":"k€y","blob":"\\\\x01ab","none":null}'
    assert json.loads(out)["blob"] == "\\x01ab"
