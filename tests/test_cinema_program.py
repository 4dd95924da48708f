"""A small cinema program, from landed tables to stored ones.

The program, its calls and all values are made up for the test."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import json
import os
import struct
import tempfile

import pytest
from pyspark.sql import Row

from chainsift.functions.base58 import b58encode_bytes
from chainsift.operators import query as q
from chainsift.plans.backfill import BatchIndexer
from chainsift.plans.store import TableStore
from chainsift.queries.context import Source
from chainsift.queries.indexing import listing_entries

CINEMA, HALL, CLERK, GUEST = (b58encode_bytes(bytes([n]) * 32) for n in (41, 42, 43, 44))
KEYS = [GUEST, CLERK, HALL, CINEMA]


def _fields(**kinds: str) -> list[dict]:
    return [{"name": name, "type": kind} for name, kind in kinds.items()]


def _roles(*names: str) -> list[dict]:
    return [{"name": name, "isMut": True, "isSigner": False} for name in names]


DEFINITION = {
    "name": "cinema",
    "version": "3.1.4",
    "instructions": [
        {"name": "openHall", "accounts": _roles("hall", "clerk"), "args": _fields(rows="u16", film="string")},
        {"name": "sellSeat", "accounts": _roles("hall", "guest"), "args": _fields(row="u16", price="u32", discounted="bool")},
    ],
    "accounts": [{"name": "Hall", "type": {"kind": "struct", "fields": _fields(film="string", sold="u16", takings="u64")}}],
    "events": [{"name": "SeatSold", "fields": _fields(row="u16", guest="publicKey")}],
}


def _tag(space: str, name: str) -> bytes:
    return hashlib.sha256(f"{space}:{name}".encode()).digest()[:8]


def _text(value: str) -> bytes:
    return struct.pack("<I", len(value.encode())) + value.encode()


def _call(data: bytes, *roles: str) -> Row:
    return Row(programId=CINEMA, programIdIndex=3, accounts=list(roles), data=b58encode_bytes(data))


def _sale(row: int, price: int, discounted: bool) -> Row:
    return _call(_tag("global", "sellSeat") + struct.pack("<HI?", row, price, discounted), HALL, GUEST)


def _sold(row: int) -> str:
    return "Program data: " + base64.b64encode(_tag("event", "SeatSold") + struct.pack("<H", row) + bytes([44]) * 32).decode()


CALLS = [  # signature, slot, calls, rows sold
    ("opening", 7000, [_call(_tag("global", "openHall") + struct.pack("<H", 12) + _text("Ümläut"), HALL, CLERK)], []),
    ("pair", 7010, [_sale(3, 900, False), _sale(4, 450, True)], [3, 4]),
    ("single", 7033, [_sale(11, 880, False)], [11]),
]


@pytest.fixture(scope="module")
def indexed(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="cinema-")

    def land(name: str, rows: list) -> None:
        schema = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).schema
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))

    day = dt.datetime(2025, 6, 1)
    land("program_definitions", [{"def_id": 5, "file_name": "cinema.json", "program_id": CINEMA, "idl_json": json.dumps(DEFINITION), "landed_at": day}])
    land("raw_signatures", [{"signature": s, "slot": n, "ord": -n, "confirmation_status": "finalized"} for s, n, *_ in CALLS])
    land(
        "raw_transactions",
        [
            {
                "signature": s,
                "slot": n,
                "blockTime": 1_750_000_000 + n,
                "transaction": Row(signatures=[s], message=Row(accountKeys=KEYS, recentBlockhash="", instructions=calls)),
                "meta": Row(
                    err=None, fee=1, computeUnitsConsumed=1, preBalances=[], postBalances=[],
                    logMessages=[f"Program {CINEMA} invoke [1]", *map(_sold, rows), f"Program {CINEMA} success"], innerInstructions=[],
                ),
            }
            for s, n, calls, rows in CALLS
        ],
    )
    state = _tag("account", "Hall") + _text("Ümläut")
    seen = [("pair", 7010, 2, 1350), ("single", 7033, 3, 2230)]
    land(
        "raw_accounts",
        [
            {
                "pubkey": HALL, "slot": n, "owner": CINEMA, "lamports": 5, "executable": False, "signature": s,
                "data": bytearray(state + struct.pack("<HQ", sold, takings)), "source_kind": "transaction",
            }
            for s, n, sold, takings in seen
        ],
    )
    source = Source(spark, folder)
    indexer = BatchIndexer(source, TableStore(spark, tempfile.mkdtemp(prefix="cinema-store-")))
    result = indexer.run(listing_entries(source), context="cinema", stop_on_missing=True)
    assert (result.aborted, result.processed) == (False, 3)
    return indexer


def test_calls_are_typed(indexed):
    sales = indexed.table("cinema_ix_sell_seat")
    assert sorted((r["row"], r.price, r.discounted) for r in sales.collect()) == [(3, 900, False), (4, 450, True), (11, 880, False)]
    assert q.apply_filters(sales, {"price": q.Range(500, None)}).count() == 2
    (opened,) = indexed.table("cinema_ix_open_hall").collect()
    assert (opened["rows"], opened.film, opened.acc_clerk) == (12, "Ümläut", CLERK)


def test_events_name_the_guest(indexed):
    assert sorted((r["row"], r.guest) for r in indexed.table("cinema_evt_seat_sold").collect()) == [(3, GUEST), (4, GUEST), (11, GUEST)]


def test_latest_state_is_the_last_sale(indexed):
    assert indexed.history().count() == 2
    (hall,) = indexed.latest().collect()
    assert json.loads(hall.fields_json) == {"film": "Ümläut", "sold": 3, "takings": 2230}
