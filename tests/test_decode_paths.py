"""Instruction numbering, account resolution and event attribution on
transactions built by the test, plus catalogue facts of the landed
definitions."""

from __future__ import annotations

import base64
import hashlib
import os
import struct

from pyspark.sql import Row
from pyspark.sql import functions as F

from chainsift.functions.base58 import b58encode_bytes
from chainsift.functions.borsh import TypeDefs
from chainsift.operators import events as ev
from chainsift.operators import transactions as tx
from chainsift.plans.program import ObjectSpec, ProgramSpec, Programs

# Made-up keys for the test (base58 of fixed byte patterns).
PROG = b58encode_bytes(bytes([7] * 32))
OTHER = b58encode_bytes(bytes([9] * 32))
PAYER = b58encode_bytes(bytes([1] * 32))
ACC = b58encode_bytes(bytes([2] * 32))


def disc(ns: str, name: str) -> bytes:
    return hashlib.sha256(f"{ns}:{name}".encode()).digest()[:8]


def programs() -> Programs:
    spec = ProgramSpec(PROG, "demo", "1", 1, TypeDefs({}))
    spec.objects = [
        ObjectSpec(PROG, "demo", "instruction", "poke", 0, disc("global", "poke").hex(), False,
                   accounts=["target", "payer"], fields=[("amount", "u64")]),
        ObjectSpec(PROG, "demo", "event", "Poked", 0, disc("event", "Poked").hex(), False,
                   fields=[("amount", "u64")]),
    ]
    return Programs({PROG: spec})


def ix(program_id, index, accounts, data):
    return Row(programId=program_id, programIdIndex=index, accounts=accounts, data=data)


def raw_frame(spark, rows):
    schema = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "raw_transactions.parquet")).schema
    return spark.createDataFrame(rows, schema)


def meta(logs, inner=None, err=None):
    return Row(err=err, fee=5000, computeUnitsConsumed=1, preBalances=[], postBalances=[], logMessages=logs,
               innerInstructions=inner)


def data_b58(name: str, amount: int) -> str:
    return b58encode_bytes(disc("global", name) + struct.pack("<Q", amount))


def event_b64(amount: int, name: str = "Poked") -> str:
    return base64.b64encode(disc("event", name) + struct.pack("<Q", amount)).decode()


def test_instruction_numbering_and_accounts(spark):
    keys = [PAYER, '{"pubkey": "%s", "signer": false, "writable": true}' % ACC, PROG, OTHER]
    message = Row(accountKeys=keys, recentBlockhash="h", instructions=[
        ix(None, 2, ["1", "0"], data_b58("poke", 5)),       # top-level 0, program from the key list
        ix(OTHER, 3, [], "1"),                               # top-level 1, another program
    ])
    inner = [Row(index=0, instructions=[ix(None, 2, [ACC, "7"], "[1,2,3]")])]  # inner 0 of group 0
    rows = [Row(signature="sigA", slot=10, blockTime=0, transaction=Row(signatures=["sigA"], message=message),
                meta=meta([], inner))]
    flat = tx.flatten_instructions(raw_frame(spark, rows), [PROG]).collect()
    got = sorted((r.instruction_index, r.is_inner, r.inner_group, r.inner_position, tuple(r.accounts)) for r in flat)
    assert got == [(0, False, None, None, (ACC, PAYER)), (2, True, 0, 0, (ACC, None))]
    routed = {r.instruction_index: r for r in tx.route_instructions(
        tx.flatten_instructions(raw_frame(spark, rows), [PROG]), programs()).collect()}
    assert routed[0].instruction == "poke" and routed[0].reason is None
    assert routed[2].instruction is None and routed[2].reason == "short_payload"


def test_event_attribution(spark):
    logs = [
        f"Program {OTHER} invoke [1]",
        f"Program data: {event_b64(1)}",                  # emitted by another program: not ours
        f"Program {PROG} invoke [2]",
        f"Program data: {event_b64(2)}",                  # ours, event 0
        "Program data: not base64!",                      # ours, bad encoding, no number
        f"Program data: {event_b64(3, 'Unknown')}",      # ours, unknown discriminator
        f"Program {OTHER} invoke [3]",
        f"Program data: {event_b64(4)}",                  # foreign frame nested in ours
        f"Program {OTHER} success",
        f"Program data: {event_b64(5)}",                  # ours again, event 1
        f"Program {PROG} success",
        f"Program {OTHER} success",
        f"Program data: {event_b64(6)}",                  # outside every frame
    ]
    message = Row(accountKeys=[PAYER, PROG], recentBlockhash="h", instructions=[])
    rows = [
        Row(signature="sigE", slot=11, blockTime=1700000000, transaction=Row(signatures=["sigE"], message=message),
            meta=meta(logs, err='{"InstructionError": [0, "x"]}')),
        Row(signature="sigN", slot=12, blockTime=None, transaction=Row(signatures=["sigN"], message=message),
            meta=meta(None)),
    ]
    events = ev.extract_events(raw_frame(spark, rows), programs()).collect()
    got = sorted((r.signature, r.event_index, r.event, struct.unpack("<Q", bytes(r.payload))[0]) for r in events)
    assert got == [("sigE", 0, "Poked", 2), ("sigE", 1, "Poked", 5)]
    cands = ev.event_candidates(raw_frame(spark, rows), programs()).collect()
    reasons = sorted((r.line, r.reason) for r in cands)
    assert reasons == [(3, None), (4, "bad_encoding"), (5, "unknown_discriminator"), (9, None)]


def test_touched_keys_in_first_seen_order(spark):
    rows = spark.createDataFrame([(1, ["a", None, "b", "a", None, "p"]), (2, []), (3, None)], "id int, keys array<string>")
    found = {r.id: r.t for r in rows.select("id", tx.touched_col(F.col("keys"), ["p"]).alias("t")).collect()}
    assert found == {1: [("a", 0), (None, 1), ("b", 2)], 2: [], 3: None}
    # One look at each key, not one at each pair of keys.
    plan = rows.select(tx.touched_col(F.col("keys"), ["p"]))._jdf.queryExecution().optimizedPlan().toString()
    assert "exists(" not in plan
