"""Decoded tables of the landed sample compared with a plain-Python reading
of the same rows (brute force over collected raw rows)."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct

from chainsift.functions.base58 import b58decode_text, b58encode_bytes
from chainsift.queries import decode as dq
from chainsift.queries.context import source


def _disc(ns: str, name: str) -> bytes:
    return hashlib.sha256(f"{ns}:{name}".encode()).digest()[:8]


def _keys(tx) -> list:
    return [json.loads(k)["pubkey"] if k.startswith("{") else k for k in tx.transaction.message.accountKeys]


def _bytes(data):
    if data is None:
        return None
    if data.lstrip().startswith("["):
        try:
            values = json.loads(data)
        except ValueError:
            return None
        return bytes(values) if all(isinstance(v, int) and 0 <= v <= 255 for v in values) else None
    return b58decode_text(data)


def _calls(tx, program: str):
    keys = _keys(tx)
    top = tx.transaction.message.instructions or []
    out = []

    def resolve(accounts):
        res = []
        for a in accounts or []:
            if re.fullmatch(r"[0-9]{1,3}", a):
                i = int(a)
                res.append(keys[i] if i < len(keys) else None)
            else:
                res.append(a)
        return res

    for i, ix in enumerate(top):
        pid = ix.programId or (keys[ix.programIdIndex] if 0 <= ix.programIdIndex < len(keys) else None)
        if pid == program:
            out.append((i, resolve(ix.accounts), ix.data))
    if tx.meta is not None:
        for group in tx.meta.innerInstructions or []:
            for j, ix in enumerate(group["instructions"] or []):
                pid = ix.programId or (keys[ix.programIdIndex] if 0 <= ix.programIdIndex < len(keys) else None)
                if pid == program:
                    out.append((len(top) + group["index"] * 1000 + j, resolve(ix.accounts), ix.data))
    return out


def test_stake_calls_match_python(spark, sf0001):
    src = source(spark, sf0001)
    program = src.program_id("tidepool")
    want = _disc("global", "stake")
    expected = set()
    seen = set()
    for tx in src.raw_tx.collect():
        if tx.signature in seen:
            continue
        seen.add(tx.signature)
        for index, accounts, data in _calls(tx, program):
            raw = _bytes(data)
            if raw is None or raw[:8] != want or len(raw) < 8 + 10:
                continue
            amount, lock = struct.unpack_from("<QH", raw, 8)
            names = (accounts + [None] * 5)[:5]
            expected.add((tx.signature, index, *names, amount, lock))
    got = {(r.signature, r.instruction_index, r.acc_pool, r.acc_staker, r.acc_receipt, r.acc_staker_token,
            r.acc_token_program, int(r.amount), r.lock_days) for r in dq.ix_table_stake(spark, sf0001).collect()}
    assert got == expected and expected


def test_staked_events_match_python(spark, sf0001):
    src = source(spark, sf0001)
    programs = set(src.programs.ids)
    program = src.program_id("tidepool")
    staked = _disc("event", "Staked")
    event_discs = {(o.program_id, o.discriminator) for o in src.programs.objects("event")}
    expected = set()
    seen = set()
    for tx in src.raw_tx.collect():
        if tx.signature in seen or tx.meta is None or tx.meta.logMessages is None:
            continue
        seen.add(tx.signature)
        stack, index = [], 0
        for line in tx.meta.logMessages:
            m = re.fullmatch(r"Program (\S+) invoke \[[0-9]+\]", line)
            if m:
                stack.append(m.group(1))
            elif re.fullmatch(r"Program (\S+) success", line) or re.match(r"Program (\S+) failed", line):
                if stack:
                    stack.pop()
            elif line.startswith("Program data: ") and stack and stack[-1] in programs:
                text = line[len("Program data: "):]
                if not re.fullmatch(r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", text):
                    continue
                raw = base64.b64decode(text)
                if len(raw) < 8 or (stack[-1], raw[:8].hex()) not in event_discs:
                    continue
                if stack[-1] == program and raw[:8] == staked and len(raw) >= 8 + 48:
                    staker = b58encode_bytes(raw[8:40])
                    amount, at = struct.unpack_from("<Qq", raw, 40)
                    expected.add((tx.signature, index, staker, amount, at))
                index += 1
    got = {(r.signature, r.event_index, r.staker, int(r.amount), int(r.at))
           for r in dq.evt_table_staked(spark, sf0001).collect()}
    assert got == expected and expected


def test_pool_accounts_match_python(spark, sf0001):
    src = source(spark, sf0001)
    pool = src.obj("tidepool", "account", "Pool")
    expected = set()
    for r in src.raw_accounts.collect():
        data = bytes(r.data)
        if r.owner != pool.program_id or r.executable or data[:8].hex() != pool.discriminator or len(data) < 8 + 57:
            continue
        admin = b58encode_bytes(data[8:40])
        total, capacity, count, is_open, bump, fee, status = struct.unpack_from("<QQIBBHB", data, 40)
        if is_open > 1 or status > 2:
            continue
        expected.add((r.pubkey, r.slot, r.source_kind, r.signature, r.lamports, admin, total, capacity, count,
                      bool(is_open), bump, fee, ["Open", "Frozen", "Draining"][status]))
    got = {(r.pubkey, r.slot, r.source_kind, r.signature, r.lamports, r.admin, int(r.total_staked), int(r.capacity),
            r.staker_count, r.is_open, r.bump, r.fee_bps, r.status) for r in dq.account_decode_pool(spark, sf0001).collect()}
    assert got == expected and expected


def test_b58_roundtrip_matches_python(spark, sf0001):
    src = source(spark, sf0001)
    texts = {r.signature for r in src.raw_tx.select("signature").collect()} | {
        r.pubkey for r in src.raw_accounts.select("pubkey").collect()}
    expected = set()
    for t in texts:
        raw = b58decode_text(t)
        again = b58encode_bytes(raw) if raw is not None else None
        expected.add((t, len(raw) if raw is not None else None, again, again == t))
    got = {(r.text, r.n_bytes, r.reencoded, r.ok) for r in dq.b58_roundtrip(spark, sf0001).collect()}
    assert got == expected
    assert all(ok for _t, _n, _r, ok in got)
