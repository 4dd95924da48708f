"""Account histories, their changes and as-of joins against plain Python."""

from __future__ import annotations

import json
import random
import re
import struct
from collections import Counter, defaultdict

import pytest

from chainsift.functions.base58 import b58encode_bytes
from chainsift.operators.accounts import eligible_observations
from chainsift.operators.asof import with_state_before
from chainsift.queries import accounts, correlations, decode, store
from chainsift.queries.context import source
from chainsift.queries.decode import ix_table_unstake


def receipt_versions(spark, folder: str) -> dict:
    """(pubkey, source_ref) -> (slot, lamports, owner, pool, amount, locked_until)."""
    src = source(spark, folder)
    program, receipt = src.program_id("tidepool"), src.obj("tidepool", "account", "StakeReceipt")
    touched = {}
    for t in src.raw_tx.select("signature", "slot", "transaction.message.accountKeys", "meta").collect():
        if t.meta is not None and t.meta.err is None:
            keys = [json.loads(k)["pubkey"] if k.startswith("{") else k for k in t.accountKeys]
            touched[t.signature] = (t.slot, set(keys))
    best: dict = {}
    for a in src.raw_accounts.where("not executable").collect():
        data = bytes(a.data)
        if a.owner != program or data[:8].hex() != receipt.discriminator or len(data) < 88:
            continue
        if a.source_kind == "snapshot":
            ref, slot = f"snapshot:{a.slot}", a.slot
        elif a.signature in touched and a.pubkey in touched[a.signature][1]:
            ref, slot = f"transaction:{a.signature}", touched[a.signature][0]
        else:
            continue
        rank = (a.slot, a.lamports, data)
        if (a.pubkey, ref) not in best or rank > best[a.pubkey, ref][0]:
            amount, until = struct.unpack("<Qq", data[72:88])
            best[a.pubkey, ref] = (rank, (slot, a.lamports, b58encode_bytes(data[8:40]), b58encode_bytes(data[40:72]), amount, until))
    return {key: row for key, (_, row) in best.items()}


@pytest.fixture(scope="module")
def receipts(spark, odd) -> dict:
    return receipt_versions(spark, odd)


def test_receipt_history(spark, odd, receipts):
    rows = store.account_decode_receipt_history(spark, odd).collect()
    assert len(rows) == len(receipts) > 0
    assert {(r.pubkey, r.source_ref): (r.slot, r.lamports, r.owner_key, r.pool, int(r.amount), int(r.locked_until)) for r in rows} == receipts


def test_observations_are_decoded_after_the_join(spark, odd):
    plan = store.standing_history(source(spark, odd))._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("hex(" in line for line in filters)


def test_only_snapshots_keep_untouched_observations(spark, odd):
    src = source(spark, odd)
    touched = spark.createDataFrame([("s", "k", 1)], "signature string, pubkey string, tx_slot long")

    def is_inner(snapshots: bool) -> bool:
        found = eligible_observations(touched, src.raw_accounts, src.programs, snapshots)
        return "Join Inner" in found._jdf.queryExecution().optimizedPlan().toString()

    assert is_inner(False) and not is_inner(True)


def test_unstake_prior_receipt(spark, odd, receipts):
    known = defaultdict(list)
    for (pubkey, ref), row in receipts.items():
        known[pubkey].append((row[0], ref, row[4], row[5]))
    expected = []
    for call in ix_table_unstake(spark, odd).collect():
        prior = max((v for v in known[call.acc_receipt] if v[0] < call.slot), default=(None,) * 4)
        expected.append((call.signature, call.instruction_index, call.slot, call.acc_receipt, call.amount, *prior))
    found = [tuple(r) for r in store.unstake_prior_receipt(spark, odd).collect()]
    assert sorted(found, key=repr) == sorted(
        ((*row[:7], *(v if v is None else type(row[4])(v) for v in row[7:])) for row in expected), key=repr)
    assert any(row[5] for row in found)


def test_account_field_changes(spark, odd):
    versions = defaultdict(list)
    for r in accounts.account_history_append(spark, odd).collect():
        versions[r.pubkey, r.account_type].append((r.slot, r.source_ref.encode(), json.loads(r.fields_json)))

    def text(value) -> str:
        return json.dumps(value, ensure_ascii=False, separators=(",", ":"))

    expected = {
        (pubkey, kind, ref.decode(), name, slot, before_ref.decode(), text(before[name]), text(value))
        for (pubkey, kind), rows in versions.items()
        for (_, before_ref, before), (slot, ref, fields) in zip(sorted(rows, key=lambda r: r[:2]), sorted(rows, key=lambda r: r[:2])[1:])
        for name, value in fields.items() if value != before[name]
    }
    found = [tuple(r) for r in store.account_field_changes(spark, odd).collect()]
    assert len(found) == len(expected) > 0 and set(found) == expected


def test_state_before_of_hot_and_missing_keys(spark):
    rng = random.Random(8)
    keys = ["hot"] * 8 + ["b", "c", None]
    rows = [(rng.choice(keys), rng.randint(0, 60), k % 500) for k in range(900)]
    states = [(rng.choice(keys), rng.randint(0, 60), f"t{k:04}", k) for k in range(700)] + [("only", 1, "t", 0)]
    found = with_state_before(
        spark.createDataFrame(rows, "key string, slot long, n int").repartition(7),
        spark.createDataFrame(states, "key string, slot long, ref string, v int").repartition(5), "key", "slot", "ref")
    expected = []
    for key, slot, n in rows:
        prior = max((s[1:] for s in states if key is not None and s[0] == key and s[1] < slot), default=(None,) * 3)
        expected.append((key, slot, n, *prior))
    assert sorted((tuple(r) for r in found.select("key", "slot", "n", "state.slot", "state.ref", "state.v").collect()), key=repr) == sorted(expected, key=repr)


def test_transaction_documents(spark, odd):
    """Documents hold what the tables of calls, events and states hold."""
    documents = {r.signature: r for r in correlations.transaction_documents(spark, odd).collect()}
    records = {r.signature: r for r in decode.tx_records(spark, odd).collect()}
    assert {k: (d.slot, d.block_time, d.success) for k, d in documents.items()} == {
        k: (r.slot, r.block_time, r.success) for k, r in records.items()}
    stakes = {(r.signature, r.instruction_index): int(r.amount) for r in decode.ix_table_stake(spark, odd).collect()}
    nested = {(k, c.instruction_index): int(json.loads(c.args_json)["amount"])
              for k, d in documents.items() for c in d.instructions if c.instruction == "stake"}
    assert nested == stakes
    staked = {(r.signature, r.event_index) for r in decode.evt_table_staked(spark, odd).collect()}
    assert {(k, e.event_index) for k, d in documents.items() for e in d.events if e.event == "Staked"} == staked
    states = {(r.signature, r.pubkey, r.account_type, r.fields_json) for r in accounts.account_refresh_from_transactions(spark, odd).collect()}
    assert {(k, *a) for k, d in documents.items() for a in d.accounts} == states
    for d in documents.values():
        assert [a.pubkey for a in d.accounts] == sorted(a.pubkey for a in d.accounts)
        assert [c.instruction_index for c in d.instructions] == sorted(c.instruction_index for c in d.instructions)


def test_failure_reasons(spark, odd):
    src = source(spark, odd)
    line = re.compile(r"Program (\S+) failed: custom program error: 0x([0-9a-fA-F]{1,8})")
    counts: dict = Counter()
    failed = {r.signature: r.meta.logMessages for r in src.raw_tx.where("meta.err IS NOT NULL").select("signature", "meta").collect()}
    for logs in failed.values():
        found = next((m for m in map(line.fullmatch, logs or []) if m), None)
        counts[(found[1], int(found[2], 16)) if found else (None, None)] += 1
    rows = correlations.failed_transaction_reasons(spark, odd).collect()
    assert {(r.program_id, r.code): r.transactions for r in rows} == counts
    listed = {(p.program_id, e["code"]): (e["name"], e["msg"]) for p in src.catalogue.chosen.select("program_id", "idl_json").collect()
              for e in json.loads(p.idl_json).get("errors", [])}
    assert all((r.error_name, r.error_message) == listed.get((r.program_id, r.code), (None, None)) for r in rows)


def test_pools_and_closed_accounts(spark, odd):
    latest = {r.pubkey: r for r in accounts.account_latest_state(spark, odd).collect()}
    ok = {r.signature: r.slot for r in decode.tx_records(spark, odd).collect() if r.success}
    flows = defaultdict(lambda: [0, 0])
    for side, table in enumerate((decode.ix_table_stake, decode.ix_table_unstake)):
        for call in table(spark, odd).collect():
            if call.signature in ok and call.acc_pool is not None:
                flows[call.acc_pool][side] += int(call.amount)
    reported = {k: int(json.loads(r.fields_json)["totalStaked"]) for k, r in latest.items() if r.account_type == "Pool"}
    expected = {
        k: (*flows[k], reported.get(k), None if k not in reported else reported[k] - flows[k][0] + flows[k][1])
        for k in flows.keys() | reported.keys()
    }
    rows = correlations.pool_flow_vs_state(spark, odd).collect()
    assert {r.pool: tuple(None if v is None else int(v) for v in r[1:]) for r in rows} == expected and len(rows) == len(expected)
    refs = defaultdict(list)
    for r in accounts.account_history_append(spark, odd).collect():
        refs[r.pubkey].append((r.slot, r.source_ref))
    closures = defaultdict(list)
    touched = {(r.signature, r.pubkey) for r in decode.touched_accounts(spark, odd).collect()}
    for a in source(spark, odd).raw_accounts.where("source_kind = 'transaction' AND lamports = 0 AND length(data) = 0").collect():
        if a.signature in ok and (a.signature, a.pubkey) in touched:
            closures[a.pubkey].append((ok[a.signature], f"transaction:{a.signature}"))
    closed = {}
    for pubkey, places in refs.items():
        later = [c for c in closures[pubkey] if c > max(places)]
        if later:
            closed[pubkey] = (latest[pubkey].account_type, max(places)[0], min(later)[0], min(later)[1].split(":")[1])
    assert {r.pubkey: tuple(r[1:]) for r in correlations.closed_accounts(spark, odd).collect()} == closed
