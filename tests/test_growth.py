"""Growth of programs and totals of pools, against plain Python."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from chainsift.operators import accounts as acc
from chainsift.operators import transactions as tx
from chainsift.queries.context import TIDEPOOL, source
from chainsift.queries.growth import EPOCH_SLOTS, pool_totals_over_time, program_user_growth
from chainsift.queries.store import standing_history


def test_program_user_growth(spark, odd):
    src = source(spark, odd)
    records = {r.signature: r for r in tx.transaction_records(src.raw_tx).withColumn("day", F.to_date("block_time")).collect()}
    payers = {r.signature: r.pubkey for r in tx.account_keys(src.raw_tx).where("position = 0").collect()}
    fees = {r.signature: r.fee or 0 for r in src.raw_tx.select("signature", "meta.fee").collect()}
    calls = {(r.program_id, r.signature) for r in tx.flatten_instructions(src.raw_tx, src.programs.ids).collect()}
    days, first = defaultdict(list), {}
    for program, signature in calls:
        day = records[signature].day
        days[program, day].append(signature)
        if (payer := payers.get(signature)) is not None:
            first[program, payer] = min(first.get((program, payer), (True,)), (day is None, day) if day else (True,))
    expected = {
        (program, day): (
            len(signatures), sum(not records[s].success for s in signatures),
            len(users := {payers[s] for s in signatures if payers.get(s) is not None}),
            sum(first[program, u] == ((False, day) if day else (True,)) for u in users), sum(fees[s] for s in signatures))
        for (program, day), signatures in days.items()
    }
    found = program_user_growth(spark, odd).collect()
    assert len(found) == len(expected) > 2
    assert {(r.program_id, r.day): (r.transactions, r.failed, r.users, r.new_users, int(r.fees)) for r in found} == expected


def test_pool_totals_over_time(spark, odd):
    src = source(spark, odd)
    history = acc.typed_history(standing_history(src), src.obj(TIDEPOOL, "account", "Pool"), src.programs).collect()
    epochs = sorted({r.slot // EPOCH_SLOTS for r in history})
    expected = {}
    for pool in {r.pubkey for r in history}:
        own = sorted((r for r in history if r.pubkey == pool), key=lambda r: (r.slot, r.source_ref.encode()))
        before = None
        for epoch in epochs:
            if known := [r for r in own if r.slot // EPOCH_SLOTS <= epoch]:
                total = int(known[-1].total_staked)
                inside = sum(r.slot // EPOCH_SLOTS == epoch for r in own)
                expected[pool, epoch] = (total, known[-1].staker_count, inside, None if before is None else total - before)
                before = total
    found = pool_totals_over_time(spark, odd).collect()
    assert len(found) == len(expected) > 0
    assert {
        (r.pool, r.epoch): (int(r.total_staked), r.staker_count, r.observations, None if r.change is None else int(r.change))
        for r in found
    } == expected
