"""Laws of the batch indexer and the streaming jobs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chainsift.operators import accounts as acc
from chainsift.operators import decode as dec
from chainsift.operators import transactions as tx
from chainsift.plans.backfill import BatchIndexer
from chainsift.plans.store import TableStore
from chainsift.queries import decode as dq
from chainsift.queries import indexing as iq
from chainsift.queries.context import source
from chainsift.streaming import jobs
from tests.helpers import rows_of


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"chainsift-{prefix}-")


def snapshot(idx: BatchIndexer) -> dict:
    """Contents of every generated table, without write times."""
    out = {"transactions": rows_of(idx.transactions().drop("indexed_at").collect())}
    for o in idx.programs.objects("instruction") + idx.programs.objects("event"):
        t = idx.table(o.table)
        out[o.table] = rows_of(t.drop("indexed_at").collect()) if t is not None else []
    out["history"] = rows_of(idx.history().collect())
    out["latest"] = rows_of(idx.latest().collect())
    out["state"] = sorted((r.key, r.value) for r in idx.state().collect() if not r.key.startswith("batch_"))
    return out


def test_rerun_changes_nothing(spark, sf0001):
    src = source(spark, sf0001)
    idx = BatchIndexer(src, TableStore(spark, fresh("rerun")))
    entries = iq.listing_entries(src)
    first = idx.run(entries, context="c", stop_on_missing=False)
    before = snapshot(idx)
    second = idx.run(entries, context="c", stop_on_missing=False)
    assert snapshot(idx) == before
    assert first.processed == second.processed and second.decoded == 0
    assert len(before["transactions"]) == first.processed


def test_replayed_batch_id_is_idempotent(spark, sf0001):
    src = source(spark, sf0001)
    idx = BatchIndexer(src, TableStore(spark, fresh("replay")))
    entries = iq.listing_entries(src)
    idx.run(entries, stop_on_missing=False, batch_id="b1")
    before = snapshot(idx)
    idx.run(entries, stop_on_missing=False, batch_id="b1")
    assert snapshot(idx) == before


def test_stop_and_resume_equals_one_run(spark, sf0001):
    src = source(spark, sf0001)
    entries = iq.listing_entries(src)
    whole = BatchIndexer(src, TableStore(spark, fresh("whole")))
    whole.run(entries, context="ctx", stop_on_missing=True)
    parts = BatchIndexer(src, TableStore(spark, fresh("parts")))
    parts.run(entries, context="ctx", stop_on_missing=True, stop_after=7)
    stored = {r.key for r in parts.state().collect()}
    assert {"batch_context", "batch_signature"} <= stored
    parts.run(parts.resume_entries(entries, "ctx"), context="ctx", stop_on_missing=True)
    assert snapshot(parts) == snapshot(whole)
    # The checkpoint is cleared exactly when the batch completed (an aborted
    # batch keeps it for the next restart), the same way in both runs.
    def ckpt_keys(idx):
        return {r.key for r in idx.state().collect() if r.key.startswith("batch_")}

    assert ckpt_keys(parts) == ckpt_keys(whole)


def test_other_context_restarts_whole_batch(spark, sf0001):
    src = source(spark, sf0001)
    idx = BatchIndexer(src, TableStore(spark, fresh("ctx")))
    entries = iq.listing_entries(src)
    idx.run(entries, context="old", stop_on_missing=True, stop_after=3)
    assert idx.resume_entries(entries, "new").count() == entries.count()


def test_abort_stops_at_first_missing(spark, sf001):
    src = source(spark, sf001)
    idx = BatchIndexer(src, TableStore(spark, fresh("abort")))
    result = idx.run(iq.listing_entries(src), stop_on_missing=True)
    prefix = {r.signature for r in iq.ls.abort_prefix(iq.ls.distinct_listing(src.raw_signatures), src.raw_tx).collect()}
    assert result.aborted and result.failed_signature not in prefix
    assert {r.signature for r in idx.transactions().collect()} == prefix


def test_claim_again_claims_nothing(spark, sf001):
    claimed = iq.claim_new_transactions(spark, sf001)
    src = source(spark, sf001)
    committed = src.raw_tx.where(F.col("slot") < 305000000).select("signature").unionByName(claimed.select("signature"))
    again = tx.transaction_records(src.raw_tx).join(committed, "signature", "left_anti")
    assert again.count() == 0
    assert claimed.count() == claimed.select("signature").distinct().count()


@pytest.fixture(autouse=True)
def file_by_file(monkeypatch):
    """Each landed file is a micro-batch of its own."""
    monkeypatch.setattr(jobs, "MICRO_BATCH_BYTES", 1)


def split_copy(spark, folder: str, name: str, parts: int) -> str:
    """Copy a landed table into ``parts`` files, so a file stream sees several micro-batches."""
    out = fresh(f"split-{name}")
    spark.read.parquet(os.path.join(folder, f"{name}.parquet")).repartition(parts).write.mode("overwrite").parquet(
        os.path.join(out, name))
    return os.path.join(out, name)


def test_micro_batches_hold_bytes_not_files(spark, monkeypatch):
    path = os.path.join(fresh("files"), "rows")
    spark.range(60).repartition(6).write.parquet(path)

    def batches() -> list:
        sizes: list = []
        query = jobs.file_stream(spark, path).writeStream.foreachBatch(lambda rows, _: sizes.append(rows.count()))
        jobs.run_to_end(query, fresh("files-ckpt"))
        return sizes

    found = batches()
    assert len(found) == 6 and sum(found) == 60
    monkeypatch.undo()
    assert batches() == [60]


def test_stream_claim_equals_batch_and_restart_adds_nothing(spark, sf001):
    path = split_copy(spark, sf001, "raw_transactions", 3)
    store = TableStore(spark, fresh("stream-claim"))
    ckpt = fresh("stream-claim-ckpt")
    got = jobs.claim_stream(spark, path, store, ckpt)
    expected = dq.tx_records(spark, sf001)
    assert rows_of(got.drop("indexed_at").collect()) == rows_of(expected.collect())
    again = jobs.claim_stream(spark, path, store, ckpt)
    assert again.count() == expected.count()


def test_stream_dedupe_independent_of_batches(spark, sf001):
    path = split_copy(spark, sf001, "log_notifications", 4)
    got = jobs.dedupe_notifications(spark, path, TableStore(spark, fresh("dedupe")), fresh("dedupe-ckpt"))
    whole = jobs.dedupe_notifications(spark, os.path.join(sf001, "log_notifications*.parquet"),
                                      TableStore(spark, fresh("dedupe1")), fresh("dedupe1-ckpt"))
    assert rows_of(got.collect()) == rows_of(whole.collect())


def test_dead_letters_independent_of_batches_and_restarts(spark, odd):
    path = split_copy(spark, odd, "log_notifications", 4)
    raw, store, ckpt = source(spark, odd).raw_tx, TableStore(spark, fresh("letters")), fresh("letters-ckpt")
    landed = {r.signature for r in raw.select("signature").collect()}
    first: dict = {}
    for r in source(spark, odd).notifications.collect():
        if r.signature not in landed:
            first[r.signature] = min(first.get(r.signature, (r.received_at, r.slot)), (r.received_at, r.slot))
    for _ in range(2):
        rows = jobs.dead_letters(spark, path, raw, store, ckpt).collect()
        assert {r.signature: (r.received_at, r.slot) for r in rows} == first and len(rows) == len(first) > 0
        assert {r.batch_id for r in rows} <= {0, 1, 2, 3}


def test_stream_latest_pool_equals_batch(spark, sf001):
    src = source(spark, sf001)
    path = split_copy(spark, sf001, "raw_accounts", 3)
    got = jobs.latest_pool_stream(spark, path, src.programs, TableStore(spark, fresh("pool")), fresh("pool-ckpt"))
    pool = src.obj("tidepool", "account", "Pool")
    rows = dec.account_rows(src.raw_accounts, pool, src.programs)
    rank = F.when(F.col("source_kind") == "transaction", 1).otherwise(0)
    expected = rows.groupBy("pubkey").agg(F.max_by(
        F.struct("slot", "source_kind", "signature", "total_staked", "staker_count", "status"),
        F.struct("slot", rank, "signature")).alias("r")).select("pubkey", "r.*")
    assert rows_of(got.collect()) == rows_of(expected.collect())


def test_history_latest_by_slot_not_arrival(spark, sf001):
    src = source(spark, sf001)
    hist = acc.history_from_raw(src.raw_tx, src.raw_accounts, src.programs)
    latest = acc.latest_state(hist)
    # latest state equals the max over a shuffled union of history halves
    a, b = hist.randomSplit([0.5, 0.5], seed=3)
    merged = acc.merge_latest(acc.latest_state(b), a)
    assert rows_of(merged.collect()) == rows_of(latest.collect())
    assert hist.count() == hist.select("pubkey", "source_ref").distinct().count()


def test_list_backfill_does_not_gather_the_list(spark, sf0001, monkeypatch):
    def gathered(*_):
        raise AssertionError("the whole list went into one row")

    monkeypatch.setattr(iq.ls, "list_contexts", gathered)
    assert iq.backfill_signature_list(spark, sf0001).columns == iq.TX_COLUMNS
