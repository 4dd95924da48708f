"""Backfill runs, claims, progress state and quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsift.functions.base58 import is_base58_key
from chainsift.operators import accounts as acc
from chainsift.operators import listing as ls
from chainsift.operators import transactions as tx
from chainsift.plans.backfill import (
    OUTCOME_TABLE,
    BatchIndexer,
    distributed_signatures_hash,
    fingerprint,
)
from chainsift.plans.store import TableStore
from chainsift.queries.context import TIDEPOOL, source
from chainsift.session import fresh_folder

TX_COLUMNS = ["signature", "slot", "block_time", "success", "err", "indexed_at"]
WARN_SLOTS = 150


def indexer(spark: SparkSession, folder: str, label: str) -> BatchIndexer:
    """A batch indexer writing to a fresh store in the shared work folder."""
    src = source(spark, folder)
    return BatchIndexer(src, TableStore(spark, fresh_folder(spark, label)))


def listing_entries(src) -> DataFrame:
    """Chronological listing entries: order = -ord (oldest first)."""
    return ls.distinct_listing(src.raw_signatures).select("signature", "slot", (-F.col("ord")).alias("order"))


def listing_context(src, entries: DataFrame, kind: str = "listing", start=None, end=None) -> str:
    return fingerprint(kind, src.program_id(TIDEPOOL), start, end, distributed_signatures_hash(entries))


def run_listing_backfill(spark: SparkSession, folder: str) -> BatchIndexer:
    src = source(spark, folder)
    idx = indexer(spark, folder, "backfill")
    entries = listing_entries(src)
    idx.run(entries, context=listing_context(src, entries), stop_on_missing=True)
    return idx


def backfill_index_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the whole listing oldest first, stopping at the first missing
    transaction; the transactions table after the run."""
    return run_listing_backfill(spark, folder).transactions().select(*TX_COLUMNS)


def backfill_slot_range(spark: SparkSession, folder: str, slot_from: int | None = 306000000,
                        slot_to: int | None = 309000000) -> DataFrame:
    """Backfill listed signatures in a slot range, then snapshot the programs'
    accounts when the run matched something and completed."""
    src = source(spark, folder)
    idx = indexer(spark, folder, "slot-range")
    entries = listing_entries(src)
    if slot_from is not None:
        entries = entries.where(F.col("slot") >= F.lit(slot_from))
    if slot_to is not None:
        entries = entries.where(F.col("slot") <= F.lit(slot_to))
    ctx = listing_context(src, entries, "slotRange", slot_from, slot_to)
    idx.run(entries, context=ctx, stop_on_missing=True, snapshot="if_any")
    return idx.transactions().select(*TX_COLUMNS)


def list_entries(src, list_id: int | None = None) -> DataFrame:
    """Entries of one signature list, by default the one with the smallest id."""
    lists = ls.clean_lists(src.signature_lists)
    if list_id is not None:
        return lists.where(F.col("list_id") == list_id).select("signature", F.col("pos").alias("order"), "list_id")
    first = lists.agg(F.min("list_id").alias("list_id"))
    return lists.join(F.broadcast(first), "list_id").select("signature", F.col("pos").alias("order"), "list_id")


def backfill_signature_list(spark: SparkSession, folder: str, list_id: int | None = None) -> DataFrame:
    """Backfill an explicit list (by default the one with the smallest id) in
    list order, stopping at the first entry with no landed transaction."""
    src = source(spark, folder)
    idx = indexer(spark, folder, "list")
    entries = list_entries(src, list_id)
    idx.run(entries.drop("list_id"), context=listing_context(src, entries, "signatures"), stop_on_missing=True)
    return idx.transactions().select(*TX_COLUMNS)


def resume_backfill_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a listing backfill half way, restart it under the same context,
    and return the transactions table after both runs."""
    src = source(spark, folder)
    idx = indexer(spark, folder, "resume")
    entries = listing_entries(src)
    ctx = listing_context(src, entries)
    half = max(1, entries.count() // 2)
    idx.run(entries, context=ctx, stop_on_missing=True, stop_after=half)
    rest = idx.resume_entries(entries, ctx)
    idx.run(rest, context=ctx, stop_on_missing=True)
    return idx.transactions().select(*TX_COLUMNS)


def claim_new_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Landed transactions not yet committed (committed: slots below 305000000)."""
    src = source(spark, folder)
    committed = src.raw_tx.where(F.col("slot") < F.lit(305000000)).select("signature").distinct()
    return tx.transaction_records(src.raw_tx).join(committed, "signature", "left_anti")


def batch_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Counters of a listing backfill: processed, decoded, errors, abort."""
    idx = run_listing_backfill(spark, folder)
    return idx.table(OUTCOME_TABLE).select("processed", "decoded", "errors", "aborted", "failed_signature")


def state_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Progress state after a listing backfill: last value per key."""
    return run_listing_backfill(spark, folder).state().select("key", "value")


def stats_full(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction totals plus progress and run mode after a listing backfill."""
    idx = run_listing_backfill(spark, folder)
    totals = idx.transactions().agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("success")).alias("success"),
        F.count_if(~F.col("success")).alias("failed"),
    )
    state = idx.state().groupBy().agg(
        F.max(F.when(F.col("key") == "last_processed_signature", F.col("value"))).alias("last_processed_signature"),
        F.max(F.when(F.col("key") == "last_processed_slot", F.col("value"))).cast("bigint").alias(
            "last_processed_slot"),
    )
    return totals.withColumn("_k", F.lit(1)).join(state.withColumn("_k", F.lit(1)), "_k").select(
        "total", "success", "failed", "last_processed_signature", "last_processed_slot",
        F.lit("batch").alias("mode"),
    )


def lag_slots(spark: SparkSession, folder: str) -> DataFrame:
    """How far the listing backfill lags behind the newest listed slot."""
    src = source(spark, folder)
    return lag_from(run_listing_backfill(spark, folder), src).select(
        "head", "last", "lag", (F.col("lag") >= WARN_SLOTS).alias("warn"))


def dup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that occur more than once where the indexer needs them unique."""
    src = source(spark, folder)
    raw = src.raw_tx
    sig = raw.groupBy("signature").agg(F.count(F.lit(1)).alias("copies")).select(
        F.lit("raw_signature").alias("check_name"), F.col("signature").alias("key_text"), "copies"
    )
    # Flatten every landed row (copies included): the instruction key check
    # must see the repeats.
    flat = tx.flatten_instructions(raw, src.programs.ids, dedupe=False)
    ix = flat.groupBy("signature", "instruction_index").agg(F.count(F.lit(1)).alias("copies")).select(
        F.lit("instruction").alias("check_name"),
        F.concat_ws("|", "signature", F.col("instruction_index").cast("string")).alias("key_text"), "copies",
    )
    cands = acc.history_candidates(raw, src.raw_accounts, src.programs)
    hist = cands.groupBy("pubkey", "source_ref").agg(F.count(F.lit(1)).alias("copies")).select(
        F.lit("history").alias("check_name"), F.concat_ws("|", "pubkey", "source_ref").alias("key_text"), "copies"
    )
    return sig.unionByName(ix).unionByName(hist).where(F.col("copies") >= 2)


def pubkey_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Shape check of every account key text: 32 to 44 base58 characters."""
    src = source(spark, folder)
    texts = (
        src.raw_accounts.select(F.col("pubkey").alias("text"))
        .unionByName(src.raw_accounts.select(F.col("owner").alias("text")))
        .unionByName(tx.account_keys(src.raw_tx).select(F.col("pubkey").alias("text")))
        .where(F.col("text").isNotNull())
        .distinct()
    )
    return texts.select("text", is_base58_key(F.col("text")).alias("valid"))


def run_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled counters and gauges of a listing backfill, summed per name and
    label set: decoded records per table, aborts, processed signatures,
    listed but unlanded signatures, lag and lifecycle state."""
    src = source(spark, folder)
    idx = run_listing_backfill(spark, folder)
    progs = src.programs
    rows = []
    for o in progs.objects("instruction") + progs.objects("event"):
        t = idx.table(o.table)
        if t is not None:
            rows.append(t.agg(F.count(F.lit(1)).cast("double").alias("value")).select(
                F.lit("decoded_records").alias("name"),
                F.lit(f'{{"kind":"{o.kind}","table":"{o.table}"}}').alias("labels"),
                F.lit("counter").alias("type"), "value"))
    outcome = idx.table(OUTCOME_TABLE)
    rows.append(outcome.select(F.lit("batch_aborts").alias("name"), F.lit("{}").alias("labels"),
                               F.lit("counter").alias("type"), F.col("errors").cast("double").alias("value")))
    rows.append(outcome.select(F.lit("processed_signatures").alias("name"), F.lit("{}").alias("labels"),
                               F.lit("counter").alias("type"), F.col("processed").cast("double").alias("value")))
    lag = lag_from(idx, src)
    rows.append(lag.select(F.lit("lag_slots").alias("name"), F.lit("{}").alias("labels"),
                           F.lit("gauge").alias("type"), F.col("lag").cast("double").alias("value")))
    notified = src.notifications.select("signature").distinct().agg(F.count(F.lit(1)).cast("double").alias("value"))
    rows.append(notified.select(F.lit("notified_signatures").alias("name"), F.lit('{"source":"live"}').alias("labels"),
                                F.lit("counter").alias("type"), "value"))
    rows.append(outcome.select(F.lit("lifecycle_state").alias("name"),
                               F.when(F.col("aborted"), F.lit('{"state":"aborted"}')).otherwise(
                                   F.lit('{"state":"completed"}')).alias("labels"),
                               F.lit("gauge").alias("type"), F.lit(1.0).alias("value")))
    out = acc.unions(rows)
    return out.groupBy("name", "labels", "type").agg(F.sum("value").alias("value"))


def lag_from(idx: BatchIndexer, src) -> DataFrame:
    """head = newest listed slot, last = last processed slot, lag = max(0,
    head - last), 0 when nothing was processed."""
    head = src.raw_signatures.agg(F.max("slot").alias("head"))
    last = idx.state().where(F.col("key") == "last_processed_slot").agg(F.max(F.col("value").cast("bigint")).alias("last"))
    both = head.withColumn("_k", F.lit(1)).join(last.withColumn("_k", F.lit(1)), "_k")
    lag = F.when(F.col("last").isNull(), F.lit(0)).otherwise(F.greatest(F.lit(0), F.col("head") - F.col("last")))
    return both.select("head", "last", lag.cast("bigint").alias("lag"))


def state_get(spark: SparkSession, folder: str) -> DataFrame:
    """Point read of the progress state after a listing backfill: the value of
    last_processed_slot, or no row when the key is absent."""
    idx = run_listing_backfill(spark, folder)
    return idx.state().where(F.col("key") == "last_processed_slot").select("key", "value")


def run_gauges(spark: SparkSession, folder: str) -> DataFrame:
    """The gauges among the run counters (last value per name and labels)."""
    return run_counters(spark, folder).where(F.col("type") == "gauge")
