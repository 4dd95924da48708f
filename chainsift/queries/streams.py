"""Streaming jobs over the landed tables, run to the end of the available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsift.operators import listing as ls
from chainsift.plans.backfill import BatchIndexer
from chainsift.plans.store import TableStore
from chainsift.queries.context import source
from chainsift.session import fresh_folder
from chainsift.sources.tables import table_path
from chainsift.streaming import jobs

TX_COLUMNS = ["signature", "slot", "block_time", "success", "err", "indexed_at"]
READY_LAG = 300


def stream_path(folder: str, name: str) -> str:
    """Glob naming the landed files of a table, for a file stream (a file
    stream watches a folder or a glob, not a single file)."""
    return table_path(folder, name).replace(f"{name}.parquet", f"{name}*.parquet")


def _run_dirs(spark: SparkSession, label: str) -> tuple:
    root = fresh_folder(spark, label)
    return TableStore(spark, f"{root}/tables"), f"{root}/checkpoint"


def stream_dedupe_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Live notifications deduplicated by signature, with delivery counts."""
    source(spark, folder)
    store, ckpt = _run_dirs(spark, "notify")
    return jobs.dedupe_notifications(spark, stream_path(folder, "log_notifications"), store, ckpt)


def stream_bucket_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Closed hourly windows of newly notified transactions (1 hour watermark)."""
    source(spark, folder)
    store, ckpt = _run_dirs(spark, "hourly")
    return jobs.hourly_notification_counts(spark, stream_path(folder, "log_notifications"), store, ckpt)


def stream_claim_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions table fed from a stream of landed transactions."""
    source(spark, folder)
    store, ckpt = _run_dirs(spark, "claim")
    return jobs.claim_stream(spark, stream_path(folder, "raw_transactions"), store, ckpt).select(
        "signature", "slot", "block_time", "success", "err"
    )


def stream_latest_account(spark: SparkSession, folder: str) -> DataFrame:
    """Latest decoded Pool state per account from a stream of observations."""
    src = source(spark, folder)
    store, ckpt = _run_dirs(spark, "pools")
    return jobs.latest_pool_stream(spark, stream_path(folder, "raw_accounts"), src.programs, store, ckpt).select(
        "pubkey", "slot", "source_kind", "signature", "total_staked", "staker_count", "status"
    )


def dead_letter_report(spark: SparkSession, folder: str) -> DataFrame:
    """Notified signatures that have no landed transaction after the stream."""
    src = source(spark, folder)
    store, ckpt = _run_dirs(spark, "dead-letters")
    return jobs.dead_letters(spark, stream_path(folder, "log_notifications"), src.raw_tx, store, ckpt)


def live_indexer(spark: SparkSession, folder: str, label: str) -> tuple:
    src = source(spark, folder)
    store, ckpt = _run_dirs(spark, label)
    return BatchIndexer(src, store), ckpt


def realtime_index_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Index live notifications; the transactions table at the end of the stream."""
    idx, ckpt = live_indexer(spark, folder, "live")
    return jobs.index_live(spark, stream_path(folder, "log_notifications"), idx, ckpt).select(*TX_COLUMNS)


def backfill_then_realtime(spark: SparkSession, folder: str) -> DataFrame:
    """Cold start: gap-fill every listed signature newer than the stored
    progress (dead-lettering missing ones), snapshot, then go live on the
    same store."""
    src = source(spark, folder)
    idx, ckpt = live_indexer(spark, folder, "cold-start")
    progress = idx.state().where(F.col("key") == "last_processed_signature").select("value").collect()
    listing = ls.distinct_listing(src.raw_signatures)
    gap = ls.newer_than(listing, progress[0].value if progress else None)
    idx.run(gap.select("signature", (-F.col("ord")).alias("order")), stop_on_missing=False, dead_letter=True,
            snapshot="always")
    return jobs.index_live(spark, stream_path(folder, "log_notifications"), idx, ckpt,
                           snapshot_first=False).select(*TX_COLUMNS)


def readiness(spark: SparkSession, folder: str) -> DataFrame:
    """After the live stream: newest notified slot, last processed notified
    slot, lag, and whether the indexer is ready (lag <= 300)."""
    src = source(spark, folder)
    idx, ckpt = live_indexer(spark, folder, "ready")
    stored = jobs.index_live(spark, stream_path(folder, "log_notifications"), idx, ckpt, snapshot_first=False)
    notified = src.notifications.select("signature").distinct()
    head = src.notifications.agg(F.max("slot").alias("head"))
    last = stored.join(notified, "signature", "left_semi").agg(F.max("slot").alias("last"))
    both = head.withColumn("_k", F.lit(1)).join(last.withColumn("_k", F.lit(1)), "_k")
    lag = F.when(F.col("last").isNull(), F.lit(0)).otherwise(F.greatest(F.lit(0), F.col("head") - F.col("last")))
    return both.select("head", "last", lag.cast("bigint").alias("lag"), (lag <= READY_LAG).alias("ready"))
