"""Structured Streaming jobs: live notifications, claims and account state.

Sources are file streams over landed Parquet (a Kafka source is a drop-in
replacement: only :func:`file_stream` changes).  Sinks are ``foreachBatch``
functions that write each micro-batch into a :class:`TableStore` under the
deterministic batch id ``<prefix>-<epoch>``: a replayed epoch rewrites its
own partitions, so restarts from the stream checkpoint never double count.
Partial aggregates are merged on read, so results do not depend on how the
stream was cut into micro-batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsift.operators import decode as dec
from chainsift.operators import transactions as tx
from chainsift.plans.backfill import BatchIndexer
from chainsift.plans.store import TableStore
from chainsift.session import cut_lineage

NOTIFICATION_PARTIALS = "notification_partials"
DELIVERIES = "deliveries"
FIRST_DELIVERIES = "first_deliveries"
WATERMARKS = "delivery_watermarks"
POOL_LATEST_PARTIALS = "pool_latest_partials"
TX_TABLE = "transactions"
#: Bytes of landed files that a micro-batch takes, but one file at least.  Each
#: micro-batch looks up what earlier ones stored, so many small landed files
#: must not become as many micro-batches.
MICRO_BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder, a file or a glob) in
    file order, up to ``MICRO_BATCH_BYTES`` per micro-batch."""
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", MICRO_BATCH_BYTES).parquet(path)


def run_to_end(query_builder, checkpoint: str):
    """Start a stream that consumes everything available, then stops."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


# -- notifications: dedupe with delivery counts --------------------------------

def dedupe_notifications(spark: SparkSession, source_path: str, store: TableStore, checkpoint: str) -> DataFrame:
    """One row per notified signature: slot, err, first delivery time and
    number of deliveries.  Each micro-batch writes per-signature partials;
    the result merges them, so any batch split gives the same rows."""
    stream = file_stream(spark, source_path)

    def sink(batch: DataFrame, epoch: int) -> None:
        partial = batch.groupBy("signature").agg(
            F.min_by(F.struct("slot", "err"), _first_order("received_at")).alias("first"),
            F.min("received_at").alias("first_received_at"),
            F.count(F.lit(1)).alias("deliveries"),
        ).select("signature", F.col("first.slot").alias("slot"), F.col("first.err").alias("err"),
                 "first_received_at", "deliveries")
        store.write(f"notify-{epoch}", {NOTIFICATION_PARTIALS: partial})

    run_to_end(stream.writeStream.foreachBatch(sink), checkpoint)
    return merged_notifications(store)


def _first_order(time_col: str):
    """Earliest delivery first; equal times: a delivery with an error text
    before one without, then by the text, so ties resolve the same way in
    every batch split."""
    return F.struct(F.col(time_col), F.col("err").isNull(), F.col("err"))


def merged_notifications(store: TableStore) -> DataFrame:
    parts = store.read_or_empty(
        NOTIFICATION_PARTIALS,
        "signature string, slot bigint, err string, first_received_at timestamp, deliveries bigint",
    )
    return parts.groupBy("signature").agg(
        F.min_by(F.struct("slot", "err"), _first_order("first_received_at")).alias("first"),
        F.min("first_received_at").alias("first_received_at"),
        F.sum("deliveries").cast("bigint").alias("deliveries"),
    ).select("signature", F.col("first.slot").alias("slot"), F.col("first.err").alias("err"),
             "first_received_at", "deliveries")


# -- notified, but never landed -------------------------------------------------

def dead_letters(spark: SparkSession, source_path: str, landed: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Notified signatures that are not among ``landed``: slot and time of the
    earliest delivery, and the number of the micro-batch that first saw them.
    The deliveries are stored, so the report outlives a restart."""
    stream = file_stream(spark, source_path)

    def sink(batch: DataFrame, epoch: int) -> None:
        first = F.min(F.struct("received_at", "slot")).alias("first")
        store.write(f"seen-{epoch}", {
            DELIVERIES: batch.groupBy("signature").agg(first).withColumn("batch_id", F.lit(epoch).cast("bigint"))})

    run_to_end(stream.writeStream.foreachBatch(sink), checkpoint)
    seen = store.read_or_empty(
        DELIVERIES, "signature string, first struct<received_at:timestamp,slot:bigint>, batch_id bigint")
    merged = seen.groupBy("signature").agg(F.min("first").alias("first"), F.min("batch_id").alias("batch_id"))
    return merged.join(landed.select("signature").distinct(), "signature", "left_anti").select(
        "signature", "first.slot", "first.received_at", "batch_id")


# -- hourly counts with a watermark --------------------------------------------

def hourly_notification_counts(spark: SparkSession, source_path: str, store: TableStore, checkpoint: str,
                               watermark_hours: int = 1) -> DataFrame:
    """Closed one-hour windows of first deliveries: distinct signatures and
    failed ones.

    Each micro-batch keeps every signature's earliest delivery in the batch
    (independent of row order inside the batch), drops signatures already
    seen by earlier batches and first deliveries older than the watermark
    (the greatest delivery time seen so far minus ``watermark_hours``), and
    appends them with the batch's greatest delivery time.  Windows are
    counted on read and only those whose end is at or before the final
    watermark are returned, so an open window is never reported."""
    stream = file_stream(spark, source_path)
    delay = F.expr(f"INTERVAL {int(watermark_hours)} HOURS")

    def sink(batch: DataFrame, epoch: int) -> None:
        batch_id = f"hourly-{epoch}"
        firsts = batch.groupBy("signature").agg(
            F.min_by(F.struct("received_at", "err"), _first_order("received_at")).alias("f")
        ).select("signature", F.col("f.received_at").alias("received_at"), F.col("f.err").alias("err"))
        seen = store.read(FIRST_DELIVERIES, exclude_batch=batch_id)
        if seen is not None:
            firsts = firsts.join(seen.select("signature"), "signature", "left_anti")
        marks = store.read(WATERMARKS, exclude_batch=batch_id)
        if marks is not None:
            mark = marks.agg((F.max("max_received_at") - delay).alias("_wm"))
            firsts = firsts.withColumn("_k", F.lit(1)).join(F.broadcast(mark.withColumn("_k", F.lit(1))), "_k").where(
                F.col("_wm").isNull() | (F.col("received_at") >= F.col("_wm"))).drop("_k", "_wm")
        store.write(batch_id, {
            FIRST_DELIVERIES: firsts,
            WATERMARKS: batch.agg(F.max("received_at").alias("max_received_at")),
        })

    run_to_end(stream.writeStream.foreachBatch(sink), checkpoint)
    return closed_windows(store, delay)


def closed_windows(store: TableStore, delay) -> DataFrame:
    firsts = store.read_or_empty(FIRST_DELIVERIES, "signature string, received_at timestamp, err string")
    marks = store.read_or_empty(WATERMARKS, "max_received_at timestamp")
    mark = marks.agg((F.max("max_received_at") - delay).alias("_wm")).withColumn("_k", F.lit(1))
    windows = firsts.groupBy(F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("notified"), F.count_if(F.col("err").isNotNull()).alias("failed")
    ).withColumn("_k", F.lit(1))
    return windows.join(F.broadcast(mark), "_k").where(F.col("w.end") <= F.col("_wm")).select(
        F.col("w.start").alias("window_start"), "notified", "failed"
    )


# -- claims from a transaction stream -----------------------------------------

def claim_stream(spark: SparkSession, source_path: str, store: TableStore, checkpoint: str) -> DataFrame:
    """Transactions table fed by a stream of landed transactions: every
    signature written once across micro-batches, replays and restarts."""
    stream = file_stream(spark, source_path)

    def sink(batch: DataFrame, epoch: int) -> None:
        batch_id = f"claim-{epoch}"
        records = cut_lineage(tx.transaction_records(batch))
        committed = store.read(TX_TABLE, exclude_batch=batch_id)
        if committed is not None:
            # Only committed rows in the micro-batch's slot range can collide.
            bounds = records.agg(F.min("slot").alias("lo"), F.max("slot").alias("hi")).collect()[0]
            if bounds.lo is not None:
                committed = committed.where(F.col("slot").between(int(bounds.lo), int(bounds.hi)))
            records = records.join(committed.select("signature"), "signature", "left_anti")
        rows = records.withColumn("indexed_at", F.current_timestamp()).sortWithinPartitions("slot")
        store.write(batch_id, {TX_TABLE: rows})

    run_to_end(stream.writeStream.foreachBatch(sink), checkpoint)
    return store.read_or_empty(
        TX_TABLE, "signature string, slot bigint, block_time timestamp, success boolean, err string, "
                  "indexed_at timestamp")


# -- latest pool state, stateful ------------------------------------------------

def latest_pool_stream(spark: SparkSession, source_path: str, programs, store: TableStore,
                       checkpoint: str) -> DataFrame:
    """Latest decoded Pool state per account from a stream of observations.

    The stream keeps, per pubkey, the row with the greatest (slot,
    transaction-over-snapshot, signature) in Spark's state store (a
    streaming ``max_by`` aggregation, restored from the checkpoint after a
    restart); each micro-batch's updated keys are written out and merged on
    read with the same ordering, so arrival order never matters."""
    pool = None
    for p in programs.by_id.values():
        for o in p.of_kind("account"):
            if o.name == "Pool":
                pool = o
    if pool is None:
        raise KeyError("no Pool account type among the indexed programs")
    stream = file_stream(spark, source_path)
    decoded = dec.account_rows(stream, pool, programs)
    rank = F.when(F.col("source_kind") == "transaction", F.lit(1)).otherwise(F.lit(0))
    order = F.struct("slot", rank.alias("kind_rank"), "signature")
    best = decoded.groupBy("pubkey").agg(
        F.max_by(F.struct("slot", "source_kind", "signature", "total_staked", "staker_count", "status"),
                 order).alias("r"),
    ).select("pubkey", "r.*")

    def sink(batch: DataFrame, epoch: int) -> None:
        store.write(f"pool-{epoch}", {POOL_LATEST_PARTIALS: batch})

    run_to_end(best.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    return merged_latest_pools(store)


def merged_latest_pools(store: TableStore) -> DataFrame:
    parts = store.read_or_empty(
        POOL_LATEST_PARTIALS,
        "pubkey string, slot bigint, source_kind string, signature string, total_staked decimal(20,0), "
        "staker_count bigint, status string",
    )
    rank = F.when(F.col("source_kind") == "transaction", F.lit(1)).otherwise(F.lit(0))
    best = parts.groupBy("pubkey").agg(
        F.max_by(F.struct("slot", "source_kind", "signature", "total_staked", "staker_count", "status"),
                 F.struct("slot", rank.alias("kind_rank"), "signature")).alias("r")
    )
    return best.select("pubkey", "r.*")


# -- live indexing --------------------------------------------------------------

def index_live(spark: SparkSession, source_path: str, indexer: BatchIndexer, checkpoint: str,
               snapshot_first: bool = True) -> DataFrame:
    """Index notified signatures as they stream in.

    Each micro-batch is one indexer run (batch id ``live-<epoch>``): distinct
    signatures in delivery order, claimed once, decoded into every table;
    signatures without a landed transaction go to the dead-letter table and
    never stop the stream.  A program account snapshot is taken first."""
    if snapshot_first:
        empty = spark.createDataFrame([], "signature string, order double")
        indexer.run(empty, snapshot="always", batch_id="startup-snapshot", stop_on_missing=False)
    stream = file_stream(spark, source_path)

    def sink(batch: DataFrame, epoch: int) -> None:
        entries = batch.select("signature", F.col("received_at").cast("double").alias("order"))
        indexer.run(entries, batch_id=f"live-{epoch}", stop_on_missing=False, dead_letter=True)

    run_to_end(stream.writeStream.foreachBatch(sink), checkpoint)
    return indexer.transactions()


def stream_folder(root: str, name: str) -> str:
    return os.path.join(root, name)
