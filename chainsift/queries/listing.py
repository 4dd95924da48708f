"""Batch selection jobs over the signature listing and explicit lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsift.operators import listing as ls
from chainsift.queries.context import TIDEPOOL, source, utc


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return ls.distinct_listing(source(spark, folder).raw_signatures)


def replay_order(spark: SparkSession, folder: str) -> DataFrame:
    """The newest-first listing in chronological processing order."""
    return ls.chronological(_listing(spark, folder)).select("signature", "slot", "ord", "seq")


def abort_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Chronological entries before the first one without a landed transaction."""
    src = source(spark, folder)
    kept = ls.abort_prefix(_listing(spark, folder), src.raw_tx)
    return ls.chronological(kept).select("signature", "slot", "ord", "seq")


def chunk_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Chronological listing cut into chunks of 100 signatures."""
    return ls.chunk_ids(ls.chronological(_listing(spark, folder)), 100).select("signature", "seq", "chunk_id")


def slot_range(spark: SparkSession, folder: str) -> DataFrame:
    """Listed signatures with 306000000 <= slot <= 306500000."""
    return ls.slot_range(_listing(spark, folder), 306000000, 306500000).select("signature", "slot", "ord")


def median_listed_signature(listing: DataFrame) -> DataFrame:
    """The signature at the median ord of the distinct listing (lower median)."""
    ranked = ls.sequence_number(listing, [F.col("ord").asc(), F.col("signature").asc()], "_r")
    n = listing.agg(F.count(F.lit(1)).alias("_n"))
    return ls._one_row_join(ranked, n).where(F.col("_r") == F.floor((F.col("_n") + 1) / 2)).select("signature")


def signatures_since(spark: SparkSession, folder: str, until_signature: str | None = None,
                     use_median: bool = True) -> DataFrame:
    """Listed signatures newer than a stored progress signature, oldest first.

    By default the progress signature is the listing's median entry, the
    point a cold start would resume from halfway through the data."""
    listing = _listing(spark, folder)
    if until_signature is None and use_median:
        anchor = median_listed_signature(listing).agg(F.min("signature").alias("_sig"))
        anchor_ord = listing.join(anchor.withColumnRenamed("_sig", "signature"), "signature").agg(
            F.min("ord").alias("_until")
        )
        newer = ls._one_row_join(listing, anchor_ord).where(
            F.col("_until").isNull() | (F.col("ord") < F.col("_until"))
        ).drop("_until")
    else:
        newer = ls.newer_than(listing, until_signature)
    return ls.chronological(newer).select("signature", "slot", "ord", "seq")


def signature_list_select(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of the explicit lists that are in the listing, with their slot."""
    src = source(spark, folder)
    return ls.select_listed(ls.clean_lists(src.signature_lists), _listing(spark, folder))


def resume_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Per list, the entries still to process after its middle checkpoint."""
    lists = ls.clean_lists(source(spark, folder).signature_lists)
    ckpt = ls.middle_checkpoints(lists)
    return ls.resume_suffix(lists, ckpt, ["list_id"]).select("list_id", "pos", "signature")


def batch_context_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Context fingerprint of every explicit list batch."""
    src = source(spark, folder)
    return ls.list_contexts(ls.clean_lists(src.signature_lists), src.program_id(TIDEPOOL))


def tx_lookup_left(spark: SparkSession, folder: str) -> DataFrame:
    """Every list entry with its landed transaction, or found = false."""
    src = source(spark, folder)
    requests = ls.clean_lists(src.signature_lists)
    return ls.lookup_transactions(requests, src.raw_tx).select(
        "list_id", "pos", "signature", "found", "slot", "block_time"
    )


def tx_semi_indexed(spark: SparkSession, folder: str) -> DataFrame:
    """Which notified signatures are already stored (stored = landed below slot 310000000)."""
    src = source(spark, folder)
    requests = src.notifications.select("signature").distinct()
    stored = src.raw_tx.where(F.col("slot") < F.lit(310000000)).select("signature").distinct()
    flagged = requests.join(stored.withColumn("indexed", F.lit(True)), "signature", "left")
    return flagged.select("signature", F.coalesce("indexed", F.lit(False)).alias("indexed"))


def gap_union_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-fill signatures (slot < 311000000) then notifications queued before
    2026-04-15, each once."""
    src = source(spark, folder)
    gap = ls.chronological(ls.slot_range(_listing(spark, folder), None, 311000000 - 1)).select(
        "signature", F.col("seq").alias("gap_order")
    )
    queue = src.notifications.where(F.col("received_at") < utc("2026-04-15 00:00:00")).select(
        "signature", F.col("received_at").cast("double").alias("arrival")
    )
    return ls.gap_then_queue(gap, queue).select("signature", "seq", "origin")


def pending_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Notified signatures queued for processing, each once, in first-arrival
    order: (signature, first_received_at, seq)."""
    src = source(spark, folder)
    firsts = src.notifications.groupBy("signature").agg(F.min("received_at").alias("first_received_at"))
    return ls.sequence_number(firsts, [F.col("first_received_at").asc(), F.col("signature").asc()], "seq")
