"""Batch selection over the signature listing and explicit signature lists.

The node lists signatures newest first (``ord`` grows with age); a backfill
processes them oldest first.  Everything here is set-based: cut points are
one-row aggregates joined back on a constant key, and positions come from
:func:`chainsift.operators.ordering.sequence_number`, never from a window
over the whole listing.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsift.operators.ordering import sequence_number

DEFAULT_BATCH_SIZE = 100


def distinct_listing(raw_signatures: DataFrame) -> DataFrame:
    """One entry per signature; a signature listed twice keeps its smallest ord."""
    return raw_signatures.groupBy("signature").agg(
        F.min("ord").alias("ord"),
        F.min_by("slot", "ord").alias("slot"),
        F.min_by("block_time", "ord").alias("block_time"),
        F.min_by("err", "ord").alias("err"),
    )


def chronological(listing: DataFrame) -> DataFrame:
    """Adds ``seq``: 1-based oldest-first position (ord descending)."""
    return sequence_number(listing, [F.col("ord").desc(), F.col("signature").asc()], "seq")


def _one_row_join(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row (broadcast equi-join
    on a constant key)."""
    return df.withColumn("_k", F.lit(1)).join(F.broadcast(one_row.withColumn("_k", F.lit(1))), "_k").drop("_k")


def landed_signatures(raw_transactions: DataFrame) -> DataFrame:
    return raw_transactions.select("signature").distinct()


def abort_prefix(listing: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """Entries processed before the first (oldest) listed signature with no
    landed transaction; all entries when none is missing."""
    missing = listing.join(landed_signatures(raw_transactions), "signature", "left_anti")
    cut = missing.agg(F.max("ord").alias("_cut"))
    kept = _one_row_join(listing, cut).where(F.col("_cut").isNull() | (F.col("ord") > F.col("_cut"))).drop("_cut")
    return kept


def first_missing(listing: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """One row (or none): the oldest listed signature with no transaction."""
    missing = listing.join(landed_signatures(raw_transactions), "signature", "left_anti")
    return missing.agg(F.max_by("signature", "ord").alias("failed_signature"), F.max("ord").alias("failed_ord")).where(
        F.col("failed_ord").isNotNull()
    )


def slot_range(listing: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Entries with ``start <= slot <= end``; an absent bound adds no condition."""
    out = listing
    if start is not None:
        out = out.where(F.col("slot") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("slot") <= F.lit(end))
    return out


def newer_than(listing: DataFrame, until_signature: str | None) -> DataFrame:
    """Entries newer (smaller ord) than ``until_signature``; all entries when it
    is None or not listed."""
    if until_signature is None:
        return listing
    anchor = listing.where(F.col("signature") == F.lit(until_signature)).agg(F.min("ord").alias("_until"))
    return _one_row_join(listing, anchor).where(
        F.col("_until").isNull() | (F.col("ord") < F.col("_until"))
    ).drop("_until")


def chunk_ids(sequenced: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """chunk_id = floor((seq - 1) / batch_size), the unit of fetch and commit."""
    return sequenced.withColumn("chunk_id", F.floor((F.col("seq") - 1) / F.lit(batch_size)).cast("bigint"))


def clean_lists(signature_lists: DataFrame) -> DataFrame:
    """List entries with surrounding white space trimmed and empty entries
    dropped; landed copies of one (list_id, pos) count once."""
    return (
        signature_lists.dropDuplicates(["list_id", "pos"])
        .select("list_id", "pos", F.regexp_replace("signature", r"^\s+|\s+$", "").alias("signature"))
        .where(F.col("signature") != "")
    )


def list_batch(signature_lists: DataFrame, list_id: int) -> DataFrame:
    """One explicit list as an ordered batch (pos order; repeats kept)."""
    return clean_lists(signature_lists).where(F.col("list_id") == F.lit(list_id))


def select_listed(lists: DataFrame, listing: DataFrame) -> DataFrame:
    """List entries whose signature is in the listing, with the listing's slot."""
    return lists.join(listing.select("signature", "slot"), "signature").select("list_id", "pos", "signature", "slot")


def resume_suffix(batch: DataFrame, checkpoint: DataFrame, group: list | None = None) -> DataFrame:
    """Entries after the first occurrence of the checkpoint signature.

    ``batch`` has (group..., pos, signature); ``checkpoint`` has (group...,
    ckpt_signature).  When the checkpoint signature does not occur in its
    batch, every entry is returned."""
    group = group or []
    first = batch.join(checkpoint, group, "left").where(F.col("signature") == F.col("ckpt_signature")).groupBy(
        *group
    ).agg(F.min("pos").alias("_after"))
    joined = batch.join(first, group, "left") if group else _one_row_join(batch, first.agg(F.min("_after").alias("_after")))
    return joined.where(F.col("_after").isNull() | (F.col("pos") > F.col("_after"))).drop("_after")


def middle_checkpoints(lists: DataFrame) -> DataFrame:
    """Per list: the entry at 0-based position floor(count / 2) of the list's
    cleaned entries (the checkpoint a stopped run would have stored)."""
    ranked = sequence_number(lists, [F.col("pos").asc()], "rank", group=["list_id"])
    counts = lists.groupBy("list_id").agg(F.count(F.lit(1)).alias("_n"))
    return ranked.join(counts, "list_id").where(F.col("rank") - 1 == F.floor(F.col("_n") / 2)).select(
        "list_id", F.col("signature").alias("ckpt_signature")
    )


def context_payload(kind: str, program_id: str, start_slot, end_slot, signatures_hash: Column) -> Column:
    """JSON text fingerprinting a batch (fixed key order, no spaces)."""
    head = '{"kind":%s,"programId":%s,"batchStartSlot":%s,"batchEndSlot":%s,"signaturesHash":"' % (
        json.dumps(kind), json.dumps(program_id), json.dumps(start_slot), json.dumps(end_slot),
    )
    return F.concat(F.lit(head), signatures_hash, F.lit('"}'))


def list_contexts(lists: DataFrame, program_id: str) -> DataFrame:
    """Per list: number of signatures and the batch context hash: SHA-256 of
    the context payload whose ``signaturesHash`` is the SHA-1 of the
    signatures joined by ``,`` in list order.

    The hash needs the whole list in order, so each list is gathered into
    one group; lists are explicit batch parameters given by an operator."""
    per_list = lists.groupBy("list_id").agg(F.sort_array(F.collect_list(F.struct("pos", "signature"))).alias("_e"))
    joined = F.array_join(F.transform("_e", lambda e: e["signature"]), ",")
    payload = context_payload("signatures", program_id, None, None, F.sha1(joined))
    return per_list.select(
        "list_id", F.size("_e").cast("int").alias("n_signatures"), F.sha2(payload, 256).alias("context")
    )


def lookup_transactions(requests: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """Left join of requested signatures with landed transactions (exact
    text); ``found`` marks requests with a landed row."""
    from chainsift.operators.transactions import block_time_col

    landed = raw_transactions.select("signature", "slot", "blockTime").dropDuplicates(["signature"])
    return requests.join(landed, "signature", "left").select(
        *[c for c in requests.columns], F.col("slot").isNotNull().alias("found"), "slot",
        block_time_col(F.col("blockTime")).alias("block_time"),
    )


def gap_then_queue(gap: DataFrame, queue: DataFrame) -> DataFrame:
    """Gap entries in gap order, then queued signatures not in the gap in
    first-arrival order, each once: (signature, origin, seq).

    ``gap`` has (signature, gap_order); ``queue`` has (signature, arrival)."""
    first_arrival = queue.groupBy("signature").agg(F.min("arrival").alias("arrival"))
    queued = first_arrival.join(gap.select("signature"), "signature", "left_anti")
    rows = gap.select("signature", F.lit(0).alias("_o"), F.col("gap_order").cast("double").alias("_k"),
                      F.lit("gap").alias("origin")).unionByName(
        queued.select("signature", F.lit(1).alias("_o"), F.col("arrival").cast("double").alias("_k"),
                      F.lit("queue").alias("origin"))
    )
    return sequence_number(rows, [F.col("_o").asc(), F.col("_k").asc(), F.col("signature").asc()], "seq").drop("_o", "_k")
