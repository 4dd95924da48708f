"""Decoding jobs: landed transactions and accounts to typed rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsift.functions.base58 import b58decode, b58encode
from chainsift.operators import accounts as acc
from chainsift.operators import decode as dec
from chainsift.operators import events as ev
from chainsift.operators import transactions as tx
from chainsift.queries.context import QUILL, TIDEPOOL, source


# -- transactions ----------------------------------------------------------

def tx_records(spark: SparkSession, folder: str) -> DataFrame:
    """Record per landed transaction: slot, block time, success, error text."""
    return tx.transaction_records(source(spark, folder).raw_tx)


def account_keys_resolved(spark: SparkSession, folder: str) -> DataFrame:
    """Account key lists resolved to plain base58 keys."""
    return tx.account_keys(source(spark, folder).raw_tx)


def flattened(src) -> DataFrame:
    return tx.flatten_instructions(src.raw_tx, src.programs.ids)


def routed(src) -> DataFrame:
    return tx.route_instructions(flattened(src), src.programs)


def ix_flatten_all(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level and inner instructions of the indexed programs, numbered."""
    return flattened(source(spark, folder)).select(
        "signature", "instruction_index", "program_id", "is_inner", "inner_group", "inner_position",
        "accounts", "data",
    )


def ix_route(spark: SparkSession, folder: str) -> DataFrame:
    """Instructions routed to their names by discriminator."""
    return routed(source(spark, folder)).where(F.col("reason").isNull()).select(
        "signature", "instruction_index", "program_id", "instruction", F.lower(F.hex("payload")).alias("payload_hex")
    )


def instruction_rows(spark: SparkSession, folder: str, program: str, name: str) -> DataFrame:
    src = source(spark, folder)
    return dec.instruction_table(routed(src), src.obj(program, "instruction", name), src.programs)


def ix_table_stake(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded tidepool stake calls."""
    return instruction_rows(spark, folder, TIDEPOOL, "stake")


def ix_table_unstake(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded tidepool unstake calls with their note."""
    return instruction_rows(spark, folder, TIDEPOOL, "unstake")


def ix_table_configure(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded tidepool configure calls (optional fee, status enum, tags)."""
    return instruction_rows(spark, folder, TIDEPOOL, "configure")


def ix_table_open_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded tidepool open_pool calls."""
    return instruction_rows(spark, folder, TIDEPOOL, "open_pool")


def ix_table_register(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded quill_registry register calls (explicit discriminator)."""
    return instruction_rows(spark, folder, QUILL, "register")


def ix_table_bump_score(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded quill_registry bump_score calls (signed delta)."""
    return instruction_rows(spark, folder, QUILL, "bump_score")


# -- events ----------------------------------------------------------------

def events(src) -> DataFrame:
    return ev.extract_events(src.raw_tx, src.programs)


def event_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Events emitted inside the indexed programs' own frames, numbered."""
    return events(source(spark, folder)).select(
        "signature", "event_index", "program_id", "event", F.lower(F.hex("payload")).alias("payload_hex")
    )


def event_rows(spark: SparkSession, folder: str, program: str, name: str) -> DataFrame:
    src = source(spark, folder)
    return dec.event_table(events(src), src.obj(program, "event", name), src.programs)


def evt_table_staked(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded tidepool Staked events."""
    return event_rows(spark, folder, TIDEPOOL, "Staked")


def evt_table_unstaked(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded tidepool Unstaked events."""
    return event_rows(spark, folder, TIDEPOOL, "Unstaked")


def evt_table_score_bumped(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded quill_registry ScoreBumped events."""
    return event_rows(spark, folder, QUILL, "ScoreBumped")


def evt_table_registered(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded quill_registry Registered events."""
    return event_rows(spark, folder, QUILL, "Registered")


# -- accounts --------------------------------------------------------------

def _account_rows(spark: SparkSession, folder: str, program: str, name: str) -> DataFrame:
    src = source(spark, folder)
    obs = acc.distinct_observations(src.raw_accounts.where(F.col("owner") == src.program_id(program)))
    return dec.account_rows(obs, src.obj(program, "account", name), src.programs).drop("owner")


def account_decode_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded tidepool Pool account observations."""
    return _account_rows(spark, folder, TIDEPOOL, "Pool")


def account_decode_receipt(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded tidepool StakeReceipt account observations."""
    return _account_rows(spark, folder, TIDEPOOL, "StakeReceipt")


def account_decode_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded quill_registry Entry account observations."""
    return _account_rows(spark, folder, QUILL, "Entry")


def account_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Observation counts of the indexed programs' accounts by decoded type."""
    src = source(spark, folder)
    owned = acc.owned_observations(src.raw_accounts, src.programs)
    return dec.classify_accounts(owned, src.programs).groupBy("owner", "source_kind", "account_type").agg(
        F.count(F.lit(1)).alias("observations")
    )


def touched_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accounts per transaction in first-seen order, programs removed."""
    src = source(spark, folder)
    return tx.touched_accounts(src.raw_tx, src.programs.ids)


def decode_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Instructions, event payloads and account observations of the indexed
    programs that could not be decoded, with the reason."""
    src = source(spark, folder)
    progs = src.programs
    r = routed(src)
    ok_cols = []
    for obj in progs.objects("instruction"):
        ok = F.coalesce(dec.packed_column("payload", obj, progs)["ok"], F.lit(False))
        ok_cols.append(((F.col("program_id") == obj.program_id) & (F.col("instruction") == obj.name), ok))
    decoded_ok = reduce(lambda acc_, p: acc_.when(p[0], p[1]), ok_cols[1:], F.when(ok_cols[0][0], ok_cols[0][1])) \
        if ok_cols else F.lit(False)
    ix_rejects = r.withColumn("_dok", F.coalesce(decoded_ok, F.lit(False))).where(
        F.col("reason").isNotNull() | ~F.col("_dok")
    ).select(
        F.lit("instruction").alias("source"), "signature", F.lit(None).cast("string").alias("pubkey"), "slot",
        F.col("instruction_index").cast("string").alias("ref"),
        F.coalesce("reason", F.lit("short_payload")).alias("reason"),
    )
    cands = ev.event_candidates(src.raw_tx, progs).withColumn("payload", F.expr("substring(_bytes, 9)"))
    evt_ok = []
    for obj in progs.objects("event"):
        ok = F.coalesce(dec.packed_column("payload", obj, progs)["ok"], F.lit(False))
        evt_ok.append(((F.col("program_id") == obj.program_id) & (F.col("event") == obj.name), ok))
    ev_decoded = reduce(lambda a, p: a.when(p[0], p[1]), evt_ok[1:], F.when(evt_ok[0][0], evt_ok[0][1])) \
        if evt_ok else F.lit(False)
    ev_rejects = cands.withColumn("_dok", F.coalesce(ev_decoded, F.lit(False))).where(
        F.col("reason").isNotNull() | ~F.col("_dok")
    ).select(
        F.lit("event").alias("source"), "signature", F.lit(None).cast("string").alias("pubkey"), "slot",
        F.col("line").cast("string").alias("ref"), F.coalesce("reason", F.lit("short_payload")).alias("reason"),
    )
    owned = acc.distinct_observations(acc.owned_observations(src.raw_accounts, progs)).where(~F.col("executable"))
    acc_rejects = dec.classify_accounts(owned, progs).where(F.col("account_type").isNull()).select(
        F.lit("account").alias("source"), "signature", "pubkey", "slot", F.col("source_kind").alias("ref"), "reason",
    )
    return ix_rejects.unionByName(ev_rejects).unionByName(acc_rejects)


def b58_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """base58 text -> bytes -> text over every signature and account key."""
    src = source(spark, folder)
    texts = src.raw_tx.select(F.col("signature").alias("text")).unionByName(
        src.raw_accounts.select(F.col("pubkey").alias("text"))
    ).where(F.col("text").isNotNull()).distinct()
    decoded = texts.withColumn("_b", b58decode(F.col("text")))
    out = decoded.withColumn("reencoded", b58encode(F.col("_b")))
    return out.select(
        "text", F.length("_b").cast("int").alias("n_bytes"), "reencoded",
        F.coalesce(F.col("reencoded") == F.col("text"), F.lit(False)).alias("ok"),
    )


def value_view(spark: SparkSession, folder: str) -> DataFrame:
    """Pool and Entry observations rendered as JSON text of their fields.  Of
    different ones under one key, that of more lamports, then larger data, stands."""
    src = source(spark, folder)
    progs = src.programs
    obs = acc.distinct_observations(acc.owned_observations(src.raw_accounts, progs)).where(~F.col("executable"))
    classified = dec.classify_accounts(obs, progs).where(F.col("account_type").isin("Pool", "Entry"))
    best = F.max_by(F.struct("account_type", "fields_json"), F.struct("lamports", "data"))
    return acc.with_fields_json(classified, progs).groupBy("pubkey", "slot", "source_kind", "signature").agg(
        best.alias("r")).select("pubkey", "slot", "source_kind", "signature", "r.*")


def ix_table_claim_rewards(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded tidepool claim_rewards calls (accounts only, no arguments)."""
    return instruction_rows(spark, folder, TIDEPOOL, "claim_rewards")


def ix_table_retire(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded quill_registry retire calls (accounts only, no arguments)."""
    return instruction_rows(spark, folder, QUILL, "retire")


def evt_table_reward_paid(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded tidepool RewardPaid events."""
    return event_rows(spark, folder, TIDEPOOL, "RewardPaid")
