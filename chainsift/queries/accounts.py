"""Account history, latest state and account reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsift.operators import accounts as acc
from chainsift.operators import query as q
from chainsift.operators import transactions as tx
from chainsift.queries.context import TIDEPOOL, source
from chainsift.queries.decode import ix_table_unstake, routed


def history(spark: SparkSession, folder: str) -> DataFrame:
    src = source(spark, folder)
    return acc.history_from_raw(src.raw_tx, src.raw_accounts, src.programs)


def account_refresh_from_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Program-owned accounts touched by successful transactions, decoded as
    observed with that signature."""
    src = source(spark, folder)
    cands = acc.refresh_candidates(src.raw_tx, src.raw_accounts, src.programs)
    return acc.one_per_key(cands).select(
        "pubkey", "signature", "slot", "account_type", "owner", "lamports", "source_kind", "source_ref", "fields_json"
    )


def account_snapshot_index(spark: SparkSession, folder: str) -> DataFrame:
    """Program-wide snapshot observations decoded with snapshot provenance."""
    src = source(spark, folder)
    rows = acc.one_per_key(acc.snapshot_candidates(src.raw_accounts, src.programs))
    return rows.select(
        "pubkey", "slot", "account_type", "owner", "lamports", "source_kind", "source_ref", "signature",
        "fields_json", F.current_timestamp().alias("captured_at"),
    )


def account_history_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append-only account history, one row per (pubkey, source_ref)."""
    return history(spark, folder).select(*acc.HISTORY_COLUMNS)


def account_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Latest decoded state per account: greatest slot, then greatest source_ref."""
    return acc.latest_state(history(spark, folder)).select(
        "pubkey", "slot", "account_type", "owner", "lamports", "fields_json",
        F.current_timestamp().alias("last_updated"),
    )


def history_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap rows seeding an empty history from the latest state."""
    latest = account_latest_state(spark, folder)
    empty_history = history(spark, folder).where(F.lit(False))
    return acc.bootstrap_history(latest, empty_history)


def history_source_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """History rows per source kind."""
    return history(spark, folder).groupBy("source_kind").agg(F.count(F.lit(1)).alias("count"))


def acc_filter_page(spark: SparkSession, folder: str) -> DataFrame:
    """Open pools with stake, largest total first: one page."""
    latest = acc.latest_state(history(spark, folder)).where(F.col("account_type") == "Pool")

    def field(name: str, typ: str):
        return F.get_json_object("fields_json", f"$.{name}").cast(typ)

    pools = latest.select(
        "pubkey", "slot",
        field("totalStaked", "decimal(20,0)").alias("total_staked"),
        field("stakerCount", "bigint").alias("staker_count"),
        field("feeBps", "int").alias("fee_bps"),
        F.get_json_object("fields_json", "$.status").alias("status"),
    )
    rows = q.apply_filters(pools, {"status": "Open", "total_staked": q.Range(1, None)})
    return q.page(rows, [("total_staked", "desc"), ("pubkey", "asc")], limit=50, offset=0).select(
        "rank", "pubkey", "slot", "total_staked", "staker_count", "fee_bps", "status"
    )


def acc_point(spark: SparkSession, folder: str) -> DataFrame:
    """Latest state of many accounts at once: the receipts named by unstake calls."""
    keys = ix_table_unstake(spark, folder).select(F.col("acc_receipt").alias("pubkey")).where(
        F.col("pubkey").isNotNull()
    ).distinct()
    latest = acc.latest_state(history(spark, folder))
    return latest.join(keys, "pubkey", "left_semi").select("pubkey", "slot", "account_type", "lamports", "fields_json")


def acc_history_page(spark: SparkSession, folder: str) -> DataFrame:
    """History of the busiest account (slot >= 305000000), newest first."""
    hist = history(spark, folder)
    busiest = hist.groupBy("pubkey").agg(F.count(F.lit(1)).alias("_n")).orderBy(
        F.col("_n").desc(), F.col("pubkey").asc()
    ).limit(1).select("pubkey")
    rows = hist.join(F.broadcast(busiest), "pubkey").where(F.col("slot") >= F.lit(305000000))
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    pg = q.page(rows, [("slot", "desc"), ("source_ref", "desc")], limit=50, offset=0)
    return pg.withColumn("_k", F.lit(1)).join(F.broadcast(total.withColumn("_k", F.lit(1))), "_k").select(
        "rank", "pubkey", "slot", "source_kind", "source_ref", "lamports", "fields_json", "total"
    )


def touched_account_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each touched account of each transaction with the state observed with it."""
    src = source(spark, folder)
    touched = tx.touched_accounts(src.raw_tx, src.programs.ids)
    obs = acc.distinct_observations(src.raw_accounts.where(F.col("source_kind") == "transaction")).select(
        "signature", "pubkey", "slot", "owner", "lamports", "executable", F.length("data").cast("int").alias("data_len")
    )
    joined = touched.join(obs, ["signature", "pubkey"], "left")
    return joined.select(
        "signature", "pubkey", F.col("slot").isNotNull().alias("found"), "slot", "owner", "lamports", "executable",
        "data_len",
    )


def program_accounts_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every observation owned by the tidepool program, without the data bytes."""
    src = source(spark, folder)
    pid = src.program_id(TIDEPOOL)
    return src.raw_accounts.where(F.col("owner") == F.lit(pid)).select(
        "pubkey", "slot", "owner", "lamports", "executable", F.length("data").cast("int").alias("data_len"),
        "source_kind", "signature",
    )


def stats_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded row counts of every instruction, event and account table (0 if none)."""
    from chainsift.operators import decode as dec
    from chainsift.queries.decode import events

    src = source(spark, folder)
    progs = src.programs
    r = routed(src).where(F.col("reason").isNull())
    ix_ok = None
    for obj in progs.objects("instruction"):
        ok = F.coalesce(dec.packed_column("payload", obj, progs)["ok"], F.lit(False))
        cond = (F.col("program_id") == obj.program_id) & (F.col("instruction") == obj.name)
        ix_ok = F.when(cond, ok) if ix_ok is None else ix_ok.when(cond, ok)
    ix_counts = r.where(F.coalesce(ix_ok, F.lit(False))).groupBy("program_id", F.col("instruction").alias("object")).agg(
        F.count(F.lit(1)).alias("rows")).withColumn("kind", F.lit("instruction"))
    evs = events(src)
    ev_ok = None
    for obj in progs.objects("event"):
        ok = F.coalesce(dec.packed_column("payload", obj, progs)["ok"], F.lit(False))
        cond = (F.col("program_id") == obj.program_id) & (F.col("event") == obj.name)
        ev_ok = F.when(cond, ok) if ev_ok is None else ev_ok.when(cond, ok)
    ev_counts = evs.where(F.coalesce(ev_ok, F.lit(False))).groupBy("program_id", F.col("event").alias("object")).agg(
        F.count(F.lit(1)).alias("rows")).withColumn("kind", F.lit("event"))
    latest = acc.latest_state(history(spark, folder))
    acc_counts = latest.groupBy(F.col("owner").alias("program_id"), F.col("account_type").alias("object")).agg(
        F.countDistinct("pubkey").alias("rows")).withColumn("kind", F.lit("account"))
    counts = ix_counts.unionByName(ev_counts).unionByName(acc_counts)
    objects = src.catalogue.discriminators().select("program_id", "kind", "object")
    return objects.join(counts, ["program_id", "kind", "object"], "left").select(
        "program_id", "kind", "object", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def page_acc(spark: SparkSession, folder: str) -> DataFrame:
    """Default page of latest account states: most recently changed slot
    first, then pubkey, limit 50."""
    latest = acc.latest_state(history(spark, folder))
    return q.page(latest, [("slot", "desc"), ("pubkey", "asc")], limit=50).select(
        "rank", "pubkey", "slot", "account_type", "owner", "lamports", "fields_json"
    )


def page_history(spark: SparkSession, folder: str) -> DataFrame:
    """History of the busiest receipt account, oldest first (slot then
    source_ref ascending), limit 20."""
    hist = history(spark, folder).where(F.col("account_type") == "StakeReceipt")
    busiest = hist.groupBy("pubkey").agg(F.count(F.lit(1)).alias("_n")).orderBy(
        F.col("_n").desc(), F.col("pubkey").asc()).limit(1).select("pubkey")
    rows = hist.join(F.broadcast(busiest), "pubkey")
    return q.page(rows, [("slot", "asc"), ("source_ref", "asc")], limit=20).select(
        "rank", "pubkey", "slot", "source_kind", "source_ref", "lamports", "fields_json"
    )
