"""Jobs that follow programs and staking pools through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainsift.operators import accounts as acc
from chainsift.operators import transactions as tx
from chainsift.queries.context import TIDEPOOL, source
from chainsift.queries.store import standing_history
from chainsift.session import cut_lineage

EPOCH_SLOTS = 432_000


def program_user_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Daily transactions, failures, fees and fee payers of each indexed
    program, and how many of the payers are new to it.

    Transactions without a time form a row whose day is null and counts as
    later than all others."""
    src = source(spark, folder)
    called = F.array_distinct(tx.instructions_col(src.programs.ids)["program_id"])
    used = tx.with_instruction_parts(src.raw_tx, "signature", "blockTime", "meta").select(
        "signature", F.to_date(tx.block_time_col(F.col("blockTime"))).alias("day"), tx.success_col().alias("success"),
        F.coalesce(F.col("meta.fee"), F.lit(0)).cast("decimal(20,0)").alias("fee"), F.get("_keys", 0).alias("payer"),
        called.alias("programs"),
    ).where(F.size("programs") > 0).dropDuplicates(["signature"])
    per_payer = used.select("*", F.explode("programs").alias("program_id")).groupBy("program_id", "payer", "day").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(~F.col("success")).alias("failed"), F.sum("fee").alias("fees"))
    # One row per day here, however many transactions a payer has.
    first_day = F.min("day").over(Window.partitionBy("program_id", "payer"))
    return per_payer.withColumn("is_new", F.col("payer").isNotNull() & F.col("day").eqNullSafe(first_day)).groupBy("program_id", "day").agg(
        F.sum("transactions").alias("transactions"), F.sum("failed").alias("failed"), F.count("payer").alias("users"),
        F.count_if("is_new").alias("new_users"), F.sum("fees").cast("decimal(38,0)").alias("fees"))


def pool_totals_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each staking pool's reported total at the end of every epoch, carried
    over epochs in which others were observed but the pool was not."""
    src = source(spark, folder)
    pools = acc.typed_history(standing_history(src), src.obj(TIDEPOOL, "account", "Pool"), src.programs)
    state = F.struct("total_staked", F.col("staker_count").cast("long").alias("staker_count"))
    ends = cut_lineage(pools.groupBy(F.col("pubkey").alias("pool"), F.expr(f"slot div {EPOCH_SLOTS}").alias("epoch")).agg(
        F.max_by(state, F.struct("slot", "source_ref")).alias("state"), F.count(F.lit(1)).alias("observations")))
    # One row per epoch, so a single task can number them.
    epochs = ends.select("epoch").distinct().select(
        "epoch", F.row_number().over(Window.orderBy("epoch")).alias("place"), F.count(F.lit(1)).over(Window.partitionBy()).alias("last"))
    by_pool = Window.partitionBy("pool").orderBy("place")
    total = F.col("state.total_staked").cast("decimal(38,0)")
    steps = ends.join(F.broadcast(epochs), "epoch").select(
        "pool", "place", "state", "observations", (total - F.lag(total).over(by_pool)).cast("decimal(38,0)").alias("change"),
        F.coalesce(F.lead("place").over(by_pool) - 1, F.col("last").cast("int")).alias("until"),
    ).withColumn("at", F.explode(F.sequence("place", "until")))
    seen = F.col("at") == F.col("place")
    return steps.join(F.broadcast(epochs.select(F.col("place").alias("at"), "epoch")), "at").select(
        "pool", "epoch", "state.total_staked", "state.staker_count",
        F.when(seen, F.col("observations")).otherwise(0).alias("observations"),
        F.when(seen, F.col("change")).otherwise(F.lit(0)).cast("decimal(38,0)").alias("change"))
