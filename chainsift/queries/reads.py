"""Read-side jobs: filters, pages, counts and time buckets over decoded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsift.operators import query as q
from chainsift.queries.decode import (
    evt_table_staked,
    evt_table_unstaked,
    ix_table_configure,
    ix_table_stake,
    ix_table_unstake,
    tx_records,
)


def agg_bucket_day(spark: SparkSession, folder: str) -> DataFrame:
    """Stake calls per day, 2026-03-10 .. 2026-04-20 inclusive."""
    return q.aggregate(ix_table_stake(spark, folder), interval="day",
                       low="2026-03-10 00:00:00", high="2026-04-20 00:00:00")


def agg_bucket_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Staked events per hour; unknown times form their own bucket."""
    return q.aggregate(evt_table_staked(spark, folder), interval="hour")


def agg_bucket_week(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per ISO week (Monday 00:00 UTC)."""
    return q.aggregate(tx_records(spark, folder), interval="week")


def agg_bucket_month(spark: SparkSession, folder: str) -> DataFrame:
    """Unstake calls per month from 2026-03-15 on (the interval beats a group column)."""
    return q.aggregate(ix_table_unstake(spark, folder), interval="month", group_by="acc_staker",
                       low="2026-03-15 00:00:00")


def agg_group(spark: SparkSession, folder: str) -> DataFrame:
    """Stake calls per staker, largest first."""
    return q.aggregate(ix_table_stake(spark, folder), group_by="acc_staker")


def agg_total(spark: SparkSession, folder: str) -> DataFrame:
    """Configure calls up to 2026-04-01 00:00 UTC."""
    return q.aggregate(ix_table_configure(spark, folder), high="2026-04-01 00:00:00")


def stats_tx(spark: SparkSession, folder: str) -> DataFrame:
    """Totals over stored transactions: all, successful, failed, write-time range."""
    stored = tx_records(spark, folder).withColumn("indexed_at", F.current_timestamp())
    return stored.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("success")).alias("success"),
        F.count_if(~F.col("success")).alias("failed"),
        F.min("indexed_at").alias("first_indexed_at"),
        F.max("indexed_at").alias("last_indexed_at"),
    )


def tx_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Successful transactions, slots 305000000..308000000, from 2026-03-20."""
    return q.apply_filters(tx_records(spark, folder), {
        "success": True,
        "slot": q.Range(305000000, 308000000),
        "block_time": q.Range("2026-03-20 00:00:00", ""),
    })


def page_tx(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions newest slot first: offset 20, limit 50."""
    return q.page(tx_records(spark, folder), [("slot", "desc"), ("signature", "desc")], limit=50, offset=20).select(
        "rank", "signature", "slot", "block_time", "success", "err"
    )


def _top_pool_filter(stake: DataFrame) -> DataFrame:
    """Stake calls on the most frequent pool with amount >= 1000000000."""
    top = stake.groupBy("acc_pool").agg(F.count(F.lit(1)).alias("_n")).orderBy(
        F.col("_n").desc(), F.col("acc_pool").asc_nulls_last()
    ).limit(1).select(F.col("acc_pool").alias("_top"))
    rows = stake.join(F.broadcast(top), stake["acc_pool"] == F.col("_top")).drop("_top")
    return q.apply_filters(rows, {"amount": q.Range(1000000000, None)})


def ix_filter_page(spark: SparkSession, folder: str) -> DataFrame:
    """Stake calls on the busiest pool with amount >= 1e9: offset 10, limit 50."""
    rows = _top_pool_filter(ix_table_stake(spark, folder))
    keys = [("amount", "desc"), ("slot", "desc"), ("signature", "desc"), ("instruction_index", "desc")]
    return q.page(rows, keys, limit=50, offset=10).select(
        "rank", "signature", "instruction_index", "slot", "acc_pool", "acc_staker", "amount", "lock_days"
    )


def page_total(spark: SparkSession, folder: str) -> DataFrame:
    """Total of the stake-call filter of ix_filter_page, ignoring paging."""
    return _top_pool_filter(ix_table_stake(spark, folder)).agg(F.count(F.lit(1)).alias("total"))


def evt_filter_page(spark: SparkSession, folder: str) -> DataFrame:
    """Staked events with 1e6 <= amount <= 1e10, newest first: limit 100."""
    rows = q.apply_filters(evt_table_staked(spark, folder), {"amount": q.Range(1000000, 10000000000)})
    keys = [("block_time", "desc"), ("slot", "desc"), ("signature", "desc"), ("event_index", "desc")]
    return q.page(rows, keys, limit=100, offset=0).select(
        "rank", "signature", "event_index", "block_time", "staker", "amount"
    )


def filter_is_null(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose block time is unknown."""
    return q.apply_filters(tx_records(spark, folder), {"block_time": q.IS_NULL}).select(
        "signature", "slot", "success", "err"
    )


def correlate_signature(spark: SparkSession, folder: str) -> DataFrame:
    """Stake calls paired with the Staked events of the same transaction."""
    calls = ix_table_stake(spark, folder).select(
        "signature", "instruction_index", F.col("amount").alias("ix_amount"), "acc_staker"
    )
    evts = evt_table_staked(spark, folder).select("signature", "event_index", F.col("amount").alias("evt_amount"),
                                                  "staker")
    return calls.join(evts, "signature").select(
        "signature", "instruction_index", "event_index", "ix_amount", "evt_amount",
        F.coalesce(F.col("acc_staker") == F.col("staker"), F.lit(False)).alias("same_staker"),
    )


def _busiest(df: DataFrame, column: str) -> DataFrame:
    """One-row frame with the most frequent value of ``column`` (ties: smallest)."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("_n")).orderBy(
        F.col("_n").desc(), F.col(column).asc_nulls_last()).limit(1).select(F.col(column).alias("_v"))


def filter_eq(spark: SparkSession, folder: str) -> DataFrame:
    """Equality filter: stake calls of the most frequent staker (exact text)."""
    stake = ix_table_stake(spark, folder)
    top = _busiest(stake, "acc_staker")
    return stake.join(F.broadcast(top), stake["acc_staker"] == F.col("_v")).drop("_v")


def filter_range(spark: SparkSession, folder: str) -> DataFrame:
    """Inclusive range filter: unstake calls with 1000000 <= amount <= 100000000."""
    return q.apply_filters(ix_table_unstake(spark, folder), {"amount": q.Range(1000000, 100000000)})


def filter_range_blank(spark: SparkSession, folder: str) -> DataFrame:
    """A blank bound adds no condition: stake calls with lock_days >= 30 and an
    empty upper bound."""
    return q.apply_filters(ix_table_stake(spark, folder), {"lock_days": q.Range(30, "")})


def filter_and(spark: SparkSession, folder: str) -> DataFrame:
    """All filters AND-ed: successful transactions in slots 305000000..310000000
    whose block time is known."""
    rows = q.apply_filters(tx_records(spark, folder), {"success": True, "slot": q.Range(305000000, 310000000)})
    return rows.where(F.col("block_time").isNotNull())


def page_ix(spark: SparkSession, folder: str) -> DataFrame:
    """Default page of stake calls: newest first (slot, signature,
    instruction_index descending), limit 50."""
    keys = [("slot", "desc"), ("signature", "desc"), ("instruction_index", "desc")]
    return q.page(ix_table_stake(spark, folder), keys, limit=50)


def page_evt(spark: SparkSession, folder: str) -> DataFrame:
    """Default page of Unstaked events: newest first, limit 50, offset 50."""
    keys = [("slot", "desc"), ("signature", "desc"), ("event_index", "desc")]
    return q.page(evt_table_unstaked(spark, folder), keys, limit=50, offset=50)
