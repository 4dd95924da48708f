"""Daily activity of the instruction and event tables, kept up to date in the store.

The counts are a table of the store.  An update looks only for days on which
batches not counted before have rows, and counts these days anew from the
stored tables; all other days keep their counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.operators.accounts import unions
from chainsift.plans.backfill import BatchIndexer
from chainsift.session import cut_lineage

ACTIVITY_TABLE, COUNTED_TABLE = "daily_activity", "daily_activity_batches"
COUNTS = ["row_count", "transactions", "failed"]
ACTIVITY_SCHEMA = "table_name string, day date, row_count bigint, transactions bigint, failed bigint, version double"
COUNTED_SCHEMA = "counted_batch string"


def daily_activity(idx: BatchIndexer) -> DataFrame:
    """Stored counts per table and day (null: rows without a time): rows,
    distinct transactions, and how many of these failed."""
    stored = idx.store.read_or_empty(ACTIVITY_TABLE, ACTIVITY_SCHEMA)
    last = stored.groupBy("table_name", "day").agg(F.max_by(F.struct(*COUNTS), "version").alias("c"))
    return last.select("table_name", "day", "c.*")


def update_daily_activity(idx: BatchIndexer) -> int:
    """Bring the counts up to date with the store; returns how many days of
    tables were counted.  Without new rows nothing changes."""
    idx.start()
    tables = [o.table for kind in ("instruction", "event") for o in idx.programs.objects(kind)]
    rows = unions([
        idx.store.read_with_batch(name).select(F.lit(name).alias("table_name"), F.to_date("block_time").alias("day"), "signature", "batch")
        for name in tables
    ])
    counted = idx.store.read_or_empty(COUNTED_TABLE, COUNTED_SCHEMA)
    fresh = cut_lineage(
        rows.join(counted, F.col("batch") == F.col("counted_batch"), "left_anti").select("table_name", "day", "batch").distinct())
    days = fresh.select(F.col("table_name").alias("_table"), F.col("day").alias("_day")).distinct()
    n_days = days.count()
    if not n_days:
        return 0
    touched = rows.join(days, (F.col("table_name") == F.col("_table")) & F.col("day").eqNullSafe(F.col("_day")), "left_semi")
    failed = idx.transactions().where("NOT success").select("signature", F.lit(True).alias("is_failed"))
    counts = (
        touched.groupBy("table_name", "day", "signature").agg(F.count(F.lit(1)).alias("n"))
        .join(failed, "signature", "left")
        .groupBy("table_name", "day")
        .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("transactions"), F.count_if("is_failed").alias("failed"))
    )
    idx.store.write(f"activity-{uuid.uuid4().hex}", {
        ACTIVITY_TABLE: counts.withColumn("version", F.unix_micros(F.current_timestamp()).cast("double")),
        COUNTED_TABLE: fresh.select(F.col("batch").alias("counted_batch")).distinct(),
    })
    return n_days
