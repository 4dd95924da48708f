"""Consecutive sequence numbers without a single-task window.

``row_number()`` over a window with no partition key moves every row into one
task.  Here rows are range-partitioned on the sort key, sorted inside each
partition and tagged with their partition and in-partition position; a small
per-(partition, group) count table gives each partition's starting offset,
and a broadcast join adds it back.  The tagged frame is checkpointed to the
shared checkpoint folder first, so both uses see the same partitioning even
if an executor is lost and work is recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsift.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def sequence_number(df: DataFrame, order: list, name: str = "seq", group: list | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = 1-based position of each row in ``order`` (a list of
    sort Columns), restarting per ``group`` when given.  Sort keys must be
    unique within a group for the numbering to be deterministic."""
    spark = df.sparkSession
    group = group or []
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group] + list(order)
    tagged = cut_lineage(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
    )
    gcols = [F.col(g) for g in group]
    stats = tagged.groupBy("_pid", *group).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*gcols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1) if group else \
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    small = offsets.select("_pid", *group, "_first", "_before")
    # Without groups the offset table has one row per partition (bounded by
    # the partition count) and is broadcast; with groups it grows with the
    # number of groups, so it is joined normally.
    out = tagged.join(F.broadcast(small) if not group else small, ["_pid", *group])
    return out.withColumn(name, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint")).drop(
        "_pid", "_pos", "_first", "_before"
    )
