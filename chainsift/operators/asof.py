"""As-of join: beside each row the last state before it.

Rows and states of all keys are sorted together and dealt by ranges, so a key
with very many of them spans several partitions.  Inside a partition the last
state is carried forward; what a partition's first rows of a key need comes
from the partitions before it, through one small row per partition and key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsift.session import cut_lineage


def with_state_before(rows: DataFrame, states: DataFrame, key: str, time: str, tie: str) -> DataFrame:
    """``rows`` with ``state``: the columns of the row of ``states`` with an
    equal ``key``, a strictly smaller ``time`` and among those the greatest
    (``time``, ``tie``); null if there is none or the key is null.

    Every row comes back exactly once, repeated ones as often as given.  Both
    frames have the columns ``key`` and ``time``, ``states`` also ``tie``."""
    state = F.struct(*states.columns)
    asked = rows.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.struct(*rows.columns).alias("_row"))
    known = states.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(time).alias("_time"), F.col(tie).alias("_tie"), state.alias("_state"))
    # At equal times rows come first, so they do not see states of their own time.
    order = [F.col("_key"), F.col("_time"), F.col("_tie").asc_nulls_first()]
    dealt = cut_lineage(
        asked.unionByName(known, allowMissingColumns=True).repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    )
    inside = Window.partitionBy("_part", "_key").orderBy(*order[1:])
    carried = dealt.withColumn("_state", F.last("_state", ignorenulls=True).over(inside)).where(F.col("_row").isNotNull())
    last = dealt.where(F.col("_state").isNotNull()).groupBy("_part", "_key").agg(
        F.max_by("_state", F.struct("_time", "_tie")).alias("_last"))
    # Parts in which a key occurs, each with the last state of the parts before.
    earlier = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.select("_part", "_key").distinct().join(last, ["_part", "_key"], "left").select(
        "_part", "_key", F.last("_last", ignorenulls=True).over(earlier).alias("_before")).where(F.col("_before").isNotNull())
    joined = carried.join(before, ["_part", "_key"], "left")
    return joined.select("_row.*", F.coalesce("_state", "_before").alias("state"))
