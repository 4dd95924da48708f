"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.session import cut_lineage


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (columns ``a`` and
    ``b``) can reach: one row (``node``, ``component``) per node.

    Each round gives a node the smallest label among its neighbours' and
    then the label of that label, so chains shrink by more than half a round.
    Labels are written to the checkpoint folder after each round.
    """
    edges = cut_lineage(
        links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        .union(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
        .distinct()
    )
    labels = edges.groupBy("node").agg(F.least("node", F.min("other")).alias("component"))
    while True:
        near = (
            edges.join(labels.withColumnRenamed("node", "other"), "other")
            .groupBy("node")
            .agg(F.min("component").alias("near"))
        )
        stepped = labels.join(near, "node").select("node", F.least("component", "near").alias("step"), "component")
        jumps = labels.select(F.col("node").alias("step"), F.col("component").alias("jump"))
        moved = cut_lineage(
            stepped.join(jumps, "step").select("node", F.least("step", "jump").alias("component"), F.col("component").alias("before"))
        )
        labels = moved.select("node", "component")
        if moved.where("component < before").isEmpty():
            return labels


def with_links(found: DataFrame, links: DataFrame) -> DataFrame:
    """Components ``found`` by ``smallest_reachable``, merged along further
    ``links``.  Only the links between components are followed, not the old ones."""
    of_a, of_b = (found.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}")) for side in "ab")
    placed = links.join(of_a, "a", "left").join(of_b, "b", "left").select(
        F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")
    )
    merged = smallest_reachable(placed.where("a != b")).select(F.col("node").alias("component"), F.col("component").alias("merged"))
    nodes = found.select("node", "component").union(
        links.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(found, "node", "left_anti").select("node", F.col("node").alias("component"))
    )
    return cut_lineage(nodes.join(merged, "component", "left").select("node", F.coalesce("merged", "component").alias("component")))
