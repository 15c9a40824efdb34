"""Connected components of an edge table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabspark.llm.common import save


def _mixed(node: str) -> Column:
    """A scrambled order of nodes, so that chains of rising ids contract as fast as others."""
    return F.struct(F.xxhash64(node).alias("order"), F.col(node).alias("id"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``: long) with the smallest node it can reach.

    Each round maps a node to the first node, in a scrambled order, within two
    steps, and replaces the edges' ends by what they map to. A component's first
    node maps to itself, so it is the one left when no edge joins two different
    nodes. A node of very many edges costs one partial minimum per task, and the
    joins read checkpointed tables, whose skewed partitions Spark can split.
    Returns ``node`` and ``component``; no edges give no rows.
    """
    edges = save(edges.where("a <> b").distinct())
    labels = None
    while not edges.isEmpty():
        both = edges.select(F.inline(F.array(
            F.struct(F.col("a").alias("node"), F.col("b").alias("to")),
            F.struct(F.col("b").alias("node"), F.col("a").alias("to")))))
        first = both.groupBy("node").agg(F.min(_mixed("to")).alias("to"))
        step = save(first.select("node", F.least("to", _mixed("node"))["id"].alias("to")))
        jump = step.select(F.col("node").alias("to"), F.col("to").alias("root"))
        step = save(step.join(jump, "to").select("node", "root"))
        for end in ("a", "b"):
            edges = edges.join(step.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        edges = save(edges.where("a <> b").distinct())
        if labels is None:
            labels = step
        else:
            later = step.select(F.col("node").alias("root"), F.col("root").alias("_next"))
            labels = labels.join(later, "root", "left").select("node", F.coalesce("_next", "root").alias("root"))
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = save(labels)
    least = save(labels.groupBy("root").agg(F.min("node").alias("component")))
    return labels.join(least, "root").select("node", "component")
