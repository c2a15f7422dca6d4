"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count("*").alias("n"),
        F.sum(F.xxhash64("node", "near").cast("decimal(38,0)")).alias("h"),
    ).first()
    return row["n"], row["h"]


def connected_components(edges: DataFrame, node: str, near: str) -> DataFrame:
    """The smallest reachable node for every node that has an edge.

    Alternates two star steps until nothing changes: every larger neighbour of
    a node, then every smaller one, is tied to the smallest node in reach.
    The number of rounds grows with the logarithm of the longest chain.  Each
    step reduces neighbours with a minimum that combines before the shuffle,
    so a node with very many neighbours is never gathered in one task, and
    each round is checkpointed to shared storage.

    Self-loops and rows with a null end are ignored; an empty table gives an
    empty result.  Returns ``(node, root)``.
    """
    now = (
        edges.select(
            F.greatest(node, near).alias("node"),
            F.least(node, near).alias("near"),
            F.col(node).isNotNull().alias("a") & F.col(near).isNotNull().alias("b"),
        )
        .toDF("node", "near", "whole")
        .where("whole and node <> near")
        .select("node", "near")
        .distinct()
        .checkpoint()
    )
    seen = _signature(now)
    while seen[0]:
        both = now.union(now.select("near", "node"))
        # Written first: a join straight on a shuffle can split a node with very many edges.
        nearest = both.groupBy("node").agg(F.min("near").alias("low")).checkpoint()
        larger = (
            both.join(nearest.select("node", F.least("node", "low").alias("low")), "node")
            .where("near > node")
            .select(F.col("near").alias("node"), F.col("low").alias("near"))
            .distinct()
            .checkpoint()
        )
        lowest = larger.groupBy("node").agg(F.min("near").alias("low")).checkpoint()
        tied = larger.join(lowest, "node")
        following = (
            tied.select(F.explode(F.array(
                F.struct("node", F.col("low").alias("near")),
                F.struct(F.col("near").alias("node"), F.col("low").alias("near")),
            )).alias("e"))
            .select("e.*")
            .where("node <> near")
            .distinct()
            .checkpoint()
        )
        signature = _signature(following)
        now = following
        if signature == seen:
            break
        seen = signature
    return now.select("node", F.col("near").alias("root")).union(
        now.select(F.col("near"), F.col("near")).distinct()
    )
