"""Connected components of a graph given as an edge list, for chains and hubs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.writers import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge; the component is its smallest node.

    `edges` has two columns of one orderable type; direction, repeats, self-loops and edges with a null
    don't matter (a node seen only on a self-loop or beside a null is left out). Each pass first links the
    larger neighbours of a node to the smallest of its neighbourhood, then does the same for its smaller
    neighbours, until only stars around the smallest nodes remain. The number of passes grows with the
    logarithm of the longest chain. Minima are aggregated before the shuffle and joins may be split, so a
    node with very many neighbours lands in no single task. Each pass is checkpointed.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    left, right = edges.columns
    stars = (
        edges.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("low"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") != F.col("low")))
        .distinct()
    )
    before = None
    while True:
        stars = _toward_smallest(_toward_neighbourhood(stars)).checkpoint()
        now = tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())
        if now == before:
            break
        before = now
    return stars.select("node", F.col("low").alias("component")).union(stars.select("low", "low").distinct())


def _toward_neighbourhood(stars: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node of its neighbourhood."""
    smallest = (
        stars.union(stars.select("low", "node"))
        .groupBy("node")
        .agg(F.min("low").alias("other"))
        .select(F.col("node").alias("low"), F.least("node", "other").alias("smallest"))
    )
    return stars.join(smallest, "low").select("node", F.col("smallest").alias("low")).distinct()


def _toward_smallest(stars: DataFrame) -> DataFrame:
    """Link each node, and its smaller neighbours, to the smallest of them."""
    smallest = stars.groupBy("node").agg(F.min("low").alias("smallest"))
    others = stars.join(smallest, "node").where("low != smallest").select(F.col("low").alias("node"), F.col("smallest").alias("low"))
    return others.union(smallest).distinct()
