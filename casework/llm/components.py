"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.session import ensure_checkpoint_dir


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node it knows."""
    both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger else edges
    least = both.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
    moved = both.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"), F.col("u").alias("from"))
    if larger:
        moved = moved.where(F.col("u") > F.col("from"))
    else:
        moved = moved.drop("from").unionAll(least.select("u", F.col("least").alias("v")))
    return moved.select("u", "v").where("u != v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns node and component.

    ``links`` has two whole-number columns. Links are moved towards the smallest
    node of their component in alternating steps until every component is a star
    around it; each step keeps at most as many links and is checkpointed. Nodes
    without a link to another node are absent.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()).checkpoint()

    def state(e: DataFrame):
        return e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    before = state(edges)
    while before[0]:
        edges = _star(_star(edges, larger=True), larger=False).checkpoint()
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
