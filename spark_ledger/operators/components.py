"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_ledger.sources.scratch import Scratch


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Points every neighbour of a node, and the node, at the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.withColumn("least", F.least("node", "least"))
    return links.join(smallest, "node")


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Components of the links ``(a, b)``, as rows ``(node, component)``.

    ``component`` is the smallest node of the component; every node that has a
    link gets one row.  Each pass first hands the larger neighbours of a node
    to its smallest neighbour, then the smaller ones, which shortens long
    chains quickly and never gathers a node's neighbours in one place.
    """
    current = scratch.save(links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    seen = None
    while True:
        both = current.unionByName(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _towards_smallest(both).where(F.col("other") > F.col("node")).select(
            F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        pointed = _towards_smallest(larger)
        smaller = pointed.select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(
            pointed.select("node", F.col("least").alias("other"))).where(F.col("node") != F.col("other")).distinct()
        following = scratch.save(smaller)
        scratch.drop(current)
        current = following
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = current.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return current.select("node", F.col("other").alias("component")).unionByName(roots)
