"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.session import new_run_dir


def stored(frame: DataFrame, folder: str) -> DataFrame:
    """The frame written to a folder that all executors share, and read back: its lineage ends there."""
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def connected_components(spark: SparkSession, links: DataFrame, folder: str | None = None) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the least node that links lead to.

    Each round points the larger neighbours of every node at its least
    neighbour, then every node at the least of the smaller ones, until all links
    lead straight to the least node. The number of rounds grows with the
    logarithm of the longest chain. A node with many links is spread by the
    partial aggregation before each shuffle. Links from a node to itself and
    links with a null end are ignored; no links give no rows.
    """
    folder = folder or new_run_dir(spark, "components")
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.where("a > b").distinct(), f"{folder}/0")
    turn = 0
    while True:
        turn += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a > b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.greatest("b", "low").alias("a"), F.col("low").alias("b")).where("a > b")
        after = stored(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), f"{folder}/{turn}")
        if _sum(after) == _sum(edges):
            break
        edges = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _sum(edges: DataFrame) -> tuple:
    """Tells whether two sets of links are the same."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
