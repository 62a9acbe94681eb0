"""Connected components of a graph whose edges are rows (alternating large and small stars)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.session import fresh_dir


def land(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it: later steps start from there."""
    path = fresh_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, from edges (a, b).

    Nodes that are the smallest of their component have no row.  Each step
    links nodes to smaller ones, until every node is linked to the smallest;
    no node ever collects its neighbours.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links, before = land(edges.filter("a <> b").select(larger, smaller).distinct(), "links"), None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
        # large star: each larger neighbour goes to the smallest one
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # small star: a node and its smaller neighbours go to the smallest one
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = land(small.filter("a <> b").distinct(), "links")
