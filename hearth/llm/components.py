"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.sources.storage import materialize


def _stars(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them (large-star and small-star steps).

    Links are shuffled once, by node. Repeated ones go before each step, so those it makes do no harm.
    """
    if not only_smaller:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = links.repartition("a").distinct().withColumn("m", F.min("b").over(Window.partitionBy("a")))
    if only_smaller:
        # The least neighbour needs no link to itself; the node takes its place.
        return near.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
    return near.filter("b > a").select(F.col("b").alias("a"), F.least("m", "a").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); the root is the least node reachable.

    Alternates large-star and small-star steps until the links are stars, each round written to
    shared storage. Links never leave the executors.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b")
    before = None
    while True:
        links = materialize(_stars(_stars(links, False), True), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
