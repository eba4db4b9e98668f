"""Connected components of a graph of any size, by joins that move labels towards the smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from energy_ledger.session import shared_table


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with the smallest node it can reach, as ``component``.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction and
    repeats don't matter, and a node that is linked only to itself is its own
    component. Two steps alternate until nothing changes. The first links every
    larger neighbour of a node to the node's smallest neighbour, the second
    does so for the smaller ones. Each keeps components together and at least
    as many links as needed, so the graph becomes stars after a number of
    rounds that grows with the logarithm of its size. Each round is written to
    the shared folder, so a lost executor costs one round's tasks only.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = shared_table(links.select(larger, smaller).distinct(), "links")
    before = None
    while True:
        # Larger neighbours go to the smallest neighbour of a node.
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        own = links.where("a = b")
        large = shared_table(moved.union(own).distinct(), "links")
        # Smaller neighbours, and the node itself, go to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = shared_table(moved.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        before = state
