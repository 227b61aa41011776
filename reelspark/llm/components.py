"""Connected components of a link table, by alternating large-star and small-star steps.

Each step replaces a node's links by links to its smallest neighbour, so no step writes more rows than it
read, and the number of steps grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.session import materialize, work_dir


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point each node's larger (or smaller) neighbours at the smallest node among it and its neighbours."""
    flipped = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = links.unionByName(flipped) if large else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = near.join(least, "a")
    if large:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return moved.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``: long); component is the smallest node reachable.

    Links to self and repeated links have no effect; nodes without any other link are not returned.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components")
    links = links.filter("a <> b")
    before, step = None, 0
    while True:
        links = materialize(_star(_star(links, large=True), large=False), f"{folder}/{step}")
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before, step = after, step + 1
