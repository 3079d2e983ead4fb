"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from scenetrack.llm.sides import kept


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for every node of ``edges`` (``u``, ``v``).

    Each round links the larger neighbours of a node to the smallest node that it knows, then its
    smaller ones, until all edges lead to the smallest node of their component. Rounds grow with
    the logarithm of the longest path. Null ends and loops are left out.
    """
    links = kept(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = None
    while True:
        # Larger neighbours of each node go to the least of it and its neighbours.
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy(F.col("u").alias("of")).agg(F.min("v").alias("low"))
        large = both.where("v > u").join(least, F.col("u") == F.col("of")).select(
            F.col("v").alias("u"), F.least("low", "u").alias("v")).where("u <> v").distinct()
        # Then each node and its smaller neighbours go to the smallest of them.
        large = kept(large)
        least = large.groupBy(F.col("u").alias("of")).agg(F.min("v").alias("low"))
        moved = large.join(least, F.col("u") == F.col("of")).where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = kept(moved.unionByName(least.select(F.col("of").alias("u"), F.col("low").alias("v"))).distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
