"""Connected components of a large edge list, by alternating star contractions.

Every node is moved next to the smallest node it can see until each component
is a star around its smallest node.  Each step is a minimum per node and a
join, so a hub with many neighbours is never gathered in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.llm.common import saved


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).where("u != v").distinct()


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(u, v)`` that is not itself the smallest of its component.

    Repeated edges and loops do no harm; no edges give no rows.
    """
    edges = saved(edges.select("u", "v").where("u != v"), "edges")
    mark = None
    while (now := _mark(edges)) != mark:
        mark = now
        edges = saved(_small_star(_large_star(edges)), "edges")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
