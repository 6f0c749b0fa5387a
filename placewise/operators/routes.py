"""Fastest routes between regions, over links that were measured."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.functions.clean import finite


def _fastest(routes: DataFrame) -> DataFrame:
    # Sums of the same links differ in their last bits by order, so nearly equal latencies count as equal.
    best = F.min(F.struct(F.round("latency_ms", 9).alias("rounded"), "links", "latency_ms")).alias("best")
    return routes.groupBy("region1", "region2").agg(best).select("region1", "region2", "best.*")


def fastest_routes(pair_profile: DataFrame) -> DataFrame:
    """The fastest chain of links between any two different regions, of fewest links if several are equal.

    Each round joins the routes found so far end to end, which doubles the
    number of links they may have, and stops when nothing gets faster.  Pairs
    without a link of their own are marked as estimated.
    """
    latency = F.col("avg_latency")
    direct = pair_profile.where(finite(latency) & (latency >= 0) & (F.col("region1") != F.col("region2")))
    routes = _fastest(direct.select("region1", "region2", latency.alias("latency_ms"), F.lit(1).cast("long").alias("links"))).checkpoint()
    while True:
        onward = routes.select(F.col("region1").alias("region2"), F.col("region2").alias("end"), F.col("latency_ms").alias("more"), F.col("links").alias("further"))
        chained = routes.join(onward, "region2").where(F.col("region1") != F.col("end")).select(
            "region1", F.col("end").alias("region2"), (F.col("latency_ms") + F.col("more")).alias("latency_ms"), (F.col("links") + F.col("further")).alias("links"))
        longer = _fastest(routes.drop("rounded").unionByName(chained)).checkpoint()
        if longer.join(routes, ["region1", "region2", "rounded", "links"], "left_anti").isEmpty():
            break
        routes = longer
    return routes.join(direct.select("region1", "region2", latency.alias("direct_latency_ms")), ["region1", "region2"], "left").select(
        "region1", "region2", "latency_ms", "links", "direct_latency_ms", F.col("direct_latency_ms").isNull().alias("estimated"))
