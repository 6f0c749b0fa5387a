"""What a placement plan means in operation: moves, outages, failover and capacity.

Plans are distinct ``(strategy, service_id, region)`` rows, as ``plan_pairs`` gives them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from placewise.functions.timeparts import daypart, is_weekend
from placewise.operators.grids import projected_requests, time_grid


def placement_churn(placement: DataFrame) -> DataFrame:
    """Per service: days reported, and days on which its set of regions differs from the day reported before."""
    days = placement.groupBy("service_id", "day").agg(F.sort_array(F.collect_set("region")).alias("regions"))
    before = F.lag("regions").over(Window.partitionBy("service_id").orderBy("day"))
    return days.withColumn("changed", before.isNotNull() & (before != F.col("regions"))).groupBy("service_id").agg(
        F.count(F.lit(1)).alias("reported_days"), F.count_if("changed").alias("changed_days"))


def migration_plan(placement: DataFrame, pairs: DataFrame, plan: str = "treatment") -> DataFrame:
    """The regions each planned service must add, remove or keep, from those of its latest reported day.

    ``instances`` is the most reported in the region that day.  Services the
    plan leaves out are not listed.
    """
    planned = pairs.where(F.col("strategy") == plan).select("service_id", "region", F.lit(True).alias("planned"))
    # Nulls are the smallest, so the greatest struct holds the latest day and its most instances.
    last = placement.join(planned.select("service_id").distinct(), "service_id", "left_semi").groupBy("service_id", "region").agg(
        F.max(F.struct("day", "instances")).alias("last"))
    latest = last.groupBy("service_id").agg(F.max("last.day").alias("day"))
    current = last.join(latest, "service_id").where("last.day = day").select(
        "service_id", "region", F.col("last.instances").alias("instances"), F.lit(True).alias("current"))
    action = F.when(F.col("current").isNull(), "add").when(F.col("planned").isNull(), "remove").otherwise("keep")
    return current.join(planned, ["service_id", "region"], "full").select("service_id", "region", action.alias("action"), "instances")


def traffic_anomalies(traffic: DataFrame, limit: float = 3.0) -> DataFrame:
    """Hourly counts more than ``limit`` deviations from the mean of their service, region, day part and weekend flag."""
    keys = ["service_id", "region", "daypart", "weekend"]
    counts = traffic.where(F.col("requests").isNotNull()).select("service_id", "region", "timestamp", "requests").distinct().select(
        "*", daypart("timestamp").alias("daypart"), is_weekend("timestamp").alias("weekend"))
    usual = counts.groupBy(*keys).agg(F.avg("requests").alias("mean_requests"), F.stddev_samp("requests").alias("std_requests"))
    return (
        counts.join(usual.where("std_requests > 0"), keys)
        .withColumn("deviation", (F.col("requests") - F.col("mean_requests")) / F.col("std_requests"))
        .where(F.abs("deviation") > limit)
        .select("service_id", "region", "timestamp", "requests", "mean_requests", "std_requests", "deviation"))


def region_outage_impact(pairs: DataFrame, services: DataFrame, profile: DataFrame) -> DataFrame:
    """Per plan and region: services and mean hourly requests an outage hits, and those with no other region."""
    alone = pairs.groupBy("strategy", "service_id").agg((F.count(F.lit(1)) == 1).alias("alone"))
    critical = services.where("latency_critical").select("service_id", F.lit(True).alias("critical")).distinct()
    requests = F.coalesce("avg_requests", F.lit(0.0))
    return (
        pairs.join(profile.select("service_id", "region", "avg_requests"), ["service_id", "region"], "left")
        .join(alone, ["strategy", "service_id"]).join(critical, "service_id", "left")
        .groupBy("strategy", "region").agg(
            F.count(F.lit(1)).alias("num_services"), F.sum(requests).alias("affected_requests"),
            F.count_if("alone").alias("stranded_services"),
            F.count_if(F.col("alone") & F.col("critical").isNotNull()).alias("stranded_critical"),
            F.sum(F.when(F.col("alone"), requests).otherwise(0.0)).alias("stranded_requests")))


def failover_coverage(pairs: DataFrame, services: DataFrame, outbound: DataFrame, matrix: DataFrame, bound: float = 100.0) -> DataFrame:
    """Per plan and latency-critical service: its best region, the nearest other one, and whether that is within ``bound`` ms.

    Every plan lists every critical service, also those it does not place.
    """
    strategies = pairs.agg(F.collect_set("strategy")).scalar()
    wanted = services.where("latency_critical").select("service_id").distinct().select(F.explode(strategies).alias("strategy"), "service_id")
    keys = ["strategy", "service_id"]
    placed = pairs.join(wanted, keys, "left_semi").join(outbound, "region", "left")
    first = placed.groupBy(*keys).agg(
        F.min(F.struct(F.col("avg_outbound_latency").isNull(), "avg_outbound_latency", "region")).alias("f")).select(
        *keys, F.col("f.region").alias("first_region"))
    others = placed.select(*keys, "region").join(first, keys).where("region != first_region")
    near = others.join(matrix.select(F.col("region1").alias("first_region"), F.col("region2").alias("region"), "avg_latency"), ["first_region", "region"])
    failover = near.groupBy(*keys).agg(F.min(F.struct("avg_latency", "region")).alias("o"))
    return wanted.join(first, keys, "left").join(failover, keys, "left").select(
        *keys, "first_region", F.col("o.region").alias("failover_region"), F.col("o.avg_latency").alias("failover_latency_ms"),
        F.coalesce(F.col("o.avg_latency") <= bound, F.lit(False)).alias("covered"))


def region_capacity_forecast(pairs: DataFrame, services: DataFrame, rates: DataFrame, start: str = "2025-05-05 00:00:00",
                             hours: int = 168) -> DataFrame:
    """Per plan, region and hour of the horizon: services placed there and the sum of their projected requests.

    Services of equal nominal traffic have equal demand, so they are counted
    before the hours are generated.
    """
    alike = (
        pairs.join(services.where("traffic_volume_rps is not null").select("service_id", "traffic_volume_rps"), "service_id")
        .join(rates.where("traffic_factor is not null").select("region", "traffic_factor"), "region")
        .groupBy("strategy", "region", "traffic_volume_rps", "traffic_factor").agg(F.count(F.lit(1)).alias("n")))
    return time_grid(alike, start, hours, 3600, "timestamp").groupBy("strategy", "region", "timestamp").agg(
        F.sum("n").alias("num_services"), F.sum(F.col("n") * projected_requests("timestamp")).alias("requests"))


def cost_saving_moves(pairs: DataFrame, profile: DataFrame, matrix: DataFrame, rates: DataFrame, bound: float = 100.0) -> DataFrame:
    """Per service, the move of one placement to a cheaper region within ``bound`` ms that saves most.

    Cheaper neighbours are found once per region, then offered to the services
    placed there, so traffic only enters through its profile.
    """
    price = rates.where(F.col("cost_per_request").isNotNull())
    cheaper = (
        matrix.where(F.col("avg_latency") <= bound)
        .join(price.select(F.col("region").alias("region1"), F.col("cost_per_request").alias("old")), "region1")
        .join(price.select(F.col("region").alias("region2"), F.col("cost_per_request").alias("new")), "region2")
        .where(F.col("old") > F.col("new"))
        .select(F.col("region1").alias("region"), F.col("region2").alias("new_region"), F.col("avg_latency").alias("latency_ms"), "old", "new"))
    placed = pairs.select("service_id", "region").distinct()
    moves = (
        placed.join(profile.select("service_id", "region", F.col("avg_requests").alias("requests")), ["service_id", "region"])
        .join(cheaper, "region")
        .join(placed.withColumnRenamed("region", "new_region"), ["service_id", "new_region"], "left_anti")
        .withColumn("saving", F.col("requests") * (F.col("old") - F.col("new"))).where("saving > 0"))
    best = F.min(F.struct((-F.col("saving")).alias("rank"), "latency_ms", "region", "new_region", "requests", "saving"))
    return moves.groupBy("service_id").agg(best.alias("m")).select(
        "service_id", "m.region", "m.new_region", "m.latency_ms", "m.requests", "m.saving")


def locally_served_traffic(measurements: DataFrame, placement: DataFrame) -> DataFrame:
    """Per region and day, requests of services that ran there that day, only elsewhere, or had not reported yet.

    On any day a service runs in the regions of its latest reported day.  Traffic
    is summed per service, region and day before it meets the reports, so even
    the busiest service brings few rows.
    """
    daily = measurements.groupBy("service_id", "region", F.to_date("timestamp").alias("day")).agg(
        F.coalesce(F.sum("requests"), F.lit(0)).alias("requests"))
    reports = placement.groupBy("service_id", "day").agg(F.collect_set("region").alias("running"))
    rows = daily.withColumn("running", F.lit(None).cast("array<string>")).unionByName(reports, allowMissingColumns=True)
    until = Window.partitionBy("service_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("running", F.last("running", ignorenulls=True).over(until)).where(F.col("requests").isNotNull())
    local = F.array_contains("running", F.col("region"))

    def part(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("requests"))), F.lit(0)).cast("long")

    return placed.groupBy("region", "day").agg(
        F.sum("requests").cast("long").alias("total_requests"), part(local).alias("local_requests"),
        part(~local).alias("remote_requests"), part(F.col("running").isNull()).alias("unknown_requests"),
    ).withColumn("local_share", F.when(F.col("total_requests") != 0, F.col("local_requests") / F.col("total_requests")))
