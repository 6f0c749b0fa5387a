"""Dense grids over time and region pairs.

Grids are generated per key with ``sequence`` + ``explode`` (a generator,
not a join), so each key produces its own rows in whatever task holds it, and
measured values are attached by an equi-join on the full grid key after they
have been aggregated to at most one row per grid cell.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from placewise.functions.timeparts import daypart, is_weekend


def time_grid(keys: DataFrame, start: str, periods: int, step_seconds: int = 3600,
              name: str = "timestamp") -> DataFrame:
    """Every row of ``keys`` at ``periods`` times from ``start``, ``step_seconds`` apart.

    The times are generated per key row in place (no join), so the grid is as
    parallel as the key table.
    """
    t0 = F.to_timestamp_ntz(F.lit(start))
    return (
        keys.select("*", F.explode(F.sequence(F.lit(0), F.lit(periods - 1))).alias("_step"))
        .withColumn(name, F.timestamp_add("SECOND", F.col("_step") * F.lit(int(step_seconds)), t0))
        .drop("_step")
    )


def hourly_traffic_grid(traffic: DataFrame) -> DataFrame:
    """Hourly requests for every (service, region) with traffic, missing hours as 0.

    The hour axis runs from the earliest to the latest timestamp of the table,
    both ends included.  ``observed`` tells whether any row fell in the hour.

    Rows are first summed per (service, region, hour), which combines repeats
    and hot services map-side.  Each pair's hourly sums (at most one per hour
    of the axis) are gathered in time order; every observed hour then expands
    into itself and the silent hours since the previous observed one (the last
    also into the silent hours up to the end of the axis).  The dense grid,
    by far the largest intermediate, is generated in the task that holds the
    pair, in time linear in its length, and is never shuffled or joined.
    """
    cells = traffic.groupBy("service_id", "region", "timestamp").agg(
        F.coalesce(F.sum("requests"), F.lit(0)).cast("long").alias("_req")
    )
    first = traffic.select(F.min("timestamp")).scalar()
    last = traffic.select(F.max("timestamp")).scalar()
    series = cells.groupBy("service_id", "region").agg(
        F.array_sort(F.collect_list(F.struct("timestamp", "_req"))).alias("_s")
    ).select(
        "service_id", "region", "_s", first.alias("_t0"),
        (F.timestamp_diff("HOUR", first, last)).cast("int").alias("_last"),
    )
    # Hour index of each observed cell and of the observed cell before it.
    idx = F.transform("_s", lambda c: F.timestamp_diff("HOUR", F.col("_t0"), c["timestamp"]).cast("int"))
    indexed = series.select("service_id", "region", "_t0", "_last", "_s", idx.alias("_k")).select(
        "service_id", "region", "_t0", "_last", F.size("_k").alias("_n"),
        F.posexplode(F.arrays_zip(
            F.col("_s").alias("cell"),
            F.col("_k").alias("k"),
            F.concat(F.array(F.lit(-1)), F.slice("_k", 1, F.size("_k") - 1)).alias("prev"),
        )).alias("_p", "_z"),
    )
    end = F.when(F.col("_p") == F.col("_n") - 1, F.col("_last")).otherwise(F.col("_z.k"))
    hit = F.col("_i") == F.col("_z.k")
    return indexed.select(
        "service_id", "region", "_t0", "_z", F.explode(F.sequence(F.col("_z.prev") + 1, end)).alias("_i")
    ).select(
        "service_id", "region",
        (F.col("_t0") + F.make_dt_interval(F.lit(0), F.col("_i"))).alias("timestamp"),
        F.when(hit, F.col("_z.cell._req")).otherwise(F.lit(0)).cast("long").alias("requests"),
        hit.alias("observed"),
    )


def complete_pair_matrix(pair_profile: DataFrame) -> DataFrame:
    """Mean latency for ordered pairs, filling a missing direction from its reverse.

    Measured pairs keep their own value; a pair never probed in its own
    direction takes the reverse direction's value with source 'reversed';
    pairs with neither are left out.  Built from the measured pairs and their
    mirror image, so no region-by-region product is formed.
    """
    measured = pair_profile.where(F.col("avg_latency").isNotNull()).select(
        "region1", "region2", "avg_latency", F.lit("measured").alias("source"))
    mirrored = measured.select(
        F.col("region2").alias("region1"), F.col("region1").alias("region2"), "avg_latency",
        F.lit("reversed").alias("source"))
    missing = mirrored.join(measured.select("region1", "region2"), ["region1", "region2"], "left_anti")
    return measured.unionByName(missing).orderBy("region1", "region2")


def projected_requests(ts: str, multipliers: dict | None = None, weekend_factor: float = 0.7):
    """Demand at hour ``ts`` from ``traffic_volume_rps`` and ``traffic_factor``, truncated."""
    mult = multipliers or {"peak": 2.0, "night": 0.35, "shoulder": 1.0}
    mult_col = F.element_at(F.create_map(*[x for k, v in mult.items() for x in (F.lit(k), F.lit(float(v)))]), daypart(ts))
    week = F.when(is_weekend(ts), F.lit(float(weekend_factor))).otherwise(F.lit(1.0))
    # Round away binary noise (11070 x 0.7 is 7748.999... in doubles)
    # before casting, which truncates toward zero.
    return F.round(F.col("traffic_volume_rps") * mult_col * week * F.col("traffic_factor"), 6).cast("long")


def project_demand(services: DataFrame, rates: DataFrame, start: str = "2025-05-05 00:00:00", hours: int = 168,
                   multipliers: dict | None = None, weekend_factor: float = 0.7) -> DataFrame:
    """Hourly demand per service and priced region over a future horizon.

    requests = trunc(rps x day-part multiplier x weekend factor x region
    traffic factor).  The default multipliers are peak 2.0, night 0.35 and
    shoulder 1.0.  Each service expands to the region numbers 0..R-1, which
    an equi-join turns into regions and factors (the priced-region table is
    broadcast only when its measured size allows); the hours of the horizon
    are then generated in place.
    """
    priced = rates.where(F.col("traffic_factor").isNotNull()).select("region", "traffic_factor").withColumn(
        "_idx", (F.row_number().over(Window.orderBy("region")) - 1).cast("int"))
    total = priced.select(F.count(F.lit(1))).scalar()
    per_region = (
        services.where(F.col("traffic_volume_rps").isNotNull())
        .select("service_id", "traffic_volume_rps", F.explode(F.sequence(F.lit(0), total - 1)).alias("_idx"))
        .where(F.col("_idx") >= 0)
        .join(priced, "_idx")
    )
    keyed = per_region.select("service_id", "region", "traffic_volume_rps", "traffic_factor")
    return (
        time_grid(keyed, start, hours, 3600, "_t")
        .select(
            "service_id",
            "region",
            F.col("_t").alias("timestamp"),
            projected_requests("_t", multipliers, weekend_factor).alias("requests"),
        )
    )
