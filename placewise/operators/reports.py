"""Reports over the cleaned tables: fleet, traffic, latency and placement views.

Inputs are the normalized tables of ``operators.cleaning`` (region text
trimmed and lower-cased, NaN as NULL).  Every report aggregates before it
joins, so a hot service is combined map-side instead of landing whole in one
task, and joins against dimension-sized inputs are left to adaptive
execution, which broadcasts a side only after measuring it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from placewise.functions.timeparts import daypart, hours_between, is_weekend

SERVICE_COLUMNS = [
    "service_id", "service_name", "memory_mb", "cpu_cores",
    "latency_critical", "traffic_volume_rps", "dependencies",
]


def _busiest_first(k: int) -> tuple:
    return (F.desc_nulls_last("traffic_volume_rps"), F.asc("service_id"))


def service_overview(services: DataFrame, k: int = 10) -> DataFrame:
    """All catalogue columns of the k services with the highest nominal traffic."""
    return services.select(*SERVICE_COLUMNS).orderBy(*_busiest_first(k)).limit(k)


def top_services(services: DataFrame, k: int = 10) -> DataFrame:
    """Rank, id, name and nominal traffic of the k busiest catalogued services."""
    top = services.select("service_id", "service_name", "traffic_volume_rps").orderBy(*_busiest_first(k)).limit(k)
    rank = F.row_number().over(Window.orderBy(*_busiest_first(k)))
    return top.select(rank.cast("int").alias("rank"), "service_id", "service_name", "traffic_volume_rps").orderBy("rank")


def critical_services(services: DataFrame) -> DataFrame:
    """Latency-critical services (flag true; false and NULL left out), busiest first."""
    return (
        services.where(F.col("latency_critical"))
        .select("service_id", "service_name", "memory_mb", "traffic_volume_rps", "dependencies")
        .orderBy(F.desc_nulls_last("traffic_volume_rps"), "service_id")
    )


def memory_distribution(services: DataFrame) -> DataFrame:
    """Services per memory tier; NULL is a tier of its own."""
    return (
        services.groupBy("memory_mb")
        .agg(F.count(F.lit(1)).alias("num_services"))
        .orderBy(F.asc_nulls_first("memory_mb"))
    )


def criticality_distribution(services: DataFrame) -> DataFrame:
    """Count and share of critical, non-critical and unflagged services."""
    total = services.select(F.count(F.lit(1))).scalar()
    return (
        services.groupBy("latency_critical")
        .agg(F.count(F.lit(1)).alias("num_services"))
        .select("latency_critical", "num_services", (F.col("num_services") / total).alias("share"))
        .orderBy(F.desc_nulls_last("latency_critical"))
    )


def traffic_by_region(traffic: DataFrame) -> DataFrame:
    """Total and mean hourly requests and distinct services per region."""
    return (
        traffic.groupBy("region")
        .agg(
            F.coalesce(F.sum("requests"), F.lit(0)).cast("long").alias("total_requests"),
            F.round(F.avg("requests"), 0).alias("avg_hourly_requests"),
            F.count_distinct("service_id").alias("num_services"),
        )
        .orderBy(F.desc("total_requests"), "region")
    )


def peak_hours(traffic: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest hours of the day (hour taken from the timestamp)."""
    return (
        traffic.groupBy(F.hour("timestamp").cast("long").alias("hour"))
        .agg(
            F.coalesce(F.sum("requests"), F.lit(0)).cast("long").alias("total_requests"),
            F.round(F.avg("requests"), 0).alias("avg_requests_per_service_region"),
        )
        .orderBy(F.desc("total_requests"), "hour")
        .limit(k)
    )


def latency_matrix(latency: DataFrame) -> DataFrame:
    """Per probed ordered pair: mean, min, max (2 dp, half up) and sample count."""
    return (
        latency.groupBy("region1", "region2")
        .agg(
            F.round(F.avg("latency_ms"), 2).alias("avg_latency_ms"),
            F.round(F.min("latency_ms"), 2).alias("min_latency_ms"),
            F.round(F.max("latency_ms"), 2).alias("max_latency_ms"),
            F.count("latency_ms").alias("samples"),
        )
        .orderBy("region1", "region2")
    )


def high_latency_pairs(latency: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Ordered pairs whose unrounded mean latency is strictly above ``threshold``."""
    return (
        latency.groupBy("region1", "region2")
        .agg(F.avg("latency_ms").alias("mean"))
        .where(F.col("mean") > F.lit(float(threshold)))
        .orderBy(F.desc("mean"), "region1", "region2")
        .select("region1", "region2", F.round("mean", 2).alias("avg_latency_ms"))
    )


def region_latency_stats(latency: DataFrame) -> DataFrame:
    """Per source region: mean, min, max and sample deviation, 2 dp half to even."""
    return (
        latency.groupBy("region1")
        .agg(
            F.bround(F.avg("latency_ms"), 2).alias("mean_latency"),
            F.bround(F.min("latency_ms"), 2).alias("min_latency"),
            F.bround(F.max("latency_ms"), 2).alias("max_latency"),
            F.bround(F.stddev_samp("latency_ms"), 2).alias("std_latency"),
        )
        .orderBy("region1")
    )


def latency_pivot(latency: DataFrame, regions: list | None = None) -> DataFrame:
    """From-by-to matrix of mean latency, one column per destination region.

    Pass ``regions`` to fix the columns; otherwise Spark finds the distinct
    destinations first (one extra small job).
    """
    grouped = latency.groupBy("region1")
    pivoted = grouped.pivot("region2", regions) if regions is not None else grouped.pivot("region2")
    return pivoted.agg(F.avg("latency_ms")).orderBy("region1")


def placement_distribution(services: DataFrame, placement: DataFrame) -> DataFrame:
    """Per catalogued service: distinct regions ever used, mean latency and error rate.

    Placement rows are aggregated per service first, then attached to the
    catalogue; services never placed get 0 regions and NULL means.
    """
    per_service = placement.groupBy("service_id").agg(
        F.count_distinct("region").alias("num_regions"),
        F.avg("avg_latency_ms").alias("lat"),
        F.avg("error_rate").alias("err"),
    )
    return (
        services.select("service_id", "service_name")
        .join(per_service, "service_id", "left")
        .select(
            "service_id",
            "service_name",
            F.coalesce("num_regions", F.lit(0)).cast("long").alias("num_regions"),
            F.round("lat", 2).alias("avg_latency_ms"),
            F.round("err", 4).alias("avg_error_rate"),
        )
        .orderBy(F.desc("num_regions"), "service_name", "service_id")
    )


def fleet_summary(services: DataFrame, traffic: DataFrame, latency: DataFrame) -> DataFrame:
    """One row of fleet totals; traffic is read once and reduced to a row per region."""
    by_region = traffic.groupBy("region").agg(F.sum("requests").alias("requests"))
    totals = by_region.select(F.struct(
        F.count("region").alias("regions"), F.coalesce(F.sum("requests"), F.lit(0)).cast("long").alias("requests"))).scalar()
    mean_latency = latency.select(F.round(F.avg("latency_ms"), 2)).scalar()
    return services.agg(F.count(F.lit(1)).alias("total_services")).select(
        "total_services",
        totals["regions"].alias("num_regions"),
        totals["requests"].alias("total_traffic"),
        mean_latency.alias("avg_latency"),
    )


def daily_region_requests(traffic: DataFrame) -> DataFrame:
    """Per calendar day and region: requests, rows and distinct services."""
    return (
        traffic.groupBy(F.to_date("timestamp").alias("day"), "region")
        .agg(
            F.coalesce(F.sum("requests"), F.lit(0)).cast("long").alias("total_requests"),
            F.count(F.lit(1)).alias("num_rows"),
            F.count_distinct("service_id").alias("num_services"),
        )
        .orderBy("day", "region")
    )


def tag_daypart(traffic: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Each traffic row with its day part (from the timestamp) and weekend flag."""
    return traffic.select(
        "service_id", "region", "timestamp", "requests",
        daypart(ts).alias("daypart"),
        is_weekend(ts).alias("is_weekend"),
    )


def daypart_traffic_share(traffic: DataFrame) -> DataFrame:
    """Requests per region, day part and weekend flag, with the share of the region."""
    cells = (
        tag_daypart(traffic)
        .groupBy("region", "daypart", "is_weekend")
        .agg(F.coalesce(F.sum("requests"), F.lit(0)).cast("long").alias("total_requests"))
    )
    # The window runs over the aggregated cells (at most six per region).
    region_total = F.sum("total_requests").over(Window.partitionBy("region"))
    return cells.select(
        "region", "daypart", "is_weekend", "total_requests",
        F.try_divide(F.col("total_requests").cast("double"), F.nullif(region_total, F.lit(0))).alias("share"),
    ).orderBy("region", "daypart", "is_weekend")


def top_traffic_services(traffic: DataFrame, services: DataFrame, k: int = 10) -> DataFrame:
    """The k services with the most observed requests, named from the catalogue."""
    totals = traffic.groupBy("service_id").agg(
        F.coalesce(F.sum("requests"), F.lit(0)).cast("long").alias("total_requests")
    )
    top = totals.orderBy(F.desc("total_requests"), "service_id").limit(k)
    # Summed from the same totals, so that both share one scan and shuffle of traffic.
    all_requests = totals.select(F.sum("total_requests").cast("double")).scalar()
    rank = F.row_number().over(Window.orderBy(F.desc("total_requests"), "service_id"))
    return (
        top.join(services.select("service_id", "service_name", "latency_critical"), "service_id", "left")
        .select(
            rank.cast("int").alias("rank"),
            "service_id", "service_name", "latency_critical", "total_requests",
            F.try_divide(F.col("total_requests").cast("double"), all_requests).alias("share"),
        )
        .orderBy("rank")
    )


def traffic_cost_by_region(traffic: DataFrame, rates: DataFrame) -> DataFrame:
    """Observed requests per region priced at the listed cost per request."""
    totals = traffic.groupBy("region").agg(
        F.coalesce(F.sum("requests"), F.lit(0)).cast("long").alias("total_requests")
    )
    return (
        totals.join(rates.select("region", "cost_per_request"), "region", "left")
        .select(
            "region", "total_requests", "cost_per_request",
            (F.col("total_requests") * F.col("cost_per_request")).alias("total_cost"),
        )
        .orderBy("region")
    )


def unserved_services(services: DataFrame, traffic: DataFrame) -> DataFrame:
    """Each catalogued service with whether any traffic row names it."""
    seen = traffic.select("service_id").distinct().withColumn("seen", F.lit(True))
    return services.select("service_id", "latency_critical").join(seen, "service_id", "left").select(
        "service_id", "latency_critical", F.coalesce("seen", F.lit(False)).alias("has_traffic")
    )


def orphan_service_ids(services: DataFrame, tables: dict) -> DataFrame:
    """Service ids used by other tables but missing from the catalogue.

    ``tables`` maps a table name to a DataFrame with a ``service_id`` column.
    Each table is counted per id first, so the anti-join sees one row per id.
    """
    known = services.select("service_id")
    parts = [
        df.groupBy("service_id").agg(F.count(F.lit(1)).alias("num_rows"))
        .join(known, "service_id", "left_anti")
        .select(F.lit(name).alias("table_name"), "service_id", "num_rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name", "service_id")


def late_arrivals(traffic: DataFrame, allowed_hours: float = 6.0) -> DataFrame:
    """Per day of measurement: rows, rows later than ``allowed_hours``, max delay."""
    delay = hours_between("timestamp", "received_at")
    return (
        traffic.groupBy(F.to_date("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.count(F.when(delay > F.lit(float(allowed_hours)), 1)).alias("late_rows"),
            F.max(delay).alias("max_delay_hours"),
        )
        .select("day", "num_rows", "late_rows", (F.col("late_rows") / F.col("num_rows")).alias("late_share"), "max_delay_hours")
        .orderBy("day")
    )


def placement_health_by_region(placement: DataFrame, services: DataFrame) -> DataFrame:
    """Per region and criticality: rows, services, instances, mean latency and errors.

    Placement is first reduced to one row per (region, service), so the join
    with the catalogue never sees more than one row per service and region.
    """
    per_pair = placement.groupBy("region", "service_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("instances").alias("instances"),
        F.sum("avg_latency_ms").alias("lat_sum"),
        F.count("avg_latency_ms").alias("lat_n"),
        F.sum("error_rate").alias("err_sum"),
        F.count("error_rate").alias("err_n"),
    )
    flags = services.select("service_id", F.col("latency_critical").alias("critical"))
    return (
        per_pair.join(flags, "service_id", "left")
        .groupBy("region", "critical")
        .agg(
            F.sum("rows").cast("long").alias("num_rows"),
            F.count(F.lit(1)).alias("num_services"),
            F.coalesce(F.sum("instances"), F.lit(0)).cast("long").alias("total_instances"),
            F.try_divide(F.sum("lat_sum"), F.nullif(F.sum("lat_n"), F.lit(0)).cast("double")).alias("avg_latency_ms"),
            F.try_divide(F.sum("err_sum"), F.nullif(F.sum("err_n"), F.lit(0)).cast("double")).alias("avg_error_rate"),
        )
        .orderBy("region", F.asc_nulls_first("critical"))
    )


def table_row_counts(tables: dict) -> DataFrame:
    """One row per named table with its row count, dirty and repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
