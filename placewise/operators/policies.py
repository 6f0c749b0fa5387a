"""Placement policies: rules that turn tables into (service, region) plans.

Random policies number the candidate regions 0..R-1 once, draw distinct
indices per service (or per service and day) with seeded hashes, and attach
the region names by an equi-join on the index.  No service-by-region product
is built.  The regions are counted first: a short list is broadcast, so the
drawn rows stay where they are, and a longer one is joined by shuffle, with the
same rows as result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from placewise.functions.draws import choose, sample_indices


#: Regions up to this number are broadcast to the drawn rows.
BROADCAST_REGIONS = 100_000


def candidate_regions(latency: DataFrame) -> DataFrame:
    """Source regions of the probes that have at least one real measurement."""
    return latency.where(F.col("latency_ms").isNotNull()).select(F.col("region1").alias("region")).distinct()


def numbered_regions(candidates: DataFrame) -> DataFrame:
    """Distinct candidate regions numbered 0..R-1 in name order.

    The ordering window covers the distinct region names only (a region
    catalogue), not any table that grows with traffic.
    """
    return candidates.select("region").distinct().withColumn(
        "_idx", (F.row_number().over(Window.orderBy("region")) - 1).cast("int"))


def draw_regions(keyed: DataFrame, numbered: DataFrame, size, seed: int, purpose: str, keys: list,
                 keep_undrawn: bool = False) -> DataFrame:
    """For each row of ``keyed``, ``size`` distinct regions drawn uniformly (all if fewer).

    ``keys`` (column names) seed the draw, so the same rows draw the same
    regions under any partitioning.  Returns ``keyed``'s columns plus region.
    Rows that draw none go, or stay with a NULL region if ``keep_undrawn``.
    """
    total = numbered.count()
    if total <= BROADCAST_REGIONS:
        numbered = F.broadcast(numbered)
    explode = F.explode_outer if keep_undrawn else F.explode
    picks = keyed.withColumn("_n", F.lit(total)).withColumn("_k", size).select(
        *keyed.columns,
        explode(sample_indices(F.col("_n"), F.col("_k"), seed, purpose, *keys)).alias("_idx"),
    )
    return picks.join(numbered, "_idx", "left" if keep_undrawn else "inner").drop("_idx")


def random_placement(services: DataFrame, candidates: DataFrame, sizes=(2, 3, 4), seed: int = 42,
                     strategy: str = "control") -> DataFrame:
    """Control plan: each service draws a size from ``sizes``, then that many regions.

    Both draws hash (seed, service id), so the plan is the same under any
    partitioning.  With fewer candidates than the size, all are used.
    """
    size = choose(list(sizes), seed, "random_placement_size", "service_id")
    return draw_regions(services.select("service_id"), numbered_regions(candidates), size, seed,
                        "random_placement_regions", ["service_id"]).select(
        "service_id", "region", F.lit(strategy).alias("strategy"))


def lowest_latency_placement(services: DataFrame, outbound: DataFrame, k: int = 2,
                             strategy: str = "treatment") -> DataFrame:
    """Every latency-critical service in the same k regions of lowest outbound latency.

    Ties go to the alphabetically first region; regions without a value are
    not candidates.  The k regions are computed once as a scalar.
    """
    best = (
        outbound.where(F.col("avg_outbound_latency").isNotNull())
        .orderBy("avg_outbound_latency", "region")
        .limit(k)
        .agg(F.array_sort(F.collect_list(F.struct("avg_outbound_latency", "region"))).alias("s"))
        .select(F.transform("s", lambda x: x["region"]))
        .scalar()
    )
    return services.where(F.col("latency_critical")).select(
        "service_id", F.explode(best).alias("region"), F.lit(strategy).alias("strategy")
    )


def traffic_placement(services: DataFrame, profile: DataFrame, candidates: DataFrame, k: int = 3,
                      seed: int = 42, strategy: str = "treatment") -> DataFrame:
    """Non-critical services in their k busiest regions, or k seeded random ones.

    Busiest means highest mean hourly requests (NULL last, ties by region).
    The ranking window is partitioned by service over the traffic profile,
    which has at most one row per region for a service.  Services without a
    busiest region draw theirs in the same pass, so the profile is read once.
    """
    others = services.where(~F.coalesce(F.col("latency_critical"), F.lit(False))).select("service_id")
    busiest = (
        profile.withColumn("_r", F.row_number().over(
            Window.partitionBy("service_id").orderBy(F.desc_nulls_last("avg_requests"), "region")))
        .where(F.col("_r") <= k)
        .select("service_id", F.col("region").alias("busy"))
    )
    placed = draw_regions(
        others.join(busiest, "service_id", "left"), numbered_regions(candidates),
        F.when(F.col("busy").isNull(), k).otherwise(0), seed, "traffic_placement_regions", ["service_id"], keep_undrawn=True)
    return placed.select(
        "service_id", F.coalesce("busy", "region").alias("region"), F.lit(strategy).alias("strategy"),
        F.when(F.col("busy").isNull(), "random").otherwise("traffic").alias("source"),
    ).where(F.col("region").isNotNull())


def optimized_placement(services: DataFrame, profile: DataFrame, outbound: DataFrame, candidates: DataFrame,
                        k_critical: int = 2, k_other: int = 3, seed: int = 42,
                        strategy: str = "treatment") -> DataFrame:
    """Treatment plan: lowest-latency rule for critical services, traffic rule for the rest.

    A fixed rule: no model is consulted.
    """
    critical = lowest_latency_placement(services, outbound, k_critical, strategy)
    other = traffic_placement(services, profile, candidates, k_other, seed, strategy).drop("source")
    return critical.unionByName(other)


def periodic_assignment(services: DataFrame, candidates: DataFrame, start_day: str = "2025-05-05", days: int = 7,
                        seed: int = 42, critical_sizes=(1, 2), other_sizes=(2, 3, 4)) -> DataFrame:
    """A seeded placement for every service and day of a horizon.

    Each (service, day) draws a size from the set for its class (critical or
    not) and that many distinct candidate regions.
    """
    crit = F.coalesce(F.col("latency_critical"), F.lit(False))
    size = F.when(crit, choose(list(critical_sizes), seed, "periodic_size", "service_id", "_d")).otherwise(
        choose(list(other_sizes), seed, "periodic_size", "service_id", "_d"))
    days_of = services.select("service_id", "latency_critical",
                              F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_d"))
    drawn = draw_regions(days_of, numbered_regions(candidates), size, seed, "periodic_regions", ["service_id", "_d"])
    return drawn.select("service_id", F.date_add(F.to_date(F.lit(start_day)), F.col("_d")).alias("day"), "region")
