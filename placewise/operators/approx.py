"""Approximate aggregates for inputs too large for exact distinct counts or quantiles.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx``
(Greenwald-Khanna sketches) are mergeable: each task builds a small sketch of
its rows and only sketches cross the shuffle, so a hot region or service
costs no more memory than any other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = [0.5, 0.95, 0.99]


def approx_distinct_services_by_region(traffic: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct services per region (relative standard deviation ``rsd``)."""
    return traffic.groupBy("region").agg(
        F.approx_count_distinct("service_id", rsd).alias("approx_services")
    ).orderBy("region")


# The sketch is read at this many evenly spaced shares, to pick from.
GRID_STEPS = 2000


def grouped_quantiles(df: DataFrame, keys: list, col: str, quantiles=QUANTILES, names=("p50", "p95", "p99"),
                      accuracy: int = 10000) -> DataFrame:
    """Per group: ``num_values`` and, for each quantile q, a value of ``col`` at a rank close to q n.

    One mergeable sketch per group, combined before the shuffle, so a hot
    group costs no more memory than any other.  The share asked of it is the
    middle of the nearest rank r, (r - 0.5) / n, which gives that very rank in
    small groups and one within 1% of n in all others.
    """
    grid = F.percentile_approx(col, [i / GRID_STEPS for i in range(GRID_STEPS + 1)], accuracy)
    n = F.col("num_values")

    def nearest(q):
        rank = F.least(F.greatest(F.floor(n * F.lit(float(q)) + 0.5), F.lit(1)), n)
        return F.col("_grid")[F.round((rank - 0.5) / n * GRID_STEPS).cast("int")]

    return df.where(F.col(col).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("num_values"), grid.alias("_grid")).select(
        *keys, "num_values", *[nearest(q).alias(name) for q, name in zip(quantiles, names)])


def approx_request_percentiles(traffic: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, p95 and p99 of hourly requests per region, within 1% of n in rank."""
    out = grouped_quantiles(traffic, ["region"], "requests", accuracy=accuracy)
    return out.select("region", "num_values", *[F.col(n).cast("long").alias(n) for n in ("p50", "p95", "p99")]) \
        .orderBy("region")


def approx_latency_percentiles(latency: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, p95 and p99 of probed latency per ordered pair, spikes included."""
    out = grouped_quantiles(latency, ["region1", "region2"], "latency_ms", accuracy=accuracy)
    return out.select("region1", "region2", "num_values", "p50", "p95", "p99").orderBy("region1", "region2")


def approx_service_request_median(traffic: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median hourly requests of every service, hot services included."""
    return (
        traffic.where(F.col("requests").isNotNull())
        .groupBy("service_id")
        .agg(F.count(F.lit(1)).alias("num_values"),
             F.percentile_approx("requests", 0.5, accuracy).cast("long").alias("median_requests"))
    )
