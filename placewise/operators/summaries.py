"""Summaries of traffic rows that can be kept, and added up to any larger period or group.

A summary holds the number of non-null requests, their sum, their squared
deviation from the summary's own mean, their maximum, the rows with an hour
and, if asked for, a sketch of the services.  Adding summaries up gives the
same figures as going through the rows again, up to rounding, and the sketch
an estimate of the distinct services.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Registers of a service sketch, as a power of two: estimates deviate by 0.4%.
SKETCH_SIZE = 16


def summarize(traffic: DataFrame, keys: list, services: bool = False) -> DataFrame:
    """One summary of traffic rows per group of ``keys`` (names or columns)."""
    sketch = [F.hll_sketch_agg("service_id", F.lit(SKETCH_SIZE)).alias("services")] if services else []
    return traffic.groupBy(*keys).agg(
        F.count("requests").alias("counted"),
        F.coalesce(F.sum("requests"), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.var_pop("requests") * F.count("requests"), F.lit(0.0)).alias("deviation"),
        F.max("requests").alias("highest"),
        F.count("hour").alias("hours"),
        *sketch,
    )


def add_up(summaries: DataFrame, keys: list) -> DataFrame:
    """Combine summaries into one per group of ``keys``."""
    # Each part adds its own squared deviation and that of its mean from the common one.
    def grown(sum_, part):
        return sum_ + part["deviation"] + part["counted"] * F.pow(part["total"] / part["counted"] - F.col("total") / F.col("counted"), F.lit(2))

    sketch = [F.hll_union_agg("services").alias("services")] if "services" in summaries.columns else []
    parts = F.collect_list(F.when(F.col("counted") > 0, F.struct("counted", "total", "deviation")))
    combined = summaries.groupBy(*keys).agg(
        parts.alias("_parts"), F.sum("counted").alias("counted"), F.sum("total").alias("total"), F.max("highest").alias("highest"),
        F.sum("hours").alias("hours"), *sketch)
    return combined.withColumn("deviation", F.aggregate("_parts", F.lit(0.0), grown)).drop("_parts")


def mean_requests():
    return F.when(F.col("counted") > 0, F.col("total") / F.col("counted"))


def requests_deviation():
    """Sample standard deviation of the requests in a summary, null with fewer than two."""
    return F.when(F.col("counted") > 1, F.sqrt(F.col("deviation") / (F.col("counted") - 1)))


def profile(summaries: DataFrame) -> DataFrame:
    """The traffic profile that summaries per service and region stand for."""
    return summaries.select(
        "service_id", "region", mean_requests().alias("avg_requests"), requests_deviation().alias("std_requests"),
        F.col("highest").alias("max_requests"), F.col("hours").alias("num_hours"),
        (requests_deviation() / (mean_requests() + 1)).alias("cv_requests"))


def rolling_activity(daily: DataFrame, days: int = 28) -> DataFrame:
    """Activity per region over the ``days`` up to each of its days, from summaries per region and day.

    Each summary is handed on to the days whose period holds it; those on which
    the region has no summary itself are left out.
    """
    ends = daily.select("region", F.col("day").alias("end"))
    periods = daily.withColumn("end", F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda n: F.date_add("day", n.cast("int")))))
    return add_up(periods.join(ends, ["region", "end"], "left_semi"), ["region", "end"]).select(
        "region", F.col("end").alias("day"), mean_requests().alias("avg_requests"), requests_deviation().alias("std_requests"),
        F.col("highest").alias("max_requests"), F.hll_sketch_estimate("services").alias("active_services"))
