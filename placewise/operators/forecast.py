"""Hourly traffic forecasts from a level per service and region and the shape of the week.

A measurement is expected to show ``level * factor``: the level belongs to the
service and region, the factor to the hour of the day on working days or
weekends and is shared by the whole fleet, so pairs with few measurements are
forecast for hours in which they were never seen.  Both come from one table
of sums with at most 48 rows per pair (``weekly_sums``), however long the history.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.functions.timeparts import is_weekend
from placewise.operators.grids import time_grid

PAIR, SLOT = ["service_id", "region"], ["weekend", "hour_of_day"]


def _exact_sum(value: Column) -> Column:
    """A sum that doesn't depend on the order of the rows, as sums of doubles do."""
    return F.sum(value.cast("decimal(30,9)")).cast("double")


def with_slot(rows: DataFrame) -> DataFrame:
    return rows.withColumn("weekend", is_weekend("timestamp")).withColumn("hour_of_day", F.hour("timestamp"))


def weekly_sums(measurements: DataFrame, held_back_from: datetime.datetime) -> DataFrame:
    """Requests and number of measurements of each pair by hour of the day and weekend, apart for the time held back."""
    held_back = F.col("timestamp") >= F.lit(held_back_from).cast("timestamp_ntz")
    known = with_slot(measurements.where("requests is not null")).withColumn("held_back", held_back)
    return known.groupBy(*PAIR, *SLOT, "held_back").agg(F.sum("requests").alias("requests"), F.count("*").alias("n"))


def pair_means(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*PAIR).agg((F.sum("requests") / F.sum("n")).alias("level"))


def slot_factors(sums: DataFrame, levels: DataFrame) -> DataFrame:
    """Requests of each slot as a multiple of what the pairs' levels alone would give; at most 48 rows."""
    expected = _exact_sum(F.col("level") * F.col("n"))
    return sums.join(levels, PAIR).groupBy(*SLOT).agg(F.coalesce(F.try_divide(F.sum("requests"), expected), F.lit(1.0)).alias("factor"))


def pair_levels(sums: DataFrame, factors: DataFrame) -> DataFrame:
    """Level of each pair once the slots it was measured in are accounted for."""
    expected = _exact_sum(F.col("factor") * F.col("n"))
    return sums.join(F.broadcast(factors), SLOT).groupBy(*PAIR).agg(
        F.greatest(F.coalesce(F.try_divide(F.sum("requests"), expected), F.lit(0.0)), F.lit(0.0)).alias("level"))


def expected_requests(rows: DataFrame, levels: DataFrame, factors: DataFrame) -> DataFrame:
    """``rows`` of known pairs with ``predicted_requests`` for their timestamp; slots never measured count as average."""
    joined = with_slot(rows).join(levels, PAIR).join(F.broadcast(factors), SLOT, "left")
    return joined.select(*rows.columns, (F.col("level") * F.coalesce("factor", F.lit(1.0))).alias("predicted_requests"))


def forecast_errors(measurements: DataFrame, levels: DataFrame, factors: DataFrame, means: DataFrame) -> DataFrame:
    """One row: mean absolute error of the forecasts and of each pair's mean, over the measurements of known pairs."""
    rows = expected_requests(measurements, levels, factors).join(means.withColumnRenamed("level", "mean_requests"), PAIR)
    return rows.agg(
        F.count("*").alias("measurements"),
        F.avg(F.abs(F.col("requests") - F.col("predicted_requests"))).alias("forecast_error"),
        F.avg(F.abs(F.col("requests") - F.col("mean_requests"))).alias("mean_error"))


def forecast_hours(levels: DataFrame, factors: DataFrame, start: datetime.datetime, hours: int) -> DataFrame:
    """Forecast of every pair for ``hours`` clock hours from ``start``."""
    grid = time_grid(levels.select(*PAIR, "level"), start.isoformat(sep=" "), hours)
    rows = with_slot(grid).join(F.broadcast(factors), SLOT, "left")
    return rows.select(*PAIR, "timestamp", (F.col("level") * F.coalesce("factor", F.lit(1.0))).alias("predicted_requests"))
