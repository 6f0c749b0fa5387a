"""Traffic forecast job: fit on past traffic, evaluate on the last week, save the model, forecast the next week."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.operators import cleaning, forecast
from placewise.plans.inputs import Inputs
from placewise.sources.storage import latest_run, new_run_folder, record_run

WEEK = 168


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fit(sums: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Levels and factors, written to ``folder``: factors from the pairs' means first, then levels that allow for them."""
    factors = _saved(forecast.slot_factors(sums, forecast.pair_means(sums)), f"{folder}/factors")
    return _saved(forecast.pair_levels(sums, factors), f"{folder}/levels"), factors


def fit_traffic_model(spark: SparkSession, data_dir: str) -> str:
    """Fit, evaluate and save the model; returns its folder.

    The folder holds ``levels`` and ``factors`` fitted on all traffic, ``horizon``
    (the first hour after it) and ``evaluation``: the errors on the last 168 hours
    of a model that was fitted without them.
    """
    raw = Inputs(spark, data_dir).raw("traffic_patterns")
    latest = raw.agg(F.max("timestamp")).first()[0] or datetime.datetime(1970, 1, 1)
    start = latest.replace(minute=0, second=0, microsecond=0) + datetime.timedelta(hours=1)
    cut = start - datetime.timedelta(hours=WEEK)
    folder = new_run_folder(spark, "traffic_forecast")
    sums = _saved(forecast.weekly_sums(cleaning.dedupe_traffic(raw), cut), f"{folder}/sums")

    past = sums.where("not held_back")
    levels, factors = _fit(past, f"{folder}/held-back")
    # The filter comes first, so that only the last week is read again.
    last_week = cleaning.dedupe_traffic(raw.where(F.col("timestamp") >= F.lit(cut).cast("timestamp_ntz"))).where("requests is not null")
    forecast.forecast_errors(last_week, levels, factors, forecast.pair_means(past)).write.parquet(f"{folder}/evaluation")

    _fit(sums, f"{folder}/model")
    spark.createDataFrame([(start,)], "start timestamp_ntz").coalesce(1).write.parquet(f"{folder}/horizon")
    record_run(spark, "traffic_forecast", data_dir, folder)
    return folder


def load_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next week's forecast from a saved model."""
    start = spark.read.parquet(f"{folder}/horizon").first()[0]
    levels, factors = (spark.read.parquet(f"{folder}/model/{name}") for name in ("levels", "factors"))
    return forecast.forecast_hours(levels, factors, start, WEEK)


def saved_forecast(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The forecast of the model saved last for these tables, in this or an earlier session; None without one."""
    folder = latest_run(spark, "traffic_forecast", data_dir)
    return load_forecast(spark, folder) if folder else None


def forecast_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly requests expected in the week after the latest traffic, for every service and region with traffic."""
    return load_forecast(spark, fit_traffic_model(spark, data_dir))
