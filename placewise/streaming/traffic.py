"""Streaming jobs over traffic rows, in whatever order their files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.operators.cleaning import normalize_traffic
from placewise.sources.tables import stream_table
from placewise.streaming.runner import append_once, run_available, running_totals


def _on_time(allowed_hours: float):
    return F.col("received_at") <= F.col("timestamp") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.lit(float(allowed_hours) * 3600))


def running_region_totals(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Keep running request totals and service counts per region as traffic streams in.

    Totals are kept per region and service (combined map-side, so a hot
    service costs one row per task, not its rows) and summed per region.
    """
    running = (
        normalize_traffic(stream_table(spark, data_dir, "traffic_patterns"))
        .groupBy("region", "service_id")
        .agg(F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("rows"))
    )
    return running_totals(running, ["region", "service_id"], folder).groupBy("region").agg(
        F.coalesce(F.sum("requests"), F.lit(0)).cast("long").alias("total_requests"),
        F.sum("rows").cast("long").alias("num_rows"),
        F.count(F.lit(1)).alias("num_services"),
    ).orderBy("region")


def hourly_region_requests(spark: SparkSession, data_dir: str, folder: str, allowed_hours: float = 6.0) -> DataFrame:
    """Hourly request totals per region from on-time rows.

    A row is on time when it was received within ``allowed_hours`` of its hour,
    in whichever file and order it is read.  Totals per region and hour are
    kept for good; late rows go unchanged to the ``late_rows`` side table.
    Once rows arrive that are ``allowed_hours`` younger than an hour, the hour
    is closed and its totals are appended to the ``closed_hours`` table, once.
    """
    source = stream_table(spark, data_dir, "traffic_patterns")
    on_time = _on_time(allowed_hours)
    hours = normalize_traffic(source).where(on_time).groupBy("region", "timestamp").agg(
        F.coalesce(F.sum("requests"), F.lit(0)).cast("long").alias("total_requests"), F.count(F.lit(1)).alias("num_rows"),
        F.max("received_at").alias("last_arrival"))
    late = source.where(~on_time).writeStream.outputMode("append").format("parquet").option("path", f"{folder}/late_rows")
    run_available(late, f"{folder}/checkpoint_late")
    totals = running_totals(hours, ["region", "timestamp"], folder)
    newest = F.lit(totals.agg(F.max("last_arrival")).first()[0]).cast("timestamp_ntz")
    closed = F.col("timestamp") < newest - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(allowed_hours) * 3600))
    totals = totals.drop("last_arrival")
    append_once(totals.where(closed), ["region", "timestamp"], f"{folder}/closed_hours")
    return totals
