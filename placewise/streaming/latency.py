"""Streaming alerts on daily mean latency per region pair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.operators.cleaning import normalize_latency
from placewise.sources.tables import stream_table
from placewise.streaming.runner import append_once, running_totals


def latency_alerts(spark: SparkSession, data_dir: str, folder: str, threshold: float = 100.0) -> DataFrame:
    """Alert for each ordered pair and day whose mean probed latency exceeds ``threshold``.

    Probes may arrive in any order: sums per pair and calendar day are kept
    for good (pairs are few), and the alerts follow from all probes received
    by the end of the run.  A restart resumes without reading a probe twice.
    Alerts of days that have ended are appended to the ``alerts`` table, once.
    """
    probes = normalize_latency(stream_table(spark, data_dir, "regional_latency")).where("latency_ms IS NOT NULL")
    days = probes.groupBy(F.to_date("timestamp").alias("day"), "region1", "region2").agg(
        F.sum("latency_ms").alias("total_ms"), F.count(F.lit(1)).alias("samples"))
    totals = running_totals(days, ["day", "region1", "region2"], folder)
    mean = F.col("total_ms") / F.col("samples")
    alerts = totals.where(mean > threshold).select("day", "region1", "region2", mean.alias("avg_latency_ms"), "samples")
    today = totals.agg(F.max("day")).first()[0]
    append_once(alerts.where(F.col("day") < F.lit(today).cast("date")), ["day", "region1", "region2"], f"{folder}/alerts")
    return alerts
