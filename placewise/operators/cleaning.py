"""Normalization, validation and de-duplication of the raw tables.

Region text arrives with stray case and spaces, doubles use NaN as well as
NULL for missing values, and placement days are free text.  The ``normalize_*``
functions give every downstream operator one clean view of each table without
dropping rows; the ``validate``/``parse`` operators split rows into accepted
and quarantined sets with a reason.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.functions.clean import nan_to_null, norm_region, parse_day


def normalize_traffic(traffic: DataFrame) -> DataFrame:
    return traffic.withColumn("region", norm_region("region"))


def normalize_latency(latency: DataFrame) -> DataFrame:
    return (
        latency.withColumn("region1", norm_region("region1"))
        .withColumn("region2", norm_region("region2"))
        .withColumn("latency_ms", nan_to_null("latency_ms"))
    )


def normalize_placement(placement: DataFrame) -> DataFrame:
    """Placement rows with clean region text and NaN as NULL; day text kept raw."""
    return (
        placement.withColumn("region", norm_region("region"))
        .withColumn("avg_latency_ms", nan_to_null("avg_latency_ms"))
        .withColumn("error_rate", nan_to_null("error_rate"))
    )


def normalize_plans(plans: DataFrame) -> DataFrame:
    return plans.withColumn("region", norm_region("region"))


def normalize_rates(rates: DataFrame) -> DataFrame:
    return (
        rates.withColumn("region", norm_region("region"))
        .withColumn("cost_per_request", nan_to_null("cost_per_request"))
        .withColumn("traffic_factor", nan_to_null("traffic_factor"))
    )


def normalize_services(services: DataFrame) -> DataFrame:
    return services.withColumn("cpu_cores", nan_to_null("cpu_cores"))


def traffic_checks(raw: DataFrame) -> DataFrame:
    """Raw traffic rows with a ``reason`` column: NULL when the row is valid.

    A row is invalid when requests is missing or negative, or when its hour is
    set and disagrees with the hour of its timestamp.
    """
    ts_hour = F.hour("timestamp").cast("long")
    reason = (
        F.when(F.col("requests").isNull(), F.lit("missing requests"))
        .when(F.col("requests") < 0, F.lit("negative requests"))
        .when(F.col("hour").isNotNull() & (F.col("hour") != ts_hour), F.lit("hour does not match timestamp"))
    )
    return raw.withColumn("reason", reason)


def validate_traffic(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw traffic into (valid, quarantined).

    Valid rows get normalized region text and the hour of their timestamp
    where hour was missing.  Quarantined rows keep their original values and
    carry the reason.  Every input row lands in exactly one of the two.
    """
    checked = traffic_checks(raw)
    valid = (
        checked.where(F.col("reason").isNull())
        .withColumn("region", norm_region("region"))
        .withColumn("hour", F.coalesce(F.col("hour"), F.hour("timestamp").cast("long")))
        .select("service_id", "region", "hour", "requests", "timestamp", "received_at")
    )
    quarantined = checked.where(F.col("reason").isNotNull())
    return valid, quarantined


def validation_counts(checked: DataFrame) -> DataFrame:
    """One row: valid and invalid row counts of ``traffic_checks`` output."""
    return checked.agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_rows"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("invalid_rows"),
    )


def dedupe_traffic(raw: DataFrame) -> DataFrame:
    """One row per distinct measurement, with its earliest arrival.

    Rows are the same measurement when service, normalized region, hour,
    requests and timestamp all match (NULLs match NULLs, as grouping does).
    The aggregation combines map-side, so re-deliveries of a hot service are
    collapsed before the shuffle.
    """
    keys = ["service_id", "region", "hour", "requests", "timestamp"]
    return (
        normalize_traffic(raw)
        .groupBy(*keys)
        .agg(F.min("received_at").alias("received_at"))
        .select(*keys, "received_at")
    )


def parse_placement(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split placement snapshots into (typed rows, quarantined rows).

    Typed rows carry a DATE ``day`` parsed from the text; rows whose day text
    is NULL or not a valid date are quarantined with their raw text.
    """
    parsed = normalize_placement(raw).withColumn("day", parse_day("timestamp"))
    typed = parsed.where(F.col("day").isNotNull()).select(
        "service_id", "region", "day", "instances", "avg_latency_ms", "error_rate"
    )
    quarantined = (
        raw.withColumn("day", parse_day("timestamp"))
        .where(F.col("day").isNull())
        .drop("day")
        .withColumn(
            "reason",
            F.when(F.col("timestamp").isNull(), F.lit("missing day")).otherwise(F.lit("unparseable day")),
        )
    )
    return typed, quarantined


def clean_latency(raw: DataFrame) -> DataFrame:
    """Probes with normalized region text and a real measurement.

    Rows with NULL or NaN latency are dropped; spikes are real probes and stay.
    """
    return (
        normalize_latency(raw)
        .where(F.col("latency_ms").isNotNull())
        .select("region1", "region2", "latency_ms", "timestamp")
    )
