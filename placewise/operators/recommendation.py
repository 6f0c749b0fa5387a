"""Recommending regions by predicted latency, and measuring how well predictions hold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from placewise.functions.clean import finite
from placewise.operators.features import LATENCY_FEATURES, LATENCY_LABEL, latency_training_set
from placewise.operators.policies import BROADCAST_REGIONS, numbered_regions


def candidate_features(services: DataFrame, candidates: DataFrame, profile: DataFrame, outbound: DataFrame) -> DataFrame:
    """Model features of one instance of every service in every candidate region.

    Missing and infinite features are 0, so services without traffic appear too.
    """
    numbered = numbered_regions(candidates)
    total = numbered.count()
    if total <= BROADCAST_REGIONS:
        numbered = F.broadcast(numbered)
    pairs = services.select("service_id", F.explode(F.sequence(F.lit(0), F.lit(total - 1))).alias("_idx")).join(numbered, "_idx")
    placed = pairs.select(
        "service_id", "region", F.lit(None).cast("date").alias("timestamp"), F.lit(1).alias("instances"),
        F.lit(0.0).alias(LATENCY_LABEL), F.lit(0.0).alias("error_rate"))
    rows = latency_training_set(placed, services, profile, outbound)
    return rows.select("service_id", "region", "latency_critical", *[
        F.when(finite(c), F.col(c).cast("double")).otherwise(0.0).alias(c) for c in LATENCY_FEATURES])


def fastest_regions(predictions: DataFrame, k_critical: int = 2, k_other: int = 3) -> DataFrame:
    """Each service's regions of lowest predicted latency, ties by region; fewer for latency-critical services."""
    order = Window.partitionBy("service_id").orderBy("predicted_latency_ms", "region")
    kept = F.when(F.col("latency_critical"), k_critical).otherwise(k_other)
    return (
        predictions.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= max(k_critical, k_other)).where(F.col("rank") <= kept)
        .select("service_id", "rank", "region", "predicted_latency_ms"))


def weekly_errors(scored: DataFrame, day: str, mean_label: float) -> DataFrame:
    """Per calendar week: scored rows, the model's error and that of always predicting ``mean_label``.

    A week in which the model is no better calls for retraining.
    """
    def rmse(guess: Column) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(LATENCY_LABEL) - guess, 2)))

    return (
        scored.groupBy(F.date_trunc("week", day).cast("date").alias("week_start"))
        .agg(F.count("*").alias("n"), rmse(F.col("prediction")).alias("rmse"), rmse(F.lit(mean_label)).alias("baseline_rmse"))
        .withColumn("needs_retraining", F.col("rmse") >= F.col("baseline_rmse")))
