"""Consistency checks across tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plan_validation(plans: DataFrame, services: DataFrame, rates: DataFrame, outbound: DataFrame) -> DataFrame:
    """Per strategy: raw rows, distinct pairs, repeats, unknown and uncovered services,
    pairs in regions without a price, and pairs in regions without outbound latency.

    Plans are reduced to distinct pairs and distinct (strategy, service) rows
    before they meet the catalogue, so every join sees one row per key.
    """
    raw_counts = plans.groupBy("strategy").agg(F.count(F.lit(1)).alias("num_rows"))
    pairs = plans.select("strategy", "service_id", "region").distinct()
    priced = rates.select("region", F.lit(True).alias("_priced")).distinct()
    measured = outbound.where(F.col("avg_outbound_latency").isNotNull()).select("region", F.lit(True).alias("_measured"))
    pair_counts = (
        pairs.join(priced, "region", "left").join(measured, "region", "left")
        .groupBy("strategy")
        .agg(
            F.count(F.lit(1)).alias("num_pairs"),
            F.count(F.when(F.col("_priced").isNull(), 1)).alias("unpriced_pairs"),
            F.count(F.when(F.col("_measured").isNull(), 1)).alias("unmeasured_pairs"),
        )
    )
    known = services.select("service_id", F.lit(True).alias("_known"))
    svc_counts = (
        pairs.select("strategy", "service_id").distinct()
        .join(known, "service_id", "left")
        .groupBy("strategy")
        .agg(
            F.count(F.when(F.col("_known").isNull(), 1)).alias("unknown_services"),
            F.count(F.when(F.col("_known"), 1)).alias("covered"),
        )
    )
    total_services = services.select(F.count(F.lit(1))).scalar()
    return (
        raw_counts.join(pair_counts, "strategy").join(svc_counts, "strategy")
        .select(
            "strategy", "num_rows", "num_pairs",
            (F.col("num_rows") - F.col("num_pairs")).alias("repeated_rows"),
            "unknown_services",
            (total_services - F.col("covered")).alias("uncovered_services"),
            "unpriced_pairs", "unmeasured_pairs",
        )
        .orderBy("strategy")
    )
