"""Feature engineering for the latency regressor and the strategy classifier.

The traffic table is by far the largest input, so it is reduced to one row
per (service, region) by ``traffic_profile`` before anything joins it.  The
aggregates are algebraic (count, sum, mean, variance, max), so Spark combines
them map-side and a hot service never lands whole in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.functions.clean import finite
from placewise.operators.selection import exact_median

# The regressor's nine numeric inputs, in model order, and its label.
LATENCY_FEATURES = [
    "memory_mb", "cpu_cores", "dependencies", "avg_requests", "std_requests",
    "max_requests", "cv_requests", "avg_outbound_latency", "instances",
]
LATENCY_LABEL = "avg_latency_ms"

# The strategy classifier's five service attributes, in model order.
STRATEGY_FEATURES = ["memory_mb", "cpu_cores", "latency_critical", "traffic_volume_rps", "dependencies"]


def traffic_profile(traffic: DataFrame) -> DataFrame:
    """Per service and region: mean, sample deviation and max of hourly requests.

    ``num_hours`` counts rows whose hour is set; ``cv_requests`` is
    std / (mean + 1), NULL when the deviation is (fewer than two values).
    """
    return (
        traffic.groupBy("service_id", "region")
        .agg(
            F.avg("requests").alias("avg_requests"),
            F.stddev_samp("requests").alias("std_requests"),
            F.max("requests").alias("max_requests"),
            F.count("hour").alias("num_hours"),
        )
        .withColumn("cv_requests", F.col("std_requests") / (F.col("avg_requests") + F.lit(1.0)))
    )


def pair_latency_profile(latency: DataFrame) -> DataFrame:
    """Per ordered region pair: unrounded mean and sample deviation of latency."""
    return latency.groupBy("region1", "region2").agg(
        F.avg("latency_ms").alias("avg_latency"),
        F.stddev_samp("latency_ms").alias("std_latency"),
    )


def outbound_latency(latency: DataFrame, include_self: bool = True) -> DataFrame:
    """Mean probed latency from each source region over all its probes.

    A plain mean of probes (not of pair means).  ``include_self=False`` leaves
    out same-region probes.
    """
    rows = latency if include_self else latency.where(F.col("region1") != F.col("region2"))
    return rows.groupBy(F.col("region1").alias("region")).agg(F.avg("latency_ms").alias("avg_outbound_latency"))


def latency_training_set(placement: DataFrame, services: DataFrame, profile: DataFrame, outbound: DataFrame) -> DataFrame:
    """Each placement row with service attributes, traffic profile and outbound latency.

    One row per placement row.  Missing attachments, NaN values and a missing
    label become 0; a missing ``latency_critical`` becomes false.
    """
    attrs = services.select("service_id", "memory_mb", "cpu_cores", "latency_critical", "dependencies")
    prof = profile.select("service_id", "region", "avg_requests", "std_requests", "max_requests", "num_hours", "cv_requests")
    joined = (
        placement.select("service_id", "region", "timestamp", "instances", "avg_latency_ms", "error_rate")
        .join(prof, ["service_id", "region"], "left")
        .join(attrs, "service_id", "left")
        .join(outbound.select("region", "avg_outbound_latency"), "region", "left")
    )
    doubles = ["avg_latency_ms", "error_rate", "cpu_cores", "avg_requests", "std_requests", "cv_requests", "avg_outbound_latency"]
    longs = ["instances", "memory_mb", "dependencies", "max_requests", "num_hours"]
    cols = {c: F.coalesce(F.nanvl(F.col(c), F.lit(None).cast("double")), F.lit(0.0)).alias(c) for c in doubles}
    cols.update({c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in longs})
    cols["latency_critical"] = F.coalesce(F.col("latency_critical"), F.lit(False)).alias("latency_critical")
    order = [
        "service_id", "region", "timestamp", "instances", "avg_latency_ms", "error_rate", "memory_mb",
        "cpu_cores", "latency_critical", "dependencies", "avg_requests", "std_requests", "max_requests",
        "num_hours", "cv_requests", "avg_outbound_latency",
    ]
    return joined.select(*[cols.get(c, F.col(c)) for c in order])


def latency_features(training_set: DataFrame, keep: tuple = ()) -> DataFrame:
    """The nine features and the label as doubles, finite rows only; ``keep`` names columns to pass on."""
    cols = LATENCY_FEATURES + [LATENCY_LABEL]
    out = training_set.select("service_id", "region", *[F.col(c).cast("double").alias(c) for c in cols], *keep)
    cond = finite(cols[0])
    for c in cols[1:]:
        cond = cond & finite(c)
    return out.where(cond)


def multi_region_label(services: DataFrame, placement: DataFrame) -> DataFrame:
    """Label 1 for services ever placed in more than one region, 0 for one, NULL for none."""
    regions = placement.groupBy("service_id").agg(F.count_distinct("region").alias("num_regions"))
    return services.join(regions, "service_id", "left").select(
        "service_id",
        "num_regions",
        F.when(F.col("num_regions") > 1, 1).when(F.col("num_regions") == 1, 0).cast("int").alias("strategy"),
        *STRATEGY_FEATURES,
    )


def median_split_label(services: DataFrame) -> DataFrame:
    """Label 1 when nominal traffic is strictly above the fleet median, else 0."""
    median = exact_median(services, "traffic_volume_rps")
    return services.select(
        "service_id",
        median.alias("median_rps"),
        F.when(F.col("traffic_volume_rps").isNull(), F.lit(None))
        .when(F.col("traffic_volume_rps") > median, 1)
        .otherwise(0)
        .cast("int")
        .alias("label"),
    )


def _as_features(df: DataFrame) -> list:
    return [
        F.coalesce(F.col("memory_mb").cast("double"), F.lit(0.0)).alias("memory_mb"),
        F.coalesce(F.nanvl(F.col("cpu_cores").cast("double"), F.lit(None).cast("double")), F.lit(0.0)).alias("cpu_cores"),
        F.when(F.col("latency_critical"), 1.0).otherwise(0.0).alias("latency_critical"),
        F.coalesce(F.col("traffic_volume_rps").cast("double"), F.lit(0.0)).alias("traffic_volume_rps"),
        F.coalesce(F.col("dependencies").cast("double"), F.lit(0.0)).alias("dependencies"),
    ]


def strategy_training_set(services: DataFrame, placement: DataFrame) -> DataFrame:
    """Rows and label for the strategy classifier, with the label's source.

    The multi-region label is used when it has both classes among placed
    services; otherwise every service with a nominal traffic value is
    labelled by the median split.  Which branch applies is decided first by
    one small job that returns a single boolean, so only that branch is
    planned and run.
    """
    multi = multi_region_label(services, placement).where(F.col("strategy").isNotNull())
    two_classes = multi.agg(F.count_distinct("strategy") >= 2).first()[0]
    if two_classes:
        return multi.select(
            "service_id", *_as_features(multi), F.col("strategy").alias("label"),
            F.lit("multi_region").alias("label_source"))
    median = exact_median(services, "traffic_volume_rps")
    with_traffic = services.where(F.col("traffic_volume_rps").isNotNull())
    return with_traffic.select(
        "service_id",
        *_as_features(with_traffic),
        (F.col("traffic_volume_rps") > median).cast("int").alias("label"),
        F.lit("median_traffic").alias("label_source"),
    )


def class_distribution(training_set: DataFrame, label: str = "label") -> DataFrame:
    """Rows per class of the training label, with the source that produced it."""
    return (
        training_set.groupBy(label, "label_source")
        .agg(F.count(F.lit(1)).alias("num_rows"))
        .orderBy(label)
    )
