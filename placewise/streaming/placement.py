"""Upserting the latest daily placement of each service and region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.operators.cleaning import parse_placement
from placewise.sources.tables import stream_table
from placewise.streaming.runner import run_available

KEYS = ["service_id", "region"]
VALUES = ["last_day", "instances", "lat_sum", "lat_n", "err_sum", "err_n", "reports"]
SUMMARY_SCHEMA = (
    "service_id bigint, region string, last_day date, instances bigint, lat_sum double, lat_n bigint, "
    "err_sum double, err_n bigint, reports bigint, batch_id bigint"
)


def _newest(days: DataFrame) -> DataFrame:
    return days.groupBy(*KEYS).agg(F.max_by(F.struct(*VALUES), "last_day").alias("s")).select(*KEYS, "s.*")


def day_summaries(typed: DataFrame) -> DataFrame:
    """Per (service, region), the latest day of ``typed`` rows and that day's sums."""
    return _newest(typed.groupBy(*KEYS, F.col("day").alias("last_day")).agg(
        F.max("instances").alias("instances"),
        F.sum("avg_latency_ms").alias("lat_sum"), F.count("avg_latency_ms").alias("lat_n"),
        F.sum("error_rate").alias("err_sum"), F.count("error_rate").alias("err_n"),
        F.count(F.lit(1)).alias("reports"),
    ))


def current_state(summaries: DataFrame) -> DataFrame:
    """Combine the summaries of all batches: the newest day of each key, with the sums of all batches that saw it.

    The order of the batches does not matter, and a batch that was written
    twice counts once.  A key has one summary per batch at most, so one shuffle
    by key serves all three steps.
    """
    once = summaries.repartition(*KEYS).groupBy(*KEYS, "batch_id").agg(F.max(F.struct(*VALUES)).alias("s")).select(*KEYS, "s.*")
    return _newest(once.groupBy(*KEYS, "last_day").agg(
        F.max("instances").alias("instances"), *[F.sum(c).alias(c) for c in VALUES[2:]]))


def latest_placement(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Maintain each (service, region)'s placement on the latest day reported.

    Each micro-batch parses its rows (rows without a valid day go to the
    ``quarantine`` table with their raw text), reduces them to one latest-day
    summary per key, and appends those to the ``summaries`` table, so a batch
    writes no more than it changes.  They are combined when read.
    """
    summaries, quarantine = f"{folder}/summaries", f"{folder}/quarantine"

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch, number = batch.persist(), F.lit(batch_id).cast("long")
        typed, rejected = parse_placement(batch)
        rejected.withColumn("batch_id", number).write.mode("append").parquet(quarantine)
        day_summaries(typed).withColumn("batch_id", number).write.mode("append").parquet(summaries)
        batch.unpersist()

    run_available(stream_table(spark, data_dir, "service_placement").writeStream.foreachBatch(apply),
                  f"{folder}/checkpoint")
    state = current_state(spark.read.schema(SUMMARY_SCHEMA).parquet(summaries))
    return state.select(
        *KEYS, "last_day", "instances",
        F.try_divide(F.col("lat_sum"), F.nullif(F.col("lat_n"), F.lit(0)).cast("double")).alias("avg_latency_ms"),
        F.try_divide(F.col("err_sum"), F.nullif(F.col("err_n"), F.lit(0)).cast("double")).alias("error_rate"),
        "reports",
    )
