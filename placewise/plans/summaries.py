"""Traffic figures kept up to date from stored summaries, without reading earlier traffic again.

Each arrival day's rows are summarized once.  A run summarizes the days that are
new and the newest known day if it has grown since, and answers from the
summaries of all days, of this and earlier sessions.
"""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.operators import summaries
from placewise.plans.features import TRAFFIC_PROFILE_SQL
from placewise.plans.inputs import Inputs
from placewise.plans.reports import TRAFFIC_CTE
from placewise.sources.storage import finished_runs, new_run_folder, record_run

_NO_DAY = datetime.date(1970, 1, 1)


def _known_days(spark: SparkSession, job: str, data_dir: str) -> dict:
    """Arrival day -> (its rows when last summarized, the folder of its summaries)."""
    known = {}
    folders = finished_runs(spark, job, data_dir)
    if folders:
        rows = spark.read.schema("day date, rows long, folder string").parquet(*[f"{f}/days" for f in folders]).collect()
        for r in sorted(rows, key=lambda r: folders.index(r.folder)):  # one row per calendar day and run
            known[r.day] = (r.rows, r.folder)
    return known


def _daily_summaries(spark: SparkSession, data_dir: str, job: str, summarize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Bring the stored summaries of every arrival day up to date and read them all.

    ``summarize`` gets traffic rows with their ``arrival`` day and must keep that
    column.  Rows without an arrival time share a day of their own.
    """
    known = _known_days(spark, job, data_dir)
    traffic = Inputs(spark, data_dir).traffic
    if known:
        traffic = traffic.where(F.col("received_at").isNull() | (F.col("received_at") >= F.lit(max(known)).cast("timestamp_ntz")))
    traffic = traffic.withColumn("arrival", F.coalesce(F.to_date("received_at"), F.lit(_NO_DAY)))
    rows = {r.arrival: r["count"] for r in traffic.groupBy("arrival").count().collect()}
    changed = [day for day, n in rows.items() if known.get(day, (0,))[0] != n]
    if changed or not known:
        folder = new_run_folder(spark, job)
        fresh = summarize(traffic.where(F.col("arrival").isin(changed))).withColumn("_day", F.col("arrival"))
        fresh.write.partitionBy("_day").parquet(f"{folder}/summaries")
        spark.createDataFrame([(day, rows[day], folder) for day in changed], "day date, rows long, folder string").coalesce(1).write.parquet(f"{folder}/days")
        record_run(spark, job, data_dir, folder)
        known |= {day: (rows[day], folder) for day in changed}
        if not known:
            return fresh.drop("_day")
    return spark.read.parquet(*[f"{folder}/summaries/_day={day}" for day, (_, folder) in known.items()])


def incremental_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traffic profile of every service and region, from summaries per arrival day."""
    parts = _daily_summaries(spark, data_dir, "traffic_profile_days", lambda t: summaries.summarize(t, ["arrival", "service_id", "region"]))
    return summaries.profile(summaries.add_up(parts, ["service_id", "region"]))


INCREMENTAL_TRAFFIC_PROFILE_SQL = TRAFFIC_PROFILE_SQL


def region_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """A summary of traffic and services per region and calendar day, brought up to date."""
    parts = _daily_summaries(spark, data_dir, "region_activity_days", lambda t: summaries.summarize(
        t, ["arrival", "region", F.to_date("timestamp").alias("day")], services=True))
    return summaries.add_up(parts, ["region", "day"])


def rolling_region_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and active services per region over the 28 days up to each day."""
    return summaries.rolling_activity(region_days(spark, data_dir), days=28)


ROLLING_REGION_ACTIVITY_SQL = f"""
WITH {TRAFFIC_CTE},
d AS (SELECT DISTINCT region, CAST("timestamp" AS DATE) AS day FROM t)
SELECT d.region, d.day, avg(requests) AS avg_requests, stddev_samp(requests) AS std_requests, max(requests) AS max_requests,
       count(DISTINCT service_id) AS active_services
FROM d JOIN t ON t.region = d.region AND CAST(t."timestamp" AS DATE) BETWEEN d.day - 27 AND d.day
GROUP BY d.region, d.day"""


def region_activity_between(spark: SparkSession, data_dir: str, first: datetime.date, last: datetime.date) -> DataFrame:
    """Requests and active services per region over any range of days, both ends included."""
    period = region_days(spark, data_dir).where(F.col("day").between(F.lit(first), F.lit(last)))
    return summaries.add_up(period, ["region"]).select(
        "region", summaries.mean_requests().alias("avg_requests"), summaries.requests_deviation().alias("std_requests"),
        F.col("highest").alias("max_requests"), F.hll_sketch_estimate("services").alias("active_services"))
