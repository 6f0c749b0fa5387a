"""Adding each day's received traffic to a lasting table that later sessions go on with.

A load writes the measurements it adds, and its report, into a folder of its
own, which is listed as finished only after both are complete.  The table is
all finished folders together, so a load that was cut off leaves no trace.
"""

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from placewise.operators import cleaning
from placewise.plans.inputs import Inputs
from placewise.plans.reports import TRAFFIC_CTE
from placewise.schemas import RAW_TABLES
from placewise.sources.storage import finished_runs, new_run_folder, record_run

JOB = "traffic_loads"
MEASUREMENT = ["service_id", "region", "hour", "requests", "timestamp"]
REPORT_SCHEMA = "load_day date, rows_received bigint, rows_added bigint"


def _parts(spark: SparkSession, data_dir: str, part: str, schema) -> DataFrame:
    folders = finished_runs(spark, JOB, data_dir)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/{part}" for folder in folders])


def accumulated_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lasting table: every measurement loaded so far, once, with its earliest arrival."""
    return _parts(spark, data_dir, "rows", RAW_TABLES["traffic_patterns"]).select(*MEASUREMENT, "received_at")


def _daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per loaded day; a day loaded in several runs counts what each of them added."""
    days = _parts(spark, data_dir, "report", REPORT_SCHEMA).groupBy("load_day").agg(
        F.max("rows_received").alias("rows_received"), F.sum("rows_added").alias("rows_added"))
    return days.select(
        "load_day", "rows_received", "rows_added", (F.col("rows_received") - F.col("rows_added")).alias("rows_repeated"),
        F.sum("rows_added").over(Window.orderBy("load_day")).alias("table_rows"))


def incremental_traffic_load(spark: SparkSession, data_dir: str, until: datetime.date | None = None) -> DataFrame:
    """Load the days not loaded yet (up to ``until``, if given) and report every daily load.

    A day's batch is the rows received on it.  All waiting days are loaded
    together, with the result of one load after the other: a measurement
    counts as added on the first day that brings it.  The newest loaded day is
    loaded again if it has received more rows since.  Rows without an arrival
    time belong to no day and are left out.
    """
    loaded = {r.load_day: r.rows_received for r in _daily_report(spark, data_dir).collect()}  # one row per calendar day
    waiting = Inputs(spark, data_dir).raw("traffic_patterns").where("received_at is not null")
    if loaded:
        waiting = waiting.where(F.col("received_at") >= F.lit(max(loaded)).cast("timestamp_ntz"))
    waiting = waiting.withColumn("load_day", F.to_date("received_at"))
    if until is not None:
        waiting = waiting.where(F.col("load_day") <= F.lit(until))
    received = {r.load_day: r["count"] for r in waiting.groupBy("load_day").count().collect()}
    changed = [day for day, rows in received.items() if loaded.get(day) != rows]
    if not changed:
        return _daily_report(spark, data_dir)

    waiting = waiting.where(F.col("load_day").isin(changed))
    oldest = waiting.agg(F.min("timestamp").cast("string")).first()[0]
    # Repeats bear the same timestamp, so older parts of the table need not be read.
    held = accumulated_traffic(spark, data_dir).where(
        F.col("timestamp").isNull() | (F.col("timestamp") >= F.lit(oldest).cast("timestamp_ntz"))).alias("held")
    same = reduce(lambda a, b: a & b, [F.col(f"new.{c}").eqNullSafe(F.col(f"held.{c}")) for c in MEASUREMENT])
    folder = new_run_folder(spark, JOB)
    cleaning.dedupe_traffic(waiting).alias("new").join(held, same, "left_anti").write.parquet(f"{folder}/rows")

    added = (
        spark.read.schema(RAW_TABLES["traffic_patterns"]).parquet(f"{folder}/rows")
        .groupBy(F.to_date("received_at").alias("load_day")).agg(F.count("*").alias("rows_added")))
    daily = spark.createDataFrame([(day, received[day]) for day in changed], "load_day date, rows_received long")
    daily.join(added, "load_day", "left").fillna(0).write.parquet(f"{folder}/report")
    record_run(spark, JOB, data_dir, folder)
    return _daily_report(spark, data_dir)


INCREMENTAL_TRAFFIC_LOAD_SQL = f"""
WITH {TRAFFIC_CTE},
firsts AS (SELECT CAST(min(received_at) AS DATE) AS load_day FROM t GROUP BY service_id, region, hour, requests, "timestamp"),
added AS (SELECT load_day, count(*) AS rows_added FROM firsts GROUP BY load_day),
received AS (SELECT CAST(received_at AS DATE) AS load_day, count(*) AS rows_received FROM t WHERE received_at IS NOT NULL GROUP BY 1)
SELECT load_day, rows_received, coalesce(rows_added, 0) AS rows_added, rows_received - coalesce(rows_added, 0) AS rows_repeated,
       CAST(sum(coalesce(rows_added, 0)) OVER (ORDER BY load_day) AS BIGINT) AS table_rows
FROM received LEFT JOIN added USING (load_day)"""
