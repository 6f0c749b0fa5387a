"""Streaming jobs over one data folder, and DuckDB statements of their final results.

Each job keeps its checkpoint and outputs in a stable folder derived from the
data folder, so running it again resumes the same stream: rows already
processed are not counted again.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from placewise.plans.features import PARSE_PLACEMENT_SQL
from placewise.plans.reports import LATENCY_CTE, TRAFFIC_CTE
from placewise.sources.storage import stream_folder
from placewise.streaming import latency, placement, traffic

# Bump when a job's state layout changes, so old checkpoints are not reused.
STATE_LAYOUT = "v5"


def _folder(spark: SparkSession, job: str, data_dir: str) -> str:
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return stream_folder(spark, job, f"{STATE_LAYOUT}-{tag}")


def stream_traffic_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running request totals, rows and distinct services per region from streamed traffic."""
    return traffic.running_region_totals(spark, data_dir, _folder(spark, "traffic_by_region", data_dir))


STREAM_TRAFFIC_BY_REGION_SQL = f"""
WITH {TRAFFIC_CTE}
SELECT region, CAST(coalesce(sum(requests), 0) AS BIGINT) AS total_requests, count(*) AS num_rows,
       count(DISTINCT service_id) AS num_services
FROM t GROUP BY region ORDER BY region"""


def stream_hourly_region_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly on-time request totals per region; rows over six hours late are set aside."""
    return traffic.hourly_region_requests(spark, data_dir, _folder(spark, "hourly_region_requests", data_dir))


STREAM_HOURLY_REGION_REQUESTS_SQL = f"""
WITH {TRAFFIC_CTE}
SELECT region, "timestamp", CAST(coalesce(sum(requests), 0) AS BIGINT) AS total_requests, count(*) AS num_rows
FROM t WHERE received_at <= "timestamp" + INTERVAL 6 HOUR GROUP BY region, "timestamp\""""


def stream_latency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for region pairs and days whose mean probed latency exceeds 100 ms."""
    return latency.latency_alerts(spark, data_dir, _folder(spark, "latency_alerts", data_dir))


STREAM_LATENCY_ALERTS_SQL = f"""
WITH {LATENCY_CTE}
SELECT CAST("timestamp" AS DATE) AS day, region1, region2, avg(latency_ms) AS avg_latency_ms,
       count(latency_ms) AS samples
FROM l WHERE latency_ms IS NOT NULL GROUP BY 1, 2, 3 HAVING avg(latency_ms) > 100"""


def latest_placement_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each service and region's placement on its latest reported day, kept by upsert."""
    return placement.latest_placement(spark, data_dir, _folder(spark, "latest_placement_state", data_dir))


LATEST_PLACEMENT_STATE_SQL = f"""
WITH parsed AS ({PARSE_PLACEMENT_SQL}),
last AS (SELECT service_id, region, max(day) AS last_day FROM parsed GROUP BY 1, 2)
SELECT p.service_id, p.region, last.last_day, max(p.instances) AS instances, avg(p.avg_latency_ms) AS avg_latency_ms,
       avg(p.error_rate) AS error_rate, count(*) AS reports
FROM parsed p JOIN last ON p.service_id = last.service_id AND p.region = last.region AND p.day = last.last_day
GROUP BY 1, 2, 3"""
