"""Report jobs over one data folder, with DuckDB SQL stating what each returns.

The ``*_SQL`` constants are independent statements of the same results,
written for DuckDB over the raw tables registered as views under their
table names; the tests run both and compare.
"""

from pyspark.sql import DataFrame, SparkSession

from placewise.operators import approx, reports
from placewise.plans.inputs import Inputs

# Normalized raw tables as DuckDB common table expressions.
TRAFFIC_CTE = """t AS (
  SELECT service_id, lower(trim(region)) AS region, hour, requests, "timestamp", received_at
  FROM traffic_patterns)"""
LATENCY_CTE = """l AS (
  SELECT lower(trim(region1)) AS region1, lower(trim(region2)) AS region2,
         CASE WHEN isnan(latency_ms) THEN NULL ELSE latency_ms END AS latency_ms, "timestamp"
  FROM regional_latency)"""
PLACEMENT_CTE = """p AS (
  SELECT service_id, lower(trim(region)) AS region, "timestamp", instances,
         CASE WHEN isnan(avg_latency_ms) THEN NULL ELSE avg_latency_ms END AS avg_latency_ms,
         CASE WHEN isnan(error_rate) THEN NULL ELSE error_rate END AS error_rate
  FROM service_placement)"""
RATES_CTE = """r AS (SELECT lower(trim(region)) AS region, cost_per_request, traffic_factor FROM region_rates)"""


def service_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows of the ten services with the highest nominal traffic."""
    return reports.service_overview(Inputs(spark, data_dir).raw("services"))


SERVICE_OVERVIEW_SQL = """
SELECT service_id, service_name, memory_mb, cpu_cores, latency_critical, traffic_volume_rps, dependencies
FROM services ORDER BY traffic_volume_rps DESC NULLS LAST, service_id LIMIT 10"""


def top_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked names and nominal traffic of the ten busiest catalogued services."""
    return reports.top_services(Inputs(spark, data_dir).raw("services"))


TOP_SERVICES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY traffic_volume_rps DESC NULLS LAST, service_id) AS INTEGER) AS rank,
       service_id, service_name, traffic_volume_rps
FROM services ORDER BY traffic_volume_rps DESC NULLS LAST, service_id LIMIT 10"""


def critical_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency-critical services with size, nominal traffic and dependencies."""
    return reports.critical_services(Inputs(spark, data_dir).raw("services"))


CRITICAL_SERVICES_SQL = """
SELECT service_id, service_name, memory_mb, traffic_volume_rps, dependencies
FROM services WHERE latency_critical ORDER BY traffic_volume_rps DESC NULLS LAST, service_id"""


def memory_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of services per memory tier."""
    return reports.memory_distribution(Inputs(spark, data_dir).raw("services"))


MEMORY_DISTRIBUTION_SQL = """
SELECT memory_mb, count(*) AS num_services FROM services GROUP BY memory_mb ORDER BY memory_mb NULLS FIRST"""


def criticality_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of critical, non-critical and unflagged services."""
    return reports.criticality_distribution(Inputs(spark, data_dir).raw("services"))


CRITICALITY_DISTRIBUTION_SQL = """
SELECT latency_critical, count(*) AS num_services,
       count(*) / (SELECT count(*) FROM services)::DOUBLE AS share
FROM services GROUP BY latency_critical"""


def traffic_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean hourly requests and distinct services per region."""
    return reports.traffic_by_region(Inputs(spark, data_dir).traffic)


TRAFFIC_BY_REGION_SQL = f"""
WITH {TRAFFIC_CTE}
SELECT region, CAST(coalesce(sum(requests), 0) AS BIGINT) AS total_requests,
       round(CAST(avg(requests) AS DECIMAL(38,9)), 0)::DOUBLE AS avg_hourly_requests, count(DISTINCT service_id) AS num_services
FROM t GROUP BY region ORDER BY total_requests DESC, region"""


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest hours of the day across all traffic."""
    return reports.peak_hours(Inputs(spark, data_dir).traffic)


PEAK_HOURS_SQL = f"""
WITH {TRAFFIC_CTE}
SELECT CAST(hour("timestamp") AS BIGINT) AS hour, CAST(coalesce(sum(requests), 0) AS BIGINT) AS total_requests,
       round(CAST(avg(requests) AS DECIMAL(38,9)), 0)::DOUBLE AS avg_requests_per_service_region
FROM t GROUP BY 1 ORDER BY total_requests DESC, hour LIMIT 10"""


def latency_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, min, max and sample count of latency per probed ordered region pair."""
    return reports.latency_matrix(Inputs(spark, data_dir).latency)


LATENCY_MATRIX_SQL = f"""
WITH {LATENCY_CTE}
SELECT region1, region2, round(CAST(avg(latency_ms) AS DECIMAL(38,9)), 2)::DOUBLE AS avg_latency_ms, round(CAST(min(latency_ms) AS DECIMAL(38,9)), 2)::DOUBLE AS min_latency_ms,
       round(CAST(max(latency_ms) AS DECIMAL(38,9)), 2)::DOUBLE AS max_latency_ms, count(latency_ms) AS samples
FROM l GROUP BY region1, region2 ORDER BY region1, region2"""


def high_latency_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region pairs whose mean probed latency exceeds 100 ms, slowest first."""
    return reports.high_latency_pairs(Inputs(spark, data_dir).latency)


HIGH_LATENCY_PAIRS_SQL = f"""
WITH {LATENCY_CTE}
SELECT region1, region2, round(CAST(avg(latency_ms) AS DECIMAL(38,9)), 2)::DOUBLE AS avg_latency_ms
FROM l GROUP BY region1, region2 HAVING avg(latency_ms) > 100 ORDER BY avg(latency_ms) DESC, region1, region2"""


def region_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source region: mean, min, max and sample deviation of latency."""
    return reports.region_latency_stats(Inputs(spark, data_dir).latency)


REGION_LATENCY_STATS_SQL = f"""
WITH {LATENCY_CTE}
SELECT region1, round_even(CAST(avg(latency_ms) AS DECIMAL(38,9)), 2)::DOUBLE AS mean_latency, round_even(CAST(min(latency_ms) AS DECIMAL(38,9)), 2)::DOUBLE AS min_latency,
       round_even(CAST(max(latency_ms) AS DECIMAL(38,9)), 2)::DOUBLE AS max_latency, round_even(CAST(stddev_samp(latency_ms) AS DECIMAL(38,9)), 2)::DOUBLE AS std_latency
FROM l GROUP BY region1 ORDER BY region1"""


def latency_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """From-by-to matrix of mean probed latency, one column per destination."""
    return reports.latency_pivot(Inputs(spark, data_dir).latency)


LATENCY_PIVOT_SQL = f"""
WITH {LATENCY_CTE}
PIVOT (SELECT region1, region2, latency_ms FROM l) ON region2 USING avg(latency_ms) GROUP BY region1
ORDER BY region1"""


def placement_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogued service: regions ever used and mean placement latency and errors."""
    inp = Inputs(spark, data_dir)
    return reports.placement_distribution(inp.services, inp.placement)


PLACEMENT_DISTRIBUTION_SQL = f"""
WITH {PLACEMENT_CTE},
agg AS (SELECT service_id, count(DISTINCT region) AS n, avg(avg_latency_ms) AS lat, avg(error_rate) AS err
        FROM p GROUP BY service_id)
SELECT s.service_id, s.service_name, CAST(coalesce(n, 0) AS BIGINT) AS num_regions,
       round(CAST(lat AS DECIMAL(38,9)), 2)::DOUBLE AS avg_latency_ms, round(CAST(err AS DECIMAL(38,9)), 4)::DOUBLE AS avg_error_rate
FROM services s LEFT JOIN agg USING (service_id)
ORDER BY num_regions DESC, service_name, service_id"""


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of fleet totals: services, regions, requests and mean latency."""
    inp = Inputs(spark, data_dir)
    return reports.fleet_summary(inp.services, inp.traffic, inp.latency)


FLEET_SUMMARY_SQL = f"""
WITH {TRAFFIC_CTE}, {LATENCY_CTE}
SELECT (SELECT count(*) FROM services) AS total_services,
       (SELECT count(DISTINCT region) FROM t) AS num_regions,
       (SELECT CAST(coalesce(sum(requests), 0) AS BIGINT) FROM t) AS total_traffic,
       (SELECT round(CAST(avg(latency_ms) AS DECIMAL(38,9)), 2)::DOUBLE FROM l) AS avg_latency"""


def daily_region_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily series of requests, rows and active services per region."""
    return reports.daily_region_requests(Inputs(spark, data_dir).traffic)


DAILY_REGION_REQUESTS_SQL = f"""
WITH {TRAFFIC_CTE}
SELECT CAST("timestamp" AS DATE) AS day, region, CAST(coalesce(sum(requests), 0) AS BIGINT) AS total_requests,
       count(*) AS num_rows, count(DISTINCT service_id) AS num_services
FROM t GROUP BY 1, 2 ORDER BY 1, 2"""


def tag_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every traffic row tagged with its day part and weekend flag."""
    return reports.tag_daypart(Inputs(spark, data_dir).traffic)


DAYPART_CASE = """CASE WHEN hour("timestamp") BETWEEN 9 AND 17 THEN 'peak'
            WHEN hour("timestamp") >= 22 OR hour("timestamp") <= 6 THEN 'night' ELSE 'shoulder' END"""

TAG_DAYPART_SQL = f"""
WITH {TRAFFIC_CTE}
SELECT service_id, region, "timestamp", requests, {DAYPART_CASE} AS daypart,
       isodow("timestamp") >= 6 AS is_weekend
FROM t"""


def daypart_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per region, day part and weekend flag, with the region share."""
    return reports.daypart_traffic_share(Inputs(spark, data_dir).traffic)


DAYPART_TRAFFIC_SHARE_SQL = f"""
WITH {TRAFFIC_CTE},
c AS (SELECT region, {DAYPART_CASE} AS daypart, isodow("timestamp") >= 6 AS is_weekend,
             CAST(coalesce(sum(requests), 0) AS BIGINT) AS total_requests
      FROM t GROUP BY 1, 2, 3)
SELECT region, daypart, is_weekend, total_requests,
       total_requests / nullif(sum(total_requests) OVER (PARTITION BY region), 0)::DOUBLE AS share
FROM c ORDER BY 1, 2, 3"""


def top_traffic_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten services with the most observed requests, with catalogue details."""
    inp = Inputs(spark, data_dir)
    return reports.top_traffic_services(inp.traffic, inp.services)


TOP_TRAFFIC_SERVICES_SQL = f"""
WITH {TRAFFIC_CTE},
tot AS (SELECT service_id, CAST(coalesce(sum(requests), 0) AS BIGINT) AS total_requests FROM t GROUP BY service_id)
SELECT CAST(row_number() OVER (ORDER BY total_requests DESC, tot.service_id) AS INTEGER) AS rank,
       tot.service_id, s.service_name, s.latency_critical, total_requests,
       total_requests / (SELECT sum(requests) FROM t)::DOUBLE AS share
FROM tot LEFT JOIN services s USING (service_id)
ORDER BY total_requests DESC, tot.service_id LIMIT 10"""


def traffic_cost_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed requests per region at the listed price per request."""
    inp = Inputs(spark, data_dir)
    return reports.traffic_cost_by_region(inp.traffic, inp.rates)


TRAFFIC_COST_BY_REGION_SQL = f"""
WITH {TRAFFIC_CTE}, {RATES_CTE},
tot AS (SELECT region, CAST(coalesce(sum(requests), 0) AS BIGINT) AS total_requests FROM t GROUP BY region)
SELECT tot.region, total_requests, r.cost_per_request, total_requests * r.cost_per_request AS total_cost
FROM tot LEFT JOIN r USING (region) ORDER BY tot.region"""


def unserved_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued services split by whether any traffic row names them."""
    inp = Inputs(spark, data_dir)
    return reports.unserved_services(inp.services, inp.traffic)


UNSERVED_SERVICES_SQL = """
SELECT service_id, latency_critical,
       service_id IN (SELECT service_id FROM traffic_patterns) AS has_traffic
FROM services"""


def orphan_service_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service ids used by traffic, placement or plans that the catalogue lacks."""
    inp = Inputs(spark, data_dir)
    return reports.orphan_service_ids(inp.services, {
        "traffic_patterns": inp.raw("traffic_patterns"),
        "service_placement": inp.raw("service_placement"),
        "plan_assignments": inp.raw("plan_assignments"),
    })


ORPHAN_SERVICE_IDS_SQL = """
SELECT * FROM (
  SELECT 'traffic_patterns' AS table_name, service_id, count(*) AS num_rows FROM traffic_patterns GROUP BY service_id
  UNION ALL
  SELECT 'service_placement', service_id, count(*) FROM service_placement GROUP BY service_id
  UNION ALL
  SELECT 'plan_assignments', service_id, count(*) FROM plan_assignments GROUP BY service_id
) x WHERE service_id NOT IN (SELECT service_id FROM services) ORDER BY table_name, service_id"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of measurement: rows received and how many arrived over six hours late."""
    return reports.late_arrivals(Inputs(spark, data_dir).raw("traffic_patterns"))


LATE_ARRIVALS_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, count(*) AS num_rows,
       count(*) FILTER (WHERE received_at > "timestamp" + INTERVAL 6 HOUR) AS late_rows,
       count(*) FILTER (WHERE received_at > "timestamp" + INTERVAL 6 HOUR) / count(*)::DOUBLE AS late_share,
       max(epoch_us(received_at) - epoch_us("timestamp")) / 3.6e9 AS max_delay_hours
FROM traffic_patterns GROUP BY 1 ORDER BY 1"""


def placement_health_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and criticality: placement rows, services, instances, latency, errors."""
    inp = Inputs(spark, data_dir)
    return reports.placement_health_by_region(inp.placement, inp.services)


PLACEMENT_HEALTH_BY_REGION_SQL = f"""
WITH {PLACEMENT_CTE}
SELECT p.region, s.latency_critical AS critical, count(*) AS num_rows, count(DISTINCT p.service_id) AS num_services,
       CAST(coalesce(sum(instances), 0) AS BIGINT) AS total_instances,
       avg(avg_latency_ms) AS avg_latency_ms, avg(error_rate) AS avg_error_rate
FROM p LEFT JOIN services s USING (service_id)
GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST"""


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six input tables with their row counts."""
    return reports.table_row_counts(Inputs(spark, data_dir).raw_tables())


TABLE_ROW_COUNTS_SQL = """
SELECT 'services' AS table_name, count(*) AS row_count FROM services
UNION ALL SELECT 'traffic_patterns', count(*) FROM traffic_patterns
UNION ALL SELECT 'regional_latency', count(*) FROM regional_latency
UNION ALL SELECT 'service_placement', count(*) FROM service_placement
UNION ALL SELECT 'plan_assignments', count(*) FROM plan_assignments
UNION ALL SELECT 'region_rates', count(*) FROM region_rates"""


def approx_distinct_services_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct services per region, for inputs too large to count exactly."""
    return approx.approx_distinct_services_by_region(Inputs(spark, data_dir).traffic)


def approx_request_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p95 and p99 of hourly requests per region."""
    return approx.approx_request_percentiles(Inputs(spark, data_dir).traffic)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p95 and p99 of probed latency per ordered pair."""
    return approx.approx_latency_percentiles(Inputs(spark, data_dir).latency)


def approx_service_request_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median hourly requests of every service."""
    return approx.approx_service_request_median(Inputs(spark, data_dir).traffic)
