"""Planning jobs over submitted plans and observed placements: churn, moves, outages, failover, capacity, anomalies.

The ``*_SQL`` constants state the results in DuckDB.
"""

from pyspark.sql import DataFrame, SparkSession

from placewise.operators import cleaning, experiment, features, grids, planning, routes
from placewise.plans.experiment import PLANS_CTE
from placewise.plans.features import COMPLETE_PAIR_MATRIX_SQL, OUTBOUND_LATENCY_SQL, PARSE_PLACEMENT_SQL, PROJECT_DEMAND_SQL, TRAFFIC_PROFILE_SQL
from placewise.plans.inputs import Inputs
from placewise.plans.reports import DAYPART_CASE, TRAFFIC_CTE


def placement_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each service's set of regions changed from one reported day to the next."""
    return planning.placement_churn(cleaning.parse_placement(Inputs(spark, data_dir).raw("service_placement"))[0])


PLACEMENT_CHURN_SQL = f"""
WITH d AS (SELECT service_id, day, list_sort(list(DISTINCT region)) AS regions FROM ({PARSE_PLACEMENT_SQL}) GROUP BY 1, 2),
c AS (SELECT service_id, regions <> lag(regions) OVER (PARTITION BY service_id ORDER BY day) AS changed FROM d)
SELECT service_id, count(*) AS reported_days, count(*) FILTER (changed) AS changed_days FROM c GROUP BY 1"""


def migration_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regions each service must add, remove or keep to follow the treatment plan."""
    inp = Inputs(spark, data_dir)
    return planning.migration_plan(cleaning.parse_placement(inp.raw("service_placement"))[0], experiment.plan_pairs(inp.plans))


MIGRATION_PLAN_SQL = f"""
WITH {PLANS_CTE},
w AS (SELECT service_id, region FROM pl WHERE strategy = 'treatment'),
d AS (SELECT *, max(day) OVER (PARTITION BY service_id) AS latest FROM ({PARSE_PLACEMENT_SQL})),
c AS (SELECT service_id, region, max(instances) AS instances FROM d
      WHERE day = latest AND service_id IN (SELECT service_id FROM w) GROUP BY 1, 2)
SELECT coalesce(c.service_id, w.service_id) AS service_id, coalesce(c.region, w.region) AS region,
       CASE WHEN c.region IS NULL THEN 'add' WHEN w.region IS NULL THEN 'remove' ELSE 'keep' END AS action, c.instances
FROM c FULL JOIN w ON c.service_id = w.service_id AND c.region = w.region"""


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly request counts more than three deviations from what is usual for that service, region and part of the day."""
    return planning.traffic_anomalies(Inputs(spark, data_dir).traffic)


TRAFFIC_ANOMALIES_SQL = f"""
WITH {TRAFFIC_CTE},
m AS (SELECT DISTINCT service_id, region, "timestamp", requests FROM t WHERE requests IS NOT NULL),
s AS (SELECT *, avg(requests) OVER g AS mean_requests, stddev_samp(requests) OVER g AS std_requests FROM m
      WINDOW g AS (PARTITION BY service_id, region, {DAYPART_CASE}, isodow("timestamp") >= 6))
SELECT *, (requests - mean_requests) / std_requests AS deviation FROM s
WHERE std_requests > 0 AND abs((requests - mean_requests) / std_requests) > 3"""


def region_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What an outage of each region would hit under each submitted plan."""
    inp = Inputs(spark, data_dir)
    return planning.region_outage_impact(experiment.plan_pairs(inp.plans), inp.services, inp.profile)


REGION_OUTAGE_IMPACT_SQL = f"""
WITH {PLANS_CTE},
a AS (SELECT pl.*, coalesce(f.avg_requests, 0) AS req, count(*) OVER (PARTITION BY strategy, pl.service_id) = 1 AS alone
      FROM pl LEFT JOIN ({TRAFFIC_PROFILE_SQL}) f ON f.service_id = pl.service_id AND f.region = pl.region)
SELECT strategy, region, count(*) AS num_services, sum(req) AS affected_requests, count(*) FILTER (alone) AS stranded_services,
       count(*) FILTER (alone AND service_id IN (SELECT service_id FROM services WHERE latency_critical)) AS stranded_critical,
       coalesce(sum(req) FILTER (alone), 0) AS stranded_requests
FROM a GROUP BY 1, 2"""


def failover_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each plan gives each latency-critical service a second region within 100 ms of its first."""
    inp = Inputs(spark, data_dir)
    matrix = grids.complete_pair_matrix(features.pair_latency_profile(inp.latency))
    return planning.failover_coverage(experiment.plan_pairs(inp.plans), inp.services, inp.outbound, matrix)


FAILOVER_COVERAGE_SQL = f"""
WITH {PLANS_CTE},
k AS (SELECT DISTINCT strategy, s.service_id FROM pl, services s WHERE s.latency_critical),
f AS (SELECT strategy, service_id, pl.region FROM pl LEFT JOIN ({OUTBOUND_LATENCY_SQL}) o ON o.region = pl.region
      QUALIFY row_number() OVER (PARTITION BY strategy, service_id ORDER BY avg_outbound_latency NULLS LAST, pl.region) = 1),
o AS (SELECT pl.strategy, pl.service_id, pl.region, avg_latency
      FROM pl JOIN f ON f.strategy = pl.strategy AND f.service_id = pl.service_id AND f.region <> pl.region
      JOIN ({COMPLETE_PAIR_MATRIX_SQL}) m ON m.region1 = f.region AND m.region2 = pl.region
      QUALIFY row_number() OVER (PARTITION BY pl.strategy, pl.service_id ORDER BY avg_latency, pl.region) = 1)
SELECT k.strategy, k.service_id, f.region AS first_region, o.region AS failover_region, o.avg_latency AS failover_latency_ms,
       coalesce(o.avg_latency <= 100, false) AS covered
FROM k LEFT JOIN f ON f.strategy = k.strategy AND f.service_id = k.service_id
LEFT JOIN o ON o.strategy = k.strategy AND o.service_id = k.service_id"""


def region_capacity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand each submitted plan puts on each region over the week from 2025-05-05."""
    inp = Inputs(spark, data_dir)
    return planning.region_capacity_forecast(experiment.plan_pairs(inp.plans), inp.services, inp.rates)


REGION_CAPACITY_FORECAST_SQL = f"""
WITH {PLANS_CTE}
SELECT strategy, pl.region, d."timestamp", count(*) AS num_services, CAST(sum(d.requests) AS BIGINT) AS requests
FROM pl JOIN ({PROJECT_DEMAND_SQL}) d ON d.service_id = pl.service_id AND d.region = pl.region GROUP BY 1, 2, 3"""


def fastest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fastest route between any two regions, through others where that is faster or the only way."""
    return routes.fastest_routes(Inputs(spark, data_dir).pair_profile)


def cost_saving_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service of the treatment plan, the move to a cheaper region within 100 ms that saves most."""
    inp = Inputs(spark, data_dir)
    pairs = experiment.plan_pairs(inp.plans).where("strategy = 'treatment'")
    return planning.cost_saving_moves(pairs, inp.profile, inp.pair_matrix, inp.rates, bound=100.0)


COST_SAVING_MOVES_SQL = f"""
WITH prof AS ({TRAFFIC_PROFILE_SQL}), m AS ({COMPLETE_PAIR_MATRIX_SQL}),
r AS (SELECT lower(trim(region)) AS region, cost_per_request AS price FROM region_rates WHERE cost_per_request IS NOT NULL),
pl AS (SELECT DISTINCT service_id, lower(trim(region)) AS region FROM plan_assignments WHERE strategy = 'treatment'),
c AS (SELECT pl.service_id, pl.region, n.region AS new_region, m.avg_latency AS latency_ms, avg_requests AS requests,
             avg_requests * (o.price - n.price) AS saving
      FROM pl JOIN prof USING (service_id, region) JOIN m ON m.region1 = pl.region AND m.avg_latency <= 100
      JOIN r o ON o.region = pl.region JOIN r n ON n.region = m.region2
      WHERE NOT EXISTS (SELECT 1 FROM pl x WHERE x.service_id = pl.service_id AND x.region = n.region))
SELECT * FROM c WHERE saving > 0
QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY saving DESC, latency_ms, region, new_region) = 1"""


def locally_served_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and day, how much traffic came from where its service was running at the time."""
    inp = Inputs(spark, data_dir)
    typed, _ = cleaning.parse_placement(inp.raw("service_placement"))
    return planning.locally_served_traffic(cleaning.dedupe_traffic(inp.raw("traffic_patterns")), typed)


LOCALLY_SERVED_TRAFFIC_SQL = f"""
WITH pl AS ({PARSE_PLACEMENT_SQL}),
t AS (SELECT DISTINCT service_id, lower(trim(region)) AS region, hour, requests, "timestamp" FROM traffic_patterns),
d AS (SELECT service_id, region, CAST("timestamp" AS DATE) AS day, coalesce(sum(requests), 0) AS requests FROM t GROUP BY ALL),
x AS (SELECT d.*, (SELECT max(day) FROM pl WHERE pl.service_id = d.service_id AND pl.day <= d.day) AS reported FROM d),
y AS (SELECT x.*, EXISTS (SELECT 1 FROM pl WHERE pl.service_id = x.service_id AND pl.day = x.reported AND pl.region = x.region) AS here FROM x)
SELECT region, day, CAST(sum(requests) AS BIGINT) AS total_requests,
       CAST(coalesce(sum(requests) FILTER (WHERE here), 0) AS BIGINT) AS local_requests,
       CAST(coalesce(sum(requests) FILTER (WHERE NOT here AND reported IS NOT NULL), 0) AS BIGINT) AS remote_requests,
       CAST(coalesce(sum(requests) FILTER (WHERE reported IS NULL), 0) AS BIGINT) AS unknown_requests,
       coalesce(sum(requests) FILTER (WHERE here), 0) / nullif(sum(requests), 0) AS local_share
FROM y GROUP BY region, day"""
