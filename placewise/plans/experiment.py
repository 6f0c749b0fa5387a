"""Placement-plan jobs: policies, scorecards, uplift and significance tests.

Submitted plans come from ``plan_assignments``; generated plans come from the
policies.  The ``*_SQL`` constants state the deterministic results in DuckDB.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.operators import capacity, experiment, policies
from placewise.plans.features import COMPLETE_PAIR_MATRIX_SQL, OUTBOUND_CTE, PROFILE_CTE
from placewise.plans.inputs import Inputs
from placewise.plans.reports import RATES_CTE

PLANS_CTE = """pl AS (SELECT DISTINCT strategy, service_id, lower(trim(region)) AS region FROM plan_assignments)"""


def random_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control plan: 2, 3 or 4 seeded random candidate regions per catalogued service."""
    inp = Inputs(spark, data_dir)
    return policies.random_placement(inp.services, inp.candidates, sizes=(2, 3, 4), seed=42)


def lowest_latency_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every latency-critical service in the two regions of lowest outbound latency."""
    inp = Inputs(spark, data_dir)
    return policies.lowest_latency_placement(inp.services, inp.outbound, k=2)


LOWEST_LATENCY_PLACEMENT_SQL = f"""
WITH {OUTBOUND_CTE},
best AS (SELECT region FROM ob WHERE avg_outbound_latency IS NOT NULL
         ORDER BY avg_outbound_latency, region LIMIT 2)
SELECT s.service_id, best.region, 'treatment' AS strategy FROM services s, best WHERE s.latency_critical"""


def traffic_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-critical services in their three busiest regions, or three seeded random ones."""
    inp = Inputs(spark, data_dir)
    return policies.traffic_placement(inp.services, inp.profile, inp.candidates, k=3, seed=42)


def optimized_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment plan: lowest-latency rule for critical services, traffic rule for the rest."""
    inp = Inputs(spark, data_dir)
    return policies.optimized_placement(inp.services, inp.profile, inp.outbound, inp.candidates)


def periodic_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded daily placements for a seven-day horizon from 2025-05-05."""
    inp = Inputs(spark, data_dir)
    return policies.periodic_assignment(inp.services, inp.candidates, start_day="2025-05-05", days=7, seed=42)


def _submitted_pairs(inp: Inputs) -> DataFrame:
    return experiment.plan_pairs(inp.plans)


def placement_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and cost of every placed pair of every submitted plan."""
    inp = Inputs(spark, data_dir)
    return experiment.placement_cost(_submitted_pairs(inp), inp.profile, inp.rates)


PLACEMENT_COST_SQL = f"""
WITH {PROFILE_CTE}, {RATES_CTE}, {PLANS_CTE}
SELECT pl.strategy, pl.service_id, pl.region, coalesce(prof.avg_requests, 0.0) AS requests, r.cost_per_request,
       coalesce(prof.avg_requests, 0.0) * r.cost_per_request AS cost
FROM pl LEFT JOIN prof ON prof.service_id = pl.service_id AND prof.region = pl.region
LEFT JOIN r ON r.region = pl.region"""


def strategy_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs, requests, weighted latency, cost, redundancy and critical latency per submitted plan."""
    inp = Inputs(spark, data_dir)
    return experiment.strategy_scorecard(_submitted_pairs(inp), inp.services, inp.profile, inp.outbound, inp.rates)


def scorecard_sql(plan_cte: str) -> str:
    """DuckDB statement scoring the plan rows of ``pl`` (strategy, service_id, region)."""
    return f"""
WITH {PROFILE_CTE}, {OUTBOUND_CTE}, {RATES_CTE}, {plan_cte},
x AS (SELECT pl.strategy, pl.service_id, coalesce(prof.avg_requests, 0.0) AS w, ob.avg_outbound_latency AS lat,
             r.cost_per_request AS price, coalesce(s.latency_critical, false) AS crit
      FROM pl LEFT JOIN prof ON prof.service_id = pl.service_id AND prof.region = pl.region
      LEFT JOIN ob ON ob.region = pl.region LEFT JOIN r ON r.region = pl.region
      LEFT JOIN services s ON s.service_id = pl.service_id),
red AS (SELECT strategy, avg(n)::DOUBLE AS redundancy_score
        FROM (SELECT strategy, service_id, count(*) AS n FROM x GROUP BY 1, 2) GROUP BY 1)
SELECT x.strategy, count(*) AS total_placement_pairs, sum(w) AS total_requests,
       coalesce(sum(w * lat), 0) / (sum(w) + 1) AS avg_latency_ms,
       coalesce(sum(w * price), 0.0) AS total_cost, any_value(red.redundancy_score) AS redundancy_score,
       CASE WHEN count(*) FILTER (WHERE crit) > 0
            THEN coalesce(sum(w * lat) FILTER (WHERE crit), 0) / (sum(w) FILTER (WHERE crit) + 1)
            ELSE 0.0 END AS critical_services_latency_ms
FROM x JOIN red USING (strategy) GROUP BY x.strategy ORDER BY x.strategy"""


STRATEGY_SCORECARD_SQL = scorecard_sql(PLANS_CTE)


def current_traffic_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observed footprint (every service and region with traffic) scored as a plan."""
    inp = Inputs(spark, data_dir)
    pairs = inp.profile.select(F.lit("observed").alias("strategy"), "service_id", "region")
    return experiment.strategy_scorecard(pairs, inp.services, inp.profile, inp.outbound, inp.rates)


CURRENT_TRAFFIC_SCORECARD_SQL = scorecard_sql(
    "pl AS (SELECT DISTINCT 'observed' AS strategy, service_id, lower(trim(region)) AS region FROM traffic_patterns)")


def strategy_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage reductions of the treatment plan against the control plan."""
    return experiment.strategy_uplift(strategy_scorecard(spark, data_dir))


def uplift_sql(score_sql: str) -> str:
    return f"""
WITH sc AS ({score_sql}),
c AS (SELECT * FROM sc WHERE strategy = 'control'), t AS (SELECT * FROM sc WHERE strategy = 'treatment')
SELECT (SELECT total_placement_pairs FROM c) AS control_pairs, (SELECT total_placement_pairs FROM t) AS treatment_pairs,
       100.0 * ((SELECT avg_latency_ms FROM c) - (SELECT avg_latency_ms FROM t)) / nullif((SELECT avg_latency_ms FROM c), 0)
         AS latency_reduction_pct,
       100.0 * ((SELECT total_cost FROM c) - (SELECT total_cost FROM t)) / nullif((SELECT total_cost FROM c), 0)
         AS cost_reduction_pct,
       100.0 * ((SELECT critical_services_latency_ms FROM c) - (SELECT critical_services_latency_ms FROM t))
         / nullif((SELECT critical_services_latency_ms FROM c) + 1, 0) AS critical_latency_reduction_pct"""


STRATEGY_UPLIFT_SQL = uplift_sql(STRATEGY_SCORECARD_SQL)


def uplift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the treatment plan's reductions depend on which services the fleet happens to have."""
    inp = Inputs(spark, data_dir)
    return experiment.uplift_interval(experiment.service_scores(_submitted_pairs(inp), inp.services, inp.profile, inp.outbound, inp.rates))


def rerouted_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted plans compared on the same traffic, requests from unplaced regions going to the nearest placed one."""
    inp = Inputs(spark, data_dir)
    return experiment.rerouted_scorecard(_submitted_pairs(inp), inp.profile, inp.pair_matrix, inp.rates)


REROUTED_SCORECARD_SQL = f"""
WITH {PROFILE_CTE}, m AS ({COMPLETE_PAIR_MATRIX_SQL}), {RATES_CTE}, {PLANS_CTE},
d AS (SELECT strategy, service_id, region, coalesce(avg_requests, 0) AS requests FROM prof, (SELECT DISTINCT strategy FROM pl)),
o AS (SELECT d.*, pl.region AS serving, m.avg_latency AS latency, pl.region = d.region AS here,
             row_number() OVER (PARTITION BY d.strategy, d.service_id, d.region
                                ORDER BY pl.region = d.region DESC NULLS LAST, m.avg_latency NULLS LAST, pl.region) AS place
      FROM d LEFT JOIN pl ON pl.strategy = d.strategy AND pl.service_id = d.service_id
             LEFT JOIN m ON m.region1 = d.region AND m.region2 = pl.region),
b AS (SELECT o.*, (here OR latency IS NOT NULL) IS TRUE AS done, cost_per_request FROM o LEFT JOIN r ON r.region = serving WHERE place = 1)
SELECT strategy, sum(requests) AS total_requests, coalesce(sum(requests) FILTER (WHERE done AND here), 0) AS local_requests,
       coalesce(sum(requests) FILTER (WHERE done AND NOT here), 0) AS moved_requests,
       coalesce(sum(requests) FILTER (WHERE NOT done), 0) AS unserved_requests,
       coalesce(sum(requests * latency), 0) / (coalesce(sum(requests) FILTER (WHERE done), 0) + 1) AS avg_latency_ms,
       coalesce(sum(requests * cost_per_request) FILTER (WHERE done), 0) AS total_cost
FROM b GROUP BY strategy ORDER BY strategy"""


def ttest_from_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """t test of the two plans' mean latency, assuming 1,000 samples and 15% deviation per arm."""
    return experiment.ttest_from_summary(strategy_scorecard(spark, data_dir))


def two_sample_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled t test of region outbound latency over the control and treatment plan pairs."""
    inp = Inputs(spark, data_dir)
    return experiment.two_sample_ttest(_submitted_pairs(inp), inp.outbound)


def experiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested row with both scorecards, the reductions and the significance test."""
    scorecard = strategy_scorecard(spark, data_dir)
    return experiment.experiment_report(scorecard)


def strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five scorecard metrics side by side, one column per submitted plan."""
    return experiment.strategy_comparison(strategy_scorecard(spark, data_dir))


STRATEGY_COMPARISON_SQL = f"""
WITH sc AS ({STRATEGY_SCORECARD_SQL}),
u AS (SELECT strategy, metric, v FROM (SELECT strategy, avg_latency_ms, total_cost,
             CAST(total_placement_pairs AS DOUBLE) AS total_placement_pairs, redundancy_score,
             critical_services_latency_ms FROM sc)
      UNPIVOT (v FOR metric IN (avg_latency_ms, total_cost, total_placement_pairs, redundancy_score,
                                critical_services_latency_ms))),
m AS (SELECT * FROM (VALUES ('avg_latency_ms', 0), ('total_cost', 1), ('total_placement_pairs', 2),
                            ('redundancy_score', 3), ('critical_services_latency_ms', 4)) AS v(metric, pos))
SELECT m.metric, max(v) FILTER (WHERE strategy = 'control') AS control,
       max(v) FILTER (WHERE strategy = 'treatment') AS treatment,
       max(v) FILTER (WHERE strategy = 'manual_review') AS manual_review
FROM m LEFT JOIN u USING (metric) GROUP BY m.metric, m.pos ORDER BY m.pos"""


def plan_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submitted plan: repeats, unknown and uncovered services, unpriced and unmeasured pairs."""
    from placewise.operators.quality import plan_validation as validate

    inp = Inputs(spark, data_dir)
    return validate(inp.plans, inp.services, inp.rates, inp.outbound)


PLAN_VALIDATION_SQL = f"""
WITH {OUTBOUND_CTE}, {RATES_CTE},
raw AS (SELECT strategy, service_id, lower(trim(region)) AS region FROM plan_assignments),
pairs AS (SELECT DISTINCT * FROM raw)
SELECT strategy,
       (SELECT count(*) FROM raw x WHERE x.strategy = s.strategy) AS num_rows,
       (SELECT count(*) FROM pairs x WHERE x.strategy = s.strategy) AS num_pairs,
       (SELECT count(*) FROM raw x WHERE x.strategy = s.strategy)
         - (SELECT count(*) FROM pairs x WHERE x.strategy = s.strategy) AS repeated_rows,
       (SELECT count(DISTINCT service_id) FROM pairs x WHERE x.strategy = s.strategy
          AND service_id NOT IN (SELECT service_id FROM services)) AS unknown_services,
       (SELECT count(*) FROM services v WHERE v.service_id NOT IN
          (SELECT service_id FROM pairs x WHERE x.strategy = s.strategy)) AS uncovered_services,
       (SELECT count(*) FROM pairs x WHERE x.strategy = s.strategy
          AND region NOT IN (SELECT region FROM r)) AS unpriced_pairs,
       (SELECT count(*) FROM pairs x WHERE x.strategy = s.strategy
          AND region NOT IN (SELECT region FROM ob WHERE avg_outbound_latency IS NOT NULL)) AS unmeasured_pairs
FROM (SELECT DISTINCT strategy FROM raw) s ORDER BY strategy"""


def capacity_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every service where its traffic arises, while no region takes more memory than it has."""
    inp = Inputs(spark, data_dir)
    return capacity.capacity_placement(inp.services, inp.profile, inp.candidates)
