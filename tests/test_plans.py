"""Plan checks: the batch jobs stay inside the JVM and read only what they need."""

import pytest

from placewise.plans import experiment, features, reports
from placewise.sources.tables import sql_query

JOBS = [
    reports.traffic_by_region, reports.latency_matrix, reports.placement_distribution, reports.fleet_summary,
    reports.top_traffic_services, reports.daypart_traffic_share, reports.placement_health_by_region,
    features.traffic_profile, features.latency_training_set, features.strategy_training_set,
    features.hourly_traffic_grid, features.project_demand, features.stratified_split, features.dedupe_traffic,
    experiment.strategy_scorecard, experiment.random_placement, experiment.optimized_placement,
    experiment.two_sample_ttest, experiment.experiment_report,
]
PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_traffic_scan_is_pruned_and_filtered(spark, sf001):
    df = reports.traffic_by_region(spark, sf001).where("region = 'nx-east-1'")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<service_id:bigint,region:string,requests:bigint>" in plan.replace("\n", " ") or \
        "struct<service_id:bigint,region:string,requests:bigint>" in plan


def executed_scans(df, column: str) -> int:
    """Scans that read ``column`` in the plan as it ran, without the plans that adaptive execution began with."""
    scans, skipped = 0, None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :"))
        if skipped is None or depth <= skipped:
            skipped = depth if "== Initial Plan ==" in line else None
            scans += "FileScan" in line and f"{column}#" in line
    return scans


@pytest.mark.parametrize("job", [reports.fleet_summary, reports.top_traffic_services, experiment.optimized_placement], ids=lambda j: j.__name__)
def test_traffic_is_read_once(spark, sf001, job):
    df = job(spark, sf001)
    df.collect()
    assert executed_scans(df, "requests") == 1


def test_sql_over_named_tables(spark, sf001):
    rows = sql_query(spark, sf001, "SELECT region, count(*) AS n FROM t_traffic_patterns GROUP BY region",
                     prefix="t_").collect()
    assert all(r.region == r.region.strip().lower() for r in rows)
    assert sum(r.n for r in rows) == spark.read.parquet(f"{sf001}/traffic_patterns.parquet").count()


def test_command_line_finds_only_jobs():
    from placewise.__main__ import find_job

    assert find_job("strategy_scorecard") is experiment.strategy_scorecard
    with pytest.raises(SystemExit):
        find_job("scorecard_sql")
    with pytest.raises(SystemExit):
        find_job("no_such_job")
