"""Plan scoring jobs against their DuckDB statements, hand-computed cases and redrawn fleets."""

import numpy as np
import pytest

from placewise.operators import experiment
from placewise.plans import experiment as jobs
from tests.conftest import assert_same_rows, duck

CASES = [
    ("lowest_latency_placement", jobs.LOWEST_LATENCY_PLACEMENT_SQL),
    ("placement_cost", jobs.PLACEMENT_COST_SQL),
    ("strategy_scorecard", jobs.STRATEGY_SCORECARD_SQL),
    ("current_traffic_scorecard", jobs.CURRENT_TRAFFIC_SCORECARD_SQL),
    ("strategy_uplift", jobs.STRATEGY_UPLIFT_SQL),
    ("strategy_comparison", jobs.STRATEGY_COMPARISON_SQL),
    ("plan_validation", jobs.PLAN_VALIDATION_SQL),
    ("rerouted_scorecard", jobs.REROUTED_SCORECARD_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_experiment_job_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(df, duck(data_dir), sql, rel=1e-7)


def test_rerouted_requests_go_to_the_nearest_placed_region(spark):
    pairs = spark.createDataFrame([("p", 1, "a"), ("p", 1, "b"), ("q", 1, "d")], "strategy string, service_id long, region string")
    profile = spark.createDataFrame([(1, "a", 10.0), (1, "c", 4.0), (2, "a", 1.0), (2, "b", None)], "service_id long, region string, avg_requests double")
    matrix = spark.createDataFrame([("c", "a", 7.0), ("c", "b", 5.0), ("a", "a", 1.0)], "region1 string, region2 string, avg_latency double")
    rates = spark.createDataFrame([("a", 2.0)], "region string, cost_per_request double")
    got = {tuple(r) for r in experiment.rerouted_scorecard(pairs, profile, matrix, rates).collect()}
    assert got == {("p", 15.0, 10.0, 4.0, 1.0, 30.0 / 15.0, 20.0), ("q", 15.0, 0.0, 0.0, 15.0, 0.0, 0.0)}


def test_interval_limits_are_the_percentiles_of_redrawn_fleets(spark):
    rng = np.random.default_rng(3)
    n = 40  # a small invented fleet in two plans
    sums = {plan: rng.gamma(1.5, 100, (n, 3)) * [1, level, 2] for plan, level in (("control", 50), ("treatment", 40))}
    rows = [(plan, i, 2, *map(float, s[i]), i % 3 == 0) for plan, s in sums.items() for i in range(n)]
    scores = spark.createDataFrame(rows, "strategy string, service_id long, pairs long, sw double, swl double, swp double, critical boolean")
    got = {r.metric: r for r in experiment.uplift_interval(scores).collect()}
    times = rng.poisson(1, (100_000, n))

    def reductions(times):
        c, t = (times @ sums[p] for p in ("control", "treatment"))
        cc, ct = (times[:, ::3] @ sums[p][::3] for p in ("control", "treatment"))
        latency = [x[:, 1] / (x[:, 0] + 1) for x in (c, t, cc, ct)]
        return {"latency_reduction_pct": 100 * (latency[0] - latency[1]) / latency[0], "cost_reduction_pct": 100 * (c[:, 2] - t[:, 2]) / c[:, 2],
                "critical_latency_reduction_pct": 100 * (latency[2] - latency[3]) / (latency[2] + 1)}

    exact, redrawn = reductions(np.ones((1, n), int)), reductions(times)
    for metric, values in redrawn.items():
        assert got[metric].estimate == pytest.approx(exact[metric][0])
        assert 0.01 < np.mean(values < got[metric].lower) < 0.045 and 0.955 < np.mean(values < got[metric].upper) < 0.99


def test_a_missing_plan_has_no_interval(spark):
    scores = spark.createDataFrame([("control", 1, 1, 1.0, 1.0, 1.0, True)], "strategy string, service_id long, pairs long, sw double, swl double, swp double, critical boolean")
    assert {tuple(r)[1:] for r in experiment.uplift_interval(scores).collect()} == {(None, None, None)}
