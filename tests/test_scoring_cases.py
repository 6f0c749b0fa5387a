"""Hand-computed scoring cases and published arithmetic.

The tables here are small invented fleets built for the test: two services,
four regions, a few probes and hourly counts, with values chosen so every
metric can be worked out by hand.
"""

import math

import pytest
from pyspark.sql import functions as F

from placewise.functions.stats import student_t_two_sided_p
from placewise.operators import experiment, features, policies

REGIONS = ["us-east-1", "us-west-2", "eu-west-1", "ap-southeast-1"]
PRICES = {"us-east-1": 0.05, "us-west-2": 0.06, "eu-west-1": 0.07, "ap-southeast-1": 0.08, "ap-northeast-1": 0.09}


@pytest.fixture(scope="module")
def tiny(spark):
    # Invented inputs: probes give outbound means 36, 31, 51 and 101.
    probes = [(r, r, 2.0) for r in REGIONS] + [
        ("us-east-1", "us-west-2", 70.0), ("us-west-2", "us-east-1", 60.0),
        ("eu-west-1", "us-east-1", 100.0), ("ap-southeast-1", "us-east-1", 200.0)]
    latency = spark.createDataFrame(probes, "region1 string, region2 string, latency_ms double")
    traffic = spark.createDataFrame([
        (1, "us-east-1", 100, 1), (1, "us-east-1", 300, 2), (1, "us-west-2", 50, 3),
        (2, "us-east-1", 400, 4), (2, "us-west-2", 200, 5), (2, "eu-west-1", 200, 6), (2, "ap-southeast-1", 200, 7),
    ], "service_id long, region string, requests long, hour long")
    services = spark.createDataFrame([(1, True), (2, False)], "service_id long, latency_critical boolean")
    rates = spark.createDataFrame(list(PRICES.items()), "region string, cost_per_request double")
    return services, traffic, latency, rates


def test_profile_values(tiny):
    _, traffic, _, _ = tiny
    prof = {(r.service_id, r.region): r for r in features.traffic_profile(traffic).collect()}
    r = prof[(1, "us-east-1")]
    assert r.avg_requests == 200 and math.isclose(r.std_requests, 141.421356, rel_tol=1e-7)
    assert math.isclose(r.cv_requests, 0.703589, rel_tol=1e-6)
    assert prof[(1, "us-west-2")].std_requests is None and prof[(1, "us-west-2")].cv_requests is None


def test_treatment_plan_and_scorecard(tiny):
    services, traffic, latency, rates = tiny
    prof = features.traffic_profile(traffic)
    outbound = features.outbound_latency(latency)
    cands = policies.candidate_regions(latency)
    plan = policies.optimized_placement(services, prof, outbound, cands)
    got = {(r.service_id, r.region) for r in plan.collect()}
    assert got == {(1, "us-west-2"), (1, "us-east-1"), (2, "us-east-1"), (2, "ap-southeast-1"), (2, "eu-west-1")}
    card = experiment.strategy_scorecard(plan, services, prof, outbound, rates).collect()[0]
    assert card.total_placement_pairs == 5 and card.total_requests == 1050
    assert math.isclose(card.avg_latency_ms, 53550 / 1051, rel_tol=1e-12)
    assert math.isclose(card.total_cost, 63.0, rel_tol=1e-12)
    assert card.redundancy_score == 2.5
    assert math.isclose(card.critical_services_latency_ms, 8750 / 251, rel_tol=1e-12)


def test_scorecard_edges(tiny, spark):
    services, traffic, latency, rates = tiny
    prof = features.traffic_profile(traffic)
    outbound = features.outbound_latency(latency)
    # A plan with no critical service, a region with no price or latency, and a silent service.
    plan = spark.createDataFrame([("p", 2, "us-east-1"), ("p", 2, "mars-1"), ("p", 9, "us-east-1")],
                                 "strategy string, service_id long, region string")
    card = experiment.strategy_scorecard(plan, services, prof, outbound, rates).collect()[0]
    assert card.critical_services_latency_ms == 0.0
    assert card.total_requests == 400
    assert math.isclose(card.avg_latency_ms, 400 * 36 / 401)
    assert math.isclose(card.total_cost, 20.0)


def test_two_sample_ttest_hand_case(spark):
    outbound = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", 4.0), ("e", 6.0)],
                                     "region string, avg_outbound_latency double")
    pairs = spark.createDataFrame(
        [("control", 1, r) for r in "abc"] + [("treatment", 1, r) for r in "bde"],
        "strategy string, service_id long, region string")
    r = experiment.two_sample_ttest(pairs, outbound).collect()[0]
    assert math.isclose(r.t_statistic, -1.549193, rel_tol=1e-6) and r.df == 4
    assert math.isclose(r.p_value, 0.196261, rel_tol=1e-5) and r.is_significant is False
    swapped = experiment.two_sample_ttest(pairs, outbound, control="treatment", treatment="control").collect()[0]
    assert math.isclose(swapped.t_statistic, -r.t_statistic) and math.isclose(swapped.p_value, r.p_value)


def test_published_p_value(spark):
    p = spark.range(1).select(student_t_two_sided_p(F.lit(6.493542664285135), F.lit(1998))).collect()[0][0]
    assert math.isclose(p, 1.0549336552475258e-10, rel_tol=1e-9)


def test_published_uplift(spark):
    card = spark.createDataFrame([
        ("control", 439, 114.30821763097148, 963234.2061527779, 113.80035557003376),
        ("treatment", 378, 108.68522063698082, 902063.7020092593, 104.26008331417714),
    ], "strategy string, total_placement_pairs long, avg_latency_ms double, total_cost double, "
       "critical_services_latency_ms double")
    r = experiment.strategy_uplift(card).collect()[0]
    assert math.isclose(r.latency_reduction_pct, 4.919153767355334, rel_tol=1e-9)
    assert math.isclose(r.cost_reduction_pct, 6.350532793871361, rel_tol=1e-9)
    assert math.isclose(r.critical_latency_reduction_pct, 8.310315946745126, rel_tol=1e-9)
    assert (r.control_pairs, r.treatment_pairs) == (439, 378)
    missing = experiment.strategy_uplift(card.where("strategy = 'control'")).collect()[0]
    assert missing.latency_reduction_pct is None


def test_ttest_zero_variance_is_null(spark):
    card = spark.createDataFrame([("control", 0.0), ("treatment", 0.0)], "strategy string, avg_latency_ms double")
    r = experiment.ttest_from_summary(card).collect()[0]
    assert r.t_statistic is None and r.p_value is None and r.df == 1998


def test_time_grid(spark):
    from placewise.operators.grids import time_grid

    keys = spark.createDataFrame([(1,), (2,)], "k long")
    grid = time_grid(keys, "2025-03-29 22:00:00", 4, 3600).orderBy("k", "timestamp").collect()
    assert len(grid) == 8
    assert [str(r.timestamp) for r in grid[:4]] == [
        "2025-03-29 22:00:00", "2025-03-29 23:00:00", "2025-03-30 00:00:00", "2025-03-30 01:00:00"]
