"""Planning jobs against their DuckDB statements and hand-computed cases."""

import itertools
import random

import pytest

from placewise.operators import planning, routes
from placewise.plans import planning as jobs
from tests.conftest import assert_same_rows, duck

NAMES = ["placement_churn", "migration_plan", "traffic_anomalies", "region_outage_impact", "failover_coverage", "region_capacity_forecast",
         "cost_saving_moves", "locally_served_traffic"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duck(sf001), getattr(jobs, f"{name.upper()}_SQL"), rel=1e-7)


def test_churn_counts_changed_sets(spark):
    rows = spark.createDataFrame(
        [(1, "a", 1), (1, "b", 1), (1, "b", 3), (1, "b", 3), (1, "b", 4), (1, "a", 9), (2, "a", 5)], "service_id long, region string, day int")
    got = {r.service_id: (r.reported_days, r.changed_days) for r in planning.placement_churn(rows).collect()}
    assert got == {1: (4, 2), 2: (1, 0)}


def test_migration_starts_from_the_latest_day(spark):
    placement = spark.createDataFrame(
        [(1, "a", 1, 9), (1, "b", 2, None), (1, "b", 2, 3), (1, "c", 2, 4), (3, "a", 1, 1)], "service_id long, region string, day int, instances long")
    pairs = spark.createDataFrame([("treatment", 1, "a"), ("treatment", 1, "b"), ("treatment", 2, "c"), ("control", 3, "b")],
                                  "strategy string, service_id long, region string")
    got = {tuple(r) for r in planning.migration_plan(placement, pairs).collect()}
    assert got == {(1, "a", "add", None), (1, "b", "keep", 3), (1, "c", "remove", 4), (2, "c", "add", None)}


def test_failover_is_shown_beyond_the_bound(spark):
    pairs = spark.createDataFrame([("p", 1, "a"), ("p", 1, "b"), ("p", 2, "b")], "strategy string, service_id long, region string")
    services = spark.createDataFrame([(1, True), (2, True), (3, True), (4, None)], "service_id long, latency_critical boolean")
    outbound = spark.createDataFrame([("a", 50.0)], "region string, avg_outbound_latency double")
    matrix = spark.createDataFrame([("a", "b", 120.0)], "region1 string, region2 string, avg_latency double")
    got = {tuple(r) for r in planning.failover_coverage(pairs, services, outbound, matrix).collect()}
    assert got == {("p", 1, "a", "b", 120.0, False), ("p", 2, "b", None, None, False), ("p", 3, None, None, None, False)}


def test_the_best_move_avoids_regions_in_the_plan(spark):
    pairs = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (3, "c")], "service_id long, region string")
    profile = spark.createDataFrame([(1, "a", 10.0), (1, "b", 2.0), (2, "a", 5.0), (3, "c", 9.0)], "service_id long, region string, avg_requests double")
    matrix = spark.createDataFrame([("a", "b", 9.0), ("a", "c", 50.0), ("b", "c", 5.0), ("a", "d", 500.0)], "region1 string, region2 string, avg_latency double")
    rates = spark.createDataFrame([("a", 4.0), ("b", 1.0), ("c", 3.0), ("d", 0.0)], "region string, cost_per_request double")
    got = {tuple(r) for r in planning.cost_saving_moves(pairs, profile, matrix, rates).collect()}
    # Service 1 holds b already and c is dearer than b; d is too far; service 3 has no link.
    assert got == {(1, "a", "c", 50.0, 10.0, 10.0), (2, "a", "b", 9.0, 5.0, 15.0)}


@pytest.mark.parametrize("seed", range(3))
def test_routes_match_every_pair_relaxed_in_turn(spark, seed):
    rng = random.Random(seed)
    names = "abcdefghij"
    links = {(a, b): rng.randint(1, 30) / 10 for a in names for b in names if a != b and rng.random() < 0.2}
    links |= {(a, b): 0.1 for a, b in zip(names[:6], names[1:6])}  # a chain that is faster than most links
    rows = [(a, b, v) for (a, b), v in links.items()] + [("a", "a", 0.5), ("j", "a", None), ("i", "a", float("inf")), ("h", "a", -1.0)]
    best = {pair: (v, 1) for pair, v in links.items()}
    for mid, a, b in itertools.product(names, names, names):
        if a != b and (a, mid) in best and (mid, b) in best:
            via = (round(best[a, mid][0] + best[mid, b][0], 9), best[a, mid][1] + best[mid, b][1])
            best[a, b] = min(best.get((a, b), via), via)
    got = routes.fastest_routes(spark.createDataFrame(rows, "region1 string, region2 string, avg_latency double")).collect()
    assert {(r.region1, r.region2): (round(r.latency_ms, 9), r.links) for r in got} == best
    assert all(r.direct_latency_ms == links.get((r.region1, r.region2)) and r.estimated == (r.direct_latency_ms is None) for r in got)


def test_services_run_where_they_last_reported(spark):
    # Invented traffic and reports of one service, and one that never reported.
    traffic = spark.createDataFrame([(1, "a", d, 10) for d in (1, 3, 5, 7)] + [(2, "a", 5, 1), (1, "b", 7, None)], "service_id long, region string, d int, requests long")
    traffic = traffic.selectExpr("service_id", "region", "requests", "make_timestamp_ntz(2025, 1, d, 9, 0, 0) AS timestamp")
    reports = spark.createDataFrame([(1, "a", 3), (1, "b", 3), (1, "b", 6)], "service_id long, region string, d int").selectExpr("service_id", "region", "make_date(2025, 1, d) AS day")
    got = {(r.region, r.day.day): tuple(r)[2:] for r in planning.locally_served_traffic(traffic, reports).collect()}
    assert got == {("a", 1): (10, 0, 0, 10, 0.0), ("a", 3): (10, 10, 0, 0, 1.0), ("a", 5): (11, 10, 0, 1, 10 / 11), ("a", 7): (10, 0, 10, 0, 0.0),
                   ("b", 7): (0, 0, 0, 0, None)}
