"""Placement under region capacity: its laws, and how close it comes to the best plan."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from placewise.operators import capacity
from placewise.plans import experiment
from placewise.plans.inputs import Inputs


def check(services, plan, regions):
    """Each service has its number of distinct regions and no region is over its room; returns the loads."""
    size = {s.service_id: min(regions, 2 if s.latency_critical else 3) for s in services}
    memory = {s.service_id: max(0, s.memory_mb or 0) for s in services}
    held, loads = {s: set() for s in size}, {}
    for r in plan:
        held[r.service_id].add(r.region)
        loads[r.region] = loads.get(r.region, 0) + memory[r.service_id]
    assert len(plan) == sum(size.values()) and {s: len(h) for s, h in held.items()} == size
    assert max(loads.values()) <= sum(size[s] * memory[s] for s in size) / regions + max(memory.values())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_no_region_is_overfilled_and_little_is_lost(spark, request, which):
    inp = Inputs(spark, request.getfixturevalue(which))
    plan = experiment.capacity_placement(spark, inp.data_dir).persist()
    check(inp.services.collect(), plan.collect(), inp.candidates.count())
    served = plan.join(inp.profile, ["service_id", "region"]).agg(F.sum("avg_requests")).first()[0]
    # What the services would serve if every region had room for all.
    ranked = inp.profile.join(inp.services, "service_id").selectExpr(
        "avg_requests", "if(latency_critical, 2, 3) AS size", "row_number() OVER (PARTITION BY service_id ORDER BY avg_requests DESC NULLS LAST) AS place")
    assert served >= 0.95 * ranked.where("place <= coalesce(size, 3)").agg(F.sum("avg_requests")).first()[0]


@pytest.mark.parametrize("seed", range(4))
def test_close_to_the_best_plan_of_a_small_fleet(spark, seed):
    rng = random.Random(seed)
    regions = "abcd"
    fleet = [(i, rng.choice([256, 1024, 1024, 2048]), rng.random() < 0.3) for i in range(9)] + [(50, None, None), (51, 0, True)]
    # Invented traffic, most of it in two regions that cannot take all services.
    traffic = {(i, r): rng.random() * (100 if r in "ab" else 5) for i, _, _ in fleet for r in regions if rng.random() < 0.8}
    services = spark.createDataFrame(fleet, "service_id long, memory_mb long, latency_critical boolean")
    profile = spark.createDataFrame([(i, r, v) for (i, r), v in traffic.items()], "service_id long, region string, avg_requests double")
    plan = capacity.capacity_placement(services, profile, spark.createDataFrame([(r,) for r in regions], "region string")).collect()
    check(services.collect(), plan, len(regions))

    size = {i: 2 if critical else 3 for i, _, critical in fleet}
    room = sum(size[i] * (m or 0) for i, m, _ in fleet) / len(regions) + 2048
    best = {(0,) * len(regions): 0.0}  # loads -> most requests served so far
    for i, m, _ in fleet:
        grown = {}
        for loads, served in best.items():
            for chosen in itertools.combinations(range(len(regions)), size[i]):
                after = tuple(load + (m or 0) * (r in chosen) for r, load in enumerate(loads))
                if max(after) <= room:
                    grown[after] = max(grown.get(after, 0.0), served + sum(traffic.get((i, regions[r]), 0.0) for r in chosen))
        best = grown
    assert sum(traffic.get((r.service_id, r.region), 0.0) for r in plan) >= 0.95 * max(best.values())


def test_fleets_without_traffic_or_regions(spark):
    services = spark.createDataFrame([(i, 512, False) for i in range(30)], "service_id long, memory_mb long, latency_critical boolean")
    nothing = spark.createDataFrame([], "service_id long, region string, avg_requests double")
    for regions in (["a"], ["a", "b", "c"], list("abcdefg")):
        check(services.collect(), capacity.capacity_placement(services, nothing, spark.createDataFrame([(r,) for r in regions], "region string")).collect(), len(regions))
    assert capacity.capacity_placement(services, nothing, spark.createDataFrame([], "region string")).collect() == []
    assert capacity.capacity_placement(services.limit(0), nothing, spark.createDataFrame([("a",)], "region string")).collect() == []
