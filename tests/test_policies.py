"""Laws of the placement policies and of the seeded draws."""

from pyspark.sql import functions as F

from placewise.operators import policies
from placewise.plans import experiment
from placewise.plans.inputs import Inputs


def test_random_placement_laws(spark, sf001):
    inp = Inputs(spark, sf001)
    plan = policies.random_placement(inp.services, inp.candidates, seed=42)
    rows = plan.collect()
    pairs = {(r.service_id, r.region) for r in rows}
    assert len(pairs) == len(rows), "no pair twice"
    per_service = plan.groupBy("service_id").count()
    sizes = {r["count"] for r in per_service.collect()}
    assert sizes <= {2, 3, 4}
    assert per_service.count() == inp.services.count(), "every catalogued service is placed"
    cands = {r.region for r in inp.candidates.collect()}
    assert {r.region for r in rows} <= cands
    by_size = {r["count"]: r["n"] for r in per_service.groupBy("count").agg(F.count("*").alias("n")).collect()}
    n = sum(by_size.values())
    assert all(abs(v / n - 1 / 3) < 0.15 for v in by_size.values())


def test_random_placement_ignores_partitioning_and_follows_seed(spark, sf001):
    inp = Inputs(spark, sf001)
    a = policies.random_placement(inp.services, inp.candidates, seed=42)
    b = policies.random_placement(inp.services.repartition(13).orderBy(F.rand(7)), inp.candidates, seed=42)
    c = policies.random_placement(inp.services, inp.candidates, seed=43)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(c).count() > 0


def test_traffic_placement_matches_brute_force(spark, sf001):
    inp = Inputs(spark, sf001)
    plan = experiment.traffic_placement(spark, sf001).toPandas()
    services = inp.services.toPandas()
    profile = inp.profile.toPandas()
    others = set(services.loc[services.latency_critical.ne(True), "service_id"])
    assert set(plan.service_id) == others
    expected = set()
    for sid, g in profile[profile.service_id.isin(others)].groupby("service_id"):
        g = g.assign(na=g.avg_requests.isna()).sort_values(["na", "avg_requests", "region"],
                                                             ascending=[True, False, True])
        expected |= {(sid, r) for r in g.region.head(3)}
    got = plan[plan.source == "traffic"]
    assert set(zip(got.service_id, got.region)) == expected
    rnd = plan[plan.source == "random"]
    assert (rnd.groupby("service_id").region.nunique() == 3).all()
    assert not set(rnd.service_id) & set(profile.service_id)


def test_optimized_placement_splits_catalogue(spark, sf001):
    inp = Inputs(spark, sf001)
    plan = experiment.optimized_placement(spark, sf001)
    assert plan.select("service_id").distinct().count() == inp.services.count()
    assert plan.groupBy("service_id", "region").count().where("count > 1").count() == 0
    assert {r.strategy for r in plan.select("strategy").distinct().collect()} == {"treatment"}


def test_periodic_assignment_laws(spark, sf001):
    inp = Inputs(spark, sf001)
    plan = experiment.periodic_assignment(spark, sf001)
    per = plan.groupBy("service_id", "day").count().join(inp.services.select("service_id", "latency_critical"),
                                                          "service_id").collect()
    assert len(per) == inp.services.count() * 7
    for r in per:
        allowed = {1, 2} if r.latency_critical else {2, 3, 4}
        assert r["count"] in allowed
    assert plan.groupBy("service_id", "day", "region").count().where("count > 1").count() == 0


def test_drawn_rows_are_not_shuffled_on_the_region_number(spark):
    services = spark.range(1000).withColumnRenamed("id", "service_id")
    candidates = spark.createDataFrame([(f"r{i}",) for i in range(9)], "region string")
    plan = policies.random_placement(services, candidates)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_idx" not in plan and "BroadcastHashJoin" in plan
