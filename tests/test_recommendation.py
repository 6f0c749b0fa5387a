"""Recommended regions and the weekly watch over the latency model."""

import datetime
import math

from pyspark.sql import functions as F

from placewise.operators import recommendation
from placewise.plans import models as jobs
from placewise.plans.features import PARSE_PLACEMENT_SQL
from placewise.plans.inputs import Inputs
from tests.conftest import duck


def test_fastest_regions_break_ties_by_name(spark):
    rows = [(1, r, True, p) for r, p in [("c", 5.0), ("b", 5.0), ("a", 9.0)]] + [(2, r, False, 1.0) for r in "dcba"]
    predictions = spark.createDataFrame(rows, "service_id long, region string, latency_critical boolean, predicted_latency_ms double")
    got = sorted((r.service_id, r["rank"], r.region) for r in recommendation.fastest_regions(predictions).collect())
    assert got == [(1, 1, "b"), (1, 2, "c"), (2, 1, "a"), (2, 2, "b"), (2, 3, "c")]


def test_weekly_errors(spark):
    day = datetime.date
    rows = [(day(2025, 4, 7), 10.0, 12.0), (day(2025, 4, 13), 20.0, 18.0), (day(2025, 4, 14), 15.0, 16.0)]
    scored = spark.createDataFrame(rows, "day date, avg_latency_ms double, prediction double")
    got = {tuple(r) for r in recommendation.weekly_errors(scored, "day", 15.0).collect()}
    assert got == {(day(2025, 4, 7), 2, 2.0, 5.0, False), (day(2025, 4, 14), 1, 1.0, 0.0, True)}


def test_every_service_gets_fast_regions(spark, sf001):
    got = jobs.recommend_placement(spark, sf001).collect()
    inp = Inputs(spark, sf001)
    sizes = {r.service_id: 2 if r.latency_critical else 3 for r in inp.services.collect()}
    by_service = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        by_service.setdefault(r.service_id, []).append(r)
    assert {s: len(rows) for s, rows in by_service.items()} == sizes
    for rows in by_service.values():
        values = [r.predicted_latency_ms for r in rows]
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len({r.region for r in rows}) == len(rows)
        assert values == sorted(values) and all(map(math.isfinite, values))
    observed = {r.region: r.ms for r in inp.placement.groupBy("region").agg(F.avg("avg_latency_ms").alias("ms")).collect()}
    candidates = [observed[r.region] for r in inp.candidates.collect() if r.region in observed]
    best = [observed[rows[0].region] for rows in by_service.values() if rows[0].region in observed]
    assert sum(best) / len(best) < sum(candidates) / len(candidates)


def test_later_weeks_are_scored(spark, sf001):
    weeks = jobs.monitor_latency_model(spark, sf001).collect()
    want = duck(sf001).execute(f"""
        SELECT CAST(date_trunc('week', day) AS DATE), count(*) FROM ({PARSE_PLACEMENT_SQL})
        WHERE day >= DATE '2025-04-07' GROUP BY 1""").fetchall()
    assert {(w.week_start, w.n) for w in weeks} == set(want)
    assert all(w.needs_retraining == (w.rmse >= w.baseline_rmse) for w in weeks)
