"""Edge cases on small invented rows: boundaries, missing and non-finite values."""

import datetime
import math

from pyspark.sql import functions as F

from placewise.functions.timeparts import daypart
from placewise.operators import features, policies, reports


def test_high_latency_threshold_is_strict_on_the_unrounded_mean(spark):
    # Invented probes: one pair averages exactly 100, the other 100.004.
    rows = [("a", "b", 100.0), ("a", "b", 100.0), ("c", "d", 100.004), ("c", "d", float("nan")), ("c", "d", None)]
    latency = spark.createDataFrame(rows, "region1 string, region2 string, latency_ms double").withColumn(
        "latency_ms", F.nanvl("latency_ms", F.lit(None).cast("double")))
    got = [tuple(r) for r in reports.high_latency_pairs(latency).collect()]
    assert got == [("c", "d", 100.0)]


def test_dayparts_at_their_boundaries(spark):
    hours = [6, 7, 8, 9, 17, 18, 21, 22]
    df = spark.createDataFrame([(datetime.datetime(2025, 3, 1, h),) for h in hours], "ts timestamp_ntz")
    got = [r[0] for r in df.select(daypart("ts")).collect()]
    assert got == ["night", "shoulder", "shoulder", "peak", "peak", "shoulder", "shoulder", "night"]


def test_training_rows_fill_missing_and_drop_infinite(spark):
    # Invented placement rows: a NaN label, a missing label and an infinite latency.
    placement = spark.createDataFrame([
        (1, "a", "2025-03-01", 2, float("nan"), 0.01),
        (1, "a", "2025-03-02", None, None, None),
        (2, "b", "2025-03-01", 1, float("inf"), 0.02),
    ], "service_id long, region string, timestamp string, instances long, avg_latency_ms double, error_rate double")
    services = spark.createDataFrame([(1, 512, float("nan"), None, 3)],
                                     "service_id long, memory_mb long, cpu_cores double, latency_critical boolean, "
                                     "dependencies long")
    profile = spark.createDataFrame([], "service_id long, region string, avg_requests double, std_requests double, "
                                        "max_requests long, num_hours long, cv_requests double")
    outbound = spark.createDataFrame([("a", 40.0)], "region string, avg_outbound_latency double")
    ts = features.latency_training_set(placement, services, profile, outbound)
    rows = {(r.service_id, r.timestamp): r for r in ts.collect()}
    assert len(rows) == 3
    r = rows[(1, "2025-03-01")]
    assert r.avg_latency_ms == 0.0 and r.cpu_cores == 0.0 and r.latency_critical is False
    assert rows[(1, "2025-03-02")].instances == 0 and rows[(1, "2025-03-02")].avg_latency_ms == 0.0
    assert rows[(2, "2025-03-01")].memory_mb == 0 and rows[(2, "2025-03-01")].avg_outbound_latency == 0.0
    feats = features.latency_features(ts).collect()
    assert sorted(f.service_id for f in feats) == [1, 1]
    assert all(math.isfinite(x) for f in feats for x in f[2:])


def test_service_with_two_busy_regions_keeps_two(spark):
    services = spark.createDataFrame([(1, False), (2, None)], "service_id long, latency_critical boolean")
    profile = spark.createDataFrame([(1, "a", 5.0), (1, "b", 9.0)],
                                    "service_id long, region string, avg_requests double")
    candidates = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "region string")
    plan = policies.traffic_placement(services, profile, candidates, k=3, seed=42).collect()
    one = sorted(r.region for r in plan if r.service_id == 1)
    two = [r for r in plan if r.service_id == 2]
    assert one == ["a", "b"]
    assert len({r.region for r in two}) == 3 and {r.source for r in two} == {"random"}
