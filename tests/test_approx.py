"""Approximate aggregates against exact answers computed from the same rows."""

import numpy as np
import pytest

from placewise.plans import reports


def _rank_ok(sorted_vals: np.ndarray, v, q: float) -> bool:
    """True when v occurs and one of its ranks (1-based) is within 0.01 n of q n.

    With fewer than 50 values no rank may lie that close; the nearest rank
    (at most half a rank away) is then the best possible answer.
    """
    n = len(sorted_vals)
    lo = np.searchsorted(sorted_vals, v, side="left")
    hi = np.searchsorted(sorted_vals, v, side="right")
    if hi == lo:
        return False
    target, slack = q * n, max(0.01 * n, 0.5)
    return lo + 1 <= target + slack and hi >= target - slack


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_services_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.region: r.approx_services for r in reports.approx_distinct_services_by_region(spark, data_dir).collect()}
    t = spark.read.parquet(f"{data_dir}/traffic_patterns.parquet").toPandas()
    exact = t.assign(region=t.region.str.strip().str.lower()).groupby("region").service_id.nunique()
    assert set(got) == set(exact.index)
    for region, n in exact.items():
        assert abs(got[region] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_request_percentiles_ranks(spark, request, which):
    data_dir = request.getfixturevalue(which)
    t = spark.read.parquet(f"{data_dir}/traffic_patterns.parquet").toPandas()
    t = t.assign(region=t.region.str.strip().str.lower()).dropna(subset=["requests"])
    groups = {k: np.sort(g.requests.to_numpy()) for k, g in t.groupby("region")}
    for r in reports.approx_request_percentiles(spark, data_dir).collect():
        vals = groups[r.region]
        assert r.num_values == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (r.region, q, v)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_latency_percentiles_ranks(spark, request, which):
    data_dir = request.getfixturevalue(which)
    t = spark.read.parquet(f"{data_dir}/regional_latency.parquet").toPandas()
    t = t.assign(region1=t.region1.str.strip().str.lower(), region2=t.region2.str.strip().str.lower())
    t = t[t.latency_ms.notna()]
    groups = {k: np.sort(g.latency_ms.to_numpy()) for k, g in t.groupby(["region1", "region2"])}
    got = reports.approx_latency_percentiles(spark, data_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.region1, r.region2)]
        assert r.num_values == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (r.region1, r.region2, q, v)


def test_service_median_ranks(spark, odd):
    t = spark.read.parquet(f"{odd}/traffic_patterns.parquet").toPandas().dropna(subset=["requests"])
    groups = {k: np.sort(g.requests.to_numpy()) for k, g in t.groupby("service_id")}
    got = reports.approx_service_request_median(spark, odd).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[r.service_id]
        n = len(vals)
        lo = np.searchsorted(vals, r.median_requests, side="left")
        hi = np.searchsorted(vals, r.median_requests, side="right")
        slack = max(1.0, 0.01 * n)
        assert hi > lo and lo + 1 <= 0.5 * n + slack and hi >= 0.5 * n - slack
