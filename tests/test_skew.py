"""A hot service holding a third of all traffic rows.

The traffic rows here are invented for the test: one service sends a third of
all rows, including a dense hourly series, and other services are sparse.
"""

import datetime
import random

import pandas as pd
import pytest

from placewise.operators import approx, features, grids, reports
from placewise.schemas import TRAFFIC_PATTERNS

HOT = 7


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(5)
    t0 = datetime.datetime(2025, 2, 3)
    rows = []
    for i in range(3000):
        ts = t0 + datetime.timedelta(hours=i % 400)
        rows.append((HOT, "nx-east-1" if i % 3 else " NX-West-2", ts.hour, rnd.randint(0, 500), ts,
                     ts + datetime.timedelta(minutes=30)))
    for i in range(6000):
        ts = t0 + datetime.timedelta(hours=rnd.randint(0, 399))
        req = None if i % 97 == 0 else rnd.randint(0, 50)
        rows.append((100 + i % 300, rnd.choice(["nx-east-1", "ew-north-1", "ap-tidal-1"]), ts.hour, req, ts,
                     ts + datetime.timedelta(minutes=5)))
    df = spark.createDataFrame(rows, TRAFFIC_PATTERNS).repartition(12)
    return df, pd.DataFrame(rows, columns=TRAFFIC_PATTERNS.fieldNames())


def _norm(pdf):
    return pdf.assign(region=pdf.region.str.strip().str.lower())


def test_profile_under_skew(spark, skewed):
    df, pdf = skewed
    from placewise.operators.cleaning import normalize_traffic

    got = features.traffic_profile(normalize_traffic(df)).toPandas().set_index(["service_id", "region"]).sort_index()
    want = _norm(pdf).groupby(["service_id", "region"]).requests.agg(["mean", "std", "max"]).sort_index()
    assert len(got) == len(want)
    assert (got.avg_requests - want["mean"]).abs().max() < 1e-9
    assert ((got.std_requests - want["std"]).abs().fillna(0) < 1e-9).all()


def test_region_report_and_sketches_under_skew(spark, skewed):
    df, pdf = skewed
    from placewise.operators.cleaning import normalize_traffic

    norm = normalize_traffic(df)
    got = reports.traffic_by_region(norm).toPandas().set_index("region").sort_index()
    p = _norm(pdf)
    want = p.groupby("region").agg(total=("requests", "sum"), svc=("service_id", "nunique")).sort_index()
    assert list(got.index) == list(want.index)
    assert (got.total_requests == want.total).all() and (got.num_services == want.svc).all()
    med = approx.approx_service_request_median(norm).toPandas().set_index("service_id")
    assert med.loc[HOT, "num_values"] == 3000


def test_dense_grid_for_hot_pair(spark, skewed):
    df, pdf = skewed
    from placewise.operators.cleaning import normalize_traffic

    grid = grids.hourly_traffic_grid(normalize_traffic(df))
    hot = grid.where(f"service_id = {HOT} AND region = 'nx-east-1'").toPandas()
    assert len(hot) == 400 and hot.observed.all()
    p = _norm(pdf)
    want = p[(p.service_id == HOT) & (p.region == "nx-east-1")].groupby("timestamp").requests.sum()
    assert (hot.set_index("timestamp").requests.sort_index() == want.sort_index()).all()
    assert grid.count() == p.groupby(["service_id", "region"]).ngroups * 400


@pytest.mark.parametrize("build", [
    lambda t: reports.traffic_by_region(t), lambda t: features.traffic_profile(t),
    lambda t: reports.daily_region_requests(t), lambda t: approx.approx_service_request_median(t),
    lambda t: grids.hourly_traffic_grid(t),
])
def test_traffic_is_combined_before_every_shuffle(spark, sf001, build):
    from placewise.plans.inputs import Inputs

    plan = build(Inputs(spark, sf001).traffic)._jdf.queryExecution().executedPlan().toString()
    lines = [ln.strip() for ln in plan.splitlines()]
    scans = [i for i, ln in enumerate(lines) if "traffic_patterns" in ln and "Scan" in ln]
    for i in scans:
        above = lines[:i][::-1]
        first_exchange = next(j for j, ln in enumerate(above) if "Exchange" in ln)
        assert any("partial_" in ln for ln in above[:first_exchange]), lines
