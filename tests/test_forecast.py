"""Traffic forecasts: exact on traffic that follows the model, accurate on held-back weeks, the same however stored."""

import datetime

import pytest

from placewise.plans import forecasting
from placewise.plans.features import DEDUPE_TRAFFIC_SQL
from tests.conftest import duck

SCHEMA = "service_id long, region string, hour long, requests long, timestamp timestamp_ntz, received_at timestamp_ntz"


def test_traffic_that_follows_the_shape_of_the_week_is_forecast_exactly(spark, tmp_path):
    # Made-up traffic: 10 or 30 requests by night, twice that by day, half of it on weekends.
    def requests(level, at):
        return level * (2 if 8 <= at.hour < 20 else 1) * (1 if at.weekday() >= 5 else 2)

    first = datetime.datetime(2025, 3, 3)
    hours = [first + datetime.timedelta(hours=h) for h in range(21 * 24)]
    rows = [(s, "a", at.hour, requests(level, at), at, at) for s, level in ((1, 10), (2, 30)) for at in hours]
    rows += [(3, " B", None, None, hours[5], hours[5]), (4, "b", None, 0, hours[6], hours[6])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/traffic_patterns.parquet")
    got = {(r.service_id, r.region, r.timestamp): r.predicted_requests for r in forecasting.forecast_traffic(spark, str(tmp_path)).collect()}
    week = [hours[-1] + datetime.timedelta(hours=h) for h in range(1, 169)]
    want = {(s, "a", at): requests(level, at) for s, level in ((1, 10), (2, 30)) for at in week} | {(4, "b", at): 0 for at in week}
    assert got == pytest.approx(want, rel=1e-3)


def test_forecasts_of_the_last_week_beat_the_mean_of_each_pair(spark, sf001):
    folder = forecasting.fit_traffic_model(spark, sf001)
    found = spark.read.parquet(f"{folder}/evaluation").first()
    assert found.measurements > 5000 and found.forecast_error <= 0.5 * found.mean_error
    last_week, = duck(sf001).execute(f"""
        WITH m AS (SELECT * FROM ({DEDUPE_TRAFFIC_SQL}) WHERE requests IS NOT NULL),
        c AS (SELECT date_trunc('hour', max("timestamp")) - INTERVAL 167 HOUR AS cut FROM traffic_patterns),
        p AS (SELECT service_id, region, avg(requests) AS mean FROM m, c WHERE "timestamp" < cut GROUP BY 1, 2)
        SELECT avg(abs(requests - mean)) FROM m JOIN p USING (service_id, region), c WHERE "timestamp" >= cut""").fetchone()
    assert found.mean_error == pytest.approx(last_week)


def test_forecasts_do_not_depend_on_storage_and_outlive_the_run(spark, odd, tmp_path):
    rows = spark.read.parquet(f"{odd}/traffic_patterns.parquet")
    rows.repartition(7, "requests").sortWithinPartitions("hour").write.parquet(f"{tmp_path}/traffic_patterns.parquet")
    assert forecasting.saved_forecast(spark, str(tmp_path)) is None
    one, two = (sorted(map(tuple, forecasting.forecast_traffic(spark, d).collect())) for d in (odd, str(tmp_path)))
    assert one == two and len(one) % 168 == 0 and all(r[3] >= 0 for r in one)
    assert sorted(map(tuple, forecasting.saved_forecast(spark, str(tmp_path)).collect())) == two


def test_no_traffic_gives_no_forecast(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/traffic_patterns.parquet")
    assert forecasting.forecast_traffic(spark, str(tmp_path)).collect() == []
