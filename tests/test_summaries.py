"""Stored traffic summaries: equal to a full computation, and only new or grown days are read."""

import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from placewise.operators import summaries as ops
from placewise.plans import summaries as jobs
from placewise.sources.storage import finished_runs
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_figures_equal_a_full_computation(spark, request, which):
    data_dir = request.getfixturevalue(which)
    for _ in range(2):  # the second run answers from the summaries alone
        assert_same_rows(jobs.incremental_traffic_profile(spark, data_dir), duck(data_dir), jobs.INCREMENTAL_TRAFFIC_PROFILE_SQL, rel=1e-7)
        # With so few services the sketches are exact.
        assert_same_rows(jobs.rolling_region_activity(spark, data_dir), duck(data_dir), jobs.ROLLING_REGION_ACTIVITY_SQL, rel=1e-7)
    assert len(finished_runs(spark, "region_activity_days", data_dir)) == 1


def test_a_day_that_grows_is_summarized_again(spark, odd, tmp_path):
    rows = pq.read_table(f"{odd}/traffic_patterns.parquet").sort_by("received_at")
    cut = rows.num_rows // 2  # in the middle of a day
    pq.write_table(rows.slice(0, cut), tmp_path / "traffic_patterns.parquet")
    jobs.incremental_traffic_profile(spark, str(tmp_path)).collect()
    pq.write_table(rows.slice(cut), tmp_path / "traffic_patterns-0002.parquet")
    assert_same_rows(jobs.incremental_traffic_profile(spark, str(tmp_path)), duck(odd), jobs.INCREMENTAL_TRAFFIC_PROFILE_SQL, rel=1e-7)
    second = finished_runs(spark, "traffic_profile_days", str(tmp_path))[-1]
    first_again = spark.read.parquet(f"{second}/days").agg(F.min("day")).first()[0]
    assert first_again == rows["received_at"][cut].as_py().date()


def test_any_range_of_days(spark, sf001):
    got = jobs.region_activity_between(spark, sf001, datetime.date(2025, 3, 1), datetime.date(2025, 3, 10))
    assert_same_rows(got, duck(sf001), """
        SELECT lower(trim(region)) AS region, avg(requests) AS avg_requests, stddev_samp(requests) AS std_requests,
               max(requests) AS max_requests, count(DISTINCT service_id) AS active_services
        FROM traffic_patterns WHERE CAST("timestamp" AS DATE) BETWEEN '2025-03-01' AND '2025-03-10' GROUP BY 1""", rel=1e-7)


def test_many_services_are_estimated_within_two_percent(spark):
    days = spark.range(400_000).select(
        (F.col("id") % 150_000).alias("service_id"), F.lit("a").alias("region"), F.lit(1).alias("requests"), F.lit(1).alias("hour"),
        F.date_add(F.lit(datetime.date(2025, 1, 1)), (F.col("id") / 50_000).cast("int")).alias("day"))
    got = ops.rolling_activity(ops.summarize(days, ["region", "day"], services=True), days=5)
    counts = {r.day.day: r.active_services for r in got.collect()}
    for day, exact in enumerate([50_000, 100_000, 150_000, 150_000, 150_000], 1):
        assert abs(counts[day] - exact) <= 0.02 * exact
