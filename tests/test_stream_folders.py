"""Streams read every row of a table stored as a folder of many files in no order."""

import pytest
from pyspark.sql import functions as F

from placewise.plans import streams
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("job, table, sql", [
    (streams.stream_traffic_by_region, "traffic_patterns", streams.STREAM_TRAFFIC_BY_REGION_SQL),
    (streams.stream_hourly_region_requests, "traffic_patterns", streams.STREAM_HOURLY_REGION_REQUESTS_SQL),
    (streams.stream_latency_alerts, "regional_latency", streams.STREAM_LATENCY_ALERTS_SQL),
])
def test_folder_of_shuffled_files(spark, odd, tmp_path, job, table, sql):
    rows = spark.read.parquet(f"{odd}/{table}.parquet")
    rows.repartition(70, F.rand(3)).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert_same_rows(job(spark, str(tmp_path)), duck(odd), sql)
