"""Streaming jobs: final results equal their batch statements, and reruns resume."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from placewise.plans import streams
from tests.conftest import assert_same_rows, duck

CASES = [
    ("stream_traffic_by_region", streams.STREAM_TRAFFIC_BY_REGION_SQL),
    ("stream_hourly_region_requests", streams.STREAM_HOURLY_REGION_REQUESTS_SQL),
    ("stream_latency_alerts", streams.STREAM_LATENCY_ALERTS_SQL),
    ("latest_placement_state", streams.LATEST_PLACEMENT_STATE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_matches_batch_and_resumes(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    job = getattr(streams, name)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql, rel=1e-7)
    # A second run resumes from the checkpoint: nothing is counted twice.
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql, rel=1e-7)


def test_placement_merge_is_order_independent(spark):
    from placewise.streaming.placement import current_state, day_summaries

    # Invented placement rows for two keys over three days.
    rows = [
        (1, "a", "2025-01-02", 3, 10.0, 0.1), (1, "a", "2025-01-02", 5, None, 0.3),
        (1, "a", "2025-01-01", 9, 99.0, 0.9), (2, "b", "2025-01-03", None, 4.0, None),
    ]
    df = spark.createDataFrame(rows, "service_id long, region string, d string, instances long, "
                                     "avg_latency_ms double, error_rate double").selectExpr(
        "service_id", "region", "to_date(d) AS day", "instances", "avg_latency_ms", "error_rate")

    def batch(rows, number):
        return day_summaries(rows).withColumn("batch_id", F.lit(number))

    whole = current_state(batch(df, 0))
    first, second = df.where("instances IS NULL OR instances <> 5"), df.where("instances = 5")
    # The second batch is written twice, as after a restart.
    stepwise = current_state(batch(second, 0).union(batch(first, 1)).union(batch(first, 1)))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, stepwise.collect()))
    got = {r.service_id: r for r in whole.collect()}
    assert str(got[1].last_day) == "2025-01-02" and got[1].instances == 5 and got[1].reports == 2
    assert got[1].lat_sum == 10.0 and got[1].lat_n == 1


@pytest.mark.parametrize("name,table,sql", [
    ("stream_traffic_by_region", "traffic_patterns", streams.STREAM_TRAFFIC_BY_REGION_SQL),
    ("stream_hourly_region_requests", "traffic_patterns", streams.STREAM_HOURLY_REGION_REQUESTS_SQL),
    ("latest_placement_state", "service_placement", streams.LATEST_PLACEMENT_STATE_SQL),
])
def test_stream_resumes_when_new_files_arrive(spark, odd, tmp_path, name, table, sql):
    import shutil

    rows = pq.read_table(f"{odd}/{table}.parquet")
    if "received_at" in rows.column_names:
        rows = rows.sort_by("received_at")
    half = rows.num_rows // 2
    data_dir = tmp_path / "data"
    data_dir.mkdir()
    for other in ("services", "traffic_patterns", "regional_latency", "service_placement", "plan_assignments",
                  "region_rates"):
        if other != table:
            shutil.copy(f"{odd}/{other}.parquet", data_dir / f"{other}.parquet")
    # The table arrives in two files, in arrival order where it has one.
    pq.write_table(rows.slice(0, half), data_dir / f"{table}.parquet")
    job = getattr(streams, name)
    job(spark, str(data_dir)).collect()
    pq.write_table(rows.slice(half), data_dir / f"{table}-0002.parquet")
    assert_same_rows(job(spark, str(data_dir)), duck(odd), sql, rel=1e-7)


def test_side_tables_hold_the_set_aside_rows(spark, odd):
    import duckdb

    streams.stream_hourly_region_requests(spark, odd).collect()
    streams.latest_placement_state(spark, odd).collect()
    hourly = streams._folder(spark, "hourly_region_requests", odd)
    state = streams._folder(spark, "latest_placement_state", odd)
    late = spark.read.parquet(f"{hourly}/late_rows")
    quarantine = spark.read.parquet(f"{state}/quarantine")
    con = duckdb.connect()
    n_late = con.execute(f"""SELECT count(*) FROM read_parquet('{odd}/traffic_patterns.parquet')
                             WHERE received_at > "timestamp" + INTERVAL 6 HOUR""").fetchone()[0]
    assert late.count() == n_late
    assert late.where("received_at <= timestamp + INTERVAL 6 HOURS").count() == 0
    raw = spark.read.parquet(f"{odd}/service_placement.parquet").count()
    kept = duck(odd).execute(f"SELECT count(*) FROM ({streams.PARSE_PLACEMENT_SQL})").fetchone()[0]
    # The odd table arrives as one file, so one batch quarantines all rows without a valid day.
    first = quarantine.agg(F.min("batch_id")).first()[0]
    assert quarantine.where(F.col("batch_id") == first).count() == raw - kept
    assert quarantine.where("reason IS NULL").count() == 0


@pytest.mark.parametrize("job,name,table,output,sql", [
    (streams.stream_hourly_region_requests, "hourly_region_requests", "traffic_patterns", "closed_hours", streams.STREAM_HOURLY_REGION_REQUESTS_SQL),
    (streams.stream_latency_alerts, "latency_alerts", "regional_latency", "alerts", streams.STREAM_LATENCY_ALERTS_SQL),
], ids=["hours", "alerts"])
def test_closed_hours_and_alerts_are_written_once(spark, odd, tmp_path, job, name, table, output, sql):
    rows = pq.read_table(f"{odd}/{table}.parquet").sort_by("received_at" if table == "traffic_patterns" else "timestamp")
    half, counts = rows.num_rows // 2, []
    for file, part in ((table, rows.slice(0, half)), (f"{table}-0002", rows.slice(half)), (None, None)):
        if file:
            pq.write_table(part, tmp_path / f"{file}.parquet")
        job(spark, str(tmp_path)).collect()
        written = spark.read.parquet(f"{streams._folder(spark, name, str(tmp_path))}/{output}")
        counts.append(written.count())
    assert 0 < counts[0] < counts[1] == counts[2]
    # What was written once is final: each row is one of the whole table's results.
    final = duck(odd).execute(sql).fetchall()
    keys = len(written.columns) - 2
    assert {(*r[:keys], r.__getattr__(written.columns[-1])) for r in written.collect()} <= {(*r[:keys], r[-1]) for r in final}
    assert written.select(written.columns[:keys]).distinct().count() == counts[2]
