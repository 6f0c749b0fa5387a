"""Daily traffic loads: the report, the lasting table, and going on after a stop."""

import datetime

import pyarrow.parquet as pq
import pytest

from placewise.plans import loads
from placewise.plans.features import DEDUPE_TRAFFIC_SQL
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_loads_stop_and_go_on(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    days = [r[0] for r in con.execute("SELECT DISTINCT CAST(received_at AS DATE) FROM traffic_patterns ORDER BY 1").fetchall()]
    middle = days[len(days) // 2]
    first = loads.incremental_traffic_load(spark, data_dir, until=middle)
    assert_same_rows(first, con, f"SELECT * FROM ({loads.INCREMENTAL_TRAFFIC_LOAD_SQL}) WHERE load_day <= DATE '{middle}'")
    for _ in range(2):  # the second load finds nothing new
        assert_same_rows(loads.incremental_traffic_load(spark, data_dir), con, loads.INCREMENTAL_TRAFFIC_LOAD_SQL)
    assert_same_rows(loads.accumulated_traffic(spark, data_dir), con, DEDUPE_TRAFFIC_SQL)


def test_repeats_of_earlier_loads_are_not_added(spark, tmp_path):
    at = datetime.datetime
    # Made-up measurements: the second arrives again a day later, in other case and without an hour both times.
    rows = [(1, "a", 3, 10, at(2025, 1, 1, 3), at(2025, 1, 1, 4)), (1, "b", None, 7, at(2025, 1, 1, 5), at(2025, 1, 1, 6)),
            (1, " B", None, 7, at(2025, 1, 1, 5), at(2025, 1, 2, 6)), (1, "b", None, 8, at(2025, 1, 1, 5), at(2025, 1, 2, 7))]
    schema = "service_id long, region string, hour long, requests long, timestamp timestamp_ntz, received_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/traffic_patterns.parquet")
    loads.incremental_traffic_load(spark, str(tmp_path), until=datetime.date(2025, 1, 1))
    got = sorted(tuple(r)[1:] for r in loads.incremental_traffic_load(spark, str(tmp_path)).collect())
    assert got == [(2, 1, 1, 3), (2, 2, 0, 2)]
    assert loads.accumulated_traffic(spark, str(tmp_path)).count() == 3


def test_rows_that_arrive_after_a_load_of_their_day_are_not_lost(spark, odd, tmp_path):
    rows = pq.read_table(f"{odd}/traffic_patterns.parquet").sort_by("received_at")
    cut = rows.num_rows // 3  # in the middle of a day
    pq.write_table(rows.slice(0, cut), tmp_path / "traffic_patterns.parquet")
    loads.incremental_traffic_load(spark, str(tmp_path)).collect()
    pq.write_table(rows.slice(cut), tmp_path / "traffic_patterns-0002.parquet")
    assert_same_rows(loads.incremental_traffic_load(spark, str(tmp_path)), duck(odd), loads.INCREMENTAL_TRAFFIC_LOAD_SQL)
    assert_same_rows(loads.accumulated_traffic(spark, str(tmp_path)), duck(odd), DEDUPE_TRAFFIC_SQL)
