"""Report jobs against their DuckDB statements, on the clean and the odd tables."""

import pytest

from placewise.plans import reports
from tests.conftest import assert_same_rows, duck

CASES = [
    ("service_overview", reports.SERVICE_OVERVIEW_SQL, True),
    ("top_services", reports.TOP_SERVICES_SQL, True),
    ("critical_services", reports.CRITICAL_SERVICES_SQL, False),
    ("memory_distribution", reports.MEMORY_DISTRIBUTION_SQL, False),
    ("criticality_distribution", reports.CRITICALITY_DISTRIBUTION_SQL, False),
    ("traffic_by_region", reports.TRAFFIC_BY_REGION_SQL, False),
    ("peak_hours", reports.PEAK_HOURS_SQL, True),
    ("latency_matrix", reports.LATENCY_MATRIX_SQL, False),
    ("high_latency_pairs", reports.HIGH_LATENCY_PAIRS_SQL, False),
    ("region_latency_stats", reports.REGION_LATENCY_STATS_SQL, False),
    ("placement_distribution", reports.PLACEMENT_DISTRIBUTION_SQL, False),
    ("fleet_summary", reports.FLEET_SUMMARY_SQL, False),
    ("daily_region_requests", reports.DAILY_REGION_REQUESTS_SQL, False),
    ("tag_daypart", reports.TAG_DAYPART_SQL, False),
    ("daypart_traffic_share", reports.DAYPART_TRAFFIC_SHARE_SQL, False),
    ("top_traffic_services", reports.TOP_TRAFFIC_SERVICES_SQL, True),
    ("traffic_cost_by_region", reports.TRAFFIC_COST_BY_REGION_SQL, False),
    ("unserved_services", reports.UNSERVED_SERVICES_SQL, False),
    ("orphan_service_ids", reports.ORPHAN_SERVICE_IDS_SQL, False),
    ("late_arrivals", reports.LATE_ARRIVALS_SQL, False),
    ("placement_health_by_region", reports.PLACEMENT_HEALTH_BY_REGION_SQL, False),
    ("table_row_counts", reports.TABLE_ROW_COUNTS_SQL, False),
    ("latency_pivot", reports.LATENCY_PIVOT_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, name, sql, ordered):
    data_dir = request.getfixturevalue(which)
    df = getattr(reports, name)(spark, data_dir)
    assert_same_rows(df, duck(data_dir), sql, rel=1e-9, ordered=ordered)
