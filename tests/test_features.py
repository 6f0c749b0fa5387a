"""Quality and feature jobs against their DuckDB statements."""

import pytest

from placewise.plans import features
from tests.conftest import assert_same_rows, duck

CASES = [
    ("validate_traffic", features.VALIDATE_TRAFFIC_SQL),
    ("dedupe_traffic", features.DEDUPE_TRAFFIC_SQL),
    ("parse_placement", features.PARSE_PLACEMENT_SQL),
    ("clean_latency", features.CLEAN_LATENCY_SQL),
    ("traffic_profile", features.TRAFFIC_PROFILE_SQL),
    ("pair_latency_profile", features.PAIR_LATENCY_PROFILE_SQL),
    ("outbound_latency", features.OUTBOUND_LATENCY_SQL),
    ("complete_pair_matrix", features.COMPLETE_PAIR_MATRIX_SQL),
    ("hourly_traffic_grid", features.HOURLY_TRAFFIC_GRID_SQL),
    ("project_demand", features.PROJECT_DEMAND_SQL),
    ("latency_training_set", features.LATENCY_TRAINING_SET_SQL),
    ("latency_features", features.LATENCY_FEATURES_SQL),
    ("multi_region_label", features.MULTI_REGION_LABEL_SQL),
    ("median_split_label", features.MEDIAN_SPLIT_LABEL_SQL),
    ("strategy_training_set", features.STRATEGY_TRAINING_SET_SQL),
    ("class_distribution", features.CLASS_DISTRIBUTION_SQL),
    ("balanced_class_weights", features.BALANCED_CLASS_WEIGHTS_SQL),
    ("standard_scale", features.STANDARD_SCALE_SQL),
    ("regression_metrics", features.REGRESSION_METRICS_SQL),
    ("classification_accuracy", features.CLASSIFICATION_ACCURACY_SQL),
    ("classification_report", features.CLASSIFICATION_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feature_job_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(features, name)(spark, data_dir)
    assert_same_rows(df, duck(data_dir), sql, rel=1e-7)


def test_quarantines_are_written_and_complete(spark, odd):
    from placewise.sources.storage import output_root

    raw = spark.read.parquet(f"{odd}/traffic_patterns.parquet")
    valid = features.validate_traffic(spark, odd).count()
    runs = sorted(spark.read.format("binaryFile").option("recursiveFileLookup", True)
                  .load(f"{output_root(spark)}/validate_traffic").select("path").collect())
    assert runs
    run = runs[-1].path.split("/validate_traffic/")[1].split("/")[0]
    base = f"{output_root(spark)}/validate_traffic/{run}"
    quarantined = spark.read.parquet(f"{base}/quarantine")
    counts = spark.read.parquet(f"{base}/counts").collect()[0]
    assert valid + quarantined.count() == raw.count()
    assert (counts.valid_rows, counts.invalid_rows) == (valid, quarantined.count())
    assert quarantined.where("reason IS NULL").count() == 0


def test_scaling_applies_without_refit(spark, sf001):
    from placewise.operators.features import LATENCY_FEATURES
    from placewise.operators.models import apply_scaling, standard_scale_stats

    rows = features.latency_features(spark, sf001)
    stats = standard_scale_stats(rows, LATENCY_FEATURES)
    scaled = apply_scaling(rows, stats)
    got = standard_scale_stats(scaled, LATENCY_FEATURES).collect()
    for r in got:
        assert abs(r.mean) < 1e-9 and (abs(r.std - 1) < 1e-9 or r.std == 0)
