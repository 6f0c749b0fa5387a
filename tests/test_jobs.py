"""File-writing jobs: load counts, CSV and JSON round trips, the full experiment."""

import math
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from placewise.plans import experiment, jobs
from placewise.plans.inputs import Inputs
from tests.conftest import assert_same_rows, duck


def test_load_tables_counts_and_views(spark, odd):
    assert_same_rows(jobs.load_tables(spark, odd), duck(odd), jobs.LOAD_TABLES_SQL)
    again = jobs.load_tables(spark, odd)
    assert_same_rows(again, duck(odd), jobs.LOAD_TABLES_SQL)
    loaded = spark.table("placewise_regional_latency")
    assert loaded.where(F.isnan("latency_ms")).count() == 0
    assert loaded.where(F.col("region1") != F.lower(F.trim("region1"))).count() == 0


def test_export_plans_csv_round_trip(spark, odd):
    assert_same_rows(jobs.export_plans_csv(spark, odd), duck(odd), jobs.EXPORT_PLANS_CSV_SQL)


def test_report_round_trip_equals_report(spark, sf001):
    back = {r.strategy: r for r in jobs.experiment_report_roundtrip(spark, sf001).collect()}
    report = experiment.experiment_report(spark, sf001).collect()[0]
    for arm, metrics in (("control", report.control_metrics), ("treatment", report.treatment_metrics)):
        assert back[arm].total_placement_pairs == metrics.total_placement_pairs
        assert back[arm].avg_latency_ms == metrics.avg_latency_ms
        assert back[arm].total_cost == metrics.total_cost
        assert back[arm].p_value == report.statistical_significance.p_value


def test_ab_experiment(spark, sf001):
    r = jobs.ab_experiment(spark, sf001).collect()[0]
    inp = Inputs(spark, sf001)
    from placewise.operators import experiment as ops

    treatment = experiment.optimized_placement(spark, sf001)
    card = ops.strategy_scorecard(treatment, inp.services, inp.profile, inp.outbound, inp.rates).collect()[0]
    assert r.treatment_total_placement_pairs == card.total_placement_pairs
    assert math.isclose(r.treatment_avg_latency_ms, card.avg_latency_ms, rel_tol=1e-12)
    assert math.isclose(r.treatment_total_cost, card.total_cost, rel_tol=1e-12)
    assert 2 <= r.control_redundancy_score <= 4
    c, t = r.control_avg_latency_ms, r.treatment_avg_latency_ms
    assert math.isclose(r.latency_reduction_pct, 100 * (c - t) / c, rel_tol=1e-12)
    assert r.is_significant == (r.p_value < 0.05)


def test_later_readers_find_the_last_load(spark, odd):
    for _ in range(2):
        report = {r.table_name: r.rows_loaded for r in jobs.load_tables(spark, odd).collect()}
    assert {name: jobs.loaded_table(spark, odd, name).count() for name in report} == report
    with pytest.raises(LookupError):
        jobs.loaded_table(spark, odd + "-other", "services")


def test_readers_keep_the_version_they_began_with(spark, odd, tmp_path):
    shutil.copytree(odd, tmp_path / "data", copy_function=shutil.copyfile)
    data_dir = str(tmp_path / "data")
    assert jobs.table_versions(spark, data_dir).collect() == []
    jobs.load_tables(spark, data_dir)
    begun = jobs.table_versions(spark, data_dir).first().folder
    before = jobs.loaded_table(spark, data_dir, "services", begun).count()
    pq.write_table(pq.read_table(f"{odd}/services.parquet").slice(0, 5), tmp_path / "data" / "services.parquet")
    for _ in range(3):
        jobs.load_tables(spark, data_dir)
    assert jobs.loaded_table(spark, data_dir, "services").count() == 5
    assert jobs.loaded_table(spark, data_dir, "services", begun).count() == before
    assert [(r.state, r.folder == begun) for r in jobs.table_versions(spark, data_dir).orderBy("age").collect()] == [
        ("current", False), ("kept", False), ("kept", False), ("expired", True)]
