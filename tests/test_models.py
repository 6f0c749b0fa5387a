"""Model laws: learning a planted signal, held-out metrics, reload identity."""

import math
import random
from functools import cached_property

from pyspark.sql import functions as F

from placewise.operators import models
from placewise.operators.features import LATENCY_FEATURES
from placewise.plans import features as feature_jobs
from placewise.plans import models as model_jobs
from placewise.plans.inputs import Inputs


def test_regressor_learns_planted_signal(spark):
    # Invented rows: the label is a fixed formula of two features plus noise.
    rnd = random.Random(1)
    rows = []
    for i in range(1500):
        f = {c: rnd.random() * 10 for c in LATENCY_FEATURES}
        f["avg_outbound_latency"] = rnd.random() * 200
        f["instances"] = float(rnd.randint(1, 12))
        label = 0.5 * f["avg_outbound_latency"] + 3 * f["instances"] + rnd.gauss(0, 1)
        rows.append((i, "r", *[f[c] for c in LATENCY_FEATURES], label))
    df = spark.createDataFrame(rows, ["service_id", "region", *LATENCY_FEATURES, "avg_latency_ms"])
    model = models.fit_latency_model(df)
    scored = models.predict_latency(model, df)
    m = models.regression_metrics(scored, "avg_latency_ms", "prediction").collect()[0]
    sd = df.select(F.stddev_pop("avg_latency_ms")).collect()[0][0]
    assert m.rmse < 0.2 * sd and m.r2 > 0.9
    imp = models.feature_importance(model, LATENCY_FEATURES, "latency", spark).orderBy("rank").collect()
    assert {imp[0].feature, imp[1].feature} == {"avg_outbound_latency", "instances"}
    assert math.isclose(sum(r.importance for r in imp), 1.0, rel_tol=1e-9)


def test_trees_get_one_weighted_row_for_equal_features(spark, monkeypatch):
    # Invented rows: 40 feature vectors, each with one to nine labels.
    rnd = random.Random(2)
    rows = []
    for i in range(40):
        f = [float(rnd.randint(0, 9)) for _ in LATENCY_FEATURES]
        rows += [(i, "r", *f, 5 * f[-1] + f[0] + rnd.gauss(0, 2)) for _ in range(1 + i % 9)]
    df = spark.createDataFrame(rows, ["service_id", "region", *LATENCY_FEATURES, "avg_latency_ms"])
    monkeypatch.setattr(models, "GBT_ROUNDS", 4)
    plain = models.latency_pipeline().fit(df)
    given, fit = [], models.GBTRegressor.fit
    monkeypatch.setattr(models.GBTRegressor, "fit", lambda self, rows, *more: given.append(rows.count()) or fit(self, rows, *more))
    model = models.fit_latency_model(df)
    assert given == [len({r[2:-1] for r in rows})]
    want, got = ([r.prediction for r in m.transform(df.coalesce(1)).collect()] for m in (plain, model))
    assert all(math.isclose(a, b, rel_tol=1e-6) for a, b in zip(want, got, strict=True))


def test_scoring_after_a_first_fit_reads_the_rows_written_for_it(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "GBT_ROUNDS", 2)
    built, build = [], feature_jobs.latency_training_set
    monkeypatch.setattr(feature_jobs, "latency_training_set", lambda *a: built.append(a) or build(*a))
    output = spark.conf.get("placewise.output.dir")
    for n, job in enumerate((model_jobs.predict_latency, model_jobs.model_roundtrip)):
        spark.conf.set("placewise.output.dir", str(tmp_path / str(n)))
        try:
            scored = job(spark, odd).select("service_id", "region").collect()
        finally:
            spark.conf.set("placewise.output.dir", output)
        assert len(built) == n + 1
        assert sorted(scored) == sorted(feature_jobs.latency_features(spark, odd).select("service_id", "region").collect())
        built.pop()


def test_first_recommendation_reads_traffic_once(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "GBT_ROUNDS", 2)
    scans, profile = [], Inputs.profile.func
    counted = cached_property(lambda self: scans.append(self) or profile(self))
    counted.__set_name__(Inputs, "profile")
    monkeypatch.setattr(Inputs, "profile", counted)
    output = spark.conf.get("placewise.output.dir")
    spark.conf.set("placewise.output.dir", str(tmp_path))
    try:
        assert not model_jobs.recommend_placement(spark, odd).isEmpty()
    finally:
        spark.conf.set("placewise.output.dir", output)
    profiles = [p for p in tmp_path.glob("training_rows/run-*") if "num_hours" in spark.read.parquet(str(p)).columns]
    assert len(scans) == 1 and len(profiles) == 1


def test_latency_model_job_laws(spark, sf001):
    r = model_jobs.train_latency_model(spark, sf001).collect()[0]
    n = feature_jobs.latency_features(spark, sf001).count()
    assert r.n_train + r.n_test == n and abs(r.n_test / n - 0.2) <= 0.015
    assert math.isclose(r.rmse, math.sqrt(r.mse))
    test_sd = feature_jobs.train_test_split(spark, sf001).where("is_test").select(F.stddev_pop("avg_latency_ms")).collect()[0][0]
    assert r.rmse < test_sd and r.r2 > 0
    imp = {(x.model, x.feature): x.importance for x in model_jobs.feature_importance(spark, sf001).collect()}
    assert imp[("latency", "avg_outbound_latency")] + imp[("latency", "instances")] > 0.5
    for name in ("latency", "strategy"):
        assert math.isclose(sum(v for (m, _), v in imp.items() if m == name), 1.0, rel_tol=1e-9)


def test_predictions_and_roundtrip(spark, sf001, monkeypatch):
    def refit(*args):
        raise AssertionError("fitted although a model is saved")

    monkeypatch.setattr(model_jobs, "fit_latency_model", refit)
    pred = model_jobs.predict_latency(spark, sf001)
    assert pred.count() == feature_jobs.latency_features(spark, sf001).count()
    assert pred.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0
    rt = model_jobs.model_roundtrip(spark, sf001)
    assert rt.where(~F.col("same")).count() == 0


def test_strategy_model_laws(spark, sf001):
    report = {r.label: r for r in model_jobs.train_strategy_model(spark, sf001).collect()}
    test = feature_jobs.stratified_split(spark, sf001).where("is_test")
    test_counts = {r.label: r["count"] for r in test.groupBy("label").count().collect()}
    for label, count in test_counts.items():
        row = report[str(label)]
        assert row.support == count
        assert 0 <= row.precision <= 1 and 0 <= row.recall <= 1
        if row.precision + row.recall > 0:
            assert math.isclose(row.f1, 2 * row.precision * row.recall / (row.precision + row.recall))
    assert report["macro avg"].support == sum(test_counts.values())
    pred = model_jobs.predict_strategy(spark, sf001)
    bad = pred.where((F.col("prediction") == 1) != (F.col("probability_1") > 0.5)).where(F.col("probability_1") != 0.5)
    assert bad.count() == 0
    assert pred.count() == feature_jobs.strategy_training_set(spark, sf001).count()


def test_forest_rows_lie_in_as_few_partitions_as_keep_the_cores_busy(spark):
    cores = spark.sparkContext.defaultParallelism
    for partitions in (1, 25 * cores):
        rows = model_jobs._checkpointed(spark.range(500, numPartitions=partitions))
        assert rows.rdd.getNumPartitions() == cores
        assert sorted(r.id for r in rows.collect()) == list(range(500))
