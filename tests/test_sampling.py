"""Laws of the seeded splits and of the exact median."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from placewise.operators import features, sampling, selection
from placewise.plans import features as jobs


def test_train_test_split_laws(spark, sf001):
    rows = jobs.latency_features(spark, sf001)
    split = jobs.train_test_split(spark, sf001)
    assert split.drop("is_test").exceptAll(rows).count() == 0 and rows.exceptAll(split.drop("is_test")).count() == 0
    n = split.count()
    share = split.where("is_test").count() / n
    assert n >= 10000 and abs(share - 0.2) <= 0.015
    shuffled = sampling.train_test_split(rows.repartition(11).orderBy(F.rand(3)), test=0.2, seed=42)
    assert sampling.train_test_split(rows, test=0.2, seed=42).exceptAll(shuffled).count() == 0
    other = sampling.train_test_split(rows, test=0.2, seed=7)
    assert split.exceptAll(other).count() > 0


@pytest.mark.parametrize("n0,n1", [(0, 7), (5, 5), (13, 88), (1, 1), (250, 3)])
def test_stratified_split_quotas(spark, n0, n1):
    rows = [(i, 0) for i in range(n0)] + [(1000 + i, 1) for i in range(n1)]
    df = spark.createDataFrame(rows, "service_id long, label int")
    split = sampling.stratified_split(df, "label", "service_id", test=0.2, seed=42, buckets=16)
    got = {r.label: r.n for r in split.where("is_test").groupBy("label").agg(F.count("*").alias("n")).collect()}
    total = sum(got.values())
    assert total == -(-2 * (n0 + n1) // 10)
    for label, nc in ((0, n0), (1, n1)):
        assert got.get(label, 0) in {(2 * nc) // 10, -(-2 * nc // 10)}
    again = sampling.stratified_split(df.repartition(5).orderBy(F.rand(1)), "label", "service_id", 0.2, 42, 16)
    assert split.exceptAll(again).count() == 0


@pytest.mark.parametrize("n,ties", [(1, False), (2, False), (101, False), (1000, True), (4000, False)])
def test_exact_median(spark, n, ties):
    rnd = random.Random(n)
    vals = [float(rnd.randint(0, 20)) if ties else rnd.random() * 1e6 for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    got = df.select(features.exact_median(df, "x")).collect()[0][0]
    assert got == pytest.approx(statistics.median(vals), rel=1e-12)


def test_training_set_falls_back_to_median_split(spark):
    # Invented catalogue where every placed service uses two regions.
    services = spark.createDataFrame(
        [(i, 256, 1.0, i % 2 == 0, 100 * i, 1) for i in range(1, 8)] + [(8, None, None, None, None, None)],
        "service_id long, memory_mb long, cpu_cores double, latency_critical boolean, "
        "traffic_volume_rps long, dependencies long")
    placement = spark.createDataFrame(
        [(i, r) for i in range(1, 8) for r in ("a", "b")], "service_id long, region string")
    rows = {r.service_id: r for r in features.strategy_training_set(services, placement).collect()}
    assert set(rows) == set(range(1, 8))
    assert {r.label_source for r in rows.values()} == {"median_traffic"}
    assert [rows[i].label for i in range(1, 8)] == [0, 0, 0, 0, 1, 1, 1]


def test_split_ignores_how_the_tables_are_stored(spark, odd, tmp_path):
    from placewise.plans import features as jobs
    from placewise.schemas import RAW_TABLES

    for n, name in enumerate(RAW_TABLES):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(5 + n, F.rand(n)).write.parquet(str(tmp_path / f"{name}.parquet"))
    sides = [
        sorted(map(str, jobs.train_test_split(spark, folder).select("service_id", "region", "avg_latency_ms", "is_test").collect()))
        for folder in (odd, str(tmp_path))]
    assert sides[0] == sides[1]


@pytest.mark.parametrize("kind", ["different", "few", "one heavy", "skewed"])
def test_selection_equals_a_sort(spark, kind):
    rng = random.Random(kind)
    value = {"different": rng.random, "few": lambda: rng.randint(0, 3), "one heavy": lambda: rng.choice([7, 7, rng.random() * 14]),
             "skewed": lambda: 10.0 ** rng.uniform(-200, 200)}[kind]
    values = [float(value()) for _ in range(3001)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)] * 5, "x double").persist()
    for rank in (0, 1499, 1500, 3000):  # a coarse sketch and a low limit take several rounds
        assert selection.value_at_rank(df, "x", rank, accuracy=20, limit=10) == sorted(values)[rank]
    assert selection.value_at_rank(df, "x", 3001) is None
    got = df.where("x is not null").limit(3000).select(selection.exact_median(df, "x", accuracy=50, limit=10)).first()[0]
    assert got == statistics.median(values)


def test_sample_holds_k_rows_of_every_key(spark):
    # Invented rows: a hot key, a key with equal rows only, and a small one.
    rows = [(1, i % 700, None) for i in range(3000)] + [(2, 5, "x")] * 400 + [(3, 1, "a"), (3, 1, "a"), (None, 2, None)]
    df = spark.createDataFrame(rows, "key long, value long, note string")
    drawn = sampling.sample_per_key(df, ["key"], 50)
    assert {r.key: r["count"] for r in drawn.groupBy("key").count().collect()} == {1: 50, 2: 50, 3: 2, None: 1}
    assert drawn.exceptAll(df).count() == 0  # no row more often than the table holds it
    again = sampling.sample_per_key(df.repartition(7).orderBy(F.rand(3)), ["key"], 50)
    assert sorted(map(str, drawn.collect())) == sorted(map(str, again.collect()))
    other = sampling.sample_per_key(df, ["key"], 50, seed=1)
    assert sorted(map(str, other.collect())) != sorted(map(str, drawn.collect()))


def test_every_copy_has_the_same_chance(spark):
    # Per key, one row stands 30 times and 70 differ; 10 of the 100 are drawn.
    keys = spark.range(3000).withColumnRenamed("id", "key")
    df = keys.select("key", F.explode(F.sequence(F.lit(1), F.lit(100))).alias("n")).select("key", F.greatest("n", F.lit(30)).alias("value"))
    heavy, total = sampling.sample_per_key(df, ["key"], 10).agg(F.count_if(F.col("value") == 30), F.count("*")).first()
    assert total == 30_000 and abs(heavy / total - 0.3) < 0.01
