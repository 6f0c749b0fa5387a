"""Model jobs: fit, evaluate, persist, reload and score the two MLlib models.

Training jobs always fit anew and save the model.  Scoring, importances and the
reload check load the model saved last, in this or an earlier session, and fit
one only if there is none.  Training rows are written to the shared output
folder first, so neither fitting nor a lost executor repeats the joins and
aggregates that built them; scoring right after fitting reads them too.
"""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.operators import cleaning, features, models, recommendation, sampling
from placewise.operators.features import LATENCY_FEATURES, LATENCY_LABEL, STRATEGY_FEATURES
from placewise.plans import features as feature_jobs
from placewise.plans.inputs import Inputs
from placewise.sources.storage import latest_run, new_run_folder, record_run


@dataclass
class Fitted:
    model: PipelineModel
    train: DataFrame
    test: DataFrame
    rows: DataFrame


def saved_model(spark: SparkSession, data_dir: str, kind: str, inputs: Inputs | None = None) -> PipelineModel:
    """The ``latency`` or ``strategy`` model saved last for these tables, fitted now if there is none.

    A latency model is then fitted on the traffic profile and latencies of ``inputs``, if given.
    """
    folder = latest_run(spark, f"{kind}_model", data_dir)
    if folder:
        return PipelineModel.load(f"{folder}/model")
    if kind == "latency":
        return fit_latency_model(spark, data_dir, 42, inputs).model
    return fit_strategy_model(spark, data_dir, 42).model


def latency_model_and_rows(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    """The latency model saved last and the rows of ``latency_features``; after a first fit, the rows written for it."""
    if latest_run(spark, "latency_model", data_dir):
        return saved_model(spark, data_dir, "latency"), feature_jobs.latency_features(spark, data_dir)
    fit = fit_latency_model(spark, data_dir, 42)
    return fit.model, fit.rows.drop("is_test")


def _stable(df: DataFrame) -> DataFrame:
    """``df`` written once to a new folder on shared storage and read from there."""
    path = new_run_folder(df.sparkSession, "training_rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _checkpointed(df: DataFrame) -> DataFrame:
    """``df`` checkpointed, spread evenly over the cores and persisted for the forest's many jobs."""
    staged = df.persist()
    rows = staged.checkpoint(eager=True)
    staged.unpersist()
    partitions = models.tree_partitions(rows)
    if rows.rdd.getNumPartitions() != partitions:
        rows = rows.repartition(partitions)
    return rows.persist()


def save_latency_model(spark: SparkSession, data_dir: str, model: PipelineModel) -> None:
    """Write the model and its feature importances to a fresh run folder, where later scoring finds them."""
    folder = new_run_folder(spark, "latency_model")
    model.write().save(f"{folder}/model")
    models.feature_importance(model, LATENCY_FEATURES, "latency", spark).write.parquet(f"{folder}/importances")
    record_run(spark, "latency_model", data_dir, folder)


def fit_latency_model(spark: SparkSession, data_dir: str, seed: int = 42, inputs: Inputs | None = None) -> Fitted:
    """Fit and save the boosted-tree latency regressor.

    Rows of ``latency_features`` are split 80/20 by a seeded per-row draw;
    the scaler and the trees are fitted on the 80% part only.  The fitted
    pipeline and its feature importances are written to a fresh run folder.
    """
    rows = _stable(feature_jobs.train_test_split(spark, data_dir, inputs))
    train, test = rows.where(~F.col("is_test")), rows.where(F.col("is_test"))
    model = models.fit_latency_model(train, seed)
    save_latency_model(spark, data_dir, model)
    return Fitted(model, train, test, rows)


def fit_strategy_model(spark: SparkSession, data_dir: str, seed: int = 42) -> Fitted:
    """Fit and save the class-weighted strategy forest.

    Class counts are written before training; the split is stratified 80/20.
    """
    rows = feature_jobs.strategy_training_set(spark, data_dir)
    split = _checkpointed(sampling.stratified_split(rows, "label", "service_id", test=0.2, seed=seed))
    folder = new_run_folder(spark, "strategy_model")
    split.groupBy("label", "label_source").agg(F.count(F.lit(1)).alias("num_rows")).write.parquet(f"{folder}/class_counts")
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    model = models.fit_strategy_model(train, seed)
    model.write().save(f"{folder}/model")
    models.feature_importance(model, STRATEGY_FEATURES, "strategy", spark).write.parquet(f"{folder}/importances")
    record_run(spark, "strategy_model", data_dir, folder)
    split.unpersist()
    return Fitted(model, train, test, split)


def train_latency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the latency regressor and report held-out error: n_train, n_test, mse, rmse, mae, r2."""
    fit = fit_latency_model(spark, data_dir)
    scored = fit.model.transform(fit.test)
    metrics = models.regression_metrics(scored, LATENCY_LABEL, "prediction")
    n_train = fit.train.select(F.count(F.lit(1))).scalar()
    return metrics.select(n_train.alias("n_train"), F.col("n").alias("n_test"), "mse", "rmse", "mae", "r2")


def predict_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every latency feature row scored by the trained regressor."""
    return models.predict_latency(*latency_model_and_rows(spark, data_dir))


def recommend_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regions in which the saved latency model expects each service to be fastest.

    The predictions of all services and candidate regions are written to the run's ``predictions`` table.
    """
    inp = Inputs(spark, data_dir)
    # A first fit needs the traffic profile too, and traffic is by far the largest table: it is read once.
    inp.profile = _stable(inp.profile)
    model = saved_model(spark, data_dir, "latency", inp)
    rows = recommendation.candidate_features(inp.services, inp.candidates, inp.profile, inp.outbound)
    scored = model.transform(rows).select(
        "service_id", "region", "latency_critical", F.col("prediction").alias("predicted_latency_ms"))
    path = f"{new_run_folder(spark, 'recommend_placement')}/predictions"
    scored.write.parquet(path)
    return recommendation.fastest_regions(spark.read.schema(scored.schema).parquet(path))


def monitor_latency_model(spark: SparkSession, data_dir: str, cutoff: str = "2025-04-07") -> DataFrame:
    """Weekly error, from ``cutoff`` on, of a latency model that knows only earlier days.

    If it does no better than the mean in some week, a model fitted on all
    weeks is saved for later scoring.
    """
    inp, start = Inputs(spark, data_dir), F.lit(cutoff).cast("date")
    placement, _ = cleaning.parse_placement(inp.raw("service_placement"))
    known = features.latency_training_set(
        placement.withColumnRenamed("day", "timestamp"), inp.services,
        features.traffic_profile(inp.traffic.where(F.col("timestamp") < start)),
        features.outbound_latency(inp.latency.where(F.col("timestamp") < start)))
    rows = _stable(features.latency_features(known, keep=("timestamp",)))
    train = rows.where(F.col("timestamp") < start)
    mean = train.agg(F.avg(LATENCY_LABEL)).first()[0]
    if mean is None:
        raise ValueError(f"no placement before {cutoff} to train on")
    later = models.fit_latency_model(train).transform(rows.where(F.col("timestamp") >= start))
    path = f"{new_run_folder(spark, 'monitor_latency_model')}/weeks"
    recommendation.weekly_errors(later, "timestamp", mean).write.parquet(path)
    weeks = spark.read.parquet(path)
    if not weeks.where("needs_retraining").isEmpty():
        everything = _stable(feature_jobs.latency_features(spark, data_dir))
        save_latency_model(spark, data_dir, models.fit_latency_model(everything))
    return weeks


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the in-memory model beside those of its saved-and-reloaded copy."""
    model, rows = latency_model_and_rows(spark, data_dir)
    folder = new_run_folder(spark, "latency_model_roundtrip")
    model.write().save(folder)
    rows = rows.select("service_id", "region", *LATENCY_FEATURES)
    before = model.transform(rows).select(*rows.columns, F.col("prediction").alias("prediction_before"))
    return PipelineModel.load(folder).transform(before).select(
        "service_id", "region", "prediction_before", F.col("prediction").alias("prediction_after"),
        (F.col("prediction_before") == F.col("prediction")).alias("same"))


def train_strategy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the strategy forest and report per-class metrics on the stratified test part."""
    fit = fit_strategy_model(spark, data_dir)
    scored = models.predict_strategy(fit.model, fit.test)
    present = [r[0] for r in fit.test.select("label").distinct().orderBy("label").collect()]
    return models.classification_report(scored, "label", "prediction", labels=tuple(present))


def predict_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every strategy training row scored by the forest: class and probability of class 1."""
    return models.predict_strategy(saved_model(spark, data_dir, "strategy"), feature_jobs.strategy_training_set(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances of both models, ranked within each model."""
    return models.feature_importance(saved_model(spark, data_dir, "latency"), LATENCY_FEATURES, "latency", spark).unionByName(
        models.feature_importance(saved_model(spark, data_dir, "strategy"), STRATEGY_FEATURES, "strategy", spark))
