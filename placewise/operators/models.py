"""Model fitting, scoring and evaluation with Spark MLlib.

Both models are ``PipelineModel``s of VectorAssembler -> StandardScaler ->
estimator, so the scaling fitted on the training rows travels with the model
when it is saved and reloaded.  Metrics are single-pass aggregates that work
on any (label, prediction) columns.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.operators.features import LATENCY_FEATURES, LATENCY_LABEL, STRATEGY_FEATURES

# Boosting: 100 rounds of depth-5 trees at learning rate 0.1.  MLlib fits each
# tree to the squared-error gradient, which is twice the residual, so a step
# size of 0.05 shrinks the residual by 0.1 per round.
GBT_ROUNDS = 100
GBT_DEPTH = 5
GBT_STEP = 0.05
# Most training rows that one partition of the trees' input stands for, about.
ROWS_PER_PARTITION = 4_000_000

# Forest: 100 trees of depth 5.
FOREST_TREES = 100
FOREST_DEPTH = 5


def standard_scale_stats(df: DataFrame, cols: list) -> DataFrame:
    """Per feature: mean, population deviation and scale (1 for a constant feature)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("std"))
        for c in cols
    ])).alias("s")).select(
        "s.feature", "s.mean", "s.std",
        F.when(F.col("s.std") == 0, F.lit(1.0)).otherwise(F.col("s.std")).alias("scale"),
    )


def apply_scaling(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Scale each listed feature to (x - mean) / scale with statistics fitted elsewhere.

    ``stats`` has one row per feature, so it is carried as one small map value.
    """
    feats = [r["feature"] for r in stats.select("feature").collect()]
    m = stats.select(F.map_from_entries(F.collect_list(F.struct("feature", F.struct("mean", "scale"))))).scalar()
    out = df
    for c in feats:
        out = out.withColumn(c, (F.col(c) - m[c]["mean"]) / m[c]["scale"])
    return out


def balanced_class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Per class: row count and weight n / (classes x class rows)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("num_rows"))
    n = counts.select(F.sum("num_rows")).scalar()
    k = counts.select(F.count(F.lit(1))).scalar()
    return counts.select(label, "num_rows", (n / (k * F.col("num_rows"))).cast("double").alias("weight")).orderBy(label)


def with_class_weights(df: DataFrame, label: str = "label", weight_col: str = "weight") -> DataFrame:
    """Attach the balanced weight of each row's class (a join to a per-class table)."""
    w = balanced_class_weights(df, label).select(label, F.col("weight").alias(weight_col))
    return df.join(F.broadcast(w), label)


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """MSE, RMSE, MAE and R squared; rows with a NULL label or prediction are skipped."""
    rows = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    err = F.col(label) - F.col(prediction)
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(F.col(label)) * F.count(F.lit(1))).alias("_sst"),
    )
    return agg.select(
        "n", "mse", F.sqrt("mse").alias("rmse"), "mae",
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.when(F.col("_sst") > 0, F.col("_sst")))).alias("r2"),
    )


def classification_accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Row count and share of rows whose prediction equals the label."""
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"),
    )


def classification_report(df: DataFrame, label: str, prediction: str, labels=(0, 1)) -> DataFrame:
    """Precision, recall, F1 and support per class, then macro and weighted means.

    Undefined ratios are 0.  The confusion counts come from one aggregate over
    the rows; everything after it works on one row per class.
    """
    y, p = F.col(label), F.col(prediction)
    aggs = []
    for c in labels:
        aggs += [
            F.count(F.when((y == c) & (p == c), 1)).alias(f"tp{c}"),
            F.count(F.when(p == c, 1)).alias(f"pc{c}"),
            F.count(F.when(y == c, 1)).alias(f"ac{c}"),
        ]
    counts = df.agg(*aggs)

    def ratio(a, b):
        return F.when(F.col(b) == 0, F.lit(0.0)).otherwise(F.col(a) / F.col(b))

    per_class = counts.select(F.explode(F.array(*[
        F.struct(
            F.lit(str(c)).alias("label"),
            ratio(f"tp{c}", f"pc{c}").alias("precision"),
            ratio(f"tp{c}", f"ac{c}").alias("recall"),
            F.col(f"ac{c}").alias("support"),
        ) for c in labels
    ])).alias("r")).select("r.*")
    per_class = per_class.withColumn(
        "f1",
        F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0)).otherwise(
            F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))),
    ).select("label", "precision", "recall", "f1", "support")
    total = F.sum("support")
    macro = per_class.agg(
        F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"), total.alias("support"))
    weighted = per_class.agg(
        F.lit("weighted avg").alias("label"),
        F.try_divide(F.sum(F.col("precision") * F.col("support")), total).alias("precision"),
        F.try_divide(F.sum(F.col("recall") * F.col("support")), total).alias("recall"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), total).alias("f1"),
        total.alias("support"))
    return per_class.unionByName(macro).unionByName(weighted).withColumn("support", F.col("support").cast("long"))


def latency_pipeline(seed: int = 42) -> Pipeline:
    """Assemble the nine features, standardize them, fit boosted regression trees."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=LATENCY_FEATURES, outputCol="raw_features", handleInvalid="error"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        GBTRegressor(featuresCol="features", labelCol=LATENCY_LABEL, predictionCol="prediction",
                     maxIter=GBT_ROUNDS, maxDepth=GBT_DEPTH, stepSize=GBT_STEP, seed=seed),
    ])


def strategy_pipeline(seed: int = 42) -> Pipeline:
    """Assemble the five service attributes, standardize, fit a class-weighted forest."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=STRATEGY_FEATURES, outputCol="raw_features", handleInvalid="error"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                               numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH, seed=seed),
    ])


def tree_partitions(train: DataFrame) -> int:
    """Partitions for fitting trees on ``train``: equally many for each core, as few as fit.

    Fitting runs many short jobs, and in each of them every partition sends its
    statistics for all the nodes that are being split.
    """
    cores = train.sparkSession.sparkContext.defaultParallelism
    return cores * (1 + train.count() // (cores * ROWS_PER_PARTITION))


def alike_rows(train: DataFrame) -> DataFrame:
    """One row for all training rows with equal features: their mean label, and their number as ``weight``.

    Trees with squared error find the same splits and leaves in these rows, as
    equal features always end in the same leaf.  A service's features change
    little from day to day, so they are far fewer.
    """
    alike = train.groupBy(*LATENCY_FEATURES).agg(
        F.avg(LATENCY_LABEL).alias(LATENCY_LABEL), F.count(F.lit(1)).cast("double").alias("weight"))
    return alike.repartition(tree_partitions(train))


def fit_latency_model(train: DataFrame, seed: int = 42) -> PipelineModel:
    """Fit the scaling on all rows, then the trees on the weighted rows of ``alike_rows``."""
    assembler, scaler, trees = latency_pipeline(seed).getStages()
    scaling = scaler.fit(assembler.transform(train))
    rows = alike_rows(train).persist()
    fitted = trees.setWeightCol("weight").fit(scaling.transform(assembler.transform(rows)))
    rows.unpersist()
    return PipelineModel([assembler, scaling, fitted])


def fit_strategy_model(train: DataFrame, seed: int = 42) -> PipelineModel:
    """Fit the forest on rows carrying ``label``; balanced class weights are added here."""
    return strategy_pipeline(seed).fit(with_class_weights(train, "label"))


def predict_latency(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).select("service_id", "region", LATENCY_LABEL, "prediction")


def predict_strategy(model: PipelineModel, df: DataFrame) -> DataFrame:
    scored = model.transform(df.withColumn("weight", F.lit(1.0)))
    return scored.select(
        "service_id", "label",
        F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability")[1].alias("probability_1"),
    )


def feature_importance(model: PipelineModel, names: list, model_name: str, spark) -> DataFrame:
    """(model, feature, importance, rank) of a fitted tree ensemble, largest first.

    The importances are model metadata (one value per feature), read from the
    fitted model on the driver.
    """
    values = model.stages[-1].featureImportances.toArray().tolist()
    df = spark.createDataFrame(
        [(model_name, n, float(v)) for n, v in zip(names, values)], "model string, feature string, importance double")
    from pyspark.sql.window import Window

    rank = F.row_number().over(Window.partitionBy("model").orderBy(F.desc("importance"), "feature"))
    return df.withColumn("rank", rank.cast("int"))
