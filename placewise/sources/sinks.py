"""Writers for the tables and files jobs produce.

Writes use mode 'errorifexists': every job writes to a fresh run folder, so
nothing written earlier is ever replaced or removed by a later job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def write_plans_csv(pairs: DataFrame, folder: str) -> None:
    """One CSV folder per strategy (``plan=<strategy>``), header service_id, region, strategy.

    Partitioning on a copy of the strategy column keeps ``strategy`` inside
    the files and writes every plan in one job.
    """
    (
        pairs.select("service_id", "region", "strategy", F.col("strategy").alias("plan"))
        .write.mode("errorifexists")
        .partitionBy("plan")
        .option("header", True)
        .csv(folder)
    )


def read_plans_csv(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Plans written by ``write_plans_csv``, read back through their header."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("recursiveFileLookup", True)
        .csv(folder)
    )


def write_json_report(report: DataFrame, folder: str) -> None:
    """Write a one-row nested report as a single JSON document."""
    report.coalesce(1).write.mode("errorifexists").json(folder)
