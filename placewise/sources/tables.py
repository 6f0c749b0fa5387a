"""Typed scans of the raw input tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a data folder,
with later files dropped beside it (``table_pattern``).
Scans use the declared schemas, so only the projected columns are read and
filters reach the Parquet reader as pushed predicates.
"""

from pyspark.sql import DataFrame, SparkSession

from placewise.schemas import RAW_TABLES


def table_pattern(data_dir: str, name: str) -> str:
    """``<name>.parquet``, a file or a folder, and later ones dropped beside it, such as ``<name>-0002.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}{{,-*}}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all files of one raw table with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_pattern(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int = 32) -> DataFrame:
    """Read one raw table as a stream of its files (``table_pattern``).

    A micro-batch takes at most ``files_per_trigger`` files; progress is kept
    in the query checkpoint.  Files may come in any order.
    """
    return (
        spark.readStream.schema(RAW_TABLES[name])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(table_pattern(data_dir, name))
    )


def register_views(spark: SparkSession, data_dir: str, prefix: str = "") -> list:
    """Register the normalized raw tables as temporary views named ``<prefix><table>``.

    Region text is trimmed and lower-cased and NaN is NULL, as for every job.
    Returns the view names.
    """
    from placewise.plans.inputs import Inputs

    inp = Inputs(spark, data_dir)
    views = {
        "services": inp.services, "traffic_patterns": inp.traffic, "regional_latency": inp.latency,
        "service_placement": inp.placement, "plan_assignments": inp.plans, "region_rates": inp.rates,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + n for n in views]


def sql_query(spark: SparkSession, data_dir: str, text: str, prefix: str = "") -> DataFrame:
    """Run Spark SQL over the normalized tables of ``data_dir`` registered as views."""
    register_views(spark, data_dir, prefix)
    return spark.sql(text)
