"""A SparkSession configured the way the jobs expect.

Adaptive execution re-plans joins and partition counts from measured sizes
and splits skewed join partitions; session time is UTC so calendar days of
the TIMESTAMP_NTZ columns read the same everywhere.  On a cluster, pass a
``checkpoint_dir`` on shared storage (or set ``spark.checkpoint.dir``).
"""

from pyspark.sql import SparkSession


def build_session(app: str = "placewise", master: str | None = None, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    configured = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if configured and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return spark
