"""Running streams to the end of their available input."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now, then stop; resumes from ``checkpoint`` next time."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = w.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name or checkpoint} failed: {query.exception()}")


def running_totals(running: DataFrame, keys: list[str], folder: str) -> DataFrame:
    """Run a streaming aggregation over all available input and return the newest total of every key.

    The state store under ``folder`` keeps one row per key.  Each micro-batch
    appends the keys it changed, with their new totals and the batch id, to
    the ``updates`` table; a batch replayed after a failure appends identical
    rows, which the read collapses.  No row is ever too late to count.
    """
    updates, spark = f"{folder}/updates", running.sparkSession
    values = [c for c in running.columns if c not in keys]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in running.schema) + ", batch_id bigint"

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(updates)

    run_available(running.writeStream.outputMode("update").foreachBatch(append), f"{folder}/checkpoint")
    log = spark.read.schema(schema).parquet(updates)
    return log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("t")).select(*keys, "t.*")


def append_once(rows: DataFrame, keys: list[str], path: str) -> None:
    """Append to the table at ``path`` the rows whose ``keys`` it does not hold yet.

    A run that stops before its write is committed adds nothing, and the next
    run adds the rows then, so none is missing or repeated.
    """
    try:
        held = rows.sparkSession.read.schema(rows.schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        rows = rows.join(held.select(*keys), keys, "left_anti")
    rows.write.mode("append").parquet(path)
