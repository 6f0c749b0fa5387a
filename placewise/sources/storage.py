"""Where jobs write their tables, files, models and stream state.

Everything goes under one shared root: the ``placewise.output.dir`` setting
when it is given, else the cluster's checkpoint folder
(``spark.checkpoint.dir``).  Each run writes into a fresh folder of its own, so
a job never deletes or overwrites files it did not create in the same run;
finished runs are listed in a table, where
later sessions find the newest (``latest_run``).
"""

import datetime
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_KEY = "placewise.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the session names, the same in every session that names it.

    ``SparkContext.getCheckpointDir()`` ends in a folder of its own for each
    session, so only its parent serves when no setting names the folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        own = spark.sparkContext.getCheckpointDir()
        path = own.rstrip("/").rpartition("/")[0] if own else None
    if not path:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir (or "
            f"{OUTPUT_DIR_KEY}) to a folder every executor can reach."
        )
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    return (root or checkpoint_dir(spark) + "/placewise").rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder path no earlier run has used, under the job's own folder."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{output_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def stream_folder(spark: SparkSession, job: str, name: str = "default") -> str:
    """A stable folder for a streaming job's checkpoint and output tables.

    Unlike batch runs, a stream must find its folder again after a restart,
    so the path depends only on the job and a caller-chosen name.
    """
    return f"{output_root(spark)}/streams/{job}/{name}"


def record_run(spark: SparkSession, job: str, data_dir: str, folder: str) -> None:
    """Note that ``folder`` holds the finished output of ``job`` over ``data_dir``, for later sessions to find."""
    row = [(data_dir.rstrip("/"), folder, datetime.datetime.now(datetime.timezone.utc))]
    runs = spark.createDataFrame(row, "data_dir string, folder string, finished_at timestamp")
    runs.coalesce(1).write.mode("append").parquet(f"{output_root(spark)}/{job}/finished")


def finished_runs(spark: SparkSession, job: str, data_dir: str) -> list[str]:
    """Folders of the finished runs of ``job`` over ``data_dir``, of this and earlier sessions, oldest first."""
    try:
        runs = spark.read.parquet(f"{output_root(spark)}/{job}/finished")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [r.folder for r in runs.where(F.col("data_dir") == data_dir.rstrip("/")).orderBy("finished_at").collect()]


def latest_run(spark: SparkSession, job: str, data_dir: str) -> str | None:
    """The folder of the last finished run of ``job`` over ``data_dir``, of this or an earlier session."""
    runs = finished_runs(spark, job, data_dir)
    return runs[-1] if runs else None
