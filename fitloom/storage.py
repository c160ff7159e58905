"""Checkpoint and output storage that survives executor loss.

Jobs never overwrite or delete data: a batch job fails if one of its output tables already exists.
"""

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark import SparkFiles
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir`` and make ``DataFrame.checkpoint`` use it.

    Only a local session, whose one process shares every folder, may leave the setting out. It then works in the
    session's own scratch space, which Spark removes when the session ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = SparkFiles.getRootDirectory()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique path under the checkpoint directory for a job that writes tables but has no ``output_dir``."""
    run_dir = (
        f"{ensure_checkpoint_dir(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex}"
    )
    logger.info("%s writes its tables to %s", job_name, run_dir)
    return run_dir


def has_committed_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has committed Parquet files, ignoring temporary files from interrupted writes."""
    try:
        spark.read.parquet(f"{path}/*.parquet")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``, on any Hadoop-compatible file system."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).exists(hadoop_path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the write to ``path`` completed, based on Spark's ``_SUCCESS`` marker."""
    return path_exists(spark, f"{path}/_SUCCESS")


def read_or_build_table(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``path``, building and writing it first if no previous run committed it.

    Partial output from an interrupted run is ignored but not deleted. Retries write to ``path.2``, ``path.3``, etc.
    """
    attempt_path, attempt = path, 1
    while not is_committed(spark, attempt_path):
        if not path_exists(spark, attempt_path):
            build().write.parquet(attempt_path)
            break
        attempt += 1
        attempt_path = f"{path}.{attempt}"
    return spark.read.parquet(attempt_path)


def write_or_resume_table(
    df: DataFrame, path: str, key_cols: Sequence[str], partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` idempotently: skip a committed write, and resume a partial one by appending the missing rows."""
    spark = df.sparkSession
    if is_committed(spark, path):
        return
    if path_exists(spark, path) and has_committed_files(
        spark, path + "/*" * len(partition_by)
    ):
        df = df.join(spark.read.parquet(path), list(key_cols), "left_anti").select(
            *df.columns
        )
    # Use a unique attempt ID so this write does not commit pending files left by the interrupted one.
    writer = df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
    )
    writer.partitionBy(*partition_by).parquet(path)
