"""Materialize intermediate DataFrames to shared storage so that they survive executor loss."""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only a local session falls back to a temporary one if unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def save(df: DataFrame) -> DataFrame:
    """Materialize `df` to Parquet and read it back, for results that must outlive the calling function.

    Unlike a checkpoint, the copy has size statistics and supports column pruning. It is written to a new folder
    that is deleted on application exit, since nothing can reference it after that.
    """
    path = new_scratch_path(df.sparkSession, "saved")
    materialized_df = _materialize_to_parquet(df, path)
    fs, hadoop_path = files.resolve_hadoop_path(df.sparkSession, path)
    fs.deleteOnExit(fs.makeQualified(hadoop_path))
    return materialized_df


class ScratchSpace:
    """Context manager that keeps a job's intermediate tables in a temporary folder and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize `df` to Parquet and read it back."""
        return _materialize_to_parquet(df, f"{self._folder}/{uuid.uuid4().hex}")


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
