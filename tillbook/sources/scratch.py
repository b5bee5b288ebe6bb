"""Materialises intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_STAGED_IN_SCOPE: ContextVar[list[str]] = ContextVar("staged_in_scope")


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    It is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, freezing its contents and partitioning."""
    spark = rows.sparkSession
    checkpoint_dir = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Materialise the DataFrame as Parquet, so downstream reads benefit from column pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "staged")
    rows.write.parquet(path)
    _STAGED_IN_SCOPE.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that ``staged`` created within the block."""
    token = _STAGED_IN_SCOPE.set(staged_paths := [])
    try:
        yield
    finally:
        _STAGED_IN_SCOPE.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, staged_paths):
            fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
            fs.delete(path, True)
