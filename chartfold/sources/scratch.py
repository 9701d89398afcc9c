"""Intermediate tables written to shared storage so that they survive executor loss.

They are stored in a per-process directory under ``spark.checkpoint.dir``. The library never
deletes anything outside that directory.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from chartfold.sources import files

_RUN_FOLDER = f"chartfold-{uuid.uuid4().hex}"
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartfold-"))
    return sc.getCheckpointDir()


def get_run_folder(spark: SparkSession) -> str:
    """Return this process's scratch directory, creating it if needed. It is deleted on application exit."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/{_RUN_FOLDER}"
    fs, hadoop_path = files.get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the current ``scratch_scope`` or the application exits."""
    return f"{_current_scope.get() or get_run_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so that long-running jobs do not accumulate them."""
    folder = new_scratch_path(spark, "scope")
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        fs, hadoop_path = files.get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def materialize(
    rows: DataFrame, label: str, spark: SparkSession | None = None, dense: bool = False
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, by default in its own session.

    This truncates the lineage like a checkpoint, gives the planner accurate size statistics and
    enables column pruning for each reader. ``dense`` uses slightly slower compression for smaller files.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(
        path, compression=files.HIGH_COMPRESSION_CODEC if dense else None
    )
    return spark.read.schema(rows.schema).parquet(path)
