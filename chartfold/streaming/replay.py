"""Backfill a streaming job by replaying stored data in multiple batches.

Rerunning a backfill with the same job directory resumes from the job's checkpoint.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from chartfold.operators.feed import batch_by_receipt_time
from chartfold.sources import files
from chartfold.sources.line_archive import restore
from chartfold.sources.tables import read_table, write_parquet
from chartfold.streaming.job import DEFAULT_FILES_PER_BATCH, StreamJob, TableStreamJob

DEFAULT_BATCHES = 3

_FILES_PER_BATCH = 4


def _stage_input_once(
    job: StreamJob, write_fn: Callable[[str], object], batch_index: int = 0
) -> str:
    """Populate a job staging directory with ``write_fn``, unless a previous run completed it, and return its path."""
    staging_dir = f"{job.folder}/backfill/{batch_index}"
    if not files.exists(job.spark, f"{staging_dir}/_SUCCESS"):
        write_fn(staging_dir)
    return staging_dir


def _count_files(job: StreamJob, path: str) -> int:
    return (
        job.spark.read.format("binaryFile").load(path, recursiveFileLookup=True).count()
    )


def _run_to_completion(job: StreamJob, input_path: str, num_batches: int) -> DataFrame:
    file_count = _count_files(job, input_path)
    job.catch_up(
        input_path,
        files_per_batch=min(
            math.ceil(file_count / num_batches) or 1, DEFAULT_FILES_PER_BATCH
        ),
    )
    return job.result()


def _write_split_files(rows: DataFrame, pieces: int, path: str) -> None:
    rows.write.mode("overwrite").option(
        "maxRecordsPerFile", math.ceil(rows.count() / pieces)
    ).parquet(path)


def replay_table(
    job: TableStreamJob, path: str, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Stream a table's files in place. If there are too few to batch, stage a copy split into smaller files."""
    df = read_table(job.spark, path, job.table_name)
    if _count_files(job, path) < max(num_batches, 2):
        path = _stage_input_once(
            job, partial(_write_split_files, df, num_batches * _FILES_PER_BATCH)
        )
    return _run_to_completion(job, path, num_batches)


def replay_feed_in_order(
    job: StreamJob, feed: DataFrame, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Stream the feed's messages in the order they were received."""
    for batch_index, messages in enumerate(batch_by_receipt_time(feed, num_batches)):
        _stage_input_once(job, partial(write_parquet, messages), batch_index)
        job.catch_up(f"{job.folder}/backfill/*")
    return job.result()


def replay_archive(
    job: StreamJob, lines: DataFrame, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Restore archived CSV files to the job's staging directory and stream them from there."""
    return _run_to_completion(
        job,
        _stage_input_once(job, partial(restore, lines, mode="overwrite")),
        num_batches,
    )
