"""Base classes for streaming jobs with an input directory, a checkpoint and a micro-batch handler."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from chartfold.sources.schemas import TABLE_SCHEMAS
from chartfold.sources.scratch import scratch_scope

DEFAULT_FILES_PER_BATCH = 1000

# By default, Spark silently skips new files with a timestamp over a week older than the latest file's.
_MAX_FILE_AGE = "36500d"
# State grows with the feed, so keep it on disk and upload only the changelog for each batch.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_settings_lock = Lock()


@contextmanager
def _apply_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults to queries started in the block, without overriding session settings."""
    settings = dict(_STATE_STORE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Each partition commits a state store per batch, so Spark's default of 200 is wasteful in local mode.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint under ``folder``.

    Spark replays the uncommitted batch after a restart, so ``process`` must be idempotent, even
    if the previous attempt only partially completed.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def stream(self, reader: DataStreamReader, input_path: str) -> DataFrame:
        """Build the streaming DataFrame to process."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the output tables."""

    def start(
        self,
        input_path: str,
        interval: str | None = None,
        files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Poll ``input_path`` every ``interval`` (e.g. ``"1 minute"``). If omitted, process available files and stop."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.process(batch_df, batch_id)

        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        stream_df = self.stream(reader, input_path)
        writer = stream_df.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _apply_state_store_settings(self.spark):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(
        self, input_path: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH
    ) -> None:
        """Process the files that have arrived since the last run, blocking until complete."""
        self.start(input_path, files_per_batch=files_per_batch).awaitTermination()


class TableStreamJob(StreamJob):
    """Base class for jobs that stream Parquet files using the declared schema for ``table_name``."""

    table_name: str

    def stream(self, reader: DataStreamReader, input_path: str) -> DataFrame:
        return reader.schema(TABLE_SCHEMAS[self.table_name]).parquet(input_path)
