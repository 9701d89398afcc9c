"""Streaming ingestion of CSV files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from chartfold.operators.frames import union_all
from chartfold.session import map_concurrently
from chartfold.sources.csv_drops import SOURCE_FILE, Drops, land
from chartfold.sources.schemas import SOURCES, Source
from chartfold.sources.tables import read_batches, write_batch
from chartfold.streaming.job import StreamJob

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class FileLanding(StreamJob):
    """Appends the records from each new file to Bronze, tagged with their source file.

    Files must arrive atomically, e.g. via a rename. The stream carries only file paths, at most
    ``files_per_batch`` at a time. The batch reader loads the contents, so each file is parsed using
    its own header and accepted or rejected exactly as in a batch run.
    """

    def __init__(self, spark: SparkSession, folder: str, line_sep: str | None = None):
        super().__init__(spark, folder)
        self.line_sep = line_sep

    def stream(self, reader: DataStreamReader, input_path: str) -> DataFrame:
        files_df = (
            reader.format("binaryFile")
            .schema(_LISTING_SCHEMA)
            .option("recursiveFileLookup", "true")
            .load(input_path)
        )
        return files_df.select(F.lit(input_path).alias("inbox"), "path")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_files = batch_df.collect()
        if not new_files:
            return
        ingestion_result = land(
            self.spark,
            Drops(new_files[0].inbox, self.line_sep),
            [file.path for file in new_files],
        )
        tables = {
            source.folder: df for source, df in zip(SOURCES, ingestion_result.datasets)
        }
        tables["refused_files"] = ingestion_result.refused
        map_concurrently(
            self.spark,
            lambda name: write_batch(
                tables[name], f"{self.folder}/bronze/{name}", batch_id
            ),
            tables,
        )

    def records(self, source: Source, batch_id: int | None = None) -> DataFrame:
        """Read a source's Bronze records, including ``source_file``, for one or all batches."""
        schema = ", ".join(f"{name} string" for name in (*source.columns, SOURCE_FILE))
        return read_batches(
            self.spark, f"{self.folder}/bronze/{source.folder}", schema, batch_id
        )

    def result(self) -> DataFrame:
        """Return the record, null value and character counts for each ingested file."""
        record_stats = [
            self.records(source).selectExpr(
                f"'{source.name}' AS dataset",
                SOURCE_FILE,
                " + ".join(f"int({name} IS NULL)" for name in source.columns)
                + " AS nulls",
                " + ".join(f"coalesce(length({name}), 0L)" for name in source.columns)
                + " AS characters",
            )
            for source in SOURCES
        ]
        return (
            union_all(record_stats)
            .groupBy("dataset", SOURCE_FILE)
            .agg(
                F.count("*").alias("record_count"),
                F.sum("nulls").alias("null_values"),
                F.sum("characters").alias("char_count"),
            )
        )
