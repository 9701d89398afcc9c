"""Table readers and writers. Each writer overwrites its output directory and returns the written data."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartfold.sources import files
from chartfold.sources.schemas import TABLE_SCHEMAS, check_columns

# RFC 4180 quoting, preserving leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable (one task reads each file), so cap their size.
_CSV_RECORDS_PER_FILE = 1_000_000

_REPARTITION_MIN_BYTES = 512 * 2**10
_ROW_GROUP_BYTES = 128 * 2**20
_MAX_READ_PARTITIONS = 64


def read_repartitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, repartitioning if needed for expensive per-row processing.

    A file with a single row group would be read by one task, so it is repartitioned across the
    available cores. Larger tables are returned without a shuffle.
    """
    df = spark.read.parquet(path)
    if (
        _REPARTITION_MIN_BYTES
        <= (files.get_file_size(spark, path) or 0)
        <= _ROW_GROUP_BYTES
    ):
        return df.repartition(
            min(spark.sparkContext.defaultParallelism, _MAX_READ_PARTITIONS)
        )
    return df


def read_table(
    spark: SparkSession, path: str, table_name: str, repartition: bool = False
) -> DataFrame:
    """Read a Parquet file or directory, optionally repartition it, and validate the table's required columns."""
    return check_columns(
        read_repartitioned(spark, path) if repartition else spark.read.parquet(path),
        table_name,
    )


def create_empty_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Return an empty DataFrame with the source table's schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet()


def create_local_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so its size is known and no Python worker starts."""
    parsed_schema = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(parsed_schema.names)
    }
    return spark.createDataFrame(pa.table(columns), parsed_schema)


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as Parquet."""
    rows.write.mode("overwrite").parquet(path, compression=files.HIGH_COMPRESSION_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_batch(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Append one batch to a Parquet table idempotently. Rewriting a ``batch_id`` overwrites that batch."""
    return write_parquet(rows, f"{path}/batch={batch_id}")


def read_batches(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_id: int | None = None,
) -> DataFrame:
    """Read one or all batches written by ``write_batch``. Return an empty DataFrame if none exist yet."""
    path = path if batch_id is None else f"{path}/batch={batch_id}"
    paths = [path] if files.exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def write_lines(
    rows: DataFrame, path: str, column: str = "json", gzip: bool = False
) -> DataFrame:
    """Write a string column to text files, one value per line, with optional ``gzip`` compression."""
    rows.select(column).write.mode("overwrite").text(
        path, compression="gzip" if gzip else None
    )
    return rows.sparkSession.read.text(path, lineSep="\n").toDF(column)


def write_table_and_lines(rows: DataFrame, folder: str) -> DataFrame:
    """Write all columns to ``table`` as Parquet for querying, and the ``json`` column to ``lines`` for export."""
    written_df = write_parquet(rows, f"{folder}/table")
    write_lines(written_df, f"{folder}/lines")
    return written_df


def write_json(
    rows: DataFrame, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Write each row as a JSON object. ``schema`` overrides the schema used to read the output back."""
    rows.write.mode("overwrite").json(path, ignoreNullFields=True)
    return rows.sparkSession.read.json(path, schema or rows.schema, mode="FAILFAST")


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write flat rows as UTF-8 CSV files with headers. Empty strings are read back as null."""
    writer = rows.write.mode("overwrite").options(
        maxRecordsPerFile=_CSV_RECORDS_PER_FILE, **_CSV_OPTIONS
    )
    writer.csv(path)
    reader = rows.sparkSession.read.options(
        multiLine="true", mode="FAILFAST", **_CSV_OPTIONS
    )
    return reader.schema(rows.schema).csv(path)
