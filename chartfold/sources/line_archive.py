"""Process CSV deliveries archived as a table with one row per line, and restore them as files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartfold.operators.csv_records import FILE_KEY, LINE_COLUMNS, assemble_records
from chartfold.operators.skew import (
    find_hot_keys,
    get_hot_key_threshold,
    with_group_aggregates,
)
from chartfold.sources import files
from chartfold.sources.csv_drops import SOURCE_FILE, Drops

# In the archive only a line feed ends a line; a carriage return is data.
LINE_SEP = "\n"

_BLOCK_BITS = 16
_PARTITION_COLUMNS = ("dataset", "delivery", "part")


def split_archive_into_blocks(
    archive: DataFrame, block_bits: int = _BLOCK_BITS
) -> DataFrame:
    """Assign each line to a block. Line IDs are unique, so a block holds at most ``2**block_bits`` lines."""
    return archive.withColumn("block", F.shiftright("line_id", block_bits)).select(
        *LINE_COLUMNS
    )


def _to_safe_folder_name(name: Column) -> Column:
    """Return the name if it is valid on every file system, otherwise its hash."""
    return F.when(name.rlike(r"\A[a-z0-9_.-]{1,100}\z"), name).otherwise(
        F.concat(F.lit("~"), F.sha2(name, 256))
    )


def _assign_single_part(lines: DataFrame) -> DataFrame:
    return lines.select(*LINE_COLUMNS, F.lit(0).cast("bigint").alias("part"))


def _in_parts(lines: DataFrame) -> DataFrame:
    """Hash-partition large files into parts, keeping records intact and replicating the header to each part."""
    aggregates = {"header_id": F.min("line_id"), "records": F.count("*")}
    records = with_group_aggregates(
        assemble_records(lines), FILE_KEY, aggregates, find_hot_keys(lines, FILE_KEY)
    )
    num_parts = F.ceil(F.col("records") / get_hot_key_threshold(lines))
    is_header = F.col("line_id") == F.col("header_id")
    target_parts = F.when(is_header, F.sequence(F.lit(0), num_parts - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("line_id"), num_parts))
    )
    return records.select(*LINE_COLUMNS, F.explode(target_parts).alias("part"))


def restore(lines: DataFrame, folder: str, mode: str = "errorifexists") -> Drops:
    """Write the archived files as a drop folder, each under ``dataset=<source>/delivery=<file name>/part=<n>/``.

    A file too large for one task has its records split across several parts.
    """
    with_parts = find_hot_keys(lines, FILE_KEY).split(
        lines, usual=_assign_single_part, hot=_in_parts
    )
    partition_values = {
        "dataset": _to_safe_folder_name(F.col("dataset")),
        "delivery": _to_safe_folder_name(F.col("file_name")),
    }
    sorted_lines = (
        with_parts.withColumns(partition_values)
        .repartition(*_PARTITION_COLUMNS)
        .sortWithinPartitions(*_PARTITION_COLUMNS, "line_id")
    )
    sorted_lines.select(*_PARTITION_COLUMNS, "line_text").write.mode(mode).partitionBy(
        *_PARTITION_COLUMNS
    ).text(folder)
    return Drops(folder, LINE_SEP)


def restore_if_missing(lines: DataFrame, folder: str) -> Drops:
    """Restore the archive into a content-addressed subfolder, unless an earlier run already did."""
    (digest,) = lines.selectExpr("hex(coalesce(bit_xor(xxhash64(*)), 0))").first()
    target_folder = f"{folder}/{digest}"
    if files.exists(lines.sparkSession, f"{target_folder}/_SUCCESS"):
        return Drops(target_folder, LINE_SEP)
    return restore(lines, target_folder, mode="overwrite")


def with_archived_name(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the archive's original ``file_name`` to each row, matching on ``dataset`` and restored ``source_file``."""
    file_names = (
        lines.select(*FILE_KEY)
        .distinct()
        .withColumn("delivery", _to_safe_folder_name(F.col("file_name")))
    )
    delivery = F.regexp_extract(
        SOURCE_FILE, r"/delivery=([^/]+)/part=[0-9]+/[^/]+\z", 1
    )
    return (
        df.withColumn("delivery", delivery)
        .join(file_names, ["dataset", "delivery"])
        .drop("delivery")
    )
