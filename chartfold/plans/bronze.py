"""Validate and ingest the CSV files archived in ``csv_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartfold.lake import Lake
from chartfold.operators.csv_records import check_headers, find_ragged_records
from chartfold.operators.frames import union_all
from chartfold.plans.inputs import SourceTables, output_path
from chartfold.sources.csv_drops import Drops
from chartfold.sources.line_archive import restore, restore_if_missing
from chartfold.sources.schemas import SOURCES
from chartfold.sources.scratch import new_scratch_path
from chartfold.sources.tables import write_parquet


def _restore_drops(spark: SparkSession, folder: str, output: str | None) -> Drops:
    lines = SourceTables(spark, folder).csv_lines
    return (
        restore_if_missing(lines, f"{output}/restored")
        if output
        else restore(lines, new_scratch_path(spark, "drops"))
    )


def bronze_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest the CSV files into Bronze Parquet as string columns and return each ingested record's values.

    Bronze preserves the raw data so that downstream layers can be rebuilt without the source files. A file
    with a missing or duplicate header column is rejected entirely and listed in ``bronze/refused_files``.
    """
    bronze = Lake(spark, output_path(spark, output)).build_bronze(
        _restore_drops(spark, folder, output)
    )
    return union_all(
        [
            df.select(
                F.lit(source.name).alias("dataset"),
                F.array(*source.columns).alias("field_values"),
            )
            for source, df in zip(SOURCES, bronze)
        ]
    )


def csv_to_fhir_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run Bronze, Silver and Gold in order, from CSV files to Patient NDJSON, and return the documents.

    Each layer reads the persisted upstream layer and rejects it if it is partially written. A rerun with
    the same ``output`` resumes after the last completed layer.
    """
    lake = Lake(spark, output_path(spark, output))
    lake.build(_restore_drops(spark, folder, output))
    return lake.documents()


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each file's header against its source schema to show which files ingestion will reject.

    Returns one row per file with its missing and extra columns, its number of unnamed columns, and whether
    the columns are ``reordered`` and the file is ``accepted``.
    """
    return check_headers(SourceTables(spark, folder).csv_lines).drop("header", "cells")


def csv_ragged_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report the records that ingestion silently pads with nulls or truncates.

    A record with too many or too few values usually has a stray comma, which shifts the remaining values
    into the wrong columns. Each record is reported verbatim, with its file and starting line.
    """
    report = find_ragged_records(SourceTables(spark, folder).csv_lines)
    return write_parquet(report, output_path(spark, output, "reports/ragged_records"))
