"""Silver-layer cleaning of the four source extracts, and code mapping from a lookup table."""

from pyspark.sql import DataFrame, SparkSession

from chartfold.lake import Lake
from chartfold.operators.mappings import (
    MappingTable,
    compute_mapping_impact,
    extract_coded_values,
    find_conflicting_codes,
)
from chartfold.plans.inputs import SourceTables, output_path
from chartfold.quality.profiles import profile_row_counts
from chartfold.sources.schemas import (
    ADDRESSES,
    OPPOSITION_ANSWERS,
    CROSSWALK,
    PATIENTS,
    Source,
)
from chartfold.sources.tables import write_parquet


def _store(df: DataFrame, source: Source, output: str | None) -> DataFrame:
    return write_parquet(
        df, output_path(df.sparkSession, output, f"silver/{source.folder}")
    )


def _load_coded_values(tables: SourceTables) -> DataFrame:
    return extract_coded_values(
        tables.raw(PATIENTS.name),
        tables.raw(OPPOSITION_ANSWERS.name),
        tables.raw(ADDRESSES.name),
    )


def silver_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Clean all four extracts into the Silver layer and return row counts per dataset.

    No rows are dropped, so ``row_count`` matches Bronze. The other counts show how many rows are
    duplicates after cleaning and how many have no parseable patient number.
    """
    silver = Lake(spark, output_path(spark, output)).build_silver(
        SourceTables(spark, folder).bronze
    )
    return profile_row_counts(silver.by_name())


def silver_patients(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Clean the patient records (patient number, names, sex and dates) and write them to Silver."""
    return _store(SourceTables(spark, folder).patients, PATIENTS, output)


def silver_addresses(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Clean the addresses (patient number, city, country and dates) and write them to Silver."""
    return _store(SourceTables(spark, folder).addresses, ADDRESSES, output)


def silver_ipp(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Clean the crosswalk (patient numbers, status, deprecation flag and date) and write it to Silver."""
    return _store(SourceTables(spark, folder).crosswalk, CROSSWALK, output)


def silver_opposition(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Clean the research opt-out answers (patient number, O/N code and date) and write them to Silver."""
    return _store(SourceTables(spark, folder).answers, OPPOSITION_ANSWERS, output)


def mapping_table_codes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Recode sex, opposition and address type using ``code_mappings``, and report conflicting mappings.

    Matching ignores case and leading or trailing spaces. Unmapped address types default to ``home``;
    other unmapped values get a null code.
    """
    tables = SourceTables(spark, folder)
    mappings = tables.raw("code_mappings")
    write_parquet(
        find_conflicting_codes(mappings),
        output_path(spark, output, "reports/rival_codes"),
    )
    return MappingTable(mappings).recode(_load_coded_values(tables)).drop("in_table")


def mapping_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report the impact on each raw value of switching from the built-in code lists to ``code_mappings``.

    ``changed`` flags values whose code would differ. Values with ``in_table`` false still need a
    mapping and can be prioritized by ``row_count``.
    """
    tables = SourceTables(spark, folder)
    return compute_mapping_impact(
        _load_coded_values(tables), tables.raw("code_mappings")
    )
