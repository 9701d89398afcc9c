"""Consolidate patient numbers into persons, as individual steps and as end-to-end jobs."""

from pyspark.sql import DataFrame, SparkSession

from chartfold.lake import Lake
from chartfold.operators.addresses import find_near_duplicates, get_numbered_entries
from chartfold.operators.contacts import (
    get_usable_identifiers,
    get_valid_telecoms,
    get_distinct_values_per_person,
)
from chartfold.operators.crosswalk import resolve_numbers
from chartfold.operators.mappings import MappingTable
from chartfold.operators.opposition import compute_opposition_flags
from chartfold.operators.persons import consolidate
from chartfold.operators.survivorship import build_lineage
from chartfold.plans.inputs import SourceTables, output_path
from chartfold.sources.person_store import PersonStore


def gold_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Build and consolidate Silver, write one FHIR Patient per person as NDJSON and return the documents.

    Each document contains the person's master record, the distinct addresses across all their patient
    numbers, and an extension if they ever opted out of research.
    """
    lake = Lake(spark, output_path(spark, output))
    lake.build_silver(SourceTables(spark, folder).bronze)
    return lake.build_gold()


def gold_mapped_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write Patient NDJSON using codes from ``code_mappings``, so new source values can be mapped without a release."""
    tables = SourceTables(spark, folder)
    lake = Lake(
        spark,
        output_path(spark, output, "mapped"),
        mappings=MappingTable(tables.raw("code_mappings")),
    )
    lake.build_silver(tables.bronze)
    return lake.build_gold()


def ipp_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve every patient number in use to one or more persons through the crosswalk.

    A number maps to itself unless the crosswalk specifies a principal. ``is_deprecated`` is null for
    numbers missing from the crosswalk.
    """
    return resolve_numbers(SourceTables(spark, folder).silver)


def gold_master_records(spark: SparkSession, folder: str) -> DataFrame:
    """Select each person's master record, excluding persons whose top-ranked record has no birth name.

    Numbers missing from the crosswalk rank first, then active numbers, then deprecated ones. Ties go to
    the latest validity end date. ``source_ipp`` is the patient number of the surviving record.
    """
    return SourceTables(spark, folder).masters


def survivorship_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which of a person's numbers supplied the master record, and why each other number ranked lower.

    ``outcome`` is ``kept``, or the first criterion on which the number ranked lower: its crosswalk
    ``status``, its record's ``validity``, or a ``tie`` broken by the field values.
    """
    tables = SourceTables(spark, folder)
    return build_lineage(tables.patients, tables.crosswalk)


def gold_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """List each person's distinct addresses across all their patient numbers, ranked with current ones first.

    Rows are deduplicated on line, postal code, city, country and use, regardless of their dates.
    Persons without a patient record are included.
    """
    tables = SourceTables(spark, folder)
    return get_numbered_entries(tables.addresses, tables.links)


def gold_opposition(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each person's research consent answers into one flag that is true if they ever opted out."""
    tables = SourceTables(spark, folder)
    return compute_opposition_flags(tables.answers, tables.links)


def gold_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Build the typed table the documents are generated from: master record, nested addresses and opt-out flag."""
    return consolidate(SourceTables(spark, folder).silver)


def gold_telecoms(spark: SparkSession, folder: str) -> DataFrame:
    """List each person's distinct, well-formed phone numbers and email addresses."""
    tables = SourceTables(spark, folder)
    return get_distinct_values_per_person(
        get_valid_telecoms(tables.raw("telecoms")), tables.links
    )


def gold_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """List each person's distinct secondary identifiers; national IDs must have valid check digits."""
    tables = SourceTables(spark, folder)
    return get_distinct_values_per_person(
        get_usable_identifiers(tables.raw("external_ids")), tables.links
    )


def person_partitioned_store(
    spark: SparkSession, folder: str, output: str | None = None, partitions: int = 0
) -> DataFrame:
    """Write Silver records, addresses and answers by person and return each person's row counts and partition.

    A person's rows are co-located in one partition, so a single document or one partition's documents can be
    built without a full scan. If ``partitions`` is 0, the count is derived from the size of the crosswalk.
    """
    return PersonStore.write(
        SourceTables(spark, folder).silver,
        output_path(spark, output, "by_person"),
        partitions,
    ).census()


def address_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find each person's near-duplicate addresses, which differ only by abbreviation, accent or a missing field.

    Entries are matched on normalized street and city. ``same_as`` is the first matching entry in the
    person's list, which is the one a reviewer would keep.
    """
    return find_near_duplicates(gold_addresses(spark, folder))
