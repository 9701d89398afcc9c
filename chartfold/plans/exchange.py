"""Export persons as FHIR and other formats, and ingest FHIR resources from partners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartfold.fhir import exchange
from chartfold.fhir.bundles import DEFAULT_PAGE_SIZE, build_collection_bundles
from chartfold.fhir.profile import summarize_findings, validate_profile
from chartfold.fhir.resource import (
    DEFAULT_STYLE,
    PATIENT_SCHEMA,
    DocumentStyle,
    build_patient_documents,
    build_patient_resources,
    persons_from_resources,
    with_patient_id,
)
from chartfold.fhir.rules import validate
from chartfold.fhir.search import build_search_terms, write_index
from chartfold.operators.contacts import get_usable_identifiers, get_valid_telecoms
from chartfold.operators.persons import consolidate, build_flat_persons
from chartfold.plans.inputs import SourceTables, output_path
from chartfold.sources.tables import (
    write_csv,
    write_json,
    write_lines,
    write_parquet,
    write_table_and_lines,
)


def _build_documents(spark: SparkSession, folder: str) -> DataFrame:
    return build_patient_documents(consolidate(SourceTables(spark, folder).silver))


def fhir_extended_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    system_prefix: str = DEFAULT_STYLE.identifier_system_prefix,
) -> DataFrame:
    """Write extended Patient NDJSON with secondary identifiers, phones, emails and address lines as arrays."""
    tables = SourceTables(spark, folder)
    persons = consolidate(
        tables.silver,
        telecoms=get_valid_telecoms(tables.raw("telecoms")),
        identifiers=get_usable_identifiers(tables.raw("external_ids")),
    )
    documents = build_patient_documents(
        persons,
        DocumentStyle(identifier_system_prefix=system_prefix, line_as_list=True),
    )
    return with_patient_id(
        write_lines(
            documents, output_path(spark, output, "gold/patients_fhir_extended")
        )
    )


def fhir_search_index(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the index for searching extended documents by name, date, gender, address, contact or identifier.

    Names and address fields are normalized to ignore case, accents and punctuation. ``match_count`` lets an
    API start a multi-parameter search with the most selective term.
    """
    tables = SourceTables(spark, folder)
    telecoms = get_valid_telecoms(tables.raw("telecoms"))
    identifiers = get_usable_identifiers(tables.raw("external_ids"))
    terms = build_search_terms(tables.silver, telecoms, identifiers)
    return write_index(terms, output_path(spark, output, "gold/search_index"))


def export_json_resources(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the resources as a nested JSON dataset and return the persons read back with the declared schema."""
    resources = build_patient_resources(
        consolidate(SourceTables(spark, folder).silver)
    ).select("resource.*")
    return persons_from_resources(
        write_json(
            resources, output_path(spark, output, "exports/json"), PATIENT_SCHEMA
        )
    )


def export_flat_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one flat CSV record per person, for users without FHIR tools, and return the records read back."""
    return write_csv(
        build_flat_persons(SourceTables(spark, folder).silver),
        output_path(spark, output, "exports/csv"),
    )


def fhir_bundle_pages(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Paginate the documents into numbered Bundles, written as NDJSON and as a table for page lookups by ID."""
    pages = build_collection_bundles(_build_documents(spark, folder), page_size)
    return write_table_and_lines(pages, output_path(spark, output, "exports/bundles"))


def fhir_conformance_gate(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish valid documents, quarantine invalid ones and return the validation result for each.

    Validation runs on the serialized JSON, so exactly what was validated is published. An address line given
    as a string is reported in ``broken_rules`` but does not block publication.
    """
    return exchange.publish(
        _build_documents(spark, folder), output_path(spark, output, "gold/gate")
    )


def fhir_profile_validation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate documents against the full FHIR R4 Patient definition; return one row per path and violated rule.

    Writes these findings and a summary that separates systematic format errors from record-level errors.
    """
    report_path = output_path(spark, output, "reports/profile")
    findings = write_parquet(
        validate_profile(_build_documents(spark, folder), "patient_id", "json"),
        f"{report_path}/findings",
    )
    write_parquet(summarize_findings(findings, "patient_id"), f"{report_path}/summary")
    return findings


def fhir_validate_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report the exchange rules violated by each NDJSON line received from a partner.

    The rules require a Patient with an ID, complete identifiers, an official name and a narrative. Gender,
    birth date and the address list must be well-formed, and reserved URLs are not allowed. An unparseable
    line violates only the ``json`` rule.
    """
    validated = validate(
        SourceTables(spark, folder).raw("partner_resources", spread=True), "json_line"
    )
    findings = validated.select(
        "line_id", F.explode_outer("broken").alias("rule_name")
    ).dropna()
    return write_parquet(
        findings, output_path(spark, output, "reports/partner_findings")
    )


def fhir_load_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load valid partner NDJSON lines into a typed table with the latest version of each resource.

    The latest version is the line received last. Rejected lines are quarantined with the rules they violate.
    """
    lines = SourceTables(spark, folder).raw("partner_resources", spread=True)
    return exchange.load(lines, output_path(spark, output, "partners"))
