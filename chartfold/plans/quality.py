"""Data quality reports for the source data and each layer's transformations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartfold.operators.frames import union_all
from chartfold.operators.opposition import find_conflicting_answers
from chartfold.operators.persons import consolidate
from chartfold.plans.inputs import SourceTables, output_path
from chartfold.quality import identity_audits, plausibility, profiles, reconciliation
from chartfold.sources.schemas import ADDRESSES, OPPOSITION_ANSWERS, PATIENTS
from chartfold.sources.tables import write_parquet


def _write_report(df: DataFrame, output: str | None, name: str) -> DataFrame:
    return write_parquet(df, output_path(df.sparkSession, output, f"reports/{name}"))


def layer_reconciliation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Reconcile row counts from Bronze to Gold, and fail if they do not balance.

    Each row has no parseable IPP, is matched to a published person, or is unmatched. ``gold_items``
    counts the resulting persons, address entries or opt-outs.
    """
    report = reconciliation.reconcile(SourceTables(spark, folder).silver)
    return reconciliation.check_balance(_write_report(report, output, "reconciliation"))


def layer_null_profile(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count rows, nulls and blanks in every column of Bronze, Silver and the Gold persons."""
    tables = SourceTables(spark, folder)
    # The profile ignores array contents, so blank the address fields to keep each person's address array small.
    blank_address_cols = dict.fromkeys(
        ("ligne_adresse", "code_postal", "ville", "pays"), F.lit("")
    )
    persons = consolidate(
        tables.silver._replace(
            addresses=tables.silver.addresses.withColumns(blank_address_cols)
        )
    )
    layers = {
        "bronze": tables.bronze.by_name(),
        "silver": tables.silver.by_name(),
        "gold": {"gold_persons": persons},
    }
    layer_profiles = [
        profiles.profile_nulls(datasets).select(F.lit(layer).alias("layer"), "*")
        for layer, datasets in layers.items()
    ]
    return _write_report(union_all(layer_profiles), output, "null_profile")


def silver_lost_values(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report the invalid IPPs, unparseable dates and unknown codes that cleaning sets to null.

    Each raw value is listed with its row count, so frequent ones can be fixed at the source or mapped
    to a code.
    """
    return _write_report(
        profiles.find_nullified_values(SourceTables(spark, folder).bronze),
        output,
        "lost_values",
    )


def date_format_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the formats used in each date column, with the date range for each format."""
    return profiles.profile_date_formats(SourceTables(spark, folder).bronze)


def date_coherence(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    extracted_on: date = date(2025, 1, 1),
) -> DataFrame:
    """Report dates that are inconsistent with each other, the person's lifespan or the extraction date.

    Rows are counted per dataset, IPP and rule: ``death_before_birth``, ``validity_before_birth``,
    ``end_before_start`` for an address, ``future``, and ``outside_life`` for an address start or opt-out
    answer dated before the person's birth or after their death.
    """
    return _write_report(
        plausibility.find_inconsistent_dates(
            SourceTables(spark, folder).silver, extracted_on
        ),
        output,
        "date_coherence",
    )


def postal_code_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing or malformed French postal codes and suggest replacements.

    An address without a country is treated as French. The suggestion is the city's most frequent
    five-digit code; no addresses are modified.
    """
    return plausibility.find_invalid_postal_codes(SourceTables(spark, folder).addresses)


def national_id_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each national ID's format, checksum and demographics, and count the persons sharing it.

    The ``verdict`` is ``ok`` or the first failure among ``format``, ``check_key``, ``sex`` and
    ``birth``. A shared ID suggests a duplicate, a placeholder or the use of a relative's card.
    """
    tables = SourceTables(spark, folder)
    return plausibility.validate_national_ids(
        tables.raw("external_ids"), tables.masters, tables.links
    )


def crosswalk_anomalies(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report the duplicates, conflicts, chains and inconsistent statuses that one-hop resolution hides.

    An IPP may be ``repeated``, or ``conflicting`` if its rows map to different persons. It may reference
    an ``unknown_principal``, or form a ``chain`` if its principal also redirects. Status anomalies are
    ``deprecated_alone`` (no principal), ``live_redirect`` (redirects but not deprecated) and ``unknown_status``.
    """
    return _write_report(
        identity_audits.find_crosswalk_anomalies(SourceTables(spark, folder).crosswalk),
        output,
        "crosswalk_anomalies",
    )


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """List IPPs whose addresses or opt-out answers match no patient record and so appear in no document.

    ``holds_opposition`` flags the urgent cases, where an opt-out is not applied to any person.
    """
    return reconciliation.find_orphans(SourceTables(spark, folder).silver)


def excluded_persons(spark: SparkSession, folder: str) -> DataFrame:
    """List the persons dropped for a missing birth name, with their address count and opt-out status.

    ``other_name`` is a name from one of their other records, which a reviewer could use to restore them.
    """
    return reconciliation.find_nameless_persons(SourceTables(spark, folder).silver)


def repeated_patient_records(spark: SparkSession, folder: str) -> DataFrame:
    """Classify IPPs that have multiple records by duplicate type.

    ``copies`` are identical in the raw data and ``respellings`` after cleaning. For ``versions``, one record
    has the latest validity end date. In a ``conflict``, several share it, so only the tie-breaker decides.
    """
    return identity_audits.classify_duplicate_records(
        SourceTables(spark, folder).raw(PATIENTS.name)
    )


def merge_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find merged persons whose records disagree on name, sex or dates, which suggests an incorrect merge.

    Returns one row per person and conflicting ``trait``, with the surviving and most frequent values.
    """
    tables = SourceTables(spark, folder)
    return identity_audits.find_merge_conflicts(tables.patients, tables.crosswalk)


def opposition_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """List the persons who both opted out of and accepted research, with their latest answer.

    All of them remain opted out in Gold. Those whose ``latest_answer`` is ``N`` should be asked again.
    """
    tables = SourceTables(spark, folder)
    return find_conflicting_answers(tables.answers, tables.links)


def approx_column_distincts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of every source column using sketches, in one scan per table."""
    return profiles.estimate_distinct_counts(
        SourceTables(spark, folder).bronze.by_name()
    )


def approx_heavy_numbers(
    spark: SparkSession, folder: str, share: float = 0.0025
) -> DataFrame:
    """Find heavy hitters: catch-all IPPs with a disproportionate share of the records, addresses or answers.

    A sketch selects candidate IPPs and a second scan counts only those, so ``row_estimate`` is in fact
    exact.
    """
    tables = SourceTables(spark, folder)
    datasets = {
        PATIENTS.name: tables.patients,
        ADDRESSES.name: tables.addresses,
        OPPOSITION_ANSWERS.name: tables.answers,
    }
    return profiles.find_heavy_hitters(datasets, share)


def approx_feed_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each site's delivery delay percentiles, to help set streaming watermarks."""
    return profiles.estimate_delay_percentiles(
        SourceTables(spark, folder).raw("patient_feed")
    )
