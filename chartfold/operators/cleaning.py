"""Clean raw Bronze strings into Silver values.

Every transformation is a single projection: no rows are dropped, invalid values never fail the job,
and unknown columns pass through. All of them work on both streaming and batch DataFrames.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartfold.functions.codes import opposition_code, sex_code, status_code
from chartfold.functions.dates import normalize_date
from chartfold.functions.identifiers import patient_number
from chartfold.functions.names import parse_name_list
from chartfold.functions.text import canonical_text
from chartfold.sources.schemas import (
    ADDRESSES,
    OPPOSITION_ANSWERS,
    CROSSWALK,
    PATIENTS,
    Datasets,
    Source,
)


def _clean_country(text: Column) -> Column:
    return canonical_text(text, collapse=False)


CLEANING_RULES = {
    PATIENTS: {
        "ipp": patient_number,
        "nom_naissance": canonical_text,
        "nom_usuel": canonical_text,
        "prenoms": parse_name_list,
        "date_naissance": normalize_date,
        "sexe": sex_code,
        "date_deces": normalize_date,
        "date_fin_validite": normalize_date,
    },
    ADDRESSES: {
        "ipp": patient_number,
        "ville": canonical_text,
        "pays": _clean_country,
        "date_debut": normalize_date,
        "date_fin": normalize_date,
    },
    CROSSWALK: {
        "ipp": patient_number,
        "statut": status_code,
        "ipp_principal": patient_number,
        "date_modification": normalize_date,
    },
    OPPOSITION_ANSWERS: {
        "ipp": patient_number,
        "opposition": opposition_code,
        "date_recueil": normalize_date,
    },
}


@cache
def cleaned_columns(source: Source) -> dict[str, Column]:
    """Return the Silver expression for each column with a rule. Cached, as streams call this every micro-batch."""
    return {name: rule(F.col(name)) for name, rule in CLEANING_RULES[source].items()}


def parse_patient_numbers(rows: DataFrame, *columns: str) -> DataFrame:
    """Parse the given string columns as patient numbers."""
    return rows.withColumns({name: patient_number(F.col(name)) for name in columns})


def clean_patients(rows: DataFrame) -> DataFrame:
    """Parse the patient number and given names, and normalize family names, sex code and dates (ISO)."""
    return rows.withColumns(cleaned_columns(PATIENTS))


def clean_addresses(rows: DataFrame) -> DataFrame:
    """Parse the patient number and normalize city, country and dates (ISO). Line, postal code and type are unchanged."""
    return rows.withColumns(cleaned_columns(ADDRESSES))


def clean_crosswalk(rows: DataFrame) -> DataFrame:
    """Parse the patient numbers, normalize status code and date (ISO), and add a non-null ``is_deprecated``."""
    cleaned = rows.withColumns(cleaned_columns(CROSSWALK))
    return cleaned.withColumn("is_deprecated", F.col("statut").eqNullSafe("DEPRECIE"))


def clean_answers(rows: DataFrame) -> DataFrame:
    """Parse the patient number and normalize the O/N code and date (ISO) of research opt-out answers."""
    return rows.withColumns(cleaned_columns(OPPOSITION_ANSWERS))


def clean_messages(feed: DataFrame) -> DataFrame:
    """Apply the patient cleaning rules to feed messages and default a null ``withdrawn`` to false."""
    return clean_patients(feed).withColumn(
        "withdrawn", F.col("withdrawn").eqNullSafe(True)
    )


def clean_datasets(bronze: Datasets) -> Datasets:
    """Clean all Bronze datasets to build the Silver layer."""
    return Datasets(
        clean_patients(bronze.patients),
        clean_addresses(bronze.addresses),
        clean_crosswalk(bronze.crosswalk),
        clean_answers(bronze.answers),
    )
