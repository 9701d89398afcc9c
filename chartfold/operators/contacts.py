"""Clean and validate each person's phone numbers, e-mail addresses and external identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartfold.functions.contacts import email_address, phone_number
from chartfold.functions.identifiers import (
    NATIONAL_ID_TYPES,
    normalize_identifier,
    is_valid_national_id,
    patient_number,
)
from chartfold.functions.text import canonical_text, lookup_key
from chartfold.operators.crosswalk import attach_person_to_rows
from chartfold.operators.frames import filter_without_pushdown
from chartfold.operators.skew import HotKeys


def get_valid_telecoms(telecoms: DataFrame) -> DataFrame:
    """Return well-formed phone numbers and e-mail addresses as ``ipp``, ``contact_system``, ``contact_value``."""
    system = lookup_key(F.col("channel"))
    contact = F.col("contact")
    value = F.when(system == "phone", phone_number(contact)).when(
        system == "email", email_address(contact)
    )
    cleaned = telecoms.select(
        patient_number(F.col("ipp")).alias("ipp"),
        system.alias("contact_system"),
        value.alias("contact_value"),
    )
    return filter_without_pushdown(cleaned, "contact_value IS NOT NULL")


def _clean_identifiers(external_ids: DataFrame) -> DataFrame:
    return external_ids.select(
        patient_number(F.col("ipp")).alias("ipp"),
        canonical_text(F.col("id_type")).alias("id_type"),
        normalize_identifier(F.col("id_value")).alias("id_value"),
    ).filter("id_type != '' AND id_value != ''")


def get_usable_identifiers(external_ids: DataFrame) -> DataFrame:
    """Return cleaned identifiers as ``ipp``, ``id_type``, ``id_value``, excluding invalid national IDs."""
    is_national_id = F.col("id_type").isin(*NATIONAL_ID_TYPES)
    return _clean_identifiers(external_ids).filter(
        ~is_national_id | is_valid_national_id(F.col("id_value"))
    )


def get_national_identifiers(
    external_ids: DataFrame, valid_only: bool = True
) -> DataFrame:
    """Return cleaned national IDs of either type as ``ipp``, ``id_value``."""
    identifiers = (
        get_usable_identifiers(external_ids)
        if valid_only
        else _clean_identifiers(external_ids)
    )
    return identifiers.filter(F.col("id_type").isin(*NATIONAL_ID_TYPES)).drop("id_type")


def get_distinct_values_per_person(
    df: DataFrame, links: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Replace ``ipp`` with ``patient_id`` and deduplicate per person. Pass known ``hot`` keys to skip sampling ``df``."""
    return (
        attach_person_to_rows(df, links, hot)
        .select("patient_id", *df.drop("ipp").columns)
        .distinct()
    )
