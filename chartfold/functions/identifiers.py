"""Parse and validate patient numbers and national IDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NATIONAL_ID_TYPES = ("NIR", "INS")

_INTEGER_PATTERN = r"\A[\x00-\x20\x7f]*+[+-]?+[0-9]++[\x00-\x20\x7f]*+\z"


def patient_number(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer, returning null for invalid input.

    Surrounding whitespace and control characters are ignored. The format is checked first because a
    failed cast costs a JVM exception.
    """
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def normalize_identifier(text: Column) -> Column:
    """Uppercase an identifier and remove spaces, dots and hyphens."""
    return F.upper(F.translate(text, " .-", ""))


def has_national_id_format(value: Column) -> Column:
    """Return whether a normalized identifier is exactly 15 ASCII digits."""
    return value.rlike(r"\A[0-9]{15}\z")


def is_valid_national_id(value: Column) -> Column:
    """Return whether the value is 13 digits followed by their two mod-97 check digits. Never returns null."""
    base_number = F.substring(value, 1, 13).try_cast("bigint")
    check_digits = F.substring(value, 14, 2).try_cast("bigint")
    return F.when(
        has_national_id_format(value), check_digits == 97 - base_number % 97
    ).otherwise(False)
