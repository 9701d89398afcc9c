"""Normalize and validate phone numbers and email addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartfold.functions.text import lookup_key


def phone_number(text: Column) -> Column:
    """Normalize a phone number to an optional ``+`` and 8 to 15 digits, or null if invalid."""
    normalized = F.regexp_replace(F.translate(text, " .-()", ""), r"\A00", "+")
    return F.regexp_substr(normalized, F.lit(r"\A\+?[0-9]{8,15}\z"))


def email_address(text: Column) -> Column:
    """Return the lowercased address if it has text on both sides of a single ``@``, otherwise null."""
    return F.regexp_substr(lookup_key(text), F.lit(r"\A[^@\s]++@[^@\s]++\z"))
