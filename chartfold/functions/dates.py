"""Strict parsing of dates in multiple formats.

Dates are represented as ``yyyy-MM-dd`` strings, which sort chronologically and are what FHIR expects.
Results do not depend on the session's time zone, ANSI mode or parser policy.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_FORMAT = "yyyy-MM-dd"
# Source date formats, in the order they are tried.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "dd-MM-yyyy", "yyyy/MM/dd")
# Sentinel end date for open-ended periods.
END_OF_TIME = "9999-12-31"

_FIELD_PATTERNS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[01][0-9]", "dd": "[0-3][0-9]"}


def _format_to_regex(date_format: str) -> str:
    tokens = re.split("(yyyy|MM|dd)", date_format)
    if sorted(tokens[1::2]) != sorted(_FIELD_PATTERNS):
        raise ValueError(
            f"a date format needs yyyy, MM and dd once each: {date_format!r}"
        )
    return (
        r"\A"
        + "".join(_FIELD_PATTERNS.get(token, re.escape(token)) for token in tokens)
        + r"\z"
    )


def _reorder_to_iso(text: Column, date_format: str) -> Column:
    if date_format == ISO_FORMAT:
        return text
    return F.concat_ws(
        "-",
        *[
            text.substr(date_format.index(field) + 1, len(field))
            for field in _FIELD_PATTERNS
        ],
    )


def normalize_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Return an ISO date string if the text is a valid date that exactly matches one of ``formats``, otherwise null.

    The format is detected by regex before the date is validated. Trying a parser for each
    format instead would cost a JVM exception on every mismatch.
    """
    iso_text = F.coalesce(
        *[
            F.when(text.rlike(_format_to_regex(fmt)), _reorder_to_iso(text, fmt))
            for fmt in formats
        ]
    )
    return iso_text.try_cast("date").cast("string")


def detect_date_format(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Return the first format that matches the text, without checking that the date is valid."""
    return F.coalesce(
        *[F.when(text.rlike(_format_to_regex(fmt)), fmt) for fmt in formats]
    )


def coalesce_end_date(end_date: Column) -> Column:
    """Return the end date, or ``END_OF_TIME`` for an open-ended period."""
    return F.coalesce(end_date, F.lit(END_OF_TIME))


def to_epoch_days(iso_date: Column) -> Column:
    """Convert an ISO date string to days since 1970-01-01."""
    return F.unix_date(iso_date.cast("date"))


def year_of(iso_date: Column) -> Column:
    """Extract the year from an ISO date string as an integer."""
    return F.substring(iso_date, 1, 4).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact difference between two timestamps in fractional seconds."""
    return (end - start).cast("decimal(20,6)")
