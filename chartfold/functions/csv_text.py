"""Parse raw CSV text in cases that Spark's reader does not support.

The reader needs a known column count and must start at a record boundary. These expressions
split records with an unknown number of fields and detect lines that end mid-record.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for the contents of a quoted field, keyed by escape character. The quantifiers are
# possessive so that matching takes linear time and constant stack space for any field length.
_QUOTED_TEXT_PATTERNS = {'"': r'(?:[^"]++|"")*+', "\\": r'(?:[^"\\]++|\\"|\\)*+'}


def _field_pattern(escape: str) -> str:
    """Return a regex for a complete field. A field is quoted only if its first character is a quote."""
    return rf'(?:"{_QUOTED_TEXT_PATTERNS[escape]}"|(?!"))[^,]*+'


def _unclosed_field_pattern(escape: str) -> str:
    return rf'"{_QUOTED_TEXT_PATTERNS[escape]}\z'


def extract_raw_fields(record: Column, escape: str) -> Column:
    """Extract a record's raw fields, preserving quotes and empty fields, including trailing ones."""
    pattern = f",({_field_pattern(escape)}|{_unclosed_field_pattern(escape)})"
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(pattern), 1)


def split_record(record: Column, escape: str) -> Column:
    """Split a record into unquoted fields."""

    def unquote(value: Column) -> Column:
        inner = F.substring(value, 2, F.length(value) - 2)
        unescaped = F.replace(inner, F.lit(escape + '"'), F.lit('"'))
        return F.when(value.rlike(r'(?s)\A".*"\z'), unescaped).otherwise(value)

    return F.transform(extract_raw_fields(record, escape), unquote)


def ends_inside_quotes(
    line: Column, escape: str, starts_inside: bool = False
) -> Column:
    """Return whether the line ends inside a quoted field."""
    text = F.concat(F.lit('"'), line) if starts_inside else line
    return text.rlike(
        rf"\A(?:{_field_pattern(escape)},)*+{_unclosed_field_pattern(escape)}"
    )
