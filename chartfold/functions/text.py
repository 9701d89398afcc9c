"""Text normalization, from light cleanup for storage to aggressive folding for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# French accented uppercase letters and their unaccented equivalents, aligned by position.
ACCENTED_LETTERS = "ÀÂÄÇÉÈÊËÎÏÔÖÙÛÜŸ"
UNACCENTED_LETTERS = "AAACEEEEIIOOUUUY"

# Common street type abbreviations and their expansions, uppercased and unaccented.
STREET_ABBREVIATIONS = {
    "R": "RUE",
    "AV": "AVENUE",
    "BD": "BOULEVARD",
    "ALL": "ALLEE",
    "IMP": "IMPASSE",
    "PL": "PLACE",
    "CH": "CHEMIN",
}


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    # Most values are already clean, and this check costs a third as much as the replacement.
    needs_cleanup = text.contains("  ") | text.rlike(r"[\t-\r]")
    return F.trim(
        F.when(needs_cleanup, F.regexp_replace(text, r"\s+", " ")).otherwise(text)
    )


def canonical_text(text: Column, collapse: bool = True) -> Column:
    """Uppercase and trim the text. If ``collapse`` is set, also collapse internal whitespace."""
    return F.upper(collapse_whitespace(text) if collapse else F.trim(text))


def lookup_key(text: Column) -> Column:
    """Trim spaces and lowercase a free-text code for use as a lookup key."""
    return F.lower(F.trim(text))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def is_not_blank(text: Column) -> Column:
    """Return whether the text contains a non-space character. Null input returns false."""
    return F.coalesce(F.trim(text) != "", F.lit(False))


def _to_unaccented_upper(text: Column) -> Column:
    return F.replace(
        F.translate(F.upper(text), ACCENTED_LETTERS, UNACCENTED_LETTERS),
        F.lit("Œ"),
        F.lit("OE"),
    )


def fold(text: Column) -> Column:
    """Normalize text to unaccented uppercase letters and digits so that variants of a name compare equal.

    Null input returns an empty string.
    """
    return F.coalesce(
        F.regexp_replace(_to_unaccented_upper(text), "[^A-Z0-9]+", ""), F.lit("")
    )


def street_key(line: Column) -> Column:
    """Build a match key for a street address by normalizing each word and expanding abbreviations."""
    normalized = F.replace(
        _to_unaccented_upper(line), F.lit("\N{NO-BREAK SPACE}"), F.lit(" ")
    )
    words = F.array_remove(
        F.split(F.regexp_replace(normalized, "[^A-Z0-9 ]+", ""), " "), ""
    )
    expansions = F.map_from_arrays(
        F.lit(list(STREET_ABBREVIATIONS)), F.lit(list(STREET_ABBREVIATIONS.values()))
    )
    return F.array_join(
        F.transform(
            words, lambda word: F.coalesce(F.try_element_at(expansions, word), word)
        ),
        " ",
    )


def labels_where(conditions: dict[str, Column]) -> Column:
    """Return the labels whose condition is true, in the given order. Null is treated as false."""
    # Avoid array_compact, which makes Spark interpret the conditions instead of using codegen.
    return F.array_remove(
        F.array(
            *[
                F.when(condition, label).otherwise("")
                for label, condition in conditions.items()
            ]
        ),
        "",
    )
