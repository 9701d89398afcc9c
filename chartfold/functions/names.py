"""Parse and normalize lists of given names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output placeholder for a missing given name.
UNKNOWN_NAME = "UNKNOWN"


def _capitalize(word: Column) -> Column:
    return F.overlay(word, F.upper(F.substring(word, 1, 1)), 1, 1)


def parse_name_list(text: Column) -> Column:
    """Parse a string such as ``["anne-LISE", "Zoé"]`` into distinct, capitalized names, preserving order.

    Letters are capitalized at the start of a name and after hyphens, but not after spaces. Blank items
    are dropped, and null input returns null. The resulting names never contain commas.
    """
    items = F.split(F.translate(text, '[]"', ""), ",")
    names = F.transform(
        items,
        lambda item: F.array_join(
            F.transform(F.split(F.lower(F.trim(item)), "-"), _capitalize), "-"
        ),
    )
    return F.array_distinct(F.array_remove(names, ""))


def names_or_placeholder(names: Column, placeholder: str = UNKNOWN_NAME) -> Column:
    """Return ``names``, or ``[placeholder]`` if the array is null or empty."""
    return F.when(F.array_size(names) > 0, names).otherwise(F.array(F.lit(placeholder)))


def first_name(names: Column) -> Column:
    """Return the first name in the array, or null if there is none."""
    return F.get(names, 0)
