"""Type-aware access to JSON that may not match the expected schema.

Members are read as VARIANT, so a number is never mistaken for a string and a type mismatch in one
member does not affect the others. All predicates return true or false, never null.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_MEMBER = "_end_of_line"


def parse_object(line: Column, members: Sequence[str]) -> Column:
    """Parse the named members into a struct, or return null if the line is not exactly one JSON object.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the line is
    parsed as the first element of an array whose second element must be a sentinel holding the line's hash.
    """
    line_hash = F.xxhash64(line)
    json_array = F.concat(
        F.lit("["),
        line,
        F.lit(f',{{"{_SENTINEL_MEMBER}":'),
        line_hash.cast("string"),
        F.lit("}]"),
    )
    fields = ", ".join(
        [*(f"`{name}` variant" for name in members), f"{_SENTINEL_MEMBER} bigint"]
    )
    parsed = F.from_json(json_array, f"array<struct<{fields}>>", _STRICT_JSON_OPTIONS)

    def extract_single_object(elements: Column) -> Column:
        is_single_object = (F.array_size(elements) == 2) & (
            F.get(elements, 1)[_SENTINEL_MEMBER] == line_hash
        )
        return F.when(is_single_object, F.get(elements, 0))

    return F.transform(F.array(parsed), extract_single_object)[0]


def rename_duplicate_keys(line: Column, known_keys: Sequence[str]) -> Column:
    """Make keys outside ``known_keys`` unique so that a line with duplicate keys can be parsed as VARIANT.

    Only lines that fail to parse are rewritten, by prefixing those keys with their token index.
    """

    def prefix_unknown_key(token: Column, index: Column) -> Column:
        key = F.when(
            token.startswith('"') & token.endswith(":"),
            F.try_parse_json(F.rtrim(token, F.lit(":"))),
        )
        renamed = F.overlay(token, F.format_string("%d ", index), 2, 0)
        return F.when(~key.cast("string").isin(*known_keys), renamed).otherwise(token)

    tokens = F.regexp_extract_all(
        line, F.lit(r'(?s)"(?:[^"\\]++|\\.)*+"?(?:\s*+:)?|[^"]++'), 0
    )
    return F.when(
        F.try_parse_json(line).isNull(),
        F.array_join(F.transform(tokens, prefix_unknown_key), ""),
    ).otherwise(line)


def cast_to_schema(value: Column, schema: str) -> Column:
    """Cast the value to the DDL type ``schema``, with null wherever the types do not match."""
    return F.try_variant_get(value, "$", schema)


def text(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def items(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return cast_to_schema(value, "array<variant>")


def is_present(value: Column) -> Column:
    """Return whether the member exists and is not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def is_list(value: Column) -> Column:
    """Return whether the value is a JSON array."""
    return items(value).isNotNull()
