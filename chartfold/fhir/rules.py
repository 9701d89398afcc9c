"""Validation rules that a Patient JSON line must pass to be published or loaded."""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartfold.functions import json_values as json
from chartfold.functions.dates import ISO_FORMAT, normalize_date
from chartfold.functions.text import is_not_blank, labels_where

# Schema for parsing Patient lines. Scalars stay VARIANT to preserve their JSON type.
RECEIVED_PATIENT_FIELDS = {
    "resourceType": "variant",
    "id": "variant",
    "text": "struct<div: variant>",
    "identifier": "array<struct<system: variant, value: variant>>",
    "name": "array<struct<use: variant, family: variant, given: variant>>",
    "gender": "variant",
    "birthDate": "variant",
    "address": "array<struct<line: variant, postalCode: string, city: string>>",
    "extension": "array<struct<url: variant>>",
}
_KNOWN_KEYS = sorted(
    {
        *RECEIVED_PATIENT_FIELDS,
        *re.findall(r"(\w+):", " ".join(RECEIVED_PATIENT_FIELDS.values())),
    }
)
GENDERS = ("male", "female", "other", "unknown")
RESERVED_DOMAIN = "example.org"
# Violations of these rules are reported but do not fail validation.
WARNING_RULES = ("address_line",)


def get_official_names(patient: Column) -> Column:
    """Return the name entries with use ``official`` and a non-blank family name."""
    return F.filter(
        patient["name"],
        lambda name: (json.text(name.use) == "official")
        & is_not_blank(json.text(name.family)),
    )


def _none_match(entries: Column, predicate: Callable[[Column], Column]) -> Column:
    return ~F.exists(entries, predicate).eqNullSafe(True)


def _is_complete(identifier: Column) -> Column:
    return is_not_blank(json.text(identifier.system)) & is_not_blank(
        json.text(identifier.value)
    )


def _is_reserved(url: Column) -> Column:
    return json.text(url).contains(RESERVED_DOMAIN)


def _build_rule_conditions(patient: Column, members: Column) -> dict[str, Column]:
    """Map each rule name to the condition that must hold. A null result counts as a violation."""
    identifiers = patient["identifier"]
    addresses = patient["address"]
    narrative = json.text(patient["text"]["div"])
    birth_date = normalize_date(json.text(patient["birthDate"]), [ISO_FORMAT])

    def check_if_present(name: str, condition: Column) -> Column:
        return ~json.is_present(members[name]) | condition

    return {
        "resource_type": json.text(patient["resourceType"]) == "Patient",
        "id": json.text(patient["id"]).rlike(r"\A[A-Za-z0-9.-]{1,64}\z"),
        "identifier": (F.array_size(identifiers) > 0)
        & F.forall(identifiers, _is_complete),
        "name": F.array_size(get_official_names(patient)) > 0,
        "gender": check_if_present(
            "gender", json.text(patient["gender"]).isin(*GENDERS)
        ),
        "birth_date": check_if_present("birthDate", birth_date.isNotNull()),
        "address": check_if_present("address", F.forall(addresses, F.isnotnull)),
        "address_line": _none_match(
            addresses["line"], lambda line: json.is_present(line) & ~json.is_list(line)
        ),
        "narrative": narrative.startswith("<div") & narrative.endswith("</div>"),
        "reserved_url": (
            _none_match(identifiers["system"], _is_reserved)
            & _none_match(patient["extension"]["url"], _is_reserved)
        ),
    }


def validate(lines_df: DataFrame, json_col: str) -> DataFrame:
    """Add the parsed ``patient``, a sorted array of violated rule names (``broken``) and a ``passes`` flag.

    A line that is not a single JSON object violates only the ``json`` rule. Unknown keys may be duplicated.
    """
    members = F.col("_members")
    patient_fields = [
        (
            members[name]
            if schema == "variant"
            else json.cast_to_schema(members[name], schema)
        ).alias(name)
        for name, schema in RECEIVED_PATIENT_FIELDS.items()
    ]
    conditions = _build_rule_conditions(F.col("patient"), members)
    violations = {
        rule: ~condition.eqNullSafe(True)
        for rule, condition in sorted(conditions.items())
    }
    return (
        lines_df.withColumn(
            "_line", json.rename_duplicate_keys(F.col(json_col), _KNOWN_KEYS)
        )
        .withColumn(
            "_members", json.parse_object(F.col("_line"), list(RECEIVED_PATIENT_FIELDS))
        )
        .withColumn("patient", F.struct(*patient_fields))
        .withColumn(
            "broken",
            F.when(members.isNull(), F.lit(["json"])).otherwise(
                labels_where(violations)
            ),
        )
        .withColumn(
            "passes",
            F.array_size(F.array_except("broken", F.lit(list(WARNING_RULES)))) == 0,
        )
        .drop("_line", "_members")
    )
