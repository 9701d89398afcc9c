"""Schemas and CSV format options for the source tables."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Source:
    """One of the four hospital extracts.

    ``name`` identifies its table and input files, and ``folder`` is its directory within a layer.
    ``escape`` is the character that escapes a quote inside a quoted CSV value, and ``multiline``
    indicates whether quoted values may span lines.
    """

    name: str
    folder: str
    columns: tuple[str, ...]
    escape: str = "\\"
    multiline: bool = False


PATIENTS = Source(
    "patients",
    "patients",
    (
        "ipp",
        "nom_naissance",
        "nom_usuel",
        "prenoms",
        "date_naissance",
        "sexe",
        "date_deces",
        "date_fin_validite",
    ),
    escape='"',
    multiline=True,
)
ADDRESSES = Source(
    "adresses",
    "adresses",
    (
        "ipp",
        "ligne_adresse",
        "code_postal",
        "ville",
        "pays",
        "type_adresse",
        "date_debut",
        "date_fin",
    ),
)
CROSSWALK = Source(
    "identifiants_ipp", "ipp", ("ipp", "statut", "ipp_principal", "date_modification")
)
OPPOSITION_ANSWERS = Source(
    "opposition_recherche", "opposition", ("ipp", "opposition", "date_recueil")
)
SOURCES = (PATIENTS, ADDRESSES, CROSSWALK, OPPOSITION_ANSWERS)


class Datasets(NamedTuple):
    """The four extracts at one pipeline stage, in the order of ``SOURCES``."""

    patients: DataFrame
    addresses: DataFrame
    crosswalk: DataFrame
    answers: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {source.name: df for source, df in zip(SOURCES, self)}


def _build_schema(*string_columns: str, **typed_columns: DataType) -> StructType:
    fields = {**typed_columns, **dict.fromkeys(string_columns, StringType())}
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TABLE_SCHEMAS = {
    **{source.name: _build_schema(*source.columns) for source in SOURCES},
    "csv_lines": _build_schema("dataset", "file_name", "line_text", line_id=LongType()),
    "patient_feed": _build_schema(
        "site",
        *PATIENTS.columns,
        message_id=LongType(),
        sent_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
        withdrawn=BooleanType(),
    ),
    "telecoms": _build_schema("ipp", "channel", "contact"),
    "external_ids": _build_schema("ipp", "id_type", "id_value"),
    "code_mappings": _build_schema("field_name", "raw_value", "mapped_code"),
    "partner_resources": _build_schema("partner", "json_line", line_id=LongType()),
    "reviewed_pairs": _build_schema(
        "ipp_a", "ipp_b", pair_id=LongType(), same_person=BooleanType()
    ),
}


class MissingColumnsError(ValueError):
    """Raised when a dataset is missing columns required by its source schema."""


def check_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Validate that ``df`` has every column in the table's schema and return it. Extra columns are allowed."""
    missing = [
        name for name in TABLE_SCHEMAS[table_name].names if name not in df.columns
    ]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {', '.join(missing)}"
        )
    return df
