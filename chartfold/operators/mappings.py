"""Recode free-text values using a manually maintained mapping table instead of the built-in code lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartfold.functions.codes import (
    DEFAULT_ADDRESS_USE,
    address_use,
    opposition_code,
    sex_code,
)
from chartfold.functions.identifiers import patient_number
from chartfold.functions.text import lookup_key
from chartfold.operators.addresses import MAPPED_USE
from chartfold.operators.cleaning import (
    clean_addresses,
    clean_answers,
    clean_crosswalk,
    clean_patients,
)
from chartfold.operators.frames import union_all
from chartfold.operators.skew import fits_broadcast, look_up
from chartfold.sources.schemas import Datasets

BUILTIN_RECODERS = {
    "sexe": sex_code,
    "opposition": opposition_code,
    "type_adresse": address_use,
}
DEFAULT_CODES = {"type_adresse": DEFAULT_ADDRESS_USE}

_MAPPING_KEY = ("field_name", "spelling")


def _with_spelling(df: DataFrame) -> DataFrame:
    return df.withColumn("spelling", lookup_key(F.col("raw_value")))


def extract_coded_values(
    patients: DataFrame, answers: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Extract the free-text code of every Bronze row as ``field_name``, ``ipp``, ``raw_value``."""
    ipp = patient_number(F.col("ipp")).alias("ipp")
    dfs_by_field = {"sexe": patients, "opposition": answers, "type_adresse": addresses}
    return union_all(
        [
            df.select(
                F.lit(field).alias("field_name"), ipp, F.col(field).alias("raw_value")
            )
            for field, df in dfs_by_field.items()
        ]
    )


class MappingTable:
    """A deduplicated ``code_mappings`` lookup table that can be joined to any number of datasets.

    Conflicting codes resolve to the maximum, so an opt-out overrides consent and joins never fan out.
    """

    def __init__(self, mappings: DataFrame):
        codes = (
            _with_spelling(mappings)
            .groupBy(*_MAPPING_KEY)
            .agg(F.max("mapped_code").alias("mapped_code"))
        )
        self.entries = codes.withColumn("in_table", F.lit(True))
        self._small = fits_broadcast(self.entries)

    def _with_entry(self, values: DataFrame, otherwise: Column) -> DataFrame:
        joined = look_up(
            _with_spelling(values), self.entries, _MAPPING_KEY, small=self._small
        )
        return joined.select(
            *[f"`{name}`" for name in values.columns],
            F.coalesce("mapped_code", otherwise).alias("mapped_code"),
            F.isnotnull("in_table").alias("in_table"),
        )

    def recode(self, values: DataFrame) -> DataFrame:
        """Add ``mapped_code`` and ``in_table`` to rows with a ``field_name`` and a ``raw_value``."""
        defaults = [
            F.when(F.col("field_name") == field, code)
            for field, code in DEFAULT_CODES.items()
        ]
        return self._with_entry(values, otherwise=F.coalesce(*defaults))

    def clean(self, bronze: Datasets) -> Datasets:
        """Build the Silver layer, recoding sex, opt-out and address use from the mapping table.

        A spelling that is missing from the table or has a null code falls back to its built-in code,
        so an incomplete table never drops an opt-out.
        """

        def with_mapped_code(df: DataFrame, field: str) -> DataFrame:
            values = df.withColumns(
                {"field_name": F.lit(field), "raw_value": F.col(field)}
            )
            mapped = self._with_entry(
                values, otherwise=BUILTIN_RECODERS[field](F.col(field))
            )
            return mapped.drop("field_name", "raw_value", "in_table")

        def apply_mapped_code(df: DataFrame, target_col: str) -> DataFrame:
            return df.withColumn(target_col, F.col("mapped_code")).drop("mapped_code")

        return Datasets(
            apply_mapped_code(
                clean_patients(with_mapped_code(bronze.patients, "sexe")), "sexe"
            ),
            apply_mapped_code(
                clean_addresses(with_mapped_code(bronze.addresses, "type_adresse")),
                MAPPED_USE,
            ),
            clean_crosswalk(bronze.crosswalk),
            apply_mapped_code(
                clean_answers(with_mapped_code(bronze.answers, "opposition")),
                "opposition",
            ),
        )

    def digest(self) -> int | None:
        """Return a checksum of the effective mappings, for change detection."""
        return self.entries.selectExpr("bit_xor(xxhash64(*))").first()[0]


def find_conflicting_codes(mappings: DataFrame) -> DataFrame:
    """Return one row per code for each spelling with conflicting mappings, flagging the applied code."""
    codes = (
        _with_spelling(mappings)
        .select(*_MAPPING_KEY, "mapped_code")
        .dropna()
        .distinct()
    )
    conflicts = (
        codes.groupBy(*_MAPPING_KEY)
        .agg(F.max("mapped_code").alias("winner"), F.count("*").alias("codes"))
        .filter("codes > 1")
    )
    return codes.join(conflicts, list(_MAPPING_KEY)).selectExpr(
        *_MAPPING_KEY, "mapped_code", "mapped_code = winner AS applied"
    )


def compute_mapping_impact(values: DataFrame, mappings: DataFrame) -> DataFrame:
    """Compare the built-in code with the mapping table's code for each distinct raw value."""
    value_counts = (
        values.filter("raw_value IS NOT NULL")
        .groupBy("field_name", "raw_value")
        .count()
    )
    builtin_code = F.coalesce(
        *[
            F.when(F.col("field_name") == field, recoder(F.col("raw_value")))
            for field, recoder in BUILTIN_RECODERS.items()
        ]
    )
    return (
        MappingTable(mappings)
        .recode(value_counts)
        .withColumn("builtin_code", builtin_code)
        .selectExpr(
            "field_name",
            "raw_value",
            "count AS row_count",
            "builtin_code",
            "mapped_code AS table_code",
            "in_table",
            "builtin_code IS DISTINCT FROM mapped_code AS changed",
        )
    )
