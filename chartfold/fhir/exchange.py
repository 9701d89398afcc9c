"""Publish outbound Patient JSON documents and ingest inbound ones from partners.

Both paths validate each line once, materialize the results to a scratch table, then split valid from invalid rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartfold.fhir.rules import get_official_names, validate
from chartfold.functions import json_values as json
from chartfold.operators.ordering import first_per_key
from chartfold.sources.scratch import materialize
from chartfold.sources.tables import write_lines, write_parquet


def _format_broken_rules() -> Column:
    return F.array_join("broken", ",").alias("broken_rules")


def publish(documents_df: DataFrame, output_dir: str) -> DataFrame:
    """Write valid documents to ``published`` and invalid ones to ``quarantine``; return the validation results."""
    status_cols = [_format_broken_rules(), F.col("passes").alias("published")]
    validated_df = materialize(
        validate(documents_df, "json").select("patient_id", *status_cols, "json"),
        "validated",
    )
    write_parquet(
        validated_df.filter("NOT published").drop("published"),
        f"{output_dir}/quarantine",
    )
    write_lines(validated_df.filter("published"), f"{output_dir}/published")
    return validated_df.drop("json")


def _extract_typed_columns(patient: Column) -> dict[str, Column]:
    name = F.get(get_official_names(patient), 0)
    address = F.get(patient["address"], 0)
    given_names = F.transform(json.items(name.given), json.text)
    return {
        "family": json.text(name.family),
        "given": F.when(F.forall(given_names, F.isnotnull), given_names),
        "gender": json.text(patient["gender"]),
        "birth_date": json.text(patient["birthDate"]),
        "postal_code": address.postalCode,
        "city": address.city,
        "address_count": F.coalesce(F.array_size(patient["address"]), F.lit(0)),
    }


def load(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Write each partner's latest valid resources to ``patients`` and rejected lines to ``quarantine``.

    Valid lines are deduplicated by partner and resource id, keeping the last one received (highest ``line_id``).
    """
    patient = F.col("patient")
    typed_cols = _extract_typed_columns(patient)
    validated_df = validate(lines_df, "json_line").select(
        "partner",
        json.text(patient["id"]).alias("resource_id"),
        "line_id",
        *[value.alias(name) for name, value in typed_cols.items()],
        "passes",
        _format_broken_rules(),
        F.when(~F.col("passes"), F.col("json_line")).alias("json_line"),
    )
    validated_df = materialize(validated_df, "validated")
    rejected_df = validated_df.filter("NOT passes").select(
        "line_id", "partner", "broken_rules", "json_line"
    )
    write_parquet(rejected_df, f"{output_dir}/quarantine")
    valid_df = validated_df.filter("passes").select(
        "partner", "resource_id", "line_id", *typed_cols
    )
    return write_parquet(
        first_per_key(valid_df, ["partner", "resource_id"], [F.desc("line_id")]),
        f"{output_dir}/patients",
    )
