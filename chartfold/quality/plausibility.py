"""Plausibility checks on cleaned dates, postal codes and national IDs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartfold.functions.identifiers import has_national_id_format, is_valid_national_id
from chartfold.functions.text import labels_where
from chartfold.operators.contacts import (
    get_national_identifiers,
    get_distinct_values_per_person,
)
from chartfold.operators.crosswalk import (
    join_persons,
    build_person_links,
    find_hot_persons_by_rows,
)
from chartfold.operators.frames import union_all
from chartfold.operators.ordering import first_per_key
from chartfold.operators.skew import salted_join, with_group_aggregates
from chartfold.operators.survivorship import select_master_records
from chartfold.sources.schemas import (
    ADDRESSES,
    OPPOSITION_ANSWERS,
    CROSSWALK,
    PATIENTS,
    Datasets,
    Source,
)
from chartfold.sources.scratch import materialize


def _build_date_rules(extracted_on: date) -> dict[Source, dict[str, Column]]:
    """Return the row-level date rules for each source, as conditions that are true on a violation."""
    extraction_date = extracted_on.isoformat()
    return {
        PATIENTS: {
            "death_before_birth": F.col("date_deces") < F.col("date_naissance"),
            "validity_before_birth": F.col("date_fin_validite")
            < F.col("date_naissance"),
            "future": F.greatest("date_naissance", "date_deces") > extraction_date,
        },
        ADDRESSES: {
            "end_before_start": F.col("date_fin") < F.col("date_debut"),
            "future": F.col("date_debut") > extraction_date,
        },
        CROSSWALK: {"future": F.col("date_modification") > extraction_date},
        OPPOSITION_ANSWERS: {"future": F.col("date_recueil") > extraction_date},
    }


def _get_life_spans(patients: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return, per patient number, the ``born`` to ``died`` range in which all linked Gold persons were alive."""
    master_records = select_master_records(patients, build_person_links(crosswalk))
    life_dates = materialize(
        master_records.select("patient_id", "date_naissance", "date_deces"), "lives"
    )
    patient_numbers = (
        crosswalk.select("ipp").union(life_dates.select("patient_id")).distinct()
    )
    return (
        join_persons(patient_numbers, life_dates, crosswalk, "inner")
        .groupBy("ipp")
        .agg(F.max("date_naissance").alias("born"), F.min("date_deces").alias("died"))
    )


def find_inconsistent_dates(silver: Datasets, extracted_on: date) -> DataFrame:
    """Count date rule violations per dataset, patient number and rule.

    Dates are checked against other dates in the row, the person's life span and the extraction date.
    """
    rules = _build_date_rules(extracted_on)

    def apply_rules(source: Source, *extra_columns: str) -> DataFrame:
        df = (
            silver.by_name()[source.name]
            .filter("ipp IS NOT NULL")
            .withColumn("dataset", F.lit(source.name))
        )
        return df.select(
            "dataset",
            "ipp",
            labels_where(rules[source]).alias("broken"),
            *extra_columns
        )

    events = apply_rules(ADDRESSES, "date_debut").union(
        apply_rules(OPPOSITION_ANSWERS, "date_recueil")
    )
    life_spans = _get_life_spans(silver.patients, silver.crosswalk)
    life_span_violations = labels_where(
        {"outside_life": F.expr("day < born OR day > died")}
    )
    checked_events = salted_join(
        events.withColumnRenamed("date_debut", "day"), life_spans, ["ipp"]
    ).select("dataset", "ipp", F.concat("broken", life_span_violations).alias("broken"))
    # A plain explode would make Spark evaluate every rule twice, first to filter out the valid rows.
    violations = union_all(
        [apply_rules(PATIENTS), apply_rules(CROSSWALK), checked_events]
    ).select("dataset", "ipp", F.explode_outer("broken").alias("rule_name"))
    return (
        violations.dropna()
        .groupBy("dataset", "ipp", "rule_name")
        .agg(F.count("*").alias("row_count"))
    )


def find_invalid_postal_codes(addresses: DataFrame) -> DataFrame:
    """Find missing or malformed postal codes per French city and suggest its most frequent valid code."""
    french_addresses = addresses.filter(
        "(pays IS NULL OR pays = 'FRANCE') AND ville != ''"
    )
    counts = french_addresses.groupBy(
        F.col("ville").alias("city"), F.col("code_postal").alias("postal_code")
    ).count()
    counts = materialize(counts, "postal-codes")
    is_valid = F.col("postal_code").rlike(r"\A[0-9]{5}\z").eqNullSafe(True)
    top_codes = first_per_key(
        counts.filter(is_valid), ["city"], [F.desc("count"), "postal_code"]
    )
    suggestions = salted_join(
        counts.filter(~is_valid),
        top_codes.selectExpr("city", "postal_code AS suggested_code"),
        ["city"],
    )
    return suggestions.selectExpr(
        "city",
        "postal_code",
        "if(postal_code IS NULL, 'missing', 'malformed') AS problem",
        "count AS row_count",
        "suggested_code",
    )


def validate_national_ids(
    external_ids: DataFrame, master_records: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the first failed check per Gold person and national ID, and how many persons share the ID."""
    national_ids = get_national_identifiers(external_ids, valid_only=False)
    hot_persons = find_hot_persons_by_rows(national_ids, links)
    id_holders = salted_join(
        get_distinct_values_per_person(national_ids, links),
        master_records,
        ["patient_id"],
        "inner",
        hot_persons,
    )
    id_value = F.col("id_value")
    verdict = (
        F.when(~has_national_id_format(id_value), "format")
        .when(~is_valid_national_id(id_value), "check_key")
        .when(
            F.expr(
                "left(id_value, 1) != CASE sexe WHEN 'H' THEN '1' WHEN 'F' THEN '2' END"
            ),
            "sex",
        )
        .when(
            F.expr(
                "substr(id_value, 2, 4) != substr(date_naissance, 3, 2) || substr(date_naissance, 6, 2)"
            ),
            "birth",
        )
        .otherwise("ok")
    )
    results = materialize(
        id_holders.select("patient_id", "id_value", verdict.alias("verdict")),
        "verdicts",
    )
    return with_group_aggregates(results, ["id_value"], {"holder_count": F.count("*")})
