"""Audits for crosswalk anomalies and record conflicts that consolidation would otherwise hide."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartfold.functions.dates import coalesce_end_date
from chartfold.functions.text import labels_where
from chartfold.operators.cleaning import CLEANING_RULES, parse_patient_numbers
from chartfold.operators.crosswalk import attach_person, build_person_links
from chartfold.operators.feed import RECORD_VALUE_COLUMNS
from chartfold.operators.skew import find_hot_keys, salted_join
from chartfold.operators.survivorship import (
    best_candidates,
    candidate_records,
    survivor_columns,
)
from chartfold.sources.schemas import PATIENTS

MERGE_TRAITS = ("nom_naissance", "date_naissance", "sexe", "date_deces")


def find_crosswalk_anomalies(crosswalk: DataFrame) -> DataFrame:
    """Return one row per patient number and ``anomaly`` found in the Silver crosswalk."""
    rows = crosswalk.filter("ipp IS NOT NULL").withColumn(
        "target", F.coalesce("ipp_principal", "ipp")
    )
    anomaly_rules = {
        "repeated": F.expr("count(*) > 1"),
        "conflicting": F.expr("min(target) != max(target)"),
        "deprecated_alone": F.expr("any(is_deprecated AND target = ipp)"),
        "live_redirect": F.expr("any(NOT is_deprecated AND target != ipp)"),
        "unknown_status": F.expr("any(statut IS NULL)"),
    }
    direct_anomalies = rows.groupBy("ipp").agg(
        labels_where(anomaly_rules).alias("anomalies")
    )

    targets = (
        rows.groupBy("ipp").agg(F.expr("any(target != ipp)")).toDF("target", "goes_on")
    )
    target_anomalies = (
        salted_join(
            rows.filter("target != ipp").select("ipp", "target"), targets, ["target"]
        )
        .filter("goes_on IS NOT FALSE")
        .selectExpr("ipp", "if(goes_on, 'chain', 'unknown_principal') AS anomaly")
        .distinct()
    )
    return direct_anomalies.select(
        "ipp", F.explode("anomalies").alias("anomaly")
    ).union(target_anomalies)


def _count_variants(rows: DataFrame) -> DataFrame:
    """Roll up counts in stages: by raw variant, cleaned variant, validity end date and patient number."""

    def sum_columns(*names: str) -> list:
        return [F.sum(name).alias(name) for name in names]

    cleaned_columns = [
        CLEANING_RULES[PATIENTS][name](F.col(name)).alias(name)
        for name in RECORD_VALUE_COLUMNS
    ]
    return (
        rows.groupBy("ipp", *RECORD_VALUE_COLUMNS)
        .agg(F.count("*").alias("record_count"))
        .select("ipp", "record_count", *cleaned_columns)
        .groupBy("ipp", *RECORD_VALUE_COLUMNS)
        .agg(*sum_columns("record_count"), F.count("*").alias("raw_variants"))
        .groupBy(
            "ipp", coalesce_end_date(F.col("date_fin_validite")).alias("valid_until")
        )
        .agg(
            *sum_columns("record_count", "raw_variants"),
            F.count("*").alias("clean_variants"),
        )
        .groupBy("ipp")
        .agg(
            *sum_columns("record_count", "raw_variants", "clean_variants"),
            F.max_by("clean_variants", "valid_until").alias("latest_variants"),
        )
    )


def classify_duplicate_records(raw_patients: DataFrame) -> DataFrame:
    """Classify patient numbers with multiple Bronze records as copies, respellings, versions or conflicts."""
    rows = parse_patient_numbers(raw_patients, "ipp").filter("ipp IS NOT NULL")
    # One repartition by patient number serves all four aggregations; hot keys need a shuffle for each.
    variant_counts = find_hot_keys(rows, ["ipp"]).split(
        rows,
        usual=lambda df: _count_variants(df.repartition("ipp")),
        hot=_count_variants,
    )
    duplicate_kind = F.expr("""CASE WHEN raw_variants = 1 THEN 'copies'
                WHEN clean_variants = 1 THEN 'respellings'
                WHEN latest_variants = 1 THEN 'versions'
                ELSE 'conflict' END""")
    return (
        variant_counts.filter("record_count > 1")
        .withColumn("kind", duplicate_kind)
        .drop("latest_variants")
    )


def find_merge_conflicts(patients: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return the conflicting identity traits of each Gold person with records under multiple patient numbers."""
    links = build_person_links(crosswalk)
    merged_numbers = crosswalk.filter("ipp != ipp_principal").selectExpr(
        "explode(array(ipp, ipp_principal)) AS ipp"
    )
    merged_links = attach_person(merged_numbers.distinct(), links)
    records = salted_join(
        patients.select("ipp", *MERGE_TRAITS), merged_links, ["ipp"], "inner"
    )
    conflicts = (
        records.unpivot("patient_id", list(MERGE_TRAITS), "trait", "value")
        .filter("value != ''")
        .groupBy("patient_id", "trait", "value")
        .count()
        .groupBy("patient_id", "trait")
        .agg(
            F.count("*").alias("value_count"),
            F.expr("min(struct(-count, value)).value AS commonest_value"),
        )
        .filter("value_count > 1")
    )
    survivors = (
        best_candidates(
            candidate_records(patients, links), F.count("*").alias("numbers")
        )
        .select("patient_id", "numbers", *survivor_columns())
        .filter("numbers > 1 AND nom_naissance IS NOT NULL")
    )
    surviving_value = F.coalesce(
        *[F.when(F.col("trait") == trait, F.col(trait)) for trait in MERGE_TRAITS]
    )
    return conflicts.join(survivors, "patient_id").select(
        "patient_id",
        "trait",
        "value_count",
        surviving_value.alias("kept_value"),
        "commonest_value",
    )
