"""Reconciliation of source rows against published documents, including the rows that never reach Gold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartfold.functions.text import null_if_empty
from chartfold.operators.addresses import get_distinct_entries
from chartfold.operators.crosswalk import join_persons, build_person_links
from chartfold.operators.frames import union_all
from chartfold.operators.opposition import compute_opposition_flags
from chartfold.operators.persons import with_opposition
from chartfold.operators.survivorship import (
    best_candidates,
    candidate_records,
    select_master_records,
    survivor_columns,
)
from chartfold.session import run_concurrently
from chartfold.sources.schemas import ADDRESSES, OPPOSITION_ANSWERS, PATIENTS, Datasets
from chartfold.sources.scratch import materialize

_METRIC_COLUMNS = (
    "source_rows",
    "no_number_rows",
    "attached_rows",
    "unattached_rows",
    "gold_items",
)


class ReconciliationError(RuntimeError):
    """Raised when a dataset's per-category row counts do not sum to its source row count."""


def _count_address_entries(addresses: DataFrame, links: DataFrame) -> DataFrame:
    return (
        get_distinct_entries(addresses, links)
        .groupBy("patient_id")
        .agg(F.count("*").alias("entries"))
    )


def _classify_row_counts(
    counts: DataFrame, persons: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Classify the ``count`` of each dataset and patient number as attached, unattached or missing a number."""
    counts_with_ipp = (
        join_persons(counts, persons.withColumn("is_gold", F.lit(True)), crosswalk)
        .groupBy("dataset", "ipp", "count")
        .agg(F.bool_or("is_gold").alias("attached"))
        .selectExpr(
            "dataset",
            "if(attached, count, 0) AS attached_rows",
            "if(attached, 0, count) AS unattached_rows",
        )
    )
    counts_without_ipp = counts.filter("ipp IS NULL").selectExpr(
        "dataset", "count AS no_number_rows"
    )
    return union_all([counts_with_ipp, counts_without_ipp], fill=True)


def _count_gold_items(
    silver: Datasets, persons: DataFrame, links: DataFrame
) -> DataFrame:
    count_exprs = {
        PATIENTS.name: F.count("*"),
        ADDRESSES.name: F.sum("entries"),
        OPPOSITION_ANSWERS.name: F.count_if("opposed"),
    }
    return (
        persons.join(
            _count_address_entries(silver.addresses, links), "patient_id", "left"
        )
        .join(compute_opposition_flags(silver.answers, links), "patient_id", "left")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .unpivot([], list(count_exprs), "dataset", "gold_items")
    )


def reconcile(silver: Datasets) -> DataFrame:
    """Count each dataset's rows with no patient number, rows attached or not to a Gold person, and Gold items.

    ``source_rows`` is counted independently of the categories, so comparing it to their sum is a meaningful check.
    """
    spark = silver.patients.sparkSession
    links = build_person_links(silver.crosswalk)
    datasets = {
        source.name: silver.by_name()[source.name]
        for source in (PATIENTS, ADDRESSES, OPPOSITION_ANSWERS)
    }
    tagged = union_all(
        [
            df.select(F.lit(name).alias("dataset"), "ipp")
            for name, df in datasets.items()
        ]
    )
    persons, counts = run_concurrently(
        spark,
        lambda: materialize(
            select_master_records(silver.patients, links).select("patient_id"),
            "persons",
        ),
        lambda: materialize(tagged.groupBy("dataset", "ipp").count(), "counts"),
    )
    metric_dfs = run_concurrently(
        spark,
        lambda: _classify_row_counts(counts, persons, silver.crosswalk),
        lambda: _count_gold_items(silver, persons, links),
    )
    metric_dfs += [
        df.selectExpr(f"'{name}' AS dataset", "count(*) AS source_rows")
        for name, df in datasets.items()
    ]
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _METRIC_COLUMNS]
    return union_all(metric_dfs, fill=True).groupBy("dataset").agg(*totals)


def check_balance(report: DataFrame) -> DataFrame:
    """Return the ``reconcile`` report unchanged, or raise if any dataset's row counts do not balance."""
    unbalanced_row = report.filter(
        "no_number_rows + attached_rows + unattached_rows != source_rows"
    ).first()
    if unbalanced_row:
        raise ReconciliationError(
            f"rows are unaccounted for: {unbalanced_row.asDict()}"
        )
    return report


def find_orphans(silver: Datasets) -> DataFrame:
    """Return the patient numbers in addresses or answers that map to no patient record, even a nameless one."""
    tagged = union_all(
        [
            silver.addresses.selectExpr(
                f"'{ADDRESSES.name}' AS dataset", "ipp", "false AS opposes"
            ),
            silver.answers.selectExpr(
                f"'{OPPOSITION_ANSWERS.name}' AS dataset",
                "ipp",
                "opposition <=> 'O' AS opposes",
            ),
        ]
    )
    ipp_stats = tagged.groupBy("dataset", "ipp").agg(
        F.count("*").alias("row_count"), F.bool_or("opposes").alias("holds_opposition")
    )
    candidates = candidate_records(
        silver.patients, build_person_links(silver.crosswalk)
    )
    known_persons = candidates.select(
        "patient_id", F.lit(True).alias("known")
    ).distinct()
    return (
        join_persons(ipp_stats, known_persons, silver.crosswalk)
        .groupBy(
            "dataset",
            "ipp",
            "row_count",
            F.isnotnull("is_deprecated").alias("in_crosswalk"),
            "holds_opposition",
        )
        .agg(F.count("known").alias("known_persons"))
        .filter("known_persons = 0")
        .drop("known_persons")
    )


def find_nameless_persons(silver: Datasets) -> DataFrame:
    """Summarize the persons excluded from Gold because their surviving record has no birth name."""
    links = build_person_links(silver.crosswalk)
    any_name = F.min(null_if_empty(F.col("nom_naissance"))).alias("other_name")
    candidates = candidate_records(
        silver.patients, links, F.count("*").alias("record_count"), any_name
    )
    survivors = best_candidates(
        candidates,
        F.sum("record_count").alias("record_count"),
        F.min("other_name").alias("other_name"),
    )
    nameless = survivors.select("*", *survivor_columns()).filter(
        "nom_naissance IS NULL"
    )
    with_address_counts = nameless.join(
        _count_address_entries(silver.addresses, links), "patient_id", "left"
    )
    return with_opposition(with_address_counts, silver.answers, links).selectExpr(
        "patient_id",
        "source_ipp",
        "record_count",
        "other_name",
        "int(coalesce(entries, 0)) AS address_count",
        "opposed",
    )
