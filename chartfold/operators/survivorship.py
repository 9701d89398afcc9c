"""Survivorship rules for selecting each person's master record.

IPPs missing from the crosswalk take priority, then active ones, then deprecated ones. Within a
status, the record with the latest validity end date wins. Remaining ties are broken by the record's
own values, so the choice never depends on row order.

The ranking is encoded as a struct whose minimum wins. A minimum can be computed incrementally: per
IPP before the crosswalk is joined, then per person, and again whenever new records arrive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartfold.functions.dates import to_epoch_days, coalesce_end_date
from chartfold.functions.names import names_or_placeholder
from chartfold.operators.crosswalk import (
    attach_person,
    build_person_links,
    find_hot_persons_by_numbers,
)
from chartfold.operators.ordering import nulls_last
from chartfold.operators.skew import with_group_aggregates


def ranked_record() -> Column:
    """Return a Silver patient record as a struct that sorts better records first."""
    return F.struct(
        (-to_epoch_days(coalesce_end_date(F.col("date_fin_validite")))).alias(
            "staleness"
        ),
        *nulls_last("nom_naissance", "date_naissance", "sexe", "date_deces"),
        "ipp",
        F.array_join(names_or_placeholder(F.col("prenoms")), ",").alias("prenoms"),
    )


def survivor_candidate() -> Column:
    """Return a struct that sorts a person's records by the IPP's ``is_deprecated``, then by the ranked ``record``."""
    return F.struct("is_deprecated", "record")


def candidate_records(
    patients: DataFrame, links: DataFrame, *figures: Column
) -> DataFrame:
    """Return the best record per person and IPP as ``candidate``, with any extra aggregates in ``figures``."""
    per_ipp = patients.groupBy("ipp").agg(
        F.min(ranked_record()).alias("record"), *figures
    )
    return (
        attach_person(per_ipp, links)
        .withColumn("candidate", survivor_candidate())
        .drop("is_deprecated", "record")
    )


def best_candidates(candidates: DataFrame, *figures: Column) -> DataFrame:
    """Return the top-ranked ``candidate`` per person, with any extra aggregates in ``figures``."""
    return candidates.groupBy("patient_id").agg(
        F.min("candidate").alias("candidate"), *figures
    )


def survivor_columns() -> list[Column]:
    """Return the record fields of ``candidate`` as top-level columns."""
    return [
        F.col("candidate.record.ipp").alias("source_ipp"),
        F.col("candidate.record.nom_naissance"),
        F.split("candidate.record.prenoms", ",").alias("prenoms"),
        F.col("candidate.record.date_naissance"),
        F.col("candidate.record.sexe"),
        F.col("candidate.record.date_deces"),
    ]


def select_named_survivors(survivors: DataFrame) -> DataFrame:
    """Flatten the top-ranked candidates and drop the persons whose survivor has no birth name.

    The name is checked after selection, not before, so a lower-ranked record never replaces the best one.
    """
    return (
        survivors.select("*", *survivor_columns())
        .drop("candidate")
        .filter("nom_naissance IS NOT NULL")
    )


def select_master_records(patients: DataFrame, links: DataFrame) -> DataFrame:
    """Return the surviving record of every publishable person (the *Gold persons*)."""
    return select_named_survivors(best_candidates(candidate_records(patients, links)))


def build_lineage(patients: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Report, per person and IPP, whether the IPP supplied the survivor or which criterion eliminated it."""
    candidates = candidate_records(
        patients, build_person_links(crosswalk), F.count("*").alias("record_count")
    )
    with_survivor = with_group_aggregates(
        candidates,
        ["patient_id"],
        {"kept": F.min("candidate")},
        find_hot_persons_by_numbers(crosswalk),
    )
    outcome = F.expr("""CASE WHEN ipp = kept.record.ipp THEN 'kept'
                WHEN candidate.is_deprecated IS DISTINCT FROM kept.is_deprecated THEN 'status'
                WHEN candidate.record.staleness != kept.record.staleness THEN 'validity'
                ELSE 'tie' END""")
    return with_survivor.select(
        "patient_id", "ipp", "record_count", outcome.alias("outcome")
    )
