"""Aggregation of research opt-out (opposition) answers per person.

A single opposition, under any of a person's IPPs and on any date, marks the person as opposed. A later
acceptance does not cancel it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartfold.operators.crosswalk import attach_person


def aggregate_answers(answers: DataFrame, links: DataFrame) -> DataFrame:
    """Return the count and latest date of oppositions and acceptances for each person with an answer row."""
    per_ipp = answers.groupBy("ipp").agg(
        F.expr("count_if(opposition = 'O') AS opposed_rows"),
        F.expr("count_if(opposition = 'N') AS accepted_rows"),
        F.expr(
            "max(to_date(date_recueil)) FILTER (WHERE opposition = 'O') AS last_opposed"
        ),
        F.expr(
            "max(to_date(date_recueil)) FILTER (WHERE opposition = 'N') AS last_accepted"
        ),
    )
    return (
        attach_person(per_ipp, links)
        .groupBy("patient_id")
        .agg(
            *[F.sum(name).alias(name) for name in ("opposed_rows", "accepted_rows")],
            *[
                F.max(name).cast("string").alias(name)
                for name in ("last_opposed", "last_accepted")
            ],
        )
    )


def compute_opposition_flags(answers: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``opposed`` flag for each person with an answer row."""
    return aggregate_answers(answers, links).selectExpr(
        "patient_id", "opposed_rows > 0 AS opposed"
    )


def find_conflicting_answers(answers: DataFrame, links: DataFrame) -> DataFrame:
    """Return the persons who both opposed and accepted, with their latest answer."""
    latest_answer = F.expr(
        """CASE WHEN last_opposed IS NULL OR last_accepted IS NULL THEN 'undated'
                WHEN last_accepted > last_opposed THEN 'N'
                ELSE 'O' END"""
    )
    conflicts = aggregate_answers(answers, links).filter(
        "opposed_rows > 0 AND accepted_rows > 0"
    )
    return conflicts.withColumn("latest_answer", latest_answer)


def opposition_periods_per_number(answers: DataFrame, links: DataFrame) -> DataFrame:
    """Return the first and last opposition dates per person and opposed IPP, or nulls if undated."""
    periods = (
        answers.filter("opposition = 'O'")
        .groupBy("ipp")
        .agg(
            F.min("date_recueil").alias("first_opposed"),
            F.max("date_recueil").alias("last_opposed"),
        )
    )
    return attach_person(periods, links)


def merge_opposition_periods(periods: DataFrame) -> DataFrame:
    """Merge each person's opposition periods into a single period that spans them all."""
    return periods.groupBy("patient_id").agg(
        F.min("first_opposed").alias("first_opposed"),
        F.max("last_opposed").alias("last_opposed"),
    )
