"""Research datasets: the cohort of persons who have not opposed, and opposition statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartfold.functions.dates import year_of
from chartfold.functions.text import null_if_empty
from chartfold.operators.addresses import get_first_entries
from chartfold.operators.crosswalk import build_person_links
from chartfold.operators.opposition import aggregate_answers
from chartfold.operators.persons import build_identities
from chartfold.operators.skew import look_up
from chartfold.sources.schemas import Datasets
from chartfold.sources.scratch import materialize

# (birth year band width, postal code prefix length), from finest to coarsest.
GENERALIZATION_LEVELS = ((1, 5), (1, 2), (5, 2), (10, 2), (10, 0))


def _join_persons_with_answers(
    patients: DataFrame, answers: DataFrame, links: DataFrame
) -> DataFrame:
    joined = build_identities(patients, links).join(
        aggregate_answers(answers, links), "patient_id", "left"
    )
    return joined.selectExpr(
        "*",
        "coalesce(opposed_rows, 0) > 0 AS opposed",
        "coalesce(accepted_rows, 0) > 0 AS answered_no",
    )


def build_cohort(silver: Datasets) -> DataFrame:
    """Return the Gold persons who are not opposed, without names, street lines or full dates."""
    links = build_person_links(silver.crosswalk)
    not_opposed = _join_persons_with_answers(
        silver.patients, silver.answers, links
    ).filter("NOT opposed")
    return not_opposed.join(
        get_first_entries(silver.addresses, links, use="home"), "patient_id", "left"
    ).select(
        "patient_id",
        "gender",
        year_of(F.col("birth_date")).alias("birth_year"),
        year_of(F.col("death_date")).alias("death_year"),
        "postal_code",
        "country",
        "answered_no",
    )


def _generalize_traits(level: int) -> Column:
    band_width, prefix_length = GENERALIZATION_LEVELS[level]
    first_year = F.col("traits.birth_year") - F.col("traits.birth_year") % band_width
    return F.struct(
        F.col("traits.gender"),
        first_year.alias("born_from"),
        (first_year + band_width - 1).alias("born_to"),
        null_if_empty(F.substring("traits.postal_code", 1, prefix_length)).alias(
            "postal_prefix"
        ),
        F.lit(level).alias("level"),
    )


def generalize(cohort: DataFrame, min_group_size: int) -> DataFrame:
    """Generalize a cohort's gender, birth year and postal code for k-anonymity, with k = ``min_group_size``.

    Each person is assigned the finest ``level`` at which enough still-unassigned persons share their
    quasi-identifiers. The few left after the coarsest level have all values suppressed. Levels are chosen from
    the counts per combination of values, whose cardinality is bounded by birth years and five-digit postal codes.

    Nothing else is exposed: no patient number, and no row order that could act as a proxy for one.
    """
    postal_code = F.regexp_substr("postal_code", F.lit(r"\A[0-9]{5}\z")).alias(
        "postal_code"
    )
    quasi_identifiers = F.struct("gender", "birth_year", postal_code).alias("traits")
    persons = materialize(cohort.select(quasi_identifiers), "traits")
    groups = persons.groupBy("traits").count().withColumn("shown", F.lit(None))
    for generalized in map(_generalize_traits, range(len(GENERALIZATION_LEVELS))):
        group_size = F.sum(F.when(F.isnull("shown"), F.col("count"))).over(
            Window.partitionBy(generalized)
        )
        groups = groups.withColumn(
            "shown",
            F.coalesce("shown", F.when(group_size >= min_group_size, generalized)),
        )
    generalizations = materialize(groups.select("traits", "shown"), "levels")
    return (
        look_up(persons, generalizations, ["traits"])
        .sortWithinPartitions("shown")
        .select("shown.*")
    )


def count_opposition_by_gender_and_decade(
    patients: DataFrame, answers: DataFrame, links: DataFrame
) -> DataFrame:
    """Count the Gold persons who answered and opposed; ``all`` marks a total over that column."""
    persons = _join_persons_with_answers(patients, answers, links).selectExpr(
        "gender",
        "coalesce(concat(left(birth_date, 3), '0'), 'unknown') AS birth_decade",
        "opposed OR answered_no AS answered",
        "opposed",
    )
    counts = persons.cube("gender", "birth_decade").agg(
        F.count("*").alias("persons"),
        F.count_if("answered").alias("answered"),
        F.count_if("opposed").alias("opposed"),
    )
    return counts.fillna("all").withColumn(
        "opposed_share", F.col("opposed") / F.col("persons")
    )
