"""Research extracts: eligible cohorts and residence history."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from chartfold.operators.research import (
    build_cohort,
    generalize,
    count_opposition_by_gender_and_decade,
)
from chartfold.operators.residence import get_yearly_residences, build_stays
from chartfold.plans.inputs import SourceTables, output_path
from chartfold.sources.tables import write_parquet


def research_cohort(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the cohort of persons who have not opted out of research, omitting names and street lines.

    Only an explicit opt-out excludes a person, so those never asked are included; ``answered_no`` flags those
    who stated no objection. Dates are truncated to years, and the location comes from the first home address.
    """
    return write_parquet(
        build_cohort(SourceTables(spark, folder).silver),
        output_path(spark, output, "research/cohort"),
    )


def research_cohort_generalized(
    spark: SparkSession, folder: str, output: str | None = None, min_group: int = 5
) -> DataFrame:
    """Write the cohort without patient IDs, generalizing birth year and postal code for k-anonymity."""
    generalized_cohort = generalize(
        build_cohort(SourceTables(spark, folder).silver), min_group
    )
    return write_parquet(
        generalized_cohort, output_path(spark, output, "research/cohort_generalized")
    )


def opposition_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Count the persons who answered and who opted out, by gender and birth decade, with totals.

    This shows which groups are under-represented in a research cohort. The value ``all`` marks the
    total across that dimension.
    """
    tables = SourceTables(spark, folder)
    return count_opposition_by_gender_and_decade(
        tables.patients, tables.answers, tables.links
    )


def address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each person's date ranges at the same address into stays, and flag overlapping stays.

    Overlapping or adjacent ranges form one stay; an open-ended stay ends on 9999-12-31.
    ``overlaps_other`` means that the person is recorded at two addresses on at least one day.
    """
    tables = SourceTables(spark, folder)
    return build_stays(tables.addresses, tables.links)


def residence_by_year(
    spark: SparkSession, folder: str, years: Iterable[int] = range(2020, 2025)
) -> DataFrame:
    """Return each living person's residence as of 1 January of each study year.

    Of the addresses valid on that day, the one with the latest start date is used. Years with none are omitted.
    """
    tables = SourceTables(spark, folder)
    return get_yearly_residences(tables.addresses, tables.masters, tables.links, years)
