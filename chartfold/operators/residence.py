"""Residence history derived from address validity dates."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartfold.functions.dates import to_epoch_days, coalesce_end_date
from chartfold.operators.addresses import with_entry_columns
from chartfold.operators.crosswalk import attach_person, transform_by_person
from chartfold.operators.ordering import nulls_last
from chartfold.operators.skew import salted_join
from chartfold.sources.scratch import materialize

_ADDRESS_KEY = ("line", "postal_code", "city")


def _max_preceding_end(*keys: str) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max("end").over(preceding_window)


def _merge_periods(periods: DataFrame) -> DataFrame:
    """Merge periods into stays per person and address. One row per start date bounds the window size."""
    keys = ("patient_id", *_ADDRESS_KEY)
    # Count the valid periods instead of filtering on them, so each date is parsed only once.
    valid_count = F.count_if(F.col("start") <= F.col("end")).alias("row_count")
    per_day = (
        periods.groupBy(*keys, "start")
        .agg(F.max("end").alias("end"), valid_count)
        .filter("row_count > 0")
    )
    continues_stay = (F.col("start") <= _max_preceding_end(*keys) + 1).eqNullSafe(True)
    with_stay_starts = per_day.withColumn(
        "opens", F.when(~continues_stay, F.col("start"))
    )
    return (
        with_stay_starts.withColumn(
            "start", F.max("opens").over(Window.partitionBy(*keys).orderBy("start"))
        )
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"), F.sum("row_count").alias("row_count"))
    )


def _overlaps_other_stay() -> Column:
    next_start = F.lead("start").over(Window.partitionBy("patient_id").orderBy("start"))
    return (
        (_max_preceding_end("patient_id") >= F.col("start"))
        | (next_start <= F.col("end"))
    ).eqNullSafe(True)


def _build_stays_unsalted(periods: DataFrame) -> DataFrame:
    return _merge_periods(periods).withColumn("overlaps_other", _overlaps_other_stay())


def _build_stays_salted(periods: DataFrame) -> DataFrame:
    stays = materialize(_merge_periods(periods), "stays")
    per_day = stays.groupBy("patient_id", "start").agg(
        F.max("end").alias("end"), F.count("*").alias("stays")
    )
    overlaps = (F.col("stays") > 1) | _overlaps_other_stay()
    overlap_flags = per_day.select(
        "patient_id", "start", overlaps.alias("overlaps_other")
    )
    return salted_join(stays, overlap_flags, ["patient_id", "start"])


def build_stays(addresses: DataFrame, links: DataFrame) -> DataFrame:
    """Merge each person's overlapping or adjacent periods at the same address, and flag overlapping stays.

    Start and end dates are inclusive. Periods with no start date, or that end before it, are dropped.
    """
    day_columns = {
        "start": to_epoch_days(F.col("date_debut")),
        "end": to_epoch_days(coalesce_end_date(F.col("date_fin"))),
    }
    periods = (
        with_entry_columns(addresses)
        .withColumns(day_columns)
        .select("ipp", *_ADDRESS_KEY, *day_columns)
    )
    stays = transform_by_person(
        periods, links, usual=_build_stays_unsalted, hot=_build_stays_salted
    )
    return stays.selectExpr(
        "patient_id",
        *_ADDRESS_KEY,
        "string(date_from_unix_date(start)) AS first_day",
        "string(date_from_unix_date(end)) AS last_day",
        "row_count",
        "overlaps_other",
    )


def get_yearly_residences(
    addresses: DataFrame, masters: DataFrame, links: DataFrame, years: Iterable[int]
) -> DataFrame:
    """Return each living Gold person's address on 1 January of each year, preferring the latest start date.

    Every year is an aggregate column rather than a row, so the number of years does not multiply
    the rows that are shuffled.
    """
    snapshot_dates = {year: f"{year:04d}-01-01" for year in years}
    periods = with_entry_columns(addresses).select(
        "ipp",
        "date_debut",
        coalesce_end_date(F.col("date_fin")).alias("date_fin"),
        F.struct(
            (-to_epoch_days(F.col("date_debut"))).alias("age"),
            *nulls_last("postal_code", "city", "country"),
        ).alias("home"),
    )
    per_ipp = periods.groupBy("ipp").agg(
        *[
            F.expr(
                f"min(home) FILTER (WHERE '{day}' BETWEEN date_debut AND date_fin) AS in_{year}"
            )
            for year, day in snapshot_dates.items()
        ]
    )
    residences = [
        F.expr(
            f"named_struct('study_year', {year}, 'day', '{day}', 'home', min(in_{year}))"
        )
        for year, day in snapshot_dates.items()
    ]
    per_person = (
        attach_person(per_ipp, links)
        .groupBy("patient_id")
        .agg(F.array(*residences).alias("homes"))
    )
    return (
        per_person.join(masters, "patient_id")
        .select("patient_id", "date_deces", F.inline("homes"))
        .filter("home IS NOT NULL AND (date_deces IS NULL OR date_deces >= day)")
        .selectExpr(
            "patient_id",
            "study_year",
            "home.postal_code",
            "home.city",
            "home.country",
            "string(date_from_unix_date(-home.age)) AS since",
        )
    )
