"""Resolve patient numbers to persons.

*Links* are the distinct ``(ipp, patient_id, is_deprecated)`` rows that map a patient number to a
person. An unlinked number resolves to itself, a number with conflicting links resolves to each
linked person, and a null number is dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartfold.operators.frames import union_all
from chartfold.operators.sieve import BloomFilter
from chartfold.operators.skew import (
    HotKeys,
    Transform,
    find_hot_keys,
    get_hot_key_threshold,
    repartition_by_row_count,
    estimate_input_bytes,
    salted_join,
)
from chartfold.session import run_concurrently
from chartfold.sources.schemas import Datasets
from chartfold.sources.scratch import materialize

_NO_HOT_NUMBERS = HotKeys(("ipp",), (), 1)
# Links fit in one task if their input files are smaller than this many bytes times the hot key threshold.
_LINK_BYTES = 100


def _is_large(rows: DataFrame) -> bool:
    return estimate_input_bytes(rows) >= get_hot_key_threshold(rows) * _LINK_BYTES


def build_person_links(
    crosswalk: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Link each patient number to its principal, or to itself if it has none. Merges are followed one hop.

    A link is deprecated when all of its crosswalk rows are. If ``only`` is given, just the numbers in
    its ``ipp`` column are linked, so that a small batch does not shuffle the whole crosswalk.
    The links of a large crosswalk are materialized because they are sampled and joined several times.
    """
    rows = crosswalk.filter("ipp IS NOT NULL")
    if only is not None:
        rows = rows.join(only.select("ipp").distinct(), "ipp", "left_semi")
    links = rows.groupBy(
        "ipp", F.coalesce("ipp_principal", "ipp").alias("patient_id")
    ).agg(F.bool_and("is_deprecated").alias("is_deprecated"))
    return materialize(links, "links") if _is_large(crosswalk) else links


def build_merge_bloom_filter(links: DataFrame) -> BloomFilter:
    """Build a Bloom filter over both sides of all merges. A number it rejects is that person's only number."""
    return BloomFilter(
        links.filter("ipp != patient_id").selectExpr("explode(array(ipp, patient_id))")
    )


def _default_patient_id_to_ipp(joined: DataFrame) -> DataFrame:
    return joined.withColumn("patient_id", F.coalesce("patient_id", "ipp"))


def attach_person(summaries: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``patient_id`` and ``is_deprecated`` to a DataFrame with only a few rows per patient number."""
    return attach_person_to_rows(summaries, links, hot=_NO_HOT_NUMBERS)


def _find_hot_numbers(rows: DataFrame) -> HotKeys:
    return find_hot_keys(rows.select("ipp"), ["ipp"], via=DataFrame.dropna)


def attach_person_to_rows(
    rows: DataFrame, links: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add the ``attach_person`` columns to unaggregated rows, salting the ``hot`` catch-all numbers.

    A number with many conflicting principals is a hot key in the links, so its links are salted instead.
    """
    hot = _find_hot_numbers(rows) if hot is None else hot
    hot_link_keys = (
        find_hot_keys(links, ["ipp"]) if _is_large(links) else _NO_HOT_NUMBERS
    )
    non_hot_links = links.filter(~hot_link_keys.test()) if hot_link_keys else links
    return hot_link_keys.split(
        rows.filter("ipp IS NOT NULL"),
        usual=lambda df: _default_patient_id_to_ipp(
            salted_join(df, non_hot_links, ["ipp"], hot=hot)
        ),
        hot=lambda df: salted_join(
            links.filter(hot_link_keys.test()), df, ["ipp"], "inner", hot_link_keys
        ),
    )


def find_hot_persons_by_numbers(crosswalk: DataFrame) -> HotKeys:
    """Find the hot ``patient_id`` keys of any table with one row per patient number and person."""
    return find_hot_keys(
        crosswalk.selectExpr("ipp_principal AS patient_id").dropna(), ["patient_id"]
    )


def find_hot_persons_by_rows(rows: DataFrame, links: DataFrame) -> HotKeys:
    """Find the ``patient_id`` keys that will be hot once ``rows`` is joined to ``links``."""
    return find_hot_keys(
        rows.select("ipp"),
        ["patient_id"],
        via=lambda sample: attach_person(sample, links),
    )


def transform_by_person(
    rows: DataFrame, links: DataFrame, usual: Transform, hot: Transform
) -> DataFrame:
    """Resolve rows to persons and transform each person's rows.

    ``usual`` receives rows partitioned by person, so all its windows and aggregates share one shuffle.
    Each of those buffers its task's rows in memory, so the partition count scales with the row count.
    ``hot`` receives the persons with too many rows for one task and must distribute its own work.
    """
    hot_numbers, hot_persons = run_concurrently(
        rows.sparkSession,
        lambda: _find_hot_numbers(rows),
        lambda: find_hot_persons_by_rows(rows, links),
    )
    resolved = attach_person_to_rows(rows, links, hot_numbers)
    return hot_persons.split(
        resolved,
        usual=lambda df: usual(repartition_by_row_count(df, "patient_id", rows)),
        hot=hot,
    )


def join_persons(
    summaries: DataFrame, persons: DataFrame, crosswalk: DataFrame, how: str = "left"
) -> DataFrame:
    """Join rows keyed by patient number, through the crosswalk, to a table with one row per person."""
    resolved = attach_person(summaries, build_person_links(crosswalk))
    return salted_join(
        resolved, persons, ["patient_id"], how, find_hot_persons_by_numbers(crosswalk)
    )


def get_persons_for_numbers(
    patient_numbers: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return the distinct persons that the patient numbers in column ``ipp`` resolve to."""
    links = build_person_links(crosswalk, only=patient_numbers)
    return (
        attach_person(patient_numbers.select("ipp").distinct(), links)
        .select("patient_id")
        .distinct()
    )


def get_declared_merges(crosswalk: DataFrame) -> DataFrame:
    """Return ``(ipp, ipp_principal)`` for the rows that merge one patient number into another."""
    return crosswalk.filter("ipp != ipp_principal").select("ipp", "ipp_principal")


def get_candidate_numbers(persons: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return every patient number that may resolve to ``persons``: their own and those merged into them."""
    principals = persons.selectExpr("patient_id AS ipp_principal")
    merged = salted_join(
        get_declared_merges(crosswalk), principals, ["ipp_principal"], "left_semi"
    )
    return merged.select("ipp").union(persons.select("patient_id")).distinct()


def resolve_numbers(silver: Datasets) -> DataFrame:
    """Resolve every patient number in any of the four datasets to its persons."""
    patient_numbers = union_all([df.select("ipp") for df in silver]).distinct()
    return attach_person(patient_numbers, build_person_links(silver.crosswalk))
