"""Build the matching evidence for each entity and compare entity pairs.

An *entity* is a patient number when training on clerk-reviewed pairs, and a person when searching
for duplicates.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartfold.functions.identifiers import patient_number
from chartfold.functions.names import UNKNOWN_NAME, first_name
from chartfold.functions.text import fold, null_if_empty
from chartfold.operators.sieve import BloomFilter
from chartfold.operators.skew import (
    find_hot_keys,
    find_hot_pair_keys,
    join_pair_sides,
    salted_join,
)
from chartfold.operators.survivorship import ranked_record
from chartfold.session import map_concurrently
from chartfold.sources.scratch import materialize

RECORD_TRAITS = ("family", "given", "birth", "sex")
# Sentinel value that clerks enter when the birth date is unknown.
PLACEHOLDER_BIRTH = "1900-01-01"
# Maximum number of values per entity to join onto each of its pairs as an array.
_MAX_LISTED_VALUES = 100


class Evidence(NamedTuple):
    """``profiles`` has one row per ``entity``, with its best record as ``profile``.
    ``values`` has the ``(entity, trait, value)`` rows of all its records and may contain duplicates.
    """

    profiles: DataFrame
    values: DataFrame


def unpivot_record_traits(patients: DataFrame) -> DataFrame:
    """Return ``(ipp, trait, value)`` rows for the non-empty ``RECORD_TRAITS`` of every Silver record."""
    traits = patients.select(
        "ipp",
        fold(F.col("nom_naissance")).alias("family"),
        fold(first_name(F.col("prenoms"))).alias("given"),
        F.col("date_naissance").alias("birth"),
        F.col("sexe").alias("sex"),
    )
    return traits.unpivot("ipp", list(RECORD_TRAITS), "trait", "value").filter(
        "value != ''"
    )


def build_profile(record: Column) -> Column:
    """Normalize a ranked record for comparison, setting missing values to null."""
    given_names = F.when(
        record.prenoms != UNKNOWN_NAME,
        F.array_remove(F.transform(F.split(record.prenoms, ","), fold), ""),
    )
    return F.struct(
        null_if_empty(fold(record.nom_naissance)).alias("family"),
        given_names.alias("names"),
        F.nullif(record.date_naissance, F.lit(PLACEHOLDER_BIRTH)).alias("birth"),
        record.sexe.alias("sex"),
        record.date_deces.alias("death"),
    )


def build_pair_bloom_filter(pairs: DataFrame) -> BloomFilter:
    """Build a Bloom filter of the entities that appear as ``a`` or ``b`` in any pair."""
    return BloomFilter(pairs.selectExpr("explode(array(a, b))"))


def _materialize_evidence(profiles: DataFrame, values: DataFrame) -> Evidence:
    tables = [profiles.select("entity", "profile"), values.filter("value IS NOT NULL")]
    return Evidence(
        *map_concurrently(
            values.sparkSession,
            lambda df: materialize(df, "evidence", dense=True),
            tables,
        )
    )


def prune_evidence_to_pairs(evidence: Evidence, pairs: DataFrame) -> Evidence:
    """Materialize the evidence for the entities in ``pairs``. Bloom filter false positives may remain."""
    pair_filter = build_pair_bloom_filter(pairs)
    return _materialize_evidence(*[pair_filter.passed(df, "entity") for df in evidence])


def build_number_evidence(
    patients: DataFrame, pairs: DataFrame, values: DataFrame | None = None
) -> Evidence:
    """Materialize evidence for patient numbers in ``pairs`` that have a record. ``values`` overrides record traits."""
    pair_filter = build_pair_bloom_filter(pairs)
    records = pair_filter.passed(patients.filter("ipp IS NOT NULL"))
    best_records = records.groupBy(F.col("ipp").alias("entity")).agg(
        F.min(ranked_record()).alias("record")
    )
    trait_values = (
        unpivot_record_traits(records)
        if values is None
        else pair_filter.passed(values.filter("ipp IS NOT NULL"))
    )
    return _materialize_evidence(
        best_records.withColumn("profile", build_profile(F.col("record"))),
        trait_values.withColumnRenamed("ipp", "entity"),
    )


def normalize_reviewed_pairs(reviewed: DataFrame) -> DataFrame:
    """Return ``(pair_id, a, b, same_person)``, with ``a <= b``, for reviewed pairs with two valid patient numbers."""
    ipp_a = patient_number(F.col("ipp_a"))
    ipp_b = patient_number(F.col("ipp_b"))
    return reviewed.filter(ipp_a.isNotNull() & ipp_b.isNotNull()).select(
        "pair_id",
        F.least(ipp_a, ipp_b).alias("a"),
        F.greatest(ipp_a, ipp_b).alias("b"),
        "same_person",
    )


def _collect_small_value_lists(values: DataFrame) -> DataFrame:
    """Collect ``trait:value`` strings into an ``items`` array for each entity with few values."""
    hot_keys = find_hot_keys(values, ["entity"])
    non_skewed = values.filter(~hot_keys.test()) if hot_keys else values
    with_counts = non_skewed.withColumn(
        "bulk", F.count("*").over(Window.partitionBy("entity"))
    )
    items = F.collect_set(F.concat("trait", F.lit(":"), "value")).alias("items")
    return (
        with_counts.filter(F.col("bulk") <= _MAX_LISTED_VALUES)
        .groupBy("entity")
        .agg(items)
    )


def _find_agreements_by_lookup(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Return the pairs with any ``agreed`` trait, looking up only the smaller side's values in the larger side."""
    hot_keys = find_hot_pair_keys(pairs)
    values = materialize(
        build_pair_bloom_filter(pairs).passed(values, "entity").distinct(),
        "values",
        dense=True,
    )
    with_counts = join_pair_sides(
        pairs.select("a", "b"), values.groupBy("entity").count(), hot=hot_keys
    )
    oriented_pairs = with_counts.selectExpr(
        "a",
        "b",
        "if(count_a <= count_b, a, b) AS entity",
        "if(count_a <= count_b, b, a) AS other",
    )
    probe_values = salted_join(
        oriented_pairs, values, ["entity"], "inner", hot_keys.named("entity")
    )
    lookup_values = values.withColumnRenamed("entity", "other")
    return (
        salted_join(
            probe_values,
            lookup_values,
            ["other", "trait", "value"],
            "inner",
            hot_keys.named("other"),
        )
        .groupBy("a", "b")
        .agg(F.sort_array(F.collect_set("trait")).alias("agreed"))
    )


def compare_pairs(pairs: DataFrame, evidence: Evidence) -> DataFrame:
    """Return ``profile_a``, ``profile_b`` and the ``agreed`` traits for each distinct ``(a, b)`` with both profiles.

    A trait agrees if any record of ``a`` has the same value as any record of ``b``. Small value sets
    use array intersection and large ones a lookup join, so a pair with a catch-all patient number
    costs no more than any other. Entities that appear in very many pairs are salted in every join.
    """
    profiles_with_items = evidence.profiles.select("entity", "profile").join(
        _collect_small_value_lists(evidence.values), "entity", "left"
    )
    agreed_traits = F.transform(
        F.array_intersect("items_a", "items_b"),
        lambda item: F.substring_index(item, ":", 1),
    )
    compared = join_pair_sides(
        pairs.select("a", "b").distinct(),
        profiles_with_items,
        hot=find_hot_pair_keys(pairs),
    ).select(
        "a",
        "b",
        "profile_a",
        "profile_b",
        F.sort_array(F.array_distinct(agreed_traits)).alias("agreed"),
    )
    compared = materialize(compared, "compared", dense=True)
    lookup_pairs = compared.filter("agreed IS NULL").drop("agreed")
    if lookup_pairs.isEmpty():
        return compared
    lookup_results = lookup_pairs.join(
        _find_agreements_by_lookup(lookup_pairs, evidence.values), ["a", "b"], "left"
    )
    lookup_results = lookup_results.withColumn(
        "agreed", F.expr("coalesce(agreed, array())")
    )
    return compared.filter("agreed IS NOT NULL").unionByName(lookup_results)
