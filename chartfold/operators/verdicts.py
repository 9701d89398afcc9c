"""Apply clerical review verdicts on pairs of patient numbers to the crosswalk.

A pair is confirmed only if all of its verdicts are positive; a single negative verdict refutes it. Refuted
merges are reverted, and confirmed pairs link the roots of their merge chains into connected components.
A component containing a refuted pair is *disputed*: nothing in it is merged until it is reviewed again.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartfold.operators.cleaning import parse_patient_numbers
from chartfold.operators.graphs import connected_components
from chartfold.operators.merges import resolve_chains
from chartfold.operators.skew import join_pair_sides, salted_join, with_group_aggregates
from chartfold.sources.scratch import materialize


class VerdictResult(NamedTuple):
    """``numbers`` holds each number's ``patient_id`` and ``disputed`` flag; the other tables explain that result."""

    numbers: DataFrame
    crosswalk: DataFrame
    merges_undone: DataFrame
    merges_made: DataFrame
    disputes: DataFrame


def _aggregate_pair_verdicts(reviewed_pairs: DataFrame) -> DataFrame:
    labeled_pairs = reviewed_pairs.filter("ipp_a != ipp_b AND same_person IS NOT NULL")
    return labeled_pairs.groupBy(
        F.least("ipp_a", "ipp_b").alias("a"), F.greatest("ipp_a", "ipp_b").alias("b")
    ).agg(
        F.count_if("same_person").alias("confirmations"),
        F.count_if(~F.col("same_person")).alias("refutations"),
    )


def _build_corrected_crosswalk(
    numbers: DataFrame, unrefuted_rows: DataFrame
) -> DataFrame:
    """Build a crosswalk in the source's string schema, with one row mapping each number directly to its person."""
    last_modified = unrefuted_rows.groupBy("ipp").agg(
        F.max("date_modification").alias("date_modification")
    )
    return numbers.join(last_modified, "ipp", "left").selectExpr(
        "string(ipp) AS ipp",
        "if(ipp = patient_id, 'ACTIF', 'DEPRECIE') AS statut",
        "string(nullif(patient_id, ipp)) AS ipp_principal",
        "date_modification",
    )


def apply_verdicts(crosswalk: DataFrame, reviewed_pairs: DataFrame) -> VerdictResult:
    """Apply the verdicts to resolve every number in the Silver crosswalk and the raw reviewed pairs to a person."""
    reviewed_pairs = parse_patient_numbers(reviewed_pairs, "ipp_a", "ipp_b")
    verdicts = materialize(_aggregate_pair_verdicts(reviewed_pairs), "verdicts")
    refuted = verdicts.filter("refutations > 0").select("a", "b", "refutations")
    pair_keys = {
        "a": F.least("ipp", "ipp_principal"),
        "b": F.greatest("ipp", "ipp_principal"),
    }
    annotated = materialize(
        salted_join(crosswalk.withColumns(pair_keys), refuted, ["a", "b"]), "crosswalk"
    )
    unrefuted_rows = annotated.filter("refutations IS NULL")

    all_numbers = (
        annotated.select("a", "b")
        .union(reviewed_pairs.select("ipp_a", "ipp_b"))
        .selectExpr("explode(array(a, b)) AS ipp")
    )
    roots = (
        all_numbers.dropna()
        .distinct()
        .join(resolve_chains(unrefuted_rows), "ipp", "left")
    )
    roots = materialize(
        roots.selectExpr("ipp", "coalesce(root_ipp, ipp) AS root"), "roots"
    )
    confirmed_edges = join_pair_sides(
        verdicts.filter("refutations = 0"), roots
    ).selectExpr("root_a AS a", "root_b AS b")
    components = materialize(
        connected_components(confirmed_edges).toDF("root", "component"), "components"
    )
    groups = with_group_aggregates(components, ["component"], {"least": F.min("root")})
    membership = salted_join(roots, groups, ["root"]).selectExpr(
        "ipp", "root", "coalesce(least, root) AS group_id"
    )
    membership = materialize(membership, "groups")

    group_pairs = join_pair_sides(
        verdicts, membership.select("ipp", "group_id")
    ).filter("group_id_a = group_id_b")
    group_pairs = group_pairs.selectExpr(
        "group_id_a AS group_id",
        "a AS ipp_a",
        "b AS ipp_b",
        "confirmations",
        "refutations",
    )
    disputed = group_pairs.filter("refutations > 0").selectExpr(
        "group_id", "true AS disputed"
    )
    disputed = materialize(disputed.distinct(), "disputed")
    numbers = salted_join(membership, disputed, ["group_id"]).selectExpr(
        "ipp",
        "if(disputed, root, group_id) AS patient_id",
        "disputed IS TRUE AS disputed",
        "root",
    )
    numbers = materialize(numbers, "numbers")
    return VerdictResult(
        numbers.drop("root"),
        _build_corrected_crosswalk(numbers, unrefuted_rows),
        annotated.filter("refutations IS NOT NULL")
        .select("ipp", "ipp_principal", "refutations")
        .distinct(),
        numbers.filter("ipp = root AND ipp != patient_id").selectExpr(
            "ipp", "patient_id AS ipp_principal"
        ),
        salted_join(group_pairs, disputed, ["group_id"], "left_semi"),
    )
