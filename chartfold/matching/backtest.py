"""Backtest duplicate detection against historical manual merges."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartfold.matching.duplicates import (
    MATCH_KEYS,
    get_comparable_persons,
    find_fuzzy_identity_pairs,
)
from chartfold.matching.pairs import IdentityGroups
from chartfold.operators.crosswalk import build_person_links
from chartfold.operators.frames import union_all
from chartfold.operators.skew import join_pair_sides, salted_join
from chartfold.operators.survivorship import select_master_records
from chartfold.sources.scratch import materialize


class BacktestResult(NamedTuple):
    """Metrics per distance threshold (``figures``) and the known pairs ``missed`` even at the largest threshold."""

    figures: DataFrame
    missed: DataFrame


def _compute_metrics(
    candidates: DataFrame, known_pairs: DataFrame, distances: Iterable[int]
) -> DataFrame:
    combined = union_all(
        [candidates, known_pairs.selectExpr("distance", "true AS known")], fill=True
    )
    metric_exprs = [
        f"""struct({distance} AS max_distance,
                   coalesce(sum(pairs) FILTER (WHERE distance <= {distance}), 0) AS candidate_pairs,
                   count(known) AS known_pairs, count_if(known AND distance <= {distance}) AS found_pairs)"""
        for distance in distances
    ]
    metrics = combined.selectExpr(f"array({', '.join(metric_exprs)}) AS rows").select(
        F.inline("rows")
    )
    return metrics.withColumn("recall", F.try_divide("found_pairs", "known_pairs"))


def backtest(
    patients: DataFrame, crosswalk: DataFrame, distances: Iterable[int]
) -> BacktestResult:
    """Run duplicate detection as if no patient ids had been merged, and measure recall of the recorded merges.

    A single search at the largest distance covers all thresholds. Candidate counts are derived from
    the sizes of the matched identity groups, so person-level candidate pairs are never generated.
    """
    distances = sorted(set(distances))
    unmerged = materialize(
        select_master_records(patients, build_person_links(crosswalk.limit(0))),
        "numbers",
    )
    identities = IdentityGroups(get_comparable_persons(unmerged), MATCH_KEYS)
    fuzzy_matches = find_fuzzy_identity_pairs(identities, distances[-1]).selectExpr(
        "a.identity AS one",
        "b.identity AS other",
        "family_distance + given_distance AS distance",
        "a.size * b.size AS pairs",
    )
    exact_matches = identities.distinct.filter("size > 1").selectExpr(
        "identity", "identity", "0", "size * (size - 1) DIV 2"
    )
    candidates = materialize(fuzzy_matches.union(exact_matches), "candidates")

    merges = crosswalk.filter("ipp != ipp_principal")
    merges = merges.selectExpr(
        "least(ipp, ipp_principal) AS a", "greatest(ipp, ipp_principal) AS b"
    ).distinct()
    identity_lookup = unmerged.join(identities.members, "patient_id", "left").select(
        "patient_id", "identity"
    )
    is_comparable = F.expr("identity_a IS NOT NULL AND identity_b IS NOT NULL")
    join_keys = {
        "one": F.least("identity_a", "identity_b"),
        "other": F.when(is_comparable, F.greatest("identity_a", "identity_b")),
    }
    known_pairs = materialize(
        join_pair_sides(merges, identity_lookup).withColumns(join_keys), "known"
    )
    known_pairs = materialize(
        salted_join(known_pairs, candidates, list(join_keys)), "known"
    )
    missed = (
        known_pairs.filter("distance IS NULL")
        .select("a", "b", is_comparable)
        .toDF("patient_a", "patient_b", "comparable")
    )
    return BacktestResult(_compute_metrics(candidates, known_pairs, distances), missed)
