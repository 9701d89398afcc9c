"""Unsupervised estimation of Fellegi-Sunter weights: how strongly agreement on a trait indicates a match."""

import numpy as np
from pyspark.sql import DataFrame

from chartfold.matching.evidence import RECORD_TRAITS, Evidence, compare_pairs
from chartfold.sources.tables import create_local_table


def _fit_em(
    agreements: np.ndarray, counts: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run expectation-maximisation over agreement patterns and their counts, with add-one smoothing."""
    num_traits = agreements.shape[1]
    m = np.full(num_traits, 0.9)
    u = np.full(num_traits, 0.1)
    match_share = 0.5
    for _ in range(iterations):
        match_joint_prob = match_share * np.where(agreements, m, 1 - m).prod(axis=1)
        non_match_joint_prob = (1 - match_share) * np.where(agreements, u, 1 - u).prod(
            axis=1
        )
        matches = counts * match_joint_prob / (match_joint_prob + non_match_joint_prob)
        non_matches = counts - matches
        match_share = (matches.sum() + 1) / (counts.sum() + 2)
        m = (matches @ agreements + 1) / (matches.sum() + 2)
        u = (non_matches @ agreements + 1) / (non_matches.sum() + 2)
    return m, u, match_share


def estimate_agreement_weights(
    pairs: DataFrame, evidence: Evidence, iterations: int = 20
) -> DataFrame:
    """Estimate each trait's probability of agreement among matches (``m``) and non-matches (``u``).

    Pairs that agree on the same traits have the same posterior. Spark therefore compares and
    counts all pairs once, and the iterations run on the counts of at most sixteen patterns.
    """
    compared = (
        pairs.groupBy("a", "b").count().join(compare_pairs(pairs, evidence), ["a", "b"])
    )
    patterns = sorted(compared.groupBy("agreed").sum("count").collect())
    agreements = np.array(
        [[trait in agreed for trait in RECORD_TRAITS] for agreed, _ in patterns], bool
    )
    agreements = agreements.reshape(len(patterns), len(RECORD_TRAITS))
    counts = np.array([count for _, count in patterns], np.int64)
    m, u, match_share = _fit_em(agreements, counts, iterations)
    rows = zip(
        RECORD_TRAITS, m, u, [match_share] * len(RECORD_TRAITS), counts @ agreements
    )
    schema = (
        "trait string, m double, u double, match_share double, agreeing_pairs bigint"
    )
    return create_local_table(pairs.sparkSession, list(rows), schema)
