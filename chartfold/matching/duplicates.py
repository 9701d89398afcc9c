"""Rule-based matching on normalized names and birth date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartfold.functions.names import UNKNOWN_NAME, first_name
from chartfold.functions.signatures import (
    choose_band_parameters,
    edit_signatures,
    minhash_bands,
    segment_signatures,
    trigrams,
)
from chartfold.functions.text import fold
from chartfold.matching.pairs import IdentityGroups, find_pairs_sharing_signature
from chartfold.operators.frames import filter_without_pushdown
from chartfold.operators.skew import salted_join, with_group_aggregates
from chartfold.sources.scratch import materialize

MATCH_KEYS = ("birth", "family", "given")
# For blocks with up to this many identities, a few coarse signatures are cheaper than many selective ones.
SMALL_BLOCK = 64


def get_comparable_persons(masters: DataFrame) -> DataFrame:
    """Return ``birth`` and the normalized ``family`` and ``given`` for Gold persons that have all three."""
    keyed = masters.select(
        "patient_id",
        F.col("date_naissance").alias("birth"),
        fold(F.col("nom_naissance")).alias("family"),
        fold(first_name(F.col("prenoms"))).alias("given"),
    )
    return keyed.filter(
        f"birth IS NOT NULL AND family != '' AND given NOT IN ('', '{UNKNOWN_NAME}')"
    )


def find_pairs_differing_in_one_key(
    identities: DataFrame, fuzzy_keys: tuple[str, ...], max_edits: int
) -> DataFrame:
    """Return a superset of the identity pairs that differ in only one of ``fuzzy_keys``, by at most ``max_edits``."""
    block_structs = [
        F.struct(
            F.xxhash64(
                F.lit(fuzzy_key), *[key for key in MATCH_KEYS if key != fuzzy_key]
            ).alias("block"),
            F.col(fuzzy_key).alias("loose"),
        )
        for fuzzy_key in fuzzy_keys
    ]
    blocked = identities.select("identity", F.inline(F.array(*block_structs)))
    # Each identity produces many signatures, so drop singleton blocks first.
    non_singletons = materialize(
        with_group_aggregates(blocked, ["block"], {"size": F.count("*")}).filter(
            "size > 1"
        ),
        "blocks",
    )
    variants = edit_signatures(F.col("loose"), max_edits)
    if max_edits > 1:
        variants = F.when(
            F.col("size") <= SMALL_BLOCK, segment_signatures(F.col("loose"), max_edits)
        ).otherwise(variants)
    signatures = F.transform(variants, lambda variant: F.xxhash64("block", variant))
    return find_pairs_sharing_signature(non_singletons, "identity", signatures)


def find_fuzzy_identity_pairs(
    identities: IdentityGroups, max_distance: int
) -> DataFrame:
    """Return identity pairs, with traits, equal on birth date and one name and within ``max_distance`` on the other."""
    candidates = identities.describe(
        find_pairs_differing_in_one_key(
            identities.distinct, ("family", "given"), max_distance
        )
    )
    # levenshtein stops early and returns -1 when the distance exceeds the threshold.
    distances = {
        f"{key}_distance": F.levenshtein(f"a.{key}", f"b.{key}", max_distance)
        for key in ("family", "given")
    }
    return candidates.withColumns(distances).filter(
        "a.birth = b.birth AND least(family_distance, given_distance) = 0"
    )


def find_fuzzy_name_pairs(masters: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return all person pairs equal on birth date and one name and within ``max_distance`` edits on the other."""
    identities = IdentityGroups(get_comparable_persons(masters), MATCH_KEYS)
    fuzzy_pairs = find_fuzzy_identity_pairs(identities, max_distance)
    return identities.person_pairs(
        fuzzy_pairs, {"family_distance": 0, "given_distance": 0}
    )


def find_similar_identity_pairs(
    masters: DataFrame, threshold: float = 0.8, miss_rate: float = 0.005
) -> DataFrame:
    """Return pairs whose concatenated names and birth date have a trigram Jaccard index of at least ``threshold``.

    MinHash bands generate candidates, which are then filtered on the exact index. Equal trigram sets
    are always found; a pair at the threshold is missed with probability ``miss_rate``, and more similar
    pairs less often. Whether a pair is found does not depend on any other person.
    """
    match_text = F.concat("family", "given", F.translate("birth", "-", ""))
    identities = IdentityGroups(
        get_comparable_persons(masters).withColumn("spelling", match_text), ["spelling"]
    )
    bands = minhash_bands(
        F.col("spelling"), *choose_band_parameters(threshold, miss_rate)
    )
    scored = (
        identities.describe(
            find_pairs_sharing_signature(identities.distinct, "identity", bands)
        )
        .withColumns(
            {
                "in_a": trigrams(F.col("a.spelling")),
                "in_b": trigrams(F.col("b.spelling")),
            }
        )
        .withColumn("shared", F.size(F.array_intersect("in_a", "in_b")))
        .selectExpr(
            "a", "b", "shared / (size(in_a) + size(in_b) - shared) AS similarity"
        )
    )
    return identities.person_pairs(
        filter_without_pushdown(scored, F.col("similarity") >= threshold),
        {"similarity": 1.0},
    )


def match_resources(resources: DataFrame, masters: DataFrame) -> DataFrame:
    """Match each loaded partner resource to Gold persons on normalized names and birth date.

    Persons are aggregated by join key first, so a common identity does not cause join fan-out.
    """
    candidates = (
        get_comparable_persons(masters)
        .groupBy(*MATCH_KEYS)
        .agg(F.count("*").alias("candidates"), F.min("patient_id").alias("candidate"))
    )
    keyed = resources.select(
        "partner",
        "resource_id",
        F.col("birth_date").alias("birth"),
        fold(F.col("family")).alias("family"),
        fold(first_name(F.col("given"))).alias("given"),
    )
    return salted_join(keyed, candidates, MATCH_KEYS).selectExpr(
        "partner",
        "resource_id",
        "coalesce(candidates, 0) AS candidate_count",
        "if(candidates = 1, candidate, NULL) AS patient_id",
        "CASE WHEN candidates IS NULL THEN 'new' WHEN candidates = 1 THEN 'matched' ELSE 'ambiguous' END AS outcome",
    )
