"""Detect unmerged duplicates with the trained matcher and generate crosswalk rows for them.

This module never modifies the crosswalk: merges are proposals for a clerk to confirm.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartfold.functions.signatures import edit_signatures
from chartfold.functions.text import canonical_text, fold, null_if_empty, street_key
from chartfold.matching.evidence import (
    Evidence,
    compare_pairs,
    build_pair_bloom_filter,
    prune_evidence_to_pairs,
    build_profile,
    unpivot_record_traits,
)
from chartfold.matching.matcher import build_pair_features
from chartfold.matching.pairs import find_pairs_sharing_signature
from chartfold.operators.contacts import get_national_identifiers, get_valid_telecoms
from chartfold.operators.crosswalk import (
    attach_person,
    attach_person_to_rows,
    build_merge_bloom_filter,
    build_person_links,
    get_candidate_numbers,
)
from chartfold.operators.frames import union_all
from chartfold.operators.graphs import connected_components
from chartfold.operators.sieve import BloomFilter
from chartfold.operators.skew import join_pair_sides, salted_join, with_group_aggregates
from chartfold.operators.survivorship import best_candidates, candidate_records
from chartfold.session import run_concurrently
from chartfold.sources.schemas import Datasets
from chartfold.sources.scratch import materialize

SHARED_TRAITS = ("national_id", "contact", "address")
# Above this many distinct family names and birth dates, a person is treated as a catch-all, not one patient with typos.
DEFAULT_MAX_VARIANTS = 5


def collect_trait_values(
    silver: Datasets, telecoms: DataFrame, external_ids: DataFrame
) -> DataFrame:
    """Return ``(ipp, trait, value)`` rows for the record traits and the ``SHARED_TRAITS``."""
    street = null_if_empty(street_key(canonical_text(F.col("ligne_adresse"))))
    address_key = F.concat(street, F.lit(","), fold(F.col("ville")))
    return union_all(
        [
            unpivot_record_traits(silver.patients),
            get_national_identifiers(external_ids).selectExpr(
                "ipp", "'national_id' AS trait", "id_value AS value"
            ),
            get_valid_telecoms(telecoms).selectExpr(
                "ipp", "'contact' AS trait", "contact_value AS value"
            ),
            silver.addresses.select(
                "ipp", F.lit("address").alias("trait"), address_key.alias("value")
            ),
        ]
    )


def _assign_values_to_persons(
    values: DataFrame, links: DataFrame, merge_filter: BloomFilter
) -> DataFrame:
    """Rekey materialized values by person, as ``entity``. Only rows of merged patient numbers are shuffled."""
    rekeyed = attach_person_to_rows(
        merge_filter.passed(values), merge_filter.passed(links)
    )
    rekeyed = materialize(
        rekeyed.selectExpr("patient_id AS entity", "trait", "value"),
        "evidence",
        dense=True,
    )
    return (
        merge_filter.rejected(values.filter("ipp IS NOT NULL"))
        .withColumnRenamed("ipp", "entity")
        .unionByName(rekeyed)
    )


def _select_best_records(
    patients: DataFrame, links: DataFrame, merge_filter: BloomFilter
) -> DataFrame:
    """Return each Gold person's ``profile``, surviving ``candidate`` and count of ``records``."""
    merged_candidates, unmerged_candidates = (
        candidate_records(
            apply_filter(patients), apply_filter(links), F.count("*").alias("records")
        )
        for apply_filter in (merge_filter.passed, merge_filter.rejected)
    )
    best_records = best_candidates(
        merged_candidates, F.sum("records").alias("records")
    ).unionByName(unmerged_candidates.drop("ipp"))
    with_family_name = best_records.filter(
        "candidate.record.nom_naissance IS NOT NULL"
    ).withColumnRenamed("patient_id", "entity")
    return with_family_name.withColumn(
        "profile", build_profile(F.col("candidate.record"))
    )


def build_person_evidence(
    patients: DataFrame, values: DataFrame, links: DataFrame, max_variants: int
) -> Evidence:
    """Materialize evidence for each Gold person with a trait value. Profiles include ``candidate`` and ``is_crowd``."""
    merge_filter = build_merge_bloom_filter(links)
    person_values, best_records = run_concurrently(
        links.sparkSession,
        lambda: _assign_values_to_persons(values, links, merge_filter),
        lambda: materialize(
            _select_best_records(patients, links, merge_filter), "evidence", dense=True
        ),
    )
    # Count values only for persons who could be a catch-all (many records) or have no values (blank family name).
    needs_count = (F.col("records") > max_variants) | F.isnull("profile.family")
    values_to_count = (
        BloomFilter(best_records.filter(needs_count).select("entity"))
        .passed(person_values, "entity")
        .distinct()
    )
    variant_count = F.least(
        *[F.count_if(F.col("trait") == trait) for trait in ("family", "birth")]
    )
    with_counts = best_records.filter(needs_count).join(
        values_to_count.groupBy("entity").agg(variant_count.alias("variants")), "entity"
    )
    profiles = union_all(
        [best_records.filter(~needs_count), materialize(with_counts, "evidence")],
        fill=True,
    )
    is_catch_all = (F.col("variants") > max_variants).eqNullSafe(True).alias("is_crowd")
    return Evidence(
        profiles.select("entity", "profile", "candidate", is_catch_all), person_values
    )


def _unordered_hash_key(*parts: Column) -> Column:
    """Hash up to four parts regardless of order, so swapped names share a key. Return null if any part is null."""
    return sum(
        F.when(part.isNotNull(), F.shiftright(F.xxhash64(part), 2)) for part in parts
    )


def _leave_one_out_traits() -> list[tuple[Column, list[Column]]]:
    traits = [F.col("family"), F.get("names", 0), F.col("birth")]
    return [(trait, traits[:i] + traits[i + 1 :]) for i, trait in enumerate(traits)]


def _prefix_and_suffix(name: Column, length: int = 4) -> list[Column]:
    """Return a name's prefix and suffix, so one still matches after a typo, truncation or concatenation."""
    return [F.substring(name, 1, length), F.substring(name, -length, length)]


def _assign_blocks(df: DataFrame) -> DataFrame:
    """Explode each row by the key components that must match exactly (``intact``), with their hash as ``block``."""
    (family, _), (given, _), (birth, _) = _leave_one_out_traits()

    def build_block(component: str, *parts: Column) -> Column:
        return F.struct(
            F.lit(component).alias("intact"), _unordered_hash_key(*parts).alias("block")
        )

    trait_blocks = F.array(
        build_block("birth", birth), build_block("names", family, given)
    )
    blocks = F.when(F.isnull("value"), trait_blocks).otherwise(
        F.array(build_block("value", F.col("value"), birth))
    )
    return df.select(
        "entity", "family", "names", "birth", "value", F.inline(blocks)
    ).filter("block IS NOT NULL")


def _selective_blocking_keys() -> Column:
    """Build a row's keys within a block. Each has three parts, so no common name, date or value creates a hot key.

    Without a shared ``value``, a key combines two of family name, first name and birth date with an
    edit signature of the third, or the birth date with a prefix or suffix of each name. With a shared
    value, a key combines the value, the birth date and a prefix or suffix of one name.
    """
    (family, except_family), (given, except_given), (birth, except_birth) = (
        _leave_one_out_traits()
    )
    birth_block_keys = F.concat(
        F.transform(
            edit_signatures(family, 1),
            lambda signature: _unordered_hash_key(signature, *except_family),
        ),
        F.transform(
            edit_signatures(given, 1),
            lambda signature: _unordered_hash_key(signature, *except_given),
        ),
        F.transform(
            F.coalesce("names", F.array()),
            lambda name: _unordered_hash_key(name, *except_given),
        ),
        F.array(
            *[
                _unordered_hash_key(birth, *affixes)
                for affixes in product(
                    _prefix_and_suffix(family), _prefix_and_suffix(given)
                )
            ]
        ),
    )
    name_block_keys = F.transform(
        edit_signatures(F.replace(birth, F.lit("-")), 1),
        lambda signature: _unordered_hash_key(signature, *except_birth),
    )
    value_block_keys = [
        _unordered_hash_key(F.col("value"), affix, birth)
        for affix in _prefix_and_suffix(family) + _prefix_and_suffix(given)
    ]
    keys = F.when(F.col("intact") == "birth", birth_block_keys).when(
        F.col("intact") == "names", name_block_keys
    )
    return F.array_distinct(F.array_compact(keys.otherwise(F.array(*value_block_keys))))


def _name_and_value_keys() -> Column:
    """Build extra keys from a shared ``value``, one name and an affix of the other. No small block covers these."""
    (family, _), (given, _), _ = _leave_one_out_traits()
    name_combinations = [
        *product(_prefix_and_suffix(family), [given]),
        *product(_prefix_and_suffix(given), [family]),
    ]
    return F.array_distinct(
        F.array_compact(
            F.array(
                *[
                    _unordered_hash_key(F.col("value"), *parts)
                    for parts in name_combinations
                ]
            )
        )
    )


def _find_pairs_with_missing_trait(persons: DataFrame) -> DataFrame:
    """Pair each person missing one of the three traits with everyone who matches on the other two."""
    key_structs = [
        F.struct(
            _unordered_hash_key(*other_traits).alias("key"),
            trait.isNull().alias("lacks"),
        )
        for trait, other_traits in _leave_one_out_traits()
    ]
    keyed = persons.select(
        F.col("entity").alias("a"), F.inline(F.array(*key_structs))
    ).filter("key IS NOT NULL")
    incomplete = keyed.filter("lacks").selectExpr("key", "a AS b")
    return salted_join(
        BloomFilter(incomplete.select("key")).passed(keyed, "key"),
        incomplete,
        ["key"],
        "inner",
    ).select("a", "b")


def _hash_shared_values(values: DataFrame) -> DataFrame:
    """Return ``entity`` and hashed ``value`` for the ``SHARED_TRAITS``, pruning most values unique to one entity."""
    non_null = values.filter(F.col("trait").isin(*SHARED_TRAITS) & F.isnotnull("value"))
    hashed = non_null.select("entity", F.xxhash64("value").alias("value"))
    shared_values = (
        hashed.groupBy("value")
        .agg((F.min("entity") < F.max("entity")).alias("shared"))
        .filter("shared")
    )
    return materialize(
        BloomFilter(shared_values.select("value")).passed(hashed, "value").distinct(),
        "shared",
        dense=True,
    )


def generate_candidate_pairs(evidence: Evidence) -> DataFrame:
    """Return the candidate pairs ``a < b`` to score: all persons that share a selective blocking key.

    Whether two persons are paired is independent of any other person, with one exception that keeps the
    pair count linear: persons with identical profiles are paired with the lowest ID, which represents them all.
    """
    profile_hash = F.xxhash64(F.to_json("profile"), "is_crowd").alias("look")
    persons = evidence.profiles.select(
        "entity", "profile.family", "profile.names", "profile.birth", profile_hash
    )
    shared_values = _hash_shared_values(evidence.values)
    persons_sharing_values = BloomFilter(shared_values.select("entity")).passed(
        persons, "entity"
    )
    blocking_rows = union_all(
        [
            persons,
            salted_join(shared_values, persons_sharing_values, ["entity"], "inner"),
        ],
        fill=True,
    )
    blocking_rows = blocking_rows.withColumn("look", F.xxhash64("look", "value"))
    blocking_rows = materialize(
        with_group_aggregates(blocking_rows, ["look"], {"least": F.min("entity")}),
        "holders",
        dense=True,
    )
    representatives = blocking_rows.filter("entity = least")
    pair_dfs = run_concurrently(
        blocking_rows.sparkSession,
        lambda: find_pairs_sharing_signature(
            _assign_blocks(representatives),
            "entity",
            _selective_blocking_keys(),
            "block",
        ),
        lambda: find_pairs_sharing_signature(
            representatives.filter("value IS NOT NULL"),
            "entity",
            _name_and_value_keys(),
        ),
        lambda: _find_pairs_with_missing_trait(representatives.filter("value IS NULL")),
    )
    pairs = union_all(
        [*pair_dfs, blocking_rows.selectExpr("least AS a", "entity AS b")]
    ).filter("a != b")
    return materialize(
        pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(),
        "candidates",
    )


def build_candidate_features(
    silver: Datasets, values: DataFrame, max_variants: int
) -> tuple[Evidence, DataFrame]:
    """Return the evidence for all Gold persons and the matcher features for their candidate pairs."""
    evidence = build_person_evidence(
        silver.patients, values, build_person_links(silver.crosswalk), max_variants
    )
    pairs = generate_candidate_pairs(evidence)
    return evidence, materialize(
        build_pair_features(
            compare_pairs(pairs, prune_evidence_to_pairs(evidence, pairs))
        ),
        "features",
    )


def classify_pairs(
    scored: DataFrame, evidence: Evidence, min_score: float
) -> DataFrame:
    """Add a ``decision`` to each scored pair: ``merge``, ``apart``, or ``clerk`` with a ``reason`` for review.

    A pair is ``doubtful`` if it scores at least 0.5 but below ``min_score``. A ``catch_all`` person
    matches any patient ever recorded under it. Merging would give that patient the addresses and answers
    of all the others, so such a match always goes to clerical review.
    """
    flagged = join_pair_sides(
        scored,
        evidence.profiles.filter("is_crowd").select("entity", "is_crowd"),
        "left",
    )
    is_likely_match = F.col("score") >= min(min_score, 0.5)
    reason = F.when(F.expr("is_crowd_a OR is_crowd_b"), "catch_all").when(
        F.col("score") < min_score, "doubtful"
    )
    decision = (
        F.when(~is_likely_match, "apart")
        .when(reason.isNull(), "merge")
        .otherwise("clerk")
    )
    return flagged.select(
        "a",
        "b",
        "score",
        decision.alias("decision"),
        F.when(is_likely_match, reason).alias("reason"),
    )


def cluster_matches(matches: DataFrame, evidence: Evidence) -> DataFrame:
    """Cluster matched pairs, mapping each absorbed ``patient_id`` to ``leader``, the member with the best record."""
    matched_profiles = build_pair_bloom_filter(matches).passed(
        evidence.profiles, "entity"
    )
    members = (
        connected_components(matches.select("a", "b"))
        .toDF("entity", "cluster")
        .join(matched_profiles, "entity")
    )
    members = materialize(members.select("entity", "cluster", "candidate"), "clusters")
    with_leader = with_group_aggregates(
        members,
        ["cluster"],
        {"leader": F.min_by("entity", F.struct("candidate", "entity"))},
    )
    return with_leader.filter("entity != leader").selectExpr(
        "entity AS patient_id", "leader"
    )


def propose_crosswalk_rows(absorbed: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Build Silver crosswalk rows that map every patient number of an absorbed person directly to its leader.

    Each row supersedes those that mapped its number to the person in ``replaces``, so every number
    still resolves in one hop.
    """
    patient_numbers = materialize(get_candidate_numbers(absorbed, crosswalk), "numbers")
    remapped = attach_person(
        patient_numbers,
        build_person_links(BloomFilter(patient_numbers).passed(crosswalk)),
    ).join(absorbed, "patient_id")
    return remapped.selectExpr(
        "ipp",
        "'DEPRECIE' AS statut",
        "leader AS ipp_principal",
        "true AS is_deprecated",
        "patient_id AS replaces",
    )


def amend_crosswalk(crosswalk: DataFrame, proposals: DataFrame) -> DataFrame:
    """Return the Silver crosswalk with the proposed rows applied."""
    with_target = crosswalk.filter("ipp IS NOT NULL").withColumn(
        "replaces", F.coalesce("ipp_principal", "ipp")
    )
    unchanged = with_target.join(proposals, ["ipp", "replaces"], "left_anti")
    return unchanged.unionByName(proposals, allowMissingColumns=True).select(
        *crosswalk.columns
    )


def with_absorbed_count(documents: DataFrame, absorbed: DataFrame) -> DataFrame:
    """Add ``absorbed_persons`` to materialized documents, without shuffling those of persons with no merges."""
    absorbed_counts = absorbed.groupBy(F.col("leader").alias("patient_id")).count()
    leader_filter = BloomFilter(absorbed.select("leader"))
    joined = leader_filter.passed(documents, "patient_id").join(
        absorbed_counts, "patient_id", "left"
    )
    with_counts = union_all(
        [joined, leader_filter.rejected(documents, "patient_id")], fill=True
    )
    return with_counts.selectExpr(
        "patient_id", "coalesce(count, 0) AS absorbed_persons", "json"
    )


def evaluate_merges(
    reviewed: DataFrame, absorbed: DataFrame, evidence: Evidence
) -> DataFrame:
    """Compute precision and recall of the final merges on held-out labelled pairs of distinct Gold persons."""
    test_pairs = (
        reviewed.filter("role = 'test' AND a != b")
        .groupBy("a", "b", "same_person")
        .count()
    )
    profiles = build_pair_bloom_filter(test_pairs).passed(evidence.profiles, "entity")
    persons = profiles.selectExpr("entity AS patient_id").join(
        absorbed, "patient_id", "left"
    )
    leaders = materialize(
        persons.selectExpr("patient_id", "coalesce(leader, patient_id) AS leader"),
        "leaders",
    )
    with_leaders = test_pairs.join(leaders.toDF("a", "leader_a"), "a").join(
        leaders.toDF("b", "leader_b"), "b"
    )
    true_positives_sql = "sum(if(same_person AND leader_a = leader_b, count, 0))"
    return with_leaders.selectExpr(
        "coalesce(sum(count), 0) AS pairs",
        f"try_divide({true_positives_sql}, sum(if(leader_a = leader_b, count, 0))) AS precision",
        f"try_divide({true_positives_sql}, sum(if(same_person, count, 0))) AS recall",
    )
