"""Compare matching with brute force and evaluate models on held-out labels. All patient data is synthetic."""

import random
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from chartfold.matching import duplicates, pairs
from chartfold.matching.consolidation import generate_candidate_pairs
from chartfold.matching.duplicates import find_fuzzy_name_pairs
from chartfold.matching.evidence import Evidence
from chartfold.plans import gold_sql, matching, matching_sql
from chartfold.sources.tables import create_local_table
from tests.support import (
    NO_BROADCAST_OR_COALESCE_SETTINGS,
    dicts,
    get_max_shuffle_rows_per_task,
    settings,
    run_duckdb_query,
    task_metrics,
    to_sorted_tuples,
    write_tables,
)


def edit_distance(one: str, other: str) -> int:
    costs = list(range(len(other) + 1))
    for row, char in enumerate(one, start=1):
        prev_costs, costs = costs, [row]
        for column, other_char in enumerate(other):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[column + 1] + 1,
                    prev_costs[column] + (char != other_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize(
    "max_distance, small_block", [(0, 0), (2, 0), (3, 0), (2, 1000), (3, 1000)]
)
def test_fuzzy_name_pairs_match_brute_force_at_any_length(
    spark, hot_keys, monkeypatch, max_distance, small_block
):
    monkeypatch.setattr(duplicates, "SMALL_BLOCK", small_block)
    monkeypatch.setattr(pairs, "TILE_SIZE", 4)
    rng = random.Random(max_distance)

    def add_typos(name):
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(name) + 1)
            name = (
                name[:position]
                + rng.choice(["", "A", "Z"])
                + name[position + rng.randrange(2) :]
            )
        return name or "A"

    stems = [
        "".join(rng.choices("ABCD", k=length))
        for length in (1, 3, 8, 14, 15, 30, 31, 33, 90)
    ]
    names = [
        rng.choice([(add_typos(stem), "ANA"), ("ANA", add_typos(stem))])
        for stem in stems
        for _ in range(14)
    ]
    names += [("ANA", "ANA")] * 20
    masters_df = create_local_table(
        spark,
        [
            (patient_id, family, [given], "1900-01-01")
            for patient_id, (family, given) in enumerate(names)
        ],
        "patient_id bigint, nom_naissance string, prenoms array<string>, date_naissance string",
    )
    distances = [
        (a, b, *map(edit_distance, names[a], names[b]))
        for a, b in combinations(range(len(names)), 2)
    ]
    expected = [
        pair
        for pair in distances
        if min(pair[2:]) == 0 and max(pair[2:]) <= max_distance
    ]
    assert to_sorted_tuples(find_fuzzy_name_pairs(masters_df, max_distance)) == expected


@pytest.mark.parametrize("tile_size", [pairs.TILE_SIZE, 1], ids=["usual", "crowded"])
@pytest.mark.parametrize("folder", ["small_folder", "odd_folder"])
def test_similarity_join_has_perfect_precision_and_high_recall(
    spark, request, monkeypatch, folder, tile_size
):
    monkeypatch.setattr(pairs, "TILE_SIZE", tile_size)
    folder = request.getfixturevalue(folder)
    trigrams = {}
    for row in run_duckdb_query(folder, matching_sql.COMPARABLE_PERSONS):
        match_key = (
            row["family_key"]
            + row["given_key"]
            + row["date_naissance"].replace("-", "")
        )
        trigrams[row["patient_id"]] = {
            match_key[start : start + 3] for start in range(len(match_key) - 2)
        }
    jaccard_scores = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(trigrams), 2)
    ]
    expected = {pair for pair in jaccard_scores if pair[2] >= 0.8}
    identical = {pair for pair in expected if pair[2] == 1}

    actual = to_sorted_tuples(matching.approx_similar_persons(spark, folder))
    assert len(actual) == len(set(actual))
    assert identical <= set(actual) <= expected
    assert len(expected) - len(actual) <= 0.05 * len(expected - identical)


def compute_roc_auc(scores_and_labels):
    positives, negatives = (
        [score for score, label in scores_and_labels if label is target]
        for target in (True, False)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / len(positives) / len(negatives)


def test_matcher_auc_is_at_least_agreement_count_baseline(
    spark, medium_folder, tmp_path
):
    predictions = {
        row.pair_id: row
        for row in matching.match_model(spark, medium_folder, str(tmp_path)).collect()
    }
    reviewed_pairs = run_duckdb_query(medium_folder, matching_sql.PAIR_AGREEMENTS)
    splits = {
        row["pair_id"]: (
            "pending"
            if row["same_person"] is None
            else "train" if row["smaller_number"] % 5 else "test"
        )
        for row in reviewed_pairs
    }
    assert {pair_id: row.role for pair_id, row in predictions.items()} == splits

    held_out = [row for row in reviewed_pairs if splits[row["pair_id"]] == "test"]
    model_auc = compute_roc_auc(
        [(predictions[row["pair_id"]].score, row["same_person"]) for row in held_out]
    )
    assert model_auc >= compute_roc_auc(
        [(sum(row["pattern"]), row["same_person"]) for row in held_out]
    )
    metrics = (
        spark.read.parquet(str(tmp_path / "models/matcher/quality"))
        .filter("role = 'test'")
        .first()
    )
    assert (metrics.pairs, metrics.roc_auc) == (len(held_out), pytest.approx(model_auc))


def test_scores_are_invariant_to_row_order_ipp_order_and_test_labels(
    spark, odd_folder, tmp_path
):
    scores = to_sorted_tuples(matching.match_model(spark, odd_folder))
    held_out_ids = {pair_id for pair_id, split, _ in scores if split == "test"}
    modified_pairs = [
        (pair_id, not label if pair_id in held_out_ids else label, ipp_b, ipp_a)
        for pair_id, label, ipp_a, ipp_b in map(
            dict.values, run_duckdb_query(odd_folder, "FROM reviewed_pairs")
        )
    ]
    folder = write_tables(
        tmp_path,
        reviewed_pairs=modified_pairs[::-1],
        patients=run_duckdb_query(odd_folder, "FROM patients")[::-1],
    )
    assert held_out_ids and all(0 <= score <= 1 for *_, score in scores)
    assert to_sorted_tuples(matching.match_model(spark, folder)) == scores


def test_sex_model_accuracy_is_at_least_first_name_majority_baseline(
    spark, medium_folder, tmp_path
):
    predictions = matching.sex_code_model(spark, medium_folder, str(tmp_path)).collect()
    master_records = run_duckdb_query(
        medium_folder, f"{gold_sql.MASTER_RECORDS} WHERE prenoms != ['UNKNOWN']"
    )
    names = {row["patient_id"]: tuple(row["prenoms"]) for row in master_records}
    assert sorted(row.patient_id for row in predictions) == sorted(names)
    assert len(
        {(names[row.patient_id], row.female_score) for row in predictions}
    ) == len(set(names.values()))
    for row in predictions:
        assert row.role == (
            "unlabelled"
            if row.sexe is None
            else "train" if row.patient_id % 5 else "test"
        )
        assert row.suspect == (
            row.sexe == "H"
            and row.female_score > 0.9
            or row.sexe == "F"
            and row.female_score < 0.1
        )

    votes = Counter(
        (names[row.patient_id][0], row.sexe)
        for row in predictions
        if row.role == "train"
    )
    held_out = [
        (names[row.patient_id][0], row) for row in predictions if row.role == "test"
    ]
    baseline_correct = sum(
        (votes[name, "F"] >= votes[name, "H"]) == (row.sexe == "F")
        for name, row in held_out
    )
    model_correct = sum(
        (row.female_score >= 0.5) == (row.sexe == "F") for _, row in held_out
    )
    assert model_correct >= baseline_correct
    metrics = (
        spark.read.parquet(str(tmp_path / "models/sex/quality"))
        .filter("role = 'test'")
        .first()
    )
    assert metrics.accuracy == pytest.approx(model_correct / len(held_out))


def test_consolidation_merges_held_out_duplicates_without_dropping_persons(
    spark, medium_folder, tmp_path
):
    documents = dicts(
        matching.probabilistic_consolidation(spark, medium_folder, str(tmp_path))
    )
    proposals_df = spark.read.parquet(str(tmp_path / "linkage/proposed_crosswalk"))
    survivor_by_id = dict(
        to_sorted_tuples(proposals_df.select(F.col("replaces"), "ipp_principal"))
    )
    opt_out_by_id = {
        row["patient_id"]: row["opposed"]
        for row in run_duckdb_query(medium_folder, gold_sql.PERSONS)
    }
    cluster_sizes = Counter(
        survivor_by_id.get(person, person) for person in opt_out_by_id
    )
    assert {
        row["patient_id"]: row["absorbed_persons"] + 1 for row in documents
    } == cluster_sizes
    opted_out_ids = {
        survivor_by_id.get(person, person)
        for person, opted_out in opt_out_by_id.items()
        if opted_out
    }
    assert {
        row["patient_id"] for row in documents if '"extension"' in row["json"]
    } == opted_out_ids

    held_out = (
        spark.read.parquet(str(tmp_path / "linkage/reviewed_scores"))
        .filter("role = 'test'")
        .collect()
    )
    confusion = Counter(
        (
            row.same_person,
            survivor_by_id.get(row.a, row.a) == survivor_by_id.get(row.b, row.b),
        )
        for row in held_out
        if row.a in opt_out_by_id and row.b in opt_out_by_id
    )
    assert confusion[True, True] > 0.9 * (
        confusion[True, True] + confusion[False, True]
    )
    assert confusion[True, True] > 0.8 * (
        confusion[True, True] + confusion[True, False]
    )
    metrics = spark.read.parquet(str(tmp_path / "linkage/merge_quality")).first()
    assert metrics.precision == pytest.approx(
        confusion[True, True] / (confusion[True, True] + confusion[False, True])
    )
    assert metrics.recall == pytest.approx(
        confusion[True, True] / (confusion[True, True] + confusion[True, False])
    )


def test_consolidation_merges_typo_duplicates_but_not_twins_or_catch_all_ids(
    spark, tmp_path
):
    rng = random.Random(0)
    patients, labelled_pairs = [(None, "Nobody"), ("7", None), ("8", " ")], []
    # Each person has a record at IPP n, a mistyped duplicate at n + 1, a twin at n + 2 and a visit at catch-all IPP 1.
    patient_ids = range(100, 400, 3)
    for patient_id in patient_ids:
        family, given, twin_given = (
            "".join(rng.choices(ascii_lowercase, k=8)) for _ in range(3)
        )
        birth_date = f"{1800 + patient_id // 3}-03-{rng.randint(10, 28)}"
        records = [
            (1, family, given),
            (patient_id, family, given),
            (patient_id + 1, family[1:], given),
        ]
        records.append((patient_id + 2, family, twin_given))
        patients += [
            (str(ipp), last_name, None, first_name, birth_date, "F")
            for ipp, last_name, first_name in records
        ]
        if patient_id < 340:
            labelled_pairs += [
                (True, str(patient_id), str(patient_id + 1)),
                (False, str(patient_id + 2), str(patient_id)),
            ]
    reviewed_pairs = [
        (pair_id, *pair)
        for pair_id, pair in enumerate(
            [*labelled_pairs, (None, "7", "8"), (True, "x", "8")]
        )
    ]
    folder = write_tables(
        tmp_path / "tables", patients=patients, reviewed_pairs=reviewed_pairs
    )

    documents_df = matching.probabilistic_consolidation(spark, folder, str(tmp_path))
    proposals_df = spark.read.parquet(str(tmp_path / "linkage/proposed_crosswalk"))
    merged_pairs = sorted(
        sorted(pair)
        for pair in to_sorted_tuples(proposals_df.select("ipp", "ipp_principal"))
    )
    assert merged_pairs == [[patient_id, patient_id + 1] for patient_id in patient_ids]
    unmerged_ids = to_sorted_tuples(
        documents_df.filter("absorbed_persons = 0").select("patient_id")
    )
    assert unmerged_ids == [
        (1,),
        (8,),
        *[(patient_id + 2,) for patient_id in patient_ids],
    ]
    manual_review_df = spark.read.parquet(str(tmp_path / "linkage/candidates")).filter(
        "decision = 'clerk'"
    )
    assert to_sorted_tuples(manual_review_df.select("a", "reason").distinct()) == [
        (1, "catch_all")
    ]


def make_shared_phone_evidence(persons_df):
    """Build ``Evidence`` from ``(entity, family, given, birth)`` rows, giving every entity the same contact value."""
    profile_expr = "struct(family, if(given IS NULL, NULL, array(given)) AS names, birth) AS profile"
    phones_df = persons_df.selectExpr(
        "entity", "'contact' AS trait", "'switchboard' AS value"
    )
    return Evidence(
        persons_df.selectExpr("entity", profile_expr, "false AS is_crowd"), phones_df
    )


def test_unrelated_person_sharing_blocking_key_does_not_remove_candidates(spark):
    persons = [
        (5, "DUPONT", "MARIE", "1980-01-02"),
        (6, "DUPOND", "MARIA", "1980-01-02"),
        (7, "MARIE", "DUPONT", "1980-01-20"),
        (8, "DUPOND", None, "1980-01-02"),
        (1, "ZELLER", "OTTO", "1955-05-05"),
    ]
    for block_rows in (persons[:-1], persons):
        persons_df = create_local_table(
            spark,
            block_rows,
            "entity bigint, family string, given string, birth string",
        )
        assert to_sorted_tuples(
            generate_candidate_pairs(make_shared_phone_evidence(persons_df))
        ) == [(5, 6), (5, 7), (5, 8), (6, 8)]


def test_widely_shared_phone_yields_few_candidates_without_shuffle_skew(
    spark, tmp_path
):
    def make_name_expr(seed):
        return f"translate(right(conv(xxhash64(id, {seed}), 10, 26), 6), '0123456789', 'QRSTUVWXYZ')"

    birth_date_expr = "string(date_add('1930-01-01', int(pmod(xxhash64(id), 30000))))"
    persons_df = (
        spark.range(50_000)
        .selectExpr("id", make_name_expr(1), make_name_expr(2), birth_date_expr)
        .toDF("entity", "family", "given", "birth")
    )
    with settings(spark, NO_BROADCAST_OR_COALESCE_SETTINGS), task_metrics(
        spark, tmp_path / "log"
    ) as stages:
        assert (
            generate_candidate_pairs(make_shared_phone_evidence(persons_df)).count()
            < 5000
        )
    for stage, tasks in stages.items():
        total_shuffle_rows = sum(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
        )
        assert get_max_shuffle_rows_per_task({stage: tasks}) < max(
            5000, total_shuffle_rows / 5
        )


def test_sex_model_flags_data_entry_error_and_scores_unseen_names_by_suffix(
    spark, tmp_path
):
    typical_cases = [
        (name, sex)
        for name, sex in [("Annette", "F"), ("Lisette", "2"), ("Robert", "M")]
        for _ in range(40)
    ]
    edge_cases = [
        ("Robert", "F"),
        ("Zouzette", None),
        ("???", "autre"),
        ("[]", "F"),
        (None, "M"),
    ]
    persons = dict(enumerate(typical_cases)) | dict(enumerate(edge_cases, start=1001))
    rows = [
        (str(ipp), "Vidal", None, name, None, sex)
        for ipp, (name, sex) in persons.items()
    ]
    folder = write_tables(tmp_path, patients=rows)
    predictions = {
        row.patient_id: row for row in matching.sex_code_model(spark, folder).collect()
    }
    assert set(predictions) == set(persons) - {1004, 1005}
    assert [patient_id for patient_id, row in predictions.items() if row.suspect] == [
        1001
    ]
    assert (
        predictions[1002].female_score > 0.9 and predictions[1003].female_score == 0.5
    )
