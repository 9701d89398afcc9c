"""Tests for crosswalk repair and redirects of merged IPPs. All patient data is synthetic."""

from chartfold.fhir.profile import validate_profile
from chartfold.operators.crosswalk import build_person_links
from chartfold.operators.merges import repair_crosswalk
from chartfold.plans import gold, gold_sql, merges, merges_sql
from chartfold.quality.identity_audits import find_crosswalk_anomalies
from tests.support import run_duckdb_query, to_sorted_tuples, write_tables


def test_repaired_crosswalk_has_no_anomalies_and_resolves_chains_in_one_hop(
    spark, odd_folder
):
    repaired_df = merges.crosswalk_repair(spark, odd_folder).drop("repairs")
    expected_roots = sorted(
        (row["ipp"], row["root_ipp"])
        for row in run_duckdb_query(odd_folder, merges_sql.CHAIN_ROOTS)
    )
    assert (
        to_sorted_tuples(build_person_links(repaired_df).select("ipp", "patient_id"))
        == expected_roots
    )
    assert find_crosswalk_anomalies(repaired_df).isEmpty()
    assert to_sorted_tuples(
        repair_crosswalk(repaired_df).select("repairs").distinct()
    ) == [("",)]


def test_redirects_are_valid_resources_that_reference_published_persons(
    spark, odd_folder
):
    redirects_df = merges.fhir_merge_redirects(spark, odd_folder)
    published_ids = {
        row["patient_id"]
        for row in run_duckdb_query(odd_folder, gold_sql.MASTER_RECORDS)
    }
    target_by_ipp = dict(to_sorted_tuples(redirects_df.select("ipp", "replaced_by")))
    assert (
        target_by_ipp
        and published_ids.isdisjoint(target_by_ipp)
        and published_ids.issuperset(target_by_ipp.values())
    )
    assert validate_profile(redirects_df, "ipp", "json").isEmpty()


def test_redirects_resolve_chains_and_conflicting_merges_to_published_persons(
    spark, tmp_path
):
    links = [
        (10, 11),
        (11, 12),
        (12, 1),
        (20, 21),
        (20, 22),
        (22, 23),
        (22, 10),
        (30, 20),
        (30, 2),
        (31, 30),
    ]
    links += [(40, 41), (41, 40), (50, 51), (51, 50), (51, 2)]
    crosswalk = [(str(ipp), "DEPRECIE", str(principal)) for ipp, principal in links]
    folder = write_tables(
        tmp_path, patients=[("1", "Vidal"), ("2", "Blanc")], identifiants_ipp=crosswalk
    )
    assert to_sorted_tuples(
        merges.fhir_merge_redirects(spark, folder, folder).drop("json")
    ) == [
        *[(ipp, 1, False) for ipp in (10, 11, 12, 20, 22)],
        *[(30, 1, True), (31, 1, True), (50, 2, False), (51, 2, False)],
    ]
    assert to_sorted_tuples(
        spark.read.parquet(f"{folder}/gold/redirects/unresolved")
    ) == [(40,), (41,)]


def test_clerk_verdicts_revert_and_create_merges_unless_they_conflict(spark, tmp_path):
    crosswalk = [
        ("2", "DEPRECIE", "1"),
        ("5", "DEPRECIE", "6", "01/02/2020"),
        (None, "ACTIF", "13"),
    ]
    verdicts = [
        (False, "1", "2"),
        (True, "2", "1"),
        (True, "5", " 3"),
        (None, "1", "3"),
        (False, "4", "4"),
    ]
    verdicts += [
        (True, "7", "8"),
        (True, "8", "9"),
        (False, "9", "7"),
        (True, "x", "12"),
    ]
    patients = [(ipp, "Vidal") for ipp in "1235"]
    reviewed_pairs = [(pair_id, *verdict) for pair_id, verdict in enumerate(verdicts)]
    folder = write_tables(
        tmp_path, identifiants_ipp=crosswalk, reviewed_pairs=reviewed_pairs
    )
    verdicts_dir = write_tables(tmp_path / "verdicts", patients=patients)

    assert to_sorted_tuples(merges.clerk_verdicts_job(spark, folder, folder)) == [
        *[
            (1, 1, False),
            (2, 2, False),
            (3, 3, False),
            (4, 4, False),
            (5, 3, False),
            (6, 3, False),
        ],
        *[(7, 7, True), (8, 8, True), (9, 9, True), (12, 12, False), (13, 13, False)],
    ]
    assert to_sorted_tuples(spark.read.parquet(f"{verdicts_dir}/merges_undone")) == [
        (2, 1, 1)
    ]
    assert to_sorted_tuples(spark.read.parquet(f"{verdicts_dir}/merges_made")) == [
        (6, 3)
    ]
    assert to_sorted_tuples(spark.read.parquet(f"{verdicts_dir}/disputes")) == [
        (7, 7, 8, 1, 0),
        (7, 7, 9, 0, 1),
        (7, 8, 9, 1, 0),
    ]
    assert to_sorted_tuples(
        gold.gold_job(spark, verdicts_dir).select("patient_id")
    ) == [(1,), (2,), (3,)]
