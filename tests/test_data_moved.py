"""Test that jobs avoid unnecessary shuffle and I/O. All persons are synthetic."""

import pyarrow.parquet as pq
import pytest

from chartfold.matching.consolidation import generate_candidate_pairs
from chartfold.matching.evidence import Evidence, compare_pairs
from chartfold.operators.ordering import with_global_row_number
from chartfold.operators.sieve import BloomFilter
from chartfold.operators.skew import HOT_ROWS_SETTING
from chartfold.plans import gold, gold_sql
from tests.support import (
    NO_BROADCAST_OR_COALESCE_SETTINGS,
    assert_same_rows,
    dicts,
    count_shuffled_rows,
    settings,
    run_duckdb_query,
    task_metrics,
    to_sorted_tuples,
    write_tables,
)
from tests.test_matching import make_shared_phone_evidence

PERSON_COUNT = 5000
LARGE_TABLE_SETTINGS = {HOT_ROWS_SETTING: "100", **NO_BROADCAST_OR_COALESCE_SETTINGS}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write one record and one address per patient ID. ID 1 is merged into 2, and patient 3 is deceased."""
    patient_ids = [str(ipp) for ipp in range(PERSON_COUNT)]
    return write_tables(
        tmp_path_factory.mktemp("many"),
        patients=[
            {
                "ipp": ipp,
                "nom_naissance": "Vidal",
                "date_deces": "2001-01-01" * (ipp == "3"),
            }
            for ipp in patient_ids
        ],
        adresses=[
            {"ipp": ipp, "ligne_adresse": f"{ipp} rue A", "date_debut": "2000-01-01"}
            for ipp in patient_ids
        ],
        identifiants_ipp=[("1", "DEPRECIE", "2")],
    )


@pytest.mark.parametrize("words, most_passed", [(1, 1000), (64, 150)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, words, most_passed
):
    bloom_filter = BloomFilter(spark.range(-50, 50), words)
    df = spark.range(-500, 500).selectExpr("nullif(int(id), 499) AS id")
    passed = to_sorted_tuples(bloom_filter.passed(df, "id"))
    rejected = to_sorted_tuples(bloom_filter.rejected(df, "id"))
    assert {(key,) for key in range(-50, 50)} <= set(passed) and len(
        passed
    ) <= most_passed
    assert len(passed + rejected) == len({*passed, *rejected}) == 1000
    assert bloom_filter.table.count() <= words


def test_rows_with_unmerged_patient_ids_are_shuffled_once(spark, folder, tmp_path):
    with settings(spark, LARGE_TABLE_SETTINGS):
        persons_df = gold.gold_persons(spark, folder)
        with task_metrics(spark, tmp_path / "log") as stage_metrics:
            assert_same_rows(
                dicts(persons_df), run_duckdb_query(folder, gold_sql.PERSONS)
            )
    assert count_shuffled_rows(stage_metrics) < 2.1 * PERSON_COUNT


def test_candidate_generation_shuffles_persons_not_blocking_keys(spark, tmp_path):
    name_exprs = [
        f"left(hex(xxhash64(id, '{name}')), 10) AS {name}"
        for name in ("family", "given")
    ]
    persons_df = spark.range(PERSON_COUNT).selectExpr(
        "id AS entity", *name_exprs, "string(date_from_unix_date(id)) AS birth"
    )
    with settings(spark, NO_BROADCAST_OR_COALESCE_SETTINGS), task_metrics(
        spark, tmp_path / "log"
    ) as stage_metrics:
        assert generate_candidate_pairs(
            make_shared_phone_evidence(persons_df)
        ).isEmpty()
    assert count_shuffled_rows(stage_metrics) < 15 * PERSON_COUNT


def test_trait_comparison_handles_entities_with_no_few_or_many_values(spark):
    many_values_df = spark.range(500).selectExpr(
        "1L AS entity", "'address' AS trait", "string(id) AS value"
    )
    few_values_df = spark.sql(
        "VALUES (2, 'address', '7'), (2, 'sex', 'a:b'), (3, 'sex', 'a:b'), (3, 'contact', '7')"
    )
    evidence = Evidence(
        spark.range(5).selectExpr("id AS entity", "id AS profile"),
        many_values_df.union(few_values_df).union(few_values_df),
    )
    compared_df = compare_pairs(
        spark.sql("VALUES (1L, 2L), (1, 3), (2, 3), (3, 4) AS pairs(a, b)"), evidence
    )
    assert to_sorted_tuples(compared_df.select("a", "b", "agreed")) == [
        (1, 2, ["address"]),
        (1, 3, []),
        (2, 3, ["sex"]),
        (3, 4, []),
    ]


def test_globally_numbered_rows_are_stored_with_zstd_compression(spark):
    numbered_df = with_global_row_number(
        spark.range(100).selectExpr("id", "to_json(struct(id)) AS json"), ["id"]
    )
    assert to_sorted_tuples(numbered_df.select("id", "position")) == [
        (row_id, row_id + 1) for row_id in range(100)
    ]
    assert {
        pq.read_metadata(part).row_group(0).column(1).compression
        for part in numbered_df.inputFiles()
    } == {"ZSTD"}
