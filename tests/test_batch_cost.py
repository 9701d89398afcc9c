"""Test that a small batch scans only a small fraction of the stored tables. All persons are synthetic."""

import re

import pytest

from chartfold.operators.updates import AffectedPersons, SilverLookup
from chartfold.plans.inputs import SourceTables
from chartfold.sources.by_key import BUCKET_ROWS_SETTING, ByKey, LookupKeys
from chartfold.sources.keyed_table import KeyedTable
from chartfold.sources.schemas import ADDRESSES, OPPOSITION_ANSWERS, CROSSWALK, PATIENTS
from chartfold.streaming.feed import DocumentUpserts, IdentityAlerts, SilverFeed
from chartfold.streaming.registers import (
    AddressLists,
    MasterRecords,
    OppositionRegister,
)
from tests.support import (
    get_executed_plan,
    make_message,
    count_scanned_rows,
    settings,
    task_metrics,
    to_sorted_tuples,
    write_tables,
)
from tests.test_restarts import process_input_file

PERSON_COUNT = 30_000


@pytest.fixture(scope="module")
def rows():
    patient_ids = [str(ipp) for ipp in range(PERSON_COUNT)]
    return {
        PATIENTS.name: [(ipp, "Vidal") for ipp in patient_ids],
        ADDRESSES.name: [(ipp, "1 rue A") for ipp in patient_ids],
        CROSSWALK.name: [(ipp, "ACTIF", str(int(ipp) // 2 * 2)) for ipp in patient_ids],
        OPPOSITION_ANSWERS.name: [(ipp, "oui") for ipp in patient_ids],
        "patient_feed": [
            make_message(int(ipp), ipp, hour=0, nom_naissance="Blanc")
            for ipp in patient_ids
        ],
    }


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    return SourceTables(spark, write_tables(tmp_path_factory.mktemp("many"), **rows))


@pytest.mark.parametrize(
    "kind, static",
    [
        (MasterRecords, ["crosswalk"]),
        (AddressLists, ["crosswalk"]),
        (OppositionRegister, ["crosswalk"]),
        (SilverFeed, ["crosswalk"]),
        (DocumentUpserts, ["silver"]),
        (IdentityAlerts, []),
    ],
)
def test_single_person_batch_scans_less_than_half_a_table(
    spark, tmp_path, rows, tables, kind, static
):
    job = kind(spark, str(tmp_path), *[getattr(tables, name) for name in static])
    *initial_rows, last_row = sorted(rows[job.table_name], key=str)
    process_input_file(job, job.table_name, initial_rows)
    with task_metrics(spark, tmp_path / "log") as stage_metrics:
        process_input_file(job, job.table_name, [last_row])
    assert 0 < count_scanned_rows(stage_metrics) < PERSON_COUNT / 2


def test_multi_key_lookup_scans_only_matching_buckets(spark, tmp_path):
    with settings(spark, {BUCKET_ROWS_SETTING: "25"}):
        bucketed_table = ByKey.stored_once(spark.range(10_000), str(tmp_path), "id")
    matched_df = bucketed_table.find(LookupKeys(spark.range(110), "id"))
    with task_metrics(spark, tmp_path / "log") as stage_metrics:
        assert sorted(matched_df.collect()) == [(key,) for key in range(110)]
    assert bucketed_table.buckets == 400 and count_scanned_rows(stage_metrics) < 3500
    assert bucketed_table.find(LookupKeys(spark.range(0), "id")).isEmpty()


def test_static_table_is_rewritten_only_when_changed(spark, tmp_path):
    def store_and_list_files(rows):
        return sorted(ByKey.stored_once(rows, str(tmp_path), "id").rows.inputFiles())

    assert (
        store_and_list_files(spark.range(5))
        == store_and_list_files(spark.range(4, -1, -1))
        != store_and_list_files(spark.range(1, 6))
    )


def test_lookup_returns_upserted_rows_across_bucketed_snapshots(spark, tmp_path):
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        "id bigint, owner bigint, value int",
        ["id"],
        2,
        found_by="owner",
    )
    with settings(spark, {BUCKET_ROWS_SETTING: "10"}):
        for value, id_range in enumerate([(0, 40), (1, 3), (2, 3)]):
            keyed_table.upsert(
                spark.range(*id_range).selectExpr(
                    "id", "id DIV 3 AS owner", f"{value} AS value"
                )
            )
    assert to_sorted_tuples(keyed_table.find(LookupKeys(spark.range(1), "id"))) == [
        (0, 0, 0),
        (1, 0, 1),
        (2, 0, 2),
    ]
    assert keyed_table.read().count() == 40


def test_rebuilt_documents_are_not_broadcast(spark, tables):
    silver = SilverLookup.scanning(tables.silver)
    documents_df = AffectedPersons(
        spark.range(1000).toDF("patient_id"), silver.merges
    ).documents(silver)
    assert re.search(r"\w+Join", get_executed_plan(documents_df))[0] == "SortMergeJoin"


def test_large_batch_keys_are_not_collected_to_driver(spark, tmp_path):
    keys_df, stored_df = (
        spark.range(start, start + 400_000).selectExpr("xxhash64(id) AS id")
        for start in (0, 300_000)
    )
    lookup_keys = LookupKeys(keys_df, "id")
    with task_metrics(spark, tmp_path / "log") as stage_metrics:
        assert lookup_keys.among(stored_df, "id").count() == 100_000
    assert (
        sum(task["Result Size"] for tasks in stage_metrics.values() for task in tasks)
        < 1_500_000
    )
