"""Tests that jobs avoid redundant scans and recomputation. All patient data is synthetic."""

from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chartfold.operators import persons
from chartfold.operators.skew import HOT_ROWS_SETTING
from chartfold.plans import (
    exchange,
    exchange_sql,
    streams,
    streams_sql,
    updates,
    updates_sql,
)
from chartfold.plans.inputs import SourceTables
from chartfold.sources import by_key
from chartfold.sources.by_key import ByKey, LookupKeys
from chartfold.sources.keyed_table import KeyedTable
from chartfold.sources.schemas import Datasets
from chartfold.sources.tables import create_local_table
from chartfold.streaming.feed import DocumentUpserts
from tests.support import (
    NO_BROADCAST_OR_COALESCE_SETTINGS,
    LOW_SKEW_THRESHOLD_SETTINGS,
    assert_same_rows,
    dicts,
    make_message,
    get_max_shuffle_rows_per_task,
    count_scanned_rows,
    settings,
    run_duckdb_query,
    task_metrics,
    to_sorted_tuples,
    write_tables,
)
from tests.test_restarts import process_input_file

PERSON_COUNT = 5000
LARGE_TABLE_SETTINGS = {HOT_ROWS_SETTING: "100"}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write the four source tables, each with one row per IPP."""
    ipps = [str(ipp) for ipp in range(PERSON_COUNT)]
    return write_tables(
        tmp_path_factory.mktemp("many"),
        patients=[(ipp, "Vidal") for ipp in ipps],
        adresses=[(ipp, f"{ipp} rue A") for ipp in ipps],
        identifiants_ipp=[(ipp, "ACTIF") for ipp in ipps],
        opposition_recherche=[(ipp, "oui") for ipp in ipps],
    )


@pytest.fixture
def many_keys(monkeypatch):
    """Lower the broadcast threshold so that small key sets use the lookup path for large ones."""
    monkeypatch.setattr(by_key, "_MAX_BROADCAST_ROWS", 4)


def test_large_batch_scans_each_table_once_per_lookup(
    spark, folder, tmp_path, many_keys
):
    def make_batch(hour):
        return [
            make_message(10 * hour + ipp, str(ipp), hour, nom_naissance="Blanc")
            for ipp in range(10)
        ]

    with settings(spark, LARGE_TABLE_SETTINGS):
        job = DocumentUpserts(spark, str(tmp_path), SourceTables(spark, folder).silver)
        process_input_file(job, "patient_feed", make_batch(0))
        with task_metrics(spark, tmp_path / "log") as stages:
            process_input_file(job, "patient_feed", make_batch(1))
    # Five lookups: the crosswalk for the messages' IPPs, then all four tables for the affected persons' IPPs.
    assert count_scanned_rows(stages) < 5.5 * PERSON_COUNT


def test_large_batch_upserts_handle_null_duplicate_and_hot_keys(
    spark, odd_folder, tmp_path, many_keys, hot_keys
):
    upserts_df = streams.stream_fhir_upserts(spark, odd_folder, str(tmp_path))
    assert_same_rows(
        dicts(upserts_df), run_duckdb_query(odd_folder, streams_sql.DOCUMENT_UPSERTS)
    )


def test_hot_key_is_spread_across_tasks_even_if_absent_from_first_lookup(
    spark, tmp_path, many_keys
):
    lookup = ByKey(
        spark.range(PERSON_COUNT).selectExpr("if(id % 2 = 0, 0, nullif(id, 1)) AS id"),
        "id",
    )
    with settings(
        spark,
        {
            **LARGE_TABLE_SETTINGS,
            **NO_BROADCAST_OR_COALESCE_SETTINGS,
            "spark.sql.adaptive.skewJoin.enabled": "false",
        },
    ):
        assert lookup.find(LookupKeys(spark.range(10, 20), "id")).count() == 5
        with task_metrics(spark, tmp_path / "log") as stages:
            assert (
                lookup.find(LookupKeys(spark.range(10), "id")).count()
                == PERSON_COUNT / 2 + 4
            )
    assert get_max_shuffle_rows_per_task(stages) < PERSON_COUNT / 4


def test_skips_address_aggregation_for_selected_hot_key_without_patient_record(
    spark, tmp_path
):
    addresses = [("9" if i < 2000 else str(i), f"{i} rue A") for i in range(50_000)]
    silver = SourceTables(
        spark, write_tables(tmp_path, patients=[("2000", "Vidal")], adresses=addresses)
    ).silver
    with settings(spark, {HOT_ROWS_SETTING: "500"}):
        selected_df = persons.consolidate_selection(
            Datasets(*[df.filter("ipp <= 2000") for df in silver])
        )
        with task_metrics(spark, tmp_path / "log") as stages:
            assert [
                (person.patient_id, len(person.address))
                for person in selected_df.collect()
            ] == [(2000, 1)]
    shuffle_bytes = [
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for tasks in stages.values()
        for task in tasks
    ]
    assert sum(shuffle_bytes) < 5000


def test_search_index_is_counted_and_range_partitioned_in_few_scans(
    spark, folder, tmp_path
):
    with settings(
        spark, {**LARGE_TABLE_SETTINGS, **NO_BROADCAST_OR_COALESCE_SETTINGS}
    ), task_metrics(spark, tmp_path / "log") as stages:
        index_df = exchange.fhir_search_index(spark, folder, str(tmp_path))
    assert_same_rows(
        dicts(index_df), run_duckdb_query(folder, exchange_sql.SEARCH_TERMS)
    )

    def read_values_by_file(parameter):
        part_files = tmp_path.glob(
            f"gold/search_index/search_parameter={parameter}/*.parquet"
        )
        return sorted(
            pq.ParquetFile(part_file).read()["search_value"].to_pylist()
            for part_file in part_files
        )

    assert max(map(len, read_values_by_file("family"))) < PERSON_COUNT / 2
    assert all(
        value < next_value
        for value, next_value in pairwise(sum(read_values_by_file("identifier"), []))
    )
    assert count_scanned_rows(stages) < 17 * PERSON_COUNT


@pytest.mark.parametrize(
    "hotness", [{}, LOW_SKEW_THRESHOLD_SETTINGS], ids=["usual", "hot"]
)
def test_search_index_handles_nulls_and_duplicates_across_range_partitions(
    spark, odd_folder, tmp_path, hotness
):
    with settings(spark, {**hotness, **NO_BROADCAST_OR_COALESCE_SETTINGS}):
        index_df = exchange.fhir_search_index(spark, odd_folder, str(tmp_path))
    assert_same_rows(
        dicts(index_df), run_duckdb_query(odd_folder, exchange_sql.SEARCH_TERMS)
    )


def test_change_set_reuses_materialized_records_with_null_duplicate_and_hot_keys(
    spark, odd_folder, tmp_path, monkeypatch, many_keys, hot_keys
):
    input_files = []

    def consolidate_spy(silver):
        input_files.extend(silver.patients.inputFiles())
        return persons.consolidate(silver)

    monkeypatch.setattr(updates, "consolidate", consolidate_spy)
    changes_df = updates.gold_change_set(spark, odd_folder, str(tmp_path))
    assert_same_rows(
        dicts(changes_df), run_duckdb_query(odd_folder, updates_sql.FEED_CHANGES)
    )
    assert input_files and all("/fed/patients/" in path for path in input_files)


@pytest.mark.parametrize("max_changes", [100, 2], ids=["changes", "newer snapshot"])
def test_reading_changed_rows_skips_older_snapshot(spark, tmp_path, max_changes):
    schema = "key string, value int"
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["key"], max_changes)
    keyed_table.overwrite(
        create_local_table(
            spark, [("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4)], schema
        )
    )
    keyed_table.upsert(
        create_local_table(spark, [("a", 5), ("b", 6), (None, 7)], schema)
    )
    keyed_table.upsert(
        create_local_table(spark, [("a", 8), ("b", None)], schema),
        delete_where=F.isnull("value"),
    )
    changed_df = keyed_table.rows_changed_since(1)
    assert to_sorted_tuples(changed_df) == [(None, 7), ("a", 8)]
    assert not any("00000001-snapshot" in path for path in changed_df.inputFiles())
    assert keyed_table.rows_changed_since(keyed_table.version).isEmpty()
