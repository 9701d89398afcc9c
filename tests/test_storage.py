"""Tests for scratch tables, KeyedTable upserts, and PersonStore partitioning."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from chartfold.operators.persons import consolidate_attached
from chartfold.plans import gold, gold_sql
from chartfold.plans.inputs import SourceTables
from chartfold.session import run_concurrently
from chartfold.sources.keyed_table import KeyedTable
from chartfold.sources.person_store import PersonStore
from chartfold.sources.scratch import materialize, scratch_scope, get_shared_folder
from chartfold.sources.tables import create_local_table
from tests.support import (
    assert_same_rows,
    dicts,
    get_executed_plan,
    run_duckdb_query,
    to_sorted_tuples,
)

SCHEMA = "key string, value int"


def get_first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_file = get_first_input_file(materialize(spark.range(3), "outer"))
    with scratch_scope(spark):
        inner_file = get_first_input_file(materialize(spark.range(3), "inner"))
        (thread_file,) = run_concurrently(
            spark, lambda: get_first_input_file(materialize(spark.range(3), "inner"))
        )
        assert inner_file.exists() and thread_file.exists()
    assert outer_file.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert outer_file.exists() and not inner_file.exists() and not thread_file.exists()


@pytest.mark.parametrize("max_changes", [2, 100])
def test_upsert_updates_inserts_and_deletes_by_key(spark, tmp_path, max_changes):
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"], max_changes)
    assert (table.version, to_sorted_tuples(table.read())) == (0, [])
    initial_rows = [(None, 0), ("a", 1), ("a", 2), ("b", 3), ("c", 4), ("c", 4)]
    table.overwrite(create_local_table(spark, initial_rows, SCHEMA))
    for batch in (
        [("a", 5), ("b", None)],
        [(None, 6), ("d", 7)],
        [("b", 8), ("d", None)],
    ):
        table.upsert(
            create_local_table(spark, batch, SCHEMA), delete_where=F.isnull("value")
        )

    assert to_sorted_tuples(table.read()) == [
        (None, 6),
        ("a", 5),
        ("b", 8),
        ("c", 4),
        ("c", 4),
    ]
    assert to_sorted_tuples(
        table.read(only=create_local_table(spark, [(None,), ("d",)], "key string"))
    ) == [(None, 6)]
    assert to_sorted_tuples(table.read(as_of=1)) == initial_rows
    assert to_sorted_tuples(table.keys_changed_since(1).distinct()) == [
        (None,),
        ("a",),
        ("b",),
        ("d",),
    ]


def test_keyed_table_ignores_partial_write(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.overwrite(create_local_table(spark, [("a", 1)], SCHEMA))
    (tmp_path / "00000002-changes").mkdir()
    (tmp_path / "00000002-changes/part-0.parquet").write_text("cut off")
    assert (table.version, to_sorted_tuples(table.read())) == (1, [("a", 1)])
    table.upsert(create_local_table(spark, [("a", 2)], SCHEMA))
    assert (table.version, to_sorted_tuples(table.read())) == (2, [("a", 2)])


def test_person_store_keeps_each_person_in_one_partition(
    spark, odd_folder, hot_keys, tmp_path
):
    person_counts = dicts(
        gold.person_partitioned_store(spark, odd_folder, str(tmp_path), partitions=4)
    )
    partition_by_patient = {
        row["patient_id"]: row.pop("partition_no") for row in person_counts
    }
    assert_same_rows(
        person_counts, run_duckdb_query(odd_folder, gold_sql.ROWS_PER_PERSON)
    )
    assert set(partition_by_patient.values()) == {0, 1, 2, 3}

    patient_id, *expected_counts = max(
        person_counts, key=lambda row: row["address_rows"]
    ).values()
    person_tables = PersonStore(spark, str(tmp_path / "by_person")).person(patient_id)
    assert [df.count() for df in person_tables.values()] == expected_counts
    partition_filters = (
        get_executed_plan(person_tables["records"])
        .split("PartitionFilters")[1]
        .split("]")[0]
    )
    assert partition_filters.endswith(f"= {partition_by_patient[patient_id]})")


def test_person_store_consolidates_partitions_in_batches(spark, odd_folder, tmp_path):
    store = PersonStore.write(
        SourceTables(spark, odd_folder).silver, str(tmp_path), partitions=3
    )
    batches = [
        dicts(consolidate_attached(**store.in_partitions(*partition_ids)))
        for partition_ids in ([0, 2], [1])
    ]
    assert_same_rows(
        batches[0] + batches[1], run_duckdb_query(odd_folder, gold_sql.PERSONS)
    )
