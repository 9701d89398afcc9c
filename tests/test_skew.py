"""Tests that hot keys are detected and distributed across tasks without changing results."""

from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from chartfold.matching.evidence import Evidence, compare_pairs
from chartfold.operators import graphs
from chartfold.operators.crosswalk import (
    attach_person,
    attach_person_to_rows,
    build_person_links,
)
from chartfold.operators.ordering import (
    sequence_across_tasks,
    sequence_in_task,
    with_global_row_number,
)
from chartfold.operators.persons import consolidate
from chartfold.operators.skew import (
    HOT_ROWS_SETTING,
    TASK_ROWS_SETTING,
    find_hot_keys,
    fits_broadcast,
    look_up,
    salted_join,
    with_group_aggregates,
)
from chartfold.plans import gold, quality, research
from chartfold.plans.inputs import SourceTables
from chartfold.sources.scratch import materialize
from tests.support import (
    NO_BROADCAST_OR_COALESCE_SETTINGS,
    get_executed_plan,
    get_max_shuffle_rows_per_task,
    settings,
    task_metrics,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture
def rows(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    with settings(
        spark, {HOT_ROWS_SETTING: "100", **NO_BROADCAST_OR_COALESCE_SETTINGS}
    ):
        yield spark.range(9000).selectExpr(
            "if(id % 3 = 0, 0, id DIV 9) AS key", "xxhash64(id) AS value"
        )


@pytest.fixture
def names(spark):
    return spark.range(0, 1000, 2).selectExpr("id AS key", "string(id) AS name")


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_detects_only_the_hot_key(rows):
    assert to_sorted_tuples(
        rows.filter(find_hot_keys(rows, ["key"]).test()).select("key").distinct()
    ) == [(0,)]
    assert not find_hot_keys(rows, ["value"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(rows, names, how):
    assert to_sorted_tuples(salted_join(rows, names, ["key"], how)) == to_sorted_tuples(
        rows.join(names, "key", how)
    )


def test_salting_reduces_partition_skew(rows, names):
    assert get_max_partition_fraction(rows.join(names, "key", "left")) > 0.33
    assert get_max_partition_fraction(salted_join(rows, names, ["key"])) < 0.2


def test_lookup_table_is_broadcast_only_within_size_limit(rows, names):
    assert "BroadcastHashJoin" in get_executed_plan(look_up(rows, names, ["key"]))
    assert "Broadcast" not in get_executed_plan(
        look_up(rows, names, ["key"], small=fits_broadcast(names, max_bytes=100))
    )


def test_fits_broadcast_rejects_by_file_size_without_running_a_job(spark, tmp_path):
    materialized_df = materialize(spark.range(10_000), "numbers")
    with task_metrics(spark, tmp_path / "log") as stages:
        assert not fits_broadcast(materialized_df, max_bytes=1000)
    assert not stages
    assert fits_broadcast(materialized_df.filter("id < 10"), max_bytes=1000)


def test_group_aggregates_are_added_to_every_row(rows):
    result_df = with_group_aggregates(
        rows, ["key"], {"size": F.count("*"), "least": F.min("value")}
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        rows.join(rows.groupBy("key").agg(F.count("*"), F.min("value")), "key")
    )


def test_sequence_across_tasks_matches_window_result(rows):
    args = (rows, ["key"], ["value"], {"before": ("value", -1), "after": ("value", 1)})
    assert to_sorted_tuples(sequence_across_tasks(*args)) == to_sorted_tuples(
        sequence_in_task(*args)
    )


def test_global_row_numbers_are_consecutive_across_partitions(rows):
    numbered_rows = to_sorted_tuples(
        with_global_row_number(rows, ["value"]).select("value", "position")
    )
    assert [position for _, position in numbered_rows] == list(range(1, 9001))


def test_consolidation_aggregates_before_shuffling_and_prunes_columns(
    spark, small_folder
):
    with settings(spark, NO_BROADCAST_OR_COALESCE_SETTINGS):
        plan = get_executed_plan(gold.gold_persons(spark, small_folder))
    assert (
        plan.count("Exchange hashpartitioning(patient_id") == plan.count("Join ") == 1
    )
    assert plan.count("FileScan") == 4
    for unwanted in (
        "Python",
        "Window",
        "Cartesian",
        "Broadcast",
        "nom_usuel",
        "date_debut",
        "date_recueil",
    ):
        assert unwanted not in plan


def test_approx_heavy_numbers_avoids_sort_merge_join(spark, small_folder):
    with settings(spark, NO_BROADCAST_OR_COALESCE_SETTINGS):
        assert "SortMergeJoin" not in get_executed_plan(
            quality.approx_heavy_numbers(spark, small_folder)
        )


def compared(pairs):
    entities_df = pairs.sparkSession.range(12_001).toDF("entity")
    profiles_df = entities_df.selectExpr("*", "1 AS bulk", "entity AS profile")
    return compare_pairs(
        pairs,
        Evidence(
            profiles_df,
            entities_df.selectExpr("*", "'contact' AS trait", "'shared' AS value"),
        ),
    )


@pytest.mark.parametrize(
    "work",
    [
        lambda edges_df: graphs.find_roots(edges_df.toDF("node", "successor")),
        graphs.connected_components,
        lambda edges_df: graphs.find_nearest_marked_nodes(
            edges_df, edges_df.sparkSession.range(1, 2).toDF("node")
        ),
        compared,
    ],
    ids=["roots", "components", "distances", "pairs"],
)
def test_graph_and_pair_joins_distribute_hot_key_across_tasks(spark, tmp_path, work):
    star_edges_df = materialize(
        spark.range(1, 12_001).selectExpr("id AS a", "0L AS b"), "star"
    )
    shuffle_settings = {
        "spark.sql.adaptive.skewJoin.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
        **NO_BROADCAST_OR_COALESCE_SETTINGS,
    }
    with settings(spark, {HOT_ROWS_SETTING: "100", **shuffle_settings}), task_metrics(
        spark, tmp_path / "log"
    ) as stages:
        assert len(work(star_edges_df).toArrow()) >= 12_000
    assert get_max_shuffle_rows_per_task(stages) < 4000


@pytest.mark.parametrize("attach", [attach_person, attach_person_to_rows])
def test_conflicting_principals_of_one_ipp_are_distributed_across_tasks(
    spark, tmp_path, attach
):
    merges_df = spark.range(1, 18_001).selectExpr(
        "if(id <= 12000, 0, id) AS ipp", "-id AS ipp_principal"
    )
    crosswalk_df = materialize(
        merges_df.withColumn("is_deprecated", F.lit(True)), "crosswalk"
    )
    ipps_df = spark.sql("VALUES 0L, 5L, 15000L, NULL AS numbers(ipp)")
    shuffle_settings = {
        "spark.sql.adaptive.skewJoin.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
        **NO_BROADCAST_OR_COALESCE_SETTINGS,
    }
    with settings(spark, {HOT_ROWS_SETTING: "100", **shuffle_settings}), task_metrics(
        spark, tmp_path / "log"
    ) as stages:
        attached_rows = to_sorted_tuples(
            attach(ipps_df, build_person_links(crosswalk_df))
        )
    assert attached_rows == [
        *[(0, patient_id, True) for patient_id in range(-12_000, 0)],
        (5, 5, None),
        (15_000, -15_000, True),
    ]
    assert get_max_shuffle_rows_per_task(stages) < 4000


def test_addresses_are_not_aggregated_for_hot_key_without_patient_record(
    spark, tmp_path, hot_keys
):
    ipps = ["9"] * 3000 + [str(ipp) for ipp in range(100, 200)] * 10 + ["2"] * 20
    merges = [(str(ipp), "DEPRECIE", "9") for ipp in [2, *range(100, 200)]] + [
        ("2", "DEPRECIE", "1")
    ]
    addresses = [(ipp, uuid4().hex) for ipp in ipps]
    folder = write_tables(
        tmp_path, patients=[("1", "Vidal")], adresses=addresses, identifiants_ipp=merges
    )
    persons_df = consolidate(SourceTables(spark, folder).silver)
    with task_metrics(spark, tmp_path / "log") as stages:
        assert [
            (person.patient_id, len(person.address)) for person in persons_df.collect()
        ] == [(1, 20)]
    shuffle_bytes = [
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for tasks in stages.values()
        for task in tasks
    ]
    assert sum(shuffle_bytes) < 15_000


@pytest.mark.parametrize("persons", [2000, 6000])
def test_address_history_bounds_rows_per_task_as_input_grows(spark, tmp_path, persons):
    addresses = [
        {"ipp": str(ipp), "date_debut": "2000-01-01"} for ipp in range(persons)
    ]
    folder = write_tables(tmp_path, adresses=addresses)
    with settings(spark, {TASK_ROWS_SETTING: "200"}), task_metrics(
        spark, tmp_path / "log"
    ) as stages:
        assert len(research.address_history(spark, folder).toArrow()) == persons
    assert get_max_shuffle_rows_per_task(stages) < 300
