"""Tests for late data, redelivery and restarts in streaming and incremental jobs. All patient data is synthetic."""

import json
import os

import pytest
from pyspark.errors import StreamingQueryException

from chartfold.operators.cleaning import clean_crosswalk, clean_datasets
from chartfold.plans import updates, updates_sql
from chartfold.sources.schemas import (
    ADDRESSES,
    OPPOSITION_ANSWERS,
    CROSSWALK,
    PATIENTS,
    Datasets,
)
from chartfold.streaming.feed import (
    DocumentUpserts,
    FeedQuality,
    IdentityAlerts,
    SilverFeed,
)
from chartfold.streaming.lake import LiveLake
from chartfold.streaming.landing import FileLanding
from chartfold.streaming.registers import (
    AddressLists,
    MasterRecords,
    OppositionRegister,
)
from chartfold.streaming.replay import replay_table
from tests.support import (
    assert_same_rows,
    dicts,
    make_message,
    run_duckdb_query,
    table,
    to_sorted_tuples,
)

MERGES = [("1", "ACTIF"), ("2", "DEPRECIE", "1")]


@pytest.fixture
def crosswalk(spark):
    return clean_crosswalk(table(spark, "identifiants_ipp", MERGES))


def run_and_fail_before_commit(job, input_dir):
    """Run the job and inject a failure after a micro-batch is written but before Spark commits it to the checkpoint."""

    def process_then_fail(batch_df, batch_id):
        type(job).process(job, batch_df, batch_id)
        raise InterruptedError

    job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job.catch_up(input_dir)
    del job.process


def process_input_file(job, name, rows, interrupted=False):
    input_dir = f"{job.folder}/inbox"
    table(job.spark, name, rows).coalesce(1).write.mode("append").parquet(input_dir)
    if interrupted:
        run_and_fail_before_commit(job, input_dir)
    job.catch_up(input_dir)
    return job.result()


def test_surviving_record_with_null_name_excludes_person_until_superseded(
    spark, tmp_path, crosswalk
):
    job = MasterRecords(spark, str(tmp_path), crosswalk)

    def ingest_and_get_names(ipp, name, valid_until, **kwargs):
        record = {"ipp": ipp, "nom_naissance": name, "date_fin_validite": valid_until}
        return to_sorted_tuples(
            process_input_file(job, "patients", [record], **kwargs).select(
                "patient_id", "nom_naissance"
            )
        )

    assert ingest_and_get_names("2", "Old", None) == [(1, "OLD")]
    assert ingest_and_get_names("1", None, "2020-01-01", interrupted=True) == []
    assert ingest_and_get_names("1", "Worse", "2019-01-01") == []
    assert ingest_and_get_names("1", "Best", None) == [(1, "BEST")]


def test_later_duplicate_marked_current_moves_address_to_front(
    spark, tmp_path, crosswalk
):
    job = AddressLists(spark, str(tmp_path), crosswalk)
    process_input_file(
        job, "adresses", [{"ipp": "1", "ligne_adresse": line} for line in "ab"]
    )
    duplicate = {"ipp": "2", "ligne_adresse": "B ", "type_adresse": "actuelle"}
    address_lists_df = process_input_file(
        job, "adresses", [duplicate], interrupted=True
    )
    assert to_sorted_tuples(address_lists_df.select("patient_id", "address.line")) == [
        (1, ["B", "A"])
    ]


def test_opposition_register_never_removes_persons(spark, tmp_path, crosswalk):
    job = OppositionRegister(spark, str(tmp_path), crosswalk)
    process_input_file(job, OPPOSITION_ANSWERS.name, [("1", "oui", "2020-01-01")])
    register_df = process_input_file(
        job,
        OPPOSITION_ANSWERS.name,
        [("1", "non", "2024-01-01"), ("2", "O", "2010-01-01")],
        interrupted=True,
    )
    assert to_sorted_tuples(register_df) == [(1, "2010-01-01", "2020-01-01")]


def test_redelivered_messages_are_deduplicated(spark, tmp_path, crosswalk):
    first_batch = [make_message(1, "2", hour=0), make_message(2, "junk", hour=1)]
    late_batch = [make_message(3, "7", hour=2, delay=5000), *first_batch]
    feed_job = SilverFeed(spark, str(tmp_path / "feed"), crosswalk)
    quality_job = FeedQuality(spark, str(tmp_path / "quality"))
    for job in (feed_job, quality_job):
        process_input_file(job, "patient_feed", first_batch)
        process_input_file(job, "patient_feed", late_batch, interrupted=True)
    assert to_sorted_tuples(feed_job.result().select("message_id", "patient_id")) == [
        (1, 1),
        (3, 7),
    ]
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "feed/quarantine")).select("ipp")
    ) == [("junk",)]
    assert to_sorted_tuples(
        quality_job.result().select("site", "messages", "late_messages", "bad_numbers")
    ) == [(None, 3, 1, 1)]


def test_late_message_does_not_restore_withdrawn_ipp(spark, tmp_path):
    rows_by_table = {
        "patients": [("1", "Live"), ("2", "Retired")],
        "adresses": [],
        "identifiants_ipp": MERGES,
        OPPOSITION_ANSWERS.name: [],
    }
    silver = clean_datasets(
        Datasets(*[table(spark, *item) for item in rows_by_table.items()])
    )
    job = DocumentUpserts(spark, str(tmp_path), silver)
    (fallback_document,) = process_input_file(
        job, "patient_feed", [make_message(5, "1", hour=5, withdrawn=True)]
    ).collect()
    assert json.loads(fallback_document.json)["name"][0]["family"] == "RETIRED"
    late_messages = [
        make_message(4, "1", hour=4, delay=9, nom_naissance="Revived"),
        make_message(3, "2", hour=3, delay=9, withdrawn=True),
    ]
    documents_df = process_input_file(
        job, "patient_feed", late_messages, interrupted=True
    )
    assert to_sorted_tuples(documents_df) == [
        (1, None, True, fallback_document.last_sent_at)
    ]


def test_late_message_corrects_subsequent_alerts(spark, tmp_path):
    job = IdentityAlerts(spark, str(tmp_path))

    def ingest_and_get_alerts(messages, **kwargs):
        alerts_df = process_input_file(job, "patient_feed", messages, **kwargs)
        return to_sorted_tuples(
            alerts_df.select("message_id", "previous_message_id", "changed_traits")
        )

    identity_a = {"nom_naissance": "Vidal", "sexe": "F"}
    identity_b = {"nom_naissance": "Blanc", "sexe": "M"}
    on_time_messages = [
        make_message(1, "1", hour=0, **identity_a),
        make_message(3, "1", hour=9, **identity_b),
    ]
    assert ingest_and_get_alerts(on_time_messages) == [(3, 1, "nom_naissance,sexe")]
    late_messages = [
        make_message(2, "1", hour=5, delay=24, **identity_b),
        make_message(4, "1", hour=6, delay=24.5, **identity_a),
    ]
    assert ingest_and_get_alerts(late_messages, interrupted=True) == [
        (2, 1, "nom_naissance,sexe")
    ]
    assert to_sorted_tuples(job.too_late.read().select("message_id")) == [(4,)]


def test_alert_job_evicts_finalized_messages_and_ignores_their_redelivery(
    spark, tmp_path
):
    job = IdentityAlerts(spark, str(tmp_path))
    identity_a = {"nom_naissance": "Vidal", "sexe": "F"}
    identity_b = {"nom_naissance": "Blanc", "sexe": "M"}
    early_messages = [
        make_message(1, "1", hour=0, **identity_a),
        make_message(2, "1", hour=1, **identity_b),
        make_message(3, "1", hour=2, **identity_b),
    ]
    process_input_file(
        job, "patient_feed", [*early_messages, make_message(4, "2", hour=100)]
    )
    process_input_file(
        job,
        "patient_feed",
        [make_message(5, "1", hour=101, **identity_a)],
        interrupted=True,
    )
    alerts_df = process_input_file(job, "patient_feed", early_messages[:1])
    assert to_sorted_tuples(alerts_df.select("message_id", "previous_message_id")) == [
        (2, 1),
        (5, 3),
    ]
    assert to_sorted_tuples(job.recent.read().select("message_id")) == [
        (3,),
        (4,),
        (5,),
    ]
    assert to_sorted_tuples(job.too_late.read().select("message_id")) == [(1,)]


@pytest.mark.parametrize("file_count", [1, 7])
def test_backfill_runs_in_multiple_batches_and_is_idempotent(
    spark, tmp_path, crosswalk, file_count
):
    answers_df = table(
        spark, OPPOSITION_ANSWERS.name, [(str(ipp), "oui") for ipp in range(10, 80)]
    )
    answers_df.repartition(file_count).write.parquet(str(tmp_path / "answers"))
    job = OppositionRegister(spark, str(tmp_path / "job"), crosswalk)
    for _ in range(2):
        assert replay_table(job, str(tmp_path / "answers")).count() == 70
        assert job.table.version == 3
    assert (tmp_path / "job/backfill").exists() == (file_count == 1)


def test_each_input_file_is_ingested_exactly_once(spark, tmp_path):
    job = FileLanding(spark, str(tmp_path))
    input_dir = tmp_path / "in box"
    (input_dir / OPPOSITION_ANSWERS.name).mkdir(parents=True)
    (input_dir / OPPOSITION_ANSWERS.name / "a [1].csv").write_text(
        "ipp,opposition,date_recueil\n1,O,\n"
    )
    job.catch_up(str(input_dir))
    (input_dir / OPPOSITION_ANSWERS.name / "b.csv").write_text(
        "opposition,date_recueil,ipp\nN,,2\n"
    )
    # A file moved in from an archive keeps its original modification time.
    os.utime(input_dir / OPPOSITION_ANSWERS.name / "b.csv", (10**9, 10**9))
    (input_dir / OPPOSITION_ANSWERS.name / "c.csv").write_text("ipp\n3\n")
    run_and_fail_before_commit(job, str(input_dir))
    job.catch_up(str(input_dir))
    assert to_sorted_tuples(
        job.records(OPPOSITION_ANSWERS).select("ipp", "opposition")
    ) == [("1", "O"), ("2", "N")]
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "bronze/refused_files")).select("header")
    ) == [("ipp",)]


def test_late_files_from_every_source_update_documents(spark, tmp_path):
    job = LiveLake(spark, str(tmp_path))
    input_dir = tmp_path / "inbox"

    def ingest_and_summarize_documents(source, *records, interrupted=False):
        (input_dir / source.name).mkdir(parents=True, exist_ok=True)
        (input_dir / source.name / f"{records[0]}.csv").write_text(
            "\n".join([",".join(source.columns), *records])
        )
        if interrupted:
            run_and_fail_before_commit(job, str(input_dir))
        job.catch_up(str(input_dir))
        documents = {
            patient_id: json.loads(line)
            for patient_id, line in to_sorted_tuples(job.result())
        }
        return {
            patient_id: " ".join(
                [
                    document["name"][0]["family"],
                    *sorted(document.keys() & {"address", "extension"}),
                ]
            )
            for patient_id, document in documents.items()
        }

    assert (
        ingest_and_summarize_documents(
            ADDRESSES, "2,1 rue A", "2,1 rue A", interrupted=True
        )
        == {}
    )
    assert ingest_and_summarize_documents(PATIENTS, "2,Vidal", "3,Blanc") == {
        2: "VIDAL address",
        3: "BLANC",
    }
    assert ingest_and_summarize_documents(
        CROSSWALK, "2,DEPRECIE,1", interrupted=True
    ) == {1: "VIDAL address", 3: "BLANC"}
    assert ingest_and_summarize_documents(OPPOSITION_ANSWERS, "1,oui") == {
        1: "VIDAL address extension",
        3: "BLANC",
    }
    assert [
        spark.read.parquet(f"{tmp_path}/{layer}/adresses").count()
        for layer in ("bronze", "silver")
    ] == [2, 2]
    assert to_sorted_tuples(
        job.documents.keys_changed_since(job.documents.version - 1)
    ) == [(1,)]


@pytest.mark.parametrize(
    "plan, sql",
    [
        (updates.silver_feed_upsert, updates_sql.RECORDS_AFTER_FEED),
        (updates.gold_change_set, updates_sql.FEED_CHANGES),
        (updates.crosswalk_remerge, updates_sql.MERGE_CHANGES),
    ],
    ids=["feed", "documents", "merges"],
)
def test_incremental_update_is_idempotent(spark, odd_folder, tmp_path, plan, sql):
    plan(spark, odd_folder, str(tmp_path))
    assert_same_rows(
        dicts(plan(spark, odd_folder, str(tmp_path))), run_duckdb_query(odd_folder, sql)
    )
