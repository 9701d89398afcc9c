"""Test that operators return the same rows when executor loss forces shuffle output to be recomputed."""

import json
import random
from contextlib import contextmanager
from threading import Event, Thread

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from chartfold.llm import queries
from tests.llm import corpus
from tests.support import (
    NO_BROADCAST_OR_COALESCE_SETTINGS,
    assert_same_rows,
    dicts,
    settings,
    task_metrics,
)


@contextmanager
def losing_shuffles(spark):
    """Simulate shuffle output loss by telling the scheduler, every few shuffles, that the only worker was removed."""
    spark_context = spark._jsc.sc()
    stop_event = Event()
    tracker = spark_context.env().mapOutputTracker()
    host = spark_context.env().blockManager().blockManagerId().host()

    def simulate_worker_loss():
        trigger_shuffle_id = spark_context.newShuffleId() + 1
        while not stop_event.wait(0.005):
            if any(
                map(
                    tracker.getNumAvailableOutputs,
                    range(trigger_shuffle_id, trigger_shuffle_id + 5),
                )
            ):
                spark_context.dagScheduler().workerRemoved(
                    "worker", host, "lost for the test"
                )
                trigger_shuffle_id = spark_context.newShuffleId() + 3

    thread = Thread(target=simulate_worker_loss)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def count_repeated_shuffle_writes(log_dir) -> int:
    events = list(map(json.loads, (log_dir / "events").read_text().splitlines()))
    stages = [event["Stage Info"] for event in events if "Stage Info" in event]
    rdd_id_by_stage = {
        stage["Stage ID"]: stage["RDD Info"][0]["RDD ID"] for stage in stages
    }
    tasks = [event for event in events if event.get("Task Type") == "ShuffleMapTask"]
    return len(tasks) - len(
        {
            (rdd_id_by_stage.get(task["Stage ID"]), task["Task Info"]["Partition ID"])
            for task in tasks
        }
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rng = random.Random(0)
    # The password and email address are synthetic.
    suffixes = ["", "", " and more", " password: hunter22", " ann@example.org"]
    texts = [
        corpus.generate_prose(i % 40, 100) + rng.choice(suffixes) for i in range(100)
    ]
    docs = [
        corpus.make_document(doc_id, text, rng.choice("aab"))
        for doc_id, text in enumerate(texts)
    ]
    vectors = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(300)]
    pq.write_table(
        pa.table({"vec_id": range(300), "embedding": vectors}),
        path / "embeddings.parquet",
    )
    return corpus.write_corpus(path, docs + docs[:10])


@pytest.mark.parametrize(
    "query",
    [
        queries.language_model_scores,
        queries.secret_report,
        queries.nearest_vectors,
        corpus_pipeline.run,
    ],
    ids=lambda query: query.__name__,
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, folder, tmp_path, tokenizer_folder, query
):
    with settings(
        spark, NO_BROADCAST_OR_COALESCE_SETTINGS | {"spark.sql.shuffle.partitions": "3"}
    ):
        with task_metrics(spark, tmp_path / "calm"):
            expected = dicts(query(spark, folder))
        with task_metrics(spark, tmp_path / "losses"), losing_shuffles(spark):
            actual = dicts(query(spark, folder))
    assert count_repeated_shuffle_writes(
        tmp_path / "losses"
    ) > count_repeated_shuffle_writes(tmp_path / "calm")
    assert_same_rows(actual, expected)
