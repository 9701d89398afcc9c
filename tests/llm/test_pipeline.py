"""Tests for the corpus pipeline. The email address used here is synthetic."""

from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from chartfold.llm import queries
from chartfold.session import map_concurrently
from tests.llm import corpus
from tests.support import dicts, to_sorted_tuples


def test_each_stage_consumes_previous_stage_output(
    spark, tmp_path, monkeypatch, tokenizer_folder
):
    docs = [
        corpus.make_document(i, corpus.generate_prose(i + 10, 300), "ab"[i % 2])
        for i in range(40)
    ]
    docs += [
        corpus.make_document(50, docs[0]["text"], "a"),
        corpus.make_document(51, docs[1]["text"] + " and more", "b"),
        corpus.make_document(
            52, corpus.generate_prose(99, 80) + " write to ann@example.org", "a"
        ),
        *corpus.make_edge_case_documents(),
    ]
    input_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, docs)
    ).selectExpr("*", "false AS kept", "-1 AS copies")
    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    output_dir = str(tmp_path / "output")
    packed_df = corpus_pipeline.run(spark, str(tmp_path), output_dir)

    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == input_df.dtypes for stage_df in stage_dfs)
    filtered, deduplicated, masked, mixed = map(dicts, stage_dfs)

    def count_doc_ids(rows):
        return Counter(row["doc_id"] for row in rows)

    assert count_doc_ids(filtered) == Counter(
        [*range(40), 50, 51, 52, 9006, None, 9100, 9100, 9100]
    )
    assert (
        count_doc_ids(deduplicated)
        == count_doc_ids(masked)
        == count_doc_ids(filtered) - Counter([50, 51, 9100])
    )
    (changed_row,) = [row for row in masked if row not in deduplicated]
    assert changed_row["text"].endswith("write to [EMAIL]") and changed_row[
        "n_chars"
    ] == len(changed_row["text"])
    assert all(
        row in masked and corpus.kept_clashing_columns(row) and row["copies"] == -1
        for row in mixed
    )
    assert count_doc_ids(mixed)[0] == count_doc_ids(mixed)[52] == 3
    assert count_doc_ids(dicts(packed_df.filter("start = 0"))) == count_doc_ids(mixed)

    first_run_rows = to_sorted_tuples(packed_df)
    (tmp_path / "output" / "packing" / "_layer.json").unlink()
    completed_stages = [(name, None) for name, _ in corpus_pipeline.STAGES[:-1]]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*completed_stages, corpus_pipeline.STAGES[-1]]
    )
    assert (
        to_sorted_tuples(corpus_pipeline.run(spark, str(tmp_path), output_dir))
        == first_run_rows
    )

    corpus_pipeline.main([str(tmp_path), output_dir])
    sequences = dicts(spark.read.parquet(f"{output_dir}/sequences"))
    assert sum(sum(row["lengths"]) for row in sequences) == sum(
        length for _, _, length, *_ in first_run_rows
    )


def test_stage_output_is_reused_only_if_input_is_unchanged(
    spark, tmp_path, monkeypatch
):
    executed_stages, failing_stages = [], set()

    def fake_stage(name, spark, docs_df, sf_dir):
        if name in failing_stages:
            raise InterruptedError
        executed_stages.append(name)
        return docs_df

    def run_pipeline():
        executed_stages.clear()
        result_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "output"))
        return "".join(executed_stages), result_df.count()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, partial(fake_stage, name)) for name in "abc"]
    )
    corpus.write_corpus(tmp_path, [corpus.make_document(1, "one")])
    assert run_pipeline() == ("abc", 1)
    assert run_pipeline() == ("", 1)

    corpus.write_corpus(
        tmp_path, [corpus.make_document(1, "one"), corpus.make_document(2, "two")]
    )
    failing_stages.add("b")
    with pytest.raises(InterruptedError):
        run_pipeline()
    failing_stages.clear()
    assert run_pipeline() == ("bc", 2)


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tokenizer_folder):
    docs = corpus.make_edge_case_documents()
    input_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, docs))
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    *stage_outputs, packed = map_concurrently(
        spark, lambda stage: dicts(stage(spark, input_df, "")), stages
    )
    input_rows = dicts(input_df)
    assert all(row in input_rows for stage_rows in stage_outputs for row in stage_rows)
    filtered, deduplicated, masked, mixed = stage_outputs
    assert list(map(len, (filtered, deduplicated, masked))) == [5, 8, len(docs)]
    assert [row["text"] for row in mixed if row["source"] is None and row["text"]] == [
        corpus.generate_prose(2, 70)
    ] * 3
    assert sum(row["start"] == 0 for row in packed) == len(docs)


@pytest.mark.parametrize(
    "query",
    [
        queries.language_model_scores,
        queries.source_mix,
        queries.secret_report,
        queries.near_duplicate_classes,
        queries.sequence_layout,
        queries.token_counts,
        queries.quality_verdicts,
        queries.personal_data_report,
        queries.document_languages,
        corpus_pipeline.run,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, tokenizer_folder, query):
    assert dicts(query(spark, corpus.write_corpus(tmp_path, []))) == []
