from collections import Counter

import pytest
from pyspark.sql import functions as F

from chartfold.llm import queries
from chartfold.llm.mixing import apply_mix, plan_mix, with_sampling_keys
from chartfold.llm.rows import with_running_total
from tests.llm import corpus
from tests.support import dicts, settings, to_sorted_tuples

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def compute_reference_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining_budget = sum(source_sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_targets = {
            source: 3 * source_sizes[source]
            for source in allocations
            if allocations[source] > 3 * source_sizes[source]
        }
        if not capped_targets:
            return targets | allocations
        targets |= capped_targets
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }


def test_sampled_source_sizes_approximate_capped_targets(spark, tmp_path):
    doc_counts = {"": 2, "B": 40, "a": 300, "é": 25, "～": 30, "😀": 12, None: 60}
    docs = [
        corpus.make_document(
            1000 * source_index + i, corpus.generate_prose(i, 5 + i % 30), source
        )
        for source_index, (source, count) in enumerate(doc_counts.items())
        for i in range(count)
    ]
    docs += [
        corpus.make_document(-1, None, "empty"),
        corpus.make_document(-2, " ", "a"),
    ]
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc in docs:
        source_sizes[doc["source"]] += len(corpus.words_of(doc["text"]))
    targets = compute_reference_targets(source_sizes)
    assert (
        1
        < sum(targets[source] == 3 * size for source, size in source_sizes.items())
        < len(source_sizes)
    )

    rows_by_id = {
        row["doc_id"]: row
        for row in dicts(queries.source_mix(spark, corpus.write_corpus(tmp_path, docs)))
    }
    for doc in docs:
        row, source = rows_by_id.pop(doc["doc_id"]), doc["source"]
        assert (row["size"], row["source_size"]) == (
            len(corpus.words_of(doc["text"])),
            source_sizes[source],
        )
        assert row["target"] == pytest.approx(targets[source])
        epochs = targets[source] // (source_sizes[source] or 1)
        assert row["taken"] in (epochs * row["size"], min(epochs + 1, 3) * row["size"])
        sampled_sizes[source] += row["taken"]
    assert not rows_by_id and all(
        abs(sampled_sizes[source] - targets[source]) <= 34 / 2
        for source in source_sizes
    )


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    docs_df = spark.range(4000).selectExpr(
        "id AS doc_id", "'a b' AS text", "if(id < 3990, 'in', 'out') AS source"
    )

    def sample_doc_ids(df):
        quality = F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0)
        return to_sorted_tuples(
            apply_mix(
                plan_mix(with_sampling_keys(df, quality), {"in": 1}, share=0.1)
            ).select("doc_id")
        )

    sampled_ids = sample_doc_ids(docs_df)
    assert len(sampled_ids) == 400 and max(sampled_ids) < (3990,)
    assert 0.72 < sum(doc_id % 2 == 0 for (doc_id,) in sampled_ids) / 400 < 0.86
    with settings(spark, NO_COALESCE_SETTINGS):
        assert sample_doc_ids(docs_df.repartition(5)) == sampled_ids


def test_mix_plan_includes_all_edge_case_rows(spark):
    docs = (
        corpus.make_edge_case_documents()
        + [corpus.make_document(7, "one and the same", "copies")] * 100
    )
    plan_df = plan_mix(
        with_sampling_keys(
            corpus.with_conflicting_columns(corpus.create_documents_df(spark, docs))
        ),
        {"copies": 1},
        share=0.02,
    )
    rows = dicts(plan_df)
    assert len(rows) == len(docs) and all(map(corpus.kept_clashing_columns, rows))
    assert (
        abs(sum(row["taken"] for row in rows) - max(row["target"] for row in rows)) <= 2
    )
    assert apply_mix(plan_df).count() == sum(row["copies"] for row in rows)


def test_running_totals_carry_over_between_partitions(spark):
    df = spark.range(900).selectExpr("id", "int(id >= 800) AS part")
    with settings(spark, NO_COALESCE_SETTINGS):
        totals = to_sorted_tuples(with_running_total(df, "part", ["id"], F.col("id")))
    assert totals == [(i, i // 800, sum(range(i // 800 * 800, i))) for i in range(900)]
