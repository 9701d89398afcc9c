import random
from collections import Counter

import numpy as np
import pytest

from chartfold.llm import queries
from chartfold.llm.quality_rules import (
    fit_beta_prior,
    drop_rejected,
    evaluate_documents,
)
from chartfold.sources.tables import create_local_table
from tests.llm import corpus
from tests.support import assert_same_rows, dicts


def signals_by_counting(doc):
    text = doc["text"] or ""
    words = corpus.words_of(text)
    lines = [line for line in text.split("\n") if corpus.words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return dict(
        doc_id=doc["doc_id"],
        n_words=len(words),
        word_chars=sum(map(len, words)),
        n_symbols=sum(character in "#*$%&|<>" for character in text),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=len(repeated_positions),
        base_failed=len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_quality_signals_match_reference(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "c\n", "😀 ", "#", "<|", "\n", "\r\n", "\t", " "]
    docs = [
        corpus.make_document(i, "".join(rng.choices(fragments, k=i)))
        for i in range(200)
    ]
    docs += corpus.make_edge_case_documents()
    expected = list(map(signals_by_counting, docs))
    rows = dicts(queries.quality_verdicts(spark, corpus.write_corpus(tmp_path, docs)))
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )
    assert not any(row["kept"] and row["base_failed"] for row in rows)


def test_each_rule_rejects_matching_low_quality_text(spark):
    clean_text = corpus.generate_prose(0, 120)
    # One synthetic low-quality text per rule.
    texts_by_rule = {
        "": clean_text,
        "short": corpus.generate_prose(0, 49),
        "repetitive": " ".join([clean_text.split("\n")[0]] * 9),
        "symbols": clean_text.replace(" ", " | "),
        "repeated_lines": clean_text + "\nmore" * 40,
        "shouting": clean_text.upper(),
    }
    docs_df = corpus.create_documents_df(
        spark,
        [
            corpus.make_document(0, text, None, rule)
            for rule, text in texts_by_rule.items()
        ],
    )
    rows = dicts(evaluate_documents(corpus.with_conflicting_columns(docs_df)))
    assert {
        row["lang"]: (",".join(row["failed_rules"]), row["kept"]) for row in rows
    } == {rule: (rule, not rule) for rule in texts_by_rule}
    assert all(map(corpus.kept_clashing_columns, rows))


def test_host_rejection_requires_sufficient_evidence(spark):
    counts_by_source = {f"fine{i}": (28 - i % 4, 2 + i % 4) for i in range(12)}
    counts_by_source |= {
        "https://WWW.spam.example/a": (3, 20),
        "http://spam.example:80/b": (1, 20),
    }
    counts_by_source |= {"tiny": (1, 2), None: (2, 40)}
    docs = [
        corpus.make_document(0, text, source)
        for source, (num_passing, num_failing) in counts_by_source.items()
        for text in [corpus.generate_prose(1, 60)] * num_passing
        + ["too short"] * num_failing
    ]
    rows = dicts(
        evaluate_documents(corpus.create_documents_df(spark, docs), keep=["source"])
    )
    accepted_counts = Counter(row["source"] for row in rows if row["kept"])
    assert accepted_counts == {
        source: num_passing
        for source, (num_passing, _) in counts_by_source.items()
        if "spam" not in (source or "")
    }
    assert (
        Counter(
            row["source"]
            for row in dicts(drop_rejected(corpus.create_documents_df(spark, docs)))
        )
        == accepted_counts
    )
    failure_rates = {row["source"]: row["host_failure_rate"] for row in rows}
    assert 0.2 < failure_rates["tiny"] < 2 / 3 and failure_rates[None] is None
    assert (
        failure_rates["https://WWW.spam.example/a"]
        == failure_rates["http://spam.example:80/b"]
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 80, 4000)
    failure_counts = rng.binomial(doc_counts, rng.beta(3, 12, len(doc_counts)))
    hosts_df = create_local_table(
        spark,
        list(zip(doc_counts, failure_counts)),
        "documents bigint, failures bigint",
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((0.2, 15), rel=0.1)


def test_quality_verdicts_match_labels(spark, medium_folder):
    labels_df = spark.read.parquet(f"{medium_folder}/labels.parquet")
    labeled_rows = dicts(
        queries.quality_verdicts(spark, medium_folder)
        .filter("n_words >= 50")
        .join(labels_df, "doc_id")
    )
    assert np.mean([row["kept"] == row["quality"] for row in labeled_rows]) > 0.99
