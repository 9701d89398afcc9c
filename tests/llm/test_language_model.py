import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from chartfold.llm import queries
from chartfold.llm.language_model import Settings, score_documents, train_language_model
from chartfold.llm.log_bilinear import LogBilinear
from tests.llm import corpus
from tests.support import dicts


def tokenize_document(doc):
    return [
        *corpus.words_of(
            re.sub("[A-Z]", lambda match: match[0].lower(), doc["text"] or "")
        ),
        None,
    ]


def compute_reference_score(doc, counts):
    tokens = tokenize_document(doc)
    smoothed_total = counts.total() + len(counts) + 1
    score = sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens)
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(score, rel=1e-9, abs=1e-9),
    )


def test_counts_are_exact_for_broadcast_and_joined_words(spark):
    train_docs = corpus.make_edge_case_documents() + [
        corpus.make_document(i, corpus.generate_prose(i, 99)) for i in range(20)
    ]
    docs = train_docs + [
        corpus.make_document(50, "NEVER Seen KA É é"),
        corpus.make_document(51, corpus.generate_prose(51, 300)),
    ]
    counts = Counter(token for doc in train_docs for token in tokenize_document(doc))
    scores = []
    for broadcast_words in (10, 10**6):
        model = train_language_model(
            corpus.create_documents_df(spark, train_docs),
            Settings(8, 8, broadcast_words=broadcast_words),
        )
        assert (model.tokens, model.distinct) == (counts.total(), len(counts))
        rows = dicts(
            score_documents(
                corpus.with_conflicting_columns(
                    corpus.create_documents_df(spark, docs)
                ),
                model,
            )
        )
        assert len(rows) == len(docs) and all(map(corpus.kept_clashing_columns, rows))
        for row in rows:
            assert (
                row["n_tokens"],
                row["n_known"],
                row["unigram_score"],
            ) == compute_reference_score(row, counts)
        scores.append(sorted(row["score"] for row in rows))
    assert scores[0] == pytest.approx(scores[1])


def test_model_learns_word_order(spark):
    rng = random.Random(0)
    sentences = [
        [rng.choice(words.split()) for words in ("a the", "cat dog owl", "ran slept")]
        for _ in range(3000)
    ]
    train_docs = [
        corpus.make_document(0, " ".join(sum(sentences[start::100], [])))
        for start in range(100)
    ]
    model = train_language_model(
        corpus.create_documents_df(spark, train_docs),
        Settings(batch_tokens=64, epochs=2),
    )
    texts = ["the cat ran a dog slept", "ran cat the slept dog a"]
    docs_df = corpus.create_documents_df(
        spark, [corpus.make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    fluent_row, permuted_row = dicts(score_documents(docs_df, model).orderBy("doc_id"))
    assert fluent_row["unigram_score"] == pytest.approx(permuted_row["unigram_score"])
    assert (
        fluent_row["score"]
        > fluent_row["unigram_score"] + 1
        > permuted_row["score"] + 2
    )


def test_model_beats_unigram_baseline_on_held_out_documents(spark, medium_folder):
    docs_by_id = {
        doc["doc_id"]: doc for doc in corpus.read_sample_documents(medium_folder)
    }
    held_out_ids = {
        doc_id for doc_id in docs_by_id if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in docs_by_id.keys() - held_out_ids
        for token in tokenize_document(docs_by_id[doc_id])
    )
    rows = [
        row
        for row in dicts(queries.language_model_scores(spark, medium_folder))
        if row["held_out"]
    ]
    assert {row["doc_id"] for row in rows} == held_out_ids and rows[0][
        "train_tokens"
    ] == counts.total()
    for row in rows:
        assert (
            row["n_tokens"],
            row["n_known"],
            row["base_score"],
        ) == compute_reference_score(docs_by_id[row["doc_id"]], counts)
    assert np.mean([row["score"] > row["base_score"] for row in rows]) > 0.9


def test_empty_training_set_yields_only_end_and_unknown_tokens(spark):
    model = train_language_model(corpus.create_documents_df(spark, []))
    (row,) = dicts(
        score_documents(
            corpus.create_documents_df(spark, [corpus.make_document(1, "two words")]),
            model,
        )
    )
    assert (row["n_known"], row["unigram_score"], row["perplexity"]) == (
        0,
        0,
        pytest.approx(2),
    )


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    untrained = LogBilinear.untrained(
        rng.dirichlet(np.ones(7)), context=2, width=3, seed=0
    )
    parameters = {
        name: rng.normal(size=value.shape)
        for name, value in untrained.parameters.items()
    }
    return LogBilinear(parameters, untrained.frequency)


def test_probabilities_sum_to_one_for_every_context(network):
    *contexts, token_ids = np.indices((7, 7, 7)).reshape(3, -1)
    probabilities = np.exp(network.log_probabilities(np.array(contexts), token_ids))
    assert probabilities.reshape(-1, 7).sum(axis=1) == pytest.approx(1, abs=1e-5)


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    contexts = rng.integers(7, size=(2, 40))
    token_ids = rng.integers(7, size=40)
    noise = network.draw_noise(40, 4, rng)

    def compute_loss():
        context_embeddings, position_weights, target_embeddings, bias = (
            network.parameters.values()
        )
        total = 0
        for i, token_id in enumerate(token_ids):
            prediction = sum(
                context_embeddings[context_id] @ matrix
                for context_id, matrix in zip(contexts[:, i], position_weights)
            )
            logits = target_embeddings @ prediction + bias - math.log(4)
            total += (
                np.logaddexp(0, -logits[token_id])
                + np.logaddexp(0, logits[noise[i // 32]]).sum()
            )
        return total / len(token_ids)

    for name, gradient in network.contrast_gradients(
        contexts, token_ids, noise
    ).items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        network.parameters[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
