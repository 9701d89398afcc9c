import random
import zlib

import numpy as np
import pytest

from chartfold.llm import byte_gru, queries
from chartfold.llm.language_id import Settings, identify_languages, train_identifier
from tests.llm import corpus
from tests.support import dicts

# Two synthetic languages that share an alphabet, so only character order distinguishes them.
SYLLABLES = {"up": "abc bcd cde", "down": "cba dcb edc"}


@pytest.fixture(scope="module")
def identifier(spark):
    docs = [
        corpus.make_document(
            None, corpus.generate_prose(seed, 60, syllables), None, lang
        )
        for lang, syllables in SYLLABLES.items()
        for seed in range(20)
    ]
    invalid_docs = [
        corpus.make_document(1, "123", lang="digits"),
        corpus.make_document(2, None),
        corpus.make_document(3, "a", lang=None),
    ]
    return train_identifier(
        corpus.with_conflicting_columns(
            corpus.create_documents_df(spark, docs + invalid_docs)
        ),
        Settings(steps=150),
    )


def test_prediction_uses_full_text(spark, identifier):
    up_text, down_text = (
        corpus.generate_prose(99, 3000, syllables) for syllables in SYLLABLES.values()
    )
    texts = [up_text, down_text, " ".join([up_text, down_text, down_text, down_text])]
    docs_df = corpus.create_documents_df(
        spark, [corpus.make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    rows = dicts(identify_languages(docs_df, identifier).orderBy("doc_id"))
    assert identifier.languages == ["down", "up"]
    assert [row["lang_pred"] for row in rows] == ["up", "down", "down"]
    assert [row["score"] for row in rows] == pytest.approx([1, 1, 0.75], abs=0.05)


def test_texts_without_letters_are_undetermined(spark, identifier):
    docs = corpus.make_edge_case_documents() + [corpus.make_document(1, "12 + 3 😀")]
    rows = dicts(
        identify_languages(
            corpus.with_conflicting_columns(corpus.create_documents_df(spark, docs)),
            identifier,
        )
    )
    assert len(rows) == len(docs) and all(map(corpus.kept_clashing_columns, rows))
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 0.5 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = corpus.create_documents_df(
        spark, [corpus.make_document(1, "some words", lang=None)]
    )
    (row,) = dicts(identify_languages(docs_df, train_identifier(docs_df)))
    assert (row["lang_pred"], row["score"], row["probabilities"]) == ("und", 0, [])


def test_model_capacity_scales_with_language_count(spark):
    # Each synthetic language samples just over half of a shared set of syllables.
    shared_syllables = [
        consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"
    ]
    syllables_by_lang = {
        f"made-up {i}": " ".join(random.Random(i).sample(shared_syllables, 25))
        for i in range(48)
    }

    def generate_documents_df(seeds, num_words):
        labeled_texts = [
            (corpus.generate_prose(seed, num_words, syllables), lang)
            for lang, syllables in syllables_by_lang.items()
            for seed in seeds
        ]
        return corpus.create_documents_df(
            spark,
            [
                corpus.make_document(None, text, lang=lang)
                for text, lang in labeled_texts
            ],
        )

    rows = dicts(
        identify_languages(
            generate_documents_df(range(100, 105), 30),
            train_identifier(generate_documents_df(range(20), 150)),
        )
    )
    assert np.mean([row["lang_pred"] == row["lang"] for row in rows]) > 0.95


def test_held_out_accuracy(spark, medium_folder):
    labels_by_id = {
        doc["doc_id"]: doc["lang"]
        for doc in corpus.read_sample_documents(medium_folder)
    }
    rows = dicts(queries.document_languages(spark, medium_folder))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels_by_id[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.97
    )


@pytest.fixture
def parameters():
    return {
        name: value.astype(float)
        for name, value in byte_gru.untrained(4, 3, np.random.default_rng(0)).items()
    }


def test_padding_does_not_affect_predictions(parameters):
    window = np.array([[5], [200], [7]])
    padded_probs = byte_gru.position_probabilities(
        parameters, np.vstack([window, [[byte_gru.PAD]] * 4])
    )
    assert padded_probs[:, :3] == pytest.approx(
        byte_gru.position_probabilities(parameters, window)
    )
    assert not padded_probs[:, 3:].any()


def test_gradients_match_finite_differences(parameters):
    rng = np.random.default_rng(1)
    windows = rng.integers(256, size=(9, 5))
    labels = rng.integers(3, size=5)
    windows[6:, 0] = byte_gru.PAD

    def compute_loss():
        true_label_probs = byte_gru.position_probabilities(parameters, windows)[
            labels, :, np.arange(5)
        ]
        return -np.log(true_label_probs.T[windows != byte_gru.PAD]).mean()

    for name, gradient in byte_gru.gradients(parameters, windows, labels).items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        parameters[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
