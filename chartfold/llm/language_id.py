"""Byte-level language identification with a bidirectional GRU.

The network is trained on a bounded sample of labelled texts. At inference, it classifies every byte
of each document in fixed-size windows, then mean-pools the per-byte probabilities for the document.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartfold.llm import batches, byte_gru
from chartfold.llm.learning import Adam, Parameters
from chartfold.llm.rows import named, sanitize_text

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# Approximate number of elements in the largest array of an inference batch.
_VALUES_PER_BATCH = 2**22
_FEW_LANGUAGES = 6


@dataclass(frozen=True)
class Settings:
    """Model and training hyperparameters.

    The training sample has at most ``max_samples`` excerpts of ``excerpt_bytes``, balanced across the
    ``max_languages`` most frequent languages. ``hidden`` and ``steps`` apply as given for up to six
    languages. Above that, both scale with the square root of the language count.
    """

    hidden: int = 8
    max_samples: int = 8000
    excerpt_bytes: int = 1024
    max_languages: int = 256
    steps: int = 400
    batch_windows: int = 64
    window: int = 48
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class Identifier:
    """Trained network parameters and the language for each label index."""

    languages: Sequence[str]
    parameters: Parameters


def _build_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, window_size: int
) -> np.ndarray:
    """Return one column of ``window_size`` symbols per start offset, padded past the end of its text."""
    indices = starts + np.arange(window_size)[:, None]
    return np.where(
        indices < ends, data.take(indices, mode="clip"), np.int16(byte_gru.PAD)
    )


def _sample_excerpts(
    labelled_df: DataFrame, settings: Settings
) -> list[tuple[str, bytes]]:
    """Sample distinct ``(lang, excerpt)`` pairs deterministically by hashing the texts."""
    lang_counts = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(settings.max_languages)
    )
    if not lang_counts:
        return []
    lang_count = F.create_map(*[F.lit(value) for row in lang_counts for value in row])[
        F.col("lang")
    ]
    text_hash = F.xxhash64(F.lit(settings.seed), "text")
    # Approximate rank of the text in a random ordering within its language.
    rank = F.shiftrightunsigned(text_hash, 1) / float(2**63) * lang_count
    max_start = F.greatest(F.octet_length("text") - settings.excerpt_bytes, F.lit(0))
    start = F.pmod(text_hash, max_start + 1).cast("int") + 1
    excerpt = F.substring(F.col("text").cast("binary"), start, settings.excerpt_bytes)
    sampled_df = labelled_df.filter(
        (rank < 2 * settings.max_samples / len(lang_counts))
        & F.col("text").rlike(_LETTER_PATTERN)
    )
    excerpts = sampled_df.groupBy("lang", excerpt.alias("excerpt")).agg(
        F.min(rank).alias("place")
    )
    return [
        (row.lang, row.excerpt)
        for row in excerpts.orderBy("place", "lang").take(settings.max_samples)
    ]


def _fit_identifier(
    sample: Sequence[tuple[str, bytes]], settings: Settings
) -> Identifier:
    languages = sorted({lang for lang, _ in sample})
    labels = np.array([languages.index(lang) for lang, _ in sample])
    data = np.frombuffer(b"".join(excerpt for _, excerpt in sample), np.uint8)
    offsets = batches.lengths_to_offsets([len(excerpt) for _, excerpt in sample])

    rng = np.random.default_rng(settings.seed)
    scale_factor = math.ceil(math.sqrt(len(languages) / _FEW_LANGUAGES))
    optimizer = Adam(
        byte_gru.untrained(scale_factor * settings.hidden, len(languages), rng)
    )
    num_steps = scale_factor * settings.steps
    for step in range(num_steps):
        batch_indices = rng.integers(len(sample), size=settings.batch_windows)
        starts = rng.integers(offsets[batch_indices], offsets[batch_indices + 1])
        ends = offsets[batch_indices + 1]
        windows = _build_windows(data, starts, ends, settings.window)
        gradients = byte_gru.gradients(
            optimizer.parameters, windows, labels[batch_indices]
        )
        optimizer.step(gradients, settings.rate * min(1.0, 2 * (1 - step / num_steps)))
    return Identifier(languages, optimizer.parameters)


def train_identifier(
    docs: DataFrame,
    settings: Settings = Settings(),
    text: str = "text",
    lang: str = "lang",
) -> Identifier:
    """Train a language identifier on a sample of the labelled documents that contain a letter.

    If no document qualifies, the returned identifier has no languages.
    """
    labelled_df = docs.select(
        named(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    sample = _sample_excerpts(labelled_df.filter("lang IS NOT NULL"), settings)
    return _fit_identifier(sample, settings) if sample else Identifier((), {})


def _pooled_probabilities(
    texts: pa.Array, parameters: Parameters, window_size: int
) -> np.ndarray:
    _, num_labels, hidden_size = parameters["output"].shape
    data, offsets = batches.texts_to_bytes(texts)
    window_counts = -(-np.diff(offsets) // window_size)
    text_indices = batches.run_indices(window_counts)
    starts = offsets[text_indices] + window_size * batches.concat_ranges(
        0, window_counts
    )
    prob_sums = np.zeros((len(texts), num_labels))
    for batch in batches.slice_by_budget(
        np.full(len(starts), window_size * max(num_labels, 2 * hidden_size)),
        _VALUES_PER_BATCH,
    ):
        windows = _build_windows(
            data, starts[batch], offsets[text_indices[batch] + 1], window_size
        )
        np.add.at(
            prob_sums,
            text_indices[batch],
            byte_gru.position_probabilities(parameters, windows).sum(axis=1).T,
        )
    return prob_sums / np.maximum(prob_sums.sum(axis=1, keepdims=True), 1e-9)


def identify_languages(
    docs: DataFrame, identifier: Identifier, text: str = "text", window_size: int = 128
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``score``, and per-language ``probabilities``.

    The full text is scored in windows of ``window_size`` bytes, so the probabilities of a bilingual
    text approximate the proportion of each language. Ties are broken by language sort order. Texts
    that are null or contain no letters get ``und`` with a score of 0, as do all texts if the
    identifier has no languages. No shuffle is required.

    Returns one row per input row, including duplicates. Existing columns with these names are overwritten.
    """
    label_names = pa.array([*identifier.languages, UNDETERMINED])
    num_languages = len(identifier.languages)

    def predict_batch(texts: pa.Array) -> tuple:
        probs = np.zeros((len(texts), num_languages))
        if num_languages:
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            probs = (
                _pooled_probabilities(texts, identifier.parameters, window_size)
                * has_letter[:, None]
            )
        scores = probs.max(axis=1, initial=0)
        labels = np.column_stack([probs, scores == 0]).argmax(axis=1)
        return (
            label_names.take(labels),
            scores,
            batches.to_list_array(probs.ravel(), np.full(len(texts), num_languages)),
        )

    schema = "lang_pred string, score double, probabilities array<double>"
    return batches.with_text_results(docs, text, predict_batch, schema)
