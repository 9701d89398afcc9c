"""Score documents with a neural language model trained on the corpus to detect outlier text.

Texts are tokenized into ASCII-lowercased words plus one end token. The vocabulary is too large for a
single softmax, so the model is class-factored. Each of the most frequent words has its own class, or
*unit*, and the other words are grouped into units by their two-byte suffix. A log-bilinear network
predicts each unit from the preceding units. Within a unit, words are weighted by their corpus counts
with add-one smoothing, and one pseudo-count is reserved for unseen words, so probabilities sum to 1.

Word counts are stored in a Spark table. Only the most frequent words are broadcast; the rest are joined.
"""

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartfold.llm import batches
from chartfold.llm.learning import Adam
from chartfold.llm.log_bilinear import LogBilinear
from chartfold.llm.rows import (
    wrap_columns,
    materialize_with_row_no,
    unwrap_columns,
    sanitize_text,
)
from chartfold.operators.skew import salted_join
from chartfold.sources.scratch import materialize

# The end token cannot collide with a word. Its unit also pads the context at the start of a text.
END_TOKEN = "\n"
_END_UNIT = 0
_NUM_SUFFIXES = 2**16
_MAX_BROADCAST_WORD_LENGTH = 64


@dataclass(frozen=True)
class Settings:
    """Model and training hyperparameters. ``broadcast_words`` affects the query plan but not the scores."""

    word_units: int = 256
    ending_units: int = 128
    context: int = 2
    width: int = 16
    noise_samples: int = 8
    batch_tokens: int = 2048
    rate: float = 0.02
    epochs: int = 1
    seed: int = 0
    broadcast_words: int = 2**18


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the batch vocabulary, each token's index into it, and the token count per text."""
    words, lengths = batches.split_words(pc.ascii_lower(texts))
    encoded = pc.dictionary_encode(words)
    token_ids = np.insert(
        encoded.indices.to_numpy(), np.cumsum(lengths), len(encoded.dictionary)
    )
    return (
        pa.concat_arrays([encoded.dictionary, pa.array([END_TOKEN])]),
        token_ids,
        lengths + 1,
    )


def _encode_suffixes(words: pa.Array) -> np.ndarray:
    data, offsets = batches.texts_to_bytes(words)
    second_last_byte = np.where(np.diff(offsets) > 1, data[offsets[1:] - 2], 0)
    return second_last_byte.astype(np.int32) * 256 + data[offsets[1:] - 1]


def _build_contexts(
    units: np.ndarray, lengths: np.ndarray, context_size: int
) -> np.ndarray:
    """Return one row per lag, holding the unit that many positions before each token in the same text."""
    position = batches.concat_ranges(0, lengths)
    return np.stack(
        [
            np.where(position >= lag, np.roll(units, lag), _END_UNIT)
            for lag in range(1, context_size + 1)
        ]
    )


class Lexicon(NamedTuple):
    """The most frequent ``words`` and their ``counts``. The first ``word_units`` words each have their own unit."""

    words: pa.Array
    counts: np.ndarray
    word_units: int
    unit_of_ending: np.ndarray
    shares_per_unit: np.ndarray

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's unit and count. The count is -1 for tokens missing from the lexicon."""
        indices = pc.index_in(tokens, self.words).fill_null(len(self.words)).to_numpy()
        units = np.where(
            indices < self.word_units,
            indices,
            self.unit_of_ending[_encode_suffixes(tokens)],
        )
        return units, np.append(self.counts, -1)[indices]


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model and its corpus statistics.

    ``counts`` covers every ``word`` in the training corpus, ``tokens`` is the total token count, and
    ``distinct`` is the vocabulary size.
    """

    counts: DataFrame
    tokens: int
    distinct: int
    lexicon: Broadcast
    network: LogBilinear


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> tuple:
        vocab, token_ids, _ = _tokenize(batch["text"])
        return vocab, _encode_suffixes(vocab), np.bincount(token_ids)

    partial_counts = batches.map_batches(
        texts, count_batch, "word string, ending int, count bigint"
    )
    return materialize(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count")),
        "word-counts",
    )


def _get_top_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent short words, prefiltering with a count histogram before sorting."""
    words = counts.filter(
        (F.col("word") != END_TOKEN)
        & (F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    )
    count_bin = F.floor(8 * F.log2("count"))
    histogram = sorted(words.groupBy(count_bin).count().collect(), reverse=True)
    reaches_limit = np.cumsum([size for _, size in histogram]) >= limit
    candidates = (
        words.filter(count_bin >= histogram[reaches_limit.argmax()][0])
        if reaches_limit.any()
        else words
    )
    return (
        candidates.orderBy(F.desc("count"), "word")
        .limit(limit)
        .toArrow()
        .combine_chunks()
    )


def _build_lexicon(counts: DataFrame, settings: Settings) -> tuple[Lexicon, int, int]:
    """Return the lexicon, the total token count, and the vocabulary size."""
    top_words = _get_top_words(
        counts, max(settings.broadcast_words, settings.word_units)
    )
    is_end = F.col("word") == END_TOKEN
    suffix_totals = counts.groupBy(
        F.when(is_end, _NUM_SUFFIXES).otherwise(F.col("ending"))
    ).agg(F.sum("count"), F.count("*"))
    token_counts, distinct_counts = np.zeros((2, _NUM_SUFFIXES + 1), np.int64)
    for suffix, *totals in suffix_totals.collect():
        token_counts[suffix], distinct_counts[suffix] = totals

    unit_words = top_words[: settings.word_units - 1]
    word_weights = unit_words["count"].to_numpy() + 1
    suffix_weights = (token_counts + distinct_counts)[:_NUM_SUFFIXES]
    np.subtract.at(suffix_weights, unit_words["ending"].to_numpy(), word_weights)
    # The most frequent suffixes each get their own unit; the rest share a fallback unit.
    top_suffixes = np.argsort(-suffix_weights, kind="stable")[
        : min(settings.ending_units - 1, np.count_nonzero(suffix_weights))
    ]
    suffix_classes = np.full(_NUM_SUFFIXES, len(top_suffixes), np.int32)
    suffix_classes[top_suffixes] = np.arange(len(top_suffixes))
    lexicon = Lexicon(
        words=pa.concat_arrays(
            [pa.array([END_TOKEN]), *top_words["word"].cast(pa.string()).chunks]
        ),
        counts=np.append(token_counts[_NUM_SUFFIXES], top_words["count"].to_numpy()),
        word_units=len(unit_words) + 1,
        unit_of_ending=suffix_classes + len(unit_words) + 1,
        shares_per_unit=np.concatenate(
            [
                [token_counts[_NUM_SUFFIXES] + 1],
                word_weights,
                np.bincount(suffix_classes, suffix_weights) + 1,
            ]
        ),
    )
    return lexicon, int(token_counts.sum()), int(distinct_counts.sum())


def _train_epoch(
    texts: DataFrame,
    lexicon: Broadcast,
    initial_network: LogBilinear,
    settings: Settings,
) -> LogBilinear:
    """Train a network replica on each partition and average the parameters, weighted by token count."""

    def train_partition(record_batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        network = initial_network.with_values(initial_network.flattened())
        optimizer = Adam(network.parameters)
        num_tokens = 0
        for batch in record_batches:
            vocab, token_ids, lengths = _tokenize(batch["text"])
            units = lexicon.value.look_up(vocab)[0][token_ids]
            contexts = _build_contexts(units, lengths, network.context)
            # Derive the seed from the data so that task retries are deterministic.
            rng = np.random.default_rng(
                [settings.seed, zlib.crc32(units), zlib.crc32(network.flattened())]
            )
            for minibatch in np.array_split(
                rng.permutation(len(units)),
                math.ceil(len(units) / settings.batch_tokens),
            ):
                noise = network.draw_noise(len(minibatch), settings.noise_samples, rng)
                gradients = network.contrast_gradients(
                    contexts[:, minibatch], units[minibatch], noise
                )
                optimizer.step(
                    gradients, settings.rate / math.sqrt(1 + optimizer.steps / 20)
                )
            num_tokens += len(units)
        if num_tokens:
            values = network.flattened().astype(np.float64)
            yield np.arange(len(values)), values, np.full(len(values), num_tokens)

    replica_params = batches.map_partitions(
        texts, train_partition, "place bigint, value double, tokens bigint"
    )
    means = (
        replica_params.groupBy("place")
        .agg(F.expr("sum(value * tokens) / sum(tokens) AS value"))
        .toArrow()
    )
    return (
        initial_network.with_values(means.sort_by("place")["value"].to_numpy())
        if len(means)
        else initial_network
    )


def train_language_model(
    docs: DataFrame, settings: Settings = Settings(), text: str = "text"
) -> LanguageModel:
    """Count tokens and train the model on the full corpus. A null or empty text is a single end token.

    The network parameters depend slightly on the input partitioning; the counts do not. For empty
    input, the end token and an unseen word are equally likely.
    """
    texts = docs.select(sanitize_text(text).alias("text"))
    counts = _count_tokens(texts)
    lexicon, num_tokens, vocab_size = _build_lexicon(counts, settings)
    frequency = lexicon.shares_per_unit / lexicon.shares_per_unit.sum()
    network = LogBilinear.untrained(
        frequency, settings.context, settings.width, settings.seed
    )
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)
    for _ in range(settings.epochs):
        network = _train_epoch(texts, broadcast_lexicon, network, settings)
    return LanguageModel(
        counts.select("word", "count"),
        num_tokens,
        vocab_size,
        broadcast_lexicon,
        network,
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, the full text's log10 probability ``score``, and its ``perplexity``.

    ``unigram_score`` is the log10 probability under a unigram model with add-one smoothing. A null or
    empty text is scored as a single end token.

    Returns one row per input row, regardless of id. Existing columns with these names are overwritten.
    """
    lexicon, network = model.lexicon, model.network

    def compute_partial_scores(texts: pa.Array) -> tuple:
        vocab, token_ids, lengths = _tokenize(texts)
        units, counts = (values[token_ids] for values in lexicon.value.look_up(vocab))
        unit_log_probs = network.log_probabilities(
            _build_contexts(units, lengths, network.context), units
        ) / math.log(10)
        per_count_log_probs = (
            unit_log_probs - np.log10(lexicon.value.shares_per_unit)[units]
        )
        starts = batches.lengths_to_offsets(lengths)[:-1]
        token_stats = (
            counts > 0,
            np.log10(np.maximum(counts, 0) + 1),
            per_count_log_probs,
            counts < 0,
        )
        *sums, num_unlisted = (
            np.add.reduceat(values, starts) for values in token_stats
        )
        return (
            lengths,
            *sums,
            batches.to_list_array(vocab.take(token_ids[counts < 0]), num_unlisted),
        )

    schema = "n_tokens bigint, n_known bigint, log_shares double, log_per_share double, unlisted array<string>"
    df = docs.select(wrap_columns(docs, keep), sanitize_text(text).alias("text"))
    df = batches.with_text_results(df, "text", compute_partial_scores, schema)
    df = materialize_with_row_no(df.drop("text"), "scores")

    rare_df = salted_join(
        df.select("row_no", F.explode("unlisted").alias("word")),
        model.counts,
        ["word"],
        "inner",
    )
    # Sum in fixed point so that the result is independent of row order.
    log_count_sum = (
        F.sum(F.rint(F.log10(F.col("count") + 1) * 2**32).cast("bigint")) / 2**32
    )
    rare_df = rare_df.groupBy("row_no").agg(
        F.count("*").alias("rare_known"), log_count_sum.alias("rare_shares")
    )
    joined_df = df.join(rare_df, "row_no", "left").fillna(
        0, ["rare_known", "rare_shares"]
    )
    log_count_sum = F.col("log_shares") + F.col("rare_shares")
    score = log_count_sum + F.col("log_per_share")
    result_columns = {
        "n_known": F.col("n_known") + F.col("rare_known"),
        "unigram_score": log_count_sum
        - F.col("n_tokens") * math.log10(model.tokens + model.distinct + 1),
        "score": score,
        "perplexity": F.pow(10, -score / F.col("n_tokens")),
    }
    return unwrap_columns(
        joined_df.withColumns(result_columns), ["n_tokens", *result_columns]
    )
