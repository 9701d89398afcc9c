"""Queries that apply each operator to a full table with production settings.

Each query takes ``(spark, folder)``, where the folder contains ``documents.parquet`` (doc_id, text, lang,
source, n_chars) and ``embeddings.parquet`` (vec_id, embedding).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartfold.llm.language_id import identify_languages, train_identifier
from chartfold.llm.language_model import score_documents, train_language_model
from chartfold.llm.mixing import plan_mix, with_sampling_keys
from chartfold.llm.near_duplicates import group_near_duplicates
from chartfold.llm.packing import split_into_pieces, pack_pieces
from chartfold.llm.personal_data import find_personal_data
from chartfold.llm.quality_rules import evaluate_documents
from chartfold.llm.secret_scan import GENERIC_RULES, find_secrets
from chartfold.llm.spans import format_spans, filter_spans
from chartfold.llm.token_counts import count_tokens
from chartfold.llm.tokenizing import resolve_vocabulary_path
from chartfold.llm.top_k import exact_top_k, quantize
from chartfold.sources.scratch import materialize
from chartfold.sources.tables import read_repartitioned

# Mixing weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)
COUNTING_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_LIMIT = 4096
PACKING_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the document corpus."""
    return read_repartitioned(spark, f"{folder}/documents.parquet")


def _is_held_out(num_folds: int) -> Column:
    """Return a predicate that holds out one of ``num_folds`` folds by ``doc_id`` hash. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def _build_span_report(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Report per document the span count for each of ``kinds``, a digest of those spans, and the full span list."""
    spans = F.col("spans")
    return spans_df.select(
        "doc_id",
        *[
            F.size(filter_spans(spans, kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_spans(spans, *kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a language model trained on the corpus and with a unigram baseline.

    One seventh of the documents are excluded from training (``held_out``) to measure generalization.
    """
    docs = documents(spark, folder).withColumn("held_out", _is_held_out(7))
    model = train_language_model(docs.filter("NOT held_out"))
    return score_documents(docs, model, keep=["doc_id", "held_out"]).select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        *("score", "perplexity"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, repeating each at most three times."""
    keyed_df = with_sampling_keys(documents(spark, folder)).select(
        "doc_id", "source", "size", "mix_key"
    )
    return plan_mix(materialize(keyed_df, "drawn"), SOURCE_WEIGHTS).drop(
        "source", "mix_key"
    )


def secret_report(
    spark: SparkSession, folder: str, ledger: str | None = None
) -> DataFrame:
    """Report the secret spans in each document. Given the ``ledger`` of a previous run, only new texts are scanned."""
    spans_df = find_secrets(documents(spark, folder), ledger, keep=["doc_id"])
    return _build_span_report(spans_df, [rule.kind for rule in GENERIC_RULES])


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its minimum ``doc_id``."""
    return group_near_duplicates(documents(spark, folder)).select("doc_id", "class_id")


def build_packed_pieces(
    docs: DataFrame, tokenizer_folder: str | None = None, with_ids: bool = True
) -> DataFrame:
    """Split documents into pieces, each with a token id checksum and a position in a training sequence."""
    vocabulary = resolve_vocabulary_path(PACKING_VOCABULARY, tokenizer_folder)
    pieces = split_into_pieces(docs, vocabulary, SEQUENCE_LENGTH, END_OF_DOCUMENT)
    metadata_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    token_cols = ["ids"] if with_ids else []
    packed_df = pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")),
        SEQUENCE_LENGTH,
        keep=metadata_cols + token_cols,
    )
    return packed_df.select(*metadata_cols, "sequence_id", "offset", *token_cols)


def sequence_layout(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing the corpus into training sequences."""
    return build_packed_pieces(
        documents(spark, folder), tokenizer_folder, with_ids=False
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbors of every hundredth embedding by fixed-point inner product, excluding itself."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = embeddings.withColumn("embedding", quantize(F.col("embedding"), 1024))
    return exact_top_k(vectors, is_query=F.col("vec_id") % 100 == 0, k=10)


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed the model's context limit."""
    counts_df = count_tokens(
        documents(spark, folder),
        resolve_vocabulary_path(COUNTING_VOCABULARY, tokenizer_folder),
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality signals, whether it is too short or repetitive, and whether it is kept."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.array(F.lit("short"), F.lit("repetitive"))
    )
    return evaluate_documents(documents(spark, folder), keep=["doc_id"]).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_rejected",
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII spans in each document."""
    return _build_span_report(
        find_personal_data(documents(spark, folder)), ["email", "ip", "card", "phone"]
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language from its text alone. A quarter are excluded from training (``held_out``)."""
    docs = documents(spark, folder).withColumn("held_out", _is_held_out(4))
    predictions_df = identify_languages(
        docs, train_identifier(docs.filter("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")
