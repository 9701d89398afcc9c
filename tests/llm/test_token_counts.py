import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from chartfold.llm import queries
from chartfold.llm.batches import slice_by_budget, split_words
from chartfold.llm.token_counts import count_tokens
from chartfold.llm.tokenizing import token_counter
from tests.llm import corpus
from tests.support import assert_same_rows, dicts, get_executed_plan

TEXT_FRAGMENTS = [
    "a",
    "The",
    "'s",
    "12",
    ".",
    " ",
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "▁",
    "é",
    "́",
    "漢",
    "😀",
    " ",
    "\x1f",
]
edge_case_texts = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, "<s>", "<|endoftext|>", " ", "\x85"]), max_size=30
).map("".join)


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
@given(text=edge_case_texts)
@settings(max_examples=300, deadline=None)
def test_segmentation_preserves_token_count(tokenizer_folder, name, text):
    counter = token_counter(f"{tokenizer_folder}/{name}")
    assert counter.count([text], batch_bytes=16, segment_chars=1) == counter.lengths(
        [text]
    )


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_long_texts_are_segmented(tokenizer_folder, name):
    segments = token_counter(f"{tokenizer_folder}/{name}").segments(
        corpus.generate_prose(0, 5000), 100
    )
    assert max(len(segment) for segment, _ in segments) < 150


@pytest.mark.parametrize("alphabet", corpus.SPACELESS_ALPHABETS)
def test_texts_without_spaces_are_split_at_token_boundaries(tokenizer_folder, alphabet):
    text = corpus.generate_spaceless_text(alphabet, 20_000)
    counter = token_counter(f"{tokenizer_folder}/piece_bpe_32k.model")
    assert max(len(segment) for segment, _ in counter.segments(text, 50)) < 200
    assert counter.count([text], batch_bytes=1000, segment_chars=50) == counter.lengths(
        [text]
    )


def test_batches_are_balanced_by_bytes():
    batches = slice_by_budget(np.array([4, 4, 4, 30, 0, 1, 9]), 10)
    assert list(batches) == [slice(0, 2), slice(2, 3), slice(3, 4), slice(4, 7)]


@given(texts=st.lists(edge_case_texts, min_size=2, max_size=6))
@settings(deadline=None)
def test_words_are_split_on_ascii_whitespace(texts):
    words, counts = split_words(pa.array(texts)[1:])
    expected = [corpus.words_of(text) for text in texts[1:]]
    assert (words.to_pylist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_token_counts_match_sentencepiece(spark, tmp_path, tokenizer_folder):
    docs = corpus.make_edge_case_documents()
    model = SentencePieceProcessor(model_file=f"{tokenizer_folder}/piece_bpe_32k.model")
    expected = [
        dict(
            doc_id=doc["doc_id"],
            n_bytes=len(text.encode()),
            n_tokens=count,
            over_limit=count > 4096,
        )
        for doc in docs
        for text in [doc["text"] or ""]
        for count in [len(model.encode(text))]
    ]
    counts_df = queries.token_counts(spark, corpus.write_corpus(tmp_path, docs))
    assert_same_rows(dicts(counts_df), expected)
    assert "Exchange" not in get_executed_plan(counts_df)


def test_other_columns_pass_through(spark, tokenizer_folder):
    # The text deliberately ends in an invalid UTF-8 byte.
    docs_df = corpus.with_conflicting_columns(
        spark.sql("SELECT string(X'61FF') AS text, 'old' AS N_TOKENS")
    )
    (row,) = dicts(
        count_tokens(docs_df, f"{tokenizer_folder}/byte_bpe_50k.json").drop("text")
    )
    assert corpus.kept_clashing_columns(row) and "N_TOKENS" not in row
    assert (row["n_bytes"], row["n_tokens"]) == (4, 2)
