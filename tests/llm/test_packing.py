import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chartfold.llm import queries
from chartfold.llm.pack_plan import (
    integer_partitions,
    non_negative_least_squares,
    plan_layouts,
)
from chartfold.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from chartfold.llm.tokenizing import ByteBpeEncoder
from tests.llm import corpus
from tests.llm.test_token_counts import edge_case_texts
from tests.support import dicts


@cache
def encoders(folder):
    path = f"{folder}/byte_bpe_50k.json"
    return Tokenizer.from_file(path), ByteBpeEncoder(path, remembered_bytes=200)


def encode_text(folder, text):
    return encoders(folder)[0].encode(text or "", add_special_tokens=False).ids


@given(texts=st.lists(edge_case_texts, min_size=1, max_size=5))
@settings(max_examples=500, deadline=None)
def test_cached_encoding_matches_reference_tokenizer(tokenizer_folder, texts):
    ids, counts = encoders(tokenizer_folder)[1].encode(pa.array(texts))
    expected = [encode_text(tokenizer_folder, text) for text in texts]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.fixture(scope="module")
def eager_cutter(tokenizer_folder):
    return ByteBpeEncoder(
        f"{tokenizer_folder}/byte_bpe_50k.json", remembered_bytes=200, word_bytes=1
    )


@given(text=edge_case_texts)
@settings(max_examples=500, deadline=None)
def test_splitting_at_every_safe_boundary_preserves_token_ids(
    tokenizer_folder, eager_cutter, text
):
    assert eager_cutter.encode(pa.array([text]))[0].tolist() == encode_text(
        tokenizer_folder, text
    )


@pytest.mark.parametrize("alphabet", corpus.SPACELESS_ALPHABETS)
def test_texts_without_spaces_are_tokenized_in_chunks(tokenizer_folder, alphabet):
    text = corpus.generate_spaceless_text(alphabet, 20_000)
    encoder = ByteBpeEncoder(f"{tokenizer_folder}/byte_bpe_50k.json", word_bytes=50)
    assert encoder.encode(pa.array([text]))[0].tolist() == encode_text(
        tokenizer_folder, text
    )
    assert max(map(len, encoder._words.to_pylist())) < 200


def test_encoder_rejects_non_byte_level_vocabulary(tokenizer_folder):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpeEncoder(f"{tokenizer_folder}/word_bpe_49k.json")


@pytest.mark.parametrize("seed", range(5))
def test_least_squares_satisfies_kkt_conditions(seed):
    columns = np.array(
        [np.bincount(lengths, minlength=25) for lengths in integer_partitions(24, 3)],
        float,
    )
    target = np.random.default_rng(seed).integers(0, 100, 25).astype(float)
    solution = non_negative_least_squares(columns, target)
    negative_gradient = columns @ (target - solution @ columns)
    assert (
        solution.min() >= 0
        and negative_gradient.max() < 1e-6
        and np.abs(negative_gradient[solution > 0]).max() < 1e-6
    )


@given(window=st.integers(1, 70), data=st.data())
@settings(max_examples=200, deadline=None)
def test_layouts_include_each_piece_exactly_once(window, data):
    histogram = data.draw(
        st.dictionaries(st.integers(1, window), st.integers(1, 10**11))
    )
    planned_counts = Counter()
    for lengths, repeats in plan_layouts(histogram, window, grades=16):
        assert repeats > 0 and sum(lengths.elements()) <= window
        planned_counts.update(
            {length: count * repeats for length, count in lengths.items()}
        )
    assert planned_counts == histogram


def test_least_squares_beats_greedy_packing():
    # Greedy packing would put two 40-token pieces in one sequence, leaving 20% of it unused.
    assert plan_layouts({40: 1000, 30: 2000}, 100) == [(Counter({30: 2, 40: 1}), 1000)]


def test_pieces_cover_each_document_and_fill_sequences(
    spark, tmp_path, tokenizer_folder, medium_folder
):
    docs = (
        corpus.read_sample_documents(medium_folder) + corpus.make_edge_case_documents()
    )
    expected = Counter()
    for doc in docs:
        ids = np.array([*encode_text(tokenizer_folder, doc["text"]), 1], "<u4")
        pieces = {
            start: ids[start : start + 2048] for start in range(0, len(ids), 2048)
        }
        expected.update(
            (doc["doc_id"], start, len(piece), zlib.crc32(piece), len(ids))
            for start, piece in pieces.items()
        )
    rows = dicts(
        queries.sequence_layout(spark, corpus.write_corpus(tmp_path, docs)).orderBy(
            "offset"
        )
    )
    assert Counter(tuple(row.values())[:5] for row in rows) == expected
    sequence_lengths = defaultdict(int)
    for row in rows:
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert (
        max(sequence_lengths.values()) == 2048
        and np.mean(list(sequence_lengths.values())) > 0.98 * 2048
    )


def test_assembled_sequences_preserve_token_ids(spark, tokenizer_folder):
    texts = [None, " a" * 3, " b" * 10, " c" * 18]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(
            spark, [corpus.make_document(None, text) for text in texts]
        )
    )
    pieces_df = split_into_pieces(
        docs_df,
        f"{tokenizer_folder}/byte_bpe_50k.json",
        12,
        end_id=1,
        keep=docs_df.columns,
    )
    packed_df = pack_pieces(pieces_df, 12)
    assert all(map(corpus.kept_clashing_columns, dicts(packed_df)))
    sequences = [
        np.frombuffer(row["ids"], "<u4").tolist()
        for row in dicts(assemble_sequences(packed_df, 12, pad_id=7))
    ]
    assert [len(ids) for ids in sequences] == [12, 12, 12]
    expected = [
        token_id
        for text in texts
        for token_id in [*encode_text(tokenizer_folder, text), 1]
    ]
    assert sorted(sum(sequences, [])) == sorted([*expected, 7])
    (unpadded_row,) = dicts(assemble_sequences(packed_df.filter("length = 4"), 12))
    assert np.frombuffer(unpadded_row["ids"], "<u4").tolist() == [
        *encode_text(tokenizer_folder, texts[1]),
        1,
    ]


def test_packing_rejects_oversized_pieces(spark):
    with pytest.raises(ValueError, match="length"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS start, 9 AS length"), 8)
