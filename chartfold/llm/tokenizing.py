"""Wrappers for pretrained tokenizers, with text splitting that preserves tokenization.

A tokenizer needs about 100x its input size in memory, so long texts are split: at spaces where
possible, and otherwise at *seams*, boundaries between two characters that are not adjacent in any token.
"""

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chartfold.llm.batches import (
    slice_by_budget,
    lengths_to_offsets,
    concat_ranges,
    texts_to_bytes,
    text_byte_lengths,
    bytes_to_texts,
)

# A single space between two non-whitespace characters. SentencePiece also treats U+2581 as a space.
_LONE_SPACE = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")
_PROBE_TEXT = "It's 12 o'clock, said Zoë.\n  Then (twice) of the same: a b"
# A model that round-trips this text applies no normalization and has a token for every byte.
_NORMALIZATION_PROBE = " A  \ufb01 e\u0301\n\U000e0001 "
# Prefix for segments that start at a seam, so SentencePiece's leading space does not merge into their first token.
_GUARD = "\n"

# Bytes that cannot start a whitespace character in UTF-8.
_IS_VISIBLE_START_BYTE = np.arange(256) > 0x20
_IS_VISIBLE_START_BYTE[[0xC2, 0xE1, 0xE2, 0xE3]] = False
# A byte-level vocabulary maps these bytes to characters starting at U+0100, and all others to Latin-1.
_REMAPPED_BYTES = dict(enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], 0x100))
# Multi-letter contractions, which the byte-level pre-tokenizer only recognizes when they are intact.
_CONTRACTIONS = (b"'re", b"'ve", b"'ll")


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return a vocabulary's path in ``folder`` (default ``$TOKENIZER_DIR``). The file must exist on every executor."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _load_json_tokenizer(path: str) -> Tokenizer:
    # Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TokenCounter:
    """Counts tokens using a SentencePiece ``.model`` or a ``tokenizers`` ``.json``, without adding special tokens."""

    def __init__(self, path: str):
        # Character bigrams that occur within a token, or None if the vocabulary cannot be split at seams.
        self._joined: set[str] | None = None
        if path.endswith(".model"):
            model = SentencePieceProcessor(model_file=path)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
            pieces = model.id_to_piece(list(range(len(model))))
            self._can_cut = not any("▁" in piece.lstrip("▁") for piece in pieces)
            # SentencePiece prepends a space to every text, which replaces the one dropped at a split.
            self._skip = 1
            is_lossless = (
                model.decode(model.encode(_NORMALIZATION_PROBE)) == _NORMALIZATION_PROBE
            )
            if is_lossless and not any(
                _GUARD in piece for piece in pieces if piece != _GUARD
            ):
                self._joined = {
                    first + second
                    for piece in pieces
                    for first, second in pairwise(piece)
                }
        else:
            tokenizer = _load_json_tokenizer(path)
            self._encode = lambda texts: tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            pre_tokenizer = tokenizer.pre_tokenizer
            self._can_cut = (
                pre_tokenizer is not None
                and len(pre_tokenizer.pre_tokenize_str("a b")) == 2
            )
            self._skip = 0
        self._can_cut &= (
            self.lengths(list(self._between_spaces(_PROBE_TEXT, 1))).sum()
            == self.lengths([_PROBE_TEXT])[0]
        )
        self._guard_tokens = self.lengths([_GUARD])[0]

    def lengths(self, texts: list[str]) -> np.ndarray:
        """Return the token count of each text, encoded without splitting."""
        return np.fromiter(map(len, self._encode(texts)), np.int64, len(texts))

    def count(
        self, texts: list[str], batch_bytes: int, segment_chars: int
    ) -> np.ndarray:
        """Return the token count of each text, encoding its ``segments`` in batches of about ``batch_bytes``."""
        segments_by_text = [list(self.segments(text, segment_chars)) for text in texts]
        segments, extra_tokens = map(list, zip(*chain.from_iterable(segments_by_text)))
        sizes = np.array([len(segment.encode()) for segment in segments])
        counts = np.concatenate(
            [
                self.lengths(segments[batch])
                for batch in slice_by_budget(sizes, batch_bytes)
            ]
        )
        return np.add.reduceat(
            counts - extra_tokens,
            lengths_to_offsets([len(group) for group in segments_by_text])[:-1],
        )

    def segments(self, text: str, size: int) -> Iterator[tuple[str, int]]:
        """Yield segments of about ``size`` characters, each with the number of extra tokens added by splitting.

        Splits at single spaces if no token spans one, and at seams where spaces are far apart.
        """
        for chunk in self._between_spaces(text, size):
            first, *rest = self._between_seams(chunk, 2 * size)
            yield first, 0
            yield from ((_GUARD + segment, self._guard_tokens) for segment in rest)

    def _between_spaces(self, text: str, size: int) -> Iterator[str]:
        start = 0
        while self._can_cut and (space := _LONE_SPACE.search(text, start + size)):
            yield text[start : space.start()]
            start = space.start() + self._skip
        yield text[start:]

    def _between_seams(self, text: str, size: int) -> Iterator[str]:
        start, end = 0, size
        while self._joined is not None and end < len(text):
            if text[end - 1 : end + 1].replace(" ", "▁") in self._joined:
                end += 1
            else:
                yield text[start:end]
                start, end = end, end + size
        yield text[start:]


def _is_plain_byte_level(config: dict) -> bool:
    split_options = [
        (config["pre_tokenizer"] or {}).get(name)
        for name in ("type", "use_regex", "add_prefix_space")
    ]
    consumes_spaces = [
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in config["added_tokens"]
    ]
    return (
        split_options == ["ByteLevel", True, False]
        and not config["normalizer"]
        and not any(consumes_spaces)
    )


class ByteBpeEncoder:
    """Encodes texts using a byte-level BPE ``.json``, calling the tokenizer only for uncached words.

    These tokenizers never merge across a space that precedes a non-whitespace character, so a text's
    token ids are the concatenated ids of the words between such spaces, and most words repeat often.
    Words longer than ``word_bytes`` are split further at seams.
    """

    _WORDS_PER_TEXT = 256
    _BYTES_PER_CALL = 2**16

    def __init__(
        self, path: str, remembered_bytes: int = 2**21, word_bytes: int = 2**10
    ):
        self._tokenizer = _load_json_tokenizer(path)
        config = json.loads(self._tokenizer.to_str())
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        sizes |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        self._token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )
        self._remembered_bytes = remembered_bytes
        self._word_bytes = word_bytes
        self._words = pa.array([], pa.string())
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        self._forget_latest()
        data, offsets = texts_to_bytes(texts)
        boundaries = self._cuts(data, offsets)
        num_cached = len(self._words)
        dict_encoded = pc.dictionary_encode(
            pa.concat_arrays([self._words, bytes_to_texts(data, boundaries)])
        )
        self._learn(dict_encoded.dictionary)
        word_indices = dict_encoded.indices.to_numpy()[num_cached:]
        lengths = np.diff(self._offsets)[word_indices]
        ids = self._ids[concat_ranges(self._offsets[word_indices], lengths)]
        return ids, np.diff(
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)]
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = self._word_starts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        oversized = np.flatnonzero(np.diff(boundaries) > self._word_bytes)
        for start, end in zip(boundaries[oversized], boundaries[oversized + 1]):
            is_boundary[start + self._seams(data[start:end])] = True
        return np.flatnonzero(is_boundary) if len(oversized) else boundaries

    def _seams(self, word: np.ndarray) -> np.ndarray:
        """Return the first seam per ``word_bytes``, avoiding whitespace and apostrophes, whose splits depend on context."""
        char_starts = np.flatnonzero(word & 0xC0 != 0x80)
        is_safe = _IS_VISIBLE_START_BYTE[word[char_starts]] & (
            word[char_starts] != ord("'")
        )
        candidates = char_starts[1:][is_safe[:-1] & is_safe[1:]]
        seams = candidates[~self._joined[word[candidates - 1], word[candidates]]]
        return seams[np.diff(seams // self._word_bytes, prepend=0) > 0]

    @cached_property
    def _joined(self) -> np.ndarray:
        """A 256x256 lookup table marking the byte pairs that are adjacent in at least one token."""
        base_vocab = self._tokenizer.get_vocab(with_added_tokens=False)
        tokens = [
            token.translate(_REMAPPED_BYTES).encode("latin-1", "ignore")
            for token in base_vocab
        ]
        tokens += [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        is_adjacent = np.zeros((256, 256), bool)
        for pair in {
            pair for token in (*tokens, *_CONTRACTIONS) for pair in pairwise(token)
        }:
            is_adjacent[pair] = True
        return is_adjacent

    @staticmethod
    def _word_starts(data: np.ndarray) -> np.ndarray:
        is_start = np.zeros(len(data) + 1, bool)
        is_start[:-2] = (data[:-1] == 0x20) & _IS_VISIBLE_START_BYTE[data[1:]]
        return is_start

    def _learn(self, words: pa.Array) -> None:
        """Cache the new words: encode them concatenated, then split the token ids per word by byte offset."""
        data, offsets = texts_to_bytes(words[len(self._words) :])
        joins_previous = self._word_starts(data)[offsets] & np.append(
            np.diff(offsets) > 1, False
        )
        joins_previous[:: self._WORDS_PER_TEXT] = False
        strings = bytes_to_texts(data, offsets[~joins_previous])
        ids = [np.zeros(0, np.uint32)]
        for batch in slice_by_budget(text_byte_lengths(strings), self._BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                strings[batch].to_pylist(), add_special_tokens=False
            )
            ids += [np.array(encoding.ids, np.uint32) for encoding in encodings]
        ids = np.concatenate(ids)
        ends = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets[1:])
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._words, self._ids = words, np.concatenate([self._ids, ids])

    def _forget_latest(self) -> None:
        """Evict the newest words to bound the cache size. Frequent words tend to appear early, so the oldest are kept."""
        offsets = texts_to_bytes(self._words)[1]
        if offsets[-1] > self._remembered_bytes:
            num_retained = (
                int(np.searchsorted(offsets, self._remembered_bytes, "right")) - 1
            )
            self._words, self._offsets = (
                self._words[:num_retained],
                self._offsets[: num_retained + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """Return the token counter for a vocabulary, cached per Python worker."""
    return TokenCounter(path)


@lru_cache(maxsize=2)
def byte_bpe_encoder(path: str) -> ByteBpeEncoder:
    """Return the encoder for a vocabulary, cached per Python worker."""
    return ByteBpeEncoder(path)
