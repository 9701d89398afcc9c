"""Blocking signatures: short keys shared by similar strings, used to find candidate pairs with an equi-join."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_DELETION_VARIANTS = 500
_MAX_DELETION_LENGTH = 64
# Target per-band collision probability at the similarity threshold. Pairs that only share a name rarely collide.
_BAND_COLLISION_PROBABILITY = 1 / 16


def _deletion_variants(text: Column, max_edits: int) -> Column:
    def single_deletions(word: Column) -> Column:
        # Deleting past the last character is a no-op, so the original word is included.
        positions = F.sequence(F.lit(1), F.length(word) + 1)
        return F.transform(
            positions, lambda position: F.overlay(word, F.lit(""), position, F.lit(1))
        )

    variants = F.array(text)
    for _ in range(max_edits):
        variants = F.array_distinct(F.flatten(F.transform(variants, single_deletions)))
    return variants


def segment_signatures(text: Column, max_edits: int) -> Column:
    """Return a small set of signatures. Strings within Levenshtein distance ``max_edits`` always share at least one.

    Of ``max_edits + 1`` segments, one must remain unchanged near its original position (Li et al., Pass-Join).
    """

    def extract_segments(width: Column) -> Column:
        segment_shifts = [
            (index, shift)
            for index in range(max_edits + 1)
            for shift in range(-index, index + 1)
        ]
        segments = [
            (index, F.substring(text, width * index + shift + 1, width))
            for index, shift in segment_shifts
        ]
        return F.array(
            *[F.concat(F.lit(f"{index}:"), segment) for index, segment in segments]
        )

    candidate_lengths = F.sequence(
        F.greatest(F.length(text) - max_edits, F.lit(0)), F.length(text)
    )
    widths = F.array_distinct(
        F.transform(
            candidate_lengths,
            lambda length: F.floor(length / (max_edits + 1)).cast("int"),
        )
    )
    return F.array_distinct(F.flatten(F.transform(widths, extract_segments)))


def edit_signatures(text: Column, max_edits: int) -> Column:
    """Like ``segment_signatures``, but selective enough for very large sets of short strings.

    Short strings use variants with up to ``max_edits`` deletions, which rarely collide (Bocek et al., FastSS).
    Long strings would produce too many variants, so they use segments. Strings near the length cutoff use both.
    """
    length_cutoff = max(
        length
        for length in range(_MAX_DELETION_LENGTH + 1)
        if sum(math.comb(length, deletions) for deletions in range(max_edits + 1))
        <= _MAX_DELETION_VARIANTS
    )
    length = F.length(text)
    return F.array_union(
        F.when(length <= length_cutoff, _deletion_variants(text, max_edits)).otherwise(
            F.array()
        ),
        F.when(
            length > length_cutoff - max_edits, segment_signatures(text, max_edits)
        ).otherwise(F.array()),
    )


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of the text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))"), 1))


def choose_band_parameters(threshold: float, miss_rate: float) -> tuple[int, int]:
    """Choose the LSH band count and width that keep the false negative rate at ``threshold`` within ``miss_rate``."""
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    threshold = min(threshold, 0.95)
    band_width = max(
        1, round(math.log(_BAND_COLLISION_PROBABILITY) / math.log(threshold))
    )
    return (
        math.ceil(math.log(miss_rate) / math.log(1 - threshold**band_width)),
        band_width,
    )


def minhash_bands(
    text: Column, num_bands: int, band_width: int, seed: int = 0
) -> Column:
    """Return one hash per LSH band of ``band_width`` trigram MinHashes. Requires ASCII text of at least three characters.

    Hundreds of minima per row exceed what Spark's whole-stage codegen can handle, so they are
    computed with NumPy, one Arrow batch at a time.
    """
    multipliers = np.random.default_rng(seed).integers(
        0, 2**64, (num_bands, band_width), dtype=np.uint64
    ) | np.uint64(1)

    def mix64(values: np.ndarray) -> np.ndarray:
        # SplitMix64 finalizer.
        values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> 31)

    @F.pandas_udf("array<bigint>")
    def band_hashes(texts: pd.Series) -> pd.Series:
        ends = texts.str.len().to_numpy().cumsum()
        chars = np.frombuffer(("".join(texts) + "  ").encode("ascii"), np.uint8).astype(
            np.uint64
        )
        trigram_codes = chars[:-2] << 16 | chars[1:-1] << 8 | chars[2:]
        trigram_hashes = mix64(
            np.delete(trigram_codes, np.concatenate([ends - 2, ends - 1]))
        )
        starts = np.concatenate([[0], ends[:-1]]) - 2 * np.arange(len(texts))
        hashes = np.zeros((num_bands, len(texts)), np.uint64)
        for band, band_multipliers in enumerate(multipliers):
            for multiplier in band_multipliers:
                hashes[band] = mix64(
                    hashes[band]
                    + np.minimum.reduceat(trigram_hashes * multiplier, starts)
                )
        return pd.Series(list(np.ascontiguousarray(hashes.T).view(np.int64)))

    return band_hashes(text)
