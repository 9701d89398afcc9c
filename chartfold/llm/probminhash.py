"""Weighted word shingles, probability Jaccard similarity and ProbMinHash signatures (Ertl, 2020).

The probability Jaccard similarity of weights x and y is the sum, over their common elements i, of
``1 / sum_j max(x_j / x_i, y_j / y_i)``. With equal weights it reduces to the standard Jaccard index.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartfold.llm.batches import (
    lengths_to_offsets,
    run_indices,
    concat_ranges,
    split_words,
    texts_to_bytes,
)

# Increment of the SplitMix64 generator. ``_mix_bits`` implements its finalizer.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MAX_ARRIVALS_PER_STEP = 32


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word, processing it in 8-byte chunks."""
    data, offsets = texts_to_bytes(words)
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    chunk_counts = (np.diff(offsets) + 7) >> 3
    starts = np.repeat(offsets[:-1], chunk_counts) + 8 * concat_ranges(0, chunk_counts)
    remaining_bytes = (np.repeat(offsets[1:], chunk_counts) - starts).astype(np.uint64)
    chunks = uint64_view[starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
    return np.add.reduceat(
        _mix_bits(chunks + remaining_bytes * _GOLDEN_GAMMA),
        lengths_to_offsets(chunk_counts)[:-1],
    )


class Shingles(NamedTuple):
    """Distinct shingles for a batch of texts. ``offsets`` delimits each text's shingles, whose weights sum to 1."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one text's shingle hashes in ascending order, with their weights."""
        text_slice = slice(*self.offsets[text_index : text_index + 2])
        return self.hashes[text_slice], self.weights[text_slice]


def weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Build case-insensitive shingles of ``width`` words. A shorter or empty text yields a single shingle.

    A shingle that occurs n times has weight ``1 + ln n`` before normalization, so repeats count without dominating.
    """
    words, word_counts = split_words(pc.utf8_lower(texts))
    starts = lengths_to_offsets(word_counts + width)
    padded_hashes = np.zeros(starts[-1], np.uint64)
    padded_hashes[concat_ranges(starts[:-1], word_counts)] = _hash_words(words)
    rolling = np.zeros(len(padded_hashes) - width + 1, np.uint64)
    for shift in range(width):
        rolling = (rolling ^ (rolling >> 29)) * _GOLDEN_GAMMA + padded_hashes[
            shift : shift + len(rolling)
        ]

    shingle_counts = np.maximum(word_counts - width + 1, 1)
    hashes = _mix_bits(rolling[concat_ranges(starts[:-1], shingle_counts)])
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_run_start = np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    weights = 1 + np.log(np.diff(run_starts))
    offsets = np.searchsorted(run_starts, offsets)
    weights /= np.repeat(np.add.reduceat(weights, offsets[:-1]), np.diff(offsets))
    return Shingles(hashes[run_starts[:-1]], weights, offsets)


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``size`` shingle hashes for each text.

    Two signatures match in any given slot with probability equal to the texts' probability Jaccard similarity.

    Each shingle generates arrivals from a Poisson process with its weight as the rate. Every arrival is
    assigned a random slot, and each slot keeps the shingle with the earliest arrival. A shingle is pruned once
    its arrival time reaches the largest per-slot minimum for its text, since it can no longer update any slot.
    """
    num_texts = len(shingles.offsets) - 1
    min_times = np.full(num_texts * size, np.inf)
    signatures = np.zeros(num_texts * size, np.uint64)
    hashes = shingles.hashes
    rates = shingles.weights
    text_indices = run_indices(np.diff(shingles.offsets))
    elapsed, num_generated = np.zeros(len(hashes)), 0
    while len(hashes):
        arrivals = min(max(num_generated // 2, 1), _MAX_ARRIVALS_PER_STEP)
        bits = _mix_bits(
            hashes
            + _GOLDEN_GAMMA
            * np.arange(num_generated, num_generated + arrivals, dtype=np.uint64)[
                :, None
            ]
        )
        times = np.log(((bits >> 32) + 0.5) * 2.0**-32) / -rates
        for step_times in times:
            step_times += elapsed
            elapsed = step_times
        slots = (
            text_indices * size + (((bits & 0xFFFFFFFF) * size) >> 32).view(np.int64)
        ).ravel()
        np.minimum.at(min_times, slots, times.ravel())
        min_indices = np.flatnonzero(times.ravel() == min_times[slots])
        signatures[slots[min_indices]] = hashes[min_indices % len(hashes)]
        active = np.flatnonzero(
            elapsed < min_times.reshape(num_texts, size).max(axis=1)[text_indices]
        )
        hashes = hashes[active]
        rates = rates[active]
        text_indices = text_indices[active]
        elapsed = elapsed[active]
        num_generated += arrivals
    return signatures.reshape(num_texts, size)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each band to a 64-bit key."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for band_values in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = _mix_bits(keys + band_values)
    return keys.view(np.int64)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the exact probability Jaccard similarity of two texts' shingles in O(n log n) time.

    After sorting by ``x / y``, the maximum in the definition is the y term before i and the x term from i onwards.
    """
    positions = np.searchsorted(right[0], left[0])
    is_common = right[0].take(positions, mode="clip") == left[0]
    x = left[1][is_common]
    y = right[1][positions[is_common]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = 1 - (np.cumsum(x) - x)
    y_prefix_sum = 1 - np.cumsum(y[::-1])[::-1]
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))
