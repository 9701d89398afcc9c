"""Plan sequence packing from a histogram of piece lengths (Krell et al., 2021).

The cost depends on the sequence length, not on the number of pieces.
"""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

# (piece length -> count within one sequence, number of sequences with this layout)
Layout = tuple[Counter[int], int]


def integer_partitions(
    total: int, max_terms: int, min_term: int = 1
) -> Iterator[tuple[int, ...]]:
    """Yield every partition of ``total`` into at most ``max_terms`` non-decreasing terms."""
    yield (total,)
    if max_terms > 1:
        for first in range(min_term, total // 2 + 1):
            yield from (
                (first, *rest)
                for rest in integer_partitions(total - first, max_terms - 1, first)
            )


def non_negative_least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimize ``||x @ columns - target||`` subject to ``x >= 0`` with the Lawson-Hanson active set method.

    The solution has at most ``len(target)`` non-zero entries, so rounding it introduces little error.
    """
    solution = np.zeros(len(columns))
    support = np.zeros(0, int)
    tolerance = 1e-9 * np.abs(target).max(initial=0)
    for _ in range(10 * len(target)):
        gains = columns @ (target - solution[support] @ columns[support])
        gains[support] = 0
        if gains.max() <= tolerance:
            break
        support = np.append(support, gains.argmax())
        while (
            candidate := np.linalg.solve(
                columns[support] @ columns[support].T, columns[support] @ target
            )
        ).min() < 0:
            # Step towards the unconstrained solution as far as x >= 0 allows, then drop the coefficient that hits 0.
            current = solution[support]
            negative = np.flatnonzero(candidate < 0)
            step_sizes = current[negative] / (current - candidate)[negative]
            solution[support] = np.maximum(
                current + step_sizes.min() * (candidate - current), 0
            )
            solution[support[negative[step_sizes.argmin()]]] = 0
            support = np.delete(support, negative[step_sizes.argmin()])
        solution[support] = candidate
    return solution


def _allocate_layout(
    remaining: Counter[int], lengths: Counter[int], max_repeats: float = math.inf
) -> Layout:
    repeats = min(
        max_repeats, *(remaining[length] // count for length, count in lengths.items())
    )
    remaining.subtract({length: count * repeats for length, count in lengths.items()})
    return lengths, repeats


def _least_squares_layouts(
    remaining: Counter[int], seq_len: int, max_depth: int, grades: int
) -> Iterator[Layout]:
    """Yield exact-fit layouts with rounded least-squares repeat counts, subtracting their pieces from ``remaining``.

    Lengths are rounded up into at most ``grades`` buckets to keep the linear system small.
    """
    bucket_width = math.ceil(seq_len / grades)
    grades = seq_len // bucket_width
    bucket_lengths = defaultdict(list)
    for length in sorted(remaining, reverse=True):
        bucket_lengths[min(math.ceil(length / bucket_width), grades)].append(length)
    target = np.array(
        [
            sum(remaining[length] for length in bucket_lengths[bucket])
            for bucket in range(grades + 1)
        ],
        float,
    )
    exact_fits = list(integer_partitions(grades, max_depth))
    columns = np.array(
        [np.bincount(combination, minlength=grades + 1) for combination in exact_fits],
        float,
    )
    for combination, repeats in zip(
        exact_fits, map(round, non_negative_least_squares(columns, target))
    ):
        while repeats:
            lengths = Counter()
            for bucket in combination:
                lengths.update(
                    [
                        length
                        for length in bucket_lengths[bucket]
                        if remaining[length] > lengths[length]
                    ][:1]
                )
            if lengths.total() < len(combination):
                break
            yield (layout := _allocate_layout(remaining, lengths, repeats))
            repeats -= layout[1]


def _greedy_layouts(remaining: Counter[int], seq_len: int) -> Iterator[Layout]:
    """Consume ``remaining`` by greedily filling each sequence with the longest pieces that still fit."""
    while available := sorted(+remaining):
        lengths = Counter()
        capacity = seq_len
        index = len(available)
        while index := bisect_right(available, capacity, hi=index):
            index -= 1
            length = available[index]
            lengths[length] = min(remaining[length], capacity // length)
            capacity -= lengths[length] * length
        yield _allocate_layout(remaining, lengths)


def plan_layouts(
    histogram: Mapping[int, int], seq_len: int, max_depth: int = 3, grades: int = 256
) -> list[Layout]:
    """Return layouts of at most ``seq_len`` tokens that cover every piece in the histogram exactly once.

    Non-negative least squares chooses the repeat count for each combination of up to ``max_depth``
    lengths that fills a sequence. The remaining pieces are packed greedily.
    """
    remaining = Counter(histogram)
    full_length = (
        [_allocate_layout(remaining, Counter([seq_len]))] if remaining[seq_len] else []
    )
    return [
        *full_length,
        *_least_squares_layouts(remaining, seq_len, max_depth, grades),
        *_greedy_layouts(remaining, seq_len),
    ]
