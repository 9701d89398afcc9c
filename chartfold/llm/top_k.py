"""Exact top-k search by inner product, with the three-phase uniform threshold method (Cao and Wang, 2004).

The components are split among a few *lists*, and a score is the sum of one partial score per list.

1. Every list names its best entries. Their exact scores set a *bar* that the true top k must reach.
2. A score that reaches the bar has a partial score of at least the bar over the number of lists.
   That cutoff goes to all lists, which report every entry at or above it.
3. Entries that cannot reach the bar even at best are dropped, and the rest get their missing parts.

A task is a *tile*: one list, one block of candidates and one block of queries. Neither the queries
nor the candidates have to fit in any one place, and nothing but counts is collected.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartfold.llm.batches import run_indices, concat_ranges, ship_library
from chartfold.llm.rows import named, materialize_with_row_no
from chartfold.operators.ordering import with_global_row_number
from chartfold.sources.scratch import materialize

# From a tile's partial scores, its queries and its candidates' numbers: the rows and columns to report.
CandidateSelector = Callable[
    [np.ndarray, pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray]
]

# Each list nominates so many times k entries. More of them set a higher bar.
_SHORTLIST_SIZE = 16
_MIN_SCORE = np.iinfo(np.int64).min
_ENTRY_COLUMNS = ["query", "candidate", "list", "score"]


@dataclass(frozen=True)
class Tiling:
    """The number of lists, and the most candidates and about the most queries in a tile."""

    lists: int = 2
    candidates: int = 4096
    queries: int = 512


def quantize(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` for each component, or null if any is null or not finite."""
    finite = F.forall(
        vector, lambda component: F.abs(component.cast("double")) < math.inf
    )
    return F.when(
        finite,
        F.transform(
            vector, lambda component: F.floor(component.cast("double") * scale)
        ),
    )


def _build_matrix(parts: pa.ChunkedArray, width: int) -> np.ndarray:
    parts = parts.combine_chunks()
    lengths = parts.value_lengths().to_numpy()
    matrix = np.zeros((len(parts), width), np.int64)
    matrix[run_indices(lengths), concat_ranges(0, lengths)] = parts.flatten().to_numpy()
    return matrix


def _inner_products(
    queries: np.ndarray, candidates: np.ndarray, is_self: np.ndarray
) -> np.ndarray:
    """Exact products. Doubles are much faster than integers, and as exact while no sum passes 2**53."""
    doubles = queries.astype(float), candidates.astype(float)
    products = np.where(is_self, 0, doubles[0] @ doubles[1].T)
    if math.prod(np.linalg.norm(side, axis=1).max() for side in doubles) < 2**52:
        return products.astype(np.int64)
    if np.abs(products).max() >= 2**63:
        raise OverflowError(
            "an inner product does not fit in 64 bits; quantize with a smaller scale"
        )
    return queries @ candidates.T


def _top_n_per_group(scored: DataFrame, keys: list[str], limit: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("score"), "candidate")
    )
    return scored.withColumn("rank", rank).filter(F.col("rank") <= limit)


def _get_score_thresholds(best: DataFrame) -> DataFrame:
    """Per query, the score and the candidate that come last among its best so far."""
    return best.groupBy("query").agg(
        F.min("score").alias("bar"), F.max_by("candidate", "rank").alias("last")
    )


class _PartialScoreLists:
    """The partial scores of all queries and candidates, worked out tile by tile whenever they are asked for."""

    def __init__(self, rows: DataFrame, k: int, tiling: Tiling):
        count, query_count, dimensions = rows.agg(
            F.count("*"), F.count_if("is_query"), F.max(F.size("vector"))
        ).first()
        self.count = tiling.lists
        self._width = max(math.ceil((dimensions or 0) / self.count), 1)
        self._blocks = max(math.ceil(count / tiling.candidates), 1)
        # Of equal vectors, only the first k can be a result, or one more if the query is among them.
        copy_no = F.row_number().over(Window.partitionBy("vector").orderBy("number"))
        candidates = self._in_parts(
            rows.withColumn("copy_no", copy_no).filter(F.col("copy_no") <= k + 1),
            "candidate",
        )
        query_blocks = max(math.ceil(query_count / tiling.queries), 1)
        self._candidates = materialize(candidates, "lists").withColumns(
            {
                "block": F.col("candidate") % self._blocks,
                "query_block": self._each_of(query_blocks),
            }
        )
        queries = materialize(
            self._in_parts(rows.filter("is_query"), "query"), "queries"
        )
        self._queries = queries.withColumn(
            "query_block", F.pmod(F.xxhash64("query"), F.lit(query_blocks))
        )

    @staticmethod
    def _each_of(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1)))

    def _in_parts(self, rows: DataFrame, role: str) -> DataFrame:
        parts = F.array(
            *[
                F.slice("vector", number * self._width + 1, self._width)
                for number in range(self.count)
            ]
        )
        return rows.select(
            F.col("number").alias(role), F.posexplode(parts).alias("list", "part")
        )

    def _ask(self, questions: DataFrame, choose: CandidateSelector) -> DataFrame:
        width = self._width

        def answer(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            if not len(queries) or not len(candidates):
                return pa.table(
                    [np.zeros(0, np.int64)] * len(_ENTRY_COLUMNS), _ENTRY_COLUMNS
                )
            candidates = candidates.sort_by("candidate")
            asking = queries["query"].to_numpy()
            numbers = candidates["candidate"].to_numpy()
            is_self = asking[:, None] == numbers
            scores = _inner_products(
                _build_matrix(queries["part"], width),
                _build_matrix(candidates["part"], width),
                is_self,
            )
            scores[is_self] = _MIN_SCORE
            chosen = choose(scores, queries, numbers)
            row, column = (places[~is_self[chosen]] for places in chosen)
            own_list = np.full(len(row), queries["list"][0].as_py())
            return pa.table(
                [asking[row], numbers[column], own_list, scores[row, column]],
                _ENTRY_COLUMNS,
            )

        tile = ("list", "block", "query_block")
        tiles = questions.groupBy(*tile).cogroup(self._candidates.groupBy(*tile))
        return tiles.applyInArrow(
            answer, ", ".join(f"{name} bigint" for name in _ENTRY_COLUMNS)
        )

    def best_entries(self, k: int) -> DataFrame:
        """The ``k`` highest partial scores of each query in each tile."""

        def best(scores: np.ndarray, *_) -> tuple[np.ndarray, np.ndarray]:
            taken = min(k, scores.shape[1])
            return (
                np.arange(len(scores)).repeat(taken),
                np.argpartition(scores, -taken)[:, -taken:].ravel(),
            )

        return self._ask(
            self._queries.withColumn("block", self._each_of(self._blocks)), best
        )

    def entries_from_cutoff(self, bars: DataFrame) -> DataFrame:
        """All partial scores that reach their query's uniform cutoff."""
        lists = self.count

        def reaching(
            scores: np.ndarray, queries: pa.Table, numbers: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            bar, last = (queries[name].to_numpy()[:, None] for name in ("bar", "last"))
            # A candidate that would lose a tie has to beat the bar, so equal scores flood nothing.
            return np.nonzero(
                scores > np.where(numbers <= last, (bar - 1) // lists, bar // lists)
            )

        return self._ask(
            self._queries.join(bars, "query").withColumn(
                "block", self._each_of(self._blocks)
            ),
            reaching,
        )

    def sums(self, entries: DataFrame) -> DataFrame:
        """Per query and candidate, the ``score`` so far and a bit for each list that is still ``missing``."""
        missing = (
            2**self.count - 1 - F.expr("bit_or(shiftleft(1L, int(list)))")
        ).alias("missing")
        return materialize(
            entries.groupBy("query", "candidate").agg(
                F.sum("score").alias("score"), missing
            ),
            "sums",
        )

    def resolved(self, sums: DataFrame) -> DataFrame:
        """The exact ``score`` of each pair, asking the lists for just the parts that are missing."""

        def wanted(
            _, queries: pa.Table, numbers: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            asked = queries["wanted"].combine_chunks()
            return run_indices(asked.value_lengths().to_numpy()), np.searchsorted(
                numbers, asked.flatten().to_numpy()
            )

        gaps = sums.withColumn(
            "list", F.explode(F.lit(list(range(self.count))))
        ).filter("getbit(missing, list) = 1")
        by_tile = gaps.groupBy(
            "query", "list", (F.col("candidate") % self._blocks).alias("block")
        )
        questions = by_tile.agg(F.collect_list("candidate").alias("wanted")).join(
            self._queries, ["query", "list"]
        )
        parts = (
            self._ask(questions, wanted)
            .drop("list")
            .union(sums.select("query", "candidate", "score"))
        )
        return parts.groupBy("query", "candidate").agg(F.sum("score").alias("score"))


def _search(lists: _PartialScoreLists, k: int) -> DataFrame:
    nominees = _top_n_per_group(
        lists.best_entries(k), ["query", "list"], _SHORTLIST_SIZE * k
    )
    first_best = materialize(
        _top_n_per_group(lists.resolved(lists.sums(nominees)), ["query"], k), "nominees"
    )
    bars = _get_score_thresholds(first_best)

    sums = lists.sums(lists.entries_from_cutoff(bars))
    known = (
        first_best.drop("rank")
        .union(sums.filter("missing = 0").drop("missing"))
        .distinct()
    )
    raised = _get_score_thresholds(_top_n_per_group(known, ["query"], k)).selectExpr(
        "query", "bar AS raised_bar"
    )
    # A part that was not reported is at most the bar over the number of lists, rounded down.
    unreported = F.expr(f"(bar - pmod(bar, {lists.count})) div {lists.count}")
    at_best = F.col("score") + F.bit_count("missing") * unreported
    contenders = sums.join(bars.join(raised, "query"), "query").filter(
        at_best >= F.col("raised_bar")
    )

    return _top_n_per_group(
        lists.resolved(materialize(contenders.select(*sums.columns), "contenders")),
        ["query"],
        k,
    )


def exact_top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    tiling: Tiling = Tiling(),
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` for the ``k`` other rows with the highest product with each query row.

    Vectors are arrays of integers, as ``quantized`` makes them; a shorter one counts as filled with
    zeros. Rows whose vector is null or holds a null take no part. Ties go to the smaller id, null last.
    Rows with equal ids are rows like any other, so a repeated query is answered twice and finds its
    twin. With fewer than ``k`` other rows, a query gets them all, and without queries there are no rows.
    Other columns are ignored. A score beyond 64 bits is an error.
    """
    if k < 1 or not 1 <= tiling.lists <= 62:
        raise ValueError("k must be at least 1, and there must be from 1 to 62 lists")
    ship_library(vectors.sparkSession)
    rows = vectors.select(
        named(vec_id), named(vector).cast("array<bigint>"), is_query
    ).toDF("id", "vector", "is_query")
    rows = materialize_with_row_no(
        rows.filter(F.forall("vector", F.isnotnull)), "vectors"
    )
    # Numbers in the order of ids break ties, tell equal rows apart and fill the blocks evenly.
    rows = materialize(
        with_global_row_number(rows, [F.asc_nulls_last("id"), "row_no"], "number"),
        "vectors",
    )
    best = _search(_PartialScoreLists(rows, k, tiling), k)
    ids = rows.select("number", "id")
    found = best.join(ids.toDF("query", "query_id"), "query").join(
        ids.toDF("candidate", "vec_id"), "candidate"
    )
    return found.select("query_id", "rank", "vec_id", "score")
