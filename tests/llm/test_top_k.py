import math
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chartfold.llm import queries
from chartfold.llm.queries_sql import NEAREST_VECTORS
from chartfold.llm.top_k import Tiling, exact_top_k
from chartfold.sources.tables import create_local_table
from tests.llm import corpus
from tests.support import assert_same_rows, dicts, to_sorted_tuples

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def make_edge_case_embeddings():
    rng = random.Random(0)
    rows = [(vec_id, [rng.gauss(0, 1) for _ in range(7)]) for vec_id in range(350)]
    rows += [
        (400, None),
        (500, [1.0, None]),
        (600, [math.nan] * 7),
        (700, [-math.inf] * 7),
    ]
    rows += [(800, []), (900, [0.0] * 7), (1000, [-2.5])]
    rows += [(-100, [1e6] * 7), (1001, [1e6 + 1] * 7), (None, [9.0] * 7), rows[100]]
    return rows + [(2000 + offset, rows[0][1]) for offset in range(150)]


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_embeddings(), [(0, [1.0]), (1, [-1.0])], []],
    ids=["odd", "few", "empty"],
)
def test_nearest_vectors_matches_reference_sql(spark, tmp_path, rows):
    embeddings = pa.Table.from_pylist(
        [dict(zip(EMBEDDING_SCHEMA.names, row)) for row in rows], EMBEDDING_SCHEMA
    )
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    with duckdb.connect() as connection:
        connection.register("embeddings", embeddings)
        expected = pa.table(connection.sql(NEAREST_VECTORS)).to_pylist()
    assert_same_rows(dicts(queries.nearest_vectors(spark, str(tmp_path))), expected)


@pytest.mark.parametrize("lists", [1, 3])
def test_ties_are_broken_by_id_across_tiles(spark, lists):
    rng = random.Random(lists)
    vectors = {vec_id: [rng.randint(-2, 2) for _ in range(8)] for vec_id in range(600)}
    expected = []
    for query_id in range(0, 600, 20):
        scores = [
            (-math.sumprod(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:2], start=1)
        ]
    vectors_df = create_local_table(
        spark, list(vectors.items()), "vec_id bigint, embedding array<bigint>"
    )
    top_k_df = exact_top_k(
        corpus.with_conflicting_columns(vectors_df),
        F.col("vec_id") % 20 == 0,
        2,
        Tiling(lists, 150, 12),
    )
    assert to_sorted_tuples(top_k_df) == expected
