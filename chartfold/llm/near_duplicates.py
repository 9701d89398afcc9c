"""Cluster exact and near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Two texts match if the probability Jaccard similarity of their weighted shingles meets the threshold.
A cluster (the ``class`` column) is a connected component of the match graph. Every bucket member is
considered, without generating all pairs in a bucket:

1. Identical texts are deduplicated into one *node*, which is assigned one bucket per signature band.
2. Each bucket member is verified against the bucket's most central member. This takes linear time and
   resolves any bucket of true duplicates, regardless of size.
3. In buckets that still span several clusters, members are paired on their rarest shingles (prefix
   filtering). This provably finds all remaining matches and prunes the many texts that share only a passage.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartfold.llm.batches import (
    to_list_array,
    map_batches,
    run_indices,
    with_text_results,
)
from chartfold.llm.probminhash import (
    compute_band_keys,
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from chartfold.llm.rows import (
    wrap_columns,
    digest,
    named,
    materialize_with_row_no,
    unwrap_columns,
    sanitize_text,
)
from chartfold.operators.graphs import connected_components
from chartfold.operators.ordering import first_per_key
from chartfold.operators.skew import (
    fits_broadcast,
    join_pair_sides,
    salted_join,
    with_group_aggregates,
)
from chartfold.session import run_concurrently
from chartfold.sources.scratch import materialize, new_scratch_path, scratch_scope
from chartfold.sources.tables import write_parquet

# Large groups are salted into tiles for joins. This is the approximate minimum number of members per tile.
_TILE = 128
# Allow for floating-point error so that a similarity exactly at the threshold passes.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate matching settings.

    ``miss_rate`` is the LSH false negative rate: the probability that a pair exactly at the threshold
    shares no band. More similar pairs are missed less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_width: int = 6
    miss_rate: float = 1e-4

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the similarity threshold must be above 0 and at most 1")

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to stay within ``miss_rate``."""
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-min(self.threshold**self.band_width, 0.99))
        )


def _tile_count() -> Column:
    """Return a group's tile count. For very large groups, both tile count and tile size scale as ``sqrt(size)``."""
    return F.ceil(F.least(F.col("size") / _TILE, F.sqrt("size")))


def _assign_tile(member_col: str) -> Column:
    return F.pmod(F.xxhash64(member_col), _tile_count())


def _replicate_across_tiles(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), _tile_count() - 1))
    ).drop("size")


def _with_lsh_buckets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    num_bands = similarity.bands

    def compute_buckets(batch: pa.Array) -> list[pa.Array]:
        signatures = compute_signatures(
            weighted_shingles(batch, similarity.shingle_words),
            num_bands * similarity.band_width,
        )
        return [
            to_list_array(
                compute_band_keys(signatures, num_bands).ravel(),
                np.full(len(batch), num_bands),
            )
        ]

    return with_text_results(
        texts, "text", compute_buckets, "buckets array<bigint>", budget=2**20
    ).drop("text")


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, size)`` for buckets with more than one node."""
    members = nodes.select(F.explode("buckets").alias("bucket"), "node")
    return materialize(
        with_group_aggregates(members, ["bucket"], {"size": F.count("*")}).filter(
            "size > 1"
        ),
        "buckets",
    )


def _node_texts(texts: DataFrame, nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``(node, text)`` for bucket members. Small member sets are broadcast to avoid shuffling other texts."""
    candidates = materialize(
        nodes.join(members, "node", "left_semi").select("digest", "node"), "contenders"
    )
    texts = texts.select("digest", "text")
    if fits_broadcast(candidates):
        joined_df = texts.join(F.broadcast(candidates), "digest").dropDuplicates(
            ["digest"]
        )
    else:
        joined_df = texts.dropDuplicates(["digest"]).join(candidates, "digest")
    return materialize(joined_df.select("node", "text"), "texts")


def _central_pairs(members: DataFrame) -> DataFrame:
    """Pair each member ``a`` with its bucket's center ``b``, the member whose buckets have the largest total size."""
    scored_df = members.withColumn(
        "company", F.sum("size").over(Window.partitionBy("node"))
    )
    centers = scored_df.groupBy("bucket", "size").agg(
        F.max_by("node", F.struct("company", "node")).alias("b")
    )
    salted_df = members.withColumnRenamed("node", "a").withColumn(
        "tile", _assign_tile("a")
    )
    return (
        salted_df.join(_replicate_across_tiles(centers), ["bucket", "tile"])
        .filter("a != b")
        .select("a", "b", "size")
    )


def _verified(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the pairs ``(a, b)`` that meet the similarity threshold. The join on ``b`` is salted by group ``size``."""
    distinct_pairs = pairs.groupBy("a", "b").agg(F.max("size").alias("size"))
    pairs = materialize(
        distinct_pairs.select("a", "b", _assign_tile("a").alias("tile")), "pairs"
    )
    texts_b = pairs.select("b", "tile").distinct().join(texts.toDF("b", "text_b"), "b")
    text_pairs = pairs.join(texts.toDF("a", "text_a"), "a").join(texts_b, ["b", "tile"])

    def filter_similar_pairs(batch: pa.RecordBatch) -> list[pa.Array]:
        shingles_a, shingles_b = (
            weighted_shingles(batch[name], similarity.shingle_words)
            for name in ("text_a", "text_b")
        )
        scores = np.array(
            [
                probability_jaccard(shingles_a.of(row), shingles_b.of(row))
                for row in range(len(batch))
            ]
        )
        return (
            batch.select(["a", "b"])
            .filter(scores >= similarity.threshold - _TOLERANCE)
            .columns
        )

    return map_batches(text_pairs, filter_similar_pairs, "a bigint, b bigint")


def _with_cluster(df: DataFrame, clusters: DataFrame) -> DataFrame:
    return df.join(clusters, "node", "left").withColumn(
        "class", F.coalesce("class", "node")
    )


def _spans_clusters() -> Column:
    return (F.min("class") < F.max("class")).alias("mixed")


def _find_unresolved_nodes(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return ``(node, class)`` for members of buckets that span multiple clusters."""
    clustered_df = _with_cluster(members, clusters)
    mixed_buckets = (
        clustered_df.groupBy("bucket", "size").agg(_spans_clusters()).filter("mixed")
    )
    salted_df = members.withColumn("tile", _assign_tile("node"))
    nodes = (
        salted_df.join(
            _replicate_across_tiles(mixed_buckets), ["bucket", "tile"], "left_semi"
        )
        .select("node")
        .distinct()
    )
    return materialize(_with_cluster(nodes, clusters), "unsettled")


def _can_reach_threshold(
    max_overlap_a: Column, max_overlap_b: Column, similarity: Similarity
) -> Column:
    """Check whether two texts can match, given upper bounds on the fraction of each one's weight in shared shingles."""
    return (
        1 / (1 / max_overlap_a + 1 / max_overlap_b - 1)
        >= similarity.threshold - 2 * _TOLERANCE
    )


def _rarest_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """For each ``(node, class, text)``, return shingles that could be the rarest shared with a cross-cluster match.

    Such a match can share only that shingle and more frequent ones. The ``rest`` struct holds their
    ``count``, their total ``weight`` in the text, and their minimum weight (``lightest``).
    """

    def explode_shingles(batch: pa.RecordBatch) -> list:
        hashes, weights, offsets = weighted_shingles(
            batch["text"], similarity.shingle_words
        )
        repeated_nodes = batch.select(["node", "class"]).take(
            run_indices(np.diff(offsets))
        )
        return [*repeated_nodes.columns, hashes.view(np.int64), weights]

    postings = map_batches(
        texts,
        explode_shingles,
        "node bigint, class bigint, shingle bigint, weight double",
    )
    postings = materialize(postings, "shingles")
    counts = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), _spans_clusters()
    )
    shared_shingles = salted_join(
        postings,
        materialize(counts.filter("mixed").drop("mixed"), "shingles"),
        ["shingle"],
        "inner",
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    aggregates = {
        "count": F.count("*"),
        "weight": F.sum("weight"),
        "lightest": F.min("weight"),
    }
    running_stats = F.struct(
        *[agg.over(frequency_window).alias(name) for name, agg in aggregates.items()]
    )
    stats_df = shared_shingles.select(
        "shingle", "node", "class", running_stats.alias("rest")
    )
    return materialize(
        stats_df.filter(
            _can_reach_threshold(F.col("rest.weight"), F.lit(1), similarity)
        ),
        "rare-shingles",
    )


def _find_remaining_pairs(
    rare_shingles: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return cross-cluster candidate pairs that share a rare shingle and can still meet the threshold.

    Two texts share at most as many shingles as the smaller ``rest.count`` (Xiao et al., positional filter).
    Each node is first checked against a best-case bound aggregated over all nodes with that shingle.
    Of the nodes that pass, only those outside the largest cluster are replicated across tiles.
    """
    cluster_stats = rare_shingles.groupBy("shingle", "class").agg(
        F.count("*").alias("count"),
        F.max("rest.lightest").alias("per_shingle"),
        F.expr("max(rest.weight - rest.count * rest.lightest) AS surplus"),
    )
    shingle_stats = cluster_stats.groupBy("shingle").agg(
        F.sum("count").alias("size"),
        F.max(F.struct("count", "class")).alias("largest"),
        *[F.max(name).alias(name) for name in ("per_shingle", "surplus")],
    )
    postings = salted_join(
        rare_shingles,
        materialize(shingle_stats.filter("largest.count < size"), "groups"),
        ["shingle"],
        "inner",
    )
    is_candidate = _can_reach_threshold(
        F.col("rest.weight"),
        F.expr("least(surplus + rest.count * per_shingle, 1)"),
        similarity,
    )
    postings = postings.filter(is_candidate).selectExpr(
        *rare_shingles.columns, "size", "class = largest.class AS stays"
    )
    postings = materialize(postings, "holders")

    left_df = postings.withColumnRenamed("node", "a").withColumn(
        "tile", _assign_tile("a")
    )
    right_df = (
        postings.filter("NOT stays")
        .drop("stays")
        .toDF("shingle", "b", "class_b", "rest_b", "size")
    )
    joined_df = left_df.join(
        _replicate_across_tiles(right_df).hint("merge"), ["shingle", "tile"]
    )
    max_shared_count = F.least("rest.count", "rest_b.count")
    max_overlaps = [
        stats["weight"] - (stats["count"] - max_shared_count) * stats["lightest"]
        for stats in map(F.col, ["rest", "rest_b"])
    ]
    return joined_df.filter(
        F.expr("stays OR class < class_b")
        & _can_reach_threshold(*max_overlaps, similarity)
    ).select("a", "b", "size")


def _cluster_nodes(
    texts: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``(node, class)`` for nodes with at least one match."""
    members = _bucket_members(nodes)
    candidate_texts, pairs = run_concurrently(
        texts.sparkSession,
        lambda: _node_texts(texts, nodes, members),
        lambda: materialize(_central_pairs(members), "pairs"),
    )
    clusters = connected_components(_verified(pairs, candidate_texts, similarity)).toDF(
        "node", "class"
    )
    clusters = materialize(clusters, "classes")
    unresolved_nodes = _find_unresolved_nodes(members, clusters)
    if unresolved_nodes.isEmpty():
        return clusters
    pairs = _find_remaining_pairs(
        _rarest_shingles(unresolved_nodes.join(candidate_texts, "node"), similarity),
        similarity,
    )
    cluster_edges = join_pair_sides(
        materialize(_verified(pairs, candidate_texts, similarity), "links"),
        unresolved_nodes,
    )
    cluster_mapping = connected_components(
        cluster_edges.selectExpr("class_a AS a", "class_b AS b")
    ).toDF("class", "merged")
    cluster_mapping = materialize(cluster_mapping, "classes")
    remapped_df = salted_join(clusters, cluster_mapping, ["class"]).selectExpr(
        "node", "coalesce(merged, class) AS class"
    )
    return remapped_df.union(
        cluster_mapping.toDF("node", "class").join(clusters, "node", "left_anti")
    )


def _cluster_documents(
    docs: DataFrame, similarity: Similarity, doc_id: str, text: str
) -> tuple[DataFrame, ...]:
    """Return three materialized tables: each row's ``digest``, each digest's ``class``, and per-cluster statistics."""
    texts = docs.select(
        named(doc_id).alias("doc_id"), sanitize_text(text).alias("text")
    )
    texts = texts.select("*", digest(F.col("text")))
    signatures = materialize(_with_lsh_buckets(texts, similarity), "signatures")
    nodes = signatures.groupBy("digest").agg(
        F.first("buckets").alias("buckets"),
        F.min("doc_id").alias("least_id"),
        F.count("*").alias("copies"),
    )
    nodes = materialize_with_row_no(nodes, "nodes").withColumnRenamed("row_no", "node")
    clustered_df = materialize(
        _with_cluster(nodes.drop("buckets"), _cluster_nodes(texts, nodes, similarity)),
        "placed",
    )
    cluster_stats = clustered_df.groupBy("class").agg(
        F.min("least_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min_by("digest", F.struct(F.isnull("least_id"), "least_id", "digest")).alias(
            "first_digest"
        ),
    )
    return (
        signatures.select("doc_id", "digest"),
        clustered_df.select("digest", "class"),
        materialize(cluster_stats, "figures"),
    )


def group_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's ``doc_id`` with its cluster's minimum id (``class_id``) and row count (``class_size``).

    Texts that are null or contain no words form one cluster. A text shorter than one shingle matches
    only texts with the same words. ``class_id`` is null if every id in the cluster is null. Repeated
    rows count as duplicates, other columns are ignored, and empty input produces empty output.
    """
    doc_digests, assignments, cluster_stats = _cluster_documents(
        docs, similarity, doc_id, text
    )
    stats_by_digest = materialize(
        salted_join(
            assignments, cluster_stats.drop("first_digest"), ["class"], "inner"
        ),
        "digests",
    )
    return salted_join(doc_digests, stats_by_digest, ["digest"], "inner").select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one unchanged row per cluster, choosing the smallest id (nulls last) and breaking ties by row values."""
    path = new_scratch_path(docs.sparkSession, "winners")
    with scratch_scope(docs.sparkSession):
        *_, cluster_stats = _cluster_documents(docs, similarity, doc_id, text)
        canonical_digests = write_parquet(
            cluster_stats.selectExpr("first_digest AS digest"), path
        )
    tie_breaker = F.to_json(
        F.struct(*[named(name) for name in docs.columns if name != text])
    )
    df = docs.select(
        wrap_columns(docs),
        digest(sanitize_text(text)),
        named(doc_id).alias("id"),
        tie_breaker.alias("others"),
    )
    deduplicated_df = first_per_key(df, ["digest"], [F.asc_nulls_last("id"), "others"])
    return unwrap_columns(
        deduplicated_df.join(canonical_digests, "digest", "left_semi"), []
    )
