import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from chartfold.llm import near_duplicates, queries
from chartfold.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from chartfold.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from tests.llm import corpus
from tests.support import dicts, to_sorted_tuples


def weights_of(text):
    words = corpus.words_of((text or "").lower())
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def compute_reference_similarity(x, y):
    weight_pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x | y
    )
    return sum(
        count_i
        / sum(
            count_j * max(x_j / x_i, y_j / y_i)
            for (x_j, y_j), count_j in weight_pair_counts.items()
        )
        for (x_i, y_i), count_i in weight_pair_counts.items()
        if x_i and y_i
    )


def cluster_by_brute_force(texts):
    weights, cluster_ids = list(map(weights_of, texts)), list(range(len(texts)))
    for (a, x), (b, y) in combinations(enumerate(weights), 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and not x.keys().isdisjoint(y)
            and compute_reference_similarity(x, y) >= 0.8 - 1e-9
        ):
            min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, cluster_id, cluster_ids.count(cluster_id))
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["one", "other", f"new{rng.random()}"]
        )
    return " ".join(words)


def generate_near_duplicates():
    """Generate texts near the similarity threshold: edited copies, edit chains, truncations and shared passages."""
    rng = random.Random(0)
    texts = [
        apply_random_edits(corpus.generate_prose(0, 120), rng, rng.randint(0, 4))
        for _ in range(80)
    ]
    for seed in range(1, 9):
        texts.append(corpus.generate_prose(seed, 100))
        for _ in range(8):
            texts.append(apply_random_edits(texts[-1], rng, rng.randint(1, 3)))
    texts += [
        " ".join(corpus.generate_prose(20, 200).split()[:length])
        for length in (200, 170, 120, 100, 60, 54, 44, 20)
    ]
    texts += [
        f"{corpus.generate_prose(21, 80)} {corpus.generate_prose(100 + length, length)}"
        for length in range(2, 40)
    ]
    rng.shuffle(texts)
    return [
        *texts,
        texts[0].upper(),
        None,
        "",
        " ",
        "a b",
        "A  b",
        "a b c",
        "spam " * 40,
        "spam " * 90,
    ]


def make_numbered_documents(texts):
    return [corpus.make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def test_similarity_matches_reference_and_signatures_approximate_it():
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "longer-than-eight"], [5, 1], k=length))
        for length in (3, 6, 30, 60, 900)
    ]
    shingles = weighted_shingles(pa.array(texts), 5)
    signatures = compute_signatures(shingles, 3000)
    for a, b in combinations(range(len(texts)), 2):
        expected = compute_reference_similarity(
            weights_of(texts[a]), weights_of(texts[b])
        )
        assert probability_jaccard(shingles.of(a), shingles.of(b)) == pytest.approx(
            expected
        )
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.03
        )
    assert (
        compute_signatures(weighted_shingles(pa.array(texts[2:3]), 5), 3000)
        == signatures[2]
    ).all()


def test_clusters_match_brute_force(spark, tmp_path, monkeypatch, hot_keys):
    monkeypatch.setattr(near_duplicates, "_TILE", 4)
    texts = generate_near_duplicates()
    clusters_df = queries.near_duplicate_classes(
        spark, corpus.write_corpus(tmp_path, make_numbered_documents(texts))
    )
    assert to_sorted_tuples(clusters_df) == [
        row[:2] for row in cluster_by_brute_force(texts)
    ]


def test_clusters_match_brute_force_without_central_pairs(spark, monkeypatch):
    original_central_pairs = near_duplicates._central_pairs
    monkeypatch.setattr(
        near_duplicates,
        "_central_pairs",
        lambda members_df: original_central_pairs(members_df).limit(0),
    )
    texts = generate_near_duplicates()
    assert to_sorted_tuples(
        group_near_duplicates(
            corpus.create_documents_df(spark, make_numbered_documents(texts))
        )
    ) == cluster_by_brute_force(texts)


def test_large_clusters_and_shared_passages_avoid_quadratic_comparisons(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.select("a", "b").distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    texts = [f"{corpus.generate_prose(0, 100)} page {i}" for i in range(1000)]
    texts += [
        f"{corpus.generate_prose(1, 80)} {corpus.generate_prose(i, 20)}"
        for i in range(1000, 2000)
    ]
    # Changing three words puts each text just below the similarity threshold with the first 1,000.
    words = texts[0].split()
    for i in range(500):
        words[20] = words[50] = words[80] = f"changed{i}"
        texts.append(" ".join(words))
    cluster_sizes = Counter(
        row["class_id"]
        for row in dicts(
            group_near_duplicates(
                corpus.create_documents_df(spark, make_numbered_documents(texts))
            )
        )
    )
    assert cluster_sizes == {0: 1000, **dict.fromkeys(range(1000, 2500), 1)}
    assert sum(pair_counts) < 10 * len(texts)


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    docs = [
        *corpus.make_edge_case_documents(),
        corpus.make_document(9200, corpus.generate_prose(2, 70) + " more"),
    ]
    rows = dicts(
        drop_near_duplicates(
            corpus.with_conflicting_columns(corpus.create_documents_df(spark, docs))
        )
    )
    assert sorted(row["doc_id"] for row in rows) == [
        9000,
        9003,
        9004,
        9005,
        9006,
        9100,
        9100,
        9200,
    ]
    assert all(
        corpus.kept_clashing_columns(row)
        and {name: row[name] for name in docs[0]} in docs
        for row in rows
    )
