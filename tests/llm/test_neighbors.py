"""Tests for nearest-neighbor search over learned partitions, checked against brute force."""

from collections import defaultdict
from functools import reduce
from math import isfinite
from operator import add, mul

import numpy as np
import pytest

from starblend.llm import neighbors, queries
from starblend.llm.neighbors import VectorIndex
from starblend.llm.routing import (
    Router,
    normalize_vectors,
    build_knn_graph,
    partition_graph,
    single_class_classifiers,
)
from tests.llm.corpus import SCHEMAS, read_rows
from tests.support import make_df, capture_write_row_counts, collect_tuples


def usable(rows):
    complete_rows = (
        (vec_id, vector)
        for vec_id, vector in rows
        if vec_id is not None and vector and None not in vector
    )
    return {
        vec_id: vector
        for vec_id, vector in complete_rows
        if all(map(isfinite, vector)) and any(vector)
    }


def check_neighbors_and_get_recall(neighbors_df, vectors, k=20):
    """Validate each query's neighbors and scores, and return recall@k."""
    neighbors_by_query, hits = defaultdict(list), []
    for query_id, rank, vec_id, score in sorted(
        collect_tuples(neighbors_df.select("query_id", "rank", "vec_id", "score"))
    ):
        neighbors_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbors_by_query[query_id])
    assert neighbors_by_query.keys() == {
        vec_id for vec_id in vectors if vec_id % 20 == 0
    }
    for query_id, actual in neighbors_by_query.items():
        exact = sorted(
            (-reduce(add, map(mul, vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in vectors.keys() - {query_id}
        )
        assert (
            actual == sorted(set(actual))
            and set(actual) <= set(exact)
            and len(actual) == min(k, len(exact))
        )
        hits += [entry in actual for entry in exact[:k]]
    return np.mean(hits) if hits else 1.0


def test_search_meets_recall_target(spark, corpus_dir):
    vectors = usable(read_rows(corpus_dir, "embeddings", "vec_id", "embedding"))
    assert (
        check_neighbors_and_get_recall(
            queries.nearest_neighbors(spark, corpus_dir), vectors
        )
        >= 0.9
    )


def make_clustered_vectors(n_rows):
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(30, 12))[rng.integers(0, 30, n_rows)]
    return (centers + 0.2 * rng.normal(size=(n_rows, 12))).astype("f4")


def search(spark, vectors, **settings):
    vectors_df = make_df(spark, list(vectors.items()), SCHEMAS["embeddings"])
    index = VectorIndex.build(vectors_df, sample_rows=1_000)
    assert index.sizes.sum() == len(vectors)
    return index, index.search(vectors_df.filter("vec_id % 20 = 0"), 20, **settings)


def test_clustered_vectors_need_few_probes(spark):
    vectors = dict(enumerate(make_clustered_vectors(3_000).tolist()))
    index, result = search(spark, vectors, sample_queries=60)
    assert result.n_probes <= len(index.sizes) / 5
    assert (
        0.9
        <= check_neighbors_and_get_recall(result.neighbors, vectors)
        == pytest.approx(result.recall, abs=0.04)
    )


def test_full_recall_with_duplicate_vectors_and_varying_norms(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "TILE_BYTES", 20_000)
    points = (
        make_clustered_vectors(1_500) * np.linspace(0.2, 5, 1_500, dtype="f4")[:, None]
    )
    points[::3] = points[-1]
    vectors = dict(enumerate(points.tolist()))
    assert (
        check_neighbors_and_get_recall(
            search(spark, vectors, recall=1.0)[1].neighbors, vectors
        )
        == 1
    )


def test_regions_are_subpartitioned_when_sample_is_too_small(spark):
    vectors = dict(enumerate(make_clustered_vectors(3_000).tolist()))
    vectors_df = make_df(spark, list(vectors.items()), SCHEMAS["embeddings"])
    index = VectorIndex.build(vectors_df, sample_rows=256)
    assert index.router.regions.shape[2] == 8 and len(index.sizes) >= 24
    assert index.sizes.sum() == 3_000 and index.sizes.max() < 3_000 / 12
    assert (
        VectorIndex.build(vectors_df.repartition(5), sample_rows=256).sizes.tolist()
        == index.sizes.tolist()
    )
    result = index.search(vectors_df.filter("vec_id % 20 = 0"), 20)
    assert result.n_probes <= len(index.sizes) / 5
    assert (
        0.95
        <= check_neighbors_and_get_recall(result.neighbors, vectors)
        == pytest.approx(result.recall)
    )


def test_queries_are_routed_to_high_norm_neighbors(spark):
    points = make_clustered_vectors(3_000)
    points[points[:, 0] > 1] *= 5
    vectors = dict(enumerate(points.tolist()))
    index, result = search(spark, vectors)
    assert (
        result.n_probes <= len(index.sizes) / 7
        and check_neighbors_and_get_recall(result.neighbors, vectors) >= 0.95
    )


def test_router_ranks_by_joint_region_and_partition_probability():
    def make_classifier(*probabilities):
        return np.array(
            [[np.zeros(len(probabilities)), np.log(probabilities)]] * 2, "f4"
        )

    router = Router.of(
        make_classifier(0.7, 0.3),
        [make_classifier(0.1, 0.4, 0.5) + [[0], [9]], single_class_classifiers(1)],
    )
    assert [ranking.tolist() for ranking in router.rankings(np.ones((1, 1)))] == [
        [2, 3, 1, 0]
    ]
    assert router.place(np.ones((1, 1))).tolist() == [2]


def test_queries_are_sent_once_per_partition_group_and_batching_preserves_results(
    spark, monkeypatch
):
    points = np.random.default_rng(1).normal(size=(2_000, 12)).astype("f4")
    vectors_df = make_df(spark, list(enumerate(points.tolist())), SCHEMAS["embeddings"])
    index = VectorIndex.build(vectors_df)
    original_compare = VectorIndex._compare
    probe_row_counts = []

    def compare_spy(self, probes, *args):
        probe_row_counts.append(probes.count())
        return original_compare(self, probes, *args)

    monkeypatch.setattr(VectorIndex, "_compare", compare_spy)
    unbatched = index.search(vectors_df, 5, sample_queries=100)
    assert probe_row_counts == [2_000] and unbatched.n_probes > 4
    monkeypatch.setattr(neighbors, "TILE_BYTES", 700 * 8 * 20)
    with capture_write_row_counts() as writes:
        batched = index.search(vectors_df, 5, sample_queries=100)
    assert [label for label, _ in writes].count("neighbors") == 3 and max(
        probe_row_counts
    ) < 2_200
    assert sorted(collect_tuples(batched.neighbors)) == sorted(
        collect_tuples(unbatched.neighbors)
    )


def test_duplicate_ids_keep_max_valid_vector(spark):
    vectors_df = make_df(
        spark,
        [(1, [1.0, 5.0]), (1, [2.0, 0.0]), (1, [9.0, None])],
        SCHEMAS["embeddings"],
    )
    assert collect_tuples(neighbors.filter_valid_vectors(vectors_df)) == [
        (1, [2.0, 0.0])
    ]


def test_single_vector_has_no_neighbors(spark):
    assert search(spark, {0: [1.0]})[1].neighbors.isEmpty()


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = normalize_vectors(make_clustered_vectors(2_000))
    graph = build_knn_graph(points, 10)
    partition_ids = partition_graph(points, graph, 10, seed=0)
    assert (
        180 <= np.bincount(partition_ids).min()
        and np.bincount(partition_ids).max() <= 221
    )
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.85
