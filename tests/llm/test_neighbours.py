"""Tests that vector search is exact at relaxation 1 and prunes more at higher values while meeting recall targets."""

import numpy as np
import pytest
from pyspark import SparkContext

from skyferry.llm import vantage_tree
from skyferry.llm.neighbours import VectorIndex
from skyferry.llm.queries import nearest_neighbours, read_table
from skyferry.llm.vantage_tree import VantageTree
from skyferry.settings import BROADCAST_BYTES
from tests.llm.corpus import create_df

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        scores = [
            (-float(np.cumsum(np.multiply(vectors[query_id], vector))[-1]), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(vectors[query_id])
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def test_relaxation_one_is_exact_with_ties_and_edge_case_rows(spark):
    rng = np.random.default_rng(4)
    random_vectors = rng.normal(size=(300, 4)) * rng.lognormal(size=(300, 1))
    grid_vectors = rng.integers(1, 4, size=(200, 4)).astype(float)
    vectors = dict(
        enumerate(
            [
                *random_vectors.tolist(),
                *grid_vectors.tolist(),
                *[[0.1, 0.2, 0.3, 9.7]] * 100,
            ]
        )
    )
    vectors |= {1000: [1.0, 2.0], 1001: [-3.0, 1.0], 1010: [5.0]}
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [9.0, None, 9.0, 9.0],
        [np.nan, 9.0, 9.0, 9.0],
        [9.0, -np.inf, 9.0, 9.0],
    ]
    rows = [
        *vectors.items(),
        (20, vectors[20]),
        (None, [9.0] * 4),
        *zip(range(2000, 2060, 10), invalid_vectors),
    ]
    vectors_df = create_df(spark, rows, SCHEMA)
    index = VectorIndex(vectors_df, shard_rows=200, leaf_size=8)
    neighbours_df = index.search(
        vectors_df.where("vec_id % 10 = 0"), count=7, relaxation=1, block_rows=25
    )
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 10 == 0], 7
    )
    assert sorted(map(tuple, neighbours_df.collect())) == sorted(expected)


def test_relaxation_trades_recall_for_fewer_scanned_vectors(monkeypatch):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(4000, 5))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = VantageTree.build(np.arange(len(vectors)), vectors, leaf_size=32)
    original_scan = vantage_tree._BatchSearch._scan
    scan_counts, results = {}, {}

    def counting_scan(search, start, stop, query_indices):
        scan_counts[relaxation] = scan_counts.get(relaxation, 0) + (stop - start) * len(
            query_indices
        )
        original_scan(search, start, stop, query_indices)

    monkeypatch.setattr(vantage_tree._BatchSearch, "_scan", counting_scan)
    for relaxation in (1, 2, 8):
        results[relaxation] = set(zip(*tree.search(vectors[:200], 10, relaxation)[:2]))
    exact_top_k = np.argsort(-vectors[:200] @ vectors.T)[:, :10]
    assert results[1] == {
        (query_id, vec_id)
        for query_id in range(200)
        for vec_id in exact_top_k[query_id]
    }
    assert 200 * 4000 / 2 > scan_counts[1] > scan_counts[2] > scan_counts[8]
    assert len(results[8] & results[1]) < 0.9 * 2000 <= len(results[2] & results[1])


def test_min_score_excludes_only_lower_dot_products():
    rng = np.random.default_rng(6)
    vectors = rng.integers(1, 6, size=(500, 3)) * rng.choice(
        [-0.1, 0.1, 7.0], size=(500, 1)
    )
    tree = VantageTree.build(np.arange(len(vectors)), vectors, leaf_size=8)
    query_indices, ids, scores = tree.search(vectors[:40], 10, 1)
    min_scores = scores[4::10].copy()
    min_scores[:3] = np.nan, -np.inf, 1e9
    meets_threshold = ~(scores < min_scores[query_indices])
    actual = set(zip(*tree.search(vectors[:40], 10, 1, min_scores)))
    assert actual >= set(
        zip(
            query_indices[meets_threshold],
            ids[meets_threshold],
            scores[meets_threshold],
        )
    )
    assert not any(
        score < min_scores[query_index] - 1e-9 for query_index, _, score in actual
    )
    assert not len(tree.search(vectors[:40], 10, 1, 1e9)[0])


def test_only_lowest_ids_of_duplicate_vectors_are_candidates():
    vectors = np.random.default_rng(8).normal(size=(3000, 4))
    vectors[::3] = 9.0
    tree = VantageTree.build(np.arange(len(vectors))[::-1], vectors, leaf_size=16)
    assert tree.search(vectors[:1], 5, 1)[1].tolist() == [2, 5, 8, 11, 14]
    assert (
        len(vantage_tree._BatchSearch(tree, vectors[:1], 5, 1, -np.inf).contenders()[0])
        == 5
    )


def test_recall_across_many_shards_with_heavy_pruning(spark):
    points = np.random.default_rng(7).normal(size=(6000, 5))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = create_df(spark, enumerate(points.tolist()), SCHEMA)
    actual = (
        VectorIndex(vectors_df, shard_rows=400, leaf_size=32)
        .search(vectors_df.where("vec_id < 200"), count=10)
        .collect()
    )
    exact_top_k = np.argsort(-points[:200] @ points.T)[:, 1:11]
    assert len(actual) == exact_top_k.size
    assert (
        sum(row.vec_id in exact_top_k[row.query_id] for row in actual)
        >= 0.9 * exact_top_k.size
    )


def test_approximate_results_are_independent_of_parallelism_and_batch_sizes(
    spark, configure, monkeypatch
):
    points = np.random.default_rng(9).normal(size=(9000, 5))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = create_df(spark, enumerate(points.tolist()), SCHEMA)
    results = []
    for cores, block_rows, broadcast_bytes in [(1, 16_384, 2**25), (64, 100, 12_000)]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        configure("spark.sql.shuffle.partitions", min(cores, 5))
        configure(BROADCAST_BYTES, broadcast_bytes)
        neighbours_df = VectorIndex(vectors_df, leaf_size=16).search(
            vectors_df.where("vec_id < 400"), 10, 8, block_rows
        )
        results.append(sorted(neighbours_df.collect()))
    exact_top_k = np.argsort(-points[:400] @ points.T)[:, 1:11]
    assert results[0] == results[1]
    assert any(row.vec_id not in exact_top_k[row.query_id] for row in results[0])


def test_id_with_multiple_vectors_is_ranked_by_highest_score(spark):
    rows = [
        (1, [1.0, 0.0]),
        *((2, [float(length), 0.0]) for length in range(5, 10)),
        (3, [4.0, 1.0]),
        (4, [3.0, 0.0]),
    ]
    vectors_df = create_df(spark, rows, SCHEMA)
    neighbours_df = VectorIndex(vectors_df, shard_rows=3).search(
        vectors_df.where("vec_id = 1"), count=2, relaxation=1
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (1, 1, 2, 9.0),
        (1, 2, 3, 4.0),
    ]


def test_recall_on_embeddings_table(spark, larger_data_dir):
    vectors = dict(
        read_table(spark, larger_data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = {
        (row[0], row[2]): row[3]
        for row in brute_force_neighbours(
            vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in nearest_neighbours(spark, larger_data_dir).collect()
    }
    assert len(actual) == len(expected)
    assert len(actual.items() & expected.items()) >= 0.9 * len(expected)


def test_empty_index_and_invalid_relaxation(spark):
    empty_df = create_df(spark, [], SCHEMA)
    index = VectorIndex(empty_df)
    assert (
        index.search(create_df(spark, [(1, [1.0])], SCHEMA)).collect()
        == index.search(empty_df).collect()
        == []
    )
    with pytest.raises(ValueError, match="relaxation"):
        index.search(empty_df, relaxation=0.5)
