"""Test the cosine similarity join against a brute-force comparison of all pairs."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from skyferry.llm import queries, statements
from skyferry.llm.cosine_join import CosineJoin
from skyferry.llm.subspaces import Subspaces
from tests.comparison import assert_same_rows, connect_duckdb
from tests.llm.corpus import create_df, sort_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, topic string"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("inf")],
    [float("-inf"), 1.0],
]


def generate_vector_clusters(seed, dim, cluster_sizes, noise_levels):
    """Generate vectors of varying norm around random centroids. Noise of 0.14 gives within-cluster cosines near 0.98."""
    rng = np.random.default_rng(seed)
    vectors = []
    for size, noise in zip(cluster_sizes, noise_levels, strict=True):
        centroid = rng.normal(size=dim)
        members = centroid / np.linalg.norm(centroid) + rng.normal(
            size=(size, dim)
        ) * noise / np.sqrt(dim)
        vectors += (members * rng.uniform(0.1, 9, (size, 1))).tolist()
    return [vectors[index] for index in rng.permutation(len(vectors))]


def brute_force_components(rows, threshold=0.98):
    normalized = {}
    for index, (vec_id, vector, topic) in enumerate(rows):
        values = np.array(vector or [0.0], dtype=float)
        if (
            vec_id is not None
            and topic is not None
            and np.isfinite(values).all()
            and values.any()
        ):
            values /= np.abs(values).max()
            normalized[index] = values / np.linalg.norm(values)
    degrees, component = Counter(), {vec_id: vec_id for vec_id, _, _ in rows}
    for a, b in combinations(normalized, 2):
        if (
            rows[a][2] == rows[b][2]
            and len(normalized[a]) == len(normalized[b])
            and normalized[a] @ normalized[b] >= threshold
        ):
            degrees.update((a, b))
            low, high = sorted((component[rows[a][0]], component[rows[b][0]]))
            if low != high:
                component = {
                    vec_id: low if root == high else root
                    for vec_id, root in component.items()
                }
    return sort_rows(
        (vec_id, degrees[index], component[vec_id], component[vec_id] == vec_id)
        for index, (vec_id, _, _) in enumerate(rows)
    )


def run_cosine_join(spark, rows, threshold=0.98, **join_options):
    return sort_rows(
        CosineJoin(
            create_df(spark, rows, VECTOR_SCHEMA), threshold, "topic", **join_options
        )
        .components()
        .collect()
    )


@pytest.mark.parametrize(
    ("length", "threshold", "spreading"),
    [
        (64, 0.98, {}),
        (40, 0.98, {"part_rows": 40}),
        (3, 0.98, {"part_rows": 15, "block_size": 2}),
        (7, 0.6, {"part_rows": 60, "block_size": 3}),
    ],
)
def test_links_and_components_equal_brute_force(spark, length, threshold, spreading):
    vectors = generate_vector_clusters(
        length,
        length,
        [200, 120, 40, *[2] * 60, 100],
        [0.09, 0.14, 0.0, *[0.14] * 60, 9.0],
    )
    vectors += vectors[:30] + vectors[:1] * 50
    rows = [
        (7 * index - 100, vector, "ab"[index % 5 == 0])
        for index, vector in enumerate(vectors)
    ]
    assert run_cosine_join(
        spark, rows, threshold, **spreading
    ) == brute_force_components(rows, threshold)


def test_handles_edge_case_rows(spark):
    chain = [
        [np.cos(angle).item(), np.sin(angle).item()] for angle in np.arange(12) * 0.19
    ]
    extremes = [
        [-1e300, -1e300],
        [-5e-324, -5e-324],
        [2.0],
        [3.0],
        [-1.0],
        *generate_vector_clusters(0, 5000, [3], [0.1]),
    ]
    rows = [
        (50 - index, vector, "a")
        for index, vector in enumerate(
            chain + extremes + INVALID_VECTORS + INVALID_VECTORS
        )
    ]
    rows += [
        rows[0],
        rows[0],
        (None, chain[0], "a"),
        (2**62, chain[0], None),
        (70, chain[0], None),
        (71, chain[0], ""),
    ]
    rows += [(80, [0.0, -1.0], "a"), (80, [4.0], "a"), (81, [0.0, -2.0], "a")]
    assert run_cosine_join(spark, rows) == brute_force_components(rows)
    assert run_cosine_join(spark, []) == []


def test_cosine_at_the_threshold_links_across_topics(spark):
    rows = [
        (1, [1.0, 0, 0, 0], "a"),
        (2, [49.0, 9, 3, 3], "b"),
        (3, [49.0, -9, -3, -3.000001], None),
    ]
    vectors_df = create_df(
        spark,
        [(vec_id, list(map(float, vector)), topic) for vec_id, vector, topic in rows],
        VECTOR_SCHEMA,
    )
    assert sort_rows(CosineJoin(vectors_df).components().collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_large_cluster_has_bounded_tile_size_and_linear_cost(spark):
    rows = [
        (index, vector, "a")
        for index, vector in enumerate(
            generate_vector_clusters(1, 32, [3000, 100], [0.05, 9.0])
        )
    ]
    join = CosineJoin(create_df(spark, rows, VECTOR_SCHEMA), part_rows=50)
    tile_sizes_df = (
        join._in_tiles().groupBy("block", "cell", "low_part", "high_part").count()
    )
    max_tile_rows, total_rows = tile_sizes_df.selectExpr(
        "max(count)", "sum(count)"
    ).first()
    # Pairing all partitions of the cluster would replicate each row to 60 tiles in every cell.
    assert max_tile_rows <= 150 and total_rows < 20 * len(rows)


@pytest.mark.parametrize("length", [1, 2, 17, 64, 300])
def test_quantization_preserves_distances_within_block_budgets(length):
    vectors = np.array(generate_vector_clusters(length, length, [50], [0.3]))
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    subspaces = Subspaces(length, 0.98, 16)
    codes = subspaces.encode(vectors).astype(float)
    distances = [
        np.linalg.norm(points[:, None] - points, axis=2)
        for points in (codes, normalized * 32767)
    ]
    assert np.abs(distances[0] - distances[1]).max() <= np.sqrt(length)
    assert (
        sum(block.budget for block in subspaces.blocks)
        >= (0.2 * 32767 + np.sqrt(length)) ** 2
    )


def test_query_gives_the_stated_result(spark, tmp_path):
    vectors = (
        generate_vector_clusters(2, 64, [150, 60, *[2] * 40], [0.1, 0.14, *[0.14] * 40])
        + INVALID_VECTORS
    )
    rows = [
        (index, vector, [0, 0, 1, None][index % 4])
        for index, vector in enumerate(vectors)
    ]
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, label int"
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = (
        connect_duckdb(str(tmp_path))
        .sql(statements.EMBEDDING_COMPONENTS_SQL)
        .to_arrow_table()
    )
    assert sum(expected["n_links"].to_pylist()) > 5000
    assert_same_rows(queries.embedding_components(spark, str(tmp_path)), expected)
