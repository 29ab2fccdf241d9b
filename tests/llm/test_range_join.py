import math

import numpy as np
import pytest

from gleanmill.llm import range_join, tasks
from gleanmill.llm.links import reduce_to_star_edges
from gleanmill.llm.range_join import find_near_duplicate_vectors
from tests.llm.corpus import (
    compute_cosine_matrix,
    make_embeddings_df,
    label_connected_components,
)
from tests.support import assert_same_rows


def brute_force_similarity_groups(matrix, threshold):
    adjacency = (compute_cosine_matrix(matrix) >= threshold) & ~np.eye(
        len(matrix), dtype=bool
    )
    groups = label_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    return [
        (key, int(adjacency[key].sum()), group, key == group)
        for key, group in groups.items()
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "n_dimensions, threshold, block_rows, max_pivots",
    [
        (3, 0.997, 20, 4096),
        (6, 0.9, 30, 7),
        (64, 0.9, 4096, 4096),
        (2, -0.5, 300, 4096),
    ],
)
def test_similarity_groups_match_brute_force(
    spark, n_dimensions, threshold, block_rows, max_pivots
):
    rng = np.random.default_rng(n_dimensions)
    matrix = rng.normal(size=(900, n_dimensions))
    matrix[:200] = matrix[0] + 0.33 * matrix[:200]
    matrix[200:350] = matrix[199]
    matrix[350:360] = matrix[360:370] * 7
    rng.shuffle(matrix)
    embeddings_df = make_embeddings_df(spark, enumerate(matrix))
    groups_df = find_near_duplicate_vectors(
        embeddings_df, threshold, block_rows, max_pivots
    )
    assert_same_rows(groups_df, brute_force_similarity_groups(matrix, threshold))


def test_pass_and_group_sizes_are_bounded_when_nothing_is_pruned(spark, monkeypatch):
    group_sizes = []

    def record_group_sizes(df, keys, *args):
        group_sizes.append(
            [row["count"] for row in df.groupBy(*keys).count().collect()]
        )
        return tasks.map_groups(df, keys, *args)

    monkeypatch.setattr(range_join, "map_groups", record_group_sizes)
    matrix = np.random.default_rng(0).normal(size=(800, 32))
    groups_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(matrix)),
        0.5,
        20,
        max_pivots=5,
        copies_per_pass=8,
    )
    assert_same_rows(groups_df, brute_force_similarity_groups(matrix, 0.5))
    assert len(group_sizes) >= 3
    assert max(map(sum, group_sizes)) <= 10 * len(matrix)
    assert max(map(max, group_sizes)) <= 220


def test_clustered_vectors_are_compared_only_within_their_clusters(spark, monkeypatch):
    n_compared = spark.sparkContext.accumulator(0)
    original_near_pairs = range_join._near_pairs

    def count_pairs(a, b, min_similarity):
        n_compared.add(len(a) * len(b))
        return original_near_pairs(a, b, min_similarity)

    monkeypatch.setattr(range_join, "_near_pairs", count_pairs)
    rng, n = np.random.default_rng(0), 20_000
    matrix = np.resize(rng.normal(size=(200, 64)), (n, 64)) + rng.normal(
        0, 0.1, (n, 64)
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    neighbor_lists = [
        np.flatnonzero(row >= 0.9)
        for chunk in np.split(unit_vectors, 40)
        for row in chunk @ unit_vectors.T
    ]
    assert_same_rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, enumerate(matrix))).drop(
            "kept"
        ),
        [
            (key, len(neighbors) - 1, int(neighbors[0]))
            for key, neighbors in enumerate(neighbor_lists)
        ],
    )
    assert 0 < n_compared.value < 0.02 * n * (n - 1) / 2


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [(100 + i, vector) for i, vector in enumerate(invalid_vectors)]
    rows += [(1, [5.0]), (2, [4.0, 3.0]), (3, [4.0, -3.000000000001]), (None, [5.0])]
    rows += [(4, [0.0, 0.0, 1e300]), (5, [0.0, 0.0, 1e-300]), (5, [0.0, 0.0, 1e-300])]
    assert_same_rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows), 0.8),
        [(100 + i, 0, 100 + i, True) for i in range(len(invalid_vectors))]
        + [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (None, 0, None, True)]
        + [(4, 2, 4, True), (5, 2, 4, False), (5, 2, 4, False)],
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []


def test_star_edges_preserve_connected_components():
    src, dst = np.random.default_rng(0).integers(-200, 200, size=(2, 300))
    centers, leaves = reduce_to_star_edges(src, dst)
    components = label_connected_components(range(-200, 200), zip(src, dst))
    assert dict(zip(leaves, centers)) == {
        node: root for node, root in components.items() if node != root
    }
