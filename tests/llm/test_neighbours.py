import itertools
import logging
import math

import numpy as np
import pytest

from gleanmill.llm import neighbours, tasks
from gleanmill.llm.hilbert import hilbert_keys
from gleanmill.llm.neighbours import find_nearest_neighbours
from tests.llm.corpus import compute_cosine_matrix, make_embeddings_df
from tests.support import assert_same_rows


@pytest.mark.parametrize("n_axes, n_bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, n_bits):
    cells = np.array(list(itertools.product(range(2**n_bits), repeat=n_axes)))
    keys = hilbert_keys(cells, n_bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("n_clusters, widest_window", [(150, 30), (6000, 400)])
def test_probe_recall_generalizes_to_all_queries(
    spark, caplog, n_clusters, widest_window
):
    rng = np.random.default_rng(n_clusters)
    matrix = np.resize(rng.normal(size=(n_clusters, 24)), (6000, 24))
    matrix = rng.permutation(matrix + 0.2 * rng.normal(size=matrix.shape))
    vectors = make_embeddings_df(spark, enumerate(matrix))
    with caplog.at_level(logging.INFO, "gleanmill.llm.neighbours"):
        queries = vectors.filter("vec_id % 5 = 0")
        results = find_nearest_neighbours(
            vectors, queries, tile_rows=32, n_probes=100
        ).collect()
    assert caplog.records[-1].args[0] <= widest_window

    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = {
        query: np.argsort(-(normalized @ normalized[query]))[1:6]
        for query in range(0, 6000, 5)
    }
    assert len(results) == 5 * len(expected)
    recall = np.mean([row.vec_id in expected[row.query_id] for row in results])
    assert recall >= 0.93 and recall == pytest.approx(results[0].probe_recall, abs=0.03)
    for row in results:
        assert row.score == pytest.approx(
            normalized[row.query_id] @ normalized[row.vec_id], abs=1e-14
        )
    results.sort(key=lambda row: (row.query_id, -row.score))
    assert [row.rank for row in results] == [1, 2, 3, 4, 5] * len(expected)


def test_many_queries_with_wide_windows_run_in_multiple_passes(spark, monkeypatch):
    rows_per_pass = []

    def record_row_count(tiled, *args):
        rows_per_pass.append(tiled.count())
        return tasks.map_groups(tiled, *args)

    monkeypatch.setattr(neighbours, "map_groups", record_row_count)
    matrix = np.random.default_rng(0).normal(size=(200, 24))
    vectors = make_embeddings_df(spark, enumerate(matrix))
    results = find_nearest_neighbours(
        vectors, vectors, k=1, target_recall=1, n_curves=1, tile_rows=4
    )
    expected = np.argsort(-compute_cosine_matrix(matrix))[:, 1].tolist()
    assert_same_rows(results.select("query_id", "vec_id"), list(enumerate(expected)))
    assert len(rows_per_pass) > 1 and max(rows_per_pass) <= 4 * len(matrix)


def test_breaks_ties_by_smallest_id_with_many_duplicates(spark):
    rows = [(vec_id, [1.0, 2.0]) for vec_id in range(10, 900)] + [
        (5, [2.0, 4.0]),
        (6, [2.0, -1.0]),
    ]
    vectors = make_embeddings_df(spark, rows)
    results = find_nearest_neighbours(
        vectors, vectors.filter("vec_id IN (10, 850)"), k=3, tile_rows=4
    )
    assert_same_rows(
        results.select("query_id", "rank", "vec_id"),
        [(10, 1, 5), (10, 2, 11), (10, 3, 12), (850, 1, 5), (850, 2, 10), (850, 3, 11)],
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = list(
        enumerate([None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]])
    )
    rows += [(10, [5.0]), (11, [-4.0, 3.0]), (11, [-4.0, 3.0]), (None, [5.0, 0.0])]
    vectors = make_embeddings_df(spark, rows)
    results = find_nearest_neighbours(vectors, vectors).drop("probe_recall")
    assert_same_rows(results, [(10, 1, 11, -0.8), (11, 1, 10, -0.8)])


def test_returns_no_rows_without_candidates_or_queries(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0, 2.0])])
    for vectors, queries in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert find_nearest_neighbours(vectors, queries).collect() == []
