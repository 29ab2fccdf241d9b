import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gleanmill.operators.components import connected_components, link_records
from gleanmill.operators.hierarchy import find_roots, sum_subtrees
from gleanmill.operators.pagerank import page_rank
from tests.support import assert_same_rows, collect_rows


def solve_page_rank(n, edges, damping=0.85):
    """Compute exact PageRank scores by solving the linear system directly."""
    adjacency = np.zeros((n, n))
    for source, target in edges:
        adjacency[target, source] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(n) - damping * adjacency / adjacency.sum(axis=0)
    return np.linalg.solve(coefficients, np.full(n, (1 - damping) / n))


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = [(i, i + 1) for i in range(499)]
    star = [(1000 + i, 1500) for i in range(500)]
    edges = spark.createDataFrame(
        [*chain, *star, (-5, -5), (-1, -2), (-2, -1)], "a long, b long"
    )
    components = connected_components(edges).groupBy("component")
    assert_same_rows(
        components.agg(F.min("node"), F.max("node"), F.count("*")).drop("component"),
        [(0, 499, 500), (1000, 1500, 501), (-5, -5, 1), (-2, -1, 2)],
    )


def test_star_graphs_of_any_size_contract_in_one_pass(spark, caplog):
    edges = spark.range(1, 20_000).selectExpr("id AS a", "-floor(log2(id)) AS b")
    with caplog.at_level("INFO", "gleanmill.operators.components"):
        sizes = connected_components(edges).groupBy("component").count()
    assert caplog.messages == ["contraction pass 1"]
    assert_same_rows(
        sizes.select(F.col("count") - 1), edges.groupBy("b").count().drop("b")
    )


def test_link_records_matches_only_within_same_key_column(spark):
    rows = [
        (5, "a", "1"),
        (4, "b", "1"),
        (3, "b", None),
        (6, "a", "2"),
        (7, "2", None),
        (8, None, None),
        (9, None, None),
    ]
    df = spark.createDataFrame(rows, "id long, email string, phone string")
    assert_same_rows(
        link_records(df, "id", [F.col("email"), F.col("phone")]),
        [(3, 3, 4), (4, 3, 4), (5, 3, 4), (6, 3, 4), (7, 7, 1), (8, 8, 1), (9, 9, 1)],
    )


def test_find_roots_handles_deep_chains_and_cycles(spark):
    chain = [(i, i - 1) for i in range(131)]
    cyclic = [(200, 200), (201, 202), (202, 203), (203, 201), (204, 203)]
    df = spark.createDataFrame([*chain, *cyclic, (300, None)], "id long, parent long")
    assert_same_rows(
        find_roots(df, "id", "parent"),
        [
            *[(i, 0, i) for i in range(131)],
            *[(i, None, None) for i, _ in cyclic],
            (300, 300, 0),
        ],
    )


def test_sum_subtrees_counts_each_descendant_once(spark):
    chain = [(i, i - 1, 1) for i in range(21)]
    extra_nodes = [
        (50, 10, 100),
        (60, None, None),
        (70, 71, 1),
        (71, 70, 1),
        (72, 71, 1),
    ]
    df = spark.createDataFrame(chain + extra_nodes, "id long, parent long, value long")
    expected = [
        (i, 22 - i, 121 - i) if i <= 10 else (i, 21 - i, 21 - i) for i in range(21)
    ]
    expected += [(50, 1, 100), (60, 1, 0), *[(i, None, None) for i in (70, 71, 72)]]
    assert_same_rows(sum_subtrees(df, "id", "parent", "value"), expected)


def test_page_rank_with_hub_rank_sinks_and_dangling_nodes(spark):
    rng = random.Random(9)
    edges = {(i, 0) for i in range(1, 150)} | {(0, 1)}
    edges |= {(rng.randrange(2, 200), rng.randrange(220)) for _ in range(300)}
    edges |= {(i, i + 1) for i in range(230, 270)} | {(270, 264)}
    scores = page_rank(
        spark.range(280).toDF("node"),
        spark.createDataFrame(list(edges), "source long, target long"),
    )
    actual = [score for _, score in sorted(collect_rows(scores))]
    assert actual == pytest.approx(solve_page_rank(280, edges), rel=1e-4)
    assert sum(actual) == pytest.approx(1)


def test_page_rank_without_edges(spark):
    scores = page_rank(
        spark.range(4).toDF("node"),
        spark.createDataFrame([], "source long, target long"),
    )
    assert_same_rows(scores, [(node, 0.25) for node in range(4)])
