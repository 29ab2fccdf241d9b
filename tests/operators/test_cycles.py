import itertools
import logging
import random
from collections import defaultdict

import pytest

from gleanmill.operators import strong_components
from gleanmill.scratch import materialize
from tests.support import assert_same_rows


def tarjan(edges):
    """Map each node to the smallest node in its strongly connected component (recursive Tarjan)."""
    successors = defaultdict(list)
    index = {}
    lowlink = {}
    stack = []
    component = {}
    for source, target in edges:
        successors[source].append(target)

    def visit(node):
        index[node] = lowlink[node] = len(index)
        stack.append(node)
        for target in successors[node]:
            if target not in index:
                visit(target)
            if target not in component:
                lowlink[node] = min(lowlink[node], lowlink[target])
        if lowlink[node] == index[node]:
            members = stack[stack.index(node) :]
            del stack[-len(members) :]
            component.update(dict.fromkeys(members, min(members)))

    for node in list(successors):
        if node not in index:
            visit(node)
    return component


def components(spark, edges, **options):
    return strong_components(
        spark.createDataFrame(edges, "source long, target long"), **options
    )


@pytest.mark.parametrize("task_edges", [4, 10_000])
def test_strong_components_match_tarjan(spark, caplog, task_edges):
    rng = random.Random(0)
    edges = [
        (node, node + rng.randint(-4, 5)) for node in rng.choices(range(150), k=260)
    ]
    hub = [(node, -50) for node in range(0, 150, 2)] + [
        (-50, node) for node in (140, 145)
    ]
    with caplog.at_level(logging.INFO, "gleanmill.operators.cycles"):
        actual = components(spark, [*edges, *hub, (None, 1)], task_edges=task_edges)
    assert_same_rows(actual, list(tarjan(edges + hub).items()))
    assert (len(caplog.records) > 1) == (task_edges == 4)


def test_long_cycles_and_chains_need_few_materializations(spark, monkeypatch):
    call_counter = itertools.count()

    def materialize_with_limit(df):
        assert next(call_counter) < 60
        return materialize(df)

    monkeypatch.setattr(
        "gleanmill.operators.cycles.materialize", materialize_with_limit
    )
    first = range(2000)
    chain = range(2000, 5000)
    second = range(5000, 6000)
    edges = [
        *itertools.pairwise(range(6000)),
        (first[-1], first[0]),
        (second[-1], second[0]),
    ]
    expected = [(node, cycle[0]) for cycle in (first, second) for node in cycle]
    assert_same_rows(
        components(spark, edges), expected + [(node, node) for node in chain]
    )


@pytest.mark.parametrize("edges", [[], [(1, 1)], [(1, 2)], [(1, 2), (2, 1), (2, 1)]])
def test_empty_and_minimal_graphs(spark, edges):
    assert_same_rows(components(spark, edges), list(tarjan(edges).items()))
