"""Group near-duplicate pairs into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanmill.llm.salting import HotKeys
from gleanmill.operators.components import connected_components
from gleanmill.scratch import materialize, release


def reduce_to_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce one task's edges to one per non-root node, preserving connectivity.

    Returns ``(roots, leaves)`` sorted by leaf, where a root is the smallest node in its component.
    """
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[a] != parent[b]
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
    is_leaf = nodes[parent] != nodes
    return nodes[parent[is_leaf]], nodes[is_leaf]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Materialize each ``node`` of the edges (``a``, ``b``) and its component's ``smallest`` id."""
    components = materialize(connected_components(edges).toDF("id", "component"))
    min_ids = components.groupBy("component").agg(F.min("id").alias("smallest"))
    labelled = HotKeys(components, "component").join(components, min_ids)
    component_labels = materialize(
        labelled.select(F.col("id").alias("node"), "smallest")
    )
    release(components)
    return component_labels


def relabel_by_component(
    df: DataFrame, column: str, component_labels: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with the smallest node in its connected component."""
    joined = df.join(component_labels, F.col(column) == F.col("node"), "left")
    return joined.withColumn(column, F.coalesce("smallest", column)).drop(
        "node", "smallest"
    )
