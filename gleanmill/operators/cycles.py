"""Strongly connected components of a directed graph, by trimming and colouring.

Each node is labelled with the minimum colour upstream of it and the minimum colour downstream.
Nodes whose two colours are equal form the component of that colour. Every other component lies
within one colour class (nodes that share both colours), so edges between classes are dropped. A
class that fits in a single task is solved locally; larger ones are trimmed and coloured again.

Colours are node hashes, and each node keeps shortcut edges from the nodes whose colours it
previously held. These span increasing distances, as in a skip list, so a colour propagates along a
simple path or cycle in a logarithmic number of iterations. The number of iterations is bounded by
the graph's diameter (its longest shortest path).
"""

import logging
import math
import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanmill.operators.joins import join_groups, disable_broadcast
from gleanmill.operators.union import union_by_name
from gleanmill.scratch import materialize, release, temporary_steps
from gleanmill.session import get_shuffle_partitions

logger = logging.getLogger(__name__)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COMPONENT_SCHEMA = "node long, component long"


def strong_components(edges: DataFrame, task_edges: int = 500_000) -> DataFrame:
    """Label each ``node`` of the directed edges (``source``, ``target``) with its ``component``.

    Node ids are integers. Two nodes share a component if each is reachable from the other, and a
    component is identified by its lowest node id. Duplicate edges and self-loops have no effect.
    """
    with temporary_steps() as retain:
        endpoints = [F.col(name).cast("long") for name in ("source", "target")]
        edges = materialize(edges.select(*endpoints).dropna().distinct())
        # xxhash64 is collision-free for 64-bit integers.
        hashed_edges = edges.select(
            *[F.xxhash64(name).alias(name) for name in edges.columns]
        )
        remaining, resolved_dfs = (
            _trim_edges(hashed_edges.filter("source != target")),
            [],
        )
        while not remaining.isEmpty():
            logger.info("colouring the nodes that may still lie on a cycle")
            with temporary_steps() as retain_intermediate:
                resolved_nodes, unresolved_edges = _split_by_colour(
                    remaining, task_edges
                )
                resolved_dfs.append(retain_intermediate(resolved_nodes))
                unresolved_edges = retain_intermediate(unresolved_edges)
            release(remaining)
            remaining = _trim_edges(unresolved_edges)
            release(unresolved_edges)

        nodes = edges.select(F.explode(F.array(*edges.columns)).alias("id")).distinct()
        labels = union_by_name(
            resolved_dfs or [edges.limit(0).toDF("node", "component")]
        )
        labelled = materialize(
            nodes.withColumn("node", F.xxhash64("id"))
            .join(disable_broadcast(labels), "node", "left")
            .select("id", F.coalesce("component", "node").alias("label"))
        )
        min_ids = disable_broadcast(
            labelled.groupBy("label").agg(F.min("id").alias("component"))
        )
        return retain(
            join_groups(labelled, min_ids, ["label"]).selectExpr(
                "id AS node", "component"
            )
        )


def _trim_edges(edges: DataFrame) -> DataFrame:
    """Materialize the edges that have both a predecessor edge and a successor edge."""
    trimmed = edges
    for endpoint, opposite in [("source", "target"), ("target", "source")]:
        linked_nodes = disable_broadcast(
            edges.select(opposite).toDF(endpoint).distinct()
        )
        trimmed = join_groups(trimmed, linked_nodes, [endpoint], "semi")
    return materialize(trimmed)


def _colour_nodes(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its minimum ``upstream`` and ``downstream`` node, self included."""
    group_keys = ["is_forward", "node"]
    arcs = union_by_name(
        edges.select(F.lit(is_forward), *endpoints).toDF("is_forward", "sender", "node")
        for is_forward, endpoints in [
            (True, ("source", "target")),
            (False, ("target", "source")),
        ]
    )
    colours = materialize(
        arcs.select("is_forward", F.explode(F.array("sender", "node")).alias("node"))
        .distinct()
        .selectExpr(
            "*",
            "node AS colour",
            "true AS is_new",
            "CAST(array() AS array<long>) AS past",
        )
    )
    while not colours.filter("is_new").isEmpty():
        senders = disable_broadcast(
            colours.selectExpr("is_forward", "node AS sender", "colour", "is_new")
        )
        shortcuts = colours.select(*group_keys, F.explode("past").alias("sender"))
        messages = [
            colours.withColumn("before", F.col("colour")),
            arcs.join(senders.filter("is_new"), ["is_forward", "sender"]),
            shortcuts.join(
                senders.filter("colour != sender"), ["is_forward", "sender"]
            ),
        ]
        min_colour = F.min("colour")
        history = F.flatten(F.collect_list("past"))
        is_new = min_colour < F.min("before")
        history = F.when(is_new, F.array_append(history, min_colour)).otherwise(history)
        updated = (
            union_by_name(messages)
            .groupBy(*group_keys)
            .agg(min_colour, is_new, history)
        )
        previous_colours = colours
        colours = materialize(updated.toDF(*colours.columns))
        release(previous_colours)
    return colours.groupBy("node").agg(
        F.max_by("colour", "is_forward").alias("upstream"),
        F.min_by("colour", "is_forward").alias("downstream"),
    )


def _split_by_colour(edges: DataFrame, task_edges: int) -> tuple[DataFrame, DataFrame]:
    """Return the resolved nodes, and the edges of colour classes too large for a single task."""
    colours = materialize(_colour_nodes(edges))
    resolved = colours.filter("upstream = downstream").selectExpr(
        "node", "upstream AS component"
    )
    unresolved = disable_broadcast(colours.filter("upstream != downstream"))
    class_keys = ["upstream", "downstream"]
    class_edges = materialize(
        edges.join(unresolved.withColumnRenamed("node", "source"), "source").join(
            unresolved.withColumnRenamed("node", "target"),
            ["target", *class_keys],
            "semi",
        )
    )
    large_classes = materialize(
        class_edges.groupBy(*class_keys).count().filter(F.col("count") > task_edges)
    )
    n_buckets = max(
        math.ceil(class_edges.count() / task_edges),
        get_shuffle_partitions(edges.sparkSession),
    )
    local_components = (
        class_edges.join(large_classes, class_keys, "anti")
        .select(
            "source",
            "target",
            F.pmod(F.xxhash64(*class_keys), F.lit(n_buckets)).alias("load"),
        )
        .groupBy("load")
        .applyInArrow(_run_kosaraju, _COMPONENT_SCHEMA)
    )
    return union_by_name([resolved, local_components]), class_edges.join(
        large_classes, class_keys, "semi"
    ).select("source", "target")


def _run_kosaraju(edges: pa.Table) -> pa.Table:
    """Find strongly connected components in memory using Kosaraju's algorithm.

    The node that finishes last in a depth-first search is reachable only from its own component.
    """
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for source, target in zip(edges["source"].to_pylist(), edges["target"].to_pylist()):
        successors[source].append(target)
        predecessors[target].append(source)

    visited = set()
    postorder = []
    dfs_stack = [(None, iter(list(successors)))]
    while dfs_stack:
        node = next(
            (neighbour for neighbour in dfs_stack[-1][1] if neighbour not in visited),
            None,
        )
        if node is None:
            postorder.append(dfs_stack.pop()[0])
        else:
            visited.add(node)
            dfs_stack.append((node, iter(successors[node])))

    components = {}
    for root in reversed(postorder[:-1]):
        to_visit = [root]
        while to_visit:
            if (node := to_visit.pop()) not in components:
                components[node] = root
                to_visit += predecessors[node]
    return pa.table({"node": list(components), "component": list(components.values())})
