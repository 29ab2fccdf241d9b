"""Parent-child hierarchies of any depth."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanmill.functions.columns import all_not_null
from gleanmill.operators.joins import Lookup, enrich
from gleanmill.operators.union import union_by_name
from gleanmill.scratch import materialize, release

logger = logging.getLogger(__name__)


def find_roots(df: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Return the ``root_id`` and ``depth`` of each unique id; both are null on or below a cycle.

    A root has a null or unknown parent. Each iteration uses pointer jumping to advance unresolved
    nodes to their ancestor's ancestor, so a chain of n nodes takes about log2(n) iterations. If an
    iteration resolves no nodes, only cycles and their descendants remain.
    """
    parent_lookup = Lookup(df, id_col, on=parent_col, found_col="has_parent")
    has_parent = F.col("has_parent")
    state = materialize(
        enrich(df.select(id_col, parent_col), [parent_lookup], check=False).select(
            F.col(id_col).alias("node"),
            F.when(has_parent, F.col(parent_col))
            .otherwise(F.col(id_col))
            .alias("ancestor"),
            has_parent.cast("long").alias("steps"),
            (~has_parent).alias("is_done"),
        )
    )

    resolved_dfs, prev_n_pending = [], None
    while True:
        resolved_dfs.append(state.filter("is_done"))
        pending = state.filter(~F.col("is_done"))
        n_pending = pending.count()
        logger.info(
            "pass %d: %d rows have not reached a root", len(resolved_dfs), n_pending
        )
        if n_pending in (0, prev_n_pending):
            break
        prev_n_pending = n_pending
        ancestors = union_by_name([pending, *resolved_dfs]).toDF(
            "ancestor", "next", "more_steps", "reaches_root"
        )
        state = materialize(
            pending.join(ancestors, "ancestor").select(
                "node",
                F.col("next").alias("ancestor"),
                (F.col("steps") + F.col("more_steps")).alias("steps"),
                F.col("reaches_root").alias("is_done"),
            )
        )

    rooted = union_by_name(resolved_dfs).select("node", "ancestor", "steps")
    return union_by_name([rooted, pending.select("node")]).toDF(
        id_col, "root_id", "depth"
    )


def sum_subtrees(df: DataFrame, id_col: str, parent_col: str, value: str) -> DataFrame:
    """Return the subtree ``size`` and ``total`` value of each unique id, including the node itself.

    Both are null on or below a cycle. In each iteration, a node propagates its partial sums to its
    current ancestor and then jumps twice as far up. Every ancestor thus counts each descendant once
    without building the transitive closure. A node stays active only while it has an ancestor left;
    after that, only its incoming contributions are stored.
    """
    nodes = df.select(id_col, parent_col, F.lit(1).cast("long"), F.zeroifnull(value))
    nodes = nodes.toDF("node", "ancestor", "size", "total")
    sums = [F.sum(name).alias(name) for name in ("size", "total")]
    partial_dfs = [nodes.drop("ancestor").withColumn("is_known", F.lit(True))]
    pending = materialize(nodes.filter(all_not_null("ancestor")))
    prev_n_pending = None
    while (n_pending := pending.count()) not in (0, prev_n_pending):
        logger.info("%d rows have not been handed up to a root", n_pending)
        contributions = materialize(
            pending.groupBy(F.col("ancestor").alias("node")).agg(*sums)
        )
        partial_dfs.append(contributions)
        ancestors = pending.select("node", "ancestor").toDF("ancestor", "next")
        next_pending = materialize(
            pending.join(ancestors, "ancestor")
            .join(contributions.toDF("node", "more_size", "more_total"), "node", "left")
            .select(
                "node",
                F.col("next").alias("ancestor"),
                (F.col("size") + F.zeroifnull("more_size")).alias("size"),
                (F.col("total") + F.zeroifnull("more_total")).alias("total"),
            )
        )
        release(pending)
        pending, prev_n_pending = next_pending, n_pending

    partial_dfs.append(pending.select("node", "ancestor"))
    is_rooted = F.count("ancestor") == 0
    subtree_sums = [
        F.when(is_rooted, F.sum(name)).alias(name) for name in ("size", "total")
    ]
    return (
        union_by_name(partial_dfs)
        .groupBy(F.col("node").alias(id_col))
        .agg(F.bool_or("is_known").alias("is_known"), *subtree_sums)
        .filter("is_known")
        .drop("is_known")
    )
