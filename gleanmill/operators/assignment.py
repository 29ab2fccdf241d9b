"""Distributed greedy bipartite matching, equivalent to a single sequential pass.

A pair that is the best candidate for both its records is always selected (Preis, STACS 1999), so
all such locally dominant pairs are matched at once. The remaining graph splits into connected
components. Those that fit in one task are solved there, and larger ones need more iterations first.
"""

import logging
import math
import sys
from collections import defaultdict, deque

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanmill.operators.components import connected_components
from gleanmill.operators.joins import join_groups
from gleanmill.operators.ordered import OrderedGroups, running_sum
from gleanmill.operators.union import union_by_name
from gleanmill.scratch import materialize, release, temporary_steps
from gleanmill.session import get_shuffle_partitions

logger = logging.getLogger(__name__)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIR_SCHEMA = "left_id long, right_id long, weight long"


def assign_greedily(members: DataFrame, task_rows: int = 500_000) -> DataFrame:
    """Return the ``left_id``, ``right_id`` and ``weight`` of each greedy one-to-one match.

    Candidate pairs are implicit. Each row of ``members`` has a ``bucket``, its integer ``weight``,
    and a record's integer ``id`` and ``is_left`` flag. Every left-right pair in a bucket is a
    candidate with that weight. The result is equivalent to scanning candidates by descending
    weight, then by left and right id, and selecting each pair whose records are both unmatched.
    """
    with temporary_steps() as persist_result:
        long_cols = [F.col(name).cast("long") for name in ("weight", "id")]
        unmatched_df, matched_dfs, n_steps = (
            _get_active_buckets(members.select("bucket", "is_left", *long_cols)),
            [],
            0,
        )
        while not unmatched_df.isEmpty():
            n_steps += 1
            # Finding components costs more than a regular step, so run it on steps 2, 4, 8, etc.
            should_find_components = n_steps > 1 and n_steps.bit_count() == 1
            logger.info("assignment step %d", n_steps)
            with temporary_steps() as persist_pairs:
                pairs = (
                    _match_small_components(unmatched_df, task_rows)
                    if should_find_components
                    else _find_dominant_pairs(unmatched_df)
                )
                matched_dfs.append(persist_pairs(pairs))
            id_by_side = F.create_map(F.lit(True), "left_id", F.lit(False), "right_id")
            matched_ids = matched_dfs[-1].select(
                F.explode(id_by_side).alias("is_left", "id")
            )
            previous_df, unmatched_df = unmatched_df, _get_active_buckets(
                unmatched_df.join(matched_ids, ["is_left", "id"], "anti")
            )
            release(previous_df)
        return persist_result(
            union_by_name(
                matched_dfs or [members.sparkSession.createDataFrame([], _PAIR_SCHEMA)]
            )
        )


def _get_active_buckets(members: DataFrame) -> DataFrame:
    """Materialize the members of two-sided buckets, with the other side's lowest id as ``head``."""
    is_left, member_id = F.col("is_left"), F.col("id")
    min_ids = members.groupBy("bucket").agg(
        F.min(F.when(is_left, member_id)).alias("left"),
        F.min(F.when(~is_left, member_id)).alias("right"),
    )
    min_candidate_id = (
        F.when(is_left, F.col("right")).otherwise(F.col("left")).alias("head")
    )
    active_df = join_groups(members, min_ids.dropna(), ["bucket"], "inner")
    return materialize(
        active_df.select("bucket", "weight", "is_left", "id", min_candidate_id)
    )


def _find_dominant_pairs(unmatched_df: DataFrame) -> DataFrame:
    """Pair each bucket's two sides in id order until a record has a better candidate elsewhere.

    Each pair is locally dominant once the preceding pairs are removed. A bucket that is the best
    option for all its members is therefore resolved in one step, regardless of its size.
    """

    def build_sort_key(candidate_id: Column) -> Column:
        return F.struct(
            (-F.col("weight")).alias("lightness"), candidate_id.alias("partner")
        )

    def is_best_match(record: Column, candidate: Column) -> Column:
        has_better_candidate = (
            record["runner_up"] < build_sort_key(candidate["id"])
        ).eqNullSafe(True)
        return record["is_best"] & ~has_better_candidate

    sort_key = build_sort_key(F.col("head"))
    window = Window.partitionBy("is_left", "id").orderBy(sort_key, "bucket")
    is_best = F.row_number().over(window) == 1
    runner_up = F.lead(sort_key).over(window)
    preference = F.struct("id", is_best.alias("is_best"), runner_up.alias("runner_up"))
    ranked_df = OrderedGroups(unmatched_df, ["bucket", "is_left"], ["id"]).scan(
        unmatched_df.withColumn("stance", preference), rank=running_sum(F.lit(1))
    )
    left = F.col("left")
    right = F.col("right")
    is_left = F.col("is_left")
    candidate_pairs = materialize(
        ranked_df.groupBy("bucket", "weight", "rank")
        .agg(
            F.max(F.when(is_left, F.col("stance"))).alias("left"),
            F.max(F.when(~is_left, F.col("stance"))).alias("right"),
        )
        .dropna()
        .withColumn("is_safe", is_best_match(left, right) & is_best_match(right, left))
    )
    cutoff_ranks = (
        candidate_pairs.filter("NOT is_safe")
        .groupBy("bucket")
        .agg(F.min("rank").alias("stop"))
    )
    return (
        join_groups(candidate_pairs, cutoff_ranks, ["bucket"])
        .filter("stop IS NULL OR rank < stop")
        .select(left["id"].alias("left_id"), right["id"].alias("right_id"), "weight")
    )


def _match_small_components(unmatched_df: DataFrame, task_rows: int) -> DataFrame:
    """Match records in each connected component of buckets with at most ``task_rows`` members."""
    # Hash collisions are harmless: they only put the buckets in the same component.
    nodes = unmatched_df.withColumn("node", F.xxhash64("bucket"))
    min_node = F.min("node").over(Window.partitionBy("is_left", "id"))
    edges = nodes.select(F.col("node").alias("a"), min_node.alias("b")).filter("a != b")
    component_members = materialize(
        nodes.join(connected_components(edges), "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    small_components = (
        component_members.groupBy("component")
        .count()
        .filter(F.col("count") <= task_rows)
    )
    n_batches = max(
        math.ceil(unmatched_df.count() / task_rows),
        get_shuffle_partitions(unmatched_df.sparkSession),
    )
    return (
        join_groups(component_members, small_components, ["component"], "semi")
        .withColumn("load", F.pmod("component", F.lit(n_batches)))
        .select("bucket", "weight", "is_left", "id", "load")
        .groupBy("load")
        .applyInArrow(_match_greedily, _PAIR_SCHEMA)
    )


def _match_greedily(members: pa.Table) -> pa.Table:
    sorted_members = members.sort_by([("weight", "descending"), ("id", "ascending")])
    queue_by_bucket = defaultdict(deque)
    left_candidates = defaultdict(list)
    columns = (
        sorted_members[name].to_pylist()
        for name in ("bucket", "weight", "is_left", "id")
    )
    for bucket, weight, is_left, member_id in zip(*columns):
        if is_left:
            left_candidates[weight, member_id].append(queue_by_bucket[bucket])
        else:
            queue_by_bucket[bucket].append(member_id)

    matches, matched_right_ids = {}, set()
    for (weight, member_id), candidate_queues in left_candidates.items():
        for queue in candidate_queues:
            while queue and queue[0] in matched_right_ids:
                queue.popleft()
        if member_id not in matches and any(candidate_queues):
            right_id = min(queue[0] for queue in candidate_queues if queue)
            matches[member_id] = {
                "left_id": member_id,
                "right_id": right_id,
                "weight": weight,
            }
            matched_right_ids.add(right_id)
    schema = pa.schema(dict.fromkeys(["left_id", "right_id", "weight"], pa.int64()))
    return pa.Table.from_pylist(list(matches.values()), schema)
