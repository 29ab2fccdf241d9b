"""Connected components and transitive record linkage."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanmill.operators.joins import join_groups
from gleanmill.scratch import materialize, release

logger = logging.getLogger(__name__)


def _relabel_nodes(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, if it has one."""
    joined = join_groups(df, leaders.toDF(node_col, "_leader"), [node_col])
    return joined.withColumn(node_col, F.coalesce("_leader", node_col)).drop("_leader")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose the leader that each node is contracted into.

    A node's candidate is its neighbour with the lowest hash. Its leader is that candidate or the
    candidate's own candidate, whichever has the lower hash. A node's own hash is ignored in the
    first step, so all nodes around a hub get the same leader.
    """

    def hash_node(node: Column) -> Column:
        return F.xxhash64(F.lit(seed), node)

    a, b, candidate, next_hop = map(F.col, ("a", "b", "pick", "onward"))
    neighbour = F.when(F.col("node") == a, b).otherwise(a)
    candidates = (
        edges.withColumn("node", F.explode(F.array(a, b)))
        .groupBy("node")
        .agg(F.min_by(neighbour, hash_node(neighbour)).alias("pick"))
    )
    leader = (
        F.when(hash_node(candidate) < hash_node(next_hop), candidate)
        .otherwise(next_hop)
        .alias("leader")
    )
    return _relabel_nodes(
        candidates.withColumn("onward", candidate), "onward", candidates
    ).select("node", leader)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its ``component``.

    A component is identified by one of its nodes. Uses randomised contraction (Bögeholz, Brand and
    Todor, ICDE 2020): merging each node into a randomly chosen nearby leader removes a constant
    fraction of the nodes per pass, regardless of graph topology. Fully contracted components drop
    out, so every pass is cheaper than the previous one.
    """
    edges = materialize(edges.select("a", "b").dropna().distinct())
    leaders_by_pass = []
    while not edges.isEmpty():
        leaders = materialize(_choose_leaders(edges, seed=len(leaders_by_pass)))
        leaders_by_pass.append(leaders)
        logger.info("contraction pass %d", len(leaders_by_pass))
        contracted = materialize(
            _relabel_nodes(_relabel_nodes(edges, "a", leaders), "b", leaders)
            .filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        release(edges)
        edges = contracted

    labels = leaders_by_pass.pop() if leaders_by_pass else edges.toDF("node", "leader")
    for leaders in reversed(leaders_by_pass):
        labels = _relabel_nodes(leaders, "leader", labels)
    return labels.toDF("node", "component")


def link_records(df: DataFrame, id_col: str, keys: Sequence[Column]) -> DataFrame:
    """Cluster records that share any key, directly or transitively. Null keys never match.

    Each record gets the lowest id in its cluster as ``entity_id``, along with ``entity_size``.
    Each key is represented by its lowest record id (its anchor), which avoids generating record
    pairs for hot keys. Only records whose keys have different anchors add an edge to the graph.
    """
    record_keys = df.select(id_col, F.posexplode(F.array(*keys)).alias("kind", "key"))
    anchors = (
        record_keys.dropna().groupBy("kind", "key").agg(F.min(id_col).alias("anchor"))
    )
    record_anchors = materialize(
        join_groups(record_keys, anchors, ["kind", "key"])
        .groupBy(id_col)
        .agg(F.collect_set("anchor").alias("anchors"))
        .withColumn("node", F.coalesce(F.array_min("anchors"), id_col))
    )
    edges = record_anchors.select(
        F.col("node").alias("a"), F.explode("anchors").alias("b")
    )
    components = connected_components(edges.filter(F.col("a") != F.col("b")))

    members = materialize(
        _relabel_nodes(record_anchors.drop("anchors"), "node", components)
    )
    entities = members.groupBy("node").agg(
        F.min(id_col).alias("entity_id"), F.count("*").alias("entity_size")
    )
    return join_groups(members, entities, ["node"]).drop("node")
