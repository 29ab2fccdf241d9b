"""Incremental entity resolution, with stable ids that change only when entities merge or split."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanmill.operators.components import connected_components, link_records
from gleanmill.operators.joins import join_groups
from gleanmill.operators.union import union_by_name
from gleanmill.scratch import materialize, release


class Resolution(NamedTuple):
    """The result of resolving a batch of new records.

    ``nodes`` has one row per new record and per matched existing entity: its id as ``node``, an
    ``is_new`` flag, its ``size``, its resolved ``entity_id`` and that id's ``issued_run``.
    ``new_keys`` has each previously unseen ``kind`` and ``key``, with its ``entity_id``.
    """

    nodes: DataFrame
    new_keys: DataFrame


def resolve_new_records(
    records: DataFrame,
    id_col: str,
    keys: Sequence[Column],
    known_keys: DataFrame,
    entities: DataFrame,
    run: int,
) -> Resolution:
    """Link new records to each other and to existing entities through shared match keys.

    ``known_keys`` maps each ``kind`` (position in ``keys``) and ``key`` to an ``entity_id``, and
    ``entities`` provides its ``issued_run`` and ``entity_size``. Each existing entity is a single
    node, so its records are never read. A component keeps its oldest id, ordered by run and then
    by value; a component with only new records is assigned its lowest record id.
    """
    record_keys = records.select(id_col, F.posexplode(F.array(*keys))).toDF(
        "node", "kind", "key"
    )
    # Represent each key by a single anchor node to avoid a pair explosion on hot keys.
    batch_keys = materialize(
        record_keys.dropna().groupBy("kind", "key").agg(F.min("node").alias("anchor"))
    )
    # As long as the batch has few keys, this scans the known keys without shuffling them.
    matched_keys = known_keys.select("kind", "key", "entity_id").join(
        batch_keys, ["kind", "key"], "semi"
    )
    key_anchors = materialize(
        batch_keys.join(matched_keys, ["kind", "key"], "left").withColumn(
            "anchor", F.coalesce("entity_id", "anchor")
        )
    )
    record_anchors = materialize(
        union_by_name(
            [
                record_keys.dropna().join(key_anchors, ["kind", "key"]),
                record_keys.filter(F.isnull("key")),
            ]
        )
        .groupBy("node")
        .agg(F.collect_set("anchor").alias("anchors"))
        .withColumn("a", F.coalesce(F.array_min("anchors"), "node"))
    )
    edges = record_anchors.select("a", F.explode("anchors").alias("b")).filter("a != b")
    components = connected_components(edges).toDF("a", "component")

    matched_entities = entities.join(key_anchors, "entity_id", "semi")
    node_dfs = [
        record_anchors.select("node", "a", F.lit(run), F.lit(1), F.lit(True)),
        matched_entities.select(
            "entity_id", "entity_id", "issued_run", "entity_size", F.lit(False)
        ),
    ]
    nodes = union_by_name(
        df.toDF("node", "a", "issued_run", "size", "is_new") for df in node_dfs
    )
    labeled_nodes = materialize(
        nodes.join(components, "a", "left").withColumn(
            "component", F.coalesce("component", "a")
        )
    )
    id_priority = F.struct("is_new", "issued_run", F.col("node").alias("entity_id"))
    oldest_ids = labeled_nodes.groupBy("component").agg(
        F.min(id_priority).alias("oldest")
    )
    resolved = materialize(
        join_groups(labeled_nodes, oldest_ids, ["component"]).select(
            "node", "is_new", "size", "oldest.entity_id", "oldest.issued_run"
        )
    )
    release(batch_keys, record_anchors, labeled_nodes)
    new_keys = key_anchors.filter(F.col("entity_id").isNull()).selectExpr(
        "kind", "key", "anchor AS node"
    )
    return Resolution(
        resolved, new_keys.join(resolved, "node").select("kind", "key", "entity_id")
    )


class Revision(NamedTuple):
    """The entity changes caused by deleting or updating records.

    ``members`` has each remaining record of the affected entities, with its ``former_id``, current
    ``entity_id`` and ``entity_size``. ``touched`` has those entities' former ids as ``entity_id``.

    ``events`` has a ``kind``, an ``id_before``, an ``id_after`` and the ``n_records`` moved between
    them. There is one row per output of a ``split``, per input to a ``merge``, and per retired
    (``ended``) id. For a retired id, ``id_after`` is the entity that now contains its
    representative record, if any.
    """

    members: DataFrame
    touched: DataFrame
    events: DataFrame


def revise_entities(
    records: DataFrame, updates: DataFrame, id_col: str, n_keys: int
) -> Revision:
    """Re-resolve only the entities that lose a record or a key, or whose keys another one gains.

    ``records`` has each id with its ``entity_id`` and a ``keys`` array of length ``n_keys``.
    ``updates`` has a subset of those ids with their new ``keys``, or null for a deleted record.

    An entity's id follows its representative record: the record with that id, or else its lowest
    remaining one. A cluster keeps the lowest id it inherits, falling back to its lowest record id.
    An entity with unchanged members therefore keeps its id, and entity ids stay unique.
    """

    def explode_keys(df: DataFrame, *columns: str) -> DataFrame:
        return df.select(*columns, F.posexplode("keys").alias("kind", "key")).dropna()

    updates = updates.select(id_col, "keys")
    updated_keys = materialize(explode_keys(updates).distinct())
    matched_by_id = records.join(updates, id_col, "semi")
    matched_by_key = explode_keys(records, "entity_id").join(
        updated_keys, ["kind", "key"], "semi"
    )
    affected_ids = materialize(
        union_by_name([matched_by_id, matched_by_key]).select("entity_id").distinct()
    )

    is_updated = F.col("revision").isNotNull()
    remaining = materialize(
        records.join(affected_ids, "entity_id", "semi")
        .join(
            updates.select(id_col, F.struct("keys").alias("revision")), id_col, "left"
        )
        .withColumn(
            "keys", F.when(is_updated, F.col("revision.keys")).otherwise(F.col("keys"))
        )
        .filter(F.col("keys").isNotNull())
        .select(id_col, "keys", F.col("entity_id").alias("former_id"))
    )
    clusters = link_records(
        remaining, id_col, [F.col("keys")[kind] for kind in range(n_keys)]
    )
    reclustered = materialize(
        clusters.withColumnRenamed("entity_id", "group").join(
            remaining.drop("keys"), id_col
        )
    )

    record_priority = F.struct(F.col(id_col) != F.col("former_id"), id_col)
    successors = reclustered.groupBy("former_id").agg(
        F.min_by("group", record_priority).alias("group")
    )
    inherited_ids = successors.groupBy("group").agg(
        F.min("former_id").alias("entity_id")
    )
    members = materialize(
        join_groups(reclustered, inherited_ids, ["group"])
        .withColumn("entity_id", F.coalesce("entity_id", "group"))
        .select(id_col, "former_id", "entity_id", "entity_size")
    )
    return Revision(
        members,
        affected_ids,
        _build_entity_events(members, affected_ids, record_priority),
    )


def _build_entity_events(
    members: DataFrame, affected_ids: DataFrame, record_priority: Column
) -> DataFrame:
    id_before = F.col("id_before")
    id_after = F.col("id_after")
    id_mapping = materialize(
        members.groupBy("former_id", "entity_id")
        .agg(F.count("*"), F.min(record_priority))
        .toDF("id_before", "id_after", "n_records", "succession")
    )

    def find_repeated(id_col: str) -> DataFrame:
        return join_groups(
            id_mapping,
            id_mapping.groupBy(id_col).count().filter("count > 1"),
            [id_col],
            "semi",
        )

    successor = F.min_by(F.struct(id_after, "n_records"), "succession").alias("move")
    retired_ids = (
        affected_ids.toDF("id_before")
        .join(id_mapping.groupBy(id_before).agg(successor), "id_before", "left")
        .select(id_before, "move.*")
        .filter(~id_before.eqNullSafe(id_after))
    )
    events_by_kind = {
        "split": find_repeated("id_before"),
        "merge": find_repeated("id_after"),
        "ended": retired_ids,
    }
    n_records = F.zeroifnull("n_records").alias("n_records")
    return union_by_name(
        events.select(F.lit(kind).alias("kind"), id_before, id_after, n_records)
        for kind, events in events_by_kind.items()
    )
