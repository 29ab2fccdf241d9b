"""Incremental entity resolution for contact card updates and deletes, with stable entity ids.

Three tables are published together. ``cards`` holds each remaining card's current match keys and
entity id, its last applied change, and its entity id history in ``former_ids``. ``entities`` holds
the active ids, and ``events`` logs each run's splits, merges and retired ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.times import instant
from gleanmill.operators.changes import DELETE_OP
from gleanmill.operators.components import link_records
from gleanmill.operators.entities import revise_entities
from gleanmill.operators.union import union_by_name
from gleanmill.plans.contacts.linking import contact_keys
from gleanmill.scratch import materialize, create_scratch_folder, temporary_steps
from gleanmill.sources import TableSet, read_table

_CHANGE_TYPE = "struct<changed_at: timestamp_ntz, change_id: bigint>"
_FORMER_IDS_TYPE = "array<struct<run: int, entity_id: bigint>>"


def _keys() -> Column:
    return F.array(*contact_keys()).alias("keys")


@temporary_steps()
def store_entities(store: TableSet, cards: DataFrame) -> None:
    """Resolve the original cards into entities and publish them as the initial state."""
    linked_cards = materialize(link_records(cards, "record_id", contact_keys()))
    empty_history = {
        "last_change": F.lit(None).cast(_CHANGE_TYPE),
        "former_ids": F.array().cast(_FORMER_IDS_TYPE),
    }
    keyed_cards = cards.select("record_id", _keys()).join(
        linked_cards.drop("entity_size"), "record_id"
    )
    store.replace("cards", keyed_cards.withColumns(empty_history))
    store.replace(
        "entities", linked_cards.filter("record_id = entity_id").drop("record_id")
    )
    store.publish()


@temporary_steps()
def apply_card_changes(store: TableSet, changes: DataFrame, run: int) -> None:
    """Apply deletes and updates to stored cards, and re-resolve only the affected entities.

    Deletes are permanent. Otherwise a card's latest change overwrites its email and phone, unless
    that change or a newer one was already applied. Changes to unknown cards are ignored, so
    reruns are idempotent and write nothing.
    """
    cards, keys = store.read("cards"), F.col("keys")
    version = F.struct("changed_at", "change_id")
    is_deleted = F.bool_or(F.col("op") == DELETE_OP)
    net_changes = materialize(
        changes.groupBy("record_id").agg(
            F.when(~is_deleted, F.max_by(_keys(), version)).alias("keys"),
            F.max(version).alias("last_change"),
        )
    )
    is_stale = (F.col("last_change") <= F.col("taken")).eqNullSafe(True)
    changed_cards = materialize(
        cards.withColumnsRenamed({"keys": "old_keys", "last_change": "taken"})
        .join(net_changes, "record_id")
        .filter(keys.isNull() | ~is_stale)
    )
    if changed_cards.isEmpty():
        return

    key_changes = changed_cards.filter(~keys.eqNullSafe(F.col("old_keys")))
    members, affected_entities, events = revise_entities(
        cards, key_changes, "record_id", len(contact_keys())
    )
    updated_cards = changed_cards.filter(keys.isNotNull()).select(*cards.columns)
    remaining_cards = union_by_name(
        [cards.join(changed_cards, "record_id", "anti"), updated_cards]
    )
    unaffected_entities = store.read("entities").join(
        affected_entities, "entity_id", "anti"
    )
    resolved_entities = members.select("entity_id", "entity_size").distinct()

    store.replace("cards", _with_new_ids(remaining_cards, members, run))
    store.replace("entities", union_by_name([unaffected_entities, resolved_entities]))
    store.append("events", events.select(F.lit(run).alias("run"), "*"))
    store.publish()


def _with_new_ids(cards: DataFrame, members: DataFrame, run: int) -> DataFrame:
    reassigned = members.filter("former_id != entity_id").selectExpr(
        "record_id", "entity_id AS new_id"
    )
    updated_history = F.array_append(
        "former_ids", F.struct(F.lit(run).alias("run"), "entity_id")
    )
    id_columns = {
        "entity_id": F.coalesce("new_id", "entity_id"),
        "former_ids": F.when(F.col("new_id").isNull(), F.col("former_ids")).otherwise(
            updated_history
        ),
    }
    return (
        cards.join(reassigned, "record_id", "left")
        .withColumns(id_columns)
        .drop("new_id")
    )


def entity_id_before(run: int) -> Column:
    """Return the entity id that a stored card had before ``run``."""
    superseded_ids = F.filter("former_ids", lambda entry: entry["run"] >= run)
    return F.coalesce(F.get(superseded_ids, 0)["entity_id"], "entity_id")


def split_contact_entities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2024-06-01",
) -> DataFrame:
    """Apply card deletes and updates to stored entities, which may split or merge as a result.

    The first run applies the changes before ``cutoff``, and the second applies the rest. Returns
    each remaining card with its initial, interim and final entity id. Versions superseded by this
    call are purged immediately so that they do not retain deleted contact details.
    """
    store = TableSet(
        spark, output_dir or create_scratch_folder(spark, "entities"), n_versions=1
    )
    if "cards" not in store:
        store_entities(store, read_table(spark, data_dir, "contact_cards"))
    changes = read_table(spark, data_dir, "card_changes")
    is_before_cutoff = F.col("changed_at") < instant(cutoff)
    apply_card_changes(store, changes.filter(is_before_cutoff), run=1)
    apply_card_changes(store, changes.filter(~is_before_cutoff), run=2)
    return (
        store.read("cards")
        .join(store.read("entities"), "entity_id")
        .select(
            "record_id",
            entity_id_before(1).alias("initial_entity_id"),
            entity_id_before(2).alias("interim_entity_id"),
            "entity_id",
            "entity_size",
        )
    )
