"""Incremental entity resolution for contact cards, with stable entity ids.

Four tables are published together. ``cards`` and ``keys`` are append-only and record the entity id
at load time. ``retired`` maps each id retired by a merge to its direct successor (``replaced_by``)
and its current id. ``sizes`` is also append-only and holds the size delta per entity for each run.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.operators.entities import resolve_new_records
from gleanmill.operators.union import union_by_name
from gleanmill.plans.contacts.linking import contact_keys
from gleanmill.scratch import materialize, create_scratch_folder, temporary_steps
from gleanmill.sources import TableSet, read_table

_SCHEMAS = {
    "cards": "record_id bigint, load_run int, first_entity_id bigint",
    "keys": "kind int, key string, first_entity_id bigint",
    "sizes": "entity_id bigint, issued_run int, growth bigint",
    "retired": "retired_id bigint, retired_run int, replaced_by bigint, current_id bigint",
}


def _read(store: TableSet, name: str) -> DataFrame:
    return store.read(name, _SCHEMAS[name])


def _read_with_entity_id(store: TableSet, name: str) -> DataFrame:
    """Read the ``cards`` or ``keys`` table with each row's current entity id."""
    id_mapping = _read(store, "retired").selectExpr(
        "retired_id AS first_entity_id", "current_id"
    )
    return (
        _read(store, name)
        .join(id_mapping, "first_entity_id", "left")
        .withColumn("entity_id", F.coalesce("current_id", "first_entity_id"))
    )


def _read_active_entities(store: TableSet) -> DataFrame:
    """Return the active entity ids with the run that issued them and their card counts."""
    aggregates = F.min("issued_run").alias("issued_run"), F.sum("growth").alias(
        "entity_size"
    )
    return (
        _read(store, "sizes")
        .groupBy("entity_id")
        .agg(*aggregates)
        .filter("entity_size > 0")
    )


def load_cards(store: TableSet, cards: DataFrame, run: int) -> None:
    """Load the cards that are not stored yet, resolving only the affected entities."""
    with temporary_steps():
        incoming_cards = materialize(cards.select("record_id", "email", "phone"))
        existing_cards = _read(store, "cards").join(incoming_cards, "record_id", "semi")
        new_cards = materialize(
            incoming_cards.join(existing_cards, "record_id", "anti")
        )
        if not new_cards.isEmpty():
            _add_cards(store, new_cards, run)
            store.publish()


def _add_cards(store: TableSet, cards: DataFrame, run: int) -> None:
    entities = _read_active_entities(store)
    known_keys = _read_with_entity_id(store, "keys")
    nodes, keys = resolve_new_records(
        cards, "record_id", contact_keys(), known_keys, entities, run
    )
    node = F.col("node")
    entity_id = F.col("entity_id")
    changed_nodes = nodes.filter(F.col("is_new") | (node != entity_id))
    merged = changed_nodes.filter(~F.col("is_new")).select(node, entity_id, "size")

    def rename_columns(name: str, df: DataFrame) -> DataFrame:
        return df.toDF(*_read(store, name).columns)

    newly_retired = rename_columns(
        "retired", merged.select(node, F.lit(run), entity_id, entity_id)
    )
    remapped_retired = (
        _read(store, "retired")
        .join(merged, F.col("current_id") == node, "left")
        .withColumn("current_id", F.coalesce(entity_id, "current_id"))
        .drop(*merged.columns)
    )
    increments = changed_nodes.groupBy(entity_id, "issued_run").agg(
        F.sum("size").alias("growth")
    )
    decrements = merged.selectExpr("node AS entity_id", "-size AS growth")

    store.append(
        "cards",
        rename_columns(
            "cards", nodes.filter("is_new").select(node, F.lit(run), entity_id)
        ),
    )
    store.append("keys", rename_columns("keys", keys))
    store.replace("retired", union_by_name([remapped_retired, newly_retired]))
    store.append("sizes", union_by_name([increments, decrements]))


def read_entities(store: TableSet) -> DataFrame:
    """Return each card with its ``load_run``, original and current entity ids, and entity size."""
    return (
        _read_with_entity_id(store, "cards")
        .join(_read_active_entities(store), "entity_id")
        .select("record_id", "load_run", "first_entity_id", "entity_id", "entity_size")
    )


def refresh_contact_entities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: str = "2024-05-01",
    days: int = 2,
) -> DataFrame:
    """Load cards into the entity store incrementally and return every card with its entity.

    The first run loads undated cards and those before ``first_day``. Each of the next ``days`` days
    gets its own run, and a final run loads all later cards.
    """
    store = TableSet(
        spark, output_dir or create_scratch_folder(spark, "entities"), n_versions=2
    )
    cards = read_table(spark, data_dir, "contact_cards")
    day = F.col("captured_on")
    start = date.fromisoformat(first_day)
    batch_filters = [
        day.isNull() | (day < start),
        *[day == start + timedelta(offset) for offset in range(days)],
        day >= start + timedelta(days),
    ]
    for run, batch_filter in enumerate(batch_filters, 1):
        load_cards(store, cards.filter(batch_filter), run)
    return read_entities(store)
