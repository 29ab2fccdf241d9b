"""Test entity resolution after contact card updates and deletes. All cards are synthetic."""

import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from gleanmill.operators import revise_entities
from gleanmill.plans.contacts.corrections import (
    apply_card_changes,
    split_contact_entities,
)
from gleanmill.sources import TableSet, read_table
from tests.plans.rows import with_sequential_ids
from tests.support import (
    assert_same_rows,
    parse_time,
    collect_rows,
    make_source_df,
    write_tables,
)


def reference_card_groups(cards):
    """Return the connected components of cards that share a normalized email or phone number."""
    group_by_id, ids_by_key = {card_id: {card_id} for card_id in cards}, defaultdict(
        list
    )
    for record_id, card in cards.items():
        if "@" in (card.email or ""):
            ids_by_key[card.email.strip(" ").lower()].append(record_id)
        if len(digits := re.sub("[^0-9]", "", card.phone or "")) >= 7:
            ids_by_key[digits].append(record_id)
    for linked_ids in ids_by_key.values():
        merged = set().union(*(group_by_id[card_id] for card_id in linked_ids))
        group_by_id |= dict.fromkeys(merged, merged)
    return {frozenset(group) for group in group_by_id.values()}


def reference_history(spark, data_dir):
    """Compute entity ID history by resolving all remaining cards from scratch after each run."""
    cards = {
        row.record_id: row
        for row in read_table(spark, data_dir, "contact_cards").collect()
    }
    changes = (
        read_table(spark, data_dir, "card_changes")
        .sort("changed_at", "change_id")
        .collect()
    )
    snapshots = [
        {
            card_id: min(group)
            for group in reference_card_groups(cards)
            for card_id in group
        }
    ]
    for is_second_run in (False, True):
        for change in changes:
            if (
                change.changed_at >= parse_time("2024-06-01")
            ) == is_second_run and change.record_id in cards:
                cards[change.record_id] = change
                if change.op == "D":
                    del cards[change.record_id]
        anchor_ids = {
            snapshots[-1][card_id]: card_id for card_id in sorted(cards, reverse=True)
        }
        anchor_ids |= {
            entity_id: entity_id for entity_id in anchor_ids if entity_id in cards
        }
        snapshots.append({})
        for group in reference_card_groups(cards):
            inherited_ids = [
                entity_id
                for entity_id, anchor_id in anchor_ids.items()
                if anchor_id in group
            ]
            snapshots[-1] |= dict.fromkeys(group, min(inherited_ids or group))
    sizes = Counter(snapshots[-1].values())
    return [
        (
            card_id,
            *(snapshot[card_id] for snapshot in snapshots),
            sizes[snapshots[-1][card_id]],
        )
        for card_id in cards
    ]


def make_card(record_id, email=None, phone=None):
    return {
        "record_id": record_id,
        "email": email and f"{email}@x",
        "phone": phone and phone * 7,
    }


def make_card_change(day, op, *card_fields):
    return make_card(*card_fields) | {"changed_at": parse_time(f"2024-{day}"), "op": op}


@pytest.mark.parametrize("tables", ["sample_dir", "rough_dir"])
def test_incremental_resolution_matches_full_recompute(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        split_contact_entities(spark, data_dir), reference_history(spark, data_dir)
    )


@pytest.mark.usefixtures("as_if_large")
def test_entity_ids_are_stable_under_frequent_splits_and_merges(spark, tmp_path):
    rng = random.Random(0)

    def generate_card_fields(record_id):
        return record_id, *(
            rng.choice([None, *[str(rng.randrange(90))] * 2]) for _ in "ep"
        )

    days = ["05-30", "05-31", "06-01", "06-02"]
    changes = [
        make_card_change(
            rng.choice(days),
            rng.choice("UUdD"),
            *generate_card_fields(rng.randrange(210)),
        )
        for _ in range(220)
    ]
    cards = [make_card(*generate_card_fields(record_id)) for record_id in range(200)]
    data_dir = write_tables(
        spark,
        tmp_path,
        contact_cards=cards,
        card_changes=with_sequential_ids("change_id", changes) * 2,
    )
    assert_same_rows(
        split_contact_entities(spark, data_dir), reference_history(spark, data_dir)
    )


def test_runs_record_events_and_are_resumable_and_idempotent(
    spark, output, run_with_a_stop
):
    cards = [
        make_card(1, "a", "1"),
        make_card(2, None, "1"),
        make_card(3, "a"),
        make_card(4, "b"),
        make_card(5, "c"),
    ]
    changes = [
        make_card_change("05-01", "D", 1),
        make_card_change("05-02", "U", 1, "a", "1"),
        make_card_change("05-01", "D", 5),
    ]
    changes += [
        make_card_change("06-02", "U", 4, "a"),
        make_card_change("06-01", "U", 4, "z"),
        make_card_change("06-01", "U", 9),
    ]
    result = run_with_a_stop(
        split_contact_entities,
        3,
        contact_cards=cards,
        card_changes=with_sequential_ids("change_id", changes),
    )
    assert_same_rows(result, [(2, 1, 1, 1, 1), (3, 1, 3, 3, 2), (4, 4, 4, 3, 2)])

    store = TableSet(spark, output)
    stale_changes = [make_card_change("05-20", "U", 4, "y") | {"change_id": 99}]
    apply_card_changes(
        store, make_source_df(spark, "card_changes", stale_changes), run=3
    )
    assert len(list(Path(output).glob("*/_PUBLISHED"))) == 3
    assert not Path(output, "v000001/cards").exists()
    assert_same_rows(
        store.read("events"),
        [(1, "split", 1, 1, 1), (1, "split", 1, 3, 1), (1, "ended", 5, None, 0)]
        + [(2, "merge", 3, 3, 1), (2, "merge", 4, 3, 1), (2, "ended", 4, 3, 1)],
    )
    assert_same_rows(
        store.read("cards").select("record_id", "keys"),
        [(2, [None, "1111111"]), (3, ["a@x", None]), (4, ["a@x", None])],
    )


def test_only_affected_entities_are_recomputed(spark):
    rows = [(key, [f"k{key // 2}"], key - key % 2) for key in range(100)]
    records_df = spark.createDataFrame(
        rows, "id long, keys array<string>, entity_id long"
    )
    changes_df = spark.createDataFrame(
        [(0, None), (3, ["k9"])], "id long, keys array<string>"
    )
    revision = revise_entities(records_df, changes_df, "id", n_keys=1)
    assert sorted(collect_rows(revision.touched)) == [(0,), (2,), (18,)]
    assert_same_rows(
        revision.members,
        [(1, 0, 0, 1), (2, 2, 2, 1), (3, 2, 18, 3), (18, 18, 18, 3), (19, 18, 18, 3)],
    )
