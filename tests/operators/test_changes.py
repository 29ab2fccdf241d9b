import itertools
import random

import pytest
from pyspark.sql import functions as F

from gleanmill.operators import changes
from gleanmill.scratch import materialize
from tests.support import assert_same_rows

SNAPSHOT = "id int, name string"
LOG = "seq long, id int, op string, name string"

BASE = [(1, "kept"), (2, "edited"), (3, "deleted"), (4, "revived")]
CHANGES = [
    (10, 2, "U", "first"),
    (20, 2, "U", None),
    (30, 3, "U", "stale"),
    (40, 3, "D", None),
    (50, 4, "D", None),
    (60, 4, "I", "back"),
    (70, 5, "d", "not a delete"),
    (80, 6, "D", None),
]
RESULT = [(1, "kept", None), (2, None, 20), (4, "back", 60), (5, "not a delete", 70)]


def test_applies_change_with_highest_sequence_number(spark):
    base_df = spark.createDataFrame(BASE, SNAPSHOT)
    changelog_df = spark.createDataFrame(CHANGES * 2, LOG)
    snapshot_df = changes.apply_changes(base_df, changelog_df, ["id"], "seq", "op")
    assert_same_rows(snapshot_df, RESULT)
    assert_same_rows(
        changes.apply_changes(snapshot_df, changelog_df, ["id"], "seq", "op"), RESULT
    )


def test_ignores_late_arriving_stale_changes(spark):
    state_df = spark.createDataFrame(BASE, SNAPSHOT)
    for batch in (CHANGES[1::2], CHANGES[::2]):
        changelog_df = spark.createDataFrame(batch, LOG)
        state_df = materialize(
            changes.merge_changes(state_df, changelog_df, ["id"], "seq", "op")
        )
    assert_same_rows(changes.get_active_rows(state_df), RESULT)


def test_applying_reconciled_diff_reproduces_new_snapshot(spark):
    old_df = spark.createDataFrame(
        [(1, None), (2, None), (3, "a"), (4, None), (None, "n")], SNAPSHOT
    )
    new_df = spark.createDataFrame(
        [(1, None), (2, ""), (3, "A"), (5, None), (None, "n")], SNAPSHOT
    )
    diff_df = changes.reconcile(old_df, new_df, ["id"])
    assert_same_rows(
        diff_df.select("id", "outcome", "changed_columns"),
        [
            (1, "unchanged", []),
            (2, "changed", ["name"]),
            (3, "changed", ["name"]),
            (4, "removed", []),
            (5, "added", []),
            (None, "unchanged", []),
        ],
    )
    op = F.when(F.col("outcome") == "removed", "D").otherwise("U")
    changelog_df = diff_df.filter(F.col("outcome") != "unchanged").withColumns(
        {"seq": F.lit(1), "op": op, "name": F.col("new_name")}
    )
    assert_same_rows(
        changes.apply_changes(old_df, changelog_df, ["id"], "seq", "op").drop(
            "last_seq"
        ),
        new_df,
    )


@pytest.mark.usefixtures("as_if_large")
def test_history_matches_sequential_scan_per_key(spark):
    rng = random.Random(4)
    rows = []
    for seq in range(700):
        time = rng.randrange(400)
        state = [None, "a", "b"][time // 60 % 3] if rng.random() < 0.95 else "blip"
        rows.append((rng.choice([0, 0, rng.randrange(30)]), time, seq, state))

    expected = []
    for key, observations in itertools.groupby(sorted(rows), lambda row: row[0]):
        state_by_time = {time: state for _, time, _, state in observations}
        runs = [
            (state, list(times))
            for state, times in itertools.groupby(state_by_time, state_by_time.get)
        ]
        for i, (state, times) in enumerate(runs):
            valid_to = runs[i + 1][1][0] if i + 1 < len(runs) else None
            prev_state = runs[i - 1][0] if i else None
            expected.append(
                (key, i + 1, state, times[0], valid_to, len(times), prev_state)
            )

    df = spark.createDataFrame(rows, "key int, time int, seq int, state string")
    assert_same_rows(
        changes.build_history(df, ["key"], "time", ["state"], "seq"), expected
    )
