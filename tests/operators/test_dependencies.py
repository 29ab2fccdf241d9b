import hashlib
import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from gleanmill.operators import dependencies, find_dependencies
from tests.support import assert_same_rows


def brute_force_dependencies(names, rows, tolerance):
    def count_violations(determinant, dependent):
        groups = defaultdict(Counter)
        for row_index, row in enumerate(rows):
            value = row_index if dependent is None else row[dependent]
            groups[tuple(row[i] for i in determinant)][value] += 1
        return len(rows) - sum(max(group.values()) for group in groups.values())

    col_indices, results = range(len(names)), []
    for size in range(len(names) + 1 if rows else 0):
        for determinant in itertools.combinations(col_indices, size):
            for dependent in [None, *(i for i in col_indices if i not in determinant)]:
                known_lhs = (
                    set(lhs) for lhs, rhs, _ in results if rhs in (None, dependent)
                )
                if any(lhs <= set(determinant) for lhs in known_lhs):
                    continue
                if (n := count_violations(determinant, dependent)) <= tolerance * len(
                    rows
                ):
                    results.append((determinant, dependent, n))
    for determinant, dependent, n in results:
        name_and_kind = (
            (None, "key") if dependent is None else (names[dependent], "dependency")
        )
        yield sorted(names[i] for i in determinant), *name_and_kind, len(rows), n


@pytest.mark.parametrize("tolerance", [Fraction(0), Fraction(1, 20), Fraction(3, 10)])
def test_find_dependencies_matches_brute_force(spark, monkeypatch, tolerance):
    rng = random.Random(1)
    long_text = "x" * 40
    rows = []
    for _ in range(120):
        a, b, c, d = (rng.randrange(n) for n in (4, 5, 6, 30))
        noisy_dependent = rng.choices([(a + b + c) % 3, 7], [30, 1])[0]
        text = [None, "", long_text, f"{long_text} ", long_text.upper()][b]
        rows.append(
            (a or None, b, c, d * 6 + c, noisy_dependent, text, 1, len(rows) // 2)
        )
    names = ["a", "b", "c", "odd.name", "nearly", "Text", "constant", "size"]
    levels, original_tally = [], dependencies._tally

    def tally_spy(df, candidates):
        levels.extend({column_mask.bit_count() for column_mask in candidates})
        return original_tally(df, candidates)

    monkeypatch.setattr(dependencies, "_tally", tally_spy)
    actual = find_dependencies(spark.createDataFrame(rows, names), tolerance)
    assert_same_rows(actual, list(brute_force_dependencies(names, rows, tolerance)))
    assert levels == list(range(1, len(levels) + 1))


@pytest.mark.parametrize(
    "rows, findings",
    [
        ([], []),
        ([(1, 2)], [([], None, "key", 1, 0)]),
        ([(0, 0), (0, 1), (1, 0), (1, 1)], [(["a", "b"], None, "key", 4, 0)]),
        (
            [(None, 1)] * 2,
            [([], "a", "dependency", 2, 0), ([], "b", "dependency", 2, 0)],
        ),
    ],
)
def test_empty_and_minimal_tables(spark, rows, findings):
    assert_same_rows(
        find_dependencies(spark.createDataFrame(rows, "a int, b int")), findings
    )


def test_large_table_is_counted_in_batches_with_bounded_shuffle_size(
    spark, monkeypatch
):
    rng = random.Random(2)
    names = ["a", "b", "nearly", "mostly"]
    rows = []
    for i in range(200):
        a, b = rng.randrange(5), rng.randrange(6)
        noisy_dependent = 9 if i % 40 == 0 else (a + b) % 3
        rows.append((a or None, str(b), noisy_dependent, i if i % 25 == 0 else -1))
    loads = []
    original_count_groups = dependencies._count_groups

    def count_groups_spy(df, candidates, slice_index, n_slices):
        column_masks = itertools.chain(candidates, *candidates.values())
        loads.append(
            (sum(mask.bit_count() for mask in column_masks) / n_slices, n_slices)
        )
        return original_count_groups(df, candidates, slice_index, n_slices)

    monkeypatch.setattr(dependencies, "_LEAST_VALUES_PER_TURN", 1)
    monkeypatch.setattr(dependencies, "_SHARE_PER_TURN", 0.45)
    monkeypatch.setattr(dependencies, "_count_groups", count_groups_spy)
    actual = find_dependencies(
        spark.createDataFrame(rows, names).coalesce(2), Fraction(1, 20)
    )
    assert_same_rows(
        actual, list(brute_force_dependencies(names, rows, Fraction(1, 20)))
    )
    assert loads and all(
        load <= 0.45 * len(names) and n_slices > 1 for load, n_slices in loads
    )


def test_candidates_are_pruned_by_cardinality(spark, monkeypatch):
    names = ["id", "a", "b"]
    rows = [(i, i % 3, i % 5) for i in range(60)]
    counted_masks = []
    original_tally = dependencies._tally

    def tally_spy(df, candidates):
        counted_masks.extend(candidates)
        return original_tally(df, candidates)

    monkeypatch.setattr(dependencies, "_tally", tally_spy)
    actual = find_dependencies(spark.createDataFrame(rows, names))
    assert_same_rows(actual, list(brute_force_dependencies(names, rows, 0)))
    assert sorted(counted_masks) == [0b001, 0b010, 0b100, 0b110]


def test_long_values_do_not_collide_with_each_other_or_their_digests(spark):
    blob = b"x" * 500
    values = [
        blob,
        blob + b" ",
        hashlib.sha256(blob).digest(),
        blob[:127],
        blob[:128],
        None,
    ]
    actual = find_dependencies(spark.createDataFrame(zip(values), "a binary"))
    assert_same_rows(actual, [(["a"], None, "key", 6, 0)])
