import itertools
import random
from datetime import timedelta
from fractions import Fraction

import pytest

from gleanmill.operators import frequent_paths, place_in_sessions
from tests.support import assert_same_rows, parse_time


def brute_force_frequent_sequences(sequences, min_support):
    """Yield frequent subsequences by checking every candidate in every sequence, shortest first."""

    def count_support(path):
        return sum(
            all(item in remaining for item in path)
            for remaining in map(iter, sequences)
        )

    items = {item for sequence in sequences for item in sequence} - {None}
    for length in itertools.count(1):
        counts = {
            path: count_support(path)
            for path in itertools.product(items, repeat=length)
        }
        if max(counts.values()) < min_support:
            return
        for path, n in counts.items():
            if n >= min_support:
                confidence = n / count_support(path[:-1]) if length > 1 else None
                yield list(path), length, n, n / len(sequences), confidence


def make_sequences_df(spark, sequences):
    rows = [
        (key, *step) for key, items in enumerate(sequences) for step in enumerate(items)
    ]
    return spark.createDataFrame(rows, "key int, step int, kind string")


@pytest.mark.parametrize("chunk_size", [2, 63])
def test_frequent_paths_match_brute_force(spark, chunk_size):
    rng = random.Random(0)
    kinds = ["a", "A", "", None, "rare"]
    weights = [9, 6, 4, 3, 0.1]
    sequences = [rng.choices(kinds, weights, k=rng.randint(1, 8)) for _ in range(150)]
    df = make_sequences_df(spark, sequences)
    actual = frequent_paths(df, ["key"], "step", "kind", 3, Fraction(1, 10), chunk_size)
    assert_same_rows(actual, list(brute_force_frequent_sequences(sequences, 15)))


@pytest.mark.usefixtures("as_if_large")
def test_long_sequence_is_not_truncated(spark):
    sequences = [
        ["a", *["filler"] * 30_000, "b", *[None] * 9000, "a"],
        list("aba"),
        list("bb"),
    ]
    actual = frequent_paths(
        make_sequences_df(spark, sequences), ["key"], "step", "kind", 2
    )
    assert_same_rows(actual, list(brute_force_frequent_sequences(sequences, 2)))


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_sessions_are_numbered_across_slices(spark):
    minutes = [0, 0, 30, 61, *range(100, 400)]
    rows = [
        (1, parse_time("01:00") + timedelta(minutes=m), -i)
        for i, m in enumerate(minutes)
    ]
    events = spark.createDataFrame(
        [*rows, (1, None, 1)], "key int, ts timestamp_ntz, id int"
    )
    sessionized = place_in_sessions(events, ["key"], "ts", "id", timedelta(minutes=30))
    assert_same_rows(
        sessionized.select("id", "session", "place"),
        [
            (-1, 1, 0),
            (0, 1, 1),
            (-2, 1, 2),
            (-3, 4, 0),
            *[(-4 - i, 5, i) for i in range(300)],
        ],
    )
