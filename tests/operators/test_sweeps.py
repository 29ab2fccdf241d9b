import itertools
import random
from collections import Counter
from datetime import timedelta

import pytest

from gleanmill.operators import allocate_in_order, concurrency
from tests.support import assert_same_rows, parse_time


@pytest.mark.usefixtures("as_if_large")
def test_allocation_matches_unit_by_unit_fifo(spark):
    rng = random.Random(0)
    demands, supplies = (
        [
            (rng.choice([None, 0, 0, n % 7, unmatched_key]), n, rng.randint(-1, 4))
            for n in range(200)
        ]
        for unmatched_key in (8, 9)
    )

    def expand_units(rows, key):
        return [
            row_id
            for row_key, row_id, amount in rows
            if row_key == key
            for _ in range(amount)
        ]

    expected = Counter(
        (key, *pair)
        for key in [None, *range(10)]
        for pair in itertools.zip_longest(
            expand_units(demands, key), expand_units(supplies, key)
        )
    )
    input_dfs = [
        spark.createDataFrame(rows, f"key int, {name} int, units int")
        for name, rows in [("demand", demands), ("supply", supplies)]
    ]
    assert_same_rows(
        allocate_in_order(*input_dfs, ["key"], (["demand"], ["supply"]), "units"),
        [(*pair, amount) for pair, amount in expected.items()],
    )


@pytest.mark.usefixtures("as_if_large", "new_york_session")
def test_concurrency_matches_per_minute_counts(spark):
    def to_timestamp(minute):
        return parse_time("00:00") + timedelta(minutes=minute)

    rng = random.Random(0)
    starts = [10 * rng.randrange(30) for _ in range(150)]
    intervals = [(start, start + 10 * rng.randint(-1, 9)) for start in starts] + [
        (600, 780)
    ]
    expected = []
    for hour in range(0, 900, 60):
        counts = [
            sum(a <= minute < b for a, b in intervals)
            for minute in range(hour, hour + 60)
        ]
        if peak := max(counts):
            expected.append(
                (
                    to_timestamp(hour),
                    peak,
                    to_timestamp(hour + counts.index(peak)),
                    sum(counts) / 60,
                )
            )
    rows = [(to_timestamp(start), to_timestamp(end)) for start, end in intervals] + [
        (to_timestamp(0), None)
    ]
    intervals_df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert_same_rows(concurrency(intervals_df, "a", "b", timedelta(hours=1)), expected)
