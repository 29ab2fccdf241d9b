import itertools
import logging
import random

import pytest

from gleanmill.operators import assign_greedily
from tests.support import assert_same_rows


def sequential_greedy(candidates):
    """Greedily match (left ID, right ID, weight) candidates in descending weight order."""
    matched_left, matched_right = set(), set()
    for left, right, weight in sorted(candidates, key=lambda pair: (-pair[2], pair)):
        if left not in matched_left and right not in matched_right:
            matched_left.add(left)
            matched_right.add(right)
            yield left, right, weight


def assert_greedy(spark, buckets, **options):
    members = [
        (bucket, weight, is_left, member)
        for bucket, (*sides, weight) in enumerate(buckets)
        for is_left, side in zip((True, False), sides)
        for member in side
    ]
    members_df = spark.createDataFrame(
        members, "bucket int, weight int, is_left boolean, id long"
    )
    pairs = [
        pair
        for *sides, weight in buckets
        for pair in itertools.product(*sides, [weight])
    ]
    assert_same_rows(
        assign_greedily(members_df, **options), list(sequential_greedy(pairs))
    )


@pytest.mark.parametrize("task_rows", [25, 10_000])
def test_assignment_matches_sequential_greedy(spark, task_rows):
    rng = random.Random(task_rows)

    def sample_nearby_ids(offset):
        return rng.sample(range(offset, offset + 8), rng.randint(1, 4))

    offsets = [rng.randrange(-300, 300) for _ in range(300)]
    buckets = [
        (sample_nearby_ids(offset), sample_nearby_ids(offset), rng.randint(2, 3))
        for offset in offsets
    ]
    assert_greedy(spark, [*buckets, ([1000], [], 4)], task_rows=task_rows)


@pytest.mark.usefixtures("as_if_large")
def test_large_bucket_of_tied_records_is_matched_in_one_iteration(spark, caplog):
    tied_ids = range(0, 600, 2), range(250)
    with caplog.at_level(logging.INFO, "gleanmill.operators.assignment"):
        assert_greedy(spark, [(*tied_ids, 3), (*tied_ids, 2)], task_rows=10)
    assert len(caplog.records) == 1


def test_chain_of_dependent_pairs_is_matched_in_two_iterations(spark, caplog):
    with caplog.at_level(logging.INFO, "gleanmill.operators.assignment"):
        assert_greedy(spark, [([i, i + 1], [i], 2) for i in range(500)])
    assert len(caplog.records) == 2


def test_empty_input_returns_no_pairs(spark):
    assert_greedy(spark, [])
