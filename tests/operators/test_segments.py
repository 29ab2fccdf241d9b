import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from gleanmill.operators import segments, steady_segments
from tests.support import parse_time


def brute_force_min_cost(values, penalty):
    """Return the minimum segmentation cost by trying every last changepoint of every prefix."""
    min_costs = np.full(len(values) + 1, -penalty)
    for end in range(1, len(values) + 1):
        deviations = values[:end][::-1] - values[end - 1]
        sse = np.cumsum(deviations**2) - np.cumsum(deviations) ** 2 / np.arange(
            1, end + 1
        )
        min_costs[end] = (min_costs[:end] + sse[::-1]).min() + penalty
    return min_costs[-1]


def assert_near_optimal(result, series, tolerance):
    """Assert that each segmentation is valid and near-optimal, and return the segments by key.

    ``series`` maps each key to its timestamps and values, in time order.
    """
    segments_by_key = defaultdict(list)
    for row in result.sort("segment_no").collect():
        segments_by_key[row[0]].append(row)
    assert segments_by_key.keys() == series.keys()
    for key, (times, values) in series.items():
        noise = max(np.median(np.abs(np.diff(values))), 1) if len(values) > 1 else 1
        penalty = 10 * noise**2 * math.log(len(values))
        start = 0
        cost = 0
        prev_mean = None
        for segment_no, row in enumerate(segments_by_key[key], 1):
            end = start + row.n_readings
            assert row[1:4] == (segment_no, times[start], times[end - 1])
            assert (row.level, row.penalty) == pytest.approx(
                (values[start:end].mean(), penalty)
            )
            assert row.shift == (
                None if prev_mean is None else pytest.approx(row.level - prev_mean)
            )
            cost += ((values[start:end] - row.level) ** 2).sum() + penalty * (
                segment_no > 1
            )
            start, prev_mean = end, row.level
        assert start == len(values)
        assert (
            cost <= (1 + tolerance) * brute_force_min_cost(values, penalty) + 1e-6
        ), key
    return segments_by_key


def segment_and_verify(spark, values_by_key, tolerance, **options):
    series = {
        key: (
            [
                parse_time("01:00") + timedelta(minutes=i // 2)
                for i in range(len(values))
            ],
            values,
        )
        for key, values in values_by_key.items()
    }
    rows = [
        (key, time, float(value), row_id)
        for key, (times, values) in series.items()
        for row_id, (time, value) in enumerate(zip(times, values))
    ]
    rows += [
        ("unusable", parse_time("01:00"), value, 0)
        for value in (None, math.nan, -math.inf)
    ]
    rows.append(("unusable", None, 1.0, 0))
    df = spark.createDataFrame(
        rows[::-1], "key string, ts timestamp_ntz, y double, id int"
    )
    result = steady_segments(df, ["key"], "ts", "y", "id", **options)
    return assert_near_optimal(result, series, tolerance)


def make_edge_case_series():
    rng = np.random.default_rng(0)
    steps = np.repeat(rng.normal(50, 6, 12), rng.integers(1, 400, 12))
    return {
        "steps": steps + rng.normal(0, 2, len(steps)),
        "spikes": rng.normal(0, 3, 900) + 1e12 * (rng.random(900) < 0.01),
        "far from zero": 1e9 + np.repeat([0, 9], 200) + rng.normal(0, 1, 400),
        "too faint for any one block": np.repeat([0, 0.5], [1530, 1470]),
        "ramp": np.linspace(0, 5, 2500),
        "constant": np.full(1000, 0.1),
        None: np.array([7.0]),
    }


def test_single_block_segmentation_is_optimal(spark):
    segment_and_verify(
        spark, make_edge_case_series(), tolerance=1e-9, block_rows=10_000
    )


@pytest.mark.usefixtures("as_if_large")
def test_distributed_segmentation_is_within_tolerance(spark):
    actual = segment_and_verify(
        spark, make_edge_case_series(), tolerance=0.01, block_rows=100
    )
    assert [(row.n_readings, row.level) for row in actual["constant"]] == [(1000, 0.1)]
    assert [row.n_readings for row in actual["too faint for any one block"]] == [
        1530,
        1470,
    ]


def test_task_input_is_bounded_by_block_size_for_noisy_series(spark, monkeypatch):
    n_oversized = spark.sparkContext.accumulator(0)
    original_join_pieces = segments._join_pieces

    def join_pieces_spy(pieces, penalty):
        n_oversized.add(len(pieces) > 2048)
        return original_join_pieces(pieces, penalty)

    monkeypatch.setattr(segments, "_join_pieces", join_pieces_spy)
    rng = np.random.default_rng(0)
    values = np.repeat(rng.normal(0, 100, 3000), 10) + rng.normal(0, 2, 30_000)
    assert (
        len(segment_and_verify(spark, {"restless": values}, tolerance=0.01)["restless"])
        > 2048
    )
    assert n_oversized.value == 0
