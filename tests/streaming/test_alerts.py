import math
import random
import statistics
from collections import defaultdict
from datetime import timedelta

import pytest

from gleanmill.session import temporary_settings
from gleanmill.streaming.alerts import watch_meters
from tests.plans.rows import with_sequential_ids
from tests.support import assert_same_rows, parse_time, collect_rows

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
START = parse_time("2024-03-05")


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def reference_alerts(readings):
    """Compute expected CUSUM and silence alerts by sorting and sessionizing all readings."""
    valid_readings = [
        (row["ts"], row["reading_id"], row["series"], row["y"])
        for row in readings
        if None not in (row["series"], row["ts"], row["y"]) and math.isfinite(row["y"])
    ]
    sessions_by_series, alerts = defaultdict(list), []
    for row in sorted(valid_readings):
        sessions = sessions_by_series[row[2]]
        if not sessions or row[0] - sessions[-1][-1][0] > DAY:
            sessions.append([])
        sessions[-1].append(row)
    for session in (
        session for sessions in sessions_by_series.values() for session in sessions
    ):
        baseline = [row[3] for row in session[:48]]
        cusums = {"high": 0.0, "low": 0.0}
        for ts, reading_id, series, y in session[48:]:
            z = (y - statistics.fmean(baseline)) / max(statistics.stdev(baseline), 1)
            cusums = {
                "high": max(0, cusums["high"] + z - 0.5),
                "low": max(0, cusums["low"] - z - 0.5),
            }
            if (score := max(cusums.values())) > 5.000001:
                alerts.append(
                    (reading_id, max(cusums, key=cusums.get), series, ts, score)
                )
                cusums = dict.fromkeys(cusums, 0.0)
        ts, reading_id, series, _ = session[-1]
        alerts.append((reading_id, "silent", series, ts + DAY, None))
    return [alert for alert in alerts if alert[3] < max(valid_readings)[0] - 3 * DAY]


def make_drifting_readings(rng):
    """Generate readings on the hour, so exact one-day gaps and three-day delays are common."""
    rows = []
    for series in ["a", "A", "", "b", None]:
        ts, level = START, 10.0
        for _ in range(rng.randrange(150, 400)):
            ts += HOUR * rng.choices([0, 1, 24, 25], [60, 200, 2, 1])[0]
            level += rng.choices([0, 4, -4], [50, 1, 1])[0]
            y = rng.choices(
                [rng.gauss(level, 1.5), None, math.nan, math.inf], [50, 1, 1, 1]
            )
            rows.append(
                {"series": series, "ts": rng.choices([ts, None], [50, 1])[0], "y": y[0]}
            )
    rng.shuffle(rows)
    return with_sequential_ids("reading_id", rows)


@pytest.mark.parametrize("n_files, files_per_run", [(1, 1), (9, 3)])
def test_alerts_are_independent_of_batching_and_restarts(
    landing, n_files, files_per_run
):
    rng = random.Random(1)
    readings = make_drifting_readings(rng)
    readings.sort(key=lambda row: (row["ts"] or START) + DAY * rng.randrange(4))
    offsets = [len(readings) * i // n_files for i in range(n_files + 1)]
    files = [readings[start:end] for start, end in zip(offsets, offsets[1:])]
    for file_index in range(0, n_files, files_per_run):
        landing.deliver("readings", *files[file_index : file_index + files_per_run])
        expected = reference_alerts(readings[: offsets[file_index + files_per_run]])
        assert_same_rows(landing.run(watch_meters), expected)
        landing.forget_last_commit()
    assert {alert[1] for alert in expected} == {"high", "low", "silent"}


def test_timeout_emits_silence_alert_and_evicts_meter_state(spark, landing):
    def process_reading(reading_id, series, ts):
        reading = {"reading_id": reading_id, "series": series, "ts": ts, "y": 1.0}
        landing.deliver("readings", [reading])
        return collect_rows(landing.run(watch_meters))

    def get_state_buffer_sizes():
        state = spark.read.load(f"{landing.output}/checkpoints/alerts", "statestore")
        return dict(
            collect_rows(
                state.selectExpr("key.series", "length(value.groupState.waiting)")
            )
        )

    assert (
        process_reading(1, "gone", START)
        == process_reading(2, "alive", START + 4 * DAY)
        == []
    )
    assert get_state_buffer_sizes() == {"gone": 0, "alive": 24}
    after_timeout = START + 4 * DAY + timedelta(milliseconds=1)
    assert process_reading(3, "alive", after_timeout) == [
        (1, "silent", "gone", START + DAY, None)
    ]
    assert get_state_buffer_sizes() == {"alive": 48}


def test_readings_with_extreme_timestamps_are_processed(landing):
    times = [parse_time("1900-01-01"), START, parse_time("9999-01-01")]
    readings = with_sequential_ids(
        "reading_id", [{"series": "a", "ts": ts, "y": 1.0} for ts in times]
    )
    landing.deliver("readings", readings[:1], readings[1:])
    assert_same_rows(landing.run(watch_meters), reference_alerts(readings))
