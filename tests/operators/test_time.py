from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from gleanmill.operators import engagement, timeseries
from tests.support import assert_same_rows, parse_time, collect_rows

pytestmark = pytest.mark.usefixtures("new_york_session")

HOUR = timedelta(hours=1)
HALF_HOUR = timedelta(minutes=30)


def series(spark, *points):
    rows = [
        (i, key, time and parse_time(time), value)
        for i, (key, time, value) in enumerate(points)
    ]
    return spark.createDataFrame(
        rows, "id int, key string, time timestamp_ntz, value double"
    )


def make_timestamps_df(spark, *times):
    return series(spark, *[(None, time, None) for time in times])


def test_explode_range_is_complete_across_blocks(spark):
    df = spark.createDataFrame(
        [(-3, 9000), (5, 5), (2, 1), (None, 1)], "low long, high long"
    )
    exploded_df = timeseries.explode_range(df, "n", F.col("low"), F.col("high"))
    assert sorted(n for (n,) in collect_rows(exploded_df, "n")) == sorted(
        [*range(-3, 9001), 5]
    )


def test_trend_fills_gaps(spark):
    df = series(
        spark,
        (None, "01:10", 4.0),
        (None, "03:00", 2.0),
        (None, "04:59", 3.0),
        (None, None, 9.0),
    )
    assert_same_rows(
        timeseries.trend(df, ["key"], "time", HOUR, "value", periods=2).drop("key"),
        [
            (parse_time("01:00"), 4.0, 4.0, 4.0, None),
            (parse_time("02:00"), 0.0, 4.0, 2.0, -1.0),
            (parse_time("03:00"), 2.0, 6.0, 1.0, None),
            (parse_time("04:00"), 3.0, 9.0, 2.5, 0.5),
        ],
    )


@pytest.mark.parametrize(
    ("unit", "first", "last", "count"),
    [
        (timedelta(weeks=1), "1969-12-29", "1970-03-30", 14),
        ("month", "1969-12-01", "1970-04-01", 5),
        ("quarter", "1969-10-01", "1970-04-01", 3),
        ("year", "1969-01-01", "1970-01-01", 2),
    ],
)
def test_trend_aligns_to_calendar_periods(spark, unit, first, last, count):
    df = series(spark, ("a", "1969-12-31 23:00", 1.0), ("a", "1970-04-01", 1.0))
    starts = collect_rows(
        timeseries.trend(df, ["key"], "time", unit, "value", 1), "period_start"
    )
    assert (min(starts), max(starts), len(starts)) == (
        (parse_time(first),),
        (parse_time(last),),
        count,
    )


def test_windows_include_start_and_exclude_end(spark):
    df = make_timestamps_df(spark, "02:00", "02:59:59.999999", "03:00", None)
    windows_df = timeseries.window_metrics(
        df, [], "time", 2 * HOUR, {"n": F.count("*")}, slide=HOUR
    )
    expected = [("01:00", "03:00", 2), ("02:00", "04:00", 3), ("03:00", "05:00", 1)]
    assert_same_rows(
        windows_df,
        [(parse_time(start), parse_time(end), n) for start, end, n in expected],
    )


def test_gap_equal_to_timeout_does_not_split_session(spark):
    df = make_timestamps_df(
        spark,
        "01:30",
        "02:00",
        "02:00",
        "02:30",
        "03:00:00.000001",
        "03:00:00.000001",
        None,
    )
    assert_same_rows(
        timeseries.sessionize(df, ["key"], "time", HALF_HOUR),
        [
            (None, parse_time("01:30"), parse_time("02:30"), 4),
            (None, parse_time("03:00:00.000001"), parse_time("03:00:00.000001"), 2),
        ],
    )
    assert_same_rows(
        timeseries.find_gaps(df, ["key"], "time", HALF_HOUR),
        [(None, parse_time("02:30"), parse_time("03:00:00.000001"), 2)],
    )


def test_resample_interpolates_but_never_extrapolates(spark):
    df = series(
        spark,
        ("a", "00:30", 0.0),
        ("a", "03:00", 99.0),
        ("a", "03:00", 10.0),
        ("a", "03:00", float("nan")),
        ("a", "04:00", 7.0),
        ("between", "01:00:00.000001", 1.0),
        ("between", "01:59:59.999999", 1.0),
        ("single", "05:00", 2.0),
    )
    assert_same_rows(
        timeseries.resample(df, ["key"], "time", "value", HOUR, "id"),
        [
            ("a", parse_time("01:00"), 2.0, False),
            ("a", parse_time("02:00"), 6.0, False),
            ("a", parse_time("03:00"), 10.0, True),
            ("a", parse_time("04:00"), 7.0, True),
            ("single", parse_time("05:00"), 2.0, True),
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_funnel_requires_strict_step_order(spark):
    journeys = {
        1: "vcp",
        2: "pcv",
        3: "cvpc",
        4: "cp",
        5: "c" * 50 + "v" + "p" * 50 + "cxp",
        None: "vcp",
    }
    rows = [
        (0, user_id, time, event)
        for user_id, events in journeys.items()
        for time, event in enumerate(events)
    ]
    rows += [(0, 6, 1, "v"), (0, 6, 1, "c"), (1, 1, 9, "c")]
    df = spark.createDataFrame(rows, "day int, who int, time int, kind string")
    steps = {"viewed": "v", "clicked": "c", "paid": "p"}
    assert collect_rows(
        engagement.funnel(df, ["day"], "who", "time", "kind", steps)
    ) == [(0, 5, 3, 2)]


def test_retention_includes_inactive_weeks(spark):
    visits = [
        ("a", "2024-03-10"),
        ("a", "2024-03-18"),
        ("b", "2024-03-04"),
        ("c", "2024-03-11"),
    ]
    df = series(
        spark, *[(key, day, None) for key, day in visits], (None, "2024-05-01", None)
    )
    first_cohort = date(2024, 3, 4)
    second_cohort = date(2024, 3, 11)
    assert_same_rows(
        engagement.weekly_retention(df, "key", "time"),
        [
            (first_cohort, 0, 2, 2, 1.0),
            (first_cohort, 1, 2, 0, 0.0),
            (first_cohort, 2, 2, 1, 0.5),
            (second_cohort, 0, 1, 1, 1.0),
            (second_cohort, 1, 1, 0, 0.0),
        ],
    )


def test_rolling_distinct_counts_each_user_once(spark):
    visits = [("a", 1), ("a", 1), ("a", 2), ("b", 2), ("b", 6)]
    df = series(spark, *[(key, f"2024-03-0{day}", None) for key, day in visits])
    counts = [(1, 1), (2, 2), (0, 2), (0, 2), (0, 0), (1, 1)]
    assert_same_rows(
        engagement.rolling_distinct(df, "key", "time", {"one": 1, "three": 3}),
        [(date(2024, 3, day), *pair) for day, pair in enumerate(counts, 1)],
    )
