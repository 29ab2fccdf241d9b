"""Time series operators for ``timestamp_ntz``: trends, windows, sessions, gaps and resampling.

Rows with a null time are dropped. Window functions that span a whole key run on data aggregated to
one row per period, so partition size depends on the time span rather than the event volume.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanmill.functions.columns import alias_columns, all_not_null
from gleanmill.functions.numbers import clamp, finite, ratio
from gleanmill.functions.times import (
    Period,
    format_duration,
    period_number,
    period_start,
    seconds_between,
)
from gleanmill.operators.dedup import deduplicate
from gleanmill.operators.joins import join_groups
from gleanmill.operators.ordered import OrderedGroups, lead
from gleanmill.scratch import materialize
from gleanmill.session import get_shuffle_partitions

_RANGE_BLOCK_SIZE = 4096
_MICROSECOND = timedelta(microseconds=1)


def explode_range(
    df: DataFrame, name: str, first: Column, last: Column, deal_out: bool = False
) -> DataFrame:
    """Repeat each row for every integer in ``[first, last]``, dropping rows with an empty range.

    Ranges are generated in blocks to avoid building very large arrays. If ``deal_out`` is set,
    the blocks are also repartitioned so that a long range does not cause a straggler task.
    """
    block, end = F.col("_block"), F.col("_last")
    blocks = (
        df.withColumns({"_first": first, "_last": last})
        .filter(F.col("_first") <= end)
        .withColumn(
            "_block", F.explode(F.sequence("_first", end, F.lit(_RANGE_BLOCK_SIZE)))
        )
    )
    if deal_out:
        blocks = blocks.repartition(get_shuffle_partitions(df.sparkSession))
    numbers = F.explode(F.sequence(block, F.least(block + _RANGE_BLOCK_SIZE - 1, end)))
    return blocks.withColumn(name, numbers).drop("_first", "_last", "_block")


def trend(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    unit: Period,
    value: str,
    periods: int,
) -> DataFrame:
    """Compute ``total_value`` per key and ``period_start``, zero-filling gaps in each key's span.

    Adds ``running_total``, the ``moving_mean`` of the last ``periods`` periods, and
    period-over-period ``growth``, which is null if the previous total is 0.
    """
    window = Window.partitionBy(*keys).orderBy("_period")
    period = F.col("_period")
    total = F.col("total_value")
    sparse = (
        df.filter(all_not_null(time))
        .groupBy(*keys, period_number(time, unit).alias("_period"))
        .agg(F.sum(value).alias("total_value"))
        .withColumn(
            "_empty_after", F.zeroifnull(F.lead(period).over(window) - period - 1)
        )
    )
    dense = explode_range(sparse, "_step", F.lit(0), F.col("_empty_after")).withColumns(
        {
            "_period": period + F.col("_step"),
            "total_value": F.zeroifnull(F.when(F.col("_step") == 0, total)),
        }
    )
    moving_window = window.rowsBetween(1 - periods, Window.currentRow)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_total = F.lag(total).over(window)
    return dense.select(
        *keys,
        period_start(period, unit).alias("period_start"),
        total,
        F.sum(total).over(running_window).alias("running_total"),
        ratio(F.sum(total).over(moving_window), F.count("*").over(moving_window)).alias(
            "moving_mean"
        ),
        ratio(total - prev_total, prev_total).alias("growth"),
    )


def window_metrics(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    size: timedelta,
    measures: Mapping[str, Column],
    slide: timedelta | None = None,
) -> DataFrame:
    """Aggregate tumbling or sliding windows from ``window_start`` to the exclusive ``window_end``.

    Supports batch DataFrames, and streaming DataFrames with a watermark on ``time``.
    """
    window = F.window(time, format_duration(size), format_duration(slide or size))
    bounds = {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    return (
        df.groupBy(*keys, window)
        .agg(*alias_columns(measures))
        .select(*keys, *alias_columns(bounds), *measures)
    )


def _aggregate_bursts(
    df: DataFrame, keys: Sequence[str], time: str, bucket_size: timedelta
) -> DataFrame:
    """Aggregate by key and time bucket, with the previous bucket's last timestamp in ``_before``.

    A gap longer than ``bucket_size`` cannot fit in one bucket, so all such gaps lie between rows.
    """
    return (
        df.filter(all_not_null(time))
        .groupBy(*keys, period_number(time, bucket_size).alias("_period"))
        .agg(
            F.min(time).alias("_first"),
            F.max(time).alias("_last"),
            F.count("*").alias("_n"),
        )
        .withColumn(
            "_before", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_first"))
        )
    )


def sessionize(
    df: DataFrame, keys: Sequence[str], time: str, gap: timedelta
) -> DataFrame:
    """Return one row per session with ``session_start``, ``session_end`` and ``n_events``.

    Inactivity strictly longer than ``gap`` starts a new session.
    """
    window = Window.partitionBy(*keys).orderBy("_first")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_new_session = F.col("_first") - F.col("_before") > F.lit(gap)
    return (
        _aggregate_bursts(df, keys, time, gap)
        .withColumn("_session", F.count_if(is_new_session).over(running_window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("_first").alias("session_start"),
            F.max("_last").alias("session_end"),
            F.sum("_n").alias("n_events"),
        )
        .drop("_session")
    )


def find_gaps(
    df: DataFrame, keys: Sequence[str], time: str, longer_than: timedelta
) -> DataFrame:
    """Find long gaps per key: ``gap_start``, ``gap_end`` and ``n_at_end`` (rows at ``gap_end``).

    Those rows are counted in a second scan to avoid shuffling every distinct timestamp.
    """
    gaps = materialize(
        _aggregate_bursts(df, keys, time, longer_than)
        .filter(F.col("_first") - F.col("_before") > F.lit(longer_than))
        .select(
            *keys, F.col("_before").alias("gap_start"), F.col("_first").alias("gap_end")
        )
    )
    timestamps = df.filter(all_not_null(time)).select(
        *keys, F.col(time).alias("gap_end")
    )
    return (
        join_groups(timestamps, gaps, [*keys, "gap_end"], "inner")
        .groupBy(*keys, "gap_start", "gap_end")
        .agg(F.count("*").alias("n_at_end"))
    )


def resample(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    step: timedelta,
    tie_break: str,
) -> DataFrame:
    """Linearly interpolate each key's finite values at every multiple of ``step`` within its span.

    Readings are deduplicated by timestamp, keeping the highest ``tie_break``. Returns ``grid_ts``,
    the value, and ``is_observed``, which is true when a reading falls exactly on the grid.
    """
    valid_df = df.filter(F.col(time).isNotNull() & finite(value).isNotNull())
    readings = deduplicate(
        valid_df.select(*keys, time, value, tie_break),
        [*keys, time],
        [tie_break],
        keep="last",
    )
    segments = OrderedGroups(valid_df, keys, [time]).scan(
        readings, _next=lead(F.struct(time, value))
    )

    # Each segment covers the grid points from its reading (inclusive) to the next (exclusive).
    start = F.col(time)
    end = F.col("_next")[time]
    grid_ts = F.col("grid_ts")
    first = period_number(start - F.lit(_MICROSECOND), step) + 1
    last = period_number(F.coalesce(end - F.lit(_MICROSECOND), start), step)
    points = explode_range(segments, "_point", first, last, deal_out=True).withColumn(
        "grid_ts", period_start("_point", step)
    )

    start_value = F.col(value)
    end_value = F.col("_next")[value]
    weight = ratio(seconds_between(start, grid_ts), seconds_between(start, end))
    interpolated = clamp(
        start_value * (1 - weight) + end_value * weight,
        F.least(start_value, end_value),
        F.greatest(start_value, end_value),
    )
    return points.select(
        *keys,
        grid_ts,
        F.when(grid_ts == start, start_value).otherwise(interpolated).alias(value),
        (grid_ts == start).alias("is_observed"),
    )
