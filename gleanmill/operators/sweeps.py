"""Sweep-line operators that process overlapping intervals without a pairwise join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanmill.functions.numbers import ratio
from gleanmill.functions.times import (
    Period,
    period_number,
    period_start,
    seconds_between,
)
from gleanmill.operators.ordered import OrderedGroups, lead, last_non_null, running_sum
from gleanmill.operators.timeseries import explode_range
from gleanmill.operators.union import union_by_name
from gleanmill.scratch import materialize

_MICROSECOND = timedelta(microseconds=1)


def allocate_in_order(
    demands: DataFrame,
    supplies: DataFrame,
    keys: Sequence[str],
    sort_keys: tuple[Sequence[str], Sequence[str]],
    amount: str,
) -> DataFrame:
    """Allocate supplies to demands in FIFO order within each key.

    ``sort_keys`` gives the columns that totally order the demands and the supplies, nulls first.
    Each output row has the remaining columns of one demand and one supply, plus the allocated
    ``amount``. Unmatched remainders have nulls for the other side. Amounts must have an exact
    numeric type; non-positive amounts are ignored. Null keys form their own group.
    """
    sides = {"_demand": demands, "_supply": supplies}
    payload_cols = {side: df.drop(*keys, amount).columns for side, df in sides.items()}
    if conflicts := sorted(set(payload_cols["_demand"]) & set(payload_cols["_supply"])):
        raise ValueError(f"both sides have the columns {', '.join(conflicts)}")

    # Each row covers an interval of its side's running total. Emit the starts and an end sentinel.
    def build_boundaries(side: str, order_by: Sequence[str]) -> DataFrame:
        positive_df = materialize(sides[side].filter(F.col(amount) > 0))
        ends = OrderedGroups(positive_df, keys, order_by).scan(
            positive_df, _end=running_sum(amount)
        )
        starts = ends.select(
            *keys, F.col("_end") - F.col(amount), F.array(F.struct(*payload_cols[side]))
        )
        sentinels = positive_df.groupBy(*keys).agg(F.sum(amount), F.array())
        return union_by_name(
            df.toDF(*keys, "_start", side) for df in (starts, sentinels)
        )

    boundaries = materialize(
        union_by_name(map(build_boundaries, sides, sort_keys))
        .groupBy(*keys, "_start")
        .agg(*[F.first(side, ignorenulls=True).alias(side) for side in sides])
    )
    forward_fills = {f"{side}_here": last_non_null(side) for side in sides}
    intervals = OrderedGroups(boundaries, keys, ["_start"]).scan(
        boundaries, _end=lead("_start"), **forward_fills
    )
    return intervals.filter(F.col("_end").isNotNull()).select(
        *keys,
        *[
            F.get(f"{side}_here", 0)[name].alias(name)
            for side in sides
            for name in payload_cols[side]
        ],
        (F.col("_end") - F.col("_start")).alias(amount),
    )


def concurrency(df: DataFrame, start: str, end: str, period: Period) -> DataFrame:
    """Compute peak and mean concurrency for each period that overlaps an interval.

    Intervals are half-open, ``[start, end)``; those that are empty or have a null bound are
    dropped. Returns ``period_start``, ``peak``, ``peak_at`` (when the peak was first reached) and
    the time-weighted ``mean`` over the full period.
    """
    endpoints = F.explode(F.create_map(F.lit(1), start, F.lit(-1), end)).alias(
        "step", "since"
    )
    deltas = materialize(
        df.filter(F.col(start) < F.col(end))
        .select(endpoints)
        .groupBy("since")
        .agg(F.sum("step").alias("step"))
    )
    open_counts = OrderedGroups(deltas, [], ["since"]).scan(
        deltas, n_open=running_sum("step"), until=lead("since")
    )
    first = period_number("since", period)
    last = period_number(F.col("until") - _MICROSECOND, period)
    window_start, window_end = (
        period_start(F.col("period") + offset, period) for offset in (0, 1)
    )
    overlap_start = F.greatest("since", window_start)
    n_open = F.col("n_open")
    open_seconds = n_open * seconds_between(overlap_start, F.least("until", window_end))
    return (
        explode_range(open_counts.filter(n_open > 0), "period", first, last)
        .groupBy("period")
        .agg(
            F.max(n_open).alias("peak"),
            F.min_by(overlap_start, F.struct(-n_open, overlap_start)).alias("peak_at"),
            ratio(F.sum(open_seconds), seconds_between(window_start, window_end)).alias(
                "mean"
            ),
        )
        .select(window_start.alias("period_start"), "peak", "peak_at", "mean")
    )
