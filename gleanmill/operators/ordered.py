"""Skew-resistant window calculations that never send a large group to a single task.

A window function sends all rows of a group to a single task. ``OrderedGroups`` first samples the
rows and splits each oversized group into consecutive slices of roughly equal size. Each slice is
then processed by its own task. State from other slices, such as the preceding value or the running
total, comes from a summary with one row per slice. The sample only determines slice boundaries, so
results are exact. If no group is oversized, a plain window is used.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gleanmill.functions.columns import ColumnOrName, all_of, as_column, all_not_null
from gleanmill.scratch import materialize
from gleanmill.session import get_shuffle_partitions

MIN_SLICE_ROWS_SETTING = "spark.gleanmill.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 25_000
# Caps the sample, the boundary list and the broadcast summary, regardless of input size.
MAX_SLICES = 20_000

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 20
_SLICE_COL = "_slice"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation decomposed into steps that can run per slice.

    ``within`` computes the result inside one slice. ``summary`` aggregates a slice, given its sort
    key. ``carry`` runs over a group's summaries to get the state each slice needs from the others.
    ``merge`` combines the results of ``within`` and ``carry``.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def _build_offset_measure(
    value: ColumnOrName, offset_fn: Callable, summary_fn: Callable
) -> WindowMeasure:
    # The struct distinguishes a null value in the adjacent row from no adjacent row in the slice.
    wrapped = F.struct(as_column(value).alias("value"))
    return WindowMeasure(
        within=lambda row_window: offset_fn(wrapped).over(row_window),
        summary=lambda order: summary_fn(wrapped, order),
        carry=lambda summary, slice_window: offset_fn(summary).over(slice_window),
        merge=lambda local, carried: F.coalesce(local, carried)["value"],
    )


def lag(value: ColumnOrName) -> WindowMeasure:
    """Return the previous row's value, or null for a group's first row."""
    return _build_offset_measure(value, F.lag, F.max_by)


def lead(value: ColumnOrName) -> WindowMeasure:
    """Return the next row's value, or null for a group's last row."""
    return _build_offset_measure(value, F.lead, F.min_by)


def last_non_null(value: ColumnOrName) -> WindowMeasure:
    """Return the last non-null value up to and including the current row."""
    value = as_column(value)
    return WindowMeasure(
        within=lambda row_window: F.last(value, True).over(
            row_window.rowsBetween(*_RUNNING_FRAME)
        ),
        summary=lambda order: F.max_by(value, F.when(value.isNotNull(), order)),
        carry=lambda summary, slice_window: F.last(summary, True).over(
            slice_window.rowsBetween(*_PRECEDING_FRAME)
        ),
        merge=F.coalesce,
    )


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Return the cumulative sum up to and including the current row, treating nulls as 0."""
    return WindowMeasure(
        within=lambda row_window: F.sum(value).over(
            row_window.rowsBetween(*_RUNNING_FRAME)
        ),
        summary=lambda order: F.sum(value),
        carry=lambda summary, slice_window: F.sum(summary).over(
            slice_window.rowsBetween(*_PRECEDING_FRAME)
        ),
        merge=lambda local, carried: F.zeroifnull(local) + F.zeroifnull(carried),
    )


def _build_group_measure(value: ColumnOrName, agg_fn: Callable) -> WindowMeasure:
    return WindowMeasure(
        within=lambda row_window: agg_fn(value).over(
            row_window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        summary=lambda order: agg_fn(value),
        carry=lambda summary, slice_window: agg_fn(summary).over(
            slice_window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        merge=lambda local, carried: F.coalesce(carried, local),
    )


def group_sum(value: ColumnOrName) -> WindowMeasure:
    """Return the sum over the whole group."""
    return _build_group_measure(value, F.sum)


def group_min(value: ColumnOrName) -> WindowMeasure:
    """Return the minimum over the whole group."""
    return _build_group_measure(value, F.min)


class OrderedGroups:
    """Rows grouped by ``keys`` in ascending ``order``, nulls first, with large groups sliced.

    The constructor counts and samples ``df``. The instance can then scan any DataFrame with the
    same key and order columns, so a cheap source table can be sampled in place of an expensive
    derived one. Rows that tie on ``order`` share a slice and their relative order is undefined.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order)
        self._group = F.xxhash64(*keys) if keys else F.lit(0)
        self._point = F.struct(self._group.alias("_group"), *order)
        sort_keys_df = df.select(self._point.alias("point"))
        self._point_type = sort_keys_df.schema["point"].dataType
        # Without keys there is only one group, so it is always worth splitting.
        self._cuts = _choose_slice_boundaries(
            sort_keys_df, min_slices=0 if keys else _SLICES_PER_PARTITION
        )

    @property
    def is_sliced(self) -> bool:
        return bool(self._cuts)

    @property
    def has_heavy_ties(self) -> bool:
        """Whether rows with the same sort key overflow a slice and should be pre-aggregated."""
        return len(set(self._cuts)) < len(self._cuts)

    def scan(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure.

        Sliced rows are materialized first, so they are computed only once for both the window and
        the summaries. Drop unused columns from ``df`` beforehand.
        """
        if not self.is_sliced:
            row_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            null_carry = F.lit(None)
            return df.withColumns(
                {
                    name: measure.merge(measure.within(row_window), null_carry)
                    for name, measure in measures.items()
                }
            )

        row_window = Window.partitionBy(*self.keys, _SLICE_COL).orderBy(*self.order)
        slice_key = F.col("_owner")
        carried = F.col("_carried")
        same_group = all_of(F.col(key).eqNullSafe(slice_key[key]) for key in self.keys)
        sliced_df = materialize(self._with_slice(df))
        carry_df = F.broadcast(self._carries(sliced_df, measures))
        return (
            sliced_df.withColumns(
                {name: measure.within(row_window) for name, measure in measures.items()}
            )
            .join(
                carry_df,
                same_group & (F.col(_SLICE_COL) == slice_key[_SLICE_COL]),
                "left",
            )
            .withColumns(
                {
                    name: measure.merge(F.col(name), carried[name])
                    for name, measure in measures.items()
                }
            )
            .drop(_SLICE_COL, "_owner", "_carried")
        )

    def _is_large(self) -> Column:
        return self._group.isin(sorted({boundary.group for boundary in self._cuts}))

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add a slice index: the count of boundaries at or before the row, or null in small groups.

        A binary search determines one bit of the index per step. Each step is a projection, so it
        stays in generated code, and embeds only the boundaries it can compare against.
        """
        slice_index = F.col(_SLICE_COL)
        df = df.withColumns(
            {"_point": self._point, _SLICE_COL: F.when(self._is_large(), 0)}
        )
        for bit in reversed(range(len(self._cuts).bit_length())):
            pivots_json = ",".join(
                boundary.point for boundary in self._cuts[2**bit - 1 :: 2 ** (bit + 1)]
            )
            pivots = F.from_json(F.lit(f"[{pivots_json}]"), ArrayType(self._point_type))
            is_at_or_after_pivot = F.get(pivots, slice_index) <= F.col("_point")
            df = df.withColumn(
                _SLICE_COL,
                slice_index * 2 + F.when(is_at_or_after_pivot, 1).otherwise(0),
            )
        return df.drop("_point")

    def _carries(
        self, sliced_df: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Return the carried state per slice of each large group (< ``2 * MAX_SLICES`` rows)."""
        order = F.struct(*self.order)
        summaries = (
            sliced_df.filter(all_not_null(_SLICE_COL))
            .groupBy(*self.keys, _SLICE_COL)
            .agg(
                *[
                    measure.summary(order).alias(name)
                    for name, measure in measures.items()
                ]
            )
        )
        # Without keys this window runs in a single task, but it only processes the summaries.
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COL)
        carried = [
            measure.carry(F.col(name), slice_window).alias(name)
            for name, measure in measures.items()
        ]
        return summaries.select(
            F.struct(*self.keys, _SLICE_COL).alias("_owner"),
            F.struct(*carried).alias("_carried"),
        )


class _SliceBoundary(NamedTuple):
    """The start of a slice: the hash of its group's keys and its first sort key as JSON."""

    group: int
    point: str


def _choose_slice_boundaries(
    sort_keys_df: DataFrame, min_slices: int
) -> list[_SliceBoundary]:
    """Pick evenly spaced boundaries from a sorted sample, keeping those in oversized groups."""
    spark = sort_keys_df.sparkSession
    n_rows = sort_keys_df.count()
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    n_slices = min(
        max(n_rows // min_rows, min_slices),
        get_shuffle_partitions(spark) * _SLICES_PER_PARTITION,
        MAX_SLICES,
    )
    if min(n_slices, n_rows) <= 2:
        return []

    n_samples = min(n_rows, n_slices * _SAMPLES_PER_SLICE)
    stride = math.ceil(n_samples / n_slices)
    boundary_keys = F.filter(
        F.sort_array(F.collect_list("point")), lambda _, index: index % stride == 0
    )
    serialized = F.transform(
        boundary_keys,
        lambda key: F.struct(key["_group"], F.to_json(key, _JSON_OPTIONS)),
    )
    sample = sort_keys_df.sample(n_samples / n_rows, seed=1)
    boundaries = [_SliceBoundary(*row) for row in sample.agg(serialized).first()[0]]

    # A group with two or more boundaries fills at least one slice; other groups are not split.
    boundaries_per_group = Counter(boundary.group for boundary in boundaries)
    return [
        boundary for boundary in boundaries if boundaries_per_group[boundary.group] > 1
    ]
