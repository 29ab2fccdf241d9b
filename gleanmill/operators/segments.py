"""Piecewise-constant segmentation that minimizes squared error plus a penalty per change point.

A series that fits in one block is solved exactly by pruned dynamic programming (Killick, Fearnhead
and Eckley, "PELT", 2012). A longer series is segmented block by block, in parallel, into "pieces"
(intermediate segments). PELT needs only the size, mean and error of each piece, so blocks of pieces
are then merged the same way, until they fit in one block or a pass no longer halves their number.

An approximate result is accepted only if one of two lower bounds proves it near-optimal:

- No segmentation costs less than the sum of the per-block optima, with no penalty at block edges.
- If the blocks were segmented at ``fineness ** 2`` times the penalty, snapping the optimal change
  points to piece boundaries adds a relative error of at most ``fineness`` to the inter-piece cost.

Noisy series satisfy the first bound on the first pass. The others are retried with a lower penalty,
and as a last resort with one so low that the second bound must hold after a single-block merge.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanmill.functions.columns import all_not_null
from gleanmill.functions.numbers import finite
from gleanmill.operators.distributions import exact_quantiles
from gleanmill.operators.ordered import OrderedGroups, group_sum, lag, running_sum
from gleanmill.operators.union import union_by_name
from gleanmill.scratch import materialize, temporary_steps

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STEPS_BETWEEN_PRUNING = 16


def steady_segments(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    tie_break: str,
    strictness: float = 10.0,
    min_noise: float = 1.0,
    tolerance: float = 0.01,
    block_rows: int = 2048,
) -> DataFrame:
    """Segment each key's finite values, ordered by ``time`` and ``tie_break``.

    The ``penalty`` for a series of n values is ``strictness * noise ** 2 * ln(n)``, where noise is
    the median absolute difference between consecutive values, floored at ``min_noise``. The cost
    of the segmentation is within a relative ``tolerance`` of the optimum.

    Returns one row per segment: ``segment_no`` (1-based), ``start_ts``, ``end_ts``, ``n_readings``,
    the mean ``level`` and the ``shift`` from the previous level. Rows with a null time are dropped.
    """
    if tolerance <= 0 or block_rows < 2:
        raise ValueError("need a positive tolerance and at least two rows per block")
    with temporary_steps() as keep:
        valid_df = df.filter(all_not_null(time, finite(value)))
        columns = F.struct(*keys), time, tie_break, F.col(value).cast("double")
        readings = valid_df.select(*columns).toDF(
            "series", "start_ts", "tie_break", "level"
        )
        initial = _init_segments(readings, strictness, min_noise)
        min_fineness = tolerance / (2 + tolerance)
        is_multi_block = F.col("n_pieces") > block_rows
        single_block, pending = initial.filter(~is_multi_block), initial.filter(
            is_multi_block
        )
        segments = [_merge_blocks(single_block, block_rows)]
        for fineness, merge_size in [
            (1, block_rows),
            (min_fineness**0.5, block_rows),
            (min_fineness, None),
        ]:
            if pending.isEmpty():
                break
            pieces = _merge_blocks(pending, block_rows, fineness**2)
            merged = _merge_blocks(_number(pieces), merge_size)
            final = _merge_iteratively(merged, merge_size)
            retry_series = materialize(
                _find_series_above_tolerance(pieces, merged, final, fineness, tolerance)
            )
            segments.append(
                final.join(retry_series, "series", "anti") if merge_size else final
            )
            pending = pending.join(retry_series, "series", "semi")
        result = union_by_name(segments).withColumn(
            "segment_no", F.col("place").cast("int")
        )
        measures = ["start_ts", "end_ts", "n_readings", "level", "shift", "penalty"]
        return keep(result.select("series.*", "segment_no", *measures))


def _number(pieces: DataFrame) -> DataFrame:
    """Materialize the pieces with a per-series row number ``place``, ``n_pieces`` and ``shift``."""
    numbered = OrderedGroups(pieces, ["series"], ["start_ts", "tie_break"]).scan(
        pieces,
        place=running_sum(F.lit(1)),
        n_pieces=group_sum(F.lit(1)),
        shift=lag("level"),
    )
    return materialize(numbered.withColumn("shift", F.col("level") - F.col("shift")))


def _init_segments(
    readings: DataFrame, strictness: float, min_noise: float
) -> DataFrame:
    """Create one numbered piece per reading and attach the penalty for its series."""
    numbered = _number(readings)
    abs_diffs = numbered.select("series", F.abs("shift").alias("step"))
    medians = materialize(
        exact_quantiles(abs_diffs, ["series"], "step", {"median": 0.5})
    )
    noise = F.greatest("median", F.lit(min_noise))
    segment_columns = {
        "end_ts": F.col("start_ts"),
        "n_readings": F.lit(1).cast("long"),
        "error": F.lit(0.0),
        "penalty": strictness * noise * noise * F.log("n_pieces"),
    }
    return (
        numbered.join(medians, "series", "left")
        .withColumns(segment_columns)
        .drop("median")
    )


def _merge_blocks(
    numbered: DataFrame, block_rows: int | None, penalty_scale: float = 1
) -> DataFrame:
    """Materialize the optimal segments of each block of pieces, renumbered within the block."""

    def merge_block(block: pa.Table) -> pa.Table:
        return _join_pieces(block, penalty_scale * block["penalty"][0].as_py())

    block_id = F.call_function(
        "div", F.col("place") - 1, F.lit(block_rows or sys.maxsize)
    )
    blocks = numbered.withColumn("block", block_id)
    schema = blocks.schema.toNullable()
    return materialize(
        blocks.groupBy("series", "block").applyInArrow(merge_block, schema)
    )


def _merge_iteratively(merged: DataFrame, block_rows: int | None) -> DataFrame:
    """Re-merge each series until a pass covers it in one block or fails to halve its pieces."""
    converged, n_before = [], F.col("n_before")
    needs_merge = (n_before > (block_rows or sys.maxsize)) & (
        2 * F.col("n_pieces") <= n_before + 1
    )
    while True:
        numbered = _number(merged.withColumnRenamed("n_pieces", "n_before"))
        converged.append(numbered.filter(~needs_merge))
        if numbered.filter(needs_merge).isEmpty():
            return union_by_name(converged)
        merged = _merge_blocks(
            numbered.filter(needs_merge).drop("n_before"), block_rows
        )


def _find_series_above_tolerance(
    pieces: DataFrame,
    merged: DataFrame,
    final: DataFrame,
    fineness: float,
    tolerance: float,
) -> DataFrame:
    """Return series whose ``final`` cost exceeds both lower bounds by more than ``tolerance``."""

    def cost(penalty_scale: float = 1) -> Column:
        return F.col("error") + F.when(
            F.col("place") > 1, penalty_scale * F.col("penalty")
        ).otherwise(0)

    stage_costs = [
        pieces.select("series", "error", cost(fineness**2).alias("in_blocks")),
        merged.select("series", cost().alias("at_borders")),
        final.select("series", cost().alias("cost")),
    ]
    snapping_bound = fineness * F.sum("error") + (1 - fineness) * F.sum("at_borders")
    excess = F.sum("cost") - (1 + tolerance) * F.greatest(
        F.sum("in_blocks"), snapping_bound
    )
    return (
        union_by_name(stage_costs)
        .groupBy("series")
        .agg(excess.alias("excess"))
        .filter("excess > 0")
    )


def find_optimal_segment_starts(
    sizes: np.ndarray, levels: np.ndarray, penalty: float
) -> np.ndarray:
    """Run PELT on pieces with the given sizes and means, and return the segment start indices."""
    # One column per candidate start of the last segment: start index, size, mean and total cost.
    candidates = np.empty((4, len(sizes)))
    n_candidates = 0
    min_cost = 0.0
    last_start = np.zeros(len(sizes), dtype=np.int64)
    for i, (size, level) in enumerate(zip(sizes.tolist(), levels.tolist())):
        candidates[:, n_candidates] = i, 0, level, min_cost + penalty if i else 0
        n_candidates += 1
        starts, counts, means, costs = candidates[:, :n_candidates]
        delta = level - means
        mean_update = delta * (size / (counts + size))
        costs += delta * mean_update * counts
        means += mean_update
        counts += size
        best = costs.argmin()
        last_start[i], min_cost = starts[best], costs[best]
        if i % _STEPS_BETWEEN_PRUNING == 0:
            active = np.flatnonzero(costs <= min_cost + penalty)
            candidates[:, : len(active)], n_candidates = candidates[:, active], len(
                active
            )

    segment_starts = [last_start[-1]]
    while segment_starts[-1]:
        segment_starts.append(last_start[segment_starts[-1] - 1])
    return np.array(segment_starts[::-1])


def _join_pieces(pieces: pa.Table, penalty: float) -> pa.Table:
    """Merge consecutive pieces into minimum-cost segments, which can be merged again as pieces."""
    pieces = pieces.sort_by("place")
    sizes, levels, errors = (
        pieces[name].to_numpy() for name in ("n_readings", "level", "error")
    )
    starts = find_optimal_segment_starts(sizes, levels, penalty)
    lengths = np.diff(starts, append=len(sizes))
    counts = np.add.reduceat(sizes, starts)
    offsets = levels - np.repeat(levels[starts], lengths)
    means = levels[starts] + np.add.reduceat(sizes * offsets, starts) / counts
    inter_piece_errors = sizes * (levels - np.repeat(means, lengths)) ** 2
    merged_columns = {
        "place": np.arange(len(starts)) + 1,
        "end_ts": pieces["end_ts"].take(starts + lengths - 1),
        "n_readings": counts,
        "level": means,
        "error": np.add.reduceat(errors + inter_piece_errors, starts),
        "shift": pa.array(np.diff(means, prepend=0), mask=starts == 0),
    }
    return pa.table(
        dict(zip(pieces.column_names, pieces.take(starts).columns)) | merged_columns
    )
