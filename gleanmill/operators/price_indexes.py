"""Price indexes over a changing set of items, using item and period fixed effects.

Log price is modelled as an item effect plus a period effect (the time-product dummy method).
Unlike a mean price, this index does not move when expensive items replace cheap ones, and unlike
a chained index, it does not drift when prices bounce.

There may be billions of item effects, but demeaning by item eliminates them (Frisch and Waugh,
1933). Aggregation then yields one equation per period, so each task solves a system whose size
depends only on the number of periods. Items observed in the same periods are pre-aggregated.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanmill.functions.columns import all_not_null
from gleanmill.functions.numbers import finite

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIT_SCHEMA = (
    "_period long, base_period long, n_items long, price_index double, log_error double"
)


def price_index(
    df: DataFrame,
    group_cols: Sequence[str],
    item_cols: Sequence[str],
    period_col: str,
    price_col: str,
) -> DataFrame:
    """Compute ``n_items`` and ``price_index`` for each group and integer period with prices.

    The index is 100 in the ``base_period``: the earliest period connected by shared items, directly
    or transitively. ``log_error`` is the standard error of the log index, or null if there are too
    few prices to estimate it. Each item counts once per period, at its geometric mean price. Rows
    without a period or a positive, finite price are dropped; null keys are treated as regular keys.
    """

    def fit_group(equations: pa.Table) -> pa.Table:
        fitted = _solve_price_index(equations)
        keys = equations.take(np.zeros(len(fitted["_period"]), dtype=np.int64))
        return pa.table({name: keys[name] for name in group_cols} | fitted)

    def sum_on_diagonal(name: str) -> Column:
        return F.sum(F.when(F.col("_other") == F.col("_period"), F.col(name))).alias(
            name
        )

    observation = F.struct("_period", "_level")
    deviation = F.col("_level") - F.col("_mean")
    equations = (
        df.filter(
            all_not_null(period_col) & (finite(F.col(price_col).cast("double")) > 0)
        )
        .groupBy(
            *group_cols,
            F.struct(*item_cols).alias("_item"),
            F.col(period_col).cast("long").alias("_period"),
        )
        .agg(F.avg(F.log(price_col)).alias("_level"))
        .groupBy(*group_cols, "_item")
        .agg(
            F.sort_array(F.collect_list(observation)).alias("_cells"),
            F.avg("_level").alias("_mean"),
        )
        .select(
            *group_cols,
            "_mean",
            F.col("_cells._period").alias("_seen_in"),
            F.inline("_cells"),
        )
        .groupBy(*group_cols, "_seen_in", "_period")
        .agg(
            F.count("*").alias("_n_items"),
            F.sum(deviation).alias("_deviation"),
            F.sum(deviation * deviation).alias("_squares"),
        )
        .withColumn("_other", F.explode("_seen_in"))
        .groupBy(*group_cols, "_period", "_other")
        .agg(
            F.sum(F.col("_n_items") / F.size("_seen_in")).alias("_overlap"),
            *map(sum_on_diagonal, ["_n_items", "_deviation", "_squares"]),
        )
    )
    schema = StructType(
        [*df.select(*group_cols).schema.toNullable(), *StructType.fromDDL(_FIT_SCHEMA)]
    )
    return (
        equations.groupBy(*group_cols)
        .applyInArrow(fit_group, schema)
        .withColumnRenamed("_period", period_col)
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its connected component. Requires self-loops."""
    labels = np.arange(len(adjacency))
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) < labels
    ).any():
        labels = min_labels[min_labels]
    return labels


def _solve_price_index(equations: pa.Table) -> dict[str, np.ndarray | pa.Array]:
    diagonal_rows = equations.filter(equations["_n_items"].is_valid()).sort_by(
        "_period"
    )
    periods, n_items, deviation_sums = map(
        np.asarray, diagonal_rows.select(["_period", "_n_items", "_deviation"])
    )
    matrix_idx = tuple(
        np.searchsorted(periods, equations[name]) for name in ("_period", "_other")
    )
    overlaps = np.zeros((len(periods), len(periods)))
    overlaps[matrix_idx] = equations["_overlap"]
    normal_matrix = np.diag(n_items) - overlaps
    base_idx = _label_components(overlaps > 0)

    free_idx = np.flatnonzero(periods[base_idx] < periods)
    inverse = np.zeros_like(normal_matrix)
    inverse[np.ix_(free_idx, free_idx)] = np.linalg.inv(
        normal_matrix[np.ix_(free_idx, free_idx)]
    )
    effects = inverse @ deviation_sums
    residual_dof = round(normal_matrix.trace()) - len(free_idx)
    variance = max(
        diagonal_rows["_squares"].to_numpy().sum() - effects @ deviation_sums, 0
    ) / max(residual_dof, 1)
    std_errors = np.sqrt(variance * inverse.diagonal())
    return {
        "_period": periods,
        "base_period": periods[base_idx],
        "n_items": n_items,
        "price_index": 100 * np.exp(effects),
        "log_error": pa.array(
            std_errors, mask=np.full(len(std_errors), residual_dof < 1)
        ),
    }
