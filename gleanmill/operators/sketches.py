"""Approximate aggregates using fixed-size sketches that each task builds before the shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanmill.functions.columns import ColumnOrName, as_column, all_not_null

# 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# About the square root of the number of tasks that read a very large table.
_MERGE_GROUPS = 1024


def merge_group_key() -> Column:
    """Return a salt for two-stage aggregation, so that no single task merges every sketch."""
    return F.spark_partition_id() % _MERGE_GROUPS


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate the non-null values of a column into a mergeable HyperLogLog sketch."""
    value = as_column(value)
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_SKETCH_BITS
    )


def approx_quantiles(
    value: ColumnOrName, quantiles: Sequence[float], rank_error: float
) -> Column:
    """Aggregate to an array of observed values, each within ``rank_error`` of its quantile.

    The sketch uses four times the required accuracy to allow for error from merging across tasks.
    """
    return F.percentile_approx(value, list(quantiles), math.ceil(4 / rank_error))


def frequent_values(
    df: DataFrame, by: Sequence[str], value: str, min_share: float
) -> DataFrame:
    """Find each group's non-null heavy hitters and their ``n_estimated`` counts in one pass.

    Includes every value with a relative frequency of at least ``min_share``, and none below half
    of that. The count error is less than ``min_share / 10`` of the group size.
    """
    k = math.ceil(2 / min_share)
    max_tracked = math.ceil(40 / min_share)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col(value), F.lit(max_tracked)
    )
    merged = F.call_function(
        "approx_top_k_combine", F.col("_summary"), F.lit(max_tracked)
    )
    top_k = F.call_function("approx_top_k_estimate", merged, F.lit(k))
    return (
        df.filter(all_not_null(value))
        .groupBy(*by, merge_group_key())
        .agg(sketch.alias("_summary"), F.count("*").alias("_n"))
        # Add a constant key: with no grouping key, Spark fails to merge an empty partition.
        .groupBy(*by, F.lit(True))
        .agg(top_k.alias("_leaders"), F.sum("_n").alias("_n"))
        .select(*by, "_n", F.inline("_leaders").alias(value, "n_estimated"))
        .filter(F.col("n_estimated") >= F.col("_n") * (0.75 * min_share))
        .drop("_n")
    )
