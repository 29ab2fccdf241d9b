"""Distributed prefix sums (running totals) within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanmill.scratch import materialize


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add an exclusive prefix sum: the sum of ``value`` over the preceding rows in each group.

    Rows are range-partitioned by the group and order columns, so a large group spans many
    partitions. Each partition computes a local prefix sum and adds the totals of the group's
    preceding partitions. The partitions are materialized because their sampled boundaries could
    change when a lost task is retried. Null keys form their own group, and the order of rows that
    tie on ``order_cols`` is unspecified.
    """
    partition_key = F.struct(F.spark_partition_id().alias("_number"), *group_cols)
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_slice", partition_key
        )
    )

    preceding = (Window.unboundedPreceding, -1)
    group_keys = [F.col("_slice")[name] for name in group_cols] or [F.lit(0)]
    offset_window = (
        Window.partitionBy(*group_keys)
        .orderBy("_slice._number")
        .rowsBetween(*preceding)
    )
    local_window = (
        Window.partitionBy("_slice").orderBy(*order_cols).rowsBetween(*preceding)
    )
    offsets = (
        partitioned.groupBy("_slice")
        .agg(F.sum(value).alias("total"))
        .select("_slice", F.sum("total").over(offset_window).alias("_offset"))
    )
    return (
        partitioned.withColumn(output_col, F.sum(value).over(local_window))
        .join(offsets, "_slice")
        .withColumn(output_col, F.zeroifnull(output_col) + F.zeroifnull("_offset"))
        .drop("_slice", "_offset")
    )
