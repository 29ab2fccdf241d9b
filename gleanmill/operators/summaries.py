"""Grouped reports: totals, pivot tables, rankings and correlations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanmill.functions.columns import ColumnOrName, as_column, alias_columns
from gleanmill.functions.numbers import clamp, finite


def summarize(
    df: DataFrame,
    by: Sequence[str],
    measures: Mapping[str, Column],
    totals: str | Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Aggregate by groups, with subtotals if ``totals`` is ``rollup``, ``cube`` or grouping sets.

    Subtotals add a ``grouping_id`` bitmask of the rolled-up columns (the last column of ``by`` is
    bit 0), which distinguishes a subtotal row from a group with a null key.
    """
    if totals is None:
        return df.groupBy(*by).agg(*alias_columns(measures))
    if totals == "rollup":
        groups = df.rollup(*by)
    elif totals == "cube":
        groups = df.cube(*by)
    elif isinstance(totals, str):
        raise ValueError(
            f"totals must be 'rollup', 'cube' or grouping sets, not {totals!r}"
        )
    else:
        groups = df.groupingSets(totals, *by)
    grouping_id = F.grouping_id().cast("int").alias("grouping_id")
    return groups.agg(grouping_id, *alias_columns(measures)).select(
        "grouping_id", *by, *measures
    )


def pivot_table(
    df: DataFrame,
    by: Sequence[str],
    column: ColumnOrName,
    values: Mapping,
    measure: Column,
) -> DataFrame:
    """Pivot on ``column``, with ``values`` mapping each pivot value to its output column name.

    The output schema does not depend on the data. Empty cells are null, and a group is included
    even if none of its rows match a pivot value.
    """
    pivot_value = F.when(as_column(column).isin(list(values)), as_column(column))
    pivoted = (
        df.withColumn("_heading", pivot_value)
        .groupBy(*by)
        .pivot("_heading", list(values))
    )
    return pivoted.agg(measure).toDF(*by, *values.values())


def top_n(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    ties: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked in ``place``; ``ties`` allows shared ranks.

    Spark applies the per-group limit within each task before the shuffle, for any ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = (F.rank() if ties else F.row_number()).over(
        Window.partitionBy(*by).orderBy(*order_by)
    )
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def correlate(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Compute ``n_pairs``, Pearson ``correlation``, ``slope`` and ``intercept`` over finite pairs.

    Undefined results are null. Constant variables are detected by comparing min and max, because
    their floating-point variance may not be exactly zero.
    """
    is_valid = finite(x).isNotNull() & finite(y).isNotNull()
    pairs = df.select(
        *by,
        F.when(is_valid, F.col(x)).alias("_x"),
        F.when(is_valid, F.col(y)).alias("_y"),
    )
    x_varies = F.min("_x") < F.max("_x")
    y_varies = F.min("_y") < F.max("_y")
    covariance = F.covar_pop("_x", "_y")
    correlation = finite(
        F.try_divide(covariance, F.stddev_pop("_x") * F.stddev_pop("_y"))
    )
    slope = F.when(
        y_varies, finite(F.try_divide(covariance, F.var_pop("_x")))
    ).otherwise(0.0)
    intercept = F.when(y_varies, finite(F.avg("_y") - slope * F.avg("_x"))).otherwise(
        F.min("_y")
    )
    return pairs.groupBy(*by).agg(
        F.count("_x").alias("n_pairs"),
        F.when(x_varies & y_varies, clamp(correlation, -1.0, 1.0)).alias("correlation"),
        F.when(x_varies, slope).alias("slope"),
        F.when(x_varies, intercept).alias("intercept"),
    )
