"""Find the most general segments whose totals deviate from the overall trend.

Based on the DIFF operator (Abuzaid et al., VLDB 2019), applied to all pairs of consecutive periods
at once. The input is read once and pre-aggregated at the finest grain. Only those aggregates are
rolled up into all grouping sets, so frequent values do not become hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanmill.functions.columns import matching_condition_names, all_not_null
from gleanmill.operators.joins import join_groups
from gleanmill.scratch import materialize, temporary_steps


def explain_changes(
    df: DataFrame,
    period_col: str,
    dimensions: Sequence[str],
    value_col: str,
    min_share: float = 0.005,
    min_deviation: float = 0.25,
) -> DataFrame:
    """Return the most general cube cells that deviate from the period-over-period trend.

    Periods are consecutive integers. A cell has values for the dimensions listed in ``fixed`` and
    null for the rolled-up ones; null in a fixed dimension is an ordinary value. ``before`` and
    ``after`` are its sums of ``value_col`` in the previous and current period, and ``expected`` is
    the sum it would have at the overall growth rate.

    A cell is significant if its absolute ``excess`` over ``expected`` is at least ``min_share`` of
    the period's total and ``min_deviation`` of its own absolute expected sum. It is omitted if an
    ancestor cell is significant in the same direction. Rows with a null period or value are
    ignored, and a period has no results unless its total and the previous one are both positive.
    """
    if not dimensions or min_share <= 0 or min_deviation < 0:
        raise ValueError(
            "need a dimension, a positive min_share and no negative min_departure"
        )
    cell_keys = [period_col, "_fixed", *dimensions]
    excess = F.col("excess")
    with temporary_steps() as retain:
        cube = materialize(_aggregate_cube(df, period_col, dimensions, value_col))
        totals = cube.filter("_fixed = 0 AND before > 0 AND after > 0").select(
            period_col,
            F.col("before").alias("_total_before"),
            F.col("after").alias("_total"),
        )
        significant = materialize(
            cube.filter("_fixed > 0")
            .join(totals, period_col)
            .withColumn(
                "expected", F.col("before") * F.col("_total") / F.col("_total_before")
            )
            .withColumn("excess", F.col("after") - F.col("expected"))
            .filter(F.abs(excess) >= min_share * F.col("_total"))
            .filter(F.abs(excess) >= min_deviation * F.abs("expected"))
            .withColumn("_is_rise", excess > 0)
        )
        most_general = join_groups(
            significant,
            _find_subsumed_cells(significant, period_col, dimensions),
            cell_keys,
            "anti",
        )
        fixed_dims = matching_condition_names(
            {name: _is_fixed(index) for index, name in enumerate(dimensions)}
        )
        measures = "before", "after", "expected", "excess"
        return retain(
            most_general.select(
                period_col, fixed_dims.alias("fixed"), *dimensions, *measures
            )
        )


def _is_fixed(index: int) -> Column:
    return F.getbit("_fixed", F.lit(index)) == 1


def _expand_grouping_sets(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Emit each row once per grouping set, nulling dimensions outside its ``_fixed`` bitmask."""
    masks = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(dimensions) - 1)))
    masked_cols = {
        name: F.when(_is_fixed(index), F.col(name))
        for index, name in enumerate(dimensions)
    }
    return df.withColumn("_fixed", masks).withColumns(masked_cols)


def _aggregate_cube(
    df: DataFrame, period_col: str, dimensions: Sequence[str], value_col: str
) -> DataFrame:
    """Sum ``value_col`` per cube cell for the previous and current period.

    Each sum contributes to its own period and the next, which handles cells missing from either.
    """

    def sum_at_lag(lag: int) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("_lag") == lag, F.col("_sum")))).cast(
            "double"
        )

    finest_grain = df.filter(all_not_null(period_col, value_col)).groupBy(
        period_col, *dimensions
    )
    return (
        _expand_grouping_sets(
            finest_grain.agg(F.sum(value_col).alias("_sum")), dimensions
        )
        .withColumn("_lag", F.explode(F.lit([0, 1])))
        .groupBy(
            (F.col(period_col) + F.col("_lag")).alias(period_col), "_fixed", *dimensions
        )
        .agg(sum_at_lag(lag=1).alias("before"), sum_at_lag(lag=0).alias("after"))
    )


def _find_subsumed_cells(
    cells: DataFrame, period_col: str, dimensions: Sequence[str]
) -> DataFrame:
    """Return the cells with an ancestor in ``cells`` that deviates in the same direction."""
    mask = F.col("_fixed")
    cell_mask = F.col("_cell")["_fixed"]
    keyed_cells = cells.withColumn("_cell", F.struct(period_col, "_fixed", *dimensions))
    ancestors = _expand_grouping_sets(keyed_cells, dimensions).filter(
        (mask.bitwiseAND(cell_mask) == mask) & (mask < cell_mask)
    )
    matched = join_groups(
        ancestors, cells, [period_col, "_fixed", "_is_rise", *dimensions], "semi"
    )
    return matched.select("_cell.*")
