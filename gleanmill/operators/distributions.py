"""Exact order statistics for groups of any size.

Spark's ``percentile`` holds all of a group's distinct values in one task. These operators
aggregate to value counts first and then rank them one slice of the sort order at a time.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanmill.functions.columns import alias_columns, all_not_null, sum_of
from gleanmill.functions.numbers import finite, ratio
from gleanmill.operators.joins import join_groups
from gleanmill.operators.ordered import OrderedGroups, group_sum, running_sum
from gleanmill.operators.sketches import approx_quantiles
from gleanmill.scratch import materialize

# Half-width of the band around each quantile, as a fraction of all values.
_QUANTILE_BAND = 0.002


def compute_distribution(
    df: DataFrame, by: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Return one row per group and distinct non-null value, with its rank in the group.

    ``n_below`` counts the lower values and ``n_values`` is the group's total count. ``weight``
    names an optional column of frequency weights.
    """
    non_null_df = df.filter(all_not_null(value))
    counts = non_null_df.groupBy(*by, value).agg(F.sum(weight or F.lit(1)).alias("_n"))
    ranked = OrderedGroups(non_null_df, by, [value]).scan(
        counts, _so_far=running_sum("_n"), n_values=group_sum("_n")
    )
    return ranked.select(
        *by, value, (F.col("_so_far") - F.col("_n")).alias("n_below"), "n_values"
    )


def _value_at(value: str, position: Column) -> Column:
    """Aggregate ``compute_distribution`` output to the value at a zero-based sorted position."""
    return F.max(F.when(F.col("n_below") <= position, F.col(value)))


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Compute the named quantiles per group, interpolating linearly at position ``p * (n - 1)``."""

    def interpolate_quantile(p: float) -> Column:
        position = (F.col("n_values") - 1) * p
        lower = _value_at(value, F.floor(position)).cast("double")
        upper = _value_at(value, F.ceil(position)).cast("double")
        return lower + (upper - lower) * F.max(position % 1)

    columns = {name: interpolate_quantile(p) for name, p in quantiles.items()}
    return (
        compute_distribution(df, by, value, weight)
        .groupBy(*by)
        .agg(*alias_columns(columns))
    )


def compute_column_quantiles(
    df: DataFrame, columns: Mapping[str, Column], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``exact_quantiles`` for whole columns of finite doubles, one row per ``column_name``.

    A first pass estimates a narrow band around each quantile. Values outside the bands are then
    rounded down to the upper bound of the preceding band. This preserves ranks within each band
    and leaves only about 1% of the distinct values to shuffle.
    """
    band_edges = [
        min(max(p + sign * _QUANTILE_BAND, 0.0), 1.0)
        for p in sorted(quantiles.values())
        for sign in (-1, 1)
    ]
    sketches = [
        F.struct(
            F.count(value), approx_quantiles(value, band_edges, _QUANTILE_BAND / 2)
        )
        for value in columns.values()
    ]

    def clamp_to_bands(value: Column, n_values: int, bounds: list[float]) -> Column:
        if (
            n_values * _QUANTILE_BAND / 2 < 2
        ):  # A band might not contain both interpolation points.
            return value
        bands = list(zip(bounds[::2], bounds[1::2]))
        clamped = [
            F.when(value >= low, F.least(value, F.lit(high))) for low, high in bands
        ]
        return F.coalesce(*reversed(clamped), F.when(value.isNotNull(), float("-inf")))

    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            clamp_to_bands(value, *sketch).alias("value"),
        )
        for (name, value), sketch in zip(columns.items(), df.agg(*sketches).first())
    ]
    counts = (
        df.select(F.inline(F.array(*column_structs)))
        .dropna()
        .groupBy("column_name", "value")
        .count()
    )
    return exact_quantiles(
        materialize(counts), ["column_name"], "value", quantiles, weight="count"
    )


def find_outliers(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    iqr_multiplier: float = 1.5,
    margin: float = 0.0,
) -> DataFrame:
    """Return rows outside Tukey's fences, with their ``side`` and their group's ``q1`` and ``q3``.

    The fences lie ``iqr_multiplier`` interquartile ranges beyond the quartiles of the finite
    values. An outlier must be more than ``margin`` beyond a fence.
    """
    finite_df = df.filter(finite(value).isNotNull())
    quartiles = exact_quantiles(finite_df, by, value, {"q1": 0.25, "q3": 0.75})
    fence_offset = (F.col("q3") - F.col("q1")) * iqr_multiplier
    side = F.when(F.col(value) < F.col("q1") - fence_offset - margin, "low").when(
        F.col(value) > F.col("q3") + fence_offset + margin, "high"
    )
    return (
        join_groups(finite_df, quartiles, by)
        .withColumn("side", side)
        .filter(all_not_null("side"))
    )


def score_by_rank(
    df: DataFrame, measures: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add a quantile score from 1 to ``levels`` for each measure.

    The score is ``1 + floor(levels * n_below / n_values)``, so ties get the same score. Only the
    score thresholds are collected to the driver, and the rows are scored without a join or a sort.
    """
    measure_structs = [
        F.struct(F.lit(name).alias("name"), measure.alias("value"))
        for name, measure in measures.items()
    ]
    unpivoted = df.select(F.inline(F.array(*measure_structs)))
    threshold_exprs = [
        F.max(
            F.when(
                F.col("n_below") * levels < F.col("n_values") * level, F.col("value")
            )
        )
        for level in range(1, levels)
    ]
    thresholds = dict(
        compute_distribution(unpivoted, ["name"], "value")
        .groupBy("name")
        .agg(F.array(*threshold_exprs))
        .collect()
    )

    def compute_score(name: str, measure: Column) -> Column:
        increments = [
            (measure > threshold).cast("int") for threshold in thresholds.get(name, [])
        ]
        return F.when(measure.isNotNull(), sum_of([F.lit(1), *increments]))

    return df.withColumns(
        {name: compute_score(name, measure) for name, measure in measures.items()}
    )


def classify_by_share(
    df: DataFrame,
    value: str,
    tie_break: str,
    thresholds: Mapping[str, Fraction],
    rest: str,
) -> DataFrame:
    """Rank by descending ``value``, adding ``place``, ``cumulative_share`` and ``share_class``.

    Each row gets the first class whose threshold exceeds the exact cumulative share of the
    preceding rows, or the default class ``rest`` if none does.
    """
    with_sort_key = df.withColumn("_falling", -F.col(value))
    ranked = OrderedGroups(with_sort_key, [], ["_falling", tie_break]).scan(
        with_sort_key,
        place=running_sum(F.lit(1)),
        _so_far=running_sum(value),
        _total=group_sum(value),
    )
    preceding_sum = F.col("_so_far") - F.col(value)
    class_exprs = [
        F.when(
            preceding_sum * threshold.denominator
            < F.col("_total") * threshold.numerator,
            name,
        )
        for name, threshold in thresholds.items()
    ]
    return ranked.select(
        *df.columns,
        "place",
        ratio("_so_far", "_total").alias("cumulative_share"),
        F.coalesce(*class_exprs, F.lit(rest)).alias("share_class"),
    )


def distribution_shift(counts: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Compute the two-sample Kolmogorov-Smirnov statistic per group, as ``shift``.

    ``counts`` has one row per group and value, with its frequency in each sample as ``n_current``
    and ``n_previous``. The result includes both totals; ``shift`` is null if either is 0.
    """
    cumulative_counts = OrderedGroups(counts, by, [value]).scan(
        counts,
        _current=running_sum("n_current"),
        _all_current=group_sum("n_current"),
        _previous=running_sum("n_previous"),
        _all_previous=group_sum("n_previous"),
    )
    cdf_diff = F.abs(
        ratio("_current", "_all_current") - ratio("_previous", "_all_previous")
    )
    return cumulative_counts.groupBy(*by).agg(
        F.sum("n_current").alias("n_current"),
        F.sum("n_previous").alias("n_previous"),
        F.max(cdf_diff).alias("shift"),
    )
