"""Data profiling: column statistics, text patterns and key overlap between sources."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from gleanmill.functions.columns import alias_columns, matching_condition_names, quoted
from gleanmill.functions.numbers import finite
from gleanmill.operators.distributions import compute_column_quantiles
from gleanmill.operators.sketches import distinct_sketch, merge_group_key
from gleanmill.operators.union import union_sources

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
# A KLL sketch of this size has a rank error of about 0.15%.
QUANTILE_SKETCH_SIZE = 2000

_SUMMARY_STATS = ("min_value", "max_value", "mean_value", "stddev_value")


def _unpivot_statistics(
    df: DataFrame, statistics: dict[str, dict[str, Column]]
) -> DataFrame:
    rows = [
        F.struct(F.lit(name).alias("column_name"), *alias_columns(columns))
        for name, columns in statistics.items()
    ]
    return df.select(F.array(*rows).alias("rows")).select(F.inline_outer("rows"))


def _count_distinct(df: DataFrame, value_cols: dict[str, Column]) -> DataFrame:
    """Compute the exact ``n_distinct`` per ``column_name`` in one scan, omitting all-null ones."""
    alias_to_name = {f"_{i}": name for i, name in enumerate(value_cols)}
    column_name = F.coalesce(
        *[
            F.when(F.col(alias).isNotNull(), name)
            for alias, name in alias_to_name.items()
        ]
    )
    return (
        df.select(
            *[value_cols[name].alias(alias) for alias, name in alias_to_name.items()]
        )
        .groupingSets([[alias] for alias in alias_to_name], *alias_to_name)
        .count()
        .groupBy(column_name.alias("column_name"))
        .agg(F.count("*").alias("n_distinct"))
    )


def profile(
    df: DataFrame, columns: Sequence[str] | None = None, exact: bool = False
) -> DataFrame:
    """Return row, null and distinct counts per column, plus moments and quartiles if numeric.

    NaN and infinite values count as null. Distinct counts and quartiles are estimated in a single
    scan unless ``exact`` is set, which shuffles every distinct value.
    """
    value_cols, numeric_cols = {}, {}
    for name in columns or df.columns:
        data_type = df.schema[name].dataType
        is_float = isinstance(data_type, FloatType | DoubleType)
        value_cols[name] = finite(quoted(name)) if is_float else quoted(name)
        if isinstance(data_type, NumericType):
            numeric_cols[name] = value_cols[name].cast("double")
    null_double = F.lit(None).cast("double")
    # Shift by the first row's value so the standard deviation of large, close values stays precise.
    shifts = dict(zip(numeric_cols, df.select(*numeric_cols.values()).first() or ()))

    def build_partial_aggs(name: str) -> Column:
        aggs = {"n_rows": F.count("*"), "n": F.count(value_cols[name])}
        if not exact:
            aggs["distinct"] = distinct_sketch(value_cols[name])
        if name in numeric_cols:
            value = numeric_cols[name]
            shifted = value - (shifts.get(name) or 0.0)
            aggs |= {"min": F.min(value), "max": F.max(value), "sum": F.sum(value)}
            aggs |= {"offsets": F.sum(shifted), "squares": F.sum(shifted * shifted)}
            if not exact:
                aggs["ranks"] = F.kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE)
        return F.struct(*alias_columns(aggs)).alias(name)

    def build_summary_stats(name: str) -> dict[str, Column]:
        partial = quoted(name)
        n_rows, n = (F.zeroifnull(F.sum(partial[field])) for field in ("n_rows", "n"))
        statistics = {"n_rows": n_rows, "n_nulls": n_rows - n}
        if name not in numeric_cols:
            return statistics | dict.fromkeys(_SUMMARY_STATS, null_double)
        sum_sq_dev = F.sum(partial["squares"]) - F.try_divide(
            F.sum(partial["offsets"]) ** 2, n
        )
        stddev = F.sqrt(F.try_divide(F.abs(sum_sq_dev), n - 1))
        mean = F.try_divide(F.sum(partial["sum"]), n)
        numeric_stats = [F.min(partial["min"]), F.max(partial["max"]), mean, stddev]
        return statistics | dict(zip(_SUMMARY_STATS, numeric_stats))

    def build_approx_stats(name: str) -> dict[str, Column]:
        partial = quoted(name)
        statistics = {
            "n_distinct": F.hll_sketch_estimate(F.hll_union_agg(partial["distinct"]))
        }
        if name not in numeric_cols:
            return statistics | dict.fromkeys(QUARTILES, null_double)
        sketch = F.kll_merge_agg_double(partial["ranks"], QUANTILE_SKETCH_SIZE)
        return statistics | {
            label: F.when(
                F.sum(partial["n"]) > 0,
                F.kll_sketch_get_quantile_double(sketch, F.lit(p)),
            )
            for label, p in QUARTILES.items()
        }

    partials_df = df.groupBy(merge_group_key()).agg(
        *map(build_partial_aggs, value_cols)
    )
    if exact:
        quartiles = compute_column_quantiles(
            df, numeric_cols or dict.fromkeys(value_cols, null_double), QUARTILES
        )
        report = (
            _unpivot_statistics(
                partials_df, {name: build_summary_stats(name) for name in value_cols}
            )
            .join(_count_distinct(df, value_cols), "column_name", "left")
            .join(quartiles, "column_name", "left")
            .fillna({"n_distinct": 0})
        )
    else:
        statistics = {
            name: build_summary_stats(name) | build_approx_stats(name)
            for name in value_cols
        }
        report = _unpivot_statistics(partials_df, statistics)
    return report.select(
        "column_name", "n_rows", "n_nulls", "n_distinct", *_SUMMARY_STATS, *QUARTILES
    )


def text_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and an ``example`` for each ``column_name`` and text ``pattern``.

    In a pattern, ``9`` stands for a run of digits, ``a`` for a run of letters and a space for a
    run of whitespace. Other characters are unchanged. The example is the minimum value.
    """
    pattern = F.col("value")
    for regex, symbol in {
        r"[\p{L}\p{M}]+": "a",
        "[0-9]+": "9",
        r"[\s\p{Z}]+": " ",
    }.items():
        pattern = F.regexp_replace(pattern, regex, symbol)
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", pattern.alias("pattern"))
        .agg(F.count("*").alias("n_rows"), F.min("value").alias("example"))
    )


def key_overlap(sources: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return ``n_keys`` and ``n_rows`` by the exact combination of ``sources`` a key appears in."""
    keys_df = union_sources(
        {name: df.select(key).dropna() for name, df in sources.items()}, "_in"
    )
    source_names = matching_condition_names(
        {name: F.bool_or(F.col("_in") == name) for name in sources}
    )
    return (
        keys_df.groupBy(key)
        .agg(source_names.alias("sources"), F.count("*").alias("_rows"))
        .groupBy("sources")
        .agg(F.count("*").alias("n_keys"), F.sum("_rows").alias("n_rows"))
    )
