"""Deduplicate by key, using map-side aggregation to reduce hot keys before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanmill.functions.columns import ColumnOrName, as_column


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    keep: str = "first",
    count_col: str | None = None,
) -> DataFrame:
    """Keep the ``first`` or ``last`` row for each key, sorted by ``order_by`` ascending.

    In both modes, non-null ``order_by`` values are preferred over nulls. Null keys form their own
    group. Ties are broken arbitrarily, so tied rows should be exact duplicates. If given,
    ``count_col`` holds the key's row count before deduplication.
    """
    order_cols = [as_column(column) for column in order_by]
    if keep == "first":
        agg_func = F.min_by
        sort_key = [expr for column in order_cols for expr in (column.isNull(), column)]
    elif keep == "last":
        agg_func, sort_key = F.max_by, order_cols
    else:
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")

    values = F.struct(*[name for name in df.columns if name not in keys])
    selected_row = agg_func(values, F.struct(*sort_key))
    deduped = df.groupBy(*keys).agg(
        selected_row.alias("_row"), F.count("*").alias("_n")
    )
    output_cols = [
        name if name in keys else F.col("_row")[name].alias(name) for name in df.columns
    ]
    return deduped.select(
        *output_cols, *([F.col("_n").alias(count_col)] if count_col else [])
    )


def merge_fields(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    fields: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **measures: ColumnOrName,
) -> DataFrame:
    """Merge each key's rows into one, taking the last non-null value of every field.

    Nulls sort first in ``order_by``. ``measures`` are additional aggregates computed per key.
    """
    sort_key = F.struct(*order_by)
    latest_values = [
        F.max_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(name)
        for name in fields
    ]
    extra_aggs = [as_column(measure).alias(name) for name, measure in measures.items()]
    return df.groupBy(*keys).agg(*latest_values, *extra_aggs)
