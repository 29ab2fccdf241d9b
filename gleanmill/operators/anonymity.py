"""k-anonymity by local recoding: each row is generalized only as much as necessary."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanmill.operators.joins import join_groups
from gleanmill.operators.union import union_by_name
from gleanmill.scratch import materialize, temporary_steps


def coarsen(
    df: DataFrame,
    columns: Sequence[str],
    steps: Sequence[Mapping[str, Column]],
    min_size: int,
) -> DataFrame:
    """Generalize the quasi-identifier ``columns`` until each group has at least ``min_size`` rows.

    The ``steps`` are cumulative, and each replaces some of the columns. After each step, pending
    rows are grouped using null-safe equality, and every large enough group is emitted with its
    ``mask_level`` and ``group_size``. Rows still pending after the last step are suppressed.
    The steps run on distinct value combinations, so the input rows are joined only once.
    """
    original_key = F.struct(*columns).alias("_original")
    meets_min_size = F.col("group_size") >= min_size
    with temporary_steps() as persist_result:
        counts = df.groupBy(original_key).agg(F.count("*").alias("_n"))
        pending_df, anonymized_dfs = counts.select("*", "_original.*"), []
        for level, step in enumerate([{}, *steps]):
            generalized_cols = {
                name: expr.cast(df.schema[name].dataType) for name, expr in step.items()
            }
            pending_df = pending_df.withColumns(
                generalized_cols | {"mask_level": F.lit(level)}
            )
            group_sizes = pending_df.groupBy(*columns).agg(
                F.sum("_n").alias("group_size")
            )
            sized_df = materialize(join_groups(pending_df, group_sizes, columns))
            anonymized_dfs.append(sized_df.filter(meets_min_size).drop("_n"))
            pending_df = sized_df.filter(~meets_min_size).drop("group_size")
        mapping_df = persist_result(union_by_name(anonymized_dfs))
    return (
        df.select("*", original_key)
        .drop(*columns)
        .join(mapping_df, "_original")
        .drop("_original")
    )
