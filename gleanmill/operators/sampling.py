"""Reproducible random sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanmill.operators.joins import join_groups
from gleanmill.operators.summaries import top_n
from gleanmill.scratch import materialize


def sample_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    sample_size: int,
    seed: int = 0,
) -> DataFrame:
    """Uniformly sample ``sample_size`` rows from each group, keeping smaller groups in full.

    The sample depends only on ``seed`` and the unique ids, not on row order or partitioning. Each
    row gets its group's size in ``group_rows`` and a ``weight``, the number of rows it represents.
    Only the ids are ranked; the other columns are joined back for the sampled rows.
    """
    sort_key = F.xxhash64(F.lit(seed), id_col)
    sampled_ids = top_n(
        df.select(*group_cols, id_col), group_cols, [sort_key, id_col], sample_size
    )
    group_sizes = df.groupBy(*group_cols).agg(F.count("*").alias("group_rows"))
    sample_lookup = materialize(
        join_groups(sampled_ids, group_sizes, group_cols).select(id_col, "group_rows")
    )
    weight = F.col("group_rows") / F.least("group_rows", F.lit(sample_size))
    return df.join(sample_lookup, id_col).select(
        *df.columns, "group_rows", weight.alias("weight")
    )
