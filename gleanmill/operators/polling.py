"""Allocate a polling budget across randomly changing sources to maximize freshness.

A source that changes ``c`` times a day and is polled ``p`` times a day, both at random times, is
fresh for a fraction ``p / (p + c)`` of the time. The weighted sum of these fractions is maximized
at ``p = max(0, multiplier * sqrt(weight * c) - c)``, with the multiplier that exactly spends the
budget (Azar et al., "Tractable near-optimal policies for crawling", PNAS 2018).

The polled sources form a prefix when sorted by ``c / weight``. Spending the budget on any other
prefix requires a higher multiplier, so the correct one is the minimum over all prefixes. This takes
two running sums and no iteration. Large groups are split into slices to compute the sums.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanmill.functions.numbers import finite
from gleanmill.operators.joins import join_groups
from gleanmill.operators.ordered import OrderedGroups, running_sum
from gleanmill.scratch import temporary_steps


def share_polls(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    weight_col: str,
    change_rate_col: str,
    budget: float,
) -> DataFrame:
    """Add a ``poll_rate`` for each source, such that each group's rates sum to ``budget``.

    Rates and budget use the same time unit. Every row is kept. A source gets 0 if it changes too
    fast for its weight, or if its weight or change rate is not positive and finite. Null keys form
    their own group. ``df`` is read several times, so it should be materialized.
    """
    if budget <= 0:
        raise ValueError("the budget must be positive")
    change_rate = F.col(change_rate_col).cast("double")
    is_valid = (finite(weight_col) > 0) & (finite(change_rate) > 0)
    sqrt_weighted_rate = F.when(is_valid, F.sqrt(F.col(weight_col) * change_rate))
    sources = df.filter(is_valid).select(
        *keys,
        id_col,
        change_rate_col,
        sqrt_weighted_rate.alias("_need"),
        (change_rate / F.col(weight_col)).alias("_cost")
    )
    with temporary_steps() as materialize_result:
        prefix_sums = OrderedGroups(sources, keys, ["_cost", id_col]).scan(
            sources, _needs=running_sum("_need"), _changes=running_sum(change_rate)
        )
        multiplier = F.min((budget + F.col("_changes")) / F.col("_needs"))
        multipliers_df = materialize_result(
            prefix_sums.groupBy(*keys).agg(multiplier.alias("_level"))
        )
    poll_rate = F.greatest(
        F.col("_level") * sqrt_weighted_rate - change_rate, F.lit(0.0)
    )
    return (
        join_groups(df, multipliers_df, keys)
        .withColumn("poll_rate", poll_rate)
        .drop("_level")
    )
