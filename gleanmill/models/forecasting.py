"""Daily forecasts for many related time series."""

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HALF_LIFE_WEEKS = 12
# Prior scale of the weekly change, as a fraction of the series level.
TYPICAL_GROWTH_RATE = 0.02

_EPSILON = 1e-12


def forecast_daily(
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    start: date,
    n_days: int,
) -> DataFrame:
    """Return a ``forecast`` of daily ``value_col`` sums per key, for ``n_days`` from ``start``.

    Only rows before ``start`` are used, and missing days count as 0. Individual series are noisy,
    so the trend and weekly seasonality are fitted to their total and allocated proportionally to
    each key. Recent weeks get more weight. Keys without history produce no rows.
    """
    offset = F.datediff(date_col, F.lit(start))
    week = F.floor(offset / 7)
    weighted_df = history.filter(offset < 0).select(
        *keys,
        week.alias("week"),
        F.pmod(offset, F.lit(7)).alias("weekday"),
        F.zeroifnull(F.col(value_col) * F.pow(2.0, week / HALF_LIFE_WEEKS)).alias(
            "mass"
        ),
    )
    weekday_aggs = [
        F.sum(F.when(F.col("weekday") == i, F.col("mass"))) for i in range(7)
    ]
    weekly_df = weighted_df.groupBy("week").agg(
        F.sum("mass").alias("mass"), F.array(*weekday_aggs).alias("weekdays")
    )
    first_week, first_moment, sum_squares, *weekday_sums = weekly_df.agg(
        F.min("week"),
        F.sum(F.col("mass") * F.col("week")),
        F.sum(
            F.try_divide(
                F.col("mass") ** 2, F.pow(2.0, F.col("week") / HALF_LIFE_WEEKS)
            )
        ),
        *[F.zeroifnull(F.sum(F.col("weekdays")[i])) for i in range(7)],
    ).first()

    weighted_sum = sum(weekday_sums)
    factors = [0.0] * n_days
    if weighted_sum > 0:
        totals = _forecast_weekly_totals(
            first_week,
            weighted_sum,
            first_moment,
            sum_squares,
            weeks_ahead=(n_days + 6) // 7,
        )
        factors = [
            totals[i // 7] * weekday_sums[i % 7] / weighted_sum**2
            for i in range(n_days)
        ]
    daily_factors = [
        F.struct(
            F.lit(start + timedelta(days=i)).alias(date_col),
            F.lit(factor).alias("factor"),
        )
        for i, factor in enumerate(factors)
    ]
    return (
        weighted_df.groupBy(*keys)
        .agg(F.sum("mass").alias("mass"))
        .select(*keys, "mass", F.inline(F.array(*daily_factors)))
        .select(*keys, date_col, (F.col("mass") * F.col("factor")).alias("forecast"))
    )


def _forecast_weekly_totals(
    first_week: int,
    weighted_sum: float,
    first_moment: float,
    sum_squares: float,
    weeks_ahead: int,
) -> list[float]:
    """Extrapolate a weighted ridge regression on the totals of weeks ``first_week`` to -1.

    The penalty is the relative residual variance of the unregularized fit divided by the squared
    typical growth rate. This preserves a clear trend but shrinks the slope towards zero when the
    history is short or noisy.
    """
    weeks = np.arange(first_week, 0)
    weights = 2.0 ** (weeks / HALF_LIFE_WEEKS)
    mean_week = np.average(weeks, weights=weights)
    level = weighted_sum / weights.sum()
    sxy = first_moment - mean_week * weighted_sum
    sxx = np.sum(weights * (weeks - mean_week) ** 2) + _EPSILON
    relative_rss = max(sum_squares - level * weighted_sum - sxy**2 / sxx, 0) / level**2
    # Two points always fit a line exactly, so their relative variance defaults to 1.
    residual_variance = (relative_rss + _EPSILON) / (len(weeks[2:]) + _EPSILON)
    slope = sxy / (sxx + residual_variance / TYPICAL_GROWTH_RATE**2)
    return np.maximum(
        level + slope * (np.arange(weeks_ahead) - mean_week), 0.0
    ).tolist()
