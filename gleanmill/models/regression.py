"""Per-group linear regression that is robust to outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanmill.functions.numbers import finite
from gleanmill.operators.joins import join_groups
from gleanmill.operators.sketches import approx_quantiles

# Values more than this many interquartile ranges outside the quartiles are excluded from the fit.
OUTLIER_THRESHOLD = 3.0

_RANK_ERROR = 0.02


def estimate_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    x: str,
    y: str,
    is_training: Column,
    ridge: float = 1.0,
) -> DataFrame:
    """Add an ``estimate`` of ``y`` from a per-group regression on ``x``, fitted to training rows.

    ``x`` and ``y`` must be finite or null. ``ridge`` is added to the sum of squares of ``x``,
    which shrinks the slope when ``x`` has a narrow range. If ``x`` is null, the estimate is the
    group mean. Groups without training rows fall back to the median of all training rows.
    """
    training_df = df.filter(is_training & F.col(y).isNotNull()).select(
        *group_cols, x, y
    )
    quartiles_agg = approx_quantiles(y, [0.25, 0.75], _RANK_ERROR)
    quartiles = training_df.groupBy(*group_cols).agg(quartiles_agg.alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    outlier_margin = (q3 - q1) * OUTLIER_THRESHOLD
    coefficients = (
        join_groups(training_df, quartiles, group_cols)
        .filter(F.col(y).between(q1 - outlier_margin, q3 + outlier_margin))
        .groupBy(*group_cols)
        .agg(
            F.avg(y).alias("_mean"),
            F.regr_avgx(y, x).alias("_x"),
            F.regr_avgy(y, x).alias("_y"),
            F.try_divide(F.regr_sxy(y, x), F.regr_sxx(y, x) + ridge).alias("_slope"),
        )
    )
    prediction = F.col("_y") + F.col("_slope") * (F.col(x) - F.col("_x"))
    global_median = training_df.agg(approx_quantiles(y, [0.5], _RANK_ERROR)[0]).scalar()
    estimate = F.coalesce(finite(prediction), finite("_mean"), global_median)
    return join_groups(df, coefficients, group_cols).select(
        *df.columns, estimate.alias("estimate")
    )
