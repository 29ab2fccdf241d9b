"""Survival analysis for right-censored time-to-event data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanmill.functions.columns import all_not_null


def survival_curve(
    df: DataFrame, keys: Sequence[str], duration: str, event_observed: str
) -> DataFrame:
    """Estimate the Kaplan-Meier survival probability for each key and ``duration``.

    Censored observations stay in the risk set (``n_waiting``) through their duration, where they
    are counted in ``n_open``. Dropping them would bias durations downward. Durations are whole
    periods, such as days, so window size depends on the time span rather than the row count.
    Rows with a null duration are dropped, and a null ``event_observed`` is treated as censored.
    """
    n_events = F.count_if(event_observed)
    event_counts = (
        df.filter(all_not_null(duration))
        .groupBy(*keys, duration)
        .agg(n_events.alias("n_ended"), (F.count("*") - n_events).alias("n_open"))
    )
    window = Window.partitionBy(*keys).orderBy(duration)
    n_removed = F.col("n_ended") + F.col("n_open")
    n_at_risk = F.sum(n_removed).over(
        Window.partitionBy(*keys).orderBy(F.desc(duration))
    )
    conditional_survival = 1 - F.col("n_ended") / F.col("n_waiting")
    return event_counts.withColumn("n_waiting", n_at_risk).withColumn(
        "share_waiting", F.product(conditional_survival).over(window)
    )
