"""Trends in event volume and value over time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.columns import all_not_null
from gleanmill.functions.times import month_start
from gleanmill.operators.distributions import distribution_shift
from gleanmill.operators.joins import Lookup, enrich
from gleanmill.operators.summaries import summarize
from gleanmill.operators.timeseries import trend
from gleanmill.plans.activity.events import read_distinct_events
from gleanmill.scratch import materialize
from gleanmill.sources import read_table


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of event count, distinct accounts and value by month, event type and segment.

    Events are pre-aggregated by account, month and type before the join and the cube's eightfold
    row expansion.
    """
    month = month_start("ts").alias("event_month")
    account_totals = summarize(
        read_distinct_events(
            spark, data_dir, "account_id", month, "event_type", "value"
        ),
        ["account_id", "event_month", "event_type"],
        {"events": F.count("*"), "value": F.sum("value")},
    )
    segment_lookup = Lookup(
        read_table(spark, data_dir, "accounts"), "account_id", ["segment"]
    )
    measures = {
        "n_events": F.sum("events"),
        "n_accounts": F.count_distinct("account_id"),
        "total_value": F.sum("value").cast("double"),
    }
    dimensions = ["event_month", "event_type", "segment"]
    return summarize(
        enrich(account_totals, [segment_lookup]), dimensions, measures, totals="cube"
    )


def hourly_event_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly value per event type, with running total, 24-hour moving average and growth."""
    events = read_distinct_events(spark, data_dir, "event_type", "ts", "value")
    return trend(
        events, ["event_type"], "ts", timedelta(hours=1), "value", periods=24
    ).select(
        "event_type",
        F.col("period_start").alias("hour_start"),
        F.col("total_value").cast("double"),
        F.col("running_total").cast("double"),
        "moving_mean",
        "growth",
    )


def monthly_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each event type's value distribution.

    ``drift`` is the two-sample Kolmogorov-Smirnov statistic: 0 if the distributions are identical,
    1 if they do not overlap, and null if the previous month has no data.
    """
    month = month_start("ts").alias("month")
    events = read_distinct_events(spark, data_dir, "event_type", month, "value")
    # Count each value twice: in its own month, and as the baseline for the next month.
    is_baseline = F.col("months_later") == 1
    counts = summarize(
        events.filter(all_not_null("month", "value"))
        .withColumn("months_later", F.explode(F.lit([0, 1])))
        .withColumn("event_month", F.add_months("month", "months_later")),
        ["event_type", "event_month", "value"],
        {"n_current": F.count_if(~is_baseline), "n_previous": F.count_if(is_baseline)},
    )
    return (
        distribution_shift(materialize(counts), ["event_type", "event_month"], "value")
        .filter(F.col("n_current") > 0)
        .withColumnsRenamed({"n_current": "n_values", "shift": "drift"})
    )
