"""Customer journey analytics: sessions, event paths, funnels, retention and attribution."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.columns import evaluate_once, all_not_null
from gleanmill.functions.json_values import get_string_member
from gleanmill.operators.engagement import (
    funnel,
    rolling_distinct,
    transitions,
    weekly_retention,
)
from gleanmill.operators.joins import asof_join
from gleanmill.operators.sequences import frequent_paths, place_in_sessions
from gleanmill.operators.sweeps import concurrency
from gleanmill.operators.timeseries import sessionize
from gleanmill.plans.activity.events import read_distinct_events
from gleanmill.scratch import materialize, temporary_steps
from gleanmill.sources import read_table

SESSION_GAP = timedelta(minutes=30)
ATTRIBUTION_WINDOW = timedelta(days=7)
FUNNEL_STEPS = {"n_viewed": "view", "n_clicked": "click", "n_purchased": "purchase"}
ACTIVITY_WINDOW_DAYS = {"active_1d": 1, "active_7d": 7, "active_30d": 30}


def sessionize_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's events, splitting on inactivity gaps of more than 30 minutes."""
    events = read_distinct_events(spark, data_dir, "account_id", "ts").filter(
        all_not_null("account_id")
    )
    return sessionize(events, ["account_id"], "ts", SESSION_GAP)


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak and mean number of concurrent sessions per day, for capacity planning.

    A session stays open until it times out, 30 minutes after its last event. Days with no open
    sessions are omitted.
    """
    sessions = sessionize_activity(spark, data_dir)
    sessions_with_timeout = sessions.withColumn(
        "timeout", F.col("session_end") + SESSION_GAP
    )
    daily_concurrency = concurrency(
        sessions_with_timeout, "session_start", "timeout", timedelta(days=1)
    )
    summary = daily_concurrency.withColumn("period_start", F.to_date("period_start"))
    return summary.toDF("event_date", "peak_sessions", "peak_at", "mean_sessions")


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and timings of transitions between event types, including session exits."""
    events = materialize(
        read_distinct_events(spark, data_dir, "account_id", "ts", "event_type")
    )
    transition_stats = transitions(
        events, "account_id", "ts", "event_id", "event_type", SESSION_GAP
    )
    return transition_stats.withColumnsRenamed(
        {"next_kind": "next_type", "n": "n_events"}
    )


def mine_event_paths(
    spark: SparkSession, data_dir: str, min_sessions: int = 10, min_percent: int = 2
) -> DataFrame:
    """Mine frequent sequences of event types within sessions, allowing gaps between steps.

    ``support`` is the fraction of all sessions containing a path, and ``confidence`` the fraction
    among those containing its prefix (all but the last step). Events with a null type extend a
    session but are excluded from paths.
    """
    with temporary_steps() as keep:
        events = read_distinct_events(spark, data_dir, "account_id", "ts", "event_type")
        events = materialize(events.filter(all_not_null("account_id", "ts")))
        sessionized = place_in_sessions(
            events, ["account_id"], "ts", "event_id", SESSION_GAP
        )
        session_key = ["account_id", "session"]
        min_support = Fraction(min_percent, 100)
        paths = frequent_paths(
            sessionized, session_key, "place", "event_type", min_sessions, min_support
        )
        return keep(paths.withColumnRenamed("n_sequences", "n_sessions"))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts that view, then click, then purchase within each day."""
    events = read_table(spark, data_dir, "activity_log").withColumn(
        "event_date", F.to_date("ts")
    )
    step_counts = funnel(
        events, ["event_date"], "account_id", "ts", "event_type", FUNNEL_STEPS
    )
    return step_counts.withColumn(
        "conversion", F.col("n_purchased") / F.col("n_viewed")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention rates for cohorts of accounts first seen in the same week."""
    return weekly_retention(
        read_table(spark, data_dir, "activity_log"), "account_id", "ts"
    )


def rolling_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active account counts per date over trailing 1-, 7- and 30-day windows."""
    events = read_table(spark, data_dir, "activity_log")
    counts = rolling_distinct(events, "account_id", "ts", ACTIVITY_WINDOW_DAYS)
    return counts.withColumnRenamed("date", "event_date")


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the account's last campaign click in the preceding seven days."""
    is_click = F.col("event_type") == "click"
    is_purchase = F.col("event_type") == "purchase"
    events = materialize(
        read_table(spark, data_dir, "activity_log")
        .filter(is_click | is_purchase)
        .withColumn(
            "campaign",
            evaluate_once(F.when(is_click, get_string_member("props", "campaign"))),
        )
        .filter(is_purchase | all_not_null("campaign"))
        .drop("received_at", "props")
        .distinct()
    )
    purchases = events.filter(is_purchase).select(
        "event_id", "account_id", "value", "ts"
    )
    touchpoints = events.filter(all_not_null("campaign")).select(
        "account_id",
        F.col("event_id").alias("touch_id"),
        "campaign",
        F.col("ts").alias("touch_ts"),
    )
    attributed_purchases = asof_join(
        purchases,
        touchpoints,
        ["account_id"],
        ("ts", "touch_ts"),
        "touch_id",
        ATTRIBUTION_WINDOW,
    )
    return attributed_purchases.drop("ts", "touch_ts")
