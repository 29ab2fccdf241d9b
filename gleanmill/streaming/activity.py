"""Streaming tables built from event files that arrive in ``received_at`` order.

An event is on time if it arrives within ten minutes of its event time. Windows, sessions and pairs
use only on-time events. That rule depends on the event alone, so results are independent of file
and batch boundaries, and a device with clock skew cannot close windows early.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.columns import ColumnOrName, evaluate_once, all_not_null
from gleanmill.functions.json_values import get_string_member
from gleanmill.functions.times import format_duration, period_number, to_ntz
from gleanmill.operators.joins import Lookup, enrich
from gleanmill.operators.timeseries import window_metrics
from gleanmill.plans.activity.journeys import SESSION_GAP
from gleanmill.session import get_shuffle_partitions
from gleanmill.sources import SCHEMAS, read_table
from gleanmill.streaming.arrivals import (
    EVENT_TIME,
    append_to_table,
    drop_replays,
    scale_to_exact_time,
    read_file_stream,
    with_event_time,
)

ALLOWED_DELAY = timedelta(minutes=10)
PURCHASE_WINDOW = timedelta(minutes=30)
SALES_SLIDE = timedelta(minutes=15)

_SCHEMA = SCHEMAS["activity_log"]


def _delay() -> Column:
    return F.col("received_at") - F.col("ts")


def _is_on_time() -> Column:
    return _delay().between(timedelta(0), ALLOWED_DELAY).eqNullSafe(True)


def _deduplicate_on_time_events(
    events: DataFrame, *columns: ColumnOrName, exact_time: bool = False
) -> DataFrame:
    """Return deduplicated on-time events with the given columns."""
    on_time = events.filter(_is_on_time()).select("event_id", "ts", *columns)
    return drop_replays(on_time, ["event_id"], "ts", ALLOWED_DELAY, exact_time)


def _aggregate_hourly_windows(
    df: DataFrame,
    key: str,
    count_measure: dict[str, Column],
    slide: timedelta | None = None,
) -> DataFrame:
    measures = count_measure | {"total_value": F.sum("value").cast("double")}
    windows = window_metrics(df, [key], EVENT_TIME, timedelta(hours=1), measures, slide)
    bounds = [to_ntz(name).alias(name) for name in ("window_start", "window_end")]
    return windows.select(*bounds, key, *measures)


def ingest_events(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append every event to ``events`` exactly once, flagging late arrivals.

    Deduplication is watermarked on arrival time, so no event is dropped because of its event time.
    """
    raw_events = read_file_stream(spark, landing_dir, _SCHEMA, files_per_batch)
    events = drop_replays(raw_events, ["event_id"], "received_at", ALLOWED_DELAY).drop(
        EVENT_TIME
    )
    flagged = events.withColumn(
        "is_late", (_delay() > F.lit(ALLOWED_DELAY)).eqNullSafe(True)
    )
    return append_to_table(flagged, output_dir, "events")


def track_hourly_activity(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the count and total value per event type to ``hourly`` as each hourly window closes.

    One query reads each input file, deduplicates the events and writes them to two partitions of
    ``routed``: ``route=set_aside`` holds events that are not on time, unchanged, and
    ``route=on_time`` holds only the three columns needed for the hourly aggregation.
    """
    raw_events = read_file_stream(spark, landing_dir, _SCHEMA, files_per_batch)
    is_set_aside = F.col("route") == "set_aside"

    def null_if_on_time(*names: str) -> dict[str, Column]:
        return {name: F.when(is_set_aside, F.col(name)) for name in names}

    routed = (
        raw_events.withColumn(
            "route", F.when(_is_on_time(), "on_time").otherwise("set_aside")
        )
        .withColumns(null_if_on_time("account_id", "props"))
        .transform(drop_replays, ["event_id"], "received_at", ALLOWED_DELAY)
        .withColumns(null_if_on_time("event_id", "received_at"))
        .drop(EVENT_TIME)
    )
    append_to_table(routed, output_dir, "routed", partition_by=["route"])

    # The routed files are not ordered by time, so read all new files in a single batch. State is
    # one row per hour and event type, regardless of backlog size.
    routed_stream = spark.readStream.schema(routed.schema).parquet(
        f"{output_dir}/routed"
    )
    watermarked = with_event_time(
        routed_stream.filter(~is_set_aside), "ts", ALLOWED_DELAY
    )
    hourly = _aggregate_hourly_windows(
        watermarked, "event_type", {"n_events": F.count("*")}
    )
    return append_to_table(hourly, output_dir, "hourly")


def track_territory_sales(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    data_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append purchases per territory to ``territory_sales`` (1-hour windows, 15-minute slide).

    Territories come from the account table in ``data_dir``. Spark does not split skewed join keys
    in a stateful stream, so purchases are pre-aggregated per account and 15-minute window.
    """
    events = read_file_stream(spark, landing_dir, _SCHEMA, files_per_batch)
    account_totals = (
        _deduplicate_on_time_events(
            events.filter(F.col("event_type") == "purchase"), "account_id", "value"
        )
        .groupBy("account_id", F.window(EVENT_TIME, format_duration(SALES_SLIDE)))
        .agg(F.count("*").alias("n"), F.sum("value").alias("value"))
        .select("account_id", F.window_time("window").alias(EVENT_TIME), "n", "value")
    )
    # Cache accounts partitioned and sorted by the join key to avoid a read and shuffle per batch.
    accounts = read_table(spark, data_dir, "accounts").select("account_id", "territory")
    accounts = accounts.repartition(get_shuffle_partitions(spark), "account_id")
    accounts = accounts.sortWithinPartitions("account_id").persist()
    try:
        enriched = enrich(
            account_totals, [Lookup(accounts, "account_id", ["territory"])]
        )
        sales = _aggregate_hourly_windows(
            enriched, "territory", {"n_purchases": F.sum("n")}, SALES_SLIDE
        )
        return append_to_table(sales, output_dir, "territory_sales")
    finally:
        accounts.unpersist()


def track_sessions(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each account's sessions to ``sessions`` once no further event can extend them."""
    events = read_file_stream(spark, landing_dir, _SCHEMA, files_per_batch)
    gap = format_duration(scale_to_exact_time(SESSION_GAP))
    sessions = (
        _deduplicate_on_time_events(
            events.filter(all_not_null("account_id")), "account_id", exact_time=True
        )
        .groupBy("account_id", F.session_window(EVENT_TIME, gap))
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.count("*").alias("n_events"),
        )
        .drop("session_window")
    )
    return append_to_table(sessions, output_dir, "sessions")


def pair_clicks_with_purchases(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join clicks to purchases by account and SKU within 30 minutes, and append to ``pairs``.

    The join key includes the purchase's 30-minute time bucket, and each click is replicated to its
    own bucket and the next. This spreads a hot account across tasks and avoids comparing its
    events across an entire backlog.
    """
    raw_events = read_file_stream(spark, landing_dir, _SCHEMA, files_per_batch)

    def build_join_side(event_type: str) -> DataFrame:
        events = (
            raw_events.filter(
                (F.col("event_type") == event_type) & F.col("account_id").isNotNull()
            )
            .withColumn("sku", evaluate_once(get_string_member("props", "sku")))
            .filter(all_not_null("sku"))
        )
        renames = {
            "event_id": f"{event_type}_id",
            "ts": f"{event_type}_ts",
            EVENT_TIME: f"{event_type}_time",
        }
        deduplicated = _deduplicate_on_time_events(
            events, "account_id", "sku", "value", exact_time=True
        )
        time_bucket = period_number("ts", PURCHASE_WINDOW)
        return deduplicated.withColumn("period", time_bucket).withColumnsRenamed(
            renames
        )

    period = F.col("period")
    click_time = F.col("click_time")
    pairs = (
        build_join_side("click")
        .drop("value")
        .withColumn("period", F.explode(F.array(period, period + 1)))
        .join(build_join_side("purchase"), ["account_id", "sku", "period"])
        .filter(
            F.col("purchase_time").between(
                click_time, click_time + F.lit(scale_to_exact_time(PURCHASE_WINDOW))
            )
        )
        .select(
            "click_id",
            "purchase_id",
            "account_id",
            "sku",
            "click_ts",
            "purchase_ts",
            "value",
        )
    )
    return append_to_table(pairs, output_dir, "pairs")
