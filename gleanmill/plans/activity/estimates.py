"""Low-cost, single-pass approximate statistics over the raw event log, including duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.columns import all_not_null
from gleanmill.functions.json_values import get_string_member
from gleanmill.functions.times import month_start, seconds_between, week_start
from gleanmill.operators.profiling import profile
from gleanmill.operators.sketches import (
    approx_quantiles,
    distinct_sketch,
    frequent_values,
)
from gleanmill.scratch import create_scratch_folder
from gleanmill.sources import publish, read_table, spread

DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
DELAY_RANK_ERROR = 0.001
DOMINANT_SHARE = 0.01


def profile_activity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the event log, with approximate distinct counts and quartiles."""
    return profile(read_table(spark, data_dir, "activity_log"))


def approx_unique_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct active accounts per day, week and month.

    Publishes one HyperLogLog sketch of at most 16 kB per day to ``daily_sketches``. All three
    grains are computed from those sketches alone.
    """
    output_dir = output_dir or create_scratch_folder(spark, "activity")
    sketches = (
        read_table(spark, data_dir, "activity_log")
        .filter(all_not_null("ts", "account_id"))
        .groupBy(F.to_date("ts").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            distinct_sketch("account_id").alias("accounts"),
        )
    )
    return estimate_accounts_per_period(
        publish(sketches, f"{output_dir}/daily_sketches")
    )


def estimate_accounts_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge stored daily sketches into one estimate per day, week and month."""
    period_starts = {
        "day": F.col("day"),
        "week": week_start("day"),
        "month": month_start("day"),
    }
    return (
        daily_sketches.withColumns(period_starts)
        .unpivot(["n_rows", "accounts"], list(period_starts), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("n_accounts"),
        )
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of ingestion delay, in seconds, per arrival date."""
    delay = seconds_between("ts", "received_at").cast("double")
    quantiles = approx_quantiles("delay", DELAY_QUANTILES.values(), DELAY_RANK_ERROR)
    return (
        read_table(spark, data_dir, "activity_log")
        .filter(all_not_null("ts"))
        .select(F.to_date("received_at").alias("received_on"), delay.alias("delay"))
        .groupBy("received_on")
        .agg(
            F.count("*").alias("n_rows"),
            F.max("delay").alias("max_delay"),
            *[quantiles[i].alias(name) for i, name in enumerate(DELAY_QUANTILES)],
        )
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts and products that appear in at least 1% of the log, with approximate counts."""
    keys = F.create_map(
        F.lit("account"),
        F.col("account_id").cast("string"),
        F.lit("sku"),
        get_string_member("props", "sku"),
    )
    events = spread(read_table(spark, data_dir, "activity_log"))
    key_occurrences = events.select(F.explode(keys).alias("key_kind", "key_value"))
    return frequent_values(key_occurrences, ["key_kind"], "key_value", DOMINANT_SHARE)
