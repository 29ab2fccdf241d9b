"""Streaming alerts from meter reading files."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gleanmill.sources import SCHEMAS
from gleanmill.streaming.arrivals import append_to_table, read_file_stream
from gleanmill.streaming.drift import DriftRule, detect_drift

# Depots upload in bulk, so readings can arrive this far out of order.
ALLOWED_DELAY = timedelta(days=3)
# The limit's margin keeps floating-point noise from raising an alert for a sum of exactly 5.
POWER_RULE = DriftRule(
    n_baseline=48, max_pause=timedelta(hours=24), slack=0.5, limit=5.000001
)


def watch_meters(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append to ``alerts`` when a meter's power drifts high or low, or it is inactive for a day.

    A meter's baseline is its first 48 readings after each inactivity gap. Each alert is appended
    once, as soon as any meter reports a reading timestamped more than three days after it.
    """
    readings = read_file_stream(
        spark, landing_dir, SCHEMAS["readings"], files_per_batch
    )
    alerts = detect_drift(
        readings, "series", "ts", "y", "reading_id", POWER_RULE, ALLOWED_DELAY
    )
    return append_to_table(alerts, output_dir, "alerts")
