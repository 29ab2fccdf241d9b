"""Maintain a daily activity summary with incremental batch runs.

The output directory contains:

* ``summary``: the table for downstream consumers, partitioned by ``event_date``.
* ``tallies``: each run's partial aggregates per day, event type and account. Distinct counts are
  not additive across runs, so a day is recomputed from these, without rereading old events.
* ``progress``: one checkpoint per completed run, holding its watermark (max ``received_at``).

A run overwrites only its own partial aggregates and the affected days, and writes its checkpoint
last. An interrupted run can safely be retried with the same run number.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.filesystem import Location
from gleanmill.functions.columns import all_not_null
from gleanmill.functions.times import instant, month_start
from gleanmill.scratch import create_scratch_folder
from gleanmill.sources import read_table, read_written, write_table

logger = logging.getLogger(__name__)

SUMMARY_SCHEMA = """
    event_date date, event_type string, n_events bigint, n_accounts bigint, total_value double,
    load_run int"""
_PARTIAL_AGGREGATE_SCHEMA = """
    event_date date, event_type string, account_id bigint, n_events bigint, value decimal(22,2),
    month date, run int"""


def update_daily_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    received_before: str | None = None,
) -> DataFrame:
    """Update the daily summary with events received since the last run, and return it.

    Late-arriving events update the summary for their event date. If the log is still being
    written, set ``received_before`` to a time up to which it is known to be complete.
    """
    output_dir = output_dir or create_scratch_folder(spark, "activity")
    events = read_table(spark, data_dir, "activity_log")
    if received_before:
        events = events.filter(F.col("received_at") < instant(received_before))
    load_new_events(events, output_dir)
    return read_daily_activity(spark, output_dir)


def read_daily_activity(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the daily summary. ``load_run`` identifies the run that last wrote each day."""
    return read_written(spark, f"{output_dir}/summary", SUMMARY_SCHEMA)


def load_new_events(events: DataFrame, output_dir: str) -> None:
    """Run one incremental load of the ``events`` received after the last watermark."""
    spark = events.sparkSession
    checkpoint_dir = f"{output_dir}/progress"
    completed_runs = [
        name for name in Location(spark, checkpoint_dir).children() if name.isdigit()
    ]
    run = 1
    if completed_runs:
        run += int(completed_runs[-1])
        previous_watermark = Location(
            spark, f"{checkpoint_dir}/{completed_runs[-1]}"
        ).read_text()
        events = events.filter(F.col("received_at") > instant(previous_watermark))

    events = events.withColumn("event_date", F.to_date("ts"))
    batch_stats = events.agg(
        F.max("received_at").cast("string"), F.collect_set("event_date")
    )
    watermark, days = batch_stats.first()
    if watermark is None:
        return
    if days:
        _write_partial_aggregates(
            events.filter(F.col("received_at") <= instant(watermark)), output_dir, run
        )
        _recompute_daily_summary(spark, days, output_dir, run)
    Location(spark, f"{checkpoint_dir}/{run:08d}").create_text(watermark)
    logger.info(
        "run %d loaded arrivals up to %s into %d days", run, watermark, len(days)
    )


def _write_partial_aggregates(events: DataFrame, output_dir: str, run: int) -> None:
    # Duplicates share the original's received_at, so deduplicating within a run is sufficient.
    partial_aggregates = (
        events.filter(all_not_null("ts"))
        .select("event_id", "event_date", "event_type", "account_id", "value")
        .distinct()
        .groupBy("event_date", "event_type", "account_id")
        .agg(F.count("*").alias("n_events"), F.sum("value").alias("value"))
        .withColumns({"month": month_start("event_date"), "run": F.lit(run)})
    )
    write_table(
        partial_aggregates,
        f"{output_dir}/tallies",
        partition_by=["month", "run"],
        mode="overwrite",
    )


def _recompute_daily_summary(
    spark: SparkSession, days: list[date], output_dir: str, run: int
) -> None:
    months = {day.replace(day=1) for day in days}
    summary = (
        read_written(spark, f"{output_dir}/tallies", _PARTIAL_AGGREGATE_SCHEMA)
        .filter(F.col("month").isin(months) & F.col("event_date").isin(days))
        .groupBy("event_date", "event_type")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.count_distinct("account_id").alias("n_accounts"),
            F.sum("value").cast("double").alias("total_value"),
            F.lit(run).alias("load_run"),
        )
        # The output is small but spans many partition directories, so write it on all cores.
        .repartition(spark.sparkContext.defaultParallelism, "event_date")
    )
    path = f"{output_dir}/summary"
    write_table(
        summary, path, partition_by=["event_date"], mode="overwrite", regroup=False
    )
