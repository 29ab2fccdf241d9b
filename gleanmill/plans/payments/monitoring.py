"""Data quality and availability monitoring for payment feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.numbers import ratio
from gleanmill.functions.times import seconds_between
from gleanmill.operators.dedup import deduplicate
from gleanmill.operators.sampling import sample_per_group
from gleanmill.operators.timeseries import find_gaps
from gleanmill.operators.union import union_by_name
from gleanmill.plans.payments.loading import read_payment_records
from gleanmill.plans.payments.records import ACCEPTED, INCOMPLETE, MALFORMED
from gleanmill.scratch import materialize
from gleanmill.sources import read_table

MAX_NORMAL_GAP = timedelta(hours=6)
AUDIT_SAMPLE_SIZE = 50


def feed_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, incomplete, duplicate and new records per feed and arrival date.

    A payment's first accepted record across all feeds is new; later ones are duplicates.
    """
    route = F.col("route")
    records = materialize(
        read_payment_records(spark, data_dir).select(
            "feed", "received_at", "record_id", "payment_id", route
        )
    )
    accepted = records.filter(route == ACCEPTED).drop("route")
    first_records = deduplicate(accepted, ["payment_id"], ["received_at", "record_id"])
    return (
        union_by_name([records, first_records.withColumn("is_first", F.lit(True))])
        .groupBy("feed", F.to_date("received_at").alias("received_on"))
        .agg(
            F.count(route).alias("n_records"),
            F.count_if(route == MALFORMED).alias("n_malformed"),
            F.count_if(route == INCOMPLETE).alias("n_incomplete"),
            (F.count_if(route == ACCEPTED) - F.count("is_first")).alias("n_repeated"),
            F.count("is_first").alias("n_new"),
            ratio(F.count_if(route != ACCEPTED), F.count(route)).alias("bad_share"),
        )
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than six hours in each feed, with the backlog size on recovery."""
    records = read_table(spark, data_dir, "raw_records")
    return find_gaps(records, ["feed"], "received_at", MAX_NORMAL_GAP).select(
        "feed",
        F.col("gap_start").alias("silent_from"),
        F.col("gap_end").alias("silent_until"),
        ratio(seconds_between("gap_start", "gap_end"), F.lit(3600)).alias(
            "silent_hours"
        ),
        F.col("n_at_end").alias("n_backlog"),
    )


def sample_records_for_audit(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Sample 50 records per feed for manual audit, with sampling weights for extrapolation."""
    records = read_table(spark, data_dir, "raw_records").drop("fmt")
    sample = sample_per_group(records, ["feed"], "record_id", AUDIT_SAMPLE_SIZE, seed)
    return sample.withColumnRenamed("group_rows", "feed_rows")
