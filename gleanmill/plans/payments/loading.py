"""Parse raw feed messages and load them into the payments table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.times import month_label
from gleanmill.plans.payments.records import (
    ACCEPTED,
    PAYMENT_FIELDS,
    get_latest_payments,
    parse_payments,
)
from gleanmill.scratch import materialize, create_scratch_folder
from gleanmill.sources import SCHEMAS, publish, read_files, read_table, spread


def read_landed_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read raw JSON records from the landing directory, with their partition and source file.

    The directory is partitioned by month, e.g. ``folder_month=2024-01``. The ``source_file`` column
    traces a bad record back to the file it arrived in.
    """
    schema = f"{SCHEMAS['raw_records']}, folder_month string"
    return read_files(spark, landing_dir, "json", schema, source_col="source_file")


def read_payment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse all raw records, assigning each a ``route``."""
    return parse_payments(spread(read_table(spark, data_dir, "raw_records")))


def parse_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record with its typed fields and an ``is_malformed`` flag."""
    records = read_payment_records(spark, data_dir)
    return records.select("record_id", "fmt", "raw", "is_malformed", *PAYMENT_FIELDS)


def split_payment_records(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return each payment's latest version, and the rejected records with raw text and reason."""
    is_rejected = F.col("route") != ACCEPTED
    # Parsing is expensive, so materialize the result once for both outputs.
    records = materialize(
        read_payment_records(spark, data_dir).withColumn(
            "raw", F.when(is_rejected, F.col("raw"))
        )
    )
    metadata_cols = ["record_id", "feed", "received_at", "route"]
    rejected = records.filter(is_rejected).select(
        *metadata_cols, "reason", "fmt", "raw"
    )
    return (
        get_latest_payments(records.select(*PAYMENT_FIELDS, *metadata_cols)),
        rejected,
    )


def load_payment_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest version of every payment as ``payments``, partitioned by month.

    Malformed and incomplete records never overwrite a valid record. They are published as
    ``quarantine``, with their raw text and rejection reason.
    """
    output_dir = output_dir or create_scratch_folder(spark, "payments")
    latest, rejected = split_payment_records(spark, data_dir)
    publish(rejected, f"{output_dir}/quarantine")
    payments = latest.drop("received_at").withColumn(
        "paid_month", month_label("paid_at")
    )
    key_cols = ["payment_id"]
    published = publish(
        payments, f"{output_dir}/payments", key_cols, partition_by=["paid_month"]
    )
    return published.drop("paid_month")
