"""Route streaming payment records to the payments and quarantine tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.operators.union import union_by_name
from gleanmill.plans.payments.records import ACCEPTED, PAYMENT_FIELDS, parse_payments
from gleanmill.sources import SCHEMAS, read_written, write_table
from gleanmill.streaming.arrivals import (
    process_available,
    create_checkpointed_writer,
    read_file_stream,
)

_PAYMENT_COLUMNS = [
    "record_id",
    "feed",
    "received_at",
    "route",
    *PAYMENT_FIELDS,
    "batch",
]


def _route_records(records: DataFrame, batch_id: int) -> dict[str, DataFrame]:
    records = records.withColumn("batch", F.lit(batch_id).cast("long"))
    is_accepted = F.col("route") == ACCEPTED
    return {
        "payments": records.filter(is_accepted).select(*_PAYMENT_COLUMNS),
        "quarantine": records.filter(~is_accepted).select(
            "fmt", "raw", "reason", *_PAYMENT_COLUMNS
        ),
    }


def route_payments(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append accepted records to ``payments`` and all others to ``quarantine``; return their union.

    Each batch is parsed once and written as one partition of each table. Writes are idempotent: a
    retry after a crash overwrites those partitions, so no record is lost or duplicated.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            for name, df in _route_records(batch_df, batch_id).items():
                path = f"{output_dir}/{name}"
                write_table(
                    df, path, partition_by=["batch"], mode="overwrite", regroup=False
                )
        finally:
            batch_df.unpersist()

    raw_records = read_file_stream(
        spark, landing_dir, SCHEMAS["raw_records"], files_per_batch
    )
    records = parse_payments(raw_records)
    process_available(
        spark,
        create_checkpointed_writer(records, output_dir, "payments").foreachBatch(
            write_batch
        ),
    )

    routed = union_by_name(
        read_written(spark, f"{output_dir}/{name}", df.schema)
        for name, df in _route_records(records, 0).items()
    )
    return routed.select("record_id", "feed", "route", *PAYMENT_FIELDS).drop("memo")
