"""Compact small event files into larger ones, clustered for fast lookups by account."""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.errors import DataQualityError
from gleanmill.sources import SCHEMAS, TableSet, read_files

CLUSTERING_COLUMNS = ["account_id", "ts", "event_id"]

_SCHEMA = SCHEMAS["activity_log"]


def compact_events(
    spark: SparkSession, landing_dir: str, output_dir: str, rows_per_file: int = 100_000
) -> DataFrame:
    """Compact all landing files into ``events``, globally sorted by account and time.

    The ``index`` table stores each file's row count and min/max account id. Both tables are
    published once the row counts reconcile; landing files are not modified. Returns the events with
    their ``data_file``. Writes at most twice the minimum number of files for ``rows_per_file``.
    """
    raw_events = read_files(
        spark, landing_dir, "parquet", _SCHEMA, recursiveFileLookup="true"
    )
    n_landed = raw_events.count()
    # Partitioning on the row id too lets duplicates of a single event span multiple files.
    clustered = (
        raw_events.withColumn("_row", F.monotonically_increasing_id())
        .repartitionByRange(
            max(math.ceil(n_landed / rows_per_file), 1), *CLUSTERING_COLUMNS, "_row"
        )
        .drop("_row")
        .sortWithinPartitions(*CLUSTERING_COLUMNS)
    )
    tables = TableSet(spark, output_dir)
    events = tables.replace("events", clustered, maxRecordsPerFile=str(rows_per_file))
    events = events.withColumn("data_file", F.col("_metadata.file_path"))
    index = events.groupBy("data_file").agg(
        F.count("*").alias("n_rows"),
        F.min("account_id").alias("least_account_id"),
        F.max("account_id").alias("greatest_account_id"),
    )
    n_written = (
        tables.replace("index", index).agg(F.zeroifnull(F.sum("n_rows"))).first()[0]
    )
    if n_written != n_landed:
        raise DataQualityError(
            f"{n_landed} events landed, but {n_written} were written"
        )
    tables.publish()
    return events


def look_up_account_events(
    spark: SparkSession, compacted_dir: str, account_id: int
) -> DataFrame:
    """Read one account's compacted events, using the min/max index for file skipping."""
    is_in_range = F.lit(account_id).between(
        F.col("least_account_id"), F.col("greatest_account_id")
    )
    candidate_files = (
        TableSet(spark, compacted_dir).read("index").filter(is_in_range).collect()
    )
    events = spark.read.schema(_SCHEMA).parquet(
        *[unquote(row.data_file) for row in candidate_files]
    )
    return events.filter(F.col("account_id") == account_id)
