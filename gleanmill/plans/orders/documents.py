"""Flatten nested order documents into tables.

Overlapping API responses produce exact duplicates of some documents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.columns import ColumnOrName
from gleanmill.functions.times import month_label
from gleanmill.operators.flatten import flatten_records
from gleanmill.operators.joins import Lookup, enrich
from gleanmill.operators.validation import build_null_checks, set_aside
from gleanmill.scratch import create_scratch_folder
from gleanmill.sources import publish, read_table

_TOTAL_TYPE = "decimal(25,2)"


def read_distinct_orders(
    spark: SparkSession, data_dir: str, *columns: ColumnOrName
) -> DataFrame:
    """Read ``order_id`` and the given columns, deduplicated. Only those columns are shuffled."""
    return (
        read_table(spark, data_dir, "order_docs")
        .select("order_id", *columns)
        .distinct()
    )


def read_distinct_lines(
    spark: SparkSession, data_dir: str, *columns: ColumnOrName
) -> DataFrame:
    """Read ``order_id``, ``line_no`` and the given line or order columns, deduplicated."""
    return (
        read_table(spark, data_dir, "order_docs")
        .select("*", F.posexplode("order_lines").alias("line_no", "line"))
        .select("*", "line.*")
        .select("order_id", "line_no", *columns)
        .distinct()
    )


def order_total() -> Column:
    """Return the exact sum of quantity * price over an order's complete lines, or null if none."""

    def add_line_amount(total: Column, line: Column) -> Column:
        amount = line["quantity"] * line["unit_price"]
        return F.coalesce(total + amount, total, amount).cast(_TOTAL_TYPE)

    return F.aggregate("order_lines", F.lit(None).cast(_TOTAL_TYPE), add_line_amount)


def flatten_order_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each document into one row per order line, keeping documents with no lines."""
    return flatten_records(
        read_table(spark, data_dir, "order_docs"), {"order_lines": "line_no"}
    )


def load_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ``order_lines`` fact table, enriched with product category and account segment.

    The table is partitioned by month. Lines missing a product, quantity, price or order time are
    written to ``quarantine``.
    """
    output_dir = output_dir or create_scratch_folder(spark, "orders")
    required_cols = ["sku", "quantity", "unit_price", "placed_at"]
    lines = read_distinct_lines(
        spark, data_dir, "account_id", "currency", *required_cols
    )
    valid_lines, rejected_lines = set_aside(lines, build_null_checks(*required_cols))
    lookups = [
        Lookup(read_table(spark, data_dir, "products"), "sku", ["category"]),
        Lookup(read_table(spark, data_dir, "accounts"), "account_id", ["segment"]),
    ]
    facts = enrich(valid_lines, lookups).select(
        "order_id",
        "line_no",
        F.to_date("placed_at").alias("order_date"),
        "account_id",
        "segment",
        "sku",
        "category",
        "quantity",
        "currency",
        (F.col("quantity") * F.col("unit_price")).cast("double").alias("amount"),
        month_label("placed_at").alias("order_month"),
    )
    publish(rejected_lines, f"{output_dir}/quarantine")
    key_cols = ["order_id", "line_no"]
    published = publish(
        facts, f"{output_dir}/order_lines", key_cols, partition_by=["order_month"]
    )
    return published.drop("order_month")
