"""Data quality checks and profiling for the sales warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.operators.joins import Lookup, enrich
from gleanmill.operators.profiling import profile
from gleanmill.operators.union import union_by_name
from gleanmill.operators.validation import (
    AllReferenced,
    ForeignKey,
    Predicate,
    Unique,
    not_null,
    validate,
)
from gleanmill.sources import read_table


def validate_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the line items and orders that violate each of seven integrity rules."""
    lines = read_table(spark, data_dir, "lineitem")
    orders = read_table(spark, data_dir, "orders")
    key_rules = {
        "line_key_unique": Unique(["l_orderkey", "l_linenumber"]),
        "part_exists": ForeignKey(
            "l_partkey", read_table(spark, data_dir, "part"), "p_partkey"
        ),
    }
    # Pre-aggregate lines by order and ship date so a very large order does not skew the join.
    is_positive = (F.col("l_quantity") > 0) & ~F.isnan("l_quantity")
    shipments = lines.groupBy(
        "l_orderkey", "l_shipdate", is_positive.alias("is_positive")
    ).count()
    lookup = Lookup(
        orders, "o_orderkey", ["o_orderdate"], on="l_orderkey", found_col="has_order"
    )
    shipment_rules = {
        "shipdate_filled": not_null("l_shipdate"),
        "quantity_positive": Predicate(F.col("is_positive")),
        "order_exists": Predicate(F.col("has_order")),
        "shipped_after_order": Predicate(F.col("l_shipdate") >= F.col("o_orderdate")),
        "order_has_lines": AllReferenced(
            F.when(F.col("has_order"), F.col("l_orderkey")), orders
        ),
    }
    enriched = enrich(shipments, [lookup], check=False)
    return union_by_name(
        [validate(lines, key_rules), validate(enriched, shipment_rules, weight="count")]
    )


def profile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ``orders`` column with exact null and distinct counts, moments and quartiles."""
    return profile(read_table(spark, data_dir, "orders"), exact=True)
