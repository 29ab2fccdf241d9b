"""Monthly product demand and market basket analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.times import month_start
from gleanmill.operators.baskets import item_pairs
from gleanmill.operators.joins import Lookup, enrich
from gleanmill.operators.summaries import pivot_table, summarize, top_n
from gleanmill.plans.orders.documents import read_distinct_lines, read_distinct_orders
from gleanmill.sources import read_table

TOP_PRODUCTS = 3
MIN_BASKETS = 3


def pivot_units_by_month(
    spark: SparkSession, data_dir: str, year: int = 2024, months: int = 6
) -> DataFrame:
    """Pivot net units per product into monthly columns for the first ``months`` of ``year``."""
    month_cols = {
        date(year, month, 1): f"m{year}_{month:02d}" for month in range(1, months + 1)
    }
    order_month = month_start("placed_at").alias("month")
    lines = read_distinct_lines(spark, data_dir, "sku", "quantity", order_month)
    return pivot_table(lines, ["sku"], "month", month_cols, F.sum("quantity"))


def top_products_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by net units per category and month, including ties."""
    month = month_start("placed_at").alias("order_month")
    lines = read_distinct_lines(spark, data_dir, month, "sku", "quantity").dropna()
    units = summarize(lines, ["order_month", "sku"], {"units": F.sum("quantity")})
    sales = enrich(
        units, [Lookup(read_table(spark, data_dir, "products"), "sku", ["category"])]
    )
    ranked = top_n(
        sales, ["order_month", "category"], [F.desc("units")], TOP_PRODUCTS, ties=True
    )
    return ranked.select("order_month", "sku", "category", "units", "place")


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products bought together in at least three orders, with confidence and lift.

    Baskets exclude returns and other lines without a positive quantity.
    """
    purchased_skus = F.filter("order_lines", lambda line: line["quantity"] > 0)["sku"]
    baskets = read_distinct_orders(spark, data_dir, purchased_skus.alias("skus"))
    pairs = item_pairs(baskets, "order_id", "skus", MIN_BASKETS)
    return pairs.withColumnsRenamed({"item_a": "sku_a", "item_b": "sku_b"})
