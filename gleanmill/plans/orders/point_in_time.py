"""Point-in-time joins of orders to exchange rates and account attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.columns import all_not_null
from gleanmill.functions.times import instant
from gleanmill.operators.joins import asof_join, join_groups
from gleanmill.operators.union import union_by_name
from gleanmill.plans.accounts.changes import read_account_states
from gleanmill.plans.orders.documents import read_distinct_orders, order_total
from gleanmill.scratch import materialize
from gleanmill.sources import read_table


def get_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the as-of exchange ``rate`` for each ``currency`` and ``day`` with an order."""
    day = F.to_date("placed_at").alias("day")
    days = read_table(spark, data_dir, "order_docs").select("currency", day).distinct()
    quotes = read_table(spark, data_dir, "fx_rates").filter(all_not_null("rate"))
    return asof_join(
        materialize(days), quotes, ["currency"], ("day", "rate_date"), "rate_id"
    )


def convert_order_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each order to the home currency at the latest rate as of its order date.

    A later quote for the same date supersedes an earlier one. Rates are looked up once per currency
    and day, which avoids grouping the orders by the low-cardinality currency key.
    """
    day = F.to_date("placed_at").alias("day")
    rates = get_daily_rates(spark, data_dir)
    orders = read_distinct_orders(
        spark, data_dir, "currency", day, order_total().alias("amount")
    )
    return join_groups(orders, rates, ["currency", "day"]).select(
        "order_id",
        "currency",
        F.col("amount").cast("double"),
        "rate_date",
        "rate",
        F.round(F.col("amount") * F.col("rate"), 2).cast("double").alias("home_amount"),
    )


def segment_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its account's territory and segment as of the order time.

    ``basis`` identifies the source: the latest ``change`` before the order, or the ``base``
    table if there was none. It is ``deleted`` or ``none`` when no values were in effect.
    """
    attributes = ["territory", "segment"]
    changes = read_account_states(spark, data_dir).withColumn(
        "basis", F.when(F.col("is_deleted"), "deleted").otherwise("change")
    )
    # Treat base rows as the earliest change to avoid a separate join.
    base = read_table(spark, data_dir, "accounts").select("account_id", *attributes)
    base = base.withColumns(
        {"changed_at": instant("0001-01-01"), "basis": F.lit("base")}
    )

    orders = materialize(
        read_distinct_orders(spark, data_dir, "account_id", "placed_at")
    )
    states = union_by_name([base, changes])
    enriched = asof_join(
        orders, states, ["account_id"], ("placed_at", "changed_at"), "seq"
    )
    return enriched.select(*orders.columns, "basis", *attributes).fillna(
        {"basis": "none"}
    )
