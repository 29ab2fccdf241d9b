"""Reports on revenue breakdowns and the drivers of revenue change."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleanmill.functions.numbers import ratio, to_money
from gleanmill.operators.engagement import monthly_bridge
from gleanmill.operators.joins import Lookup, enrich
from gleanmill.operators.summaries import summarize
from gleanmill.operators.survival import survival_curve
from gleanmill.sources import read_table


def _build_customer_lookups(spark: SparkSession, data_dir: str) -> list[Lookup]:
    """Build the lookups that resolve ``o_custkey`` to ``segment``, ``nation`` and ``region``."""
    customer = read_table(spark, data_dir, "customer").withColumnRenamed(
        "c_mktsegment", "segment"
    )
    nation = read_table(spark, data_dir, "nation").withColumnRenamed("n_name", "nation")
    region = read_table(spark, data_dir, "region").withColumnRenamed("r_name", "region")
    return [
        Lookup(customer, "c_custkey", ["c_nationkey", "segment"], on="o_custkey"),
        Lookup(nation, "n_nationkey", ["n_regionkey", "nation"], on="c_nationkey"),
        Lookup(region, "r_regionkey", ["region"], on="n_regionkey"),
    ]


def revenue_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line counts and discounted revenue by customer region and order year.

    Amounts are summed as decimals, so the result does not depend on row order. Lines with an
    unknown order or customer are grouped under null instead of being dropped.
    """
    net_price = to_money("l_extendedprice") * (1 - to_money("l_discount", digits=4))
    per_order = summarize(
        read_table(spark, data_dir, "lineitem"),
        ["l_orderkey"],
        {"n_lines": F.count("*"), "revenue": F.sum(net_price)},
    )
    orders = read_table(spark, data_dir, "orders").withColumn(
        "order_year", F.year("o_orderdate")
    )
    lookups = [
        Lookup(orders, "o_orderkey", ["o_custkey", "order_year"], on="l_orderkey"),
        *_build_customer_lookups(spark, data_dir),
    ]
    return summarize(
        enrich(per_order, lookups),
        ["region", "order_year"],
        {"n_lines": F.sum("n_lines"), "revenue": F.sum("revenue").cast("double")},
    )


def order_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, customers and order value by region, nation and segment, with subtotals.

    Orders are pre-aggregated per customer to avoid hot keys in the joins. Each customer belongs to
    one group per rollup level, so a plain count gives the number of distinct customers.
    """
    price = to_money("o_totalprice")
    per_customer = summarize(
        read_table(spark, data_dir, "orders"),
        ["o_custkey"],
        {"orders": F.count("*"), "prices": F.count(price), "value": F.sum(price)},
    )
    measures = {
        "n_orders": F.sum("orders"),
        "n_customers": F.count("o_custkey"),
        "total_value": F.sum("value").cast("double"),
        "mean_value": ratio(F.sum("value"), F.sum("prices")),
    }
    enriched = enrich(per_customer, _build_customer_lookups(spark, data_dir))
    return summarize(
        enriched, ["region", "nation", "segment"], measures, totals="rollup"
    )


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly order value changes by new, returning, retained and churned customers."""
    orders = read_table(spark, data_dir, "orders")
    bridge = monthly_bridge(
        orders, "o_custkey", "o_orderdate", to_money("o_totalprice")
    )
    amounts = [
        F.col(name).cast("double").alias(f"{name}_value") for name in bridge.columns[1:]
    ]
    return bridge.select(F.col("month").alias("order_month"), *amounts)


def time_to_next_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve of days until a customer's next order, per market segment.

    Each of a customer's order dates starts an interval. The last one is right-censored at the
    latest order date overall. ``share_waiting`` is the probability that an interval exceeds
    ``days``. Unknown customers get a null segment, and orders with a null customer or date do not
    start an interval.
    """
    day = F.to_date("o_orderdate").alias("day")
    orders = read_table(spark, data_dir, "orders").select("o_custkey", day)
    last_day = orders.agg(F.max("day")).scalar()
    next_day = F.lead("day").over(Window.partitionBy("o_custkey").orderBy("day"))
    duration = F.datediff(F.coalesce("next_day", last_day), "day").alias("days")
    intervals = (
        orders.dropna()
        .distinct()
        .withColumn("next_day", next_day)
        .select("o_custkey", duration, F.col("next_day").isNotNull().alias("ended"))
    )
    customer = read_table(spark, data_dir, "customer").withColumnRenamed(
        "c_mktsegment", "segment"
    )
    enriched = enrich(
        intervals, [Lookup(customer, "c_custkey", ["segment"], on="o_custkey")]
    )
    return survival_curve(enriched, ["segment"], "days", "ended")
