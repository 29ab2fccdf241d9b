"""Customer and product rankings: top N, RFM scoring and ABC classification."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.columns import all_not_null
from gleanmill.functions.numbers import to_money
from gleanmill.operators.distributions import classify_by_share, score_by_rank
from gleanmill.operators.summaries import summarize, top_n
from gleanmill.scratch import materialize
from gleanmill.sources import read_table

TOP_CUSTOMERS = 5
RFM_LEVELS = 5
ABC_LIMITS = {"A": Fraction(80, 100), "B": Fraction(95, 100)}


def top_customers_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by balance per nation, breaking ties by ascending key."""
    customers = read_table(spark, data_dir, "customer").dropna(subset=["c_acctbal"])
    ranked = top_n(
        customers, ["c_nationkey"], [F.desc("c_acctbal"), "c_custkey"], TOP_CUSTOMERS
    )
    return ranked.select("c_custkey", "c_nationkey", "place", "c_name", "c_acctbal")


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM).

    Scores are quintiles across all customers. Recency is measured in days before the latest order
    date of any customer.
    """
    orders = read_table(spark, data_dir, "orders").filter(
        all_not_null("o_custkey", "o_orderdate")
    )
    measures = {
        "last_day": F.unix_date(F.to_date(F.max("o_orderdate"))),
        "n_orders": F.count("*"),
        "value": F.zeroifnull(F.sum(to_money("o_totalprice"))),
    }
    customers = materialize(summarize(orders, ["o_custkey"], measures))
    scores = {
        "r_score": F.col("last_day"),
        "f_score": F.col("n_orders"),
        "m_score": F.col("value"),
    }
    reference_day = customers.agg(F.max("last_day")).scalar()
    return score_by_rank(customers, scores, RFM_LEVELS).select(
        "o_custkey",
        (reference_day - F.col("last_day")).alias("recency_days"),
        "n_orders",
        F.col("value").cast("double").alias("total_value"),
        *scores,
    )


def abc_product_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify parts by cumulative gross revenue: A for the top 80%, B the next 15%, C the rest."""
    lines = read_table(spark, data_dir, "lineitem").filter(all_not_null("l_partkey"))
    parts = summarize(
        lines, ["l_partkey"], {"gross_value": F.sum(to_money("l_extendedprice"))}
    )
    sold_parts = materialize(parts.filter(F.col("gross_value") > 0))
    return classify_by_share(
        sold_parts, "gross_value", "l_partkey", ABC_LIMITS, rest="C"
    ).select(
        "l_partkey",
        F.col("gross_value").cast("double"),
        "place",
        "cumulative_share",
        F.col("share_class").alias("abc_class"),
    )
