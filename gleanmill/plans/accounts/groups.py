"""Account ownership hierarchies and behavioural clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.columns import all_not_null
from gleanmill.models.clustering import fit_clusters
from gleanmill.operators.hierarchy import find_roots, sum_subtrees
from gleanmill.operators.joins import join_groups
from gleanmill.operators.union import union_by_name
from gleanmill.plans.activity.events import read_distinct_events
from gleanmill.plans.orders.documents import read_distinct_orders
from gleanmill.scratch import materialize
from gleanmill.sources import read_table

N_CLUSTERS = 5


def account_group_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's root owner, and the size and total balance of that owner's group.

    An account in or below an ownership cycle has no root and is flagged ``is_cyclic``.
    """
    accounts = read_table(spark, data_dir, "accounts")
    account_roots = find_roots(accounts, "account_id", "parent_id")
    group_totals = (
        account_roots.filter(all_not_null("root_id"))
        .join(accounts, "account_id")
        .groupBy("root_id")
        .agg(F.count("*").alias("group_size"), F.sum("balance").alias("group_balance"))
    )
    return join_groups(account_roots, group_totals, ["root_id"]).select(
        "account_id",
        "root_id",
        F.col("depth").cast("int"),
        "group_size",
        F.col("group_balance").cast("double"),
        F.col("root_id").isNull().alias("is_cyclic"),
    )


def roll_up_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the balances of each account and all its descendants in the ownership hierarchy.

    ``n_owned`` and ``consolidated_balance`` are null for accounts in or below an ownership cycle.
    """
    accounts = read_table(spark, data_dir, "accounts")
    return sum_subtrees(accounts, "account_id", "parent_id", "balance").select(
        "account_id",
        (F.col("size") - 1).alias("n_owned"),
        F.col("total").cast("double").alias("consolidated_balance"),
    )


def cluster_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign accounts to five clusters based on their event, purchase and order counts.

    The counts are log-scaled so that a few outliers do not dominate the clustering.
    Clusters are numbered from least to most active.
    """
    is_purchase = (F.col("event_type") == "purchase").alias("is_purchase")
    accounts = read_table(spark, data_dir, "accounts").select("account_id")
    events = read_distinct_events(spark, data_dir, "account_id", is_purchase)
    activity = (
        union_by_name([events, read_distinct_orders(spark, data_dir, "account_id")])
        .groupBy("account_id")
        .agg(
            F.count("event_id").alias("n_events"),
            F.count_if("is_purchase").alias("n_purchases"),
            F.count("order_id").alias("n_orders"),
        )
    )
    counts = materialize(accounts.join(activity, "account_id", "left").fillna(0))
    features = [F.log1p(name) for name in ("n_events", "n_purchases", "n_orders")]
    return counts.withColumn("cluster_id", fit_clusters(counts, features, N_CLUSTERS))
