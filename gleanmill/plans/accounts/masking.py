"""Mask accounts and their orders for analysts using pseudonymization and k-anonymity."""

import os
import secrets
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.columns import all_not_null
from gleanmill.functions.text import pseudonymize
from gleanmill.functions.times import month_start
from gleanmill.operators.anonymity import coarsen
from gleanmill.operators.validation import (
    ForeignKey,
    Predicate,
    Unique,
    enforce,
    not_null,
    validate,
)
from gleanmill.plans.orders.documents import read_distinct_orders
from gleanmill.scratch import materialize, create_scratch_folder, temporary_steps
from gleanmill.sources import TableSet, read_table

SECRET_VARIABLE = "GLEANMILL_SECRET"
DESCRIPTION = ["territory", "postcode", "segment"]


def publish_masked_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str | None = None,
    min_group: int = 10,
) -> DataFrame:
    """Publish k-anonymous ``accounts`` and their ``orders`` with pseudonymized account ids.

    Quasi-identifiers are generalized until ``min_group`` accounts share them: the postcode is
    truncated, then postcode, segment and territory are nulled in turn. Accounts whose group is still
    too small are suppressed with their orders. Returns the released accounts with order counts.

    Pseudonyms are deterministic for a given ``secret``, which defaults to the GLEANMILL_SECRET
    environment variable. A secret is required when ``output_dir`` is set.
    """
    secret = secret or os.environ.get(SECRET_VARIABLE)
    if output_dir and not secret:
        raise ValueError(
            f"a lasting release needs a secret; pass one or set {SECRET_VARIABLE}"
        )
    tables = TableSet(spark, output_dir or create_scratch_folder(spark, "masked"))
    generalization_steps = [{"postcode": F.substring("postcode", 1, 4)}]
    generalization_steps += [
        {name: F.lit(None)} for name in ("postcode", "segment", "territory")
    ]
    with temporary_steps():
        accounts = read_table(spark, data_dir, "accounts").select(
            "account_id", *DESCRIPTION
        )
        masked_accounts = materialize(
            coarsen(accounts, DESCRIPTION, generalization_steps, min_group).withColumn(
                "pseudonym",
                pseudonymize("account_id", secret or _get_ephemeral_secret()),
            )
        )
        month = month_start("placed_at").alias("order_month")
        orders = (
            read_distinct_orders(
                spark, data_dir, "account_id", month, "currency", "order_lines"
            )
            .filter(all_not_null("account_id"))
            .join(masked_accounts, "account_id")
            .select("pseudonym", "order_month", "currency", "order_lines")
        )
        accounts = tables.replace(
            "accounts", _obscure_row_order(masked_accounts.drop("account_id"))
        )
        orders = tables.replace("orders", _obscure_row_order(orders))
    _validate_release(accounts, orders, min_group)
    tables.publish()

    order_counts = orders.groupBy("pseudonym").agg(F.count("*").alias("n_orders"))
    summary = accounts.join(order_counts, "pseudonym", "left").fillna({"n_orders": 0})
    return summary.select(
        "pseudonym", "mask_level", *DESCRIPTION, "group_size", "n_orders"
    )


@cache
def _get_ephemeral_secret() -> str:
    """Return a random secret for temporary releases, cached for the application's lifetime."""
    return secrets.token_hex()


def _obscure_row_order(df: DataFrame) -> DataFrame:
    """Rebalance and sort by pseudonym so a row's file and position do not leak its account id."""
    return df.hint("rebalance", "pseudonym").sortWithinPartitions("pseudonym")


def _validate_release(accounts: DataFrame, orders: DataFrame, min_group: int) -> None:
    groups = accounts.groupBy("mask_level", *DESCRIPTION, "group_size").count()
    has_valid_size = (F.col("count") >= min_group) & (
        F.col("count") == F.col("group_size")
    )
    account_fk = ForeignKey("pseudonym", accounts, "pseudonym")
    enforce(
        validate(groups, {"group_is_large": Predicate(has_valid_size)}, weight="count"),
        validate(accounts, {"pseudonym_unique": Unique(["pseudonym"])}),
        validate(
            orders,
            {"pseudonym_filled": not_null("pseudonym"), "account_exists": account_fk},
        ),
    )
