"""Discover candidate join keys between the source tables."""

from pyspark.sql import DataFrame, SparkSession

from gleanmill.operators.inclusion import find_inclusions
from gleanmill.sources import read_table

SOURCES = (
    "accounts",
    "account_extracts",
    "account_changes",
    "contact_cards",
    "match_reviews",
    "order_docs",
    "activity_log",
    "products",
    "fx_rates",
)


def discover_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate join keys across source tables based only on value overlap.

    A column pair is reported if the second contains at least half of the first's distinct values,
    along with whether the join would drop or duplicate rows.
    """
    return find_inclusions(
        {name: read_table(spark, data_dir, name) for name in SOURCES}
    )
