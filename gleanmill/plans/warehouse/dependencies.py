"""Discover candidate keys and functional dependencies in the source tables."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.operators.dependencies import find_dependencies
from gleanmill.operators.union import union_sources
from gleanmill.sources import read_table, spread

EXAMINED_TABLES = ("accounts", "account_changes", "activity_log")


def discover_dependencies(
    spark: SparkSession, data_dir: str, dirty_percent: int = 5
) -> DataFrame:
    """Find the minimal candidate keys and functional dependencies of each table.

    Up to ``dirty_percent`` percent of a table's rows may violate each one. Violations are counted.
    """
    tolerance = Fraction(dirty_percent, 100)
    dependencies = {
        name: find_dependencies(spread(read_table(spark, data_dir, name)), tolerance)
        for name in EXAMINED_TABLES
    }
    combined = union_sources(dependencies, "table_name")
    return combined.withColumn("determinant", F.array_join("determinant", ","))
