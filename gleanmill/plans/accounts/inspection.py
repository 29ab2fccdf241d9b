"""Profile account data sources before defining rules for them."""

from pyspark.sql import DataFrame, SparkSession

from gleanmill.operators.profiling import key_overlap, text_patterns
from gleanmill.plans.accounts.master import EXTRACT_FIELDS, conform_account_extracts
from gleanmill.sources import read_table

TABLES_WITH_ACCOUNT_ID = ("accounts", "account_changes", "activity_log", "order_docs")


def profile_extract_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each format pattern per field of the string-typed extract.

    A new or suddenly frequent pattern indicates that the extract's format has changed.
    """
    columns = [field.source for field in EXTRACT_FIELDS.values()]
    return text_patterns(read_table(spark, data_dir, "account_extracts"), columns)


def account_id_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count account ids per combination of source systems, to show how many a join would drop."""
    sources = {
        name: read_table(spark, data_dir, name) for name in TABLES_WITH_ACCOUNT_ID
    }
    sources["account_extracts"] = conform_account_extracts(spark, data_dir)
    overlap = key_overlap(dict(sorted(sources.items())), "account_id")
    return overlap.withColumnRenamed("n_keys", "n_accounts")
