"""Cascade account deletions to every table that references the deleted accounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.text import email_key
from gleanmill.operators.changes import DELETE_OP
from gleanmill.operators.joins import Lookup, enrich
from gleanmill.operators.union import union_by_name, union_sources
from gleanmill.operators.validation import Predicate, enforce, validate
from gleanmill.scratch import materialize, release, create_scratch_folder
from gleanmill.sources import TableSet, read_table

# Columns that contain an account ID, by table.
REFERENCES = {
    "accounts": ["account_id", "parent_id"],
    "account_changes": ["account_id"],
    "activity_log": ["account_id"],
    "order_docs": ["account_id"],
    "contact_cards": [],
}


def erase_deleted_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish copies of five tables with accounts erased if their latest change is a delete.

    Their master records, changes and events are removed, as are contact cards matching their email.
    Their orders are retained for accounting, with the account ID and address set to null. The
    tables are validated and then published atomically. Returns each stored row's key, account
    reference and postcode.
    """
    sources = {name: read_table(spark, data_dir, name) for name in REFERENCES}
    erased_ids = materialize(
        sources["account_changes"]
        .groupBy("account_id")
        .agg(F.max_by(F.col("op") == DELETE_OP, "seq").alias("is_deleted"))
        .filter("is_deleted")
        .select("account_id")
    )
    tables = TableSet(spark, output_dir or create_scratch_folder(spark, "erased"))
    staged = {
        name: tables.replace(name, df)
        for name, df in _cleaned(sources, erased_ids).items()
    }

    remaining_ids = union_by_name(
        staged[name].select(F.col(column).alias("account_id"))
        for name, columns in REFERENCES.items()
        for column in columns
    ).distinct()
    rules = {"no_erased_id_remains": Predicate(~F.col("_is_erased"))}
    enforce(validate(_flag_erased_rows(remaining_ids, "account_id", erased_ids), rules))
    tables.publish()
    release(erased_ids)
    return union_sources(
        {name: _select_listing_columns(name, df) for name, df in staged.items()},
        "source",
    )


def _flag_erased_rows(df: DataFrame, column: str, erased_ids: DataFrame) -> DataFrame:
    return enrich(
        df,
        [Lookup(erased_ids, "account_id", on=column, found_col="_is_erased")],
        check=False,
    )


def _cleaned(
    sources: dict[str, DataFrame], erased_ids: DataFrame
) -> dict[str, DataFrame]:
    def drop_erased_rows(name: str) -> DataFrame:
        return sources[name].join(erased_ids, "account_id", "anti")

    def null_if_erased(column: str) -> Column:
        return F.when(~F.col("_is_erased"), F.col(column))

    anonymized_columns = {
        "account_id": null_if_erased("account_id"),
        "delivery": F.col("delivery").withField(
            "address", null_if_erased("delivery.address")
        ),
    }
    erased_accounts = sources["accounts"].join(erased_ids, "account_id")
    emails = materialize(
        erased_accounts.select(email_key("email").alias("_email")).distinct()
    )
    has_erased_email = email_key("email") == F.col("_email")
    accounts = _flag_erased_rows(drop_erased_rows("accounts"), "parent_id", erased_ids)
    orders = _flag_erased_rows(sources["order_docs"], "account_id", erased_ids)
    cleaned = {
        "accounts": accounts.withColumn("parent_id", null_if_erased("parent_id")),
        "account_changes": drop_erased_rows("account_changes"),
        "activity_log": drop_erased_rows("activity_log"),
        "order_docs": orders.withColumns(anonymized_columns),
        "contact_cards": sources["contact_cards"].join(
            emails, has_erased_email, "anti"
        ),
    }
    return {name: df.select(*sources[name].columns) for name, df in cleaned.items()}


def _select_listing_columns(name: str, df: DataFrame) -> DataFrame:
    row_key = F.col(df.columns[0]).alias("row_key")
    if "delivery" in df.columns:
        df = df.withColumn("postcode", F.col("delivery.address.postcode"))
    account_ref = [
        F.col(column).alias("account_ref") for column in REFERENCES[name][-1:]
    ]
    return df.select(row_key, *account_ref, *({"postcode"} & set(df.columns)))
