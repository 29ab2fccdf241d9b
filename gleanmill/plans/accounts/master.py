"""Consolidate account master data from multiple source systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions import forms
from gleanmill.functions.columns import all_not_null
from gleanmill.operators.conforming import Field, conform
from gleanmill.operators.dedup import deduplicate
from gleanmill.operators.summaries import summarize
from gleanmill.operators.union import union_by_name, union_sources
from gleanmill.operators.validation import set_aside
from gleanmill.plans.activity.events import read_distinct_events
from gleanmill.plans.orders.documents import read_distinct_orders
from gleanmill.scratch import create_scratch_folder
from gleanmill.sources import publish, read_table

EXTRACT_FIELDS = {
    "account_id": Field("id", forms.identifier),
    "name": Field("name"),
    "segment": Field("segment"),
    "balance": Field("balance", forms.local_money),
    "updated_on": Field("updated", forms.local_date),
}
CUSTOMER_SOURCES = ("accounts", "account_changes", "contact_cards")
CUSTOMER_COLUMNS = (
    "account_id record_id seq name email phone postcode segment balance".split()
)


def conform_account_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the legacy extract's string columns to their types, recording cast errors per row."""
    fields = EXTRACT_FIELDS | {"segment": Field("segment", default="unknown")}
    return conform(
        read_table(spark, data_dir, "account_extracts"), fields, keep=["row_id"]
    )


def consolidate_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one ``master`` record per account from the database and the legacy extract.

    The most recently updated row is kept in full. Ties prefer the database, then the last loaded
    row. Extract rows with a missing id or an unparseable value are published to ``quarantine``
    with their raw values.
    """
    output_dir = output_dir or create_scratch_folder(spark, "accounts")
    extracts = read_table(spark, data_dir, "account_extracts")
    conformed = conform(
        extracts, EXTRACT_FIELDS, keep=[F.struct(*extracts.columns).alias("text")]
    )
    reject_rules = {
        f"invalid {name}": F.array_contains("cast_errors", name)
        for name in EXTRACT_FIELDS
    }
    reject_rules["missing account_id"] = (
        F.col("account_id").isNull() & ~reject_rules["invalid account_id"]
    )
    valid_rows, rejected_rows = set_aside(conformed, reject_rules)

    sources = {
        "accounts": read_table(spark, data_dir, "accounts").select(*EXTRACT_FIELDS),
        "extract": valid_rows.select(*EXTRACT_FIELDS, "text.row_id"),
    }
    precedence = ["updated_on", F.col("source") == "accounts", "row_id"]
    combined_rows = union_sources(sources, "source")
    latest_rows = deduplicate(
        combined_rows, ["account_id"], precedence, keep="last", count_col="n_rows"
    )
    master = latest_rows.select(*EXTRACT_FIELDS, "source", "n_rows")

    publish(rejected_rows.select("text.*", "reason"), f"{output_dir}/quarantine")
    return publish(master, f"{output_dir}/master", key=["account_id"])


def union_account_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all customer records, tagged with their source table, for cross-system search."""
    sources = {}
    for name in CUSTOMER_SOURCES:
        table = read_table(spark, data_dir, name)
        sources[name] = table.select(
            *[column for column in table.columns if column in CUSTOMER_COLUMNS]
        )
    return union_sources(sources, "source").select("source", *CUSTOMER_COLUMNS)


def account_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, events and changes per account id, including ids not in ``accounts``.

    The three logs are unioned and aggregated once to avoid join fan-out.
    """
    purchase_value = F.when(F.col("event_type") == "purchase", F.col("value")).alias(
        "spent"
    )
    logs = [
        read_distinct_orders(spark, data_dir, "account_id", "placed_at"),
        read_distinct_events(spark, data_dir, "account_id", "ts", purchase_value),
        read_table(spark, data_dir, "account_changes")
        .select("account_id", "seq")
        .distinct(),
    ]
    measures = {
        "n_orders": F.count("order_id"),
        "last_order_at": F.max("placed_at"),
        "n_events": F.count("event_id"),
        "last_event_at": F.max("ts"),
        "purchase_value": F.sum("spent").cast("double"),
        "n_changes": F.count("seq"),
    }
    activity = summarize(
        union_by_name(logs).filter(all_not_null("account_id")), ["account_id"], measures
    )
    accounts = read_table(spark, data_dir, "accounts").select(
        "account_id", F.lit(True).alias("in_accounts"), "segment"
    )
    return accounts.join(activity, "account_id", "full").fillna(0).fillna(False)
