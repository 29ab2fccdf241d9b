"""SCD Type 2 star schema whose facts reference the account version valid at order time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.times import instant, month_start
from gleanmill.operators.changes import build_history
from gleanmill.operators.dimensions import (
    UNKNOWN_MEMBER,
    update_versions,
    validate_versions,
)
from gleanmill.operators.joins import asof_join
from gleanmill.operators.union import union_by_name
from gleanmill.operators.validation import ForeignKey, enforce, not_null, validate
from gleanmill.plans.accounts.changes import read_account_states
from gleanmill.plans.orders.documents import read_distinct_orders
from gleanmill.scratch import materialize, create_scratch_folder, temporary_steps
from gleanmill.sources import TableSet, read_table

VERSIONS_TABLE = "account_versions"
FACT_TABLE = "order_lines"
TRACKED_COLUMNS = ["account_state", "territory", "segment"]
# Start date of the initial versions taken from the account table, so they precede all changes.
MIN_VALID_FROM = "0001-01-01"


def _build_account_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    base = read_table(spark, data_dir, "accounts").select(
        "account_id", "territory", "segment"
    )
    states = union_by_name(
        [
            base.withColumn("changed_at", instant(MIN_VALID_FROM)),
            read_account_states(spark, data_dir),
        ]
    )
    state = F.when(F.col("is_deleted"), "deleted").otherwise("active")
    versions = build_history(
        states.withColumn("account_state", state),
        ["account_id"],
        "changed_at",
        TRACKED_COLUMNS,
        "seq",
    )
    return materialize(
        versions.select("account_id", "valid_from", "valid_to", *TRACKED_COLUMNS)
    )


def _build_fact_table(
    spark: SparkSession, data_dir: str, members: DataFrame
) -> DataFrame:
    columns = ["account_id", "placed_at", "currency", "order_lines"]
    orders = materialize(read_distinct_orders(spark, data_dir, *columns))
    periods = members.filter("NOT valid_from <=> valid_to")[
        "account_id", "valid_from", "member_key"
    ]
    joined = asof_join(
        orders, periods, ["account_id"], ("placed_at", "valid_from"), "member_key"
    )
    header_cols = ["order_id", "account_key", "placed_at", "currency"]
    return (
        joined.withColumn(
            "account_key", F.coalesce("member_key", F.lit(UNKNOWN_MEMBER))
        )
        .select(*header_cols, F.posexplode("order_lines").alias("line_no", "line"))
        .select(*header_cols, "line_no", "line.*")
    )


@temporary_steps()
def load_versioned_star(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Build, validate and atomically publish ``account_versions`` and ``order_lines``.

    Surrogate keys are stable across runs. The fact table is fully rebuilt, because a backdated
    change can move any order to another version. Unmatched orders reference the unknown member.
    """
    star = TableSet(spark, output_dir)
    existing = star.read(VERSIONS_TABLE) if VERSIONS_TABLE in star else None
    members = update_versions(
        existing, _build_account_versions(spark, data_dir), "account_id"
    )
    members = star.replace(VERSIONS_TABLE, members.fillna({"account_state": "unknown"}))
    facts = star.replace(FACT_TABLE, _build_fact_table(spark, data_dir, members))
    foreign_key_rules = {
        "account_key_filled": not_null("account_key"),
        "version_exists": ForeignKey("account_key", members, "member_key"),
    }
    enforce(
        validate_versions(members, "account_id"), validate(facts, foreign_key_rules)
    )
    star.publish()


def revenue_by_segment_at_the_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report monthly revenue by account territory and segment as of order time.

    Loads the versioned star schema first and reads only from it. ``n_versions`` counts the account
    versions that contribute to each row. Revenue is reported in the original order currency.
    """
    output_dir = output_dir or create_scratch_folder(spark, "history")
    load_versioned_star(spark, data_dir, output_dir)
    star = TableSet(spark, output_dir)
    account_key = F.col("account_key")
    return (
        star.read(FACT_TABLE)
        .groupBy(month_start("placed_at").alias("order_month"), "currency", account_key)
        .agg(
            F.count("*").alias("n"),
            F.sum(F.expr("quantity * unit_price")).alias("amount"),
        )
        .join(star.read(VERSIONS_TABLE), account_key == F.col("member_key"))
        .groupBy("order_month", *TRACKED_COLUMNS, "currency")
        .agg(
            F.sum("n").alias("n_lines"),
            F.count_if(account_key != UNKNOWN_MEMBER).alias("n_versions"),
            F.sum("amount").cast("double").alias("revenue"),
        )
    )
