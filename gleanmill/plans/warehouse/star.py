"""Incrementally loaded star schema of order lines with account and product dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.times import instant
from gleanmill.operators.dimensions import update_dimension
from gleanmill.operators.joins import join_groups
from gleanmill.operators.union import union_sources
from gleanmill.operators.validation import (
    ForeignKey,
    Unique,
    enforce,
    not_null,
    validate,
)
from gleanmill.scratch import materialize, create_scratch_folder, temporary_steps
from gleanmill.sources import TableSet, read_table

# Natural key of each dimension. Facts reference it by a surrogate key such as ``account_key``.
DIMENSIONS = {"account": "account_id", "product": "sku"}
FACT_TABLE = "order_lines"


@temporary_steps()
def load_star(
    output_dir: str,
    run: int,
    orders: DataFrame,
    accounts: DataFrame,
    products: DataFrame,
) -> None:
    """Load a batch of orders and master data, any of which may be empty, into the star schema.

    Late-arriving dimensions do not block facts: an ID without master data gets an inferred member,
    which a later run updates under the same surrogate key. Existing facts are not rewritten, and
    orders that are already loaded are skipped. The dimensions and new facts are validated and then
    published atomically. Members are never deleted, so existing facts keep referential integrity.
    """
    star = TableSet(orders.sparkSession, output_dir)
    if FACT_TABLE in star:
        orders = orders.join(
            star.read(FACT_TABLE).filter(F.col("line_no") == 0), "order_id", "anti"
        )
    header_cols = ["order_id", "account_id", "placed_at", "status", "currency"]
    facts = lines = materialize(
        orders.select(
            *header_cols, F.posexplode("order_lines").alias("line_no", "line")
        )
        .select(*header_cols, "line_no", "line.*")
        .distinct()
    )

    reports, foreign_key_rules = [], {}
    for (name, key), master_df in zip(DIMENSIONS.items(), (accounts, products)):
        existing = star.read(name) if name in star else None
        members = update_dimension(
            existing, master_df.select(key, "name"), lines, key, run
        )
        members = star.replace(name, members)
        lookup = members.select(key, F.col("member_key").alias(f"{name}_key"))
        facts = join_groups(facts, lookup, [key]).drop(key)
        reports.append(
            validate(members, {f"{name}_key_unique": Unique(["member_key"])})
        )
        foreign_key_rules[f"{name}_key_filled"] = not_null(f"{name}_key")
        foreign_key_rules[f"{name}_exists"] = ForeignKey(
            f"{name}_key", members, "member_key"
        )

    enforce(*reports, validate(star.append(FACT_TABLE, facts), foreign_key_rules))
    star.publish()


def summarize_members(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return every stored dimension member with its order line count and total units."""
    star = TableSet(spark, output_dir)

    def summarize_dimension(name: str, key: str) -> DataFrame:
        fact_totals = (
            star.read(FACT_TABLE)
            .groupBy(F.col(f"{name}_key").alias("member_key"))
            .agg(F.count("*").alias("n_lines"), F.sum("quantity").alias("units"))
        )
        return (
            star.read(name)
            .join(fact_totals, "member_key", "left")
            .withColumn("natural_key", F.col(key).cast("string"))
            .select(
                "natural_key",
                "member_key",
                "origin",
                "name",
                "first_run",
                "n_lines",
                "units",
            )
            .fillna(0, ["n_lines", "units"])
        )

    return union_sources(
        {name: summarize_dimension(name, key) for name, key in DIMENSIONS.items()},
        "dimension",
    )


def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2024-04-01",
) -> DataFrame:
    """Load the star schema in two runs and return the fact totals for each dimension member.

    The first run loads the products and the orders placed before ``cutoff``. The second loads
    the remaining orders and the late-arriving accounts.
    """
    output_dir = output_dir or create_scratch_folder(spark, "star")
    orders, accounts, products = (
        read_table(spark, data_dir, name)
        for name in ("order_docs", "accounts", "products")
    )
    before_cutoff = F.col("placed_at") < instant(cutoff)
    load_star(output_dir, 1, orders.filter(before_cutoff), accounts.limit(0), products)
    load_star(
        output_dir,
        2,
        orders.filter(~before_cutoff.eqNullSafe(True)),
        accounts,
        products.limit(0),
    )
    return summarize_members(spark, output_dir)
