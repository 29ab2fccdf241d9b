"""Export accounts and their order history as nested documents for a document store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.operators.joins import Lookup, enrich
from gleanmill.operators.ordered import OrderedGroups, group_sum, running_sum
from gleanmill.operators.union import union_by_name
from gleanmill.plans.orders.documents import read_distinct_orders
from gleanmill.scratch import create_scratch_folder
from gleanmill.sources import TableSet, read_table

_ORDER_FIELDS = ["order_id", "placed_at", "status", "currency", "order_lines"]


def export_account_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_size: int = 100,
) -> DataFrame:
    """Publish every account and its orders to the ``documents`` table as JSON Lines.

    Orders are sorted by time, nulls last, and paginated by ``page_size``. Each page is a document,
    so large accounts are split across documents and tasks. An account without orders gets one
    empty page. Pages for guests and unknown accounts have a null name.
    """
    is_undated = F.col("placed_at").isNull().alias("is_undated")
    raw_orders = read_table(spark, data_dir, "order_docs").select("*", is_undated)
    order_groups = OrderedGroups(
        raw_orders, ["account_id"], ["is_undated", "placed_at", "order_id"]
    )
    orders = read_distinct_orders(
        spark, data_dir, "account_id", is_undated, *_ORDER_FIELDS[1:]
    )
    numbered_orders = order_groups.scan(
        orders, number=running_sum(F.lit(1)), n_orders=group_sum(F.lit(1))
    )

    order_entry = F.struct("number", F.struct(*_ORDER_FIELDS).alias("order"))
    pages = numbered_orders.groupBy(
        "account_id",
        F.ceil(F.col("number") / page_size).cast("int").alias("page_no"),
        F.ceil(F.col("n_orders") / page_size).cast("int").alias("n_pages"),
    ).agg(F.sort_array(F.collect_list(order_entry))["order"].alias("orders"))

    accounts = read_table(spark, data_dir, "accounts").select(
        "account_id", "name", "segment"
    )
    empty_page = {"page_no": F.lit(1), "n_pages": F.lit(1), "orders": F.array()}
    accounts_without_orders = accounts.join(
        raw_orders.select("account_id").distinct(), "account_id", "anti"
    )
    enriched_pages = enrich(
        pages, [Lookup(accounts, "account_id", ["name", "segment"])]
    )
    documents = union_by_name(
        [enriched_pages, accounts_without_orders.withColumns(empty_page)]
    ).select("account_id", "page_no", "n_pages", "name", "segment", "orders")

    tables = TableSet(spark, output_dir or create_scratch_folder(spark, "export"))
    written_documents = tables.replace("documents", documents, "json")
    tables.publish()
    return written_documents
