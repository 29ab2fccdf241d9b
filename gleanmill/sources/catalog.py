"""Source table catalog. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from gleanmill.filesystem import Location

SCHEMAS = {
    "account_changes": """
        seq bigint, account_id bigint, op string, changed_at timestamp_ntz,
        name string, territory string, segment string, balance decimal(12,2)""",
    "account_extracts": """
        row_id bigint, id string, name string, segment string, balance string, updated string""",
    "accounts": """
        account_id bigint, name string, email string, phone string, postcode string,
        territory string, segment string, balance decimal(12,2), parent_id bigint,
        updated_on date""",
    "activity_log": """
        event_id bigint, ts timestamp_ntz, received_at timestamp_ntz, account_id bigint,
        event_type string, value decimal(12,2), props string""",
    "card_changes": """
        change_id bigint, record_id bigint, changed_at timestamp_ntz, op string,
        name string, postcode string, email string, phone string""",
    "contact_cards": """
        record_id bigint, name string, postcode string, email string, phone string,
        captured_on date""",
    "customer": """
        c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string""",
    "events": """
        event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double,
        props string""",
    "fx_rates": "rate_id bigint, currency string, rate_date date, rate decimal(12,6)",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,
        l_quantity double, l_extendedprice double, l_discount double, l_tax double,
        l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz""",
    "match_reviews": """
        review_id bigint, record_id bigint, account_id bigint, queued_at timestamp_ntz,
        is_match boolean""",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "order_docs": """
        order_id bigint, account_id bigint, placed_at timestamp_ntz, status string,
        currency string,
        delivery struct<method: string, address: struct<territory: string, postcode: string>>,
        order_lines array<struct<sku: string, quantity: int, unit_price: decimal(12,2)>>""",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "page_fetches": """
        fetch_id bigint, url string, fetched_at timestamp_ntz, status int, html string""",
    "part": """
        p_partkey bigint, p_name string, p_brand string, p_type string, p_size int,
        p_retailprice double""",
    "products": "sku string, name string, category string, list_price decimal(12,2)",
    "raw_records": """
        record_id bigint, feed string, fmt string, received_at timestamp_ntz, raw string""",
    "readings": "reading_id bigint, series string, ts timestamp_ntz, x double, y double",
    "record_corrections": """
        correction_id bigint, record_id bigint, submitted_at timestamp_ntz, fmt string,
        raw string""",
    "region": "r_regionkey int, r_name string",
}

# Typical size of a Parquet row group, the smallest unit that a task can read.
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Repartition before expensive parsing if the input has too few splits to use all cores.

    Input that is large enough to use every core is returned unchanged, without a shuffle.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    files = (
        df._jdf.inputFiles()
    )  # Keep the list in the JVM: large tables have millions of files.
    if len(files) >= n_cores:
        return df
    total_bytes = sum(Location(spark, unquote(path)).size() for path in files)
    return df.repartition(n_cores) if total_bytes < n_cores * _ROW_GROUP_BYTES else df
