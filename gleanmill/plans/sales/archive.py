"""File storage for orders: historical exports and an archive partitioned by year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.sources import Generation, read_generations, read_written, write_table

ARCHIVE_SCHEMA = """
    o_orderkey bigint, order_year int, o_orderdate timestamp_ntz, o_orderstatus string,
    o_totalprice double, revision int"""

_V1_SCHEMA = "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz"
_V2_SCHEMA = f"{_V1_SCHEMA}, o_totalprice double, o_orderstatus string"


def get_export_generations(export_dir: str) -> dict[int, Generation]:
    """Return the directory, format and schema for each of the three order export generations."""
    return {
        1: Generation(
            f"{export_dir}/1",
            "csv",
            f"{_V1_SCHEMA}, total double",
            {"total": "o_totalprice"},
        ),
        2: Generation(f"{export_dir}/2", "json", _V2_SCHEMA),
        3: Generation(
            f"{export_dir}/3", "parquet", f"{_V2_SCHEMA}, o_orderpriority string"
        ),
    }


def read_order_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read all generations of order exports into one DataFrame with the current schema."""
    orders = read_generations(spark, get_export_generations(export_dir), "generation")
    return orders.select("o_orderkey", *orders.drop("o_orderkey").columns)


def archive_orders(
    orders: DataFrame, path: str, revision: int, overwrite: bool = False
) -> None:
    """Write orders to the archive, partitioned by year.

    Fails if the archive exists, unless ``overwrite`` is set. In that case, only the year partitions
    present in ``orders`` are replaced (dynamic partition overwrite).
    """
    rows = orders.select(
        "o_orderkey",
        F.year("o_orderdate").alias("order_year"),
        "o_orderdate",
        "o_orderstatus",
        "o_totalprice",
        F.lit(revision).alias("revision"),
    )
    write_table(
        rows,
        path,
        partition_by=["order_year"],
        mode="overwrite" if overwrite else "error",
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived orders for all years."""
    return read_written(spark, path, ARCHIVE_SCHEMA)
