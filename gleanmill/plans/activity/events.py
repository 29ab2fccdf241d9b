"""Read and enrich events, and parse their JSON properties.

The collector replays some events, which produces exact duplicates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.filesystem import Location
from gleanmill.functions import json_values
from gleanmill.functions.columns import ColumnOrName, let
from gleanmill.operators.discovery import discover_fields
from gleanmill.operators.joins import Lookup, enrich
from gleanmill.operators.union import union_sources
from gleanmill.sources import FORMATS, SCHEMAS, read_files, read_table, spread


def read_distinct_events(
    spark: SparkSession, data_dir: str, *columns: ColumnOrName
) -> DataFrame:
    """Read deduplicated events, selecting and shuffling only ``event_id`` and ``columns``."""
    return (
        read_table(spark, data_dir, "activity_log")
        .select("event_id", *columns)
        .distinct()
    )


def read_parsed_events(
    spark: SparkSession, data_dir: str, *columns: ColumnOrName
) -> DataFrame:
    """Like ``read_distinct_events``, but parallelize the parsing of ``columns`` across all cores."""
    events = spread(read_table(spark, data_dir, "activity_log"))
    return events.select("event_id", *columns).distinct()


def read_event_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read and union exported events from one subdirectory per file format."""
    tables = {
        fmt: read_files(spark, f"{export_dir}/{fmt}", fmt, SCHEMAS["events"])
        for fmt in Location(spark, export_dir).children()
        if fmt in FORMATS
    }
    return union_sources(tables, "fmt")


def discover_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path and type in the event properties, with first and last seen times.

    This exposes schema drift: new fields, and fields whose type differs between producers.
    """
    events = spread(read_table(spark, data_dir, "activity_log"))
    fields = discover_fields(events, "props", "event_id", "received_at")
    return fields.withColumnRenamed("n_rows", "n_events")


def _cast_props(props: Column) -> Column:
    return F.struct(
        F.transform(props["tags"], json_values.as_string).alias("tags"),
        json_values.as_integer(props["k"]).alias("k"),
        json_values.as_string(props["device"]).alias("device"),
        json_values.as_string(props["sku"]).alias("sku"),
        json_values.as_string(props["app"]["version"]).alias("app_version"),
        json_values.as_boolean(props["app"]["beta"]).alias("app_beta"),
    )


def flatten_event_props(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten event properties into typed columns, with one row per tag.

    A type mismatch nulls only the affected property. An event without tags produces one row.
    """
    parsed_props = json_values.parse_object_members(
        "props",
        ["k", "device", "sku"],
        arrays=["tags"],
        objects={"app": ["version", "beta"]},
    )
    events = read_parsed_events(
        spark, data_dir, let(parsed_props, _cast_props).alias("typed")
    )
    tags = F.posexplode_outer("typed.tags").alias("tag_no", "tag")
    return events.select("event_id", tags, "typed.*").drop("tags")


def enrich_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add account and product attributes to events without dropping or duplicating any."""
    sku = json_values.get_string_member("props", "sku").alias("sku")
    events = read_parsed_events(spark, data_dir, "account_id", "event_type", sku)
    accounts = read_table(spark, data_dir, "accounts")
    lookups = [
        Lookup(
            accounts, "account_id", ["territory", "segment"], found_col="has_account"
        ),
        Lookup(
            read_table(spark, data_dir, "products"), "sku", ["category", "list_price"]
        ),
    ]
    return enrich(events, lookups).select(
        "event_id",
        "account_id",
        "event_type",
        "has_account",
        "territory",
        "segment",
        "sku",
        "category",
        "list_price",
    )
