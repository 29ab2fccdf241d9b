"""Extract competitor offers and compare them with the company's own prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.columns import all_not_null
from gleanmill.functions.forms import price_label
from gleanmill.functions.numbers import ratio
from gleanmill.functions.times import period_number, period_start
from gleanmill.functions.urls import host
from gleanmill.operators.changes import build_history
from gleanmill.operators.dedup import deduplicate
from gleanmill.operators.distributions import exact_quantiles
from gleanmill.operators.fusion import fuse_claims
from gleanmill.operators.joins import Lookup, enrich
from gleanmill.operators.pages import extract_table_rows
from gleanmill.operators.price_indexes import price_index
from gleanmill.operators.union import union_sources
from gleanmill.operators.validation import build_null_checks, set_aside
from gleanmill.plans.orders.documents import read_distinct_lines
from gleanmill.plans.pages.content import get_latest_fetches, read_successful_fetches
from gleanmill.scratch import materialize, create_scratch_folder
from gleanmill.sources import publish, read_table, spread

HOME_CURRENCY = "QOR"


def extract_offers(fetches: DataFrame) -> DataFrame:
    """Extract SKU, product name and price from the pages' HTML tables with class ``offers``."""
    cell_names = ["sku", "product_name", "price"]
    return extract_table_rows(
        spread(fetches), "html", "offers", cell_names, "offer_no"
    ).select(
        "url",
        "offer_no",
        "fetched_at",
        F.upper(F.nullif("sku", F.lit(""))).alias("sku"),
        "product_name",
        price_label(F.col("price")).alias("price"),
    )


def _read_dated_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_successful_fetches(spark, data_dir).filter(all_not_null("fetched_at"))


def _build_catalog_lookup(spark: SparkSession, data_dir: str) -> Lookup:
    return Lookup(
        read_table(spark, data_dir, "products"), "sku", found_col="in_catalog"
    )


def collect_page_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the offers from each page's latest successful fetch as ``offers``."""
    output_dir = output_dir or create_scratch_folder(spark, "pages")
    offers = extract_offers(get_latest_fetches(_read_dated_fetches(spark, data_dir)))
    return publish(
        enrich(offers, [_build_catalog_lookup(spark, data_dir)]), f"{output_dir}/offers"
    )


def offer_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 price history for each page and product.

    If a page lists several prices for a product at the same time, the lowest is used. A failed
    fetch or one that omits the product does not close the validity interval.
    """
    offers = extract_offers(_read_dated_fetches(spark, data_dir))
    prices = materialize(offers.select("url", "sku", "fetched_at", "price").dropna())
    history = build_history(
        prices, ["url", "sku"], "fetched_at", ["price"], -F.col("price")
    )
    return history.select(
        "url",
        "sku",
        "valid_from",
        "valid_to",
        "price",
        "previous_price",
        "n_observations",
    )


def index_offer_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly competitor price index per category, controlling for crawl coverage.

    Prices are only compared within the same page and product, so a changing mix of pages and
    products does not affect the index. The index is 100 in ``base_month``, and ``log_error``
    approximates its relative standard error. Products not in the catalog get a null category.
    """
    offers = extract_offers(_read_dated_fetches(spark, data_dir))
    month = period_number("fetched_at", "month").alias("month")
    prices = materialize(offers.select("url", "sku", month, "price").dropna())
    enriched = enrich(
        prices, [Lookup(read_table(spark, data_dir, "products"), "sku", ["category"])]
    )
    return price_index(enriched, ["category"], ["url", "sku"], "month", "price").select(
        "category",
        F.to_date(period_start("month", "month")).alias("offer_month"),
        F.to_date(period_start("base_period", "month")).alias("base_month"),
        "n_items",
        "price_index",
        "log_error",
    )


def compare_offers_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each list price with the current minimum and median competitor prices."""
    latest_offers = extract_offers(
        get_latest_fetches(_read_dated_fetches(spark, data_dir))
    )
    offers = materialize(latest_offers.select("sku", "price", "url").dropna())
    cheapest = deduplicate(offers, ["sku"], ["price", "url"], count_col="n_offers")
    medians = exact_quantiles(offers, ["sku"], "price", {"median_price": 0.5})
    return (
        read_table(spark, data_dir, "products")
        .join(cheapest, "sku", "left")
        .join(medians, "sku", "left")
        .select(
            "sku",
            "list_price",
            F.zeroifnull("n_offers").alias("n_offers"),
            F.col("price").alias("min_price"),
            "median_price",
            F.col("url").alias("cheapest_url"),
            ratio("list_price", "median_price").alias("price_ratio"),
        )
    )


def fuse_conflicting_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse current prices into one per product, weighting shops by their agreement with others.

    Shops are identified by URL host, and a shop's claim is its lowest positive price for a product.
    Returns each claim with the product's ``fused_price`` and the shop's estimated ``host_weight``.
    """
    claims = (
        extract_offers(get_latest_fetches(_read_dated_fetches(spark, data_dir)))
        .filter(all_not_null("sku") & (F.col("price") > 0) & (host("url") != ""))
        .groupBy("sku", host("url").alias("host"))
        .agg(F.min("price").alias("price"))
    )
    fused = fuse_claims(claims, "sku", "host", "price")
    return fused.toDF("sku", "host", "price", "n_hosts", "fused_price", "host_weight")


def consolidate_price_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest price per product and source (page, order, catalog) as ``prices``.

    Only orders in the home currency are comparable. The lowest price breaks timestamp ties.
    Observations with a null price or an unknown SKU are published as ``quarantine``.
    """
    output_dir = output_dir or create_scratch_folder(spark, "prices")
    offers = extract_offers(read_successful_fetches(spark, data_dir))
    lines = read_distinct_lines(
        spark, data_dir, "sku", "unit_price", "placed_at", "currency"
    )
    sources = {
        "page": offers.select("sku", "price", F.col("fetched_at").alias("observed_at")),
        "order": lines.filter(F.col("currency") == HOME_CURRENCY).select(
            "sku",
            F.col("unit_price").alias("price"),
            F.col("placed_at").alias("observed_at"),
        ),
        "catalog": read_table(spark, data_dir, "products").select(
            "sku", F.col("list_price").alias("price")
        ),
    }
    observations = materialize(
        enrich(
            union_sources(sources, "source"), [_build_catalog_lookup(spark, data_dir)]
        )
    )
    valid, rejected = set_aside(
        observations,
        build_null_checks("price") | {"sku not in catalog": ~F.col("in_catalog")},
    )
    key_cols = ["sku", "source"]
    prices = deduplicate(
        valid.select(*key_cols, "price", "observed_at"),
        key_cols,
        ["observed_at", -F.col("price")],
        keep="last",
        count_col="n_observations",
    )
    publish(rejected.drop("in_catalog"), f"{output_dir}/quarantine")
    return publish(
        prices, f"{output_dir}/prices", key=key_cols, partition_by=["source"]
    )
