"""Build, store and search a full-text index of the crawled pages."""

from pyspark.sql import DataFrame, SparkSession

from gleanmill.operators.fulltext import TextIndex, index_terms, rank_matches
from gleanmill.operators.pages import extract_pages
from gleanmill.plans.pages.content import get_latest_fetches, read_successful_fetches
from gleanmill.scratch import create_scratch_folder, temporary_steps
from gleanmill.sources import TableSet, read_table, spread


@temporary_steps()
def index_pages(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Rebuild and publish ``texts`` and ``postings`` from each page's latest successful fetch.

    Postings are clustered and sorted by term to enable data skipping when filtering on a few terms.
    """
    latest_fetches = spread(
        get_latest_fetches(read_successful_fetches(spark, data_dir))
    )
    pages = extract_pages(latest_fetches, "html", "url")
    index = index_terms(pages, "url", "body_text")
    store = TableSet(spark, output_dir)
    store.replace("texts", index.texts)
    store.replace(
        "postings",
        index.postings.hint("rebalance", "term").sortWithinPartitions("term"),
    )
    store.publish()


def read_page_index(spark: SparkSession, output_dir: str) -> TextIndex:
    """Read the latest index published by ``index_pages``."""
    return TextIndex(*map(TableSet(spark, output_dir).read, TextIndex._fields))


def search_collected_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, places: int = 10
) -> DataFrame:
    """Index the current pages and return the top ``places`` matches for each product name."""
    output_dir = output_dir or create_scratch_folder(spark, "index")
    index_pages(spark, data_dir, output_dir)
    index = read_page_index(spark, output_dir)
    products = read_table(spark, data_dir, "products")
    return rank_matches(index, products, ("sku", "url"), "name", places)
