"""Text extraction and link analysis for crawled pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.columns import all_not_null
from gleanmill.functions.numbers import ratio
from gleanmill.functions.times import seconds_between
from gleanmill.functions.urls import host
from gleanmill.operators.cycles import strong_components
from gleanmill.operators.dedup import deduplicate
from gleanmill.operators.joins import disable_broadcast
from gleanmill.operators.ordered import OrderedGroups, lag
from gleanmill.operators.pagerank import page_rank
from gleanmill.operators.pages import (
    extract_pages,
    extract_http_links,
    extract_absolute_links,
)
from gleanmill.scratch import materialize, temporary_steps
from gleanmill.sources import read_table, spread

HTTP_OK = 200


def _is_successful() -> Column:
    return (F.col("status") == HTTP_OK) & F.col("html").isNotNull()


def content_digest() -> Column:
    """Return the SHA-256 digest of a fetch's full ``html``."""
    return F.unhex(F.sha2("html", 256))


def read_successful_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetches with HTTP status 200 and non-null ``html``."""
    return read_table(spark, data_dir, "page_fetches").filter(_is_successful())


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch of each URL. Call this before parsing to skip the older fetches."""
    return deduplicate(fetches, ["url"], ["fetched_at", "fetch_id"], keep="last")


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and readable text of every fetch, tolerating malformed HTML."""
    pages = extract_pages(
        spread(read_table(spark, data_dir, "page_fetches")), "html", "url"
    )
    return pages.select("fetch_id", "url", "title", "body_text")


def extract_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each fetch's link targets, with a link count and a same-host flag."""
    fetches = spread(read_table(spark, data_dir, "page_fetches"))
    return (
        fetches.withColumn("own_host", host("url"))
        .withColumn("target", F.explode(extract_http_links("html", "url")))
        .groupBy("fetch_id", "target")
        .agg(
            F.count("*").alias("n_links"),
            F.every(host("target") == F.col("own_host")).alias("is_internal"),
        )
    )


def deduplicate_fetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate fetches by content, keeping the earliest and counting its copies.

    Pages are grouped by the SHA-256 digest of their full HTML, so the HTML is never shuffled.
    """
    fetches = read_table(spark, data_dir, "page_fetches")
    digests = fetches.withColumn("digest", content_digest()).drop("html")
    deduped = deduplicate(
        digests, ["digest"], ["fetched_at", "fetch_id"], count_col="n_copies"
    )
    return deduped.drop("digest")


def summarize_fetch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dated fetches, failures, changes and the days spanned by successful fetches per URL."""
    digest = F.col("digest")
    is_successful = F.col("is_good")
    fetches = materialize(
        read_table(spark, data_dir, "page_fetches")
        .filter(all_not_null("fetched_at"))
        .withColumn("digest", F.when(_is_successful(), content_digest()))
        .select(
            "url", "fetched_at", "fetch_id", digest, digest.isNotNull().alias("is_good")
        )
    )
    series = OrderedGroups(fetches, ["url", "is_good"], ["fetched_at", "fetch_id"])
    n_changes = F.count_if(digest != F.col("digest_before"))
    succeeded_at = F.when(is_successful, F.col("fetched_at"))
    days_observed = ratio(
        seconds_between(F.min(succeeded_at), F.max(succeeded_at)), F.lit(86400)
    )
    return (
        series.scan(fetches, digest_before=lag(digest))
        .groupBy("url")
        .agg(
            F.count("*").alias("n_fetches"),
            F.count_if(~is_successful).alias("n_failed"),
            n_changes.alias("n_changes"),
            days_observed.alias("days_watched"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def page_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each page fails and changes, to help choose its recrawl frequency.

    A change is a successful fetch whose content differs from the previous successful fetch.
    """
    days_per_change = ratio("days_watched", "n_changes").alias("days_per_change")
    histories = summarize_fetch_history(spark, data_dir)
    return histories.select(
        "url", "n_fetches", "n_failed", "n_changes", days_per_change
    )


def _build_link_graph(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return a ``node`` per current page, and the distinct ``source`` to ``target`` edges."""
    targets = F.array_remove(
        F.array_distinct(extract_absolute_links("html", "url")), F.col("url")
    )
    latest = spread(get_latest_fetches(read_successful_fetches(spark, data_dir)))
    pages = materialize(
        latest.select(F.col("fetch_id").alias("node"), "url", targets.alias("to"))
    )
    edges = materialize(
        pages.select(F.col("node").alias("source"), F.explode("to").alias("url"))
        .join(
            disable_broadcast(pages.select(F.col("node").alias("target"), "url")), "url"
        )
        .drop("url")
    )
    return pages.drop("to"), edges


def rank_pages_by_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the current version of every page by PageRank to identify the most important sources.

    Only distinct links to other crawled pages are counted.
    """
    pages, edges = _build_link_graph(spark, data_dir)
    degrees = (
        edges.unpivot([], ["source", "target"], "end", "node")
        .groupBy("node")
        .agg(
            F.count_if(F.col("end") == "target").alias("n_in"),
            F.count_if(F.col("end") == "source").alias("n_out"),
        )
    )
    return (
        pages.join(degrees, "node", "left")
        .join(page_rank(pages, edges), "node")
        .select("url", "n_in", "n_out", "score")
        .fillna(0)
    )


def find_link_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the current pages into strongly connected components (rings) of the link graph.

    ``ring_id`` is the component's lowest URL, and a page on no cycle forms its own component.
    ``n_exits`` counts links to crawled pages outside the component; one with none is a spider trap.
    """
    with temporary_steps() as keep:
        pages, edges = _build_link_graph(spark, data_dir)
        membership = keep(
            pages.join(
                disable_broadcast(strong_components(edges)), "node", "left"
            ).select("node", "url", F.coalesce("component", "node").alias("ring"))
        )
        target_components = membership.selectExpr("node AS target", "ring AS entered")
        exit_counts = (
            edges.join(
                disable_broadcast(membership.selectExpr("node AS source", "ring")),
                "source",
            )
            .join(disable_broadcast(target_components), "target")
            .filter("ring != entered")
            .groupBy("ring")
            .agg(F.count("*").alias("n_exits"))
        )
        component_stats = keep(
            membership.groupBy("ring")
            .agg(F.min("url").alias("ring_id"), F.count("*").alias("ring_size"))
            .join(disable_broadcast(exit_counts), "ring", "left")
        )
    enriched = membership.join(disable_broadcast(component_stats), "ring")
    return enriched.select("url", "ring_id", "ring_size", "n_exits").fillna(0)
