"""Incrementally maintain a full-text index of the crawled pages.

Three tables are published together, and each batch only appends to them. ``texts`` has a row for
every fetch that was once a page's latest. Its ``entry`` column is the join key to ``postings``; a
fetch with unchanged content reuses the previous postings. ``retired`` holds tombstones for
superseded fetches and records whether their postings were replaced. Readers filter out tombstoned
rows, so all counts stay exact.
"""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.times import instant
from gleanmill.operators.fulltext import TextIndex, index_terms
from gleanmill.operators.pages import extract_pages
from gleanmill.operators.union import union_by_name
from gleanmill.plans.pages.content import (
    content_digest,
    get_latest_fetches,
    read_successful_fetches,
)
from gleanmill.scratch import materialize, create_scratch_folder, temporary_steps
from gleanmill.sources import TableSet, spread

_TEXTS_SCHEMA = """
    fetch_id bigint, fetched_at timestamp_ntz, url string, digest binary,
    entry bigint, length int"""
_POSTINGS_SCHEMA = "entry bigint, term string, url string, length int, n_uses bigint"
_TOMBSTONE_SCHEMA = "fetch_id bigint, entry bigint, length int, is_replaced boolean"


def read_current_index(store: TableSet) -> TextIndex:
    """Read the index of each page's latest fetch, keyed by ``url`` for ``rank_matches``."""
    tombstones = store.read("retired", _TOMBSTONE_SCHEMA)
    return TextIndex(
        store.read("texts", _TEXTS_SCHEMA).join(tombstones, "fetch_id", "anti"),
        store.read("postings", _POSTINGS_SCHEMA).join(
            tombstones.filter("is_replaced"), "entry", "anti"
        ),
    )


@temporary_steps()
def index_fetches(store: TableSet, fetches: DataFrame) -> None:
    """Upsert successful fetches into the index, parsing only new or changed pages.

    A fetch is applied only if it is newer than the page's indexed fetch. Batches may therefore
    overlap or arrive out of order, and replaying a batch writes nothing.
    """
    existing = F.col("known")
    is_replaced = F.col("is_replaced")
    is_newer = F.struct("fetched_at", "fetch_id") > F.struct(
        "known.fetched_at", "known.fetch_id"
    )
    updates = materialize(
        get_latest_fetches(fetches.select("fetch_id", "fetched_at", "url", "html"))
        .join(
            read_current_index(store).texts.select("url", F.struct("*").alias("known")),
            "url",
            "left",
        )
        .filter(existing.isNull() | is_newer)
        .withColumn("digest", content_digest())
        .withColumn("is_replaced", ~F.col("digest").eqNullSafe(existing["digest"]))
        .withColumn("html", F.when(is_replaced, F.col("html")))
    )
    if updates.isEmpty():
        return

    fetch_cols = "fetch_id", "fetched_at", "url", "digest"
    changed = extract_pages(spread(updates.filter(is_replaced)), "html", "url")
    page = F.struct(*fetch_cols, F.col("fetch_id").alias("entry"))
    batch_index = index_terms(changed.withColumn("page", page), "page", "body_text")
    postings = batch_index.postings.select(
        "page.entry", "term", "page.url", "length", "n_uses"
    )
    unchanged = updates.filter(~is_replaced).select(
        *fetch_cols, "known.entry", "known.length"
    )
    superseded = updates.filter(existing.isNotNull()).select("known.*", is_replaced)

    store.append(
        "texts",
        union_by_name([batch_index.texts.select("page.*", "length"), unchanged]),
    )
    store.append("postings", _cluster_by_term(postings))
    store.append(
        "retired", superseded.select("fetch_id", "entry", "length", is_replaced)
    )
    store.publish()


def compact_index(store: TableSet, max_waste: float = 0.5) -> None:
    """Rewrite the index without tombstoned rows once their fraction exceeds ``max_waste``.

    The fraction is measured by both fetch count and term count. This bounds the cost of compaction
    to a constant multiple of the cost of the batches that triggered it.
    """
    if "retired" not in store:
        return
    tombstones = store.read("retired")
    length = F.col("length")
    n_fetches, n_terms = store.read("texts").agg(F.count("*"), F.sum(length)).first()
    stale_term_sum = F.zeroifnull(F.sum(F.when(F.col("is_replaced"), length)))
    n_tombstones, n_stale_terms = tombstones.agg(F.count("*"), stale_term_sum).first()
    if n_tombstones > max_waste * n_fetches or n_stale_terms > max_waste * n_terms:
        index = read_current_index(store)
        store.replace("texts", index.texts)
        store.replace("postings", _cluster_by_term(index.postings))
        store.replace("retired", tombstones.limit(0))
        store.publish()


def _cluster_by_term(postings: DataFrame) -> DataFrame:
    return postings.hint("rebalance", "term").sortWithinPartitions("term")


def refresh_page_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: str = "2024-03-01,2024-05-01",
) -> DataFrame:
    """Refresh the stored page index incrementally, one batch of fetches at a time.

    Batches end at the ``cutoffs``, with a final batch for all later or undated fetches. Returns
    each current term with its document frequency (``n_pages``) and total count (``n_uses``).
    """
    store = TableSet(
        spark, output_dir or create_scratch_folder(spark, "index"), n_versions=2
    )
    fetches = read_successful_fetches(spark, data_dir)
    ts = F.col("fetched_at")
    bounds = [instant(cutoff) for cutoff in sorted(cutoffs.split(","))]
    range_filters = [
        (ts >= start) & (ts < end) for start, end in itertools.pairwise(bounds)
    ]
    for batch_filter in (
        ts < bounds[0],
        *range_filters,
        (ts >= bounds[-1]) | ts.isNull(),
    ):
        index_fetches(store, fetches.filter(batch_filter))
        compact_index(store)
    return (
        read_current_index(store)
        .postings.groupBy("term")
        .agg(F.count("*").alias("n_pages"), F.sum("n_uses").alias("n_uses"))
    )
