"""Test recrawl scheduling and incremental updates to the page index."""

import itertools
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from gleanmill.operators import rank_matches
from gleanmill.plans.pages.crawl import plan_next_crawl
from gleanmill.plans.pages.refresh import (
    compact_index,
    read_current_index,
    index_fetches,
    refresh_page_index,
)
from gleanmill.plans.pages.search import index_pages, read_page_index
from gleanmill.sources import TableSet, read_table
from tests.operators.test_polling import polls_by_bisection
from tests.plans.test_against_plain_versions import load_latest_pages
from tests.support import (
    assert_same_rows,
    parse_time,
    collect_rows,
    query_duckdb,
    make_source_df,
)

DAY = timedelta(days=1)
POSTING_COLUMNS = "term", "url", "length", "n_uses"


def reference_crawl_plan(data_dir, visits_per_host=5, prior_days=30):
    pages = load_latest_pages(data_dir)
    fetches = defaultdict(list)
    by_host = defaultdict(list)
    query = """
        SELECT url, fetched_at, if(status = 200, html, NULL) FROM page_fetches
        WHERE fetched_at IS NOT NULL ORDER BY fetched_at, fetch_id"""
    for url, now, html in query_duckdb(query, data_dir)[1]:
        fetches[url].append((now, html))
    referrers = Counter(
        target
        for url, page in pages.items()
        for target in set(page.targets(url)) - {url}
    )
    for url in {*pages, *fetches, *referrers}:
        successful = [fetch for fetch in fetches[url] if fetch[1] is not None]
        n_changes = sum(old[1] != new[1] for old, new in itertools.pairwise(successful))
        days = (successful[-1][0] - successful[0][0]) / DAY if successful else 0
        by_host[urlsplit(url).hostname].append(
            (url, (n_changes + 1) / (days + prior_days))
        )
    for host, url_rates in by_host.items():
        urls, rates = zip(*url_rates)
        polls = polls_by_bisection(
            [referrers[url] + 1 for url in urls], rates, visits_per_host
        )
        for url, rate, visits in zip(urls, rates, polls.tolist()):
            last_fetched_at = fetches[url][-1][0] if fetches[url] else None
            due_in_days = 0.0
            if last_fetched_at:
                due_in_days = (
                    max(1 / visits - (now - last_fetched_at) / DAY, 0.0)
                    if visits
                    else None
                )
            yield url, host, referrers[url], len(
                fetches[url]
            ), rate, last_fetched_at, visits, due_in_days


def test_crawl_plan_matches_reference(spark, sample_dir):
    assert_same_rows(
        plan_next_crawl(spark, sample_dir), list(reference_crawl_plan(sample_dir))
    )


@pytest.mark.usefixtures("as_if_large", "new_york_session")
def test_low_budget_crawl_plan_skips_some_pages_on_dirty_data(spark, rough_dir):
    options = {"visits_per_host": 1, "prior_days": 1}
    expected = list(reference_crawl_plan(rough_dir, **options))
    assert any(due_in_days is None for *_, due_in_days in expected)
    assert_same_rows(plan_next_crawl(spark, rough_dir, **options), expected)


@pytest.mark.usefixtures("as_if_large", "new_york_session")
def test_incremental_index_refresh_matches_full_rebuild(
    spark, rough_dir, output, tmp_path
):
    vocabulary = refresh_page_index(spark, rough_dir, output)
    index_pages(spark, rough_dir, f"{tmp_path}/rebuilt")
    refreshed = read_current_index(TableSet(spark, output))
    rebuilt = read_page_index(spark, f"{tmp_path}/rebuilt")
    assert_same_rows(refreshed.texts.select("url", "length"), rebuilt.texts)
    assert_same_rows(refreshed.postings.select(*POSTING_COLUMNS), rebuilt.postings)
    term_counts = rebuilt.postings.groupBy("term").agg(F.count("*"), F.sum("n_uses"))
    assert_same_rows(vocabulary, term_counts)
    search_args = read_table(spark, rough_dir, "products"), ("sku", "url"), "name", 3
    assert_same_rows(
        rank_matches(refreshed, *search_args), rank_matches(rebuilt, *search_args)
    )


def make_fetch_record(fetch_id, url, fetched_at, html):
    timestamp_field = {"fetched_at": fetched_at and parse_time(fetched_at)}
    return {
        "fetch_id": fetch_id,
        "url": url,
        "status": 200,
        "html": html,
    } | timestamp_field


def test_indexing_appends_only_changed_pages(spark, output):
    store = TableSet(spark, output)

    def index_batch(*fetches):
        index_fetches(
            store,
            make_source_df(
                spark, "page_fetches", [make_fetch_record(*fetch) for fetch in fetches]
            ),
        )

    index_batch(
        (1, "a", "01:00", "nut nut"), (2, "b", "01:00", "bolt"), (3, "c", None, "<p>")
    )
    index_batch((4, "a", "03:00", "nut nut"), (5, "b", "01:00", "pin"))
    index_batch((6, "b", "04:00", "bolt"))
    assert sorted(collect_rows(store.read("postings"), "entry")) == [
        (1,),
        (2,),
        (5,),
        (6,),
    ]

    # All no-ops: a late fetch dated between two identical ones, a null timestamp and a duplicate.
    files_before = set(Path(output).rglob("*"))
    index_batch(
        (7, "a", "02:00", "washer"), (8, "b", None, "washer"), (6, "b", "04:00", "bolt")
    )
    compact_index(store)
    assert set(Path(output).rglob("*")) == files_before

    expected = [("nut", "a", 2, 2), ("bolt", "b", 1, 1)]
    assert_same_rows(
        read_current_index(store).postings.select(*POSTING_COLUMNS), expected
    )
    compact_index(store, max_waste=0.3)
    assert_same_rows(store.read("postings").select(*POSTING_COLUMNS), expected)
    assert_same_rows(
        store.read("texts").select("url", "fetch_id"), [("a", 4), ("b", 6), ("c", 3)]
    )
    index_batch((9, "a", "05:00", "bolt"))
    assert_same_rows(
        read_current_index(store).postings.select("term"), [("bolt",), ("bolt",)]
    )


def test_interrupted_refresh_completes_on_rerun(run_with_a_stop):
    fetches = [
        make_fetch_record(1, "a", "2024-01-05", "nut"),
        make_fetch_record(2, "a", "2024-06-05", "bolt Bolt"),
    ]
    vocabulary = run_with_a_stop(refresh_page_index, 2, page_fetches=fetches)
    assert collect_rows(vocabulary) == [("bolt", 1, 2)]
