"""Check jobs that are hard or impossible to write in SQL against Python references on full tables."""

import hmac
import itertools
import math
import re
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction
from importlib import resources

import numpy as np
import pytest

from gleanmill.plans.accounts.masking import publish_masked_accounts
from gleanmill.plans.contacts.evidence import assign_contacts_one_to_one
from gleanmill.plans.pages.content import find_link_rings
from gleanmill.plans.pages.offers import index_offer_prices
from gleanmill.plans.pages.search import search_collected_pages
from gleanmill.plans.readings.meters import find_level_shifts
from gleanmill.plans.warehouse.dependencies import (
    EXAMINED_TABLES,
    discover_dependencies,
)
from tests.markup_model import Page
from tests.operators.test_assignment import sequential_greedy
from tests.operators.test_cycles import tarjan
from tests.operators.test_dependencies import brute_force_dependencies
from tests.operators.test_price_indexes import reference_price_indexes
from tests.operators.test_segments import assert_near_optimal
from tests.support import assert_same_rows, query_duckdb


@pytest.fixture(params=["sample_dir", "rough_dir"])
def data_dir(request):
    if request.param == "rough_dir":
        request.getfixturevalue("as_if_large")
        request.getfixturevalue("new_york_session")
    return request.getfixturevalue(request.param)


def load_latest_pages(data_dir):
    fetches_query = """
        SELECT url, html FROM page_fetches WHERE status = 200 AND html IS NOT NULL
        ORDER BY fetched_at NULLS FIRST, fetch_id"""
    return {
        url: Page(html)
        for url, html in dict(query_duckdb(fetches_query, data_dir)[1]).items()
    }


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for char_a in a:
        prev_row, row = row, [row[0] + 1]
        for j, char_b in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def test_dependencies(spark, data_dir):
    tolerance = Fraction(1, 20)
    expected = [
        (table, ",".join(columns), *details)
        for table in EXAMINED_TABLES
        for columns, *details in brute_force_dependencies(
            *query_duckdb(f"FROM {table}", data_dir), tolerance
        )
    ]
    assert_same_rows(discover_dependencies(spark, data_dir), expected)


def test_one_to_one_assignment(spark, data_dir):
    def load_contacts(id_column, table):
        _, rows = query_duckdb(
            f"SELECT {id_column}, name, postcode, email, phone FROM {table}", data_dir
        )
        for row_id, name, postcode, email, phone in rows:
            digits = re.sub("[^0-9]", "", phone or "")
            email = email.strip(" ").lower() if "@" in (email or "") else None
            match_keys = postcode, email, digits if len(digits) >= 7 else None
            yield row_id, (name or "").strip(" ").lower(), match_keys

    cards = list(load_contacts("record_id", "contact_cards"))
    candidates = []
    for card, account in itertools.product(
        cards, load_contacts("account_id", "accounts")
    ):
        weight = sum(
            left is not None and left == right
            for left, right in zip(card[2], account[2])
        )
        if (
            weight
            and card[1]
            and account[1]
            and abs(len(card[1]) - len(account[1])) <= 2
        ):
            weight += edit_distance(card[1], account[1]) <= 2
        if weight >= 2:
            candidates.append((card[0], account[0], weight))
    assignments = {card: pair for card, *pair in sequential_greedy(candidates)}
    candidate_counts = Counter(card for card, _, _ in candidates)
    assert_same_rows(
        assign_contacts_one_to_one(spark, data_dir),
        [
            (card, *assignments.get(card, (None, None)), candidate_counts[card])
            for card, _, _ in cards
        ],
    )


def test_link_rings_match_strongly_connected_components(spark, data_dir):
    pages = load_latest_pages(data_dir)
    links = {
        (url, dst)
        for url, page in pages.items()
        for dst in page.targets(url)
        if dst in pages
    }
    scc_by_url = {url: url for url in pages} | tarjan(links)
    sizes = Counter(scc_by_url.values())
    outlink_counts = Counter(
        scc_by_url[a] for a, b in links if scc_by_url[a] != scc_by_url[b]
    )
    assert_same_rows(
        find_link_rings(spark, data_dir),
        [
            (url, scc_id, sizes[scc_id], outlink_counts[scc_id])
            for url, scc_id in scc_by_url.items()
        ],
    )


def test_level_shifts(spark, data_dir):
    readings_query = """
        SELECT series, list(ts ORDER BY ts), list(y ORDER BY ts, reading_id) FROM readings
        WHERE series IS NOT NULL AND ts IS NOT NULL AND isfinite(y) GROUP BY series"""
    series = {
        key: (times, np.array(ys))
        for key, times, ys in query_duckdb(readings_query, data_dir)[1]
    }
    assert_near_optimal(find_level_shifts(spark, data_dir), series, tolerance=0.01)


def test_price_index(spark, data_dir):
    offers_query = (
        resources.files("gleanmill.plans.pages").joinpath("page_offers.sql").read_text()
    )
    prices_query = f"""
        SELECT category, url || ' ' || sku, date_trunc('month', fetched_at)::DATE, price::DOUBLE
        FROM ({offers_query}) LEFT JOIN products USING (sku) WHERE sku IS NOT NULL"""
    expected = reference_price_indexes(query_duckdb(prices_query, data_dir)[1])
    assert_same_rows(index_offer_prices(spark, data_dir), list(expected))


def test_page_search_matches_bm25(spark, data_dir):
    def count_terms(text):
        def is_term_char(character):
            return character.isalpha() or unicodedata.category(character) == "Nd"

        runs = itertools.groupby(text or "", is_term_char)
        return Counter("".join(run).lower() for is_term, run in runs if is_term)

    pages = {
        url: count_terms(page.text) for url, page in load_latest_pages(data_dir).items()
    }
    mean_length = sum(counts.total() for counts in pages.values()) / len(pages)
    postings, expected = defaultdict(dict), []
    for url, counts in pages.items():
        for term, tf in counts.items():
            postings[term][url] = (
                2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * counts.total() / mean_length))
            )
    for sku, name in query_duckdb("SELECT sku, name FROM products", data_dir)[1]:
        term_scores = defaultdict(list)
        for term_postings in (postings[term] for term in count_terms(name)):
            idf = math.log(
                1 + (len(pages) - len(term_postings) + 0.5) / (len(term_postings) + 0.5)
            )
            for url, tf_weight in term_postings.items():
                term_scores[url].append(idf * tf_weight)
        top_urls = sorted(
            term_scores, key=lambda url: (-round(sum(term_scores[url]), 6), url)
        )[:10]
        for rank, url in enumerate(top_urls, 1):
            expected.append(
                (sku, rank, url, len(term_scores[url]), sum(term_scores[url]))
            )
    assert_same_rows(search_collected_pages(spark, data_dir), expected)


def test_masked_accounts(spark, data_dir):
    # Dummy secret for testing only.
    secret = "not a real secret"
    accounts_query = """
        SELECT account_id, count(DISTINCT order_id), territory, postcode, segment
        FROM accounts LEFT JOIN order_docs USING (account_id) GROUP BY ALL"""
    remaining = query_duckdb(accounts_query, data_dir)[1]
    expected = []
    for level in range(5):
        groups = defaultdict(list)
        for account in remaining:
            territory, postcode, segment = account[2:]
            postcode = [postcode, postcode and postcode[:4], None][min(level, 2)]
            group_key = (
                territory if level < 4 else None,
                postcode,
                segment if level < 3 else None,
            )
            groups[group_key].append(account)
        remaining = [
            account for group in groups.values() if len(group) < 10 for account in group
        ]
        for quasi_identifiers, group in groups.items():
            for account_id, n_orders, *_ in group if len(group) >= 10 else ():
                pseudonym = hmac.digest(
                    secret.encode(), b"%d" % account_id, "sha256"
                ).hex()
                expected.append(
                    (pseudonym, level, *quasi_identifiers, len(group), n_orders)
                )
    assert_same_rows(publish_masked_accounts(spark, data_dir, secret=secret), expected)
