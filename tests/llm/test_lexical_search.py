import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from gleanmill.llm import lexical_search
from gleanmill.llm.lexical_search import index_texts, search_index
from gleanmill.llm.shared_terms import ACCUMULATOR_COST, mine_shared_sets
from gleanmill.scratch import materialize
from tests.llm.corpus import (
    make_large_documents_df,
    make_documents_df,
    make_random_text,
    extract_terms,
)
from tests.support import assert_same_rows, executed_plan, row_group_sizes, collect_rows


def search(spark, docs, queries, block_bytes=2000, **options):
    index = index_texts(make_documents_df(spark, docs), block_bytes)
    queries_df = make_documents_df(spark, queries).withColumnRenamed(
        "doc_id", "query_id"
    )
    return search_index(index, queries_df, **options)


def brute_force_bm25(docs, queries, k=10, k1_tenths=8, b_percent=90):
    """Yield the top-k BM25 results per query by scoring every document term by term."""
    docs = [
        (key, counts) for key, text in docs if (counts := Counter(extract_terms(text)))
    ]
    n_docs = len(docs)
    n_terms = sum(counts.total() for _, counts in docs)
    doc_freqs = Counter(term for _, counts in docs for term in counts)
    terms_by_query = defaultdict(set)
    for key, text in queries:
        terms_by_query[key].update(extract_terms(text))

    def score(terms, counts):
        length_norm = 100 - b_percent + b_percent * counts.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1_tenths * length_norm))
            for term in terms & counts.keys()
        )

    for query_id, terms in terms_by_query.items():
        scored = [
            (-score(terms, counts), key is None, key or 0, key) for key, counts in docs
        ]
        top_k = sorted((hit for hit in scored if hit[0]), key=lambda hit: hit[:3])[:k]
        yield from (
            (query_id, rank, hit[3], -hit[0]) for rank, hit in enumerate(top_k, 1)
        )


def skewed_text(rng, n_words):
    return " ".join(f"w{int(400 ** rng.random())}" for _ in range(n_words))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "batch_terms, options",
    [
        (8192, {}),
        (100, {"k": 3, "k1_tenths": 12, "b_percent": 100}),
        (300, {"k1_tenths": 0}),
    ],
)
def test_results_match_brute_force_bm25(spark, monkeypatch, batch_terms, options):
    monkeypatch.setattr(lexical_search, "_GRAPHS_PER_PASS", 3)
    rng = random.Random(batch_terms)
    texts = [skewed_text(rng, rng.randrange(60)) for _ in range(200)]
    docs = list(enumerate(texts + [texts[7]] * 100))
    rng.shuffle(docs)
    queries = [
        (query_id, skewed_text(rng, rng.randrange(30))) for query_id in range(50)
    ]
    queries.append((50, texts[7]))
    results = search(spark, docs, queries, batch_terms=batch_terms, **options)
    assert results.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(results, list(brute_force_bm25(docs, queries, **options)))


def test_handles_edge_case_rows_and_long_texts(spark):
    long_text = make_random_text(300_000, 1)
    docs = [
        (1, None),
        (2, ""),
        (3, "?! _"),
        (4, "É é_Ab1, x\x00y"),
        (5, f"{long_text} last"),
    ]
    docs += [(6, "ab1"), (6, "ab1"), (None, "ab1"), (-7, "AB1"), (None, "y")]
    queries = [
        (1, None),
        (2, ""),
        (3, "unknown"),
        (4, "aB1 ab1"),
        (4, "É"),
        (None, "y  x"),
    ]
    queries += [(5, "last"), (6, long_text)]
    assert_same_rows(
        search(spark, docs, queries), list(brute_force_bm25(docs, queries))
    )


def test_term_with_very_high_document_frequency_scores_zero(spark):
    docs = [(doc_id, "the rare" if doc_id == 4321 else "the") for doc_id in range(7000)]
    results = search(spark, docs, [(1, "the"), (2, "the rare")], block_bytes=10**6)
    assert collect_rows(results, "query_id", "rank", "doc_id") == [(2, 1, 4321)]


@pytest.mark.parametrize(
    "docs, queries", [([], [(1, "a")]), ([(1, "a")], []), ([(1, "")], [(1, "")])]
)
def test_empty_documents_or_queries_return_no_rows(spark, docs, queries):
    assert search(spark, docs, queries).collect() == []


def test_appended_indexes_behave_as_single_index(spark, tmp_path):
    docs = [(doc_id, make_random_text(20, doc_id, 50)) for doc_id in range(60)]
    for batch in (docs[:25], docs[25:]):
        index = index_texts(make_documents_df(spark, batch))
        assert "Exchange" not in executed_plan(index)
        index.write.mode("append").parquet(str(tmp_path))
    queries = spark.createDataFrame([(1, "w1 w2 w3")], "query_id long, text string")
    results = search_index(spark.read.parquet(str(tmp_path)), queries)
    assert_same_rows(results, list(brute_force_bm25(docs, [(1, "w1 w2 w3")])))


def test_task_batch_size_is_bounded_for_large_index(spark, monkeypatch):
    search_blocks = lexical_search._search_blocks

    def search_with_size_check(ranking, graphs, batches):
        reader_batch_size = TaskContext.get().getLocalProperty(
            "spark.sql.parquet.columnarReaderBatchSize"
        )
        for batch in batches:
            assert batch.nbytes < 24_000_000 and int(reader_batch_size or 4096) <= 4
            yield from search_blocks(ranking, graphs, [batch])

    monkeypatch.setattr(lexical_search, "_search_blocks", search_with_size_check)
    index = materialize(index_texts(make_large_documents_df(spark, 700)))
    sizes = row_group_sizes(index)
    assert sum(sizes) > 45_000_000 and max(sizes) < 16_000_000
    results = search_index(
        index.coalesce(1), make_large_documents_df(spark, 2), id_col="doc_id"
    )
    assert_same_rows([row[:3] for row in collect_rows(results)], [(0, 1, 0), (1, 1, 1)])


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=15),
    st.lists(st.floats(0.001, 1), min_size=12, max_size=12),
)
def test_graph_counts_each_query_term_exactly_once(queries, doc_freqs):
    graph = mine_shared_sets(queries, doc_freqs)
    ones = np.ones(12, dtype=np.int64)
    sums = graph.add_up(ones, np.arange(12), ones, n_docs=12)[-len(queries) :]
    assert sums.tolist() == [
        [int(term in terms) for term in range(12)] for terms in queries
    ]


def test_nested_shared_term_sets_reduce_scoring_cost():
    queries = [{0, 1, 2, 3 + i % 2, 5 + i % 2, 7 + i} for i in range(40)]
    doc_freqs = np.array([0.9] * 3 + [0.3] * 4 + [0.01] * 40)
    graph = mine_shared_sets(queries, doc_freqs)
    is_term = graph.operands < len(doc_freqs)
    assert sorted(graph.operands[is_term]) == list(range(len(doc_freqs)))
    assert (graph.targets[~is_term] <= graph.targets[-1] - len(queries)).any()
    cost = (
        doc_freqs[graph.operands[is_term]].sum() + ACCUMULATOR_COST * (~is_term).sum()
    )
    assert cost < 0.1 * sum(doc_freqs[list(terms)].sum() for terms in queries)
