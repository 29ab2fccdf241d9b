"""Batched BM25 search that scores terms shared between queries only once.

1. The index is a table of blocks, each with the postings of at most a few thousand texts. It is
   never shuffled, so even a term that occurs in every text causes no skew.
2. Queries are partitioned into batches of bounded size. A task mines each batch for shared term
   sets and builds a graph of partial sums.
3. Each pass sends a bounded number of graphs to all blocks. A block fills each accumulator once,
   combines them along the graph and emits its top-k texts for each query.

Scores are integers, so results do not depend on a graph's summation order.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanmill.functions.columns import quoted
from gleanmill.llm.shared_terms import SharingGraph, mine_shared_sets
from gleanmill.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    as_binary,
    as_lists,
    from_binary,
    map_batches,
    map_groups,
    map_texts,
    list_parent_indices,
    list_element_positions,
    concat_ranges,
    chunk_by_rows,
    chunk_by_text_bytes,
)
from gleanmill.llm.words import TokenizedTexts, split_words, sanitize_text
from gleanmill.operators.sketches import merge_group_key
from gleanmill.operators.summaries import top_n
from gleanmill.operators.union import union_by_name
from gleanmill.scratch import materialize, release
from gleanmill.session import temporary_settings

# Caps the accumulator length and lets a text's index within its block fit in two bytes.
_BLOCK_TEXTS = 2048
_GRAPHS_PER_PASS = 64
# Spark decodes up to 4096 rows at once, but each index row is several megabytes.
_SMALL_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "4"}
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))

_INDEX_SCHEMA = """
    ids array<long>, lengths array<long>, terms array<string>, n_holders array<long>,
    holders binary, counts binary"""
_GRAPH_SCHEMA = """
    batch long, query_ids array<long>, terms array<string>, weights array<long>,
    targets array<long>, operands array<long>"""
_MATCH_SCHEMA = "query_id long, id long, score long"


def index_texts(
    docs: DataFrame,
    block_bytes: int = CHUNK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build a full-text inverted index, as a table to store for ``search_index``.

    A term is a run of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
    Every row with a term is a document, including those with duplicate or null ids. Null and empty
    texts are skipped, other columns are ignored, and empty input returns no rows. Indexes of
    different texts can be unioned. Each row is several megabytes, so store the table with
    ``materialize``, or with the writer options ``scratch.SMALL_ROW_GROUPS``.
    """

    def index_blocks(batches: Batches) -> Iterator[list]:
        for chunk in chunk_by_text_bytes(
            chunk_by_rows(batches, _BLOCK_TEXTS), block_bytes
        ):
            yield _index_block(chunk.sort_by("id"))

    return map_batches(
        _select_ids_and_texts(docs, id_col, text_col), index_blocks, _INDEX_SCHEMA
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1_tenths: int = 8,
    b_percent: int = 90,
    batch_terms: int = 8192,
    id_col: str = "query_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the exact top ``k`` documents with a positive BM25 score for each query.

    Returns the query's integer id, ``rank`` (1-based), ``doc_id`` and ``score``. Ties are broken by
    ascending id, nulls last. Each distinct query term contributes its IDF weight, in thousandths,
    times its saturated term frequency, in millionths; all divisions round down. Queries share
    computation within batches of about ``batch_terms`` terms.

    Rows with the same id form one query, and null is a valid id. A query that is null, empty or
    matches nothing returns no rows. Other columns are ignored.
    """
    if k < 1 or batch_terms < 1 or k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError(
            "need k >= 1, batch_terms >= 1, k1_tenths >= 0 and b_percent in 0 to 100"
        )
    lengths = index.select(F.explode("lengths").alias("n")).filter("n > 0")
    ranking = _BM25Params(
        *lengths.agg(F.count("n"), F.sum("n")).first(), k, k1_tenths, b_percent
    )
    query_terms = _compute_term_weights(
        index, _select_ids_and_texts(queries, id_col, text_col), ranking.n_docs
    )
    n_batches = max(math.ceil(query_terms.count() / batch_terms), 1)
    batched = query_terms.withColumn(
        "batch", F.pmod(F.xxhash64("query_id"), F.lit(n_batches))
    )
    graphs = materialize(
        map_groups(
            batched,
            ["batch"],
            _build_sharing_graph,
            _GRAPH_SCHEMA,
            ["query_id", "term"],
        )
    )

    rank_order = [F.desc("score"), F.asc_nulls_last("id")]
    results = []
    for start in range(0, n_batches, _GRAPHS_PER_PASS):
        pass_graphs = graphs.filter(
            F.col("batch").between(start, start + _GRAPHS_PER_PASS - 1)
        )
        search_fn = partial(_search_blocks, ranking, pass_graphs.toArrow())
        matches = map_batches(index, search_fn, _MATCH_SCHEMA).withColumn(
            "merger", merge_group_key()
        )
        partial_top_k = top_n(matches, ["query_id", "merger"], rank_order, k)
        results.append(
            _materialize_from_index(top_n(partial_top_k, ["query_id"], rank_order, k))
        )
    release(query_terms, graphs)
    ranked = union_by_name(results).select("query_id", "place", "id", "score")
    return ranked.toDF(id_col, "rank", "doc_id", "score")


class _BM25Params(NamedTuple):
    """Corpus statistics and BM25 search parameters."""

    n_docs: int
    n_terms: int
    k: int
    k1_tenths: int
    b_percent: int

    def damping(self, lengths: list[int]) -> np.ndarray:
        """Return each document's half-saturation term frequency, in thousandths."""
        scaled_lengths = [
            self.b_percent * length * self.n_docs // self.n_terms for length in lengths
        ]
        return self.k1_tenths * (
            100 - self.b_percent + np.array(scaled_lengths, dtype=np.int64)
        )

    def best(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (rows, columns) of each row's top ``k`` positive scores, leftmost on ties."""
        kth = max(scores.shape[1] - self.k, 0)
        rows, columns = np.nonzero(
            scores >= np.maximum(np.partition(scores, kth)[:, [kth]], 1)
        )
        order = np.lexsort((-scores[rows, columns], rows))
        top_k = order[list_element_positions(np.bincount(rows)) < self.k]
        return rows[top_k], columns[top_k]


def _materialize_from_index(df: DataFrame) -> DataFrame:
    with temporary_settings(df.sparkSession, _SMALL_BATCH_CONF):
        return materialize(df)


def _select_ids_and_texts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return df.select(
        quoted(id_col).cast("long").alias("id"), sanitize_text(text_col).alias("text")
    )


def _split_terms(texts: pa.Array) -> TokenizedTexts:
    data, lengths = from_binary(texts, np.uint8)
    normalized = np.frombuffer(
        data.tobytes().translate(_SEPARATORS_TO_SPACES), np.uint8
    )
    return split_words(as_binary(normalized, lengths).view(pa.string()))


def _as_single_list(values: np.ndarray | pa.Array) -> pa.Array:
    return as_lists(values, np.array([len(values)]))


def _index_block(chunk: pa.RecordBatch) -> list:
    terms = _split_terms(chunk["text"])
    occurrences = terms.codes.astype(np.int64) * _BLOCK_TEXTS + list_parent_indices(
        terms.per_text
    )
    postings, term_freqs = np.unique(occurrences, return_counts=True)
    codes, doc_indices = np.divmod(postings, _BLOCK_TEXTS)
    n_postings = np.array([len(postings)])
    return [
        *map(
            _as_single_list,
            [chunk["id"], terms.per_text, terms.vocabulary, np.bincount(codes)],
        ),
        as_binary(doc_indices.astype(np.uint16), n_postings),
        as_binary(term_freqs.astype(np.int32), n_postings),
    ]


def _compute_term_weights(
    index: DataFrame, queries: DataFrame, n_docs: int
) -> DataFrame:
    """Materialize each query's indexed terms with their IDF ``weight`` and document ``share``."""

    def extract_query_terms(chunk: pa.RecordBatch) -> list:
        terms = _split_terms(chunk["text"])
        return [
            chunk["id"].take(list_parent_indices(terms.per_text)),
            terms.vocabulary.take(terms.codes),
        ]

    query_terms = materialize(
        map_texts(queries, extract_query_terms, "query_id long, term string").distinct()
    )
    doc_freq = F.sum("n_holders")
    idf = F.log((2 * n_docs + 2) / (2 * doc_freq + 1))
    weights = _materialize_from_index(
        index.select(
            F.inline(F.arrays_zip("terms", "n_holders")).alias("term", "n_holders")
        )
        .join(query_terms.select("term").distinct(), "term", "semi")
        .groupBy("term")
        .agg(F.floor(1000 * idf).alias("weight"), (doc_freq / n_docs).alias("share"))
    )
    weighted_terms = materialize(query_terms.join(weights.filter("weight > 0"), "term"))
    release(query_terms, weights)
    return weighted_terms


def _build_sharing_graph(batch: Batches) -> Iterator[list]:
    rows = pa.concat_batches(list(batch))
    queries = rows["query_id"].dictionary_encode(null_encoding="encode")
    codes = rows["term"].dictionary_encode().indices.to_numpy()
    terms = rows.take(np.unique(codes, return_index=True)[1])
    codes_per_query = as_lists(
        codes, np.bincount(queries.indices.to_numpy())
    ).to_pylist()
    graph = mine_shared_sets(codes_per_query, terms["share"].to_pylist())
    arrays = [
        queries.dictionary,
        terms["term"],
        terms["weight"],
        graph.targets,
        graph.operands,
    ]
    yield [rows["batch"][:1], *map(_as_single_list, arrays)]


def _search_blocks(
    ranking: _BM25Params, graphs: pa.Table, blocks: Batches
) -> Iterator[list]:
    for block in chunk_by_rows(blocks, 1):
        for graph in chunk_by_rows(graphs.to_batches(), 1):
            yield _search_block(ranking, graph, block)


def _search_block(
    ranking: _BM25Params, batch: pa.RecordBatch, block: pa.RecordBatch
) -> list:
    query_ids, terms, weights, *edges = (
        column[0].values for column in batch.columns[1:]
    )
    doc_ids = block["ids"][0].values
    doc_freqs = block["n_holders"][0].values.to_numpy()
    # Map each block term to its index in the batch. Terms not in the batch share one extra slot.
    term_indices = (
        pc.index_in(block["terms"][0].values, terms).fill_null(len(terms)).to_numpy()
    )
    starts, n_postings = np.zeros((2, len(terms) + 1), dtype=np.int64)
    starts[term_indices], n_postings[term_indices] = (
        np.cumsum(doc_freqs) - doc_freqs,
        doc_freqs,
    )
    starts, n_postings = starts[:-1], n_postings[:-1]

    postings = concat_ranges(starts, n_postings)
    doc_indices = from_binary(block["holders"], np.uint16)[0][postings]
    term_freqs = from_binary(block["counts"], np.int32)[0][postings].astype(np.int64)
    length_norms = ranking.damping(block["lengths"][0].as_py())[doc_indices]
    saturated_tf = 10**9 * term_freqs // (1000 * term_freqs + length_norms)
    term_scores = np.repeat(weights.to_numpy(), n_postings) * saturated_tf

    graph = SharingGraph(len(terms), *(array.to_numpy() for array in edges))
    scores = graph.add_up(n_postings, doc_indices, term_scores, len(doc_ids))[
        -len(query_ids) :
    ]
    hit_queries, hit_docs = ranking.best(scores)
    return [
        query_ids.take(hit_queries),
        doc_ids.take(hit_docs),
        scores[hit_queries, hit_docs],
    ]
