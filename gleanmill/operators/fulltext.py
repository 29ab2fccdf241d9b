"""Full-text search with a two-table inverted index and BM25 ranking via joins and aggregations."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanmill.operators.joins import join_groups
from gleanmill.operators.sketches import merge_group_key
from gleanmill.operators.summaries import top_n
from gleanmill.scratch import materialize, release
from gleanmill.session import get_shuffle_partitions

# Rank on scores rounded to this many decimals, so floating-point summation order cannot break ties.
_SCORE_DECIMALS = 6


class TextIndex(NamedTuple):
    """The tables of an inverted index.

    ``texts`` has each document's id and ``length`` in terms. ``postings`` has the same columns for
    every distinct ``term`` in a document, with its term frequency as ``n_uses``.
    """

    texts: DataFrame
    postings: DataFrame


def tokenize(text_col: str) -> Column:
    """Extract lowercase tokens of Unicode letters and decimal digits; null gives an empty array."""
    tokens = F.regexp_extract_all(
        F.coalesce(text_col, F.lit("")), F.lit(r"[\p{L}\p{Nd}]++"), 0
    )
    return F.transform(tokens, lambda token: F.lower(token))


def index_terms(df: DataFrame, id_col: str, text_col: str) -> TextIndex:
    """Build an inverted index of all terms, including stop words. Ids must be unique."""
    tokenized = materialize(df.select(id_col, tokenize(text_col).alias("terms")))
    length = F.size("terms").alias("length")
    occurrences = tokenized.select(id_col, length, F.explode("terms").alias("term"))
    postings = occurrences.groupBy("term", id_col, "length").agg(
        F.count("*").alias("n_uses")
    )
    return TextIndex(tokenized.select(id_col, length), postings)


def rank_matches(
    index: TextIndex,
    queries: DataFrame,
    id_cols: tuple[str, str],
    text_col: str,
    n: int,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return the top ``n`` documents per query by BM25 ``score``, with their rank as ``place``.

    ``id_cols`` names the query and document id columns. ``n_terms`` counts the distinct matching
    terms, and ties go to the lower document id. Matching postings are repartitioned by document
    before the join with the queries, so a common term is spread across all tasks.
    """
    query_id, doc_id = id_cols
    n_docs, mean_length = index.texts.agg(F.count("*"), F.avg("length")).first()
    exploded_terms = F.explode(F.array_distinct(tokenize(text_col))).alias("term")
    query_terms = materialize(queries.select(query_id, exploded_terms))
    matched_postings = join_groups(
        index.postings, query_terms.select("term").distinct(), ["term"], "semi"
    )
    doc_freq = F.count("*")
    term_freq = F.col("n_uses")
    idf = F.log(1 + (n_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    weighted_terms = materialize(
        query_terms.join(matched_postings.groupBy("term").agg(idf), "term")
    )
    release(query_terms)

    length_norm = k1 * (1 - b + b * F.col("length") / (mean_length or 1))
    scores = (
        join_groups(
            index.postings, weighted_terms.select("term").distinct(), ["term"], "semi"
        )
        .repartition(get_shuffle_partitions(queries.sparkSession), doc_id)
        .join(weighted_terms, "term")
        .groupBy(doc_id, query_id)
        .agg(
            F.count("*").cast("int").alias("n_terms"),
            F.sum(
                F.col("rarity") * (k1 + 1) * term_freq / (term_freq + length_norm)
            ).alias("score"),
        )
        .withColumn("_merger", merge_group_key())
    )
    sort_order = [F.floor(F.col("score") * 10**_SCORE_DECIMALS + 0.5).desc(), doc_id]
    candidates = top_n(scores, [query_id, "_merger"], sort_order, n)
    ranked = top_n(candidates, [query_id], sort_order, n)
    return ranked.select(query_id, "place", doc_id, "n_terms", "score")
