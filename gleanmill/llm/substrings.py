"""Exact substring deduplication across a corpus, using the deep nodes of a word-level suffix tree.

Word matching is exact and case-sensitive, and ignores the whitespace between words.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanmill.functions.columns import quoted
from gleanmill.llm.salting import HotKeys
from gleanmill.llm.spans import remove_spans
from gleanmill.llm.suffix_tree import SuffixTree
from gleanmill.llm.suffixes import find_candidate_suffixes
from gleanmill.llm.tasks import CHUNK_BYTES, chunk_by_text_bytes
from gleanmill.llm.words import sanitize_text
from gleanmill.scratch import materialize, release

_SPAN_REMOVAL_SCHEMA = "struct<text: string, n_words: long, n_removed: long>"


def find_repeats(
    docs: DataFrame,
    min_words: int = 50,
    group_bytes: int = CHUNK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find passages of at least ``min_words`` words that also occur in a text with a smaller id.

    Each passage has its text's integer id and ``fingerprint``, its ``start`` (a zero-based word
    offset), its ``n_words``, and ``source_id``, the smallest id that contains all of it. It is a
    maximal repeat, or one of its overlapping segments when another repeat starts inside it. This
    keeps the work linear even in a cluster of near duplicates. A task holds about ``group_bytes``
    of text at a time.

    Null and short texts have no passages, and rows with a null id are skipped. Rows with the same
    id do not match each other, so a repeat within one text does not count, and a duplicate row
    lists its passages again. Other columns are ignored. Empty input gives empty output.
    """
    suffixes = find_candidate_suffixes(
        _texts(docs, id_col, text_col), min_words, group_bytes, in_relay=True
    )
    tree = SuffixTree(suffixes, min_words, group_bytes)
    ancestors = materialize(tree.earlier_ancestors())
    tree.release()

    # A suffix that also occurs in an earlier text is its own deepest match, unless it ends exactly
    # at its ancestor node.
    ends_at_node = F.col("shared_words").eqNullSafe(F.col("n_words"))
    is_duplicate = (F.col("least_id") < F.col("id")) & ~ends_at_node
    passages = materialize(
        HotKeys(suffixes, "digest")
        .join(suffixes.drop("words"), ancestors)
        .select(
            "id",
            "fingerprint",
            "start",
            F.when(is_duplicate, F.col("n_words"))
            .otherwise(F.col("shared_words"))
            .alias("n_words"),
            F.when(is_duplicate, F.col("least_id"))
            .otherwise(F.col("source_id"))
            .alias("source_id"),
        )
        .dropna()
    )
    release(suffixes, ancestors)
    return passages.withColumnRenamed("id", id_col)


def remove_repeats(
    docs: DataFrame, repeats: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove the passages returned by ``find_repeats`` from their texts.

    All rows and columns are preserved, including duplicate rows and rows with every word removed.
    The remaining words keep their spacing, and a null text is treated as empty. ``n_words`` (the
    count before removal) and ``n_removed`` are added or replaced. Empty input gives empty output.
    """

    @F.arrow_udf(_SPAN_REMOVAL_SCHEMA)
    def remove_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
        chunks = chunk_by_text_bytes(
            [pa.record_batch({"text": texts, "passages": passages})]
        )
        return pa.concat_arrays(list(map(_remove_chunk_spans, chunks)))

    repeats_by_doc = (
        repeats.groupBy(quoted(id_col).alias("id"), "fingerprint")
        .agg(F.collect_set(F.struct("start", "n_words")).alias("passages"))
        .select(F.struct("*").alias("_repeats"))
    )
    repeats_struct = repeats_by_doc["_repeats"]
    join_condition = (quoted(id_col) == repeats_struct["id"]) & (
        _fingerprint(text_col) == repeats_struct["fingerprint"]
    )
    cleaned = remove_passages(sanitize_text(text_col), repeats_struct["passages"])
    counts = {name: cleaned[name] for name in ("n_words", "n_removed")}
    joined = docs.join(repeats_by_doc, join_condition, "left")
    return joined.withColumns({text_col: cleaned["text"]} | counts).drop(repeats_struct)


def find_maximal_repeats(
    docs: DataFrame,
    min_words: int = 50,
    group_bytes: int = CHUNK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find all repeats of at least ``min_words`` words that occur less often if extended by a word.

    Returns each repeat's single-spaced ``text``, ``n_words``, ``n_occurrences`` (including those
    within one text and in duplicate rows) and the ``first_id`` that contains it. Rows with a null
    text or id are skipped, other columns are ignored, and empty input gives empty output.

    Passages are returned in full. A looping text or a large cluster of near duplicates has about as
    many maximal repeats as words, or more, so collapse runs and drop near duplicates first.
    """
    suffixes = find_candidate_suffixes(
        _texts(docs, id_col, text_col), min_words, group_bytes, in_relay=False
    )
    tree = SuffixTree(suffixes, min_words, group_bytes)
    nodes = materialize(tree.maximal_nodes())
    tree.release()
    release(suffixes)
    return nodes.toDF("text", "n_words", "n_occurrences", "first_id")


def _fingerprint(text_col: str) -> Column:
    return F.xxhash64(quoted(text_col))


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    columns = (
        quoted(id_col).cast("long"),
        _fingerprint(text_col),
        sanitize_text(text_col),
    )
    return (
        docs.filter(quoted(id_col).isNotNull())
        .select(*columns)
        .toDF("id", "fingerprint", "text")
    )


def _remove_chunk_spans(chunk: pa.RecordBatch) -> pa.StructArray:
    n_passages = pc.list_value_length(chunk["passages"]).fill_null(0).to_numpy()
    starts, lengths = (
        field.to_numpy() for field in chunk["passages"].flatten().flatten()
    )
    text_indices = np.repeat(np.arange(chunk.num_rows), n_passages)
    result = remove_spans(chunk["text"], text_indices, starts, starts + lengths)
    return pa.StructArray.from_arrays(list(result), ["text", "n_words", "n_removed"])
