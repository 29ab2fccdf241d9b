"""Score texts with an n-gram language model trained on the corpus itself.

The model grows with the corpus, so it is sharded across machines, with no pruning:

1. Texts are materialized as blocks of tokens.
2. Each block sends its distinct n-grams, with their counts in the block's training texts, to shards
   partitioned by 64-bit hash. A frequent n-gram is therefore shuffled only once per block.
3. Each shard sums the counts and returns them to every block in request order, omitting the keys.
4. Each block uses the responses to build the part of the backoff automaton that its texts can
   reach, and traverses it once.

``score_texts`` trains and scores in one call. ``count_ngrams`` instead returns the aggregated
counts as a table, which ``score_with_counts`` can use to score other texts later.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanmill.functions.columns import quoted
from gleanmill.llm.automaton import END, BackoffAutomaton, find_ngrams, hash_ngrams
from gleanmill.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    map_batches,
    map_groups,
    map_texts,
    chunk_by_rows,
    run_start_mask,
)
from gleanmill.llm.varints import pack, pack_sorted, unpack, unpack_sorted
from gleanmill.llm.words import (
    assign_hash_ranges,
    hash_strings,
    split_words,
    sanitize_text,
)
from gleanmill.operators.union import union_by_name
from gleanmill.scratch import materialize, release

_TOKENS_PER_SHARD = 1_000_000
# Additive smoothing for every token count. All unknown tokens share a single count.
_PSEUDO_COUNT = 0.5

_BLOCK_SCHEMA = """
    ids array<long>, is_training array<boolean>, lengths array<long>,
    n_tokens long, hashes binary, tokens binary"""
_REQUEST_SCHEMA = "block long, shard long, keys binary, counts binary"
_RESPONSE_SCHEMA = "block long, shard long, counts binary, n_seen long, n_distinct long"
_SHARD_COUNTS_SCHEMA = "keys binary, counts binary, n_keys long"
_SCORE_SCHEMA = """
    id long, is_training boolean, n_tokens long, n_known long, base_score double, score double"""


def score_texts(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    prior_weight: float = 3.0,
    block_bytes: int = CHUNK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each full text with a model trained on the rows where ``is_training`` is true.

    Tokens are the words, with A-Z lowercased, plus one end token. Returns one row per input row:
    its integer id, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (the corpus-wide total), and the log10 probability of the text under unigrams
    with add-half smoothing (``base_score``) and under the full model (``score``).

    A null or empty text has only the end token, and a null ``is_training`` is treated as false.
    Every row is counted and scored, including those with duplicate or null ids. With no training
    rows, all tokens are unknown and all scores are 0. Empty input returns no rows. Other columns
    are ignored, regardless of name.
    """
    blocks = _materialize_blocks(
        docs, quoted(id_col), is_training, text_col, block_bytes
    )
    return _score_blocks(blocks, _plan_shards(blocks, order), prior_weight, id_col)


def count_ngrams(
    docs: DataFrame,
    order: int = 3,
    block_bytes: int = CHUNK_BYTES,
    text_col: str = "text",
) -> DataFrame:
    """Count all n-grams up to ``order`` and return a table for use with ``score_with_counts``.

    The table has one row per n-gram ``length`` and shard, with packed keys and counts. A null or
    empty text has only the end token, and duplicate rows are each counted. Empty input returns no
    rows. Other columns are ignored, regardless of name.
    """
    blocks = _materialize_blocks(docs, F.lit(None), F.lit(True), text_col, block_bytes)
    layout = _plan_shards(blocks, order)
    counts_by_length = []
    for length in range(1, order + 1):
        counts = map_groups(
            _build_shard_requests(blocks, layout, length),
            ["shard"],
            _sum_shard_counts,
            _SHARD_COUNTS_SCHEMA,
        )
        counts_by_length.append(materialize(counts.withColumn("length", F.lit(length))))
    release(blocks)
    return union_by_name(counts_by_length).withColumn("order", F.lit(order))


def score_with_counts(
    docs: DataFrame,
    counts: DataFrame,
    prior_weight: float = 3.0,
    block_bytes: int = CHUNK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score texts using the output of ``count_ngrams``, without needing the training texts.

    The result matches ``score_texts`` for held-out texts, including null, empty and duplicate
    inputs. The counts are resharded to fit the combined size of the counts and the new texts.
    """
    blocks = _materialize_blocks(
        docs, quoted(id_col), F.lit(False), text_col, block_bytes
    )
    order, n_keys = counts.agg(F.max("order"), F.sum("n_keys")).first()
    if not n_keys:
        return _score_blocks(blocks, _plan_shards(blocks, 1), prior_weight, id_col)
    return _score_blocks(
        blocks, _plan_shards(blocks, order, n_keys), prior_weight, id_col, counts
    )


class _ShardLayout(NamedTuple):
    """The maximum n-gram length and the number of shards to partition n-grams into."""

    order: int
    n_shards: int


def _materialize_blocks(
    docs: DataFrame,
    row_id: Column,
    is_training: Column,
    text_col: str,
    block_bytes: int,
) -> DataFrame:
    texts = docs.select(
        row_id.cast("long").alias("id"),
        is_training.eqNullSafe(True).alias("is_training"),
        sanitize_text(text_col).alias("text"),
    )
    blocks = map_texts(texts, _pack_block, _BLOCK_SCHEMA, block_bytes)
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def _plan_shards(blocks: DataFrame, order: int, n_stored_keys: int = 0) -> _ShardLayout:
    if order < 1:
        raise ValueError("order must be at least 1")
    n_tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 1
    return _ShardLayout(
        order, math.ceil((n_tokens + n_stored_keys) / _TOKENS_PER_SHARD)
    )


def _build_shard_requests(
    blocks: DataFrame,
    layout: _ShardLayout,
    length: int,
    stored_counts: DataFrame | None = None,
) -> DataFrame:
    """Build the shard requests for one n-gram length. Stored counts get a null block id."""
    requests = map_batches(blocks, partial(_ask, layout, length), _REQUEST_SCHEMA)
    if stored_counts is None:
        return requests
    ngram_counts = stored_counts.filter(F.col("length") == length)
    return requests.union(
        map_batches(ngram_counts, partial(_reshard, layout), _REQUEST_SCHEMA)
    )


def _score_blocks(
    blocks: DataFrame,
    layout: _ShardLayout,
    prior_weight: float,
    id_col: str,
    stored_counts: DataFrame | None = None,
) -> DataFrame:
    if prior_weight <= 0:
        raise ValueError("prior_weight must be positive")
    # Process one n-gram length at a time so that only its shuffle files are on disk.
    responses = []
    for length in range(1, layout.order + 1):
        requests = _build_shard_requests(blocks, layout, length, stored_counts)
        block_rows = map_groups(requests, ["shard"], _answer, _RESPONSE_SCHEMA)
        responses.append(materialize(block_rows.withColumn("length", F.lit(length))))
    totals = [F.zeroifnull(F.sum(name)) for name in ("n_seen", "n_distinct")]
    train_tokens, vocab_size = responses[0].agg(*totals).first()

    smoothed_total = train_tokens + _PSEUDO_COUNT * (vocab_size + 1)
    score_fn = partial(_score_block, layout, prior_weight, smoothed_total)
    block_rows = (
        union_by_name([blocks, *responses])
        .filter("block IS NOT NULL")
        .drop("n_seen", "n_distinct")
    )
    scores = materialize(
        map_groups(block_rows, ["block"], score_fn, _SCORE_SCHEMA, ["length", "shard"])
    )
    release(blocks, *responses)
    return scores.select(
        F.col("id").alias(id_col),
        "is_training",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


class _TokenBlock:
    """One decoded block of texts, with tokens as indices into its sorted word hashes."""

    def __init__(self, row: pa.RecordBatch):
        self.ids = row["ids"][0].values
        self.is_training = row["is_training"][0].values
        self.lengths = row["lengths"][0].values.to_numpy()
        hashes = np.frombuffer(row["hashes"][0].as_py(), dtype="<u8")
        self.hashes, hash_indices = np.unique(hashes, return_inverse=True)
        self.tokens = hash_indices.astype(np.int32)[unpack(row["tokens"][:1])[0]]

    def sum_per_text(self, per_token: np.ndarray) -> np.ndarray:
        return np.add.reduceat(per_token, np.cumsum(self.lengths) - self.lengths)


def _pack_block(chunk: pa.RecordBatch) -> list:
    words = split_words(chunk["text"])
    # Give the end token hash 0 so that its index is unchanged when the hashes are sorted.
    hashes = np.insert(hash_strings(words.vocabulary), END, 0).astype("<u8").tobytes()
    tokens = np.insert(words.codes + 1, np.cumsum(words.per_text), END)
    row = [
        chunk["id"].to_pylist(),
        chunk["is_training"].to_pylist(),
        words.per_text + 1,
    ]
    row += [len(tokens), hashes]
    return [*[[value] for value in row], pack(tokens, np.array([len(tokens)]))]


def _ask(layout: _ShardLayout, length: int, blocks: Batches) -> Iterator[list]:
    for row in chunk_by_rows(blocks, 1):
        block = _TokenBlock(row)
        ends, keys = hash_ngrams(block.hashes, block.tokens, length)
        train_keys = np.sort(
            keys[np.repeat(np.asarray(block.is_training), block.lengths)[ends]]
        )
        keys.sort()
        keys = keys[run_start_mask(keys)]
        counts = np.diff(np.searchsorted(train_keys, keys, side="right"), prepend=0)
        yield from _split_into_shards(layout, row["block"][0].as_py(), keys, counts)


def _reshard(layout: _ShardLayout, sums: Batches) -> Iterator[list]:
    for row in chunk_by_rows(sums, 1):
        keys = unpack_sorted(row["keys"])[0]
        yield from _split_into_shards(layout, None, keys, unpack(row["counts"])[0])


def _split_into_shards(
    layout: _ShardLayout, block: int | None, keys: np.ndarray, counts: np.ndarray
) -> Iterator[list]:
    shards, n_keys = np.unique(
        assign_hash_ranges(keys, layout.n_shards), return_counts=True
    )
    if len(shards):
        yield [
            [block] * len(shards),
            shards,
            pack_sorted(keys, n_keys),
            pack(counts, n_keys),
        ]


def _sum_shard_counts(shard: Batches) -> Iterator[list]:
    requests = pa.concat_batches(list(shard))
    keys, key_indices = np.unique(
        unpack_sorted(requests["keys"])[0], return_inverse=True
    )
    totals = np.bincount(key_indices, unpack(requests["counts"])[0])
    n_keys = np.array([len(keys)])
    yield [pack_sorted(keys, n_keys), pack(totals, n_keys), n_keys]


def _answer(shard: Batches) -> Iterator[list]:
    """Yield corpus-wide counts for each request. The first response also has the shard totals."""
    requests = pa.concat_batches(list(shard))
    keys, n_keys = unpack_sorted(requests["keys"])
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_indices, weights=unpack(requests["counts"])[0]).astype(
        np.int64
    )
    is_first = np.arange(requests.num_rows) == 0
    yield [
        requests["block"],
        requests["shard"],
        pack(totals[key_indices], n_keys),
        is_first * totals.sum(),
        is_first * np.count_nonzero(totals),
    ]


def _score_block(
    layout: _ShardLayout, prior_weight: float, smoothed_total: float, group: Batches
) -> Iterator[list]:
    """Score one block. ``group`` holds the block row followed by its responses in key order."""
    rows = pa.concat_batches(list(group))
    block = _TokenBlock(rows)
    responses = rows.slice(1)
    lengths = responses["length"].to_numpy()
    packed = responses["counts"]
    counts = [
        unpack(packed.filter(lengths == n))[0] for n in range(1, layout.order + 1)
    ]

    unigram_probs = (counts[0] + _PSEUDO_COUNT) / smoothed_total
    ngrams = find_ngrams(block.hashes, block.tokens, layout.order)
    automaton = BackoffAutomaton(ngrams, counts, unigram_probs, prior_weight)
    yield [
        block.ids,
        block.is_training,
        block.lengths,
        block.sum_per_text(counts[0][block.tokens] > 0),
        block.sum_per_text(np.log10(unigram_probs)[block.tokens]),
        block.sum_per_text(automaton.traverse(block.tokens)),
    ]
