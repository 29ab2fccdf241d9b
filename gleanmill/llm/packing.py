"""Pack sequences into length-bucketed batches with minimal padding."""

import itertools
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanmill.functions.columns import quoted
from gleanmill.llm.prefix_sums import with_prefix_sum
from gleanmill.scratch import materialize


def pack_batches(
    docs: DataFrame,
    length: Column,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 32_768,
    seed: int = 0,
    id_col: str = "doc_id",
) -> DataFrame:
    """Assign all tokens to padded batches, given each row's token count in ``length``.

    Documents are split into sequences of at most ``max_length`` tokens. Each sequence is padded up
    to the next of at most ``n_buckets`` bucket lengths, chosen to minimise total padding. Within a
    bucket, sequences fill batches of up to ``token_budget`` padded tokens in a seeded random order;
    only the bucket's last batch may be partial.

    Returns one row per sequence: the id, ``start`` (0-based token offset in the document),
    ``n_tokens``, ``bucket_length``, ``padding``, ``batch_id`` and ``slot`` in the batch. A row with
    a null or non-positive length produces one empty sequence with no batch. Rows with duplicate or
    null ids are all packed. Empty input returns an empty DataFrame. Other columns are ignored and
    cannot cause name collisions.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "need 1 <= max_length <= token_budget, and at least one bucket"
        )

    doc_length = F.col("total")
    starts = F.sequence(
        F.lit(0), F.greatest(doc_length - 1, F.lit(0)), F.lit(max_length)
    )
    sequences = materialize(
        docs.groupBy(
            quoted(id_col).alias("id"),
            F.greatest(length.cast("long"), F.lit(0)).alias("total"),
        )
        .count()
        .transform(_explode_copies)
        .withColumn("start", F.explode(starts))
        .select(
            "id",
            "start",
            F.least(doc_length - F.col("start"), F.lit(max_length)).alias("n_tokens"),
            F.xxhash64(F.lit(seed), "id", "copy", "start", "total").alias("draw"),
        )
    )
    # Collects at most max_length rows, regardless of the number of sequences.
    histogram = dict(
        sequences.filter("n_tokens > 0").groupBy("n_tokens").count().collect()
    )
    buckets = _build_bucket_lookup(
        histogram, optimal_bucket_lengths(histogram, n_buckets), token_budget
    )
    eligible_buckets = F.filter(
        buckets, lambda bucket: bucket["bucket_length"] >= F.col("n_tokens")
    )
    ranked = with_prefix_sum(
        sequences.select("*", F.inline(F.slice(eligible_buckets, 1, 1))),
        "rank",
        F.lit(1),
        ["bucket_length"],
        ["draw", "id", "start"],
    )
    rank, capacity = F.col("rank"), F.col("capacity")
    return ranked.select(
        F.col("id").alias(id_col),
        "start",
        "n_tokens",
        "bucket_length",
        (F.col("bucket_length") - F.col("n_tokens")).alias("padding"),
        (F.col("first_batch") + F.call_function("div", rank, capacity)).alias(
            "batch_id"
        ),
        (rank % capacity).alias("slot"),
    )


def fill_batches(
    docs: DataFrame,
    sequences: DataFrame,
    tokens: Column,
    pad_token: int | str,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return one row per ``batch_id`` from ``pack_batches``, with padded ``rows`` in slot order.

    The ``sequences`` output column lists each row's id, ``start`` and ``n_tokens`` in that order.
    ``tokens`` is a document's token array. Documents that share an id, including null, all use the
    longest one's tokens, which is correct for exact and truncated duplicates. Empty input returns
    an empty DataFrame. Other columns are ignored and cannot cause name collisions.
    """
    join_key = F.struct(quoted(id_col).alias("id")).alias("key")
    doc_tokens = docs.select(join_key, tokens.alias("tokens"))
    if not docs.groupBy(join_key).count().filter("count > 1").isEmpty():
        longest = F.max(F.struct(F.size("tokens"), "tokens"))["tokens"]
        doc_tokens = materialize(doc_tokens.groupBy("key").agg(longest.alias("tokens")))
    start, n_tokens, padding = (
        F.col(name).cast("int") for name in ("start", "n_tokens", "padding")
    )
    origin = F.struct(quoted(id_col), "start", "n_tokens").alias("origin")
    # Materialize so that the two token shuffles are not on disk at the same time.
    sequence_tokens = materialize(
        sequences.filter("batch_id IS NOT NULL")
        .withColumn("key", join_key)
        .join(doc_tokens, "key")
        .withColumn("tokens", F.slice("tokens", start + 1, n_tokens))
        .select("batch_id", "slot", "padding", origin, "tokens")
    )
    padded_row = F.concat("tokens", F.array_repeat(F.lit(pad_token), padding)).alias(
        "row"
    )
    return (
        sequence_tokens.groupBy("batch_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("slot", padded_row, "origin"))).alias(
                "slots"
            )
        )
        .selectExpr("batch_id", "slots.row AS rows", "slots.origin AS sequences")
    )


def optimal_bucket_lengths(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return the ascending bucket lengths that minimise padding for a sequence length histogram.

    Uses dynamic programming: ``cost[j]`` is the minimum padded token count for the ``j`` shortest
    lengths, and each pass allows one more bucket. The optimal start of the last bucket is
    non-decreasing in its end, so each search resumes from the previous optimum. Ties favour the
    widest last bucket. An empty histogram returns no buckets.
    """
    lengths = sorted(histogram)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    cost = cum_counts * np.array([0, *lengths])
    backpointers = [np.zeros(len(cum_counts), dtype=int)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        prev_cost = cost.copy()
        best_start = np.zeros(len(cum_counts), dtype=int)
        for end, length in enumerate(lengths, 1):
            low = best_start[end - 1]
            candidate_costs = (
                prev_cost[low:end] + (cum_counts[end] - cum_counts[low:end]) * length
            )
            best = candidate_costs.argmin()
            best_start[end], cost[end] = low + best, candidate_costs[best]
        backpointers.append(best_start)

    bucket_lengths, end = [], len(lengths)
    while end:
        bucket_lengths.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return bucket_lengths[::-1]


def _explode_copies(counted: DataFrame, block: int = 65_536) -> DataFrame:
    """Explode each row into ``count`` numbered copies, so duplicates get different sort keys.

    Copies are first repartitioned in blocks to avoid skew, since a row's count is unbounded.
    """
    first = F.col("first_copy")
    last = F.col("count") - 1
    return (
        counted.withColumn(
            "first_copy", F.explode(F.sequence(F.lit(0), last, F.lit(block)))
        )
        .repartition("id", "total", "first_copy")
        .withColumn(
            "copy", F.explode(F.sequence(first, F.least(first + block - 1, last)))
        )
    )


def _build_bucket_lookup(
    histogram: Mapping[int, int], bucket_lengths: list[int], token_budget: int
) -> Column:
    """Build a lookup array of each bucket's length, sequences per batch and first batch id.

    The first entry is a placeholder bucket for empty rows.
    """
    rows, first_batch = [(0, None, None)], 0
    for lower, upper in itertools.pairwise([0, *bucket_lengths]):
        capacity = token_budget // upper
        n_sequences = sum(
            count for length, count in histogram.items() if lower < length <= upper
        )
        rows.append((upper, capacity, first_batch))
        first_batch += -(-n_sequences // capacity)
    lookup = F.array(
        *[F.struct(*[F.lit(value).cast("long") for value in row]) for row in rows]
    )
    return lookup.cast(
        "array<struct<bucket_length: long, capacity: long, first_batch: long>>"
    )
