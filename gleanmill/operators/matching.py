"""Fuzzy name matching by edit distance, without comparing every pair in a block.

If a name is split into k + 1 segments, k edits leave at least one segment intact and shift it by a
bounded number of positions (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012). Names therefore only
need comparing within buckets that share a segment. The remainders of two similar names are also
within k edits, so an oversized bucket can be split recursively without missing any match.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanmill.functions.columns import all_not_null
from gleanmill.functions.text import trim_to_null
from gleanmill.operators.joins import join_groups
from gleanmill.operators.union import union_by_name
from gleanmill.scratch import materialize

# Buckets with more reference names than this are split further before names are compared.
BUCKET_SIZE = 64


def match_records(
    left: DataFrame,
    right: DataFrame,
    ids: tuple[str, str],
    block_on: Sequence[str],
    name: str,
    max_distance: int,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Match each left id to the right id with the closest ``name`` in its block.

    Returns both ids and the edit ``distance`` between the full names, trimmed and lowercased. Ties
    resolve to the lowest right id. Null blocking keys and blank names never match. Left rows with
    no match within ``max_distance`` are retained.
    """
    left_id, right_id = ids
    normalized_name = F.lower(trim_to_null(name)).alias("_name")
    join_keys = [*block_on, "_name"]
    records = left.select(left_id, *block_on, normalized_name)
    reference_df = materialize(
        right.select(right_id, *block_on, normalized_name)
        .filter(all_not_null(*join_keys))
        .groupBy(*join_keys)
        .agg(F.min(right_id).alias(right_id))
    )
    unmatched_df = (
        records.select(*join_keys)
        .dropna()
        .distinct()
        .join(reference_df, join_keys, "anti")
    )

    reference_names = reference_df.withColumnRenamed("_name", "_known")
    candidates = union_by_name(
        _generate_candidate_pairs(
            unmatched_df, reference_names, block_on, max_distance, bucket_size
        )
    )
    fuzzy_matches = (
        candidates.withColumn(
            "distance", F.levenshtein("_name", "_known", max_distance)
        )
        .filter(F.col("distance") >= 0)
        .groupBy(*join_keys)
        .agg(F.min(F.struct("distance", right_id)).alias("_best"))
        .select(*join_keys, "_best.*")
    )
    matches = union_by_name(
        [reference_df.withColumn("distance", F.lit(0)), fuzzy_matches]
    )
    return join_groups(records, matches, join_keys).select(
        left_id, right_id, "distance"
    )


def find_similar_names(
    query_df: DataFrame,
    reference_df: DataFrame,
    block_on: Sequence[str],
    name: str,
    max_distance: int,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Pair each distinct query ``name`` with every ``known_name`` within ``max_distance``.

    Names are compared per block without normalization, and exact matches are included. Rows with
    a null blocking key or a null or empty name are excluded.
    """

    def select_distinct_names(df: DataFrame, alias: str) -> DataFrame:
        valid_df = df.filter(all_not_null(*block_on) & (F.col(name) != ""))
        return materialize(
            valid_df.select(*block_on, F.col(name).alias(alias)).distinct()
        )

    sides = select_distinct_names(query_df, "_name"), select_distinct_names(
        reference_df, "_known"
    )
    return (
        union_by_name(
            _generate_candidate_pairs(*sides, block_on, max_distance, bucket_size)
        )
        .filter(F.levenshtein("_name", "_known", max_distance) >= 0)
        .select(
            *block_on, F.col("_name").alias(name), F.col("_known").alias("known_name")
        )
        .distinct()
    )


def _generate_candidate_pairs(
    query_df: DataFrame,
    reference_df: DataFrame,
    block_on: Sequence[str],
    max_distance: int,
    bucket_size: int,
) -> Iterator[DataFrame]:
    """Yield pairs of names that share a bucket, one DataFrame per split level.

    ``_rest`` is the remainder of a name. Segments are taken from the ``_width`` characters
    starting at ``_offset``, both measured on the reference name.
    """

    def init_buckets(df: DataFrame, name: str, width: Column) -> DataFrame:
        return df.withColumn("_width", width).withColumns(
            {
                "_rest": F.col(name),
                "_offset": F.lit(0),
                "_bucket": F.xxhash64(*block_on, "_width"),
            }
        )

    length = F.length("_name")
    reference_df = init_buckets(reference_df, "_known", F.length("_known"))
    query_df = init_buckets(
        query_df,
        "_name",
        F.explode(
            F.sequence(
                F.greatest(length - max_distance, F.lit(1)), length + max_distance
            )
        ),
    ).withColumn("_surplus", length - F.col("_width"))

    # The intact segment can be chosen with at most `segment` edits before it and the rest after it.
    segment = F.col("_piece")
    length_diff = F.col("_surplus")
    shifts = F.sequence(
        F.greatest(-segment, length_diff - (max_distance - segment)),
        F.least(segment, length_diff + (max_distance - segment)),
    )
    while True:
        reference_df = _split_buckets(reference_df, max_distance, F.lit(0))
        query_df = _split_buckets(query_df, max_distance, F.explode(shifts))
        oversized_buckets = materialize(
            _find_oversized_buckets(reference_df, max_distance, bucket_size)
        )
        small_bucket_rows = reference_df.join(
            oversized_buckets, "_bucket", "anti"
        ).drop("_rest")
        # Force a sort-merge join: Spark's size estimates ignore that splitting multiplies rows,
        # so they cannot be trusted to broadcast either side.
        yield query_df.drop("_rest").join(
            small_bucket_rows.hint("merge"), ["_bucket", *block_on]
        )
        if oversized_buckets.isEmpty():
            return
        reference_df = materialize(reference_df.join(oversized_buckets, "_bucket"))
        query_df = materialize(query_df.join(oversized_buckets, "_bucket").distinct())


def _split_buckets(df: DataFrame, max_distance: int, shift: Column) -> DataFrame:
    """Assign each name to one sub-bucket per segment and shift, and remove that segment from it."""

    def segment_start(segment: Column) -> Column:
        return F.floor(segment * F.col("_width") / (max_distance + 1)).cast("int")

    segment = F.col("_piece")
    start = F.col("_offset") + segment_start(segment) + F.col("_shift")
    size = segment_start(segment + 1) - segment_start(segment)
    sub_bucket_cols = {
        "_bucket": F.xxhash64(
            "_bucket", segment, F.substring("_rest", start + 1, size)
        ),
        "_rest": F.overlay("_rest", F.lit(""), start + 1, size),
    }
    return (
        df.withColumn("_piece", F.explode(F.lit(list(range(max_distance + 1)))))
        .withColumn("_shift", shift)
        .filter((start >= 0) & (start + size <= F.length("_rest")))
        .withColumns(sub_bucket_cols)
        .drop("_piece", "_shift", "_offset", "_width")
    )


def _find_oversized_buckets(
    reference_df: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return the buckets worth splitting again, with the span in which their names differ."""

    def common_prefix_length(text: Column) -> Column:
        char_matches = F.zip_with(
            F.split(F.min(text), ""), F.split(F.max(text), ""), lambda a, b: a == b
        )
        return (F.array_position(char_matches, False) - 1).cast("int")

    remainder = F.col("_rest")
    bucket_counts = reference_df.groupBy("_bucket").count()
    return (
        join_groups(
            reference_df,
            bucket_counts.filter(F.col("count") > bucket_size),
            ["_bucket"],
            "semi",
        )
        .groupBy("_bucket")
        .agg(
            common_prefix_length(remainder).alias("_offset"),
            (
                F.max(F.length(remainder)) - common_prefix_length(F.reverse(remainder))
            ).alias("_end"),
        )
        .select(
            "_bucket", "_offset", (F.col("_end") - F.col("_offset")).alias("_width")
        )
        .filter(F.col("_width") > max_distance)
    )
