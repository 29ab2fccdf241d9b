"""Gapped sequential pattern mining by prefix projection (Pei et al., "PrefixSpan", ICDE 2001).

A pattern's projection records its earliest end position in each sequence that contains it. Each
iteration extends only the frequent patterns, by one item. A sequence is never collected into one
row: it is indexed in chunks, each storing a bitmap of every item's positions and the item's next
position after the chunk. Extending a pattern thus takes one lookup, regardless of sequence length.
"""

import logging
import math
from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gleanmill.functions.columns import all_not_null
from gleanmill.operators.ordered import (
    OrderedGroups,
    lead,
    last_non_null,
    lag,
    running_sum,
)
from gleanmill.operators.timeseries import explode_range
from gleanmill.operators.union import union_by_name
from gleanmill.scratch import materialize, release, temporary_steps
from gleanmill.session import get_shuffle_partitions

logger = logging.getLogger(__name__)

_BITMAP_BITS = 63


def place_in_sessions(
    df: DataFrame, keys: Sequence[str], time: str, tie_break: str, gap: timedelta
) -> DataFrame:
    """Add a ``session`` ID, unique within each key, and the row's position in it as ``place``.

    Inactivity strictly longer than ``gap`` starts a new session. Positions are 0-based. Rows with
    a null time are dropped.
    """
    events = df.filter(all_not_null(time))
    timelines = OrderedGroups(events, keys, [time, tie_break])
    numbered = timelines.scan(events, _number=running_sum(F.lit(1)), _before=lag(time))
    is_same_session = (F.col(time) - F.col("_before") <= F.lit(gap)).eqNullSafe(True)
    return (
        timelines.scan(
            numbered, session=last_non_null(F.when(~is_same_session, F.col("_number")))
        )
        .withColumn("place", F.col("_number") - F.col("session"))
        .drop("_number", "_before")
    )


def frequent_paths(
    df: DataFrame,
    sequence_keys: Sequence[str],
    position_col: str,
    item_col: str,
    min_count: int = 1,
    min_support: Fraction = Fraction(0),
    chunk_size: int = _BITMAP_BITS,
) -> DataFrame:
    """Find each ordered item pattern (``path``) that meets both ``min_count`` and ``min_support``.

    ``sequence_keys`` identify a sequence and ``position_col`` is the 0-based position within it.
    Pattern items need not be adjacent and are never null. Rows with a null sequence key are
    dropped. Each pattern has ``path_length``, ``n_sequences``, ``support`` (fraction of all
    sequences) and ``confidence`` (fraction of those containing the pattern minus its last item).
    """
    if not 1 <= chunk_size <= _BITMAP_BITS:
        raise ValueError(f"a chunk holds between 1 and {_BITMAP_BITS} places")
    keys = [f"sequence_{i}" for i in range(len(sequence_keys))]
    with temporary_steps() as keep:
        selected = df.select(*sequence_keys, F.col(position_col).cast("long"), item_col)
        events = materialize(
            selected.toDF(*keys, "place", "item").filter(all_not_null(*keys))
        )
        total_sequences = events.filter("place = 0").count()
        min_sequences = max(min_count, math.ceil(min_support * total_sequences))
        chunks = _index_chunks(events, keys, min_sequences, chunk_size)

        # A projection identifies its pattern by prefix ID and last item.
        empty_path = F.array().cast(ArrayType(events.schema["item"].dataType))
        paths_by_length = [
            df.sparkSession.range(1).select("id", empty_path).toDF("number", "path")
        ]
        first_chunks = chunks.filter("chunk = 0").repartition(
            get_shuffle_partitions(df.sparkSession), *keys
        )
        projected = materialize(
            first_chunks.selectExpr("0L AS prefix", "item", *keys, "first AS place")
        )
        while not (
            frequent := _count_frequent_patterns(
                projected, paths_by_length[-1], min_sequences
            )
        ).isEmpty():
            logger.info("extending the paths of length %d", len(paths_by_length))
            candidates = chunks.filter(F.col("last") >= len(paths_by_length))
            extended = materialize(
                _extend_prefixes(projected, frequent, candidates, keys, chunk_size)
            )
            release(projected)
            projected = extended
            paths_by_length.append(frequent)
        paths = keep(
            union_by_name([*paths_by_length[1:], frequent]).select(
                "path", "n_sequences"
            )
        )

    length = F.size("path")
    count = F.col("n_sequences")
    prefixes = paths.toDF("prefix", "n_with_prefix")
    return paths.join(
        prefixes, F.slice("path", 1, length - 1) == F.col("prefix"), "left"
    ).select(
        "path",
        length.alias("path_length"),
        count,
        (count / max(total_sequences, 1)).alias("support"),
        (count / F.col("n_with_prefix")).alias("confidence"),
    )


def _chunk_index(chunk_size: int) -> Column:
    return F.call_function("div", F.col("place"), F.lit(chunk_size)).alias("chunk")


def _index_chunks(
    events: DataFrame, keys: list[str], min_sequences: int, chunk_size: int
) -> DataFrame:
    """Build a position ``bitmap`` for each sequence, chunk and frequent item.

    ``after`` is the next position past the chunk; ``first`` and ``last`` bound all these positions.
    """
    bitmaps = materialize(
        events.filter(all_not_null("item"))
        .groupBy(*keys, "item", _chunk_index(chunk_size))
        .agg(
            F.bit_or(F.expr(f"shiftleft(1L, int(place % {chunk_size}))")).alias(
                "bitmap"
            ),
            F.min("place").alias("first"),
            F.max("place").alias("last"),
        )
    )
    item_support = bitmaps.select(*keys, "item").distinct().groupBy("item").count()
    linked = OrderedGroups(bitmaps, [*keys, "item"], ["chunk"]).scan(
        bitmaps.join(
            materialize(item_support.filter(F.col("count") >= min_sequences)),
            "item",
            "semi",
        ),
        earlier=lag("chunk"),
        after=lead("first"),
    )
    # Chunks without the item get an empty bitmap and a pointer to its next occurrence.
    dense = explode_range(
        linked, "served", F.zeroifnull(F.col("earlier") + 1), F.col("chunk")
    )
    has_item = F.col("served") == F.col("chunk")
    next_position = F.when(has_item, F.col("after")).otherwise(F.col("first"))
    index_columns = {
        "chunk": F.col("served"),
        "bitmap": F.when(has_item, F.col("bitmap")).otherwise(0),
        "after": next_position,
        "last": F.coalesce(next_position, "last"),
    }
    return materialize(dense.withColumns(index_columns).drop("served", "earlier"))


def _count_frequent_patterns(
    projected: DataFrame, prefixes: DataFrame, min_sequences: int
) -> DataFrame:
    """Materialize the frequent patterns with their full ``path`` and a unique ID ``number``."""
    return materialize(
        projected.groupBy("prefix", "item")
        .agg(F.count("*").alias("n_sequences"))
        .filter(F.col("n_sequences") >= min_sequences)
        .join(prefixes.selectExpr("number AS prefix", "path"), "prefix")
        .withColumn("path", F.array_append("path", F.col("item")))
        .withColumn("number", F.monotonically_increasing_id())
    )


def _extend_prefixes(
    projected: DataFrame,
    frequent: DataFrame,
    chunks: DataFrame,
    keys: list[str],
    chunk_size: int,
) -> DataFrame:
    position = F.col("place")
    remaining_bits = F.expr(f"shiftright(bitmap, int(place % {chunk_size}) + 1)")
    offset = F.bit_count(remaining_bits.bitwiseXOR(remaining_bits - 1))
    next_position = F.when(remaining_bits > 0, position + offset).otherwise(
        F.col("after")
    )
    return (
        projected.join(frequent.select("prefix", "item", "number"), ["prefix", "item"])
        .select(
            F.col("number").alias("prefix"), *keys, position, _chunk_index(chunk_size)
        )
        .join(chunks, [*keys, "chunk"])
        .filter(F.col("last") > position)
        .select("prefix", "item", *keys, next_position.alias("place"))
    )
