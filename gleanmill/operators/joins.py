"""Enrichment joins that add columns without dropping or duplicating rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanmill.functions.columns import all_of, all_not_null
from gleanmill.operators.ordered import OrderedGroups, last_non_null
from gleanmill.operators.union import union_by_name
from gleanmill.operators.validation import find_key_violations, raise_on_violations


@dataclass(frozen=True)
class Lookup:
    """A lookup of ``columns`` from ``table``, joining its ``key`` to the input column ``on``.

    ``on`` defaults to ``key``. ``found_col`` names an optional boolean column that flags matches.
    """

    table: DataFrame
    key: str
    columns: Sequence[str] = ()
    on: str | None = None
    found_col: str | None = None


def enrich(df: DataFrame, lookups: Sequence[Lookup], check: bool = True) -> DataFrame:
    """Left join the lookups in order, so each can use columns added by earlier ones.

    Null and unmatched keys yield nulls. If ``check`` is true, a single job first validates that all
    lookup keys are unique. No broadcast hints are used: Spark broadcasts tables below its size
    threshold, and for the others adaptive query execution splits skewed partitions.
    """
    if check and lookups:
        raise_on_violations(
            union_by_name(
                find_key_violations(
                    lookup.table.select(lookup.key).dropna(),
                    [lookup.key],
                    "lookup table",
                )
                for lookup in lookups
            )
        )
    for lookup in lookups:
        lookup_df = lookup.table.select(
            F.col(lookup.key).alias("_key"), *lookup.columns
        )
        df = df.join(lookup_df, F.col(lookup.on or lookup.key) == F.col("_key"), "left")
        if lookup.found_col:
            df = df.withColumn(lookup.found_col, F.col("_key").isNotNull())
        df = df.drop("_key")
    return df


def join_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a table with one row per group, using null-safe equality on the join keys.

    Unlike a window over the group, this lets adaptive query execution split a skewed group across
    tasks.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return df.join(groups.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a table with one row per key, regardless of its stored size.

    Broadcasts go through the driver. Compressed keys can make a large table look small enough to
    broadcast, and an iterative job would broadcast it again on every iteration.
    """
    return df.hint("shuffle_hash")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    tie_break: str,
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time.

    ``time_cols`` names the left and right time columns. Among right rows with equal times, the
    highest ``tie_break`` wins. Matches older than ``tolerance`` are ignored, and null keys and
    times never match. Both sides are unioned into one timeline per key to avoid a range join.
    """
    left_time, right_time = time_cols
    right_cols = [name for name in right.columns if name not in keys]
    if collisions := sorted(set(right_cols) & set(left.columns)):
        raise ValueError(f"both sides have the columns {', '.join(collisions)}")

    # Salt with a row hash so that left rows with the same key and time can span several slices.
    left_rows = left.withColumns(
        {
            "_time": F.col(left_time),
            "_is_left": F.lit(True),
            "_spread": F.xxhash64(*left.columns),
        }
    )
    right_rows = right.filter(all_not_null(*keys, right_time)).select(
        *keys,
        F.col(right_time).alias("_time"),
        F.lit(False).alias("_is_left"),
        F.col(tie_break).alias("_rank"),
        F.struct(*right_cols).alias("_answer"),
    )
    timeline = union_by_name([left_rows, right_rows])
    groups = OrderedGroups(timeline, keys, ["_time", "_is_left", "_rank", "_spread"])
    if groups.has_heavy_ties:
        timeline = union_by_name([left_rows, right_rows.distinct()])

    match = F.col("_match")
    if tolerance is not None:
        match = F.when(match[right_time] >= F.col(left_time) - F.lit(tolerance), match)
    return (
        groups.scan(timeline, _match=last_non_null("_answer"))
        .filter("_is_left")
        .select(*left.columns, *[match[name].alias(name) for name in right_cols])
    )
