"""Item co-occurrence counts for market basket analysis.

Counts are exact, and the work per row and task is bounded regardless of basket size. Pairs in a
small basket are counted within the task that holds it, so only counts are shuffled.

Large baskets are pruned first. A pair that occurs in ``m`` baskets must occur in one that is not
among the ``m - 1`` largest for either item. An item's largest baskets can therefore skip candidate
generation and only verify pairs found elsewhere (prefix filtering; Chaudhuri, Ganti and Kaushik,
ICDE 2006). The remaining items are split into blocks, which are paired across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanmill.operators.summaries import top_n
from gleanmill.operators.union import union_by_name
from gleanmill.scratch import materialize
from gleanmill.session import get_shuffle_partitions

# Baskets with more items than this are treated as large.
BLOCK_SIZE = 256

_PAIR_COLUMNS = ["item_a", "item_b"]


def item_pairs(
    df: DataFrame,
    basket_col: str,
    items_col: str,
    min_baskets: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_baskets`` baskets.

    ``df`` has one row per ``basket_col``, with an ``items_col`` array whose nulls and duplicates
    are ignored. The result has ``n_both``, ``confidence_ab``, ``confidence_ba`` and ``lift``.
    """
    distinct_items = F.sort_array(F.array_distinct(F.array_compact(items_col)))
    basket_size = F.size("items")
    baskets = materialize(
        df.select(F.col(basket_col).alias("basket"), distinct_items.alias("items"))
    )
    n_baskets, n_large = baskets.agg(
        F.count_if(basket_size > 0), F.count_if(basket_size > block_size)
    ).first()
    # Materialize because adaptive execution cannot split a skewed key in a join with an aggregate.
    support = materialize(
        baskets.select(F.explode("items").alias("item"))
        .groupBy("item")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_baskets)
    )

    counts = _count_pairs(
        baskets.filter(basket_size.between(2, block_size)), "items", "items"
    )
    if n_large:
        basket_items = (
            baskets.filter(basket_size > block_size)
            .select(
                "basket", basket_size.alias("width"), F.explode("items").alias("item")
            )
            .join(support, "item", "semi")
        )
        counts = _add_large_basket_counts(counts, basket_items, min_baskets, block_size)

    n_both = F.col("n_both")
    n_a = F.col("n_a")
    n_b = F.col("n_b")
    return (
        counts.filter(n_both >= min_baskets)
        .join(support.toDF("item_a", "n_a"), "item_a")
        .join(support.toDF("item_b", "n_b"), "item_b")
        .select(
            *_PAIR_COLUMNS,
            n_both,
            (n_both / n_a).alias("confidence_ab"),
            (n_both / n_b).alias("confidence_ba"),
            (n_both * float(n_baskets) / (n_a.cast("double") * n_b)).alias("lift"),
        )
    )


def _count_pairs(blocks: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return (
        blocks.withColumn("item_a", F.explode(left_col))
        .withColumn("item_b", F.explode(right_col))
        .filter(F.col("item_a") < F.col("item_b"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("n_both"))
    )


def _sum_pair_counts(counts: list[DataFrame]) -> DataFrame:
    return (
        union_by_name(counts)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("n_both").alias("n_both"))
    )


def _add_large_basket_counts(
    counts: DataFrame, basket_items: DataFrame, min_baskets: int, block_size: int
) -> DataFrame:
    """Add the counts from large baskets for every pair that can reach ``min_baskets``."""
    basket_items = materialize(basket_items)
    largest_first = [F.desc("width"), "basket"]
    pruned_items = materialize(
        top_n(basket_items, ["item"], largest_first, min_baskets - 1).select(
            "basket", "item"
        )
    )
    prefix_items = materialize(
        basket_items.join(pruned_items, ["basket", "item"], "anti")
    )
    candidate_counts = materialize(
        _sum_pair_counts([counts, _count_in_blocks(prefix_items, block_size)])
    )

    def verify_candidates(
        item_col: str, other_col: str, other_items: DataFrame
    ) -> DataFrame:
        return (
            candidate_counts.join(
                pruned_items.withColumnRenamed("item", item_col), item_col
            )
            .join(
                other_items.withColumnRenamed("item", other_col),
                ["basket", other_col],
                "semi",
            )
            .select(*_PAIR_COLUMNS, F.lit(1).alias("n_both"))
        )

    # If both items were pruned from a basket, count it only once, on the item_a side.
    return _sum_pair_counts(
        [
            candidate_counts,
            verify_candidates("item_a", "item_b", basket_items),
            verify_candidates("item_b", "item_a", prefix_items),
        ]
    )


def _count_in_blocks(basket_items: DataFrame, block_size: int) -> DataFrame:
    n_blocks = F.ceil(F.col("width") / block_size)
    blocks = (
        basket_items.groupBy(
            "basket", "width", F.pmod(F.xxhash64("item"), n_blocks).alias("block")
        )
        .agg(F.collect_list("item").alias("items"))
        .select(
            "basket", "block", F.explode(F.sequence(F.lit(0), n_blocks - 1)), "items"
        )
    )
    block_pairs = blocks.toDF("basket", "row", "column", "left").join(
        blocks.toDF("basket", "column", "row", "right"), ["basket", "row", "column"]
    )
    # A few block pairs explode into many item pairs, so prevent coalescing into a few partitions.
    n_partitions = get_shuffle_partitions(basket_items.sparkSession)
    return _count_pairs(
        block_pairs.repartition(n_partitions, "basket", "row", "column"),
        "left",
        "right",
    )
