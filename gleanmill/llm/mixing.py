"""Mix data sources to target weights using only built-in Spark functions.

Each source gets a word budget. Its documents are sorted in a seeded random order and sampled from
the start, over multiple epochs if necessary, until the budget is met exactly.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanmill.functions.columns import quoted
from gleanmill.llm.prefix_sums import with_prefix_sum
from gleanmill.llm.salting import HotKeys
from gleanmill.llm.words import truncate_words, word_count
from gleanmill.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many words to sample per row for a mixture of ``share`` times the total words.

    ``weights`` maps sources to weights; unlisted sources get 0. If it is a sequence, weights are
    assigned cyclically to the sources in code point order, nulls last. A source's ``target`` is its
    weighted share of the mixture, capped at ``max_epochs`` times its ``source_size``; the excess is
    redistributed to the other sources by weight. Per source, ``taken`` sums to the rounded target.

    Returns the id, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and a row
    ``fingerprint``. Null is treated as a regular source, and null text has zero words. Rows with
    duplicate or null ids are included. Empty input returns an empty DataFrame. Other columns are
    ignored and cannot cause name collisions.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0 or share < 0 or max_epochs < 1:
        raise ValueError(
            "weights and share must not be negative, and max_epochs at least 1"
        )

    doc_stats = materialize(
        docs.select(
            quoted(id_col).alias("id"),
            quoted(source_col).alias("source"),
            word_count(quoted(text_col)).alias("size"),
            _fingerprint(text_col, source_col),
        )
    )
    source_sizes = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _with_targets(
        materialize(_with_weights(source_sizes, weights)), share, max_epochs
    )

    with_targets = HotKeys(doc_stats, "source").join(doc_stats, targets)
    with_sort_key = with_targets.withColumn(
        "draw", F.xxhash64(F.lit(seed), "id", "fingerprint")
    )
    with_offsets = with_prefix_sum(
        with_sort_key,
        "before",
        F.col("size"),
        ["source"],
        ["draw", "id", "fingerprint"],
    )
    size = F.col("size")
    epoch_size = F.greatest("source_size", F.lit(1))
    budget = F.round("target").cast("long")
    last_epoch_words = F.least(
        F.greatest(budget % epoch_size - F.col("before"), F.lit(0)), size
    )
    sampled_words = F.call_function("div", budget, epoch_size) * size + last_epoch_words
    return with_offsets.select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "fingerprint",
    )


def apply_mixture(
    docs: DataFrame,
    plan: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Sample ``docs`` according to a ``plan_mixture`` plan, preserving the input columns.

    A row is emitted with its original id once per epoch in which it is sampled. At most one copy
    per source is truncated to fit the word budget. Rows with no words are never sampled, and each
    duplicate row follows its own plan entry. Empty input returns an empty DataFrame.
    """
    size = F.col("size")
    sampled_words = F.col("taken")
    row_id = quoted(id_col).alias("id")
    copies = plan.filter(sampled_words > 0).select(
        F.struct(row_id, "fingerprint").alias("key"),
        "size",
        F.explode(F.sequence(sampled_words, F.lit(1), -size)).alias("remaining"),
    )
    # A struct join key is null-safe and lets deduplication and the join share one text shuffle.
    join_key = F.struct(row_id, _fingerprint(text_col, source_col))
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    mixture = keyed_docs.dropDuplicates(["key"]).join(copies, "key")

    row, remaining = F.col("row"), F.col("remaining")
    text = F.when(remaining < size, truncate_words(row[text_col], remaining)).otherwise(
        row[text_col]
    )
    return mixture.select(
        *[
            (text if name == text_col else row[name]).alias(name)
            for name in docs.columns
        ]
    )


def _fingerprint(text_col: str, source_col: str) -> Column:
    return F.xxhash64(quoted(text_col), F.lit(0), quoted(source_col)).alias(
        "fingerprint"
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source = F.col("source")
    if isinstance(weights, Mapping):
        entries = [
            (name, float(weight))
            for name, weight in weights.items()
            if name is not None
        ]
        weight_map = F.create_map(*[F.lit(item) for entry in entries for item in entry])
        mapped_weight = F.try_element_at(weight_map.cast("map<string, double>"), source)
        weight = F.when(source.isNull(), float(weights.get(None, 0))).otherwise(
            F.zeroifnull(mapped_weight)
        )
        return sources.withColumn("weight", weight)

    with_null_flag = sources.withColumn("is_unnamed", source.isNull())
    ranked = with_prefix_sum(
        with_null_flag, "rank", F.lit(1), [], ["is_unnamed", "source"]
    )
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked.withColumn(
        "weight", weight_array[(F.col("rank") % len(weights)).cast("int")]
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate word targets by weight, redistributing excess until no new source hits its cap."""
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    target, n_capped = F.lit(0.0), -1
    while True:
        is_capped = target > cap
        totals = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            (F.sum("source_size") * share - F.sum(cap * is_capped.cast("int"))).alias(
                "words"
            ),
            F.sum(F.when(~is_capped, weight)).alias("weight"),
        ).first()
        if totals.n_full <= n_capped or not totals.weight:
            return sources.select(
                "source", "source_size", F.least(target, cap).alias("target")
            )
        target = weight * totals.words / totals.weight
        n_capped = totals.n_full
