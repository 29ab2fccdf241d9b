"""A word-level suffix tree, built as independent subtrees that each fit in a single task.

Suffixes are grouped by their first word. While a group is too large, one of its suffixes is chosen
as a pivot, and each member's prefix is extended to one word past its common prefix with the pivot.
Prefixes thus reach the required length in few iterations, even if many suffixes share long ones.

The pivots' paths form the trunk of the tree, whose nodes are computed by aggregations. Every other
node belongs to the subtree of one prefix, which a task builds from the sorted suffixes and their
longest common prefix (LCP) array (Kasai et al., CPM 2001).
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanmill.llm.salting import HotKeys
from gleanmill.llm.suffixes import MIXED_PREDECESSORS
from gleanmill.llm.tasks import (
    Batches,
    as_lists,
    map_batches,
    concat_ranges,
    run_start_mask,
)
from gleanmill.llm.words import TokenizedTexts, split_words
from gleanmill.operators.union import union_by_name
from gleanmill.scratch import materialize, release

_NO_NODE = -1
_NODE_SCHEMA = "words string, n_words long, n_occurrences long, id long"
_ANCESTOR_SCHEMA = (
    "digest binary, n_words long, least_id long, shared_words long, source_id long"
)

_SubtreeFunc = Callable[["_Subtrees"], list]


class SuffixTree:
    """The nodes at least ``min_words`` deep, built from the output of ``find_candidate_suffixes``.

    Suffixes are deduplicated first, keeping the smallest ``id``. A subtree then has at most
    ``group_bytes`` of text, or a single suffix. Call ``release`` once the results are materialized.
    """

    def __init__(self, suffixes: DataFrame, min_words: int, group_bytes: int):
        self._min_words = min_words
        self._group_bytes = group_bytes
        self._steps = []
        self._groups = []
        self._trunks = []
        words = F.col("words")
        pending = self._store(
            suffixes.groupBy("digest")
            .agg(F.max(words).alias("words"), *_node_aggregates(F.lit(1)))
            .withColumns(
                {
                    "n_bytes": F.octet_length(words),
                    "n_words": F.size(F.split(words, " ")).cast("long") - 1,
                    "prefix": F.xxhash64(F.substring_index(words, " ", 1)),
                    "shared_words": F.lit(None).cast("long"),
                    "source_id": F.lit(None).cast("long"),
                }
            )
        )
        while not (pivot_digests := self._find_crowded(pending)).isEmpty():
            pending = self._lengthen_prefixes(pending, pivot_digests)
        self._groups.append(pending)

    def groups(self) -> DataFrame:
        """Return the distinct suffixes, each with the ``prefix`` hash that identifies its subtree."""
        return union_by_name(self._groups)

    def maximal_nodes(self) -> DataFrame:
        """Return the left-diverse internal nodes (maximal repeats), with their minimum ``id``."""
        return union_by_name(
            [self._map_subtrees(_maximal_nodes, _NODE_SCHEMA), *self._trunks]
        )

    def earlier_ancestors(self) -> DataFrame:
        """Return each distinct suffix, its ``least_id`` and its deepest ancestor with a smaller id.

        That ancestor has depth ``shared_words`` and minimum id ``source_id``. Both are null if
        there is none.
        """
        return self._map_subtrees(_earlier_ancestors, _ANCESTOR_SCHEMA)

    def release(self) -> None:
        release(*self._steps)

    def _store(self, df: DataFrame) -> DataFrame:
        self._steps.append(materialize(df))
        return self._steps[-1]

    def _find_crowded(self, suffixes: DataFrame) -> DataFrame:
        """Return one pivot digest for each oversized group."""
        sizes = suffixes.groupBy("prefix").agg(
            F.min("digest").alias("digest"),
            ((F.sum("n_bytes") > self._group_bytes) & (F.count("*") > 1)).alias(
                "is_crowded"
            ),
        )
        return self._store(sizes.filter("is_crowded").select("digest"))

    def _lengthen_prefixes(
        self, suffixes: DataFrame, pivot_digests: DataFrame
    ) -> DataFrame:
        """Finalize the groups that fit, and return the remaining suffixes with longer prefixes."""
        hot_prefixes = HotKeys(suffixes, "prefix", spread_by="digest")
        lcp = F.col("fork")
        pivot_suffixes = suffixes.join(pivot_digests, "digest")
        pivots = self._store(
            pivot_suffixes.select("prefix", F.col("words").alias("pivot"))
        )
        with_lcp = self._store(
            hot_prefixes.join(suffixes, pivots, "left")
            .withColumn(
                "fork",
                _common_prefix_length(F.col("words"), F.col("pivot"), F.col("n_words")),
            )
            .drop("pivot")
        )
        self._groups.append(with_lcp.filter(lcp.isNull()).drop("fork"))

        bottom_up_window = Window.partitionBy("prefix").orderBy(lcp.desc())
        trunk = self._store(
            with_lcp.filter(lcp >= self._min_words)
            .groupBy("prefix", "fork")
            .agg(*_node_aggregates(F.col("n_occurrences")))
            .select(
                "prefix",
                "fork",
                *_node_aggregates(
                    F.col("n_occurrences"), lambda x: x.over(bottom_up_window)
                ),
            )
        )
        self._trunks.append(
            trunk.filter(
                (F.col("before") == MIXED_PREDECESSORS) & (F.col("n_occurrences") > 1)
            )
            .join(pivots, "prefix")
            .select(_first_words(F.col("pivot"), lcp), lcp, "n_occurrences", "id")
            .toDF("words", "n_words", "n_occurrences", "id")
        )
        # For each distinct minimum id along a pivot's path, keep the deepest node.
        pivot_paths = (
            trunk.groupBy("prefix", "id")
            .agg(F.max(lcp).alias("depth"))
            .groupBy("prefix")
            .agg(F.sort_array(F.collect_list(F.struct("id", "depth"))).alias("path"))
        )
        earlier_nodes = F.filter("path", lambda node: node["id"] < F.col("id"))
        depth = F.least(F.zeroifnull(F.array_max(earlier_nodes["depth"])), lcp)
        source_id = F.get(
            F.filter("path", lambda node: node["depth"] >= F.col("depth")), 0
        )["id"]
        meets_min_depth = F.col("depth") >= self._min_words
        updated_columns = {
            "prefix": F.xxhash64(_first_words(F.col("words"), lcp + 1)),
            "shared_words": F.when(meets_min_depth, F.col("depth")).otherwise(
                F.col("shared_words")
            ),
            "source_id": F.when(meets_min_depth, source_id).otherwise(
                F.col("source_id")
            ),
        }
        return self._store(
            hot_prefixes.join(with_lcp.filter(lcp.isNotNull()), pivot_paths, "left")
            .withColumn("depth", depth)
            .withColumns(updated_columns)
            .drop("fork", "path", "depth")
        )

    def _map_subtrees(self, work: _SubtreeFunc, schema: str) -> DataFrame:
        sorted_suffixes = (
            self.groups().repartition("prefix").sortWithinPartitions("prefix", "words")
        )
        build = partial(_build_subtrees, work, self._min_words, self._group_bytes)
        return map_batches(sorted_suffixes, build, schema)


def _node_aggregates(
    n_occurrences: Column, over: Callable[[Column], Column] = lambda x: x
) -> list[Column]:
    """Return the aggregates that summarize a node's suffixes, optionally ``over`` a window."""
    min_predecessor = over(F.min("before"))
    max_predecessor = over(F.max("before"))
    return [
        over(F.min("id")).alias("id"),
        over(F.sum(n_occurrences)).alias("n_occurrences"),
        F.when(min_predecessor == max_predecessor, min_predecessor)
        .otherwise(MIXED_PREDECESSORS)
        .alias("before"),
    ]


def _first_words(words: Column, count: Column) -> Column:
    return F.call_function("substring_index", words, F.lit(" "), count.cast("int"))


def _common_prefix_length(words: Column, other: Column, n_words: Column) -> Column:
    """Return the common prefix length in words, up to ``n_words``, or null if ``other`` is null."""
    token_arrays = (
        F.split(text, " ") for text in (words, _first_words(other, n_words))
    )
    matches = F.zip_with(
        *token_arrays, lambda left, right: left.eqNullSafe(right) & (left != "")
    )
    return F.when(other.isNotNull(), F.array_position(matches, False) - 1)


class _Subtrees:
    """The deep nodes built from sorted, distinct suffixes. The leaves (the suffixes) come first.

    Each node has a ``depth`` in words and a ``parent``, and covers the suffixes from ``first`` to
    ``last``, whose smallest id is its ``least_id``.
    """

    def __init__(self, suffixes: pa.RecordBatch, min_words: int):
        self.suffixes = suffixes
        self.words = split_words(suffixes["words"], keep_case=True)
        lcp_lengths = _adjacent_lcp_lengths(self.words)
        lcp_lengths[
            (lcp_lengths < min_words)
            | np.roll(run_start_mask(suffixes["prefix"].to_numpy()), -1)
        ] = 0

        depth = self.words.per_text.tolist()
        least_id = suffixes["id"].to_numpy().tolist()
        first = list(range(len(depth)))
        last = list(range(len(depth)))
        parent, stack = [_NO_NODE] * len(depth), []
        for suffix, lcp in enumerate(lcp_lengths.tolist()):
            stack.append(suffix)
            while stack and depth[stack[-1]] > lcp:
                node = stack.pop()
                last[node] = suffix
                if lcp > (depth[stack[-1]] if stack else 0):
                    stack.append(len(depth))
                    depth.append(lcp)
                    for field in (least_id, first, last, parent):
                        field.append(field[node])
                if stack:
                    parent[node] = stack[-1]
                    least_id[stack[-1]] = min(least_id[stack[-1]], least_id[node])
        self.depth, self.least_id, self.parent = map(
            np.array, (depth, least_id, parent)
        )
        self.first = np.array(first)
        self.last = np.array(last)

    def sum_below(self, suffix_values: np.ndarray) -> np.ndarray:
        totals = np.append(0, np.cumsum(suffix_values))
        return totals[self.last + 1] - totals[self.first]


def _adjacent_lcp_lengths(words: TokenizedTexts) -> np.ndarray:
    lengths = words.per_text
    starts = np.cumsum(words.per_text) - words.per_text
    n_compared = np.append(np.minimum(lengths[:-1], lengths[1:]), 0)
    current_indices = concat_ranges(starts, n_compared)
    next_indices = concat_ranges(starts + lengths, n_compared)
    mismatches = np.flatnonzero(
        np.append(words.codes[current_indices] != words.codes[next_indices], True)
    )
    offsets = np.cumsum(n_compared) - n_compared
    return np.minimum(
        mismatches[np.searchsorted(mismatches, offsets)] - offsets, n_compared
    )


def _build_subtrees(
    work: _SubtreeFunc, min_words: int, group_bytes: int, batches: Batches
) -> Iterator[list]:
    """Buffer whole subtrees until they reach ``group_bytes``, then build them and apply ``work``."""
    buffer, remaining_bytes = [], group_bytes
    for batch in batches:
        while batch.num_rows:
            prefixes = batch["prefix"].to_numpy()
            cumulative_bytes = np.cumsum(batch["n_bytes"].to_numpy())
            if remaining_bytes <= 0 and prefixes[0] != buffer[-1]["prefix"][-1].as_py():
                yield work(_Subtrees(pa.concat_batches(buffer), min_words))
                buffer, remaining_bytes = [], group_bytes
            last_prefix = prefixes[
                min(
                    np.searchsorted(cumulative_bytes, remaining_bytes),
                    len(cumulative_bytes) - 1,
                )
            ]
            n_rows = np.searchsorted(prefixes, last_prefix, side="right")
            buffer.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
    if buffer:
        yield work(_Subtrees(pa.concat_batches(buffer), min_words))


def _maximal_nodes(trees: _Subtrees) -> list:
    predecessors = trees.suffixes["before"].to_numpy()
    words = trees.words
    run_ids = np.cumsum(run_start_mask(predecessors))
    is_maximal = (run_ids[trees.first] != run_ids[trees.last]) | (
        predecessors[trees.first] == MIXED_PREDECESSORS
    )
    n_occurrences = trees.sum_below(trees.suffixes["n_occurrences"].to_numpy())
    nodes = np.flatnonzero(is_maximal & (n_occurrences > 1))
    starts = (np.cumsum(words.per_text) - words.per_text)[trees.first[nodes]]
    depths = trees.depth[nodes]
    node_words = as_lists(
        words.vocabulary.take(words.codes[concat_ranges(starts, depths)]), depths
    )
    return [
        pc.binary_join(node_words, " "),
        depths,
        n_occurrences[nodes],
        trees.least_id[nodes],
    ]


def _earlier_ancestors(trees: _Subtrees) -> list:
    """Find each suffix's deepest ancestor with a smaller id, falling back to its trunk ancestor."""
    ancestors = trees.parent.copy()
    suffixes = trees.suffixes
    while (
        has_same_id := (ancestors != _NO_NODE)
        & (trees.least_id[ancestors] == trees.least_id)
    ).any():
        ancestors[has_same_id] = ancestors[ancestors[has_same_id]]
    ancestors = pa.array(ancestors, mask=ancestors == _NO_NODE)[: suffixes.num_rows]
    subtree_columns = (
        pc.take(trees.depth, ancestors),
        pc.take(trees.least_id, ancestors),
    )
    trunk_columns = (suffixes["shared_words"], suffixes["source_id"])
    suffix_columns = [
        suffixes["digest"],
        suffixes["n_words"],
        trees.least_id[: suffixes.num_rows],
    ]
    return [*suffix_columns, *map(pc.coalesce, subtree_columns, trunk_columns)]
