"""Discover minimal approximate keys and functional dependencies.

The search traverses the lattice of column sets level by level, as in TANE (Huhtala et al., 1999).
A key or dependency that holds for a set also holds for its supersets, so a candidate is tested only
if it failed for all subsets and their distinct counts do not already rule it out. Each level is
counted in batches, limiting disk usage to a fraction of the table rather than one copy per set.
"""

import logging
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from fractions import Fraction
from functools import reduce
from itertools import chain
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanmill.functions.columns import quoted
from gleanmill.scratch import materialize, release

logger = logging.getLogger(__name__)

# Column sets are represented as bitmasks, with one bit per column.
_MAX_COLUMNS = 63
_DIGEST_BYTES = 32
# Digests do not compress, so strings shorter than this take less space unhashed.
_LONG_TEXT_BYTES = 128
# A batch shuffles at most this fraction of the table's values, unless that is under the minimum.
_SHARE_PER_TURN = 0.5
_LEAST_VALUES_PER_TURN = 40_000_000
# Types for which equal values may have different hashes.
_UNHASHABLE = re.compile("map<| collate ")
_FINDING_SCHEMA = """
    determinant array<string>, dependent string, kind string, n_rows long, n_violations long"""


class _DuplicateCounts(NamedTuple):
    """Counts of duplicates (rows beyond the first in a group) for a column set.

    ``n_repeats`` covers all groups. ``n_in_largest`` covers only the largest group within each
    group of a given subset of the columns.
    """

    n_repeats: int
    n_in_largest: int


def find_dependencies(df: DataFrame, tolerance: Fraction = Fraction(0)) -> DataFrame:
    """Find minimal keys and dependencies violated by at most a ``tolerance`` fraction of rows.

    Each result has a ``kind`` (key or dependency), the sorted column names of its ``determinant``,
    the ``dependent`` column (null for keys), ``n_rows`` and ``n_violations``: the minimum number of
    rows to remove for it to hold exactly. Comparisons are null-safe. A key determines every column,
    so its dependencies are not listed. An empty input produces no results.
    """
    names = df.columns
    if len(names) > _MAX_COLUMNS:
        raise ValueError(f"search at most {_MAX_COLUMNS} columns at a time")
    encoded_cols = [
        _hash_long_text(quoted(name), data_type) for name, data_type in df.dtypes
    ]
    rows = materialize(
        df.select(*encoded_cols).toDF(*[f"c{index}" for index in range(len(names))])
    )
    n_rows = rows.count()

    def get_names(columns: int) -> list[str]:
        return sorted(names[bit.bit_length() - 1] for bit in _split_bitmask(columns))

    findings = [
        (
            get_names(columns),
            *(get_names(dependent) or [None]),
            "dependency" if dependent else "key",
        )
        + (n_rows, n_violations)
        for columns, dependent, n_violations in _search_dependencies(
            rows, n_rows, tolerance * n_rows
        )
    ]
    release(rows)
    return df.sparkSession.createDataFrame(findings, _FINDING_SCHEMA)


def _hash_long_text(value: Column, data_type: str) -> Column:
    """Replace long string or binary values with their SHA-256 digest to reduce shuffle size.

    Digest-length values are also hashed, so a raw value cannot collide with a digest.
    """
    if data_type not in ("string", "binary"):
        return value
    n_bytes = F.octet_length(value)
    is_short = (n_bytes < _LONG_TEXT_BYTES) & (n_bytes != _DIGEST_BYTES)
    return F.when(is_short, value.cast("binary")).otherwise(F.unhex(F.sha2(value, 256)))


def _split_bitmask(columns: int) -> list[int]:
    return [1 << index for index in range(columns.bit_length()) if columns >> index & 1]


def _search_dependencies(
    rows: DataFrame, n_rows: int, max_violations: Fraction
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(determinant, dependent, n_violations)`` tuples, where dependent is 0 for keys."""
    if n_rows - 1 <= max_violations:
        yield from [(0, 0, n_rows - 1)] if n_rows else []
        return
    all_columns = (1 << len(rows.columns)) - 1
    # Map each unpruned set at this level to the columns that none of its subsets determines.
    undetermined, n_groups = {0: all_columns}, {0: 1}
    while candidates := _generate_candidates(
        undetermined, all_columns, n_groups, max_violations
    ):
        logger.info("counting the groups of %d column sets", len(candidates))
        duplicate_counts = _tally(rows, candidates)
        for (columns, subset), counts in duplicate_counts.items():
            n_groups[columns] = n_rows - counts.n_repeats
            dependent = columns ^ subset
            n_violations = n_rows - n_groups[subset] - counts.n_in_largest
            if (
                undetermined.get(subset, 0) & dependent
                and n_violations <= max_violations
            ):
                undetermined[subset] ^= dependent
                yield subset, dependent, n_violations

        next_level = {}
        for columns in filter(
            lambda mask: _all_subsets_undetermined(mask, undetermined), candidates
        ):
            subsets = [columns ^ bit for bit in _split_bitmask(columns)]
            if n_rows - n_groups[columns] <= max_violations:
                yield columns, 0, n_rows - n_groups[columns]
            # A column that adds no groups is redundant in any determinant containing the others.
            elif all(n_groups[subset] < n_groups[columns] for subset in subsets):
                next_level[columns] = all_columns ^ columns
                for subset in subsets:
                    next_level[columns] &= undetermined[subset]
        undetermined = next_level


def _all_subsets_undetermined(columns: int, undetermined: Mapping[int, int]) -> bool:
    return all(columns ^ bit in undetermined for bit in _split_bitmask(columns))


def _generate_candidates(
    undetermined: Mapping[int, int],
    all_columns: int,
    n_groups: Mapping[int, int],
    max_violations: Fraction,
) -> dict[int, list[int]]:
    """Map each candidate column set at the next level to the subsets that may determine it.

    A set that is tested only as a key maps to the empty subset.
    """

    def may_hold(subset: int, dependent: int) -> bool:
        """Check a lower bound on violations: one per group the dependent adds to the subset."""
        masks = [
            dependent,
            *(subset ^ bit | dependent for bit in _split_bitmask(subset)),
        ]
        return (
            max(n_groups.get(mask, 0) for mask in masks) - n_groups[subset]
            <= max_violations
        )

    candidates = defaultdict(list)
    for subset, dependents in undetermined.items():
        for column in _split_bitmask(all_columns ^ subset):
            if column & dependents and may_hold(subset, column):
                candidates[subset | column].append(subset)
            elif _all_subsets_undetermined(subset | column, undetermined):
                candidates[subset | column] += []
    return {columns: subsets or [0] for columns, subsets in candidates.items()}


def _tally(
    rows: DataFrame, questions: Mapping[int, list[int]]
) -> dict[tuple[int, int], _DuplicateCounts]:
    """Count duplicates for the candidates in batches, freeing shuffle files between batches."""
    counts = {
        (mask, subset): _DuplicateCounts(0, 0)
        for mask in questions
        for subset in questions[mask]
    }
    budget = max(
        len(rows.columns) * _SHARE_PER_TURN, _LEAST_VALUES_PER_TURN / rows.count()
    )
    for batch, n_slices in _batch_candidates(questions, budget):
        for slice_index in range(n_slices):
            slice_counts = materialize(
                _count_groups(rows, batch, slice_index, n_slices)
            )
            for columns, subset, n_repeats, n_in_largest in slice_counts.collect():
                previous = counts[columns, subset]
                # Only the empty subset's single group spans multiple slices.
                largest = (sum if subset else max)(
                    [previous.n_in_largest, n_in_largest]
                )
                counts[columns, subset] = _DuplicateCounts(
                    previous.n_repeats + n_repeats, largest
                )
            release(slice_counts)
    return counts


def _batch_candidates(
    questions: Mapping[int, list[int]], budget: float
) -> Iterator[tuple[dict[int, list[int]], int]]:
    """Yield batches of candidates, each with the number of slices to split its groups into.

    A slice shuffles at most roughly ``budget`` values per input row, including counts. A subset's
    cost is halved because only groups of two or more rows reach its aggregation.
    """
    batch, cost = defaultdict(list), 0
    for columns, subsets in questions.items():
        for subset in subsets:
            set_cost = columns.bit_count() + 1
            subset_cost = subset and (subset.bit_count() + 1) / 2
            if (
                batch
                and cost + set_cost * (columns not in batch) + subset_cost > budget
            ):
                yield batch, math.ceil(cost / budget)
                batch, cost = defaultdict(list), 0
            cost = cost + set_cost * (columns not in batch) + subset_cost
            batch[columns].append(subset)
    yield batch, math.ceil(cost / budget)


def _count_groups(
    rows: DataFrame, questions: Mapping[int, list[int]], number: int, n_slices: int
) -> DataFrame:
    """Count duplicates for a batch of candidates within slice ``number``.

    Runs three successive aggregations, each of which reduces hot keys before the shuffle.
    Single-row groups have no duplicates and are dropped after the first. Only a single-candidate
    batch has multiple slices; its rows are hash-partitioned so each subset group stays together.
    """

    def get_names_by_index(columns: int) -> dict[int, str]:
        return {
            index: name
            for index, name in enumerate(rows.columns)
            if columns >> index & 1
        }

    def mask_columns(columns: str, masks: Iterable[int]) -> list[Column]:
        return [
            F.when(F.getbit(columns, F.lit(index)) == 1, F.col(name)).alias(name)
            for index, name in get_names_by_index(reduce(or_, masks)).items()
        ]

    if n_slices > 1:
        [(columns, [subset])], dtypes = questions.items(), dict(rows.dtypes)
        names = get_names_by_index(subset or columns).values()
        hash_cols = [name for name in names if not _UNHASHABLE.search(dtypes[name])]
        rows = rows.filter(
            F.pmod(F.xxhash64(F.lit(0), *hash_cols), F.lit(n_slices)) == number
        )

    column_sets = F.from_json(F.lit(str(list(questions))), "array<long>")
    subsets = F.from_json(F.lit(str(list(questions.values()))), "array<array<long>>")
    return (
        rows.select("*", F.posexplode(column_sets).alias("question", "columns"))
        .groupBy("question", *mask_columns("columns", questions))
        .agg((F.count("*") - 1).alias("repeats"))
        .filter("repeats > 0")
        .withColumn("subset", F.explode(subsets[F.col("question")]))
        .groupBy(
            "question", "subset", *mask_columns("subset", chain(*questions.values()))
        )
        .agg(F.sum("repeats").alias("n_repeats"), F.max("repeats").alias("largest"))
        .groupBy(column_sets[F.col("question")].alias("columns"), "subset")
        .agg(
            F.sum("n_repeats").alias("n_repeats"),
            F.sum("largest").alias("n_in_largest"),
        )
    )
