"""Compute field agreement between the records of two tables without enumerating pairs.

For each field set, records are bucketed so that a left and a right record share exactly one bucket
if they agree on all of those fields, and none otherwise. A high-frequency value therefore costs
only one row per record, and its pair count is the product of the left and right counts.
"""

import itertools
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanmill.functions.columns import alias_columns, all_not_null, sum_of
from gleanmill.operators.joins import join_groups
from gleanmill.operators.matching import find_similar_names
from gleanmill.operators.union import union_by_name
from gleanmill.scratch import materialize, temporary_steps

FieldSet = tuple[str, ...]
# Whether a pair agrees on each field, or None if the field is null in either record.
AgreementPattern = tuple[bool | None, ...]


class Comparison(NamedTuple):
    """The string fields to compare, with null representing a missing value.

    All ``fields`` agree on an exact match. The ``fuzzy`` field, whose values must not be empty,
    also agrees within an edit distance of ``max_edits``.
    """

    fields: Mapping[str, Column]
    fuzzy: str
    max_edits: int

    def values(self) -> Column:
        """Return a record's comparison fields as a struct."""
        return F.struct(*alias_columns(self.fields))

    def agrees(self, field: str, left: Column, right: Column) -> Column:
        """Return whether two ``values`` structs agree on a field, or null if either value is null."""
        if field == self.fuzzy:
            return F.levenshtein(left[field], right[field], self.max_edits) >= 0
        return left[field] == right[field]

    def subsets(self, min_size: int) -> list[FieldSet]:
        """Return all subsets with at least ``min_size`` fields."""
        sizes = range(min_size, len(self.fields) + 1)
        return [
            subset
            for size in sizes
            for subset in itertools.combinations(self.fields, size)
        ]

    def bits(self, fields: Collection[str]) -> int:
        """Encode a set of fields as a bitmask."""
        return sum(
            1 << index for index, name in enumerate(self.fields) if name in fields
        )


def agreement_buckets(
    left: DataFrame,
    right: DataFrame,
    id_cols: tuple[str, str],
    comparison: Comparison,
    field_sets: Sequence[FieldSet],
) -> DataFrame:
    """Bucket records by ``field_sets`` and materialize the buckets with records from both sides.

    Each row has a ``bucket``, its ``agreeing`` fields and one member: its ``is_left`` flag, ``id``
    and non-null fields (``filled``). Field sets are encoded with ``Comparison.bits``. Each set must
    include an exact-match field, which serves as the blocking key for fuzzy name matching.
    """
    if any(set(field_set) <= {comparison.fuzzy} for field_set in field_sets):
        raise ValueError("every set of fields needs one that is compared exactly")
    exact_sets = [
        field_set for field_set in field_sets if comparison.fuzzy not in field_set
    ]
    fuzzy_sets = [
        field_set for field_set in field_sets if comparison.fuzzy in field_set
    ]
    with temporary_steps() as persist_result:
        left = _prepare_records(left, id_cols[0], comparison, is_left=True)
        right = _prepare_records(right, id_cols[1], comparison, is_left=False)
        bucketed_dfs = [
            _assign_buckets(right, comparison, dict.fromkeys(field_sets, F.lit(True)))
        ]
        if exact_sets:
            bucketed_dfs.append(
                _assign_buckets(
                    left, comparison, dict.fromkeys(exact_sets, F.lit(True))
                )
            )
        if fuzzy_sets:
            bucketed_dfs.append(
                _assign_fuzzy_name_buckets(left, right, comparison, fuzzy_sets)
            )
        members = materialize(union_by_name(bucketed_dfs))
        has_both_sides = (F.min("is_left") != F.max("is_left")).alias("has_both_sides")
        shared_buckets = (
            members.groupBy("bucket").agg(has_both_sides).filter("has_both_sides")
        )
        return persist_result(join_groups(members, shared_buckets, ["bucket"], "semi"))


def _prepare_records(
    df: DataFrame, id_col: str, comparison: Comparison, is_left: bool
) -> DataFrame:
    flags = (
        all_not_null(name).cast("int") * comparison.bits([name])
        for name in comparison.fields
    )
    records = df.select(F.col(id_col).alias("id"), *alias_columns(comparison.fields))
    return materialize(
        records.withColumns({"is_left": F.lit(is_left), "filled": sum_of(flags)})
    )


def _assign_buckets(
    records: DataFrame, comparison: Comparison, conditions: Mapping[FieldSet, Column]
) -> DataFrame:
    """Assign each record to a bucket for every non-null field set whose condition it meets."""

    def build_bucket_entry(fields: FieldSet) -> Column:
        digest = F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256)).alias("bucket")
        entry = F.struct(digest, F.lit(comparison.bits(fields)).alias("agreeing"))
        return F.when(conditions[fields] & all_not_null(*fields), entry)

    entries = F.inline(F.array(*map(build_bucket_entry, conditions)))
    return records.select(entries, "is_left", "id", "filled").filter(
        all_not_null("bucket")
    )


def _assign_fuzzy_name_buckets(
    left: DataFrame,
    right: DataFrame,
    comparison: Comparison,
    field_sets: Sequence[FieldSet],
) -> DataFrame:
    """Bucket left records under similar right names, blocking on each set's first exact field."""
    fuzzy_col = comparison.fuzzy
    block_cols = ["_field", "_value"]
    blocking_fields = {
        field_set: next(name for name in field_set if name != fuzzy_col)
        for field_set in field_sets
    }
    field_names = sorted(set(blocking_fields.values()))
    blocking_keys = F.explode(
        F.map_from_arrays(F.lit(field_names), F.array(*field_names))
    ).alias(*block_cols)
    left_blocked, right_blocked = (
        side.select("*", blocking_keys) for side in (left, right)
    )
    similar_names = find_similar_names(
        left_blocked, right_blocked, block_cols, fuzzy_col, comparison.max_edits
    )
    matched_df = left_blocked.join(
        similar_names.hint("merge"), [*block_cols, fuzzy_col]
    )
    conditions = {
        field_set: F.col("_field") == name
        for field_set, name in blocking_fields.items()
    }
    return _assign_buckets(
        matched_df.withColumn(fuzzy_col, F.col("known_name")), comparison, conditions
    )


def count_candidate_matches(members: DataFrame) -> DataFrame:
    """Count the candidate right records for each left ``id`` and set of ``agreeing`` fields."""
    right_counts = members.filter(~F.col("is_left")).groupBy("bucket").count()
    joined_df = join_groups(
        members.filter("is_left"), right_counts, ["bucket"], "inner"
    )
    return joined_df.groupBy("id", "agreeing").agg(F.sum("count").alias("n_partners"))


@temporary_steps()
def count_patterns(
    left: DataFrame, right: DataFrame, comparison: Comparison, block: str
) -> Counter[AgreementPattern]:
    """Count the agreement patterns of the other fields among pairs that agree on ``block``.

    Buckets count the pairs that agree on at least a given field set. Inclusion-exclusion then
    gives the number that agree on exactly that set.
    """
    field_sets = [
        field_set for field_set in comparison.subsets(1) if block in field_set
    ]
    # Deduplicate the records and pass each record's count as its id.
    fields = alias_columns(comparison.fields)
    row_count = F.count("*").alias("_n")
    deduplicated_dfs = [side.groupBy(*fields).agg(row_count) for side in (left, right)]
    passthrough_comparison = comparison._replace(
        fields={name: F.col(name) for name in comparison.fields}
    )
    members = agreement_buckets(
        *deduplicated_dfs, ("_n", "_n"), passthrough_comparison, field_sets
    )
    grouped = members.groupBy("bucket", "agreeing", "is_left", "filled")
    counts = materialize(grouped.agg(F.sum("id").alias("count")))
    left_counts = counts.filter("is_left").alias("left")
    right_counts = counts.filter("NOT is_left").alias("right")
    pair_counts = (
        left_counts.join(right_counts, ["bucket", "agreeing"])
        .groupBy("agreeing", F.col("left.filled").bitwiseAND(F.col("right.filled")))
        .agg(F.sum(F.col("left.count") * F.col("right.count")))
    )
    pattern_counts = Counter()
    bits = [comparison.bits([name]) for name in comparison.fields]
    bits.remove(comparison.bits([block]))
    for agreement_mask, non_null_mask, n_pairs in pair_counts.collect():
        default_outcomes = {
            bit: [False if non_null_mask & bit else None] for bit in bits
        }
        outcomes = [
            [True, False] if agreement_mask & bit else default_outcomes[bit]
            for bit in bits
        ]
        for pattern in itertools.product(*outcomes):
            n_excluded = agreement_mask.bit_count() - 1 - pattern.count(True)
            pattern_counts[pattern] += (-1) ** n_excluded * n_pairs
    return +pattern_counts
