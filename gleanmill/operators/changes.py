"""Change data capture (CDC): snapshot reconciliation, change log merges and SCD Type 2 history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanmill.functions.columns import (
    ColumnOrName,
    all_of,
    matching_condition_names,
    all_not_null,
)
from gleanmill.operators.dedup import deduplicate
from gleanmill.operators.joins import join_groups
from gleanmill.operators.ordered import OrderedGroups, lead, group_sum, lag, running_sum
from gleanmill.operators.union import union_by_name

DELETE_OP = "D"


def reconcile(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare two snapshots with unique keys and the same columns, using null-safe equality.

    Return one row per key with its ``outcome`` (added, removed, changed or unchanged), its
    ``changed_columns``, and both sides' values as ``old_<column>`` and ``new_<column>``.
    """
    value_cols = [name for name in old.columns if name not in keys]
    old_row, new_row = F.col("old"), F.col("new")
    joined = old.select(F.struct(*keys, *value_cols).alias("old")).join(
        new.select(F.struct(*keys, *value_cols).alias("new")),
        all_of(old_row[key].eqNullSafe(new_row[key]) for key in keys),
        "full",
    )
    in_both = old_row.isNotNull() & new_row.isNotNull()
    changed_cols = matching_condition_names(
        {
            name: in_both & ~old_row[name].eqNullSafe(new_row[name])
            for name in value_cols
        }
    )
    outcome = (
        F.when(old_row.isNull(), "added")
        .when(new_row.isNull(), "removed")
        .when(F.size("changed_columns") > 0, "changed")
        .otherwise("unchanged")
    )
    return joined.withColumn("changed_columns", changed_cols).select(
        *[F.coalesce(new_row[key], old_row[key]).alias(key) for key in keys],
        outcome.alias("outcome"),
        "changed_columns",
        *[
            F.col(side)[name].alias(f"{side}_{name}")
            for name in value_cols
            for side in ("old", "new")
        ],
    )


def merge_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    op_col: str,
    few_changes: bool = False,
) -> DataFrame:
    """Merge a change log into ``target``, tolerating out-of-order and replayed changes.

    The row with the highest ``sequence_col`` is kept for each key, and that value is stored as
    ``last_<sequence_col>``. Deleted keys remain as tombstones flagged ``is_deleted`` so that an
    older change cannot restore them. A ``target`` without those two columns is treated as having
    no changes applied yet. By default, both inputs are read once and fully shuffled. With
    ``few_changes`` they are read more than once, but only changed rows are shuffled.
    """
    last_sequence_col = f"last_{sequence_col}"
    data_cols = [
        name for name in target.columns if name not in (last_sequence_col, "is_deleted")
    ]
    updates = changes.select(
        *data_cols,
        F.col(sequence_col).alias(last_sequence_col),
        F.col(op_col).eqNullSafe(DELETE_OP).alias("is_deleted"),
    )
    unchanged_dfs = []
    if few_changes:
        changed_keys = changes.select(*keys).distinct()
        unchanged_dfs.append(join_groups(target, changed_keys, keys, "anti"))
        target = join_groups(target, changed_keys, keys, "semi")
    latest = deduplicate(
        union_by_name([target, updates]), keys, [last_sequence_col], keep="last"
    )
    return union_by_name([latest, *unchanged_dfs]).fillna({"is_deleted": False})


def get_active_rows(df: DataFrame) -> DataFrame:
    """Return the rows of a ``merge_changes`` table that are not soft-deleted."""
    return df.filter(~F.col("is_deleted")).drop("is_deleted")


def apply_changes(
    snapshot: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    op_col: str,
    few_changes: bool = False,
) -> DataFrame:
    """Apply each key's latest change to a snapshot: ``D`` deletes, and any other op upserts."""
    return get_active_rows(
        merge_changes(snapshot, changes, keys, sequence_col, op_col, few_changes)
    )


def build_history(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
    tie_break: ColumnOrName,
) -> DataFrame:
    """Build SCD Type 2 history, starting a new version whenever ``tracked_cols`` change.

    Observations with the same key and timestamp are deduplicated by highest ``tie_break``. Each
    version has a 1-based ``version_no``, ``valid_from``, an exclusive ``valid_to`` (null for the
    current version), ``n_observations``, and the prior version's values as ``previous_<column>``.
    """
    df = df.filter(all_not_null(time_col))
    groups = OrderedGroups(df, keys, [time_col])
    state = F.col("_state")
    observations = deduplicate(
        df.withColumn("_state", F.struct(*tracked_cols)),
        [*keys, time_col],
        [tie_break],
        keep="last",
    ).select(*keys, time_col, state)

    version_starts = groups.scan(
        observations,
        _before=lag(state),
        _no=running_sum(F.lit(1)),
        _n=group_sum(F.lit(1)),
    ).filter(~state.eqNullSafe(F.col("_before")))
    versions = groups.scan(
        version_starts,
        _version=running_sum(F.lit(1)),
        _until=lead(time_col),
        _next_no=lead("_no"),
    )
    return versions.select(
        *keys,
        F.col("_version").alias("version_no"),
        *[state[name].alias(name) for name in tracked_cols],
        F.col(time_col).alias("valid_from"),
        F.col("_until").alias("valid_to"),
        (F.coalesce("_next_no", F.col("_n") + 1) - F.col("_no")).alias(
            "n_observations"
        ),
        *[F.col("_before")[name].alias(f"previous_{name}") for name in tracked_cols],
    )
