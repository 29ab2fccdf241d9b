"""Account snapshots and history, built from the database's change data capture (CDC) log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.operators.changes import (
    DELETE_OP,
    apply_changes,
    build_history,
    reconcile,
)
from gleanmill.scratch import create_scratch_folder
from gleanmill.sources import publish, read_table

# The primary key and the columns captured in the change log.
SNAPSHOT_COLUMNS = ["account_id", "name", "territory", "segment", "balance"]


def current_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with all changes applied; ``last_seq`` identifies each one's last change."""
    base = read_table(spark, data_dir, "accounts").select(*SNAPSHOT_COLUMNS)
    changes = read_table(spark, data_dir, "account_changes")
    return apply_changes(base, changes, ["account_id"], "seq", "op")


def read_account_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the state after each change: ``is_deleted``, or a ``territory`` and ``segment``."""
    is_deleted = F.col("op") == DELETE_OP
    return read_table(spark, data_dir, "account_changes").select(
        "account_id",
        "changed_at",
        "seq",
        is_deleted.alias("is_deleted"),
        *[
            F.when(~is_deleted, F.col(name)).alias(name)
            for name in ("territory", "segment")
        ],
    )


def sync_account_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change log to the account table and publish the result as ``snapshot``.

    Changes are ordered by log sequence number, not by effective time.
    """
    output_dir = output_dir or create_scratch_folder(spark, "accounts")
    return publish(
        current_accounts(spark, data_dir), f"{output_dir}/snapshot", key=["account_id"]
    )


def compare_account_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each account as added, removed, changed or unchanged, with old and new balances."""
    differences = reconcile(old.select(*SNAPSHOT_COLUMNS), new, ["account_id"])
    return differences.select(
        "account_id", "outcome", "changed_columns", "old_balance", "new_balance"
    )


def build_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each account's territory, segment and deletion status.

    This is a slowly changing dimension (SCD Type 2): an account's validity intervals are
    contiguous, and changes to untracked columns do not create a new version.
    """
    tracked_cols = ["is_deleted", "territory", "segment"]
    states = read_account_states(spark, data_dir)
    return build_history(
        states, ["account_id"], "changed_at", tracked_cols, tie_break="seq"
    ).select(
        "account_id",
        F.col("version_no").cast("int"),
        *tracked_cols,
        "valid_from",
        "valid_to",
    )
