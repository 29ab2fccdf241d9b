"""Maintain the account table from a change data capture (CDC) stream.

The table is stored as a ``snapshot`` plus the ``recent`` changes not yet compacted into it, one per
account. Small batches are merged only into ``recent`` to avoid rewriting all accounts.
Both parts retain tombstones and sequence numbers, so stale or replayed changes have no effect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.operators.changes import apply_changes, merge_changes
from gleanmill.operators.dedup import deduplicate
from gleanmill.plans.accounts.changes import SNAPSHOT_COLUMNS
from gleanmill.sources import (
    SCHEMAS,
    Retention,
    is_published,
    publish,
    read_published,
    read_table,
)
from gleanmill.streaming.arrivals import (
    process_available,
    create_checkpointed_writer,
    read_file_stream,
)

# Recent changes are compacted into the snapshot once they exceed this fraction of its row count.
MAX_RECENT_SHARE = 0.1

_KEY = ["account_id"]


def _read_recent_changes(spark: SparkSession, output_dir: str) -> DataFrame:
    if is_published(spark, f"{output_dir}/recent"):
        return read_published(spark, f"{output_dir}/recent")
    return spark.createDataFrame([], SCHEMAS["account_changes"]).limit(0)


def read_current_accounts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the snapshot with recent changes applied. Safe to call while a batch is merging."""
    # Read recent changes first: at worst a change is seen twice. The reverse order could miss one.
    recent = _read_recent_changes(spark, output_dir)
    snapshot = read_published(spark, f"{output_dir}/snapshot")
    return apply_changes(snapshot, recent, _KEY, "seq", "op", few_changes=True)


def _merge_batch(
    spark: SparkSession,
    batch: DataFrame,
    output_dir: str,
    retention_by_part: dict[str, Retention],
) -> None:
    def publish_part(part: str, df: DataFrame) -> None:
        publish(df, f"{output_dir}/{part}", retention=retention_by_part[part])

    recent = _read_recent_changes(spark, output_dir)
    snapshot = read_published(spark, f"{output_dir}/snapshot")
    pending = recent.unionByName(batch).persist()
    try:
        if pending.count() <= MAX_RECENT_SHARE * snapshot.count():
            publish_part("recent", deduplicate(pending, _KEY, ["seq"], keep="last"))
        else:
            publish_part(
                "snapshot", merge_changes(snapshot, pending, _KEY, "seq", "op")
            )
            if not recent.isEmpty():
                publish_part("recent", recent.limit(0))
    finally:
        pending.unpersist()


def follow_account_changes(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    data_dir: str,
    files_per_batch: int | None = None,
    keep_versions: int = 3,
) -> DataFrame:
    """Merge new, possibly out-of-order changes into the stored account table and return it.

    The table is initialized from ``data_dir``. The highest ``seq`` per account takes precedence.
    For each part, only the latest ``keep_versions`` of the versions this call writes are retained.
    """
    retention_by_part = {
        part: Retention(keep_versions) for part in ("snapshot", "recent")
    }
    if not is_published(spark, f"{output_dir}/snapshot"):
        base = read_table(spark, data_dir, "accounts").select(*SNAPSHOT_COLUMNS)
        cdc_defaults = {
            "last_seq": F.lit(None).cast("long"),
            "is_deleted": F.lit(False),
        }
        initial_df = base.withColumns(cdc_defaults)
        publish(
            initial_df,
            f"{output_dir}/snapshot",
            _KEY,
            retention=retention_by_part["snapshot"],
        )

    changes = read_file_stream(
        spark, landing_dir, SCHEMAS["account_changes"], files_per_batch
    )
    writer = create_checkpointed_writer(changes, output_dir, "accounts").foreachBatch(
        lambda batch, _: _merge_batch(spark, batch, output_dir, retention_by_part)
    )
    process_available(spark, writer)
    return read_current_accounts(spark, output_dir)
