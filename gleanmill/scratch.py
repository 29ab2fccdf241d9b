"""Materialize intermediate tables in shared storage so they survive executor loss."""

import re
import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gleanmill.filesystem import ManagedDirectory
from gleanmill.session import temporary_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A step's shuffle files are no longer needed once it is materialized.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# A task buffers several copies of a row group. By default, Parquet first checks page and row group
# sizes after 100 rows, which is far too late when a single row takes several megabytes.
SMALL_ROW_GROUPS = {
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
}
# A task also buffers several off-heap copies of each Arrow batch it sends to Python.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_SIZE = "15m"

_materialized_folders: weakref.WeakKeyDictionary[DataFrame, ManagedDirectory] = (
    weakref.WeakKeyDictionary()
)
_temporary_folders: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "temporary steps", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def _create_folder(spark: SparkSession, purpose: str) -> ManagedDirectory:
    folder = ManagedDirectory(
        spark, f"{shared_folder(spark)}/gleanmill-{purpose}-{uuid.uuid4().hex}"
    )
    folder.remove_on_exit()
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    return _create_folder(spark, purpose).path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a copy backed by shared storage, valid until it is released.

    The copy is a Parquet table rather than a checkpoint, so downstream steps benefit from column
    pruning and Spark plans joins from its actual size. It is computed, written and read in
    batches of a few megabytes, regardless of row width.
    """
    return _store(df, _temporary_folders.get())


def _store(df: DataFrame, cleanup_folders: list[ManagedDirectory] | None) -> DataFrame:
    spark = df.sparkSession
    folder = _create_folder(spark, "step")
    if cleanup_folders is not None:
        cleanup_folders.append(folder)
    batch_size = spark.conf.get(_ARROW_BATCH_SETTING, _ARROW_BATCH_SIZE)
    with temporary_settings(
        spark, _SHUFFLE_CLEANUP_SETTINGS | {_ARROW_BATCH_SETTING: batch_size}
    ):
        df.write.options(**SMALL_ROW_GROUPS).parquet(f"{folder.path}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder.path}/rows")
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release(*steps: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that are no longer needed."""
    for step in steps:
        _materialized_folders.pop(step).remove()


@contextmanager
def temporary_steps() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release everything materialized inside a ``with`` block when it exits, even on error.

    Yields a function to use instead of ``materialize`` for results that must outlive the block.
    """
    outer_folders = _temporary_folders.get()
    folders = []
    token = _temporary_folders.set(folders)
    try:
        yield lambda df: _store(df, outer_folders)
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            folder.remove()
