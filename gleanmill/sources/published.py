"""Atomic table replacement using the write-audit-publish pattern.

Plain files have no transactions, so each run writes a new version directory and adds a commit
marker once validation passes. Readers use the latest committed version. A run that is interrupted
or fails validation leaves the previous version current, and no run deletes another run's output.
"""

import json
import logging
import re
from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gleanmill.filesystem import Location, ManagedDirectory
from gleanmill.functions.columns import quoted
from gleanmill.operators.validation import require_key
from gleanmill.sources.files import read_files, write_table

logger = logging.getLogger(__name__)

_MARKER = "_PUBLISHED"


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    names = Location(spark, path).children()
    return sorted(int(name[1:]) for name in names if re.fullmatch("v[0-9]+", name))


def _get_version_path(path: str, version: int) -> str:
    return f"{path}/v{version:06d}"


def _create_version_folder(spark: SparkSession, path: str) -> ManagedDirectory:
    return ManagedDirectory(
        spark, _get_version_path(path, max(_list_versions(spark, path), default=0) + 1)
    )


def _find_current_folder(spark: SparkSession, path: str) -> str | None:
    folders = (
        _get_version_path(path, version)
        for version in reversed(_list_versions(spark, path))
    )
    return next(
        (
            folder
            for folder in folders
            if Location(spark, f"{folder}/{_MARKER}").exists()
        ),
        None,
    )


def _mark_published(spark: SparkSession, folder: str, metadata: dict) -> None:
    Location(spark, f"{folder}/{_MARKER}").create_text(json.dumps(metadata))
    logger.info("published %s", folder)


def _read_metadata(spark: SparkSession, folder: str) -> dict:
    return json.loads(Location(spark, f"{folder}/{_MARKER}").read_text())


def _read(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(folder).select(*map(quoted, schema.names))


class Retention:
    """Retention policy that keeps the latest ``n_versions`` table versions published by one run.

    At least two versions are required, so that readers of the previous version can finish.
    """

    def __init__(self, n_versions: int):
        if n_versions < 2:
            raise ValueError("keep at least two versions")
        self._n_versions = n_versions
        self._folders: list[ManagedDirectory] = []

    def add(self, folder: ManagedDirectory) -> None:
        self._folders.append(folder)
        if len(self._folders) > self._n_versions:
            self._folders.pop(0).remove()


def publish(
    df: DataFrame,
    path: str,
    key: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    check: Callable[[DataFrame], None] | None = None,
    retention: Retention | None = None,
) -> DataFrame:
    """Publish ``df`` as a new version of the table at ``path`` and return the written data.

    The written rows must have a non-null, unique ``key`` and pass ``check``, which raises to
    reject them. Without ``retention``, all previous versions are kept.
    """
    spark = df.sparkSession
    folder = _create_version_folder(spark, path)
    write_table(df, folder.path, partition_by=partition_by, mode="append")
    written_df = _read(spark, folder.path, df.schema)
    if key:
        require_key(written_df, key, path)
    if check:
        check(written_df)
    _mark_published(spark, folder.path, df.schema.jsonValue())
    if retention:
        retention.add(folder)
    return written_df


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether a published table version exists at ``path``."""
    return _find_current_folder(spark, path) is not None


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest published version of the table at ``path``."""
    folder = _find_current_folder(spark, path)
    if folder is None:
        raise FileNotFoundError(f"nothing is published at {path}")
    return _read(spark, folder, StructType.fromJson(_read_metadata(spark, folder)))


class TableSet:
    """A set of tables under one path that are published atomically.

    An instance starts from the latest published version. It can read its own staged writes for
    validation, but other readers do not see them until ``publish``. If ``n_versions`` is set, it
    deletes data it wrote once none of its last ``n_versions`` published versions references it.
    """

    def __init__(self, spark: SparkSession, path: str, n_versions: int | None = None):
        if n_versions is not None and n_versions < 1:
            raise ValueError("keep at least the current version")
        self._spark = spark
        self._path = path
        self._draft = None
        self._written: list[ManagedDirectory] = []
        self._publications: deque[set[str]] = deque(maxlen=n_versions)
        current_folder = _find_current_folder(spark, path)
        self._tables = _read_metadata(spark, current_folder) if current_folder else {}

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table. If it does not exist and ``schema`` is given, return an empty DataFrame."""
        if name not in self and schema:
            return self._spark.createDataFrame([], schema).limit(0)
        if name not in self:
            raise FileNotFoundError(f"no table {name} is published at {self._path}")
        return self._read(name, self._folders(name))

    def replace(
        self, name: str, df: DataFrame, fmt: str = "parquet", **options: str
    ) -> DataFrame:
        """Replace a table's contents and return the written data."""
        return self._write(name, df, [], fmt, options)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append to a table without rewriting existing data and return the newly written rows."""
        metadata = self._tables.get(name, {"versions": [], "format": "parquet"})
        return self._write(name, df, metadata["versions"], metadata["format"], {})

    def publish(self) -> None:
        """Atomically publish all writes staged since the last call."""
        if not self._draft:
            return
        _mark_published(self._spark, self._draft, self._tables)
        self._draft = None
        self._publications.append(
            {path for name in self._tables for path in self._folders(name)}
        )
        live_paths = set().union(*self._publications)
        for expired in [
            folder for folder in self._written if folder.path not in live_paths
        ]:
            expired.remove()
            self._written.remove(expired)

    def _folders(self, name: str) -> list[str]:
        return [
            f"{self._path}/{version}/{name}"
            for version in self._tables[name]["versions"]
        ]

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        metadata = self._tables[name]
        schema = StructType.fromJson(metadata["schema"])
        return read_files(self._spark, folders, metadata["format"], schema)

    def _write(
        self,
        name: str,
        df: DataFrame,
        versions: list[str],
        fmt: str,
        options: dict[str, str],
    ) -> DataFrame:
        self._draft = (
            self._draft or _create_version_folder(self._spark, self._path).path
        )
        folder = ManagedDirectory(self._spark, f"{self._draft}/{name}")
        self._written.append(folder)
        write_table(df, folder.path, fmt, mode="append", **options)
        versions = [*versions, self._draft.rpartition("/")[2]]
        self._tables[name] = {
            "versions": versions,
            "format": fmt,
            "schema": df.schema.jsonValue(),
        }
        return self._read(name, [folder.path])
