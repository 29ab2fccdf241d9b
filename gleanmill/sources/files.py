"""Lossless readers and writers for Parquet, ORC, CSV, JSON and XML files."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from gleanmill.filesystem import Location
from gleanmill.functions.columns import quoted
from gleanmill.operators.union import union_sources

Schema = StructType | str

# By default, Spark's text formats truncate timestamps to milliseconds and trim whitespace.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_XML_DIALECT = {"rowTag": "row", "ignoreSurroundingSpaces": "false"}

_WRITE_OPTIONS = {
    "parquet": {},
    "orc": {},
    "csv": _TIMESTAMP_OPTIONS | _CSV_DIALECT,
    "json": _TIMESTAMP_OPTIONS,
    "xml": _TIMESTAMP_OPTIONS | _XML_DIALECT,
}
_READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    "csv": {"mode": "FAILFAST", "multiLine": "true", "enforceSchema": "false"}
    | _CSV_DIALECT,
    "json": {"mode": "FAILFAST"},
    "xml": {"mode": "FAILFAST"} | _XML_DIALECT,
}
FORMATS = tuple(_READ_OPTIONS)

_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"


def _check_format(fmt: str) -> None:
    if fmt not in FORMATS:
        raise ValueError(
            f"unknown format {fmt!r}; expected one of {', '.join(FORMATS)}"
        )


def read_files(
    spark: SparkSession,
    path: str | list[str],
    fmt: str,
    schema: Schema | None = None,
    source_col: str | None = None,
    **options: str,
) -> DataFrame:
    """Read files or directories, optionally adding each row's file path as ``source_col``.

    A malformed record fails the read; to keep such records, read lines of text and use
    ``parse_records``. CSV fields may contain line breaks, so each CSV file is read by a single
    task; pass ``multiLine="false"`` to split very large files that have no multiline fields.
    """
    _check_format(fmt)
    defaults = dict(_READ_OPTIONS[fmt])
    if fmt == "csv":
        # Use a null marker that matches no value, so an empty field is null and "" an empty string.
        defaults["nullValue"] = uuid.uuid4().hex
    casts = {}
    if fmt == "xml" and schema:
        schema, casts = _integers_as_text(schema)
    df = spark.read.load(path, fmt, schema, **(defaults | options))
    metadata_cols = {source_col: F.col("_metadata.file_path")} if source_col else {}
    return df.withColumns(casts | metadata_cols)


def _integers_as_text(schema: Schema) -> tuple[StructType, dict[str, Column]]:
    """Return a schema that reads integer columns as strings, and the casts that restore them.

    Spark's XML reader fails on the minimum value of each integer type.
    """
    fields, casts = [], {}
    for column in DataType.fromDDL(schema) if isinstance(schema, str) else schema:
        is_integer = isinstance(column.dataType, IntegralType)
        fields.append(StructField(column.name, StringType()) if is_integer else column)
        if is_integer:
            casts[column.name] = F.nullif(quoted(column.name), F.lit("")).cast(
                column.dataType
            )
    return StructType(fields), casts


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    mode: str = "error",
    regroup: bool = True,
    **options: str,
) -> None:
    """Write ``df`` to files, partitioned by the ``partition_by`` columns.

    ``mode`` is ``error`` to fail if the table exists, ``append``, or ``overwrite`` to replace
    only the partitions present in ``df``. Full-table overwrites are not supported: use ``publish``
    to replace a table safely. With ``regroup``, rows are rebalanced so that a small partition
    becomes one file and a large one is written by many tasks.

    All values round-trip exactly, except that control characters become U+FFFD in XML, which
    cannot represent them.
    """
    _check_format(fmt)
    if mode not in ("error", "append", "overwrite"):
        raise ValueError(f"unknown mode {mode!r}; expected error, append or overwrite")
    if mode == "overwrite" and not partition_by:
        raise ValueError(
            "only partitions can be overwritten; use publish() for a whole table"
        )
    if fmt == "xml":
        string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
        df = df.withColumns(
            {
                c: F.regexp_replace(quoted(c), _INVALID_XML_CHARS, "\ufffd")
                for c in string_cols
            }
        )
    if partition_by and regroup:
        df = df.hint("rebalance", *partition_by)
    write_options = (
        _WRITE_OPTIONS[fmt] | options | {"partitionOverwriteMode": "dynamic"}
    )
    df.write.save(path, fmt, mode, list(partition_by), **write_options)


def read_written(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist.

    All columns, including partition columns, are returned in ``schema`` order.
    """
    empty_df = spark.createDataFrame([], schema).limit(0)
    if not Location(spark, path).exists():
        return empty_df
    return (
        spark.read.schema(schema).parquet(path).select(*map(quoted, empty_df.columns))
    )


@dataclass(frozen=True)
class Generation:
    """Export files for one schema version of a source, with a map of old to new column names."""

    path: str
    fmt: str
    schema: Schema
    renamed: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        df = read_files(spark, self.path, self.fmt, self.schema)
        return df.withColumnsRenamed(dict(self.renamed))


def read_generations(
    spark: SparkSession, generations: Mapping[int | str, Generation], label_col: str
) -> DataFrame:
    """Read files whose format and schema evolved over time and union them by column name.

    Columns missing from a generation are null, and conflicting types raise an error.
    """
    tables = {
        label: generation.read(spark) for label, generation in generations.items()
    }
    return union_sources(tables, label_col)
