"""Readers and writers for files, databases, published tables and source tables."""

from gleanmill.sources.catalog import SCHEMAS, read_table, spread
from gleanmill.sources.files import (
    FORMATS,
    Generation,
    read_files,
    read_generations,
    read_written,
    write_table,
)
from gleanmill.sources.published import (
    Retention,
    TableSet,
    is_published,
    publish,
    read_published,
)

__all__ = [
    "FORMATS",
    "SCHEMAS",
    "Generation",
    "Retention",
    "TableSet",
    "is_published",
    "publish",
    "read_files",
    "read_generations",
    "read_published",
    "read_table",
    "read_written",
    "spread",
    "write_table",
]
