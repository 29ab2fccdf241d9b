"""Unions of DataFrames with different schemas."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanmill.errors import SchemaConflictError


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_sources(sources: Mapping[int | str, DataFrame], source_col: str) -> DataFrame:
    """Union sources by column name, keeping duplicates and labelling each row in ``source_col``.

    Raises ``SchemaConflictError`` if a column's type differs between sources. Spark would cast it
    implicitly, which can lose precision or change how values compare.
    """
    if not sources:
        raise ValueError("there are no sources to stack")
    first_seen = {}
    for label, df in sources.items():
        for name, data_type in df.dtypes:
            if name.lower() == source_col.lower():
                raise SchemaConflictError(f"{label} already has a column named {name}")
            other_label, other_type = first_seen.setdefault(
                name.lower(), (label, data_type)
            )
            if other_type != data_type:
                raise SchemaConflictError(
                    f"{name} is {other_type} in {other_label} but {data_type} in {label}"
                )
    return union_by_name(
        df.select(F.lit(label).alias(source_col), "*") for label, df in sources.items()
    )
