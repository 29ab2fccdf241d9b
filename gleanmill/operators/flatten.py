"""Flatten nested structs and arrays into columns and rows."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from gleanmill.errors import SchemaConflictError
from gleanmill.functions.columns import quoted


def _iter_leaf_columns(
    column: Column, name: str, data_type: DataType
) -> Iterator[tuple[str, Column]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_columns(
                column[field.name], f"{name}_{field.name}", field.dataType
            )
    else:
        yield name, column


def _check_name_collisions(names: Sequence[str]) -> None:
    collisions = [
        name for name, n in Counter(name.lower() for name in names).items() if n > 1
    ]
    if collisions:
        raise SchemaConflictError(
            f"flattening gives several columns named {', '.join(collisions)}"
        )


def _flatten_structs(df: DataFrame) -> DataFrame:
    leaves = [
        leaf
        for field in df.schema
        for leaf in _iter_leaf_columns(quoted(field.name), field.name, field.dataType)
    ]
    _check_name_collisions([name for name, _ in leaves])
    return df.select(*[column.alias(name) for name, column in leaves])


def flatten_records(
    df: DataFrame, explode: Mapping[str, str] | Sequence[str] = ()
) -> DataFrame:
    """Flatten struct fields into ``parent_child`` columns and explode the named arrays into rows.

    ``explode`` lists arrays by their flattened name, outermost first. It may also map each array to
    a position column name, which defaults to ``<array>_no``. A null or empty array preserves its
    parent row. Column name collisions raise ``SchemaConflictError``.
    """
    if not isinstance(explode, Mapping):
        explode = {array_col: f"{array_col}_no" for array_col in explode}
    df = _flatten_structs(df)
    for array_col, position_col in explode.items():
        if array_col not in df.columns:
            raise ValueError(
                f"no column {array_col!r} to explode among {', '.join(df.columns)}"
            )
        _check_name_collisions([*df.columns, position_col])
        exploded = F.posexplode_outer(quoted(array_col)).alias(position_col, array_col)
        df = df.select(
            *[exploded if name == array_col else quoted(name) for name in df.columns]
        )
        df = _flatten_structs(df)
    return df
