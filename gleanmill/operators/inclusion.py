"""Inclusion dependency discovery: find candidate join keys across tables by value overlap."""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructType

from gleanmill.functions.columns import all_not_null, quoted
from gleanmill.operators.union import union_by_name

_KEY_TYPES = (LongType, StringType)
_DIGEST_BYTES = 32


def find_inclusions(
    tables: Mapping[str, DataFrame], min_containment: float = 0.5
) -> DataFrame:
    """Find bigint or string column pairs where ``to_column`` contains many ``from_column`` values.

    Columns are identified by table and path, including those nested in structs and arrays. Non-null
    values are compared exactly, with integers cast to strings. Each pair has the distinct counts
    ``n_from``, ``n_to`` and ``n_shared``, the ``containment`` (``n_shared / n_from``),
    ``n_unmatched`` (values an inner join would drop, including duplicates) and ``to_is_unique``
    (true if the join cannot fan out).

    No pairwise joins are needed. Each table is scanned once and columns are collected per distinct
    value, so the cost scales with the data size rather than the number of column pairs.
    """
    column_names = []
    table_ids = []
    unpivoted_dfs = []
    for table_id, (table, df) in enumerate(tables.items()):
        column_structs = []
        for field in df.schema:
            for path, values in _iter_candidate_keys(
                F.array(quoted(field.name)), field.dataType
            ):
                column_structs.append(
                    F.struct(
                        F.lit(len(column_names)).alias("column"), values.alias("values")
                    )
                )
                column_names.append(".".join([table, field.name, *path]))
                table_ids.append(table_id)
        if column_structs:
            unpivoted_dfs.append(df.select(F.inline(F.array(*column_structs))))

    value = F.col("value")
    n_rows = F.sum("n_rows").alias("n_rows")
    # Hash long strings before the shuffle. Unhashed values are too short to collide with a digest.
    is_short = F.octet_length(value) < _DIGEST_BYTES
    shuffle_key = F.when(is_short, value.cast("binary")).otherwise(
        F.unhex(F.sha2(value, 256))
    )
    overlaps = (
        union_by_name(unpivoted_dfs)
        .select("column", F.explode("values").alias("value"))
        .filter(all_not_null("value"))
        .groupBy("column", shuffle_key.alias("value"))
        .agg(F.count("*").alias("n_rows"))
        .groupBy("value")
        .agg(F.collect_list(F.struct("column", "n_rows")).alias("holders"))
        .select(F.inline("holders"), F.col("holders.column").alias("others"))
        .withColumn("other", F.explode("others"))
        .groupBy("column", "other")
        .agg(F.count("*").alias("n_shared"), n_rows)
    )

    # A column's overlap with itself gives its totals.
    def get_total(measure: str, side: str) -> Column:
        self_overlap = F.when(F.col("column") == F.col("other"), F.col(measure))
        return F.max(self_overlap).over(Window.partitionBy(side))

    return (
        overlaps.select(
            F.lit(column_names)[F.col("column")].alias("from_column"),
            F.lit(column_names)[F.col("other")].alias("to_column"),
            get_total("n_shared", "column").alias("n_from"),
            get_total("n_shared", "other").alias("n_to"),
            "n_shared",
            (F.col("n_shared") / get_total("n_shared", "column")).alias("containment"),
            (get_total("n_rows", "column") - F.col("n_rows")).alias("n_unmatched"),
            (get_total("n_rows", "other") == get_total("n_shared", "other")).alias(
                "to_is_unique"
            ),
            (
                F.lit(table_ids)[F.col("column")] != F.lit(table_ids)[F.col("other")]
            ).alias("is_foreign"),
        )
        .filter(F.col("is_foreign") & (F.col("containment") >= min_containment))
        .drop("is_foreign")
    )


def _iter_candidate_keys(
    values: Column, data_type: DataType
) -> Iterator[tuple[list[str], Column]]:
    """Yield the path and string values of each candidate key in an array of ``data_type``."""
    if isinstance(data_type, _KEY_TYPES):
        yield [], values.cast("array<string>")
    elif isinstance(data_type, ArrayType):
        yield from _iter_candidate_keys(
            F.flatten(F.array_compact(values)), data_type.elementType
        )
    elif isinstance(data_type, StructType):
        for field in data_type:
            for path, key_values in _iter_candidate_keys(
                values[field.name], field.dataType
            ):
                yield [field.name, *path], key_values
