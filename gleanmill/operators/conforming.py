"""Conform raw string columns to a standard schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanmill.functions import forms
from gleanmill.functions.columns import (
    ColumnOrName,
    alias_columns,
    matching_condition_names,
    evaluate_once,
)
from gleanmill.functions.text import trim_to_null

NULL_TOKENS = ("N/A", "NULL")


@dataclass(frozen=True)
class Field:
    """The source column, parser and default for missing values of one target column."""

    source: str
    form: forms.ValueParser = forms.text
    default: Any = None


def conform(
    df: DataFrame,
    mapping: Mapping[str, Field],
    keep: Sequence[ColumnOrName] = (),
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Rename, trim and cast string columns; ``keep`` lists columns to pass through.

    Nulls, blanks and null tokens are replaced with the field's default. Any other value that
    fails to parse becomes null, and its column is listed in ``cast_errors``.
    """
    trim_exprs = {
        name: trim_to_null(field.source, null_tokens) for name, field in mapping.items()
    }
    trimmed = F.col("_texts")
    parsed = F.col("_values")
    parse_exprs = {name: field.form(trimmed[name]) for name, field in mapping.items()}
    output_cols = {
        name: F.when(trimmed[name].isNull(), F.lit(field.default)).otherwise(
            parsed[name]
        )
        for name, field in mapping.items()
    }
    cast_errors = matching_condition_names(
        {name: trimmed[name].isNotNull() & parsed[name].isNull() for name in mapping}
    )
    return (
        df.withColumn("_texts", evaluate_once(F.struct(*alias_columns(trim_exprs))))
        .withColumn("_values", evaluate_once(F.struct(*alias_columns(parse_exprs))))
        .select(*keep, *alias_columns(output_cols), cast_errors.alias("cast_errors"))
    )
