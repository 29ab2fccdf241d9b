"""Parse raw CSV, JSON and XML records into typed fields."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanmill.functions.columns import (
    concat_matching_names,
    alias_columns,
    evaluate_once,
)
from gleanmill.functions.forms import ValueParser
from gleanmill.functions.records import (
    parse_csv_fields,
    parse_json_fields,
    parse_xml_fields,
)


def parse_records(
    df: DataFrame,
    col: str,
    fmt: Column | str,
    schema: Mapping[str, ValueParser],
    xml_root: str = "record",
) -> DataFrame:
    """Parse the records in ``col`` of a batch or streaming DataFrame, keeping every row.

    ``fmt`` is ``csv``, ``json`` or ``xml``, or a column holding each row's format. ``schema`` maps
    each field to its parser, in CSV column order. Missing and empty fields become null and are not
    errors. In addition to the fields, the result has an ``is_malformed`` flag and an error message
    in ``fault``. All fields of a malformed record are null.
    """
    raw, field_names = F.col(col), list(schema)
    fmt = F.lit(fmt) if isinstance(fmt, str) else fmt
    raw_fields = (
        F.when(fmt == "csv", parse_csv_fields(raw, field_names))
        .when(fmt == "json", parse_json_fields(raw, field_names))
        .when(fmt == "xml", parse_xml_fields(raw, field_names, xml_root))
    )
    raw_values = {
        name: F.nullif(F.col("_texts")[i], F.lit(""))
        for i, name in enumerate(field_names)
    }
    parsed_values = F.struct(
        *alias_columns(
            {name: parser(raw_values[name]) for name, parser in schema.items()}
        )
    )
    invalid_flags = {
        name: raw_values[name].isNotNull() & F.col("_values")[name].isNull()
        for name in field_names
    }
    error_message = (
        F.when(raw.isNull() | (raw == ""), "empty record")
        .when(fmt.isNull() | ~fmt.isin("csv", "json", "xml"), "unknown format")
        .when(F.col("_texts").isNull(), F.concat(F.lit("broken "), fmt))
        .otherwise(
            F.concat(F.lit("invalid "), concat_matching_names(invalid_flags, ", "))
        )
    )
    is_malformed = F.col("fault").isNotNull()
    return (
        df.withColumn("_texts", evaluate_once(raw_fields))
        .withColumn("_values", evaluate_once(parsed_values))
        .withColumn("fault", evaluate_once(error_message))
        .withColumn("is_malformed", is_malformed)
        .withColumns(
            {
                name: F.when(~is_malformed, F.col("_values")[name])
                for name in field_names
            }
        )
        .drop("_texts", "_values")
    )
