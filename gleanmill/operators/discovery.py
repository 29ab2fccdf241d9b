"""Schema discovery for JSON string columns."""

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanmill.functions.columns import all_not_null
from gleanmill.functions.json_values import OUTLINE_TOKEN, outline


def _extract_typed_paths(outline_col: Column) -> Column:
    """Extract the distinct (path, JSON type) pairs from an arbitrarily nested JSON outline."""
    token_types = {
        "{": "object",
        "[": "array",
        '""': "string",
        "0": "number",
        "null": "null",
    }
    token_types |= dict.fromkeys(["true", "false"], "boolean")
    closing_tokens = {"{": "}", "[": "]"}
    match_token = re.compile(OUTLINE_TOKEN).match

    # Nested functions are pickled by value, so executors do not need this package installed.
    def parse_outline(document):
        typed_paths = set()
        stack = [("$", None)]
        position = 0
        previous_token = ","
        while match := match_token(document, position):
            (name, token), (path, closing_token) = match.groups(), stack[-1]
            expects_value = previous_token == "," or previous_token in closing_tokens
            if (
                token in token_types
                and expects_value
                and bool(name) == (closing_token == "}")
            ):
                if name:
                    path += "." + json.loads(name).encode(errors="replace").decode()
                elif closing_token:
                    path += "[]"
                typed_paths.add((path, token_types[token]))
                if token in closing_tokens:
                    stack.append((path, closing_tokens[token]))
            elif token == closing_token and previous_token != "," and not name:
                stack.pop()
            elif token != "," or expects_value or name or not closing_token:
                break
            position, previous_token = match.end(), token
        is_complete = typed_paths and position == len(document) and len(stack) == 1
        return list(typed_paths) if is_complete else [("$", "invalid")]

    return F.udf(
        parse_outline, "array<struct<path: string, json_type: string>>", useArrow=True
    )(outline_col)


def discover_fields(
    df: DataFrame, json_col: str, id_col: str, time_col: str
) -> DataFrame:
    """Return ``n_rows``, ``first_seen`` and ``last_seen`` for each ``path`` and ``json_type``.

    Paths look like ``$.app.version`` and ``$.tags[]``. A string that is not a single complete JSON
    value is reported as type ``invalid`` at ``$``. Duplicate rows with the same id count once.
    Documents are first reduced to structural outlines, so their values are never shuffled and the
    Python UDF runs once per distinct outline rather than once per row.
    """
    outlines = (
        df.filter(all_not_null(json_col))
        .select(id_col, time_col, outline(json_col).alias("outline"))
        .distinct()
        .groupBy("outline")
        .agg(
            F.count("*").alias("n"),
            F.min(time_col).alias("first"),
            F.max(time_col).alias("last"),
        )
    )
    return (
        outlines.select(
            "n", "first", "last", F.inline_outer(_extract_typed_paths(F.col("outline")))
        )
        .groupBy("path", "json_type")
        .agg(
            F.sum("n").alias("n_rows"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )
