"""Strict JSON parsing and value extraction.

Spark's JSON functions accept trailing garbage and can coerce any value to a string. These helpers
require exactly one complete object and distinguish between strings, numbers and booleans.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from gleanmill.functions.columns import ColumnOrName, as_column, let, nesting_depths

_UNLIMITED_DEPTH = 2**31 - 1
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damaged",
    "maxNumLen": str(_UNLIMITED_DEPTH),
}
# Spark builds variants recursively, so deeper documents use the fallback parser.
_SAFE_DEPTH = 64
# A random sentinel key that will not collide with member names in the input.
_END_MARKER = uuid.uuid4().hex

# Token patterns from RFC 8259.
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_SPACE = r"[ \t\r\n]*+"
_COLON = f"{_SPACE}:"
_OUTLINE_SYMBOL = r'""|0|true|false|null|[\[\]{},]'
# Matches one ``outline`` token, optionally preceded by its member name.
OUTLINE_TOKEN = f"{_SPACE}(?:({_STRING}){_COLON}{_SPACE})?({_OUTLINE_SYMBOL}){_SPACE}"


def parse_object_members(
    text: ColumnOrName,
    names: Sequence[str],
    arrays: Sequence[str] = (),
    objects: Mapping[str, Sequence[str]] | None = None,
) -> Column:
    """Parse the named members into a struct; null unless the input is one object, of any depth.

    ``names`` are parsed as variants, ``arrays`` as arrays of variants, and ``objects`` as structs
    of the listed variant fields. Variants are intended for scalars: for a container, only the type
    is reliable. A member that does not match its requested type is null; others are unaffected.
    """

    def build_variant_fields(field_names: Sequence[str]) -> list[StructField]:
        return [StructField(name, VariantType()) for name in field_names]

    nested_types = dict.fromkeys(arrays, ArrayType(VariantType()))
    nested_types |= {
        name: StructType(build_variant_fields(child_names))
        for name, child_names in (objects or {}).items()
    }
    scalar_fields = build_variant_fields(names)
    nested_fields = [StructField(*entry) for entry in nested_types.items()]
    text = as_column(text)

    def parse_nested_separately(parsed_scalars: Column) -> Column:
        truncated = _truncate_to_depth(text, 2)
        members = [parsed_scalars[name] for name in names]
        members += [
            _parse_object(truncated, [field])[field.name] for field in nested_fields
        ]
        return F.struct(
            *[
                member.alias(name)
                for member, name in zip(members, [*names, *nested_types])
            ]
        )

    # Single-pass parsing fails if a member is too deep, has the wrong type or has duplicate keys.
    is_valid = _parse_object(text, [], _UNLIMITED_DEPTH).isNotNull()
    fallback = let(
        _parse_object(_truncate_to_depth(text, 1), scalar_fields),
        parse_nested_separately,
    )
    return F.coalesce(
        _parse_object(text, scalar_fields + nested_fields), F.when(is_valid, fallback)
    )


def _parse_object(
    text: Column, fields: list[StructField], max_depth: int = _SAFE_DEPTH
) -> Column:
    """Parse the given fields, or return null unless the input is exactly one JSON object.

    The parser stops after the first value, so the input is wrapped in an array and followed by an
    end marker. The marker is the second element only if the input contains exactly one value.
    """
    element_schema = StructType([*fields, StructField(_END_MARKER, BooleanType())])
    envelope_schema = (
        StructType()
        .add(_END_MARKER, ArrayType(element_schema))
        .add("_damaged", StringType())
    )
    wrapped = F.concat(
        F.lit(f'{{"{_END_MARKER}":['), text, F.lit(f',{{"{_END_MARKER}":true}}]}}')
    )

    def unwrap(parsed: Column) -> Column:
        record = F.get(parsed[_END_MARKER], 0)
        marker = F.get(parsed[_END_MARKER], 1)
        is_valid = (
            parsed["_damaged"].isNull() & record.isNotNull() & marker[_END_MARKER]
        )
        return F.when(
            is_valid,
            F.struct(*[record[field.name].alias(field.name) for field in fields]),
        )

    options = _STRICT_JSON_OPTIONS | {"maxNestingDepth": str(max_depth)}
    return let(F.from_json(wrapped, envelope_schema, options), unwrap)


def _truncate_to_depth(text: Column, max_depth: int) -> Column:
    """Empty all arrays and objects nested deeper than ``max_depth`` in a valid JSON container."""

    def is_opening(segment: Column) -> Column:
        return F.substring(segment, 1, 1).isin("[", "{")

    def truncate_segment(segment: Column, depth: Column) -> Column:
        should_empty = is_opening(segment) & (depth == max_depth + 1)
        return F.when(depth <= max_depth, segment).when(
            should_empty, F.substring(segment, 1, 1)
        )

    def truncate_and_join(segments: Column) -> Column:
        depths = nesting_depths(F.transform(segments, is_opening))
        return F.array_join(F.zip_with(segments, depths, truncate_segment), "")

    segment_pattern = rf'[\[\]{{}}](?:{_STRING}|[^"\[\]{{}}]++)*+'
    return let(F.regexp_extract_all(text, F.lit(segment_pattern), 0), truncate_and_join)


def _cast_if_type(value: Column, variant_type: str) -> Column:
    return F.when(
        F.schema_of_variant(value) == variant_type, value.try_cast(variant_type)
    )


def as_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return _cast_if_type(value, "STRING")


def as_integer(value: Column) -> Column:
    """Return a variant's value if it is an integer literal that fits in 64 bits, otherwise null."""
    return _cast_if_type(value, "BIGINT")


def as_boolean(value: Column) -> Column:
    """Return a variant's value if it is a JSON boolean, otherwise null."""
    return _cast_if_type(value, "BOOLEAN")


def get_string_member(text: ColumnOrName, name: str) -> Column:
    """Return a top-level member of a JSON object, or null if it is missing or not a string."""
    text = as_column(text)
    may_have_member = text.contains(f'"{name}"') | text.contains("\\")
    return F.when(
        may_have_member, let(parse_object_members(text, [name])[name], as_string)
    )


def quote_numbers(text: ColumnOrName) -> Column:
    """Quote every JSON number so that parsing preserves its original formatting."""
    before_number = rf'(?:{_STRING}|[^"0-9-]++)*+'
    return F.regexp_replace(
        text, rf"\G({before_number})({_NUMBER})(?!{_COLON})", '$1"$2"'
    )


def outline(text: ColumnOrName) -> Column:
    """Reduce JSON to its structure by emptying string values and replacing numbers with 0.

    Keys, nesting, types and syntax errors are preserved: the outline is valid JSON if and only if
    the input is. Documents with the same structure share an outline.
    """
    before_value = rf'(?:[^"]++|{_STRING}{_COLON})*+'
    masked = F.regexp_replace(text, rf"\G({before_value}){_STRING}", '$1""')
    before_number = rf'(?:{_STRING}|[^"0-9-]++)*+'
    return F.regexp_replace(masked, rf"\G({before_number}){_NUMBER}", "$1 0 ")
