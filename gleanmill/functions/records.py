"""Parse a single CSV, JSON or XML record into string fields.

Each parser returns an array with one element per field name, or null for a malformed record.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from gleanmill.functions.columns import all_of, let
from gleanmill.functions.json_values import parse_object_members, quote_numbers

_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "_damaged",
}
_XML_MISC = r"(?:\s++|<!--.*?-->|<\?.*?\?>)*+"


def parse_csv_fields(raw: Column, names: Sequence[str]) -> Column:
    """Parse a CSV record with exactly one field per name, each optionally double-quoted.

    ``from_csv`` is unsuitable because it accepts records truncated inside a quoted field.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    is_valid = raw.rlike(rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z")
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), raw), F.lit(f",({_CSV_FIELD})"), 1
    )
    simple_split = F.when(~raw.contains('"'), F.split(raw, ","))
    fields = simple_split.when(is_valid, F.transform(raw_fields, unquote))
    return let(fields, lambda values: F.when(F.size(values) == len(names), values))


def parse_json_fields(raw: Column, names: Sequence[str]) -> Column:
    """Parse fields from one complete JSON object. Each must be a string, number, null or absent."""

    def extract_values(members: Column) -> Column:
        values = [members[name] for name in names]
        are_scalars = all_of(
            value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")
            for value in values
        )
        strings = F.array(*[value.cast("string") for value in values])
        return F.when(members.isNotNull() & are_scalars, strings)

    return let(
        let(quote_numbers(raw), lambda text: parse_object_members(text, names)),
        extract_values,
    )


def _escape_case_collisions(xml: Column, names: Sequence[str]) -> Column:
    """Add a suffix to element names that would collide because ``from_xml`` is case-insensitive."""
    known_names = "|".join(map(re.escape, names))
    colliding_tag = (
        rf"</?(?!(?:{known_names})[\s/>])(?iu:{known_names}|_damaged)(?=[\s/>])"
    )
    non_tag_content = (
        r"[^<]++|<!\[CDATA\[.*?(?:]]>|\z)|<!--.*?(?:-->|\z)|<\?.*?(?:\?>|\z)"
    )
    return F.regexp_replace(
        xml,
        rf"(?s)\G(?:{non_tag_content}|(?!{colliding_tag})<)*+{colliding_tag}",
        "$0-other",
    )


def parse_xml_fields(raw: Column, names: Sequence[str], root: str) -> Column:
    """Parse the named children of one complete ``root`` element.

    ``from_xml`` neither validates the root's name nor reads past its end tag, so the record is
    parsed as the only child of a wrapper element.
    """
    record_schema = StructType([StructField(name, StringType()) for name in names])
    envelope_schema = (
        StructType().add(root, ArrayType(record_schema)).add("_damaged", StringType())
    )
    tag = re.escape(root)
    is_standalone_root = raw.rlike(
        rf"(?s)\A{_XML_MISC}<{tag}(?=[\s/>])(?:[^>]*/>|.*</{tag}\s*>){_XML_MISC}\z"
    )
    body = _escape_case_collisions(
        F.regexp_replace(raw, r"\A<\?xml\s[^>]*\?>", ""), [root, *names]
    )
    wrapped = F.concat(F.lit("<_envelope>"), body, F.lit("</_envelope>"))

    def extract_values(parsed: Column) -> Column:
        is_valid = parsed["_damaged"].isNull() & (F.size(parsed[root]) == 1)
        return F.when(is_valid, F.array(*[parsed[root][0][name] for name in names]))

    return F.when(
        is_standalone_root,
        let(F.from_xml(wrapped, envelope_schema, _XML_OPTIONS), extract_values),
    )
