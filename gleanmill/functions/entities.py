"""Decoding of HTML character entities."""

import html
import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanmill.functions.columns import let

_NAMED_ENTITIES = {
    name: character for name, character in html5.items() if name.endswith(";")
}
# The oldest entities, such as &amp and &nbsp, are also understood without their semicolon.
_LEGACY_ENTITIES = {
    name: character for name, character in html5.items() if not name.endswith(";")
}
# HTML reads these code points as Windows-1252.
_CONTROL_CODES = range(0x80, 0xA0)


def _map_literal(entries: dict[str, str]) -> Column:
    return F.from_json(
        F.lit(json.dumps(entries, ensure_ascii=False)), "map<string,string>"
    )


def _decode_code_point(number: Column) -> Column:
    """The character for a decimal or ``x``-prefixed hexadecimal code point."""
    hexadecimal = F.regexp_extract(number, r"\A[xX]0*(\w{1,6})\z", 1)
    digits = F.when(hexadecimal != "", F.conv(hexadecimal, 16, 10)).otherwise(number)

    def decode(code: Column) -> Column:
        is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        encoded = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code), 8, "0")))
        return F.when(is_valid, F.decode(encoded, "UTF-32")).otherwise(
            "\N{REPLACEMENT CHARACTER}"
        )

    return F.translate(
        let(digits.try_cast("int"), decode),
        "".join(map(chr, _CONTROL_CODES)),
        "".join(html.unescape(f"&#{code};") for code in _CONTROL_CODES),
    )


def decode_entities(text: Column, in_attribute: bool = False) -> Column:
    """The text with its named and numeric entities decoded once.

    In an attribute, a name without a semicolon is left alone if it reads like a URL parameter,
    as in ``?a=1&copy=2``.
    """
    bare_names = "|".join(sorted(_LEGACY_ENTITIES, key=len, reverse=True))
    bare_end = "(?![=A-Za-z0-9])" if in_attribute else ""
    # A map is searched from its start, so the everyday entities go first.
    everyday = {
        name: _NAMED_ENTITIES[name] for name in ("amp;", "nbsp;", "lt;", "gt;", "quot;")
    }
    readings = [
        (
            r"&([A-Za-z][A-Za-z0-9]*+;)",
            lambda name: _map_literal(everyday | _NAMED_ENTITIES)[name],
        ),
        (r"&#([0-9]++|[xX][0-9a-fA-F]++);?", _decode_code_point),
        (
            rf"&({bare_names}){bare_end}",
            lambda name: _map_literal(_LEGACY_ENTITIES)[name],
        ),
    ]

    def decode_start(piece: Column) -> Column:
        attempts = []
        for pattern, meaning in readings:
            start = rf"\A{pattern}"
            character = meaning(F.regexp_extract(piece, start, 1))
            rest = F.regexp_replace(piece, start, "")
            attempts.append(F.when(piece.rlike(start), F.concat(character, rest)))
        return F.coalesce(*attempts, piece)

    def decode(whole: Column) -> Column:
        pieces = F.transform(F.split(whole, "(?=&)"), decode_start)
        return F.when(whole.contains("&"), F.array_join(pieces, "")).otherwise(whole)

    return let(text, decode)
