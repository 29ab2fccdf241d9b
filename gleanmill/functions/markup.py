"""Extract titles, text, links and table cells from possibly malformed HTML.

Every pattern consumes comments, scripts, styles and whole tags from left to right, so markup
embedded in them is never treated as page markup. Quantifiers are possessive and unclosed
constructs extend to the end of the page, which prevents backtracking on malformed input.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanmill.functions.columns import ColumnOrName, let, nesting_depths, array_indices
from gleanmill.functions.entities import decode_entities
from gleanmill.functions.text import squeeze_space, strip_space

_FLAGS = "(?is)"
_NAME_END = r"(?=[\s/>]|\z)"
# Matches a tag's attributes and closing bracket. Quoted values may contain ">".
_TAG_REST = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+(?:>|\z)"""
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""


def _start_tag(names: str) -> str:
    return f"<(?:{names}){_NAME_END}{_TAG_REST}"


def _tag_prefix(names: str) -> str:
    """Build a regex for the beginning of a start or end tag."""
    return f"</?(?:{names}){_NAME_END}"


def _raw_text(name: str) -> str:
    """Build a regex for an element's raw text content, up to its end tag."""
    return rf"(?:[^<]++|(?!</{name}{_NAME_END})<)*+"


def _raw_element(name: str) -> str:
    return _start_tag(name) + _raw_text(name)


def _attribute_value_prefix(tag: str, attribute: str) -> str:
    """Build a regex for a start tag up to the value of the first occurrence of ``attribute``."""
    other_attribute = rf"(?!{attribute}[\s/=>])[^\s/>][^\s/=>]*+(?:\s*+=\s*+{_VALUE})?+"
    return rf"<{tag}(?=[\s/])(?:[\s/]++|{other_attribute})*+{attribute}\s*+=\s*+"


_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\z))"
_DECLARATION = r"<(?:[!?]|/(?![a-z]|\z))[^>]*+>?"
_TAG = f"</?[a-z]{_TAG_REST}"
# Matches any single construct that is not visible page text.
_MARKUP = "(?=<)(?:{})".format(
    "|".join(
        [_COMMENT, *map(_raw_element, ["script", "style", "title"]), _TAG, _DECLARATION]
    )
)

_ROW_BOUNDARY = _tag_prefix("tr|thead|tbody|tfoot|table")
_TABLE_PART = _tag_prefix("td|th|tr|thead|tbody|tfoot|table")
# A cell extends to its table's next structural tag, and a row is a sequence of consecutive cells.
_CELL = rf"{_start_tag('td|th')}(?:[^<]++|(?!{_TABLE_PART})<)*+"
_ROW = rf"{_CELL}(?:[^<]++|{_CELL}|(?!{_ROW_BOUNDARY})<)*+"


def _clean_text(text: Column) -> Column:
    return let(
        squeeze_space(decode_entities(text)),
        lambda cleaned: F.when(cleaned != "", cleaned),
    )


def _close_unclosed_titles(html: ColumnOrName) -> Column:
    """Insert a missing ``</title>`` at the end of the head, or else at the end of the page."""
    closed_prefix = rf"(?:\A.*</title{_NAME_END})?+"
    unclosed_title = rf"<title{_NAME_END}.*?(?=<(?:/head|body){_NAME_END}|\z)"
    return F.regexp_replace(
        html, rf"{_FLAGS}\G{closed_prefix}.*?{unclosed_title}", "$0</title>"
    )


def page_title(html: ColumnOrName) -> Column:
    """Return the text of the first title element, or null if it is missing or blank."""
    start_tag = _start_tag("title")
    pattern = rf"{_FLAGS}\A(?:[^<]++|(?!{start_tag})(?:{_MARKUP}|<))*+{start_tag}({_raw_text('title')})"
    return _clean_text(F.regexp_extract(_close_unclosed_titles(html), pattern, 1))


def page_text(html: ColumnOrName) -> Column:
    """Extract the text outside titles, scripts, styles and comments, replacing tags with spaces."""
    return _clean_text(
        F.regexp_replace(_close_unclosed_titles(html), f"{_FLAGS}(?:{_MARKUP})++", " ")
    )


def link_addresses(html: ColumnOrName) -> Column:
    """Extract the decoded and trimmed ``href`` of every ``a`` element, in document order."""
    pattern = (
        f"{_FLAGS}{_attribute_value_prefix('a', 'href')}({_VALUE}){_TAG_REST}|{_MARKUP}"
    )
    hrefs = F.array_remove(
        F.regexp_extract_all(_close_unclosed_titles(html), F.lit(pattern), 1), ""
    )

    def clean_href(href: Column) -> Column:
        unquoted = F.regexp_replace(href, r"""(?s)\A(["'])(.*)\1\z""", "$2")
        return strip_space(decode_entities(unquoted, in_attribute=True))

    return F.transform(hrefs, clean_href)


def table_rows(html: ColumnOrName, table_class: str) -> Column:
    """Extract the ``td`` markup for each row of the tables whose class is exactly ``table_class``.

    Rows are ordered by start position, and tables may be nested to any depth. An unclosed cell or
    row ends where the next one begins. A nested table is included in its parent cell's text; if
    unclosed, it ends where the next table of this class begins.
    """
    class_pattern = f"(?-i:{re.escape(table_class)})"
    start_pattern = (
        _attribute_value_prefix("table", "class")
        + rf"""(?:"{class_pattern}"|'{class_pattern}'|{class_pattern}(?=[\s>]))"""
    )

    def extract_rows(segments: Column) -> Column:
        target_tables = F.filter(
            _tables(segments), lambda table: segments[table[0]]["is_wanted"]
        )
        rows = F.flatten(
            F.transform(
                target_tables, lambda table: _extract_indexed_rows(segments, table)
            )
        )
        return F.sort_array(rows)["markup"]

    def extract_data_cells(row: Column) -> Column:
        cells = F.regexp_extract_all(row, F.lit(f"{_FLAGS}(?=<td)({_CELL})|{_CELL}"), 1)
        return F.array_remove(cells, "")

    return F.transform(
        let(_split_table_segments(html, start_pattern), extract_rows),
        extract_data_cells,
    )


def _split_table_segments(html: ColumnOrName, target_pattern: str) -> Column:
    """Split the page's text and table markup into segments before each table start and end tag.

    ``n_following`` counts the segments between the current one and the next marked ``is_wanted``.
    """
    table_tag = f"{_TABLE_PART}{_TAG_REST}"
    stripped_html = F.regexp_replace(
        _close_unclosed_titles(html), f"{_FLAGS}({table_tag})|{_MARKUP}", "$1"
    )
    # Tables can only nest inside cells. Elsewhere, a new table implicitly closes the open one.
    outside_cell = (
        rf"(?!<(?:td|th|/table){_NAME_END}){table_tag}(?:[^<]++|(?!{_TABLE_PART})<)*+"
    )
    stripped_html = F.regexp_replace(
        stripped_html, f"{_FLAGS}(?=<){outside_cell}(?=<table{_NAME_END})", "$0</table>"
    )

    def annotate_segments(chunk_index: Column, segments: Column) -> Column:
        return F.transform(
            segments,
            lambda markup, segment_index: F.struct(
                markup.alias("markup"),
                (~markup.startswith("</")).alias("opens"),
                ((chunk_index > 0) & (segment_index == 0)).alias("is_wanted"),
                (F.size(segments) - segment_index - 1).alias("n_following"),
            ),
        )

    def split_chunk(chunk: Column, chunk_index: Column) -> Column:
        segments = F.split(chunk, f"{_FLAGS}(?={_tag_prefix('table')})")
        return let(segments, lambda bound: annotate_segments(chunk_index, bound))

    chunks = F.split(
        F.concat(F.lit("</table>"), stripped_html), f"{_FLAGS}(?={target_pattern})"
    )
    return F.flatten(F.transform(chunks, split_chunk))


def _tables(segments: Column) -> Column:
    """Return each table's segment indices: its opening segment and one after each nested table.

    A table's segments are contiguous once sorted by depth.
    """

    def group_by_table(sorted_segments: Column) -> Column:
        def is_table_start(rank: Column) -> Column:
            is_deeper = ~sorted_segments[rank]["depth"].eqNullSafe(
                F.get(sorted_segments, rank - 1)["depth"]
            )
            return is_deeper | segments[sorted_segments[rank]["at"]]["opens"]

        def slice_indices(start: Column, end: Column) -> Column:
            return F.slice(
                sorted_segments,
                start + 1,
                F.coalesce(end, F.size(sorted_segments)) - start,
            )["at"]

        table_starts = F.filter(array_indices(sorted_segments), is_table_start)
        return let(
            table_starts,
            lambda starts: F.zip_with(
                starts, F.slice(starts, 2, F.size(starts)), slice_indices
            ),
        )

    indexed_depths = F.transform(
        nesting_depths(segments["opens"]),
        lambda depth, index: F.struct(depth.alias("depth"), index.alias("at")),
    )
    return let(F.sort_array(indexed_depths), group_by_table)


def _extract_indexed_rows(segments: Column, segment_indices: Column) -> Column:
    """Return a table's rows as structs of starting segment index, row index and ``markup``."""

    def build_segment_markup(segment_index: Column, position: Column) -> Column:
        n_unclosed = F.when(
            F.get(segments, segment_index + 1)["opens"],
            segments[segment_index]["n_following"],
        )
        n_nested = F.coalesce(
            F.get(segment_indices, position + 1) - segment_index - 1,
            n_unclosed,
            F.lit(0),
        )
        nested_markup = F.array_join(
            F.slice(segments, segment_index + 2, n_nested)["markup"], ""
        )
        segment_markup = F.regexp_replace(
            segments[segment_index]["markup"], rf"\A{_TAG_REST}", ""
        )
        # Embed the segment index in each cell's start tag.
        indexed_tag = F.format_string("$1 %s>", segment_index)
        return F.concat(
            F.regexp_replace(
                segment_markup, f"{_FLAGS}(<t[dh]){_NAME_END}{_TAG_REST}", indexed_tag
            ),
            F.regexp_replace(nested_markup, f"{_FLAGS}{_TABLE_PART}{_TAG_REST}", ""),
        )

    def build_indexed_row(row: Column, row_index: Column) -> Column:
        segment_index = F.regexp_extract(row, "[0-9]+", 0).try_cast("int")
        return F.struct(
            segment_index.alias("at"), row_index.alias("number"), row.alias("markup")
        )

    content = F.array_join(F.transform(segment_indices, build_segment_markup), "")
    return F.transform(
        F.regexp_extract_all(content, F.lit(_FLAGS + _ROW), 0), build_indexed_row
    )


def cell_text(cell: Column) -> Column:
    """Extract a cell's text by removing tags, decoding entities and trimming whitespace."""
    return strip_space(decode_entities(F.regexp_replace(cell, _FLAGS + _TAG, "")))
