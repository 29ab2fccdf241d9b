"""Render the visible text of an HTML tree with the layout of a text-mode browser."""

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

from gleanmill.llm.html_boxes import TextFlow, TableGrid, render_flow
from gleanmill.llm.html_styles import StyleIndex
from gleanmill.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    ROW_GROUP_TAGS,
    Element,
)

# A small crafted page can require gigabytes of padding. Real pages stay far below this limit.
MAX_PADDING = 16_000_000

# Elements whose content is not rendered by a browser with scripting and media support.
_INVISIBLE_TAGS = frozenset(
    """audio canvas datalist iframe noembed noframes noscript rp script style template title
    video""".split()
)
_INVISIBLE_SVG_TAGS = _INVISIBLE_TAGS | {"defs", "desc", "metadata"}
_LIST_TAGS = frozenset({"dir", "menu", "ol", "ul"})
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
_BLANK_LINE_TAGS = (
    HEADING_TAGS
    | _LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_INDENTED_TAGS = frozenset({"blockquote", "dd"})

# The HTML standard's limit for colspan.
_MAX_COLUMN_SPAN = 1000


class _ListNumbering:
    """Generates the bullet or number marker for each item in a list."""

    def __init__(self, element: Element):
        self._is_ordered = element.tag == "ol"
        self._step = -1 if "reversed" in element.attributes else 1
        n_items = len(element.children_named("li"))
        self._next = _parse_int(
            element.attributes.get("start"), 1 if self._step > 0 else n_items
        )

    def marker(self, item: Element) -> str:
        number = _parse_int(item.attributes.get("value"), self._next)
        self._next = number + self._step
        return f"{number}. " if self._is_ordered else "* "


class _LayoutContext(NamedTuple):
    """Layout state that an element inherits from its ancestors."""

    flow: TextFlow
    styles: StyleIndex
    is_visible: bool = True
    is_verbatim: bool = False
    never_shown: frozenset[str] = _INVISIBLE_TAGS
    numbering: _ListNumbering | None = None
    grid: TableGrid | None = None


def render(root: Element, max_padding: int = MAX_PADDING) -> str:
    """Render the visible text under ``root``. Traversal is iterative, so depth is unlimited."""
    flow = TextFlow()
    stack = [
        _layout_element(
            root, _LayoutContext(flow, StyleIndex(_iter_style_sheets(root)))
        )
    ]
    while stack:
        if child := next(stack[-1], None):
            stack.append(_layout_element(*child))
        else:
            stack.pop()
    return render_flow(flow, max_padding)


def _iter_style_sheets(root: Element) -> Iterator[Element]:
    """Yield ``style`` elements in document order, skipping the inert ones inside templates."""
    stack = [root]
    while stack:
        element = stack.pop()
        if element.tag == "style":
            yield element
        elif element.tag != "template":
            stack += [
                child
                for child in reversed(element.children)
                if not isinstance(child, str)
            ]


def _layout_element(
    element: Element, context: _LayoutContext
) -> Iterator[tuple[Element, _LayoutContext]]:
    """Lay out one element, yielding each child element and its context for the caller to handle."""
    tag = element.tag
    flow = context.flow
    style = context.styles.of(element)
    if tag in context.never_shown or _is_hidden(element, style):
        return
    child_ctx = _derive_child_context(element, style, context)
    n_breaks = _margin(tag, style, context)
    flow.separate(n_breaks)
    indent, n_markers = flow.indent, len(flow.markers)
    if tag == "br":
        flow.break_line()
    elif tag == "li" and n_breaks:
        marker = context.numbering.marker(element) if context.numbering else "* "
        flow.markers.append((indent, marker))
        flow.indent += len(marker)
    elif tag in _INDENTED_TAGS:
        flow.indent += 2

    for child in _visible_children(element):
        if not isinstance(child, str):
            yield child, child_ctx
        elif child_ctx.is_visible:
            (
                child_ctx.flow.write_verbatim
                if child_ctx.is_verbatim
                else child_ctx.flow.write
            )(child)

    # Captions and text outside cells were written to the outer flow, so they precede the rows.
    if tag == "table":
        flow.place(child_ctx.grid.box())
    flow.indent = indent
    del flow.markers[n_markers:]
    flow.separate(n_breaks)


def _is_hidden(element: Element, style: dict[str, str]) -> bool:
    if "display" in style:
        return style["display"] == "none"
    is_closed_dialog = element.tag == "dialog" and "open" not in element.attributes
    return is_closed_dialog or "hidden" in element.attributes


def _visible_children(element: Element) -> list:
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        return element.children_named("summary")[:1]
    if element.tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
        return [re.sub(r"\A\r?\n", "", children[0]), *children[1:]]
    return children


def _derive_child_context(
    element: Element, style: dict[str, str], context: _LayoutContext
) -> _LayoutContext:
    """Return the layout context for the element's children, updating the table grid if needed."""
    tag = element.tag
    if tag in _PREFORMATTED_TAGS:
        context = context._replace(is_verbatim=True)
    elif tag in _LIST_TAGS:
        context = context._replace(numbering=_ListNumbering(element))
    elif tag == "table":
        context = context._replace(grid=TableGrid(), is_verbatim=False)
    elif tag in ROW_GROUP_TAGS:
        context.grid.start_group()
    elif tag == "tr":
        context.grid.start_row()
    elif tag in CELL_TAGS:
        align = style.get("text-align") or element.attributes.get("align", "").lower()
        colspan = min(
            max(_parse_int(element.attributes.get("colspan"), 1), 1), _MAX_COLUMN_SPAN
        )
        rowspan = _parse_int(element.attributes.get("rowspan"), 1) or math.inf
        flow = context.grid.add_cell(colspan, rowspan, align)
        context = context._replace(flow=flow, numbering=None)
    elif tag in ("svg", "foreignobject"):
        context = context._replace(
            never_shown=_INVISIBLE_SVG_TAGS if tag == "svg" else _INVISIBLE_TAGS
        )
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(is_visible=style["visibility"] == "visible")
    if "white-space" in style:
        context = context._replace(
            is_verbatim=style["white-space"].startswith(("pre", "break"))
        )
    return context


def _margin(tag: str, style: dict[str, str], context: _LayoutContext) -> int:
    """Return an element's margin in line breaks: 0 if inline, 1 for a block, 2 for a blank line."""
    display = style.get(
        "display", "block" if tag in BLOCK_TAGS or tag == "option" else "inline"
    )
    if display.startswith(("inline", "contents")):
        return 0
    is_sublist = tag in _LIST_TAGS and context.numbering is not None
    return 2 if tag in _BLANK_LINE_TAGS and not is_sublist else 1


def _parse_int(text: str | None, default: int) -> int:
    match = text and re.match(r"\s*(-?[0-9]{1,9})", text)
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return the monospace width, counting wide characters as 2 and combining characters as 0."""
    if line.isascii():
        return len(line)
    base_chars = (char for char in line if not unicodedata.combining(char))
    return sum(
        1 + (unicodedata.east_asian_width(char) in ("W", "F")) for char in base_chars
    )
