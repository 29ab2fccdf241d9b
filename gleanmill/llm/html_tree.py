"""A lenient HTML parser that builds an element tree and infers omitted tags."""

import html
import itertools
import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

# Element categories from the parsing and rendering sections of the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"thead", "tbody", "tfoot"})
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
BLOCK_TAGS = (HEADING_TAGS | _TABLE_PART_TAGS).union(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main menu nav ol p pre search section
    summary table ul xmp""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_FOREIGN_TAGS = ("math", "svg")
_HTML_INTEGRATION_POINTS = "desc foreignobject mi mn mo ms mtext title".split()

# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE_TAGS | {"dir", "menu", "ol", "ul"}),
    "tr": (CELL_TAGS | {"caption", "tr"}, {"table", "template"}),
    "option": ({"option"}, {"datalist", "select"}),
    "optgroup": ({"optgroup", "option"}, {"select"}),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, {"table", "template"})),
    **dict.fromkeys(
        ROW_GROUP_TAGS | {"caption"}, (_TABLE_PART_TAGS, {"table", "template"})
    ),
}
# These tags only group other elements and are implied when omitted.
_IGNORED_TAGS = frozenset({"html", "head", "body", "colgroup"})

# As in browsers, few elements are reopened after a misnested end tag. Above this, all are closed.
_MAX_REOPENED_ELEMENTS = 32

# Unterminated markup matches to the end of the page, so no character is scanned twice.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?:[!?]|/(?![a-zA-Z]))[^>]*>?
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""", re.ASCII
)
_DECIMAL_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element(NamedTuple):
    """An HTML element with its tag, attributes and children (elements and text nodes)."""

    tag: str
    attributes: dict[str, str]
    children: list

    def children_named(self, tag: str) -> list["Element"]:
        return [
            child
            for child in self.children
            if not isinstance(child, str) and child.tag == tag
        ]


def parse_html(page: str) -> Element:
    """Parse a page into a tree rooted at an implied ``body``. Handles any string in linear time."""
    tree, position = _OpenElements(), 0
    while markup := _MARKUP.search(page, position):
        tree.add_text(_unescape(page[position : markup.start()]))
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag in _IGNORED_TAGS:
            continue
        if markup["end"]:
            tree.end(tag)
            continue
        tree.start(tag, markup["attributes"])
        if (
            tag in _RAW_TEXT_TAGS
            and tree.is_open(tag)
            and not (tag == "title" and tree.is_open("svg"))
        ):
            end_tag = rf"</(?:{tag}|svg)" if tree.is_open("svg") else f"</{tag}"
            end = (
                re.compile(rf"{end_tag}(?=[\s/>])|\Z", re.I | re.A)
                .search(page, position)
                .start()
            )
            text, position = page[position:end], end
            tree.add_text(_unescape(text) if tag == "textarea" else text)
    tree.add_text(_unescape(page[position:]))
    return tree.root


def _unescape(text: str) -> str:
    # Truncate decimal references to eight digits, which is already outside the Unicode range.
    # Thousands of digits would exceed Python's integer string conversion limit.
    return html.unescape(_DECIMAL_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(source: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(source))
    return {name.lower(): _unescape("".join(values)) for name, *values in matches}


class _OpenElements:
    """The stack of open elements, indexed by tag to avoid linear scans."""

    def __init__(self):
        self.root = Element("body", {}, [])
        self._stack = [self.root]
        self._depths = defaultdict(list)
        self._block_depths = [0]

    def is_open(self, tag: str) -> bool:
        return bool(self._depths[tag])

    def add_text(self, text: str) -> None:
        if text:
            self._stack[-1].children.append(text)

    def start(self, tag: str, attributes: str = "") -> None:
        if tag in _TABLE_PART_TAGS and not self.is_open("table"):
            return
        if tag in BLOCK_TAGS and (self.is_open("svg") or self.is_open("math")):
            while self._close(_FOREIGN_TAGS, _HTML_INTEGRATION_POINTS):
                pass
        if tag in BLOCK_TAGS and self.is_open("p"):
            self._close(["p"], _SCOPE_TAGS)
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in _TABLE_PART_TAGS:
            self._pop_to(
                self._innermost(["table", "template", "tr", *ROW_GROUP_TAGS]) + 1
            )
            if tag in CELL_TAGS and self._stack[-1].tag != "tr":
                self.start("tr")
        elif (tag == "a" and self.is_open("a")) or HEADING_TAGS >= {
            tag,
            self._stack[-1].tag,
        }:
            self.end(tag)

        element = Element(tag, _parse_attributes(attributes) if attributes else {}, [])
        self._open(element)
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and self._innermost(_FOREIGN_TAGS)
        ):
            self._pop_to(len(self._stack) - 1)

    def end(self, tag: str) -> None:
        """Close an element and its descendants. Ignore unmatched end tags other than br and p."""
        if tag == self._stack[-1].tag:
            self._pop_to(len(self._stack) - 1)
        elif tag == "br":
            self.start("br")
        elif tag == "p":
            if not self._close(["p"], _SCOPE_TAGS):
                self._stack[-1].children.append(Element("p", {}, []))
        elif tag in ("table", "template"):
            self._close([tag], ["template"])
        elif tag in _TABLE_PART_TAGS:
            self._close([tag], ["table", "template"])
        elif tag in BLOCK_TAGS or tag in _SCOPE_TAGS:
            self._close(HEADING_TAGS if tag in HEADING_TAGS else [tag], _SCOPE_TAGS)
        elif self._innermost([tag]) > self._block_depths[-1]:
            self._close([tag], _SCOPE_TAGS)
        elif tag in _FORMATTING_TAGS and self._innermost([tag]) > self._innermost(
            _SCOPE_TAGS
        ):
            self._end_across_blocks(self._innermost([tag]))

    def _end_across_blocks(self, depth: int) -> None:
        """Close a misnested formatting element and reopen the blocks that were open inside it.

        Each block's existing content is wrapped in a copy of the formatting element.
        """
        misnested = self._stack[depth]
        block_depth = self._block_depths[-1]
        nested = (
            self._stack[depth : block_depth + 1]
            if block_depth - depth <= _MAX_REOPENED_ELEMENTS
            else []
        )
        self._pop_to(depth)
        for parent, child in itertools.pairwise(nested):
            if child.tag in BLOCK_TAGS:
                parent.children.pop()
        for element in nested[1:]:
            if element.tag in BLOCK_TAGS:
                self._open(
                    element._replace(
                        children=[misnested._replace(children=element.children)]
                    )
                )
            elif element.tag in _FORMATTING_TAGS:
                self._open(element._replace(children=[]))

    def _open(self, element: Element) -> None:
        self._stack[-1].children.append(element)
        self._depths[element.tag].append(len(self._stack))
        if element.tag in BLOCK_TAGS:
            self._block_depths.append(len(self._stack))
        self._stack.append(element)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        depth = self._innermost(tags)
        is_in_scope = depth > 0 and depth >= self._innermost(scope_tags)
        if is_in_scope:
            self._pop_to(depth)
        return is_in_scope

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            tag = self._stack.pop().tag
            self._depths[tag].pop()
            if tag in BLOCK_TAGS:
                self._block_depths.pop()
