"""Resolve an element's CSS declarations from embedded style sheets and its inline style.

Supported selectors are a tag, a single class or ID, or a tag with one class or ID. Rules with other
selectors and conditional rules, such as ``@media``, are not applied. If such a rule could unhide an
element, style sheet rules that hide it are ignored, so ambiguous cases never drop text.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

from gleanmill.llm.html_tree import Element

# Properties that affect the text or its layout, and the declarations that hide it.
_SUPPORTED_PROPERTIES = frozenset(
    {"display", "text-align", "visibility", "white-space"}
)
_HIDING_DECLARATIONS = frozenset(
    {("display", "none"), ("visibility", "hidden"), ("visibility", "collapse")}
)

_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"?|'[^'\n]*+'?|<!--|-->""", re.DOTALL
)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]?)")
_SIMPLE_SELECTOR = re.compile(r"([a-zA-Z][\w-]*+)?([.#][\w-]++)?")
_QUALIFIER = re.compile(r"\[[^\]]*+\]?|\([^)]*+\)?|:[\w-]*+")
_NAME = re.compile(r"[.#]?[\w-]+")
_UNIVERSAL_SELECTOR = "*"

# Cascade sort key: !important, inline, specificity (IDs, classes, tags), then source order.
_CascadePriority = tuple[int, ...]


class StyleIndex:
    """A page's CSS rules, indexed by selector so lookup cost is independent of the rule count."""

    def __init__(self, sheets: Iterable[Element] = ()):
        self._rules: dict[str, dict[str, tuple[_CascadePriority, str]]] = defaultdict(
            dict
        )
        # Ignore rules that hide the whole body, since pages only do this until a script has run.
        self._doubts: dict[str, set[str]] = defaultdict(
            set, body={"display", "visibility"}
        )
        rules = (rule for sheet in sheets for rule in _parse_rules(sheet))
        for position, (selectors, block, is_conditional) in enumerate(rules):
            declarations = _parse_declarations(block)
            for selector in selectors.split(",") if declarations else ():
                self._add(selector.strip(), declarations, position, is_conditional)

    def of(self, element: Element) -> dict[str, str]:
        """Return the cascaded value of each property for ``element``."""
        tag, attributes = element.tag, element.attributes
        if not self._rules and "style" not in attributes:
            return {}
        inline = _parse_declarations(attributes.get("style", ""))
        candidates = [
            ((important, True), name, value)
            for name, (important, value) in inline.items()
        ]
        suffixes = [
            f".{class_name}" for class_name in attributes.get("class", "").split()
        ]
        suffixes += [f"#{attributes['id']}"] if "id" in attributes else []
        selectors = [tag, *suffixes, *(tag + suffix for suffix in suffixes)]
        ambiguous_props = set().union(
            *(self._doubts.get(key, ()) for key in [_UNIVERSAL_SELECTOR, *selectors])
        )
        if "visibility" in ambiguous_props:
            candidates.append(((), "visibility", "visible"))
        for selector in selectors:
            for name, (priority, value) in self._rules.get(selector, {}).items():
                if (
                    name not in ambiguous_props
                    or (name, value) not in _HIDING_DECLARATIONS
                ):
                    candidates.append((priority, name, value))
        return {name: value for _, name, value in sorted(candidates)}

    def _add(
        self, selector: str, declarations: dict, position: int, is_conditional: bool
    ) -> None:
        simple_match = _SIMPLE_SELECTOR.fullmatch(selector)
        if simple_match and not is_conditional:
            tag, suffix = simple_match.groups("")
            specificity = (suffix.startswith("#"), suffix.startswith("."), bool(tag))
            rule = self._rules[tag.lower() + suffix]
            for name, (important, value) in declarations.items():
                candidate = (important, False, *specificity, position), value
                rule[name] = max(candidate, rule.get(name, candidate))
            return
        non_hiding_props = {
            name
            for name, (_, value) in declarations.items()
            if (name, value) not in _HIDING_DECLARATIONS
        }
        subject = re.split(r"[\s>+~]", _QUALIFIER.sub("*", selector))[-1]
        # Escapes and nested parentheses make the selector ambiguous, so treat it as universal.
        names = [] if "\\" in selector or ")" in subject else _NAME.findall(subject)
        for name in names or [_UNIVERSAL_SELECTOR]:
            self._doubts[name if name[0] in ".#" else name.lower()] |= non_hiding_props


def _parse_rules(sheet: Element) -> Iterator[tuple[str, str, bool]]:
    """Yield (selectors, declaration block, is_conditional) for each rule in a style sheet."""
    is_conditional = sheet.attributes.get("media", "").strip().lower() not in (
        "",
        "all",
        "screen",
    )
    open_rules = []
    for text, brace in _UP_TO_BRACE.findall(
        _COMMENT_OR_STRING.sub(" ", "".join(sheet.children))
    ):
        if brace == "{":
            open_rules.append(text.rpartition(";")[2])
        elif open_rules:
            yield open_rules.pop(), text, is_conditional or bool(open_rules)


def _parse_declarations(block: str) -> dict[str, tuple[bool, str]]:
    """Map each supported property to (is_important, value) from its highest-priority declaration."""
    declarations = {}
    for declaration in block.lower().split(";"):
        name, _, raw_value = (part.strip() for part in declaration.partition(":"))
        value, _, priority = (part.strip() for part in raw_value.partition("!"))
        is_important = priority == "important"
        if (
            name in _SUPPORTED_PROPERTIES
            and value
            and is_important >= declarations.get(name, (False,))[0]
        ):
            declarations[name] = is_important, value
    return declarations
