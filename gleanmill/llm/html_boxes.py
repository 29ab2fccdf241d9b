"""Text layout with nested boxes. Boxes are positioned as units, so each line is rendered once."""

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

_COLUMN_GAP = 2
_SPACES = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")


class Box(NamedTuple):
    """A layout box. Each entry in ``parts`` is (line, column, nested box or text fragments)."""

    width: int
    height: int
    parts: list[tuple[int, int, "Box | list[str]"]]


class TextFlow:
    """A buffer of text lines that defers line breaks and list markers until the next word."""

    def __init__(self):
        self.indent, self.height, self.parts = 0, 0, []
        self.markers: list[tuple[int, str]] = []
        self._breaks, self._is_space_due = 0, False

    def separate(self, n_breaks: int) -> None:
        """Add a margin of ``n_breaks`` line breaks. Adjacent margins collapse, as in CSS."""
        self._breaks = max(self._breaks, n_breaks)

    def break_line(self) -> None:
        self._breaks += 1

    def write(self, text: str) -> None:
        text = _SPACES.sub(" ", text)
        self._is_space_due |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._put(stripped)
            self._is_space_due = text.endswith(" ")

    def write_verbatim(self, text: str) -> None:
        for line_index, line in enumerate(re.split(r"\r\n?|\n", text)):
            self._breaks += line_index > 0
            if line:
                self._put(line)

    def place(self, box: Box) -> None:
        """Append a box as a block on its own lines."""
        self.separate(1)
        if box.height:
            self._start_line(box)
            self.height += box.height - 1
            self._breaks = 1

    def _put(self, text: str) -> None:
        if self._breaks or not self.parts:
            self._start_line([text])
        else:
            self.parts[-1][2].append(f" {text}" if self._is_space_due else text)
        self._breaks, self._is_space_due = 0, False

    def _start_line(self, content: Box | list[str]) -> None:
        self.height += self._breaks if self.parts else 1
        self.parts += [
            (self.height - 1, column, [marker]) for column, marker in self.markers
        ]
        self.parts.append((self.height - 1, self.indent, content))
        self.markers.clear()


class _Cell(NamedTuple):
    flow: TextFlow
    column: int
    span: int
    align: str


class TableGrid:
    """A grid that positions table cells, skipping columns occupied by earlier rowspans."""

    def __init__(self):
        self._rows, self._next_column = [[]], 0
        # Both map a start column to the exclusive (end row, end column) of an occupied span.
        # _series caches whole runs of adjacent cells so that rows can skip them in one step.
        self._reaching_down, self._series = {}, {}

    def start_group(self) -> None:
        self._reaching_down, self._series = {}, {}

    def start_row(self) -> None:
        self._rows.append([])
        self._next_column = 0

    def add_cell(self, colspan: int, rowspan: float, align: str) -> TextFlow:
        row = len(self._rows)
        column = self._next_column
        min_end_row = math.inf
        while occupied_span := self._taken(column):
            min_end_row = min(min_end_row, occupied_span[0])
            column = occupied_span[1]
            self._series[self._next_column] = min_end_row, column
        self._next_column = column + colspan
        self._reaching_down[column] = row + rowspan, self._next_column
        self._rows[-1].append(_Cell(TextFlow(), column, colspan, align))
        return self._rows[-1][-1].flow

    def box(self) -> Box:
        """Lay out the table as a box, sizing each column to its widest line."""
        rows = [[(cell, _line_widths(cell.flow)) for cell in row] for row in self._rows]
        offsets = _column_offsets(entry for row in rows for entry in row)
        parts, top = [], 0
        for row in rows:
            for cell, widths in row:
                cell_width = (
                    offsets[cell.column + cell.span]
                    - offsets[cell.column]
                    - _COLUMN_GAP
                )
                for line, column, content in cell.flow.parts:
                    padding = cell_width - widths[line]
                    shift = {"right": padding, "center": padding // 2}.get(
                        cell.align, 0
                    )
                    parts.append(
                        (top + line, offsets[cell.column] + shift + column, content)
                    )
            top += max((cell.flow.height for cell, _ in row), default=0)
        return Box(max([_COLUMN_GAP, *offsets.values()]) - _COLUMN_GAP, top, parts)

    def _taken(self, column: int) -> tuple | None:
        spans = self._series.get(column), self._reaching_down.get(column)
        return next(
            (span for span in spans if span and span[0] > len(self._rows)), None
        )


def render_flow(flow: TextFlow, max_padding: int) -> str:
    """Render a flow as text. Gaps shrink to one space if total padding exceeds ``max_padding``."""
    lines = [[] for _ in range(flow.height)]
    stack = flow.parts[::-1]
    while stack:
        top, left, content = stack.pop()
        if isinstance(content, Box):
            stack += [
                (top + y, left + x, child) for y, x, child in reversed(content.parts)
            ]
        else:
            line = lines[top]
            end = line[-1][1] + _display_width(line[-1][2]) if line else 0
            line.append((left - end, left, "".join(content)))
    max_gap = (
        max_padding
        if sum(part[0] for line in lines for part in line) <= max_padding
        else 1
    )
    return "\n".join(
        "".join([" " * min(gap, max_gap) + text for gap, _, text in line])
        for line in lines
    )


def _line_widths(flow: TextFlow) -> dict[int, int]:
    return {
        line: column
        + (
            content.width
            if isinstance(content, Box)
            else _display_width("".join(content))
        )
        for line, column, content in flow.parts
    }


def _column_offsets(cells: Iterable[tuple[_Cell, dict[int, int]]]) -> dict[int, int]:
    """Return each column's smallest start offset that fits the cells ending before it."""
    spans_by_end = defaultdict(list)
    for cell, widths in cells:
        width = max(widths.values()) + _COLUMN_GAP if widths else 0
        spans_by_end[cell.column + cell.span].append((cell.column, width))
        spans_by_end.setdefault(cell.column, [])
    offsets, offset = {}, 0
    for column in sorted(spans_by_end):
        offset = max(
            [offset, *(offsets[start] + width for start, width in spans_by_end[column])]
        )
        offsets[column] = offset
    return offsets


def _display_width(line: str) -> int:
    """Return the monospace width, counting wide characters as 2 and combining characters as 0."""
    if line.isascii():
        return len(line)
    base_chars = (char for char in line if not unicodedata.combining(char))
    return sum(
        1 + (unicodedata.east_asian_width(char) in ("W", "F")) for char in base_chars
    )
