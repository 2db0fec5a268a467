"""Layout-preserving plain text extraction from HTML pages."""

import math
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.llm.batches import rows_to_columns, make_sliced_udf
from wakeline.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    Page,
    tag_set,
)
from wakeline.llm.rows import add_struct_fields

_PREFORMATTED = tag_set("listing pre textarea xmp")
_SPACED = HEADINGS | LISTS | tag_set("blockquote dl figure hr listing p pre table xmp")
_INDENTED = tag_set("blockquote dd")
_INDENT = "  "
_COLUMN_GAP = 2
_MAX_COLSPAN = 1000
"""The limit set by the HTML standard."""
_BUDGET_FACTOR = 64
_MIN_BUDGET = 1 << 22
_STEP_COST = 16
_COLLAPSIBLE = re.compile(r"[ \t\n\f\r]+")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")

_LayoutSteps = Iterator["_Steps"]
"""A trampolined generator that yields subtasks to run before it resumes. This avoids the recursion limit."""


def extract_text(pages: DataFrame) -> DataFrame:
    """Add the `title` and all the visible `text` of each row's `html`. Requires no shuffle and no id column.

    Blocks start new lines, and paragraphs, headings, lists and tables are surrounded by blank lines. List items get
    bullets or numbers and are indented by depth, table cells are aligned in columns, and preformatted text is
    preserved. Navigation and footers are visible, so they are included. Null or empty markup yields empty text, a
    missing title yields a null `title`, and malformed markup is repaired as in a browser.

    Pages may have any depth and width, but indentation and padding can grow quadratically with page size. If layout
    exceeds a budget of about four million characters plus 64 times the page size, the page is rendered without
    indentation or padding. It keeps all its text, blocks, bullets and numbers, with each table cell on separate lines.
    The added column `flattened` is true for such a page.
    """

    def extract(html_batch: pa.Array) -> list:
        decoded = (
            markup.decode(errors="replace")
            for markup in html_batch.cast(pa.binary()).fill_null(b"").to_pylist()
        )
        rendered = ((page.title, render(page)) for page in map(Page, decoded))
        return rows_to_columns(
            [(title, text, isinstance(text, FlatText)) for title, text in rendered], 3
        )

    return add_struct_fields(
        pages,
        make_sliced_udf(extract, "title string, text string, flattened boolean")(
            "html"
        ),
    )


class FlatText(str):
    """The full visible text of a page that exceeded the layout budget, without indentation or column alignment."""


def render(page: Page) -> str:
    """Render a page's visible text, falling back to `FlatText` if the layout budget is exceeded."""
    try:
        return _render_text(
            page, _Flow(_LayoutBudget(_MIN_BUDGET + _BUDGET_FACTOR * page.size))
        )
    except _BudgetExceededError:
        return FlatText(_render_text(page, _FlatFlow()))


def _render_text(page: Page, flow: "_Flow") -> str:
    stack = [flow.fill(page.root)]
    while stack:
        if subtask := next(stack[-1], None):
            stack.append(subtask)
        else:
            stack.pop()
    return "\n".join(flow.lines)


class _BudgetExceededError(Exception):
    pass


class _LayoutBudget:
    """The remaining layout budget for a page, in characters. Each line or column costs `_STEP_COST` characters."""

    def __init__(self, characters: float):
        self.left = characters

    def use(self, characters: int = 0, steps: int = 0) -> None:
        self.left -= characters + _STEP_COST * steps
        if self.left < 0:
            raise _BudgetExceededError


class _Flow:
    """Lays out the content of one box, such as the page, a list item or a table cell, as lines."""

    def __init__(self, budget: _LayoutBudget, in_list: bool = False):
        self.room, self.in_list = budget, in_list
        self.lines: list[str] = []
        self.unfinished: list[str] = []
        self.wants_gap = self.wants_space = False
        self.item_number: int | None = None
        self.item_step = 1

    def fill(self, box: Element, preformatted: bool = False) -> _LayoutSteps:
        yield self._add_children(box, preformatted)
        self._end_block()
        non_empty = [index for index, line in enumerate(self.lines) if line]
        self.lines = self.lines[non_empty[0] : non_empty[-1] + 1] if non_empty else []

    def _add_children(self, parent: Element, preformatted: bool) -> _LayoutSteps:
        preformatted = preformatted or parent.tag in _PREFORMATTED
        if "white-space" in parent.style:
            preformatted = parent.style["white-space"].startswith("pre")
        return self._add(parent.children, preformatted)

    def _add(self, nodes: list[Element | str], preformatted: bool) -> _LayoutSteps:
        for node in nodes:
            if isinstance(node, str):
                (self._add_verbatim if preformatted else self._add_words)(node)
            elif node.tag == "br":
                self._end_line()
            elif _is_block(node):
                has_margin = node.tag in _SPACED and not (
                    self.in_list and node.tag in LISTS
                )
                self._end_block(has_margin)
                yield self._add_block(node, preformatted)
                self._end_block(has_margin)
            else:
                self.wants_space |= node.tag in BLOCKS
                yield self._add_children(node, preformatted)

    def _add_block(self, block: Element, preformatted: bool) -> _LayoutSteps:
        if block.tag in LISTS:
            outer_numbering = self.item_number, self.item_step
            self.item_number, self.item_step = _list_numbering(block)
            yield self._add_children(block, preformatted)
            self.item_number, self.item_step = outer_numbering
        elif block.tag == "li" or block.tag in _INDENTED:
            child_flow = _Flow(self.room, in_list=block.tag == "li")
            yield child_flow.fill(block, preformatted)
            self._add_lines(
                child_flow.lines, self._marker(block) if child_flow.in_list else _INDENT
            )
        elif block.tag == "table":
            yield self._add_table(block)
        else:
            yield self._add_children(block, preformatted)

    def _add_table(self, table: Element) -> _LayoutSteps:
        rows, footers = [], []
        yield self._gather_rows(table, rows, footers)
        self._end_block()
        self._add_lines(
            _align_rows(list(_place_cells(rows + footers, self.room)), self.room)
        )

    def _marker(self, item: Element) -> str:
        if self.item_number is None:
            return "* "
        number = _get_int_attribute(item, "value", self.item_number)
        self.item_number = number + self.item_step
        return f"{number}. "

    def _gather_rows(
        self, element: Element, rows: list["_Row"], footers: list["_Row"]
    ) -> _LayoutSteps:
        """Collect table rows and footer rows. Captions and other content outside cells are laid out before the table."""
        if element.tag == "tr":
            rows.append([])
        for child in element.children:
            tag = None if isinstance(child, str) else child.tag
            if tag == "tr" or tag in ROW_GROUPS:
                yield self._gather_rows(
                    child, footers if tag == "tfoot" else rows, footers
                )
            elif tag in CELLS and element.tag == "tr":
                cell_flow = _Flow(self.room)
                yield cell_flow.fill(child)
                rows[-1].append((child, cell_flow.lines))
            else:
                yield self._add([child], preformatted=False)

    def _add_words(self, text: str) -> None:
        if "  " in text or not text.isprintable():
            text = _COLLAPSIBLE.sub(" ", text)
        self.wants_space |= text.startswith(" ")
        if words := text.strip(" "):
            self._write(words)
            self.wants_space = text.endswith(" ")

    def _add_verbatim(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            if index:
                self._end_line()
            if line:
                self._write(line)

    def _write(self, text: str) -> None:
        self.unfinished.append(
            " " + text if self.wants_space and self.unfinished else text
        )
        self.wants_space = False

    def _end_line(self) -> None:
        line = (
            "".join(self.unfinished)
            .replace("\N{NO-BREAK SPACE}", " ")
            .replace("\N{SOFT HYPHEN}", "")
            .rstrip()
        )
        self.unfinished = []
        if line or not self.wants_gap:
            self._add_lines([line])

    def _end_block(self, has_margin: bool = False) -> None:
        if self.unfinished:
            self._end_line()
        self.wants_gap |= has_margin

    def _add_lines(self, lines: list[str], marker: str = "") -> None:
        if not lines:
            return
        self.room.use(sum(map(len, lines)) + len(marker) * len(lines), len(lines))
        if self.wants_gap and self.lines and self.lines[-1]:
            self.lines.append("")
        self.wants_gap = False
        self.lines.append(marker + lines[0])
        self.lines += (line and " " * len(marker) + line for line in lines[1:])


class _FlatFlow(_Flow):
    """Fallback layout that omits indentation and treats table cells as ordinary blocks. List markers are preserved."""

    def __init__(self):
        super().__init__(_LayoutBudget(math.inf))
        self.waiting_markers: list[str] = []

    def _add_block(self, block: Element, preformatted: bool) -> _LayoutSteps:
        if block.tag in LISTS:
            yield super()._add_block(block, preformatted)
        elif block.tag == "li":
            self.waiting_markers.append(self._marker(block))
            yield self._add_children(block, preformatted)
            self._end_block()
            del self.waiting_markers[-1:]
        else:
            yield self._add_children(block, preformatted)

    def _add_lines(self, lines: list[str], marker: str = "") -> None:
        if any(lines):
            marker, self.waiting_markers = "".join(self.waiting_markers), []
        super()._add_lines(lines, marker)


_Row = list[tuple[Element, list[str]]]


@dataclass(frozen=True)
class _Cell:
    lines: list[str]
    first_column: int
    stop_column: int
    alignment: str


def _place_cells(rows: list[_Row], budget: _LayoutBudget) -> Iterator[list[_Cell]]:
    """Assign each cell a column range, skipping columns occupied by a `rowspan` from an earlier row."""
    occupied_until: dict[int, int] = {}
    for row_index, row in enumerate(rows):
        cells, column = [], 0
        for cell, lines in row:
            while occupied_until.get(column, 0) > row_index:
                budget.use(steps=1)
                column += 1
            stop = column + min(
                max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_COLSPAN
            )
            rowspan = _get_int_attribute(cell, "rowspan", 1) or len(rows)
            budget.use(steps=stop - column)
            occupied_until |= dict.fromkeys(range(column, stop), row_index + rowspan)
            alignment = (
                cell.style.get("text-align") or cell.attributes.get("align", "").lower()
            )
            if lines:
                cells.append(_Cell(lines, column, stop, alignment))
            column = stop
        yield cells


def _align_rows(rows: list[list[_Cell]], budget: _LayoutBudget) -> list[str]:
    offsets = _column_offsets([cell for row in rows for cell in row])
    lines = []
    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        parts, line_widths = [[] for _ in range(height)], [0] * height
        for cell in row:
            for index, line in enumerate(cell.lines):
                slack = max(
                    0,
                    offsets[cell.stop_column]
                    - offsets[cell.first_column]
                    - _COLUMN_GAP
                    - _display_width(line),
                )
                start = offsets[cell.first_column] + {
                    "right": slack,
                    "center": slack // 2,
                }.get(cell.alignment, 0)
                padding = max(
                    start - line_widths[index], _COLUMN_GAP if line_widths[index] else 0
                )
                budget.use(padding)
                parts[index].append(" " * padding + line)
                line_widths[index] += padding + _display_width(line)
        lines += ("".join(line).rstrip() for line in parts)
    return lines


def _column_offsets(cells: list[_Cell]) -> list[int]:
    """Return each column's start offset. A multi-column cell that does not fit widens the last column it spans."""
    widths = [0] * max((cell.stop_column for cell in cells), default=0)
    for cell in sorted(cells, key=lambda cell: cell.stop_column - cell.first_column):
        min_width = max(map(_display_width, cell.lines)) + _COLUMN_GAP
        widths[cell.stop_column - 1] += max(
            0, min_width - sum(widths[cell.first_column : cell.stop_column])
        )
    return [0, *accumulate(widths)]


def _display_width(line: str) -> int:
    """Return the display width of a line in terminal columns."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )


def _is_block(element: Element) -> bool:
    display = element.style.get("display", "")
    if display.startswith("inline") and element.tag != "table":
        return False
    return element.tag in BLOCKS or display in (
        "block",
        "flex",
        "grid",
        "list-item",
        "table",
        "table-row",
    )


def _list_numbering(list_element: Element) -> tuple[int | None, int]:
    """Return a list's starting number (None for a bulleted list) and its increment."""
    if list_element.tag != "ol":
        return None, 1
    if "reversed" in list_element.attributes:
        count = sum(
            isinstance(child, Element) and child.tag == "li"
            for child in list_element.children
        )
        return _get_int_attribute(list_element, "start", count), -1
    return _get_int_attribute(list_element, "start", 1), 1


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
