"""Extract visible text from HTML, laid out as a text browser would render it."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from kinfold.llm.batches import with_computed_columns
from kinfold.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse_html,
)

# Wider cells are not truncated, but the other rows are not padded to match them.
MAX_COLUMN_WIDTH = 60
# Cells beyond this many columns are appended without alignment.
MAX_ALIGNED_COLUMNS = 64

_COLUMN_GAP = 2
# Default rendering rules for a page with no style sheet.
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video".split()
)
_LIST_TAGS = frozenset(("dir", "menu", "ol", "ul"))
_PREFORMATTED_TAGS = frozenset(("listing", "plaintext", "pre", "textarea", "xmp"))
_PARAGRAPH_TAGS = (
    HEADING_TAGS
    | _LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_LINE_BREAKS = {
    **dict.fromkeys(BLOCK_TAGS | {"caption", "legend", "option"}, 1),
    **dict.fromkeys(_PARAGRAPH_TAGS, 2),
}
_INDENTS = {"blockquote": "  ", "dd": "  "}

_CSS_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]+)"
)
_COLLAPSIBLE_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f\r]+")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the visible text of each row's `html`.

    Blocks get their own lines, paragraphs are separated by blank lines, list items have markers and
    indents, and table cells are aligned in columns. Scripts, metadata and content hidden by an
    attribute or inline style are omitted; style sheets are ignored. Each row is rendered in full
    and independently, and null html gives an empty string. An existing `text` column is replaced.
    """

    def render_batch(html_batch: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [extract_visible_text(html or "") for html in html_batch.to_pylist()],
                pa.string(),
            )
        ]

    return with_computed_columns(pages, "html", render_batch, "text string")


def extract_visible_text(html: str) -> str:
    """Return the visible text of one HTML page."""
    return "\n".join(_render_lines(parse_html(html), is_visible=True))


class _TextWriter:
    """Text buffer that defers line breaks, spaces and list markers until text follows them."""

    def __init__(self):
        self.parts: list[str] = []
        self.indent = ""
        self.marker = ""
        self.breaks = 0
        self.has_space = False
        # [next item number, step] for each open list. The step is 0 for bulleted lists.
        self.counters: list[list[int]] = []

    def show(
        self, element: Element, is_visible: bool, preserve_whitespace: bool = False
    ) -> None:
        """Render an element, given its inherited visibility and whitespace handling."""
        if (style := _parse_style(element)) is None:
            return
        tag = element.tag
        is_visible = _is_visible(style, is_visible)
        default_whitespace = (
            "pre" if preserve_whitespace or tag in _PREFORMATTED_TAGS else "normal"
        )
        preserve_whitespace = style.get("white-space", default_whitespace).startswith(
            "pre"
        )
        breaks = _LINE_BREAKS.get(tag, 0)
        display = style.get("display")
        if display:
            breaks = 0 if display.startswith(("inline", "contents")) else max(breaks, 1)
        if tag in _LIST_TAGS:
            breaks = 1 if self.counters else breaks
            self.counters.append(_init_list_counter(element))
        self.breaks = self.breaks + 1 if tag == "br" else max(self.breaks, breaks)
        parent_indent = self.indent
        if tag == "li":
            self.marker = self.marker.ljust(len(parent_indent)) + self._item_marker(
                element
            )
        self.indent = (
            " " * len(self.marker)
            if tag == "li"
            else parent_indent + _INDENTS.get(tag, "")
        )
        if tag == "table":
            self._write_lines(_render_table(element, is_visible))
        for child in element.children if tag != "table" else ():
            if not isinstance(child, str):
                self.show(child, is_visible, preserve_whitespace)
            elif is_visible and preserve_whitespace:
                self._write_lines(child.split("\n"))
            elif is_visible:
                self._write_words(child)
        if tag in _LIST_TAGS:
            self.counters.pop()
        self.indent, self.marker = parent_indent, self.marker[: len(parent_indent)]
        self.breaks = max(self.breaks, breaks)

    def _item_marker(self, item: Element) -> str:
        if not self.counters or not self.counters[-1][1]:
            return "* "
        number = _parse_int_attribute(item, "value", self.counters[-1][0])
        self.counters[-1][0] = number + self.counters[-1][1]
        return f"{number}. "

    def _write_words(self, text: str) -> None:
        if "  " in text or not text.isprintable():
            text = _COLLAPSIBLE_WHITESPACE_PATTERN.sub(" ", text)
        self.has_space |= text.startswith(" ")
        self._write(text.strip(" "))
        self.has_space |= text.endswith(" ")

    def _write_lines(self, lines: list[str]) -> None:
        for line_idx, line in enumerate(lines):
            self.breaks += line_idx > 0
            self._write(line)

    def _write(self, text: str) -> None:
        if not text:
            return
        if self.breaks or not self.parts:
            prefix = "\n" * self.breaks * bool(self.parts) + self.marker.ljust(
                len(self.indent)
            )
        else:
            prefix = " " * self.has_space
        self.parts += (prefix, text.replace("\xa0", " "))
        self.marker, self.breaks, self.has_space = "", 0, False


def _render_lines(element: Element, is_visible: bool) -> list[str]:
    writer = _TextWriter()
    writer.show(element, is_visible)
    return "".join(writer.parts).split("\n") if writer.parts else []


def _parse_style(element: Element) -> dict[str, str] | None:
    """Return an element's inline CSS declarations, or None if it is not displayed."""
    tag, attributes, _ = element
    style = (
        dict(_CSS_DECLARATION_PATTERN.findall(attributes["style"].lower()))
        if "style" in attributes
        else {}
    )
    is_hidden = "hidden" in attributes or tag == "dialog" and "open" not in attributes
    display = style.get("display", "none" if is_hidden else None)
    return None if tag in _NON_RENDERED_TAGS or display == "none" else style


def _is_visible(style: dict[str, str], parent_visible: bool) -> bool:
    visibility = style.get("visibility")
    return (
        visibility == "visible"
        or parent_visible
        and visibility not in ("hidden", "collapse")
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _init_list_counter(element: Element) -> list[int]:
    if element.tag == "ol" and "reversed" in element.attributes:
        return [
            _parse_int_attribute(
                element,
                "start",
                sum(1 for _ in _iter_displayed_children(element, True)),
            ),
            -1,
        ]
    return [_parse_int_attribute(element, "start", 1), int(element.tag == "ol")]


def _iter_displayed_children(
    parent: Element, is_visible: bool
) -> Iterator[tuple[Element, bool]]:
    """Yield displayed child elements with their visibility, flattening row groups into rows."""
    for child in parent.children:
        if not isinstance(child, str) and (style := _parse_style(child)) is not None:
            child_visible = _is_visible(style, is_visible)
            yield from (
                _iter_displayed_children(child, child_visible)
                if child.tag in ROW_GROUP_TAGS
                else [(child, child_visible)]
            )


def _render_table(table: Element, is_visible: bool) -> list[str]:
    children = list(_iter_displayed_children(table, is_visible))
    lines = [
        line
        for child in children
        if child[0].tag != "tr"
        for line in _render_lines(*child)
    ]
    rows = _build_cell_grid([child for child in children if child[0].tag == "tr"])
    widths = [0] * MAX_ALIGNED_COLUMNS
    cells = (cell for row in rows for cell in row)
    for start, end, cell_lines in sorted(cells, key=lambda cell: cell[1] - cell[0]):
        required_width = (
            min(max(map(_display_width, cell_lines)), MAX_COLUMN_WIDTH) + _COLUMN_GAP
        )
        if start < end:
            widths[end - 1] += max(required_width - sum(widths[start:end]), 0)
    column_offsets = [0, *accumulate(widths)]
    for row in rows:
        line_parts, line_widths = defaultdict(list), defaultdict(int)
        for start, _, cell_lines in row:
            for line_idx, line in enumerate(cell_lines):
                padding = max(
                    column_offsets[start] - line_widths[line_idx],
                    _COLUMN_GAP if line_parts[line_idx] else 0,
                )
                line_parts[line_idx] += (" " * padding, line)
                line_widths[line_idx] += padding + _display_width(line)
        lines += ("".join(line).rstrip() for line in line_parts.values())
    return lines


def _build_cell_grid(
    rows: list[tuple[Element, bool]],
) -> list[list[tuple[int, int, list[str]]]]:
    """Return each row's non-empty cells as (start column, exclusive end column, lines)."""
    grid = []
    occupied_until = [0] * MAX_ALIGNED_COLUMNS
    for row_idx, row in enumerate(rows):
        grid.append([])
        column = 0
        for cell, is_visible in _iter_displayed_children(*row):
            while column < MAX_ALIGNED_COLUMNS and occupied_until[column] > row_idx:
                column += 1
            end = min(
                column + max(_parse_int_attribute(cell, "colspan", 1), 1),
                MAX_ALIGNED_COLUMNS,
            )
            occupied_until[column:end] = [
                row_idx + _parse_int_attribute(cell, "rowspan", 1)
            ] * (end - column)
            if cell_lines := _render_lines(cell, is_visible):
                grid[-1].append((column, end, cell_lines))
            column = end
    return grid


def _display_width(line: str) -> int:
    """Return the display width, counting wide East Asian characters as 2 and combining ones as 0."""
    if line.isascii():
        return len(line)
    num_wide = sum(
        unicodedata.east_asian_width(character) in "WF" for character in line
    )
    return (
        len(line)
        + num_wide
        - sum(unicodedata.combining(character) > 0 for character in line)
    )
