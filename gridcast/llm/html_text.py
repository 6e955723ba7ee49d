"""Extract the visible text of web pages, laid out as a text browser would render it."""

import re
import unicodedata
from collections.abc import Generator, Iterator
from itertools import accumulate, zip_longest

from pyspark.sql import DataFrame

from gridcast.llm.arrays import Texts
from gridcast.llm.frames import annotate
from gridcast.llm.html_style import inline_style_sheets, parse_inline_style
from gridcast.llm.html_tree import BLOCKS, HEADINGS, Element, parse

# Elements whose content browsers do not render.
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video".split()
)
_LISTS = frozenset({"dir", "menu", "ol", "ul"})
_PREFORMATTED = frozenset({"listing", "pre", "textarea", "xmp"})
_INDENTS = {"blockquote": "    ", "dd": "    "}
_BLANK_LINE_TAGS = (
    HEADINGS | _LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)

_COLUMN_GAP = 2
# Keep padding from dominating the output: an oversized cell shifts its neighbours instead of
# widening its column, and column spans are clamped to the last aligned column.
_MAX_COLUMN_WIDTH = 80
_MAX_COLUMNS = 64

_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")

# A layout coroutine. It yields each sub-step it depends on and receives that sub-step's result.
_RenderStep = Generator


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add each page's visible ``text`` and its ``title`` (null if missing).

    Block elements start a new line. Paragraphs, headings, lists and tables are separated by a
    blank line. List items get a bullet or number and a hanging indent. Table cells are padded to
    align columns. Preformatted text keeps its whitespace. Scripts, styles, comments and content
    hidden by the ``hidden`` attribute, an inline style or an embedded style sheet are excluded.

    Null or empty pages produce an empty string. Malformed markup is repaired, and there is no
    limit on page length or nesting depth. Rows are rendered independently, so duplicate rows get
    identical results and empty input gives empty output. Other columns pass through, including
    nulls, unless an output column has the same name.
    """
    return annotate(pages, html_col, _render_pages, "title string, text string")


def _render_pages(pages: Texts) -> dict:
    titles, texts = [], []
    for page in pages:
        body = parse(page.decode(errors="replace"))
        inline_style_sheets(body)
        title = next((child for child in body.elements() if child.tag == "title"), None)
        titles.append(title and " ".join("".join(title.children).split()))
        texts.append(_run(_lay_out(body, visible=True)))
    return {"title": titles, "text": texts}


def _run(step: _RenderStep) -> str:
    """Evaluate a step on an explicit stack, since nesting can exceed Python's recursion limit."""
    stack, result = [step], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


def _lay_out(element: Element, visible: bool) -> _RenderStep:
    layout = _TextLayout()
    yield layout.add(element, visible, preformatted=False)
    return "".join(layout.parts)


class _TextLayout:
    """A text buffer that defers line breaks, spaces and list markers until text follows them."""

    def __init__(self):
        self.parts = []
        self._breaks, self._blank = 0, False
        self._indent, self._lead = 0, ""
        self._counters = []

    def add(self, element: Element, visible: bool, preformatted: bool) -> _RenderStep:
        style = parse_inline_style(element)
        tag = element.tag
        if _is_non_rendered(element, style):
            return
        if tag == "br":
            self._breaks += 1
            return
        visible = _is_visible(style, visible)
        preformatted |= tag in _PREFORMATTED
        if "white-space" in style:
            preformatted = style["white-space"].startswith("pre")
        margin = self._margin(tag, style)
        indent = self._indent
        self._breaks = max(self._breaks, margin)
        prefix = self._marker(element) if tag == "li" else _INDENTS.get(tag, "")
        self._lead, self._indent = self._lead + prefix, indent + len(prefix)
        if tag in _LISTS:
            self._counters.append(
                _get_int_attribute(element, "start", 1) if tag == "ol" else None
            )
        if tag == "table":
            self._write_lines("\n".join((yield _render_table(element, visible))))
        else:
            yield from self._add_children(element, visible, preformatted)
        if tag in _LISTS:
            self._counters.pop()
        self._lead, self._indent = self._lead[:indent], indent
        self._breaks = max(self._breaks, margin)

    def _add_children(
        self, element: Element, visible: bool, preformatted: bool
    ) -> _RenderStep:
        children = element.children
        if element.tag == "details" and "open" not in element.attributes:
            children = [
                child for child in element.elements() if child.tag == "summary"
            ][:1]
        for i, child in enumerate(children):
            if not isinstance(child, str):
                yield self.add(child, visible, preformatted)
            elif not visible:
                self._blank = True
            elif preformatted:
                is_block_start = i == 0 and element.tag in _PREFORMATTED
                self._write_lines(child.removeprefix("\n") if is_block_start else child)
            else:
                self._write_words(child)

    def _margin(self, tag: str, style: dict[str, str]) -> int:
        """Return the number of line breaks required before and after an element."""
        display = style.get("display", "")
        if display.startswith("inline"):
            return 0
        if tag in _BLANK_LINE_TAGS and not (tag in _LISTS and self._counters):
            return 2
        return int(
            tag in BLOCKS or tag == "option" or display in ("block", "flex", "grid")
        )

    def _marker(self, item: Element) -> str:
        if not self._counters or self._counters[-1] is None:
            return "* "
        number = _get_int_attribute(item, "value", self._counters[-1])
        self._counters[-1] = number + 1
        return f"{number}. "

    def _write_words(self, text: str) -> None:
        if "  " in text or not text.isprintable():
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._blank |= text.startswith(" ")
        self._write(text.strip(" "))
        self._blank |= text.endswith(" ")

    def _write_lines(self, text: str) -> None:
        for i, line in enumerate(text.split("\n")):
            self._breaks += i > 0
            self._write(line)

    def _write(self, text: str) -> None:
        if not text:
            return
        if not self.parts:
            prefix = self._lead
        elif self._breaks:
            prefix = "\n" * self._breaks + self._lead
        else:
            prefix = " " * self._blank
        self.parts += prefix, text
        self._breaks, self._blank, self._lead = 0, False, " " * self._indent


def _render_table(table: Element, visible: bool) -> _RenderStep:
    """Render a table's captions, then its rows with each cell aligned to its column offset."""
    output = []
    for caption in table.elements():
        if caption.tag == "caption" and (text := (yield _lay_out(caption, visible))):
            output.append(text)
    rows = yield _layout_rows(table, visible)
    widths = [0] * (_MAX_COLUMNS + 1)
    for start, end, lines in sorted(
        (cell for row in rows for cell in row), key=lambda c: c[1]
    ):
        required_width = (
            min(max(map(_display_width, lines)), _MAX_COLUMN_WIDTH) + _COLUMN_GAP
        )
        widths[end - 1] += max(0, required_width - sum(widths[start:end]))
    offsets = [0, *accumulate(widths)]
    for row in rows:
        for cell_lines in zip_longest(*(lines for _, _, lines in row)):
            line, line_width = [], 0
            for (start, _, _), cell_line in zip(row, cell_lines):
                if cell_line:
                    padding = max(offsets[start] - line_width, _COLUMN_GAP * bool(line))
                    line += " " * padding, cell_line
                    line_width += padding + _display_width(cell_line)
            output.append("".join(line))
    return output


def _layout_rows(table: Element, visible: bool) -> _RenderStep:
    """Return each row's non-empty cells as (start column, exclusive end column, lines)."""
    groups = [
        (group, is_visible)
        for group, is_visible in _iter_rendered_children(table, visible)
        if group.tag != "caption"
    ]
    groups.sort(key=lambda group: ("thead", "tbody", "tfoot").index(group[0].tag))
    rows = []
    for group, group_visible in groups:
        next_free_row = {}
        for row_idx, (row, row_visible) in enumerate(
            _iter_rendered_children(group, group_visible)
        ):
            cells, column = [], 0
            for cell, _ in _iter_rendered_children(row, row_visible):
                while column < _MAX_COLUMNS and next_free_row.get(column, 0) > row_idx:
                    column += 1
                end = min(
                    column + max(1, _get_int_attribute(cell, "colspan", 1)),
                    _MAX_COLUMNS + 1,
                )
                rowspan = _get_int_attribute(cell, "rowspan", 1) or len(group.children)
                next_free_row |= dict.fromkeys(range(column, end), row_idx + rowspan)
                if text := (yield _lay_out(cell, row_visible)):
                    cells.append((column, end, text.split("\n")))
                column = min(end, _MAX_COLUMNS)
            rows.append(cells)
    return rows


def _iter_rendered_children(
    parent: Element, visible: bool
) -> Iterator[tuple[Element, bool]]:
    """Yield each child element that takes part in layout, and whether its text is visible."""
    for child in parent.elements():
        if not _is_non_rendered(child, style := parse_inline_style(child)):
            yield child, _is_visible(style, visible)


def _is_non_rendered(element: Element, style: dict[str, str]) -> bool:
    if element.tag in _NON_RENDERED_TAGS or "display" in style:
        return element.tag in _NON_RENDERED_TAGS or style["display"] == "none"
    is_closed_dialog = element.tag == "dialog" and "open" not in element.attributes
    return is_closed_dialog or "hidden" in element.attributes


def _is_visible(style: dict[str, str], parent_visible: bool) -> bool:
    visibility = style.get("visibility")
    return visibility == "visible" or (
        parent_visible and visibility not in ("hidden", "collapse")
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return the number of columns a line occupies in a monospace font."""
    if line.isascii():
        return len(line)
    base_chars = (char for char in line if not unicodedata.combining(char))
    return sum(
        1 + (unicodedata.east_asian_width(char) in ("W", "F")) for char in base_chars
    )
