"""Render web pages as text the way a reader sees them.

The page becomes a tree, with end tags implied where HTML lets authors leave
them out.  Everything that a browser would show is then written out: blocks on
lines of their own with the usual space between them, list items with their
marks, and table cells in aligned columns.  Scripts, styles, templates and
hidden elements are left out.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head title script style template noscript iframe object audio video canvas datalist".split())
#: Blocks with a blank line around them, and blocks that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr fieldset".split())
BLOCKS = SPACED | frozenset(
    "html body div article section nav header footer main aside address form li dt dd tr caption details summary "
    "figcaption legend option td th".split()
)
#: An opening tag ends these open elements, up to the nearest of the limits.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tr", "td", "th", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tr", "td", "th", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tr", "td", "th", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
#: What a head may hold; any other tag or text directly in it begins the body.
HEAD_CONTENT = frozenset("title meta link base style script noscript noframes template".split())
#: Deeper elements join the element at this depth, each on lines of its own; their text stays.
MAX_DEPTH = 200
#: Parts of a table stay whole where the table itself is not too deep.
TABLE_PARTS = frozenset("caption thead tbody tfoot tr td th".split())
#: Columns that an aligned table may take; a wider one lists its cells with a separator.
TABLE_WIDTH = 160
#: Largest spans of a cell, as HTML has them.
MAX_COLSPAN = 1000
MAX_ROWSPAN = 65534

_HIDDEN_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE)
_COMMENT_END = re.compile(r"--!?\s*>")
_SPACE = re.compile(r"[ \t\n\r\f]+")


class Node:
    """An element; children are nodes and strings."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]) -> None:
        self.tag, self.attrs, self.children = tag, attrs, []

    def visible(self) -> bool:
        return self.tag not in UNSEEN and "hidden" not in self.attrs and not (
            "style" in self.attrs and _HIDDEN_STYLE.search(self.attrs["style"] or "")
        )


class TreeBuilder(HTMLParser):
    """Builds the tree; looking up an open element takes the same time at any depth."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]
        #: Where the open elements of each tag are in ``open``, without the root.
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def read(self, html: str) -> None:
        """Build the tree of a whole page."""
        self.last_comment_end = max((end.start() for end in _COMMENT_END.finditer(html)), default=-1)
        tags = html.rfind(">") + 1
        self.feed(html[:tags])
        self.close()
        if tags < len(html):
            self.handle_data(unescape(html[tags:]))  # no tag ends here, so this is text

    def parse_comment(self, i: int, report: bool = True) -> int:
        return super().parse_comment(i, report) if i < self.last_comment_end else -1

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """HTML has no marked sections; browsers take one for a comment that ends at the next ``>``."""
        return self.parse_bogus_comment(i, report)

    def _nearest(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element of ``tags``, or 0."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def _close(self, at: int) -> None:
        """Close the open element at this place and all inside it."""
        closed = self.open[at:]
        del self.open[at:]
        for node in closed:
            self.places[node.tag].pop()
        if closed[0].children is self.open[-1].children and any(node.tag in BLOCKS for node in closed):
            self.open[-1].children.append(Node("div", {}))

    def _end(self, tags: set[str], limits: set[str]) -> None:
        """Close the outermost open element of ``tags`` above the nearest limit."""
        limit = self._nearest(limits)
        above = [places[k] for places in map(self.places.__getitem__, tags) if (k := bisect_right(places, limit)) < len(places)]
        if above:
            self._close(min(above))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in HEAD_CONTENT:
            self._close(len(self.open) - 1)
        if tag in IMPLIED_ENDS:
            self._end(*IMPLIED_ENDS[tag])
        elif tag in BLOCKS:
            self._end({"p"}, {"table", "td", "th", "button"})
        node, parent = Node(tag, dict(attrs)), self.open[-1]
        parent.children.append(node)
        if tag in VOID:
            return
        if len(self.open) >= MAX_DEPTH and node.visible() and not self._in_open_table(tag):
            # An empty element marks the place; what follows goes to the element that it joins.
            node = Node(tag, {})
            node.children = parent.children
        self.places[tag].append(len(self.open))
        self.open.append(node)

    def _in_open_table(self, tag: str) -> bool:
        """Whether this is a part of a table that has an element of its own."""
        parent, before = self.open[-1], self.open[-2]
        return tag in TABLE_PARTS and parent.tag in ("table", "thead", "tbody", "tfoot", "tr") and parent.children is not before.children

    def handle_endtag(self, tag: str) -> None:
        at = self._nearest([tag])
        if at and (tag in ("tr", "table", "thead", "tbody", "tfoot") or at >= self._nearest(("td", "th", "table"))):
            self._close(at)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and _SPACE.sub("", data):
            self._close(len(self.open) - 1)
        self.open[-1].children.append(data)


class Layout:
    """Lines of text with pending space between blocks."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False

    def text(self, data: str, keep_space: bool) -> None:
        if keep_space:
            first, *rest = data.split("\n")
            self.line.append(first)
            for more in rest:
                self.break_line(force=True)
                self.line.append(more)
            return
        data = _SPACE.sub(" ", data)
        if data.startswith(" ") and (not self.line or self.line[-1].endswith(" ")):
            data = data[1:]
        if data:
            self.line.append(data)

    def break_line(self, force: bool = False) -> None:
        line, self.line = "".join(self.line).rstrip(" "), []
        if line or force:
            self.add([line])

    def add(self, lines: list[str]) -> None:
        if self.gap and self.lines and lines:
            self.lines.append("")
        self.gap = False if lines else self.gap
        self.lines += lines

    def block(self, spaced: bool) -> None:
        self.break_line()
        self.gap = self.gap or spaced


def render(node: Node, keep_space: bool = False) -> list[str]:
    """The visible lines of an element's content."""
    out = Layout()
    _render_into(out, node, keep_space)
    out.break_line()
    return out.lines


def _render_into(out: Layout, node: Node, keep_space: bool) -> None:
    number = int(node.attrs["start"]) if re.fullmatch(r"-?\d{1,9}", node.attrs.get("start") or "") else 1
    for child in node.children:
        if isinstance(child, str):
            out.text(child, keep_space)
        elif not child.visible():
            continue
        elif child.tag == "br":
            out.break_line(force=True)
        elif child.tag == "img":
            out.text(child.attrs.get("alt") or "", False)
        elif child.tag not in BLOCKS:
            _render_into(out, child, keep_space)
        else:
            nested = child.tag in ("ul", "ol") and node.tag == "li"
            spaced = child.tag in SPACED and not nested
            out.block(spaced)
            if child.tag == "table":
                out.add(_table(child))
            elif child.tag == "li":
                mark = f"{number}. " if node.tag == "ol" else "- "
                number += 1
                lines = render(child, keep_space)
                out.add([(mark if k == 0 else " " * len(mark) * bool(x)) + x for k, x in enumerate(lines)])
            elif child.tag in ("dd", "blockquote"):
                out.add(["  " + x if x else x for x in render(child, keep_space)])
            else:
                _render_into(out, child, keep_space or child.tag == "pre")
            out.block(spaced)


def _rows(node: Node) -> Iterator[Node | str]:
    """Visible content of a table and its sections: rows, and whatever else is there."""
    for child in node.children:
        if isinstance(child, str):
            yield child
        elif child.visible():
            if child.tag in ("thead", "tbody", "tfoot"):
                yield from _rows(child)
            else:
                yield child


def _span(cell: Node, name: str, most: int) -> int:
    """Columns or rows that a cell takes."""
    value = cell.attrs.get(name) or ""
    return max(1, min(int(value), most)) if re.fullmatch(r"\d{1,9}", value) else 1


def _cells(row: Node, taken: dict[int, int]) -> list[list[str]]:
    """The cells of a row, empty where cells of earlier rows reach into it.

    ``taken`` has the number of further rows that each such column is taken for.
    """
    cells: list[list[str]] = []
    below: dict[int, int] = {}

    def skip_taken() -> None:
        while taken.get(len(cells)):
            cells.append([""])

    for cell in row.children:
        if isinstance(cell, str):
            if cell.strip():
                skip_taken()
                cells.append([_SPACE.sub(" ", cell).strip()])
        elif cell.visible():
            skip_taken()
            start, columns, rows = len(cells), _span(cell, "colspan", MAX_COLSPAN), _span(cell, "rowspan", MAX_ROWSPAN)
            cells += [render(cell) or [""], *[[""]] * (columns - 1)]
            if rows > 1:
                below.update(dict.fromkeys(range(start, start + columns), rows - 1))
    for column in [*taken]:
        taken[column] -= 1
        if not taken[column]:
            del taken[column]
    taken.update(below)
    return cells


def _table(table: Node) -> list[str]:
    """Rows of cells in columns as wide as their widest cell; what is outside of rows comes first."""
    outside = Node("div", {})
    rows: list[list[list[str]]] = []
    taken: dict[int, int] = {}
    for row in _rows(table):
        if isinstance(row, str) or row.tag != "tr":
            outside.children.append(row)
            continue
        outside.children.append(Node("div", {}))
        rows.append(_cells(row, taken))
    lines = render(outside)
    widths: list[int] = []
    for cells in rows:
        widths += [0] * (len(cells) - len(widths))
        for k, cell in enumerate(cells):
            widths[k] = max(widths[k], *map(len, cell))
    aligned = sum(widths) + 2 * len(widths) <= TABLE_WIDTH
    for cells in rows:
        if aligned:
            for k in range(max(map(len, cells), default=0)):
                parts = (cell[k] if k < len(cell) else "" for cell in cells)
                lines.append("  ".join(x.ljust(w) for x, w in zip(parts, widths, strict=False)).rstrip())
        elif len(cells) == 1:
            lines += cells[0]
        else:
            lines.append(" | ".join(" ".join(filter(None, cell)) for cell in cells))
    return lines


def html_to_text(html: str | None) -> str:
    """All visible text of a page; null and empty pages give an empty text."""
    builder = TreeBuilder()
    builder.read(html or "")
    return "\n".join(render(builder.root)).strip("\n")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the visible ``text`` of every whole page.

    A page without visible text gives an empty text, as do null and empty
    pages.  Broken markup never fails: what cannot be read as a tag is text.
    Repeated rows give repeated results; other columns are ignored.
    """

    @F.pandas_udf("string")
    def visible_text(html: pd.Series) -> pd.Series:
        return html.map(html_to_text, na_action=None)

    return pages.select("page_id", "url", visible_text("html").alias("text"))
