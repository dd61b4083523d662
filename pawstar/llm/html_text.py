"""The visible text of web pages, laid out as a reader would see it.

A page is read tag by tag into a tree.  End tags that authors may leave out are
implied (a new ``<li>`` ends the last one), stray ones are ignored.  The tree is
then rendered: hidden parts are left out, white space collapses, blocks stand on
lines of their own, list items get their marker, and the cells of a table are
padded so that its columns line up, also where cells span columns or rows.  Nothing
visible is dropped as boilerplate.

A tag, comment or quoted value that never ends reaches to the end of the page, as
in browsers.  So no part is read twice, and broken pages take no longer than others.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
SPACES = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())  # hold text, never tags
HIDDEN = frozenset(
    "head title script style template noscript iframe noembed noframes object audio video canvas datalist rp "
    "desc defs metadata annotation annotation-xml".split()  # the last four inside drawings and formulas
)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section "
    "summary table caption ul".split()
)
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote ul ol dl pre table figure hr".split())  # with an empty line around them
# A start tag ends these open elements, up to the nearest of the elements behind the bar.
IMPLIED_END = {
    "li": ("li", "ul ol menu"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "tr": ("tr td th caption colgroup", "table"),
    "td": ("td th", "tr table"),
    "th": ("td th", "tr table"),
    "thead": ("thead tbody tfoot tr td th caption colgroup", "table"),
    "tbody": ("thead tbody tfoot tr td th caption colgroup", "table"),
    "tfoot": ("thead tbody tfoot tr td th caption colgroup", "table"),
    "option": ("option", "select datalist"),
    "body": ("head", "html"),
}
IMPLIED_END = {k: (frozenset(a.split()), frozenset(b.split())) for k, (a, b) in IMPLIED_END.items()}
INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.IGNORECASE)
MARKS = {"details": "open", "option": "selected", "select": "multiple"}
MAX_DEPTH = 200  # deeper elements are laid out as if they were closed
MAX_WIDTH = 120  # wider cells push the rest of their own row aside, not the column


class Element:
    __slots__ = ("tag", "children", "hidden", "start", "columns", "rows", "marked")

    def __init__(self, tag: str, hidden: bool = False, start: int = 1, columns: int = 1, rows: int = 1, marked: bool = False):
        self.tag, self.hidden, self.start, self.columns, self.rows = tag, hidden, start, columns, rows
        self.marked = marked  # open details, a selected option, a select that shows all options
        self.children: list[Element | str] = []


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(text)}


def _number(text: str | None, default: int = 1) -> int:
    return int(text) if text and re.fullmatch(r"-?[0-9]{1,9}", text.strip()) else default


def _open(tag: str, text: str) -> Element:
    if not text.strip(" /\n\t"):
        return Element(tag, tag in HIDDEN)
    own = _attributes(text)
    hidden = tag in HIDDEN or "hidden" in own or bool(INVISIBLE_STYLE.search(own.get("style", "")))
    hidden = hidden or (tag == "dialog" and "open" not in own)
    columns, rows = (min(max(_number(own.get(name)), 1), 1000) for name in ("colspan", "rowspan"))
    marked = MARKS.get(tag, "") in own or (tag == "select" and _number(own.get("size")) > 1)
    return Element(tag, hidden, _number(own.get("start")), columns, rows, marked)


def parse(page: str) -> Element:
    """The page's tree; any text gives one."""
    root = Element("html")
    stack, at = [root], 0
    while at < len(page):
        match = TOKEN.search(page, at)
        text = page[at : match.start() if match else len(page)]
        if text:
            stack[-1].children.append(html.unescape(text))
        if not match:
            break
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            crosses = tag not in BLOCKS and any(x.tag in ("td", "th", "table") for x in stack[depth + 1 :])
            if depth and not crosses:
                del stack[depth:]
            continue
        ends, stop = IMPLIED_END.get(tag, (frozenset({"p"}), frozenset({"td", "th", "table", "button"})) if tag in BLOCKS else (frozenset(), frozenset()))
        if tag in BLOCKS and tag in IMPLIED_END and stack[-1].tag == "p":
            stack.pop()
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in stop:
                break
            if stack[i].tag in ends:
                outer = next((j for j in range(i, 0, -1) if stack[j].tag in stop), 0)
                first = next(j for j in range(outer + 1, i + 1) if stack[j].tag in ends)
                del stack[first:]
                break
        element = _open(tag, match[3])
        stack[-1].children.append(element)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*+>?", re.IGNORECASE).search(page, at)
            element.children.append(html.unescape(page[at : end.start() if end else len(page)]))
            at = end.end() if end else len(page)
        elif tag not in VOID and len(stack) < MAX_DEPTH:
            stack.append(element)
    return root


class Layout:
    """Lines of text under construction."""

    def __init__(self):
        self.lines: list[str] = []
        self.open: list[str] = []  # parts of the line that is being written
        self.gap = False  # white space is due before the next word

    def words(self, text: str) -> None:
        words = SPACES.sub(" ", text)
        bare = words.strip(" ")
        if not bare:
            self.gap = self.gap or bool(words)
            return
        if self.open and (self.gap or words[0] == " "):
            self.open.append(" ")
        self.open.append(bare)
        self.gap = words[-1] == " "

    def end_line(self) -> None:
        self.lines.append("".join(self.open))
        self.open, self.gap = [], False

    def fresh_line(self, spaced: bool = False) -> None:
        if self.open:
            self.end_line()
        self.gap = False
        if spaced and self.lines and self.lines[-1]:
            self.lines.append("")

    def place(self, lines: list[str]) -> None:
        """Finished lines, with an empty one before and after them."""
        if lines:
            self.fresh_line(True)
            self.lines += [*lines, ""]

    def text(self) -> list[str]:
        self.fresh_line()
        used = [i for i, line in enumerate(self.lines) if line]
        return self.lines[used[0] : used[-1] + 1] if used else []


def _inner(element: Element) -> list[str]:
    layout = Layout()
    for child in element.children:
        _render(child, layout)
    return layout.text()


def _render(node: Element | str, layout: Layout) -> None:
    if isinstance(node, str):
        layout.words(node)
        return
    tag = node.tag
    if node.hidden:
        return
    if tag == "br":
        layout.end_line()
    elif tag == "table":
        layout.place(_table(node))
    elif tag in ("ul", "ol", "menu", "dir"):
        layout.place(_list(node))
    elif tag == "pre":
        layout.place("".join(_plain(node)).strip("\r\n").split("\n"))
    elif tag == "select" and not node.marked:
        options = list(_options(node))
        for option in [o for o in options if o.marked][-1:] or options[:1]:
            layout.words("".join(_plain(option)))
    elif tag == "details" and not node.marked:
        layout.fresh_line()
        for child in [c for c in node.children if isinstance(c, Element) and c.tag == "summary"][:1]:
            _render(child, layout)
    elif tag == "blockquote":
        layout.place(["  " + line if line else "" for line in _inner(node)])
    elif tag in BLOCKS:
        layout.fresh_line(tag in SPACED)
        for child in node.children:
            _render(child, layout)
        layout.fresh_line(tag in SPACED)
    else:
        for child in node.children:
            _render(child, layout)


def _plain(node: Element) -> Iterator[str]:
    for child in node.children:
        if isinstance(child, str):
            yield child
        elif child.tag == "br":
            yield "\n"
        elif not child.hidden:
            yield from _plain(child)


def _options(node: Element) -> Iterator[Element]:
    for child in node.children:
        if isinstance(child, Element) and not child.hidden:
            if child.tag == "option":
                yield child
            else:
                yield from _options(child)


def _list(node: Element) -> list[str]:
    lines, number = [], node.start
    for child in node.children:
        if isinstance(child, str) or child.tag != "li":
            layout = Layout()
            _render(child, layout)
            lines += layout.text()
        elif not child.hidden:
            mark = f"{number}. " if node.tag == "ol" else "- "
            number += 1
            own = _inner(child) or [""]
            lines += [(mark if i == 0 else " " * len(mark)) + line if line or i == 0 else "" for i, line in enumerate(own)]
    return lines


def _table(node: Element) -> list[str]:
    lines, rows = [], []
    for part in node.children:
        if isinstance(part, str) or part.tag not in ("thead", "tbody", "tfoot", "tr", "td", "th"):
            layout = Layout()  # captions, and text that doesn't belong in a table
            _render(part, layout)
            lines += layout.text()
        elif not part.hidden:
            inside = part.children if part.tag in ("thead", "tbody", "tfoot") else [part]
            for row in inside:
                if isinstance(row, str):
                    lines += [row.strip()] if row.strip() else []
                elif not row.hidden:
                    cells = [row] if row.tag in ("td", "th") else row.children
                    loose = [c for c in cells if isinstance(c, str) and c.strip()]
                    lines += [c.strip() for c in loose]
                    rows.append([c for c in cells if not isinstance(c, str) and not c.hidden])
    return lines + _aligned(rows)


def _aligned(rows: list[list[Element]]) -> list[str]:
    """Rows of cells with every column starting at one place."""
    placed: list[list[tuple[int, list[str]]]] = []  # per row, the column and the lines of each cell
    room: dict[int, dict[int, int]] = {0: {}}  # per column, the columns where cells before it start and their widths
    taken: dict[int, int] = {}  # rows for which a cell from above still fills a column
    for row in rows:
        cells, column, below = [], 0, {c: n - 1 for c, n in taken.items() if n > 1}
        for i, cell in enumerate(row):
            while column in taken:
                column += 1
            text = _inner(cell)
            cells.append((column, text))
            width = max(map(len, text), default=0)
            room.setdefault(column, {})
            if i < len(row) - 1 and width <= MAX_WIDTH:
                before = room.setdefault(column + cell.columns, {})
                before[column] = max(before.get(column, 0), width)
            if cell.rows > 1:
                below |= dict.fromkeys(range(column, column + cell.columns), cell.rows - 1)
            column += cell.columns
        placed.append(cells)
        taken = below
    starts, at = {}, 0
    for column in sorted(room):
        at = starts[column] = max([at, *(starts[c] + width + 2 for c, width in room[column].items())])
    lines = []
    for cells in placed:
        for k in range(max((len(text) for _, text in cells), default=0)):
            line = ""
            for column, text in cells:
                if k < len(text) and text[k]:
                    line = (line + "  " if line else "").ljust(starts[column]) + text[k]
            lines.append(line)
    return lines


def visible_text(page: str | None) -> str:
    """All text that the page shows; NULL and empty pages show none."""
    lines: list[str] = []
    for line in _inner(parse(page or "")):
        if line or (lines and lines[-1]):  # one empty line at a time
            lines.append(line)
    return "\n".join(lines).replace("\xa0", " ")


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the visible text of each page in place of its markup, and of a
    column that is named ``text_col`` already."""

    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(visible_text, na_action=None).astype(object)

    columns = [c for c in pages.columns if c not in (html_col, text_col)]
    return pages.select(*columns, F.pandas_udf(texts, "string")(F.col(html_col)).alias(text_col))
