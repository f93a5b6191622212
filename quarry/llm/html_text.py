"""Visible text of web pages, laid out as a reader sees it."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import small_batches

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript iframe object svg canvas audio video datalist title".split())
#: Blocks with an empty line around them, and blocks that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
BLOCKS = SPACED | frozenset(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form header legend li "
    "main menu nav option section summary tbody tfoot thead tr".split())
#: Start tags that end open elements: which ones, and the elements beyond which they don't reach.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
}
#: What can stand in a head; any other start tag ends it.
HEAD_PARTS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
CELLS = frozenset({"td", "th"})
TABLE_PARTS = CELLS | {"table", "tr", "thead", "tbody", "tfoot"}
P_LIMITS = CELLS | {"table", "button"}
WIDEST_COLUMN = 40
#: How far one cell may reach over others; more is a mistake in the page.
MOST_COLUMNS, MOST_ROWS = 1000, 100
LINE_END = re.compile(r"(?:\r\n?|\n)?")
BLANKS = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")
#: A comment, a tag (closing sign, name, attributes) or another declaration.
MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(/?)([A-Za-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*(?:>|\Z))|[!?/][^>]*(?:>|\Z))""",
    re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
TELLING = re.compile("hidden|style|open|span", re.IGNORECASE)
#: Elements whose content holds no tags.
RAW = {tag: re.compile(f"</{tag}", re.IGNORECASE) for tag in ("script", "style", "textarea", "title", "iframe")}


class Element(NamedTuple):
    tag: str
    gone: bool  # display: none, here or further up
    dim: bool  # visibility: hidden, unless something further down says otherwise
    folded: bool = False  # closed details, of which only the summary shows
    span: tuple[int, int] = (1, 1)  # columns and rows that a cell takes


class Cell(NamedTuple):
    column: int
    end: int  # the column after its last one
    text: str


@dataclass
class Table:
    """Rows of cells, each placed in the first column that cells from rows above leave free."""

    rows: list[list[Cell]] = field(default_factory=list)
    #: Cells that reach into later rows: by first column, the column after the last and the last row.
    reaching: dict[int, tuple[int, int]] = field(default_factory=dict)

    def start_row(self) -> None:
        self.rows.append([])
        self.reaching = {c: r for c, r in self.reaching.items() if r[1] >= len(self.rows) - 1}

    def add(self, text: str, columns: int, rows: int) -> None:
        if not self.rows:
            self.start_row()
        row = len(self.rows) - 1
        at = self.rows[-1][-1].end if self.rows[-1] else 0
        while at in self.reaching and self.reaching[at][1] >= row:
            at = self.reaching[at][0]
        self.rows[-1].append(Cell(at, at + columns, text))
        if rows > 1:
            self.reaching[at] = (at + columns, row + rows - 1)


class Flow:
    """Text of one page or table cell; remembers the white space due before the next word."""

    def __init__(self):
        self.parts: list[str] = []
        self.lines = 0
        self.blank = False
        self.marker = ""

    def write(self, text: str) -> None:
        if self.parts:
            self.parts.append("\n" * self.lines or " " * (self.blank and not self.at_line_start()))
        self.parts += [self.marker, text]
        self.lines, self.blank, self.marker = 0, False, ""

    def at_line_start(self) -> bool:
        """True after preformatted text that ends its last line itself."""
        return bool(self.parts) and self.parts[-1].endswith("\n")

    def leave_lines(self, lines: int) -> None:
        self.lines = max(self.lines, lines - self.at_line_start())

    def flowing(self, text: str) -> None:
        words = BLANKS.sub(" ", text)
        self.blank |= words.startswith(" ")
        if words.strip(" "):
            self.write(words.strip(" "))
            self.blank = words.endswith(" ")


class PageReader:
    """Builds the tree of open elements while it reads, and writes text as elements close."""

    def __init__(self):
        self.open = [Element("", False, False)]
        #: Where the open elements of each tag stand, innermost last.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.flows = [Flow()]
        self.tables: list[Table] = []
        self.lists: list[int | None] = []

    def read(self, html: str) -> str:
        at = 0
        while found := MARKUP.search(html, at):
            if found.start() > at:
                self._data(html[at:found.start()])
            at = found.end()
            if found[1]:
                tag = found[2].lower()
                self._close({tag}, frozenset() if tag in TABLE_PARTS else CELLS)
            elif found[2]:
                tag = found[2].lower()
                self._start(tag, found[3])
                if tag == "pre":
                    at = LINE_END.match(html, at).end()
                if tag in RAW:
                    end = RAW[tag].search(html, at)
                    stop = end.start() if end else len(html)
                    if tag == "textarea":
                        self._data(html[at:stop])
                    at = stop
        self._data(html[at:])
        while len(self.open) > 1:
            self._pop()
        return "".join(self.flows[0].parts)

    def _start(self, tag: str, attributes: str) -> None:
        if self.open[-1].tag == "head" and tag not in HEAD_PARTS:
            self._pop()
        if tag in BLOCKS and self.places["p"]:
            self._close({"p"}, P_LIMITS)
        if tag in IMPLIED_ENDS:
            self._close(*IMPLIED_ENDS[tag])
        given = {}
        if TELLING.search(attributes):
            given = {name.lower(): value.strip("\"'") for name, value in ATTRIBUTE.findall(attributes[:-1])}
        style = re.sub(r"\s", "", given["style"]).lower() if "style" in given else ""
        above = self.open[-1]
        closed = tag in ("dialog", "details") and "open" not in given
        gone = (above.gone or tag in UNSEEN or "hidden" in given or "display:none" in style or closed and tag == "dialog"
                or above.folded and tag != "summary")
        seen = re.search(r"visibility:(\w+)", style) if style else None
        span = (number(given.get("colspan"), MOST_COLUMNS), number(given.get("rowspan"), MOST_ROWS)) if tag in CELLS else (1, 1)
        element = Element(tag, gone, seen[1] != "visible" if seen else above.dim, closed, span)
        if not gone:
            self._begin(tag)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(element)

    def _data(self, data: str) -> None:
        if self.open[-1].tag == "head" and unescape(data).strip(" \t\n\f\r"):
            self._pop()
        element = self.open[-1]
        if element.gone or element.dim or element.folded or not data:
            return
        if "&" in data:
            data = unescape(data)
        if self.places["pre"]:
            self.flows[-1].write(data)
        else:
            self.flows[-1].flowing(data)

    def _close(self, tags: set[str], limits: set[str]) -> None:
        """Close the innermost open element of ``tags`` and all inside it, unless a limit lies between."""
        at = self._innermost(tags)
        if at and at >= self._innermost(limits):
            while len(self.open) > at:
                self._pop()

    def _innermost(self, tags: set[str]) -> int:
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def _begin(self, tag: str) -> None:
        flow = self.flows[-1]
        if tag == "br":
            flow.lines += 1
        elif tag in BLOCKS:
            flow.leave_lines(1 + (tag in SPACED and not (self.lists and tag in ("ul", "ol"))))
        if tag in ("ul", "ol"):
            self.lists.append(0 if tag == "ol" else None)
        elif tag == "li":
            mark = "-"
            if self.lists and self.lists[-1] is not None:
                self.lists[-1] += 1
                mark = f"{self.lists[-1]}."
            flow.marker = "  " * (len(self.lists) - 1) + mark + " "
        elif tag == "table":
            self.tables.append(Table())
        elif tag == "tr" and self.tables:
            self.tables[-1].start_row()
        elif tag in CELLS and self.tables:
            self.flows.append(Flow())

    def _pop(self) -> None:
        element = self.open.pop()
        tag = element.tag
        self.places[tag].pop()
        if element.gone:
            return
        if tag in CELLS and self.tables:
            self.tables[-1].add("".join(self.flows.pop().parts), *element.span)
        elif tag == "table":
            table = aligned(self.tables.pop().rows)
            if table:
                self.flows[-1].write(table)
        elif tag in ("ul", "ol"):
            self.lists.pop()
        if tag in BLOCKS:
            self.flows[-1].leave_lines(1 + (tag in SPACED and not self.lists))


def number(text: str | None, most: int) -> int:
    """The whole number an attribute starts with, between 1 and ``most``."""
    found = re.match(r"\s*\+?([0-9]{1,6})", text or "")
    return min(max(int(found[1]), 1), most) if found else 1


def aligned(rows: list[list[Cell]]) -> str:
    """Rows of cells as lines whose columns start below each other.

    A cell with several lines takes as many.  Of several columns that a cell
    takes, the last is made wide enough for it.  A cell wider than
    ``WIDEST_COLUMN`` is kept whole and moves only the rest of its own line.
    """
    needed: dict[tuple[int, int], int] = {}
    for cell in (cell for row in rows for cell in row):
        own = min(WIDEST_COLUMN, max(map(len, cell.text.split("\n"))))
        needed[cell[:2]] = max(needed.get(cell[:2], 0), own)
    # Only columns in which a cell starts take up space, two blanks apart.
    starts = sorted({column for column, _ in needed})
    widths = [0] * len(starts)
    for column, end in sorted(needed, key=lambda place: (place[1], -place[0])):
        first, after = bisect_left(starts, column), bisect_left(starts, end)
        missing = needed[column, end] - sum(widths[first:after]) - 2 * (after - first - 1)
        widths[after - 1] += max(0, missing)
    offsets = [0, *accumulate(width + 2 for width in widths)]
    out = []
    for row in rows:
        cells = [(offsets[bisect_left(starts, c.column)], offsets[bisect_left(starts, c.end)] - 2, c.text.split("\n")) for c in row]
        for k in range(max((len(lines) for *_, lines in cells), default=0)):
            line, moved = "", 0
            for start, end, lines in cells:
                line = line.ljust(start + moved) + (lines[k] if k < len(lines) else "")
                moved = max(moved, len(line) - end)
            out.append(line.rstrip(" "))
    return "\n".join(line for line in out if line)


def visible_text(html: str | None) -> str:
    """The text a reader sees; empty for a null or empty page."""
    return PageReader().read(html or "")


def extract_text(pages: DataFrame, page_id: str = "page_id", html: str = "html") -> DataFrame:
    """``page_id`` and ``text`` for every page, each page read whole by the task that holds it.

    Hidden elements and those that are never shown (scripts, styles, the head)
    are left out.  Missing and misplaced end tags are handled as browsers do.
    Paragraphs are set apart by an empty line, list items get markers, and
    table cells are aligned in columns, also below and beside cells that take several.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [visible_text(h) for h in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["page_id", "text"])

    return pages.select(F.col(page_id).alias("page_id"), F.col(html).alias("html")).mapInArrow(
        run, f"page_id {pages.schema[page_id].dataType.simpleString()}, text string")
