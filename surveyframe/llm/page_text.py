"""Visible text of web pages with its layout.

A tolerant tree builder reads tags one after the other, closes elements that HTML
leaves open and ignores stray end tags. What is visible is laid out as it is
built: blocks stand on lines of their own, paragraphs and headings apart, list
items are marked and indented, and the cells of a table are aligned in columns.
Time and memory grow with the length of the page, however deep its nesting.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from surveyframe.llm.common import map_texts

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|[^<]+|<", re.DOTALL
)
ATTRIBUTE = re.compile(r"([^\s/=>]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'>][^\s>]*+)))?+")
MAY_HIDE = re.compile("hidden|none|collapse", re.IGNORECASE)  # every way to hide an element has one of these words
HIDDEN_STYLE = re.compile(r"(?:^|[;/])\s*+(?:display\s*+:\s*+none|visibility\s*+:\s*+(?:hidden|collapse))\b", re.IGNORECASE)
SPACES = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea noembed noframes xmp iframe".split())
UNSEEN = frozenset(
    "head script style title template noscript iframe noembed noframes datalist object audio video canvas".split()
)
# Inside drawings and formulas a tag may close itself, and further elements are not drawn.
FOREIGN = frozenset({"svg", "math"})
FOREIGN_UNSEEN = frozenset("desc metadata defs annotation annotation-xml".split())
APART = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
BLOCKS = APART | frozenset(
    "html body address article aside details summary dialog dd div dt fieldset figcaption footer form header hgroup li"
    " main menu nav section legend center tr caption thead tbody tfoot td th option".split()
)
# An opening tag ends the open elements named here, up to the nearest one of its limits.
IMPLIED_ENDS = {
    "li": (frozenset({"li"}), frozenset({"ul", "ol", "menu"})),
    "dt": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "dd": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "tr": (frozenset({"tr", "td", "th", "caption"}), frozenset({"table"})),
    "td": (frozenset({"td", "th"}), frozenset({"table", "tr"})),
    "th": (frozenset({"td", "th"}), frozenset({"table", "tr"})),
    "tbody": (frozenset({"thead", "tbody", "tfoot", "caption"}), frozenset({"table"})),
    "tfoot": (frozenset({"thead", "tbody", "caption"}), frozenset({"table"})),
    "body": (frozenset({"head"}), frozenset({"html"})),
    "option": (frozenset({"option"}), frozenset({"select", "datalist"})),
}
ENDS_HEAD = BLOCKS | FOREIGN | frozenset("a b i em strong span img br select textarea".split())
SCOPES = frozenset("table td th caption html".split())  # a paragraph outside stays open inside these
WIDEST = 60  # characters up to which a cell's width sets that of its column


def attribute_values(attributes: str) -> dict[str, str]:
    """Values by lower-case name; of a repeated attribute the first counts, and one without a value has an empty one."""
    values: dict[str, str] = {}
    for name, *value in ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), html.unescape("".join(value)))
    return values


def is_hidden(attributes: str) -> bool:
    """Whether an element's own attributes hide it."""
    if not MAY_HIDE.search(attributes):
        return False
    values = attribute_values(attributes)
    return "hidden" in values or bool(HIDDEN_STYLE.search(values.get("style", "")))


@dataclass
class Flow:
    """Lines of one box: the page or a table cell."""

    lines: list[str] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    gap: bool = False  # an empty line comes before the next text
    space: bool = False
    indent: int = 0
    marker: str = ""

    def text(self, text: str, kept: bool) -> None:
        if kept:
            if self.space and self.parts:
                self.put(" ")
            self.space = False
            first, *rest = text.split("\n")
            self.put(first)
            for line in rest:
                self.end_line(always=True)
                self.put(line)
            return
        flat = SPACES.sub(" ", text)
        if flat.startswith(" "):
            self.space = True
        if body := flat.strip(" "):
            self.put((" " if self.space and self.parts else "") + body)
            self.space = flat.endswith(" ")

    def put(self, text: str) -> None:
        if text:
            self.parts.append(text)

    def end_line(self, always: bool = False) -> None:
        if self.parts or always:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            lead = "  " * self.indent
            if self.marker:
                lead, self.marker = lead[: -len(self.marker)] + self.marker, ""
            self.lines.append((lead + "".join(self.parts)).rstrip())
            self.parts = []
        self.space = False

    def done(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


def aligned(rows: list[list[str]]) -> list[str]:
    """Rows of cell texts as lines in which columns start at the same place.

    Cells wider than ``WIDEST`` push the rest of their own line aside and leave other
    rows as they are, so that filling grows with the number of cells only.
    """
    cells = [[cell.split("\n") for cell in row] for row in rows]
    widths: list[int] = []
    for row in cells:
        for i, lines in enumerate(row[:-1]):  # a row's last cell needs no filling
            widths += [0] * (i + 1 - len(widths))
            widths[i] = max(widths[i], *(len(line) for line in lines if len(line) <= WIDEST), 0)
    widths += [0] * (max(map(len, cells), default=0) - len(widths))
    out = []
    for row in cells:
        for k in range(max(map(len, row), default=0)):
            line = "  ".join((lines[k] if k < len(lines) else "").ljust(widths[i]) for i, lines in enumerate(row))
            out.append(line.rstrip())
    return out


class PageLayout:
    """Builds the tree of open elements and lays out what is visible."""

    def __init__(self) -> None:
        self.open: list[tuple[str, bool]] = []  # name, and whether it hides what it holds
        self.places: dict[str, list[int]] = {}  # where in it the elements of each name are
        self.hidden = self.kept = 0
        self.flows = [Flow()]
        self.lists: list[int | None] = []  # the next number, None for bullets
        self.tables: list[list[list[str]]] = []

    def in_foreign(self) -> bool:
        """Whether the next tag is part of a drawing or formula, not of a page embedded in one."""
        drawings, formulas, pages = (len(self.places.get(name, ())) for name in ("svg", "math", "foreignobject"))
        return drawings + formulas > pages

    def nearest(self, names: Iterable[str]) -> int:
        """Place of the innermost open element with one of the names, -1 if there is none."""
        return max((self.places[name][-1] for name in names if self.places.get(name)), default=-1)

    def start(self, name: str, attributes: str) -> bool:
        """Open an element; returns whether it stays open."""
        if self.places.get("head") and name in ENDS_HEAD:
            self.close("head")
        if name in IMPLIED_ENDS:
            ended, limits = IMPLIED_ENDS[name]
            while (at := self.nearest(ended)) > self.nearest(limits):
                self.close_from(at)
        elif name in BLOCKS and self.places.get("p"):
            self.close("p", SCOPES)
        foreign = name in FOREIGN or self.in_foreign()
        if foreign and name not in VOID and attributes.endswith("/"):
            return False
        hides = name in UNSEEN or foreign and name in FOREIGN_UNSEEN or is_hidden(attributes)
        if not self.hidden and not hides:
            self.show_start(name, attributes)
        if name in VOID:
            return False
        self.places.setdefault(name, []).append(len(self.open))
        self.open.append((name, hides))
        self.hidden += hides
        return True

    def show_start(self, name: str, attributes: str) -> None:
        flow = self.flows[-1]
        if name == "br":
            flow.end_line(always=True)
        elif name in BLOCKS:
            flow.end_line()
            flow.gap |= name in APART and not (name in ("ul", "ol") and self.lists)
        if name in ("ul", "ol", "menu"):
            first = re.match(r"\s*(\d{1,9})", attribute_values(attributes).get("start", ""))
            self.lists.append(int(first.group(1)) if first else 1) if name == "ol" else self.lists.append(None)
            flow.indent += 1
        elif name == "li" and self.lists:
            number = self.lists[-1]
            flow.marker = "- " if number is None else f"{number}. "
            self.lists[-1] = number if number is None else number + 1
        elif name in ("pre", "textarea"):
            self.kept += 1
        elif name == "text" and self.places.get("svg"):  # each stands at a place of its own
            flow.space = True
        elif name == "table":
            self.tables.append([])
        elif name == "tr" and self.tables:
            self.tables[-1].append([])
        elif name in ("td", "th") and self.tables:
            self.flows.append(Flow())

    def show_end(self, name: str) -> None:
        flow = self.flows[-1]
        if name in BLOCKS and name not in ("td", "th"):
            flow.end_line()
            flow.gap |= name in APART and not (name in ("ul", "ol") and len(self.lists) > 1)
        if name in ("ul", "ol", "menu") and self.lists:
            self.lists.pop()
            flow.indent -= 1
        elif name == "li":
            flow.marker = ""
        elif name in ("pre", "textarea"):
            self.kept -= 1
        elif name == "text" and self.places.get("svg"):
            flow.space = True
        elif name in ("td", "th") and self.tables and len(self.flows) > 1:
            text = self.flows.pop().done()
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.tables[-1][-1].append(text)
        elif name == "table" and self.tables:
            for line in aligned([row for row in self.tables.pop() if row]):
                flow.put(line)
                flow.end_line(always=True)
            flow.gap = True

    def close(self, name: str, scopes: frozenset = frozenset()) -> None:
        """Close the nearest open element of that name, and all within it."""
        at = self.nearest([name])
        if at >= max(self.nearest(scopes), 0):
            self.close_from(at)

    def close_from(self, at: int) -> None:
        while len(self.open) > at:
            name, hides = self.open.pop()
            self.places[name].pop()
            self.hidden -= hides
            if not self.hidden and not hides:
                self.show_end(name)

    def text(self, text: str) -> None:
        if not self.hidden:
            self.flows[-1].text(html.unescape(text), self.kept > 0)

    def done(self) -> str:
        self.close_from(0)
        return self.flows[0].done()


def page_layout(page: str | None) -> str:
    """Visible text of one page; null and empty pages have none."""
    layout, at, page = PageLayout(), 0, page or ""
    last_tag = page.rfind(">")
    while at <= last_tag and (found := TOKEN.match(page, at)):
        at = found.end()
        if name := found.group(2):
            name = name.lower()
            if found.group(1):
                layout.close(name, frozenset({"table"}) if name not in ("table", "body", "html") else frozenset())
                continue
            if layout.start(name, found.group(3)) and name in RAW:
                end = re.compile(f"</{name}", re.IGNORECASE).search(page, at)
                start, at = at, end.start() if end else len(page)
                if name == "textarea":
                    layout.text(page[start:at].removeprefix("\n"))
        elif not found.group().startswith(("<!", "<?")):
            layout.text(found.group())
    layout.text(page[at:])
    return layout.done()


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and visible ``text`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    A null or empty page has an empty text. Repeated rows give repeated results;
    further columns are not read. No shuffle.
    """

    def extract(page_id: int, url: str | None, page: str | None) -> tuple:
        return page_id, url, page_layout(page)

    return map_texts(pages.select("page_id", "url", "html"), lambda: extract, "page_id long, url string, text string")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every crawled page."""
    return extract_pages(spark.read.parquet(f"{folder}/pages.parquet"))
