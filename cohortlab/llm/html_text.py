"""Visible text of web pages, laid out as a reader sees it.

Markup is read into a tree, with the end tags that HTML lets authors leave out
implied. Rendering walks the tree, leaves out what a browser would not show,
and keeps the layout: paragraphs apart, list items marked and indented, table
cells aligned in columns, preformatted text as it is.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.session import ship_library

TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
# Rules of a style sheet, and selectors that name one element by its tag, class or id.
STYLE_RULE = re.compile(r"([^{}]*)\{([^{}]*)\}")
STYLE_COMMENT, OTHER_MEDIA = re.compile(r"/\*.*?\*/", re.S), re.compile(r"@[^{};]*(?:;|\{(?:[^{}]*\{[^{}]*\})*[^{}]*\})")
SIMPLE_SELECTOR = re.compile(r"[\w-]*(?:[.#][\w-]+)?")
# More columns than this can't be spanned.
MOST_COLUMNS = 1000
SPACES = re.compile(r"[ \t\n\r\f]+")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noframes", "xmp", "iframe"}
UNSEEN = {"head", "title", "script", "style", "template", "noscript", "noframes", "iframe", "object", "audio", "video", "canvas",
          "datalist", "select", "svg"}
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "ul", "ol", "dl", "pre", "table", "figure"}
BLOCKS = PARAGRAPHS | {"address", "article", "aside", "body", "center", "dd", "details", "dialog", "div", "dt", "fieldset",
                       "figcaption", "footer", "form", "header", "hr", "legend", "li", "main", "menu", "nav", "section",
                       "summary", "caption", "tr", "html"}
ROW_PARENTS = {"table", "thead", "tbody", "tfoot", "tr"}
# A start tag ends these open elements, unless one of the second set lies between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "caption", "colgroup"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "body": ({"head"}, set()),
}
ENDS_PARAGRAPH = ({"p"}, {"table", "td", "th", "caption", "button", "object"})


class Node:
    __slots__ = ("tag", "children", "hidden", "start", "span", "names")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.children, self.start, self.span, self.names = tag, [], 1, 1, [tag]
        self.hidden = tag in UNSEEN
        if attributes:
            found = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)}
            self.hidden |= "hidden" in found or bool(HIDING_STYLE.search(found.get("style", "")))
            if tag == "ol" and found.get("start", "").isdecimal():
                self.start = int(found["start"])
            if tag in ("td", "th") and found.get("colspan", "").isdecimal():
                self.span = min(max(int(found["colspan"]), 1), MOST_COLUMNS)
            own = [f".{c}" for c in found.get("class", "").split()] + ([f"#{found['id']}"] if found.get("id") else [])
            self.names += own + [tag + name for name in own]


def _close(open_: list[Node], ends: set[str], limits: set[str]) -> None:
    for i in range(len(open_) - 1, 0, -1):
        if open_[i].tag in ends:
            del open_[i:]
            return
        if open_[i].tag in limits:
            return


def _hidden_by(style: str) -> set[str]:
    """Selectors that a style sheet hides: tags, classes and ids. Rules for print or other media are not read."""
    rules = STYLE_RULE.findall(OTHER_MEDIA.sub("", STYLE_COMMENT.sub("", style)))
    shown = {s: bool(HIDING_STYLE.search(body)) for names, body in rules if "display" in body or "visibility" in body
             for s in map(str.strip, names.split(",")) if s and SIMPLE_SELECTOR.fullmatch(s)}
    return {s for s, hidden in shown.items() if hidden}


def parse(html: str) -> Node:
    """The element tree of a page; broken markup gives the tree its tags allow."""
    root = Node("html")
    open_, at = [root], 0
    nodes, hiding = [], set()
    while match := TOKEN.search(html, at):
        if match.start() > at:
            open_[-1].children.append(html[at:match.start()])
        at = match.end()
        slash, name, attributes = match.groups()
        if name is None:
            continue
        name = name.lower()
        if slash:
            _close(open_, {name}, {"table"} if name not in ("table", "body", "html") else set())
            continue
        if name in BLOCKS:
            _close(open_, *ENDS_PARAGRAPH)
        if name in IMPLIED_ENDS:
            _close(open_, *IMPLIED_ENDS[name])
        node = Node(name, attributes)
        open_[-1].children.append(node)
        nodes.append(node)
        if name in RAW:
            end = re.compile(f"</{name}[^>]*>?", re.I).search(html, at)
            node.children.append(html[at:end.start() if end else len(html)])
            at = end.end() if end else len(html)
            if name == "style":
                hiding |= _hidden_by(node.children[0])
        elif name not in VOID and not attributes.endswith("/"):
            open_.append(node)
    if at < len(html):
        open_[-1].children.append(html[at:])
    if hiding:
        for node in nodes:
            node.hidden |= not hiding.isdisjoint(node.names)
    return root


class Flow:
    """Lines of running text with collapsed white space."""

    def __init__(self):
        self.lines: list[str] = []
        self.line = ""
        self.gap = 0
        self.indents: list[str] = []
        self.marker = ""

    def text(self, text: str, kept: bool = False) -> None:
        if kept:
            first, *rest = text.split("\n")
            self._add(first)
            for line in rest:
                self.end_line()
                self._add(line)
            return
        text = SPACES.sub(" ", text)
        if not self.line or self.line[-1] == " ":
            text = text.lstrip(" ")
        self._add(text)

    def _add(self, text: str) -> None:
        if text and not self.line:
            if self.lines and self.gap > 1:
                self.lines.append("")
            self.gap = 0
            self.line = "".join(self.indents)
            if self.marker:
                self.line = self.line[:len(self.line) - len(self.marker)] + self.marker
                self.marker = ""
        self.line += text

    def end_line(self) -> None:
        self.lines.append(self.line.rstrip(" "))
        self.line = ""

    def block(self, gap: int) -> None:
        """End the line under way; a gap of two leaves an empty line before what follows."""
        if self.line:
            self.end_line()
        self.gap = max(self.gap, gap)

    def result(self) -> list[str]:
        self.block(1)
        return self.lines


def _laid_out(rows: list[list[tuple[int, list[str]]]]) -> list[str]:
    """Cells (columns spanned, lines) in columns of equal width, two spaces apart."""
    widths = [0] * max((sum(span for span, _ in row) for row in rows), default=0)
    # Cells of one column set its width; a wider cell then widens the last column that it spans.
    for single in (True, False):
        for row in rows:
            at = 0
            for span, cell in row:
                if (span == 1) == single:
                    missing = max(map(len, cell), default=0) - sum(widths[at:at + span]) - 2 * (span - 1)
                    widths[at + span - 1] += max(0, missing)
                at += span
    out = []
    for row in rows:
        for k in range(max((len(cell) for _, cell in row), default=0)):
            line, at = [], 0
            for span, cell in row:
                line.append((cell[k] if k < len(cell) else "").ljust(sum(widths[at:at + span]) + 2 * (span - 1)))
                at += span
            out.append("  ".join(line).rstrip())
    return out


def render(root: Node) -> str:
    """The visible text of a tree. Elements are entered and left in a loop, so depth is no limit."""
    flow, preformatted = Flow(), 0
    tables: list[tuple[Flow, list]] = []
    # The flow around each open cell, which goes on when the cell ends, and the cell's place in its row.
    cells: list[tuple[Flow, list[str]]] = []
    counters: list[int | None] = []
    steps: list[tuple[object, bool]] = [(root, False)]
    while steps:
        node, leaving = steps.pop()
        if isinstance(node, str):
            flow.text(unescape(node) if "&" in node else node, preformatted > 0)
            continue
        tag = node.tag
        if node.hidden:
            continue
        cell = tag in ("td", "th") and tables
        if not leaving:
            if tag == "br":
                flow.end_line() if flow.line else flow.block(1)
                continue
            if tag in BLOCKS and not (tag == "tr" and tables):
                nested = tag in ("ul", "ol") and counters
                flow.block(2 if tag in PARAGRAPHS and not nested else 1)
            if tag == "pre":
                preformatted += 1
            elif tag in ("ul", "ol"):
                counters.append(node.start if tag == "ol" else None)
            elif tag == "li":
                number = counters[-1] if counters else None
                flow.marker = "- " if number is None else f"{number}. "
                if number is not None:
                    counters[-1] += 1
                flow.indents.append(" " * len(flow.marker))
            elif tag in ("dd", "blockquote"):
                flow.indents.append("  ")
            elif tag == "table":
                tables.append((flow, []))
                flow = Flow()
            elif tag == "tr" and tables:
                tables[-1][1].append([])
            elif cell:
                rows = tables[-1][1]
                if not rows:
                    rows.append([])
                rows[-1].append((node.span, []))
                flow.block(1)
                cells.append((flow, rows[-1][-1][1]))
                flow = Flow()
            steps.append((node, True))
            # White space between rows and cells is never shown, not even in preformatted text.
            steps.extend((child, False) for child in reversed(node.children)
                         if not (tag in ROW_PARENTS and preformatted and isinstance(child, str) and not child.strip(" \t\n\r\f")))
            continue
        if cell:
            outer, lines = cells.pop()
            lines.extend(flow.result())
            flow = outer
        elif tag == "table":
            loose, (flow, rows) = flow.result(), tables.pop()
            for line in [*loose, *_laid_out(rows)]:
                flow.text(line, True)
                flow.block(1)
        elif tag == "pre":
            preformatted -= 1
        elif tag in ("ul", "ol"):
            counters.pop()
        elif tag in ("li", "dd", "blockquote"):
            flow.indents.pop()
            flow.marker = ""
        if tag in BLOCKS and not cell and not (tag == "tr" and tables):
            nested = tag in ("ul", "ol") and counters
            flow.block(2 if tag in PARAGRAPHS and not nested else 1)
    return "\n".join(flow.result()).strip("\n")


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """(id, text) of every page, repeated rows included; a null page has a null text. Other columns are not read."""
    ship_library(pages.sparkSession)
    read = pages.select(F.col(id_col).alias("id"), F.col(html_col).cast("string").alias("html"))

    def extract(batches):
        for batch in batches:
            texts = [None if html is None else render(parse(html)) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    return read.mapInArrow(extract, f"id {read.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", id_col)
