"""The visible text of web pages, laid out as a browser would show it.

Tags build up the chain of open elements, with the end tags that HTML lets authors leave
out put in. Hidden elements give no text. Blocks stand on lines of their own, paragraphs
apart; list items have their mark and indent; the cells of a table stand in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head script style template noscript iframe object datalist title audio video canvas".split())
# What may stand in a head; anything else ends it.
IN_HEAD = set("base basefont bgsound link meta title script style template noscript noframes".split())
# Parts of drawings and formulas that aren't shown.
UNDRAWN = set("annotation annotation-xml clippath defs desc marker mask metadata pattern symbol".split())
# Blocks with an empty line around them, and those on lines of their own.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure form fieldset hr".split())
BLOCKS = SPACED | set("html body div section article header footer nav aside main address li dt dd tr caption details summary figcaption legend option center".split())
# A start tag ends these open elements, unless one of the second set stands between.
LISTS, TABLE = {"ul", "ol", "dl"}, {"table"}
CELL = {"td", "th"}
ENDS = (
    {"li": ({"li"}, LISTS), "dt": ({"dt", "dd"}, LISTS), "dd": ({"dt", "dd"}, LISTS), "option": ({"option"}, {"select"})}
    | {cell: (CELL, TABLE) for cell in CELL}
    | {"tr": ({"tr", "caption"}, TABLE), "body": ({"head"}, set())}
    | {part: ({"thead", "tbody", "tfoot", "caption"}, TABLE) for part in ("thead", "tbody", "tfoot")}
)
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")
COLUMN_GAP = "  "
# Cells are padded to the width of their column, but to no more characters than this.
WIDEST_PADDING = 80


class Lines:
    """Text set in lines, with the space between blocks and the indent of lists."""

    def __init__(self):
        self.done: list[str] = []
        self.line: list[str] = []
        self.space = self.apart = False
        self.mark = self.indent = ""

    def add(self, text: str, kept: bool) -> None:
        if kept:
            for i, part in enumerate(text.split("\n")):
                if i:
                    self.end()
                self.line.append(part)
            return
        text = SPACE.sub(" ", text)
        if text.strip(" "):
            self.line.append((" " if self.line and (self.space or text[0] == " ") else "") + text.strip(" "))
            self.space = text[-1] == " "
        else:
            self.space = self.space or bool(text)

    def end(self, apart: bool = False) -> None:
        """End the line, if one is begun; ``apart`` leaves an empty line before the next."""
        if self.line:
            if self.apart and self.done:
                self.done.append("")
            self.done.append((self.mark + "".join(self.line)).rstrip())
            self.line, self.mark, self.apart = [], self.indent, False
        self.space = False
        self.apart = self.apart or apart

    def rows(self) -> list[str]:
        self.end()
        return self.done


class Page(HTMLParser):
    """Builds the chain of open elements and sets the text of the visible ones."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, str]] = []  # tag, hidden, the indent outside
        self.lines = [Lines()]
        self.tables: list[list[list[list[str]]]] = []
        self.counts: list[int | None] = []
        self.kept = 0
        self.opened: Counter[str] = Counter()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Conditional comments, whole or damaged, and the like are comments, as in browsers."""
        return self.parse_bogus_comment(i)

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.shut({"head"}, set())

    def drawn(self) -> bool:
        return self.opened["svg"] + self.opened["math"] > 0

    def is_block(self, tag: str) -> bool:
        """Whether an element stands on lines of its own, as each text of a drawing does."""
        return tag in BLOCKS or tag == "text" and self.opened["svg"] > 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        ended, wall = ENDS.get(tag, ({"p"}, TABLE | CELL | {"li"}) if tag in BLOCKS else (set(), set()))
        self.shut(ended, wall)
        if tag in CELL | {"tr"} and not self.tables:
            tag = "div"  # a cell outside of any table is a block
        given = dict(attrs)
        hidden = bool(self.open and self.open[-1][1]) or tag in UNSEEN or "hidden" in given or bool(HIDDEN_STYLE.search(given.get("style") or ""))
        hidden = hidden or tag in UNDRAWN and self.drawn()
        lines = self.lines[-1]
        if not hidden:
            if tag == "br":
                lines.line = lines.line or [""]
                lines.end()
            elif self.is_block(tag):
                lines.end(tag in SPACED and not (tag in LISTS and self.counts))
        if tag in VOID:
            return
        self.open.append((tag, hidden, lines.indent))
        self.opened[tag] += 1
        if hidden:
            return
        if tag in ("ul", "ol", "dl"):
            self.counts.append(0 if tag == "ol" else None)
        elif tag in ("li", "dd"):
            if self.counts and self.counts[-1] is not None:
                self.counts[-1] += 1
            mark = "  " if tag == "dd" else "- " if not self.counts or self.counts[-1] is None else f"{self.counts[-1]}. "
            lines.mark, lines.indent = lines.indent + mark, lines.indent + " " * len(mark)
        elif tag == "pre":
            self.kept += 1
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append([])
        elif tag in CELL:
            self.tables[-1] = self.tables[-1] or [[]]
            self.lines.append(Lines())

    def handle_endtag(self, tag: str) -> None:
        self.shut({tag}, (CELL | TABLE) - {tag} if tag not in TABLE else set())

    def handle_data(self, data: str) -> None:
        if SPACE.sub("", data):
            self.end_head()
        if not (self.open and self.open[-1][1]):
            self.lines[-1].add(data, bool(self.kept))

    def finish(self) -> str:
        """Take what is left of the input, close all elements and return the text."""
        super().close()
        while self.open:
            self.leave(*self.open.pop())
        return "\n".join(self.lines[0].rows())

    def shut(self, tags: set[str], wall: set[str]) -> None:
        """Close the innermost open element among ``tags`` and all inside it, unless a wall stands before."""
        if not any(self.opened[t] for t in tags):
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in tags:
                while len(self.open) > at:
                    self.leave(*self.open.pop())
                return
            if self.open[at][0] in wall:
                return

    def leave(self, tag: str, hidden: bool, indent: str) -> None:
        self.opened[tag] -= 1
        if hidden:
            return
        if tag in CELL:
            self.tables[-1][-1].append(self.lines.pop().rows())
            return
        lines = self.lines[-1]
        if tag == "table":
            lines.end()  # text that stood between the cells
            for row in aligned(self.tables.pop()):
                lines.line = [row]
                lines.end()
        if self.is_block(tag):
            lines.end(tag in SPACED and not (tag in LISTS and len(self.counts) > 1))
        if tag in LISTS:
            self.counts.pop()
        elif tag in ("li", "dd"):
            lines.mark = lines.indent = indent
        self.kept -= tag == "pre"


def aligned(table: list[list[list[str]]]) -> list[str]:
    """The rows of a table as lines; each column is as wide as its widest cell, up to ``WIDEST_PADDING``."""
    widths: list[int] = []
    for row in table:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row):
            widths[i] = min(max([widths[i], *map(len, cell)]), WIDEST_PADDING)
    out = []
    for row in table:
        for at in range(max([0, *map(len, row)])):
            out.append(COLUMN_GAP.join((cell[at] if at < len(cell) else "").ljust(width) for cell, width in zip(row, widths)).rstrip())
    return out


def visible_text(html: str | None) -> str:
    """All visible text of a page; empty for null."""
    page = Page()
    page.feed(html or "")
    return page.finish()


def rendered(html: Column | str) -> Column:
    """The visible text of a column of pages. A null or empty page has an empty text."""

    @F.pandas_udf("string")
    def render(pages: pd.Series) -> pd.Series:
        return pd.Series([visible_text(p) for p in pages], dtype=object)

    return render(html)
