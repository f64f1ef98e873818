"""Visible text of HTML pages, laid out as a browser shows it.

A tag scanner and a stack of open elements build the page's tree, closing elements where HTML
implies it. Elements that are never shown are left out with all they hold. Blocks start lines of
their own, list items keep their markers and depth, and table cells are padded to columns.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

# Where a comment, declaration or tag starts. What is never closed reaches to the end of the page.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)", re.S)
_ATTRIBUTE = re.compile(r"""[\s/]*(?:(>)|([^\s/>][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|([^\s>]*)))?)""")
_HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NUMBER = re.compile(r"\s*\+?([0-9]{1,9})(?![0-9])")
_ZEROS, _TOO_LARGE = re.compile(r"(&#[xX]?)0+(?=[0-9a-fA-F])"), re.compile(r"&#(?:[0-9]{8,}|[xX][0-9a-fA-F]{7,});?")
_BLANK = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style noscript template title textarea iframe noembed noframes xmp".split())
UNSEEN = frozenset("head script style noscript template title iframe object svg math audio video canvas datalist select noembed noframes".split())
#: Blocks with a blank line around them, and blocks that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr fieldset".split())
PLAIN = frozenset("address article aside body center details dialog dd div dt figcaption footer form header html legend li main nav section summary caption".split())
#: For a start tag, the open elements it ends, and the elements that stop the search for them.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"td", "th", "tr", "caption"}, {"table"}),
    **{part: ({"td", "th", "tr", "caption", "thead", "tbody", "tfoot"}, {"table"}) for part in ("thead", "tbody", "tfoot")},
    "body": ({"head"}, {"html"}),
}
_SCOPE = {"table", "td", "th", "caption", "button"}


def attributes(page: str, at: int) -> tuple[dict[str, str], int]:
    """The attributes of a tag from the end of its name on, and where the tag ends."""
    found: dict[str, str] = {}
    while match := _ATTRIBUTE.match(page, at):
        at = match.end()
        if match[1]:
            return found, at
        found.setdefault(match[2].lower(), match[3] or match[4] or match[5] or "")
    return found, len(page)


def hides(tag: str, given: dict[str, str]) -> bool:
    """Whether an element is never shown, with all it holds."""
    return tag in UNSEEN or "hidden" in given or bool(_HIDING.search(given.get("style", ""))) or (tag == "dialog" and "open" not in given)


def number(given: dict[str, str], name: str, most: int) -> int:
    """A whole-number attribute of at least 1, else 1."""
    match = _NUMBER.match(given.get(name, ""))
    return min(max(int(match[1]), 1), most) if match else 1


def unescape(text: str) -> str:
    """Text with its character references resolved; numbers beyond all characters give the replacement character."""
    return html.unescape(_TOO_LARGE.sub("\ufffd", _ZEROS.sub(r"\1", text))) if "&" in text else text


class Flow:
    """Text laid out in lines, of the page or of one table cell."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = 0
        self.indent = ""
        self.marker = ""
        self.open_space = False

    def write(self, text: str, exact: bool = False) -> None:
        if exact:
            first, *rest = text.split("\n")
            self._put(first)
            for line in rest:
                self.end_line()
                self._put(line)
            return
        text = _BLANK.sub(" ", text)
        if text[:1] == " ":
            self.open_space = bool(self.line)
            text = text[1:]
        if text:
            space = text[-1] == " "
            self._put((" " if self.open_space else "") + (text[:-1] if space else text))
            self.open_space = space

    def _put(self, text: str) -> None:
        if text:
            if not self.line:
                self.lines += [""] * (self.gap - 1 if self.lines else 0)
                self.gap = 0
                self.line.append(self.indent[: len(self.indent) - len(self.marker)] + self.marker)
                self.marker = ""
            self.line.append(text)

    def end_line(self) -> None:
        """Break the line; an empty line stays as one."""
        self.lines.append("".join(self.line))
        self.line, self.open_space = [], False

    def block(self, spaced: bool) -> None:
        """End the line, if any, and keep a distance before the next."""
        if self.line:
            self.end_line()
        self.open_space = False
        self.gap = max(self.gap, 2 if spaced else 1)

    def text(self) -> str:
        self.block(False)
        return "\n".join(line.rstrip() for line in self.lines).strip("\n")


def _aligned(rows: list[list[str]]) -> list[str]:
    """Lines of a table: each column as wide as its widest line, two spaces between columns."""
    cells = [[cell.split("\n") for cell in row] for row in rows]
    widths = [0] * max(map(len, cells), default=0)
    for row in cells:
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], *map(len, cell))
    return ["  ".join((cell[k] if k < len(cell) else "").ljust(width) for cell, width in zip(row, widths)).rstrip() for row in cells for k in range(max(map(len, row), default=0))]


def visible_text(page: str | None) -> str:
    """The text a reader of the page sees; empty for NULL and for pages without any."""
    page = page or ""
    flows, tables, lists = [Flow()], [], []
    spans: list[dict[int, int]] = []  # for each open table, the last row that a column is taken in
    stack: list[tuple[str, bool]] = []  # tag, whether it starts a hidden part
    opened: Counter[str] = Counter()
    hidden = pre = 0

    def close() -> None:
        nonlocal hidden, pre
        tag, unseen = stack.pop()
        opened[tag] -= 1
        if unseen:
            hidden -= 1
            return
        if hidden:
            return
        if tag == "pre":
            pre -= 1
        if tag in ("td", "th") and tables:
            tables[-1][-1].append(flows.pop().text())
        elif tag == "table":
            rows = tables.pop()
            spans.pop()
            for line in _aligned([r for r in rows if r]):
                flows[-1]._put(line)
                flows[-1].end_line()
        elif tag in ("ul", "ol"):
            lists.pop()
            flows[-1].indent = flows[-1].indent[:-4]
        if tag in SPACED or tag in PLAIN:
            flows[-1].block(tag in SPACED and not (tag in ("ul", "ol") and lists))

    def close_to(wanted: set, until: set) -> None:
        if not any(opened[tag] for tag in wanted):
            return
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in until:
                break
            if stack[i][0] in wanted:
                last = i
                while len(stack) > last:
                    close()
                if wanted == {"p"}:
                    break

    at, end = 0, len(page)
    while at < end:
        found = _TOKEN.search(page, at)
        text = page[at : found.start() if found else end]
        if text and not hidden:
            flows[-1].write(unescape(text), pre > 0)
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        given, at = attributes(page, at)
        if found[1]:
            barrier = {"table"} if tag in ("td", "th", "tr", "thead", "tbody", "tfoot") else {"td", "th"} - {tag} if tag not in ("table", "body", "html") else set()
            close_to({tag}, _SCOPE if tag == "p" else barrier)
            continue
        if tag in ENDS:
            close_to(*ENDS[tag])
        elif tag in SPACED or tag in PLAIN:
            close_to({"p"}, _SCOPE)
        if tag in RAW:
            closing = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(page, at)
            inner, at = page[at : closing.start() if closing else end], closing.start() if closing else end
            if tag in ("textarea", "xmp") and not hidden and not hides(tag, given):
                flows[-1].write(unescape(inner), True)
            stack.append((tag, True))
            opened[tag] += 1
            hidden += 1
            if not closing:
                break
            continue
        unseen = hides(tag, given)
        if tag in VOID:
            if tag == "br" and not hidden and not unseen:
                flows[-1].end_line()
            elif tag == "hr" and not hidden and not unseen:
                flows[-1].block(True)
            continue
        if page.endswith("/>", 0, at) and tag in ("svg", "math"):
            continue
        if not hidden and not unseen:
            flow = flows[-1]
            if tag in ("td", "th") and tables:
                if not tables[-1]:
                    tables[-1].append([])
                row, nth, taken = tables[-1][-1], len(tables[-1]), spans[-1]
                while taken.get(len(row), 0) >= nth:  # a cell of an earlier row reaches down to here
                    row.append("")
                first = len(row)
                row += [""] * (number(given, "colspan", 100) - 1)
                if (down := number(given, "rowspan", 1000)) > 1:
                    taken.update(dict.fromkeys(range(first, len(row) + 1), nth + down - 1))
                flows.append(Flow())
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in SPACED or tag in PLAIN:
                flow.block(tag in SPACED and not (tag in ("ul", "ol") and lists))
            if tag == "table":
                tables.append([])
                spans.append({})
            elif tag in ("ul", "ol"):
                start = _NUMBER.match(given.get("start", ""))
                lists.append(None if tag == "ul" else int(start[1]) if start else 1)
                flow.indent += "    "
            elif tag == "li" and lists:
                flow.marker = "- " if lists[-1] is None else f"{lists[-1]}. "
                lists[-1] = None if lists[-1] is None else lists[-1] + 1
            elif tag == "pre":
                pre += 1
                at += page.startswith("\n", at)
        stack.append((tag, unseen))
        opened[tag] += 1
        hidden += unseen
    while stack:
        close()
    return flows[0].text()


def extract_text(pages: DataFrame, *, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Per row: id and ``text``, the page's visible text.

    A NULL page gives an empty text, and repeated rows each give theirs. The work grows with the
    length of a page, however broken its markup is.
    """

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([visible_text(page.as_py()) for page in batch.column(1)], pa.string())], [id_col, "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, html_col).mapInArrow(run, f"`{id_col}` {kind}, text string")
