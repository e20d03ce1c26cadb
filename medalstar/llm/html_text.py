"""The visible text of web pages, laid out as a reader sees it.

A builder turns tags into properly nested elements, adding the end tags that HTML lets
authors leave out.  A renderer follows the elements as they open and close: blocks stand on
lines of their own, paragraphs and headings have a blank line around them, list items have
bullets or numbers and are indented, and the cells of a table are aligned in columns.
Nothing visible is left out, be it navigation or text outside of any block; what a browser
does not show (scripts, styles, hidden elements) is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalstar.llm.batches import text_slices

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
HIDDEN = {"head", "script", "style", "template", "title", "noscript", "iframe", "noembed", "noframes", "datalist", "object", "audio", "video", "canvas"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure", "hr"}
BLOCK = SPACED | {
    "address", "article", "aside", "body", "center", "dd", "details", "dialog", "div", "dt", "fieldset", "figcaption", "footer", "form",
    "header", "html", "legend", "li", "main", "menu", "nav", "option", "section", "summary", "caption", "tr",
}
# An opening tag ends these elements, unless one of the second kind lies between.
TABLE = {"table"}
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"} | TABLE),
    "dt": ({"dt", "dd"}, {"dl"} | TABLE),
    "dd": ({"dt", "dd"}, {"dl"} | TABLE),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, TABLE),
    "th": ({"td", "th"}, TABLE),
    "tr": ({"tr", "caption"}, TABLE),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, TABLE),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, TABLE),
    "thead": ({"caption"}, TABLE),
    "body": ({"head"}, set()),
}
# Any other tag, and text, ends an open head.
IN_HEAD = {"title", "meta", "link", "base", "style", "script", "noscript", "template", "basefont", "bgsound", "noframes"}
ENDS_PARAGRAPH = BLOCK - {"body", "html", "option", "tr", "caption", "legend"}

# Quotes count only after an equals sign, as in browsers, and one that never closes counts for
# nothing.  A comment or tag that the page ends in has no end of its own.
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)"
    r"|<(?:[!?]|/(?=[^a-zA-Z]))[^>]*(?:>|\Z)",
    re.S,
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# As many columns as browsers let one cell span.
MOST_COLUMNS = 1000
_SPACE = re.compile(r"[ \t\n\r\f]+")


def events(html: str) -> Iterator[tuple[str, str, str]]:
    """Elements as ("open", tag, attributes), ("close", tag, "") and ("text", text, ""), properly nested."""
    stack: list[str] = []
    count: dict[str, int] = {}

    def close(tags: set[str], until: set[str]) -> Iterator[tuple[str, str, str]]:
        """End the innermost of ``tags``, with all inside it, if it is open within ``until``."""
        if not any(count.get(tag) for tag in tags):
            return
        depth = len(stack)
        while depth and stack[depth - 1] not in tags:
            depth -= 1
            if stack[depth] in until:
                return
        while depth and len(stack) >= depth:
            tag = stack.pop()
            count[tag] -= 1
            yield "close", tag, ""

    at = 0
    while at < len(html):
        token = _TOKEN.search(html, at)
        text = html[at : token.start() if token else len(html)]
        if text:
            if stack and stack[-1] == "head" and _SPACE.sub("", text):
                yield from close({"head"}, set())
            yield "text", unescape(text), ""
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if token[1]:
            yield from close({tag}, set() if tag in TABLE else TABLE)
            continue
        if stack and stack[-1] == "head" and tag not in IN_HEAD:
            yield from close({"head"}, set())
        if tag in ENDS_PARAGRAPH:
            yield from close({"p"}, TABLE | {"td", "th"})
        if tag in IMPLIED_END:
            yield from close(*IMPLIED_END[tag])
        yield "open", tag, token[3]
        if tag in RAW:
            end = re.compile(rf"</{tag}[^>]*>", re.I).search(html, at)
            yield "text", unescape(html[at : end.start() if end else len(html)]), ""
            at = end.end() if end else len(html)
        if tag in VOID or tag in RAW:
            yield "close", tag, ""
        else:
            stack.append(tag)
            count[tag] = count.get(tag, 0) + 1
    for tag in reversed(stack):
        yield "close", tag, ""


def _number(text: str | None, default: int) -> int:
    found = re.match(r"\s*([+-]?[0-9]{1,9})", text or "")
    return int(found[1]) if found else default


class Page:
    """Text under construction: finished lines, the line being written, and the space due before more."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.mark, self.indent, self.gap, self.space = "", 0, False, False

    def write(self, text: str, as_is: bool = False) -> None:
        if as_is:
            first, *rest = text.split("\n")
            self.line.append(first)
            for line in rest:
                self.end_line(always=True)
                self.line.append(line)
            return
        words = _SPACE.sub(" ", text)
        if words.strip(" "):
            lead = " " if self.line and (self.space or words[0] == " ") else ""
            self.line.append(lead + words.strip(" "))
            self.space = words[-1] == " "
        elif words:
            self.space = True

    def end_line(self, always: bool = False) -> None:
        text = "".join(self.line)
        if text or always:
            if self.gap and self.lines:
                self.lines.append("")
            lead = "  " * (self.indent - bool(self.mark)) + self.mark
            self.lines += [(lead if k == 0 else " " * len(lead)) + line for k, line in enumerate(text.split("\n"))]
            self.mark, self.gap = "", False
        self.line, self.space = [], False

    def text(self) -> str:
        self.end_line()
        return "\n".join(line.rstrip() for line in self.lines).strip("\n")


def lay_out(rows: list[list[str | None]]) -> str:
    """Table cells in aligned columns; a cell of several lines keeps them.

    None continues the cell before it, which may then be as wide as all its columns.
    """
    split = [[cell if cell is None else cell.split("\n") for cell in row] for row in rows if row]
    widths = [0] * max(map(len, split), default=0)
    spans = []
    for row in split:
        starts = [k for k, cell in enumerate(row) if cell is not None]
        for k, end in zip(starts, [*starts[1:], len(row)]):
            spans.append((end - k, k, max(map(len, row[k]))))
    # Cells of one column come first; wider ones add only what their columns lack.
    for span, k, width in sorted(spans):
        lacking = width - sum(widths[k : k + span]) - 3 * (span - 1)
        widths[k + span - 1] += max(0, lacking)
    lines = []
    for row in split:
        starts = [k for k, cell in enumerate(row) if cell is not None]
        for at in range(max(len(row[k]) for k in starts)):
            cells = []
            for k, end in zip(starts, [*starts[1:], len(row)]):
                text = row[k][at] if at < len(row[k]) else ""
                cells.append(text.ljust(sum(widths[k:end]) + 3 * (end - k - 1)))
            lines.append(" | ".join(cells).rstrip(" "))
    return "\n".join(lines)


def render(html: str) -> str:
    """All visible text of a page."""
    page, pages, tables, lists = Page(), [], [], []
    unseen = as_is = 0
    opened: list[bool] = []
    for kind, what, attributes in events(html):
        if kind == "text":
            if not unseen:
                page.write(what, as_is=as_is > 0)
            continue
        if kind == "open":
            pairs = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes.strip(" /") else {}
            hides = what in HIDDEN or "hidden" in pairs or bool(_UNSEEN.search(pairs.get("style", "")))
            opened.append(hides)
            unseen += hides
            if unseen:
                continue
            if what in BLOCK:
                page.end_line()
                page.gap |= what in SPACED and not (what in ("ul", "ol") and lists)
            if what == "br":
                page.end_line(always=True)
            elif what == "img" and pairs.get("alt"):
                page.write(unescape(pairs["alt"]))
            elif what == "pre":
                as_is += 1
            elif what in ("ul", "ol", "menu"):
                lists.append(_number(pairs.get("start"), 1) - 1 if what == "ol" else None)
                page.indent += 1
            elif what in ("dd", "blockquote"):
                page.indent += 1
            elif what == "li":
                if lists and lists[-1] is not None:
                    lists[-1] = _number(pairs.get("value"), lists[-1] + 1)
                page.mark = f"{lists[-1]}. " if lists and lists[-1] is not None else "- "
            elif what == "table":
                tables.append([])
            elif what == "tr" and tables:
                tables[-1].append([])
            elif what in ("td", "th") and tables:
                pages.append((page, min(max(_number(pairs.get("colspan"), 1), 1), MOST_COLUMNS)))
                page = Page()
            continue
        hides = opened.pop()
        if unseen:
            unseen -= hides
            continue
        if what in ("td", "th") and tables and pages:
            cell, (page, span) = page.text(), pages.pop()
            tables[-1] = tables[-1] or [[]]
            tables[-1][-1] += [cell, *[None] * (span - 1)]
            continue
        if what in BLOCK:
            page.end_line()
        if what == "pre":
            as_is -= 1
        elif what in ("ul", "ol", "menu"):
            lists.pop()
            page.indent -= 1
        elif what in ("dd", "blockquote"):
            page.indent -= 1
        elif what == "table":
            page.line.append(lay_out(tables.pop()))
            page.end_line()
        page.gap |= what in SPACED and not (what in ("ul", "ol") and lists)
    return page.text()


def page_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, text)`` for every row of ``pages (page_id, html)``; a null page has empty text."""
    kind = pages.schema["page_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            texts = [render((html.as_py() or b"").decode("utf-8", "replace")) for html in part["html"]]
            yield pa.RecordBatch.from_arrays([part["page_id"], pa.array(texts, pa.string())], ["page_id", "text"])

    return pages.select("page_id", F.col("html").cast("binary").alias("html")).mapInArrow(run, f"page_id {kind}, text string")
