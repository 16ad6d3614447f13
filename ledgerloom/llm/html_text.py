"""Visible text of web pages, laid out as a text browser would show it.

A small tree builder adds the end tags that HTML lets authors leave out; a renderer then
walks the tree, skips what a browser does not show, and keeps the layout: blank lines around
paragraphs and headings, bullets and numbers of lists, preformatted text, and table cells
padded into columns.  All visible text is kept, navigation and footers too.

Each page is rendered by itself inside the task that read it, so nothing is shuffled.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_UNSEEN = {"head", "script", "style", "template", "noscript", "title", "datalist", "iframe", "object", "audio", "video", "canvas"}
_UNDRAWN = {"defs", "desc", "metadata", "symbol", "clippath", "mask", "marker", "pattern"}  # inside svg
_RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
_SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure", "hr"}
_BLOCK = _SPACED | {"address", "article", "aside", "body", "caption", "center", "dd", "details", "div", "dt", "fieldset", "figcaption",
                    "footer", "form", "header", "html", "legend", "li", "main", "nav", "option", "section", "summary", "tr"}

# An element that starts ends the open ones of the first set, looking no further than the second.
_IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "body": ({"head"}, {"html"}),
}
_ENDS_PARAGRAPH = _BLOCK - {"tr", "option", "li", "dd", "dt", "caption", "body", "html"}

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_DISPLAY = re.compile(r"(?<![\w-])display\s*:\s*([a-z-]+)", re.I)
_VISIBILITY = re.compile(r"(?<![\w-])visibility\s*:\s*(visible|hidden|collapse)", re.I)
_STYLE = re.compile(r"<style((?:\s[^<>]*)?)>(.*?)(?:</style|\Z)", re.I | re.S)
_CSS_APART = re.compile(r"/\*.*?(?:\*/|\Z)|@[a-z-]+[^@{};]*+(?:;|\{(?:[^{}]*+\{[^{}]*+\})*+[^{}]*+\})", re.I | re.S)
_SELECTOR = re.compile(r"([a-z][a-z0-9]*|\*)?((?:[.#][\w-]+)*)", re.I)
_VALUES = re.compile(r"(?<![\w-])(?!style\b|type\b)[\w:-]+\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
_DEEPEST = 40  # lists and tables nested deeper than this are laid out as plain blocks
_SPACE = re.compile(r"[ \t\n\r\f]+")


class Element:
    """``shown`` is false for what takes no room at all, ``visible`` for text that leaves its room empty."""

    __slots__ = ("tag", "shown", "visible", "attributes", "children")

    def __init__(self, tag: str, shown: bool = True, visible: bool = True, attributes: dict[str, str] | None = None):
        self.tag, self.shown, self.visible, self.attributes, self.children = tag, shown, visible, attributes or {}, []

    def number(self, name: str, default: int | None) -> int | None:
        """A whole number given as attribute ``name``."""
        found = re.match(r"\s*([+-]?[0-9]{1,9})", self.attributes.get(name, ""))
        return int(found[1]) if found else default


class _Styles:
    """Display and visibility that the page's own style sheets give to elements.

    Selectors of one element are followed (tag, classes, id); those that depend on other elements,
    on states or on media are not, so in doubt text is shown.
    """

    def __init__(self, source: str):
        self.rules: dict[str, list] = {}
        sheets = [css for attributes, css in _STYLE.findall(source) if "print" not in attributes.lower()]
        for order, rule in enumerate(_CSS_APART.sub(" ", "\n".join(sheets)).split("}")):
            selectors, _, body = rule.partition("{")
            display, visibility = _last(_DISPLAY, body), _last(_VISIBILITY, body)
            for selector in selectors.split(",") if display or visibility else []:
                if (m := _SELECTOR.fullmatch(selector.strip())) and m[0]:
                    tag, names = (m[1] or "*").lower(), frozenset(re.findall(r"[.#][\w-]+", m[2]))
                    weight = (sum(n[0] == "#" for n in names), len(names), tag != "*", order)
                    self.rules.setdefault(min(names, default=tag), []).append((weight, tag, names, display, visibility))

    def of(self, tag: str, attributes: dict[str, str]) -> tuple[str | None, str | None]:
        """The display and the visibility of an element; its own style goes before the sheets'."""
        style = attributes.get("style", "")
        display, visibility = _last(_DISPLAY, style), _last(_VISIBILITY, style)
        if self.rules:
            names = {f".{c}" for c in attributes.get("class", "").split()} | ({f"#{attributes['id']}"} if "id" in attributes else set())
            fitting = sorted((r for key in {*names, tag, "*"} for r in self.rules.get(key, ()) if r[1] in (tag, "*") and r[2] <= names),
                             key=lambda r: r[0], reverse=True)
            display = display or next((r[3] for r in fitting if r[3]), None)
            visibility = visibility or next((r[4] for r in fitting if r[4]), None)
        if display is None and attributes.get("hidden", "until-found" if "hidden" not in attributes else "").lower() != "until-found":
            display = "none"
        return display, visibility


def _last(pattern: re.Pattern, text: str) -> str | None:
    found = pattern.findall(text)
    return found[-1].lower() if found else None


def _attributes(text: str) -> dict[str, str]:
    """Attributes of a start tag; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for name, value in _ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), html.unescape(value[1:-1] if value[:1] in ("'", '"') else value))
    return found


def build_tree(source: str) -> Element:
    """Elements and text pieces of a page, with implied end tags added."""
    root = Element("html")
    stack, at, opened, styles = [root], 0, Counter(), _Styles(source)

    def add_text(text: str) -> None:
        if stack[-1].visible:
            stack[-1].children.append(html.unescape(text))

    def close(tags: set[str], until: set[str]) -> None:
        if not any(opened[t] for t in tags):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                opened.subtract(e.tag for e in stack[i:])
                del stack[i:]
                return
            if stack[i].tag in until:
                return

    while m := _MARKUP.search(source, at):
        if m.start() > at:
            add_text(source[at:m.start()])
        at = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if m[1]:
            close({tag}, {"table"} - {tag})
            continue
        if tag == "html":
            continue
        if tag in _IMPLIED:
            close(*_IMPLIED[tag])
        if tag in _ENDS_PARAGRAPH:
            close({"p"}, {"td", "th", "li", "table", "button"})
        in_svg = tag == "svg" or opened["svg"] > 0
        attributes = _attributes(m[3])
        display, visibility = styles.of(tag, attributes)
        shown = tag not in _UNSEEN and not (in_svg and tag in _UNDRAWN) and display != "none"
        element = Element(tag, shown, visibility == "visible" if visibility else stack[-1].visible, attributes)
        # Labels of a drawing stand apart, each at its own place.
        apart = [" "] * (in_svg and (tag == "text" or tag == "tspan" and not attributes.keys().isdisjoint(("x", "y", "dx", "dy"))))
        stack[-1].children += [*apart, element, *apart]
        if in_svg and _VALUES.sub(" ", m[3]).endswith("/"):  # only there can an element end in its start tag
            continue
        if tag in _RAW:
            end = re.compile(f"</{tag}(?=[\\s/>])[^>]*>|\\Z", re.I).search(source, at)
            if element.visible:
                element.children.append(source[at:end.start()] if tag != "textarea" else html.unescape(source[at:end.start()]))
            at = end.end()
        elif tag not in _VOID:
            stack.append(element)
            opened[tag] += 1
    if at < len(source):
        add_text(source[at:])
    return root


class _Page:
    """Lines of rendered text; blank lines are owed until text follows."""

    def __init__(self, depth: int = 0, as_is: bool = False):
        self.depth = depth  # of lists and tables around it
        self.as_is = as_is  # keep white space and line breaks
        self.lines: list[str] = []
        self.line: list[str] = []
        self.blank = False

    def text(self, piece: str) -> None:
        if self.as_is:
            self.line.append(piece)
            return
        piece = _SPACE.sub(" ", piece)
        if piece[:1] == " " and (not self.line or self.line[-1][-1:] in (" ", "\n")):
            piece = piece[1:]
        if piece:
            self.line.append(piece)

    def end_line(self, blank: bool = False) -> None:
        line = "".join(self.line)
        line = line.strip("\n") if self.as_is else line.rstrip(" ")
        self.line = []
        if line:
            if self.blank and self.lines:
                self.lines.append("")
            self.lines += line.split("\n") if self.as_is else [line]
            self.blank = False
        self.blank |= blank

    def done(self) -> str:
        self.end_line()
        return "\n".join(self.lines)


def _render(children: list, page: _Page) -> None:
    """Write the visible ones of ``children``; containers of unbounded depth are walked with a stack."""
    todo: list = list(reversed(children))
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            page.text(node)
        elif callable(node):
            node()
        elif node.shown:
            tag = node.tag
            if tag == "br" and page.as_is:
                page.text("\n")
            elif tag == "br":
                if not page.line and page.lines:
                    page.blank = True
                page.end_line()
            elif tag == "table" and page.depth < _DEEPEST:
                _own_lines(page, _table(node, page.depth + 1, page.as_is))
            elif tag in ("ul", "ol", "menu") and page.depth < _DEEPEST:
                _own_lines(page, _list(node, page.depth + 1, page.as_is))
            elif tag in ("pre", "textarea") and not page.as_is:
                _own_lines(page, _inner(node.children, page.depth, as_is=True).split("\n"))
            elif tag in _BLOCK:
                spaced = tag in _SPACED
                page.end_line(spaced)
                todo.append(lambda spaced=spaced: page.end_line(spaced))
                todo += reversed(node.children)
            else:
                if tag in ("td", "th"):
                    todo.append(" ")
                todo += reversed(node.children)


def _own_lines(page: _Page, lines: list[str]) -> None:
    page.end_line(True)
    if any(lines):
        if page.blank and page.lines:
            page.lines.append("")
        page.lines += lines
        page.blank = True


def _inner(children: list, depth: int, as_is: bool) -> str:
    page = _Page(depth, as_is)
    _render(children, page)
    return page.done()


def _list(element: Element, depth: int, as_is: bool) -> list[str]:
    lines, loose = [], []
    n = element.number("start", 1)
    for child in [*element.children, None]:
        if isinstance(child, Element) and child.tag == "li" or child is None:
            if text := _inner(loose, depth, as_is):
                lines += text.split("\n")
            loose = []
            if child is not None and child.shown:
                n = child.number("value", n)
                mark = f"{n}. " if element.tag == "ol" else "- "
                n += 1
                first, *rest = _inner(child.children, depth, as_is).split("\n")
                if first or child.visible:
                    lines += [(mark + first).rstrip(), *[" " * len(mark) * bool(r) + r for r in rest]]
        else:
            loose.append(child)
    return lines


def _table(element: Element, depth: int, as_is: bool) -> list[str]:
    """Rows of cells padded into columns; other content comes first.

    A cell that spans columns takes the room of all of them.  Where padding would make the table
    many times longer than its text, as beside one very long cell, each cell gets lines of its own.
    """
    rows, loose, todo = [], [], list(reversed(element.children))
    while todo:
        node = todo.pop()
        if isinstance(node, Element) and node.tag in ("thead", "tbody", "tfoot"):
            todo += reversed(node.children) if node.shown else []
        elif isinstance(node, Element) and node.tag == "tr":
            if node.shown:
                row, column = [], 0
                for c in node.children:
                    if not (isinstance(c, Element) and c.tag in ("td", "th")):
                        loose.append(c)
                    elif c.shown:
                        span = min(max(c.number("colspan", 1), 1), 1000)
                        row.append((column, column + span, _inner(c.children, depth, as_is).split("\n")))
                        column += span
                if node.visible or any(any(text) for _, _, text in row):
                    rows.append(row)
        else:
            loose.append(node)
    lines = text.split("\n") if (text := _inner(loose, depth, as_is)) else []
    return lines + _aligned(rows)


def _aligned(rows: list[list[tuple[int, int, list[str]]]]) -> list[str]:
    """Lines of a table whose cells are given as first column, column after the last, and lines."""
    # Only columns in which a cell begins need room.
    begins = sorted({first for row in rows for first, _, _ in row})
    widths = [0] * len(begins)
    cells = [[(bisect_left(begins, first), bisect_left(begins, end), text) for first, end, text in row] for row in rows]
    for first, end, text in sorted((c for row in cells for c in row), key=lambda c: c[1] - c[0]):
        widths[end - 1] += max(0, max(map(len, text)) - _room(widths, first, end))
    heights = [max((len(text) for _, _, text in row), default=0) for row in cells]
    letters = sum(len(line) - line.count(" ") for row in cells for _, _, text in row for line in text)
    if sum(heights) * _room(widths, 0, len(widths)) > 8 * letters + 80 * sum(heights):
        return [line for row in cells for _, _, text in row for line in text if line]
    return [" | ".join((text[i] if i < len(text) else "").ljust(_room(widths, first, end)) for first, end, text in row).rstrip()
            for row, height in zip(cells, heights) for i in range(height)]


def _room(widths: list[int], first: int, end: int) -> int:
    """Characters from the begin of one column to the end of another, separators between them included."""
    return sum(widths[first:end]) + 3 * (end - first - 1)


def render_html(source: str | None) -> str:
    """The visible text of one page; empty for NULL and for pages that show nothing."""
    if not source:
        return ""
    page = _Page()
    _render([build_tree(source)], page)
    return page.done()


def extract_text(pages: DataFrame, source: str = "html", target: str = "text") -> DataFrame:
    """``pages`` with the visible text of column ``source`` in column ``target``.

    Pages are rendered whole.  A NULL or empty page gives empty text; text without markup comes
    back with its white space collapsed.  Repeated rows and all other columns are kept; an
    existing ``target`` is replaced.
    """
    @F.pandas_udf("string")
    def visible(parts: pd.Series) -> pd.Series:
        return pd.Series([render_html(p) for p in parts], dtype="object")

    return pages.withColumn(target, visible(source))


def page_texts(spark, source_dir: str) -> DataFrame:
    """The visible text of every page."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "html")
    return extract_text(pages).select("page_id", "text")
