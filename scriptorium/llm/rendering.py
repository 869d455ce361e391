"""Text of web pages as a reader sees it.

A small tree builder closes elements whose end tags html leaves out, and drops
what a browser doesn't show. The renderer then writes blocks on lines of their
own, paragraphs with a blank line between them, list items behind their mark,
and table cells in aligned columns. The cells of a row that lays out blocks
stand below each other instead. Preformatted text keeps its spaces.

Null and empty html give an empty text. Markup that never ends is read as far
as it goes. Pages of any length are rendered whole; what is nested very deeply is flattened,
and stays hidden where it was. Repeated rows are rendered each, extra columns pass through,
``text`` replaces a column of that name, and an empty table gives an empty table.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from dataclasses import dataclass, field
from itertools import zip_longest

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, a declaration, or the start of a tag.
_MARKUP = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)", re.DOTALL)
_VALUE_OR_END = re.compile(r">|=[ \t\n\r\f]*([\"']?)")
_HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What is nested deeper than this is laid out as a part of the element at this depth.
MAX_DEPTH = 256
#: The most columns that a cell spans, as in browsers.
MAX_SPAN = 1000
UNSEEN = frozenset(
    "head title script style template noscript noframes iframe object canvas audio video datalist "
    # Parts of formulas and drawings.
    "annotation annotation-xml mphantom defs desc metadata symbol clippath mask pattern marker filter".split()
)
RAW = frozenset("script style template noscript noframes iframe textarea title".split())
#: Anything else ends an open head.
IN_HEAD = frozenset("head base link meta title script style template noscript noframes".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure".split())
BLOCKS = SPACED | frozenset(
    "html body div section article aside header footer nav main address form fieldset details summary li dt dd "
    "figcaption hr tr caption thead tbody tfoot legend center".split()
)
#: What stands between the parts of a formula that are not on one line.
JOINTS = {"mfrac": "/", "msub": "_", "munder": "_", "msup": "^", "mover": "^", "msubsup": "_^", "munderover": "_^"}
CELLS = frozenset(("td", "th"))
SECTIONS = frozenset(("thead", "tbody", "tfoot"))
#: Elements that hold only parts of a table; anything else in them stands before the table.
GRID = SECTIONS | {"table", "tr", "colgroup"}
PARTS = SECTIONS | CELLS | {"tr", "caption", "colgroup", "col"}
#: Elements that an opening tag closes, and the elements beyond which it closes none.
CLOSED_BY = {
    "li": (("li",), ("ul", "ol")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr", "td", "th"), ("table",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "thead": (("thead", "tbody", "tfoot", "tr", "caption"), ("table",)),
    "tbody": (("thead", "tbody", "tfoot", "tr", "caption"), ("table",)),
    "tfoot": (("thead", "tbody", "tfoot", "tr", "caption"), ("table",)),
    "option": (("option",), ("select",)),
    "select": (("select",), ("table",)),
    "input": (("select",), ("table",)),
    "textarea": (("select",), ("table",)),
}


@dataclass(slots=True)
class Node:
    """An element; children are elements and strings."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)


def _attributes(text: str) -> dict[str, str]:
    if not text or text.isspace():
        return {}
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(text)}


def _tag_end(source: str, at: int) -> int:
    """The place of the ``>`` that ends a tag, or -1. Quotes enclose a value only right after its ``=``."""
    while m := _VALUE_OR_END.search(source, at):
        if m[0] == ">":
            return m.start()
        closing = source.find(m[1], m.end()) if m[1] else -1
        at = closing + 1 if closing >= 0 else m.end()
    return -1


class _Open:
    """The elements that are open, the innermost last, and where those of each tag stand."""

    def __init__(self) -> None:
        self.nodes, self.places = [Node("#root")], {}

    def nearest(self, *tags: str) -> int:
        """The depth of the innermost element with one of ``tags``, 0 if none is open."""
        return max((places[-1] for tag in tags if (places := self.places.get(tag))), default=0)

    def cut(self, depth: int) -> None:
        """Close all elements from ``depth`` on."""
        while len(self.nodes) > depth:
            self.places[self.nodes.pop().tag].pop()

    def close(self, tags: tuple[str, ...], limits: tuple[str, ...]) -> None:
        while (depth := self.nearest(*tags)) > self.nearest(*limits):
            self.cut(depth)

    def leave(self, tag: str) -> None:
        limits = () if tag == "table" else ("table",) if tag in PARTS else ("td", "th", "caption", "table")
        if (depth := self.nearest(tag)) > self.nearest(*(x for x in limits if x != tag)):
            if depth > MAX_DEPTH and tag in BLOCKS:
                self.nodes[depth].children.append(Node("div"))
            self.cut(depth)

    def add(self, child: Node | str) -> None:
        outside = child.strip() if isinstance(child, str) else child.tag not in PARTS
        if outside and self.nodes[-1].tag in GRID and (table := self.nearest("table")):
            self.nodes[table - 1].children.insert(-1, child)
        else:
            self.nodes[-1].children.append(child)

    def enter(self, node: Node) -> None:
        """Add an element and open it. A very deep one writes into the element around it, unless it is hidden."""
        if len(self.nodes) <= MAX_DEPTH:
            self.add(node)
        elif not _hidden(node):
            node.children = self.nodes[-1].children
            if node.tag in BLOCKS:
                node.children.append(Node("div"))
        self.places.setdefault(node.tag, []).append(len(self.nodes))
        self.nodes.append(node)

    def enter_grid(self, tag: str) -> None:
        """Go back to where the part of a table belongs, and open the row that a cell lacks."""
        if table := self.nearest("table"):
            around = SECTIONS | {"tr"} if tag in CELLS else SECTIONS if tag == "tr" else ()
            depth = table + 1
            while depth < len(self.nodes) and self.nodes[depth].tag in around:
                depth += 1
            self.cut(depth)
            if tag in CELLS and self.nodes[-1].tag != "tr":
                self.enter(Node("tr"))


def parse(source: str) -> Node:
    """The tree of a page. Wrong or missing end tags never lose text."""
    tree = _Open()
    root, at, written, last = tree.nodes[0], 0, 0, source.rfind(">")

    def add_text(text: str) -> None:
        if tree.nodes[-1].tag == "head" and text.strip(" \t\n\r\f"):
            tree.close(("head",), ())
        tree.add(html.unescape(text))

    while m := _MARKUP.search(source, at):
        end = m.end()
        if m[2] is not None:
            end = _tag_end(source, end) if end <= last else -1
            if end < 0:
                at = m.end()
                continue
            own, end = source[m.end() : end], end + 1
        if m.start() > written:
            add_text(source[written : m.start()])
        at = written = end
        if m[2] is None:
            continue
        tag = m[2].lower()
        if m[1]:
            tree.leave(tag)
            continue
        if tree.nodes[-1].tag == "head" and tag not in IN_HEAD:
            tree.close(("head",), ())
        if tag in CLOSED_BY:
            tree.close(*CLOSED_BY[tag])
        elif tag in BLOCKS and tree.nodes[-1].tag == "p":
            tree.cut(len(tree.nodes) - 1)
        if tag in PARTS:
            tree.enter_grid(tag)
        elif tag == "table" and tree.nodes[-1].tag in GRID and (table := tree.nearest("table")):
            tree.cut(table)
        node = Node(tag, _attributes(own))
        if tag in RAW and not (own.endswith("/") and tree.nearest("svg", "math")):
            tree.add(node)
            stop = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(source, at)
            if tag == "textarea":
                node.children.append(html.unescape(source[at : stop.start() if stop else len(source)]))
            at = written = stop.end() if stop else len(source)
        elif tag in VOID or (own.endswith("/") and tag not in BLOCKS):
            tree.add(node)
        else:
            tree.enter(node)
    if written < len(source):
        add_text(source[written:])
    return root


def _hidden(node: Node) -> bool:
    seen = node.attributes
    return node.tag in UNSEEN or "hidden" in seen or (node.tag == "dialog" and "open" not in seen) or bool(_HIDING.search(seen.get("style", "")))


class _Page:
    """Lines of text in the making. ``gap`` counts the line ends due before the next text."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.gap, self.space = 0, False

    def text(self, text: str) -> None:
        words = _SPACE.sub(" ", text)
        body = words.strip(" ")
        if not body:
            self.space = self.space or bool(words)
            return
        self._start(words[0] == " ")
        self.parts.append(body)
        self.space = words[-1] == " "

    def exact(self, text: str) -> None:
        if text:
            self._start(False)
            self.parts.append(text)

    def _start(self, space: bool) -> None:
        if self.parts:
            self.parts.append("\n" * self.gap or (" " if space or self.space else ""))
        self.gap, self.space = 0, False

    def break_line(self, lines: int = 1) -> None:
        self.gap, self.space = max(self.gap, lines), False

    def result(self) -> str:
        return "".join(self.parts)


def _indented(mark: str, body: str) -> str:
    return mark + body.replace("\n", "\n" + " " * len(mark))


def _rows(table: Node) -> list[Node]:
    found = []
    for child in table.children:
        if isinstance(child, Node) and not _hidden(child):
            found += [child] if child.tag == "tr" else _rows(child) if child.tag in SECTIONS else []
    return found


def _has_blocks(node: Node) -> bool:
    return any(isinstance(c, Node) and not _hidden(c) and (c.tag in BLOCKS or _has_blocks(c)) for c in node.children)


def _span(cell: Node, name: str, most: int) -> int:
    value = cell.attributes.get(name, "").strip()
    return min(int(value), most) if value.isascii() and value.isdigit() and len(value) < 9 else 1


def _placed(rows: list[Node]) -> list[list[tuple[int, int, Node]]]:
    """The visible cells of each row as (first column, column behind it, cell), beside those that reach down from rows above."""
    taken: dict[int, int] = {}
    found = []
    for left, row in zip(range(len(rows), 0, -1), rows):
        column, cells, reaching = 0, [], {c: n - 1 for c, n in taken.items() if n > 1}
        for cell in row.children:
            if isinstance(cell, Node) and cell.tag in CELLS and not _hidden(cell):
                while column in taken:
                    column += 1
                end = column + max(_span(cell, "colspan", MAX_SPAN), 1)
                if (down := _span(cell, "rowspan", left) or left) > 1:
                    reaching |= dict.fromkeys(range(column, end), down - 1)
                cells.append((column, end, cell))
                column = end
        taken = reaching
        found.append(cells)
    return found


def _table(table: Node) -> str:
    """Rows on lines, each cell at the start of its column; cells that lay out blocks keep their lines."""
    rows = []
    for cells in _placed(_rows(table)):
        texts = [_render(cell) for _, _, cell in cells]
        blocks = any("\n" in t and _has_blocks(cell) for t, (_, _, cell) in zip(texts, cells))
        if any(texts):
            rows.append((blocks, [(start, end, t if blocks else _SPACE.sub(" ", t)) for t, (start, end, _) in zip(texts, cells)]))
    lines = [cells for blocks, cells in rows if not blocks]
    columns = sorted({start for cells in lines for start, _, _ in cells})
    needed: dict[int, dict[int, int]] = {}
    for cells in lines:
        for start, end, text in cells:
            until = needed.setdefault(bisect_left(columns, end), {})
            until[start] = max(until.get(start, 0), len(text) + 2)
    starts: dict[int, int] = {}
    for i in range(len(columns) + 1):
        at = max((starts[start] + width for start, width in needed.get(i, {}).items()), default=0)
        at = max(at, starts[columns[i - 1]] + 2 if i else 0)
        if i < len(columns):
            starts[columns[i]] = at
    parts, after = [], False
    for blocks, cells in rows:
        if parts:
            parts.append("\n\n" if blocks or after else "\n")
        line = ""
        for start, _, text in () if blocks else cells:
            line = line.ljust(starts[start]) + text if text else line
        parts.append("\n\n".join(t for _, _, t in cells if t) if blocks else line)
        after = blocks
    return "".join(parts)


def _render(node: Node) -> str:
    page = _Page()
    _write(node, page, False)
    return page.result()


def _options(node: Node) -> list[Node]:
    found = []
    for child in node.children:
        if isinstance(child, Node) and not _hidden(child):
            found += [child] if child.tag == "option" else _options(child)
    return found


def _chosen(select: Node) -> list[Node]:
    """The options that a closed list shows, or all of a list that stands open."""
    options = _options(select)
    size = select.attributes.get("size", "")
    if "multiple" in select.attributes or (size.isdecimal() and int(size) > 1):
        return options
    marked = [o for o in options if "selected" in o.attributes]
    return marked[-1:] or [o for o in options if "disabled" not in o.attributes][:1]


def _formula(tag: str, parts: list[str]) -> str:
    """A fraction, root, or base with its scripts, on one line."""
    parts = [p if p.isalnum() or len(p) < 2 else f"({p})" for p in parts if p]
    if tag == "mroot":
        return "√".join(reversed(parts))
    return "".join(mark + part for mark, part in zip_longest(" " + JOINTS[tag], parts, fillvalue="")).lstrip(" ")


def _write(node: Node, page: _Page, exact: bool) -> None:
    number = int(start) if (start := node.attributes.get("start", "1")).isascii() and start.isdigit() else 1
    for child in node.children:
        if isinstance(child, str):
            (page.exact if exact else page.text)(child)
            continue
        if _hidden(child):
            continue
        tag = child.tag
        if tag == "br":
            page.break_line(page.gap + 1)
            continue
        lines = 2 if tag in SPACED else 1 if tag in BLOCKS else 0
        if tag in ("ul", "ol") and node.tag == "li":
            lines = 1
        if lines:
            page.break_line(lines)
        if tag == "img":
            page.text(html.unescape(child.attributes.get("alt", "")))
        elif tag == "li":
            mark = f"{number}. " if node.tag == "ol" else "- "
            number += 1
            if body := _render(child):
                page.exact(_indented(mark, body))
        elif tag == "table":
            for part in child.children:
                if isinstance(part, str) or part.tag not in SECTIONS | {"tr"}:
                    _write(Node("caption", {}, [part]), page, False)
                    page.break_line()
            page.exact(_table(child))
        elif tag == "select":
            for option in _chosen(child):
                page.space = True
                _write(option, page, exact)
            page.space = True
        elif tag in JOINTS or tag == "mroot":
            page.text(_formula(tag, [_render(Node("mrow", {}, [c])) for c in child.children]))
        elif tag == "msqrt":
            page.text(f"√({_render(child)})")
        elif tag in CELLS or tag == "text":
            page.space = True
            _write(child, page, exact)
        else:
            _write(child, page, exact or tag in ("pre", "textarea"))
        if lines:
            page.break_line(lines)


def visible_text(source: str) -> str:
    """Everything that the page shows, laid out as text."""
    return _render(parse(source))


def render(pages: DataFrame, markup: str = "html") -> DataFrame:
    """``pages`` with ``text``, the visible text of each."""

    @F.pandas_udf("string")
    def text(sources: pd.Series) -> pd.Series:
        return sources.map(visible_text)

    return pages.withColumn("text", text(F.coalesce(F.col(markup).cast("string"), F.lit(""))))
