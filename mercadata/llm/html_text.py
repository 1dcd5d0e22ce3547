"""Visible text of web pages, laid out as a reader sees it.

A small tree builder follows the rules browsers apply to loose markup: the head ends at the first
text or tag that may not stand in it, a paragraph where a block begins, a list item or table cell
where the next one begins, and unknown end tags count for nothing. The tree is then rendered: hidden parts are left out, blocks get lines of their own,
lists their marks, and table cells line up in columns.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercadata.llm import spans

START = re.compile(r"<(?=/?[a-zA-Z]|[!?])")
OTHER = r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)"
TOKEN = re.compile(OTHER + r"((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
LOOSE = re.compile(OTHER + r"([^>]*+)>", re.S)  # for pages whose quotes do not match
RULE = re.compile(r"([^{}]*)\{([^{}]*)\}")
AT_RULE = re.compile(r"/\*.*?\*/|@[^{;]*(?:;|\{(?:[^{}]*\{[^{}]*\})*+[^{}]*\})", re.S)
ATTRIBUTE = re.compile(r"([^\s/>][^\s/>=]*)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]*))?")
MAY_CONCEAL = re.compile(r"hidden|style", re.I)
SPAN = re.compile(r"\b(col|row)span\s*=\s*[\"']?\s*(\d{1,4})", re.I)
CONCEALED = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "noframes", "xmp"}
IN_HEAD = {"base", "link", "meta", "style", "script", "title", "noscript", "template", "noframes"}
UNSEEN = {"head", "script", "style", "title", "noscript", "iframe", "template", "noframes", "datalist", "object",
          "audio", "video", "canvas", "svg"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure"}
BLOCKS = SPACED | {"address", "article", "aside", "body", "center", "dd", "details", "dialog", "div", "dt", "fieldset",
                   "figcaption", "footer", "form", "header", "hr", "html", "legend", "li", "main", "nav", "option",
                   "section", "summary", "caption", "tr", "td", "th", "tbody", "thead", "tfoot"}
# What an opening tag closes, and the elements that such an implied end never crosses.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
          "tbody": ({"tbody", "thead", "tfoot"}, {"table"}), "tfoot": ({"tbody", "thead", "tfoot"}, {"table"}),
          "option": ({"option"}, {"select"})}
DEEPEST = 200  # elements below this depth join their ancestor there
WIDEST = 60  # columns with wider cells are not padded
MOST_COLUMNS = 1000  # cells that span more count as spanning so many
FIELDS = {"button", "input", "select", "textarea"}  # stand apart from the words beside them


class Node:
    __slots__ = ("tag", "parts", "shown", "wide", "high")

    def __init__(self, tag: str, shown: bool = True):
        self.tag, self.parts, self.shown, self.wide, self.high = tag, [], shown, 1, 1


def conceals(tag: str, attributes: str, rules: set[str]) -> bool:
    """Whether an element is hidden, by the attribute of that name, its style or a style rule of the page."""
    values = {}
    for name, value in ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), value.strip("\"'"))
    names = {tag, "#" + values.get("id", ""), *("." + c for c in values.get("class", "").split())}
    return "hidden" in values or bool(CONCEALED.search(unescape(values.get("style", "")))) or not rules.isdisjoint(names)


def concealing_rules(style: str) -> set[str]:
    """Tags, classes and ids that a style sheet hides everywhere; rules for print and the like do not count."""
    found = set()
    for selectors, body in RULE.findall(AT_RULE.sub("", style)):
        if CONCEALED.search(body):
            found.update(s.strip() for s in selectors.split(","))
    return found


def build_tree(page: str) -> Node:
    """The page's elements with the ends that the markup leaves out."""
    root = Node("html")
    path, at = [root], 0

    def close(tags: set[str], fence: set[str]) -> None:
        for k in range(len(path) - 1, 0, -1):
            if path[k].tag in tags:
                del path[k:]
                return
            if path[k].tag in fence:
                return

    token, rules = TOKEN, set()
    while at < len(page):
        start = START.search(page, at)
        found = start and token.match(page, start.start())
        if start and not found and token is TOKEN:
            # A quote that never ends would be looked for again at every tag.
            token = LOOSE
            found = token.match(page, start.start())
        text = unescape(page[at:found.start() if found else len(page)])
        if path[-1].tag == "head" and text.strip(" \t\n\f\r"):
            path.pop()
        if text:
            path[-1].parts.append(text)
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            close({tag}, {"table", "td", "th"} - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html") else set())
            continue
        if tag in ("html", "head", "body") and any(n.tag == tag for n in path[1:]):
            continue
        if path[-1].tag == "head" and tag not in IN_HEAD:
            path.pop()
        if tag in BLOCKS:
            close({"p"}, {"td", "th", "li", "table", "div"})
        if tag in CLOSES:
            close(*CLOSES[tag])
        node = Node(tag, tag not in UNSEEN and not ((rules or MAY_CONCEAL.search(found[3])) and conceals(tag, found[3], rules)))
        if tag in ("td", "th"):
            spans_of = {side.lower(): max(1, int(n)) for side, n in SPAN.findall(found[3])}
            node.wide, node.high = min(spans_of.get("col", 1), MOST_COLUMNS), spans_of.get("row", 1)
        path[-1].parts.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            node.parts.append(unescape(page[at:end.start() if end else len(page)]))
            if tag == "style":
                rules |= concealing_rules(node.parts[0])
            at = end.end() if end else len(page)
        elif tag not in VOID and len(path) < DEEPEST:
            path.append(node)
    return root


class Lines:
    """Rendered lines; text runs together until a block or a break ends the line."""

    def __init__(self):
        self.done: list[str] = []
        self.line: list[str] = []

    def text(self, text: str) -> None:
        self.line.append(text)

    def end(self, blank: bool = False) -> None:
        line = " ".join("".join(self.line).split())
        self.line.clear()
        if line:
            self.done.append(line)
        if blank and self.done and self.done[-1]:
            self.done.append("")

    def block(self, lines: list[str]) -> None:
        self.end()
        self.done += lines


def table_lines(table: Node) -> list[str]:
    """Rows as lines, with the cells of a column below each other; what stands outside all cells comes first."""
    rows, loose, todo = [], Node("div"), list(reversed(table.parts))
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            loose.parts.append(part)
        elif not part.shown:
            continue
        elif part.tag == "tr":
            cells = []
            for c in part.parts:  # an inline element is loose too, unless it holds cells
                cell = isinstance(c, Node) and (c.tag in BLOCKS or any(isinstance(x, Node) and x.tag in ("td", "th") for x in c.parts))
                (cells if cell else loose.parts).append(c)
            rows.append([(render(c), c.wide, c.high) for c in cells if c.shown])
        elif part.tag in ("tbody", "thead", "tfoot"):
            todo.extend(reversed(part.parts))
        else:
            loose.parts.append(part)
    grid, taken = [], {}  # columns that a cell further up still fills, with the rows left
    for row in rows:
        at, placed, below = 0, [], {c: n - 1 for c, n in taken.items() if n > 1}
        for lines, wide, high in row:
            while at in taken:
                at += 1
            placed.append((at, wide, lines))
            if high > 1:
                below.update(dict.fromkeys(range(at, at + wide), high - 1))
            at += wide
        grid.append(placed)
        taken = below
    width = [0] * max((at + wide for row in grid for at, wide, _ in row), default=0)
    for at, wide, lines in sorted((cell for row in grid for cell in row), key=lambda cell: cell[1]):
        size = max(map(len, lines), default=0)
        missing = size - sum(width[at:at + wide]) - 2 * (wide - 1)
        if missing > 0 and size <= WIDEST:
            width[at + wide - 1] += missing
    starts = [0]
    for w in width:
        starts.append(starts[-1] + w + 2)
    out = render(loose)
    for row in grid:
        for k in range(max((len(lines) for _, _, lines in row), default=0)):
            line = ""
            for at, _, lines in row:
                line = (line + "  " if line.strip() and len(line) + 2 > starts[at] else line.ljust(starts[at])) + (lines[k] if k < len(lines) else "")
            out.append(line.rstrip())
    return out


def render(node: Node) -> list[str]:
    """The lines of one element."""
    out, number = Lines(), 0
    if node.tag == "pre":
        out.done = "".join(plain(node)).strip("\n").split("\n")
        return out.done
    for part in node.parts:
        if isinstance(part, str):
            out.text(part)
        elif not part.shown:
            continue
        elif part.tag in ("br", "hr"):
            out.end()
        elif part.tag == "table":
            out.end(True)
            out.block(table_lines(part))
            out.end(True)
        elif part.tag == "li":
            number += 1
            mark = f"{number}. " if node.tag == "ol" else "- "
            lines = [x for x in render(part) if x]
            out.block([(" " * len(mark) if k else mark) + x for k, x in enumerate(lines)])
        elif part.tag in BLOCKS:
            spaced = part.tag in SPACED and node.tag != "li"
            out.end(spaced)
            out.block(render(part))
            out.end(spaced)
        elif part.tag in FIELDS:
            out.text(f" {' '.join(render(part))} ")
        else:  # an inline element continues the line, unless it holds blocks
            lines = render(part) if any(isinstance(x, Node) for x in part.parts) else None
            if lines is None:
                out.text("".join(part.parts))
            elif len(lines) < 2:
                edge = [isinstance(part.parts[k], str) and part.parts[k][k:k + 1 or None].isspace() for k in (0, -1)]
                out.text(" " * edge[0] + "".join(lines) + " " * edge[1])
            else:
                out.block(lines)
    out.end()
    while out.done and not out.done[-1]:
        out.done.pop()
    return out.done


def plain(node: Node):
    """All shown text of an element with its white space."""
    for part in node.parts:
        if isinstance(part, str):
            yield part
        elif part.tag == "br":
            yield "\n"
        elif part.shown:
            yield from plain(part)


def visible_text(page: str | None) -> str:
    return "\n".join(render(build_tree(page))) if page else ""


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` in place of the HTML: all that a reader sees, in order.

    A missing or empty page gives an empty text, a page without markup its words. Other columns
    stay as they are; one named ``text`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    rows = pages.select(*kept, F.col(html_col).cast("string").alias("text"))

    def extracted(batches):
        for batch in batches:
            for part in spans.slices(batch):
                text = pa.array([visible_text(x) for x in part["text"].to_pylist()], pa.string())
                yield part.set_column(part.num_columns - 1, "text", text)

    return rows.mapInArrow(extracted, rows.schema)
