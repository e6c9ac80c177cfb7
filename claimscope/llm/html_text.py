"""Visible text of HTML pages, laid out as a browser would.

A page is cut into tags and text and built into a tree: elements whose end tag may
be left out end where the next one implies it, stray end tags are ignored. What
isn't displayed (scripts, styles, hidden elements) is dropped. Blocks stand on
lines of their own, with a blank line where browsers leave a margin; list items
are marked and indented; the cells of a table's columns are aligned.
"""

from __future__ import annotations

import html
import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A quote encloses a value only after an equals sign; elsewhere it is part of a name.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)"""
    r"""((?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)?+)*+)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
DECLARATION = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([\w-]+)\s*(!\s*important)?", re.I)
SPACES = re.compile(r"[ \t\r\n\f]+")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = {name: re.compile(rf"</{name}[\s/>]", re.I) for name in "script style textarea title iframe noembed noframes xmp".split()}
NEVER_SHOWN = set("script style template noscript head title iframe noembed noframes datalist".split())
BLOCKS = set("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre search section
    summary table tbody tfoot thead tr ul xmp""".split())
MARGIN = set("blockquote dl figure h1 h2 h3 h4 h5 h6 hr ol p pre table ul menu dir xmp".split())
LISTS = {"ul", "ol", "menu", "dir"}
# What a start tag ends: (open elements that it ends, elements that it doesn't look beyond).
CELLS, ROWS = {"td", "th"}, {"tbody", "thead", "tfoot"}
ENDS = {
    "li": ({"li"}, LISTS), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": (CELLS, {"tr", "table"}), "th": (CELLS, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    **{name: (ROWS, {"table"}) for name in ROWS}, "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}), "body": ({"head"}, set()),
}
MOST_NESTED = 200
WIDEST_COLUMN = 60
WIDEST_SPAN = 1000


class Element:
    """``start`` is a list's first number; a cell has the columns and rows that it spans."""

    __slots__ = ("name", "children", "start", "columns", "rows")

    def __init__(self, name: str, attributes: dict[str, str] | None = None):
        self.name, self.children = name, []
        self.start, self.columns, self.rows = (_number(attributes or {}, x) for x in ("start", "colspan", "rowspan"))


def _number(attributes: dict[str, str], name: str) -> int:
    """A whole number of at most 9 digits at the start of an attribute, else 1."""
    found = re.match(r"\s*(-?\d{1,9})", attributes[name]) if name in attributes else None
    return int(found[1]) if found else 1


def attributes_of(tag: str) -> dict[str, str]:
    """Names and values of the attributes in a start tag; the first of a name counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(tag):
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


def is_hidden(attributes: dict[str, str]) -> bool:
    """Whether the attribute hidden or the element's own style hides it."""
    declared = sorted(DECLARATION.findall(attributes.get("style", "")), key=lambda x: bool(x[2]))
    style = {name.lower(): value.lower() for name, value, _ in declared}
    return "hidden" in attributes or style.get("display") == "none" or style.get("visibility") == "hidden"


def parse(page: str) -> Element:
    """The tree of displayed elements and texts. Deeper than 200 levels, elements
    become siblings; one that is hidden there ends at its own end tag. An unclosed comment or tag runs to the end of the page."""
    root = Element("html")
    stack, hidden, at = [root], 0, 0
    deeper: dict[str, int] = {}  # How many elements of each name are open below the deepest level.
    buried, level = "", 0  # The hidden element below the deepest level, and how many of its name are open.
    while at < len(page):
        tag = TOKEN.search(page, at)
        end = tag.start() if tag else len(page)
        if end > at and not hidden and not buried:
            stack[-1].children.append(html.unescape(page[at:end]))
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name or name in ("html", "body") and (tag[1] or len(stack) > 1 and stack[-1].name != "head"):
            continue
        ends, beyond = ENDS.get(name, ({"p"}, {"td", "th", "table", "button"}) if name in BLOCKS else ((), ()))
        if buried and not tag[1] and level == 1 and buried in ends:
            buried = ""
        if buried:
            if name == buried:
                level += -1 if tag[1] else 1
                buried = buried if level else ""
            elif name in RAW and not tag[1]:
                close = RAW[name].search(page, at)
                at = close.start() if close else len(page)
            continue
        if tag[1] and deeper.get(name):
            deeper[name] -= 1
            continue
        if tag[1]:
            k = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].name == name), 0)
            if k and not (name not in BLOCKS and any(x.name in CELLS for x in stack[k + 1:])):
                hidden = 0 if hidden and k <= hidden else hidden
                del stack[k:]
                deeper.clear()
            continue
        for k in range(len(stack) - 1, 0, -1) if ends else ():
            if stack[k].name in beyond:
                break
            if stack[k].name in ends:
                hidden = 0 if hidden and k <= hidden else hidden
                del stack[k:]
                break
        attributes = attributes_of(tag[3]) if tag[3] else {}
        dropped = name in NEVER_SHOWN or is_hidden(attributes)
        element = Element(name, attributes)
        if name in RAW:
            close = RAW[name].search(page, at)
            text = page[at:close.start() if close else len(page)]
            at = page.find(">", close.start()) + 1 or len(page) if close else len(page)
            if dropped or hidden:
                continue
            element.children.append(html.unescape(text))
            stack[-1].children.append(element)
            continue
        if not dropped and not hidden:
            stack[-1].children.append(element)
        if name not in VOID and len(stack) < MOST_NESTED:
            stack.append(element)
            hidden = hidden or (len(stack) - 1 if dropped else 0)
        elif name not in VOID and dropped and not hidden:
            buried, level = name, 1
        elif name not in VOID:
            deeper[name] = deeper.get(name, 0) + 1
    return root


def _table(table: Element) -> str:
    """Rows of aligned cells, those that span several columns or rows included;
    captions and texts outside cells stand above."""
    above, rows, waiting = [], [], list(reversed(table.children))
    taken: dict[int, int] = {}  # For how many more rows a cell from above takes a column.
    while waiting:
        child = waiting.pop()
        if isinstance(child, Element) and child.name in ROWS:
            waiting.extend(reversed(child.children))
        elif isinstance(child, Element) and child.name == "tr":
            cells = [c for c in child.children if isinstance(c, Element) and c.name in CELLS]
            row, column = [], 0
            for cell in cells:
                while taken.get(column):
                    taken[column] -= 1
                    column += 1
                columns = min(max(cell.columns, 1), WIDEST_SPAN)
                row.append((column, columns, SPACES.sub(" ", render(cell))))
                column += columns
                taken.update((k, cell.rows - 1) for k in range(column - columns, column) if cell.rows > 1)
            taken.update((k, n - 1) for k, n in taken.items() if k >= column and n)
            rows.append(row)
            above.extend(c for c in child.children if c not in cells)
        else:
            above.append(child)
    widths = [0] * max((column + columns for row in rows for column, columns, _ in row), default=0)
    for column, columns, cell in (x for row in rows for x in row):
        if columns == 1:
            widths[column] = max(widths[column], min(len(cell), WIDEST_COLUMN))
    begins = list(itertools.accumulate((n + 2 for n in widths), initial=0))
    lines = []
    for row in rows:
        line = ""
        for column, _, cell in row:
            line = (line + "  " if line else "").ljust(begins[column]) + cell
        lines.append(line.rstrip())
    other = Element("div")
    other.children = above
    return "\n".join(x for x in (render(other), *lines) if x)


def render(element: Element, keep: bool = False) -> str:
    """The text of an element; ``keep`` leaves white space as it is."""
    blocks: list[tuple[str, bool]] = []
    line: list[str] = []
    number = element.start

    def finish() -> None:
        text = "".join(line)
        line.clear()
        if not keep:
            text = "\n".join(SPACES.sub(" ", part).strip() for part in text.split("\v")).strip("\n")
        else:
            text = text.replace("\v", "\n").strip("\n")
        if text.strip():
            blocks.append((text, False))

    waiting = list(reversed(element.children))
    while waiting:
        child = waiting.pop()
        if isinstance(child, str):
            line.append(child.replace("\v", " "))
        elif child.name == "br":
            line.append("\v")
        elif child.name in BLOCKS or child.name in CELLS or child.name == "caption":
            finish()
            text = _table(child) if child.name == "table" else render(child, keep or child.name in ("pre", "xmp"))
            if child.name == "li":
                mark = f"{number}. " if element.name == "ol" else "- "
                number += 1
                text = mark + text.replace("\n", "\n" + " " * len(mark)) if text else ""
            elif child.name == "dd":
                text = "  " + text.replace("\n", "\n  ") if text else ""
            if text:
                blocks.append((text, child.name in MARGIN and not (child.name in LISTS and element.name == "li")))
        else:
            waiting.extend(reversed(child.children))
    finish()
    out = ""
    for k, (text, margin) in enumerate(blocks):
        out += ("\n\n" if margin or blocks[k - 1][1] else "\n") * (k > 0) + text
    return out


def visible_text(pages: DataFrame) -> DataFrame:
    """page_id and the visible text of each page (page_id, html). Null and empty
    pages have an empty text; input that isn't HTML is text as it stands."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((render(parse(page.as_py() or "")) for page in batch.column(1)), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], names=["page_id", "text"])

    return pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("html").cast("string").alias("html")).mapInArrow(
        extract, "page_id bigint, text string")
