"""Flatten the table rows of an HTML page into two arrays that Spark expressions can query.

Court pages are not valid XML, so Spark's built-in ``xpath`` cannot parse them. This module is the
only extraction step that runs in Python, and it has no court-specific logic. Both arrays are in
page order:

``nodes``
    One entry per text node and tracked start tag inside a table row or caption. ``tag`` names the
    element (the parent, for a text node), ``depth`` is its depth below the outermost row, and
    ``path`` holds the trailing steps of its path, such as ``/td[3]/b[1]``. ``text`` is null for an
    element, and ``row`` is the index of the innermost row.
``rows``
    One entry per row or caption, including nested ones, with its own ``depth``. ``start`` (1-based)
    and ``size`` give its slice of ``nodes``, and ``children`` gives the slice for each child
    ``step``. ``table_no`` is its table's position among sibling tables, ``parent`` identifies that
    table, ``next`` is the index of the table's next row, and ``leading`` is true when no content
    of any kind precedes the row in the table.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Set
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

# These patterns are valid in both Python and Java, so page validation and parsing tokenize tags
# identically. An unterminated comment or script consumes the rest of the page.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
TOKEN_PATTERN = (
    r"<(?:!--.*?(?:-->|(?!.))|[!?][^>]*+>?"
    rf"|(script|style)(?![^\s/>]){_ATTRIBUTES_PATTERN}>?(.*?)(?:</\1\s*>|(?!.))"
    rf"|(/?)([a-z][^\s/>]*+)(?:>|({_ATTRIBUTES_PATTERN})>?))"
)
_TOKEN_RE = re.compile(TOKEN_PATTERN, re.IGNORECASE | re.DOTALL | re.ASCII)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CHILDLESS_TAGS = _VOID_TAGS | {"script", "style"}
_TRACKED_TAGS = frozenset({"a", "b", "s", "table"})
_ROW_TAGS = frozenset({"tr", "caption"})
_CELL_TAGS = frozenset({"td", "th"})
_TABLE_TAGS = _ROW_TAGS | _CELL_TAGS | {"table", "thead", "tbody", "tfoot"}
_IMPLICITLY_CLOSED_TAGS = {"td": _CELL_TAGS, "th": _CELL_TAGS, "tr": _ROW_TAGS}
_EXPECTED_PARENT_TAG = {"td": "tr", "th": "tr", "tr": "table"}

# Maximum number of path steps in a field rule. A node's depth and this many trailing steps are
# enough to evaluate any rule, so memory use stays linear in page length regardless of nesting.
MAX_PATH_STEPS = 12
_PAGES_PER_BATCH = 256

_INT, _TEXT = pa.int32(), pa.string()
_NODE_FIELDS = dict.fromkeys(("tag", "path", "text", "href"), _TEXT) | {
    "row": _INT,
    "depth": _INT,
}
_NODES_TYPE = pa.list_(pa.struct(_NODE_FIELDS))
_CHILDREN_TYPE = pa.list_(pa.struct({"step": _TEXT, "start": _INT, "size": _INT}))
_ROW_FIELDS = {
    "tag": _TEXT,
    "leading": pa.bool_(),
    "children": _CHILDREN_TYPE,
} | dict.fromkeys(
    ("index", "table_no", "parent", "next", "start", "size", "depth"), _INT
)
_TABLE_ROWS_TYPE = pa.list_(pa.struct(_ROW_FIELDS))


class _OpenElement:
    """An element on the parser stack that has not been closed yet."""

    __slots__ = ("tag", "nth", "path", "depth", "start", "row", "children", "last_row")

    def __init__(
        self, tag: str, nth: int, start: int, parent: _OpenElement | None
    ) -> None:
        self.tag = tag
        self.nth = nth
        self.start = start
        self.row = parent and parent.row
        self.children: dict[str, int] = {}
        self.last_row: dict | None = None
        if self.row is None:
            self.path, self.depth = "", 0
        else:
            self.path = f"{parent.path}/{tag}[{nth}]"
            self.depth = parent.depth + 1
            if self.depth > MAX_PATH_STEPS:
                self.path = self.path[self.path.index("/", 1) :]


def flatten(html: str) -> tuple[list[tuple], list[dict]]:
    """Parse one page into ``nodes`` and ``rows``. Never raises on malformed markup."""
    nodes = []
    rows = []
    stack = [_OpenElement("", 0, 1, None)]
    open_levels: dict[str, list[int]] = defaultdict(list)

    def close_elements(level: int) -> None:
        while len(stack) > level:
            element = stack.pop()
            open_levels[element.tag].pop()
            size = len(nodes) + 1 - element.start
            if element.tag in _ROW_TAGS:
                rows[element.row]["size"] = size
            elif size and stack[-1].tag in _ROW_TAGS:
                step = f"{element.tag}[{element.nth}]"
                rows[element.row]["children"].append((step, element.start, size))

    token_parts = iter(_TOKEN_RE.split(html) + [None] * _TOKEN_RE.groups)
    text = ""
    for text_chunk, script_tag, script_body, closing_slash, tag, attributes in zip(
        *[token_parts] * 6
    ):
        text += text_chunk
        parent = stack[-1]
        tag = (tag or script_tag or "").lower()
        if closing_slash:
            level = (
                len(stack) - 1
                if parent.tag == tag
                else _find_open_element_level(open_levels, {tag})
            )
            if not level:
                continue
        if text and parent.row is not None:
            nodes.append(
                (
                    parent.tag,
                    parent.path,
                    unescape(text),
                    None,
                    parent.row,
                    parent.depth,
                )
            )
        if text or not tag:
            parent.children[""], text = 1, ""
        if closing_slash:
            close_elements(level)
        elif tag:
            if (
                tag in _IMPLICITLY_CLOSED_TAGS
                and parent.tag != _EXPECTED_PARENT_TAG[tag]
            ):
                close_elements(
                    _find_open_element_level(open_levels, _IMPLICITLY_CLOSED_TAGS[tag])
                    or len(stack)
                )
                parent = stack[-1]
            element = _OpenElement(
                tag, parent.children.get(tag, 0) + 1, len(nodes) + 1, parent
            )
            if tag in _ROW_TAGS:
                element.row = len(rows)
                rows.append(_new_row(element, parent))
            elif parent.row is not None and (tag in _TRACKED_TAGS or script_body):
                href = _extract_href(attributes or "")
                nodes.append(
                    (tag, element.path, script_body, href, parent.row, element.depth)
                )
            parent.children[tag] = element.nth
            open_levels[tag].append(len(stack))
            stack.append(element)
            if tag in _CHILDLESS_TAGS or attributes and _is_self_closing(attributes):
                close_elements(len(stack) - 1)
    close_elements(1)
    return nodes, rows


def _new_row(element: _OpenElement, parent: _OpenElement) -> dict:
    previous_row = parent.last_row if element.tag == "tr" else None
    row = {
        "tag": element.tag,
        "leading": not parent.children,
        "index": element.row,
        "table_no": parent.nth if parent.tag == "table" else None,
        "parent": previous_row["parent"] if previous_row else element.row,
        "start": element.start,
        "depth": element.depth,
        "children": [],
    }
    if previous_row:
        previous_row["next"] = element.row
    if element.tag == "tr":
        parent.last_row = row
    return row


def _find_open_element_level(
    open_levels: Mapping[str, list[int]], tags: Set[str]
) -> int:
    """Return the stack index of the innermost open element with one of ``tags``, or 0 if none.

    The search is scoped to the current table for table tags, and to the current cell otherwise.
    """

    def innermost_level(candidate_tags: Set[str]) -> int:
        return max(
            (open_levels[tag][-1] for tag in candidate_tags if open_levels[tag]),
            default=0,
        )

    level = innermost_level(tags)
    return (
        level
        if level >= innermost_level({"table"} if tags <= _TABLE_TAGS else _TABLE_TAGS)
        else 0
    )


def _is_self_closing(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))


def _extract_href(attributes: str) -> str | None:
    for name, *values in _ATTRIBUTE_RE.findall(attributes):
        if name.lower() == "href":
            return unescape("".join(values))
    return None


def _flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _PAGES_PER_BATCH):
            pages = batch.slice(offset, _PAGES_PER_BATCH)
            nodes, rows = zip(
                *(flatten(html or "") for html in pages["html"].to_pylist())
            )
            pages = pages.drop_columns("html").append_column(
                "nodes", pa.array(nodes, _NODES_TYPE)
            )
            yield pages.append_column("rows", pa.array(rows, _TABLE_ROWS_TYPE))


def parse_html_column(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the parsed ``nodes`` and ``rows`` columns."""
    schema = pages.drop("html").schema
    schema = schema.add("nodes", from_arrow_type(_NODES_TYPE)).add(
        "rows", from_arrow_type(_TABLE_ROWS_TYPE)
    )
    return pages.mapInArrow(_flatten_batches, schema)


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
