"""Listing-page parsing: one raw card row per item of the product container.

Spark's ``xpath`` needs well-formed XML, which stored pages are not, so each page is
parsed on the executors with the standard-library HTML tokenizer inside ``mapInArrow``.
The tree rules are those of a lenient HTML tree builder: tags nest as written, an end
tag closes the most recent open tag of its name (and everything opened after it), an
end tag with no open match is ignored, and void elements never hold children. Pages
are independent, so the work is split by page with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabflow.functions.batches import small_batches
from slabflow.session import ship_package

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "menuitem",
    "meta", "param", "source", "track", "wbr", "basefont", "bgsound", "command", "frame",
    "image", "isindex", "nextid", "spacer",
})

# Elements whose text is code, not page text.
NON_TEXT_ELEMENTS = frozenset({"script", "style", "template"})


@dataclass
class Node:
    tag: str
    attrs: dict
    children: list = field(default_factory=list)

    def classes(self) -> list[str]:
        value = self.attrs.get("class")
        return value.split() if value else []

    def iter_elements(self) -> Iterator[Node]:
        """Descendant elements in start-tag (document) order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def find(self, tag: str, cls: str | None = None, attr: str | None = None) -> Node | None:
        for node in self.iter_elements():
            if node.tag != tag:
                continue
            if cls is not None and cls not in node.classes():
                continue
            if attr is not None and attr not in node.attrs:
                continue
            return node
        return None

    def text(self) -> str:
        """Every text piece stripped at both ends, joined with no separator."""
        pieces: list[str] = []
        stack: list = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, Node):
                if item.tag not in NON_TEXT_ELEMENTS:
                    stack.extend(reversed(item.children))
            else:
                piece = item.strip()
                if piece:
                    pieces.append(piece)
        return "".join(pieces)


class _ContainerFound(Exception):
    """Raised to stop tokenizing once the product container has been closed."""


class _TreeBuilder(HTMLParser):
    """Builds the tree of the first container element only.

    Every open element is tracked on the stack (so an end tag closes the most recent
    open element of its name even when that element began before the container), but
    nodes and text are only kept inside the container, and tokenizing stops as soon as
    the container is closed.
    """

    def __init__(self, tag: str, cls: str) -> None:
        super().__init__(convert_charrefs=True)
        self.want_tag, self.want_cls = tag, cls
        self.stack: list[tuple[str, Node | None]] = []
        self.container: Node | None = None

    def _open(self, tag, attrs, push: bool) -> None:
        values = {k: ("" if v is None else v) for k, v in attrs}
        parent = self.stack[-1][1] if self.stack else None
        node = None
        if self.container is None:
            if tag == self.want_tag and self.want_cls in values.get("class", "").split():
                node = self.container = Node(tag, values)
        elif parent is not None:
            node = Node(tag, values)
            parent.children.append(node)
        if push and tag not in VOID_ELEMENTS:
            self.stack.append((tag, node))

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, True)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, False)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                closed = self.stack[i:]
                del self.stack[i:]
                if self.container is not None and any(node is self.container for _, node in closed):
                    raise _ContainerFound
                return

    def parse_html_declaration(self, i):
        if self.rawdata.startswith("<![", i):  # a comment in HTML, whatever stands in it
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def handle_comment(self, data):
        node = self.stack[-1][1] if self.stack else None
        if node is not None:
            node.children.append("")  # text after a comment is a text node of its own

    handle_pi = handle_comment

    def handle_data(self, data):
        node = self.stack[-1][1] if self.stack else None
        if node is None:
            return
        children = node.children
        # Adjacent text chunks form one text node, so stripping sees the whole run.
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)


def find_container(html: str, tag: str, cls: str) -> Node | None:
    """The first ``tag`` element whose class has the token ``cls``, with its subtree."""
    builder = _TreeBuilder(tag, cls)
    try:
        builder.feed(html)
        builder.close()
    except _ContainerFound:
        pass
    return builder.container


@dataclass(frozen=True)
class Selectors:
    """Where the product container and each field live in a listing page."""

    container_tag: str = "ul"
    container_class: str = "productlist"
    item_tag: str = "li"
    name: tuple[str, str] = ("div", "pname")
    thickness: tuple[str, str] = ("p", "thickness")
    price: tuple[str, str] = ("span", "price")
    stock: tuple[str, str] = ("p", "size")
    link_tag: str = "a"
    link_marker_attr: str = "title"
    link_attr: str = "href"
    image_box: tuple[str, str] = ("div", "imgbox")
    image_tag: str = "img"
    image_attr: str = "data-echo"


DEFAULT_SELECTORS = Selectors()


def page_items(html: str, sel: Selectors = DEFAULT_SELECTORS) -> tuple[bool, list[dict]]:
    """(container found, item field dicts in document order) for one page."""
    container = find_container(html, sel.container_tag, sel.container_class)
    if container is None:
        return False, []
    items = []
    for item in container.iter_elements():
        if item.tag != sel.item_tag:
            continue

        def field_text(spec: tuple[str, str]) -> str:
            node = item.find(spec[0], spec[1])
            return node.text() if node is not None else ""

        link = item.find(sel.link_tag, attr=sel.link_marker_attr)
        box = item.find(sel.image_box[0], sel.image_box[1])
        img = box.find(sel.image_tag) if box is not None else None
        items.append({
            "name": field_text(sel.name),
            "thickness_raw": field_text(sel.thickness),
            "price_raw": field_text(sel.price),
            "stock_raw": field_text(sel.stock),
            "href": link.attrs.get(sel.link_attr) if link is not None else None,
            "image_url": img.attrs.get(sel.image_attr, "") if img is not None else "",
        })
    return True, items


ITEM_FIELDS = ("name", "price_raw", "stock_raw", "thickness_raw", "href", "image_url")

PARSED_SCHEMA = (
    "listing_id BIGINT, page_no INT, has_container BOOLEAN, n_items INT, "
    "items ARRAY<STRUCT<name: STRING, price_raw: STRING, stock_raw: STRING, "
    "thickness_raw: STRING, href: STRING, image_url: STRING>>"
)

_ITEM_TYPE = pa.list_(pa.struct([(f, pa.string()) for f in ITEM_FIELDS]))


def _parse_batches(batches: Iterator[pa.RecordBatch], sel: Selectors) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        listing_ids = batch.column("listing_id").to_pylist()
        page_nos = batch.column("page_no").to_pylist()
        htmls = batch.column("html").to_pylist()
        found, counts, items = [], [], []
        for html in htmls:
            has, rows = page_items(html, sel) if html is not None else (False, [])
            found.append(has)
            counts.append(len(rows))
            items.append(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(listing_ids, pa.int64()), pa.array(page_nos, pa.int32()),
             pa.array(found, pa.bool_()), pa.array(counts, pa.int32()),
             pa.array(items, _ITEM_TYPE)],
            names=["listing_id", "page_no", "has_container", "n_items", "items"],
        )


def parse_pages(pages: DataFrame, sel: Selectors = DEFAULT_SELECTORS) -> DataFrame:
    """Parse pages (listing_id, page_no, html) into one row per page with its items.

    Only the three needed columns are handed to Python. Pages without html give
    ``has_container`` false and no items.
    """
    ship_package(pages.sparkSession)
    narrow = pages.select("listing_id", "page_no", "html")
    return narrow.mapInArrow(lambda it: _parse_batches(it, sel), PARSED_SCHEMA)


def explode_items(parsed: DataFrame, *kept: str) -> DataFrame:
    """One row per item with its 0-based position in the page, after the page's ``kept`` columns."""
    return parsed.select(
        "listing_id", "page_no", *kept, F.posexplode("items").alias("item_pos", "item"),
    ).select(
        *kept,
        "listing_id", "page_no", F.col("item_pos").cast("int").alias("item_pos"),
        *[F.col(f"item.{f}").alias(f) for f in ITEM_FIELDS],
    )
