"""Main text of web pages by wrappers inferred per host.

Pages of one host are filled-in copies of a template.  A wrapper, a regular expression over
tags without alternatives, is inferred by aligning all pages one after another: text that
differs becomes a slot, elements that only some pages have become optional, and equal
neighbours become a repeated group.  The wrapper shows which region of the template holds the
text that changes from page to page, and every page of the host is read there.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from daybatch.llm.tables import staged, text_table

# Hosts whose wrappers one task holds before it passes them on.
HELD_HOSTS = 5_000
# Children of a wrapper element from which those with the same tag are merged, whatever their names.
MAX_PARTS = 64
# Elements nested deeper are read as part of the one at this depth.
MAX_DEPTH = 200

TOKENS = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.S | re.I,
)
DIGITS = re.compile(r"\d+")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

INLINE = frozenset(
    "a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where the next one of their kind begins.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
BOILERPLATE_TAGS = frozenset("nav header footer aside form button select dialog menu head".split())
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|footer|header|masthead|"
    r"comments?|disqus|respond|cookies?|consent|notice|newsletter|subscribe|share|sharing|social|related|popup|modal|"
    r"login|search|pagination|pager)(?:$|[\s_-])", re.I,
)
# Such names are also given to parts of an article, where only lists of links are left out.
LINK_LIST_NAMES = re.compile(r"(?<![^\s_-])related(?![^\s_-])", re.I)
# Stands for the names of wrapper elements that were merged by tag.
ANY_NAMES = "*"
MAIN_TAGS = frozenset(("article", "main"))
# Their names describe the layout of the page, not what they hold.
OUTER_TAGS = MAIN_TAGS | {"page", "html", "body"}


@dataclass
class Element:
    """An element of a page, or of a wrapper, where ``mark`` is ``?`` or ``+`` for optional and
    repeated elements and a text of None is a slot.  An ``outer`` element holds most of the text
    of a page.  ``link_chars`` counts the text of links directly in an element of a page."""

    tag: str
    names: str = ""
    children: list = field(default_factory=list)
    mark: str = ""
    slot_chars: int = 0
    outer: bool = False
    link_chars: int = 0

    @property
    def key(self) -> str:
        return f"{self.tag}.{self.names}" if self.names else self.tag

    @property
    def boilerplate(self) -> bool:
        if self.tag in BOILERPLATE_TAGS:
            return True
        return not self.outer and self.tag not in OUTER_TAGS and bool(self.names and BOILERPLATE_NAMES.search(self.names))


def parse(page: str | None) -> Element:
    """The tree of block elements.  Inline tags vanish, ``br`` is white space, and elements
    that are never closed end with their parent."""
    root = Element("page")
    stack, at, unopened, linked = [root], 0, 0, False

    def text(piece: str) -> None:
        children = stack[-1].children
        if linked:
            stack[-1].link_chars += len(piece.strip())
        if children and isinstance(children[-1], str):
            children[-1] += piece
        elif piece:
            children.append(piece)

    for token in TOKENS.finditer(page or ""):
        text(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            linked = not token[2]
        if not tag or tag in INLINE:
            continue
        if tag in VOID:
            text(" ")
        elif token[2] and unopened:
            unopened -= 1
        elif token[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
        else:
            if stack[-1].tag == "p" or tag in SELF_CLOSING and stack[-1].tag == tag:
                stack.pop()
            names = " ".join(filter(None, (a or b or c for a, b, c in NAMES.findall(token[4]))))
            # Numbers in names tell pages apart, not templates.
            stack[-1].children.append(Element(tag, DIGITS.sub("0", names)))
            if len(stack) < MAX_DEPTH:
                stack.append(stack[-1].children[-1])
            else:
                unopened += 1
    text((page or "")[at:])
    _mark_outer(root)
    return root


def _mark_outer(root: Element) -> None:
    sizes: dict[int, int] = {}

    def size(node: Element) -> int:
        own = sum(size(c) if isinstance(c, Element) else len(c.strip()) for c in node.children)
        sizes[id(node)] = own
        return own

    half, node = size(root) / 2, root
    while node:
        node.outer = True
        node = next((c for c in node.children if isinstance(c, Element) and sizes[id(c)] > half), None)


def _key(child) -> str:
    return child.key if isinstance(child, Element) else "#"


def generalise(a: Element, b: Element) -> Element:
    """The wrapper that matches what either of two pages or wrappers matches."""
    mark = "+" if "+" in (a.mark, b.mark) else a.mark or b.mark
    out = Element(a.tag, a.names, [], mark, a.slot_chars + b.slot_chars, a.outer or b.outer)
    left, right = folded(a).children, folded(b).children
    matcher = SequenceMatcher(None, [_key(c) for c in left], [_key(c) for c in right], autojunk=False)
    for kind, i, i_end, j, j_end in matcher.get_opcodes():
        if kind == "equal":
            for x, y in zip(left[i:i_end], right[j:j_end]):
                if isinstance(x, Element):
                    out.children.append(generalise(x, y))
                elif x is not None and y is not None and x.split() == y.split():
                    out.children.append(x)
                else:
                    out.slot_chars += len(x or "") + len(y or "")
                    out.children.append(None)
        else:
            for x in left[i:i_end] + right[j:j_end]:
                if isinstance(x, Element):
                    out.children.append(Element(x.tag, x.names, x.children, x.mark or "?", x.slot_chars, x.outer))
                else:
                    out.slot_chars += len(x or "")
                    out.children.append(None)
    if len(out.children) > MAX_PARTS:
        out.children = _merged_by_tag(out.children)
    return out


def _merged_by_tag(children: list) -> list:
    """One repeated element per tag, after the texts."""
    merged: dict[str, Element] = {}
    texts = [c for c in children if isinstance(c, str)]
    for child in children:
        if isinstance(child, Element):
            same = merged.get(child.tag)
            merged[child.tag] = generalise(same, child) if same else child
    parts = [Element(c.tag, ANY_NAMES, c.children, "+", c.slot_chars, c.outer) for c in merged.values()]
    return [*dict.fromkeys(texts), *([None] if None in children else []), *parts]


def folded(element: Element) -> Element:
    """The element with each run of equal neighbours merged into one repeated group."""
    children: list = []
    for child in element.children:
        if isinstance(child, str) and not child.strip():
            continue
        last = children[-1] if children else None
        if isinstance(child, Element) and isinstance(last, Element) and last.key == child.key:
            children[-1] = generalise(last, child)
            children[-1].mark = "+"
        else:
            children.append(child)
    return Element(element.tag, element.names, children, element.mark, element.slot_chars, element.outer)


def infer_wrapper(pages: list[str]) -> Element:
    wrapper = folded(parse(pages[0]))
    for page in pages[1:]:
        wrapper = generalise(wrapper, parse(page))
    return wrapper


def expression(node) -> str:
    """The wrapper as text, with ``#`` for slots."""
    if not isinstance(node, Element):
        return "#" if node is None else " ".join(node.split())
    inner = f"<{node.key}>{''.join(map(expression, node.children))}</{node.tag}>"
    return f"({inner}){node.mark}" if node.mark else inner


def _slots(node: Element) -> int:
    """Characters of page text outside boilerplate below a wrapper element."""
    if node.boilerplate:
        return 0
    texts = sum(len(c.strip()) for c in node.children if isinstance(c, str))
    return node.slot_chars + texts + sum(_slots(c) for c in node.children if isinstance(c, Element))


def main_region(wrapper: Element) -> list[str]:
    """The path to the region that holds the article: of the elements made for it, the one with
    the most text, or else the smallest element that holds all text outside boilerplate."""

    def marked(node: Element, path: list[str]) -> Iterator[tuple[int, list[str]]]:
        for child in node.children:
            if isinstance(child, Element) and not child.boilerplate:
                here = [*path, child.key]
                if child.tag in MAIN_TAGS and (slots := _slots(child)):
                    yield slots, here
                else:
                    yield from marked(child, here)

    if found := max(marked(wrapper, []), key=lambda region: region[0], default=None):
        return found[1]
    node, path, total = wrapper, [], _slots(wrapper)
    while True:
        inner = [c for c in node.children if isinstance(c, Element) and c.mark != "+" and _slots(c) == total > 0]
        if not inner:
            return path
        node = inner[0]
        path.append(node.key)


def _chars(node: Element) -> tuple[int, int]:
    """Characters of text below an element of a page, and how many of them are links."""
    below = [_chars(c) if isinstance(c, Element) else (len(c.strip()), 0) for c in node.children]
    return sum(text for text, _ in below), node.link_chars + sum(links for _, links in below)


def _part_of_article(node: Element) -> bool:
    """Whether an element that would be boilerplate elsewhere belongs to the article around it:
    its header, which holds the headline, or running text under a name such as related-work."""
    if node.tag == "header":
        return True
    if node.tag in BOILERPLATE_TAGS or BOILERPLATE_NAMES.search(LINK_LIST_NAMES.sub("", node.names)):
        return False
    text, links = _chars(node)
    return 2 * links < text


def _blocks(node: Element, out: list[str], in_article: bool = False) -> None:
    in_article = in_article or node.tag == "article"
    for child in node.children:
        if isinstance(child, str):
            block = " ".join(html.unescape(child).split())
            if block:
                out.append(block)
        elif not child.boilerplate or in_article and _part_of_article(child):
            _blocks(child, out, in_article)


def _regions(node: Element, path: list[str]) -> list[Element]:
    if not path:
        return [node]
    same = [c for c in node.children if isinstance(c, Element) and path[0] in (c.key, f"{c.tag}.{ANY_NAMES}")]
    if path[0].endswith(f".{ANY_NAMES}") and same:
        same = [max(same, key=lambda c: _chars(c)[0])]
    return [r for c in same for r in _regions(c, path[1:])]


def main_text(page: str | None, region: list[str] | None) -> str:
    """The blocks of the region, one per line.  A page that does not have the region of its
    host's wrapper is read by a wrapper of its own."""
    tree = parse(page)
    found = _regions(tree, region) if region else []
    if not found:
        found = _regions(tree, main_region(folded(tree)))
    blocks: list[str] = []
    for part in found:
        _blocks(part, blocks)
    return "\n".join(blocks)


def packed(wrapper: Element) -> bytes:
    def plain(node):
        if not isinstance(node, Element):
            return node
        return [node.tag, node.names, list(map(plain, node.children)), node.mark, node.slot_chars, node.outer]

    return zlib.compress(json.dumps(plain(wrapper)).encode(), 1)


def unpacked(data: bytes) -> Element:
    def element(node):
        return Element(*node[:2], list(map(element, node[2])), *node[3:]) if isinstance(node, list) else node

    return element(json.loads(zlib.decompress(data)))


def _partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper per host for all of its pages in the task."""

    def batch(held: dict[str, Element]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(held, pa.string()), pa.array(map(packed, held.values()), pa.binary())], ["host", "part"])

    held: dict[str, Element] = {}
    for rows in batches:
        for host, page in zip(rows.column(0).to_pylist(), rows.column(1)):
            tree = parse(page.as_py())
            held[host] = generalise(held[host], tree) if host in held else folded(tree)
            if len(held) >= HELD_HOSTS:
                yield batch(held)
                held = {}
    yield batch(held)


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wrappers = [reduce(generalise, map(unpacked, parts)) for parts in batch.column(1).to_pylist()]
        yield pa.record_batch(
            [batch.column(0), pa.array(map(expression, wrappers), pa.string()), pa.array(map(main_region, wrappers), pa.list_(pa.string()))],
            ["host", "wrapper", "region"],
        )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py(), region.as_py()) for page, region in zip(batch.column(2), batch.column(3))]
        yield pa.record_batch(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"]
        )


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper, region``: the wrapper of all pages of each host of ``pages(host, html)``."""
    parts = pages.where("html is not null and host is not null").select("host", "html").mapInArrow(_partial, "host string, part binary")
    grouped = parts.groupBy("host").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return grouped.mapInArrow(_infer, "host string, wrapper string, region array<string>")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages(page_id, url, html)``.

    ``text`` is the article with one line per block, without menus, headers, footers, sidebars,
    notices, adverts, forms, scripts and comments.  It is empty for null and empty pages.  Pages
    without a URL have no host and are read by wrappers of their own.  Repeated rows each give
    a row; other columns are ignored."""
    host = F.lower(F.nullif(F.regexp_extract(F.col("url"), r"^[A-Za-z][\w+.-]*://([^/?#]+)", 1), F.lit("")))
    pages = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host.alias("host"))
    wrappers = staged(host_wrappers(pages), "wrappers").select("host", "region")
    kind = pages.schema["page_id"].dataType.simpleString()
    joined = pages.join(wrappers, "host", "left").select("page_id", "url", "html", "region")
    texts = joined.mapInArrow(_extract, f"page_id {kind}, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_main_text(text_table(spark, tables_dir, "pages"))
