"""Main text of web pages by wrapper induction.

The pages of a host share a template. Their trees are folded (children of one
label become one node) and aligned by simple tree matching into one outline
for each host, which tells what is constant and where text varies. The host's
content is the smallest part of the outline that holds all varying text
outside menus, headers, footers, sidebars, notices, adverts, forms and
comments, which their tags and names give away. A page's text is what aligns
with that part, without such elements and without blocks that repeat word for
word on a host's otherwise different pages. An article or main element keeps
such blocks, and so does a host on which hardly any text varies, as its pages
can be near copies of one text.

Outlines are built where the pages are, one for each host and task, and merged
in two steps, so a host with a third of all pages is no heavier than others.
Pages that share no outline with their host (a null URL, a lone page) are
judged by their own.

A null or empty page, and one without text, gives an empty text. Unclosed and
stray tags are accepted, however many. Repeated rows are pages of their own.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.llm.dom import INLINE, Node, Outline, add_page, blocks_of, fold, match, merge, pairs_of, parse
from lendflow.llm.shared import rebuilt, stored, with_columns
from lendflow.llm.words import slices

BOILERPLATE_TAGS = frozenset("head nav header footer aside form menu dialog".split())
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[-_ ])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|contentinfo|cookies?|disqus|footer|masthead|menu|nav|navbar|navigation|newsletter|notice"
    r"|popup|promo|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[-_ ])"
)

# Pages with different content that must repeat a text before it counts as template.
REPEATED = 5

# Pages of a host are near copies if less than this share of their text varies.
VARYING = 0.05

# Shapes of one host that a task holds before it merges them.
_SHAPES = 32

_SEMANTIC = frozenset(("article", "main"))
_BODY = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl li table tr pre blockquote figure".split()) | INLINE


def is_boilerplate(label: str) -> bool:
    tag, _, names = label.partition(" ")
    return tag in BOILERPLATE_TAGS or bool(names and tag not in ("article", "main") and BOILERPLATE_NAMES.search(names))


def read_page(html: str) -> Node:
    """The page's tree, in which a form that holds most of the text outside boilerplate is an ordinary element."""
    root = parse(html)
    order, work = [], [root]
    while work:
        node = work.pop()
        if node.tag == "form" or not is_boilerplate(node.label):
            order.append(node)
            work += [part for part in node.parts if isinstance(part, Node)]
    if any(node.tag == "form" for node in order):
        size: dict[int, int] = {}
        for node in reversed(order):
            size[id(node)] = sum(len(part.strip()) if isinstance(part, str) else size.get(id(part), 0) for part in node.parts)
        for node in order:
            if node.tag == "form" and 2 * size[id(node)] > size[id(root)]:
                node.tag = "div"
    return root


def _digest(text: str) -> int:
    return crc32(text.encode("utf-8", "replace")) + 1


def _tag(node: Outline) -> str:
    return node.label.split(" ")[0]


def _own(node: Outline, repeated: bool) -> int:
    """Length of a node's own text; 0 for one that repeats on the host's pages, unless ``repeated``."""
    return node.size if repeated or node.text is None or node.pages < REPEATED else 0


def _weight(node: Outline, repeated: bool = True) -> int:
    """Length of the text below a node outside boilerplate; texts that repeat count only if ``repeated``, or in an article or main element."""
    if is_boilerplate(node.label):
        return 0
    repeated = repeated or _tag(node) in _SEMANTIC
    return _own(node, repeated) + sum(_weight(c, repeated) for c in node.children)


def content_places(outline: Outline) -> tuple[list[int], set[int]]:
    """The node that holds the content, as the path of child numbers to it, and the ``id`` of each node to leave out."""
    node, path = outline, []
    copies = _weight(outline, False) < VARYING * _weight(outline)
    while _tag(node) not in _SEMANTIC and not _own(node, copies):
        holders = [i for i, c in enumerate(node.children) if _weight(c, copies)]
        if len(holders) != 1 or _tag(node.children[holders[0]]) in _BODY:
            break
        path += holders
        node = node.children[holders[0]]
    dropped: set[int] = set()

    def mark(x: Outline, repeated: bool) -> None:
        repeated = repeated or _tag(x) in _SEMANTIC
        for child in x.children:
            template = not repeated and _tag(child) not in INLINE and _weight(child) and not _weight(child, False)
            if is_boilerplate(child.label) or template:
                dropped.add(id(child))
            else:
                mark(child, repeated)

    mark(node, copies)
    return path, dropped


def _packed(node: Outline) -> list:
    return [node.label, node.pages, node.size, node.text, [_packed(c) for c in node.children]]


def _unpacked(row: list) -> Outline:
    return Outline(row[0], row[1], row[2], row[3], [_unpacked(c) for c in row[4]])


def _merged(outlines: Iterable[Outline]) -> Outline:
    """All outlines in one; the commonest shape gives the order."""
    first, *rest = sorted(outlines, key=lambda o: (-o.pages, o.shape))
    for other in rest:
        merge(first, other)
    return first


def host_outlines(pages: DataFrame) -> DataFrame:
    """``host`` and ``outline`` (JSON) from all ``pages`` (``host``, ``html``)."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hosts: dict[str, dict[str, Outline]] = {}
        for batch in slices(batches, "html"):
            for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                if not host or not html:
                    continue
                page, _ = fold([read_page(html)], _digest)
                shapes = hosts.setdefault(host, {})
                if (known := shapes.get(shape := page.shape)) is not None:
                    add_page(known, page)
                else:
                    shapes[shape] = page
                    if len(shapes) > _SHAPES:
                        whole = _merged(shapes.values())
                        hosts[host] = {whole.shape: whole}
        rows = [(host, json.dumps(_packed(_merged(shapes.values())))) for host, shapes in hosts.items()]
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in rows], pa.string()), pa.array([part] * len(rows), pa.int32()), pa.array([o for _, o in rows], pa.string())], ["host", "part", "outline"])

    def reduce(table: pa.Table) -> pa.Table:
        whole = _merged(_unpacked(json.loads(o)) for o in table["outline"].to_pylist())
        return pa.table({"host": table["host"][:1], "part": pa.array([0], pa.int32()), "outline": [json.dumps(_packed(whole))]})

    kind = "host string, part int, outline string"
    found = pages.select("host", "html").mapInArrow(collect, kind)
    some = found.groupBy("host", F.expr("part div 256").alias("parts")).applyInArrow(reduce, kind)
    return some.groupBy("host").applyInArrow(reduce, kind).select("host", "outline")


class Wrapper:
    """Finds the content of a host's pages; pages of one shape are aligned once."""

    def __init__(self, outline: str | None) -> None:
        self.outline = _unpacked(json.loads(outline)) if outline else None
        self.shapes: dict[str, tuple[int, list[int]] | None] = {}
        if self.outline:
            path, self.dropped = content_places(self.outline)
            self.content = self.outline
            for step in path:
                self.content = self.content.children[step]

    def _places(self, page: Outline) -> tuple[int, list[int]] | None:
        """The content's place in the page's outline and those to leave out, counted depth first."""
        order: list[Outline] = []
        work = [page]
        while work:
            node = work.pop()
            order.append(node)
            work.extend(reversed(node.children))
        number = {id(node): i for i, node in enumerate(order)}
        own = [i for i, node in enumerate(order) if is_boilerplate(node.label)]
        if self.outline:
            aligned = pairs_of(match(self.outline, page)[1])
            content = next((number[id(b)] for a, b in aligned if a is self.content), None)
            if content is not None and _weight(order[content]):
                return content, own + [number[id(b)] for a, b in aligned if id(a) in self.dropped]
        path, _ = content_places(page)
        node = page
        for step in path:
            node = node.children[step]
        return number[id(node)], own

    def text(self, html: str | None) -> str:
        if not html:
            return ""
        page, places = fold([read_page(html)], _digest)
        shape = page.shape
        if shape not in self.shapes:
            if len(self.shapes) > 1_000:
                self.shapes.clear()
            self.shapes[shape] = self._places(page)
        content, dropped = self.shapes[shape]
        skipped = {id(node) for i in dropped if i != content for node in places[i]}
        return " ".join(block for node in places[content] for block in blocks_of(node, skipped))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (``url``, ``html``) with ``text``, the main text, in place of ``html``; a ``text`` column in the input is replaced."""
    host = F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1))
    hosted = pages.withColumn("_host", F.coalesce(host, F.lit("")))
    outlines = stored(host_outlines(hosted.select(F.col("_host").alias("host"), "html")), "outlines")
    joined = hosted.join(outlines.withColumnsRenamed({"host": "_host", "outline": "_outline"}), "_host", "left")
    schema = with_columns(pages.schema, {"text": "string"}, dropped=("html",))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, Wrapper] = {}
        for batch in slices(batches, "html"):
            texts = []
            for host, outline, html in zip(batch["_host"].to_pylist(), batch["_outline"].to_pylist(), batch["html"].to_pylist()):
                if host not in wrappers:
                    if len(wrappers) > 1_000:
                        wrappers.clear()
                    wrappers[host] = Wrapper(outline)
                texts.append(wrappers[host].text(html))
            yield rebuilt(batch, schema, {"text": pa.array(texts, pa.string())})

    return joined.mapInArrow(step, schema)
