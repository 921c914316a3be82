"""A small forgiving HTML tree, folded page outlines, and simple tree matching."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# A quote opens a value only right after an equals sign.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>=]++|=)*+)>", re.DOTALL
)
_NAMES = re.compile(r"(?:\bclass|\bid|\brole)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style noscript template iframe textarea title svg select button".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())

# An opening tag ends an open element of these names, up to the nearest of the containers.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
# Elements nested deeper than this are taken apart into the one around them, as browsers do, so that depth can't exhaust a walk.
DEEPEST = 200

_CONTAINERS = frozenset("html body article main section div nav aside header footer table ul ol dl form blockquote figure".split())


@dataclass
class Node:
    """An element; ``parts`` has its texts and child elements in page order."""

    tag: str
    names: str = ""
    parts: list[str | Node] = field(default_factory=list)

    @property
    def label(self) -> str:
        return f"{self.tag} {self.names}" if self.names else self.tag


def _names(attributes: str) -> str:
    """An element's classes, id and role in order. Numbers and what follows them are cut off, as they differ from page to page."""
    words = {w for m in _NAMES.findall(attributes) for x in m for w in x.lower().split()} if "=" in attributes else ()
    return " ".join(sorted({name for w in words if (name := re.split(r"\d", w)[0].rstrip("-_"))}))


def parse(html: str) -> Node:
    """The page's tree; the content of scripts, styles, forms' controls and the like is left out.

    The header of an article belongs to it and is no header of the page.
    """
    root = Node("html")
    stack, opened, at = [("html", root.parts)], Counter(), 0

    def close(depth: int) -> None:
        opened.subtract(name for name, _ in stack[depth:])
        deep = len(stack) > DEEPEST and any(name not in INLINE for name, _ in stack[max(depth, DEEPEST) :])
        del stack[depth:]
        if deep:
            stack[-1][1].append(Node("br"))

    while found := _MARKUP.search(html, at):
        if found.start() > at:
            stack[-1][1].append(html[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if found["end"]:
            if opened[tag] > 0:
                close(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth][0] == tag))
            continue
        if tag in RAW:
            closing = re.compile(f"</{re.escape(tag)}[^>]*>", re.IGNORECASE).search(html, at)
            at = closing.end() if closing else len(html)
            continue
        if tag in ("html", "body"):
            continue
        ended = _ENDS.get(tag) or (() if tag in INLINE or tag in VOID else ("p",))
        if any(opened[name] > 0 for name in ended):
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in ended:
                    close(depth)
                    break
                if stack[depth][0] in _CONTAINERS:
                    break
        parts = stack[-1][1]
        if len(stack) < DEEPEST or tag in VOID:
            node = Node("div" if tag == "header" and opened["article"] > 0 else tag, _names(found["attributes"]))
            parts.append(node)
            parts = node.parts
        elif tag not in INLINE:
            parts.append(Node("br"))
        if tag not in VOID:
            stack.append((tag, parts))
            opened[tag] += 1
    stack[-1][1].append(html[at:])
    return root


def blocks_of(node: Node, skipped: set[int]) -> list[str]:
    """The texts of a subtree's blocks, without the nodes in ``skipped`` (by ``id``): references decoded, white space single."""
    blocks: list[str] = []
    run: list[str] = []

    def end() -> None:
        if text := " ".join(unescape("".join(run)).split()):
            blocks.append(text)
        run.clear()

    work: list[Node | str | None] = [node]
    while work:
        part = work.pop()
        if part is None:
            end()
        elif isinstance(part, str):
            run.append(part)
        elif id(part) not in skipped:
            if part.tag in INLINE:
                work.extend(reversed(part.parts))
            else:
                end()
                work += [None, *reversed(part.parts)]
    end()
    return blocks


@dataclass
class Outline:
    """A node of a folded tree: neighbours with one label are one child.

    ``text`` is the hash of the text in all nodes folded here, or None once it
    differs between pages; ``size`` adds up its length, own text alone.
    """

    label: str
    pages: int = 1
    size: int = 0
    text: int | None = 0
    children: list[Outline] = field(default_factory=list)

    @property
    def shape(self) -> str:
        return f"{self.label}({','.join(c.shape for c in self.children)})"


def fold(nodes: list[Node], digest) -> tuple[Outline, list[list[Node]]]:
    """The outline of equally labelled ``nodes``, and the nodes behind each of its places in depth-first order."""
    texts = [p for n in nodes for p in n.parts if isinstance(p, str) and not p.isspace()]
    out = Outline(nodes[0].label, size=sum(map(len, texts)), text=digest("\0".join(texts)) if texts else 0)
    places = [nodes]
    runs: dict[str, list[Node]] = {}
    for node in nodes:
        for part in node.parts:
            if isinstance(part, Node) and part.tag not in VOID:
                runs.setdefault(part.label, []).append(part)
    for run in runs.values():
        child, below = fold(run, digest)
        out.children.append(child)
        places += below
    return out, places


def add_page(whole: Outline, page: Outline) -> None:
    """Count a page of the same shape in."""
    whole.pages += page.pages
    whole.size += page.size
    if whole.text != page.text:
        whole.text = None
    for a, b in zip(whole.children, page.children, strict=True):
        add_page(a, b)


def match(a: Outline, b: Outline) -> tuple[int, list[tuple[Outline, Outline]]]:
    """Simple tree matching: the largest number of nodes paired in order under paired parents, and the pairs."""
    if a.label != b.label:
        return 0, []
    best: list[list[tuple[int, list]]] = [[(0, [])] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    for i, x in enumerate(a.children, 1):
        for j, y in enumerate(b.children, 1):
            count, pairs = match(x, y)
            before = best[i - 1][j - 1]
            both = (before[0] + count, [before[1], pairs] if count else before[1])
            best[i][j] = max(best[i - 1][j], best[i][j - 1], both, key=lambda t: t[0])
    count, pairs = best[-1][-1]
    return count + 1, [(a, b), pairs]


def pairs_of(found: list) -> list[tuple[Outline, Outline]]:
    """The pairs of a match in one list."""
    out, work = [], [found]
    while work:
        item = work.pop()
        if isinstance(item, tuple):
            out.append(item)
        else:
            work.extend(item)
    return out


def merge(whole: Outline, other: Outline) -> Outline:
    """``whole`` with the aligned nodes of ``other`` counted in and its unmatched ones added beside them."""
    matched = {id(b): a for a, b in pairs_of(match(whole, other)[1])}

    def join(a: Outline, b: Outline) -> None:
        a.pages += b.pages
        a.size += b.size
        if a.text != b.text:
            a.text = None
        at = 0
        for child in b.children:
            if (mine := matched.get(id(child))) is not None:
                join(mine, child)
                at = next(i for i, c in enumerate(a.children) if c is mine) + 1
            else:
                a.children.insert(at, child)
                at += 1

    join(whole, other)
    return whole
