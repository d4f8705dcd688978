"""Main text of web pages by tag-path ratios.

Every text node has a path of block tags (with class and id) from the root.
A path's ratio is the text length and punctuation that its nodes hold on
average.  Ratios are smoothed over neighbouring paths in page order, fused,
and compared with the page's spread.  The paths above it are content and name
the region of the page that holds the main text.  Elements of the region
without content that are mostly links are menus and go.

Equal paths are one object that knows its parent, so a page takes memory in
proportion to its length, however deep its elements are nested.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<attributes>"""
    r"""(?:=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?|[^>=])*+)(?:>|\Z)""", re.S)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")

# Elements whose content is not text of the page.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "noembed", "noframes", "xmp"}
# Elements without content or end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that run inside a line of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var"}
# Elements that hold page furniture or controls, never the article's own text.
FURNITURE = {"nav", "footer", "aside", "head", "button", "select", "menu", "dialog", "object", "svg", "math", "canvas",
             "audio", "video"}
# Names in class, id or role that mark the same in other elements, also joined with each other or with a word of PLACES.
NAMES = set("""ad ads advert adverts advertisement advertisements advertising sponsored sponsor promo promoted promotion banner
    comment comments commentlist disqus replies discussion respond sidebar widget widgets related recommended recommendations
    nav navbar navigation navigationlist menu breadcrumb breadcrumbs pagination pager footer colophon contentinfo complementary
    masthead siteheader pageheader cookie cookies consent gdpr notice notices alert alerts popup modal overlay newsletter
    subscribe subscription signup login social share sharing toolbar skiplink search copyright disclaimer""".split())
PLACES = set("""top bottom left right main primary secondary site page post posts article articles entry global mobile sticky
    google box block area wrap wrapper container section inner outer list item items links link buttons button icons bar form
    slot unit text message panel region group row column col""".split())
# Names long enough to be told at the end of a word, as in ``usercomments``.
ENDINGS = tuple(sorted(x for x in NAMES if len(x) >= 7))
PAIRS = re.compile(r"\b(site|page|skip|side)[-_](header|link|bar)\b")
# Start tags that end an open element of these names.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}, "tbody": {"thead", "tbody", "tr", "td", "th"}}


def named_furniture(names: str) -> bool:
    """Whether one of the names, taken whole, stands for furniture: ``sidebar-left`` does, ``no-sidebar`` does not."""
    for name in PAIRS.sub(r"\1\2", names.lower()).split():
        parts = {part for part in re.split("[-_]+", name) if part and not part.isdigit()}
        if parts & NAMES and parts <= NAMES | PLACES:
            return True
        if len(parts) == 1 and name.endswith(ENDINGS):
            return True
    return False


@dataclass(eq=False)
class Path:
    """The tags from the root to an element: the last one with its names, and the path before it."""

    parent: Path | None = None
    tag: str = ""
    below: dict[str, Path] = field(default_factory=dict, repr=False)
    depth: int = 0

    def step(self, tag: str, names: str) -> Path:
        """The path to a child; children with the same tag and names share it."""
        key = f"{tag}.{names}"
        if key not in self.below:
            self.below[key] = Path(self, tag, {}, self.depth + 1)
        return self.below[key]

    def all_below(self) -> set[Path]:
        """This path and all that go on from it."""
        found, todo = set(), [self]
        while todo:
            path = todo.pop()
            found.add(path)
            todo += path.below.values()
        return found


def with_ancestors(paths: Iterable[Path]) -> set[Path]:
    """Paths and all that they go on from."""
    found: set[Path] = set()
    for path in paths:
        while path and path not in found:
            found.add(path)
            path = path.parent
    return found


def common_start(paths: set[Path]) -> Path:
    """The longest path that all of some paths start with."""
    around = with_ancestors(paths)
    path = next(x for x in around if not x.parent)
    while path not in paths:
        further = [x for x in path.below.values() if x in around]
        if len(further) > 1:
            break
        path = further[0]
    return path


@dataclass
class Mark:
    """An element that looks like furniture: the next one around it, how many are, and the text it holds.

    ``inside`` says whether it is part of an article or main, ``article``
    whether it holds one with text.
    """

    around: Mark | None
    depth: int
    inside: bool
    length: int = 0
    article: bool = False
    furniture: bool = True


@dataclass(frozen=True)
class Place:
    """What surrounds a text.

    ``furniture`` is an element that never holds main text, ``mark`` the next
    one that only looks like furniture, ``article`` an article or main within
    that mark, and ``doubtful`` the path of an article's section with a name of
    furniture.
    """

    furniture: bool = False
    mark: Mark | None = None
    article: bool = False
    doubtful: Path | None = None


@dataclass
class Block:
    """Text between two block tags: its path, what surrounds it, its parts, and how many characters are links."""

    path: Path
    place: Place
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(unescape("".join(self.parts)).split())


def blocks(html: str) -> list[Block]:
    """The non-empty text blocks of a page in order.

    End tags close the nearest open element of their name and are ignored
    without one, so broken nesting costs no text.
    """
    found: list[Block] = []
    root, in_link, position = Path(), False, 0
    opened: list[tuple[str, Path, Place]] = []  # tag, its path, what it and those around it are
    names: Counter[str] = Counter()  # of the open elements
    block = Block(root, Place())

    def renew() -> Block:
        found.append(block)
        return Block(*opened[-1][1:]) if opened else Block(root, Place())

    def close() -> str:
        tag = opened.pop()[0]
        names[tag] -= 1
        return tag

    def add(text: str) -> None:
        block.parts.append(text)
        block.linked += len(text) if in_link else 0

    while token := TOKEN.search(html, position):
        add(html[position:token.start()])
        position, tag = token.end(), (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in RAW:
            if not token["end"]:
                end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>?", re.I).search(html, position)
                position = end.end() if end else len(html)
        elif tag == "br":
            block.parts.append(" ")
        elif tag in VOID or tag in INLINE:
            if tag == "a":
                in_link = not token["end"]
            elif tag == "hr":
                block = renew()
        elif token["end"]:
            while names[tag] and close() != tag:
                pass
            block = renew()
        else:
            if opened and opened[-1][0] == "p":
                close()
            while opened and opened[-1][0] in CLOSES.get(tag, ()):
                close()
            named = " ".join(a or b or c for _, a, b, c in NAMED.findall(token["attributes"]))
            around, place = opened[-1][1:] if opened else (root, Place())
            path, inside_article = around.step(tag, named), names["article"] > 0
            if tag in FURNITURE or (tag == "header" and not inside_article):
                place = replace(place, furniture=True)
            elif tag in ("article", "main"):
                place = replace(place, article=True)
            elif tag == "form" or (tag not in ("html", "body") and named_furniture(named)):
                if tag == "section" and inside_article:
                    place = replace(place, doubtful=place.doubtful or path)
                elif not (tag in HEADINGS and inside_article):
                    place = replace(place, mark=Mark(
                        place.mark, place.mark.depth + 1 if place.mark else 0, place.article), article=False)
            opened.append((tag, path, place))
            names[tag] += 1
            block = renew()
    add(html[position:])
    found.append(block)
    return [b for b in found if any(map(str.strip, b.parts)) and b.text()]


def judge_marks(texts: list[tuple[Place, int]]) -> None:
    """Clear the marks of elements that hold the page's main text, given the place and length of each text.

    Within an article, that is an element with most of the page's text.
    Elsewhere two of three must hold: it has most of the text, it has an
    article or main, and there is none outside such elements.  So a thread of
    comments stays furniture beside its article, however long.
    """
    marks: dict[int, Mark] = {}
    articles: set[int | None] = set()  # the marks right around articles, None for an article without one
    for place, length in texts:
        mark = place.mark
        if place.article:
            articles.add(id(mark) if mark else None)
        if mark:
            mark.length += length
            mark.article |= place.article
        while mark and id(mark) not in marks:
            marks[id(mark)] = mark
            mark = mark.around
    levels: dict[int, list[Mark]] = {}
    for mark in sorted(marks.values(), key=lambda x: -x.depth):
        levels.setdefault(mark.depth, []).append(mark)
        if mark.around:
            mark.around.length += mark.length
            mark.around.article |= mark.article
    total, outside = sum(length for _, length in texts), None in articles
    for depth in sorted(levels):
        for mark in levels[depth]:
            most = 2 * mark.length > total
            clear = (most and mark.inside) or most + mark.article + (not outside) >= 2
            mark.furniture = not clear or bool(mark.around and mark.around.furniture)
        outside = outside or any(id(mark) in articles for mark in levels[depth] if not mark.furniture)


def region_of(content: list[Path], headings: list[Path]) -> Path:
    """The deepest element around all content paths and the page's title, but nothing within an article or main.

    A heading next to the element, or next to one around it, belongs to the
    text as well, so the region then starts at the heading's parent.
    """
    region = common_start({path.parent or path for path in content + [x for x in headings if x.tag == "h1"]})
    up = [region]  # from the region to the root
    while up[-1].parent:
        up.append(up[-1].parent)
    region = next((x for x in reversed(up) if x.tag in ("article", "main")), region)
    around = set(up[up.index(region):])
    return min([region, *(x.parent for x in headings if x.parent in around)], key=lambda x: x.depth)


def content_paths(texts: list[tuple[Path, str]]) -> list[Path]:
    """The paths whose ratios of text and punctuation to nodes reach the page's threshold."""
    nodes: dict[Path, list[int]] = {}
    for path, text in texts:
        totals = nodes.setdefault(path, [0, 0, 0])
        for k, n in enumerate((1, len(text), len(PUNCTUATION.findall(text)))):
            totals[k] += n
    totals = np.array(list(nodes.values()), float)
    ratios = totals[:, 1:] / totals[:, :1]
    padded = np.pad(ratios, ((1, 1), (0, 0)), "edge")
    smooth = (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4
    fused = smooth[:, 0] * (1 + smooth[:, 1])
    threshold = min(fused.std(), fused.max())
    return [path for path, ratio in zip(nodes, fused) if ratio >= threshold]


def menus(region: Path, content: list[Path], found: list[Block]) -> set[Path]:
    """All paths in elements of the region that hold no content path and whose text is mostly links.

    An article or main is whole, so it has none.
    """
    if region.tag in ("article", "main"):
        return set()
    holding = with_ancestors(content)
    top: dict[Path, Path] = {}  # for a path without content, the highest such path around it
    sizes: Counter[Path] = Counter()
    for block in found:
        climbed, path = [], block.path
        while path not in holding and path not in top and path.parent:
            climbed.append(path)
            path = path.parent
        if climbed:
            top |= dict.fromkeys(climbed, top.get(path, climbed[-1]))
        if block.path in top:
            sizes[top[block.path]] += 2 * block.linked - sum(map(len, block.parts))
    return {path for path, highest in top.items() if sizes[highest] > 0}


def main_text(html: str | None) -> str:
    """The main text of a page, one line per block; empty for null or a page without text.

    Blocks that furniture surrounds never count.  A section of an article that
    is only named like furniture counts if it has a content path.  Of the
    others, the content paths choose the region that holds them all.  Its
    blocks are the main text, short ones too, but for menus.  Elements may be
    nested to any depth.
    """
    found = [b for b in blocks(html or "") if not b.place.furniture]
    texts = {id(b): b.text() for b in found}
    judge_marks([(b.place, len(texts[id(b)])) for b in found])
    found = [b for b in found if not (b.place.mark and b.place.mark.furniture)]
    if not found:
        return ""
    content = content_paths([(b.path, texts[id(b)]) for b in found])
    kept = set(content)
    dropped = {x for x in {b.place.doubtful for b in found if b.place.doubtful} if kept.isdisjoint(x.all_below())}
    region = region_of(content, [path for path in dict.fromkeys(b.path for b in found) if path.tag in HEADINGS])
    inside = region.all_below() - menus(region, content, found)
    return "\n".join(texts[id(b)] for b in found if b.path in inside and b.place.doubtful not in dropped)


def main_text_column(html: str | Column) -> Column:
    """:func:`main_text` of a column of pages."""
    return F.pandas_udf(lambda pages: pd.Series([main_text(x) for x in pages], dtype=object), "string")(html)
