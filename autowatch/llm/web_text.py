"""Main text of web pages, found where a host's pages agree that it stands.

Pages of one host share their layout.  Each page names the container that
holds its prose, as a path of tags and classes without digits; Spark counts
the votes per host, and every page is then read again at its host's winning
path.  A page with prose outside that path uses its own.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autowatch.llm.words import in_pieces
from autowatch.session import new_run_dir

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?![^\s/>])(?:[^>"'/]++|/(?!>)|"[^"]*+"|'[^']*+')*+/>"""
    r"""|<(script|style|noscript|template|textarea|iframe|svg|title|select)(?![^\s/>]).*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-z][^\s/>]*)([^>]*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""",
    re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements that hold others and so make up paths.
_CONTAINERS = frozenset("body main article section div td blockquote aside nav header footer form ul ol dl table figure".split())
#: Elements that begin and end a block of text.
_BLOCKS = _CONTAINERS | frozenset(
    "html head p h1 h2 h3 h4 h5 h6 li dt dd tr th tbody thead tfoot caption pre hr address figcaption details summary fieldset legend".split())
#: Elements without main text.
_DROPPED = frozenset("nav aside footer form button menu dialog".split())
#: Elements that hold the main text, where a page has them.
_CORES = frozenset(("article", "main"))
#: Words in class, id and role that mark menus, adverts, notices, comments and the like.
_OTHER = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar complementary footer contentinfo cookie cookies consent gdpr notice notices alert popup "
    "modal overlay newsletter subscribe subscription signup login search share sharing social related recommended comment "
    "comments commentlist disqus respond replies reply pagination pager widget widgets toolbar masthead copyright".split())
#: Words that leave a name's meaning as it is ("comment-list"), and first words that only tell of a layout ("no-comments").
_PLAIN = frozenset("list area section block box item body text site".split())
_LAYOUT = frozenset("no with without has have".split())
#: Words of the list that may also name a subject ("share-prices", "related-work"), and those that rule this out ("share-buttons").
_SUBJECTS = frozenset("share sharing social related recommended search notice notices alert menu cookie cookies banner promotion".split())
_CONTROLS = frozenset(
    "button buttons link links icon icons bar tools form field post posts article articles story stories page pages news item items "
    "more count widget container wrapper wrap inner outer top bottom left right content facebook twitter email print".split())


class Block(NamedTuple):
    """A piece of text, the path of the container around it, and how much of it is link text."""

    text: str
    path: str
    linked: int


class _Element(NamedTuple):
    tag: str
    path: str
    #: The marked elements around it and itself, if marked, by number.
    marks: tuple[int, ...]
    #: The articles and main elements around it, by number.
    cores: tuple[int, ...]


def _names(pattern: re.Pattern, attributes: str) -> str:
    return " ".join("".join(m) for m in pattern.findall(attributes)) if "=" in attributes else ""


def _path(tag: str, attributes: str, parent: str) -> str:
    kind = ".".join(sorted(set(re.sub(r"\d+", "", _names(_CLASS, attributes)).split())))
    return f"{parent}>{tag}{'.' + kind if kind else ''}"


def _mark(tag: str, attributes: str, parent: str) -> bool | None:
    """Whether an element is a menu, advert or the like (true), or may be one or a wrapper around it (false); else null."""
    inside = ">article" in parent or ">main" in parent
    if tag in _DROPPED or tag == "header" and not inside:
        return tag != "form"
    found = None
    for name in _names(_NAMES, attributes).lower().split() if tag != "body" else ():
        words = [w for w in re.split(r"[^a-z]+", name) if w]
        other = {w for w in words if w in _OTHER or w == "header" and not inside and not {"entry", "article", "post"} & set(words)}
        rest = {w for w in words if len(w) > 2} - other - _PLAIN
        subject = rest and other <= _SUBJECTS and not rest & _CONTROLS
        if other and words[0] not in _LAYOUT and not subject:
            found = found or other.issuperset(w for w in words if w not in _PLAIN)
    return found


def _wrappers(blocks: list[tuple[Block, _Element]], sure: list[bool], cores: list[tuple[int, ...]]) -> set[int]:
    """The marked elements that are kept, as they hold the article or most of the page's prose."""
    total, plain, marked, core = 0, 0, [0] * len(sure), [0] * len(cores)
    for block, element in blocks:
        size = len(block.text) - block.linked
        plain += 0 if element.marks else size
        total += 0 if any(sure[m] for m in element.marks) else size
        for m in element.marks:
            marked[m] += size
        for c in element.cores[-1:]:
            core[c] += size
    kept = {m for m, size in enumerate(marked) if not sure[m] and 2 * size > total}
    # An article among the comments or links to others is not the page's own while there is one elsewhere.
    best = max(range(len(cores)), key=lambda c: (core[c] > 0 and not any(sure[m] for m in cores[c]), core[c]), default=None)
    return kept.union(cores[best]) if best is not None and core[best] > plain else kept


def read_blocks(page: str) -> list[Block]:
    """The page's blocks of text, in order, without those in menus, adverts and other such elements."""
    out: list[tuple[Block, _Element]] = []
    stack = [_Element("", "page", (), ())]
    sure: list[bool] = []
    cores: list[tuple[int, ...]] = []
    parts: list[str] = []
    linked, link, head, at = 0, False, False, 0
    # Whether the current paragraph or list item is an advert or the like itself.
    other = False

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text and not other:
                out.append((Block(text, stack[-1].path, min(linked, len(text))), stack[-1]))
            parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw and not head:
            text = html.unescape(raw) if "&" in raw else raw
            parts.append(text)
            linked += len(text) if link else 0

    def opened(tag: str, attributes: str) -> _Element:
        above = stack[-1]
        mark, marks, around = _mark(tag, attributes, above.path), above.marks, above.cores
        if mark is not None:
            marks += (len(sure),)
            sure.append(mark)
        elif tag in _CORES:
            around += (len(cores),)
            cores.append(marks)
        return _Element(tag, _path(tag, attributes, above.path), marks, around)

    for m in _MARKUP.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        tag = (m[3] or m[6] or "").lower()
        if tag == "a":
            link = not (m[2] or m[5])
        elif tag == "br":
            add(" ")
        elif tag in _BLOCKS:
            end_block()
            closes = bool(m[2] or m[5])
            head = tag == "head" and not closes or head and tag == "html"
            # The ids of headings are anchors, named after what follows.
            other = tag in ("p", "li") and not closes and bool(_mark(tag, m[4] or m[7] or "", stack[-1].path))
            if tag in _CONTAINERS:
                if not closes:
                    stack.append(opened(tag, m[4] or m[7] or ""))
                elif any(e.tag == tag for e in stack):
                    while stack.pop().tag != tag:
                        pass
    add(page[at:])
    end_block()
    kept = _wrappers(out, sure, cores) if sure else set()
    return [block for block, element in out if kept.issuperset(element.marks)]


def _within(path: str, top: str) -> bool:
    return path == top or path.startswith(top + ">")


def own_path(blocks: list[Block]) -> str | None:
    """The deepest path that holds all prose of the page, or of its article if most prose is there; link text does not count."""
    main = [(b.path, len(b.text) - b.linked) for b in blocks if 2 * b.linked < len(b.text) and b.path]
    sizes: dict[str, int] = {}
    for path, size in main:
        while path:
            if path.rpartition(">")[2].partition(".")[0] in _CORES:
                sizes[path] = sizes.get(path, 0) + size
            path = path.rpartition(">")[0]
    total = sum(size for _, size in main)
    article = max((path for path, size in sizes.items() if 2 * size > total), key=lambda path: path.count(">"), default=None)
    paths = [path for path, _ in main if article is None or _within(path, article)]
    if not paths:
        return None
    top = min(paths, key=len)
    while top and not all(_within(path, top) for path in paths):
        top = top.rpartition(">")[0]
    return top or None


def _article(path: str) -> str | None:
    """The innermost article or main element on a path."""
    while path and path.rpartition(">")[2].partition(".")[0] not in _CORES:
        path = path.rpartition(">")[0]
    return path or None


def text_at(blocks: list[Block], path: str | None) -> str:
    """The blocks at ``path`` or below it, one a line.

    A page whose prose is not within ``path`` is read at its own path, and one
    with an article somewhere below ``path`` at that article.
    """
    own = own_path(blocks)
    if own and not (path and _within(own, path)):
        path = own
    elif own and not _article(path):
        path = _article(own) or path
    return "\n".join(b.text for b in blocks if path and _within(b.path, path))


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``key``, ``url`` and ``text`` of every row; a page without main text, null or empty, has an empty one.

    A null url, or one without a host, belongs to no host: such a page is read
    at its own path.
    """
    host = F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.col(page).alias("page"),
                        F.when(host != "", host).alias("host"))
    kinds = [pages.schema[c].dataType.simpleString() for c in (key, url)]

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "page"):
            paths = [own_path(read_blocks(p or "")) for p in batch.column("page").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], ["host", "path"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "page"):
            texts = [text_at(read_blocks(p or ""), path)
                     for p, path in zip(batch.column("page").to_pylist(), batch.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["id", "url", "text"])

    votes = (rows.filter("host is not null").select("host", "page").mapInArrow(vote, "host string, path string")
                 .filter("path is not null").groupBy("host", "path").agg(F.count("*").alias("votes")))
    # As a table, the winners have a known size: Spark broadcasts them only while they are small.
    table = new_run_dir(pages.sparkSession, "host-paths") + "/winners"
    votes.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path")).write.parquet(table)
    winners = pages.sparkSession.read.parquet(table)
    return (rows.join(winners, "host", "left").select("id", "url", "page", "path")
                .mapInArrow(read, f"id {kinds[0]}, url {kinds[1]}, text string")
                .select(F.col("id").alias(key), F.col("url").alias(url), "text"))
