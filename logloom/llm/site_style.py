"""The main text of web pages, by what their sites repeat.

The pages of a host share templates. Their element trees are merged into one style tree, in
which every node knows on how many different pages it stands, how its children are laid out there, and
which texts it holds. A node that looks and reads the same on page after page says nothing
about a page: its importance, from the entropy of its layouts and of its texts over the
pages, is low, and the branch is removed from each page. Only inside an article, repeated
parts between others stay, such as the headings of a recipe.

Comments and sidebars are as varied as articles, so the tree cannot tell them apart. Elements
that HTML or their names mark as such go as well, unless hardly any text is left without
them: then the mark stands on a wrapper around the whole page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from logloom.llm.tables import small_side, stored
from logloom.llm.url_templates import host_of
from logloom.session import ship_package

#: Importance (0 to 1) below which a branch is removed, the part of it that layouts decide (the
#: rest is the texts'), and the pages that a node must stand on to be judged.
MIN_IMPORTANCE, LAYOUT_WEIGHT, MIN_PAGES = 0.25, 0.1, 8
#: A mark counts as a wrapper's if less than this share of the text, and fewer characters, stand outside it.
WRAPPED_SHARE, WRAPPED_CHARS = 0.2, 40

#: Elements whose content is no text of the page.
SILENT = {"script", "style", "template", "noscript", "iframe", "object", "svg", "math", "canvas", "head", "title", "textarea",
          "select", "datalist", "audio", "video", "map"}
#: Elements that surround the main text.
FRAME = {"nav", "footer", "aside", "form", "dialog", "menu", "button", "fieldset"}
#: Words in an element's class, id or role that name such parts.
FRAME_WORDS = re.compile(
    r"(?:^|[\s_-])(?:nav|navbar|navigation|menu|breadcrumbs?|sidebar|side|aside|footer|masthead|banner|topbar|toolbar|"
    r"ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|notices?|alert|popup|modal|overlay|newsletter|subscribe|signup|login|"
    r"search|share|sharing|social|related|recommend\w*|comments?|commentlist|replies|respond|disqus|pagination|pager|widget|"
    r"contentinfo|complementary|legal|copyright|hidden)(?:$|[\s_-])", re.I)
#: Elements that hold the main text where a page has them.
MAIN = {"article", "main"}
#: Elements without content, and elements inside a line; all others begin and end a block.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var"}
#: Elements that end where another of the same set begins, unless a container stands between.
SIBLINGS = [{"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)", re.S)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_DIGITS = re.compile(r"\d+")


class Block(NamedTuple):
    text: str
    path: str  #: elements from the page down to the block's own
    main: bool  #: whether it stands in an element of ``MAIN``
    framed: int  #: marks around it, within its ``MAIN`` element if any, that speak against main text


class _Open(NamedTuple):
    name: str
    path: str
    main: bool
    framed: int


def _signature(name: str, attributes: str) -> tuple[str, bool]:
    """An element's name in the style tree, and whether its names mark a part beside the main text."""
    found = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes else {}
    names = " ".join(found.values())
    label = name + "".join(f".{_DIGITS.sub('#', found[k])}" for k in ("class", "id") if found.get(k))
    return label[:200], bool(names and FRAME_WORDS.search(names))


def page_blocks(page: str) -> tuple[list[Block], dict[str, list[str]]]:
    """The text blocks of a page in order, and the children of every element path.

    White space in a block is one space, and character references are decoded. Markup may be
    broken off or unbalanced.
    """
    blocks: list[Block] = []
    children: dict[str, list[str]] = {}
    stack = [_Open("", "", False, 0)]
    held: list[str] = []

    def flush() -> None:
        if held:
            text = " ".join(html.unescape("".join(held)).split())
            held.clear()
            if text:
                top = stack[-1]
                blocks.append(Block(text, top.path, top.main, top.framed))

    at, end = 0, len(page)
    while at < end:
        token = _TOKEN.search(page, at)
        if token is None:
            held.append(page[at:])
            break
        held.append(page[at:token.start()])
        at = token.end()
        name = (token[2] or "").lower()
        if not name:
            continue
        if name in SILENT and not token[1]:
            closing = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            if not token[3].endswith("/"):
                at = closing.end() if closing else end if name in ("script", "style", "textarea") else at
        elif name in ("br", "wbr"):
            held.append(" " if name == "br" else "")
        elif name in INLINE or name in VOID:
            if name == "hr":
                flush()
        elif token[1]:
            flush()
            if any(e.name == name for e in stack[1:]):
                while stack.pop().name != name:
                    pass
        else:
            flush()
            for group in SIBLINGS:
                if name in group and stack[-1].name in group:
                    stack.pop()
            if stack[-1].name == "p" and name != "p":
                stack.pop()
            label, framed = _signature(name, token[3])
            top = stack[-1]
            main = top.main or name in MAIN
            marked = name in FRAME or framed and name not in {"body", "html"} or name == "header" and not top.main
            path = f"{top.path}/{label}"
            children.setdefault(top.path, []).append(label)
            stack.append(_Open(name, path, main, 0 if name in MAIN else top.framed + marked))
    flush()
    return blocks, children


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of every page: one row per page, node and text, and one per page, node and layout."""
    for batch in batches:
        rows = []
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            blocks, children = page_blocks(page or "")
            marked = {b.path for b in blocks if b.framed}
            rows += [(host, path, "text", text, path in marked) for path, text in {(b.path, b.text) for b in blocks}]
            nodes = {b.path for b in blocks}
            rows += [(host, path, "layout", " ".join(x for x, _ in Counter(below).items()) + f" {len(below)}", False)
                     for path, below in children.items() if path in nodes or any(n.startswith(path + "/") for n in nodes)]
        *texts, marks = zip(*rows) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.string()) for x in texts), pa.array(marks, pa.bool_())],
                                         names=["host", "path", "kind", "feature", "marked"])


def _different_pages(pages: DataFrame, host: Column) -> DataFrame:
    """One of the pages with equal html on a host: what only copies repeat is no template."""
    firsts = stored(pages.groupBy(host.alias("host"), F.xxhash64("html").alias("print"))
                    .agg(F.min("page_id").alias("page_id")).select("page_id"), "different-pages")
    return pages.join(small_side(firsts), "page_id", "left_semi")


def judged_nodes(pages: DataFrame, host: Column) -> DataFrame:
    """``(host, nodes)``: by path, whether the style tree keeps a node; null where its marks leave that open."""
    ship_package(pages.sparkSession)
    features = _different_pages(pages, host).select(host.alias("host"), "html").mapInArrow(
        _feature_batches, "host string, path string, kind string, feature string, marked boolean")
    # a page has each feature of a node once, so a count is a number of pages
    seen = features.groupBy("host", "path", "kind", F.xxhash64("feature").alias("feature")).agg(
        F.count("*").alias("n"), F.max("marked").alias("marked"))
    # the entropy of a text over the pages that hold it is log n; that of the layouts is taken over all pages
    nodes = seen.groupBy("host", "path").agg(
        F.max("marked").alias("marked"),
        F.sum(F.when(F.col("kind") == "text", F.col("n"))).alias("texts"),
        F.sum(F.when(F.col("kind") == "text", F.col("n") * F.log("n"))).alias("spread"),
        F.sum(F.when(F.col("kind") == "layout", F.col("n"))).alias("layouts"),
        F.sum(F.when(F.col("kind") == "layout", F.col("n") * F.log("n"))).alias("laid_out"))
    content = 1 - F.try_divide("spread", F.col("texts") * F.log("texts"))
    layout = 1 - F.try_divide("laid_out", F.col("layouts") * F.log("layouts"))
    importance = (1 - LAYOUT_WEIGHT) * content + LAYOUT_WEIGHT * F.coalesce(layout, F.lit(0.0))
    kept = F.when(importance < MIN_IMPORTANCE, False).when(~F.col("marked"), True)
    return nodes.filter(F.col("texts") >= MIN_PAGES) \
        .groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("path", kept.alias("kept")))).alias("nodes"))


def _kept(path: str, nodes: dict[str, bool | None]) -> bool | None:
    """The tree's word on a node; one that it does not know goes with a removed branch around it."""
    if path in nodes:
        return nodes[path]
    while path:
        path, _, label = path.rpartition("/")
        if label.partition(".")[0] in MAIN:
            break
        if path in nodes:
            return False if nodes[path] is False else None
    return None


def _main_blocks(blocks: list[Block], nodes: dict[str, bool | None]) -> list[Block]:
    inside = any(b.main for b in blocks)
    if inside:
        blocks = [b for b in blocks if b.main]
    words = [_kept(b.path, nodes) for b in blocks]
    least = min(WRAPPED_SHARE * sum(len(b.text) for b, kept in zip(blocks, words) if kept is not False), WRAPPED_CHARS)
    marks = 0
    while True:
        chosen = [i for i, (b, kept) in enumerate(zip(blocks, words)) if kept or kept is None and b.framed <= marks]
        if sum(len(blocks[i].text) for i in chosen) >= least:
            break
        marks += 1
    if inside and chosen:
        between = range(chosen[0], chosen[-1])
        chosen = sorted({*chosen, *(i for i in between if blocks[i].framed <= marks)})
    return [blocks[i] for i in chosen]


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, nodes in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            texts.append("\n\n".join(b.text for b in _main_blocks(page_blocks(page or "")[0], dict(nodes or []))))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                          pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Returns one row
    per input row: ``page_id``, ``url``, ``text`` (blocks joined by an empty line; empty if there
    is none, as for null html) and ``n_chars``. Pages whose URL is null or has no host are
    compared with each other.
    """
    pages = pages.select("page_id", "url", "html")
    host = host_of(F.col("url"))
    judged = stored(judged_nodes(pages, host), "judged-nodes")
    return pages.withColumn("host", host).join(judged, "host", "left").select("page_id", "url", "html", "nodes") \
        .mapInArrow(_text_batches, "page_id long, url string, text string, n_chars long")
