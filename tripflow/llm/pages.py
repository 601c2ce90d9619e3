"""Extract the main text of web pages, without what a site repeats on its pages."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrow import map_batches, with_columns
from tripflow.session import work_dir

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|template|noscript|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^"'>])*+|[^>]*)(?:>|\Z)"""
    r"|<[!?][^>]*(?:>|\Z)|</?\Z", re.I | re.S)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi cite code em font i kbd label mark q s samp small span strong sub sup time u var".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split()) | INLINE
PARAGRAPHS = frozenset("p blockquote pre".split())
#: Characters from which a run of text counts as prose without a paragraph around it.
LONG = 80
CONTENT = frozenset(("article", "main"))
ASIDE = frozenset("nav footer aside form button select dialog menu head".split())
#: Words in a class, id or role that mark parts which aren't the article.
UNWANTED = re.compile(
    r"""(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?"""
    r"""|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|share|social|related|newsletter|subscribe|popup|modal|login"""
    r"""|search|comments?|replies|disqus|complementary|contentinfo)(?![a-z])""", re.I).search

#: Words in a class or id that mark an article as a short pointer to another page.
TEASER = re.compile(r"""(?:class|id)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:teasers?|cards?|tiles?|previews?|excerpts?|snippets?)(?![a-z])""", re.I).search


class Element:
    """An element of a page: its place in the source, and whether it lies in the marked article or an unwanted part.

    ``outer``, ``block`` and ``paragraph`` are the nearest elements, itself included, that
    aren't inline, aren't prose, and aren't prose other than a ``p``; ``level`` counts its
    ancestors. With them no step walks up a page's nesting.
    """
    __slots__ = ("name", "start", "end", "parent", "inside", "unwanted", "hidden", "level", "outer", "block", "paragraph")

    def __init__(self, name, start, parent, inside, unwanted):
        self.name, self.start, self.end, self.parent, self.inside, self.unwanted = name, start, start, parent, inside, unwanted
        self.hidden = unwanted or bool(parent and parent.hidden)
        self.level = parent.level + 1 if parent else 0
        self.outer = self if name not in INLINE else parent and parent.outer
        self.block = self if name not in PROSE else parent and parent.block
        self.paragraph = self if name == "p" or name not in PROSE else parent and parent.paragraph


def parse(source: str) -> tuple[list[Element], list[tuple[int, int, Element | None, bool]]]:
    """Elements in order, and text pieces with their element and whether a break comes before.

    End tags close what is still open inside their element and are passed over if
    nothing matches; a paragraph or list item ends where the next one begins. A page cut
    off in a tag ends before it.
    """
    elements: list[Element] = []
    pieces = []
    stack: list[Element] = []
    opened = Counter()
    at, gap = 0, True

    def close(count: int, end: int) -> None:
        for _ in range(count):
            element = stack.pop()
            element.end = end
            opened[element.name] -= 1

    for tag in TAG.finditer(source):
        if tag.start() > at:
            pieces.append((at, tag.start(), stack[-1] if stack else None, gap))
            gap = False
        at = tag.end()
        if not (name := tag["name"]):
            continue
        name = name.lower()
        gap = gap or name not in INLINE
        if tag["end"]:
            if opened[name]:
                close(next(i for i, e in enumerate(reversed(stack), 1) if e.name == name), at)
            continue
        if name in ("p", "li") and stack:
            before = stack[-1].paragraph if name == "p" else stack[-1].block
            if before and before.name == name:
                close(len(stack) - before.level, tag.start())
        if name not in VOID:
            parent = stack[-1] if stack else None
            unwanted = (name in ASIDE or name == "header" and not any(opened[n] for n in CONTENT)
                        or name not in ("html", "body") and bool(UNWANTED(tag["attributes"])))
            inside = bool(parent and parent.inside) or (
                name in CONTENT and not unwanted and not (parent and parent.hidden) and not TEASER(tag["attributes"]))
            element = Element(name, tag.start(), parent, inside, unwanted)
            elements.append(element)
            stack.append(element)
            opened[name] += 1
    if at < len(source):
        pieces.append((at, len(source), stack[-1] if stack else None, gap))
    close(len(stack), len(source))
    return elements, pieces


def may_repeat(element: Element) -> bool:
    """Whether an element can be part of a template: not the page, its article, nor the article's prose."""
    return element.name not in ("html", "body", *CONTENT) and not (element.inside and element.name in PROSE)


def subtree_hashes(source: str, elements: list[Element]) -> dict[Element, int]:
    """A hash of each element's source, in which its children's hashes stand for them."""
    parts = {e: [] for e in elements}
    ends = {e: e.end for e in elements}
    hashes = {}
    for e in reversed(elements):
        own = [source[e.start: ends[e]], *reversed(parts.pop(e))]
        hashes[e] = xxhash.xxh64_intdigest("".join(own).encode("utf-8", "replace")) - (1 << 63)
        if e.parent:
            parts[e.parent].append(f"\0{hashes[e]}\0{source[e.end: ends[e.parent]]}")
            ends[e.parent] = e.start
    return hashes


def shown_text(source: str, pieces) -> str:
    """All text outside unwanted elements."""
    return " ".join(" ".join(source[start:end] for start, end, element, _ in pieces if not (element and element.hidden)).split())


def is_prose(element: Element | None, size: int) -> bool:
    """Whether a run of ``size`` characters is a long one or stands in a paragraph."""
    outer = element and element.outer
    return size >= LONG or bool(outer and outer.name in PARAGRAPHS)


def prose_sizes(source: str, elements: list[Element], pieces) -> Counter:
    """Characters of prose in each element, and under None those of all text, without unwanted elements."""
    sizes = Counter()
    for start, end, element, _ in pieces:
        size = len(source[start:end].strip())
        if not size or element and element.hidden:
            continue
        sizes[None] += size
        if element and is_prose(element, size):
            sizes[element] += size
    for e in reversed(elements):
        if e.parent:
            sizes[e.parent] += sizes[e]
    return sizes


def main_text(source: str, template: set[int]) -> str:
    """Text outside unwanted and template elements; only the marked article's, where one is marked.

    Reader comments, teasers and articles in unwanted parts don't mark a page, nor do
    articles with less text than the prose outside them.
    An element whose prose is most of the page's text stays whole, even if it recurs.
    """
    elements, pieces = parse(source)
    sizes = prose_sizes(source, elements, pieces) if template else {}
    hashes = subtree_hashes(source, elements) if template else {}
    dropped, whole = {None: False}, {None: False}
    for e in elements:
        recurs = bool(template) and not whole[e.parent] and may_repeat(e) and hashes[e] in template
        main = recurs and 2 * sizes[e] > sizes[None]
        whole[e] = whole[e.parent] or main
        dropped[e] = dropped[e.parent] or e.unwanted or recurs and not main
    within = around = 0
    for start, end, element, _ in pieces:
        size = 0 if dropped[element] else len(source[start:end].strip())
        if element and element.inside:
            within += size
        elif size and is_prose(element, size):
            around += size
    marked = within > 0 and within >= around
    out = []
    for start, end, element, gap in pieces:
        if not dropped[element] and (not marked or element and element.inside):
            out += [" " if gap else "", html.unescape(source[start:end])]
        elif out:
            out.append(" ")
    return " ".join("".join(out).split())


def host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def site_templates(pages: DataFrame, folder: str, share: float, least: int) -> DataFrame:
    """For each host the hashes of elements found on at least ``least`` of its pages and ``share`` of them.

    Pages of one host with the same text count once, so a page served under many addresses
    makes no template.
    A page has few elements besides its prose, so a host has at most that many over ``share``.
    The counts are stored in ``folder``, so pages are parsed once for them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, texts, hashes = [], [], []
            for name, source in zip(batch.column("_host").to_pylist(), batch.column("html").to_pylist()):
                elements, pieces = parse(source or "")
                hashed = subtree_hashes(source or "", elements)
                own = {hashed[e] for e in elements if may_repeat(e)}
                texts += [xxhash.xxh64_intdigest(shown_text(source or "", pieces).encode("utf-8", "replace")) - (1 << 63)] * (len(own) + 1)
                hosts += [name] * (len(own) + 1)
                hashes += [None, *own]
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(texts, pa.int64()), pa.array(hashes, pa.int64())],
                                             names=["_host", "_text", "_hash"])

    counts = (map_batches(pages.select(host(F.col("url")).alias("_host"), "html"), run, "_host string, _text long, _hash long")
              .groupBy("_host", "_hash").agg(F.count_distinct("_text").alias("_pages"))
              .where(F.col("_hash").isNull() | (F.col("_pages") >= least)))
    counts.write.parquet(folder)
    counts = pages.sparkSession.read.parquet(folder)
    whole = counts.where("_hash is null").select("_host", F.col("_pages").alias("_all"))
    return (counts.where("_hash is not null").join(whole, "_host")
            .where(F.col("_pages") >= F.col("_all") * share)
            .groupBy("_host").agg(F.collect_list("_hash").alias("_template")))


def extract_text(pages: DataFrame, share: float = 0.5, least: int = 5) -> DataFrame:
    """Add ``text``: each page's main text, from the whole ``html``.

    Elements whose source recurs on half of a host's different pages are its template and go, as
    do menus, footers, adverts, forms, scripts and comments by their tags and names. The
    prose of a marked article stays even where pages share it. A null, empty or
    textless page gets an empty text; pages without a host share one template. The
    templates are stored below ``spark.checkpoint.dir``, so Spark knows their size
    before it chooses how to join them. A column named ``text`` is replaced.
    """
    spark = pages.sparkSession
    folder = work_dir(spark, "site-templates")
    site_templates(pages, f"{folder}/counts", share, least).write.parquet(f"{folder}/templates")
    names = [c for c in pages.columns if c not in ("html", "text")]
    # Other columns go by place meanwhile, so their names can't clash with those added here.
    rows = pages.select(*(F.col(f"`{c}`").alias(f"row{i}") for i, c in enumerate(names)), "html", host(F.col("url")).alias("_host"))
    joined = rows.join(spark.read.parquet(f"{folder}/templates"), "_host", "left").drop("_host")

    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        templates = batch.column("_template")
        return [pa.array([main_text(source, set(templates[i].as_py() or ())) if source else ""
                          for i, source in enumerate(batch.column("html").to_pylist())], pa.string())]

    place = {c: f"row{i}" for i, c in enumerate(names)}
    return (with_columns(joined, columns, {"text": "string"})
            .select(*(F.col(place.get(c, c)).alias(c) for c in pages.columns if c != "text"), "text"))
