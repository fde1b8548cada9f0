"""Main text of web pages by site style trees."""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.texts import Tables, map_batches

#: Branches below this importance are removed.
IMPORTANCE = 0.3
#: A node's importance before any page is seen, and as how many pages it counts.
PRIOR, EVIDENCE = 0.5, 50
#: Elements and words in class, id or role that are never part of the main text.
ASIDE = {"head", "script", "style", "noscript", "template", "nav", "header", "footer", "aside", "form", "button", "select", "textarea", "iframe", "svg", "dialog", "menu"}
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe|nav\w*|menu|breadcrumbs?"
    r"|header|footer|sidebar|aside|widget|related|share|sharing|social|comments?|comment-?list|replies|disqus|complementary|contentinfo|search)(?=$|[\s_-])",
    re.I,
)
#: Elements that hold the main text.  What they hold stays, however often a site repeats it.
MAIN = {"article", "main"}
#: Elements within a line of text; all others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img".split())
#: Elements that show nothing where they stand, so the line goes on after them.
UNSEEN = {"script", "style", "noscript", "template"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup, and elements that end an open element of the same group.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that an open paragraph may not hold.
ENDS_P = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Elements that close no ancestor across them.
SCOPES = {"table", "ul", "ol", "dl", "article", "section", "div", "main", "body"}
#: A tag that never ends takes the rest of the page.  Nothing is read in two ways, so the time is linear.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?>[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)", re.S)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


class Element(NamedTuple):
    """An open element: ``path`` is a digest of the elements and classes down to it, 0 inside the main elements."""

    name: str
    path: int
    left_out: bool


def blocks(page: str | None) -> list[tuple[int, str]]:
    """The text blocks of a page outside menus, adverts and the like: the path of elements to each, and its text."""
    page = page or ""
    out: list[tuple[int, str]] = []
    stack = [Element("", 1, False)]
    opened: Counter[str] = Counter()
    held: list[str] = []

    def end_block() -> None:
        if held:
            text = " ".join(html.unescape("".join(held)).split())
            if text:
                out.append((stack[-1].path, text))
            held.clear()

    def cut(k: int) -> None:
        opened.subtract(x.name for x in stack[k:])
        del stack[k:]

    def close(names: set[str]) -> None:
        if not any(opened[n] for n in names):
            return
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].name in names:
                cut(k)
                return
            if stack[k].name in SCOPES:
                return

    at = 0
    while True:
        found = MARKUP.search(page, at)
        if not stack[-1].left_out:
            held.append(page[at : found.start() if found else len(page)])
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        name = found[2].lower()
        if name not in INLINE and name not in UNSEEN:
            end_block()
        if found[1]:
            if opened[name]:
                cut(next(k for k in range(len(stack) - 1, 0, -1) if stack[k].name == name))
            continue
        if name in ENDS_P:
            close({"p"})
        if name in ENDS:
            close(ENDS[name])
        if name not in VOID:
            marks = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in NAMED.finditer(found[3])} if "=" in found[3] else {}
            left_out = stack[-1].left_out or name in ASIDE or any(ASIDE_WORDS.search(v) for v in marks.values()) and name not in ("html", "body")
            path = stack[-1].path
            if name in MAIN:
                path = 0
            elif path and name not in INLINE:
                path = _digest(" ".join([str(path), name, *marks.get("class", "").split()]))
            if name in RAW:
                end = re.compile(f"</{name}", re.I).search(page, at)
                if not left_out:
                    held.append(page[at : end.start() if end else len(page)])
                at = end.start() if end else len(page)
            stack.append(Element(name, path, left_out))
            opened[name] += 1
    end_block()
    return out


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]+)", 1))


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _nodes(batch: pa.RecordBatch) -> tuple[np.ndarray, list]:
    """For each page and path outside the main elements: digests of the whole page's text and of the content there, and its number of blocks."""
    rows, wholes, paths, contents, layouts = [], [], [], [], []
    for i, page in enumerate(batch.column("html").to_pylist()):
        merged: dict[int, list[str]] = {}
        found = blocks(page)
        whole = _digest("\n".join(text for _, text in found))
        for path, text in found:
            if path:
                merged.setdefault(path, []).append(text)
        for path, texts in merged.items():
            rows.append(i)
            wholes.append(whole)
            paths.append(path)
            contents.append(_digest("\n".join(texts)))
            layouts.append(len(texts))
    return np.array(rows, int), [wholes, paths, contents, layouts]


def _entropy(nodes: DataFrame, value: str) -> DataFrame:
    """Entropy of ``value`` over a node's pages, from 0 (all alike) to 1 (all different); one page tells nothing."""
    counts = nodes.groupBy("host", "path", value).agg(F.count("*").alias("n"))
    pages = F.sum("n")
    spread = (F.log(pages) - F.sum(F.col("n") * F.log("n")) / pages) / F.log(pages)
    return counts.groupBy("host", "path").agg(pages.alias("pages"), F.when(pages > 1, spread).otherwise(1.0).alias(value))


def noise_paths(tables: Tables, pages: DataFrame) -> DataFrame:
    """Each host's branches of low importance, from its pages' merged trees: ``host`` and an array ``noise`` of paths.

    A node is as important as the more varied of its content and its layout.  Pages with the same text count once, as copies
    of a page say nothing about its template.  Where few pages have been seen, a prior counts.
    """
    nodes = map_batches(pages.select("host", "html"), ["html"], "whole long, path long, content long, layout long", _nodes)
    nodes = tables.keep(nodes.distinct())
    both = _entropy(nodes, "content").join(_entropy(nodes, "layout").drop("pages"), ["host", "path"])
    importance = (PRIOR * EVIDENCE + F.greatest("content", "layout") * F.col("pages")) / (F.col("pages") + EVIDENCE)
    return tables.keep(both.where(importance < IMPORTANCE).groupBy("host").agg(F.sort_array(F.collect_set("path")).alias("noise")))


def _extracted(batch: pa.RecordBatch) -> tuple[None, list]:
    out = []
    for page, noise in zip(batch.column("html").to_pylist(), batch.column("noise").to_pylist(), strict=True):
        dropped = set(noise or ())
        out.append(" ".join(text for path, text in blocks(page) if path not in dropped))
    return None, [out]


def extract_texts(pages: DataFrame) -> DataFrame:
    """The main text of each row of ``pages`` (``page_id``, ``url``, ``html``).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are known by their elements and classes.
    Other template text is known by the site's style tree: text that is alike on most of a host's
    different pages goes, unless it stands in an article or main element.  White space within a
    block becomes one space, and one space joins blocks.  Null and empty pages give an empty text, and pages without a URL
    count as one host.  Returns ``page_id``, ``url`` and ``text``; other columns are ignored.
    """
    tables = Tables(pages.sparkSession, "page-texts")
    pages = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
    joined = pages.join(noise_paths(tables, pages), "host", "left")
    return map_batches(joined.select("page_id", "url", "html", "noise"), ["html", "noise"], "text string", _extracted)
