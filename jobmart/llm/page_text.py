"""The main text of web pages, with site templates removed.

Every element's subtree is hashed, and the hashes are counted over the different pages of
each host. Subtrees that recur there are the site's template and are deleted, along with
elements that say by name that they aren't part of the article.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm.tables import stored

#: A subtree is template if it is on so many different pages of its host.
LEAST_PAGES = 5

#: Comments and tags. A tag ends before a "<" outside quotes. No part is read twice, so the time grows with the page's length only.
TAG = re.compile(r"""<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/><]*+)((?:[\s/]++|[^\s/><][^\s/><=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s><"'][^\s><]*+)?+)?+)*+)(>?)"""
                 r"""|<[!?/][^>]*+>?""", re.S)
ATTRIBUTE = re.compile(r"""([^\s/=][^\s/=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'][^\s]*+))?+)?+""")
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Their content isn't markup, up to their own end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: A new one ends an open one of the same kind; a block ends a paragraph.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
TEXT_BLOCKS = {"p", "li", "dt", "dd", "tr", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote", "figcaption", "caption"}
MAIN = {"article", "main"}
NEVER = RAW | {"head", "nav", "aside", "footer", "form", "button", "select", "svg", "dialog", "menu", "object"}
#: Words of class, id and role names of elements that aren't part of an article.
OTHER_PARTS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "notices", "pagination", "popup", "promo", "recommended", "related", "replies", "respond", "search", "share", "sharing",
    "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Words that say where or in what form such a part stands, as in "post-comments" and "ad-slot-top".
PLAIN = {
    "", "area", "article", "bar", "block", "body", "bottom", "box", "button", "buttons", "card", "center", "container", "content", "count", "entry",
    "form", "group", "header", "icons", "inline", "inner", "item", "items", "js", "left", "links", "list", "main", "message", "module", "more", "outer",
    "page", "panel", "post", "posts", "primary", "reader", "right", "row", "secondary", "section", "signup", "site", "slot", "stories", "text",
    "thread", "top", "unit", "user", "wrap", "wrapper",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Names that tell what a page has or allows, such as has-sidebar and comments-open, not what the element is.
STATES = re.compile(r"(?<![\w-])(?:has|no|with|without)[-_][\w-]+|[\w-]+[-_](?:open|closed)(?![\w-])", re.I)


@dataclass
class Element:
    tag: str
    first: int
    skipped: bool
    main: bool
    content: hashlib.blake2b
    after: int = -1
    holds_main: bool = False
    key: int = 0
    #: The tags of articles that it is or holds, skipped or not.
    articles: frozenset[str] = frozenset()


def _attributes(text: str) -> dict[str, str]:
    """Each attribute's first value; names in lower case."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), "".join(values))
    return found


def _hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or "style" in attributes and bool(re.search(r"display\s*:\s*none", attributes["style"], re.I))


def _named_other(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Whether class, role or id say that the element isn't part of the article.

    Outside articles one word of a class is enough. Within them, and for ids, which are often made from titles
    ("related-work"), all words of a name must fit.
    """
    names = [(name, key != "id" and not in_article) for key in ("class", "role", "id") if key in attributes and not (key == "id" and tag in HEADINGS)
             for name in STATES.sub("", attributes[key]).split()]
    for name, any_word in names:
        words = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
        if words & OTHER_PARTS and (any_word or words <= OTHER_PARTS | PLAIN):
            return True
    return False


def parse(page: str) -> tuple[list[str], list[bool], list[Element]]:
    """The page's text blocks, whether each is inside an article, and its elements with the blocks they span.

    Blocks of elements that are never part of an article are left out. An element isn't such
    a part by its name if it is or holds the page's main element, or an article without which
    the page has no text.
    """
    blocks, in_main, elements = _parsed(page, set())
    wanted = {"main"} if blocks else MAIN
    spared = {k for k, element in enumerate(elements) if element.skipped and element.articles & wanted}
    return _parsed(page, spared) if spared else (blocks, in_main, elements)


def _parsed(page: str, spared: set[int]) -> tuple[list[str], list[bool], list[Element]]:
    """``spared`` has the places of elements whose names don't count."""
    blocks, in_main, elements, stack, text = [], [], [], [], []
    muted, opened, level = "", 0, 0  # tag of an inline element that is left out, how many of it are open, and the block that holds it

    def end_block() -> None:
        if block := " ".join(html.unescape("".join(text)).split()):
            blocks.append(block)
            in_main.append(bool(stack and stack[-1].main))
            if stack:
                stack[-1].content.update(block.encode("utf-8", "replace"))
        text.clear()

    def close(depth: int) -> None:
        nonlocal muted
        if depth < level:
            muted = ""
        while len(stack) > depth:
            element = stack.pop()
            element.after = len(blocks)
            element.key = int.from_bytes(element.content.digest(), "big", signed=True)
            if stack:
                stack[-1].content.update(element.tag.encode() + element.content.digest())
                stack[-1].holds_main |= element.holds_main
                stack[-1].articles |= element.articles

    at = 0
    while match := TAG.search(page, at):
        tag, rest = (match[2] or "").lower(), match[3] or ""
        if tag and not match[4] and "=" not in rest and len(rest.split()) > (match.end() == len(page)):
            tag, end = "", match.end()  # "a <b and c" is text
        else:
            end = match.start()
        if not (muted or stack and stack[-1].skipped):
            text.append(page[at:end])
        at = match.end()
        if not tag:
            continue
        attributes = _attributes(rest) if rest and not match[1] else {}
        if tag in INLINE:
            if tag == muted:
                opened += -1 if match[1] else 1
                muted = muted if opened else ""
            elif not muted and attributes and tag not in VOID and (_hidden(attributes) or _named_other(tag, attributes, True)):
                muted, opened, level = tag, 1, len(stack)
            text.append(" " if tag in ("br", "img") else "")
            continue
        end_block()
        if match[1]:
            depth = next((k for k in reversed(range(len(stack))) if stack[k].tag == tag), None)
            if depth is not None:
                close(depth)
            continue
        if tag in VOID:
            continue
        if stack and (tag in SELF_CLOSING and stack[-1].tag == tag or stack[-1].tag == "p"):
            close(len(stack) - 1)
        inside = stack[-1] if stack else None
        in_article = bool(inside and inside.main)
        other = bool(muted) or tag in NEVER or tag == "header" and not in_article or _hidden(attributes)
        other |= tag not in ("html", "body", "main") and len(elements) not in spared and _named_other(tag, attributes, in_article)
        skipped = other or bool(inside and inside.skipped)
        main = not skipped and (tag in MAIN or in_article)
        element = Element(tag, len(blocks), skipped, main, hashlib.blake2b(tag.encode(), digest_size=8), holds_main=main and tag in MAIN,
                          articles=frozenset({tag} & MAIN))
        elements.append(element)
        stack.append(element)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            close(len(stack) - 1)
    if not (stack and stack[-1].skipped):
        text.append(page[at:])
    end_block()
    close(0)
    return blocks, in_main, elements


def _removable(element: Element) -> bool:
    """Containers may be template, but neither the article nor single paragraphs, which pages may share."""
    return not element.holds_main and not element.skipped and element.tag not in TEXT_BLOCKS | {"html", "body"} and element.after > element.first


def outline(page: str) -> tuple[list[str], list[tuple[int, int, int]], int]:
    """The article's blocks, or all if there is no article, the subtrees that may be template, and a hash of the whole text.

    A subtree has its key and the blocks that it spans. One that holds most of an article is never template.
    """
    blocks, in_main, elements = parse(page)
    kept = np.array(in_main, bool) if any(in_main) else np.ones(len(blocks), bool)
    place = np.append(0, np.cumsum(kept)).tolist()
    size = np.append(0, np.cumsum(kept * np.array([len(b) for b in blocks], int))).tolist()
    subtrees = [(e.key, place[e.first], place[e.after]) for e in elements
                if _removable(e) and not (e.main and 2 * (size[e.after] - size[e.first]) > size[-1])]
    digest = hashlib.blake2b("\n".join(blocks).encode("utf-8", "replace"), digest_size=8).digest()
    return [b for b, keep in zip(blocks, kept) if keep], subtrees, int.from_bytes(digest, "big", signed=True)


def without_template(blocks: list[str], subtrees: Iterable[tuple[int, int, int]], template: set[int]) -> str:
    """The blocks outside the template's subtrees, one a line."""
    keep = [True] * len(blocks)
    for key, first, after in subtrees:
        if key in template:
            keep[first:after] = [False] * (after - first)
    return "\n".join(block for block, kept in zip(blocks, keep) if kept)


def main_text(page: str, template: set[int]) -> str:
    """The article's blocks, one a line; without an article, all blocks that aren't of other parts or the template."""
    blocks, subtrees, _ = outline(page)
    return without_template(blocks, subtrees, template)


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks, subtrees, pages = zip(*(outline(page.as_py() or "") for page in batch["html"])) if len(batch) else ((), (), ())
        subtrees = [[dict(zip(("key", "first", "after"), s)) for s in own] for own in subtrees]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], batch["host"], pa.array(pages, pa.int64()), pa.array(blocks, pa.list_(pa.string())),
                                          pa.array(subtrees, pa.list_(pa.struct({"key": pa.int64(), "first": pa.int32(), "after": pa.int32()})))],
                                         ["id", "url", "host", "page", "blocks", "subtrees"])


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [without_template(blocks, [(s["key"], s["first"], s["after"]) for s in subtrees] if template else [], set(template or ()))
                 for blocks, subtrees, template in zip(*(batch[c].to_pylist() for c in ("blocks", "subtrees", "template")))]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                         ["id", "url", "text", "n_chars"])


def host_of(url: str) -> Column:
    return F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def page_templates(parsed: DataFrame) -> DataFrame:
    """For each ``row`` the keys of its subtrees that recur on its host's pages, as ``template``.

    Pages with the same content count once, so copies of a page don't turn it into template.
    """
    keys = parsed.select("row", "host", "page", F.explode("subtrees.key").alias("key"))
    counts = keys.select("host", "key", "page").distinct().groupBy("host", "key").agg(F.count("*").alias("pages"))
    recurring = counts.where(F.col("pages") >= LEAST_PAGES).select("host", "key")
    return keys.select("row", "host", "key").join(recurring, ["host", "key"], "left_semi").groupBy("row").agg(F.collect_set("key").alias("template"))


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of every page.

    Character references are decoded, white space within a block becomes one space, and
    blocks follow each other in page order, one a line. Menus, headers, footers, sidebars,
    notices, adverts, forms, scripts, styles and reader comments are left out.

    Returns a row for each input row: the id and url columns, ``text`` (empty if there is
    none) and ``n_chars``. A null page is empty. Pages without a host share one template.
    Null and repeated ids are kept as they are.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"), F.col(html_column).cast("string").alias("html"))
    rows = rows.withColumn("host", F.coalesce(host_of("url"), F.lit("")))
    kind = rows.schema["id"].dataType.simpleString()
    parsed = rows.mapInArrow(_outlines, f"id {kind}, url string, host string, page long, blocks array<string>, "
                                        "subtrees array<struct<key: long, first: int, after: int>>")
    parsed = stored(parsed.withColumn("row", F.monotonically_increasing_id()), "pages")  # each page is parsed once
    templates = stored(page_templates(parsed), "templates")  # with its size known, Spark needn't move the texts to join a small one
    return (parsed.join(templates, "row", "left").select("id", "url", "blocks", "subtrees", "template")
            .mapInArrow(_extracted, f"id {kind}, url string, text string, n_chars long").toDF(id_column, url_column, "text", "n_chars"))
