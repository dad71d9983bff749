"""The main text of web pages, without the templates that their sites put around it.

Elements that by name, class or id are never article text go first. Of what they leave, each element's
subtree is hashed, if it is a mere container, and Spark counts per host beside how many different texts it
recurs; subtrees found beside several of a host's texts belong to the site's template and are deleted. Counting texts instead of
pages keeps an article that the site serves under many addresses.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushlens.llm.storage import stored

#: A subtree is template from so many different texts of a host on.
MIN_TEXTS = 5

#: A tag's attributes as browsers read them: a quote counts only where a value begins. Nothing is read twice.
ATTRIBUTES = r"""((?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+)?+)?+)*+)(?:>|\Z)"""
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|select)(?=[\s/>])" + ATTRIBUTES + r".*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)" + ATTRIBUTES + r"|<[!?/][^>]*+(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements that can be template because they recur; paragraphs, headings, lists and tables recur in articles too.
CONTAINERS = frozenset("div section header center address details".split())
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
NOT_TEXT = frozenset("head svg nav footer aside form button dialog object menu".split())
#: Elements that hold the text itself, whatever their classes say about the layout.
HOLDS_TEXT = frozenset("html body main article".split())
#: Whole classes, ids or roles that mark menus, notices, adverts, forms, comments and the like.
NOT_TEXT_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus "
    "footer form menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored "
    "subscribe toolbar comment-list cookie-banner cookie-consent cookie-notice main-nav newsletter-signup related-posts share-buttons "
    "site-footer site-nav social-links".split())


def is_template_name(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether the element is never article text, going by its tag, class, id and role."""
    if tag in NOT_TEXT or tag == "header" and not in_article:
        return True
    if tag in HOLDS_TEXT:
        return False
    names = " ".join("".join(found) for found in NAMES.findall(attributes)) if attributes else ""
    return bool(names) and not NOT_TEXT_NAMES.isdisjoint(names.lower().replace("_", "-").split())


class Page:
    """The texts of a page's blocks, and the elements around them."""

    def __init__(self, html: str) -> None:
        self.html = html
        self.texts: list[tuple[int, str]] = []  # place in the page, text
        self.elements: list[tuple[int, int]] = []
        stack: list[tuple[str, int, bool]] = []  # tag, start, whether it is deleted
        deleted = articles = at = 0

        def close(depth: int, end: int) -> None:
            nonlocal deleted, articles
            while len(stack) > depth:
                tag, start, gone = stack.pop()
                deleted -= gone
                articles -= tag in ("article", "main")
                if not deleted and not gone and tag in CONTAINERS:
                    self.elements.append((start, end))

        for token in TOKEN.finditer(html):
            if not deleted and token.start() > at:
                self.texts.append((at, html[at : token.start()]))
            at = token.end()
            tag = (token[4] or "").lower()
            if tag not in INLINE:
                self.texts.append((at, " "))
            if token[3]:
                depth = next((d for d in range(len(stack) - 1, -1, -1) if stack[d][0] == tag), None)
                if depth is not None:
                    close(depth, at)
            elif tag and tag not in VOID and not (tag == "svg" and token[5].endswith("/")):
                depth = next((d for d in range(len(stack) - 1, -1, -1) if stack[d][0] not in INLINE), None)
                if depth is not None and stack[depth][0] in CLOSED_BY_NEXT.get(tag, ()):
                    close(depth, token.start())
                gone = is_template_name(tag, token[5], articles > 0)
                stack.append((tag, token.start(), gone))
                deleted += gone
                articles += tag in ("article", "main")
        if not deleted and at < len(html):
            self.texts.append((at, html[at:]))
        close(0, len(html))

    def subtrees(self) -> dict[int, tuple[int, int]]:
        """A hash of each element's markup, with its place."""
        return {xxhash.xxh3_64_intdigest(self.html[a:b]) - (1 << 63): (a, b) for a, b in self.elements}

    def text(self, templates: set[int] | None = None) -> str:
        """The page's text without the given subtrees."""
        gone = [] if not templates else [
            (a, b) for a, b in self.elements if xxhash.xxh3_64_intdigest(self.html[a:b]) - (1 << 63) in templates]
        parts = "".join(text for at, text in self.texts if not any(a <= at < b for a, b in gone))
        return " ".join(unescape(parts).split())


def with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", F.coalesce(host, F.lit("")).alias("host"))
    return pages.withColumn("page", F.xxhash64("host", "html"))


def site_templates(pages: DataFrame) -> DataFrame:
    """The template subtrees in each page that has any: page, templates."""

    def hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Page(html or "") for html in batch.column("html").to_pylist()]
            texts = [xxhash.xxh3_64_intdigest(page.text()) - (1 << 63) for page in found]
            yield pa.record_batch([batch.column("host"), batch.column("page"), pa.array(texts, pa.int64()), pa.array([list(p.subtrees()) for p in found], pa.list_(pa.int64()))],
                                  names=["host", "page", "text", "subtrees"])

    hashed = with_host(pages).select("host", "page", "html").mapInArrow(hash_subtrees, "host string, page bigint, text bigint, subtrees array<bigint>")
    rows = stored(hashed, "subtrees").select("host", "page", "text", F.explode("subtrees").alias("subtree"))
    common = rows.select("host", "subtree", "text").distinct().groupBy("host", "subtree").count().where(F.col("count") >= MIN_TEXTS)
    found = rows.join(common, ["host", "subtree"], "left_semi")
    return found.groupBy("page").agg(F.collect_set("subtree").alias("templates"))


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    A null or empty page has an empty text; a page without a host shares its templates with others of
    that kind; markup that is never closed ends with its parent; repeated rows return as they came.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("html").to_pylist(), batch.column("templates").to_pylist(), strict=True)
            texts = [Page(html).text(set(templates or ())) if html else "" for html, templates in pairs]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                                  names=["page_id", "url", "text", "n_chars"])

    schema = f"page_id {dict(pages.dtypes)['page_id']}, url string, text string, n_chars bigint"
    found = with_host(pages).join(site_templates(pages), "page", "left")
    return found.select("page_id", "url", "html", "templates").mapInArrow(extract, schema)
