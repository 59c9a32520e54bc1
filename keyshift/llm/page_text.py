"""Extract the main text of web pages.

Menus, footers, forms, scripts, adverts, notices and reader comments go by
their element or class name.  What the site repeats goes as well, inside an
article too: every element's subtree is hashed bottom-up, the hashes are
counted per host, and blocks that recur on many pages of a host are its
template.  Where a page marks its article (``article`` or ``main``), the rest
of that element is the text, elsewhere the rest of the page.
"""

from __future__ import annotations

import html
import re

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyshift.llm.common import join_small, text_or_empty, with_library
from keyshift.llm.url_rules import host_of
from keyshift.sources.store import read_table

# A subtree is part of a site's template from so many pages and such a share of them on.
MIN_PAGES = 5
MIN_SHARE = 0.1

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(>|\Z)", re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_WORD = re.compile("[a-z]+")
# Elements whose content is no markup, up to their end tag.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
              "sub sup time tt u var wbr".split())
_ARTICLE = {"article", "main"}
_NO_TEXT = set("nav footer aside form script style noscript template iframe svg button select dialog menu textarea "
               "title object canvas audio video".split())
# Words in a class, id or role that mark an element as no part of the text.
_NO_TEXT_NAMES = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                     "consent cookie cookies disclaimer footer menu modal nav navbar navigation newsletter notice "
                     "popup promo promotion related share sharing sidebar social sponsor sponsored subscribe "
                     "toolbar widget".split())


class _Element:
    __slots__ = ("tag", "start", "children", "dropped", "article")

    def __init__(self, tag: str, start: int, dropped: bool, article: bool):
        self.tag, self.start, self.dropped, self.article = tag, start, dropped, article
        self.children: list[int] = []


def parse_page(source: str, template: frozenset[int] = frozenset()) -> tuple[str, set[int]]:
    """The main text of a page without the subtrees in ``template``, and the hashes of all
    blocks with text."""
    articles: list[str] = []
    others: list[str] = []
    seen: set[int] = set()
    stack = [_Element("", 0, False, False)]
    opened: dict[str, int] = {}
    has_article = False

    def close() -> None:
        element = stack.pop()
        opened[element.tag] -= 1
        if element.dropped or not element.children:
            return
        digest = xxhash.xxh64_intdigest(repr((element.tag, element.children))) >> 1
        # The parent's hash covers all its children, whether they stay or not.
        stack[-1].children.append(digest)
        if element.tag in _INLINE:
            return
        seen.add(digest)
        if digest in template:
            del (articles if element.article else others)[element.start:]

    def add(text: str) -> None:
        top = stack[-1]
        if top.dropped or not text:
            return
        (articles if top.article else others).append(text)
        if words := text.strip():
            top.children.append(xxhash.xxh64_intdigest(words) >> 1)

    at, size = 0, len(source)
    while at < size:
        found = _TOKEN.search(source, at)
        if found is None:
            add(html.unescape(source[at:]))
            break
        add(html.unescape(source[at:found.start()]))
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag or not found[4]:  # a comment, a declaration, or a tag that the page's end cut off
            continue
        if tag not in _INLINE:
            add(" ")
        if found[1]:
            if opened.get(tag):
                while stack[-1].tag != tag:
                    close()
                close()
            continue
        if tag in _VOID or found[3].endswith("/") and tag not in _RAW:
            continue
        if tag in _RAW:
            end = re.compile(f"</{tag}[^>]*>", re.IGNORECASE).search(source, at)
            at = end.end() if end else size
            continue
        top = stack[-1]
        article = top.article or tag in _ARTICLE
        named = found[3] and any(_NO_TEXT_NAMES & set(_WORD.findall(n.lower())) for n in _NAMES.findall(found[3]))
        # A header inside an article holds its title.
        dropped = top.dropped or tag in _NO_TEXT or tag == "header" and not article \
            or bool(named) and tag not in ("html", "body", *_ARTICLE)
        has_article |= article and not dropped
        stack.append(_Element(tag, len(articles if article else others), dropped, article))
        opened[tag] = opened.get(tag, 0) + 1
    while len(stack) > 1:
        close()
    return " ".join("".join(articles if has_article else others).split()), seen


@F.pandas_udf(T.ArrayType(T.LongType()))
def _subtrees(pages: pd.Series) -> pd.Series:
    return pd.Series([list(parse_page(p)[1]) for p in pages], dtype=object)


@F.pandas_udf(T.StringType())
def _main_text(pages: pd.Series, templates: pd.Series) -> pd.Series:
    return pd.Series([parse_page(p, frozenset(() if t is None else t.tolist()))[0] for p, t in zip(pages, templates)],
                     dtype=object)


def site_templates(pages: DataFrame) -> DataFrame:
    """Per host, the hashes of the subtrees that recur on many of its pages.  A host has at
    most as many as 1 / MIN_SHARE pages have subtrees."""
    with_library(pages.sparkSession)
    counted = pages.select(host_of(F.col("url")).alias("_host"), text_or_empty(F.col("html")).alias("html")).select(
        "_host", F.xxhash64("html").alias("page"), F.explode_outer(F.concat(F.array(F.lit(-1)), _subtrees("html"))).alias("subtree"))
    # Copies of a page count once, or their text would be taken for a template.
    counts = counted.groupBy("_host", "subtree").agg(F.count_distinct("page").alias("n"))
    # The subtree -1 stands for the page itself.
    totals = counts.filter("subtree = -1").select("_host", F.col("n").alias("pages"))
    common = join_small(counts.filter(f"subtree >= 0 and n >= {MIN_PAGES}"), totals, ["_host"], "inner")
    return common.filter(F.col("n") >= MIN_SHARE * F.col("pages")).groupBy("_host").agg(
        F.collect_list("subtree").alias("_template"))


def main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url and text, the article's blocks in page order with
    single spaces between words.

    Needs page_id, url and html; other columns are ignored.  A null or empty page, or one
    without text, gives the empty string.  Markup that the page's end cuts off is dropped.
    """
    rows = pages.select("page_id", "url", text_or_empty(F.col("html")).alias("html"), host_of(F.col("url")).alias("_host"))
    return join_small(rows, site_templates(pages), ["_host"]).select(
        "page_id", "url", _main_text("html", "_template").alias("text"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text and its length."""
    return main_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
