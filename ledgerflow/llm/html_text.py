"""Main text of web pages by a maximum-scoring subsequence of words and tags.

A page is read as a sequence of text runs and tags.  Every word scores one,
every tag costs something, and one linear scan finds the contiguous stretch
with the highest total.  What a tag costs is learned from labelled pages:
pages that mark their own article with ``<article>`` or ``<main>`` show which
tags stand outside of articles, and which elements, classes, ids and roles hold
text that belongs to none.  Such an element costs more than the words in it, so
the stretch ends before it, and one inside the stretch is left out.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABELLED_PAGES = 2000
ARTICLE_TAGS = {"article", "main"}
# Elements whose content is never readable text.
UNREAD = "script|style|title|noscript|template|textarea|select|svg|iframe|object|canvas|audio|video|math"
# What holds no article text where labelled pages don't show otherwise: elements, ARIA roles, and whole class names and ids.
FURNITURE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "button"}
FURNITURE_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar", "navigation", "search"}
FURNITURE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "notices", "popup", "promo", "promotion", "related", "replies", "share", "sharing", "sidebar", "signup", "social", "sponsor",
    "sponsored", "subscribe", "widget",
}
# Elements without content, which have no closing tag.
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements inside a line of text; all others begin and end a block.
INLINE_TAGS = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}

TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?:{UNREAD})(?=[\s/>]|\Z)(?:[^>]*/>|.*?(?:</(?P<unread>{UNREAD})\s*>|\Z))
    | <(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*+>|[^>]*>?)
    | <[!?/][^>]*>?
    | (?P<text>[^<]+|<)""",
    re.S | re.I | re.X,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


Token = tuple[str, str, list[str]]


def read_tokens(page: str) -> Iterator[Token]:
    """Tokens (tag, text, names) in page order; a text run has the tag "", a closing tag starts with a slash.

    The names of an opening tag are its own and those of its classes, id and role.
    """
    for token in TOKEN.finditer(page):
        if text := token["text"]:
            yield "", text, []
        elif token["tag"]:
            tag, names = token["tag"].lower(), []
            if not token["close"] and tag not in INLINE_TAGS:
                for name, value in ATTRIBUTE.findall(token["attributes"]) if "=" in token["attributes"] else ():
                    prefix = "role=" if name.lower() == "role" else "."
                    names += [prefix + word for word in value.lower().strip("\"'").split()]
                names.append(tag)
            yield "/" * bool(token["close"]) + tag, "", names


def element_ends(tokens: list[Token]) -> dict[int, int]:
    """Where each block element ends, by the place of its opening tag, in page order.

    An element left open ends with the one around it, a paragraph with the next block.
    """
    ends, open_tags, opened = {}, [], Counter()

    def close(end: int) -> str:
        start = open_tags.pop()
        ends[start] = end
        opened[tokens[start][0]] -= 1
        return tokens[start][0]

    for i, (tag, _, names) in enumerate(tokens):
        if names:
            if open_tags and tokens[open_tags[-1]][0] == "p":
                close(i)
            if tag not in VOID_TAGS:
                open_tags.append(i)
                opened[tag] += 1
        elif tag.startswith("/") and opened[tag[1:]]:
            while close(i + 1) != tag[1:]:
                pass
    while open_tags:
        close(len(tokens))
    return dict(sorted(ends.items()))


def article_depths(tokens: list[Token]) -> list[int]:
    """Number of article elements around each token; their own tags count as outside."""
    depths, depth = [], 0
    for tag, _, _ in tokens:
        depth = max(0, depth - (tag[:1] == "/" and tag[1:] in ARTICLE_TAGS))
        depths.append(depth)
        depth += tag in ARTICLE_TAGS
    return depths


def count_names(page: str) -> Counter:
    """Counts of (name, whether it is inside the page's own article), for all tags, and for elements in and beside it.

    Elements around the article say nothing about others of their name, and
    those inside an element beside it belong to that one.
    """
    tokens = list(read_tokens(page))
    depths, counts, beside_until = article_depths(tokens), Counter(), 0
    articles = [i for i, (tag, _, _) in enumerate(tokens) if tag in ARTICLE_TAGS]
    for i, (tag, _, _) in enumerate(tokens):
        if tag and tag.lstrip("/") not in ARTICLE_TAGS:
            counts["<" + tag.lstrip("/"), depths[i] > 0] += 1
    for start, end in element_ends(tokens).items():
        around = bisect_left(articles, start) < bisect_left(articles, end)
        if around or start < beside_until:
            continue
        if not depths[start]:
            beside_until = end
        names = tokens[start][2]
        for name in names[:-1] or names:  # a class tells more than the tag that bears it
            counts[name, depths[start] > 0] += 1
    return counts


def learn_tag_costs(pages: DataFrame, html_column: str = "html", sample: int = LABELLED_PAGES) -> dict[str, float]:
    """What each tag and each name costs, from at most ``sample`` pages that mark their article.

    Tags (``<li``) cost up to 1.5 words, names (``nav``, ``.advert``,
    ``role=search``) up to twice the words in their element: nothing if they
    only stand in articles, the most if they never do.  The pages taken are
    those with the smallest hashes, copies once; only hashes are shuffled to
    find them.
    """
    known = dict.fromkeys([*FURNITURE_TAGS, *("role=" + r for r in FURNITURE_ROLES), *("." + n for n in FURNITURE_NAMES)], 2.0)
    labelled = pages.select(F.col(html_column).alias("html")).filter(F.col("html").rlike("(?i)<(article|main)[ >]"))
    labelled = labelled.withColumn("page", F.xxhash64("html"))
    last = labelled.select("page").distinct().orderBy("page").limit(sample).agg(F.max("page")).first()[0]
    if last is None:
        return known

    @F.pandas_udf("array<struct<name:string,inside:boolean,n:long>>")
    def names(texts: pd.Series) -> pd.Series:
        return texts.map(lambda page: [{"name": t, "inside": i, "n": n} for (t, i), n in count_names(page).items()])

    chosen = labelled.filter(F.col("page") <= last).select("page", names("html").alias("names")).dropDuplicates(["page"])
    counted = chosen.select(F.explode("names").alias("at")).groupBy("at.name").agg(
        F.sum(F.when(F.col("at.inside"), F.col("at.n")).otherwise(0)).alias("inside"), F.sum("at.n").alias("n")
    )
    most = lambda name: 1.5 if name[0] == "<" else 2.0
    return known | {row.name: most(row.name) * (1 - row.inside / row.n) for row in counted.collect() if row.n > 1}


def main_text(page: str | None, costs: dict[str, float]) -> str:
    """The article's text: blocks joined by one space, with single spaces inside.

    On a page that marks articles, only text inside the marks takes part.
    """
    tokens = list(read_tokens(page or ""))
    words = [0, *accumulate(len(text.split()) for _, text, _ in tokens)]
    depths = article_depths(tokens)
    marked = any(words[i + 1] > words[i] for i, depth in enumerate(depths) if depth)
    # Elements that cost more than their words, by their first token; one with most of the page's words holds the article.
    aside, beyond = {}, 0
    for start, end in element_ends(tokens).items():
        inside = words[end] - words[start]
        if start >= beyond and max(costs.get(name, 0.0) for name in tokens[start][2]) > 1 and 2 * inside <= words[-1]:
            aside[start] = beyond = end
    best, total, start, i = (0.0, 0, 0), 0.0, 0, 0
    while i < len(tokens):
        tag, end = tokens[i][0].lstrip("/"), aside.get(i, i + 1)
        if i in aside:
            total -= (max(costs.get(name, 0.0) for name in tokens[i][2]) - 1) * (words[end] - words[i])
        elif tag in ARTICLE_TAGS and not depths[i]:
            total = 0.0  # no stretch crosses the edge of an article
        elif tag:
            total -= 0.01 if depths[i] else 0.01 + costs.get("<" + tag, 0.1)
        elif depths[i] or not marked:
            total += words[end] - words[i]
        i = end
        if total <= 0:
            total, start = 0.0, i
        elif total > best[0]:
            best = (total, start, i)
    pieces, i = [], best[1]
    while i < best[2]:
        tag, text, _ = tokens[i]
        pieces.append(text or ("" if tag.lstrip("/") in INLINE_TAGS else " "))
        i = aside.get(i, i + 1)
    return " ".join(html.unescape("".join(pieces)).split())


def extracted_text(html_column: Column, costs: dict[str, float]) -> Column:
    """Main text of each page; empty for a NULL or empty page and for one without words."""

    @F.pandas_udf("string")
    def extract(texts: pd.Series) -> pd.Series:
        return texts.map(lambda page: main_text(page, costs))

    return extract(html_column)
