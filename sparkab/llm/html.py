"""Main text of web pages, by the containers on which a host's pages agree.

Each page votes for the path of the container that holds most of its prose.
Paths are tags with their classes, without numbers, so pages made from one
template vote alike.  If a title, a lead or other text stands around that
container, the page votes for the one that holds it too.  The text is then taken from the elements at the path that
won at the page's host, which also settles short pages whose own score says
little.  Navigation, adverts, comments and the like are left out everywhere.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^>])*+)>", re.S)
ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article body div main section td".split())
#: Elements whose content is text up to their own end tag.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
NOISE_TAGS = RAW | frozenset(
    "aside button canvas dialog footer form head header menu nav noscript object select svg template video audio".split())
#: A class or id made of these words marks what does not belong to an article.
NOISE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies discussion disqus footer form header login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo promotion recommended related replies reply respond share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split())
#: Names with these words tell what stands beside an element, as in "content-with-sidebar".
LAYOUT_WORDS = frozenset("has no with without".split())
#: A header named with one of these belongs to the article.
ARTICLE_WORDS = frozenset("article content entry page post story text".split())
NOISE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
#: Share of a container's prose that also counts for the container around it.
OUTER_SHARE = 0.7
#: Groups into which each host's pages are dealt, so that a very large host keeps many tasks busy.
SPLITS = 64


def is_noise(tag: str, attributes: dict[str, str], in_article: bool = False) -> bool:
    """Whether an element is no part of an article.  The article's own header is one."""
    if tag in NOISE_TAGS and not (tag == "header" and in_article):
        return True
    if tag in ("html", "body", "main", "article"):
        return False
    if "hidden" in attributes or attributes.get("role", "").lower() in NOISE_ROLES:
        return True
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = [word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
        if not words or LAYOUT_WORDS & set(words):
            continue
        if {words[0], words[-1]} & NOISE_WORDS and not (words[-1] == "header" and (in_article or ARTICLE_WORDS & set(words))):
            return True
    return False


@dataclass
class Element:
    tag: str
    container: int
    noise: bool
    link: bool
    article: bool


@dataclass
class Page:
    """Containers, as (tag and classes, place of the one around it), and text blocks, as (container, text, characters in links)."""

    containers: list[tuple[str, int]] = field(default_factory=lambda: [("", -1)])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)

    def best_path(self) -> str:
        """The path of the container with most prose, the outer one of equals, widened by the text around it."""
        scores = [0.0] * len(self.containers)
        for container, text, linked in self.blocks:
            scores[container] += max(0, len(text) - linked)
        for i in range(len(scores) - 1, 0, -1):  # from the inside out
            scores[self.containers[i][1]] += OUTER_SHARE * scores[i]
        place, names = self._widened(max(range(len(scores)), key=scores.__getitem__)), []
        while place > 0:
            name, place = self.containers[place]
            names.append(f"/{name}")
        return "".join(reversed(names))

    def _widened(self, best: int) -> int:
        """The outermost container around ``best`` that adds more text than links, at least an article or main part.

        The body of a page has to hold such text itself, not only in other
        containers, which may be about anything.
        """
        own = [0] * len(self.containers)
        for container, text, linked in self.blocks:
            own[container] += len(text) - 2 * linked
        inside = own.copy()
        for i in range(len(own) - 1, 0, -1):
            inside[self.containers[i][1]] += inside[i]
        outer = self.containers[best][1]
        while outer >= 0:
            name, around = self.containers[outer]
            tag = name.partition(".")[0]
            added = own[outer] if tag in ("", "body") else inside[outer] - inside[best]
            if added > 0 or tag in ("article", "main"):
                best = outer
            outer = around
        return best

    def text_at(self, path: str | None) -> str:
        """The blocks inside all elements at ``path``, one to a line."""
        if path is None:
            return ""
        inside, matched = [not path], [0]  # matched: how much of the path leads to the container, or -1
        for name, outer in self.containers[1:]:
            start = matched[outer]
            fits = start >= 0 and path.startswith(f"/{name}", start)
            matched.append(start + len(name) + 1 if fits else -1)
            inside.append(inside[outer] or matched[-1] == len(path))
        return "\n".join(text for container, text, _ in self.blocks if inside[container])


def parse(html: str | None) -> Page:
    """Read a page without mending it: open elements end with the next one that cannot lie in them."""
    page, html = Page(), html or ""
    stack, opened = [Element("", 0, False, False, False)], Counter()
    chunks: list[str] = []
    linked = position = 0

    def end_block() -> None:
        nonlocal linked
        if chunks:
            if text := " ".join("".join(chunks).split()):
                page.blocks.append((stack[-1].container, text, linked))
            chunks.clear()
        linked = 0

    def close(depth: int) -> None:
        opened.subtract(element.tag for element in stack[depth:])
        del stack[depth:]

    def read(text: str) -> None:
        nonlocal linked
        if text and not stack[-1].noise:
            text = unescape(text) if "&" in text else text
            chunks.append(text)
            linked += len(text) * stack[-1].link

    while match := TOKEN.search(html, position):
        read(html[position:match.start()])
        position = match.end()
        closing, tag = match[1], (match[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            if tag == "br":
                read(" ")
                continue
            end_block()
        if closing:
            for depth in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[depth].tag == tag:
                    close(depth)
                    break
                if tag in INLINE and stack[depth].tag not in INLINE:
                    break
            continue
        if tag in VOID:
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, position)
            position = end.end() if end else len(html)
            continue
        if tag not in INLINE:  # a new block ends an open paragraph, a new item or cell the one before it
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = stack[depth].tag
                if open_tag == "p" or open_tag == tag and tag in ("li", "td", "th", "tr", "dt", "dd", "option"):
                    close(depth)
                    break
                if open_tag not in INLINE:
                    break
        outer = stack[-1]
        attributes = {}
        if match[3]:
            attributes = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(match[3])}
        container = outer.container
        if tag in CONTAINERS and not outer.noise:
            classes = sorted(re.sub(r"\d+", "", c) for c in attributes.get("class", "").split())
            page.containers.append((".".join((tag, *classes)), container))
            container = len(page.containers) - 1
        article = outer.article or tag == "article"
        stack.append(Element(tag, container, outer.noise or is_noise(tag, attributes, outer.article), outer.link or tag == "a", article))
        opened[tag] += 1
    read(html[position:])
    end_block()
    return page


@F.pandas_udf(StringType())
def main_path(pages: pd.Series) -> pd.Series:
    return pd.Series([parse(html).best_path() for html in pages], dtype=object)


@F.pandas_udf(StringType())
def text_at(pages: pd.Series, paths: pd.Series) -> pd.Series:
    """The text at a path or, on a page without it, in the page's own best container."""
    texts = []
    for html, path in zip(pages, paths):
        page = parse(html)
        texts.append(page.text_at(path) or page.text_at(page.best_path()))
    return pd.Series(texts, dtype=object)


def extract(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and the ``path`` it was taken from.

    Pages without a host, or with a null ``url``, vote together.  A null or
    empty page has an empty text.  Blocks are joined by line breaks, and white
    space inside one is a single space.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    votes = (pages.where("html IS NOT NULL").select("host", main_path("html").alias("path"))
             .groupBy("host", "path").agg(F.count("*").alias("votes")))
    best = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    winners = (votes.withColumn("place", F.row_number().over(best)).where("place = 1")
               .select("host", "path", F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1))).alias("split")))
    split = F.pmod(F.xxhash64("page_id", "url"), F.lit(SPLITS)).cast("int")
    return pages.withColumn("split", split).join(winners, ["host", "split"], "left").select("page_id", "url", text_at("html", "path").alias("text"), "path")
