"""Extracts the main text of web pages, using what pages of one host have in common.

Each page is cut into blocks of text, and each block knows the path of the
containers around it, written with tags and classes without digits
(``/body/div.post``). The page's candidate is the container of its whole article:
the outermost article or main element around most of the running text, widened
to the headline if that stands outside. Without such an element it is the
deepest container around most of the running text and all paragraphs, headings
and list items. All pages of a host vote on the path; every page is
then read again and gives the text inside the containers on its host's winning
path. A page without such a container, or without a host, uses its own candidate.

Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts
and styles are left out wherever they stand. Where only a class, id or role says
so, a container around most of the page's main text stays, since such a name then
describes the layout (``sidebar-left``). Within an article a header holds its
headline and lead and stays, and the id of a section names its topic
(``related-work``), so only ids for comments count there. Character references are decoded,
white space within a block becomes one space, and blocks are joined by one line
feed in page order.

A null or empty page has an empty text. Repeated rows vote and are extracted
each for itself. An empty table gives an empty result. Other columns are kept.
"""

from __future__ import annotations

import html
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstack.llm.store import keep, read_table

#: A container with this share of a page's running text holds a part of the article.
MOST = 0.7
#: Keys over which the pages of one host are spread.
SHARES = 32

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^>]*/>"
    r"|<(script|style|noscript|template|iframe|svg|select|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-zA-Z][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"(class|id|role|hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.IGNORECASE)

CONTAINERS = set(
    "html body main article section div td table tbody tr ul ol dl blockquote figure details fieldset "
    "nav header footer aside form menu dialog button".split()
)
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd pre th caption figcaption hr address summary".split())
LEFT_OUT_TAGS = set("nav header footer aside form menu dialog button".split())
LEFT_OUT_NAMES = set(
    "nav navbar navigation menu header footer sidebar aside ad ads advert advertisement adverts banner promo sponsor "
    "sponsored cookie cookies consent notice notices alert comment comments disqus reply replies share sharing social "
    "related breadcrumb breadcrumbs newsletter subscribe signup login popup modal toolbar pagination contentinfo "
    "complementary search".split()
)
COMMENT_NAMES = set("comment comments disqus reply replies".split())
#: ``no-sidebar`` or ``with-comments`` tells what stands beside the content.
BESIDE = re.compile(r"(?<![^\s_-])(?:no|not|without|with|has|have)[_-]\S*")
WHOLE_PAGE = {"html", "body", "main", "article"}


class Block(NamedTuple):
    path: str
    text: str
    link_chars: int
    #: The paragraph, heading or list item around the text, or nothing.
    tag: str


class Container(NamedTuple):
    tag: str
    path: str
    left_out: bool
    #: Numbers of the containers around it, itself included, whose names say that they are left out.
    named: tuple[int, ...]
    #: 2 inside a main element, 1 inside an article, -1 inside comments.
    rank: int


def describe_container(tag: str, attributes: str, in_article: bool) -> tuple[str, bool, set[str]]:
    """The container's step in a path, whether its content is always left out, and its names that speak for that."""
    classes, names, hidden = [], set(), False
    for name, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        value = next(filter(None, values), "")
        hidden |= name.lower() == "hidden"
        if name.lower() == "class":
            classes = sorted({re.sub(r"[\d/]+", "", part) for part in value.split()})
        own = set(re.split(r"[\s_-]+", BESIDE.sub("", value.lower())))
        if in_article:
            own &= COMMENT_NAMES if name.lower() == "id" else LEFT_OUT_NAMES - {"header"}
        names |= own
    left_out = hidden or tag in LEFT_OUT_TAGS and not (in_article and tag == "header")
    return ".".join([tag, *classes]), left_out, set() if tag in WHOLE_PAGE else names & LEFT_OUT_NAMES


def drop_named(found: list[tuple[Block, Container]]) -> list[Block]:
    """The blocks outside containers that are left out for their names.

    A container stays if it holds most of the text in main elements, or else in
    articles, or else on the page. Comments don't count, however long they are.
    """
    if not any(container.named for _, container in found):
        return [block for block, _ in found]
    rank = max(container.rank for _, container in found)
    held: dict[int, int] = defaultdict(int)
    total = 0
    for block, container in found:
        if container.rank == rank >= 0:
            chars = max(len(block.text) - block.link_chars, 0)
            total += chars
            for number in container.named:
                held[number] += chars
    return [block for block, container in found if all(held[number] >= max(MOST * total, 1) for number in container.named)]


def read_blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, without what is always left out."""
    found: list[tuple[Block, Container]] = []
    stack = [Container("", "", False, (), 0)]
    text: list[str] = []
    in_link, link_chars, at, inner, opened = False, 0, 0, "", 0

    def close_block() -> None:
        nonlocal text, link_chars
        if text:
            if not stack[-1].left_out and (words := html.unescape("".join(text)).split()):
                found.append((Block(stack[-1].path, " ".join(words), link_chars, inner), stack[-1]))
            text = []
        link_chars = 0

    for mark in MARKUP.finditer(page):
        if mark.start() > at:
            text.append(page[at : mark.start()])
            if in_link:
                link_chars += mark.start() - at
        at = mark.end()
        tag = mark[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not mark[2]
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCKS:
            close_block()
            inner = "" if mark[2] or tag in CONTAINERS else tag
            if tag not in CONTAINERS:
                continue
            if not mark[2]:
                around = stack[-1]
                step, left_out, names = describe_container(tag, mark[4], around.rank > 0)
                opened += 1
                rank = -1 if around.rank < 0 or names & COMMENT_NAMES else max(around.rank, {"main": 2, "article": 1}.get(tag, 0))
                named = (*around.named, opened) if names else around.named
                stack.append(Container(tag, f"{around.path}/{step}", left_out or around.left_out, named, rank))
            elif any(tag == container.tag for container in stack):
                while stack.pop().tag != tag:
                    pass
    text.append(page[at:])
    close_block()
    return drop_named(found)


def candidate(blocks: list[Block]) -> str:
    """The path of the container that holds the whole article."""
    inside: dict[str, int] = defaultdict(int)
    total = 0
    for block in blocks:
        chars = max(len(block.text) - block.link_chars, 0)
        total += chars
        end = len(block.path)
        while end > 0:
            inside[block.path[:end]] += chars
            end = block.path.rfind("/", 0, end)
    most = max((path for path, chars in inside.items() if chars >= MOST * total), key=lambda path: path.count("/"), default="")
    steps = most.split("/")
    marked = next((i for i, step in enumerate(steps) if step.split(".")[0] in ("article", "main")), None)
    if marked is None:
        parts = {b.path for b in blocks if len(b.text) > b.link_chars and (b.tag or most.startswith(b.path + "/"))}
    else:
        steps = steps[: marked + 1]
        article = "/".join(steps)
        parts = {b.path for b in blocks if b.tag == "h1"}
        if any(path == article or path.startswith(article + "/") for path in parts):
            return article
    return "/".join(os.path.commonprefix([steps, *[path.split("/") for path in parts]]))


def main_text(blocks: list[Block], path: str | None) -> str:
    """The text of all containers on ``path``, or of the page's own candidate if it has none."""

    def inside(wanted: str) -> list[str]:
        return [b.text for b in blocks if b.path == wanted or b.path.startswith(wanted + "/")]

    found = inside(path) if path else []
    return "\n".join(found or inside(candidate(blocks)))


def page_host(url: Column) -> Column:
    """The host of an address in lower case, or null."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", 1)), F.lit(""))


def vote_paths(pages: DataFrame) -> DataFrame:
    """``host`` and its winning ``path``; ``pages`` has ``host`` and ``html``."""

    def vote(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"host": frame["host"], "path": [candidate(read_blocks(page)) for page in frame["html"]]})

    votes = pages.where("host is not null and html is not null").select("host", "html").mapInPandas(vote, "host string, path string")
    counts = votes.where("path != ''").groupBy("host", "path").agg(F.count("*").alias("votes"))
    height = -F.size(F.split("path", "/"))
    return counts.groupBy("host").agg(F.max_by("path", F.struct("votes", height.alias("height"), "path")).alias("path"))


def extract_text(pages: DataFrame) -> DataFrame:
    """The pages with their main ``text`` instead of their html, and ``n_chars``, its code points."""
    kept = [name for name in pages.columns if name not in ("html", "text", "n_chars")]
    hosted = pages.select(*kept, F.coalesce("html", F.lit("")).alias("html"), page_host(F.col("url")).alias("_host"))
    # Stored, so that Spark knows its size and sends it to the pages while it is small.
    paths = keep(vote_paths(hosted.select(F.col("_host").alias("host"), "html")).toDF("_host", "_path"), "paths")
    # Else pages and paths meet by host; a host with very many pages is spread over several keys.
    paths = paths.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    hosted = hosted.withColumn("_share", F.pmod(F.xxhash64("html"), F.lit(SHARES)).cast("int"))
    joined = hosted.join(paths, ["_host", "_share"], "left")

    @F.pandas_udf("string")
    def read(page: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([main_text(read_blocks(text), own) for text, own in zip(page, path)], dtype=object)

    found = joined.select(*kept, read("html", "_path").alias("text"))
    return found.select("*", F.length("text").cast("long").alias("n_chars"))


def run_extract_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages of the folder."""
    return extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
