"""The main text of web pages, by the distribution of text over lines.

Markup is stripped, block elements become lines, and menus, forms, adverts and
the like become empty lines. The text lengths of a few lines in a row are then
summed: the main text begins where the sums surge and ends where they dive.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.tables import read_table

#: Lines summed at each place.
WINDOW = 3
#: Outside an article element, the main text begins where a sum reaches this many characters, or a quarter of the largest sum.
SURGE = 80
#: Elements whose content is never text, and those that hold no main text.
RAW = "script|style|noscript|template|svg|iframe|object|canvas|textarea|title"
ASIDE = frozenset("nav header footer aside form menu button select dialog fieldset head".split())
BLOCKS = frozenset(
    "address article blockquote body br caption center dd details div dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that never have content.
EMPTY = frozenset("area br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements of running text. A class like ``related-work`` says what such a text is about, ``related`` alone that it is no part of it.
TEXTS = HEADINGS | frozenset("p li dt dd td th blockquote pre figcaption span em strong b i a".split())
#: Words of class, id and role attributes that mark parts without main text as well, unless the main text is in them.
MARKS = (
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|comments?|disqus|respond|replies|nav\w*|menu\w*|breadcrumbs?|sidebar|side-bar|widgets?"
    r"|header|masthead|footer|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscribe|signup|login|share|sharing|social|related|recommended|pagination|pager|search|complementary|contentinfo)"
)
MARKED = re.compile(rf"""(?<![^\s"'_=-]){MARKS}(?![^\s"'_-])""", re.I)
MARKED_WHOLE = re.compile(rf"""(?<![^\s"'=]){MARKS}(?![^\s"'])""", re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"[^"]*+"|'[^']*+'|[^\s"'>]++)""", re.I)
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*+>.*?(?:</\1\s*+>|\Z)|<[!?][^>]*+>|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-z][^>]*+>""", re.I | re.S
)


def page_lines(html: str) -> list[tuple[str, bool, int]]:
    """Text, whether it stands in an article element, and characters of links, for each line in page order.

    A part that holds no main text becomes one empty line.
    """
    tags = list(MARKUP.finditer(html))
    ends, texts = part_ends(tags), text_sizes(html, tags)
    stories = first_stories(tags, ends)
    lines: list[tuple[str, bool, int]] = []
    held: list[str] = []
    linked = articles = at = k = 0
    in_link, block, headed = False, "", -1  # headed: the tag that closes the header of an article

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(held)).split())
        if text and (k > headed or block in HEADINGS):  # of such a header, the headline is main text
            only_link = linked >= len(text)
            lines.append((text, articles > 0, linked if block != "p" or only_link else 0))
        held.clear()
        linked = 0

    while k <= len(tags):
        piece = html[at : tags[k].start() if k < len(tags) else len(html)]
        held.append(piece)
        linked += len(piece) if in_link else 0
        if k == len(tags):
            break
        tag = tags[k]
        at, name, closes = tag.end(), (tag[3] or "").lower(), bool(tag[2])
        marked = not closes and tag[4] and name not in ("html", "body") and name not in EMPTY and names_other_part(name, tag[4])
        if marked:  # the words also stand on what surrounds the main text, such as a layout with a sidebar
            marked = not any(k <= x < ends[k] for x in stories) and 2 * (texts[ends[k]] - texts[k]) <= texts[-1]
        if name == "header" and not closes and articles and not marked:
            flush()
            headed = max(headed, ends[k])
        elif not closes and name in ASIDE or marked:
            flush()
            lines.append(("", articles > 0, 0))
            k = ends[k]
            at = tags[k].end() if k < len(tags) and tags[k][2] else tags[k].start() if k < len(tags) else len(html)
            k += k < len(tags) and bool(tags[k][2])
            continue
        if name == "a":
            in_link = not closes
        elif name in BLOCKS or name == "header":
            flush()
            block = block if name == "br" else "" if closes else name
        if name in ("article", "main"):
            articles = max(0, articles + (-1 if closes else 1))
        k += 1
    flush()
    return lines


def names_other_part(name: str, attributes: str) -> bool:
    """Whether an element's class, id or role marks it as a part without main text."""
    words = MARKED_WHOLE if name in TEXTS else MARKED
    found = [x.lower() for named in NAMED.findall(attributes) for x in words.findall(named)]
    return any(x != "header" or name not in HEADINGS for x in found)


def part_ends(tags: list[re.Match]) -> list[int]:
    """For each opening tag, the number of the tag that closes its element. One that is never closed ends where an article begins, or at once."""
    ends, opened = [0] * len(tags), defaultdict(list)
    for k, tag in enumerate(tags):
        name = (tag[3] or "").lower()
        if not tag[2]:
            opened[name].append(k)
        elif opened[name]:
            ends[opened[name].pop()] = k
    article = 0
    for k in range(len(tags) - 1, -1, -1):
        ends[k] = ends[k] or article or k + 1
        if not tags[k][2] and (tags[k][3] or "").lower() in ("article", "main"):
            article = k
    return ends


def first_stories(tags: list[re.Match], ends: list[int]) -> list[int]:
    """Numbers of the tags that open the page's first main element and the first article in it, or in the page if it has no main element."""
    found, k = [], 0
    while k < len(tags):
        name = (tags[k][3] or "").lower() if not tags[k][2] else ""
        if name in ("article", "main"):
            found.append((name, k))
        k = ends[k] if name in ASIDE else k + 1
    mains = [k for name, k in found if name == "main"][:1]
    return mains + [k for name, k in found if name == "article" and all(x < k < ends[x] for x in mains)][:1]


def text_sizes(html: str, tags: list[re.Match]) -> list[int]:
    """Characters of text before each tag, and in the whole page."""
    sizes, at = [0], 0
    for tag in tags:
        sizes.append(sizes[-1] + len(html[at : tag.start()].strip()))
        at = tag.end()
    return [*sizes[1:], sizes[-1] + len(html[at:].strip())]


def main_text(html: str | None) -> str:
    """The main text of a page, its lines joined by spaces; empty where there is none."""
    lines = page_lines(html) if html else []
    if not lines:
        return ""
    inside = any(article and text for text, article, _ in lines)
    sizes = np.array([len(text) if (article if inside else 2 * links <= len(text)) else 0 for text, article, links in lines])
    sums = np.convolve(sizes, np.ones(WINDOW, int))[WINDOW - 1 :]  # of a line and those after it
    if not sums.any():
        return ""
    surges = np.flatnonzero(sums >= (1 if inside else min(SURGE, sums.max() / 4)))
    begin, end = surges[0], surges[-1] + WINDOW
    while not inside and begin and sizes[begin - 1]:  # a heading before the surge
        begin -= 1
    unbroken = not inside and sizes[surges[-1] : end].all()
    while unbroken and end < len(sizes) and sizes[end]:  # short lines that close the text
        end += 1
    return " ".join(text for (text, _, _), size in zip(lines[begin:end], sizes[begin:end].tolist(), strict=True) if size)


def extract(html: Column | str) -> Column:
    """The main text of each whole page; empty for a null page."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py()) for x in pages], pa.string())

    return texts.asNondeterministic()(html)


def extracted_pages(pages: DataFrame) -> DataFrame:
    """Per page its id, url, main ``text`` and the text's length. Repeated rows give repeated rows."""
    return pages.select("page_id", "url", extract("html").alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def run_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extracted_pages(read_table(spark, root, "pages"))
