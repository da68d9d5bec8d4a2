"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped to one line per block element; menus, scripts and other parts
that are never article text leave blank lines instead. The text length summed over
a few neighbouring lines then surges where the article begins and dives where it
ends; everything between the two points is kept, short lines too. An advert in
mid-article makes the sum dive early, so the other lines of an element in which the
text surges are kept as well.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from callwatch.llm import textblocks as tb
from callwatch.llm.tables import read

#: Lines whose lengths are summed, and the sum from which a line block can begin an article.
WINDOW_LINES = 3
SURGE_CHARS = 80

#: A comment or declaration, an element without readable text, or a single tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(script|style|noscript|template|svg|math|iframe|object|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-z][a-z0-9-]*)([^>]*)>",
    re.IGNORECASE | re.DOTALL,
)

#: Elements inside a line of text; every other tag ends the line.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold the parts of a page; all that stands in an article belongs together.
ARTICLES = {"article", "main"}
CONTAINERS = {*ARTICLES, "div", "section", "td"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

#: Elements of what surrounds an article, and class, id or role names of such parts.
ASIDE = set("nav header footer aside form menu dialog button select".split())
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist consent cookie cookies disclaimer"
    " disqus footer menu modal nav navbar navigation newsletter notice pagination popup promo promotion related respond share sharing sidebar social"
    " sponsor sponsored subscribe toolbar widget".split()
)
#: In a compound name these follow the word that tells the part (ad-slot); before it, they say that a page has or lacks one (has-sidebar).
PART_WORDS = set("area bar block body box button buttons container content form group icon inner item items link links list section slot text thread unit wrap wrapper".split())
ABOUT_WORDS = {"has", "is", "no", "not", "with", "without"}
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

#: Elements whose end tag may be missing, and the tags that then end them; a paragraph ends at any block.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "tr": {"tr"}, "p": set()}


def _names_aside(name: str) -> bool:
    """Whether a class name means a surrounding part: ``ad``, ``site-footer`` or ``menu-item``, not ``has-sidebar`` or ``social-science``."""
    words = [w for w in re.split(r"[-_]+|\d+", name.lower()) if w]
    if not words or words[0] in ABOUT_WORDS:
        return False
    return words[-1] in ASIDE_WORDS or (words[0] in ASIDE_WORDS and all(w in PART_WORDS for w in words[1:]))


def _is_aside(tag: str, attributes: str) -> bool:
    if tag in ASIDE:
        return True
    if "=" not in attributes or tag in ("html", "body"):
        return False
    return any(_names_aside(name) for m in ATTRIBUTE.findall(attributes) for name in "".join(m).split())


class Line(NamedTuple):
    text: str
    #: Characters that count as running text: in an article all, elsewhere those outside links.
    length: int
    #: Number of the element that holds the line, 0 for the page itself.
    container: int


def lines(page: str, everything: bool = False) -> list[Line]:
    """The lines of a page. Unless ``everything`` is asked for, surrounding parts and the
    borders of articles become blank lines. A part whose end tag is missing ends where an
    article begins.
    """
    found: list[Line] = []
    gap = [Line("", 0, -1)] * WINDOW_LINES
    parts: list[str] = []
    linked, in_link, article = 0, False, 0
    aside, depth, heading = "", 0, False
    inside = 0  # elements open inside a surrounding part whose end tag may be missing
    opened, containers = [("", 0)], 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Line(text, len(text) if article else max(0, len(text) - linked), opened[-1][1]))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if not aside or heading:
            parts.append(text)
            linked += len(text) * in_link

    end = 0
    for tag in MARKUP.finditer(page):
        add(page[end : tag.start()])
        end = tag.end()
        name = (tag[3] or tag[6] or "").lower()
        if not name:
            continue
        closing = bool(tag[2] or tag[5])
        if name not in INLINE:
            close()
        elif name == "br":
            add(" ")
        surrounding = False
        if aside in ENDED_BY and name not in INLINE and name not in VOID and name != aside * closing:
            ends = not inside and (closing or aside == "p" or name in ENDED_BY[aside])
            inside = 0 if ends else inside + (-1 if closing else 1) * (name not in ENDED_BY)
            if ends:
                aside = ""
                found += gap
        if name in ARTICLES:
            before, article = article, max(0, article + (-1 if closing else 1))
            aside = ""
            if not (before and article):
                found += gap
        elif aside:
            # An article's own header may hold its title.
            heading = aside == "header" and article > 0 and (name in HEADINGS and not closing)
            surrounding = True
            if name == aside:
                depth += -1 if closing else 1
                if not depth:
                    aside = ""
                    found += gap
        elif not (closing or everything or name in VOID) and _is_aside(name, tag[4] or tag[7] or ""):
            close()
            aside, depth, inside, surrounding = name, 1, 0, True
        if name in CONTAINERS and not surrounding:
            if not closing:
                containers += 1
                inner = article > (name in ARTICLES)
                opened.append((name, opened[-1][1] if inner else containers))
            elif (at := next((i for i in range(len(opened) - 1, 0, -1) if opened[i][0] == name), 0)):
                del opened[at:]
        if name == "a":
            in_link = not closing
    add(page[end:])
    close()
    return found


def _sums(lengths: list[int]) -> list[int]:
    """For each line the length of the line block that it begins."""
    return [sum(lengths[i : i + WINDOW_LINES]) for i in range(len(lengths))]


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    found = lines(page or "")
    kept: set[int] = set()
    inside = False
    for i, block in enumerate(_sums([line.length for line in found])):
        # A surge needs text on its own line; the dive is where the next lines hold none.
        inside = (inside and block > 0) or (block >= SURGE_CHARS and found[i].length > 0)
        if inside:
            kept.add(i)
    held: dict[int, list[int]] = {}
    for i, line in enumerate(found):
        if line.length:
            held.setdefault(line.container, []).append(i)
    # The element with the most text counts as one with a surge: a poem or a list may have short lines only.
    most = max(held, key=lambda c: sum(found[i].length for i in held[c]), default=None)
    for container, own in held.items():
        if container == most or max(_sums([found[i].length for i in own])) >= SURGE_CHARS:
            kept.update(own)
    return "\n".join(found[i].text for i in sorted(kept) if found[i].text)


def visible_text(page: str) -> str:
    """All readable text of a page, one line per block."""
    return "\n".join(line.text for line in lines(page, everything=True) if line.text)


def extracted(df: DataFrame, page: str = "html", keep: list[str] | None = None) -> DataFrame:
    """One row per row of ``df``: ``row`` and ``text``, the page's main text (empty for a null page)."""
    source = df.select(F.struct(*map(tb.quoted, keep or df.columns)).alias("row"), tb.quoted(page).alias("page"))
    schema = StructType([StructField("row", source.schema["row"].dataType), StructField("text", StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                texts = pa.array([main_text(p.as_py()) for p in part.column("page")], pa.string())
                yield pa.RecordBatch.from_arrays([part.column("row"), texts], names=schema.names)

    return source.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, without menus, headers, footers, adverts, forms and comments."""
    found = extracted(read(spark, tables_dir, "pages"), keep=["page_id", "url"])
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
