"""Main text of web pages: known furniture is dropped by its markup, site templates by their recurrence.

Each page is parsed once into blocks of text. Every remaining element that may
be furniture is known by a hash of its subtree. Spark counts these hashes per
host, and subtrees that recur on many different pages of a host are deleted.
Within an article only containers are looked at, never its paragraphs and headings,
since a passage quoted on many pages is content.
"""

from __future__ import annotations

import html
import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.storage import stored

#: A subtree is a template if it is on at least so many different pages of the host, and on this share of them.
LEAST_PAGES = 10
LEAST_SHARE = 0.05
#: On so many different pages it is one whatever its share, so that a large host's sections have templates too.
ENOUGH_PAGES = 100

# Elements that never hold main text.
DROPPED = frozenset("""nav header footer aside form script style noscript template iframe svg button select textarea
                       menu dialog head title object canvas audio video map input""".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp
                      small span strike strong sub sup time tt u var wbr""".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th tr figcaption".split()) | INLINE
# Words in class, id or role that mark an element as furniture.
FURNITURE = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent
                         cookie cookies disqus footer gdpr header menu modal nav navbar navigation newsletter notice notices popup
                         promo promoted related respond share sharing sidebar social sponsor sponsored subscribe
                         toolbar""".split())
MAIN = frozenset(("article", "main", "body", "html"))
# An open element ends where one of these begins.
ENDED_BY = {"p": frozenset("""p div ul ol dl table section article h1 h2 h3 h4 h5 h6 blockquote pre form hr header footer nav aside main
                              figure address fieldset""".split()), "li": frozenset(("li",)), "option": frozenset(("option",)),
            "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")), "tr": frozenset(("tr",)), "td": frozenset(("td", "th", "tr")),
            "th": frozenset(("td", "th", "tr"))}

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>(?:[^>"']|"[^"]*"|'[^']*')*)|[^>]*)>|<[!?/][^>]*>""", re.S)
_MARKS = re.compile(r"""(?:\s|^)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Marks of what surrounds the furniture or has none, such as with-sidebar or ad-free.
_LAYOUT = re.compile(r"\b(?:with|without|has|no)[-_]\w+|\b\w+[-_]free\b")
_TAG_START = re.compile(r"<[a-zA-Z/!?]")
_HIDDEN = re.compile(r"""(?:\s|^)hidden(?=\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


class _Element:
    __slots__ = ("dropped", "in_article", "in_main", "name", "parent", "print")

    def __init__(self, name: str, marks: str, parent: _Element | None):
        self.name, self.parent, self.print = name, parent, zlib.crc32(name.encode())
        self.in_article = name == "article" or parent is not None and parent.in_article
        self.in_main = name == "main" or parent is not None and parent.in_main
        self.dropped = parent is not None and parent.dropped or name in DROPPED or bool(marks) and name not in ("body", "html") and (
            _HIDDEN.search(marks) is not None
            or any(not FURNITURE.isdisjoint(re.split(r"[^a-z]+", _LAYOUT.sub("", m.lower()))) for m in _MARKS.findall(marks)))


def page_blocks(page: str) -> list[tuple[str, list[int]]]:
    """The page's blocks of text in order, each with the subtree hashes of the elements around it that may be template."""
    at = _Element("html", "", None)
    has_article = False
    blocks: list[tuple[_Element, str]] = []
    pieces: list[str] = []
    owner = at

    def end_block() -> None:
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append((owner, text))
        pieces.clear()

    def add(text: str) -> None:
        nonlocal owner
        if not pieces:
            owner = at
        pieces.append(html.unescape(text))

    place, end = 0, page.rfind(">") + 1  # no tag ends after that
    while found := _TAG.search(page, place, end):
        if found.start() > place:
            add(page[place:found.start()])
        place = found.end()
        name = (found[2] or "").lower()
        if not name:
            if found[0].startswith("<!--") and not found[0].endswith("-->"):
                place = len(page)
            continue
        if name == "br":
            add(" ")
            continue
        if name not in INLINE:
            end_block()
        if found[1]:
            near = at
            while near is not None and near.name != name:
                near = near.parent
            if near is not None and near.parent is not None:
                at = near.parent
            continue
        while at.name in ENDED_BY and name in ENDED_BY[at.name] and at.parent is not None:
            at = at.parent
        if name in EMPTY:
            continue
        element = _Element(name, found[3], at)
        has_article |= name == "article" and not element.dropped
        if name in RAW:
            close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, place)
            place = close.end() if close else len(page)
        elif not found[3].endswith("/"):
            at = element
    add(_TAG_START.split(page[place:], maxsplit=1)[0])  # without an unfinished tag
    end_block()
    blocks = [(element, text) for element, text in blocks if not element.dropped]
    if has_article:
        # A story beside a mere teaser is longer than it.
        beside = sum(len(text) if element.in_main and not element.in_article else -len(text) if element.in_article else 0 for element, text in blocks)
        blocks = [(element, text) for element, text in blocks if element.in_article or beside > 0 and element.in_main]
    around: list[list[_Element]] = []
    for element, text in blocks:
        line, mark = [], zlib.crc32(text.encode("utf-8", "replace"))
        near = element
        while near is not None:
            near.print = hash((near.print, mark))
            if near.name not in MAIN and not (near.in_article and near.name in PROSE):
                line.append(near)
            near = near.parent
        around.append(line)
    return [(text, [e.print for e in line]) for (_, text), line in zip(blocks, around, strict=True)]


_BLOCKS = pa.list_(pa.struct([("text", pa.string()), ("around", pa.list_(pa.int64()))]))


def _parsed(pages: pa.Array) -> pa.Array:
    return pa.array([[{"text": text, "around": around} for text, around in page_blocks(page or "")] for page in pages.to_pylist()], _BLOCKS)


def extract_text(pages: DataFrame, html_col: str = "html", id_col: str = "page_id", url_col: str = "url",
                 least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE,
                 enough_pages: int = ENOUGH_PAGES) -> DataFrame:
    """One row per page: id, url, text and n_chars (code points).

    White space inside a block becomes one space, and blocks are joined in page order by one
    space. A page without main text, a null or an empty one has an empty text. Pages whose
    whole text is equal count once, towards a template and towards the host's pages. Pages with a null url count as
    one host. Repeated rows each get their row; other columns are ignored.
    """
    host = F.coalesce(F.regexp_extract(url_col, r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1), F.lit(""))
    read = stored(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"),
                               F.xxhash64(id_col, url_col, html_col).alias("row_key"),
                               F.arrow_udf(_parsed, "array<struct<text: string, around: array<long>>>")(F.col(html_col)).alias("blocks")),
                  "page-blocks")
    subtrees = F.array_distinct(F.flatten("blocks.around"))
    doubtful = F.size(subtrees) > 0
    seen = read.where(doubtful).select("host", "row_key", F.xxhash64("blocks.text").alias("page"), F.explode(subtrees).alias("subtree"))
    sizes = read.select("host", F.xxhash64("blocks.text").alias("page")).distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    templates = (seen.select("host", "subtree", "page").distinct().groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("n"))
                     .where(F.col("n") >= least_pages).join(sizes, "host")
                     .where((F.col("n") >= least_share * F.col("pages")) | (F.col("n") >= enough_pages)))
    recurring = (seen.join(templates.select("host", "subtree"), ["host", "subtree"])
                     .groupBy("row_key").agg(F.collect_set("subtree").alias("templates")))
    kept = F.expr("filter(blocks, b -> templates IS NULL OR NOT arrays_overlap(b.around, templates))")
    columns = ["page_id", "url", "blocks", "templates"]
    cleaned = (read.where(~doubtful).withColumn("templates", F.lit(None).cast("array<long>")).select(*columns)
                   .union(read.where(doubtful).join(recurring, "row_key", "left").select(*columns)))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), " ")
    return cleaned.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
