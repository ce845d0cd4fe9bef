"""Main text of web pages with a style tree for each site.

The pages of a host share their frame: menus, notices and footers stand at
the same place of the document tree on every page.  All trees of a host are
merged by element path (tags and classes from the root), and each path gets
an importance from two entropies over the host's distinct pages: how much
its look, the sequence of child elements, varies, and how much its text
does.  Branches of low importance are the frame and are removed from each
page, together with elements that say themselves that they are no article.

A class, id or role often names a part without being one: "has-sidebar" on
the wrapper of an article, "tag-social" on the article itself.  Such a word
therefore does not remove an article, what holds one, or its headings.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from playmart.llm.annotate import quoted
from playmart.operators.identity import stabilize

LEAST_IMPORTANCE = 0.2
LEAST_PAGES = 5
#: The most text of frame paths that is copied to all tasks.
COPIED_BYTES = 32_000_000

#: Elements that never hold article text.
FRAME_TAGS = frozenset(
    "head title script style noscript template nav footer aside form button select textarea iframe svg canvas object dialog menu".split()
)
#: Words of a class, id or role that mark menus, headers, notices, adverts and reader comments.
FRAME_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner promo promotion sponsor sponsored cookie cookies consent notice notices "
    "alert popup modal newsletter subscribe signup login sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination pager "
    "header masthead footer contentinfo complementary search comment comments reply replies respond discussion disqus share sharing "
    "social related recommended widget".split()
)
#: Inside an article, a header is the article's own.
ARTICLE_FRAME_WORDS = FRAME_WORDS - {"header"}
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: The words among them that mark an advert inside a line or a paragraph.
ADVERT_WORDS = frozenset("ad ads advert adverts advertisement advertising promo promotion sponsor sponsored".split())
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that a new one of the listed kinds ends when no end tag did.
ENDS_OPEN = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
MAIN_TAGS = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words that an article element and a branch around it have if it is a reader's comment.
COMMENT_WORDS = frozenset("comment reply".split())
COMMENT_BRANCH_WORDS = COMMENT_WORDS | frozenset("comments replies discussion".split())

# Outside quotes a tag ends before the next "<", and nothing is tried twice, so broken pages take no longer than others.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<![^<>]*+>|<\?[^<>]*+>"
    r"|<(script|style|noscript|template|textarea|title)\b(?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/<>]*+)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")


class Element:
    """An open element: its path, whether it is frame, and whether it is inside the main part.

    ``marked`` elements have a frame word.  They are frame unless they turn
    out to hold an article, which is known at the end of the page.  ``silent``
    ones are left out of the line that they stand in.
    """

    __slots__ = ("tag", "path", "frame", "marked", "comments", "holds", "main", "above", "silent")

    def __init__(self, tag: str, attributes: str, above: Element | None):
        given = [(k.lower(), a or b or c) for k, a, b, c in _ATTRIBUTE.findall(attributes)] if attributes else []
        names = [(k, v) for k, v in given if k in ("class", "id", "role")]
        classes = " ".join(sorted(v for k, v in names if k == "class"))
        words = {w for _, v in names for w in re.split(r"[^a-z]+", v.lower())}
        main = above is not None and above.main
        self.tag, self.above, self.holds = tag, above, False
        self.path = (above.path if above else "") + "/" + tag + ("." + classes if classes else "")
        hidden = any(k == "hidden" for k, _ in given)
        self.silent = above is not None and above.silent or tag in INLINE_TAGS and (hidden or bool(words & ADVERT_WORDS))
        own = tag in FRAME_TAGS or tag == "header" and not main or hidden
        self.frame = own or (above is not None and above.frame)
        self.main = main or tag in MAIN_TAGS
        in_comments = above is not None and above.comments
        self.comments = in_comments or bool(words & COMMENT_BRANCH_WORDS)
        if tag in MAIN_TAGS:
            self.marked = in_comments and bool(words & COMMENT_WORDS)
            if not self.marked and not self.frame:
                while above is not None and not above.holds:
                    above.holds = True
                    above = above.above
        elif tag in ("html", "body", "header") or tag in HEADINGS:
            self.marked = False
        elif tag == "p" and main:
            self.marked = bool(words & ADVERT_WORDS)
        else:
            self.marked = bool(words & (ARTICLE_FRAME_WORDS if main else FRAME_WORDS))


def _settle_marks(elements: list[Element], blocks: list[tuple[Element, str]]) -> None:
    """Make marked elements frame, with all below them, except those that hold the article.

    On a page without an article element, that is a branch with more than
    half of the text.
    """
    if not any(e.marked for e in elements):
        return
    if not any(e.tag in MAIN_TAGS and not e.frame and not e.marked for e in elements):
        sizes: dict[Element, int] = {}
        for element, text in blocks:
            while element is not None and not element.frame:
                sizes[element] = sizes.get(element, 0) + len(text)
                element = element.above
        everything = max(sizes.values(), default=0)
        for element, size in sizes.items():
            element.holds = 2 * size > everything
    # Elements stand in the order of their start tags, so the ones above come first.
    for element in elements:
        element.frame = element.frame or element.above.frame or element.marked and not element.holds


def page_blocks(html: str) -> tuple[list[tuple[Element, str]], dict[str, list[str]]]:
    """The text blocks of a page with their innermost block element, and the child tags of each path."""
    root = Element("", "", None)
    top, blocks, looks, parts, at = root, [], {}, [], 0
    elements: list[Element] = []

    def close_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            inner = top
            while inner.tag in INLINE_TAGS:
                inner = inner.above
            blocks.append((inner, text))

    def leave(tags: Sequence[str], barrier: frozenset[str] = frozenset()) -> None:
        nonlocal top
        inner = top
        while inner.above is not None and inner.tag not in tags:
            if inner.tag in barrier:
                return
            inner = inner.above
        if inner.above is not None:
            top = inner.above

    for m in _MARKUP.finditer(html):
        if m.start() > at and not top.silent:
            parts.append(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE_TAGS:
            close_block()
        elif tag == "br":
            parts.append(" ")
        if m[2]:
            leave((tag,))
            continue
        if tag not in INLINE_TAGS:
            if tag in ENDS_OPEN:
                leave(ENDS_OPEN[tag].split(), frozenset(("ul", "ol", "dl", "table", "select")))
            else:
                leave(("p",), frozenset(("button", "td", "th", "object")))
            looks.setdefault(top.path, []).append(tag)
        if tag not in VOID_TAGS:
            top = Element(tag, m[4], top)
            elements.append(top)
    if not top.silent:
        parts.append(html[at:])
    close_block()
    _settle_marks(elements, blocks)
    return blocks, looks


def site_of(url: str):
    """SQL column: the host of a URL in lower case, empty if there is none."""
    host = F.regexp_extract(F.coalesce(F.col(url).cast("string"), F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.lower(host)


def branch_importance(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """The style trees of all hosts: ``host``, ``path``, ``pages`` and ``importance`` (0 to 1).

    Copies of a page count once.  Rows are counted by content before they
    meet, so a host with very many pages is spread over the tasks.
    """

    def describe(batches):
        digest = lambda x: xxhash.xxh64_intdigest(x) - (1 << 63)
        for batch in batches:
            rows = set()
            for host, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if source:
                    blocks, looks = page_blocks(source)
                    texts: dict[str, list[str]] = {}
                    for element, text in blocks:
                        while element.above is not None and not element.frame:
                            texts.setdefault(element.path, []).append(text)
                            element = element.above
                    page = digest(source)
                    rows.update((host, page, path, digest("\n".join(x)), digest(" ".join(looks.get(path, ())))) for path, x in texts.items())
            columns = list(zip(*rows)) or [[]] * 5
            types = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["host", "page", "path", "text", "look"])

    texts = pages.select(site_of(quoted(url)).alias("host"), F.col(quoted(html)).cast("string").alias("html"))
    nodes = texts.mapInArrow(describe, "host string, page bigint, path string, text bigint, look bigint").distinct()

    def entropy(kind: str) -> DataFrame:
        # With n pages, the entropy is log n minus the mean of log(pages that agree), and at most log n.
        counted = nodes.groupBy("host", "path", kind).agg(F.count(F.lit(1)).alias("n"))
        return counted.groupBy("host", "path").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("agree"))

    share = F.when(F.col("pages") > 1, 1 - F.col("agree") / (F.col("pages") * F.log("pages"))).otherwise(1.0)
    text = entropy("text").withColumn("text", share).drop("agree")
    look = entropy("look").withColumn("look", share).drop("agree", "pages")
    return text.join(look, ["host", "path"]).select("host", "path", "pages", F.greatest("text", "look").alias("importance"))


def main_text(html: str | None, low: frozenset[str]) -> str:
    """The article of one page without its frame and the branches in ``low``."""
    if not html:
        return ""
    blocks = [(e, text) for e, text in page_blocks(html)[0] if not e.frame]
    if any(e.main for e, _ in blocks):
        blocks = [(e, text) for e, text in blocks if e.main]

    def kept(element: Element) -> bool:
        while element.above is not None and element.tag not in MAIN_TAGS:
            if element.path in low:
                return False
            element = element.above
        return True

    return "\n".join(text for e, text in blocks if not low or kept(e))


def extract_main_text(
    pages: DataFrame,
    keep: Sequence[str] = ("page_id", "url"),
    url: str = "url",
    html: str = "html",
    least_importance: float = LEAST_IMPORTANCE,
    least_pages: int = LEAST_PAGES,
) -> DataFrame:
    """The main text of every page: ``row`` (the columns in ``keep``) and ``found``, the text.

    Blocks stand in page order, one a line, with character references
    decoded and white space inside a block as single spaces.  A branch is
    judged by its host only if at least ``least_pages`` distinct pages have
    it; an article element as a whole always stays.  A null or empty page
    has an empty text.
    """
    low = branch_importance(pages, url, html).where((F.col("pages") >= least_pages) & (F.col("importance") < least_importance))
    low = stabilize(low.select("host", "path"))
    size = low.agg(F.sum(F.octet_length("path"))).first()[0] or 0
    frames = low.groupBy("host").agg(F.sort_array(F.collect_list("path")).alias("low")).withColumnRenamed("host", "of")
    row = F.struct(*[F.col(quoted(c)) for c in keep]).alias("row")
    rows = pages.select(row, site_of(quoted(url)).alias("host"), F.col(quoted(html)).cast("string").alias("html"))
    # One row for each host on the right.  While all paths are small they are copied to all tasks and no page moves.
    joined = rows.join(F.broadcast(frames) if size <= COPIED_BYTES else frames, F.col("host") == F.col("of"), "left").select("row", "html", "low")

    def extract(batches):
        for batch in batches:
            if batch.num_rows:
                texts = [main_text(h, frozenset(x or ())) for h, x in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["row", "found"])

    return joined.mapInArrow(extract, StructType([joined.schema["row"], StructField("found", StringType())]))
