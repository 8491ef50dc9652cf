"""Main text of web pages, without what a site repeats on its pages.

Elements are hashed with all that they hold, and counted by host over distinct pages. Those
that recur on a large share of a host's pages are its template and go. Elements that are no
article text by name go too: menus, headers, footers, sidebars, notices, adverts, forms, scripts,
styles and reader comments. Paragraphs, headings, lists and tables of a marked article always stay.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.sources.sizing import is_bounded

#: An element counts as template when it is on so many distinct pages of its host, and on this share of them.
MANY_PAGES, TEMPLATE_SHARE = 10, 0.2
#: Blocks that a host's pages and template candidates are dealt over when they are joined by host.
HOST_BLOCKS = 32
#: Template elements are sent to all tasks up to this number (8 bytes each, and their hosts); more are joined by a shuffle.
MOST_SENT = 500_000

DROPPED = {"script", "style", "noscript", "template", "head", "nav", "footer", "aside", "form", "iframe", "svg", "button", "select", "textarea", "dialog", "object", "menu"}
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "ul", "ol", "li", "dl", "dt", "dd", "figcaption"}
TABLES = {"table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"}
#: In an article these stay, however often they recur.
STAYING = PROSE | TABLES
BLOCKS = PROSE | DROPPED | TABLES | {
    "html", "body", "main", "article", "section", "header", "div", "figure", "address", "hr", "details", "summary", "fieldset", "center",
}
#: Whole names in an element's class, id or role that mark it as no article text.
MARKS = re.compile(
    r"(?:(?:site|page|main|post|entry|article)[_-])?(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|sidebar|menu|nav(?:igation|bar)?|breadcrumbs?|footer|cookies?|consent"
    r"|notices?|popup|modal|newsletter|subscribe|share|social|related|comments?|replies|disqus|search|complementary|contentinfo)"
    r"(?:[_-](?:area|banner|bar|body|box|buttons|form|icons|links|list|menu|notice|popup|posts|thread|\d+))*",
    re.I,
)
#: What marks prose and sections within an article. Their other names, such as ids made from headings, say nothing.
CLEAR_MARKS = re.compile(r"(?:ads?|adverts?|advertisement|sponsored|comments?|replies|disqus|share|social|newsletter|cookies?)(?:[_-](?:area|box|buttons|form|icons|links|list|posts|thread|\d+))*", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: What can stand in a head; anything else ends one that isn't closed.
IN_HEAD = {"script", "style", "noscript", "template"}
#: A form that holds one of these is laid around a page, not part of it.
PAGE_PARTS = {"article", "main", "nav", "header", "footer", "h1"}
PART = re.compile(r"<!--.*?(?:-->|$)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|$)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)>", re.S | re.I)
NAMED = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
EMPTY = {"hr"}
#: Elements within each other that are told apart.
DEEPEST = 200


def _is_marked(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's class, id or role marks it as no article text."""
    is_prose = in_article and name in PROSE
    if is_prose and name in HEADINGS:
        return False
    marks = CLEAR_MARKS if is_prose or in_article and name == "section" else MARKS
    return any(marks.fullmatch(n) for kind, *values in NAMED.findall(attributes) if not (is_prose and kind.lower() == "id") for n in " ".join(values).split())


class Element:
    """A block element: its parts are texts and elements in page order."""

    __slots__ = ("_digest", "marked", "name", "parts")

    def __init__(self, name: str, attributes: str = "", in_article: bool = False):
        self.name, self.parts, self._digest = name, [], None
        self.marked = name in DROPPED or name not in ("html", "body", "main") and _is_marked(name, attributes, in_article)

    def digest(self) -> int:
        """Hash of the element with all that it holds, for use once the page is parsed."""
        if self._digest is not None:
            return self._digest
        held = blake2b(self.name.encode(), digest_size=8)
        for part in self.parts:
            held.update(part.digest().to_bytes(8, "little", signed=True) if isinstance(part, Element) else b"\0" + " ".join(part.split()).encode())
        self._digest = int.from_bytes(held.digest(), "little", signed=True)
        return self._digest

    def elements(self) -> Iterator[Element]:
        for part in self.parts:
            if isinstance(part, Element):
                yield part
                yield from part.elements()


def parse(page: str) -> Element:
    """The page's block elements; inline ones are part of the text around them. Open elements end where the page does."""
    root = Element("html")
    open_elements, at = [root], 0
    for part in PART.finditer(page):
        open_elements[-1].parts.append(page[at : part.start()])
        at = part.end()
        name = (part[3] or "").lower()
        if name == "br":
            open_elements[-1].parts.append(" ")
        if name not in BLOCKS:
            continue
        if part[2]:
            found = next((k for k in range(len(open_elements) - 1, 0, -1) if open_elements[k].name == name), None)
            if found:
                del open_elements[found:]
            continue
        if open_elements[-1].name == "p" or open_elements[-1].name == name == "li":  # these end where the next block begins
            open_elements.pop()
        if open_elements[-1].name == "head" and name not in IN_HEAD:
            open_elements.pop()
        element = Element(name, part[4], any(e.name in ("article", "main") for e in open_elements))
        open_elements[-1].parts.append(element)
        # Text of deeper elements belongs to the one at this depth, unless it is no article text.
        if name not in EMPTY and len(open_elements) < (DEEPEST + 50 if element.marked else DEEPEST):
            open_elements.append(element)
    rest = page[at:]
    open_elements[-1].parts.append(rest[: rest.find("<")] if re.search(r"<[/!a-zA-Z][^>]*$", rest) else rest)  # a tag cut short
    _free_wrappers(root)
    return root


def _free_wrappers(root: Element) -> None:
    """Takes the mark off forms around a page, and off what holds its articles unless others are free of marks.

    So a marked layout element doesn't take the page's text along, while comments and teasers that are
    articles of their own still go from a page with an article.
    """
    for element in root.elements():
        if element.name == "form" and any(e.name in PAGE_PARTS for e in element.elements()):
            element.marked = False
    while True:
        todo, holders = [root], []
        while todo:
            element = todo.pop()
            if element.marked:
                if element.name not in DROPPED and (element.name == "article" or any(e.name in ("article", "main") for e in element.elements())):
                    holders.append(element)
            elif element.name == "article":
                return
            else:
                todo += [p for p in element.parts if isinstance(p, Element)]
        if not holders:
            return
        for element in holders:
            element.marked = False


def articles(root: Element) -> list[Element]:
    """The outermost article or main elements that aren't marked as something else."""
    found, todo = [], [root]
    while todo:
        element = todo.pop()
        if not element.marked:
            if element.name in ("article", "main"):
                found.append(element)
            else:
                todo += [p for p in reversed(element.parts) if isinstance(p, Element)]
    return found


def _may_go(element: Element, in_article: bool) -> bool:
    return not in_article or element.name not in STAYING | {"article", "main", "section"} and not any(e.name in STAYING for e in element.elements())


def _candidates(element: Element, in_article: bool) -> Iterator[Element]:
    """Elements that go if they are template; in an article, none from within its prose and tables."""
    for part in element.parts:
        if isinstance(part, Element):
            if not part.marked and part.parts and _may_go(part, in_article):
                yield part
            if not in_article or part.name not in STAYING:
                yield from _candidates(part, in_article)


def blocks(element: Element, template: frozenset[int] | set[int], in_article: bool) -> Iterator[str]:
    """Texts of the blocks that stay."""
    text: list[str] = []
    for part in element.parts:
        if not isinstance(part, Element):
            text.append(part)
            continue
        yield "".join(text)
        text = []
        gone = part.marked or part.name == "header" and not in_article
        if not gone and not (template and _may_go(part, in_article) and part.digest() in template):
            yield from blocks(part, frozenset() if in_article and part.name in STAYING else template, in_article)
    yield "".join(text)


def main_text(page: str, template: frozenset[int] | set[int] = frozenset()) -> str:
    root = parse(page)
    found = articles(root)
    texts = (" ".join(html.unescape(b).split()) for e in found or [root] for b in blocks(e, template, bool(found)))
    return "\n".join(t for t in texts if t)


def visible_text(page: Column) -> Column:
    """A page without scripts, styles, comments, tags and character references; a space stands for each."""
    return F.regexp_replace(page, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|</?[a-z!][^>]*>|&#?\w+;", " ")


def url_host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))


def _site_elements(batches):
    """(host, digest, page) of every element that could be template, once a page, and of every page with a null digest."""
    for batch in batches:
        rows = []
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            root = parse(page or "")
            found = articles(root)
            top = found or [root]
            own = int.from_bytes(blake2b((page or "").encode(), digest_size=8).digest(), "little", signed=True)
            digests = {e.digest() for t in top for e in _candidates(t, bool(found))}
            rows += [(host, d, own) for d in (None, *digests)]
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int64(), pa.int64()), strict=True)], ["host", "digest", "page"])


def extract_pages(pages: DataFrame, text: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html`` in place of it: blocks joined by new lines, white space made single.

    ``pages`` needs ``url`` and ``html``. A page without an article element is taken as a whole,
    less its template. Copies of a page count as one page of its host. A null or empty page has
    an empty text; a null url is a host of its own. A column with the new one's name is replaced.
    """
    host = url_host(F.col("url").cast("string"))
    elements = pages.select(host, F.col("html").cast("string")).mapInArrow(_site_elements, "host string, digest long, page long")
    counts = elements.distinct().groupBy("host", "digest").count().where(F.col("count") >= MANY_PAGES).checkpoint()
    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(HOST_BLOCKS - 1))).alias("block")
    hosts = counts.where("digest is null").select("host", F.col("count").alias("pages"), all_blocks)
    found = counts.where("digest is not null").withColumn("block", F.pmod("digest", F.lit(HOST_BLOCKS)).cast("int")).join(hosts, ["host", "block"])
    template = found.where(F.col("count") >= F.col("pages") * TEMPLATE_SHARE).select("host", "digest").checkpoint()

    # What is on a share of a host's pages is no more than a few times what one page holds, so a host's template fits a row.
    templates = template.groupBy("host").agg(F.collect_list("digest").alias("template"))
    kept = [c for c in pages.columns if c not in ("html", text)]
    out = pages.select(*(f"`{c}`" for c in kept), F.lit("").alias(text)).schema
    source = pages.select(host.alias("host"), F.struct(F.col("html").cast("string").alias("html"), F.struct(*(f"`{c}`" for c in kept)).alias("kept")).alias("page"))
    if is_bounded(template, MOST_SENT):
        joined = source.join(F.broadcast(templates), "host", "left")
    else:
        dealt = source.withColumn("block", F.pmod(F.xxhash64("page.html"), F.lit(HOST_BLOCKS)).cast("int"))
        joined = dealt.join(templates.select("host", "template", all_blocks), ["host", "block"], "left")

    def rows(batches):
        for batch in batches:
            texts = [main_text(p or "", set(t or ())) for t, p in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(texts, pa.string())], [*kept, text])

    return joined.select("template", "page.html", "page.kept.*").mapInArrow(rows, out)
