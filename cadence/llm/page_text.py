"""Main text of web pages, without what a site repeats on its pages.

A page is read once: elements that by their tag or class are menus, adverts,
comments and the like are left out, and every other element gets a hash of its
whole subtree. Subtrees are counted per host. One that recurs on most pages of
its host, in surroundings that differ, belongs to the site's template and is
deleted; text that only some pages share, and copies of whole pages, stay.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.arrow import by_size, map_batches
from cadence.llm.storage import stored

#: Comments, elements whose content is no markup, tags, and other markup.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|iframe|xmp|noembed|noframes)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^\"'>])*+)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

#: Elements that never hold main text; a form counts only if no article lies in it, a header only outside of articles.
UNWANTED_TAGS = frozenset("head nav footer aside noscript template button select object svg canvas dialog menu audio video form header".split())
#: Words in an element's class, id or role that tell the same.
UNWANTED_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer masthead cookie cookies consent gdpr notice disclaimer popup modal overlay newsletter subscribe "
    "subscription share sharing social related recommended comment comments respond disqus complementary contentinfo search login "
    "signup widget pagination pager toolbar".split())
#: First words that only say what a part has or lacks.
QUALIFIERS = frozenset("has with no without is not".split())
ARTICLES = frozenset(("article", "main"))
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark output q ruby rp rt s samp small "
    "span strike strong sub sup time tt u var wbr".split())
#: What the start of an element closes, if it is open.
CLOSES = {**dict.fromkeys(("dt", "dd"), ("dt", "dd")), "li": ("li",), "option": ("option",), "tr": ("tr", "td", "th"),
          "td": ("td", "th"), "th": ("td", "th")}
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre "
    "section table ul".split())
#: Elements beyond which a start tag closes nothing.
SCOPES = frozenset("html body article main section div table ul ol dl td th blockquote aside nav footer header form".split())

SPACE = r"[\x20\x09-\x0D\xA0]+"
HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
PARSED = "pieces array<string>, elements array<struct<subtree:bigint,parent:bigint,start:int,stop:int>>"
ELEMENT = pa.struct([("subtree", pa.int64()), ("parent", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])


class Node:
    """An open element: where its text starts, and what its hash is made of."""

    __slots__ = ("tag", "start", "content", "unwanted", "children", "has_article")

    def __init__(self, tag: str, start: int, unwanted: bool):
        self.tag, self.start, self.unwanted = tag, start, unwanted
        self.content, self.children, self.has_article = [tag], [], False


def is_unwanted(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's tag or names say that it holds no main text."""
    if tag in UNWANTED_TAGS:
        return not (tag == "header" and in_article)
    if not attributes or tag in ("html", "body", "main"):
        return False
    for found in NAMES.finditer(attributes):
        for name in "".join(filter(None, found.groups())).lower().split():
            words = re.split(r"[-_]+", name)
            if words[0] not in QUALIFIERS and (words[0] in UNWANTED_NAMES or words[-1] in UNWANTED_NAMES):
                return True
    return False


def read_page(page: str) -> tuple[list[str], list[tuple[int, int, int, int]]]:
    """A page's pieces of text, and (subtree hash, parent's hash, first piece, piece after the last) of its elements.

    Pieces include the single spaces that part blocks. The first element is the
    whole page; its parent is 0. Elements without text are left out.
    """
    from xxhash import xxh64_intdigest

    pieces: list[str] = []
    elements: list[tuple[int, int, int, int]] = []
    articles: list[tuple[int, int]] = []
    root = Node("", 0, False)
    stack = [root]
    articles_open = 0

    def close(depth: int) -> None:
        nonlocal articles_open
        while len(stack) > depth:
            node = stack.pop()
            above = stack[-1]
            articles_open -= node.tag in ARTICLES
            if node.unwanted and not (node.tag == "form" and node.has_article):
                del pieces[node.start:]
                while articles and articles[-1][0] >= node.start:
                    articles.pop()
                continue
            above.has_article |= node.has_article or node.tag in ARTICLES
            if node.tag in ARTICLES:
                while articles and articles[-1][0] >= node.start:
                    articles.pop()
                articles.append((node.start, len(pieces)))
            if len(node.content) > 1:
                subtree = signed(xxh64_intdigest("\0".join(node.content).encode("utf-8", "replace")))
                above.content.append(str(subtree))
                above.children.append(len(elements))
                elements.append((subtree, 0, node.start, len(pieces)))
                for child in node.children:
                    own, _, start, stop = elements[child]
                    elements[child] = own, subtree, start, stop
            if node.tag not in INLINE_TAGS:
                pieces.append(" ")

    def write(text: str) -> None:
        text = html.unescape(text)
        pieces.append(text)
        if text and not text.isspace():
            stack[-1].content.append(text)

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            write(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if token[2]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if depth:
                close(depth)
            continue
        if tag in EMPTY_TAGS:
            if tag not in INLINE_TAGS:
                pieces.append(" ")
            continue
        closes = CLOSES.get(tag, ("p",) if tag in CLOSES_PARAGRAPH else ())
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in closes:
                close(depth)
                break
            if stack[depth].tag in SCOPES:
                break
        if tag not in INLINE_TAGS:
            pieces.append(" ")
        stack.append(Node(tag, len(pieces), is_unwanted(tag, token[4], articles_open > 0)))
        articles_open += tag in ARTICLES
    if at < len(page):
        write(page[at:])
    close(1)
    whole = signed(xxh64_intdigest("\0".join(root.content).encode("utf-8", "replace")))
    children = set(root.children)
    elements = [(own, whole if k in children else parent, start, stop) for k, (own, parent, start, stop) in enumerate(elements)]
    if articles:
        # The page names its main text: what lies around it goes, an element that surrounds it stays.
        kept = [False] * len(pieces)
        for start, stop in articles:
            kept[start:stop] = [True] * (stop - start)
        pieces = [piece if keep else " " for piece, keep in zip(pieces, kept)]
    return pieces, [(whole, 0, 0, len(pieces)), *elements]


def signed(number: int) -> int:
    """An unsigned 64-bit number as a signed one."""
    return number - (1 << 64) if number >> 63 else number


def main_text(pages: DataFrame, least_pages: int = 10, share: float = 0.5) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html).

    ``text`` joins the blocks of the main text by single spaces; it is empty where there is none
    or ``html`` is null. A subtree belongs to the template of its host if it stands on more than ``share`` of
    the host's pages and on ``least_pages`` at least; pages with equal text count once.
    Pages without a host in their ``url`` have no template. Repeated rows are rows like any other.
    """
    def parse(batches):
        for batch in by_size(batches, "html"):
            parsed = [read_page(page or "") for page in batch.column("html").to_pylist()]
            elements = [[dict(zip(("subtree", "parent", "start", "stop"), e)) for e in found] for _, found in parsed]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("page_id", "url", "host")),
                 pa.array([pieces for pieces, _ in parsed], pa.list_(pa.string())), pa.array(elements, pa.list_(ELEMENT))],
                names=["page_id", "url", "host", "pieces", "elements"])

    host = F.nullif(F.lower(F.regexp_extract("url", HOST, 1)), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), "html")
    parsed = stored(map_batches(rows, parse, f"page_id long, url string, host string, {PARSED}"), "page-elements")

    found = parsed.where("host is not null").select("host", F.explode("elements").alias("e")).selectExpr(
        "host", "if(e.parent = 0, 0, e.subtree) as subtree", "if(e.parent = 0, e.subtree, e.parent) as parent")
    counts = found.distinct().groupBy("host", "subtree").agg(F.count("*").alias("n"))
    counts = stored(counts.where(F.col("n") >= least_pages), "page-subtrees")
    sizes = counts.where("subtree = 0").selectExpr("host", "n as pages")
    # More than a share of a host's pages have each of these, so a host has few of them. Stored, so that
    # Spark knows their size: only where they are too large to broadcast do the pages' texts get shuffled.
    templates = stored(counts.where("subtree != 0").join(sizes, "host").where(F.col("n") > share * F.col("pages"))
                       .groupBy("host").agg(F.collect_set("subtree").alias("template")), "page-templates")

    spans = F.filter("elements", lambda e: F.array_contains("template", e.subtree))
    kept = F.when(F.size(spans) > 0, F.filter("pieces", lambda _, at: ~F.exists(
        spans, lambda e: (at >= e.start) & (at < e.stop)))).otherwise(F.col("pieces"))
    text = F.regexp_replace(F.array_join(kept, ""), SPACE, " ")
    return parsed.join(templates, "host", "left").select("page_id", "url", F.trim(text).alias("text"))
