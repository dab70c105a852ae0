"""Main text of web pages, without the template that a site repeats.

1. Each page is cut into blocks of text. Elements that are never the article
   (navigation, footers, forms, scripts, and those whose whole class name, id or
   role says advert, menu, comments and the like) are left out at once. Inside an
   article only a few class names and roles say so. A word within a longer name
   says nothing: such elements are left to the count.
2. What is left and is not plain prose of the article may still be template.
   Every such element subtree is hashed, and Spark counts on how many different
   articles of its host each hash appears.
3. Blocks inside subtrees that recur on several different articles of the host
   are deleted, however many other pages the host has.

Pages are parsed once. Counts are per host and hash, so a host with a third of
all pages is counted by many tasks.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh3_64_intdigest

from storelens.llm.storage import stored

#: A subtree is template from this many different articles of a host.
LEAST_PAGES = 5

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no article text.
SKIPPED = frozenset("head script style noscript template nav footer aside form button select textarea iframe object svg "
                    "canvas audio video dialog menu".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
#: Elements that run on within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements of plain prose.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li ul ol dl dt dd table thead tbody tfoot tr td th caption figure "
                  "figcaption br hr".split()) | INLINE
#: Elements that end an open paragraph.
ENDS_P = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 "
                   "h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul".split())
#: Elements that end an open one of the given kinds before they start.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
#: Where the search for an element to end stops.
SCOPES = frozenset("html body table td th ul ol dl div section article main button object".split())
#: Whole class names and roles that mark such an element inside an article.
BESIDE_INSIDE = frozenset("ad ads advert advertisement adsbygoogle ad-box ad-slot navbar navigation breadcrumb breadcrumbs pagination "
                          "comments comments-area comment-list comment-form comment-respond related-posts related-articles "
                          "share-buttons social-share sharedaddy newsletter-signup cookie-banner cookie-notice "
                          "complementary contentinfo".split())
#: Further class names, ids and roles that do so outside articles.
BESIDE = BESIDE_INSIDE | frozenset("banner sponsor sponsored promo promotion nav menu sidebar footer masthead cookie cookies consent gdpr "
                                   "notice notices newsletter subscribe subscription signup popup modal overlay comment reply replies "
                                   "disqus related share sharing social widget search login copyright form".split())
#: The same for elements that are articles by name.
BESIDE_ARTICLE = frozenset("ad advert promo sponsored comment comments comment-body reply replies related related-post "
                           "related-article".split())
#: Elements in more others than this are not told apart, as in browsers.
DEEPEST = 512
FORM_END, HOLDS_ARTICLE = re.compile(r"</form", re.I), re.compile(r"<(?:article|main|h1)\b", re.I)
#: Comments, declarations and tags. As in browsers, a quote only opens a value right after an equals sign.
TOKENS = re.compile(r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?>[^>=]+|=\s*(?>\"[^\"]*\"|'[^']*')|=)*+)>", re.S)
NAMED = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)


def _beside(attributes: str, names: frozenset[str], ids: bool) -> bool:
    """Whether an element is hidden, or has a class name, role or (if ``ids``) id among ``names``."""
    for name, value in NAMED.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if (name in ("class", "role") or ids and name == "id") and not names.isdisjoint(value.split()):
            return True
    return False


class _Element:
    __slots__ = ("name", "skipped", "start", "inside", "home", "parts")

    def __init__(self, name: str, skipped: bool, start: int, inside: bool, home: int):
        self.name, self.skipped, self.start, self.inside = name, skipped, start, inside
        #: Where in the page the nearest element around the text starts that is not prose.
        self.home = home
        #: Hashes of the texts and elements in it, in order.
        self.parts: list[int] = []


def blocks_of(page: str) -> tuple[list[str], list[list[int]], int, list[int]]:
    """The text blocks of a page in order, the hashes of the candidate subtrees around each, a hash of the article, and
    the hashes around the blocks left out.

    Blocks outside ``article`` and ``main`` are left out where those hold most of the page's text.
    """
    blocks: list[str] = []
    marks: list[list[int]] = []
    in_article: list[bool] = []
    held: Counter[int] = Counter()
    prose: list[tuple[int, int, int, int]] = []
    cards: list[tuple[int, int, int]] = []
    text: list[str] = []
    stack = [_Element("", False, 0, False, 0)]

    def flush() -> None:
        if text:
            words = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if words:
                blocks.append(words)
                marks.append([])
                in_article.append(stack[-1].inside)
                held[stack[-1].home] += len(words)
                stack[-1].parts.append(xxh3_64_intdigest(words))

    def close(element: _Element) -> None:
        if element.name not in INLINE:
            flush()
        if element.skipped or len(blocks) == element.start:
            return
        print_ = xxh3_64_intdigest(f"{element.name} {element.parts}") - (1 << 63)
        if len(stack) > 1:
            stack[-2].parts.append(print_)
        if element.name in ("html", "body", "main", "") or len(stack) > DEEPEST:
            return
        if not (element.inside and element.name in PROSE) and element.name not in INLINE:
            if element.name == "article":
                cards.append((element.start, len(blocks), print_))
                return
            if element.name in PROSE:
                prose.append((element.home, element.start, len(blocks), print_))
                return
            for mark in marks[element.start:]:
                mark.append(print_)

    # No tag ends later, so none is looked for there.
    at, last = 0, page.rfind(">") + 1
    while True:
        token = TOKENS.search(page, at, last)
        if not stack[-1].skipped:
            text.append(page[at:token.start() if token else len(page)])
        if token is None:
            break
        at = token.end()
        closing, name, attributes = token.group(1), token.group(2), token.group(3)
        if name is None:
            if token.group().startswith("<!--") and not token.group().endswith("-->"):
                at = last = len(page)
            continue
        name = name.lower()
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name == name:
                    while len(stack) > depth:
                        close(stack[-1])
                        stack.pop()
                    break
                if stack[depth].name in SCOPES and name in PROSE:
                    break
            continue
        if name not in INLINE:
            flush()
        ends = ENDS.get(name) or ({"p"} if name in ENDS_P else ())
        for depth in range(len(stack) - 1, 0, -1) if ends else ():
            if stack[depth].name in ends:
                while len(stack) > depth:
                    close(stack[-1])
                    stack.pop()
                break
            if stack[depth].name in SCOPES:
                break
        if name in VOID or attributes.endswith("/") and name not in PROSE and name not in SKIPPED and name != "div":
            continue
        top = stack[-1]
        skipped = top.skipped or name in SKIPPED or name == "header" and not top.inside or \
            name not in ("html", "body", "main") and _beside(
                attributes, BESIDE_ARTICLE if name == "article" else BESIDE_INSIDE if top.inside else BESIDE, ids=not top.inside)
        if name == "form" and not top.skipped:
            # Some sites wrap the whole page in one form.
            end = FORM_END.search(page, at)
            skipped = not HOLDS_ARTICLE.search(page, at, end.start() if end else len(page))
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            if not skipped:
                text.append(page[at:end.start() if end else len(page)])
            at = end.end() if end else len(page)
            continue
        stack.append(_Element(name, skipped, len(blocks), top.inside or name in ("article", "main") and not skipped,
                              top.home if name in PROSE else at))
    while stack:
        close(stack[-1])
        if len(stack) == 1:
            break
        stack.pop()
    marked = 2 * sum(len(x) for x, yes in zip(blocks, in_article) if yes) > sum(map(len, blocks))
    # Without a marked article, the element that holds most text by itself is the article, and its prose stays.
    own = None if marked or not held else max(held, key=held.get)
    for home, start, end, print_ in prose:
        for mark in marks[start:end] if home != own else ():
            mark.append(print_)
    # There, an element named article is a teaser or the like, which may recur.
    for start, end, print_ in cards if not marked else ():
        for mark in marks[start:end]:
            mark.append(print_)
    outside: set[int] = set()
    if marked:
        outside.update(*(mark for mark, yes in zip(marks, in_article) if not yes))
        blocks, marks = ([x for x, yes in zip(values, in_article) if yes] for values in (blocks, marks))
    return blocks, marks, xxh3_64_intdigest("\0".join(blocks)) - (1 << 63), sorted(outside)


def host_of(url: str | None) -> str:
    try:
        return (urlsplit(url or "").hostname or "").lower()
    except ValueError:
        return ""


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [blocks_of(page or "") for page in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([host_of(u) for u in batch.column(1).to_pylist()], pa.string()),
             pa.array([f[2] for f in found], pa.int64()),
             pa.array([[{"text": t, "marks": m} for t, m in zip(f[0], f[1])] for f in found],
                      pa.list_(pa.struct([("text", pa.string()), ("marks", pa.list_(pa.int64()))]))),
             pa.array([f[3] for f in found], pa.list_(pa.int64()))],
            names=["page_id", "url", "host", "article", "blocks", "outside"])


def page_templates(parsed: DataFrame) -> DataFrame:
    """``host``, ``article`` and ``template``, the hashes of its subtrees that recur on other articles of the host."""
    # What one page leaves out beside its article may stand in the text of another.
    around = F.array_union(F.flatten("blocks.marks"), "outside")
    marks = parsed.select("host", "article", F.explode(around).alias("mark")).distinct()
    recurring = marks.groupBy("host", "mark").agg(F.count("*").alias("seen")).where(F.col("seen") >= LEAST_PAGES)
    # A large host has many templates, a page only a few, so they are listed by page.
    return marks.join(recurring, ["host", "mark"]).groupBy("host", "article").agg(F.collect_list("mark").alias("template"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (with a column ``html``).

    Text blocks are in page order, joined by one space, character references
    decoded and white space inside a block made one space. A null or empty page
    gives an empty text. Pages without a usable address share one host.
    A paragraph of the article itself stays, however many pages repeat it.
    """
    parsed = stored(pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        _parse, "page_id long, url string, host string, article long, blocks array<struct<text: string, marks: array<long>>>, "
        "outside array<long>"),
        "parsed-pages")
    templates = stored(page_templates(parsed), "page-templates")
    own = F.filter("blocks", lambda b: ~F.coalesce(F.arrays_overlap(b["marks"], F.col("template")), F.lit(False)))
    text = F.concat_ws(" ", F.transform(own, lambda b: b["text"]))
    return parsed.join(templates, ["host", "article"], "left").select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
