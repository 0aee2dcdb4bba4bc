"""Main text of web pages through site style trees.

The DOMs of one host are merged into a tree of branches (element paths with
their classes).  A branch matters as far as its layout (presentation) and its
text (content) vary between the pages: the normalised entropy of either is
near 1 for articles and near 0 for what the site prints on every page.
Branches of low importance are removed, beside those that their element or
class name marks as menu, advert, notice, form or comment.  What stands in an
article or main element stays, even if headings or cells repeat on the site,
and pages with the same text count once, so a page with many addresses stays.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.host_trust import url_host
from carelake.llm.storage import Scratch

# Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup, up to their own end tag.
RAW = frozenset("script style textarea title noscript template iframe noembed noframes xmp".split())
# Elements that never hold the article.
SIDE_ELEMENTS = frozenset("head nav aside footer form menu dialog button select option svg canvas audio video object map search".split())
# Names in a class, id or role that mark such a part, alone or with a prefix or suffix (site-footer, ad_slot).
SIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer "
    "masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion related replies respond share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?][^>]*+>|<[a-zA-Z][^>]*+>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPLIT = re.compile(r"[^a-z]+")
# Elements that hold the article, whatever their classes say about the page.
MAIN_ELEMENTS = frozenset(("html", "body", "main", "article"))
# First and last words of names that tell what a page or an element has, not what it is (has-sidebar, comments-open).
_STATE = re.compile(r"(?:^|\s)(?:has|no|with|without|is|hide|show)[-_][^\s]*|[^\s]*[-_](?:open|closed|enabled|disabled|hidden|visible|on|off)(?=\s|$)")
# An open element of these kinds ends when one of the same kind begins.
_SIBLINGS = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


@dataclass(frozen=True)
class Importance:
    """When a branch of a site counts as unimportant."""

    # Occurrences of a branch on a host from which its entropy says something.
    min_seen: int = 20
    presentation_share: float = 0.2
    min_importance: float = 0.3


@dataclass
class _Element:
    tag: str
    path: str
    # Whether it is a side part: by an element's kind, or only by a name.
    side: bool
    named: bool
    article: bool
    first: int
    children: list[str]


@dataclass
class Branch:
    """One element of a page: a hash of its path, its layout, and the range of blocks below it."""

    path: str
    layout: str
    first: int
    last: int


def parse_page(page: str) -> tuple[list[tuple[str, str, bool]], list[Branch]]:
    """Blocks (text, path, whether inside an article) of a page without its side parts, and its branches."""
    blocks: list[tuple[str, str, bool]] = []
    branches: list[Branch] = []
    stack = [_Element("", "", False, False, False, 0, [])]
    words: list[str] = []
    at = 0
    found_article = False

    def close_block() -> None:
        text = " ".join(html.unescape("".join(words)).split()) if words else ""
        words.clear()
        if text:
            blocks.append((text, stack[-1].path, stack[-1].article))

    def pop() -> None:
        done = stack.pop()
        if not done.side and done.first < len(blocks):
            branches.append(Branch(done.path, " ".join(done.children), done.first, len(blocks)))

    while True:
        tag = _TAG.search(page, at)
        if not stack[-1].side:
            words.append(page[at : tag.start() if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in VOID or name == "br":
            if name == "hr":
                close_block()
            elif name == "br" and not stack[-1].side:
                words.append(" ")
            continue
        if tag[1]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == name), 0)
            if depth:
                close_block()
                while len(stack) > depth:
                    pop()
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name not in BLOCKS and name not in SIDE_ELEMENTS and not stack[-1].side:
            marked = _NAMES.search(tag[3]) if tag[3] else None
            if not marked or not _is_side(tag[3]):
                continue  # markup inside a line
        close_block()
        ends = _SIBLINGS.get(name, ())
        while ends and stack[-1].tag in ends:
            pop()
        above = stack[-1]
        marks = " ".join(sorted(w for found in _NAMES.findall(tag[3]) for w in _SPLIT.split("".join(found).lower()) if w)) if tag[3] else ""
        main = name in MAIN_ELEMENTS
        if name in ("article", "main") and not found_article and not any(e.side and not e.named for e in stack):
            # What holds the page's article is no side part, whatever it is called.
            found_article = True
            for e in stack:
                e.side = e.named = False
        side = name in SIDE_ELEMENTS or (name == "header" and not above.article)
        named = not main and bool(marks) and _is_side(tag[3])
        if not above.children or above.children[-1] != name:
            above.children.append(name)
        path = xxhash.xxh64_hexdigest(f"{above.path}/{name}.{marks}")
        stack.append(_Element(name, path, above.side or side or named, not side and (named or above.named), above.article or name in ("article", "main"), len(blocks), []))
    close_block()
    while len(stack) > 1:
        pop()
    return blocks, branches


def _is_side(attributes: str) -> bool:
    """Whether a class, id or role names a side part."""
    return any(not SIDE_NAMES.isdisjoint(_SPLIT.split(_STATE.sub(" ", "".join(found).lower()))) for found in _NAMES.findall(attributes))


def main_text(page: str, unimportant: frozenset[str] = frozenset()) -> str:
    """Blocks of the article joined by an empty line; ``unimportant`` names paths of branches to leave out."""
    blocks, branches = parse_page(page)
    gone: set[int] = set()
    if unimportant:
        for b in branches:
            if b.path in unimportant:
                gone.update(range(b.first, b.last))
    within = any(article for _, _, article in blocks)
    return "\n\n".join(text for k, (text, _, article) in enumerate(blocks) if article >= within and (article or k not in gone))


def branch_signatures(pages: DataFrame) -> DataFrame:
    """How often each layout and each text of a branch occurs on a host's distinct pages: ``host``, ``path``, ``kind``, ``signature``, ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ends, found = [], [0], []
            for page in batch.column("html"):
                blocks, branches = parse_page(page.as_py() or "")
                texts.append(xxhash.xxh64_intdigest("\n".join(text for text, _, _ in blocks)) >> 1)
                for b in branches:
                    text = "\n".join(blocks[k][0] for k in range(b.first, b.last))
                    found.append((b.path, xxhash.xxh64_intdigest(b.layout) >> 1, xxhash.xxh64_intdigest(text) >> 1))
                ends.append(len(found))
            columns = [pa.array(c, t) for c, t in zip(list(zip(*found)) or [[], [], []], (pa.string(), pa.int64(), pa.int64()))]
            branches = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["path", "layout", "text"]))
            yield pa.record_batch([batch.column("host"), pa.array(texts, pa.int64()), branches], names=["host", "page", "branches"])

    parsed = pages.select("host", "html").mapInArrow(run, "host string, page long, branches array<struct<path:string,layout:long,text:long>>")
    distinct = parsed.groupBy("host", "page").agg(F.max("branches").alias("branches")).select("host", F.explode("branches").alias("b"))
    signatures = F.posexplode(F.array("b.layout", "b.text")).alias("kind", "signature")
    return distinct.select("host", "b.path", signatures).groupBy("host", "path", "kind", "signature").agg(F.count("*").alias("n"))


def unimportant_branches(pages: DataFrame, how: Importance = Importance()) -> DataFrame:
    """Paths of low importance of each host: ``host``, ``paths``."""
    totals = branch_signatures(pages).groupBy("host", "path", "kind").agg(F.sum("n").alias("seen"), F.sum(F.col("n") * F.log("n")).alias("inner"))
    entropy = (F.log("seen") - F.col("inner") / F.col("seen")) / F.log("seen")
    share = F.when(F.col("kind") == 0, how.presentation_share).otherwise(1 - how.presentation_share)
    return (
        totals.where(F.col("seen") >= how.min_seen)
        .groupBy("host", "path")
        .agg(F.sum(share * entropy).alias("importance"))
        .where(F.col("importance") < how.min_importance)
        .groupBy("host")
        .agg(F.collect_list("path").alias("paths"))
    )


def extract_main_text(pages: DataFrame, how: Importance = Importance()) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  A null or textless page gives an empty text.  Pages without a
    host are merged as one site.
    """
    scratch = Scratch(pages.sparkSession, "style")
    hosted = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), url_host(F.col("url")).alias("host"))
    low = scratch.store(unimportant_branches(hosted, how))
    fields = [f for f in hosted.schema.fields if f.name in ("page_id", "url")]
    schema = hosted.select("page_id", "url").schema.add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", frozenset(paths or ())) for page, paths in zip(batch.column("html"), batch.column("paths").to_pylist())]
            yield pa.record_batch([*(batch.column(f.name) for f in fields), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return hosted.join(low, "host", "left").select("page_id", "url", "html", "paths").mapInArrow(run, schema)
