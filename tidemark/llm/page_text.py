"""The main text of web pages, by what the pages of a host have in common.

Pages of one host come from one template. Its tokens are opening tags, told apart by the
elements around them, and pieces of text, told apart by element and place. Tokens that
occur equally often on every page form a class, found here by one hash sum of each token's
occurrence vector. A class that spans enough pages and holds tags is part of the
template, and its elements nest as the tags do. What the template leaves open are slots.
The article is the slot that the markup names as such, or else the innermost one with
most of the host's running text. Menus, adverts, comments and the like are left out by
element and class names, and texts of the template wherever they stand.
"""

from __future__ import annotations

import html
import re
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.lineage import checkpointed
from tidemark.llm.url_reputation import url_host

LEAST_PAGES = 10  # different pages of a host that a template is deduced from
SLOT_SHARE = 0.6  # of a host's running text in its main slot
MAX_BROADCAST_HOSTS = 20_000
_SALTS = 32

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|textarea|title|iframe|noembed|xmp)\b[^>]*>.*?(?:</(?P=raw)\b[^>]*(?:>|\Z)|\Z)
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')|=)*+)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAMING = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements that stand within a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base col embed hr input link meta param source track".split())
# Open elements that end where one of the named ones begins.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
# Elements that never hold an article's text.
_OTHER = frozenset("head nav footer aside form button select dialog menu noscript template svg math object audio video canvas".split())
# Words in class names and the like that mark such elements.
_OTHER_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alerts banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notices pager pagination "
    "popup promo promotion related respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_HEADER_WORDS = frozenset("header masthead topbar".split())  # part of the article when inside it
_NEGATIONS = frozenset("has no with without".split())


class Text(NamedTuple):
    """One block of text, with the marks of the elements around it, outermost first."""

    text: str
    elements: tuple[int, ...]
    linked: int  # characters in links
    article: bool  # in an element that the markup names as the article
    other: bool  # in a menu, advert, form, comment, ...


class _Element(NamedTuple):
    name: str
    path: int  # mark of the element and those around it
    article: bool
    other: bool


def _mark(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _opened(name: str, rest: str, parent: _Element) -> _Element:
    names = " ".join("".join(found) for found in _NAMING.findall(rest)).lower() if "=" in rest else ""
    words = re.split(r"[^a-z]+", names)
    cues = {w for before, w in zip(["", *words], words) if before not in _NEGATIONS}
    other = parent.other or name in _OTHER
    if name not in ("html", "body", "article", "main"):
        other |= bool(cues & _OTHER_WORDS) or (not parent.article and (name == "header" or bool(cues & _HEADER_WORDS)))
    elif name == "article":
        other |= bool(cues & {"comment", "related"})
    article = parent.article or (not other and (name in ("article", "main") or bool(cues & {"articlebody", "main"} and name != "body")))
    return _Element(name, _mark(f"{parent.path}/{name}.{names}"), article, other)


def texts_of(page: str) -> list[Text]:
    """The blocks of text of a page, in order; markup may be broken or end early."""
    stack = [_Element("", 0, False, False)]
    blocks, parts, linked, in_link = [], [], 0, False

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                around = tuple(e.path for e in stack[1:])
                blocks.append(Text(text, around, linked, stack[-1].article, stack[-1].other))
            parts.clear()
        linked = 0

    at = 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > at:
            parts.append(page[at : markup.start()])
            linked += (markup.start() - at) * in_link
        at = markup.end()
        name = (markup["name"] or "").lower()
        if name in _INLINE:
            if name == "a":
                in_link = not markup["end"]
            elif name == "br":
                parts.append(" ")
        elif name:
            end_block()
            if name in _EMPTY:
                continue
            if markup["end"]:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].name == name), None)
                if depth is not None:
                    del stack[depth:]
                    in_link = False
            else:
                if stack[-1].name == "p" or name in _ENDED_BY.get(stack[-1].name, ()):
                    stack.pop()
                stack.append(_opened(name, markup["rest"], stack[-1]))
    parts.append(page[at:])
    end_block()
    return blocks


def _places(blocks: list[Text]) -> list[tuple[int, int]]:
    """Marks of each text with its element and place, counted from the first and from the last text there."""
    inside: dict[tuple[int, ...], list[int]] = {}
    for k, block in enumerate(blocks):
        inside.setdefault(block.elements, []).append(k)
    marks = [(0, 0)] * len(blocks)
    for elements, members in inside.items():
        for k, block in enumerate(members):
            own = f"{elements[-1] if elements else 0} {blocks[block].text}"
            marks[block] = (_mark(f"{k} {own}"), _mark(f"{k - len(members)} {own}"))
    return marks


def _tokens(batches):
    """For each page its tokens: kind, mark, depth, running text inside, and share in the occurrence vector."""
    for batch in batches:
        rows = []
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            page_mark = _mark(page)
            rows.append((host, "page", page_mark, 0, 0, 0))
            blocks = texts_of(page)
            found: dict[tuple[str, int], list[int]] = {}  # depth, running text, occurrences
            for block, places in zip(blocks, _places(blocks)):
                running = 0 if block.other or 2 * block.linked > len(block.text) else len(block.text)
                for depth, element in enumerate(block.elements):
                    token = found.setdefault(("tag", element), [depth, 0, 0])
                    token[1] += running
                    token[2] += 1
                for place in places:
                    found.setdefault(("text", place), [0, 0, 0])[2] += 1
            for (kind, token), (depth, running, times) in found.items():
                # Texts stand for one occurrence; elements that stand around all texts do as well.
                times = 1 if kind == "text" or times == len(blocks) else times
                rows.append((host, kind, token, depth, running, _mark(f"{page_mark} {times}") & 0xFFFFFFFF))
        columns = list(zip(*rows)) if rows else [()] * 6
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["host", "kind", "token", "depth", "running", "vector"]
        )


def templates(pages: DataFrame) -> DataFrame:
    """One row per host with a template: the marks of its texts, and its main slot.

    ``pages`` has ``host`` (a number) and ``html``. Only tokens on half of a host's pages
    or more are kept, so a template is no longer than two pages.
    """
    schema = "host bigint, kind string, token bigint, depth int, running bigint, vector bigint"
    tokens = pages.select("host", "html").mapInArrow(_tokens, schema)
    counted = tokens.groupBy("host", "kind", "token").agg(
        F.count("*").alias("pages"), F.max("depth").alias("depth"), F.sum("running").alias("running"), F.sum("vector").alias("vector")
    )
    counted = checkpointed(counted.where((F.col("kind") == "page") | (F.col("pages") >= LEAST_PAGES)))
    hosts = counted.where("kind = 'page'").groupBy("host").agg(F.sum("pages").alias("all"), F.count("*").alias("different"))
    hosts = hosts.where(F.col("different") >= LEAST_PAGES)
    frequent = counted.where("kind <> 'page'").join(hosts, "host").where(2 * F.col("pages") >= F.col("all"))
    classes = frequent.groupBy("host", "pages", "vector").agg(
        F.collect_list(F.when(F.col("kind") == "text", F.col("token"))).alias("texts"),
        F.collect_list(F.when(F.col("kind") == "tag", F.struct("depth", "token", "running"))).alias("tags"),
    )
    whole = classes.where(F.size("tags") > 0).groupBy("host")
    found = whole.agg(F.flatten(F.collect_list("texts")).alias("texts"), F.flatten(F.collect_list("tags")).alias("tags"))
    most = F.array_max(F.transform("tags", lambda t: t["running"]))
    slots = F.filter("tags", lambda t: t["running"] >= SLOT_SHARE * F.col("most"))
    return found.withColumn("most", most).select("host", "texts", F.array_max(slots)["token"].alias("slot"))


def main_text(page: str, template_texts: frozenset[int] = frozenset(), slot: int | None = None) -> str:
    """The article of a page: its blocks, joined by an empty line."""
    blocks = texts_of(page)
    fixed = [bool(template_texts.intersection(places)) for places in _places(blocks)] if template_texts else [False] * len(blocks)
    named = any(b.article and not b.other for b in blocks)
    placed = not named and any(slot in b.elements for b in blocks)
    return "\n\n".join(
        b.text
        for b, template in zip(blocks, fixed)
        if not b.other
        and not template
        and (b.article if named else 2 * b.linked <= len(b.text) and (not placed or slot in b.elements))
    )


def _extracted(pages: pa.Array, texts: pa.Array, slots: pa.Array) -> pa.Array:
    known: dict[tuple, frozenset] = {}
    result = []
    for page, own, slot in zip(pages, texts, slots):
        own = tuple(own.as_py() or ())
        result.append(main_text(page.as_py() or "", known.setdefault(own, frozenset(own)), slot.as_py()))
    return pa.array(result, pa.string())


def with_main_text(pages: DataFrame, *, url: str = "url", page: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each in a column ``into``, which replaces one of that name.

    Null and empty pages have an empty text. Pages without a host, and those of hosts with
    fewer than ``LEAST_PAGES`` different pages, are read by their markup alone. Repeated
    rows each get their text.
    """
    host = F.when(url_host(url) != "", F.xxhash64(url_host(url)))
    hosted = pages.select(host.alias("host"), F.col(page).alias("html")).where("host is not null and html is not null")
    found = checkpointed(templates(hosted)).select(F.col("host").alias("__host"), F.col("texts").alias("__texts"), F.col("slot").alias("__slot"))
    rows = pages.withColumn("__of", host)
    if found.count() <= MAX_BROADCAST_HOSTS:
        joined = rows.join(F.broadcast(found), F.col("__of") == F.col("__host"), "left")
    else:  # pages of a large host are dealt to several tasks, each with a copy of the template
        salted = found.withColumn("__deal", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
        deal = F.pmod(F.xxhash64(F.col(page), F.col(url)), F.lit(_SALTS))
        joined = rows.join(salted, (F.col("__of") == F.col("__host")) & (deal == F.col("__deal")), "left")
    text = F.arrow_udf(_extracted, "string")(F.col(page), "__texts", "__slot")
    return joined.withColumn(into, text).select(*[c for c in pages.columns if c != into], into)
