"""Main text of web pages, told from menus, notices and other furniture by what the pages of a host have in common.

The pages of a host come from a few templates. Their token streams (tags and texts) are aligned one after another into a
wrapper, a regular expression without unions: tokens that every page has once and in the same order stay constant;
whatever differs becomes a group of slots between them, optional or repeated. Wrappers are aligned with each other in the
same way, so every page counts, however many a host has. A constant text belongs to the template, not to the article.
"""

from __future__ import annotations

import html
import json
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foglamp.llm.shingles import row_blocks
from foglamp.sources.publish import written

#: Elements that run on within a line of text, and elements without an end tag.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
FURNITURE = frozenset("aside audio button canvas datalist dialog footer form head iframe input map menu nav noscript object search select "
                      "svg template video".split())
#: Words in names, classes and roles of elements that hold none either.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies dialog discussion disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices "
    "overlay pager pagination popup promo promotion recommended related replies reply respond search share sharing sidebar signup "
    "social sponsor sponsored subscribe subscription toolbar widget".split())
ARTICLE_WORDS = frozenset("article articlebody content entry main post story".split())
#: A start tag that closes an open element of one of these kinds; every block closes an open paragraph.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
KEEP, ONLY_HEADINGS, DROP = 0, 1, 2
#: A text is part of the template if the host's pages all have it and differ in at least so many titles.
LEAST_TITLES = 8

_TAG = re.compile(
    r"""(?isx) <!--.*?(?:-->|\Z) | <(?P<raw>script|style|title|textarea|xmp)\b[^>]*> (?P<inner>.*?) (?:</(?P=raw)\b[^>]*>|\Z) | <[!?][^>]*>
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*) (?P<attributes>(?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+') | = )*+) > | <[/a-z][^>]*\Z""")
_NAMES = re.compile(r"""(?is)\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@lru_cache(maxsize=1 << 16)
def _element(tag: str, attributes: str) -> tuple[str, int, int]:
    """What an element is called in wrappers, what it keeps, and how surely it holds the article (0 to 2)."""
    names = " ".join(n.strip("\"'") for n in _NAMES.findall(attributes))
    words = {w.lower() for w in _WORDS.findall(names)} | set(re.sub("[^a-z ]", " ", names.lower()).split())
    name = ".".join([tag, *sorted(words)])
    if tag in ("html", "body"):
        return name, KEEP, 0
    if tag in FURNITURE or words & FURNITURE_WORDS or re.search(r"(?i)(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", attributes):
        return name, DROP, 0
    article = 2 if tag == "article" or "articlebody" in words else 1 if tag == "main" or words & ARTICLE_WORDS else 0
    return name, ONLY_HEADINGS if tag == "header" or words & {"header", "masthead"} else KEEP, article


def read_page(page: str) -> tuple[str, list[str], list[tuple[str, int, bool]]]:
    """Title, token stream and text blocks (text, how surely in the article, links only) of a page.

    Character references are decoded and white space is one space. Furniture has tags in the stream but no text. Broken
    markup is read as browsers do: a missing end tag ends with the element around it, a stray one is ignored.
    """
    title, tokens, blocks = "", [], []
    stack = [("", KEEP, 0)]
    pieces: list[str] = []
    linked = total = 0
    in_link = False

    def flush() -> None:
        nonlocal linked, total, in_link
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append((text, stack[-1][2], linked * 2 > total and stack[-1][0] not in HEADINGS))
            tokens.append(text)
        pieces.clear()
        linked, total, in_link = 0, 0, False

    def add(text: str) -> None:
        nonlocal linked, total
        if text and stack[-1][1] == KEEP:
            text = html.unescape(text) if "&" in text else text
            pieces.append(text)
            size = len(text.strip())
            total, linked = total + size, linked + size * in_link

    at = 0
    for m in _TAG.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        if m["raw"]:
            if m["raw"].lower() == "title" and not title:
                title = " ".join(html.unescape(m["inner"]).split())
            continue
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        inline = tag in INLINE
        if m["end"]:
            if tag == "a":
                in_link = False
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if not inline and (depth or tag == "p"):
                flush()
            if depth:
                del stack[depth:]
                if not inline:
                    tokens.append(f"</{tag}>")
            continue
        name, keeps, article = _element(tag, m["attributes"])
        if inline:
            if tag == "a":
                in_link = True
            elif tag == "br":
                add(" ")
            if keeps == KEEP or tag in VOID:
                continue
        else:
            flush()
            while len(stack) > 1 and (stack[-1][0] == "p" or stack[-1][0] in INLINE):
                stack.pop()
            while len(stack) > 1 and stack[-1][0] in CLOSES.get(tag, ()):
                stack.pop()
            tokens.append(f"<{name}>")
            if tag in VOID:
                continue
        _, outer, within = stack[-1]
        if keeps == ONLY_HEADINGS and not within:
            keeps = DROP
        if outer == ONLY_HEADINGS:
            keeps = KEEP if tag in HEADINGS and keeps == KEEP else max(keeps, outer)
        stack.append((tag, max(keeps, outer) if outer == DROP else keeps, max(article, within)))
    add(page[at:])
    flush()
    return title, tokens, blocks


def page_wrapper(page: str) -> dict:
    """The wrapper of a single page: tokens that occur once are constant, the others are groups between them."""
    title, tokens, blocks = read_page(page)
    times = Counter(tokens)
    constants, slots = [], [{}]
    for token in tokens:
        if times[token] == 1:
            constants.append(token)
            slots.append({})
        else:
            kind = _slot(token)
            slots[-1][kind] = 1 + (kind in slots[-1])
    chars = [sum(len(b[0]) for b in blocks if b[1] >= level) for level in range(3)]
    return {"constants": constants, "slots": slots, "titles": [title or (blocks[0][0] if blocks else "")], "chars": chars}


def _slot(token: str) -> str:
    return token if token.startswith("<") else "#text"


def aligned(a: dict, b: dict) -> dict:
    """The wrapper of all pages of two wrappers.

    Keeps the longest series of constants that both have in the same order. The others fall into the groups between them:
    a group lists what may stand there, with 2 for what may stand there more than once.
    """
    places = {token: k for k, token in enumerate(b["constants"])}
    # Longest rising series: for every length, the least place that one of that length ends with.
    least, chain, before = [], [], {}
    for i, token in enumerate(a["constants"]):
        j = places.get(token)
        if j is None:
            continue
        k = bisect_left(least, j)
        least[k:k + 1], chain[k:k + 1] = [j], [i]
        before[i] = (chain[k - 1] if k else None, j)
    pairs, i = [], chain[-1] if chain else None
    while i is not None:
        pairs.append((i, before[i][1]))
        i = before[i][0]
    pairs.reverse()
    slots = []
    for (i, j), (x, y) in zip([(-1, -1), *pairs], [*pairs, (len(a["constants"]), len(b["constants"]))]):
        group: dict = {}
        for wrapper, start, end in ((a, i, x), (b, j, y)):
            own: dict = {}
            for part in [*wrapper["slots"][start + 1:end + 1], *({_slot(t): 1} for t in wrapper["constants"][start + 1:end])]:
                for kind, often in part.items():
                    own[kind] = 2 if kind in own else often
            for kind, often in own.items():
                group[kind] = max(often, group.get(kind, 1))
        slots.append(group)
    return {"constants": [a["constants"][i] for i, _ in pairs], "slots": slots,
            "titles": sorted({*a["titles"], *b["titles"]})[:LEAST_TITLES], "chars": [x + y for x, y in zip(a["chars"], b["chars"])]}


def expression(wrapper: dict) -> str:
    """A wrapper as text: constants, and groups of what may stand between them, with ``+`` if it may do so repeatedly."""
    group = lambda slots: "".join(f"({' '.join(f'{k}?' for k in sorted(slots))}){'+' if max(slots.values()) > 1 else ''}" if slots else "")
    return "".join(g + c for g, c in zip(map(group, wrapper["slots"]), [*wrapper["constants"], ""]))


def _page_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host among a task's pages."""
    found: dict = {}
    for batch in batches:
        for host, page in zip(*(c.to_pylist() for c in batch.columns)):
            new = page_wrapper(page)
            found[host] = aligned(found[host], new) if host in found else new
    yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(map(json.dumps, found.values()), pa.string())], ["host", "wrapper"])


def _merged_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wrappers of equal hosts, which follow each other, as one."""
    host = wrapper = None
    for batch in batches:
        done = []
        for name, text in zip(*(batch.column(c).to_pylist() for c in ("host", "wrapper"))):
            new = json.loads(text)
            if wrapper is not None and name == host:
                wrapper = aligned(wrapper, new)
            else:
                if wrapper is not None:
                    done.append((host, json.dumps(wrapper)))
                host, wrapper = name, new
        yield _wrapper_rows(done)
    yield _wrapper_rows([] if wrapper is None else [(host, json.dumps(wrapper))])


def _wrapper_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in (0, 1)], ["host", "wrapper"])


def wrappers(pages: DataFrame, host: Column) -> DataFrame:
    """(host, wrapper as JSON) over all pages (html). A null host is the empty one, a null page is empty.

    Tasks align their own pages first. What they found for a host is merged in two steps, so that no task sees more than a
    share of a very large host.
    """
    own = pages.select(F.coalesce(host, F.lit("")).alias("host"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).mapInArrow(
        _page_wrappers, "host string, wrapper string")
    for salt in (F.pmod(F.xxhash64("wrapper"), F.lit(64)), F.lit(0)):
        own = own.withColumn("salt", salt).repartition("host", "salt").sortWithinPartitions("host", "salt").mapInArrow(
            _merged_wrappers, "host string, wrapper string")
    return own


def host_of(url: Column) -> Column:
    """Host of an address, in lower case, without user and port."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


@lru_cache(maxsize=1024)
def _rules(wrapper: str | None) -> tuple[frozenset, int]:
    """Texts that belong to the template, and how surely a block must lie in the article."""
    if wrapper is None:
        return frozenset(), 0
    known = json.loads(wrapper)
    texts = [t for t in known["constants"] if not t.startswith("<")] if len(known["titles"]) >= LEAST_TITLES else []
    return frozenset(texts), max(level for level in range(3) if known["chars"][level] * 2 >= known["chars"][0])


def article_text(page: str, wrapper: str | None = None) -> str:
    """The article's blocks, a line for each."""
    template, level = _rules(wrapper)
    blocks = [b for b in read_page(page)[2] if b[0] not in template]
    inside = [text for text, within, _ in blocks if within >= level]
    # Outside of any marked article, blocks that are links lead elsewhere. A page of another make than its host's is read whole.
    return "\n".join(inside if level and inside else [text for text, within, links in blocks if within or not links])


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in row_blocks(batch, "html"):
            texts = [article_text(page or "", wrapper) for page, wrapper in zip(*(part.column(c).to_pylist() for c in ("html", "wrapper")))]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page (page_id, url, html): the main text, empty if there is none.

    Pages without url share the empty host. Null pages are empty, repeated rows stay, other columns are ignored.
    """
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")).withColumn(
        "host", F.coalesce(host_of(F.col("url")), F.lit("")))
    # Extraction needs only constant texts and sizes; the groups between them stay behind.
    known = written(wrappers(pages, host_of(F.col("url"))).select("host", F.to_json(F.from_json(
        "wrapper", "constants array<string>, titles array<string>, chars array<long>")).alias("wrapper")))
    return rows.join(known, "host", "left").select("page_id", "url", "html", "wrapper").mapInArrow(
        _extracted, f"page_id {dict(rows.dtypes)['page_id']}, url string, text string")


def corpus_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages with its length."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
