"""The main text of web pages, without what the pages of a host share around it.

Markup that names its part decides first: an article or main element holds the text,
and menus, footers, sidebars, forms, notices, adverts and comments are no part of it. On pages that
name no main part, repetition decides. The words outside main parts of all pages of a host are one
stream, and its suffixes are grouped by their first words, as they stand together in a suffix
array. A group from several different pages is a long shared substring; blocks that such substrings
cover are boilerplate, and the unique blocks between them stay.

Only the order of suffixes up to their first ``SHARED`` words matters, so each group is one key of an
aggregation, and a host of any size is spread over the cluster.

Defined cases: null and empty pages have an empty text; a page cut off anywhere keeps the
text up to there; without a url a page is compared with none; pages with the same words count as one, and
a page that would lose everything is a copy and keeps everything; repeated rows each get their result.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.llm.storage import stored
from tradewire.sources.tables import read_table

SHARED = 8  # words of the shortest shared substring
PAGES = 3  # different pages of a host that share it at least

# Elements whose content is no text of the page.
_SKIPPED = "script|style|title|template|noscript|textarea|select|svg|math|iframe|object|audio|video|canvas"
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that do not end the block of text they stand in.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt s samp small span "
                    "strike strong sub sup time tt u var wbr img br".split())
_MAIN = frozenset(["article", "main"])
_ASIDE = frozenset("nav footer aside form menu dialog button".split())
# Words in class, id and role that name a part beside the text.
_NAMES = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar nav navigation navbar menu "
                   "breadcrumb breadcrumbs footer cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe subscription "
                   "signup login share sharing social related recommended comment comments reply replies disqus pagination search widget toolbar "
                   "contentinfo complementary".split())
_HEADS = frozenset(["header", "masthead"])  # parts beside the text only outside of it
_TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)|<(?P<raw>{_SKIPPED})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*(?:>|\Z)
                         |<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^'">])*+|[^>]*)(?:>|\Z)""", re.I | re.S | re.X)
_CALLED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_TEXT, _OPEN, _BESIDE = 2, 1, 0  # the main part, parts without a name, named parts beside the text


def _names(attributes: str) -> set[str]:
    """The words of an element's class, id and role; "has-sidebar" and the like say nothing about the element itself."""
    called = " ".join(a or b or c for a, b, c in _CALLED.findall(attributes)).lower().split()
    return {word for name in called if not name.startswith(("has-", "with-", "no-", "is-")) for word in re.split(r"[^a-z]+", name)}


def _part(tag: str, attributes: str, around: int) -> int:
    """The part that an element opens within a part."""
    names = _names(attributes) if "=" in attributes else ()
    if tag in _ASIDE or (tag in _HEADS and around != _TEXT):
        return _BESIDE
    if tag in _MAIN:
        return _BESIDE if not {"comment", "comments", "reply"}.isdisjoint(names) else _TEXT
    if tag not in ("html", "body") and names and (not _NAMES.isdisjoint(names) or (around != _TEXT and not _HEADS.isdisjoint(names))):
        return _BESIDE
    return around


def page_blocks(html: str) -> list[tuple[int, str]]:
    """The blocks of text of a page in order, each with its part."""
    blocks, pieces = [], []
    part, sealed = _OPEN, False  # sealed: nothing below belongs to the text again
    path: list[tuple[str, int, bool]] = []  # open elements with the part they stand in, and whether it is sealed
    count: dict[str, int] = {}

    def end_block() -> None:
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append((part, text))
        pieces.clear()

    def leave(tag: str) -> None:
        nonlocal part, sealed
        while True:
            name, part, sealed = path.pop()
            count[name] -= 1
            if name == tag:
                return

    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            pieces.append(unescape(html[at:token.start()]))
        at = token.end()
        tag = token["tag"]
        if tag is None:
            if token["raw"]:
                pieces.append(" ")
            continue
        tag = tag.lower()
        if tag == "br":
            pieces.append(" ")
        if tag not in _INLINE:
            end_block()
            if count.get("p") and not token["close"]:
                leave("p")  # a new block ends an open paragraph
        if token["close"]:
            if count.get(tag):
                if tag in _INLINE and pieces:
                    inner = part
                    leave(tag)
                    if part != inner:
                        part, outer = inner, part
                        end_block()
                        part = outer
                else:
                    leave(tag)
        elif tag not in _VOID and not token["rest"].endswith("/"):
            inner = part if sealed else _part(tag, token["rest"], part)
            if inner != part:
                end_block()
            path.append((tag, part, sealed))
            count[tag] = count.get(tag, 0) + 1
            part, sealed = inner, sealed or (inner == _BESIDE and (tag in _ASIDE or part == _TEXT or tag in _MAIN))
    pieces.append(unescape(html[at:]))
    end_block()
    return blocks


def _parse(column: pa.Array) -> pa.Array:
    """For each page its main text (null if no part is named so) and the blocks outside of it."""
    rows = []
    for html in column:
        blocks = page_blocks(html.as_py() or "")
        text = [t for part, t in blocks if part == _TEXT]
        rows.append({"main": " ".join(text) if text else None,
                     "rest": [{"text": t, "beside": part == _BESIDE} for part, t in blocks if part != _TEXT]})
    return pa.array(rows, _PARSED)


_PARSED = pa.struct([("main", pa.string()), ("rest", pa.list_(pa.struct([("text", pa.string()), ("beside", pa.bool_())])))])


def _unique_blocks(rest: pa.Array, covered: pa.Array) -> pa.Array:
    """The blocks without a name of which shared substrings, given by the numbers of their first words, cover less than half."""
    texts = []
    for blocks, starts in zip(rest.to_pylist(), covered.to_pylist()):
        shared = {at + k for at in starts or () for k in range(SHARED)}
        word, unnamed, unique = 0, [], []
        for block in blocks or ():
            end = word + len(block["text"].split(" "))
            if not block["beside"]:
                unnamed.append(block["text"])
                if 2 * sum(w in shared for w in range(word, end)) < end - word:
                    unique.append(block["text"])
            word = end
        texts.append(" ".join(unique or unnamed))
    return pa.array(texts, pa.string())


def _suffixes(pages: DataFrame) -> DataFrame:
    """(_host, _page, at, start): each suffix of the words outside main parts, by a hash of its first words."""
    words = F.split(F.array_join("_rest.text", " "), " ")
    streams = pages.where("_host is not null").dropDuplicates(["_host", "_page"]).select("_host", "_page", words.alias("words"))
    starts = F.transform(F.sequence(F.lit(1), F.size("words") - SHARED + 1), lambda i: F.xxhash64(F.slice("words", i, SHARED)))
    return streams.where(F.size("words") >= SHARED).select("_host", "_page", F.posexplode(starts).alias("at", "start"))


def host_of(url: Column) -> Column:
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html and any others) with ``text``, the main text, in place of ``html``.

    White space within a block becomes one space, and blocks are joined by one.
    """
    kept = [c for c in pages.columns if c not in ("html", "text")]
    parsed = stored(pages.withColumn("_parsed", F.arrow_udf(_parse, "main string, rest array<struct<text:string,beside:boolean>>")("html")).select(
        *kept, host_of(F.col("url")).alias("_host"), F.col("_parsed.main").alias("_main"), F.col("_parsed.rest").alias("_rest"))
        .withColumn("_page", F.xxhash64("_main", "_rest")))
    unnamed = parsed.where("_main is null")
    suffixes = _suffixes(parsed)
    shared = suffixes.groupBy("_host", "start").agg(F.count_distinct("_page").alias("pages")).where(F.col("pages") >= PAGES)
    covered = (_suffixes(unnamed).join(shared, ["_host", "start"], "left_semi")
               .groupBy("_host", "_page").agg(F.collect_list("at").alias("_covered")))
    unique = F.arrow_udf(_unique_blocks, "string")("_rest", "_covered")
    return parsed.where("_main is not null").select(*kept, F.col("_main").alias("text")).union(
        unnamed.join(covered, ["_host", "_page"], "left").select(*kept, unique.alias("text")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored page and its length."""
    return extract_main_text(read_table(spark, root, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
