"""Extract the main text of web pages.

Pages are read into blocks of text. Blocks outside a page's article are
compared across the pages of its host: their tokens are joined into one
stream, a suffix array brings equal passages together, and passages that stand
on several pages are boilerplate. They are cut out of the blocks, and unique
runs stay. Markup that never holds article text, such as menus, forms or
scripts, is left out in any case, and text inside an explicit article element
counts as content even where other pages repeat it.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from html import unescape
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clustermart.llm.common import rows_of, stored
from clustermart.session import table_path

#: Pages whose suffix array is built at once; hosts with more pages are split.
SHARD_PAGES = 2_000
#: Tokens that a repeated passage has at least: a power of two.
PASSAGE = 8
#: Pages on which a passage must stand to be boilerplate.
REPEATED_ON = 3
#: Hosts split into shards that are broadcast, at most; more are joined by a shuffle.
BROADCAST_HOSTS = 200_000

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+>)""", re.DOTALL
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

# Elements whose content is no text, elements that never hold the article, and elements that end a block.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "object"}
CHROME = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
BLOCKS = set(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
ARTICLE = {"article", "main"}
# Elements that end an open one of the first set when they open, unless one of the second stands between.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

# Words in class, id or role that mark menus, notices, adverts, sidebars and reader comments, and words that may
# stand beside them. A name with any other word, such as "notice-period", marks nothing.
CHROME_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer header menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar "
    "social sponsor sponsored subscribe".split()
)

BESIDE_CHROME = set(
    "area article bar body bottom box button buttons container content entry global google icons inner item items left "
    "links list main mobile outer page panel post posts primary reader right secondary section site slot thread top "
    "unit user widget wrap wrapper".split()
)

PLAIN, INSIDE = 0, 1


def _is_chrome(name: str, rest: str, in_article: bool) -> bool:
    if name in CHROME and not (name == "header" and in_article):
        return True
    if name in ("body", "html") or "=" not in rest:
        return False
    for own in " ".join("".join(m) for m in NAMED.findall(rest)).lower().split():
        words = set(re.findall("[a-z]+", own))
        marks = words & CHROME_NAMES
        if in_article:
            marks.discard("header")  # it holds the article's title
        if marks and words <= CHROME_NAMES | BESIDE_CHROME:
            return True
    return False


def _implicit_end(opened: list[str], name: str) -> int:
    """The place in ``opened`` of the outermost element that an opening ``name`` ends without a closing tag, or -1."""
    end = -1
    if name in BLOCKS:
        k = len(opened) - 1
        while k >= 0 and opened[k] not in BLOCKS and opened[k] != "head":
            k -= 1
        if k >= 0 and opened[k] in ("p", "head"):
            end = k
    if name in SIBLINGS:
        siblings, parents = SIBLINGS[name]
        for k in range(len(opened) - 1, -1, -1):
            if opened[k] in siblings:
                return k
            if opened[k] in parents or opened[k] in ARTICLE:
                break
    return end


def _lacks_end(html: str, name: str) -> bool:
    """Whether a page opens more elements of a name than it closes."""
    tags = [t[1] for t in TAG.finditer(html) if (t[2] or "").lower() == name and not (t[3] or "").endswith("/>")]
    return 2 * tags.count("/") < len(tags)


def blocks_of(html: str | None) -> list[tuple[str, int]]:
    """The text blocks of a page with whether they stand inside an article element, without chrome.

    Pages with an article element also return blocks outside it, as ``PLAIN``.
    """
    html = html or ""
    html, rest_of_page = html[: html.rfind(">") + 1], html[html.rfind(">") + 1 :]  # no tag ends in the rest
    found: list[tuple[str, int]] = []
    text: list[str] = []
    opened: list[str] = []
    places: dict[str, list[int]] = defaultdict(list)  # where in ``opened`` each name stands
    lacking: dict[str, bool] = {}
    articles = at = 0
    skip = -1  # the place in ``opened`` of the element that is left out

    def close() -> None:
        if block := " ".join(unescape("".join(text)).split()):
            found.append((block, INSIDE if articles else PLAIN))
        text.clear()

    def leave(k: int) -> None:
        nonlocal articles, skip
        articles -= sum(x in ARTICLE for x in opened[k:])
        for x in opened[k:]:
            places[x].pop()
        del opened[k:]
        if k <= skip:
            skip = -1

    while tag := TAG.search(html, at):
        if skip < 0:
            text.append(html[at : tag.start()])
        at = tag.end()
        ends, name, rest = tag[1], (tag[2] or "").lower(), tag[3] or ""
        if not name:
            if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
                rest_of_page = ""  # an unclosed comment
            continue
        if name in RAW and not ends and not rest.endswith("/>"):
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(html, at)
            if not end:
                rest_of_page = ""
            at = end.end() if end else len(html)
            continue
        if skip < 0:
            if name in BLOCKS:
                close()
            elif name == "br":
                text.append(" ")
        if ends:
            if places[name] and (name in BLOCKS or (skip >= 0 and name == opened[skip])):
                k = places[name][-1]
                later = [places[x][bisect(places[x], k)] for x in ARTICLE if places[x] and places[x][-1] > k]
                # A stray closing tag does not end the article.
                if name in ARTICLE or not later or 0 <= skip <= min(later):
                    leave(k)
            continue
        if opened and (k := _implicit_end(opened, name)) >= 0:
            leave(k)
        if skip >= 0 and name in ARTICLE and ARTICLE.isdisjoint(opened[:skip]) and not _is_chrome(name, rest, False):
            left_out = opened[skip]
            if left_out not in lacking:
                lacking[left_out] = left_out in ("nav", "header") or _lacks_end(html, left_out)
            if lacking[left_out]:
                leave(skip)  # an unclosed menu or advert does not swallow the article
        if name in VOID or rest.endswith("/>"):
            continue
        if skip < 0 and _is_chrome(name, rest, articles > 0):
            close()
            skip = len(opened)
        elif name not in BLOCKS and (skip < 0 or name != opened[skip]):
            continue
        places[name].append(len(opened))
        opened.append(name)
        articles += name in ARTICLE
    if skip < 0:
        text.append(html[at:] + rest_of_page.split("<!--")[0])
    close()
    return found


BLOCK_LIST = T.StructType(
    [T.StructField("texts", T.ArrayType(T.StringType())), T.StructField("inside", T.ArrayType(T.IntegerType()))]
)


@F.arrow_udf(BLOCK_LIST)
def page_blocks(pages: pa.Array) -> pa.Array:
    found = [blocks_of(x) for x in pages.to_pylist()]
    texts = pa.array([[t for t, _ in x] for x in found], pa.list_(pa.string()))
    return pa.StructArray.from_arrays([texts, pa.array([[k for _, k in x] for x in found], pa.list_(pa.int32()))], ["texts", "inside"])


def passages(tokens: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The passages of ``PASSAGE`` tokens within a page, equal ones side by side and sorted by page.

    Returns where each starts, the number of its passage, and whether it is the first on its page.
    Suffixes are ranked by their first 1, 2, 4, ... tokens, each rank from two
    of the last, until the length of a passage; in the suffix array that
    results, equal passages are neighbours.
    """
    if len(tokens) < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    rank = np.unique(tokens, return_inverse=True)[1].astype(np.int64)
    length = 1
    while length < PASSAGE:
        rank = np.unique(rank[:-length] * (rank.max() + 1) + rank[length:], return_inverse=True)[1]
        length *= 2
    whole = np.flatnonzero(page[: len(rank)] == page[PASSAGE - 1 :])
    suffixes = whole[np.lexsort((page[whole], rank[whole]))]
    passage, on = rank[suffixes], page[suffixes]
    new_passage = np.r_[True, passage[1:] != passage[:-1]][: len(suffixes)]
    new_page = new_passage | np.r_[True, on[1:] != on[:-1]][: len(suffixes)]
    return suffixes, np.cumsum(new_passage) - 1, new_page


def _stream(pages: Iterable[Iterable[str]]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The tokens of all pages' blocks as codes, the page of each, and the words behind the codes."""
    codes: dict[str, int] = {}
    tokens, page = array("q"), array("q")
    for k, texts in enumerate(pages):
        for text in texts:
            words = [codes.setdefault(w, len(codes)) for w in text.split()]
            tokens.extend(words)
            page.extend([k] * len(words))
    return np.array(tokens, np.int64), np.array(page, np.int64), list(codes)


def passage_hashes(tokens: np.ndarray, words: list[str], starts: np.ndarray) -> np.ndarray:
    """A hash of the passage at each start that is the same wherever the passage stands."""
    of_word = np.array([int.from_bytes(blake2b(w.encode(), digest_size=8).digest()) for w in words], np.uint64)
    value = np.zeros(len(starts), np.uint64)
    for j in range(PASSAGE):
        value = value * np.uint64(0x9E3779B97F4A7C15) + of_word[tokens[starts + j]]
    return value.view(np.int64)


def main_texts(pages: list[tuple[list[str], list[int]]], common: Iterable[int] = ()) -> list[str]:
    """The main text of each of a host's pages, given their blocks.

    ``common`` has the hashes of passages known to be boilerplate from other pages of the host.
    Pages with equal blocks count as one page, so copies of an article don't make it boilerplate.
    """
    places: dict[tuple, int] = {}
    place = [places.setdefault((tuple(texts), tuple(kinds)), len(places)) for texts, kinds in pages]
    found = _distinct_main_texts(list(places), np.array(common, np.int64))
    return [found[k] for k in place]


def _distinct_main_texts(pages: list[tuple[tuple[str, ...], tuple[int, ...]]], common: np.ndarray) -> list[str]:
    outside = ([t for t, inside in zip(*x, strict=True) if not inside] for x in pages)
    tokens, page, words = _stream(outside)
    starts, passage, new_page = passages(tokens, page)
    if len(starts):
        repeated = np.bincount(passage, new_page)[passage] >= REPEATED_ON
        if len(common):
            repeated |= np.isin(passage_hashes(tokens, words, starts), common)
        starts = starts[repeated]
    change = np.zeros(len(tokens) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + PASSAGE, -1)
    covered = np.cumsum(change[:-1]) > 0
    out, at = [], 0
    for texts, kinds in pages:
        kept = []
        for text, inside in zip(texts, kinds, strict=True):
            if not inside:
                own = text.split()
                cut = covered[at : at + len(own)]
                at += len(own)
                if cut.any():
                    text = " ".join(w for w, c in zip(own, cut.tolist(), strict=True) if not c)
            if text:
                kept.append(text)
        out.append("\n".join(kept))
    return out


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each passage of a shard with up to ``REPEATED_ON`` of the pages it stands on."""
    for (host, shard), group in groupby(rows_of(batches), key=lambda r: (r["host"], r["shard"])):
        pages = {r["page"]: r["texts"] for r in group}
        tokens, page, words = _stream(pages.values())
        starts, passage, new_page = passages(tokens, page)
        starts, passage = starts[new_page], passage[new_page]
        first = np.searchsorted(passage, passage)
        starts = starts[np.arange(len(passage)) - first < REPEATED_ON]
        names = np.array(list(pages), np.int64)
        for low in range(0, len(starts), 50_000):
            some = starts[low : low + 50_000]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([host] * len(some), pa.string()),
                    pa.array([shard] * len(some), pa.int64()),
                    pa.array(passage_hashes(tokens, words, some)),
                    pa.array(names[page[some]]),
                ],
                ["host", "shard", "passage", "page"],
            )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The main text of pages that arrive sorted by host and shard, the host's common passages first."""
    for _, group in groupby(rows_of(batches), key=lambda r: (r["host"], r["shard"])):
        common, pages = array("q"), []
        for r in group:
            if r["passage"] is None:
                pages.append(r)
            else:
                common.append(r["passage"])
        texts = main_texts([(r["texts"], r["inside"]) for r in pages], common)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([r["page_id"] for r in pages], pa.int64()),
                pa.array([r["url"] for r in pages], pa.string()),
                pa.array(texts, pa.string()),
            ],
            ["page_id", "url", "text"],
        )


def _common_passages(placed: DataFrame) -> DataFrame:
    """``(host, shard, passage)``: what stands on ``REPEATED_ON`` pages of a host, for each shard that has it."""
    outside = F.filter("texts", lambda t, k: F.get("inside", k) == PLAIN)
    rows = placed.select("host", "shard", F.xxhash64("texts", "inside").alias("page"), outside.alias("texts"))
    rows = rows.filter(F.size("texts") > 0).repartition("host", "shard").sortWithinPartitions("host", "shard")
    spread = rows.mapInArrow(_spread, "host string, shard bigint, passage bigint, page bigint")
    found = spread.groupBy("host", "passage").agg(F.collect_set("page").alias("on"), F.collect_set("shard").alias("shards"))
    return found.filter(F.size("on") >= REPEATED_ON).select("host", F.explode("shards").alias("shard"), "passage")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every page; blocks are lines of the text.

    Hosts with many pages are split into shards of some 2,000, whose passages
    are counted together. Pages without a URL count as one host. A
    missing or empty page has an empty text; repeated rows give repeated rows.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)", 1))
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))
    sizes = rows.groupBy("host").count().filter(F.col("count") > SHARD_PAGES)
    split = stored(sizes.select("host", F.ceil(F.col("count") / SHARD_PAGES).alias("shards")), "hosts")
    n_split = split.count()
    hosts = F.broadcast(split) if n_split <= BROADCAST_HOSTS else split

    def placed(some: DataFrame, how: str) -> DataFrame:
        read = some.select("page_id", "url", "host", page_blocks("html").alias("b")).select("page_id", "url", "host", "b.*")
        shard = F.pmod(F.xxhash64("page_id", "url", F.size("texts")), F.coalesce("shards", F.lit(1)))
        return read.join(hosts, "host", how).withColumn("shard", shard).drop("shards")

    groups = placed(rows, "left").withColumn("passage", F.lit(None).cast("long"))
    if n_split:
        common = _common_passages(placed(rows.join(hosts, "host", "left_semi"), "inner"))
        groups = groups.unionByName(common, allowMissingColumns=True)
    order = ["host", "shard", F.col("passage").isNull()]
    found = groups.repartition("host", "shard").sortWithinPartitions(*order).mapInArrow(
        _extract, "page_id bigint, url string, text string"
    )
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_main_texts(spark, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_main_text(spark.read.parquet(table_path(data_dir, "pages")))
