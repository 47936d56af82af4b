"""Mine word phrases that occur far more often together than apart, per language.

Phrases are counted in suffix trees of words, cut off at the length of the
longest phrase. The trees are partitioned by their first words: passes over the
texts count one-word and then two-word beginnings, a beginning that is too rare
for any phrase is not followed further, and the others are dealt to groups of
bounded size. Each group builds the trees of its beginnings on its own and
reads the count of every phrase from the totals of the leaves below it. A
beginning that is too frequent for one group is dealt by its full suffixes
instead, and the counts of its inner nodes are added up afterwards.

Words are known by 64-bit fingerprints in which the language takes part.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clustermart.llm.common import stored, text_blocks
from clustermart.session import table_path

LONGEST = 4
LEAST_COUNT = 30
#: Per cent of a phrase's occurrences that lie inside a longer phrase, from which only the longer one is kept.
COVERED = 80
SCALE = 2_000_000
UNKNOWN = "und"

#: Suffixes whose trees are built together.
GROUP_SUFFIXES = 1_000_000
#: Bits of the broadcast filters of frequent beginnings. A fuller filter lets more rare ones pass, never fewer frequent ones.
FILTER_BITS = 1 << 27

# Bytes by kind: 0 belongs to a word, 1 separates words, 2 also ends a piece that phrases can't cross.
KINDS = np.zeros(256, np.int8)
KINDS[[32, 9]] = 1
KINDS[[*b".,;:!?", *range(10, 14)]] = 2
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_RANDOM = np.random.default_rng(12)
BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15 | 3
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One fingerprint for two in a row."""
    return _mixed(first * np.uint64(0xC2B2AE3D27D4EB4F) + second)


class Words:
    """The words of some texts of one language in a row: fingerprints, places and which of them follow the one before."""

    _up, _down = _powers(BASE, 1 << 21), _powers(INVERSE, 1 << 21)

    def __init__(self, texts: list[bytes], language: str):
        self.data = b"\n".join(texts).translate(LOWER)
        codes = np.frombuffer(self.data, np.uint8)
        kinds = KINDS[codes]
        edges = np.flatnonzero(np.diff(kinds == 0, prepend=False, append=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        pieces = np.cumsum(kinds == 2, dtype=np.int32)[self.starts]
        self.follows = np.diff(pieces, prepend=-1) == 0
        if len(codes) >= len(self._up):
            up, down = _powers(BASE, len(codes) + 1), _powers(INVERSE, len(codes) + 1)
        else:
            up, down = self._up, self._down
        sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[codes] * up[: len(codes)])])
        seed = np.uint64(int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little"))
        self.prints = _mixed((sums[self.ends] - sums[self.starts]) * down[self.starts] + seed)

    def written(self, which: np.ndarray) -> pa.Array:
        """The words with these numbers, as strings."""
        starts, sizes = self.starts[which], (self.ends - self.starts)[which]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
        data = np.frombuffer(self.data, np.uint8)[at]
        offsets, data = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
        return pa.Array.from_buffers(pa.string(), len(which), [None, offsets, data])


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, Words]]:
    """The words of a batch of ``(lang, text)``, by language."""
    languages = batch.column(0).fill_null(UNKNOWN).dictionary_encode()
    for code, language in enumerate(languages.dictionary.to_pylist()):
        own = batch.column(1).filter(pc.equal(languages.indices, code))
        for texts in text_blocks(own):
            yield language, Words(texts, language)


def _counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, one place of each, and how often (or with what total) they occur."""
    keys, first, back, n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return keys, first, n if counts is None else np.bincount(back, counts, len(keys)).astype(np.int64)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their counts per batch, and one row without a word for the number of words."""
    for batch in batches:
        for language, words in _blocks(batch):
            prints, first, n = _counted(words.prints)
            columns = [
                pa.array(np.append(prints, np.uint64(0)).view(np.int64)),
                pa.concat_arrays([words.written(first), pa.nulls(1, pa.string())]),
                pa.array(np.append(n, len(words.prints))),
            ]
            language = pa.array([language]).take(pa.array(np.zeros(len(n) + 1, np.int8)))
            yield pa.RecordBatch.from_arrays([language, *columns], ["lang", "word", "spelling", "n"])


def _passes(bits: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Whether the filter holds each fingerprint."""
    places = prints & np.uint64(FILTER_BITS - 1)
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _pairs(words: Words, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a word and its successor in the same piece are both frequent, and the fingerprints of the pairs there."""
    good = _passes(frequent, words.prints)
    at = np.flatnonzero(good[:-1] & good[1:] & words.follows[1:])
    return at, joined(words.prints[at], words.prints[at + 1])


def _suffixes(words: Words, frequent_words: np.ndarray, frequent_pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word sequences that begin with a frequent pair, one row each, cut off after their last frequent pair."""
    at, pairs = _pairs(words, frequent_words)
    good = _passes(frequent_pairs, pairs)
    at, pairs = at[good], pairs[good]
    begins = np.zeros(len(words.prints) + LONGEST, bool)
    begins[at] = True
    padded = np.append(words.prints, np.zeros(LONGEST, np.uint64))
    rows = np.zeros((len(at), LONGEST), np.uint64)
    rows[:, 0], rows[:, 1] = padded[at], padded[at + 1]
    alive = np.ones(len(at), bool)
    for k in range(2, LONGEST):
        alive &= begins[at + k - 1]
        rows[alive, k] = padded[at[alive] + k]
    return rows, pairs


def _filter_bits(frequent: DataFrame, name: str) -> np.ndarray:
    """A bit set of ``FILTER_BITS`` bits of the fingerprints in a column."""
    place = F.col(name).bitwiseAND(FILTER_BITS - 1) + 1
    pages = frequent.groupBy(F.bitmap_bucket_number(place).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in pages.toLocalIterator():
        page = np.frombuffer(row.bits, np.uint8)
        bits[(row.page - 1) * len(page) :][: len(page)] = page
    return bits


def tree_counts(suffixes: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per depth from 2 the nodes of the suffixes' tree, as rows of words, with the totals of their leaves."""
    order = np.lexsort(suffixes.T[::-1])
    suffixes, totals = suffixes[order], np.concatenate([[0], np.cumsum(counts[order])])
    new = np.zeros(len(suffixes), bool)
    new[:1] = True
    for depth in range(1, suffixes.shape[1] + 1):
        new[1:] |= suffixes[1:, depth - 1] != suffixes[:-1, depth - 1]
        first = np.flatnonzero(new)
        n = totals[np.append(first[1:], len(suffixes))] - totals[first]
        real = suffixes[first, depth - 1] != 0
        if depth > 1:
            yield depth, suffixes[first[real], :depth], n[real]


WORDS = [f"w{k}" for k in range(LONGEST)]


def phrase_counts(documents: DataFrame, least: int, lang_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """``(lang, word, spelling, n)`` of all frequent words, and ``(words, n)`` of all frequent phrases of two words or more.

    The first table has one more row per language, without a spelling, for its number of words.
    """
    texts = documents.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    context = documents.sparkSession.sparkContext
    words = texts.mapInArrow(_count_words, "lang string, word bigint, spelling string, n bigint")
    words = words.groupBy("lang", "word", "spelling").agg(F.sum("n").alias("n"))
    words = stored(words.filter((F.col("n") >= least) | F.col("spelling").isNull()), "words")
    frequent_words = context.broadcast(_filter_bits(words.filter("spelling is not null"), "word"))

    def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_pairs(words, frequent_words.value)[1] for _, words in _blocks(batch)]
            if found:
                pairs, _, n = _counted(np.concatenate(found))
                yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n)], ["pair", "n"])

    pairs = texts.mapInArrow(count_pairs, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = stored(pairs.filter(F.col("n") >= least), "pairs")
    frequent_pairs = context.broadcast(_filter_bits(pairs, "pair"))
    total = pairs.agg(F.sum("n")).first()[0] or 0
    groups = max(1, math.ceil(total / GROUP_SUFFIXES) * 2)
    # No more pairs than groups can be this frequent.
    large = np.array([r.pair for r in pairs.filter(F.col("n") >= GROUP_SUFFIXES).collect()], np.int64).view(np.uint64)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_suffixes(words, frequent_words.value, frequent_pairs.value) for _, words in _blocks(batch)]
            if not found:
                continue
            rows, begins = (np.concatenate(x) for x in zip(*found, strict=True))
            whole = joined(joined(begins, rows[:, 2]), rows[:, 3])
            _, first, n = _counted(whole)
            rows, begins, whole = rows[first], begins[first], whole[first]
            split = np.isin(begins, large)
            group = np.where(split, whole, begins) % np.uint64(groups)
            columns = [pa.array(group.astype(np.int32)), *(pa.array(x.copy().view(np.int64)) for x in rows.T)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n), pa.array(split)], ["part", *WORDS, "n", "split"])

    def build(table: pa.Table) -> pa.Table:
        out = []
        split = table["split"].to_numpy()
        suffixes = np.stack([table[w].to_numpy() for w in WORDS], axis=1)
        for some in (split, ~split):
            for depth, nodes, n in tree_counts(suffixes[some], table["n"].to_numpy()[some]):
                keep = (n >= least) | split[some].any()
                nodes, n = nodes[keep], n[keep]
                offsets = pa.array(np.arange(len(n) + 1, dtype=np.int32) * depth)
                words = pa.ListArray.from_arrays(offsets, pa.array(nodes.ravel()))
                out.append(pa.table([words, pa.array(n)], ["words", "n"]))
        return pa.concat_tables(out)

    dealt = texts.mapInArrow(deal, f"part int, {', '.join(f'{w} bigint' for w in WORDS)}, n bigint, split boolean")
    nodes = dealt.groupBy("part").applyInArrow(build, "words array<bigint>, n bigint")
    phrases = nodes.groupBy("words").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    return words, stored(phrases, "phrases")


def _exact(x: str | Column) -> Column:
    return (F.col(x) if isinstance(x, str) else x).cast("decimal(19,0)")


def collocations(
    documents: DataFrame, top: int = 2000, least: int = LEAST_COUNT, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to 4 words: ``(lang, rank, phrase, a, l, r, n, score)``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts it is cut into,
    ``n`` all words of the language; the score is ``2000000 * a / (l + r)``,
    rounded down, for the cut where it is lowest. Phrases below ``least``
    occurrences don't count, and one that mostly stands inside a longer phrase
    is left out. Ties go to the more frequent phrase, then by its letters. A
    missing language counts as ``und``; missing and empty texts have no words;
    repeated rows count each time; an empty table has no phrases.
    """
    words, phrases = phrase_counts(documents, least, lang_col, text_col)
    spelled = words.filter("spelling is not null")
    counts = stored(phrases.unionByName(spelled.select(F.array("word").alias("words"), "n")), "counts")

    cut = phrases.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = cut.withColumn("left", F.slice("words", F.lit(1), F.col("k")))
    cut = cut.withColumn("right", F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")))
    cut = cut.join(counts.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
    cut = cut.join(counts.select(F.col("words").alias("right"), F.col("n").alias("r")), "right")
    score = F.expr(f"(cast(a as decimal(19,0)) * {SCALE}) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    scored = cut.select("words", "a", F.struct(score.alias("score"), "k", "l", "r").alias("cut"))
    scored = scored.groupBy("words", "a").agg(F.min("cut").alias("cut"))

    inside = phrases.filter(F.size("words") > 2)
    size, start = F.explode(F.sequence(F.lit(2), F.size("words") - 1)), F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)
    inside = inside.select("words", "n", size.alias("size")).select("words", "n", "size", F.explode(start).alias("start"))
    inside = inside.groupBy(F.slice("words", F.col("start"), F.col("size")).alias("words")).agg(F.max("n").alias("longer"))
    scored = scored.join(inside, "words", "left").filter(
        F.col("longer").isNull() | (_exact("longer") * 100 < _exact("a") * COVERED)
    )

    order = [F.desc("score"), F.desc("a")]
    placed = scored.withColumn("word", F.get("words", F.lit(0))).join(spelled.select("word", "lang"), "word")
    placed = placed.select("lang", "words", "a", "cut.*")
    placed = placed.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("place") <= top)
    placed = stored(placed.drop("place"), "placed")
    letters = placed.select("words", F.posexplode("words").alias("at", "word")).join(spelled.select("word", "spelling"), "word")
    letters = letters.groupBy("words").agg(F.array_sort(F.collect_list(F.struct("at", "spelling"))).alias("parts"))
    phrase = F.array_join(F.transform("parts", lambda p: p["spelling"]), " ")
    named = placed.join(letters, "words").withColumn("phrase", phrase)
    totals = words.filter("spelling is null").select("lang", F.col("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    ranked = named.withColumn("rank", rank).filter(F.col("rank") <= top).join(F.broadcast(totals), "lang")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def language_collocations(spark, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(table_path(data_dir, "documents")).select("lang", "text"))
