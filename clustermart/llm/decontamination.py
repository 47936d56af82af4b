"""Find and remove benchmark passages in training documents.

Benchmark texts are cut into windows of consecutive normalised words. The
windows travel to the executors as a hash set, in blocks of bounded size, and
every document is scanned once per block: positions where all words belong to
the benchmark's vocabulary are hashed window by window, and each hash hit is
verified against the window's words.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clustermart.llm.common import WORD_BYTES, as_bytes, fresh_name, words_of
from clustermart.session import table_path

WINDOW = 10
#: Characters of benchmark text whose windows are broadcast at once; more text makes more blocks.
BLOCK_CHARS = 4_000_000
#: Words that one scan step holds in memory, except where a single document has more.
STEP_WORDS = 200_000
#: A document of which more than this share is benchmark text is dropped, not cut.
DROP_SHARE = 0.5

SPANS = T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("end", T.LongType())]))
LEAKS = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("spans", SPANS),
        T.StructField("cut", T.StringType()),
    ]
)
ARROW_LEAKS = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
        ("cut", pa.string()),
    ]
)


class WindowSet:
    """The windows of one block of benchmark items, by length, with the items they come from."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int = WINDOW):
        self.codes: dict[bytes, int] = {}
        self.owners: dict[int, dict[bytes, set[str | None]]] = {}
        rng = np.random.default_rng(7)
        for item, text in items:
            words = words_of(text)
            n = min(window, len(words))
            for i in range(len(words) - n + 1 if n else 0):
                self.owners.setdefault(n, {}).setdefault(b" ".join(words[i : i + n]), set()).add(item)
            for w in words:
                if w not in self.codes:
                    self.codes[w] = int(rng.integers(1, 1 << 62))
        self.factors = rng.integers(1, 1 << 62, window).astype(np.uint64) | np.uint64(1)
        self.hashes = {
            n: np.sort(self._hash(np.array([[self.codes[w] for w in key.split()] for key in keys], np.uint64)))
            for n, keys in self.owners.items()
        }

    def _hash(self, codes: np.ndarray) -> np.ndarray:
        return (codes * self.factors[: codes.shape[1]]).sum(axis=1, dtype=np.uint64)

    def find(self, words: list[bytes]) -> list[tuple[int, int, set[str | None]]]:
        """Every occurrence in ``words``: first word, word after the last, and the items."""
        codes = np.fromiter(map(self.codes.get, words, repeat(0)), np.uint64, len(words))
        unknown = np.concatenate([[0], np.cumsum(codes == 0)])
        found = []
        for n, hashes in self.hashes.items():
            if len(words) < n:
                continue
            for part in np.array_split(starts := np.flatnonzero(unknown[n:] == unknown[:-n]), len(starts) // 500_000 + 1):
                own = self._hash(codes[part[:, None] + np.arange(n)])
                near = hashes[np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)] == own
                for i in part[near].tolist():
                    if items := self.owners[n].get(b" ".join(words[i : i + n])):
                        found.append((i, i + n, items))
        return found


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def _scan(windows: WindowSet, texts: Iterable[bytes | None], before: list[dict] | None, cut: bool) -> list[dict]:
    results: list[dict] = []
    words: list[bytes] = []
    starts: list[int] = []
    held: list[bytes | None] = []

    def flush() -> None:
        hits: list[list] = [[] for _ in starts]
        bounds = np.array(starts)
        for first, end, items in windows.find(words):
            k = int(np.searchsorted(bounds, first, "right")) - 1
            hits[k].append((first - starts[k], end - starts[k], items))
        ends = [*starts[1:], len(words)]
        for text, start, end, own in zip(held, starts, ends, hits, strict=True):
            old = before[len(results)] if before else {"items": [], "spans": []}
            spans = _merged([(a, b) for a, b, _ in own] + [(s["first"], s["end"]) for s in old["spans"]])
            items = set(old["items"]).union(*(x for _, _, x in own)) - {None}
            results.append(
                {
                    "n_words": end - start - 1,
                    "n_hit": sum(b - a for a, b in spans),
                    "items": sorted(items),
                    "spans": [{"first": a, "end": b} for a, b in spans],
                    "cut": _cut(text, spans).decode() if cut and spans else None,
                }
            )
        words.clear()
        starts.clear()
        held.clear()

    for text in texts:
        starts.append(len(words))
        held.append(text if cut else None)
        words += words_of(text)
        words.append(b"")  # no window reaches over it into the next document
        if len(words) >= STEP_WORDS:
            flush()
    if starts:
        flush()
    return results


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> list[DataFrame]:
    rows = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).filter(
        "text is not null"
    )
    size = F.coalesce(F.sum(F.length("text") + 1), F.lit(0))
    n = max(1, -(-rows.agg(size).first()[0] // BLOCK_CHARS))
    block = F.pmod(F.xxhash64("item", "text"), F.lit(n))
    return [rows.filter(block == k) for k in range(n)]


def with_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    name: str,
    text_col: str = "text",
    item_col: str = "item_id",
    cut: bool = False,
) -> DataFrame:
    """``documents`` plus a struct column ``name`` that says where benchmark windows occur.

    The struct holds the document's word count, the words inside any
    occurrence, the items with an occurring window (ids as sorted strings) and
    the merged word spans; with ``cut`` also the text without them, where there
    are any. A benchmark text of fewer than ten words is one
    window; one without words matches nothing. A missing document text has no
    words. Items with a NULL id still mark words, but are not listed. An empty
    benchmark finds nothing.
    """
    context = documents.sparkSession.sparkContext
    blocks = _blocks(benchmark, item_col, text_col)
    out = documents
    for k, block in enumerate(blocks):
        items = [(r.item, r.text.encode()) for r in block.distinct().toLocalIterator()]
        first, more = _scanners(context.broadcast((uuid.uuid4().hex, items)), cut and k == len(blocks) - 1)
        out = out.withColumn(name, more(F.col(text_col), F.col(name)) if k else first(F.col(text_col)))
    return out


def _scanners(shared, cut: bool):
    """Column functions that scan texts for one block's windows: the first block's, and one that adds to what is found."""

    @F.arrow_udf(LEAKS)
    def first(texts: pa.Array) -> pa.Array:
        return pa.array(_scan(_window_set(shared), as_bytes(texts), None, cut), ARROW_LEAKS)

    @F.arrow_udf(LEAKS)
    def more(texts: pa.Array, before: pa.Array) -> pa.Array:
        return pa.array(_scan(_window_set(shared), as_bytes(texts), before.to_pylist(), cut), ARROW_LEAKS)

    return first, more


_BUILT: dict[str, WindowSet] = {}


def _window_set(shared) -> WindowSet:
    """The block's window set, built once in each Python worker; one block is kept at a time.

    Workers outlive a job, so a block is known by a name of its own.
    """
    name, items = shared.value
    if name not in _BUILT:
        _BUILT.clear()
        _BUILT[name] = WindowSet(items)
    return _BUILT[name]


def _cut(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of the spans and what stands between them."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(WORD_BYTES))]
    kept, at = [], 0
    for first, end in spans:
        kept.append(data[at : places[first][0]])
        at = places[end - 1][1]
    return b"".join([*kept, data[at:]])


def remove_leaks(documents: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """Documents with benchmark passages cut out; those made mostly of benchmark text are dropped.

    Columns stay as they are; ``n_chars``, where present, follows the new text.
    """
    name = fresh_name(documents, "leaks")
    found = with_leaks(documents, benchmark, name, text_col, cut=True)
    kept = found.filter(F.col(f"{name}.n_hit") <= DROP_SHARE * F.col(f"{name}.n_words"))
    kept = kept.withColumn(text_col, F.coalesce(F.col(f"{name}.cut"), F.col(text_col)))
    if "n_chars" in documents.columns:
        changed = F.size(F.col(f"{name}.spans")) > 0
        kind = documents.schema["n_chars"].dataType
        kept = kept.withColumn("n_chars", F.when(changed, F.length(text_col).cast(kind)).otherwise(F.col("n_chars")))
    return kept.select(*documents.columns)


def benchmark_leaks(spark, data_dir: str) -> DataFrame:
    """Which documents contain passages of which benchmark items, and how many words of them."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    found = with_leaks(documents, benchmark, "leaks")
    return found.select(
        "doc_id",
        "leaks.n_words",
        "leaks.n_hit",
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "leaks.items"), 256).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"),
    )
