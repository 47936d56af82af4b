"""Join documents whose word shingles are similar, by recursive splitting on sampled shared tokens.

A document is the set of its five-word shingles. In every run, each set is
handed down a tree: a node orders all tokens at random and passes the set to
the child of its first token, so sets stay together with a probability equal
to their Jaccard similarity. A branch ends at the first level where few sets
are left; these are compared exactly. Runs repeat until similar pairs have met
with the target probability. All sets of a branch that has already been
compared in an earlier run are skipped.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clustermart.llm.common import as_bytes, rows_of, stored, words_of
from clustermart.llm.components import component_roots
from clustermart.session import table_path

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.995
DEPTH = 3
RUNS = math.ceil(math.log(1 - RECALL) / math.log(1 - SIMILARITY**DEPTH))
#: Sets up to which a branch is not split further.
BUCKET = 256
#: Sets compared with each other at once. Near copies can't be told apart by splitting; where more of them
#: stay together, each pair of blocks is a comparison of its own, so a set is sent once per block.
BLOCK = 8_192
#: Rows of a comparison whose results are worked out at once.
STEP_ROWS = 512
#: Ids that are broadcast to pick out rows, at most; more are joined by a shuffle.
BROADCAST_IDS = 200_000
#: Tokens of which one step of a comparison holds the incidence matrix.
STEP_TOKENS = 1_024

_RANDOM = np.random.default_rng(20)
WORD_FACTORS = _RANDOM.integers(1 << 60, 1 << 62, SHINGLE).astype(np.uint64) | np.uint64(1)
ROOTS = _RANDOM.integers(1 << 60, 1 << 62, RUNS).astype(np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(data: bytes | None) -> np.ndarray:
    """The distinct five-word shingles of a text as sorted 32-bit hashes; a shorter text is one shingle."""
    words = words_of(data)
    if not words:
        return np.zeros(0, np.uint32)
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) + np.uint64(1)
    width = min(SHINGLE, len(codes))
    sums = sum(codes[k : len(codes) - width + 1 + k] * WORD_FACTORS[k] for k in range(width))
    return np.unique((_mixed(sums) >> np.uint64(32)).astype(np.uint32))


def chosen_paths(tokens: np.ndarray) -> np.ndarray:
    """The nodes a set passes in each run, one row per run and one column per level."""
    node = ROOTS.copy()
    levels = []
    for _ in range(DEPTH):
        order = _mixed(tokens.astype(np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15) + node[:, None])
        node = _mixed(node + order.min(axis=1))
        levels.append(node)
    return np.stack(levels, axis=1).view(np.int64)


SKETCH = T.StructType(
    [
        T.StructField("set_id", T.BinaryType()),
        T.StructField("tokens", T.BinaryType()),
        T.StructField("paths", T.ArrayType(T.LongType())),
    ]
)


@F.arrow_udf(SKETCH)
def sketch(texts: pa.Array) -> pa.Array:
    ids, sets, paths = [], [], []
    for data in as_bytes(texts):
        tokens = shingles(data)
        packed = tokens.tobytes()
        ids.append(hashlib.blake2b(packed, digest_size=16).digest() if packed else None)
        sets.append(packed)
        paths.append(chosen_paths(tokens).ravel() if packed else None)
    kinds = pa.binary(), pa.binary(), pa.list_(pa.int64())
    return pa.StructArray.from_arrays(
        [pa.array(x, k) for x, k in zip((ids, sets, paths), kinds, strict=True)], SKETCH.fieldNames()
    )


def _branches(sets: DataFrame) -> DataFrame:
    """Each set's final branch in each run, for branches with more than one set: ``(set_id, run, bucket)``."""
    run = F.explode(F.sequence(F.lit(0), F.lit(RUNS - 1)))
    left = sets.select("set_id", "paths", run.alias("run")).select(
        "set_id", "run", *[F.get("paths", F.col("run") * DEPTH + k).alias(f"node{k}") for k in range(DEPTH)]
    )
    ended = []
    for k in range(DEPTH):
        shared = left.groupBy(f"node{k}").agg(F.count("*").alias("n")).filter("n > 1")
        sized = stored(left.join(shared, f"node{k}"), "branches")
        final = sized if k == DEPTH - 1 else sized.filter(F.col("n") <= BUCKET)
        ended.append(final.select("set_id", "run", F.col(f"node{k}").alias("bucket")))
        left = sized.filter(F.col("n") > BUCKET).drop("n")
    out = ended[0]
    for more in ended[1:]:
        out = out.unionByName(more)
    return out


def _to_compare(branches: DataFrame) -> DataFrame:
    """Members of every branch that no earlier run covers, with all their branches and their block.

    A branch of more than ``BLOCK`` sets is cut into blocks, and each pair of
    blocks is a comparison of its own.
    """
    own = [F.max(F.when(F.col("run") == r, F.col("bucket"))).alias(f"b{r}") for r in range(RUNS)]
    sets = branches.groupBy("set_id").agg(*own).select("set_id", F.array(*[f"b{r}" for r in range(RUNS)]).alias("all"))
    members = stored(sets.select("set_id", "all", F.posexplode("all").alias("run", "bucket")).filter("bucket is not null"), "members")
    covered = F.lit(False)
    for r in range(RUNS - 1):
        there = F.get("all", F.lit(r))
        covered |= (F.max("run") > r) & (F.min(there) == F.max(there)) & (F.count(there) == F.count("*"))
    needed = members.groupBy("bucket").agg(F.count("*").alias("n"), F.coalesce(covered, F.lit(False)).alias("covered"))
    needed = needed.filter("n > 1 and not covered").select("bucket", F.ceil(F.when(F.col("n") > BLOCK, F.col("n") * 2 / BLOCK).otherwise(1)).alias("blocks"))
    work = members.join(needed, "bucket")
    work = work.withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return work.withColumn("other", other).select(
        "set_id", "run", "all", "block",
        F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("job"),
        (F.col("block") != F.col("other")).alias("across"),
    )


def overlaps(sets: list[np.ndarray]) -> Iterator[tuple[slice, np.ndarray]]:
    """For some sets at a time, how many tokens each of them shares with every set."""
    sizes = np.array([len(s) for s in sets])
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = seen[column] > 1
    column = (np.cumsum(seen > 1) - 1)[column[shared]]
    row = row[shared]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    for first in range(0, len(sets), STEP_ROWS):
        some = slice(first, first + STEP_ROWS)
        total = np.zeros((len(sets[some]), len(sets)), np.float32)
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, STEP_TOKENS):
            a, b = np.searchsorted(column, [low, low + STEP_TOKENS])
            part = np.zeros((len(sets), int(column[b - 1]) - low + 1), np.float32)
            part[row[a:b], column[a:b] - low] = 1
            total += part[some] @ part.T
        yield some, total


def _compare(members: list[dict]) -> Iterator[tuple[bytes, bytes, int]]:
    """Per set with a partner: the smallest set of its group here, and its partners first met here."""
    sets = [np.frombuffer(m["tokens"], np.uint32) for m in members]
    sizes = np.array([len(s) for s in sets], float)
    block = np.array([m["block"] for m in members]) if members[0]["across"] else None
    earlier = [np.array([m["all"][r] or 0 for m in members]) for r in range(members[0]["run"])]
    copies = np.array([m["copies"] for m in members])
    linked = np.zeros((len(sets), len(sets)), bool)
    degree = np.zeros(len(sets), np.int64)
    for some, common in overlaps(sets):
        close = common >= SIMILARITY * (sizes[some, None] + sizes[None, :] - common) - 1e-6
        close[np.arange(len(close)), np.arange(len(close)) + some.start] = False
        if block is not None:
            close &= block[some, None] != block[None, :]
        linked[some] = close
        new = close.copy()
        for there in earlier:
            new &= (there[some, None] != there[None, :]) | (there[some] == 0)[:, None]
        degree[some] = [copies[row].sum() for row in new]
    if not linked.any():
        return
    ids = [m["set_id"] for m in members]
    root = np.argsort(np.argsort(np.array([x.hex() for x in ids])))
    names = sorted(ids)
    while True:
        least = root.copy()
        for i in np.flatnonzero(linked.any(axis=1)):
            least[i] = min(root[i], root[linked[i]].min())
        if (least == root).all():
            break
        root = least
    for i in np.flatnonzero(linked.any(axis=1)):
        yield ids[i], names[root[i]], int(degree[i])


LINKS = "set_id binary, root binary, links bigint"


def _compare_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the sets of each job; the rows of a job follow one another."""
    for _, members in groupby(rows_of(batches), key=lambda r: r["job"]):
        if found := list(_compare(list(members))):
            kinds = pa.binary(), pa.binary(), pa.int64()
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, k) for x, k in zip(zip(*found, strict=True), kinds, strict=True)], ["set_id", "root", "links"]
            )


def _only(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose key is among ``ids``; no shuffle while these are few."""
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, key, "left_semi")


def similar_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``(id, class_id, n_links)``.

    Documents are linked when at least 0.8 of their distinct five-word shingles
    are common; classes are the connected groups, named by their smallest id.
    ``n_links`` counts all linked documents, copies with equal shingles
    included. A document without links, as any without words, is a class of its
    own. Repeated rows count as copies; NULL ids never name a class that has
    another id.
    """
    rows = stored(documents.select(F.col(id_col).alias("id"), sketch(F.col(text_col)).alias("s")).select("id", "s.*"), "shingles")
    known = rows.filter("set_id is not null")
    sets = known.groupBy("set_id").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.any_value("paths").alias("paths"))
    sets = stored(sets, "sets")

    work = stored(_to_compare(_branches(sets)), "comparisons")
    wanted = stored(work.select("set_id").distinct(), "wanted")
    tokens = _only(known.select("set_id", "tokens"), wanted, "set_id").groupBy("set_id").agg(F.any_value("tokens").alias("tokens"))
    full = work.join(tokens, "set_id").join(_only(sets.select("set_id", "copies"), wanted, "set_id"), "set_id")
    jobs = full.repartition("job").sortWithinPartitions("job")
    links = stored(jobs.mapInArrow(_compare_sorted, LINKS), "links")

    roots = component_roots(links.select("set_id", "root")).toDF("set_id", "root")
    degrees = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    placed = (
        sets.select("set_id", "first_id", "copies")
        .join(roots, "set_id", "left")
        .join(degrees, "set_id", "left")
        .withColumn("root", F.coalesce("root", "set_id"))
    )
    classes = placed.groupBy("root").agg(F.min("first_id").alias("class_id"))
    placed = placed.join(classes, "root").select(
        "set_id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    out = rows.select("id", "set_id").join(placed, "set_id", "left")
    return out.select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_of_each(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each class of similar ones, the one with the smallest id; columns stay.

    Of rows that repeat an id one stays. Rows without an id can't be told apart and all stay.
    """
    classes = stored(similar_documents(documents, id_col, text_col), "classes")
    ids = classes.filter(F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.count("*").alias("n"), F.min("class_id").alias("class_id")
    )
    dropped = stored(ids.filter(F.col("class_id") != F.col(id_col)).select(id_col), "dropped")
    repeated = stored(ids.filter((F.col("class_id") == F.col(id_col)) & (F.col("n") > 1)).select(id_col), "repeated")

    def without(rows: DataFrame, out: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(out) if out.count() <= BROADCAST_IDS else out, id_col, "left_anti")

    kept = without(documents, dropped).select(*documents.columns)
    if repeated.isEmpty():
        return kept
    once = _only(kept, repeated, id_col).dropDuplicates([id_col])
    return without(kept, repeated).unionByName(once).select(*documents.columns)


def similar_document_classes(spark, data_dir: str) -> DataFrame:
    """The class of similar texts each document belongs to, and how many it is similar to."""
    return similar_documents(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
