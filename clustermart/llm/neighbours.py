"""Approximate nearest neighbours by cosine, with navigable small-world graphs.

Vectors are dealt to shards of bounded size. Each shard gets a hierarchical
navigable small-world graph, stored as flat arrays: neighbour lists one after
another, with the place where each begins. A query walks down the levels of
every shard's graph; the shards' best finds are scored exactly and merged.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clustermart.llm.common import stored
from clustermart.session import table_path

#: Distinct vectors in a shard, and queries searched there at once.
SHARD_VECTORS = 4_096
BLOCK_QUERIES = 512
#: Links a vector makes when it enters a level, and candidates among which they are chosen.
LINKS = 12
CANDIDATES = 32
#: Finds that a search keeps track of.
BEAM = 80


def _links(x: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both directions of the links that the vectors of one level make, entering in ``order``.

    A vector links to near ones that entered before it, passing over those
    that lie nearer to a vector already linked. All links are kept in both
    directions, so every vector can be reached from the first.
    """
    v = x[order]
    sources, targets = [], []
    for low in range(1, len(v), 512):
        rows = np.arange(low, min(low + 512, len(v)))
        near = v[rows] @ v[: rows[-1]].T
        near[np.arange(rows[-1])[None, :] >= rows[:, None]] = -np.inf
        k = min(CANDIDATES, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        own = np.take_along_axis(near, best, axis=1)
        turn = np.argsort(-own, axis=1, kind="stable")
        best, own = np.take_along_axis(best, turn, axis=1), np.take_along_axis(own, turn, axis=1)
        between = v[best] @ v[best].transpose(0, 2, 1)
        chosen = np.zeros(own.shape, bool)
        for c in range(k):
            hidden = (np.where(chosen, between[:, c, :], -np.inf).max(axis=1) > own[:, c]) if c else np.zeros(len(rows), bool)
            chosen[:, c] = np.isfinite(own[:, c]) & ~hidden & (chosen.sum(axis=1) < LINKS)
        r, c = np.nonzero(chosen)
        sources.append(order[rows[r]])
        targets.append(order[best[r, c]])
    a = np.concatenate([*sources, *targets]) if sources else np.zeros(0, np.int64)
    b = np.concatenate([*targets, *sources]) if sources else np.zeros(0, np.int64)
    return a, b


def build_graph(x: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The graph over unit vectors ``x``: level starts and neighbours as flat arrays, and the order of entry.

    Each level holds about one in ``LINKS`` of the vectors below it, the first of the order.
    ``starts[level, i]`` and ``starts[level, i + 1]`` bound the neighbours of vector i.
    """
    order = np.random.default_rng(seed).permutation(len(x))
    starts, neighbours, used = [], [], 0
    size = len(x)
    while True:
        a, b = _links(x, order[:size])
        b = b[np.argsort(a, kind="stable")]
        starts.append(used + np.concatenate([[0], np.cumsum(np.bincount(a, minlength=len(x)))]))
        neighbours.append(b)
        used += len(b)
        if size <= LINKS:
            break
        size = max(1, size // LINKS)
    return np.array(starts, np.int64), np.concatenate(neighbours).astype(np.int32), order


def search_graph(x: np.ndarray, starts: np.ndarray, neighbours: np.ndarray, entry: int, query: np.ndarray) -> list[int]:
    """Vectors near the unit vector ``query``, nearest first."""
    best = [(float(x[entry] @ query), entry)]
    for level in range(len(starts) - 1, -1, -1):
        beam = BEAM if level == 0 else 4
        seen = np.zeros(len(x), bool)
        seen[[i for _, i in best]] = True
        heapq.heapify(best)
        todo = [(-s, i) for s, i in best]
        heapq.heapify(todo)
        while todo:
            s, i = heapq.heappop(todo)
            if len(best) >= beam and -s < best[0][0]:
                break
            near = neighbours[starts[level, i] : starts[level, i + 1]]
            near = near[~seen[near]]
            seen[near] = True
            for score, j in zip((x[near] @ query).tolist(), near.tolist(), strict=True):
                if len(best) < beam:
                    heapq.heappush(best, (score, j))
                elif score > best[0][0]:
                    heapq.heapreplace(best, (score, j))
                else:
                    continue
                heapq.heappush(todo, (-score, j))
    return [i for _, i in sorted(best, key=lambda f: (-f[0], f[1]))]


INDEX = "shard bigint, dim int, vectors binary, ids binary, starts binary, neighbours binary, first int"


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


def build_index(vectors: DataFrame, k: int) -> DataFrame:
    """One row per shard and vector length with its graph; ``vectors`` has ``vec_id`` and ``embedding`` (doubles).

    Equal vectors share a node, which holds their ``k + 1`` smallest ids: no
    search can return more of them.
    """
    same = F.xxhash64("embedding").alias("same"), F.hash("embedding").alias("too")
    first = Window.partitionBy("same", "too").orderBy("vec_id")
    kept = vectors.select("vec_id", "embedding", *same).withColumn("place", F.row_number().over(first))
    nodes = kept.filter(F.col("place") <= k + 1).groupBy("same", "too").agg(
        F.any_value("embedding").alias("embedding"), F.sort_array(F.collect_list("vec_id")).alias("ids")
    )
    nodes = stored(nodes, "vectors")
    shards = max(1, -(-nodes.count() // SHARD_VECTORS))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["same", "too"])
        x = np.array(rows["embedding"].tolist(), np.float64)
        ids = np.full((len(x), k + 1), -1, np.int64)
        held = np.zeros((len(x), k + 1), bool)
        for i, own in enumerate(rows["ids"]):
            ids[i, : len(own)], held[i, : len(own)] = own, True
        starts, neighbours, order = build_graph(_unit(x))
        packed = np.where(held, ids, np.iinfo(np.int64).min)
        row = [key[0], key[1], x.tobytes(), packed.tobytes(), starts.tobytes(), neighbours.tobytes(), int(order[0])]
        return pd.DataFrame([row], columns=["shard", "dim", "vectors", "ids", "starts", "neighbours", "first"])

    shard = F.pmod("same", F.lit(shards)).alias("shard")
    placed = nodes.select(shard, F.size("embedding").alias("dim"), "same", "too", "embedding", "ids")
    return placed.groupBy("shard", "dim").applyInPandas(build, INDEX)


def _search(k: int):
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for r in rows.itertuples():
            x = np.frombuffer(r.vectors).reshape(-1, r.dim)
            unit, norms = _unit(x), np.linalg.norm(x, axis=1)
            ids = np.frombuffer(r.ids, np.int64).reshape(len(x), -1)
            starts = np.frombuffer(r.starts, np.int64).reshape(-1, len(x) + 1)
            neighbours = np.frombuffer(r.neighbours, np.int32)
            queries = np.array([q["embedding"] for q in r.queries], np.float64)
            for q, near_to, query in zip(r.queries, _unit(queries), queries, strict=True):
                near = search_graph(unit, starts, neighbours, r.first, near_to)
                scores = (x[near] * query).sum(axis=1) / (norms[near] * np.linalg.norm(query))
                own = [
                    (-s, i)
                    for s, node in zip(scores.tolist(), near, strict=True)
                    for i in ids[node].tolist()
                    if i not in (q["query_id"], np.iinfo(np.int64).min)
                ]
                found += [(q["query_id"], i, -s) for s, i in heapq.nsmallest(k, own)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return search


def usable(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Rows with an id and a finite vector that is not zero, as ``(vec_id, embedding)`` in double precision."""
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return rows.filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0)).dropDuplicates(["vec_id"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``(query_id, rank, vec_id, score)``.

    Both tables have ``vec_id`` and ``embedding``; see ``usable``. A query's own
    row is no candidate. Scores are cosines in double precision; ties go to the
    smaller id. Vectors are compared with those of their own length. Without
    candidates a query has no rows.
    """
    index = stored(build_index(vectors, k), "graphs")
    shards = index.select("shard", "dim")
    deal = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-queries.count() // BLOCK_QUERIES)))).alias("block")
    blocks = queries.select(deal, F.size("embedding").alias("dim"), F.struct(F.col("vec_id").alias("query_id"), "embedding").alias("q"))
    blocks = blocks.groupBy("block", "dim").agg(F.collect_list("q").alias("queries"))
    jobs = blocks.join(shards, "dim").join(index, ["shard", "dim"])
    found = jobs.groupBy("shard", "dim", "block").applyInPandas(_search(k), "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, data_dir: str, every: int = 50) -> DataFrame:
    """The five nearest embeddings of each embedding whose id is divisible by ``every``."""
    vectors = usable(spark.read.parquet(table_path(data_dir, "embeddings")))
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % every == 0))
