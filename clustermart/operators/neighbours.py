"""The nearest other rows of every row, by Euclidean distance over a few features.

Feature space is cut into cells of bounded size by a tree of splits. Every row
first finds its neighbours within its own cell; the farthest of them bounds how
far better ones can be, so the row then looks into exactly those cells that
reach into this distance. The result is exact, and no step pairs all rows.

Rows with equal features can't be told apart by splits. As many of them as can
matter take part in the search; any further copy takes its neighbours from these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clustermart.session import run_dir

#: Rows per cell aimed at, and rows from which the splits are learned, at most.
CELL_ROWS = 2_000
SAMPLE_ROWS = 1_000_000
#: Rows of a cell whose distances are held at once.
STEP = 256
#: Parts into which the copies of one row are dealt when they look up its neighbours.
COPY_PARTS = 32


@dataclass(frozen=True)
class CellTree:
    """Splits of feature space. Node 0 is the root; a node with a negative ``feature`` is the cell of its number."""

    feature: np.ndarray
    at: np.ndarray
    below: np.ndarray
    above: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, cell_rows: int, least: int) -> CellTree:
        """Halve the sample along its widest feature while a cell holds more than ``cell_rows`` of it.

        Every cell keeps at least ``least`` rows of the sample, so each row has neighbours in its own cell.
        """
        nodes: list[list[float]] = []

        def add(rows: np.ndarray) -> int:
            number = len(nodes)
            nodes.append([-1, 0.0, 0, 0])
            if len(rows) > max(cell_rows, 2 * least):
                for feature in np.argsort(-np.ptp(rows, axis=0), kind="stable"):
                    values = np.sort(rows[:, feature])
                    middle = values[len(values) // 2]
                    if middle == values[0]:  # many rows share the smallest value; split above them
                        middle = values[min(np.searchsorted(values, middle, "right"), len(values) - 1)]
                    low = rows[:, feature] < middle
                    if least <= low.sum() <= len(rows) - least:
                        nodes[number] = [feature, middle, add(rows[low]), add(rows[~low])]
                        break
            return number

        add(sample)
        feature, at, below, above = np.array(nodes).T
        return cls(feature.astype(int), at, below.astype(int), above.astype(int))

    def cells(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node = np.zeros(len(points), int)
        while len(inner := np.flatnonzero(self.feature[node] >= 0)):
            at = node[inner]
            low = points[inner, self.feature[at]] < self.at[at]
            node[inner] = np.where(low, self.below[at], self.above[at])
        return node

    def reached(self, points: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a point's position and a cell that comes as near to it as its radius."""
        point, node = np.arange(len(points)), np.zeros(len(points), int)
        gaps = np.zeros_like(points)
        found = []
        while len(point):
            inner = self.feature[node] >= 0
            found.append((point[~inner], node[~inner]))
            point, node, gaps = point[inner], node[inner], gaps[inner]
            feature = self.feature[node]
            offset = points[point, feature] - self.at[node]
            near, far = np.where(offset < 0, [self.below[node], self.above[node]], [self.above[node], self.below[node]])
            beyond = gaps.copy()
            beyond[np.arange(len(point)), feature] = np.abs(offset)
            reach = (beyond**2).sum(axis=1) <= radius[point] ** 2 * (1 + 1e-9)
            point, node = np.append(point, point[reach]), np.append(near, far[reach])
            gaps = np.concatenate([gaps, beyond[reach]])
        points_found, cells = zip(*found, strict=True)
        return np.concatenate(points_found), np.concatenate(cells)


def nearest_within(points: np.ndarray, keys: np.ndarray, queries: np.ndarray, query_keys: np.ndarray, k: int) -> Iterator[tuple]:
    """For some queries at a time: the positions of and distances to their ``k`` nearest points with another key."""
    for low in range(0, len(queries), STEP):
        gaps = queries[low : low + STEP, None, :] - points[None, :, :]
        distance = np.sqrt(np.einsum("qpf,qpf->qp", gaps, gaps))
        distance[query_keys[low : low + STEP, None] == keys[None, :]] = np.inf
        n = min(k, len(points))
        at = np.argpartition(distance, n - 1, axis=1)[:, :n]
        near = np.take_along_axis(distance, at, axis=1)
        order = np.argsort(near, axis=1, kind="stable")
        yield np.take_along_axis(at, order, axis=1), np.take_along_axis(near, order, axis=1)


def nearest_rows(rows: DataFrame, key: str, features: Sequence[str], k: int, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``(key, rank, similar, distance)``: the ``k`` nearest other rows of every row; all others if there are fewer.

    ``key`` is unique and the features are finite numbers. Ties may come in any order.
    """
    features = list(features)
    spark = rows.sparkSession
    work = run_dir(spark, "neighbours")
    same = Window.partitionBy(*features).orderBy(key)
    distinct = rows.select(key, *features).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    distinct.write.parquet(f"{work}/distinct")
    distinct = spark.read.parquet(f"{work}/distinct")

    n = distinct.count()
    share = min(1.0, SAMPLE_ROWS / max(n, 1))
    chosen = F.pmod(F.xxhash64(key), F.lit(1 << 30)) < math.ceil(share * (1 << 30))
    sample = distinct.where(chosen).select(*features).toPandas().to_numpy(float).reshape(-1, len(features))
    tree = spark.sparkContext.broadcast(CellTree.learn(sample, max(1, int(cell_rows * share)), k + 2))

    @F.pandas_udf("int")
    def cell(*columns: pd.Series) -> pd.Series:
        return pd.Series(tree.value.cells(np.stack(columns, axis=1)))

    def bounded(part: pd.DataFrame) -> pd.DataFrame:
        points, keys = part[features].to_numpy(), part[key].to_numpy()
        farthest = [near[:, -1] if near.shape[1] == k else np.full(len(near), np.inf) for _, near in nearest_within(points, keys, points, keys, k)]
        return part.assign(radius=np.concatenate(farthest))

    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    columns = ", ".join(f"`{c}` {types[c]}" for c in (key, *features))
    placed = distinct.withColumn("cell", cell(*features)).select("cell", key, *features)
    placed.groupBy("cell").applyInPandas(bounded, f"cell int, {columns}, radius double").write.parquet(f"{work}/cells")
    placed = spark.read.parquet(f"{work}/cells")

    @F.pandas_udf("array<int>")
    def cells_reached(radius: pd.Series, *columns: pd.Series) -> pd.Series:
        point, cells = tree.value.reached(np.stack(columns, axis=1), radius.to_numpy())
        order = np.argsort(point, kind="stable")
        return pd.Series(np.split(cells[order], np.cumsum(np.bincount(point, minlength=len(radius)))[:-1]))

    def search(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        keys, asked = points[key].to_numpy(), queries[key].to_numpy()
        out = []
        for low, (at, near) in enumerate(nearest_within(points[features].to_numpy(), keys, queries[features].to_numpy(), asked, k)):
            radius = queries["radius"].to_numpy()[low * STEP : low * STEP + STEP, None]
            good = (near <= radius * (1 + 1e-9)) & np.isfinite(near)
            query = np.broadcast_to(asked[low * STEP : low * STEP + STEP, None], near.shape)
            out.append(pd.DataFrame({key: query[good], "similar": keys[at[good]], "distance": near[good]}))
        return pd.concat(out) if out else pd.DataFrame({key: [], "similar": [], "distance": []})

    asked = placed.withColumn("cell", F.explode(cells_reached("radius", *features)))
    found = placed.drop("radius").groupBy("cell").cogroup(asked.groupBy("cell"))
    found = found.applyInPandas(search, f"`{key}` {types[key]}, similar {types[key]}, distance double")
    by_distance = Window.partitionBy(key).orderBy("distance", "similar")
    found = found.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k)
    found = found.select(key, "rank", "similar", "distance")

    # Further copies of a row have its k first copies as neighbours, at no distance.
    crowded = distinct.where(F.col("copy") == k + 1).select(*features)
    first = distinct.where(F.col("copy") <= k).join(crowded, features, "left_semi")
    first = first.select(*features, F.col("copy").alias("rank"), F.col(key).alias("similar"))
    first = first.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(COPY_PARTS - 1))))
    copies = rows.select(key, *features).join(distinct.select(key), key, "left_anti")
    copies = copies.withColumn("part", F.pmod(F.xxhash64(key), F.lit(COPY_PARTS)).cast("int"))
    copies = copies.join(first, [*features, "part"]).select(key, "rank", "similar", F.lit(0.0).alias("distance"))
    return found.unionByName(copies)
