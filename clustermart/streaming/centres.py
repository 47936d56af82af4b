"""Cluster centres kept current from the exports as they arrive.

Export by export, each row goes to its nearest centre, and each centre then
becomes the mean of all rows that it ever received. The order matters, so an
export is settled only once a later one has arrived, when all of its rows are
there. The newest export is counted in whenever the centres are read. How the
stream cuts the exports into micro-batches, and restarts, change nothing.

What is kept is one small record: the time of the last settled export and, per
centre, the number and the sums of its rows. A running stream removes the
records that it wrote itself and has replaced; each restart leaves one behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clustermart.functions import revision_key
from clustermart.operators.centres import nearest
from clustermart.operators.clean import filter_ranges
from clustermart.operators.features import Standardizer
from clustermart.operators.reshape import filter_valid_key, first_entry
from clustermart.sources import path_exists
from clustermart.spec import FEATURE_COLUMNS, FEATURES

RECORD = "version long, settled long, totals map<long, array<double>>"
CENTRE_SCHEMA = T.StructType(
    [T.StructField("centre_id", T.LongType()), T.StructField("n_rows", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS]
)
Totals = dict[int, list[float]]  # per centre: number of rows, then the sum of each feature
#: Exports of together at most so many rows are followed in one step, on the driver.
SMALL = 100_000
Z_COLUMNS = [f"z_{c}" for c in FEATURE_COLUMNS]


def _sum(totals: Totals, gained: Totals) -> Totals:
    return totals | {i: [a + b for a, b in zip(totals[i], g)] if i in totals else g for i, g in gained.items()}


def _time(micros: int) -> Column:
    """An export's time, which is kept as microseconds since 1970, free of time zones."""
    return F.timestamp_micros(F.lit(micros))


def export_rows(records: DataFrame) -> DataFrame:
    """Per export and valid code, the values of its newest clean record."""
    values = [first_entry("nutriments", f.source_name).alias(f.column) for f in FEATURES]
    age = revision_key(F.col("last_modified_t"), F.col("rev")).alias("age")
    rows = filter_ranges(filter_valid_key(records).select("exported_at", "code", age, *values))
    newest = F.max_by(F.struct(*FEATURE_COLUMNS), "age").alias("row")
    return rows.groupBy("exported_at", "code").agg(newest).select("exported_at", "row.*")


class RunningCentres:
    """Centres that start from ``initial`` (in raw units) and follow the exports held by ``records``.

    ``records`` is read again for the exports that are not settled, so it must keep those.
    """

    def __init__(self, records: DataFrame, root: str, scaler: Standardizer, initial: Mapping[int, Sequence[float]], small: int = SMALL):
        self.spark: SparkSession = records.sparkSession
        self.records, self.root, self.scaler, self.initial = records, root, scaler, initial
        self.run = f"{root}/{uuid.uuid4().hex}"
        self.small = small
        self.written: list[str] = []

    def _load(self) -> tuple[int, int | None, Totals]:
        row = None
        if path_exists(self.spark, self.root):
            row = self.spark.read.schema(RECORD).parquet(f"{self.root}/*/*").orderBy(F.desc("version")).first()
        return (row.version, row.settled, dict(row.totals)) if row else (0, None, {})

    def _store(self, version: int, settled: int, totals: Totals) -> None:
        folder = f"{self.run}/{version}"
        self.spark.createDataFrame([(version, settled, totals)], RECORD).coalesce(1).write.parquet(folder)
        sc = self.spark.sparkContext
        for old in self.written:
            path = sc._jvm.org.apache.hadoop.fs.Path(old)
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
        self.written = [folder]

    def _centres(self, totals: Totals) -> dict[int, list[float]]:
        return {i: [s / totals[i][0] for s in totals[i][1:]] if i in totals else list(c) for i, c in self.initial.items()}

    def _add(self, rows: DataFrame, totals: Totals) -> Totals:
        """Totals after one export."""
        centres = {i: self.scaler.scale(c) for i, c in self._centres(totals).items()}
        near = nearest(Z_COLUMNS, centres)["id"].alias("id")
        gained = rows.groupBy(near).agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in FEATURE_COLUMNS])
        return _sum(totals, {r.id: [float(r.n), *r[2:]] for r in gained.collect()})

    def _add_small(self, rows: DataFrame, totals: Totals) -> Totals:
        """Totals after some exports of together at most ``small`` rows."""
        ids = sorted(self.initial)
        for _, export in rows.toPandas().groupby("exported_at"):
            centres = self._centres(totals)
            z = export[Z_COLUMNS].to_numpy()
            distances = np.stack([sum((z[:, j] - x) ** 2 for j, x in enumerate(self.scaler.scale(centres[i]))) for i in ids])
            near, values = distances.argmin(axis=0), export[list(FEATURE_COLUMNS)].to_numpy()
            members = {i: values[near == place] for place, i in enumerate(ids)}
            totals = _sum(totals, {i: [float(len(m)), *map(float, m.sum(axis=0))] for i, m in members.items() if len(m)})
        return totals

    def _follow(self, settled: int | None, totals: Totals, before: int | None) -> tuple[int | None, Totals]:
        """Apply the exports after ``settled``, and before ``before`` if given, one after the other."""
        new = self.records if settled is None else self.records.where(F.col("exported_at") > _time(settled))
        new = new if before is None else new.where(F.col("exported_at") < _time(before))
        rows = export_rows(new)
        rows = rows.select("*", *self.scaler.z_columns()).persist()
        try:
            sizes = sorted(rows.groupBy(F.unix_micros("exported_at")).count().collect())
            while sizes:
                # Neighbouring small exports are read at once; a large one is summed where its rows are.
                block = [sizes.pop(0)]
                while sizes and sum(n for _, n in block) + sizes[0][1] <= self.small:
                    block.append(sizes.pop(0))
                settled = block[-1][0]
                part = rows.where(F.col("exported_at").between(_time(block[0][0]), _time(settled)))
                totals = self._add_small(part, totals) if sum(n for _, n in block) <= self.small else self._add(part, totals)
        finally:
            rows.unpersist()
        return settled, totals

    def settle(self, batch: DataFrame, epoch: int) -> None:
        """For ``foreachBatch``: settle all exports older than the newest one of this micro-batch."""
        newest = batch.agg(F.unix_micros(F.max("exported_at"))).first()[0]
        version, settled, totals = self._load()
        if newest is None or (settled is not None and newest <= settled):
            return
        reached, totals = self._follow(settled, totals, newest)
        if reached != settled:
            self._store(version + 1, reached, totals)

    def read(self) -> DataFrame:
        """One row per centre: the rows received so far and the centre in raw units."""
        _, settled, totals = self._load()
        _, totals = self._follow(settled, totals, None)
        rows = [(i, int(totals[i][0]) if i in totals else 0, *map(float, c)) for i, c in self._centres(totals).items()]
        return self.spark.createDataFrame(rows, CENTRE_SCHEMA)


def start_centre_stream(stream: DataFrame, centres: RunningCentres, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``centres`` current from a stream of product records in export order."""
    writer = stream.select("exported_at").writeStream.option("checkpointLocation", checkpoint).foreachBatch(centres.settle)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
