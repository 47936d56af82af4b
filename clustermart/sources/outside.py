"""Keyed tables kept in an outside store, reached through any Spark data source."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class OutsideTable:
    """A table named by a data source ``format`` and its ``options``, such as ``jdbc`` with a url and a table.

    Give a ``schema`` where the source stores none, as for JSON and CSV files.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    schema: T.StructType | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format(self.format).options(**self.options)
        return (reader if self.schema is None else reader.schema(self.schema)).load()

    def append(self, rows: DataFrame) -> None:
        rows.write.format(self.format).options(**self.options).mode("append").save()


def append_missing(spark: SparkSession, source: DataFrame, target: OutsideTable, key: str = "code") -> None:
    """Append the rows of ``source`` whose key ``target`` lacks; rows already there are left alone.

    Columns that ``source`` lacks become NULL, and its other columns are left
    out. Of rows with equal keys one is taken; rows without a key are skipped.
    Each run looks at what the table holds, so one that follows a stop adds
    only the rest, and one that follows a complete run adds nothing.
    """
    stored = target.read(spark)
    columns = [
        (F.col(f.name) if f.name in source.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in stored.schema
    ]
    rows = source.where(F.col(key).isNotNull()).dropDuplicates([key])
    target.append(rows.join(stored.select(key), key, "left_anti").select(*columns))
