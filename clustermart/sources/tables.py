"""Parquet datasets, versioned datasets and keyed tables on a shared file system.

The model input and the predictions are plain Parquet datasets. A versioned
dataset (metrics, a saved model, or a keyed table with one row per key) is
written as a sequence of complete versions. Each version is a folder of its own; a small JSON log in
``<root>/_log`` records, per commit, the version number, its data folder, its
format and the markers (export times, batch ids, stream epochs) that the
commit applied. Readers use the highest logged version, so the previous
version stays readable until the new one is complete, a job stopped half way
leaves the dataset as it was, and nothing is ever deleted. This assumes one
writer per dataset at a time. The format is Parquet by default; any Spark data
source can be passed instead, such as a Cassandra connector where one is
installed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clustermart.session import table_path

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("data", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("applied", T.ArrayType(T.StringType())),
        T.StructField("committed_at", T.StringType()),
        T.StructField("parts", T.MapType(T.StringType(), T.StringType())),
    ]
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table of a data folder."""
    return scan_parquet(spark, table_path(base_dir, name))


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read nested or flat Parquet with its stored schema, or with the given one."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_rows(df: DataFrame, path: str) -> None:
    """Write rows to a new Parquet dataset, failing if it exists (quarantine tables)."""
    df.write.mode("errorifexists").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the Hadoop file system that serves it."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).exists(hadoop_path))


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    location = f"{root}/_log"
    if not path_exists(spark, location):
        return None
    try:
        return spark.read.schema(LOG_SCHEMA).json(location)
    except AnalysisException:
        return None


def _current(spark: SparkSession, root: str):
    log = _log(spark, root)
    if log is None:
        return None
    rows = log.orderBy(F.desc("version")).limit(1).collect()
    return rows[0] if rows else None


def applied_markers(spark: SparkSession, root: str) -> set[str]:
    """Every marker recorded by the commits of a keyed table."""
    log = _log(spark, root)
    if log is None:
        return set()
    rows = log.select(F.explode_outer("applied").alias("m")).where("m IS NOT NULL").distinct().collect()
    return {r.m for r in rows}


def _append_log(
    spark: SparkSession,
    root: str,
    version: int,
    data: str,
    fmt: str,
    note: str,
    applied: Iterable[str],
    parts: dict[str, str] | None = None,
) -> None:
    row = (version, data, fmt, note, list(applied), dt.datetime.now(dt.timezone.utc).isoformat(), parts)
    spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/_log")


def new_version(spark: SparkSession, root: str) -> tuple[int, str]:
    """The next version number of a versioned dataset and a fresh folder for its data."""
    current = _current(spark, root)
    version = 0 if current is None else current.version + 1
    return version, f"{root}/v{version:08d}-{uuid.uuid4().hex[:8]}"


def log_version(
    spark: SparkSession,
    root: str,
    version: int,
    data: str,
    fmt: str,
    note: str = "",
    applied: Iterable[str] = (),
    parts: dict[str, str] | None = None,
) -> None:
    """Make a completely written version the current one; ``parts`` are the folders of a table split by key."""
    _append_log(spark, root, version, data, fmt, note, applied, parts)


def current_parts(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each part of a table split by key; none before its first commit."""
    current = _current(spark, root)
    return {} if current is None else current.parts or {}


def commit_version(
    spark: SparkSession,
    root: str,
    df: DataFrame,
    note: str = "",
    applied: Iterable[str] = (),
    fmt: str = "parquet",
) -> int:
    """Write ``df`` as the next complete version of the dataset and log it."""
    version, data = new_version(spark, root)
    df.write.format(fmt).mode("errorifexists").save(data)
    log_version(spark, root, version, data, fmt, note, applied)
    return version


def _move(spark: SparkSession, source: str, target: str) -> None:
    sc = spark.sparkContext
    old, new = (sc._jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    files = old.getFileSystem(sc._jsc.hadoopConfiguration())
    files.mkdirs(new.getParent())
    if not files.rename(old, new):
        raise OSError(f"can't move {source} to {target}")


def replace_parquet(spark: SparkSession, path: str, df: DataFrame) -> str | None:
    """Replace the plain Parquet dataset at ``path`` (model input, predictions) by ``df``.

    The new rows are written beside it first and take its place once complete,
    so a job that fails leaves the dataset as it was, and ``df`` may read it.
    The earlier dataset is set aside, not deleted; its new folder is returned,
    None if there was none. A job stopped between the two moves leaves no
    dataset at ``path``: run it again. A folder that holds no finished dataset
    is refused.
    """
    path = path.rstrip("/")
    name = path.rsplit("/", 1)[-1]
    aside = f"{path.removesuffix(name)}_{name}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    replaces = path_exists(spark, path)
    if replaces and not any(path_exists(spark, f"{path}/{mark}") for mark in ("_SUCCESS", "_log")):
        raise ValueError(f"{path} exists and holds no finished dataset")
    df.write.mode("errorifexists").parquet(f"{aside}-new")
    if replaces:
        _move(spark, path, f"{aside}-replaced")
    _move(spark, f"{aside}-new", path)
    return f"{aside}-replaced" if replaces else None


def write_metrics(spark: SparkSession, root: str, metrics: DataFrame) -> int:
    """Store metric records as a new JSON Lines version, one record per row."""
    return commit_version(spark, root, metrics.coalesce(1), note="metrics", fmt="json")


def current_path(spark: SparkSession, root: str) -> tuple[str, str]:
    """The data folder and format of the current version; a folder without versions is read as plain Parquet."""
    current = _current(spark, root)
    if current is None and path_exists(spark, root):
        return root, "parquet"
    if current is None:
        raise FileNotFoundError(f"no versioned dataset at {root}")
    return current.data, current.format or "parquet"


def read_current(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the current version of a versioned dataset or keyed table."""
    data, fmt = current_path(spark, root)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(data)


def adopt_dataset(spark: SparkSession, root: str, path: str, note: str = "adopted", fmt: str = "parquet") -> bool:
    """Register an existing dataset as the first version of an empty table, without copying.

    Returns False and leaves the table alone when it already has a version.
    """
    if _current(spark, root) is not None:
        return False
    _append_log(spark, root, 0, path, fmt, note, ())
    return True


def create_keyed_table(spark: SparkSession, root: str, schema: T.StructType, key: str = "code") -> bool:
    """Create an empty keyed table if absent; an existing table keeps all its rows.

    Returns True when the table was created.
    """
    if key not in schema.fieldNames():
        raise ValueError(f"key {key!r} is not a column of the schema")
    if _current(spark, root) is not None:
        return False
    commit_version(spark, root, spark.createDataFrame([], schema), note="created")
    return True


def scan_keyed_table(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the current version of a keyed table."""
    return read_current(spark, root, schema)


def upsert_keyed_table(
    spark: SparkSession,
    root: str,
    incoming: DataFrame,
    key: str = "code",
    applied: Iterable[str] = (),
    note: str = "upsert",
) -> int:
    """Insert new keys and replace the whole row of existing ones; keep all other rows.

    ``incoming`` must hold at most one row per key. The merge is one full outer
    join on the key: a key present in ``incoming`` takes all of its values,
    NULLs included, and every other key keeps its stored row. Each side is read
    once, and the merge is written as a new version, so the stored version
    stays readable until it is complete.
    """
    existing = scan_keyed_table(spark, root)
    others = [c for c in existing.columns if c != key]
    new = incoming.select(key, *[F.col(c).alias(f"_new_{c}") for c in others], F.lit(True).alias("_new"))
    old = existing.select(key, *[F.col(c).alias(f"_old_{c}") for c in others])
    merged = old.join(new, on=key, how="full_outer").select(
        key,
        *[F.when(F.col("_new"), F.col(f"_new_{c}")).otherwise(F.col(f"_old_{c}")).alias(c) for c in others],
    )
    return commit_version(spark, root, merged, note=note, applied=applied)
