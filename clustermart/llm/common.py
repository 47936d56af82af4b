"""Helpers shared by the text operators: word splitting, row identity and stored intermediate tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermart.session import run_dir

# Byte map that lower-cases A-Z and blanks every byte that cannot be part of a word.
# Words are runs of digits, letters and non-ASCII characters; in UTF-8 every byte of a
# non-ASCII character is 0x80 or above, so splitting bytes splits characters exactly.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(data: bytes | None) -> list[bytes]:
    """The lower-cased words of a UTF-8 text; none for a missing text."""
    return data.translate(WORD_BYTES).split() if data else []


def as_bytes(texts: pa.Array, step: int = 256) -> Iterator[bytes | None]:
    """A string column as UTF-8 bytes, without decoding it; few rows at a time leave Arrow's memory."""
    for low in range(0, len(texts), step):
        yield from texts.slice(low, step).cast(pa.large_binary()).to_pylist()


def text_blocks(texts: pa.Array, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The texts as UTF-8 bytes, missing ones as empty, in lists of about ``size`` bytes; a longer text stands alone."""
    block: list[bytes] = []
    total = 0
    for text in as_bytes(texts):
        text = text or b""
        if block and total + len(text) > size:
            yield block
            block, total = [], 0
        block.append(text)
        total += len(text)
    if block:
        yield block


def rows_of(batches: Iterable[pa.RecordBatch], step: int = 256) -> Iterator[dict]:
    """The rows of Arrow batches, few at a time."""
    for batch in batches:
        for low in range(0, batch.num_rows, step):
            yield from batch.slice(low, step).to_pylist()


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have yet, compared as Spark does, ignoring case."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps then neither recompute the rows nor depend on the executors
    that made them. The folder is new for each call.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, those with the smallest hashes of ``key``; all rows when there are no more than that."""
    share = limit / max(df.count(), 1)
    if share >= 1:
        return df
    place = F.pmod(F.xxhash64(key), F.lit(1 << 30))
    return df.filter(place < math.floor(share * (1 << 30))).orderBy(place, key).limit(limit)
