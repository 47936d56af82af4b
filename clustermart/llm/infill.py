"""Rearrange documents so that a model learns to fill in their middle.

A document is cut at two random token boundaries into prefix, middle and
suffix, which are written with markers in another order. The boundaries of
many texts are kept as a learned rank index: straight segments that predict
the offset of the n-th boundary within a small error, plus the errors as single
bytes. A cut is predicted from its segment and corrected by the stored error,
so it is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clustermart.llm.common import fresh_name, text_blocks
from clustermart.session import table_path

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Per cent of the documents that are rearranged, and of these the share that starts with the suffix.
REARRANGED = 50
SUFFIX_FIRST = 80
#: Largest distance between a predicted and a true offset; it fits into one signed byte.
LARGEST_ERROR = 127

WHITE = np.isin(np.arange(256), [32, *range(9, 14)])


class RankIndex:
    """Increasing offsets, found by rank through straight segments and one-byte corrections."""

    def __init__(self, offsets: np.ndarray):
        self.errors = np.zeros(len(offsets), np.int8)
        low = np.zeros(min(len(offsets), 1), np.int64)
        high = np.full(len(low), len(offsets), np.int64)
        done = []
        while len(low):
            rise, run = offsets[high - 1] - offsets[low], np.maximum(high - low - 1, 1)
            sizes = high - low
            within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            ranks = within + np.repeat(low, sizes)
            line = np.repeat(offsets[low], sizes) + within * np.repeat(rise, sizes) // np.repeat(run, sizes)
            errors = offsets[ranks] - line
            fits = np.maximum.reduceat(np.abs(errors), np.cumsum(sizes) - sizes) <= LARGEST_ERROR
            good = np.repeat(fits, sizes)
            self.errors[ranks[good]] = errors[good]
            done.append(np.stack([low, offsets[low], rise, run])[:, fits])
            low, high = low[~fits], high[~fits]
            half = (low + high) // 2
            low, high = np.concatenate([low, half]), np.concatenate([half, high])
        segments = np.concatenate(done, axis=1) if done else np.zeros((4, 0), np.int64)
        self.first, self.offset, self.rise, self.run = segments[:, np.argsort(segments[0])]

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.first, ranks, "right") - 1
        return self.offset[at] + (ranks - self.first[at]) * self.rise[at] // self.run[at] + self.errors[ranks]


def cut_places(texts: list[bytes], draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text its number of tokens and, in code points, its two cuts.

    A token is a word with the white space before it; white space at the end
    is a token too. ``draws`` holds two numbers per text, taken modulo the
    number of boundaries.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    starts = np.concatenate([[0], ends[:-1]])
    white = WHITE[data]
    boundary = np.zeros(len(data) + 1, bool)
    boundary[1:-1] = white[1:] & ~white[:-1]
    boundary[ends[ends > starts]] = True
    places = np.flatnonzero(boundary)
    code_points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    index = RankIndex(code_points[places])
    before = np.searchsorted(places, starts, "right")
    tokens = np.searchsorted(places, ends, "right") - before
    tokens[ends == starts] = 0
    cuts = np.sort(draws % (tokens[:, None] + 1), axis=1)
    offsets = np.zeros_like(cuts)
    moved = cuts > 0
    offsets[moved] = index[(before[:, None] + cuts - 1)[moved]] - np.repeat(code_points[starts], 2).reshape(-1, 2)[moved]
    return tokens, offsets


CUTS = T.StructType([T.StructField(x, T.LongType()) for x in ("n", "first", "second")])


@F.arrow_udf(CUTS)
def _cuts(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    draws = np.stack([one.to_numpy(zero_copy_only=False), two.to_numpy(zero_copy_only=False)], axis=1)
    columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(3)]
    at = 0
    for block in text_blocks(texts):
        tokens, cuts = cut_places(block, draws[at : at + len(block)])
        at += len(block)
        for column, values in zip(columns, (tokens, cuts[:, 0], cuts[:, 1]), strict=True):
            column.append(values)
    return pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in columns], CUTS.fieldNames())


def fill_in_middle(documents: DataFrame, name: str, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` plus a struct column ``name``: ``n`` tokens, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``, for which the output is the text itself and the
    lengths are NULL. Empty and missing texts are plain and give an empty
    output, as are texts that hold a marker themselves. All draws follow from
    the seed and the id, so repeated rows give equal results; a missing id
    counts as an id without digits.
    """
    cuts, draw = fresh_name(documents, "cuts"), fresh_name(documents, "draw")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring(F.col(draw), 1 + 8 * k, 8), 16, 10).cast("bigint") for k in range(4)]
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains(text, F.lit(marker))
    plain = (text == "") | marked | (numbers[2] % 100 >= REARRANGED)
    form = F.when(plain, "plain").when(numbers[3] % 100 < SUFFIX_FIRST, "spm").otherwise("psm")
    first, second = F.col(cuts)["first"].cast("int"), F.col(cuts)["second"].cast("int")
    prefix, middle = F.substring(text, F.lit(1), first), F.substring(text, first + 1, second - first)
    suffix = F.substring(text, second + 1, F.length(text))
    output = (
        F.when(form == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(form == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(text)
    )
    out = documents.withColumn(draw, digest)
    out = out.withColumn(cuts, _cuts(F.col(text_col), numbers[0], numbers[1]))
    lengths = F.when(form != "plain", F.col(cuts)["first"]), F.when(form != "plain", F.col(cuts)["second"] - F.col(cuts)["first"])
    result = F.struct(
        F.col(cuts)["n"].alias("n"),
        form.alias("form"),
        lengths[0].alias("prefix_chars"),
        lengths[1].alias("middle_chars"),
        output.alias("output"),
    )
    return out.withColumn(name, result).drop(draw, cuts)


def restored(output: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    at = lambda i: F.get(parts, F.lit(i))
    return F.when(form == "psm", F.concat(at(1), at(3), at(2))).when(form == "spm", F.concat(at(2), at(3), at(1))).otherwise(output)


def infilling_documents(spark, data_dir: str) -> DataFrame:
    """How every document is rearranged, with digests of the result and of the text restored from it."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    made = fill_in_middle(documents, "made").select("doc_id", "made.*")
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
