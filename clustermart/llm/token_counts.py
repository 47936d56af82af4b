"""Count the tokens of texts with machines compiled from a byte-level BPE tokenizer.

No token is ever built: the machines of :mod:`clustermart.llm.transducers`
annotate their transitions with counts.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from clustermart.llm.common import fresh_name, text_blocks
from clustermart.llm.transducers import (
    INNER_SPACE,
    LAST_BLANK,
    LAST_SPACE,
    LETTER,
    NUMBER,
    OTHER,
    TEXT_END,
    TokenMachine,
    byte_of,
    mark_endings,
    word_starts,
)
from clustermart.session import table_path

LIMIT = 1024


class TokenCounter:
    """Counts tokens as the byte-level BPE tokenizer of a specification gives them."""

    def __init__(self, spec: str):
        parts = json.loads(spec)
        model, words = parts["model"], parts["pre_tokenizer"] or {}
        plain = not any(model.get(x) for x in ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"))
        known = words.get("type") == "ByteLevel" and words.get("use_regex", True) and not words.get("add_prefix_space")
        added = parts["added_tokens"]
        exact = not any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added)
        if model["type"] != "BPE" or not plain or not known or parts["normalizer"] or not exact:
            raise ValueError("only plain byte-level BPE tokenizers can be compiled")
        codes = byte_of()
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.machine = TokenMachine([tuple("".join(chr(codes[c]) for c in half) for half in pair) for pair in pairs])
        self.special = re.compile(b"|".join(re.escape(t["content"].encode()) for t in added) or b"(?!)")
        self.words = Tokenizer.from_str(spec).pre_tokenizer
        self.classes = np.full(0x110000, -1, np.int8)
        self._classify(np.arange(128))

    def _classify(self, codes: np.ndarray) -> None:
        """Ask the tokenizer for the classes of characters: what does each one share a word with?"""
        tests = "".join(f"a{chr(c)}1{chr(c)}!" for c in codes.tolist())
        starts = np.zeros(len(tests) + 1, bool)
        starts[[place for _, (place, _) in self.words.pre_tokenize_str(tests)]] = True
        starts = starts[:-1].reshape(-1, 5)
        joins = [~starts[:, 1], ~starts[:, 3], ~starts[:, 4] & (codes != 32)]
        self.classes[codes] = np.select(joins, [LETTER, NUMBER, OTHER], LAST_SPACE)
        self.classes[codes[codes == 32]] = LAST_BLANK

    def _symbols(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Characters as symbols of the word machine; texts end at ``ends``."""
        symbols = self.classes[codes]
        new = symbols < 0
        if new.any():
            self._classify(np.unique(codes[new]))
            symbols = self.classes[codes]
        symbols[ends] = TEXT_END
        white = (symbols == LAST_BLANK) | (symbols == LAST_SPACE)
        inner = white[:-1] & (white[1:] | (symbols[1:] == TEXT_END))
        symbols[:-1][inner] = INNER_SPACE
        mark_endings(symbols, codes)
        return symbols

    def count(self, texts: list[bytes]) -> np.ndarray:
        """The number of tokens of each UTF-8 text."""
        parts = [self.special.split(x) for x in texts]
        per_text = np.fromiter(map(len, parts), np.int64, len(parts))
        parts = [x for some in parts for x in some]
        data = b"\n".join([*parts, b""])
        stops = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
        codes = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
        data = np.frombuffer(data, np.uint8)
        places = np.arange(len(data)) if len(codes) == len(data) else np.flatnonzero((data & 0xC0) != 0x80)
        starts = places[word_starts(self._symbols(codes, np.searchsorted(places, stops)))]
        sizes = np.diff(starts, append=len(data))
        ends = np.searchsorted(starts, stops)  # a text's end counts as a word of its own
        real = np.ones(len(starts), bool)
        real[ends] = False
        counts = np.zeros(len(starts) + 1, np.int64)
        counts[1:][real] = self.machine.count(data, starts[real], sizes[real])
        per_part = np.diff(np.cumsum(counts)[ends], prepend=0)
        last = np.cumsum(per_text)
        return np.diff(np.cumsum(per_part)[last - 1], prepend=0) + per_text - 1


@lru_cache(maxsize=1)
def _counter(spec: str) -> TokenCounter:
    return TokenCounter(spec)


def with_token_counts(documents: DataFrame, name: str, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``documents`` plus a column ``name`` with the number of tokens of each text; 0 for missing and empty ones.

    The counts equal those of the tokenizer itself. The strings of its special
    tokens count as one token each inside a text; none is added around it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = documents.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(spec.value)
        return pa.array(np.concatenate([np.zeros(0, np.int64), *(counter.count(x) for x in text_blocks(texts))]))

    return documents.withColumn(name, count(F.col(text_col)))


def document_token_counts(spark, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    name = fresh_name(documents, "n_tokens")
    counted = with_token_counts(documents, name, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), name, (F.col(name) > LIMIT).alias("over_limit"))
