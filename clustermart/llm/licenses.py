"""Find licence tags and notices in documents and judge how far they restrict reuse.

An Aho-Corasick automaton finds all notice phrases in one pass over the
normalised words. Machine-readable tags carry expressions such as
``MIT OR (GPL-2.0 AND CC-BY-4.0)``; a shunting-yard parser turns these into
postfix order and evaluates them.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clustermart.llm.common import as_bytes, words_of
from clustermart.session import table_path

# Phrases counted as notices of their own, and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Further notice phrases and their labels.
MORE_PHRASES = {
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "public domain": "public-domain",
    "cc0": "public-domain",
}
TAG_PHRASE = "spdx license identifier"

# How far each label restricts reuse: 0 not at all, 1 entirely.
RESTRICTION = {
    "public-domain": 0.0,
    "mit": 0.1,
    "bsd": 0.1,
    "apache": 0.15,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.5,
    "cc-by-sa": 0.5,
    "gpl": 0.7,
    "cc-by-nd": 0.7,
    "cc-by-nc": 0.8,
    "agpl": 0.8,
    "reserved": 1.0,
}
#: What an unknown identifier in an expression counts as.
UNKNOWN_RESTRICTION = 0.6

TAG = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
TOKEN = re.compile(r"[()]|[A-Za-z0-9.+-]+")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def license_label(identifier: str) -> str:
    """The label of a licence identifier: the longest known label that starts it, else itself."""
    name = identifier.lower()
    known = [x for x in RESTRICTION if name == x or name.startswith((f"{x}-", f"{x}+"))]
    return "public-domain" if name.startswith("cc0") else max(known, key=len, default=name)


def postfix(expression: str) -> list[str]:
    """A licence expression in postfix order (shunting-yard).

    The expression ends where an operator or operand no longer fits, so prose
    after a tag is not read as part of it. Unclosed brackets close at the end.
    """
    out: list[str] = []
    held: list[str] = []
    operand_next = True
    for token in TOKEN.findall(expression):
        operator = PRECEDENCE.get(token.lower())
        if operand_next and token == "(":
            held.append(token)
        elif operand_next and token != ")" and not operator:
            out.append(token)
            operand_next = False
        elif not operand_next and operator:
            while held and PRECEDENCE.get(held[-1], 0) >= operator:
                out.append(held.pop())
            held.append(token.lower())
            operand_next = True
        elif not operand_next and token == ")" and "(" in held:
            while held[-1] != "(":
                out.append(held.pop())
            held.pop()
        else:
            break
    if operand_next and held and held[-1] != "(":
        held.pop()  # an operator without its right side
    return out + [x for x in reversed(held) if x != "("]


def evaluate(expression: str) -> tuple[set[str], float | None]:
    """Labels in a licence expression and its restriction.

    ``and`` takes the stricter side, ``or`` the freer one, and ``with`` an
    exception that eases its licence by a tenth. None without any identifier.
    """
    labels: set[str] = set()
    values: list[float] = []
    order = postfix(expression)
    for i, token in enumerate(order):
        if token in PRECEDENCE and len(values) > 1:
            right, left = values.pop(), values.pop()
            values.append({"and": max(left, right), "or": min(left, right), "with": max(0.0, left - 0.1)}[token])
        else:
            label = license_label(token)
            if order[i + 1 : i + 2] != ["with"]:
                labels.add(label)
            values.append(RESTRICTION.get(label, UNKNOWN_RESTRICTION))
    return labels, values[0] if values else None


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in {**MORE_PHRASES, **BASE_PHRASES, TAG_PHRASE: ""}.items():
        automaton.add_word(f" {phrase} ", (phrase, label))
    automaton.make_automaton()
    return automaton


NOTICES = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_base", T.LongType()),
        T.StructField("first_word", T.LongType()),
        T.StructField("last_word", T.LongType()),
        T.StructField("base_labels", T.StringType()),
        T.StructField("labels", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def scan_text(data: bytes | None) -> tuple:
    """One document's notices, in the order of the fields of ``NOTICES``."""
    words = words_of(data)
    stream = f" {b' '.join(words).decode()} "
    base_labels: set[str] = set()
    labels: set[str] = set()
    first = last = None
    n_base = at = index = 0
    tagged = False
    places = []
    for end, (phrase, label) in _automaton().iter(stream):
        if phrase in BASE_PHRASES:
            places.append(end - len(phrase) - 1)
            base_labels.add(label)
        if label:
            labels.add(label)
        else:
            tagged = True
    for place in sorted(places):
        index += stream.count(" ", at, place)
        at = place
        first = index if first is None else first
        last = index
        n_base += 1
    restriction = [RESTRICTION[x] for x in labels]
    if tagged:
        for expression in TAG.findall(data.decode()):
            found, value = evaluate(expression)
            labels |= found
            restriction += [value] if value is not None else []
    joined = (",".join(sorted(x)) for x in (base_labels, labels))
    return len(words), n_base, first, last, *joined, max(restriction, default=0.0)


@F.arrow_udf(NOTICES)
def license_notices(texts: pa.Array) -> pa.Array:
    """Licence notices of each text, as a struct; see ``find_licenses``."""
    names = NOTICES.fieldNames()
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    rows = [scan_text(x) for x in as_bytes(texts)]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def find_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word and notice counts, labels and a restriction score from 0 (free to use) to 1 (reserved).

    ``first_word`` and ``last_word`` are the start of the first and last base
    phrase, counted in words from 0. All notices of a document hold together,
    so the strictest sets its score. A missing or empty text has no words, no
    notices and score 0. Each input row gives one output row.
    """
    return documents.select(F.col(id_col), license_notices(F.col(text_col)).alias("found")).select(id_col, "found.*")


def document_licenses(spark, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return find_licenses(spark.read.parquet(table_path(data_dir, "documents")))
