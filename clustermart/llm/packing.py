"""Pack tokenised documents into sequences of a fixed length with minimum slack.

Documents are tokenised on the executors and cut into pieces no longer than a
sequence. Pieces are dealt to packing groups of bounded size. Within a group
sequences are filled by minimum bin slack: the longest remaining piece opens a
sequence, a subset-sum search over the remaining lengths (a bit set of
reachable sums) finds the fullest combination that completes it, and those
pieces are removed. A combination is used as often as its lengths allow, so
the work follows the number of distinct lengths, not of pieces.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from clustermart.llm.common import stored, text_blocks
from clustermart.llm.transducers import (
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

SEQUENCE = 2048
END_OF_DOCUMENT = 0
#: Pieces packed together; a group leaves at most a few sequences half empty.
GROUP_PIECES = 60_000
#: Character classes besides those of the word machine.
SPACE, UNKNOWN = 20, 21

PIECES = T.ArrayType(
    T.StructType(
        [
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids_crc32", T.LongType()),
        ]
    )
)


class WordTokenizer:
    """Token ids of whole texts, for tokenizers that lower-case texts, split them into words and then merge bytes.

    Words and tokens come from machines compiled from the vocabulary. Texts with
    special-token markup, or with characters that this Python doesn't know yet, go to the tokenizer itself.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        model = json.loads(spec)["model"]
        codes, suffix = byte_of(), model["end_of_word_suffix"]

        def coded(token: str) -> str:
            own = [codes[c] for c in token.removesuffix(suffix)]
            if token.endswith(suffix):
                own[-1] += 256
            return "".join(map(chr, own))

        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.machine = TokenMachine([(coded(a), coded(b)) for a, b in pairs])
        vocabulary = {coded(token): number for token, number in model["vocab"].items()}
        self.ids = np.array([vocabulary[token] for token in self.machine.tokens], np.uint32)
        self.classes = np.full(0x110000, -1, np.int8)

    def _classify(self, codes: np.ndarray) -> None:
        kinds = {"L": LETTER, "N": NUMBER, "Z": SPACE, "?": UNKNOWN}
        for code in codes.tolist():
            kind = unicodedata.category(chr(code))
            white = chr(code).isspace() and not 28 <= code <= 31
            self.classes[code] = kinds.get("?" if kind == "Cn" else "Z" if white else kind[0], OTHER)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each text; a missing one has none."""
        for block in text_blocks(texts, 1 << 18):
            yield from self._encode_block(block)

    def _encode_block(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        lowered = [b"" if b"<|" in x else lower_cased(x) for x in texts]
        data = b"\n".join([*lowered, b""])
        stops = np.cumsum(np.fromiter(map(len, lowered), np.int64, len(lowered)) + 1) - 1
        characters = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
        codes = np.frombuffer(data, np.uint8).astype(np.int16)
        places = np.arange(len(codes)) if len(characters) == len(codes) else np.flatnonzero((codes & 0xC0) != 0x80)

        kinds = self.classes[characters]
        if (kinds < 0).any():
            self._classify(np.unique(characters[kinds < 0]))
            kinds = self.classes[characters]
        symbols = kinds.copy()
        symbols[(kinds == NUMBER) | (kinds == SPACE) | (kinds == UNKNOWN)] = LAST_SPACE  # each a word of its own
        symbols[np.searchsorted(places, stops)] = TEXT_END
        mark_endings(symbols, characters)
        first = np.flatnonzero(word_starts(symbols))
        starts = places[first]
        ends = np.append(starts[1:], len(codes))
        real = kinds[first] != SPACE
        starts, ends = starts[real], ends[real]
        codes[ends - 1] += 256
        at, tokens = self.machine.tokens_at(codes, starts, ends - starts)
        ids = np.split(self.ids[tokens], np.searchsorted(at, stops[:-1]))
        unknown = set(np.searchsorted(stops, places[kinds == UNKNOWN]).tolist())
        for number, text in enumerate(texts):
            if number in unknown or b"<|" in text:
                yield np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, np.uint32)
            else:
                yield ids[number]


def lower_cased(text: bytes) -> bytes:
    """A text composed and lower-cased character by character."""
    if text.isascii():
        return text.lower()
    # Python writes a sigma at the end of a word in another way.
    return unicodedata.normalize("NFC", text.decode()).replace("\u03a3", "\u03c3").lower().encode()


@lru_cache(maxsize=1)
def _tokenizer(spec: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
    return WordTokenizer(spec)


def tokenized_pieces(
    documents: DataFrame, tokenizer_file: str, length: int = SEQUENCE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of each document: its number, start, length and the CRC-32 of its ids.

    A document is its token ids followed by an end-of-document id; a missing
    text counts as empty, which leaves that one id.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = documents.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf(PIECES)
    def pieces(texts: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(spec.value)
        out = []
        for ids in tokenizer.encode(texts):
            ids = np.append(ids, END_OF_DOCUMENT).astype("<u4")
            parts = [ids[i : i + length] for i in range(0, len(ids), length)]
            out.append(
                [
                    {"piece": k, "start": k * length, "length": len(x), "ids_crc32": zlib.crc32(x.tobytes())}
                    for k, x in enumerate(parts)
                ]
            )
        return pa.array(
            out,
            pa.list_(
                pa.struct(
                    [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
                )
            ),
        )

    return documents.select(F.col(id_col), F.explode(pieces(F.col(text_col))).alias("p")).select(id_col, "p.*")


def fullest_combination(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths, with how many of each, whose sum is the largest up to ``room``.

    ``counts`` says how many pieces of each length there are. Bit s of
    ``reach`` is set when some choice sums to s; longer lengths come first, and
    the search ends once the room can be filled exactly.
    """
    full = (1 << (room + 1)) - 1
    reach = 1
    steps: list[tuple[int, int, int]] = []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << (length * take) & full
            left -= take
            take *= 2
        if reach >> room & 1:
            break
    total = reach.bit_length() - 1
    chosen: dict[int, int] = {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length, the sequence it goes to and its offset there; sequences count from 0."""
    order = np.argsort(-lengths, kind="stable")
    values, firsts, sizes = np.unique(-lengths[order], return_index=True, return_counts=True)
    counts = {int(-v): int(n) for v, n in zip(values, sizes, strict=True)}
    following = {int(-v): int(i) for v, i in zip(values, firsts, strict=True)}
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    n_sequences = 0
    while counts:
        longest = max(counts)
        rest = counts | {longest: counts[longest] - 1}
        chosen = fullest_combination({k: n for k, n in rest.items() if n}, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(counts[k] // n for k, n in chosen.items())
        at = 0
        for length, n in chosen.items():
            rows = order[following[length] : following[length] + n * times]
            sequence[rows] = n_sequences + np.repeat(np.arange(times), n)
            offset[rows] = at + np.tile(np.arange(n) * length, times)
            following[length] += n * times
            counts[length] -= n * times
            at += n * length
            if not counts[length]:
                del counts[length]
        n_sequences += times
    return sequence, offset


def pack_documents(
    documents: DataFrame, tokenizer_file: str, length: int = SEQUENCE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Sequences hold at most ``length`` tokens, without gaps; sequence numbers
    are unique but not consecutive. Repeated rows and repeated or NULL ids are
    packed row by row. An empty table gives no pieces.
    """
    pieces = stored(
        tokenized_pieces(documents, tokenizer_file, length, id_col, text_col).withColumn(
            "deal", F.monotonically_increasing_id()
        ),
        "pieces",
    )
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    schema = T.StructType(
        [f for f in pieces.schema if f.name != "deal"]
        + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack_lengths(rows["length"].to_numpy(), length)
        return rows.drop(columns=["deal", "part"]).assign(sequence_id=key[0] + sequence * groups, offset=offset)

    part = F.pmod(F.xxhash64("deal"), F.lit(groups))
    return pieces.withColumn("part", part).groupBy("part").applyInPandas(pack, schema)


def packed_sequences(spark, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
