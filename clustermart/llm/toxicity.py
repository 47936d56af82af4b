"""Toxicity scores learned by weak supervision.

Many weak voters look at each document: word stems whose use in a labelled
sample points to toxicity, a fixed list of insults, several such words in one
text, and patterns such as shouting. Labels are not needed to trust them: a generative label model
estimates each voter's accuracy, and which voters repeat each other, from how
often voters agree over all documents. Its posterior then trains a linear
classifier on the votes, which scores every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clustermart.llm.common import as_bytes, bounded_sample, stored, words_of
from clustermart.llm.linear import fit_logistic, logit, sigmoid
from clustermart.session import table_path

#: Labelled documents from which voter stems are learned, at most.
LABELLED_SAMPLE = 10_000
#: Distinct vote combinations on which the classifier is trained, at most.
TRAINING_PATTERNS = 20_000
#: Voter stems learned from the sample, at most, and candidates that compete to be one.
LEARNED_STEMS = 64
CANDIDATES = 2_000
#: Letters of a stem, least and most.
STEM_LETTERS = (3, 8)
#: A stem's evidence, in nats, that toxic texts use it more than others do.
LEAST_GAIN = 20
THRESHOLD = 0.7

# Insults that vote for toxicity wherever they occur.
INSULTS = ("idiot", "moron", "stupid", "scum", "loser", "pathetic", "worthless", "disgusting", "imbecile", "bastard")

PATTERNS = {
    "shouting": re.compile(rb"(?:\b[A-Z]{3,}\b[ ,]*){3}"),
    "exclaiming": re.compile(rb"!{2,}"),
    "masked word": re.compile(rb"\b[a-zA-Z]\*{2,}[a-zA-Z]?\b"),
}


@dataclass(frozen=True)
class LabelModel:
    """What the votes say: per voter its rates among toxic and other documents and its share of own evidence."""

    prior: float
    among_toxic: np.ndarray
    among_clean: np.ndarray
    share: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The probability of toxicity for rows of 0/1 votes."""
        fired = np.log(self.among_toxic / self.among_clean) * self.share
        silent = np.log((1 - self.among_toxic) / (1 - self.among_clean)) * self.share
        return sigmoid(logit(self.prior) + votes @ fired + (1 - votes) @ silent)


def fit_label_model(counts: np.ndarray, n: int, prior: float) -> LabelModel:
    """Estimate voter accuracies and correlations from how many documents each pair of voters shares.

    Given the class, independent voters have a covariance of rank one, so its
    off-diagonal part determines how far each voter's rate differs between the
    classes. Pairs that stay far above that fit are correlated: they are left
    out of the next fit, and such voters share one voter's weight of evidence.
    """
    n = max(n, 1)
    rate = np.diag(counts) / n
    covariance = counts / n - np.outer(rate, rate)
    spread = np.sqrt(np.maximum(rate * (1 - rate), 1e-12))
    used = ~np.eye(len(rate), dtype=bool) & (np.minimum.outer(rate, rate) > 0)
    alike = np.zeros_like(used)
    factor = spread * 0.3
    for _ in range(4):
        for _ in range(200):
            seen = used @ (factor**2)
            factor = 0.5 * factor + 0.5 * ((covariance * used) @ factor) / np.maximum(seen, 1e-12)
        left = (covariance - np.outer(factor, factor)) / np.outer(spread, spread)
        alike |= used & (left > 0.3)
        used &= ~alike
    if factor.sum() < 0:
        factor = -factor
    gap = factor / np.sqrt(prior * (1 - prior))
    least = 1 / (n + 2)
    among_toxic = np.clip(rate + (1 - prior) * gap, least, 1 - least)
    among_clean = np.clip(rate - prior * gap, least, 1 - least)
    return LabelModel(prior, among_toxic, among_clean, 1 / (1 + alike.sum(axis=1)))


@lru_cache(maxsize=4)
def _stem_index(stems: tuple[str, ...]) -> dict[int, dict[bytes, int]]:
    """Voter numbers by stem, grouped by the stem's length in bytes."""
    index: dict[int, dict[bytes, int]] = {}
    for i, stem in enumerate(stems):
        index.setdefault(len(stem.encode()), {})[stem.encode()] = i
    return index


def vote(data: bytes | None, stems: tuple[str, ...]) -> list[int]:
    """The voters that fire on a text, by number: the stems, then two counts of stem words, then the patterns."""
    words = words_of(data)
    fired = [own[x] for k, own in _stem_index(stems).items() for x in [w[:k] for w in words] if x in own]
    m = len(stems)
    several = [m + k for k in range(2) if len(fired) > k + 1]
    return sorted(set(fired)) + several + [m + 2 + k for k, p in enumerate(PATTERNS.values()) if data and p.search(data)]


def _with_votes(documents: DataFrame, stems: tuple[str, ...], id_col: str, text_col: str) -> DataFrame:
    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def votes(texts: pa.Array) -> pa.Array:
        return pa.array([vote(x, stems) for x in as_bytes(texts)], pa.list_(pa.int32()))

    return documents.select(F.col(id_col), votes(F.col(text_col)).alias("votes"))


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("word", T.StringType()), T.StructField("left", T.StringType())])))
def _contexts(texts: pa.Array) -> pa.Array:
    """The distinct pairs of a word and the word before it."""
    out = []
    for data in as_bytes(texts):
        words = words_of(data)
        out.append([{"word": w, "left": p} for p, w in set(zip([b"", *words], words, strict=False))])
    kind = pa.list_(pa.struct([("word", pa.binary()), ("left", pa.binary())]))
    return pa.array(out, kind).cast(pa.list_(pa.struct([("word", pa.string()), ("left", pa.string())])))


def learn_stems(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> tuple[str, ...]:
    """Stems that point to toxicity in a bounded labelled sample, followed by the fixed insults.

    A word counts once per different left neighbour, so many copies of one
    text are no evidence for its words. Of stems that start each other only
    the most telling is kept.
    """
    pairs = labelled.select(F.explode(_contexts(F.col(text_col))).alias("c"), F.col(label_col).alias("toxic"))
    toxic, clean = (F.count_if(F.col("toxic") == y).alias(name) for y, name in ((1, "toxic"), (0, "clean")))
    words = stored(pairs.select("c.*", "toxic").distinct().groupBy("word").agg(toxic, clean), "word-contexts")
    total = words.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total[0] or not total[1]:
        return INSULTS
    least, most = STEM_LETTERS
    stem = F.explode(F.expr(f"transform(sequence({least}, least({most}, length(word))), k -> left(word, k))"))
    stems = (
        words.filter(F.length("word") >= least)
        .select(stem.alias("stem"), "toxic", "clean")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("expected", (F.col("clean") + 1) * (total[0] / total[1]))
        .filter("toxic > 4 * expected")
        .withColumn("gain", F.expr("toxic * ln(toxic / expected) - toxic + expected"))
        .filter(F.col("gain") >= LEAST_GAIN)
        .orderBy(F.desc("gain"), F.desc(F.length("stem")), "stem")
        .limit(CANDIDATES)
    )
    chosen: list[str] = []
    for r in stems.collect():
        if len(chosen) < LEARNED_STEMS and not any(r.stem.startswith(x) or x.startswith(r.stem) for x in chosen):
            chosen.append(r.stem)
    return (*chosen, *(x for x in INSULTS if not any(x.startswith(y) for y in chosen)))


def score_toxicity(
    documents: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> DataFrame:
    """A toxicity score from 0 to 1 for every document, as ``(id, score)``.

    ``labelled`` holds texts with labels 0 or 1 and should be a bounded sample;
    it gives the voter stems and the prior. Without labels only the fixed
    voters vote, with a prior of one in ten. A missing or empty text gets the
    score of a document on which no voter fires. One row per input row.
    """
    known = labelled.filter(F.col(label_col).isin(0, 1))
    stems = learn_stems(known, text_col, label_col)
    rate = known.agg(F.avg(F.col(label_col).cast("double"))).first()[0]
    prior = min(max(rate if rate is not None else 0.1, 0.01), 0.5)

    votes = stored(_with_votes(documents, stems, id_col, text_col), "votes")
    m = len(stems) + 2 + len(PATTERNS)
    counts = np.zeros((m, m))
    pairs = votes.select("votes", F.explode("votes").alias("a")).select("a", F.explode("votes").alias("b"))
    for r in pairs.groupBy("a", "b").count().collect():  # at most one row per pair of voters
        counts[r.a, r.b] = r["count"]
    model = fit_label_model(counts, votes.count(), prior)

    patterns = votes.groupBy("votes").count().orderBy(F.desc("count"), "votes").limit(TRAINING_PATTERNS).collect()
    x = np.zeros((len(patterns), m))
    for i, r in enumerate(patterns):
        x[i, r.votes] = 1
    repeats = np.sqrt(np.array([r["count"] for r in patterns], float))
    weights = fit_logistic(x, model.posterior(x), repeats) if patterns else np.zeros(m + 1)

    @F.arrow_udf(T.DoubleType())
    def score(fired: pa.Array) -> pa.Array:
        values = [weights[-1] + weights[v].sum() for v in fired.to_pylist()]
        return pa.array(sigmoid(np.array(values, float)), pa.float64())

    return votes.select(id_col, score("votes").alias("score"))


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept out of training: one in three, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(True))


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside the held-out third."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "toxic")
    sample = bounded_sample(labels.filter("toxic is not null").filter(~held_out()), "doc_id", LABELLED_SAMPLE)
    labelled = documents.join(F.broadcast(sample), "doc_id")
    scored = score_toxicity(documents, labelled)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
