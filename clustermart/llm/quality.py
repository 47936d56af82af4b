"""Document quality from a text classifier and the record of the site it comes from.

A classifier judges each document by its form. Its evidence is then combined
with that of the document's site and of the section within the site. Both are
estimated by empirical Bayes: a section's rate is shrunk toward its site's and
a site's toward the global rate, the more the fewer documents it has, with
prior strengths fitted to how much sites and sections really differ.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clustermart.llm.common import as_bytes, bounded_sample, fresh_name, stored
from clustermart.llm.linear import fit_logistic, logit, sigmoid
from clustermart.session import table_path

#: Labelled documents on which the classifier is trained, at most.
LABELLED_SAMPLE = 20_000
#: Site sections whose statistics are broadcast, at most; more are joined by a shuffle.
BROADCAST_SECTIONS = 200_000
THRESHOLD = 0.5

# Characters that running text seldom holds, in groups that tend to appear together in junk.
MARKS = (b"#$%&*@^~", b"|<>{}[]\\=_", b"!?", b"0123456789")


def features(data: bytes | None) -> list[float]:
    """The form of a text: shares of unusual marks, capitals, repeated neighbours, repeated words and lines."""
    data = data or b""
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(len(data), 1)
    words, lines = data.split(), data.split(b"\n")
    marks = [counts[list(group)].sum() / size for group in MARKS]
    capitals = counts[65:91].sum() / max(counts[65:91].sum() + counts[97:123].sum(), 1)
    stutter = sum(map(eq, words, words[1:])) / max(len(words), 1)
    variety = len(set(words)) / max(len(words), 1) ** 0.9
    lines_again = 1 - len(set(lines)) / len(lines)
    shares = np.minimum([*marks, capitals / 4, stutter, lines_again], 0.25)
    return [*np.sqrt(shares), min(variety, 2.0), min(len(words), 20) / 20]


N_FEATURES = len(features(b""))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_features(texts: pa.Array) -> pa.Array:
    return pa.array([features(x) for x in as_bytes(texts)], pa.list_(pa.float64()))


def fit_classifier(labelled: DataFrame, text_col: str = "text", label_col: str = "quality") -> np.ndarray:
    """Weights of the form classifier, from a bounded sample of texts labelled 1 (good) or 0.

    Without two classes to tell apart the classifier has no weights, so every document passes.
    """
    rows = labelled.filter(F.col(label_col).isin(0, 1)).select(text_features(F.col(text_col)), F.col(label_col)).collect()
    if len({r[1] for r in rows}) < 2:
        return np.append(np.zeros(N_FEATURES), 4.0)
    y = np.array([r[1] for r in rows], float)
    return fit_logistic(np.array([r[0] for r in rows]), y, np.ones(len(y)), penalty=0.01)


def prior_strength(total: float, mean: float, n_groups: int, between: float) -> float:
    """How many documents a group's prior counts for, from the variance of rates between groups (moments)."""
    noise = mean * (1 - mean) * n_groups / max(total, 1)
    return float(np.clip(mean * (1 - mean) / max(between - noise, 1e-4), 1, 10_000))


def section_posteriors(judged: DataFrame, good: str) -> DataFrame:
    """Per site and section the shrunken rate of good documents; ``judged`` has site, section and ``good``.

    Documents are pre-aggregated by section, so a site with a large share of
    all rows sends one row per section and task.
    """
    sections = judged.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum(good).alias("good"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("good").alias("site_good"))

    def spread(groups: DataFrame, n: str, good: str) -> tuple[float, float]:
        """The overall rate, and the strength of a prior at that rate."""
        s = groups.agg(
            F.sum(n), F.sum(good), F.count("*"), F.sum(F.pow(F.col(good), F.lit(2)) / F.col(n))
        ).first()
        total, mean = s[0] or 0, (s[1] or 0.0) / max(s[0] or 0, 1)
        return mean, prior_strength(total, mean, s[2], (s[3] or 0.0) / max(total, 1) - mean**2)

    overall, site_strength = spread(sites, "site_n", "site_good")
    _, section_strength = spread(sections, "n", "good")
    sites = sites.select(
        F.col("site").alias("of_site"),
        ((F.col("site_good") + overall * site_strength) / (F.col("site_n") + site_strength)).alias("site_rate"),
    )
    rate = (F.col("good") + F.col("site_rate") * section_strength) / (F.col("n") + section_strength)
    return sections.join(sites, F.col("site").eqNullSafe(F.col("of_site"))).select(
        "site", "section", rate.alias("rate"), F.lit(overall).alias("overall")
    )


def judge_quality(
    documents: DataFrame,
    weights: np.ndarray,
    name: str,
    text_col: str = "text",
    site_col: str = "source",
    section_col: str = "lang",
) -> DataFrame:
    """``documents`` plus a column ``name``: the probability that a document is of good quality.

    A missing text counts as empty. NULL sites and sections form groups of
    their own. Rows and their number stay as they are.
    """

    @F.arrow_udf(T.DoubleType())
    def evidence(texts: pa.Array) -> pa.Array:
        x = np.array([features(t) for t in as_bytes(texts)]).reshape(-1, N_FEATURES)
        return pa.array(sigmoid(x @ weights[:-1] + weights[-1]), pa.float64())

    own = evidence(F.col(text_col))
    parts = F.col(site_col).cast("string").alias("site"), F.col(section_col).cast("string").alias("section")
    judged = documents.select(*parts, own.alias("good"))
    key, shift = fresh_name(documents, "section_key"), fresh_name(documents, "section_shift")
    rates = section_posteriors(judged, "good").select(
        F.to_json(F.struct("site", "section")).alias(key),
        F.log(F.expr("rate / (1 - rate) * (1 - overall) / overall")).alias(shift),
    )
    rates = stored(rates, "section-rates")
    if rates.count() <= BROADCAST_SECTIONS:
        rates = F.broadcast(rates)
    section = F.to_json(F.struct(*parts))
    found = documents.withColumns({name: own, key: section}).join(rates, key, "left")
    odds = F.log(F.col(name) / (1 - F.col(name))) + F.coalesce(F.col(shift), F.lit(0.0))
    return found.withColumn(name, 1 / (1 + F.exp(-odds))).select(*documents.columns, name)


def labelled_sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts of a bounded sample of the labelled documents."""
    sample = bounded_sample(labels.select("doc_id", "quality").filter("quality is not null"), "doc_id", LABELLED_SAMPLE)
    return documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of good quality, with unchanged columns."""
    name = fresh_name(documents, "quality")
    judged = judge_quality(documents, fit_classifier(labelled_sample(documents, labels)), name)
    return judged.filter(F.col(name) >= THRESHOLD).select(*documents.columns)


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality of every document, and whether to keep it."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "source", "lang")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    judged = judge_quality(documents, fit_classifier(labelled_sample(documents, labels)), "quality")
    return judged.select("doc_id", "source", "quality", (F.col("quality") >= THRESHOLD).alias("keep"))
