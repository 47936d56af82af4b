"""Find secrets in documents with SQL expressions alone, and replace them.

Fixed patterns catch credentials with a telling form. Further random-looking
strings are judged by two Markov models of character pairs, one of random
strings and one of ordinary identifiers: a string whose log-likelihood ratio
speaks clearly for randomness is a secret.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clustermart.llm.common import bounded_sample, fresh_name
from clustermart.session import table_path

# Credential patterns by kind, in reporting order; an assigned value needs six characters or more.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_KINDS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
LEAST_VALUE = 6

SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
LEAST_RANDOM = 20
RANDOM = f"[A-Za-z0-9+/_=-]{{{LEAST_RANDOM},}}"
#: Log-likelihood ratio, in nats, from which a string counts as random: in all and per character pair.
LEAST_RATIO = 15.0
LEAST_RATIO_PER_PAIR = 0.6
#: Documents whose words serve as the labelled sample of ordinary strings, at most.
TRAINING_DOCUMENTS = 2_000

# Words that names in source code are often made of, which prose seldom holds.
CODE_WORDS = """
access adapter address admin api argument array auth batch binary block bridge buffer byte cache callback channel
check class client codec config connection constant container context cookie credential database delegate device
digest directory document driver encoder endpoint environment event exception factory field file filter function graph
handler hash hook host http identifier instance interface iterator java key language layout linux list listener local
logger lookup manager mapper matrix meta method metric model native network null observer output package packet parser
patch pattern pipeline plugin policy pool property protocol provider proxy query queue record reference registry
repository request resolver resource retry runtime scheduler selector sequence serializer server service servlet
session shard signature singleton socket source sql strategy stream string struct syntax task template test thread
throttle timestamp token transaction transform validator value version widget wrapper writer xml
"""

NO_SPANS = "cast(array() as array<struct<start:bigint,rank:int,end:bigint,kind:string>>)"
MASK = "[secret]"


def training_samples(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Labelled strings ``(value, random)``: words joined as in identifiers and class names, and digests in common encodings."""
    rows = documents.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    rows = bounded_sample(rows, "id", TRAINING_DOCUMENTS)
    rows = rows.filter("text is not null")
    for pattern in BASE_KINDS.values():
        rows = rows.withColumn("text", F.regexp_replace("text", pattern, " "))
    joint = F.expr("substring('_-/', 1 + cast(pmod(xxhash64(id), 3) as int), 1)")
    words = F.regexp_replace("text", "[^A-Za-z0-9]+", " ")
    words = F.concat_ws(" ", words, F.lit(" ".join(CODE_WORDS.split())))
    ordinary = F.array(F.replace(words, F.lit(" "), joint), F.replace(F.initcap(words), F.lit(" "), F.lit("")))
    ordinary = rows.select(F.explode(ordinary).alias("value"), F.lit(0).alias("random"))
    digest = F.sha2(F.concat_ws(":", "id", F.col("k").cast("string")), 256)
    encoded = F.base64(F.unhex(digest))
    letters = F.translate(encoded, "+/=", "")
    random = rows.select("id", F.explode(F.sequence(F.lit(1), F.lit(40))).alias("k")).select(
        F.element_at(F.array(digest, encoded, letters, F.upper(letters)), F.col("k") % 4 + 1).alias("value"),
        F.lit(1).alias("random"),
    )
    return ordinary.unionByName(random)


def fit_markov(samples: DataFrame) -> list[float]:
    """Per pair of symbols, the log ratio of its transition rates in random and in ordinary strings.

    Rare transitions lean on how frequent their second symbol is.
    """
    pairs = samples.select("random", F.explode(F.regexp_extract_all("value", F.lit("(?=(..))"), 1)).alias("pair"))
    counts = {(r.random, r.pair): r["count"] for r in pairs.groupBy("random", "pair").count().collect()}
    n = len(SYMBOLS)
    rates = []
    for label in (1, 0):
        table = [[counts.get((label, a + b), 0) for b in SYMBOLS] for a in SYMBOLS]
        whole = sum(map(sum, table)) + n
        alone = [(sum(column) + 1) / whole for column in zip(*table, strict=True)]
        rates.append([(x + 5 * p) / (sum(row) + 5) for row in table for x, p in zip(row, alone, strict=True)])
    return [round(math.log(a / b), 2) for a, b in zip(*rates, strict=True)]


def log_ratio(value: Column, model: list[float]) -> Column:
    """How much likelier a string is random than ordinary, in nats."""
    table = F.expr(f"cast(split('{','.join(f'{x:g}' for x in model)}', ',') as array<float>)")
    symbols = F.lit(SYMBOLS)

    def add(total: Column, pair: Column) -> Column:
        first, second = F.instr(symbols, F.left(pair, F.lit(1))), F.instr(symbols, F.right(pair, F.lit(1)))
        return total + F.get(table, (first - 1) * len(SYMBOLS) + second - 1)

    return F.aggregate(F.regexp_extract_all(value, F.lit("(?=(..))"), F.lit(1)), F.lit(0.0), add)


def randomness(value: Column, model: list[float]) -> Column:
    """Whether a string is far likelier random than ordinary."""
    return log_ratio(value, model) >= F.greatest(F.lit(LEAST_RATIO), LEAST_RATIO_PER_PAIR * F.length(value))


def _whole(match: Column) -> Column:
    return F.array(F.struct(F.lit(0).alias("start"), F.length(match).alias("end")))


def random_parts(run: Column, model: list[float]) -> Column:
    """Places ``(start, end)`` of random strings in a run: the whole run, or else neighbouring parts of it.

    Parts end at separators. They are joined while their common ratio rises, so a
    key with a separator in it stays whole and the words of a path around it are left out.
    """
    parts = F.transform(
        F.regexp_extract_all(run, F.lit("[/_=-]*[^/_=-]+|[/_=-]+"), F.lit(0)),
        lambda p: F.struct(
            F.length(p).alias("length"),
            F.length(F.regexp_extract(p, "^[/_=-]*", 0)).alias("lead"),
            log_ratio(p, model).alias("ratio"),
        ),
    )

    def with_best(s: Column) -> Column:
        return F.concat(s["found"], F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"))))

    def step(s: Column, p: Column) -> Column:
        new = (s["total"] <= 0) | (s["total"] <= s["best"] - LEAST_RATIO)
        total = F.when(new, p["ratio"]).otherwise(s["total"] + p["ratio"])
        better = new | (total > s["best"])
        end = s["at"] + p["length"]
        return F.struct(
            end.alias("at"),
            F.when(new, s["at"] + p["lead"]).otherwise(s["start"]).alias("start"),
            F.when(better, end).otherwise(s["end"]).alias("end"),
            total.alias("total"),
            F.when(better, total).otherwise(s["best"]).alias("best"),
            F.when(new & (s["best"] >= LEAST_RATIO), with_best(s)).otherwise(s["found"]).alias("found"),
        )

    none = F.expr("cast(array() as array<struct<start:int,end:int>>)")
    zero = {"at": F.lit(0), "start": F.lit(0), "end": F.lit(0), "total": F.lit(0.0), "best": F.lit(0.0), "found": none}
    joined = F.aggregate(parts, F.struct(*[v.alias(k) for k, v in zero.items()]), step, with_best)

    def is_secret(x: Column) -> Column:
        length = x["end"] - x["start"]
        return (length >= LEAST_RANDOM) & randomness(F.substring(run, x["start"] + 1, length), model)

    return F.when(randomness(run, model), _whole(run)).otherwise(F.filter(joined, is_secret))


def _spans(text: Column, kind: str, rank: int, pattern: str, places: Callable[[Column], Column] = _whole) -> Column:
    """Places in the matches of ``pattern``, in code points; by default each whole match.

    Gaps and matches alternate in the text, so adding up their lengths gives
    every position in one pass.
    """
    parts = F.zip_with(
        F.split(text, pattern),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")),
    )

    def step(s: Column, x: Column) -> Column:
        first = s["at"] + x["gap"]
        end = first + F.coalesce(F.length(x["match"]), F.lit(0))
        spans = F.transform(
            places(x["match"]),
            lambda w: F.struct(
                (first + w["start"]).alias("start"), F.lit(rank).alias("rank"), (first + w["end"]).alias("end"), F.lit(kind).alias("kind")
            ),
        )
        found = F.when(x["match"].isNotNull(), F.concat(s["found"], spans)).otherwise(s["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.expr(NO_SPANS).alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, step, lambda s: s["found"])).otherwise(F.expr(NO_SPANS))


def with_secrets(documents: DataFrame, model: list[float], name: str, text_col: str = "text") -> DataFrame:
    """``documents`` plus an array column ``name`` of secret spans, by start and then kind.

    A span has ``start`` and ``end`` in code points, the end exclusive, and its
    ``kind``; those of kind ``random`` come from the Markov models and never
    overlap another. A missing text has none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    long_enough = lambda match: F.length(F.regexp_extract(match, ASSIGN, 1)) >= LEAST_VALUE
    places = {"assign": lambda match: F.filter(_whole(match), lambda _: long_enough(match))}
    base = [_spans(text, kind, k, p, places.get(kind, _whole)) for k, (kind, p) in enumerate(BASE_KINDS.items())]
    known, rest = fresh_name(documents, "known_secrets"), fresh_name(documents, "text_without_known")
    found = documents.withColumn(known, F.array_sort(F.concat(*base))).withColumn(rest, blanked(text, F.col(known)))
    random = _spans(F.col(rest), "random", len(BASE_KINDS), RANDOM, lambda match: random_parts(match, model))
    return found.withColumn(name, F.array_sort(F.concat(F.col(known), random))).drop(known, rest)


def blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of the spans, so that all other places stay."""

    def step(s: Column, x: Column) -> Column:
        gap = F.substring(text, (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int"))
        blank = F.repeat(F.lit(" "), (x["end"] - F.greatest(s["at"], x["start"])).cast("int"))
        return F.struct(F.greatest(s["at"], x["end"]).alias("at"), F.concat(s["parts"], F.array(gap, blank)).alias("parts"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))
    rest = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, (s["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def masked(text: Column, spans: Column) -> Column:
    """The text with each run of overlapping spans replaced by a mask."""

    def step(s: Column, x: Column) -> Column:
        gap = F.substring(text, (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int"))
        parts = F.when(x["start"] >= s["at"], F.concat(s["parts"], F.array(gap, F.lit(MASK)))).otherwise(s["parts"])
        return F.struct(F.greatest(s["at"], x["end"]).alias("at"), parts.alias("parts"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))
    rest = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, (s["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def mask_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents, with secrets masked; ``n_chars``, where present, follows the new text."""
    name = fresh_name(documents, "secrets")
    found = with_secrets(documents, fit_markov(training_samples(documents, id_col, text_col)), name, text_col)
    found = found.withColumn(text_col, masked(F.col(text_col), F.col(name)))
    if "n_chars" in documents.columns:
        length = F.length(text_col).cast(documents.schema["n_chars"].dataType)
        found = found.withColumn("n_chars", F.when(F.size(name) > 0, length).otherwise(F.col("n_chars")))
    return found.select(*documents.columns)


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and the places of all spans."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = with_secrets(documents, fit_markov(training_samples(documents)), "found").select("doc_id", "found")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in [*BASE_KINDS, "random"]]
    base = F.filter("found", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans")
    )
