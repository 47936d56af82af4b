"""Replace personal data by pseudonyms of the same format, with SQL expressions alone.

Validated numbers and dates go through a keyed Feistel network that permutes
the values of their own format: a card number becomes another valid card
number, a date another date. The mapping is one to one and depends only on the
key, so equal values stay linked across documents while the originals need the
key to be recovered.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clustermart.llm.common import fresh_name
from clustermart.session import table_path

ROUNDS = 10
KEY_SETTING = "spark.clustermart.pseudonymKey"

# What is looked for, in the order in which alternatives are tried at each place. An address begins where its run of
# characters does, after some signs at most, and no group repeats without bound: long words then take linear time.
EMAIL = (
    r"(?<![A-Za-z0-9])(?<=(?:^|[^A-Za-z0-9._%+-])[._%+-]{0,8})[A-Za-z0-9][A-Za-z0-9._%+-]*+"
    r"@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}"
)
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9-])(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![0-9-])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

# Digits per group after the country code, as phone numbers are written; a number grouped in another way ends as late as it can.
PHONE_GROUPS = "334 3322 333 344 34 244 234 2322 2222 254 3222 433 44 46 55 12222 144".split()
_PHONES = [r"\(?[0-9]{%s}\)?" % g[0] + "".join("[ -]?[0-9]{%s}" % n for n in g[1:]) for g in PHONE_GROUPS]
PHONE = (
    rf"\+[0-9]{{1,3}}[ -]?(?:{'|'.join(_PHONES)})(?![0-9])"
    r"|\+[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?(?:[ -]?[0-9]{2,4}){2,3}(?![0-9])"
)

# Country codes by their first digits; all others have three.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"

# Digits per group of card numbers. Which groups of a longer run of digits are a card is decided by their check digit.
CARD = "[0-9]{13,19}|" + "|".join(
    "[ -]".join("[0-9]{%s}" % n for n in sizes)
    for sizes in ((4, 4, 4, 4), (4, 4, 4, 4, "1,3"), (4, 6, 5), (4, 6, 4), (4, 5, 6), (4, 4, 5), (4, 3, 3, 3), (8, 8), (6, 13))
)
#: Numbers of groups in a card, the likelier first: 16 digits and a short number are rather that than a card of 19.
CARD_GROUPS = (4, 3, 2, 1, 5)
DIGIT_RUN = rf"(?<![0-9])(?=[0-9](?:[ -]?[0-9]){{12}})[0-9]++(?:[ -](?!{EMAIL}|{ADDRESS}|{DATE}|{SOCIAL})[0-9]++)*+"
PERSONAL = "|".join((EMAIL, ADDRESS, DATE, PHONE, SOCIAL, DIGIT_RUN))

# Dates from 1900-01-01 to 2099-12-31: 73,049 days, which is 17 times 4,297.
FIRST_DAY = "date'1900-01-01'"
DAY_SIZES = (17, 4297)


def feistel(left: Column, right: Column, sizes: tuple[Column, Column], key: str, format_name: Column) -> Column:
    """Permute the pair ``(left, right)`` within ``0 <= left < sizes[0]``, ``0 <= right < sizes[1]``.

    Each round adds to one half a keyed digest of the other, which can be undone by subtraction.
    """

    def digest(half: Column, turn: Column) -> Column:
        text = F.concat_ws("|", F.lit(key), format_name, turn.cast("string"), half.cast("string"))
        return F.conv(F.left(F.sha2(text, 256), F.lit(15)), 16, 10).cast("long")

    def turn(s: Column, i: Column) -> Column:
        l = (s["l"] + digest(s["r"], i)) % sizes[0]
        return F.struct(l.alias("l"), ((s["r"] + digest(l, -i)) % sizes[1]).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, turn)


def permuted_digits(digits: Column, key: str, format_name: str) -> Column:
    """Another string of as many digits, 2 to 36; one to one among strings of that length."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    sizes = tuple(F.pow(F.lit(10.0), k).cast("long") for k in (half, n - half))
    name = F.concat(F.lit(format_name), n.cast("string"))
    pair = feistel(F.left(digits, half), F.right(digits, n - half), sizes, key, name)
    padded = F.transform(F.array(pair), lambda p: F.concat(F.lpad(p["l"], half, "0"), F.lpad(p["r"], n - half, "0")))
    return F.get(padded, 0)


def check_sum(digits: Column) -> Column:
    """The Luhn sum of a digit string modulo 10; 0 for a valid card number."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: c.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda s, v: s + v - F.when(v > 9, 9).otherwise(0)) % 10


def refilled(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced, in order, by ``digits``."""

    def step(s: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        return F.struct(
            (s["n"] + is_digit.cast("int")).alias("n"),
            F.concat(s["out"], F.when(is_digit, F.substring(digits, s["n"] + 1, F.lit(1))).otherwise(c)).alias("out"),
        )

    start = F.struct(F.lit(0).alias("n"), F.lit("").alias("out"))
    return F.aggregate(F.split(text, ""), start, step, lambda s: s["out"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    body = permuted_digits(F.left(digits, F.length(digits) - 1), key, "card")
    check = F.transform(F.array(body), lambda b: F.concat(b, (10 - check_sum(F.concat(b, F.lit("0")))) % 10))
    return refilled(value, F.get(check, 0))


def _piece(value: Column, personal: bool) -> Column:
    return F.struct(value.alias("value"), F.lit(personal).alias("personal"))


def card_pieces(run: Column) -> Column:
    """A run of digit groups cut into valid card numbers, which are personal, and the text between them."""

    def marked(groups: Column) -> Column:
        def first_card(i: Column) -> Column:
            near = F.transform(
                F.array(*map(F.lit, CARD_GROUPS)),
                lambda n: F.regexp_replace(F.array_join(F.slice(groups, i + 1, n), ""), "^[ -]", ""),
            )
            return F.get(F.filter(near, lambda c: c.rlike(f"^(?:{CARD})$") & (check_sum(_digits(c)) == 0)), 0)

        return F.transform(groups, lambda g, i: F.struct(g.alias("group"), first_card(i).alias("card")))

    def step(s: Column, x: Column) -> Column:
        gap = F.regexp_extract(x["group"], "^[ -]?", 0)
        length = F.length(x["group"])
        state = lambda left, pieces: F.struct(left.alias("left"), pieces.alias("pieces"))
        return (
            F.when(s["left"] > 0, state(s["left"] - length, s["pieces"]))
            .when(
                x["card"].isNotNull(),
                state(
                    F.length(x["card"]) + F.length(gap) - length,
                    F.concat(s["pieces"], F.array(_piece(gap, False), _piece(x["card"], True))),
                ),
            )
            .otherwise(state(F.lit(0), F.concat(s["pieces"], F.array(_piece(x["group"], False)))))
        )

    none = F.expr("cast(array() as array<struct<value:string,personal:boolean>>)")
    start = F.struct(F.lit(0).alias("left"), none.alias("pieces"))
    # Groups start with the separator before them.
    groups = F.regexp_extract_all(run, F.lit("[ -]?[0-9]+"), F.lit(0))
    cut = lambda m: F.when(
        F.exists(m, lambda x: x["card"].isNotNull()), F.aggregate(m, start, step, lambda s: s["pieces"])
    ).otherwise(F.array(_piece(run, False)))
    return F.get(F.transform(F.transform(F.array(groups), marked), cut), 0)


def _address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    at = lambda i: F.get(octets, i)
    size = F.lit(1 << 16)
    pair = feistel(at(0) * 256 + at(1), at(2) * 256 + at(3), (size, size), key, F.lit("address"))
    parts = lambda p: [F.floor(p["l"] / 256), p["l"] % 256, F.floor(p["r"] / 256), p["r"] % 256]
    joined = F.get(F.transform(F.array(pair), lambda p: F.concat_ws(".", *[x.cast("string") for x in parts(p)])), 0)
    return F.when(F.forall(octets, lambda x: x < 256), joined).otherwise(value)


def _date(value: Column, key: str) -> Column:
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.expr(FIRST_DAY))
    sizes = tuple(F.lit(x) for x in DAY_SIZES)
    pair = feistel(F.floor(day / DAY_SIZES[1]), day % DAY_SIZES[1], sizes, key, F.lit("date"))
    other = F.transform(F.array(pair), lambda p: F.date_add(F.expr(FIRST_DAY), (p["l"] * DAY_SIZES[1] + p["r"]).cast("int")))
    return F.when(day.isNotNull(), F.get(other, 0).cast("string")).otherwise(value)


def _number(value: Column, key: str, name: str) -> Column:
    """Other digits in the same punctuation, the same however a number is written; a country code stays."""
    country = F.regexp_extract(value, COUNTRY, 0)
    rest = F.substring(value, F.length(country) + 1, F.length(value))
    return F.concat(country, refilled(rest, permuted_digits(F.regexp_replace(rest, "[^0-9]", ""), key, name)))


def _email(value: Column, key: str) -> Column:
    return F.concat(F.lit("u"), F.left(F.sha2(F.concat(F.lit(f"{key}|email|"), F.lower(value)), 256), F.lit(16)), F.lit("@example.invalid"))


def _whole(value: Column, *patterns: str) -> Column:
    return value.rlike(f"^(?:{'|'.join(patterns)})$")


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one piece of personal data; an impossible date or address stays."""
    return (
        F.when(F.contains(value, F.lit("@")), _email(value, key))
        .when(_whole(value, ADDRESS), _address(value, key))
        .when(_whole(value, DATE), _date(value, key))
        .when(F.startswith(value, F.lit("+")), _number(value, key, "phone"))
        .when(_whole(value, SOCIAL), _number(value, key, "social"))
        .otherwise(_card(value, key))
    )


def with_pseudonyms(documents: DataFrame, key: str, name: str, text_col: str = "text") -> DataFrame:
    """``documents`` with pseudonyms in the text, plus an array column ``name`` of what was found.

    Its elements hold the ``value`` and its ``pseudonym`` in text order. A
    missing text stays missing and has none.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    text = F.col(text_col)
    parts = fresh_name(documents, "personal_parts")
    none = F.expr("cast(array() as array<array<struct<value:string,personal:boolean,pseudonym:string>>>)")

    def replaced(match: Column) -> Column:
        is_run = match.rlike("^[0-9 -]+$") & ~_whole(match, DATE, SOCIAL)
        pieces = F.when(is_run, card_pieces(match)).otherwise(F.array(_piece(match, True)))
        other = lambda p: F.when(p["personal"], pseudonym(p["value"], key)).otherwise(p["value"])
        return F.transform(pieces, lambda p: F.struct(p["value"], p["personal"], other(p).alias("pseudonym")))

    matches = F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    found = documents.withColumn(parts, F.when(text.rlike(PERSONAL), F.transform(matches, replaced)).otherwise(none))
    rebuilt = F.zip_with(
        F.split(text, PERSONAL),
        F.col(parts),
        lambda gap, p: F.concat(gap, F.coalesce(F.array_join(F.transform(p, lambda x: x["pseudonym"]), ""), F.lit(""))),
    )
    personal = F.filter(F.flatten(parts), lambda p: p["personal"])
    return (
        found.withColumn(text_col, F.when(F.size(parts) > 0, F.array_join(rebuilt, "")).otherwise(text))
        .withColumn(name, F.transform(personal, lambda p: F.struct(p["value"], p["pseudonym"])))
        .drop(parts)
    )


def pseudonymised_documents(spark, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how many values were.

    The key is the session's setting ``spark.clustermart.pseudonymKey``. Without
    it each run has a new random key, so its pseudonyms can't be undone or linked to other runs.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = with_pseudonyms(documents, key, fresh_name(documents, "found"))
    changed = F.filter("found", lambda p: p["value"] != p["pseudonym"])
    return found.select("doc_id", "text", F.size(changed).cast("long").alias("n_replaced"))
