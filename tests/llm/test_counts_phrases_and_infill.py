"""Token counts, collocations and rearranged documents against the tokenizer and plain-Python models, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clustermart.llm import collocations, infill, token_counts, transducers

DOCUMENT = "doc_id bigint, text string, lang string, n bigint, cuts string, draw string, n_tokens string"

# Made-up texts: ordinary, empty, missing, white space, very long with and without spaces, repeated.
ODD = ["It's one, two  and 3.", "", None, " \t\n ", "word " * 30_000, "x" * 20_000, "été 東京　٣", "It's one, two  and 3."]


def documents(spark, texts, languages=None):
    """Documents with extra columns whose names clash with results."""
    languages = languages or ["en"] * len(texts)
    return spark.createDataFrame([(i, t, g, 7, "c", "d", "t") for i, (t, g) in enumerate(zip(texts, languages, strict=True))], DOCUMENT)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_the_tokenizers(spark, tokenizer_file):
    random.seed(5)
    signs = " \n\t'stremdvlab1!.é東　٣😀<|X"
    made = ["".join(random.choices(signs, k=random.randrange(80))) for _ in range(2_000)]
    texts = [*ODD, "a<|endoftext|> b", "'ll I'll !'s 's're'r", "\x00￿", *made]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    out = token_counts.with_token_counts(documents(spark, texts), "tokens", tokenizer_file).orderBy("doc_id").collect()
    assert [r.tokens for r in out] == [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert [r.n_tokens for r in out] == ["t"] * len(texts)
    assert token_counts.with_token_counts(documents(spark, []), "tokens", tokenizer_file).count() == 0


def test_forgetting_states_changes_no_count(tokenizer_file, monkeypatch):
    monkeypatch.setattr(transducers, "REMEMBERED", 50)
    with open(tokenizer_file, encoding="utf-8") as f:
        counter = token_counts.TokenCounter(f.read())
    texts = [f"some words number {k} unforgettable{k}" for k in range(200)]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    got = [int(counter.count([t.encode()])[0]) for t in texts]
    assert got == [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]


def expected_collocations(rows, least, top):
    """A plain-Python model of the mining."""
    lower = {i: i + 32 for i in range(65, 91)}
    counts, n = defaultdict(Counter), Counter()
    for text, language in rows:
        language = "und" if language is None else language
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            n[language] += len(words)
            for k in range(1, 5):
                counts[language].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for language, seen in counts.items():
        phrases = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for phrase, a in phrases.items():
            for k in range(2, len(phrase)):
                for i in range(len(phrase) - k + 1):
                    longer[phrase[i : i + k]] = max(longer[phrase[i : i + k]], a)
        rows = []
        for phrase, a in phrases.items():
            if 100 * longer[phrase] < 80 * a:
                score, k = min((2_000_000 * a // (seen[phrase[:k]] + seen[phrase[k:]]), k) for k in range(1, len(phrase)))
                rows.append((-score, -a, " ".join(phrase), seen[phrase[:k]], seen[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((language, rank, phrase, -a, left, right, n[language], -score))
    return sorted(out)


@pytest.mark.parametrize("group", [1_000_000, 40])
def test_collocations_equal_a_plain_count(spark, monkeypatch, group):
    monkeypatch.setattr(collocations, "GROUP_SUFFIXES", group)  # the small size splits frequent beginnings over groups
    random.seed(3)
    words = ["New", "york", "of", "the", "a,", "b.", "city", "é", "c\n", "x"]
    texts = [" ".join(random.choices(words, [9, 9, 5, 5, 2, 2, 4, 1, 1, 1], k=40)) for _ in range(120)]
    texts += ["new york city hall"] * 30 + [None, "", " , . ", "the " * 3_000]
    languages = [random.choice(["en", "de", None]) for _ in texts]
    for top in (2000, 7):
        got = collocations.collocations(documents(spark, texts, languages), top=top, least=8)
        assert sorted(map(tuple, got.collect())) == expected_collocations(zip(texts, languages, strict=True), 8, top)
    assert collocations.collocations(documents(spark, [])).count() == 0


def test_rank_index_returns_every_offset_exactly():
    rng = np.random.default_rng(1)
    for steps in (rng.integers(1, 9, 50_000), rng.integers(1, 4_000, 3_000), np.array([5]), np.array([1, 10**9, 1])):
        offsets = np.cumsum(steps)
        index = infill.RankIndex(offsets)
        assert (index[np.arange(len(offsets))] == offsets).all()
        assert len(index.first) <= len(offsets)


def test_rearranged_documents_equal_a_plain_cut_and_can_be_restored(spark):
    texts = [*ODD, "has <S> in it", *(f" word{k} and\tmore  <P {k}. " * (k % 7) for k in range(150))]
    made = infill.fill_in_middle(documents(spark, texts), "made")
    back = infill.restored(made["made.output"], made["made.form"]).alias("back")
    rows = made.select("doc_id", "draw", "made.*", back).orderBy("doc_id").collect()
    forms = Counter()
    for row, text in zip(rows, texts, strict=True):
        text = text or ""
        tokens = re.findall("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+", text)
        digest = hashlib.sha256(f"42:{row.doc_id}".encode()).hexdigest()
        draws = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
        one, two = sorted(d % (len(tokens) + 1) for d in draws[:2])
        prefix, middle, suffix = "".join(tokens[:one]), "".join(tokens[one:two]), "".join(tokens[two:])
        if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
            expected = ("plain", None, None, text)
        elif draws[3] % 100 < 80:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        forms[expected[0]] += 1
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == (len(tokens), *expected)
        assert row.back == text
        assert row.draw == "d"
    assert min(forms["plain"], forms["spm"], forms["psm"]) > 5
    assert infill.fill_in_middle(documents(spark, []), "made").count() == 0
