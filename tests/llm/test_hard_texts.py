"""Texts that strain the operators: long runs without spaces, broken markup, class names, and large groups of near copies."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

from clustermart.llm import pages, pseudonyms, secrets, similar

DOCUMENT = "doc_id bigint, text string"


def test_long_runs_take_linear_time(spark):
    # Made-up texts that resemble the beginning of an address or a number for long.
    texts = ["a@" + "b." * 100_000, "x" * 1_000_000, "a.b-" * 250_000, "7" * 300_000, "1 2 " * 50_000, "a@b@" * 100_000]
    began = time.monotonic()
    out = pseudonyms.with_pseudonyms(spark.createDataFrame(list(enumerate(texts)), DOCUMENT), "k", "found").collect()
    assert [r.text for r in out] == texts
    assert time.monotonic() - began < 60


def test_one_phone_number_in_four_notations_stays_linked(spark):
    # Made-up phone numbers.
    texts = ["+1 (826) 555-4081", "+1 826-555-4081", "+18265554081", "+1-826-555-4081", "+44 20 7946 0018", "+442079460018"]
    out = pseudonyms.with_pseudonyms(spark.createDataFrame(list(enumerate(texts)), DOCUMENT), "k", "found").orderBy("doc_id")
    digits = ["".join(c for c in r.text if c.isdigit()) for r in out.collect()]
    assert len(set(digits[:4])) == len(set(digits[4:])) == 1
    assert digits[0][:1] == "1" and digits[4][:2] == "44" and digits[0] != "18265554081"


def test_addresses_in_odd_company(spark):
    # Made-up addresses: after signs, at the end of a sentence, and twice with the same pseudonym.
    text = "(ann@mail.example.com), --ann@mail.example.com. <ANN@mail.example.com>; not@this @or.that"
    row = pseudonyms.with_pseudonyms(spark.createDataFrame([(1, text)], DOCUMENT), "k", "found").first()
    own = row.found[0].pseudonym
    assert row.text == f"({own}), --{own}. <{own}>; not@this @or.that"


def test_class_names_are_no_secrets_but_random_keys_are(spark):
    draw = random.Random(4)
    # Made-up prose, class names and keys.
    prose = [" ".join(draw.choices("the river ran over stones and under old bridges near quiet towns".split(), k=60)) for _ in range(300)]
    model = secrets.fit_markov(secrets.training_samples(spark.createDataFrame(list(enumerate(prose)), DOCUMENT)))
    words = (
        "Http Servlet Request Wrapper Abstract Singleton Proxy Factory Bean Default Message Listener Container Simple Mapping Exception "
        "Resolver Template Transaction Manager Test Case Internal Frame Title Button Focused State Annotation Config Application Context"
    ).split()
    names = ["HttpServletRequestWrapper", "AbstractSingletonProxyFactoryBean"]
    names += ["".join(draw.sample(words, 5)) for _ in range(300)]
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(draw.choices(letters, k=draw.randint(20, 64))) for _ in range(500)]
    found = secrets.with_secrets(spark.createDataFrame(list(enumerate(names + keys)), DOCUMENT), model, "found")
    hits = [r.doc_id for r in found.where(F.size("found") > 0).orderBy("doc_id").collect()]
    assert hits == list(range(len(names), len(names) + len(keys)))


@pytest.mark.parametrize("mark", ['class="notice-period"', 'id="related-work"', 'class="share-of-market"', "class=headerless"])
def test_single_words_in_names_drop_no_article_text(mark):
    assert pages.blocks_of(f"<article><p>One</p><div {mark}>Two</div></article>") == [("One", 1), ("Two", 1)]


@pytest.mark.parametrize("mark", ['class="cookie-notice"', "class=comments", 'class="x related-posts"', 'role="navigation"'])
def test_names_of_page_furniture_drop_it(mark):
    assert pages.blocks_of(f"<article><p>One</p><div {mark}>Two</div></article>") == [("One", 1)]


def test_broken_markup_takes_linear_time():
    began = time.monotonic()
    for html in ("<a " * 300_000, "<div>" * 100_000 + "</p>" * 100_000, "<article>" + "<p>x" * 60_000 + "</div>" * 60_000, "<!--" * 200_000):
        pages.blocks_of(html)
    assert pages.blocks_of("<p>a</p> b <!-- c") == [("a", 0), ("b", 0)]
    assert pages.blocks_of("<p>a</p><!-- <b> c") == pages.blocks_of("<p>a</p><script> <b> c") == [("a", 0)]
    assert time.monotonic() - began < 20


@pytest.mark.parametrize("block", [8_192, 40])
def test_large_groups_of_near_copies_lose_no_link(spark, monkeypatch, block):
    monkeypatch.setattr(similar, "BLOCK", block)
    monkeypatch.setattr(similar, "BUCKET", 20)
    draw = random.Random(6)
    base = [f"w{k}" for k in range(300)]
    texts = []
    for _ in range(150):  # each differs from the first text in one place
        words = list(base)
        words[draw.randrange(300)] = f"other{draw.randrange(10**6)}"
        texts.append(" ".join(words))
    texts += [" ".join(draw.choices(base, k=80)) for _ in range(20)]
    out = similar.similar_documents(spark.createDataFrame(list(enumerate(texts)), DOCUMENT)).toPandas().sort_values("doc_id")
    assert (out.class_id[:150] == 0).all() and (out.n_links[:150] == 149).all()
    assert (out.n_links[150:] == 0).all()
