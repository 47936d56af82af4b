"""The text operators against brute force, exact round trips and held-out accuracy, odd rows included."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clustermart.llm import (
    decontamination,
    licenses,
    neighbours,
    packing,
    pages,
    pseudonyms,
    quality,
    secrets,
    similar,
    toxicity,
)
from clustermart.llm.components import component_roots

DOCUMENT = "doc_id bigint, text string, lang string, source string, score double, leaks string"


def documents(spark, texts, ids=None):
    """Documents with extra columns whose names clash with results; ids count from 0."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en" if k % 3 else None, None if k % 5 == 0 else "s", 0.5, "x") for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, DOCUMENT)


# Made-up texts: ordinary, empty, missing, without words, very long, repeated.
ODD = ["one two three four five six seven", "", None, "!!! ...", "word " * 30_000, "one two three four five six seven"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_keeps_every_token_and_leaves_no_gaps(spark, tokenizer_file):
    texts = [*ODD, "It's 3.14, ok.", "tab\tand\x0bfeed x", "<|endoftext|> A B", "École Été."]
    out = packing.pack_documents(documents(spark, texts), tokenizer_file, length=64).toPandas()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = out[out.doc_id == i].sort_values("piece")
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[k : k + 64].tobytes()) for k in range(0, len(ids), 64)]
    placed = out.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 64
    assert packing.pack_documents(documents(spark, []), tokenizer_file).count() == 0


def test_a_bin_is_filled_as_full_as_any_choice_allows():
    rng = np.random.default_rng(1)
    for _ in range(50):
        lengths = rng.integers(1, 30, 8).tolist()
        room = int(rng.integers(10, 80))
        sums = {0}
        for x in lengths:
            sums |= {s + x for s in sums if s + x <= room}
        chosen = packing.fullest_combination({x: lengths.count(x) for x in lengths}, room)
        assert sum(k * n for k, n in chosen.items()) == max(sums)
        assert all(n <= lengths.count(k) for k, n in chosen.items())


def test_leaks_match_brute_force_in_one_block_and_in_many(spark, monkeypatch):
    words = [f"w{i}" for i in range(40)]
    items = [(1, " ".join(words[:15])), (2, "Short item!"), (3, None), (None, " ".join(words[20:31])), (4, "...")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    texts = [*ODD, "x " + " ".join(words[2:13]) + " y", "a SHORT-item b", "z " + " ".join(words[20:32]), " ".join(words[:9])]
    expected = [0] * len(ODD) + [11, 2, 11, 0]
    for size in (10**6, 40):
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", size)
        out = decontamination.with_leaks(documents(spark, texts), benchmark, "found").select("found.*").collect()
        assert [r.n_hit for r in out] == expected
        assert [r["items"] for r in out][-4:] == [["1"], ["2"], [], []]
        kept = decontamination.remove_leaks(documents(spark, [texts[7] + " and much more text"]), benchmark).collect()
        assert [(r.text, r.score) for r in kept] == [("a  b and much more text", 0.5)]


def test_each_benchmark_is_searched_for_its_own_windows(spark):
    docs = documents(spark, [f"item number {k} ends" for k in range(12)])
    for k in range(12):  # the same Python workers serve one benchmark after another
        benchmark = spark.createDataFrame([(k, f"number {k}")], "item_id bigint, text string")
        hits = decontamination.with_leaks(docs, benchmark, "found").filter("found.n_hit > 0").collect()
        assert [r.doc_id for r in hits] == [k]


def test_secrets_match_python_patterns(spark):
    # Made-up credentials.
    key = "AKIA" + "Q7ZP" * 4
    texts = [
        *ODD,
        f'é password: "hunter22" {key} token=key: x',
        "a" * 30 + " TOKEN = 'abc12' 0123456789abcdef01234567",
        "random Zq8Rk2Lw9Xv4Tn7Bj3Hd6Gs1Pf5Mc0Yy plain_identifier_of_many_words",
    ]
    docs = documents(spark, texts)
    ordinary = documents(spark, ["ordinary words make up identifiers of many kinds in running text"] * 40)
    model = secrets.fit_markov(secrets.training_samples(ordinary))
    rows = secrets.with_secrets(docs, model, "found").select("text", "found").collect()
    found = [[(s.kind, r.text[s.start : s.end]) for s in r.found] for r in rows]
    assert found[: len(ODD)] == [[]] * len(ODD)
    assert found[-3] == [("assign", 'password: "hunter22'), ("access", key)]
    assert ("hex", "0123456789abcdef01234567") in found[-2]
    assert found[-1] == [("random", "Zq8Rk2Lw9Xv4Tn7Bj3Hd6Gs1Pf5Mc0Yy")]
    masked = secrets.mask_secrets(docs).collect()
    assert masked[-3].text == 'é [secret]" [secret] token=key: x'
    assert masked[0].text == ODD[0] and masked[2].text is None


def test_secrets_at_the_end_of_paths_and_beside_others(spark):
    # Made-up credentials.
    key, access = "Zq8Rk2Lw9Xv4Tn7Bj3Hd6Gs1", "AKIA" + "Q7ZP" * 4
    words = "ordinary words make up identifiers of many kinds in running text"
    path = "/".join(words.split() * 2)
    texts = [f"see {path}/{key}", f"é {path}/{key}/{path} end", f"{access}/{key}", f"{path}/{path}"]
    model = secrets.fit_markov(secrets.training_samples(documents(spark, [words] * 40)))
    rows = secrets.with_secrets(documents(spark, texts), model, "found").select("text", "found").collect()
    found = [[(s.kind, r.text[s.start : s.end].strip("/")) for s in r.found] for r in rows]
    assert found == [[("random", key)], [("random", key)], [("access", access), ("random", key)], []]


def test_toxicity_learns_from_labels_and_scores_odd_rows(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").toPandas()
    scored = toxicity.document_toxicity(spark, sf_mid).toPandas().merge(labels, on="doc_id")
    test = scored[scored.held_out]
    assert (test.predicted == test.toxic).mean() > 0.95
    assert test[test.toxic == 0].predicted.sum() == 0
    out = toxicity.score_toxicity(documents(spark, ODD), documents(spark, []).selectExpr("text", "1 as toxic")).collect()
    assert len(out) == len(ODD) and all(0 <= r.score < 0.7 for r in out)


def test_quality_matches_labels_and_keeps_all_rows(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").select("doc_id", "quality").toPandas()
    judged = quality.document_quality(spark, sf_mid).select("doc_id", "keep").toPandas().merge(labels, on="doc_id")
    assert (judged.keep == (judged.quality == 1)).mean() > 0.98
    odd = quality.keep_good(documents(spark, ODD), documents(spark, []).selectExpr("doc_id", "1 as quality"))
    assert odd.count() == len(ODD) and odd.columns == documents(spark, []).columns


def test_similar_documents_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    texts = list(ODD)
    for _ in range(6):
        base = rng.integers(0, 500, 120).tolist()
        for _ in range(12):
            copy = list(base)
            copy[int(rng.integers(0, 120))] = 999
            texts.append(" ".join(f"v{x}" for x in copy))
    monkeypatch.setattr(similar, "BUCKET", 8)  # large branches are compared block by block
    got = {r.doc_id: r for r in similar.similar_documents(documents(spark, texts)).collect()}
    sets = [set(similar.shingles((t or "").encode()).tolist()) for t in texts]
    for i, a in enumerate(sets):
        near = [j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)]
        assert got[i].n_links == len(near)
        assert {got[j].class_id for j in near} <= {got[i].class_id}
    kept = similar.keep_one_of_each(documents(spark, ["same text here"] * 3 + ["other"], [5, 5, 7, None])).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "other"), (5, "same text here")]


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 31)], "a bigint, b bigint")
    assert {tuple(r) for r in component_roots(edges).collect()} == {(i, 0) for i in range(1, 21)} | {(31, 30)}


def test_pseudonyms_keep_formats_and_links(spark):
    # Made-up personal data.
    text = "Mail a.b@c.example or +1 (017) 555-7713, card 4111 1111 1111 1111, 10.0.0.1, born 1980-02-29."
    rows = [*ODD, text, text + " 4111 1111 1111 1112 and 1980-02-30"]
    out = pseudonyms.with_pseudonyms(documents(spark, rows), "k", "found").collect()
    assert [r.text for r in out[: len(ODD)]] == ODD
    shape = r"Mail u\w+@example\.invalid or \+1 \(\d{3}\) \d{3}-\d{4}, card (\d{4} ){3}\d{4}, [\d.]+, born \d{4}-\d\d-\d\d\."
    assert re.fullmatch(shape, out[-2].text) and "4111 1111 1111 1111" not in out[-2].text
    assert out[-1].text == out[-2].text + " 4111 1111 1111 1112 and 1980-02-30"
    numbers = spark.range(100).selectExpr("lpad(cast(id as string), 2, '0') as n")
    assert numbers.select(pseudonyms.permuted_digits(numbers.n, "k", "t")).distinct().count() == 100


def test_short_numbers_beside_cards_and_phones_stay(spark):
    # Made-up personal data.
    card, solid, phone = "4111 1111 1111 1111", "4111111111111111", "+1 (826) 555-4081"
    around = ["{}", "{} 123", "{} 12/27", "order 12 {}", "1234 {}", "12-{}-7 8", "{} 190", "190 {} 22", "7 1980-02-30 {}"]
    rows = [(a, v) for v in (card, solid, phone) for a in around]
    out = pseudonyms.with_pseudonyms(documents(spark, [a.format(v) for a, v in rows]), "k", "found").collect()
    other = {v: out[k * len(around)].found[0].pseudonym for k, v in enumerate((card, solid, phone))}
    assert all(v != p for v, p in other.items()) and other[card].replace(" ", "") == other[solid]
    assert [r.text for r in out] == [a.format(other[v]) for a, v in rows]
    # Two cards in one run of digits, and a French phone number.
    out = pseudonyms.with_pseudonyms(documents(spark, [f"{card} {solid} 5", "+33 1 23 45 67 89 12"]), "k", "found").collect()
    assert out[0].text == f"{other[card]} {other[solid]} 5"
    assert [p.value for p in out[1].found] == ["+33 1 23 45 67 89"]


def test_main_text_of_pages(spark):
    menu = "<nav><a>Home</a></nav>"
    repeated = "<div>This site is run by a small team of editors in town</div>"
    # Made-up pages: with an article element, and without one but with text repeated across the host.
    html = [
        f"<html><script>var t='</p>';</script>{menu}<article><h1>T &amp; U</h1><p>a <b>b\n c<p>d</article><footer>f</footer>",
        *[f"{menu}{repeated}<p>{' '.join(f'word{k}{j}' for j in range(9))}</p>" for k in range(4)],
        "",
        None,
        "plain text only",
    ]
    rows = [(k, f"http://h.example/{k}" if k else None, x) for k, x in enumerate(html)]
    out = pages.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    texts = {r.page_id: r.text for r in out}
    assert texts[0] == "T & U\na b c\nd"
    assert [texts[k] for k in range(1, 5)] == [" ".join(f"word{k}{j}" for j in range(9)) for k in range(4)]
    assert (texts[5], texts[6], texts[7]) == ("", "", "plain text only")


def test_unclosed_notices_do_not_swallow_the_page():
    texts = lambda html: [t for t, _ in pages.blocks_of(html)]
    assert texts('<p class="notice">Note<p>Body</p><p>More') == ["Body", "More"]
    assert texts('<ul><li class="ad">Buy<ul><li>now</ul><li>One</ul>Two') == ["One", "Two"]
    assert texts('<div><p class="ad">Buy</div>Text') == ["Text"]
    assert texts('<div><div class="ad">Buy<article>Text</article></div>') == ["Text"]
    assert texts("<aside>Buy<main>Text</main>") == ["Text"]
    assert texts("<aside><article>Teaser</article></aside><article>Text</article>") == ["Text"]
    assert texts('<article>Text<div class="comments"><article>Reply</article></article>') == ["Text"]


def test_an_article_keeps_its_header():
    html = '<div class="header">Site</div><article><header class="entry-header"><h1>Title</h1>Lead</header><p>Text</article>'
    assert [t for t, _ in pages.blocks_of(html)] == ["Title", "Lead", "Text"]


def test_boilerplate_is_counted_over_a_whole_host(spark, monkeypatch):
    monkeypatch.setattr(pages, "SHARD_PAGES", 2)
    notice = "This site is run by a small team of editors in town"
    own = [" ".join(f"word{k}x{j}" for j in range(12)) for k in range(40)]
    copied = "this article stands at many addresses of the same host under one name"
    # Made-up pages: a notice on 4 of 40, one on 2 only, and copies of one page.
    html = [f"<div>{notice if k < 4 else 'Other ' + notice[::-1] if k < 6 else ''}</div><p>{x}</p>" for k, x in enumerate(own)]
    rows = [(k, f"http://h.example/{k}", x) for k, x in enumerate([*html, *[f"<p>{copied}</p>"] * 20])]
    out = pages.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    texts = {r.page_id: r.text for r in out}
    rare = ["Other " + notice[::-1] + "\n" + x for x in own[4:6]]
    assert [texts[k] for k in range(60)] == [*own[:4], *rare, *own[6:], *[copied] * 20]


def test_repeated_passages_are_cut_out_of_blocks():
    notice = "This site is run by a small team of editors in town"
    own = [[f"word{k}x{j}" for j in range(30)] for k in range(4)]
    few, many = ([" ".join([*x[:2], notice, *x[2:n]]) for x in own] for n in (5, 30))
    assert pages.main_texts([([x], [pages.PLAIN]) for x in few]) == [" ".join(x[:5]) for x in own]
    assert pages.main_texts([([x], [pages.PLAIN]) for x in many]) == [" ".join(x) for x in own]


def test_unique_text_outside_an_article_stays():
    notice = "This site is run by a small team of editors in town"
    own = [" ".join(f"word{k}x{j}" for j in range(12)) for k in range(4)]
    # Made-up pages whose article elements hold teasers only.
    html = [f"<div>{x}</div><article>Teaser {k}</article><div>{notice}</div>" for k, x in enumerate(own)]
    blocks = [tuple(zip(*pages.blocks_of(x))) for x in html]
    assert pages.main_texts(blocks) == [f"{x}\nTeaser {k}" for k, x in enumerate(own)]


def test_copies_of_a_page_keep_its_text():
    text = "this article stands at four addresses of the same host"
    assert pages.main_texts([([text], [pages.PLAIN])] * 4) == [text] * 4


def test_licence_expressions_and_phrases():
    assert licenses.postfix("MIT OR (GPL-2.0 AND Apache-2.0)") == ["MIT", "GPL-2.0", "Apache-2.0", "and", "or"]
    assert licenses.evaluate("MIT OR GPL-3.0-only")[1] == licenses.RESTRICTION["mit"]
    assert licenses.evaluate("(MIT AND") == ({"mit"}, licenses.RESTRICTION["mit"])
    assert licenses.evaluate("") == (set(), None)
    found = licenses.scan_text(b"x CC-BY, cc by cc by. All rights\nreserved SPDX-License-Identifier: MIT OR GPL-2.0")
    assert found[1:5] == (4, 1, 7, "cc-by,reserved") and found[5] == "cc-by,gpl,mit,reserved"
    assert licenses.scan_text(None) == (0, 0, None, None, "", "", 0.0)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 8))
    x[100:200] = x[100]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    vectors = neighbours.usable(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    found = neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0")).toPandas()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 400, 50):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        best = np.lexsort((np.arange(400), -score))[:5]
        hits += len(set(best) & set(found[found.query_id == q].vec_id))
    assert hits >= 0.95 * 40
    assert found[found.query_id == 150].sort_values("rank").vec_id.tolist() == [100, 101, 102, 103, 104]
