"""Corpus operators against brute-force versions, round trips and held-out accuracy.

All texts, addresses and numbers are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from encore.llm import (
    components,
    exact_dedup,
    fingerprints,
    fuse_filter,
    language_model,
    license_notices,
    licenses,
    mixing,
    near_dedup,
    packing,
    personal_data,
    quality,
    tokens,
    url_filter,
)
from encore.llm.jobs import token_ranks

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score int, _copies int"


def docs_of(spark, texts, sources=None):
    """Documents with columns whose names clash with those that operators add."""
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, "en", s, len(t or ""), 7, 7) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, DOCS)


def words(rng, n, vocabulary=5000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


ODD = ["", None, " \n\t ", "one", "one", "x" * 200_000, "é ü 漢字 😀", "a b c d e f g " * 3000]


@pytest.fixture()
def odd(spark):
    return docs_of(spark, ODD, [None, "a", "a", "b", "b", "b", "c", "a"])


def test_word_hashes_split_like_the_pattern():
    texts = ["", "a b", "  ", "The THE the\x0bx", "y" * 100_000 + " z", "é\xa0b c"]
    counts = [len(re.findall(r"[^\x20\x09-\x0D]+", t)) for t in texts]
    assert [tokens.words(t)[0].size for t in texts] == counts
    the = tokens.words("The THE the")[0]
    assert the[0] == the[1] == the[2]


def test_exact_duplicates_match_a_dictionary(spark, odd):
    rng = random.Random(1)
    texts = [rng.choice(["a", "b ", "b", "", None, str(n)]) for n in range(300)]
    for docs, all_texts in ((docs_of(spark, texts), texts), (odd, ODD)):
        groups = {}
        for i, t in enumerate(all_texts):
            groups.setdefault(t or "", []).append(i)
        want = {(i, max(g), len(g), i == max(g)) for g in groups.values() for i in g}
        got = exact_dedup.mark_duplicates(docs)
        assert {tuple(r)[:4] for r in got.collect()} == want
        assert exact_dedup.drop_duplicates(docs).count() == len(groups)
    assert exact_dedup.mark_duplicates(odd.limit(0)).count() == 0


def test_another_text_under_a_repeated_id_stays(spark):
    rows = [(1, "a", 7), (2, "a", 7), (1, "b", 7), (None, "a", 7), (None, "c", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert {tuple(r)[:2] for r in kept.collect()} == {(2, "a"), (1, "b"), (None, "c")}


def test_one_row_of_each_text_stays_when_rows_repeat(spark):
    rows = [(1, "a", 7), (1, "a", 7), (2, "b", 7), (3, "b", 7), (3, "b", 7), (None, "c", 7), (None, "c", 7), (4, "d", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    kept = [tuple(r) for r in exact_dedup.drop_duplicates(docs).collect()]
    assert len(kept) == 4 and set(kept) == {(1, "a", 7), (3, "b", 7), (None, "c", 7), (4, "d", 7)}


def test_a_batch_text_is_compared_with_the_snapshots_bytes(spark, monkeypatch):
    # A digest of one letter, so that different texts share it.
    monkeypatch.setattr(exact_dedup, "_digest", lambda text: F.encode(F.left(text, F.lit(1)), "utf-8"))

    def merged(old, new):
        old, new = (spark.createDataFrame([r], "doc_id long, text string") for r in (old, new))
        snapshot = exact_dedup.take_snapshot(exact_dedup.digests(old), old)
        return exact_dedup.merge_batch(exact_dedup.digests(new), new, snapshot).collect()

    assert [tuple(r)[1:] for r in merged((1, "one"), (2, "one"))] == [(2, 2)]
    assert merged((1, "one"), (2, "two")) == []
    with pytest.raises(Exception, match="share a SHA-256 digest"):
        merged((1, "one"), (2, "other"))


def test_fuse_filters_hold_every_member():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 50, 20_000):
        keys = rng.integers(-(2**62), 2**62, n)
        made = fuse_filter.build(np.concatenate([keys, keys[:5]]))
        assert fuse_filter.may_contain(made, keys).all()
        assert fuse_filter.may_contain(made, rng.integers(-(2**62), 2**62, 50_000)).mean() < 0.01


def near_texts():
    rng = random.Random(2)
    texts = [words(rng, 120) for _ in range(40)]
    for base in range(10):  # copies with one to six changed words each
        for _ in range(12):
            edited = texts[base].split()
            for _ in range(rng.randrange(1, 7)):
                edited[rng.randrange(120)] = "edited"
            texts.append(" ".join(edited))
    return texts + texts[:3] + ["short text", "short text", "", None]


@pytest.mark.parametrize("small", [512, 8])
def test_near_duplicates_match_brute_force(spark, monkeypatch, small):
    """With tiny blocks the groups of copies also go through splits and block pairs."""
    monkeypatch.setattr(near_dedup, "SMALL", small)
    texts = near_texts()
    sets = [frozenset(tokens.shingles(t or "").tolist()) for t in texts]
    same = lambda a, b: a == b or (a and b and len(a & b) / len(a | b) >= 0.8)
    links = [sum(bool(same(a, b)) for j, b in enumerate(sets) if i != j) for i, a in enumerate(sets)]
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs_of(spark, texts)).collect()}
    assert [got[i].links for i in range(len(texts))] == links
    for i, a in enumerate(sets):
        assert all(got[i].class_id == got[j].class_id for j, b in enumerate(sets) if same(a, b))
    kept = near_dedup.drop_near_duplicates(docs_of(spark, texts))
    assert kept.count() == len({r.class_id for r in got.values()})


def test_near_copies_under_a_repeated_id(spark):
    rng = random.Random(10)
    text, clean, other = (words(rng, 120) for _ in range(3))
    rows = [(1, text), (5, text + " edited"), (5, clean), (6, other), (6, other + " edited"), (None, text + " again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {tuple(r) for r in near_dedup.drop_near_duplicates(docs).collect()}
    assert {(1, text), (5, clean)} < kept and len(kept) == 3
    assert kept & {(6, other), (6, other + " edited")}


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_packing_is_a_round_trip(spark, odd):
    ranks = token_ranks()
    pieces = packing.pack(odd, ranks).orderBy("doc_id", "start").collect()
    for i, text in enumerate(ODD):
        own = [p for p in pieces if p.doc_id == i]
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids[-1] == 1 and len(ids) == own[0].doc_tokens
        assert packing._encoder(ranks).decode(ids[:-1]) == (text or "")
        assert all(p.length & (p.length - 1) == 0 and p.length <= 2048 for p in own)
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    with pytest.raises(ValueError):
        packing.pack(odd, ranks, longest=1000)


def test_token_ids_equal_those_of_the_full_tokenizer():
    full = tokenizers.Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    end, blanks = "<|endoftext|>", " " * 100_001
    texts = ["", f"one text{end}another", f"{end}{end} a \n {end}\n", f"a{blanks}{end}{blanks}b{end}{blanks}", "<|endoftext"]
    for text in texts:
        assert packing.token_ids(token_ranks(), text) == full.encode(text, add_special_tokens=False).ids


def test_mixing_reaches_the_weights(spark, odd):
    docs = docs_of(spark, ["x" * 99] * 6000, ["big"] * 5000 + ["small"] * 1000)
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 3000) < 250 and abs(counts["small"] - 3000) < 250
    assert mixed.columns == docs.columns
    assert mixing.mix_sources(odd).columns == odd.columns and mixing.mix_sources(odd.limit(0)).count() == 0
    u = np.linspace(0, 1, 200_000, endpoint=False)
    for mean in (0.3, 4.0, 900.0):
        k = mixing.poisson_quantile(u, np.full(u.size, mean))
        assert abs(k.mean() - mean) < 0.01 * mean and abs(k.var() - mean) < 0.02 * mean


def test_language_model_beats_word_shares_on_held_out_texts(spark, odd):
    rng = random.Random(4)
    endings = ["ung", "ly"]  # two made-up languages, told apart by endings
    texts = [" ".join(f"{rng.randrange(300)}{endings[i % 2]}" for _ in range(60)) for i in range(400)]
    model = language_model.train(docs_of(spark, texts[:300]))
    seen = Counter(w for t in texts[:300] for w in [*t.split(), "END"])
    rows = language_model.score(docs_of(spark, texts[300:]), model).orderBy("doc_id").collect()
    total = sum(seen.values())
    for r, text in zip(rows, texts[300:]):
        own = [*text.split(), "END"]
        assert (r.n_tokens, r.n_known) == (61, sum(w in seen for w in own))
        assert abs(r.base_score - sum(np.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own)) < 1e-6
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows) + 500
    assert language_model.score(odd, model).count() == len(ODD)
    empty = language_model.train(odd.limit(0))
    assert language_model.score(odd, empty).where("score is null").count() == 0


def test_personal_data_spans():
    text = "Mail a.b@x-y.org, card 4111 1111 1111 1111, not 4111 1111 1111 1112; ip 10.0.0.255 or 1.2.3.256. "
    text += "Call +1 (415) 555-2671. Bank account GB82 WEST 1234 5698 7654 32. Phone 020 7946 0958"
    found = [(s.kind, text[s.start : s.end]) for s in personal_data.find_spans(text)]
    assert found == [
        ("email", "a.b@x-y.org"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255"),
        ("phone", "+1 (415) 555-2671"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("national_phone", "020 7946 0958"),
    ]
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(5)
    for _ in range(3000):
        t = "".join(rng.choice("aB1._%@@- é") for _ in range(40))
        assert [m.span() for m in pattern.finditer(t)] == list(personal_data._emails(t))


def test_personal_data_of_odd_texts(spark, odd):
    rows = personal_data.find_personal_data(odd).collect()
    assert len(rows) == len(ODD) and not any(r.found for r in rows)
    assert personal_data.find_spans("1" * 1_000_000 + "@" * 1000) == []


def test_quality_on_held_out_texts(spark, odd):
    rng = random.Random(6)
    good = [words(rng, rng.randrange(20, 200)) for _ in range(200)]
    bad = [" ".join([f"w{rng.randrange(99)}"] * 80) for _ in range(100)] + [words(rng, 50).replace(" ", "!! ") for _ in range(100)]
    labelled = spark.createDataFrame([(t, 1) for t in good[:150]] + [(t, 0) for t in bad[:150]], "text string, label int")
    model = quality.fit_neighbours(labelled)
    scored = quality.score_quality(docs_of(spark, good[150:] + bad[150:]), model).orderBy("doc_id").collect()
    assert sum((r.score >= quality.PASSES) == (r.doc_id < 50) for r in scored) >= 98
    assert quality.score_quality(odd, model).where("score between 0 and 1").count() == len(ODD)


def test_fingerprints_tell_equality_and_edits(spark, odd):
    rng = random.Random(7)
    for _ in range(300):
        text = "".join(rng.choice("ab .!?\n\n  é") for _ in range(rng.randrange(200)))
        assert "".join(leaf for p in text.splitlines(True) for leaf in fingerprints._LEAF.findall(p)) == text
    text = "\n".join(words(rng, 40) for _ in range(12))
    edited = text.replace("\n", "\nnew ", 3).replace("\nnew ", "\n", 2)
    a, b = fingerprints.fingerprint(text), fingerprints.fingerprint(edited)
    assert fingerprints.likeness(a, a) == 1 and 0.8 < fingerprints.likeness(a, b) < 1
    assert fingerprints.edited_paragraphs(a, b) == [3]
    assert fingerprints.likeness(a, fingerprints.fingerprint(words(rng, 400))) < 0.1
    made = odd.select("text", fingerprints.fingerprints("text").alias("f")).collect()
    assert len({r.f for r in made}) == len({t or "" for t in ODD})


def test_licence_notices(spark, odd):
    rng = random.Random(8)
    notices = list(licenses.NOTICES.items())
    texts = [f"{words(rng, rng.randrange(0, 90))} {notice} {words(rng, 90)}" for _, notice in notices]
    texts += [words(rng, 300), "released under license", notices[0][1].upper().replace(" ", "\n")]
    got = {(r.doc_id, r.license) for r in licenses.find_licenses(docs_of(spark, texts)).where("contained = 1").collect()}
    assert got == {(i, name) for i, (name, _) in enumerate(notices)} | {(len(texts) - 1, notices[0][0])}
    assert licenses.find_licenses(odd).count() == 0


def test_long_and_reworded_licence_notices(spark):
    rng = random.Random(9)
    full = license_notices.full_texts()
    mit = """Permission is hereby granted, free of charge, to anyone obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
    copyright notice and this permission notice shall be included in all copies of the Software. THE SOFTWARE IS
    PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
    MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR
    ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR
    IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
    gpl = """# This program is free software: you can redistribute it and/or modify
    # it under the terms of the GNU General Public License as published by
    # the Free Software Foundation, either version {} of the License, or
    # (at your option) any later version."""
    cases = [
        (mit, {"MIT"}),
        (gpl.format(3), {"GPL-3.0"}),
        (gpl.format(2), {"GPL-2.0"}),
        ("Licensed under the MIT License", {"MIT"}),
        ("this package is distributed under the terms of the MIT licence", {"MIT"}),
        ("// SPDX-License-Identifier: Apache-2.0", {"Apache-2.0"}),
        ("Available under the Apache 2.0 license or, at your choice, under the 3-clause BSD license",
         {"Apache-2.0", "BSD-3-Clause"}),
        ("You may share it under the GNU GPL v3 or later", {"GPL-3.0"}),
        ("you need a license to drive under the terms of the general public road act", set()),
        *((text, {name}) for name, text in full.items()),
    ]
    texts = [f"{words(rng, 50)} {text} {words(rng, 700)}" for text, _ in cases]
    found = {i: set() for i in range(len(cases))}
    for r in licenses.find_licenses(docs_of(spark, texts)).collect():
        found[r.doc_id].add(r.license)
    assert [found[i] for i in range(len(cases))] == [want for _, want in cases]


def test_damaged_notices_match_a_count_of_all_shingles(spark):
    rng = random.Random(12)
    # Notices made up of words of their own, so each is found by itself or not at all.
    notices = [(f"L{n}", " ".join(f"n{n}x{k}" for k in range(size))) for n, size in enumerate([4, 7, 12, 13, 25, 60, 300])]
    texts, want = [], set()
    for i in range(400):
        name, notice = rng.choice(notices)
        own = notice.split()
        for _ in range(rng.randrange(1 + len(own) // 12)):
            own[rng.randrange(len(own))] = "changed"
        text = f"{words(rng, rng.randrange(40))} {' '.join(own)} {words(rng, rng.randrange(40))}".split()
        has = {tuple(text[k : k + 4]) for k in range(len(text) - 3)}
        asked = {tuple(notice.split()[k : k + 4]) for k in range(len(notice.split()) - 3)}
        if len(has & asked) >= 0.8 * len(asked):
            want.add((i, name, len(has & asked) / len(asked)))
        texts.append(" ".join(text))
    got = {(r.doc_id, r.license, r.contained) for r in licenses.find_licenses(docs_of(spark, texts), notices, []).collect()}
    assert got == want and 100 < len(want) < 390


def test_url_rules_and_links(spark):
    rules = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "good.net", "/en/"),
             url_filter.Rule("allow", "org", "/fr/")]
    urls = [
        ("http://A.Good.net/en/1?x", "a.good.net", "/en/1", "good.net/en/", "allow"),
        ("http://good.net/de/#top", "good.net", "/de/", "net/", "block"),
        ("https://x.org/fr/", "x.org", "/fr/", "org/fr/", "allow"),
        ("http://ournet/", "ournet", "/", None, "allow"),
        ("http://farm.com/a", "farm.com", "/a", None, "block"),  # links to a blocked host
        ("http://liked.com/a", "liked.com", "/a", None, "allow"),  # a trusted host links to it
        ("no host", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u[0]) for i, u in enumerate(urls)], "page_id long, url string")
    links = [("http://farm.com/a", "http://bad.net/"), ("http://x.org/fr/", "http://liked.com/b")]
    pages = pages.union(spark.createDataFrame([(8, "http://bad.net/")], pages.schema))
    got = url_filter.judge_urls(pages, spark.createDataFrame(links, "source string, target string"), rules)
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert [rows[i] for i in range(len(urls))] == [u[1:] for u in urls]
    html = '<a href="http://b.com/x">b</a><a class=q href=/local>l</a>'
    page = spark.createDataFrame([("http://a.com", html), ("u", None)], "url string, html string")
    assert [tuple(r) for r in url_filter.page_links(page).collect()] == [("http://a.com", "http://b.com/x")]


def test_mixing_calls_python_once_a_row(spark, capsys):
    docs = spark.createDataFrame([(i, "a b", "s") for i in range(9)], "doc_id long, text string, source string")
    mixing.mix_sources(docs).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
