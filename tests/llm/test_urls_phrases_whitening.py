"""Url rules, collocations and whitening against plain versions over the same made-up rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankcast.llm import collocations, url_rules, whitening

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("example.com", "block"), ("a.example.com/x", "block"), ("a.example.com/x", "allow"), (None, "block")]


def plain_verdict(url: str | None) -> tuple:
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = []
    for rule, verdict in RULES:
        if rule is not None:
            own, slash, rest = rule.partition("/")
            if (host == own or host.endswith("." + own)) and path.startswith(slash + rest):
                fits.append((len(own), len(rest), verdict == "block", rule, verdict))
    return host, path, *(max(fits)[3:] if fits else (None, "allow"))


def test_url_rules_equal_a_plain_search(spark):
    hosts = ["example.com", "WWW.Example.com", "blog.example.com", "a.example.com", "x.a.example.com", "badexample.com", "com", "es.net", "example.net", "exämple.org", "", "com.example", "example.com:80"]
    paths = ["", "/", "/en", "/en/", "/en/1?q=/es/", "/x/y#z", "/es/a", "?u=http://example.com/en/", "/EN/"]
    urls = [f"{scheme}://{h}{p}" for scheme in ("http", "") for h in hosts for p in paths] + [None, "", "no scheme", "://", "a\nb://example.com/en/\n", "http://example.com/en/" + "x" * 100_000]
    urls += ["https://example.com/en/same"] * 300
    pages = spark.createDataFrame([(i, u, "made up", "clash") for i, u in enumerate(urls)] + [(None, urls[0], None, None)], "page_id long, url string, rule string, key string")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    found = url_rules.judge_urls(pages.repartition(5), rules).collect()
    assert len(found) == len(urls) + 1
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found if r.page_id is not None} == {i: plain_verdict(u) for i, u in enumerate(urls)}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0), "block").collect()} == {"block"}


def plain_collocations(rows: list[tuple], least: int, longest: int) -> list[tuple]:
    counts, words = Counter(), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            tokens = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(tokens)
            counts.update((lang or "und", tuple(tokens[i : i + k])) for k in range(1, longest + 1) for i in range(len(tokens) - k + 1))
    frequent = {p: n for p, n in counts.items() if n >= least}
    inner = {(lang, p[i : i + k]) for (lang, p), n in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if n >= frequent[lang, p[i : i + k]]}
    out = []
    for (lang, p), a in frequent.items():
        if len(p) > 1 and (lang, p) not in inner:
            cuts = [(1000 * a * words[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            out.append((lang, -score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]], words[lang]))
    return sorted(out)


@pytest.mark.parametrize("shards", [1, 3])
def test_collocations_equal_plain_counts(spark, monkeypatch, shards):
    monkeypatch.setattr(collocations, "SHARDS", shards)
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 2000)
    rng = np.random.default_rng(7)
    vocabulary = ["the", "old", "River", "stone", "Élan", "straße", "a", "in spite of", "as far as we know", "New\tYork", "no. 1", "\x01", "x y"]
    rows = [(("en", "de", None)[i % 3], " ".join(rng.choice(vocabulary, 40, p=[0.2, *[0.8 / 12] * 12]))) for i in range(150)]
    rows += [("en", None), (None, ""), ("fr", " \t.;"), ("en", "as far as we know, " * 3000), *[("de", "same words again and again")] * 30]
    docs = spark.createDataFrame([(i, t, lang, "clash") for i, (lang, t) in enumerate(rows)], "doc_id long, text string, lang string, phrase string").repartition(4)
    found = collocations.find_collocations(docs, least=20).collect()
    want = plain_collocations(rows, 20, 5)
    assert len(want) > 50
    assert sorted((r.lang, -r.score, -r.a, r.phrase.encode(), r.l, r.r, r.n) for r in found) == want
    assert [(r.lang, r["rank"]) for r in sorted(found, key=lambda r: (r.lang, -r.score, -r.a, r.phrase.encode()))] == [(r[0], 1 + sum(o[0] == r[0] for o in want[:i])) for i, r in enumerate(want)]


def test_phrases_that_end_below_the_least_count_are_not_kept(spark, monkeypatch):
    tables, write = [], collocations.written
    monkeypatch.setattr(collocations, "written", lambda df, job: tables.append((job, write(df, job))) or tables[-1][1])
    docs = spark.createDataFrame([(i, f"red fox w{i}", "en") for i in range(60)], "doc_id long, text string, lang string")
    assert [(r.phrase, r.a) for r in collocations.find_collocations(docs, least=20).collect()] == [("red fox", 60)]
    steps = [table for job, table in tables if job == "phrase-counts"]
    assert len(steps) >= collocations.SHARDS
    for step, table in enumerate(steps):
        assert table.where((F.col("n") < 20) & (F.col("last") <= step)).count() == 0


def test_collocations_of_nothing(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitening_equals_numpy(spark, count_copies):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6))
    vectors = [*base.tolist(), *[base[0].tolist()] * 100]
    odd = [None, [], [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6]
    table = spark.createDataFrame([(i, v, "clash") for i, v in enumerate([*vectors, *odd])], "vec_id long, embedding array<double>, x string").repartition(3)
    x = np.floor(256 * np.array(vectors)).astype(int)
    fit = x if count_copies else np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - fit.mean(axis=0)) @ axes[:, ::-1] / np.sqrt(values[::-1])
    found = whitening.whiten(table, 4, count_copies).collect()
    assert len(found) == 4 * len(vectors)
    signs = {}
    for r in found:
        value = want[r.vec_id, r.component - 1]
        assert abs(r.whitened) == pytest.approx(abs(value), abs=1e-8)
        if abs(value) > 1e-6:
            assert signs.setdefault(r.component, np.sign(value * r.whitened)) == np.sign(value * r.whitened)
        assert r.n == len(fit) and r.deviation == int(((len(fit) * x[r.vec_id] - fit.sum(axis=0)) ** 2).sum())
        assert r.explained == pytest.approx(values[-r.component] / values.sum()) and r.identity_error < 1e-8


def test_whitening_of_flat_short_and_huge_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], schema)).count() == 0
    mixed = [(1, [0.5]), (2, [1.5]), (3, [0.0, 1.0]), (4, [1.0, 3e38]), (None, [0.5])]
    found = {(r.vec_id, r.component): r for r in whitening.whiten(spark.createDataFrame(mixed, schema)).collect()}
    assert set(found) == {(1, 1), (2, 1), (None, 1), (3, 1), (4, 1)}
    assert found[4, 1].deviation == 256**2 + (2**31 - 256) ** 2 and abs(found[4, 1].whitened) == pytest.approx(1)
