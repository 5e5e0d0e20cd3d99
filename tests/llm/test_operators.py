"""The training-data operators on small tables, against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import re
import textwrap
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rankcast.llm import byte_bpe, fingerprints, importance, language_id, licences, near_duplicates, near_vectors, packing, personal_data, repeated_spans

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"
WORDS = {"en": "the of and house river winter stone paper light market", "de": "der und nicht straße über schön haus wäre fünf zeit"}


def prose(seed: int, n: int = 60, lang: str = "en") -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS[lang].split(), n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Made-up texts: plain ones, copies, a near copy, blank, null and very long ones, and odd characters."""
    base = [(i, prose(i, lang="en" if i % 2 else "de")) for i in range(12)]
    odd = [(20, base[1][1]), (21, base[1][1] + " end"), (22, ""), (23, None), (24, " \t\n"), (25, "a"), (26, "é🙂 \x1c½ It's 'S"), (27, "re " * 4000), (28, prose(5) + prose(99))]
    return [*base, *odd]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if t is None else ("en" if i % 2 else "de"), None, None, "extra column") for i, t in texts]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key: str = "doc_id") -> dict:
    return {r[key]: r for r in df.collect()}


def groups(ids: list[int], linked: set[tuple[int, int]]) -> dict[int, int]:
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_duplicates_equal_all_pairs(docs, texts, empty):
    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if w else set()

    sets = {i: shingles(t) for i, t in texts}
    linked = {(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    found = by_id(near_duplicates.near_duplicates(docs, 2))
    assert {i: r.component_id for i, r in found.items()} == groups(list(sets), linked)
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_keys_of_near_duplicates_are_never_broadcast(docs, monkeypatch, capsys):
    def explained(df, job, write=near_duplicates.written):
        if job == "shared-keys":
            df.explain()
        return write(df, job)

    monkeypatch.setattr(near_duplicates, "written", explained)
    near_duplicates.near_duplicates(docs, 2)
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_repeated_spans_equal_brute_force(docs, texts, empty):
    first, want = {}, {}
    for i, text in sorted(texts):
        data = (text or "").encode()
        gone = set()
        for p in range(len(data) - 49):
            if first.setdefault(data[p : p + 50], i) < i:
                gone.update(range(p, p + 50))
        want[i] = (len(data), len(gone), sum(p - 1 not in gone for p in gone), bytes(b for p, b in enumerate(data) if p not in gone))
    found = by_id(repeated_spans.remove_repeated_spans(docs))
    assert {i: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for i, r in found.items()} == want
    assert repeated_spans.remove_repeated_spans(empty).count() == 0


def test_ranges_follow_the_whole_table_whatever_its_order(spark):
    rows = [(i, prose(i) if i < 1500 else prose(i).translate({c: c + 0x3D0 for c in range(0x61, 0x7B)})) for i in range(3000)]
    bounds = repeated_spans.splitters(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), 1_500_000, 8, 50)
    assert 3 <= (bounds >> np.uint64(56) >= 0x80).sum() <= 6  # the later half of the rows is Cyrillic


def test_byte_bpe_equals_the_library_and_decodes(docs, texts, empty):
    vocabulary = byte_bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=vocabulary.pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})
    found = by_id(byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary))
    assert {i: r.ids for i, r in found.items()} == {i: library.encode_ordinary(t or "") for i, t in texts}
    assert {i: bytes(r.decoded).decode() for i, r in found.items()} == {i: t or "" for i, t in texts}
    assert byte_bpe.encode(empty, vocabulary).count() == 0


def test_packing_keeps_every_id_once_without_gaps(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.token_pieces(docs, path, window=256)
    rows = packing.pack_sequences(pieces, 256).collect()
    joined: dict[int, bytes] = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(joined.get(r.doc_id, b"")) // 4
        joined[r.doc_id] = joined.get(r.doc_id, b"") + bytes(r.ids)
    want = {i: [*library.encode(t or "", add_special_tokens=False).ids, packing.END_ID] for i, t in texts}
    assert {i: np.frombuffer(b, "<u4").tolist() for i, b in joined.items()} == want
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256
    assert packing.pack_sequences(packing.token_pieces(empty, path)).count() == 0


def test_short_pieces_leave_little_padding(spark):
    pieces = spark.range(60_000).selectExpr("id AS doc_id", "0L AS start", "5 + id % 35 AS length")
    ends = packing.pack_sequences(pieces, 1024).groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"))
    sequences, used, gaps, longest = ends.agg(F.count("*"), F.sum("used"), F.count_if(F.col("used") != F.col("end")), F.max("end")).first()
    assert gaps == 0 and longest <= 1024 and used == pieces.agg(F.sum("length")).first()[0]
    assert used > 0.99 * 1024 * sequences


def test_packing_encodes_every_low_character_as_the_library_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), packing.WordEncoder(path)
    for text in (f"{before}{chr(c)}ab" for c in range(0x250) for before in ("", "Ab", "ab. ")):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_best_fit_takes_the_tightest_window():
    sequences, offsets = packing.best_fit_decreasing(np.array([60, 50, 45, 40, 5]), 100)
    assert sequences.tolist() == [0, 1, 1, 0, 1]
    assert offsets.tolist() == [0, 0, 50, 60, 95]


def test_near_vectors_equal_all_pairs(spark):
    random = np.random.default_rng(3)
    base = random.normal(size=(40, 8))
    rows = np.concatenate([base, base[:10] + 0.05 * random.normal(size=(10, 8)), base[:3], 2 * base[:2]])
    odd = [None, [0.0] * 8, [None, *[1.0] * 7], [float("nan")] * 8, [float("inf")] * 8, []]
    vectors = [*rows.tolist(), *odd]
    found = by_id(near_vectors.near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")), "vec_id")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    linked = {(int(a), int(b)) for a, b in zip(*np.nonzero(near), strict=True) if a < b}
    assert [found[i].n_links for i in range(len(vectors))] == [*(near.sum(axis=1) - 1).tolist(), *[0] * len(odd)]
    assert {i: r.component_id for i, r in found.items()} == groups(list(range(len(vectors))), linked)


@pytest.mark.parametrize("unpruned", [0.0, 0.5, 1.0])
def test_chains_of_near_vectors_stay_whole(spark, monkeypatch, unpruned):
    monkeypatch.setattr(near_vectors, "UNPRUNED", unpruned)
    random = np.random.default_rng(8)
    base = random.normal(size=(2500, 16))
    chained = base[random.integers(0, 900, 2500)] + random.choice([0.1, 0.3], (2500, 1)) * random.normal(size=(2500, 16))
    rows = random.permutation(np.concatenate([base, chained]))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    first = np.arange(len(rows))
    while (new := np.where(near, first[None, :], len(rows)).min(axis=1)).tolist() != first.tolist():
        first = new
    found = near_vectors.near_vectors(spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>"))
    found = found.toPandas().sort_values("vec_id")
    assert (near.sum(axis=1) > 1).mean() > 0.4
    assert found["n_links"].tolist() == (near.sum(axis=1) - 1).tolist()
    assert found["component_id"].tolist() == first.tolist()


def test_equal_vectors_are_compared_once(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 16)
    base = np.random.default_rng(4).normal(size=(60, 8))
    rows = np.concatenate([base, base[:20] + 0.05, np.repeat(base[:1], 300, axis=0)])
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    written, tables = near_vectors.written, {}
    monkeypatch.setattr(near_vectors, "written", lambda df, job: tables.setdefault(job, written(df, job)))
    found = by_id(near_vectors.near_vectors(table), "vec_id")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    linked = {(int(a), int(b)) for a, b in zip(*np.nonzero(near), strict=True) if a < b}
    assert [found[i].n_links for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert {i: r.component_id for i, r in found.items()} == groups(list(range(len(rows))), linked)
    assert tables["vectors"].count() == 80
    assert tables["trees"].count() == tables["trees"].select("cell", "block").distinct().count() > 1


def test_blocks_of_vectors_are_sent_to_few_tasks():
    blocks, near = {0: 200, 1: 100, 2: 50}, np.array([[1, 1, 0], [1, 1, 0], [0, 0, 1]], bool)
    tiles = near_vectors.deal_tiles(blocks, near, np.full(3, 64), cores=12).to_pandas()
    assert len(tiles) < 12 * 350
    held = {tile: set(zip(rows.cell, rows.block, rows.part, strict=True)) for tile, rows in tiles.groupby(["low", "high"])}
    met = [
        (a[:2], b[:2])
        for (low, high), rows in held.items()
        for a in rows
        for b in rows
        if a[2] == low and b[2] == high and near[a[0], b[0]] and (low < high or a <= b)
    ]
    assert len({frozenset(pair) for pair in met}) == len(met) == 300 * 301 // 2 + 50 * 51 // 2


def test_fingerprints_estimate_resemblance(docs, texts, empty):
    found = by_id(fingerprints.compare_with_next(docs))
    order = sorted(texts, reverse=True)
    for (i, text), (_, following) in zip(order, [*order[1:], order[0]], strict=True):
        edited = fingerprints.edited(text or "", following or "")
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text or ""), hashlib.sha256(edited.encode()).hexdigest())
    assert found[1].fingerprint == found[20].fingerprint
    a, b, both = fingerprints.sketches(fingerprints.pa.array([prose(1, 900), prose(2, 900), prose(1, 900) + "\n" + prose(2, 900)]))
    assert abs(len(np.intersect1d(fingerprints.merged(a, b), both)) - fingerprints.SIZE) <= 4  # but for shingles across the seam
    assert fingerprints.containment(a, both) > 0.8
    assert abs(fingerprints.distinct_shingles(both) / 1792 - 1) < 0.3
    assert fingerprints.compare_with_next(empty).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark, docs, empty):
    rows = [(i, prose(i, 30, lang), lang) for i in range(200) for lang in [("en", "de")[i % 2]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    held = language_id.held_out(F.col("doc_id"))
    model = language_id.train(table.where(~held))
    found = by_id(language_id.identify(table.where(held), model))
    assert np.mean([r.lang_pred == ("en", "de")[i % 2] for i, r in found.items()]) > 0.95
    odd = by_id(language_id.identify(docs, model))
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == {22, 23, 24}
    assert {r.lang_pred for r in language_id.identify(docs, language_id.train(empty)).collect()} == {"und"}


def test_unlabelled_documents_with_letters_stay(spark, docs, texts):
    want = {i for i, t in texts if any(c.isalpha() for c in t or "")}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string")).where("doc_id is not null")
    for table in (unlabelled, docs.where("doc_id is not null")):
        left = corpus_pipeline.keep_known_languages(spark, table, "")
        assert left.columns == docs.columns
        assert {r.doc_id for r in left.collect()} == want


def test_texts_without_an_id_of_their_own_stay(spark):
    rows = [(1, prose(1)), (1, prose(2)), (1, prose(2)), (2, prose(3)), (None, prose(4)), (None, prose(5))]
    left = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    for _, stage in corpus_pipeline.STAGES[:2]:
        left = corpus_pipeline.written(stage(spark, left, ""), "stage")
    found = left.collect()
    assert sorted(r.text for r in found) == sorted({t for _, t in rows})
    assert len({r.doc_id for r in found}) == 5 and {1, 2} <= {r.doc_id for r in found}


def test_documents_like_those_labelled_unknown_go(spark):
    rows = [(i, prose(i, 30, lang), label) for i in range(100) for lang, label in [(("en", "en"), ("de", language_id.UNKNOWN))[i % 2]]]
    left = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {r.doc_id for r in left.collect()} == set(range(0, 100, 2))


def test_codewords_survive_a_wrong_bit():
    codes = language_id.codewords(4)
    apart = [(codes[a] != codes[b]).sum() for a in range(4) for b in range(a)]
    assert min(apart) >= 3


def test_personal_data_patterns_and_repeated_values(spark, empty):
    # All values are made up for the test.
    text = "Call +1 (555) 555-0199 or a.b@mail.example.org, host 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111, no card 4111111111111112. Again (555) 555-0199."
    base = personal_data.pattern_spans(text)
    assert [(personal_data.LABELS[k], text[a:b]) for k, a, b in base] == [("email", "a.b@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0199")]
    table = spark.createDataFrame([(i, text if i % 2 else f"{prose(i)} {i * 1234567}") for i in range(40)] + [(99, None)], "doc_id long, text string")
    model = personal_data.train(table)
    found = by_id(personal_data.find_personal_data(table, model))
    assert len(found[1].base) == 4
    assert [text[s.start : s.end] for s in found[1].spans if s not in found[1].base] == ["(555) 555-0199"]
    masked = by_id(personal_data.mask_personal_data(table, model))
    assert masked[99].text is None and "mail.example" not in masked[1].text and "555-0199" not in masked[1].text and "4111111111111112" in masked[1].text
    assert personal_data.find_personal_data(empty, personal_data.train(empty)).count() == 0


def test_patterns_equal_plain_searches():
    def plain(text: str) -> list:
        found = [(1, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [(2, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
        for kind, pattern in ((3, r"[0-9]([\x20-]?[0-9])+"), (4, r"\+[0-9][\x20().0-9-]+[0-9]")):
            for m in re.finditer(pattern, text):
                digits = [int(c) for c in m[0] if c.isdigit()]
                luhn = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
                if 8 <= len(digits) <= 15 if kind == 4 else 16 <= len(digits) <= 19 and luhn:
                    found.append((kind, *m.span()))
        return found

    rng = np.random.default_rng(6)
    parts = ["1", "25", "255", "0256", "4111 1111 1111 1111", "+1 (555) 010-9", ".", "@", "-", " ", "a", "b.c", "%", "(", "+", "é", "\n", "4111-1111"]
    texts = ["".join(rng.choice(parts, 30)) for _ in range(20_000)]
    assert sum(len(plain(t)) for t in texts) > 5000
    assert all(personal_data.pattern_spans(t) == plain(t) for t in texts)


@pytest.mark.parametrize("text", ["a" * 1_000_000 + "1", "a1" * 500_000, "1" * 1_000_000, "+1." * 300_000, "a@" * 500_000, "x" * 500_000 + "@y.example " + "7." * 200_000])
def test_long_texts_without_spaces_take_seconds(text):
    started = time.monotonic()
    base = personal_data.pattern_spans(text)
    personal_data.Nodes.of(text, base)
    assert time.monotonic() - started < 20


def test_leading_zeros_of_an_address_do_not_count():
    assert personal_data.pattern_spans("0" * 5000 + ".1.1.0255") == [(2, 0, 5009)]


def test_importance_sampling_prefers_the_target(spark, empty):
    table = spark.createDataFrame([(i, prose(i, 80, ("en", "de")[i % 2])) for i in range(200)] + [(500, None)], "doc_id long, text string")
    drawn = importance.resample(table, table.where("doc_id % 2 = 0 and doc_id < 100"), share=0.5).collect()
    assert np.mean([r.doc_id % 2 == 0 for r in drawn if r.kept]) > 0.9
    assert abs(sum(r.kept for r in drawn) - 100) <= 2
    assert importance.resample(empty, empty).count() == 0


def test_kth_largest_is_exact(spark):
    values = np.random.default_rng(1).normal(size=3000)
    table = spark.createDataFrame([(float(v),) for v in values], "v double")
    assert importance.kth_largest(table, "v", 700, at_once=50) == np.sort(values)[-700]


def test_licences_need_a_template(spark, empty):
    table = spark.createDataFrame([(1, f"{prose(1)}\nReleased under the MIT License."), (2, prose(2) + "\nThe license of the river"), (3, None), (4, "All rights reserved.")], "doc_id long, text string")
    found = by_id(licences.find_licences(table, licences.train(table)))
    assert {i: r.licences for i, r in found.items()} == {1: ["MIT"], 2: [], 3: [], 4: ["proprietary"]}
    assert licences.find_licences(empty, licences.train(empty)).count() == 0


def test_wrapped_and_embedded_licence_notices_count(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    gpl = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    texts = [sign + ("\n" + sign).join(textwrap.wrap(notice, 70)) for notice in (mit, bsd, gpl) for sign in ("", "# ", " * ")]
    texts += [f"{prose(1)} {mit} {prose(2)}", "Released under the MIT\nLicense. All rights\nreserved.", "Released under the\n\nMIT License."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = licences.train(spark.createDataFrame([(prose(i),) for i in range(50)], "text string"))
    found = by_id(licences.find_licences(table, model))
    assert [found[i].licences for i in range(len(texts))] == [["MIT"]] * 3 + [["BSD"]] * 3 + [["GPL"]] * 3 + [["MIT"], ["MIT", "proprietary"], []]


def test_pipeline_stages_keep_clean_documents(spark, docs, empty, tmp_path):
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.written(stage(spark, left, ""), "stage")
        assert left.columns == docs.columns
    assert {*range(12)} <= {r.doc_id for r in left.collect()}
    assert not {20, 21, 22, 23, 24} & {r.doc_id for r in left.collect()}
    empty.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_ids_are_told_apart_whatever_other_columns_there_are(spark):
    rows = [(1, "a", 5), (1, "b", 5), (1, "b", 6), (None, "c", 7), (2, "d", None)]
    found = corpus_pipeline.with_own_ids(spark.createDataFrame(rows, "doc_id long, text string, keeps_id long")).collect()
    assert sorted((r.text, r.keeps_id) for r in found if r.text != "d") == [("a", 5), ("b", 5), ("b", 6), ("c", 7)]
    assert len({r.doc_id for r in found}) == 4 and None not in {r.doc_id for r in found}
