"""Licences, quality rules, quality and language models on small made-up texts."""

from __future__ import annotations

import random
import re
import textwrap
from collections import Counter

from starforge.llm import importance, language_id, licenses, quality_rules

DRAW = random.Random(3)
SYLLABLES = {"en": ["the", "ing", "and", "sh", "wh"], "de": ["sch", "ung", "keit", "ü", "der"], "fr": ["eau", "que", "é", "les", "oi"]}


def _prose(lang, words):
    return " ".join("".join(DRAW.choices(SYLLABLES[lang], k=2)) for _ in range(words)) + "."


def test_licence_notices_are_found_and_their_likes_are_not(spark):
    texts = ["Some prose.\nReleased under the MIT License.\nMore.", "Licensed under CC BY-NC 3.0.", licenses.OTHERS[0],
             "This work is licensed under the GNU General Public License, version 2.", None, "", "license", "Notes\n" * 3000,
             "Licensed under the Apache License, Version 2.0."]
    rows = [(i, t, "own") for i, t in enumerate([*texts, texts[1]])]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id int, text string, family string"))
    named = sorted((r.doc_id, r.paragraph, r.family) for r in found.collect() if r.family != licenses.UNKNOWN)
    assert named == [(0, 1, "MIT"), (1, 0, "CC-BY-NC"), (3, 0, "GPL"), (8, 0, "Apache"), (9, 0, "CC-BY-NC")]
    assert all(r.similarity < licenses.MIN_SIMILARITY for r in found.collect() if r.family == licenses.UNKNOWN)


def test_short_notices_and_paragraphs_wrapped_at_any_width(spark):
    warranty = licenses.PARAGRAPHS["Apache"][1]
    texts = {"License: MIT": "MIT", "This project is MIT licensed": "MIT", "Licensed under GPLv3": "GPL", "ISC License": None,
             "Distributed under the Boost Software License, Version 1.0.": "Boost", "made available under the Eclipse Public License": None,
             "Licensed under the Quiet Harbour License": None, textwrap.fill(warranty, 30): "Apache", textwrap.fill(warranty, 15): "Apache"}
    docs = spark.createDataFrame(list(enumerate([*texts, *(_prose("en", 60) for _ in range(40))])), "doc_id int, text string")
    found = {(r.doc_id, r.family) for r in licenses.scan(docs).collect() if r.family != licenses.UNKNOWN}
    wanted = {(i, family) for i, family in enumerate(texts.values()) if family}
    assert wanted <= found and not {i for i, _ in found} & {6, *range(9, 49)}


MIT_TEXT = """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
BSD_TEXT = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
#
# 1. Redistributions of source code must retain the above copyright notice, this
#    list of conditions and the following disclaimer."""


def test_wrapped_licence_texts_are_found_once_for_each_sentence(spark):
    texts = [MIT_TEXT, BSD_TEXT, BSD_TEXT + "\nReleased under the MIT License.\n" + MIT_TEXT]
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    named = sorted((r.doc_id, r.paragraph, r.family) for r in found if r.family != licenses.UNKNOWN)
    assert named == [(0, 2, "MIT"), (0, 9, "MIT"), (1, 0, "BSD"), (1, 3, "BSD"),
                     (2, 0, "BSD"), (2, 3, "BSD"), (2, 5, "MIT"), (2, 8, "MIT"), (2, 15, "MIT")]
    assert len({(r.doc_id, r.paragraph) for r in found}) == len(found)


def _measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_text_measures_equal_those_counted_in_python(spark):
    texts = [None, "", " \n\t", "a", "a b", "a b c a b c", "x x x x", "l one\nl one\n\n \nl one", "é# ü\x0b|漢😀 <b>", "a b\r\na b\r\n" * 400]
    texts += [" ".join(DRAW.choices("abc", k=60)) + "\n" for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = quality_rules.measures(docs).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r.doc_id: tuple(r[n] for n in names) for r in found} == {i: _measures(t) for i, t in enumerate(texts)}


def test_rules_keep_prose_and_drop_junk(spark):
    rows = [(i, _prose("en", 200)) for i in range(80)] + [(100 + i, _prose("en", 200).replace(" ", "%% ")) for i in range(15)]
    rows += [(200, "short"), (201, "again and again " * 60), (202, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.judge(docs).collect()}
    assert found == {i: (i >= 200, i < 100) for i, _ in rows}
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_language_of_held_out_texts(spark):
    rows = [(i, _prose(lang, 40), lang, 1) for i, lang in enumerate(["en", "de", "fr"] * 40)]
    odd = [(900, None, "en", 1), (901, "", "de", 1), (902, "12 34 !", None, 1), (None, _prose("de", 50), None, 1)]
    docs = spark.createDataFrame([*rows, *odd], "doc_id int, text string, lang string, score int")
    model = language_id.fit(docs.where(~language_id.held_out()))
    assert model[0] == ["de", "en", "fr"]
    found = {r.doc_id: r for r in language_id.predict(docs, model).collect()}
    assert all(found[i].lang_pred == lang and 0.5 < found[i].score <= 1 for i, _, lang, _ in rows)
    assert [found[i].lang_pred for i in (900, 901, 902, None)] == ["und", "und", "und", "de"]
    kept = language_id.in_known_language(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows) + 1
    assert language_id.in_known_language(docs.limit(0)).count() == 0


def test_the_language_stage_drops_gibberish_and_languages_that_no_document_names(spark):
    rows = [(i, _prose(lang, 40), lang) for i, lang in enumerate(["en", "de"] * 60)]
    odd = ["これは日本語の文章です。" * 9, "".join(DRAW.choices("bcdfgjkmpqrvxz0123456789", k=400)), "Это русский текст о погоде. " * 5]
    docs = spark.createDataFrame([*rows, *((500 + i, t, None) for i, t in enumerate(odd)), (600, _prose("en", 30), None)],
                                 "doc_id int, text string, lang string")
    assert {r.doc_id for r in language_id.in_known_language(docs).collect()} == {*range(120), 600}


def test_long_texts_are_counted_by_slices(monkeypatch):
    text = _prose("fr", 400)
    whole = language_id.ngram_counts_of(text)
    monkeypatch.setattr(language_id, "SLICE", 100)
    assert (language_id.ngram_counts_of(text) == whole).all() and whole.sum() == 3 * (len(text) + 2) - 3


def test_importance_keeps_what_resembles_good_documents(spark):
    good = [(i, _prose("en", 150), True) for i in range(120)]
    junk = [(500 + i, _prose("en", 150).replace(" ", "### "), False) for i in range(30)]
    docs = spark.createDataFrame([*good, *junk, (900, None, None), (None, _prose("en", 150), None)], "doc_id int, text string, kept boolean")
    labels = spark.createDataFrame([(i, 1) for i in range(60)] + [(500, 0), (None, 1)], "doc_id int, quality int")
    kept = importance.resembling_good(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert not ids & set(range(500, 530)) and len(ids & set(range(120))) >= 114
    assert importance.judged(docs, labels.limit(0)).where("kept").count() == docs.count()
    assert importance.resembling_good(docs.limit(0), labels).count() == 0


def test_kth_largest_of_many_values(spark):
    values = spark.range(250_000).selectExpr("double(id % 100000) AS v")
    ordered = sorted((i % 100_000 for i in range(250_000)), reverse=True)
    for k in (1, 1234, 125_000, 250_000):
        assert importance.kth_largest(values, "v", k) == ordered[k - 1]


def test_the_language_stage_drops_texts_that_contradict_their_language_and_mixtures(spark):
    rows = [(i, _prose(lang, 60), lang) for i, lang in enumerate(["en", "de"] * 100)]
    # made up for the test: German text named English, one document that is half numbers, and such a one that names its language
    numbers = " ".join(str(DRAW.randrange(10 ** 6)) for _ in range(60))
    odd = [(500, _prose("de", 60), "en"), (501, _prose("en", 30) + numbers, None), (502, numbers + _prose("en", 20), "en")]
    docs = spark.createDataFrame([*rows, *odd, (600, _prose("de", 60), None)], "doc_id int, text string, lang string")
    kept = {r.doc_id for r in language_id.in_known_language(docs).collect()}
    assert not kept & {500, 501, 502} and kept >= {*range(200), 600}
