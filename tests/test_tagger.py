"""The tagger against sentences tagged by hand, after learning from untagged ones."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starforge.operators import tagger
from starforge.plans import text

# Made up for the test: sentence patterns (D determiner, N noun, A adjective, V verb, R adverb, P preposition,
# M name) and words to fill them with.
PATTERNS = {
    "en": (["D A N V D N .", "D N V R .", "M V D N P D N .", "D N P D A N V .", "he V D A N .", "D N and D N V R .", "M V P M ."],
           {"D": "the a", "N": "dog house river teacher garden window letter story street child", "R": "slowly often quickly never",
            "A": "old small green quiet famous long", "V": "sees finds opened reads follows wrote crossed", "P": "in near with behind of",
            "M": "Anna London Peter Maria"}),
    "de": (["D A N V D N .", "D N V R .", "M V D N P D N .", "er V D A N .", "D N und D N V R .", "M V P M ."],
           {"D": "der die das ein", "N": "Hund Haus Fluss Lehrer Garten Fenster Brief Straße", "R": "oft nie heute langsam",
            "A": "alte kleine grüne ruhige lange", "V": "sieht findet öffnet liest folgt schrieb", "P": "in bei mit hinter von",
            "M": "Anna Berlin Peter Maria"}),
    "fr": (["D N A V D N .", "D N V R .", "M V D N P D N .", "il V D N A .", "D N et D N V R .", "M V P M ."],
           {"D": "le la un une", "N": "chien maison rivière jardin fenêtre lettre rue", "R": "souvent lentement toujours",
            "A": "rouge vert tranquille fameux noir", "V": "voit trouve ouvre lit suit regarde", "P": "dans avec sur de pour",
            "M": "Anna Paris Pierre Marie"}),
    "es": (["D N A V D N .", "D N V R .", "M V D N P D N .", "ella V D N A .", "D N y D N V R .", "M V P M ."],
           {"D": "el la un una", "N": "perro casa jardín ventana carta calle maestro", "R": "siempre lentamente nunca",
            "A": "rojo verde tranquilo famoso largo", "V": "ve encuentra abre lee sigue mira", "P": "en con sobre de para",
            "M": "Ana Madrid Pedro María"}),
}

TAGGED = {
    "en": ["The/DT quiet/JJ child/NN opened/VB a/DT window/NN near/IN the/DT river/NN ./.",
           "Peter/NNP follows/VB the/DT old/JJ road/NN to/IN London/NNP ./.",
           "She/PRP never/RB reads/VB the/DT long/JJ letter/NN and/CC the/DT story/NN ,/SYM 12/CD times/NN ./."],
    "de": ["Der/DT alte/JJ Lehrer/NN öffnet/VB das/DT Fenster/NN ./.", "Maria/NNP liest/VB heute/RB den/DT Brief/NN von/IN Peter/NNP ./.",
           "Er/PRP findet/VB eine/DT kleine/JJ Straße/NN in/IN Berlin/NNP ./."],
    "fr": ["Le/DT chien/NN noir/JJ regarde/VB la/DT maison/NN ./.", "Marie/NNP ouvre/VB toujours/RB la/DT fenêtre/NN ./.",
           "Il/PRP trouve/VB une/DT lettre/NN dans/IN le/DT jardin/NN de/IN Pierre/NNP ./."],
    "es": ["El/DT maestro/NN famoso/JJ abre/VB la/DT ventana/NN ./.", "Pedro/NNP lee/VB siempre/RB la/DT carta/NN ./.",
           "Ella/PRP mira/VB una/DT casa/NN en/IN Madrid/NNP ./."],
}


def _sentence(draw, lang):
    patterns, words = PATTERNS[lang]
    parts = [draw.choice(words[p].split()) if p in words else p for p in draw.choice(patterns).split()]
    return " ".join([parts[0][0].upper() + parts[0][1:], *parts[1:]])


@pytest.fixture(scope="module")
def learned(spark):
    draw = random.Random(1)
    rows = [(f"{lang}{i}", " ".join(_sentence(draw, lang) for _ in range(12)), lang) for lang in PATTERNS for i in range(60)]
    return tagger.fit_languages(spark.createDataFrame([*rows, ("x", None, "en"), ("y", "Hej med dig", "da")], "doc_id string, text string, lang string"))


@pytest.mark.parametrize("named", [True, False])
def test_sentences_tagged_by_hand(spark, learned, named):
    rows = [(f"{lang}{i}", " ".join(t.rsplit("/", 1)[0] for t in s.split()), lang if named else None) for lang, all_ in TAGGED.items() for i, s in enumerate(all_)]
    found = tagger.tag(spark.createDataFrame(rows, "doc_id string, text string, lang string"), learned)
    got = {(r.doc_id, r["index"]): f"{r.word}/{r.tag}" for r in found.collect()}
    for lang, sentences in TAGGED.items():
        want = {(f"{lang}{i}", n): t for i, s in enumerate(sentences) for n, t in enumerate(s.split())}
        wrong = {t: got.get(at) for at, t in want.items() if got.get(at) != t}
        assert len(wrong) <= 0.08 * len(want), wrong
    assert len(got) == sum(len(s.split()) for sentences in TAGGED.values() for s in sentences)


def test_learning_beats_the_start_that_all_languages_share(learned):
    start = {lang: tagger.fit(tagger.observations(tagger.pa.array([["."]]), lang), lang) for lang in TAGGED}
    right = {"start": 0, "learned": 0}
    for lang, sentences in TAGGED.items():
        for sentence in sentences:
            words, tags = zip(*(t.rsplit("/", 1) for t in sentence.split()))
            seen = tagger.observations(tagger.pa.array([list(words)]), lang)
            for name, models in (("start", start), ("learned", learned)):
                right[name] += sum(tagger.TAGS[t] == want for t, want in zip(tagger.decode(seen, models[lang]), tags))
    assert right["learned"] > right["start"]


def test_odd_texts_keep_all_their_tokens(spark, learned):
    texts = [None, "", " \n", "...", "word", "7", "Étude " * 3000, "no stop and no end", "漢字 😀 x"]
    docs = spark.createDataFrame([(i, t, "en", "own") for i, t in enumerate(texts)], "doc_id int, text string, lang string, tag string")
    found = tagger.tag(docs, learned)
    counts = dict(found.groupBy("doc_id").count().collect())
    assert counts == {3: 3, 4: 1, 5: 1, 6: 3000, 7: 5, 8: 3}
    assert found.where(~F.col("tag").isin(tagger.TAGS)).isEmpty() and tagger.tag(docs.limit(0), learned).isEmpty()


def test_proper_nouns_are_counted_from_tags(spark, learned):
    docs = spark.createDataFrame([(1, "He saw Anna in London . Then Anna left .", "en")], "doc_id int, text string, lang string")
    assert {r.word: r.n for r in text.proper_nouns(tagger.tag(docs, learned)).collect()} == {"Anna": 2, "London": 1}
