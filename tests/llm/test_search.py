"""Ranked search against scores computed for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from starforge.llm import ranked_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _best(docs, items, k):
    """Every item's best documents by scoring all of them."""
    held = {i: Counter(_terms(t)) for i, t in docs if _terms(t)}
    n, length = len(held), sum(sum(c.values()) for c in held.values())
    holders = Counter(t for c in held.values() for t in c)
    found = {}
    for item, text in items:
        scores = []
        for doc, count in held.items():
            m = 50 + 50 * sum(count.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10 ** 9 * count[t] // (1000 * count[t] + 20 * m))
                        for t in set(_terms(text)) & set(count))
            if score:
                scores.append((-score, doc))
        found |= {(item, rank): (doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize(("block", "items_at_once"), [(ranked_search.POSTINGS, ranked_search.ITEMS_AT_ONCE), (500, 4)])
def test_search_equals_scores_of_all_documents(spark, monkeypatch, block, items_at_once):
    monkeypatch.setattr(ranked_search, "POSTINGS", block)
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", items_at_once)
    draw = random.Random(4)
    words = ["The", *(f"w{int(draw.paretovariate(0.4)) % 400}" for _ in range(2000)), "Straße", "naïve", "漢字"]
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([1, 5, 40, 300])))) for i in range(700)]
    docs += [(1000 + i, docs[7][1]) for i in range(80)]  # more equal scores than places
    docs += [(2000, None), (2001, ""), (2002, "-- !"), (2003, "w1-w2,W3" * 3000)]
    items = [(i, " ".join(draw.choices(words, k=12)) + "?") for i in range(10)] + [(50, docs[7][1]), (51, None), (52, "unheardof")]
    table = spark.createDataFrame([(*d, "own") for d in docs], "doc_id bigint, text string, score string")
    queries = spark.createDataFrame([*items, items[0]], "item_id int, text string")
    found = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in ranked_search.search(table, queries, 20).collect()}
    assert found == _best(docs, items, 20)


def test_search_of_nothing_and_of_documents_without_id(spark):
    docs = spark.createDataFrame([(None, "one two"), (5, "one two"), (6, "three")], "doc_id bigint, text string")
    queries = spark.createDataFrame([("a", "two")], "item_id string, text string")
    assert [r.doc_id for r in ranked_search.search(docs, queries).orderBy("rank").collect()] == [5, None]
    assert ranked_search.search(docs.limit(0), queries).isEmpty()
    assert ranked_search.search(docs, queries.limit(0)).isEmpty()


def test_reading_stops_before_the_end_of_lists_once_scores_are_final():
    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, key):
            if isinstance(key, slice):
                Counted.read = max(Counted.read, key.stop)
            return np.asarray(self).__getitem__(key)

    docs, impacts = np.arange(100_000), np.arange(100_000, 0, -1)
    found, scores = ranked_search.resolve([(docs, impacts.view(Counted))], 100_000, 10, 1)
    assert found.tolist() == list(range(10)) and scores.tolist() == impacts[:10].tolist() and Counted.read < 200
