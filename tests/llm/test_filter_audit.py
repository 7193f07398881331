"""The audit of filters against applying them document by document in every order."""

from __future__ import annotations

import itertools
import random
import re
from collections import defaultdict

import pytest

from starforge.llm import filter_audit


def _failures(docs):
    """The filters that each document fails, as a set of letters."""
    first = {}
    for doc, text, _ in sorted(docs, key=lambda d: d[0]):
        first.setdefault(text or "", doc)
    for doc, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield {letter for letter, failed in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None, "E": doc > first[text]}.items() if failed}


def _audit(docs, labels):
    parts = defaultdict(list)
    for doc, failed in zip(docs, _failures(docs)):
        parts[doc[2] or ""].append((failed, labels.get(doc[0], (0, 0))))
    for part, rows in parts.items():
        removed_by, steps = defaultdict(int), []
        for order in map("".join, itertools.permutations("ABCDE")):
            kept = rows
            for step, letter in enumerate(order, 1):
                gone = [r for r in kept if letter in r[0]]
                kept = [r for r in kept if letter not in r[0]]
                removed_by[letter] += len(gone)
                steps.append((part, order, step, len(kept), len(gone), sum(letter in r[0] for r in rows) - len(gone),
                              sum(r[0] == {letter} for r in rows), sum(r[1][0] == 1 for r in gone), sum(r[1][1] == 1 for r in gone)))
        yield from ((*s, removed_by[s[1][s[2] - 1]]) for s in steps)


def test_audit_equals_filtering_in_every_order(spark):
    draw = random.Random(5)
    docs = []
    for i in range(400):
        words = [draw.choice("abcXYZ") + str(draw.randint(0, draw.choice([20, 5000]))) for _ in range(draw.choice([3, 99, 100, 150]))]
        docs.append((i, draw.choice([" ", "\n", " # "]).join(words), draw.choice(["en", "de", "", None])))
    docs += [(500 + i, docs[i % 3][1], draw.choice(["en", None])) for i in range(60)] + [(-3, docs[0][1], "fr"), (600, None, "fr"), (601, "", "en")]
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, 600, 2)}
    table = spark.createDataFrame([(*d, "own") for d in docs], "doc_id bigint, text string, lang string, mask string")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id bigint, quality int, toxic int")
    found = filter_audit.interactions(filter_audit.failure_cells(table, marks), "ABCDE").collect()
    assert sorted(map(tuple, found)) == sorted(_audit(docs, labels))
    assert filter_audit.interactions(filter_audit.failure_cells(table.limit(0), marks), "ABCDE").isEmpty()


@pytest.mark.parametrize("ids", [(None, None, 4), (4, 4, 9)])
def test_one_of_equal_texts_is_no_copy(spark, ids):
    table = spark.createDataFrame([(i, "same", "en") for i in ids], "doc_id bigint, text string, lang string")
    marks = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    cells = filter_audit.failure_cells(table, marks).collect()
    assert {r["mask"]: r.n for r in cells if r.n} == {1: 1, 17: 2}
