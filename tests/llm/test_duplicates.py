"""Near-duplicate texts and vectors against brute force over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from starforge.llm import cap_filters, simhash
from starforge.llm.components import connected_components


def _least_reachable(near, ids):
    label = np.array(ids, float)
    near = near | np.eye(len(ids), dtype=bool)
    while True:
        new = np.where(near, label[None, :], np.inf).min(axis=1)
        if (new == label).all():
            return label.astype(int).tolist()
        label = new


def test_components_of_a_chain_a_star_and_a_loop(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    edges = [*chain, (5, 99), (98, 5), (97, 5), (5, 96), (7, 7), (96, 5), (None, 5)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {**{i: 10 for i in range(10, 41)}, **{i: 5 for i in (5, 96, 97, 98, 99)}}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def _texts():
    draw = random.Random(1)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.choice([1, 2, 5, 300]))) for _ in range(60)]
    for text in texts[:25]:
        words = text.split()
        words[len(words) // 2] = "Changed"
        texts += [text, text.upper(), "\n".join(words)]
    return [*texts, None, "", " \t\n", "É \x85 é", "x " * 30_000]


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_those_of_all_pairs(spark):
    texts = _texts()
    rows = [(i * 3 + 1, t, "own") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    prints = np.array([_fingerprint(t) for t in texts], np.uint64)
    want = _least_reachable(np.bitwise_count(prints[:, None] ^ prints) <= 3, [r[0] for r in rows])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {r[0]: (f"{p:016x}", c) for r, p, c in zip(rows, prints.tolist(), want)}
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want)


@pytest.mark.parametrize("leaves", [2, 32])
def test_the_index_finds_all_links_and_opens_few_nodes(spark, monkeypatch, leaves):
    monkeypatch.setattr(simhash, "LEAVES", leaves)
    draw, opened = np.random.default_rng(7), {}
    for n in (500, 4000):  # fingerprints with one part in common, so all under one root; some of them linked
        prints = draw.integers(0, 1 << 48, n, dtype=np.int64)
        prints = np.unique(np.r_[prints, prints[:n // 10] ^ (1 << draw.integers(0, 48, n // 10)) ^ 1])
        table = spark.createDataFrame([(p,) for p in prints.tolist()], "print bigint")
        found = {r.node: r.component for r in connected_components(simhash.close_prints(table)).collect()}
        want = _least_reachable(np.bitwise_count(prints[:, None] ^ prints) <= 3, prints) if n < 1000 else None
        assert want is None or [found.get(p, p) for p in prints.tolist()] == want
        nodes = simhash.index_nodes(table, 3).where("root = 3")  # the part that all share
        opened[n] = simhash.open_pairs(nodes, 3).count()
        assert opened[n] <= nodes.count() * (nodes.count() + 1) / 2
    assert leaves == 32 or opened[4000] < 0.5 * 64 * opened[500]


def test_simhash_of_repeated_rows_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(2, "a b c d"), (2, "a b c d"), (None, "a b c d"), (None, "other words here now")],
                                 "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(docs).collect()) == [(0, 0), (0, 2), (2, 2), (2, 2)]
    assert sorted(r.doc_id or 0 for r in simhash.one_of_each_group(docs).collect()) == [0, 2]
    twice = spark.createDataFrame([(3, "one text of its own"), (3, "and quite another one here")], docs.schema)
    assert simhash.one_of_each_group(twice).count() == 2
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [16, cap_filters.BLOCK])  # filters of several blocks and of one
def test_linked_vectors_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(cap_filters, "BLOCK", block)
    draw = np.random.default_rng(2)
    base = draw.standard_normal((150, 24))
    near = np.repeat(base[:12], 20, axis=0) + 0.12 * draw.standard_normal((240, 24))
    vectors = [*np.concatenate([base, near, base[:5], base[:3] * 7]).astype(np.float32).tolist()]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24, [], [1.0, 2.0]]
    rows = [(i + 1, v, 0) for i, v in enumerate([*vectors, *odd])]
    unit = np.array(vectors, np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    parts = _least_reachable(linked, range(1, len(vectors) + 1))
    want = {i + 1: (int(linked[i].sum()), parts[i], parts[i] == i + 1) for i in range(len(vectors))}
    want |= {i: (0, i, True) for i in range(len(vectors) + 1, len(rows) + 1)}
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    found = cap_filters.near_duplicate_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == want
    assert cap_filters.near_duplicate_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("strong", [slice(0, 32), slice(20, 30), slice(0, 64)])  # dimensions that hold nearly all of a vector
def test_links_are_found_however_vectors_spread_over_their_dimensions(spark, strong):
    draw = np.random.default_rng(3)
    scale = np.full(64, 0.02)
    scale[strong] = 1
    one, other = draw.standard_normal((2, 1500, 64)) * scale
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other *= 0.328 / 0.9447 / np.linalg.norm(other, axis=1, keepdims=True)  # just above a cosine of 0.94
    vectors = np.concatenate([one, one + other])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.94
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<double>")
    found = {r.vec_id: r.n_links for r in cap_filters.near_duplicate_vectors(table, 0.94).collect()}
    assert sum(found.values()) >= 0.99 * (near.sum() - len(near)) and all(n < near[i].sum() for i, n in found.items())
