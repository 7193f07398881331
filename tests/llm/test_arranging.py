"""Mixtures, shards and the pipeline on small made-up documents."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starforge.llm import mixing, sharding
from starforge.llm.mixing import OTHER, Node


def test_shortages_go_to_siblings_before_others():
    tree = Node(1, {"a": Node(1, {"x": Node(1), "y": Node(1)}), "b": Node(1, {"x": Node(1), "y": Node(1)})})
    plenty = {("a", "x"): 5, ("a", "y"): 1000, ("b", "x"): 1000, ("b", "y"): 1000}
    assert mixing.budgets(tree, plenty, 100) == {("a", "x"): 5, ("a", "y"): 45, ("b", "x"): 25, ("b", "y"): 25}
    scarce = plenty | {("a", "y"): 15}
    assert mixing.budgets(tree, scarce, 100) == {("a", "x"): 5, ("a", "y"): 15, ("b", "x"): 40, ("b", "y"): 40}
    assert sum(mixing.budgets(tree, {("a", "x"): 3}, 100).values()) == 3


def test_a_mixture_meets_its_weights_and_repeats_scarce_sources(spark):
    tree = Node(1, {"big": Node(1), "small": Node(1), OTHER: Node(0)})
    rows = [(i, "w" * 40, "big" if i % 10 else "small", "own") for i in range(4000)]
    docs = spark.createDataFrame([*rows, (-1, None, "small", "own"), (None, "w" * 40, None, "own")],
                                 "doc_id int, text string, source string, epoch string")
    mixed = mixing.mix(docs, tree, [F.col("source")], share=0.4, epochs=3).cache()
    assert mixed.columns == docs.columns
    taken = {r.source: r["n"] for r in mixed.where("text IS NOT NULL").groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert abs(taken["big"] - 800) <= 1 and abs(taken["small"] - 800) <= 1 and set(taken) == {"big", "small"}
    epochs = [r["count"] for r in mixed.where("source = 'small' AND doc_id >= 0").groupBy("epoch").count().orderBy("epoch").collect()]
    assert epochs == [400, 400]
    assert mixing.mix(docs.limit(0), tree, [F.col("source")]).count() == 0


def test_the_mixing_stage_repeats_scarce_sources_and_keeps_every_document(spark):
    # src0 has more tokens than all others together; src1 is too scarce for its weight even when taken four times
    counts = {"src0": 2000, "src1": 20, **{f"src{i}": 90 for i in range(2, 20)}, "unnamed": 90}
    sources = [name for name, n in counts.items() for _ in range(n)]
    docs = spark.createDataFrame([*((i, "w" * 400, "en", s) for i, s in enumerate(sources)), (-1, None, None, None)],
                                 "doc_id int, text string, lang string, source string")
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    times = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert set(times) == {-1, *range(len(sources))} and max(times.values()) <= 4
    taken = {r.source: r["count"] for r in mixed.where("source IS NOT NULL").groupBy("source").count().collect()}
    assert taken == {name: n if name == "src0" else 4 * n for name, n in counts.items()}
    assert corpus_pipeline.mix(spark, docs.limit(0), "").isEmpty()


def test_a_whole_mixture_meets_the_weights_of_the_tree():
    tree = Node(1, {"a": Node(3, {"x": Node(1), "y": Node(1)}), "b": Node(1, {"x": Node(1), "y": Node(1)})})
    supply = {("a", "x"): 300, ("a", "y"): 100, ("b", "x"): 90, ("b", "y"): 20}
    total = mixing.whole_total(tree, supply, 4)
    given = mixing.budgets(tree, {path: 4 * n for path, n in supply.items()}, total)
    assert total == pytest.approx(800) and given == pytest.approx({("a", "x"): 300, ("a", "y"): 300, ("b", "x"): 120, ("b", "y"): 80})
    assert mixing.whole_total(tree, {path: 50 * n for path, n in {("a", "x"): 3, ("a", "y"): 3, ("b", "x"): 1, ("b", "y"): 1}.items()}, 4) == pytest.approx(400)


@pytest.mark.parametrize("sizes", [[], [5], [9, 8, 7, 6, 5, 4], [1000, *range(1, 200)]])
def test_differencing_balances_shards(sizes):
    loads = [0] * 4
    for size, shard in zip(sizes, sharding.difference(sizes, 4)):
        loads[shard] += size
    rest = sum(sizes) - max(sizes, default=0)
    bound = max(max(sizes, default=0), rest / 3 if max(sizes, default=0) > sum(sizes) / 4 else sum(sizes) / 4)
    assert max(loads) <= bound * 1.15 + 1


def test_shards_keep_equal_texts_together_and_number_rows_without_gaps(spark):
    draw = random.Random(6)
    texts = ["copy" * 30] * 300 + ["t" * draw.randint(1, 400) + str(i) for i in range(1500)] + [None, "", "é"]
    docs = spark.createDataFrame([(i if i % 50 else None, t) for i, t in enumerate(texts)], "doc_id int, text string")
    rows = sharding.shard(docs, shards=6, packets=300).collect()
    assert sorted(r.size for r in rows) == sorted(len((t or "").encode()) + 1 for t in texts)
    loads, slots, places = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        loads[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        places[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(p) == 1 for p in places.values())
    assert len(loads) == 6 and max(loads.values()) - min(loads.values()) <= 0.01 * sum(loads.values())
    assert sharding.shard(docs.limit(0)).count() == 0


def test_the_pipeline_drops_junk_and_copies_and_returns_tokens(spark, tmp_path):
    draw = random.Random(8)
    prose = [" ".join(draw.choices(["the", "house", "was", "near", "a", "quiet", "river", "and", "trees", "grew", "there"], k=120)) for _ in range(150)]
    rows = [(i, t, "en", f"src{i % 20}", len(t)) for i, t in enumerate(prose)]
    rows += [(300 + i, t, "en", "src1", len(t)) for i, t in enumerate(prose[:20])]
    rows += [(400 + i, t.replace(" ", "$$$ "), "en", "src2", len(t)) for i, t in enumerate(prose[:20])]
    rows += [(500, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, 0) for i in range(100)] + [(400 + i, 0, 0) for i in range(10)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(r.doc_id < 150 and bytes(r.decoded).decode() == prose[r.doc_id] for r in out)
    assert len({r.doc_id for r in out}) >= 120
