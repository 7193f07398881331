"""Jobs over the whole table of documents, each against a plain Python version of its work."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from starforge.llm import bpe, importance, mixing, quality_rules, sharding, token_counts

WORDS = ["the", "river", "was", "quiet", "and", "Über", "garçon", "7", "x=1", "##", "|", "extraordinarily-long-winded", "漢字", "😀"]


def _text(draw):
    lines = [" ".join(draw.choices(WORDS[:draw.choice([5, 9, 14])], k=draw.choice([0, 3, 30]))) for _ in range(draw.randint(1, 8))]
    return "\n".join(lines + lines[:draw.choice([0, 0, 3])])


@pytest.fixture(scope="module")
def rows():
    """Made-up documents with nulls, empty texts, copies and one text far longer than the rest."""
    draw = random.Random(12)
    texts = [None, "", "\n", " ", "word", *(_text(draw) for _ in range(400)), "the quiet river\n" * 20_000]
    texts += texts[50:90] + [texts[60]] * 30
    return [(i, text, draw.choice(["en", "en", "de", None, "xx"]), draw.choice(["src0", "src0", "src1", "src7", "own", None]))
            for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    docs.write.parquet(str(path / "documents.parquet"))
    labels = [(i, int("#" not in (text or "#")), 0) for i, text, *_ in rows if i % 2]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_paragraph_tokens_equal_those_whose_first_character_lies_in_the_paragraph(spark, rows, folder):
    ranks = bpe.Codec(bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))).ranks
    library = tiktoken.Encoding("own", pat_str=token_counts.PATTERN, mergeable_ranks=ranks, special_tokens={})
    wanted = {}
    for doc, text, *_ in rows:
        if not text:
            continue
        line_of_byte = [n for n, line in enumerate(text.splitlines(keepends=True)) for _ in line.encode()]
        tokens, at = Counter(), 0
        for token in library.encode_ordinary(text):
            tokens[line_of_byte[at]] += 1
            at += len(library.decode_single_token_bytes(token))
        start = 0
        for n, line in enumerate(text.splitlines(keepends=True)):
            wanted[doc, n] = (start, start + len(line), tokens[n])
            start += len(line)
    found = token_counts.paragraph_tokens(spark, folder).collect()
    assert len(found) == len(wanted) and {(r.doc_id, r.section): (r.start, r.end, r.n_tokens) for r in found} == wanted


def _votes(text):
    """Votes on one text, with None where a rule abstains."""
    words = [w for w in regex.split(r"[\x20\x09-\x0D]+", text or "") if w]
    chars = "".join(words)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    counts = {"n_words": len(words), "word_chars": len(chars), "n_symbols": sum(chars.count(c) for c in "#*$%&|<>"),
              "n_signs": len(regex.findall(r"[^\p{L}\p{N}]", chars)), "n_repeat_words": repeated,
              "n_dup_lines": len(lines) - len(set(lines)), "n_new_lines": len(set(lines))}
    found = []
    for measure, good, bad in quality_rules.RULES.values():
        above, below = (eval(part, {}, counts) for part in measure.split(" / "))
        found.append(None if not below or good < above / below < bad else int(above / below <= good))
    return found, len(words) < 50 or 100 * repeated > 50 * len(words)


def test_verdicts_equal_those_of_expectation_maximisation_text_by_text(spark, rows, folder):
    votes, failed = zip(*(_votes(text) for _, text, *_ in rows))
    table = np.array([[-1 if v is None else v for v in vote] for vote in votes])
    good = (1 + 2 * (table == 1).sum(axis=1)) / (2 + 2 * (table >= 0).sum(axis=1))
    for _ in range(quality_rules.ROUNDS):
        odds = np.full(len(table), math.log((good.sum() + 1) / ((1 - good).sum() + 1)))
        for rule in table.T:
            for vote in (-1, 0, 1):
                said = rule == vote
                odds[said] += math.log((good[said].sum() + 1) / (good.sum() + 3) * ((1 - good).sum() + 3) / ((1 - good)[said].sum() + 1))
        good = 1 / (1 + np.exp(-odds))
    found = sorted(quality_rules.document_rules(spark, folder).collect(), key=lambda r: r.doc_id)
    assert [r.base_failed for r in found] == list(failed)
    assert [r.probability for r in found] == pytest.approx(good.tolist(), abs=1e-6)
    assert [r.kept for r in found] == [not f and p > 0.5 for f, p in zip(failed, good)]
    assert 0 < sum(r.kept for r in found) < sum(not f for f in failed)


def test_the_mixture_takes_prefixes_of_seeded_epochs_up_to_each_budget(spark, rows, folder):
    size = {doc: -(-len((text or "").encode()) // 4) for doc, text, *_ in rows}
    leaves = defaultdict(list)
    for doc, text, lang, source in rows:
        domain = "long_form" if len((text or "").encode()) >= mixing.LONG_FORM_BYTES else "short_form"
        leaves[domain, lang if lang in mixing.LANGUAGES else "other", source if source in mixing.SOURCES else "other"].append(doc)
    supply = {leaf: sum(size[d] for d in docs) for leaf, docs in leaves.items()}
    given = mixing.budgets(mixing.TREE, {leaf: 4 * n for leaf, n in supply.items()}, sum(supply.values()))
    orders = [dict(map(tuple, spark.range(len(rows)).select("id", F.xxhash64(F.lit(mixing.SEED), F.lit(epoch), "id")).collect()))
              for epoch in range(5)]
    wanted = Counter()
    for leaf, docs in leaves.items():
        left, epoch = given[leaf], 0
        while supply[leaf] and epoch < 4 and left >= supply[leaf]:
            left, epoch = left - supply[leaf], epoch + 1
            wanted.update((d, epoch) for d in docs)
        if not supply[leaf]:
            wanted.update((d, 1) for d in docs)
            continue
        for d in sorted(docs, key=lambda d: (orders[epoch][d] % 2**64)) if epoch < 4 else []:
            left -= size[d]
            if left < 0:
                break
            wanted[d, epoch + 1] += 1
    found = Counter((r.doc_id, r.epoch) for r in mixing.document_mixture(spark, folder).collect())
    assert found == wanted and max(epoch for _, epoch in found) > 1


def test_shards_of_the_table_are_balanced_by_bytes(spark, rows, folder):
    found = {r.doc_id: r for r in sharding.document_shards(spark, folder).collect()}
    assert {doc: (r["size"], r.text_crc32) for doc, r in found.items()} == {
        doc: (len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for doc, text, *_ in rows}
    assert {(r.law, r.grown_shard) for r in found.values()} == {("bytes", None)}
    slots, loads, groups, homes = defaultdict(list), Counter(), Counter(), defaultdict(set)
    for doc, text, *_ in rows:
        slots[found[doc].shard].append(found[doc].slot)
        loads[found[doc].shard] += found[doc]["size"]
        groups[text or ""] += found[doc]["size"]
        homes[text or ""].add(found[doc].shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(h) == 1 for h in homes.values())
    greedy = [0] * sharding.SHARDS  # each group, largest first, to the lightest shard
    for n in sorted(groups.values(), reverse=True):
        greedy[greedy.index(min(greedy))] += n
    rest = sorted(loads.values())[:-1]  # the longest text fills a shard of its own
    assert set(loads) == set(range(sharding.SHARDS)) and rest[-1] - rest[0] <= sorted(greedy)[-2] - min(greedy)


def test_importance_weights_and_sample_equal_those_counted_in_python(spark, rows, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    good = dict(map(tuple, importance.good_ids(labels).collect()))
    grams = {doc: np.bincount(importance.ngrams((text or "").encode()), minlength=importance.BUCKETS) for doc, text, *_ in rows}
    raw = sum(grams.values()) + importance.SMOOTHING
    target = sum(grams[doc] for doc, held_out in good.items() if not held_out) + importance.SMOOTHING
    model = np.log(target / target.sum()) - np.log(raw / raw.sum())
    weights = {doc: float(n @ model) for doc, n in grams.items()}
    found = {r.doc_id: r for r in importance.document_quality(spark, folder).collect()}
    assert {doc: r.log_weight for doc, r in found.items()} == pytest.approx(weights, rel=1e-9, abs=1e-6)

    held = sorted(found[doc].log_weight for doc, held_out in good.items() if held_out)
    least, median = (held[math.ceil(p * len(held)) - 1] for p in (importance.MISSED, 0.5))
    least -= (median - least) / (1 + importance.MISSED * len(held))
    k = sum(r.log_weight >= least for r in found.values())
    frame = spark.createDataFrame([(doc, r.log_weight) for doc, r in found.items()], "doc_id bigint, log_weight double")
    noisy = frame.select("doc_id", importance.with_noise().alias("key")).collect()
    drawn = {r.doc_id for r in sorted(noisy, key=lambda r: -r.key)[:k]}
    assert {doc for doc, r in found.items() if r.kept} == drawn
