"""Packing against the tokenizer and the least number of sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starforge.llm import packing

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def _one_by_one(lengths, capacity):
    """Sequences that best-fit opens when it places one piece after the other, longest first."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        gap = min((g for g in gaps if g >= length), default=None)
        if gap is None:
            gap = capacity
        else:
            gaps.remove(gap)
        gaps.append(gap - length)
    return len(gaps)


@pytest.mark.parametrize("lengths", [[], [64], [22] * 100, [1] * 1000, [40, 24, 30, 34, 64, 1], None])
def test_runs_are_placed_like_single_pieces(lengths):
    draw = random.Random(2)
    lengths = [draw.randint(1, 64) for _ in range(2000)] if lengths is None else lengths
    counts = {n: lengths.count(n) for n in set(lengths)}
    firsts, sequences, offsets = packing.best_fit(counts, 64)
    held = defaultdict(list)
    for place, length in enumerate(sorted(lengths, reverse=True)):
        run = np.searchsorted(firsts, place, "right") - 1
        held[int(sequences[run] + place - firsts[run])].append((int(offsets[run]), length))
    for parts in held.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    assert len(held) <= _one_by_one(lengths, 64)


def test_packed_pieces_hold_the_tokens_of_every_document(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choices(["river", "Häuser", "naïve", "12", "x\n"], k=draw.choice([1, 5, 60, 700, 3000]))) for _ in range(120)]
    texts += [None, "", texts[0], "a" * 5000, "<|endoftext|>", " ".join(["the"] * 1023), " ".join(["the"] * 1024)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id int, text string, length string")
    found = packing.pack(packing.pieces(docs, os.path.join(FOLDER, packing.VOCABULARY))).collect()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        parts[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(parts) == set(range(len(texts)))
    for doc, rows in parts.items():
        ids = np.array([*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 2], "<u4")
        rows.sort(key=lambda r: r.piece)
        assert [r.piece for r in rows] == list(range(len(rows))) and [r.length for r in rows[1:]] == [1024] * (len(rows) - 1)
        assert [r.start for r in rows] == [0, *np.cumsum([r.length for r in rows]).tolist()[:-1]] and sum(r.length for r in rows) == len(ids)
        assert [r.ids_crc32 for r in rows] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in rows]
    for held in sequences.values():
        assert sum(n for _, n in held) <= 1024 and all(a + n == b for (a, n), (b, _) in zip(sorted(held), sorted(held)[1:]))
    assert len(sequences) <= 1 + _one_by_one([r.length for r in found], 1024)


def test_packing_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert packing.pack(packing.pieces(docs, os.path.join(FOLDER, packing.VOCABULARY))).count() == 0
