"""Byte-level BPE against the tiktoken library, and token counts of sections."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from starforge.llm import bpe, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
PATH = os.path.join(FOLDER, bpe.VOCABULARY)


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(bpe.read_vocabulary(PATH))


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("own", pat_str=token_counts.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


def _texts(n):
    draw = random.Random(4)
    parts = ["'", "'s", "'re", "'LL", "s", "t", "r", "e", " ", "  ", "\n", "\t", "\xa0", "1", "½", "é", "ß", "#!", "漢", "😀", "́", "word"]
    return ["".join(draw.choices(parts, k=draw.choice([0, 1, 3, 9, 40, 600]))) for _ in range(n)]


def test_ids_equal_those_of_the_library_and_decode_to_the_text(codec, library):
    texts = [*_texts(3000), "a" * 5000, "ab" * 4000, " " * 3000, "don't 'sing 'tis x'll"]
    ids, ends = codec.encode(texts)
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == [library.encode_ordinary(t) for t in texts]
    raw, ends = codec.decode(ids, np.r_[0, ends])
    assert [raw[a:b].decode() for a, b in zip(ends, ends[1:])] == texts


def test_encoding_and_decoding_a_table_keeps_its_rows(spark, library):
    rows = [(1, "Hé there's 2", 5), (1, "Hé there's 2", 5), (None, None, None), (3, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, token_ids int")
    coded = bpe.decode(bpe.encode(docs, PATH, offsets="at"), PATH)
    assert coded.columns == ["doc_id", "text", "token_ids", "at", "decoded"]
    for r in coded.collect():
        text = (r.text or "").encode()
        assert r.token_ids == library.encode_ordinary(text.decode()) and bytes(r.decoded) == text
        assert [library.decode_bytes([i]) for i in r.token_ids] == [text[a:b] for a, b in zip(r["at"], [*r["at"][1:], len(text)])]
    assert bpe.encode_documents(docs.limit(0), FOLDER).count() == 0


def test_tokens_across_a_border_follow_the_rule():
    sections = np.array([0, 4, 5]), np.array([4, 5, 9])
    tokens = np.array([0, 3, 6]), np.array([3, 6, 9])  # the second spans characters 3, 4 and 5
    assert token_counts.attribute(tokens, sections, "first").tolist() == [2, 0, 1]
    assert token_counts.attribute(tokens, sections, "last").tolist() == [1, 0, 2]
    assert token_counts.attribute(tokens, sections, "most").tolist() == [2, 0, 1]


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_section_counts_add_up_to_the_tokens_of_the_whole(spark, rule):
    vocabulary = os.path.join(FOLDER, token_counts.VOCABULARY)
    encoding, _ = token_counts._encoding(bpe.read_vocabulary(vocabulary))
    texts = [None, "", "\n", "one", "é\n\n\n  漢字 two\nthree\n", *_texts(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    counts: dict[int, int] = {}
    for r in token_counts.section_tokens(docs, vocabulary, rule).collect():
        assert texts[r.doc_id][r.start:r.end].find("\n") in (-1, r.end - r.start - 1)
        counts[r.doc_id] = counts.get(r.doc_id, 0) + r.n_tokens
    assert counts == {i: len(encoding.encode_ordinary(t)) for i, t in enumerate(texts) if t}
