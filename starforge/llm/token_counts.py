"""Token counts of the sections of documents that are encoded whole."""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from starforge.llm.bpe import read_vocabulary
from starforge.llm.common import read, text_batches

VOCABULARY = "byte_bpe_50k.tiktoken"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RULES = ("first", "last", "most")


@functools.lru_cache(2)
def _encoding(vocabulary: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding and the bytes of each of its tokens."""
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, vocabulary.splitlines())}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(t) for t in ranks]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def token_spans(text: str, vocabulary: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First character of each token, and the one behind its last.

    A token that holds only part of a character's bytes spans that character.
    """
    encoding, lengths = _encoding(vocabulary)
    ends = np.cumsum(lengths[encoding.encode_ordinary(text)])
    starts = np.r_[0, ends[:-1]] if len(ends) else ends
    raw = text.encode()
    if len(raw) > len(text):
        char = np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80) - 1
        return char[starts], char[ends - 1] + 1
    return starts, ends


def paragraphs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Character spans of a text's lines, each with its line break.  An empty text has none."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    ends = np.unique(np.r_[np.flatnonzero(points == 10) + 1, len(points)])
    ends = ends[ends > 0]
    return np.r_[0, ends[:-1]][:len(ends)], ends


def attribute(tokens: tuple[np.ndarray, np.ndarray], sections: tuple[np.ndarray, np.ndarray], rule: str = "first") -> np.ndarray:
    """Number of tokens of each section; sections are sorted and adjoin each other.

    A token that crosses a border belongs to the section of its ``first`` character, of its ``last``, or to
    the one that holds ``most`` of its characters, the earliest of equals.  So counts add up to the tokens
    of the whole.
    """
    starts, ends = tokens
    low = np.searchsorted(sections[1], starts, "right")
    high = np.searchsorted(sections[1], ends - 1, "right")
    owner = {"first": low, "last": high, "most": low.copy()}[rule]
    if rule == "most":
        for i in np.flatnonzero(low != high):
            parts = range(low[i], high[i] + 1)
            owner[i] = max(parts, key=lambda k: min(ends[i], sections[1][k]) - max(starts[i], sections[0][k]))
    return np.bincount(owner, minlength=len(sections[0]))


def section_tokens(docs: DataFrame, vocabulary: str, rule: str = "first", spans=paragraphs) -> DataFrame:
    """``doc_id``, ``section`` from 0, its characters ``start`` to ``end`` (exclusive) and its ``n_tokens``.

    Each whole ``text`` is encoded once, so counts are those of the tokens a model sees, not of sections
    encoded alone.  ``spans`` finds the sections of a text.  Null and empty texts have no sections.
    ``vocabulary`` is the path of a rank file, which the driver reads and sends to the executors.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    sent = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def counted(batches):
        for batch in text_batches(batches):
            rows, found = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                if text:
                    sections = spans(text)
                    counts = attribute(token_spans(text, sent.value), sections, rule)
                    rows.append(np.full(len(counts), i))
                    found.append(np.stack([np.arange(len(counts)), *sections, counts]))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(np.concatenate(rows))), *map(pa.array, np.concatenate(found, axis=1))],
                    names=["doc_id", "section", "start", "end", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        counted, f"doc_id {kind}, section bigint, start bigint, end bigint, n_tokens bigint")


def paragraph_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every paragraph of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return section_tokens(read(spark, data_dir, "documents"), vocabulary)
