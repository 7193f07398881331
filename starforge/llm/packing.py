"""Packing documents into sequences of a fixed number of tokens by bulk best-fit."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.bpe import read_vocabulary
from starforge.llm.common import read, stored, text_batches
from starforge.llm.token_counts import VOCABULARY, _encoding
from starforge.operators.ids import dense_ids

CAPACITY = 1024
END = 2  # the token behind every document


def pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """``doc_id``, ``piece`` from 0, ``start`` (tokens before it), ``length`` and ``ids_crc32`` of each document's pieces.

    A document is its whole text's token ids and ``end``; a null text is empty.  Only one longer than
    ``capacity`` is cut: into pieces of that length, but for a first one that takes what is over.
    """
    sent = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def cut(batches):
        encoder = _encoding(sent.value)[0]
        for batch in text_batches(batches):
            rows, found = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array([*encoder.encode_ordinary(text or ""), end], "<u4")
                ends = np.arange((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, (a, b) in enumerate(zip([0, *ends.tolist()], ends.tolist())):
                    rows.append(i)
                    found.append((piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            if rows:
                columns = np.array(found, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows)), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where ``counts`` pieces of each length go: columns of first place, first sequence and offset.

    Pieces are placed from the longest to the shortest, each length in one round, and a piece's place is its
    rank in that order.  Pieces of one length are alike, and so are sequences with equal gaps, so a round moves
    runs of them: the pieces that rank first take a run of the smallest gaps that hold them, the next the
    following gaps, and the rest open new sequences.  The gaps that this leaves are there for the next
    match.  So the work depends on ``capacity`` and not on the number of pieces.
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by length: runs of (first sequence, how many)
    plan, place, opened = [], 0, 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            gap = next((g for g in range(length, capacity + 1) if gaps[g]), None)
            if gap is None:
                gap, new = capacity, -(-left // (capacity // length))
                gaps[gap].append((opened, new))
                opened += new
            first, there = gaps[gap].pop()
            taken = min(there, left)
            if there > taken:
                gaps[gap].append((first + taken, there - taken))
            gaps[gap - length].append((first, taken))
            plan.append((place, first, capacity - gap))
            place += taken
            left -= taken
    return np.array(plan, np.int64).reshape(-1, 3).T


def pack(parts: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``parts`` with the ``sequence_id`` that each goes to and its ``offset`` there.

    Every ``length`` lies between 1 and ``capacity``.  Pieces are sorted by length over all tasks and numbered;
    only the count of each length reaches the driver, and what comes back is a list of runs.
    """
    columns = [c for c in parts.columns if c not in ("sequence_id", "offset")]
    counts = dict(parts.groupBy("length").count().collect())
    firsts, sequences, offsets = best_fit(counts, capacity)
    ranked = dense_ids(parts.select(columns), [F.col("length").desc()], "__place", start=0, first=False)

    def placed(batches):
        for batch in batches:
            place = batch.column("__place").to_numpy()
            run = np.searchsorted(firsts, place, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequences[run] + place - firsts[run]), pa.array(offsets[run])],
                names=[*columns, "sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema.fields[:-1])
    return ranked.mapInArrow(placed, f"{kinds}, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequence and offset of every piece of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(stored(pieces(read(spark, data_dir, "documents"), vocabulary), "packing-pieces"))
