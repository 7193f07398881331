"""Ranked lexical search by sequential reads of impact-sorted postings, with bounds on every document's score."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.common import read, stored, text_batches

BEST = 50
ITEMS_AT_ONCE = 1000  # queries answered by one pass over the documents
POSTINGS = 1 << 20  # postings that are sorted and searched at once
FIRST_READ = 64  # postings read from each list at first; each further read doubles them
NO_ID = np.iinfo(np.int64).max

# ASCII letters, digits and all other characters beyond ASCII make up terms; A-Z count as a-z.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, with repeats."""
    return text.translate(FOLD).split()


def postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, its number of terms ``n``, and which of the numbered ``terms`` it holds how many ``times``.

    Documents without any term are left out.
    """
    sent = docs.sparkSession.sparkContext.broadcast(numbers)

    def indexed(batches):
        number = sent.value
        for batch in text_batches(batches):
            sizes, keys = np.zeros(batch.num_rows, np.int64), [np.empty(0, np.int64)]
            for i, text in enumerate(batch.column("text").to_pylist()):
                found = terms(text or b"")
                sizes[i] = len(found)
                keys.append(np.array([number[t] for t in found if t in number], np.int64) + i * len(number))
            keys, times = np.unique(np.concatenate(keys), return_counts=True)
            rows, held = np.divmod(keys, max(1, len(number)))
            ends = pa.array(np.searchsorted(rows, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.ListArray.from_arrays(ends, pa.array(held.astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(times))], names=["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(
        indexed, "doc_id bigint, n bigint, terms array<int>, times array<bigint>").where("n > 0")


def resolve(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents, of ``size``, that can be among the ``k`` best or tie with them, and their scores.

    Each list holds the documents with one term and their impacts, which fall; it is only read from the
    front.  What has been read of a document is the least that it can score.  The most is that and, for
    every list where it hasn't appeared, the next impact.  Reading goes on until each document that may
    reach the k-th best score, or ``least``, has a final score.
    """
    low, read_, step = np.zeros(size, np.int64), 0, FIRST_READ
    while True:
        missing, next_ = np.zeros(size, np.int64), 0
        for docs, impacts in lists:
            low[docs[read_:read_ + step]] += impacts[read_:read_ + step]
            if len(docs) > read_ + step:
                next_ += impacts[read_ + step]
                missing[docs[:read_ + step]] -= impacts[read_ + step]
        read_, step = read_ + step, 2 * step
        if size >= k:
            least = max(least, int(np.partition(low, size - k)[size - k]))
        missing += next_
        if not ((missing > 0) & (low + missing >= least)).any():
            found = np.flatnonzero(low >= least)
            return found, low[found]


def impact_lists(index: pa.RecordBatch, weights: np.ndarray, documents: int, length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each term, the rows of ``index`` that hold it and what it adds to their scores, highest first."""
    held, times = (index.column(c).flatten().to_numpy() for c in ("terms", "times"))
    rows = np.repeat(np.arange(index.num_rows), index.column("terms").value_lengths().to_numpy())
    norm = 50 + 50 * index.column("n").to_numpy() * documents // length
    impacts = weights[held] * (1_000_000_000 * times // (1000 * times + 20 * norm[rows]))
    order = np.lexsort((-impacts, held))
    ends = np.searchsorted(held[order], np.arange(len(weights) + 1))
    return [(rows[order[a:b]], impacts[order[a:b]]) for a, b in zip(ends, ends[1:])]


def _search(docs: DataFrame, items: list[set[bytes]], k: int) -> DataFrame:
    """``item`` (its place in ``items``), ``doc_id`` and ``score`` of what may be among an item's ``k`` best documents."""
    numbers = {t: i for i, t in enumerate(sorted(set().union(*items)))}
    index = stored(postings(docs, numbers), "search-postings")
    documents, length = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, holders in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
    wanted = [[numbers[t] for t in item if weights[numbers[t]]] for item in items]

    def best(batches):
        tops = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(wanted)
        for batch in text_batches(batches, "terms", POSTINGS):
            lists = impact_lists(batch, weights, documents, length)
            ids = pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy()
            for i, (top_ids, top) in enumerate(tops):
                found, scores = resolve([lists[t] for t in wanted[i]], batch.num_rows, k, int(top[-1]) if len(top) == k else 1)
                found, scores = np.r_[top_ids, ids[found]], np.r_[top, scores]
                order = np.lexsort((found, -scores))[:k]
                tops[i] = found[order], scores[order]
        for i, (found, scores) in enumerate(tops):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), i, np.int32)), pa.array(found), pa.array(scores)], names=["item", "doc_id", "score"])

    return index.mapInArrow(best, "item int, doc_id bigint, score bigint")


def search(docs: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` of the ``k`` documents that score highest for each query.

    A query's score for a document sums, over its distinct terms, a weight that falls with the number of
    documents that hold the term, times a share that rises with its occurrences and falls with the
    document's length.  Only scores above 0 count; equal ones are ordered by doc_id, rows without it last.
    Rows of ``queries`` (``item_id``, ``text``) with one item_id make up one query.  Null texts have no terms, and a query
    without known terms has no rows.

    Queries are taken in blocks, each with one pass over all documents.  Every task keeps the ``k`` best of each
    query and searches its documents block by block, so later blocks start with a bound to beat.
    """
    spark = docs.sparkSession
    items = stored(queries.groupBy("item_id").agg(F.array_join(F.collect_list("text"), " ").alias("text")), "search-items")
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    kind = items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, doc_id bigint, score bigint")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"item int, item_id {kind}")
        hits = _search(docs, [set(terms(r.text.encode())) for r in rows], k)
        found = found.unionByName(hits.join(F.broadcast(names), "item").drop("item"))
    best = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
