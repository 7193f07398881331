"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import pack_runs, read, stored, text_batches
from starforge.llm.components import connected_components, spanning_links

SHINGLE_WORDS = 3
MAX_BITS = 3
LEAVES = 32  # fingerprints under one leaf node of the index
FAN_BITS = 4
FAN = 1 << FAN_BITS  # nodes under one node of the level above


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z count as a-z and words are parted by ASCII white space.  A text with fewer words than a
    shingle is one shingle; without words the fingerprint is zero.
    """
    found = text.lower().split()
    if not found:
        return 0
    line, n = b" ".join(found), max(1, len(found) - shingle_words + 1)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[:n].tolist(), ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in zip(starts, ends)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 255 * 64):  # sums of 255 bits fit in a byte
        bits = np.unpackbits(hashes[i:i + 255 * 64].view(np.uint8), bitorder="little").reshape(-1, 64)
        full = len(bits) // 255 * 255
        ones += bits[:full].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        ones += bits[full:].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the fingerprint of the whole ``text`` as a bigint; a null text has no words."""
    def prints(batches):
        for batch in text_batches(batches):
            found = [fingerprint(t or b"", shingle_words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64), pa.int64())],
                names=["doc_id", "print"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        prints, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, print bigint")


def gray_rank(bits: Column) -> Column:
    """Place of a 64-bit pattern in the Gray code, in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def index_nodes(prints: DataFrame, max_bits: int) -> DataFrame:
    """The leaf nodes of the index: ``root``, ``id``, their fingerprints ``leaves``, and the bits that all of these share.

    Of ``max_bits`` + 1 parts of two linked fingerprints one is equal, so each part is the root of a tree.  Under
    a root the fingerprints are sorted by Gray rank and cut into nodes of neighbours, with rising ids.
    ``shared`` marks the bits that are equal in a node, ``ones`` has their values.
    """
    parts = max_bits + 1
    edges_at = [64 * i // parts for i in range(parts + 1)]
    bits = F.col("print")
    roots = F.array(*[F.struct(F.lit(i).alias("part"),
                               F.shiftrightunsigned(F.shiftleft(bits, 64 - high), 64 - high + low).alias("value"))
                      for i, (low, high) in enumerate(zip(edges_at, edges_at[1:]))])
    # a part has at most 64 / parts bits, so part and value fit in one key
    keyed = (prints.select("print", gray_rank(bits).alias("rank"), F.explode(roots).alias("root"))
             .select((F.col("root.value") * parts + F.col("root.part")).alias("root"), "rank", "print"))
    nodes = pack_runs(keyed, "root", "rank", LEAVES).select(
        "root", F.monotonically_increasing_id().alias("id"), F.col("print").alias("leaves"),
        F.expr("aggregate(print, -1L, (a, x) -> a & x)").alias("ones"),
        F.expr("aggregate(print, 0L, (a, x) -> a | x)").alias("some"))
    return stored(nodes.withColumn("shared", F.expr("ones | ~some")).drop("some"), "simhash-nodes")


def open_pairs(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of leaf nodes (``root``, ``a`` up to ``b``) whose shared bits differ in ``max_bits`` places at most.

    Upper nodes stand for ``FAN`` neighbours each and keep the bits that these share, level by level, until a
    root has a few.  Pairs are compared from the top down, and only those that may still hold a link are
    opened: a difference between upper nodes counts for everything below them.
    """
    most = nodes.groupBy("root").count().agg(F.max("count")).first()[0] or 0
    if most <= 1:
        return nodes.select("root", F.col("id").alias("a"), F.col("id").alias("b"))
    levels = [nodes.select("root", "id", "ones", "shared")]
    while most > 1:
        most = -(-most // FAN)
        ones, zeros = F.expr("bit_and(ones & shared)"), F.expr("bit_and(~ones & shared)")
        upper = levels[-1].groupBy("root", F.shiftrightunsigned("id", FAN_BITS).alias("id")).agg(ones.alias("ones"), zeros.alias("zeros"))
        levels.append(stored(upper.select("root", "id", "ones", F.expr("ones | zeros").alias("shared")), "simhash-upper-nodes"))
    pairs = levels[-1].select("root", F.col("id").alias("a")).join(levels[-1].select("root", F.col("id").alias("b")), "root").where("a <= b")
    differ = F.bit_count(F.expr("(a_ones ^ b_ones) & a_shared & b_shared"))
    for level in reversed(levels[:-1]):
        below = [level.select("root", F.shiftrightunsigned("id", FAN_BITS).alias(side), F.col("id").alias(f"{side}_id"),
                              F.col("ones").alias(f"{side}_ones"), F.col("shared").alias(f"{side}_shared")) for side in ("a", "b")]
        opened = pairs.join(below[0], ["root", "a"]).join(below[1], ["root", "b"]).where((F.col("a_id") <= F.col("b_id")) & (differ <= max_bits))
        pairs = stored(opened.select("root", F.col("a_id").alias("a"), F.col("b_id").alias("b")), "simhash-pairs")
    return pairs


def close_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges that connect all distinct fingerprints (column ``print``) linked at ``max_bits`` or fewer.

    Fingerprints are compared only where the index has opened a pair of nodes.  Of the links between two nodes
    as many are returned as connect their leaves, never all pairs of a group of copies.
    """
    nodes = index_nodes(prints, max_bits)
    pairs = open_pairs(nodes, max_bits)
    inside = nodes.where(F.size("leaves") > 1).select(F.col("leaves").alias("a_leaves"), F.col("leaves").alias("b_leaves"))
    sides = [nodes.select(F.col("id").alias(side), F.col("leaves").alias(f"{side}_leaves")) for side in ("a", "b")]
    across = pairs.where("a < b").join(sides[0], "a").join(sides[1], "b").select("a_leaves", "b_leaves")

    def links(batches):
        for batch in batches:
            found = [spanning_links(np.bitwise_count(a[:, None] ^ b) <= max_bits, a, b)
                     for a, b in zip(_arrays(batch.column(0)), _arrays(batch.column(1)))]
            a, b = np.concatenate([np.empty((2, 0), np.int64), *found], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return inside.unionByName(across).mapInArrow(links, "a bigint, b bigint").distinct()


def _arrays(lists: pa.ListArray) -> list[np.ndarray]:
    ends = lists.offsets.to_numpy()
    values = lists.values.to_numpy()
    return [values[a:b] for a, b in zip(ends, ends[1:])]


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents link at ``max_bits`` or fewer differing fingerprint bits; ``component_id`` is the
    smallest doc_id reachable over links, itself included.  Equal fingerprints are indexed once.  Null
    and empty texts have fingerprint zero and link like any other.  Repeated rows stay repeated rows.
    A row without doc_id gets the smallest id of its component, null if that has none.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash-prints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    linked = connected_components(close_prints(distinct.select("print"), max_bits))
    labelled = distinct.join(linked, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component"))
    labelled = stored(labelled, "simhash-components")
    least = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = labelled.join(least, "component").select("print", "component_id")
    return prints.join(ids, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash."""
    return near_duplicates(read(spark, data_dir, "documents"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: that with the smallest doc_id.

    Rows are told apart by a number of their own, so different texts with one doc_id, or without any, stay
    different documents.  Rows without doc_id come last in their group.
    """
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "simhash-rows")
    groups = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text")).select(F.col("doc_id").alias("__row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))
    kept = rows.select("__row", "doc_id").join(groups, "__row").groupBy("component_id").agg(first.alias("first")).select("first.__row")
    return rows.join(kept, "__row", "left_semi").select(docs.columns)
