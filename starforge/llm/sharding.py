"""Shards of nearly equal bytes by Karmarkar-Karp differencing, with equal texts kept together."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.common import read, stored

SHARDS = 16
PACKETS = 4096  # light groups travel in so many packets
RUNS = 256  # parts in which the rows of a shard are numbered


def difference(sizes: list[int], shards: int) -> list[int]:
    """Shard of each size, found by differencing.

    Every item starts as a partial partition of its own.  The two partial partitions with the largest
    spread between their heaviest and lightest shard combine, the heaviest shard of one with the
    lightest of the other, until one is left.
    """
    heap = [(-size, i, [0] * (shards - 1) + [size], [[] for _ in range(shards - 1)] + [[i]])
            for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, loads, members = heapq.heappop(heap)
        _, _, other, more = heapq.heappop(heap)
        both = [(a + b, k) for k, (a, b) in enumerate(zip(loads, reversed(other)))]
        both.sort()
        least = both[0][0]  # only differences matter from here on
        joined = []
        for _, k in both:
            few, many = sorted((members[k], more[-1 - k]), key=len)
            many += few
            joined.append(many)
        heapq.heappush(heap, (least - both[-1][0], i, [load - least for load, _ in both], joined))
    shard_of = [0] * len(sizes)
    for shard, items in enumerate(heap[0][3] if heap else []):
        for i in items:
            shard_of[i] = shard
    return shard_of


def shard(docs: DataFrame, shards: int = SHARDS, packets: int = PACKETS) -> DataFrame:
    """Every row's place: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 length of ``text`` plus one; a null text counts as an empty one.  Equal texts
    form a group that no two shards share.  A group heavier than the mean packet is an item of its own,
    of which there are fewer than ``packets``; all others are dealt by hash to ``packets`` items.  So
    the driver balances fewer than twice ``packets`` numbers whatever the size of the table.  Slots
    number the rows of a shard from 0 without gaps; rows alike in doc_id, size and text are
    interchangeable.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("digest")),
                  "shard-rows")
    groups = stored(rows.groupBy("digest").agg(F.sum("size").alias("bytes")), "shard-groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    heavy = F.col("bytes") * packets > total
    packet = F.pmod(F.xxhash64("digest"), F.lit(packets))
    groups = groups.select("digest", "bytes", F.when(heavy, F.hex("digest")).otherwise(packet.cast("string")).alias("item"))
    items = groups.groupBy("item").agg(F.sum("bytes").alias("bytes")).orderBy("item").collect()
    places = spark.createDataFrame(
        [(row["item"], place) for row, place in zip(items, difference([r["bytes"] for r in items], shards))],
        "item string, shard int")
    placed = rows.join(groups.select("digest", "item"), "digest").join(F.broadcast(places), "item")

    run = F.pmod(F.xxhash64("doc_id", "digest"), F.lit(RUNS))
    placed = stored(placed.select("doc_id", "size", "text_crc32", "shard", run.alias("run")), "shard-places")
    runs = placed.groupBy("shard", "run").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("run")) - F.col("n")
    runs = runs.select("shard", "run", before.alias("before"))  # at most RUNS rows a shard
    in_run = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32", "size"))
    return placed.withColumn("in_run", in_run).join(F.broadcast(runs), ["shard", "run"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("in_run") - 1).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in shards 0 to 15 of nearly equal bytes."""
    return shard(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
