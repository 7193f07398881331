"""Connected components of a graph that no single machine can hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every node with an edge.

    ``edges`` has two bigint columns; direction, order, repeats and loops don't matter, and an edge
    with a null end links nothing.  Each pass points every node's larger neighbours, then its smaller
    ones, to the smallest node next to it, which turns components into stars in a few passes however
    long their chains are.  A hub's edges are joined, not gathered, so its join can be split.
    """
    a, b = edges.columns
    links = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct())
    links = stored(links, "component-links")
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        large = (both.join(least, "node").where(F.col("to") > F.col("node"))
                 .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        large = stored(large, "component-links")
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = (large.join(least, "node").where(F.col("to") != F.col("least"))
                 .select(F.col("to").alias("node"), F.col("least").alias("to"))
                 .unionByName(least.withColumnRenamed("least", "to")).distinct())
        links = stored(small, "component-links")
    roots = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return links.withColumnRenamed("to", "component").unionByName(roots)


def _are_stars(links: DataFrame) -> bool:
    """Whether every node points to one other, which points nowhere."""
    ends = links.select("node", F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        links.select(F.col("to").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into")))
    return (ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
            .where((F.col("out") > 1) | ((F.col("out") > 0) & (F.col("into") > 0))).isEmpty())


def spanning_links(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Links (two rows of ids) that connect what ``near`` connects, at most one for each id.

    ``near[i, j]`` says whether ``a[i]`` and ``b[j]`` are linked.  A group of copies so yields as many
    links as it has members, not as it has pairs.
    """
    i, j = np.nonzero(near)
    ends, to = a[i], b[j]
    if len(i) > len(a) + len(b):
        none = np.iinfo(np.int64).max
        low, across, was = a, b, None
        while was is None or (low != was).any():
            was = low
            across = np.minimum(across, np.where(near, low[:, None], none).min(axis=0))
            low = np.minimum(low, np.where(near, across[None, :], none).min(axis=1))
        ends, to = np.r_[a, b], np.r_[low, across]
    return np.stack([ends, to])[:, ends != to]
