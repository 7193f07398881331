"""Sorting, previews and top-k reports.

``top_k`` keeps ``orderBy`` and ``limit`` adjacent so Spark plans a
``TakeOrderedAndProject``: each task keeps its own best ``k`` rows and only
those reach the final merge.  The rank is numbered over the ``k`` survivors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_by(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Multi-key sort; pass ``F.col(x).desc_nulls_last()`` etc. for directions."""
    return df.orderBy(*keys)


def preview(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` by ``order``."""
    return (df.orderBy(*order) if order else df).limit(n)


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (which should be total), with a 1-based rank."""
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    # At most k rows remain here, so an unpartitioned window is cheap.
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *df.columns)


def top_k_by_count(df: DataFrame, key: str, k: int, count_col: str = "n",
                   rank_col: str | None = "rank") -> DataFrame:
    """Most frequent values of ``key`` (NULLs left out); ties by ``key`` ascending."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return top_k(counts, k, [F.col(count_col).desc(), F.col(key).asc()], rank_col)


def samples_by_group(df: DataFrame, group: str, value: str, k: int) -> DataFrame:
    """``k`` distinct values of each group, or all if it has fewer: ``group``, ``position`` from 1, ``value``, ``distinct_values``.

    Values are ranked by hash, so each is equally likely, and the same values always give the same sample
    whatever their order, repeats or other groups.  The ``k`` lowest hashes of parts of a group include those of
    the whole, so every task passes on only its own ``k``.  NULL groups count as one group, NULL values not at all.
    """
    values = df.where(F.col(value).isNotNull()).select(group, value).distinct()
    counts = values.groupBy(group).agg(F.count("*").alias("distinct_values"))
    by_hash = Window.partitionBy(group).orderBy(F.xxhash64(value), value)
    chosen = values.withColumn("position", F.row_number().over(by_hash)).where(F.col("position") <= k)
    return (chosen.alias("c").join(counts.alias("n"), F.col(f"c.{group}").eqNullSafe(F.col(f"n.{group}")))
            .select(f"c.{group}", "position", value, "distinct_values"))
