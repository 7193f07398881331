"""Surrogate keys.

``unique_ids`` gives distinct 64-bit ids with gaps and no extra pass.
``dense_ids`` gives ids without gaps in a requested order.  A global
``row_number`` would move every row into one task; instead rows are range
partitioned on the order, numbered inside each partition, and shifted by the
row counts of the partitions before them.  The numbered rows are checkpointed
to shared storage first, so the counts and the final numbering read the same
rows even if an executor is lost and a task re-runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def unique_ids(df: DataFrame, id_col: str, first: bool = True) -> DataFrame:
    """Unique, non-consecutive ids; stable within one evaluation of the plan."""
    out = df.withColumn(id_col, F.monotonically_increasing_id())
    return out.select(id_col, *df.columns) if first else out


def dense_ids(df: DataFrame, order: Sequence[str | Column], id_col: str, start: int = 1,
              partitions: int | None = None, first: bool = True, width: str | None = None) -> DataFrame:
    """Ids ``start .. start + n - 1`` without gaps, ascending in ``order``.

    With ``width`` a row takes as many ids as that column says and gets the first of them.

    Rows tied on ``order`` take consecutive ids in an unspecified order; all
    remaining columns are added as a final tie-breaker, so the numbering is
    repeatable for distinct rows.
    """
    spark = df.sparkSession
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tie_break = [F.col(c) for c in df.columns]
    # Range bounds over the full sort key, so rows sharing a very common order
    # value still spread over several partitions.  Without a given number Spark
    # fits the partitions to the size of the rows.
    number = [partitions] if partitions else []
    ranged = (df.repartitionByRange(*number, *order_cols, *tie_break)
              .sortWithinPartitions(*order_cols, *tie_break)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)))
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    # One row per partition: a bounded, tiny table, safe to broadcast.
    counts = ranged.groupBy("_part").agg((F.sum(width) if width else F.count(F.lit(1))).alias("_n"))
    if width:
        before = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
        ranged = ranged.withColumn("_pos", F.coalesce(F.sum(width).over(before), F.lit(0)))
    offsets = counts.select(
        "_part",
        (F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).alias("_offset"))
    out = (ranged.join(F.broadcast(offsets), "_part")
           .withColumn(id_col, (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("long"))
           .drop("_part", "_pos", "_offset"))
    return out.select(id_col, *df.columns) if first else out.select(*df.columns, id_col)


def surrogate_key(df: DataFrame, id_col: str, order: Sequence[str | Column] | None = None,
                  start: int = 1) -> DataFrame:
    """Integer ids: gap-free from ``start`` in ``order`` when an order is given
    (like ``serial`` from 1 or ``IDENTITY`` from 0), else unique with gaps."""
    if order is None:
        return unique_ids(df, id_col)
    return dense_ids(df, order, id_col, start=start)
