"""Query-first keyed tables: one stored table per access path.

A keyed table holds one row per primary key (partition key plus clustering
columns); when several input rows share a key the last write wins, decided by
an explicit order.  It is stored bucketed on the partition key and sorted by
partition key and clustering columns, so all rows of one partition sit
together in clustering order and a lookup by partition key reads one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.dedupe import latest_per_key
from starforge.session import default_partitions
from starforge.sources.files import write_bucketed


def keyed_rows(df: DataFrame, partition: Sequence[str], clustering: Sequence[str],
               order: Sequence[str | Column]) -> DataFrame:
    """One row per primary key; the row last by ``order`` wins."""
    return latest_per_key(df, [*partition, *clustering], order)


def write_keyed_table(df: DataFrame, table: str, partition: Sequence[str], clustering: Sequence[str],
                      path: str, buckets: int | None = None) -> DataFrame:
    """Store key-unique rows bucketed by partition key, sorted in clustering order."""
    n = buckets or default_partitions(df.sparkSession)
    return write_bucketed(df, table, list(partition), n, sort=[*partition, *clustering], path=path)


def key_prefix_lookup(table: DataFrame, clustering: Sequence[str], descending: bool = False, **key) -> DataFrame:
    """Rows equal on the given partition key (and leading clustering columns),
    in clustering order: ascending, or descending when asked.  Naming a column
    the table lacks raises."""
    cond = F.lit(True)
    for name, value in key.items():
        cond = cond & (F.col(name) == F.lit(value))
    rows = table.where(cond)
    # A table keyed by its partition key alone has one row per key and no clustering order.
    if not clustering:
        return rows
    return rows.orderBy(*[F.col(c).desc() if descending else F.col(c).asc() for c in clustering])


def key_profile(df: DataFrame, partition: Sequence[str], clustering: Sequence[str]) -> DataFrame:
    """How a candidate key would store ``df``.

    Returns one row: input rows, distinct keys, rows a write would overwrite,
    number of partitions and rows in the largest partition.  NULLs group
    together.  Per-key and per-partition counts are map-side combined.
    """
    key = [*partition, *clustering]
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    per_partition = per_key.groupBy(*partition).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_keys"))
    return per_partition.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("input_rows"),
        F.coalesce(F.sum("_keys"), F.lit(0)).cast("long").alias("distinct_keys"),
        F.count(F.lit(1)).cast("long").alias("partitions"),
        F.coalesce(F.max("_rows"), F.lit(0)).cast("long").alias("max_partition_rows"),
    ).withColumn("overwritten", F.col("input_rows") - F.col("distinct_keys"))
