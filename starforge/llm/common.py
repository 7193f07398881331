"""Steps that several text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import scratch_dir
from starforge.sources.tables import table_path

# Words are what stands between these characters.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps read finished files, so a lost executor costs no recomputation of what lies before
    them, and steps that read the rows twice see the same rows.
    """
    path = f"{scratch_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def text_batches(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text (or list items), or one longer text each.

    What a task holds beside its input then doesn't depend on how long texts are.
    """
    for batch in batches:
        column = batch.column(text)
        length = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        lengths = pc.fill_null(length(column), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths + 1) // size
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else []
        for a, b in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(int(a), int(b - a))


def pack_runs(df: DataFrame, key: str, order: str, size: int) -> DataFrame:
    """Blocks of up to ``size`` rows with equal ``key``, in the sequence of ``order``.

    Rows are dealt out by ranges of (key, order), so a key with any share of the rows is spread over
    as many tasks as it needs and a task streams through its range.  Each block holds ``key``,
    ``first`` (the ``order`` of its first row) and a list of every other column.  Rows without a key
    are left out.
    """
    rest = [c for c in df.columns if c != key]
    schema = ", ".join([f"{key} {df.schema[key].dataType.simpleString()}",
                        f"first {df.schema[order].dataType.simpleString()}"]
                       + [f"{c} array<{df.schema[c].dataType.simpleString()}>" for c in rest])

    def blocks(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            at = np.arange(len(keys))
            new = np.r_[True, keys[1:] != keys[:-1]]
            begun = np.maximum.accumulate(np.where(new, at, 0))
            starts = np.flatnonzero((at - begun) % size == 0)
            offsets = pa.array(np.r_[starts, len(keys)], pa.int32())
            lists = []
            for c in rest:
                values = batch.column(c)
                lists.append(pa.ListArray.from_arrays(offsets, values))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(starts)), batch.column(order).take(pa.array(starts)), *lists],
                names=[key, "first", *rest])

    rows = df.where(F.col(key).isNotNull())
    return rows.repartitionByRange(F.col(key), F.col(order)).sortWithinPartitions(key, order).mapInArrow(blocks, schema)
