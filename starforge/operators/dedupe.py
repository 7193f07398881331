"""Keeping one row per key.

"First" and "last" need a total order; callers pass it explicitly.  Both
operators are aggregations (``min_by`` / ``max_by`` over a struct), not
windows: Spark combines them on the map side, so a key holding a large share of
all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Remove exact duplicates, optionally of a projection."""
    return (df.select(*cols) if cols else df).distinct()


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], pick) -> DataFrame:
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    chosen = pick(F.struct(*[F.col(c) for c in rest]), F.struct(*_cols(order))).alias("_row")
    return df.groupBy(*keys).agg(chosen).select(*keys, "_row.*").select(*df.columns)


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the first row by ``order`` (ascending)."""
    return _pick(df, keys, order, F.min_by)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the last row by ``order`` (the newest)."""
    return _pick(df, keys, order, F.max_by)
