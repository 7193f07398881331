"""Projections, filters and derived measures as reusable DataFrame steps.

Every condition is a native ``Column`` expression, so it stays inside
whole-stage code generation and, on stored columns, reaches the Parquet scan
as a pushed filter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_rename(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select and rename: each output name maps to a source column name or an expression."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(name) for name, src in mapping.items()])


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Rows equal to every given value, e.g. ``filter_equals(log, page='NextSong')``."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def filter_range(df: DataFrame, col: str, lo=None, hi=None, inclusive: bool = True) -> DataFrame:
    """Rows with ``lo <= col <= hi`` (``BETWEEN``), or strictly inside when not ``inclusive``.

    Either bound may be omitted.
    """
    c = F.col(col)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((c >= F.lit(lo)) if inclusive else (c > F.lit(lo)))
    if hi is not None:
        cond = cond & ((c <= F.lit(hi)) if inclusive else (c < F.lit(hi)))
    return df.where(cond)


def filter_any_of(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose ``col`` is one of ``values`` (an ``IN`` list)."""
    return df.where(F.col(col).isin(*values))


def drop_missing_ids(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``, then rows with an empty string in
    any of them that is a text column.  A value of only spaces is kept."""
    out = df.dropna(how="any", subset=list(cols))
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    for c in cols:
        if c in text:
            out = out.where(F.col(c) != F.lit(""))
    return out


def derived_measure(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add computed columns such as ``price * discount`` in one projection."""
    return df.withColumns(dict(exprs))
