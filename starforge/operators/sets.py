"""Set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def union_all(frames: Sequence[DataFrame], schema: T.StructType) -> DataFrame:
    """Positional UNION ALL; each frame is padded with typed NULLs for missing columns."""
    padded = []
    for frame in frames:
        padded.append(frame.select([
            (F.col(f.name) if f.name in frame.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields]))
    out = padded[0]
    for frame in padded[1:]:
        out = out.union(frame)
    return out


def append_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate batches aligning columns by name; missing columns are NULL."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def set_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` not in ``right``; NULL equals NULL here."""
    return left.subtract(right)
