"""Per-key running counts of marker events, split so that hot keys spread.

A plain window partitioned by user puts every event of a user into one task; a
user holding a large share of the log would stall the job.  Here each user's
timeline is cut into fixed time buckets.  A window partitioned by
``(user, bucket)`` counts markers inside the row's own bucket, and a small
per-``(user, bucket)`` aggregate supplies the markers of all later buckets.
The sum equals the per-user window exactly, because buckets are contiguous
ranges of the timestamp and the order runs from the newest row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ONE_MINUTE_MS = 60_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def markers_at_or_after(df: DataFrame, keys: Sequence[str], ts: str, is_marker: Column,
                        out: str, tie_break: Sequence[str] = (), bucket_ms: int = ONE_MINUTE_MS,
                        bucket: Column | None = None) -> DataFrame:
    """Add ``out``: the number of marker rows of the same key at or after this row.

    With no ``tie_break`` the order is by ``ts`` alone and rows with equal
    ``ts`` share a count (a RANGE frame).  With ``tie_break`` columns the rows
    are ordered newest first by ``ts`` and then those columns, all descending,
    and counted strictly row by row (a ROWS frame).  The marker row itself
    counts.  ``bucket`` overrides the time bucket of a row; it must be a
    non-decreasing function of ``ts``.
    """
    keys = list(keys)
    b = bucket if bucket is not None else F.floor(F.col(ts) / F.lit(bucket_ms))
    flagged = df.withColumn("_bucket", b).withColumn("_mark", F.when(is_marker, 1).otherwise(0))

    order = [F.col(ts).desc()] + [F.col(c).desc() for c in tie_break]
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    frame = (within.rowsBetween(Window.unboundedPreceding, Window.currentRow) if tie_break
             else within.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    counted = flagged.withColumn("_in_bucket", F.sum("_mark").over(frame))

    # One row per (key, bucket) present in the data; bounded by the number of
    # active buckets of a key, however many rows the key holds.
    per_bucket = flagged.groupBy(*keys, "_bucket").agg(F.sum("_mark").alias("_m"))
    later = per_bucket.select(
        *keys, "_bucket",
        F.coalesce(F.sum("_m").over(
            Window.partitionBy(*keys).orderBy(F.col("_bucket").desc())
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_later"))

    joined = counted.join(later, [*keys, "_bucket"], "inner")
    return (joined.withColumn(out, (F.col("_in_bucket") + F.col("_later")).cast("long"))
            .drop("_bucket", "_mark", "_in_bucket", "_later"))


def phase_by_marker(df: DataFrame, user: str, ts: str, is_marker: Column, out: str = "phase") -> DataFrame:
    """Number of marker events of the same user at or after each event; rows with
    equal ``ts`` share a phase, and phase 0 follows the user's last marker."""
    return markers_at_or_after(df, [user], ts, is_marker, out)


def period_by_marker(df: DataFrame, user: str, order: Sequence[str], is_marker: Column,
                     out: str = "period") -> DataFrame:
    """Markers of the same user counted row by row from the newest, by ``order``
    (a timestamp first, then tie-breakers), so rows at equal time can differ."""
    ts, *tie_break = order
    return markers_at_or_after(df, [user], ts, is_marker, out, tie_break=tie_break)
