"""What differs between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES = 1 << 16  # parts of the keys that are compared by checksum


def _checksums(df: DataFrame, key: str, ranges: int) -> DataFrame:
    """Number of rows and two order-free checksums of all their columns, for each range of hashed keys."""
    columns = [F.col(f"`{c}`") for c in sorted(df.columns)]
    return df.groupBy(F.pmod(F.xxhash64(key), F.lit(ranges)).alias("range")).agg(
        F.struct(F.count("*"), F.bit_xor(F.xxhash64(*columns)), F.bit_xor(F.xxhash64(F.lit(1), *columns))).alias("sum"))


def changed_rows(old: DataFrame, new: DataFrame, key: str, ranges: int = RANGES) -> DataFrame:
    """``key``, ``change`` ('added', 'removed' or 'changed') and ``changed_columns`` of each row that differs.

    Both versions have the same columns and one row per ``key``, never null.  NULL equals only NULL and NaN only
    NaN; ``changed_columns`` follow the order of ``new`` and are empty for rows that only one version has.

    Rows are first summed up by range of hashed keys, which shuffles ``ranges`` sums at most.  Only rows of
    ranges whose sums differ are shuffled and compared, so a few changes cost little however large the table is.
    """
    sums = _checksums(old, key, ranges).join(_checksums(new, key, ranges).withColumnRenamed("sum", "other"), "range", "full")
    differ = F.broadcast(sums.where(~F.col("sum").eqNullSafe(F.col("other"))).select("range"))
    rest = [c for c in new.columns if c != key]

    def opened(df: DataFrame, name: str) -> DataFrame:
        rows = df.withColumn("range", F.pmod(F.xxhash64(key), F.lit(ranges))).join(differ, "range", "left_semi")
        return rows.select(key, F.struct(F.lit(True).alias("__there"), *[F.col(f"`{c}`") for c in rest]).alias(name))

    both = opened(old, "old").join(opened(new, "new"), key, "full")
    names = F.filter(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in rest]), lambda c: c.isNotNull())
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    none = F.array().cast("array<string>")
    return (both.select(key, change.alias("change"), F.when(change == "changed", names).otherwise(none).alias("changed_columns"))
            .where((F.col("change") != "changed") | (F.size("changed_columns") > 0)))
