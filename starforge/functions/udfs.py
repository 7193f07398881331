"""Python functions as columns: the extension points for logic Spark lacks.

The package's own jobs use native expressions instead (they stay in the JVM
and in generated code); these helpers exist for user logic that has no native
form.  Scalar functions run Arrow-batched, never row by row through pickling.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def apply_scalar_udf(df: DataFrame, fn: Callable, inputs: list[str], out: str,
                     return_type: T.DataType | str = T.StringType()) -> DataFrame:
    """Add ``out`` = ``fn(*inputs)`` per row through an Arrow-optimised Python UDF.

    The return type defaults to string, as for plain Python UDFs.
    """
    udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(out, udf(*[F.col(c) for c in inputs]))


def apply_map_udf(df: DataFrame, fn: Callable, col: str, out: str) -> DataFrame:
    """Add ``out`` = ``fn(col)``, a Python function returning a ``dict`` of text to text."""
    udf = F.udf(fn, T.MapType(T.StringType(), T.StringType()), useArrow=True)
    return df.withColumn(out, udf(F.col(col)))


def register_sql_udf(spark: SparkSession, name: str, fn: Callable,
                     return_type: T.DataType | str = T.StringType()) -> Callable[..., Column]:
    """Make ``fn`` callable from SQL as ``name(...)``; returns the column function too."""
    return spark.udf.register(name, F.udf(fn, return_type, useArrow=True))
