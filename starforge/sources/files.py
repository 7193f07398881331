"""Readers and writers for raw files and stored tables.

Paths are Hadoop URIs, so object-store locations work the same way as local
ones.  Readers take declared schemas wherever a pipeline depends on types;
writers are the only places in the package that run actions.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Catalog database of the bucketed tables the jobs register, kept apart from
# the user's own databases.
TABLE_NAMESPACE = "starforge"

# Names of JSON files, plain or compressed.
JSON_FILES = "*.json{,.gz}"

# Marks NULL in CSV written with every field quoted (see write_csv).
NULL_MARKER = "\\N"


def read_json_tree(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON lines, plain or gzip, from a file, a glob or a whole directory tree, as one table."""
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", JSON_FILES)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_csv(spark: SparkSession, path: str | Sequence[str], header: bool = True,
             sep: str = ",", multiline: bool = False) -> DataFrame:
    """CSV files as text columns; headers of every file are skipped.

    Doubled quotes inside quoted fields are read as one quote.
    """
    return (spark.read.option("header", header).option("sep", sep)
            .option("quote", '"').option("escape", '"')
            .option("multiLine", multiline).csv(path))


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Delimited files with a header, types inferred by an extra pass."""
    return spark.read.csv(path, sep=sep, header=True, inferSchema=True)


def read_csv_typed(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                   sep: str = ",", header: bool = False, date_format: str | None = None,
                   multiline: bool = False, keep_nulls: bool = False) -> DataFrame:
    """CSV against a declared schema.

    Array columns are read as text in ``{a,b}`` form and split, with ``{}``
    giving an empty array.  ``keep_nulls`` reads files written by
    ``write_csv(..., keep_nulls=True)``, which hold arrays as JSON.
    """
    arrays = {f.name for f in schema.fields if isinstance(f.dataType, T.ArrayType)}
    read_schema = T.StructType([
        T.StructField(f.name, T.StringType() if f.name in arrays else f.dataType, f.nullable)
        for f in schema.fields])
    reader = (spark.read.schema(read_schema).option("sep", sep).option("header", header)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("quote", '"').option("escape", '"').option("multiLine", multiline))
    if date_format:
        reader = reader.option("dateFormat", date_format)
    if keep_nulls:
        reader = reader.option("nullValue", NULL_MARKER)
    df = reader.csv(paths)
    if keep_nulls:
        df = df.withColumns({c: F.when(F.col(c).startswith("\\"), F.substring(F.col(c), 2, 1 << 30))
                             .otherwise(F.col(c)) for c in _string_columns(read_schema)})
        return df.withColumns({name: F.from_json(name, schema[name].dataType) for name in arrays})
    for name in arrays:
        inner = F.regexp_replace(F.col(name), r"^\{|\}$", "")
        df = df.withColumn(name, F.when(inner == "", F.array().cast("array<string>"))
                           .otherwise(F.split(inner, ",")))
    return df


def load_gzip_parts(spark: SparkSession, prefix: str, schema: T.StructType,
                         sep: str = "|", compression_splittable: bool = False,
                         partitions: int | None = None) -> DataFrame:
    """All delimited (optionally gzip) files under a prefix as one table.

    A gzip file cannot be split, so one large gzip file is read by a single
    task; ``partitions`` spreads its rows afterwards.  Many smaller files load
    in parallel without that step.
    """
    df = spark.read.schema(schema).option("sep", sep).csv(prefix.rstrip("*") + "*")
    if partitions and not compression_splittable:
        df = df.repartition(partitions)
    return df


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of plain or gzip text, in a ``value`` column."""
    return spark.read.text(path)


def insert_rows(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType | str,
                target: DataFrame | None = None) -> DataFrame:
    """Turn literal rows into a table, or append them to one in one batch."""
    batch = spark.createDataFrame(list(rows), schema)
    return batch if target is None else target.unionByName(batch)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast a result to a target's column order and types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def insert_select(df: DataFrame, table: str) -> None:
    """Append a query result to a catalog table, coerced to its column types."""
    target = df.sparkSession.table(table)
    conform(df, target.schema).write.mode("append").insertInto(table)


def _string_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def write_csv(df: DataFrame, path: str, quote_all: bool = False, mode: str = "overwrite",
              keep_nulls: bool = False, sep: str = ",", compression: str = "none") -> None:
    """Delimited text with a header row; optionally every field quoted.

    Plain CSV cannot tell NULL from the empty string once every field is
    quoted.  With ``keep_nulls`` NULL is written as the ``\\N`` marker and a
    text value starting with a backslash gets one more backslash in front, an
    exact encoding that ``read_csv_typed(..., keep_nulls=True)`` reverses.
    Arrays are written as JSON then.
    """
    out = df
    if keep_nulls:
        out = df.withColumns({c: F.when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), F.col(c)))
                              .otherwise(F.col(c)) for c in _string_columns(df.schema)}
                             | {f.name: F.to_json(f.name) for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)})
    writer = (out.write.mode(mode).option("header", True).option("sep", sep).option("compression", compression).option("quoteAll", quote_all)
              .option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if keep_nulls:
        writer = writer.option("nullValue", NULL_MARKER)
    writer.csv(path)


def write_parquet(df: DataFrame, path: str, compression: str = "snappy",
                  mode: str = "overwrite") -> None:
    """Overwrite a columnar table."""
    df.write.mode(mode).option("compression", compression).parquet(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite", rebalance: bool = True) -> None:
    """Directory-partitioned Parquet.

    The rebalance hint groups rows of a partition value into few files while
    letting adaptive execution split a value that holds very many rows, so a
    hot value does not end up in one task.  Without ``rebalance`` every task
    writes its rows where they are: better for few partition values and far
    more rows than are worth shuffling.
    """
    rows = df.hint("rebalance", *by) if rebalance else df
    rows.write.mode(mode).partitionBy(*by).parquet(path)


def replace_table(spark: SparkSession, path: str, by: str) -> DataFrame:
    """Delete the table at ``path`` and move the one stored at ``by`` there; both are the caller's own."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = folder(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not (files.delete(folder(path), True) and files.rename(folder(by), folder(path))):
        raise OSError(f"cannot move {by} to {path}")
    return spark.read.parquet(path)


def write_bucketed(df: DataFrame, table: str, key: Sequence[str] | str, buckets: int,
                   sort: Sequence[str] | None = None, path: str | None = None,
                   mode: str = "overwrite") -> DataFrame:
    """Co-locate rows by a join key in ``buckets`` buckets and sort each file.

    Two tables bucketed on the join key with equal bucket counts join without
    an exchange.  Each bucket is written by one task as one sorted file, so all
    rows of a key lie together in the sort order whatever their number; more
    ``buckets`` make smaller files.  Returns the stored table.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if "." in table:
        df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.', 1)[0]}`")
    writer = df.repartition(buckets, *keys).write.mode(mode).bucketBy(buckets, *keys)
    if sort:
        writer = writer.sortBy(*sort)
    if path:
        writer = writer.option("path", path)
    writer.format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def reset_tables(spark: SparkSession, namespace: str, schemas: dict[str, T.StructType],
                 location: str | None = None) -> None:
    """Create a namespace, then drop and recreate its tables empty.

    Without ``location`` the tables are managed and dropping deletes their
    data.  With ``location`` each recreated table gets a new, empty folder
    under it; earlier folders are left as they are, never deleted.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    for name, schema in schemas.items():
        spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
        options = {"path": f"{location.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"} if location else {}
        spark.catalog.createTable(f"{namespace}.{name}", source="parquet", schema=schema, **options)


def sql_over_views(spark: SparkSession, sql: str, args: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Register frames as temporary views and run SQL over them."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql, args=args)


def table_columns(df: DataFrame) -> DataFrame:
    """Column names, positions and lower-case type names of a table."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string")
