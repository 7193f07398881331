"""Staging raw files whose fields or types aren't known beforehand, without losing a value.

``stage_json`` loads JSON records that drift between the versions of an app; ``type_report`` and
``load_delimited`` find the types of delimited text that comes without a description; ``load_new_lines`` loads text
files of which some were loaded before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.sources.files import JSON_FILES

MISFITS = "misfits"

WHOLE = r"^[+-]?[0-9]+\z"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?\z"

# The types of delimited text, each fit for what the ones before it hold as far as they are of its kind.
TYPES = ("bigint", "double", "date", "timestamp")


def stage_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON records, one a line, of all ``*.json`` and ``*.json.gz`` files under ``path`` as one typed table that loses no value.

    Fields of ``schema`` get its types, and any other field that some record has becomes a text column behind
    them, in the order of names; a record without a field has NULL there.  Text that is a whole number fits a
    whole-number column.  What doesn't fit leaves its column NULL and is kept as ``field=value`` in ``misfits``, as
    is the whole line if it isn't a JSON object.  Nested values in text columns stay JSON.  Empty lines are skipped.

    Each line is parsed to a variant, so no schema has to be merged over the files; one pass collects the
    names of fields, a second one loads.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", JSON_FILES).text(path)
             .where(F.trim("value") != ""))
    records = lines.select("value", F.expr("try_variant_get(try_parse_json(value), '$', 'map<string,string>')").alias("fields"))
    found = {r[0] for r in records.select(F.explode(F.map_keys("fields"))).distinct().collect()}
    new = [T.StructField(name, T.StringType()) for name in sorted(found - set(schema.names))]
    columns, misfits = [], [F.when(F.col("fields").isNull(), F.col("value"))]
    for field in [*schema.fields, *new]:
        raw = F.col("fields").getItem(field.name)
        value = _fitted(raw, field.dataType)
        columns.append(value.alias(field.name))
        if not isinstance(field.dataType, T.StringType):
            misfits.append(F.when(raw.isNotNull() & value.isNull(), F.concat(F.lit(f"{field.name}="), raw)))
    return records.select(*columns, F.filter(F.array(*misfits), lambda m: m.isNotNull()).alias(MISFITS))


def _fitted(text: Column, kind: T.DataType) -> Column:
    """``text`` as a value of a type, or NULL where that would change it."""
    if isinstance(kind, T.StringType):
        return text
    value = text.try_cast(kind)
    return F.when(text.rlike(WHOLE), value) if isinstance(kind, T.IntegralType) else value


def read_delimited(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """All delimited files under ``path`` as text columns and ``folder``, the name of the folder that holds each file.

    Every file must have the same header, else the read fails.  An empty field is NULL.
    """
    rows = (spark.read.option("recursiveFileLookup", "true").option("header", "true").option("enforceSchema", "false")
            .option("sep", sep).option("quote", '"').option("escape", '"').csv(path))
    return rows.select("*", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2).alias("folder"))


def _fits(text: Column) -> list[Column]:
    """For each of ``TYPES`` whether a text is a value of it."""
    return [text.rlike(WHOLE) & text.try_cast("bigint").isNotNull(), text.rlike(NUMBER),
            text.rlike(DATE) & text.try_cast("date").isNotNull(),
            text.rlike(TIME) & text.try_cast("timestamp_ntz").isNotNull()]


def _first_fit(fits: list[Column]) -> Column:
    """The first type that all values fit, ``string`` if none does and ``void`` without values."""
    first = F.coalesce(*[F.when(fit, name) for fit, name in zip(fits, TYPES)], F.lit("string"))
    return F.when(fits[0].isNull(), "void").otherwise(first)


def type_report(rows: DataFrame, folder: str = "folder") -> DataFrame:
    """The type of every column in each folder and in all: ``column_name``, ``folder``, ``folder_type``, ``column_type``, ``agrees``.

    ``rows`` has text columns.  Whether values fit a type is a flag that merges over rows, files and folders
    alike, so one pass finds all types and what is shuffled doesn't grow with the rows.
    """
    names = [c for c in rows.columns if c != folder]
    flags = rows.groupBy(folder).agg(*[F.struct(*[F.bool_and(F.when(F.col(f"`{c}`") != "", fit)).alias(kind)
                                                  for kind, fit in zip(TYPES, _fits(F.col(f"`{c}`")))]).alias(c) for c in names])
    each = flags.select(folder, F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("fits"))
                                                    for c in names])).alias("c")).select(folder, "c.*")
    own = [F.col("fits")[kind] for kind in TYPES]
    together = Window.partitionBy("column_name")
    typed = each.select("column_name", F.col(folder).alias("folder"), _first_fit(own).alias("folder_type"),
                        _first_fit([F.bool_and(fit).over(together) for fit in own]).alias("column_type"))
    return typed.withColumn("agrees", F.col("folder_type").isin("void") | (F.col("folder_type") == F.col("column_type")))


def load_delimited(rows: DataFrame, report: DataFrame) -> DataFrame:
    """``rows`` with the types that ``report`` found for its columns; those without any value stay text."""
    found = dict(report.select("column_name", "column_type").distinct().collect())
    kinds = {"void": "string", "timestamp": "timestamp_ntz"}
    return rows.select([F.nullif(F.col(f"`{c}`"), F.lit("")).cast(kinds.get(found[c], found[c])).alias(c) if c in found else F.col(f"`{c}`")
                        for c in rows.columns])


LOADED_LINES = "value string, source_file string, load_number int"


def load_new_lines(spark: SparkSession, paths: list[str], table: str, load_number: int) -> DataFrame:
    """Append the lines of text files (gzip or plain) that ``table`` lacks, and return the table.

    ``table`` is a folder with one part per load and file.  A file counts as loaded if one of its name has a
    part there, so nothing but folder names is read to find out, and a load that failed halfway leaves no part
    and is simply repeated.  Each row has a line as it is (``value``), its ``source_file`` and ``load_number``.
    Files without lines leave no part.
    """
    parts = ["load_number", "source_file"]
    spark.createDataFrame([], LOADED_LINES).write.mode("ignore").partitionBy(parts).parquet(table)
    loaded = spark.read.schema(LOADED_LINES).parquet(table).select("source_file").distinct()
    files = spark.read.format("binaryFile").load(paths).select("path", F.element_at(F.split("path", "/"), -1).alias("source_file"))
    new = [r.path for r in files.join(F.broadcast(loaded), "source_file", "left_anti").collect()]
    if new:
        lines = spark.read.option("lineSep", "\n").text(new).select(
            "value", F.lit(load_number).alias("load_number"), F.col("_metadata.file_name").alias("source_file"))
        lines.write.mode("append").partitionBy(parts).parquet(table)
    return spark.read.schema(LOADED_LINES).parquet(table).select("value", "source_file", "load_number")
