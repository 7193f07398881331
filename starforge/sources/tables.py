"""Reading the stored tables of a data folder.

A data folder holds one Parquet data set per table, named ``<table>.parquet``.
Raw inputs with a declared schema are read against it, so a file that drifts
from the declared types fails loudly instead of changing the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge import schemas
from starforge.session import use_defaults

DECLARED = {
    "activity_log": schemas.ACTIVITY_LOG,
    "song_catalog": schemas.SONG_CATALOG,
    "access_log": schemas.ACCESS_LOG,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of one table's Parquet data set inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Full scan of one stored table, restoring any partition columns.

    Column pruning and filter pushdown happen in the scan once a query selects
    and filters; nothing here reads eagerly.
    """
    use_defaults(spark)
    reader = spark.read
    schema = DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
