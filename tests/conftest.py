"""Shared fixtures: one local Spark session, the data folders and DuckDB views.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import glob
import os
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession


# Python workers of the Spark session must find the package, wherever the tests are started.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(Path(__file__).resolve().parents[1]), os.environ.get("PYTHONPATH")]))


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Small copy of the tables with NULLs, repeated rows and repeated keys."""
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-rows data folder beside the scale folders")
    return path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    warehouse = tmp_path_factory.mktemp("warehouse")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", str(checkpoints))
               .config("spark.sql.warehouse.dir", str(warehouse))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


class Duck:
    """DuckDB over the Parquet tables of one folder, each a view under its name."""

    def __init__(self, folder: str):
        self.con = duckdb.connect()
        self.con.execute("SET TimeZone = 'UTC'")
        for path in glob.glob(f"{folder}/*.parquet"):
            name = os.path.basename(path)[: -len(".parquet")]
            self.con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")

    def rows(self, sql: str) -> list[tuple]:
        return self.con.execute(sql).fetchall()


_DUCKS: dict[str, Duck] = {}


@pytest.fixture(scope="session")
def duck():
    def get(folder: str) -> Duck:
        if folder not in _DUCKS:
            _DUCKS[folder] = Duck(folder)
        return _DUCKS[folder]
    return get
